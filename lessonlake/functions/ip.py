"""IPv4 text <-> number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_number(ip: Column) -> Column:
    """a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d as bigint; NULL unless four octets in 0..255."""
    octets = [F.regexp_extract(ip, _DOTTED, i).try_cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(_DOTTED)
    for o in octets:
        valid = valid & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)
