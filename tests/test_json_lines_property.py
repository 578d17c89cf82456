"""Property tests: the Spark line checks agree with Python's strict JSON parser."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lessonlake.plans import ingest
from lessonlake.plans.specs import SPECS

_SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                     st.text(alphabet="ab1 _-é\"\\", max_size=6))
_OBJECTS = st.dictionaries(st.sampled_from(["uid", "paymoney", "siteid", "vip_id", "dt", "dn", "x"]),
                           st.one_of(_SCALARS, st.lists(_SCALARS, max_size=2)), max_size=5)


def _mangle(text, how):
    return {
        "keep": text,
        "spaces": f"  {text}\t",
        "trailing": text + "}",
        "junk": text + " x",
        "bracket": text + "]",
        "wrapped": f"[{text}]",
        "cut": text[: max(1, len(text) // 2)],
        "equals": text.replace(":", "=", 1),
        "two": f"{text},{text}",
    }[how]


def _strict_object(line):
    def reject(_):
        raise ValueError("not strict JSON")
    try:
        value = json.loads(line, parse_constant=reject)
    except ValueError:
        return False
    return isinstance(value, dict)


def _int_key(value, present):
    if not present or value is None:
        return 0
    text = value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, bool):
        return None
    stripped = text[1:] if text.startswith("-") else text
    if stripped.isdigit() and stripped.isascii() and -2**63 <= int(text) < 2**63:
        return int(text)
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(_OBJECTS, st.sampled_from(["keep", "spaces", "trailing", "junk", "bracket", "wrapped",
                                                      "cut", "equals", "two"])), min_size=1, max_size=30))
def test_line_check_and_int_keys_match_python(spark, cases):
    lines = [_mangle(json.dumps(obj, ensure_ascii=False), how) for obj, how in cases]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    spec = SPECS["pcentermempaymoney"]
    got = {}
    for row in ingest.parse_lines(df.select("value"), spec).select("uid", "siteid", "vip_id").collect():
        got.setdefault((row.uid, row.siteid, row.vip_id), 0)
        got[(row.uid, row.siteid, row.vip_id)] += 1
    want = {}
    for line in lines:
        if not _strict_object(line):
            continue
        obj = json.loads(line)
        key = tuple(_int_key(obj.get(k), k in obj) for k in ("uid", "siteid", "vip_id"))
        want[key] = want.get(key, 0) + 1
    assert got == want
