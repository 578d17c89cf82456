"""Web archives: WARC files of page captures, and one globally ordered index over them.

Pages are written as WARC/1.1 records through Spark's text writer (so to any file system, with
committed output), repeated payloads as revisits of their first capture. Reading an archive
back gives a run of index entries sorted by URL key and time. The runs are merged externally:
entries are range-partitioned by key, and each partition merges the pieces of its runs with a
loser tree, which yields every URL's capture history in order.
"""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.operators.workspace import Workspace
from lessonlake.sources import read_table

MIN_REVISIT = 100  # bytes of the smallest payload that is stored once only
RECORDS_PER_FILE = 2_000
FIRST_CAPTURE = "2024-01-01T00:00:00Z"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, position long")
_NAMES = [field.split()[0] for field in ENTRY.split(", ")]
_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]


# Writing -------------------------------------------------------------------------------------

def with_originals(pages: DataFrame, workspace: Workspace, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """``pages`` plus digest, size and, for repeats of a payload, the smallest page_id that has it."""
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    repeated = sized.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored, so that the join below has plain shuffles on both sides and a hot payload can be split.
    return sized.join(workspace.store(repeated, "repeated"), "digest", "left").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def _lines(*lines: Column | str) -> Column:
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines])


def warc_record(captured: Column) -> Column:
    """One WARC record as text, without the two line ends that close it."""
    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.col("size")))
    revisit = F.col("original").isNotNull()
    block = F.concat(http, F.lit(END), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", "")),
        F.concat(F.lit("WARC-Date: "), captured),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, _lines(F.concat(F.lit("WARC-Refers-To: "), record_id("original")), f"WARC-Profile: {PROFILE}")),
        "Content-Type: application/http;msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(END), block)


def write_archives(pages: DataFrame, workspace: Workspace, min_bytes: int = MIN_REVISIT) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) and return the archives' folder.

    Capture times follow the page ids, one second apart from ``FIRST_CAPTURE``.
    """
    start = F.unix_timestamp(F.lit(FIRST_CAPTURE), "yyyy-MM-dd'T'HH:mm:ssX")
    captured = F.date_format(F.timestamp_seconds(start + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    folder = f"{workspace.root}/archives"
    (with_originals(pages, workspace, min_bytes).select(warc_record(captured).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(folder))
    return folder


# Reading -------------------------------------------------------------------------------------

def url_key(url: str) -> str:
    """Sortable key: host labels from the right, then path and query (``com,example)/a?b=1``)."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")
                for line in head.decode().split("\r\n")[1:])


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """(position, WARC fields, HTTP fields, payload) of each record of an uncompressed archive."""
    end, at = END.encode(), 0
    while at < len(archive):
        body = archive.index(end, at) + len(end)
        fields = _fields(archive[at:body - len(end)])
        stop = body + int(fields["Content-Length"])
        payload = archive.index(end, body) + len(end)
        yield at, fields, _fields(archive[body:payload - len(end)]), archive[payload:stop]
        at = stop + len(end)


def _rows_to_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)


def order_of(entry: tuple) -> tuple:
    """Index order: URL key, capture time, page id (none first)."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One locally sorted run of index entries per archive file; payload digests are checked."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            run = []
            for at, warc, http, payload in read_records(gzip.decompress(content.as_py())):
                digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {warc['WARC-Record-ID']} in {path} does not match its digest")
                run.append((url_key(warc["WARC-Target-URI"]), warc["WARC-Date"], _page(warc["WARC-Record-ID"]),
                            int(http["Content-Length"]), digest, warc["WARC-Type"], _page(warc.get("WARC-Refers-To")),
                            path.rsplit("/", 1)[-1], at))
            if run:
                yield _rows_to_batch(sorted(run, key=order_of))


# Merging -------------------------------------------------------------------------------------

class LoserTree:
    """K-way merge of sorted runs: each inner node holds the loser of its match, node 0 the winner.

    Taking the smallest entry replays one path of log2(k) matches.
    """

    def __init__(self, runs: list[Iterator[tuple]], key: Callable[[tuple], tuple]):
        self.runs, self.key = runs, key
        self.heads = [self._next(i) for i in range(len(runs))]
        self.nodes = [-1] * max(1, len(runs))
        for i in range(len(runs)):
            self._replay(i)

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (1,) if entry is None else (0, self.key(entry), run, entry)  # an ended run loses to all

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.nodes[node] < 0:  # still being built: wait here for the opponent
                self.nodes[node] = winner
                return
            if self.heads[self.nodes[node]][:3] < self.heads[winner][:3]:
                self.nodes[node], winner = winner, self.nodes[node]
            node //= 2
        self.nodes[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and len(self.heads[self.nodes[0]]) > 1:
            winner = self.nodes[0]
            yield self.heads[winner][3]
            self.heads[winner] = self._next(winner)
            self._replay(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of all runs that fell into one key range."""
    runs = defaultdict(list)
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            runs[row[_NAMES.index("archive")]].append(row)
    merged = []
    for row in LoserTree([iter(run) for _, run in sorted(runs.items())], order_of):
        merged.append(row)
        if len(merged) == 10_000:
            yield _rows_to_batch(merged)
            merged = []
    if merged:
        yield _rows_to_batch(merged)


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in ``folder``, ordered by URL key, time and page across partitions."""
    runs = spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(_index, ENTRY)
    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(_merge, ENTRY)


def archive_pages(pages: DataFrame, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the merged index of what was written.

    NULL html is an empty payload. Rows that share the smallest page_id of a payload are all
    stored in full; every other row with it is a revisit that refers to that id.
    """
    return read_histories(pages.sparkSession, write_archives(pages, Workspace(pages.sparkSession, "archive"), min_bytes))


def capture_histories(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and return each record in URL and time order."""
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archive_pages(read_table(spark, root, "pages")).select(*first, "url_key", "captured", "archive", "position")
