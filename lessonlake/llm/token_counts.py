"""Token counts with a digest cache.

The cache is a Parquet table of (content digest, tokenizer digest, count) in shared storage.
A run joins the digests of its texts to it, encodes only the distinct texts it lacks, and
appends their counts. A new tokenizer version has a new digest, so it never meets old counts.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.common import documents, text_chunks, tokenizer_file
from lessonlake.llm.word_ids import TEXT_AT_ONCE, text_encoder
from lessonlake.operators.workspace import Workspace

LIMIT = 2048
CACHE = "content binary, tokenizer string, n_tokens long"


@functools.lru_cache(maxsize=2)
def counter(suffix: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Function from texts to token counts, for the content of a ``.json`` or ``.model`` file.

    Nothing is added, cut or padded; special strings in a text are handled as the library
    does by default.
    """
    if suffix == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    encode = text_encoder(model)
    return lambda texts: [len(ids) // 4 for ids in encode(texts)]


def _counts(suffix: str, model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(suffix, model.value)
        for batch in batches:
            texts, found = batch.column("text"), []
            for first, end, _, _ in text_chunks(texts, TEXT_AT_ONCE):
                found += count(texts[first:end].to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(found, pa.int64())],
                                             ["content", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``cache`` is the folder of the count table, created when absent; without it the counts
    live in a fresh folder of this run. A NULL text counts as the empty text.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    cache = cache or f"{Workspace(spark, 'token-counts').root}/cache"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # so that a new cache can be read

    def known() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return table.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))  # two runs may add the same text

    misses = texts.select("content", "text").join(known(), "content", "left_anti").dropDuplicates(["content"])
    suffix = os.path.splitext(tokenizer_path)[1]
    counted = misses.mapInArrow(_counts(suffix, spark.sparkContext.broadcast(model)), "content binary, n_tokens long")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(known(), "content").select("doc_id", "n_bytes", "n_tokens",
                                                 (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the sequence limit."""
    return count_tokens(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
