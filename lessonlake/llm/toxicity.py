"""Toxicity: gradient-boosted trees over dense text features, calibrated to a probability.

The features are densities per word: hits of a lexicon of abusive word stems, hits close to
an address in the second person, capitals, punctuation, and letters swapped for digits or
signs. The lexicon is learned from labelled documents, so it follows the languages and
spellings of the corpus. An isotonic fit on documents the trees never saw turns their margin
into a probability. Features and scores are built-in expressions over whole texts.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.common import documents
from lessonlake.operators.workspace import Workspace
from lessonlake.sources import read_table

# Labelled documents that the lexicon and the trees are fitted on, about.
MAX_LABELLED = 20_000
STEM_LENGTHS = (4, 5)
MAX_STEMS = 100
# Likelihood-ratio statistic from which a stem counts as a sign of abuse.
MIN_EVIDENCE = 12.0
THRESHOLD = 0.3
# Words that address the reader, in the corpus languages.
SECOND_PERSON = ["you", "your", "you're", "tu", "te", "toi", "vous", "votre", "du", "dich", "dir", "dein", "sie", "ihr",
                 "tú", "ti", "usted", "vosotros"]
FEATURES = ["lexicon", "addressed", "capitals", "punctuation", "obfuscated", "log_words"]


def stems(text: Column) -> Column:
    """Distinct stems of a text: the first letters of its words, in each of ``STEM_LENGTHS``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{4,}"), F.lit(0)))

    def heads(length: int) -> Column:
        return F.transform(words, lambda word: F.substring(word, 1, length))

    return F.array_distinct(F.concat(*map(heads, STEM_LENGTHS)))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Up to ``MAX_STEMS`` stems that mark toxic documents, strongest first.

    ``labelled`` has text and toxic. A stem's evidence is the log-likelihood ratio of its
    document counts; it must also be over ten times as frequent among toxic documents. A stem
    is left out when a shorter one already covers it.
    """
    totals = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    toxic, clean = int(totals[0]), int(totals[1])
    if not toxic or not clean:
        return []
    share = toxic / (toxic + clean)
    counts = labelled.select("toxic", F.explode(stems(F.col("text"))).alias("stem")).groupBy("stem").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    n = F.col("bad") + F.col("good")
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (n * share))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (n * (1 - share)))).otherwise(0.0))
    found = counts.where((F.col("bad") > 0) & (F.col("bad") * clean > 10 * F.col("good") * toxic)).withColumn(
        "evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    top = [r["stem"] for r in found.orderBy(F.desc("evidence"), "stem").limit(MAX_STEMS).collect()]
    return [s for s in top if not any(s != t and s.startswith(t) for t in top)]


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` plus the dense features of ``text``; all are 0 for a NULL or empty text."""
    text = F.coalesce("text", F.lit(""))
    small = F.lower(text)
    stem = "(?:" + "|".join(lexicon or ["(?!)"]) + r")\p{L}*"
    address = r"(?<!\p{L})(?:" + "|".join(SECOND_PERSON) + r")(?!\p{L})"
    gap = r"[^\p{L}]+(?:\p{L}+[^\p{L}]+){0,3}"

    def hits(source: Column, pattern: str) -> Column:
        return F.regexp_count(source, F.lit(pattern)).cast("double")

    words = F.greatest(F.lit(1.0), hits(text, r"\S+"))
    return docs.withColumns({
        "words": words,
        "lexicon_hits": hits(small, rf"(?<!\p{{L}}){stem}"),
        # Looked for only in texts that have a lexicon word at all.
        "addressed_hits": F.when(F.regexp_like(small, F.lit(rf"(?<!\p{{L}}){stem}")),
                                 hits(small, rf"{address}{gap}{stem}")).otherwise(0.0),
        "capital_hits": hits(text, r"\p{Lu}"),
        "punctuation_hits": hits(text, r"[!?.,;:]"),
        "obfuscated_hits": hits(text, r"\p{L}[0-9@$*!|]+\p{L}"),
    }).withColumns({
        "lexicon": 100 * F.col("lexicon_hits") / F.col("words"), "addressed": 100 * F.col("addressed_hits") / F.col("words"),
        "capitals": F.col("capital_hits") / F.col("words"), "punctuation": F.col("punctuation_hits") / F.col("words"),
        "obfuscated": F.col("obfuscated_hits") / F.col("words"), "log_words": F.log1p("words"),
    })


class ToxicityModel:
    """Lexicon, trees and calibration fitted on labelled documents."""

    def __init__(self, labelled: DataFrame):
        """``labelled``: doc_id, text, toxic. Three quarters fit lexicon and trees, the rest the calibration."""
        fitting = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) != 0
        self.lexicon = learn_lexicon(labelled.where(fitting))
        rows = Workspace(labelled.sparkSession, "toxicity").store(
            with_features(labelled, self.lexicon).select("toxic", fitting.alias("fitting"), *FEATURES), "features")
        vectors = self._vectors(rows).withColumn("label", F.col("toxic").cast("double"))
        seen = {r[0] for r in rows.where("fitting").select("toxic").distinct().collect()}
        self.trees = self.calibration = None
        if seen == {0, 1}:
            self.trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(vectors.where("fitting"))
            held = self._raw(vectors.where("not fitting"))
            if not held.isEmpty():
                self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
        self.base = labelled.agg(F.avg("toxic")).first()[0] or 0.0

    @staticmethod
    def _vectors(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def _raw(self, vectors: DataFrame) -> DataFrame:
        scored = self.trees.transform(vectors)
        return scored.withColumn("raw", F.round(vector_to_array("probability")[1], 6)).drop(
            "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and ``score`` (0 to 1) per row of ``docs`` (doc_id, text).

        Without labels of both kinds, every score is the share of toxic labels.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(float(self.base)).alias("score"))
        raw = self._raw(self._vectors(with_features(docs.select("doc_id", "text"), self.lexicon)))
        scored = self.calibration.transform(raw) if self.calibration else raw.withColumn("score", F.col("raw"))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Texts of about ``limit`` labelled documents, chosen by hash; ids with two different labels are left out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
    share = limit / max(limit, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    labelled = Workspace(spark, "toxicity").store(
        labelled_documents(docs, read_table(spark, root, "labels", ["doc_id", "toxic"])), "labelled")
    return ToxicityModel(labelled).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
