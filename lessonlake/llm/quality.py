"""Quality rules: basic text measures plus an n-gram likelihood ratio.

The ratio compares two multinomials over words and word pairs: a trusted one, from documents
known to be good, and one of the whole corpus. A document's score is the mean log ratio over
its n-grams; text made of n-grams that the corpus has but trusted documents lack (symbol
noise, shouted words, tables of fragments) scores far below zero. Every n-gram has its own
count, in a table that grows with the corpus. An n-gram too rare to tell trusted text from
other text counts as neutral, so rare words do not harm a clean document. The verdict is a
fixed threshold on the score, so a document's fate never depends on chance or on its order.
Only built-in SQL functions run. Texts are shuffled to count n-grams only when there are too
many trusted ids to broadcast. N-grams that are common have a counter in every task; all
others, most of which turn up once, travel as packed lists of 4 bytes each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm.common import SPACES, documents, others_back, with_others_aside
from lessonlake.operators.workspace import Workspace
from lessonlake.operators.joins import broadcast_if_small
from lessonlake.sources import read_table

SYMBOLS = "#*$%&|<>"
# Bits of an n-gram's hash: enough to tell 10 billion n-grams apart but for one in a hundred.
GRAM_BITS = 40
# Part of the texts in which common n-grams are looked for, and how often they are found there at least.
# Which n-grams are common decides how they are counted, never the counts.
COMMON_PART = 1 / 32
MIN_COMMON = 3
# N-grams that are packed in one list, about.
LIST_SIZE = 1 << 20
# Standard deviations by which an n-gram's trusted share must differ from that of all n-grams.
MIN_DEVIATION = 3
# Rows of the ratio table that are broadcast at most; further ones are joined by a shuffle.
MAX_BROADCAST = 1 << 20
# N-grams with more than this part of all occurrences are frequent; there are fewer than its inverse.
FREQUENT = 1 / (1 << 17)
# Log ratios are added up as whole millionths, so that sums do not depend on the order of rows.
UNIT = 1_000_000
# Mean log ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.1
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score"]
# Words in a run that counts as repeated; a power of two.
WINDOW = 8


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between ASCII white space; an empty array when there is none.

    Splitting at one plain character is much faster than at a pattern.
    """
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_of(text: Column, characters: str) -> Column:
    """How often ``text`` has one of the ASCII ``characters``.

    One fast byte search per character; a text without it is not copied.
    """
    lost = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(lost[1:], lost[0])


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _paired(hashes: Column, apart: int) -> Column:
    """Hash of each entry together with the one ``apart`` places on (NULL past the end).

    Doubling from word hashes gives hashes of 2, 4, 8 ... words at every position.
    """
    return _bind(hashes, lambda all_hashes: F.transform(
        all_hashes, lambda h, i: F.xxhash64(h, F.get(all_hashes, i + apart))))


def repeated_words(pairs: Column, n_words: Column) -> Column:
    """Words inside 8-word runs that occur twice or more, from the hashes of all word pairs.

    A text without a repeated 4-word run, as most are, is done after comparing those.
    """
    def covered(placed: Column) -> Column:
        """Words under the repeated runs, from all (hash, position) in order."""
        repeats = F.filter(placed, lambda run, k: F.coalesce(run["h"] == F.get(placed, k + 1)["h"], F.lit(False))
                           | F.coalesce(run["h"] == F.get(placed, k - 1)["h"], F.lit(False)))
        return F.aggregate(F.sort_array(F.transform(repeats, lambda run: run["i"])),
                           F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"),
                                                 i.alias("last")))["n"]

    def whole_runs(eights: Column) -> Column:
        placed = F.filter(F.transform(eights, lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
                          lambda run: run["i"] <= n_words - WINDOW)
        return _bind(F.sort_array(placed), covered)

    def from_fours(fours: Column) -> Column:
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), F.lit(0)).otherwise(
            _bind(_paired(fours, 4), whole_runs))

    return F.when(n_words <= WINDOW, F.lit(0)).otherwise(_bind(_paired(pairs, 2), from_fours))


def hashed(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``singles`` and ``pairs``: 64-bit hashes of its words and word pairs.

    The last word pairs with the end of the text.
    """
    words = docs.withColumn("singles", F.transform(words_of(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w)))
    return words.withColumn("pairs", _paired(F.col("singles"), 1))


def measures(docs: DataFrame) -> DataFrame:
    """The basic measures of hashed ``docs``; a NULL text has no words."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("n_words", F.size("singles").cast("long")).withColumns({
        "word_chars": (F.char_length(text) - _count_of(text, SPACES)).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(F.col("pairs"), F.col("n_words")).cast("long"),
    }).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                  | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Distinct ids of all documents labelled good."""
    return labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()


def _grams(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and ``gram``, one row per word and word pair."""
    grams = F.explode(F.concat("singles", "pairs")).alias("gram")
    return hashed(docs).select(*columns, grams).withColumn("gram", F.col("gram").bitwiseAND(F.lit((1 << GRAM_BITS) - 1)))


def _counts(docs: DataFrame, total: int, workspace: Workspace) -> DataFrame:
    """(gram, all, good): occurrences of every n-gram of ``docs`` (text, trusted), and those in trusted text.

    ``total`` is the number of all occurrences.
    """
    found = _grams(docs.sample(COMMON_PART, seed=1)).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    common = F.broadcast(workspace.store(
        found.where(F.col("n") >= max(MIN_COMMON, total * COMMON_PART / MAX_BROADCAST)).select("gram"), "common"))
    grams = _grams(docs, "trusted")
    often = grams.join(common, "gram", "left_semi").groupBy("gram").agg(
        F.count(F.lit(1)).alias("all"), F.count("trusted").alias("good"))
    # The first bits of a hash choose its list; the others and a bit for trusted text make an entry of 32 bits.
    bits = GRAM_BITS - max(GRAM_BITS - 31, (total // LIST_SIZE).bit_length())
    entry = 2 * F.col("gram").bitwiseAND(F.lit((1 << bits) - 1)) + F.coalesce("trusted", F.lit(0)) - (1 << 31)
    lists = grams.join(common, "gram", "left_anti").select(
        F.shiftright("gram", bits).alias("list"), entry.cast("int").alias("entry")).groupBy("list").agg(
        F.collect_list("entry").alias("entries"))
    entries = lists.select("list", F.explode("entries").alias("entry")).withColumn("entry", F.col("entry") + F.lit(1 << 31))
    seldom = entries.groupBy("list", F.shiftright("entry", 1).alias("rest")).agg(
        F.count(F.lit(1)).alias("all"), F.sum(F.col("entry").bitwiseAND(F.lit(1))).alias("good"))
    return often.union(seldom.select(F.shiftleft("list", bits) + F.col("rest"), "all", "good"))


def log_ratios(docs: DataFrame, trusted: DataFrame, workspace: Workspace) -> DataFrame:
    """Log ratio of the trusted to the corpus probability of n-grams, over all of ``docs``.

    Columns: gram, ratio (in millionths) and frequent. N-grams that are left out are neutral,
    and so are frequent ones with ratio 0. Counts are smoothed by one occurrence with the
    trusted share of all n-grams. Without any trusted text every n-gram is neutral.
    """
    marked = docs.join(broadcast_if_small(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    n_words = F.size(words_of(F.coalesce("text", F.lit(""))))
    total, good = marked.agg(2 * F.sum(n_words), 2 * F.sum(F.when(F.col("trusted") == 1, n_words))).first()
    share = (good or 0) / (total or 1)
    expected = F.col("all") * share
    telling = F.abs(F.col("good") - expected) > MIN_DEVIATION * F.sqrt(expected * (1 - share))
    ratio = F.log((F.col("good") + share) / ((F.col("all") + 1) * share)) if share else F.lit(0.0)
    return _counts(marked, total or 0, workspace).where("all > 1").select(
        "gram", F.when(telling, F.round(ratio * UNIT)).otherwise(0).cast("long").alias("ratio"),
        (F.col("all") > (total or 0) * FREQUENT).alias("frequent")).where("ratio != 0 or frequent")


def ratio_sums(docs: DataFrame, ratios: DataFrame, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """``row`` and ``ratio``, the sum of the log ratios of all n-grams of the text of each ``row`` of ``docs`` (row, text).

    A table of more than ``max_broadcast`` ratios is joined in two parts: frequent n-grams by
    broadcast, so that none of them fills a task, and the others by a shuffle.
    """
    # Neutral n-grams are dropped at once. An entry without a gram stands for each text, as equal rows are summed up.
    grams = hashed(docs).select("row", F.explode(F.concat(F.array(F.lit(None).cast("long")), "singles", "pairs")).alias("gram"))
    grams = grams.withColumn("gram", F.coalesce(F.col("gram").bitwiseAND(F.lit((1 << GRAM_BITS) - 1)), F.lit(-1)))
    whole = ratios.where("ratio != 0").count() <= max_broadcast
    text = docs.sparkSession.range(1).select(F.lit(-1).cast("long").alias("gram"), F.lit(0).cast("long").alias("ratio"))
    near = F.broadcast(ratios.where("ratio != 0" if whole else "frequent").select("gram", "ratio").union(text))
    sums = grams.join(near, "gram").groupBy("row").agg(F.sum("ratio").alias("ratio"), F.count_if(F.col("gram") == -1).alias("texts"))
    if not whole:
        far = ratios.where("not frequent").select("gram", F.col("ratio").alias("rare"))
        rest = grams.join(near, "gram", "left_anti").join(far.hint("shuffle_merge"), "gram")
        sums = sums.union(rest.groupBy("row").agg(F.sum("rare"), F.lit(0).cast("long"))).groupBy("row").agg(
            F.sum("ratio").alias("ratio"), F.sum("texts").alias("texts"))
    return sums.select("row", F.expr("ratio div texts").alias("ratio"))


def judge(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """``docs`` with the basic measures, ``score`` and ``kept``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. Each row is judged by its
    own text: repeated ids stay apart, and a NULL or empty text fails the basic rules.
    Columns of ``docs`` named like a measure are replaced.
    """
    workspace = Workspace(docs.sparkSession, "quality")
    ratios = workspace.store(log_ratios(docs.select("doc_id", "text"), trusted_ids(labels), workspace), "ratios")
    # Rows that share id and text share their score, the mean log ratio of their n-grams.
    row = F.xxhash64("doc_id", "text").alias("row")
    sums = ratio_sums(docs.select(row, "text"), ratios, max_broadcast)
    # Behind a generator, so that a filter on the verdict cannot copy the measures into its condition.
    own = [c for c in docs.columns if c not in (*MEASURES, "kept")]
    once = measures(hashed(with_others_aside(docs))).select(
        "doc_id", "text", "__others", row, F.inline(F.array(F.struct(*MEASURES[:-1]))))
    score = F.col("ratio") / F.nullif(2 * F.col("n_words"), F.lit(0)) / UNIT
    return once.join(sums, "row", "left").withColumn("score", score).select(
        *others_back(own), *MEASURES, (~F.col("base_failed") & (F.col("score") >= min_score)).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    return judge(docs, read_table(spark, root, "labels", ["doc_id", "quality"])).select(
        "doc_id", *MEASURES[:-1], "kept", "score")
