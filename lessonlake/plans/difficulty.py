"""Question difficulty, fitted together with the ability of the learners who answered.

A question that only strong learners see has a low error rate without being easy. The model gives
each learner an ability a and each question a difficulty b; the chance of a right answer is
1 / (1 + exp(b - a)). The fit maximises the log likelihood minus half the sum of all squares.

Once the difficulties are given, each learner's best ability depends on that learner's answers
alone. So only the difficulties are searched for. The answers are packed once into blocks, each
holding all answers of its learners. A pass sends every block the difficulties of its own
questions; the block finds its learners' abilities and sends back sums per question. Answers
never move again. The search is Newton's method, with its linear systems solved by conjugate
gradients. Only sums over all questions reach the driver.

Two facts make the fit safe at any size:

- Write H for the second derivative in the difficulties, with the sign turned. Its inverse has no
  negative entry, and H times a vector of ones is ``reach``. So no difficulty is further from the
  maximum than the greatest ratio of gradient to reach, whatever the number of questions.
- Scaling a step by ln(1 + d) / d, d being the greatest difference between two of its entries or
  between an entry and 0, always improves the fit. No search for a step length is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.operators.workspace import Workspace
from lessonlake.plans.ingest import detail

TOLERANCE = 0.005  # greatest error of a difficulty
ACCURACY = 0.3  # of each linear system; later steps correct what is left
BLOCK_PAIRS = 1_000_000  # pairs of a learner and a question in one block

PACKED = "block int, questions array<bigint>, places binary, starts binary, answers binary, wrong binary"
SUMS = "number bigint, surplus double, weight double, reach double, pull double"


def answer_graph(answers: DataFrame) -> DataFrame:
    """(learner, node, answers, wrong): each question ``node`` that a learner answered, with the counts of
    ``answers`` (userid, questionid, question_answer, dn)."""
    pairs = answers.groupBy("userid", "questionid", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("question_answer") == 0).alias("wrong"))

    def node(question: bool, key: str):
        return F.struct(F.lit(question).alias("question"), F.col(key).alias("id"), "dn")

    return pairs.select(node(False, "userid").alias("learner"), node(True, "questionid").alias("node"), "answers", "wrong")


def _pack(pairs: pa.Table) -> pa.Table:
    """One block as a single row: its pairs learner by learner, questions by their place in a sorted list."""
    tenant = pairs["dn"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    learner = pairs["id"].to_numpy()
    order = np.lexsort((learner, tenant))
    learner, tenant = learner[order], tenant[order]
    starts = np.flatnonzero(np.r_[True, (learner[1:] != learner[:-1]) | (tenant[1:] != tenant[:-1])])
    questions, places = np.unique(pairs["number"].to_numpy()[order], return_inverse=True)
    columns = [places.astype("int32"), starts, pairs["answers"].to_numpy()[order], pairs["wrong"].to_numpy()[order]]
    return pa.table([pairs["block"][:1].cast(pa.int32()), pa.array([questions], pa.list_(pa.int64())),
                     *[pa.array([column.tobytes()], pa.binary()) for column in columns]],
                    names=["block", "questions", "places", "starts", "answers", "wrong"])


def _respond(block: pa.Table, sent: pa.Table) -> pa.Table:
    """Sums per question of one block, its learners having their best abilities for the difficulties ``sent``."""
    places, starts, answers, wrong = (np.frombuffer(block[name][0].as_buffer(), kind) for name, kind in (
        ("places", "int32"), ("starts", "int64"), ("answers", "int64"), ("wrong", "int64")))
    order = np.argsort(sent["number"].to_numpy())
    number, value, direction = (sent[name].to_numpy()[order] for name in ("number", "value", "direction"))
    difficulty, sizes = value[places], np.diff(np.r_[starts, len(places)])
    ability, step = np.zeros(len(starts)), np.ones(1)
    while np.abs(step).max() > 1e-9:
        chance = 1 / (1 + np.exp(np.repeat(ability, sizes) - difficulty))  # of a wrong answer
        weight = answers * chance * (1 - chance)
        curvature = 1 + np.add.reduceat(weight, starts)
        step = (np.add.reduceat(answers * chance - wrong, starts) - ability) / curvature
        step = np.sign(step) * np.log1p(np.abs(step))
        ability += step
    share = weight / np.repeat(curvature, sizes)
    moved = np.repeat(np.add.reduceat(weight * direction[places], starts), sizes)
    sums = [np.bincount(places, part, len(number)) for part in (wrong - answers * chance, weight, share, share * moved)]
    return pa.table([number, *sums], names=["number", "surplus", "weight", "reach", "pull"])


def _pass(blocks: DataFrame, questions: DataFrame) -> DataFrame:
    """Sums over all blocks per question of ``questions`` (number, blocks, value, direction)."""
    sent = questions.select(F.explode("blocks").alias("block"), "number", "value", "direction")
    sums = blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(_respond, SUMS)
    return sums.groupBy("number").agg(*[F.sum(name).alias(name) for name in ("surplus", "weight", "reach", "pull")])


def fit_values(edges: DataFrame, workspace: Workspace, tolerance: float = TOLERANCE) -> DataFrame:
    """(node, value): the difficulty of every question of ``edges``, each within ``tolerance`` of the maximum."""
    nodes = workspace.store(edges.groupBy("node").agg(F.sum("answers").alias("answers"), F.sum("wrong").alias("wrong"),
                                                      F.count(F.lit(1)).alias("pairs"))
                            .withColumn("number", F.monotonically_increasing_id()), "nodes")
    pairs = nodes.agg(F.sum("pairs")).first()[0] or 0
    count = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / BLOCK_PAIRS))
    blocks = workspace.store(
        edges.select("learner", "node", "answers", "wrong").join(nodes.select("node", "number"), "node")
        .select(F.pmod(F.xxhash64("learner"), F.lit(count)).cast("int").alias("block"), "learner.id", "learner.dn", "number",
                "answers", "wrong")
        .groupBy("block").applyInArrow(_pack, PACKED), "blocks")
    places = blocks.select("block", F.explode("questions").alias("number")).groupBy("number").agg(
        F.collect_list("block").alias("blocks"))
    # The search starts at the log odds of a wrong answer.
    values = workspace.store(nodes.join(places, "number").select(
        "number", "node", "blocks", F.log((F.col("wrong") + 1) / (F.col("answers") - F.col("wrong") + 1)).alias("value")), "values")
    blocks, number = blocks.drop("questions"), 0
    while True:
        number += 1
        slopes = workspace.store(
            values.join(_pass(blocks, values.withColumn("direction", F.lit(0.0))), "number").select(
                "number", "node", "blocks", "value", (F.col("surplus") - F.col("value")).alias("gradient"),
                (F.col("weight") + 1).alias("curvature"), (F.col("reach") + 1).alias("reach")), f"slopes-{number}")
        greatest = slopes.agg(F.max(F.abs("gradient") / F.col("reach"))).first()[0]
        if greatest is None or greatest <= tolerance:
            return slopes.select("node", "value")
        values = _newton_step(blocks, slopes, workspace, number)


def _newton_step(blocks: DataFrame, slopes: DataFrame, workspace: Workspace, number: int) -> DataFrame:
    """(number, node, blocks, value) after one step: conjugate gradients, each product one pass and one stored table."""
    kept = ["number", "node", "blocks", "value", "curvature"]
    state = slopes.select(*kept, F.lit(0.0).alias("step"), F.col("gradient").alias("left"),
                          (F.col("gradient") / F.col("curvature")).alias("direction"))
    size = start = slopes.agg(F.sum(F.col("gradient") ** 2 / F.col("curvature"))).first()[0]
    product = 0
    while size > ACCURACY ** 2 * start:
        product += 1
        table = workspace.store(
            state.join(_pass(blocks, state).select("number", "pull"), "number")
            .withColumn("image", F.col("curvature") * F.col("direction") - F.col("pull")).drop("pull"), f"product-{number}-{product}")
        workspace.drop(f"product-{number}-{product - 1}")
        along, mixed, square = table.agg(
            F.sum(F.col("direction") * F.col("image")), F.sum(F.col("left") * F.col("image") / F.col("curvature")),
            F.sum(F.col("image") ** 2 / F.col("curvature"))).first()
        length = size / along
        before, size = size, max(0.0, size - 2 * length * mixed + length ** 2 * square)
        left = F.col("left") - length * F.col("image")
        state = table.select(
            *kept, (F.col("step") + length * F.col("direction")).alias("step"), left.alias("left"),
            (left / F.col("curvature") + size / before * F.col("direction")).alias("direction"))
    spread = state.agg(F.greatest(F.max("step"), F.lit(0.0)) - F.least(F.min("step"), F.lit(0.0))).first()[0]
    scale = math.log1p(spread) / spread if spread else 1.0
    return state.select("number", "node", "blocks", (F.col("value") + scale * F.col("step")).alias("value"))


def question_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per question and tenant: answers, wrong ones, and the chance that a learner of average ability answers wrongly.

    Answers of all days count, repeated rows too. Those without a learner, a question, a tenant
    or a plain right or wrong are left out.
    """
    workspace = Workspace(spark, "question-difficulty")
    answers = detail(spark, root, "qz_member_paper_question").where(
        "question_answer in (0, 1) and userid != 0 and questionid != 0 and dn is not null")
    edges = workspace.store(answer_graph(answers), "edges")
    counts = edges.groupBy("node").agg(F.sum("answers").alias("answers"), F.sum("wrong").alias("wrong"))
    return counts.join(fit_values(edges, workspace), "node").select(
        F.col("node.id").alias("questionid"), "answers", "wrong", (1 / (1 + F.exp(-F.col("value")))).alias("difficulty_rate"),
        F.col("node.dn").alias("dn"))
