"""Question difficulty against a direct solver, member identity against a plain walk over shared details."""

import os
from collections import Counter

import numpy as np
import pytest

from lessonlake.plans import difficulty, identity
from lessonlake.plans.ingest import detail


def solve(answers):
    """Difficulty rate per (questionid, dn) from (userid, questionid, right, dn), by Newton's method on full matrices."""
    learners = {k: i for i, k in enumerate(sorted({(u, dn) for u, _, _, dn in answers}))}
    questions = {k: i + len(learners) for i, k in enumerate(sorted({(q, dn) for _, q, _, dn in answers}))}
    a = np.array([learners[u, dn] for u, _, _, dn in answers])
    b = np.array([questions[q, dn] for _, q, _, dn in answers])
    right, x = np.array([r for _, _, r, _ in answers], float), np.zeros(len(learners) + len(questions))
    for _ in range(100):
        p = 1 / (1 + np.exp(x[b] - x[a]))
        gradient = np.bincount(a, right - p, len(x)) - np.bincount(b, right - p, len(x)) - x
        curvature = np.eye(len(x))
        for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
            np.add.at(curvature, (i, j), sign * p * (1 - p))
        step = np.linalg.solve(curvature, gradient)
        x += step / max(1, np.abs(step).max())
    assert np.abs(step).max() < 1e-9
    return {k: 1 / (1 + np.exp(-x[i])) for k, i in questions.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_question_difficulty_equals_a_direct_solver(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    answers = [(r.userid, r.questionid, r.question_answer, r.dn) for r in detail(spark, root, "qz_member_paper_question").collect()
               if r.question_answer in (0, 1) and r.userid and r.questionid and r.dn is not None]
    found = {(r.questionid, r.dn): r for r in difficulty.question_difficulty(spark, root).collect()}
    expected = solve(answers)
    assert found.keys() == expected.keys()
    counts = Counter((q, dn) for _, q, _, dn in answers)
    wrong = Counter((q, dn) for _, q, r, dn in answers if r == 0)
    for key, row in found.items():
        assert (row.answers, row.wrong) == (counts[key], wrong[key])
        assert row.difficulty_rate == pytest.approx(expected[key], rel=0.01)


def test_difficulty_with_one_sided_answers(spark):
    """Questions that everyone or no one answers rightly, and a learner far stronger than the rest (made up)."""
    answers = [(1, 1, 1, "a")] * 500 + [(2, 2, 0, "a")] * 500 + [(1, 2, 1, "a"), (2, 3, 0, "a"), (3, 3, 1, "b")]
    workspace = difficulty.Workspace(spark, "test-difficulty")
    edges = difficulty.answer_graph(spark.createDataFrame(answers, "userid long, questionid long, question_answer int, dn string"))
    found = {(r.node.id, r.node.dn): 1 / (1 + np.exp(-r.value)) for r in difficulty.fit_values(edges, workspace).collect()
             if r.node.question}
    assert found == pytest.approx(solve(answers), rel=0.01)
    assert difficulty.fit_values(edges.limit(0), difficulty.Workspace(spark, "test-difficulty")).count() == 0


def test_difficulty_search_stores_questions_only(spark, monkeypatch):
    """Once the answers are packed, no step writes a row per answer or learner (made-up answers, many blocks)."""
    answers = [(u, q, int((u * 7 + q * 3) % 11 > q), "ab"[u % 2]) for u in range(1, 301) for q in range(1, 9) if (u + q) % 3]
    edges = difficulty.answer_graph(spark.createDataFrame(answers, "userid long, questionid long, question_answer int, dn string"))
    stored, store = {}, difficulty.Workspace.store

    def counted(workspace, df, name):
        table = store(workspace, df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(difficulty.Workspace, "store", counted)
    monkeypatch.setattr(difficulty, "BLOCK_PAIRS", 100, raising=False)
    values = difficulty.fit_values(edges, difficulty.Workspace(spark, "test-difficulty"))
    found = {(r.node.id, r.node.dn): 1 / (1 + np.exp(-r.value)) for r in values.collect() if r.node.question}
    assert found == pytest.approx(solve(answers), rel=0.01)
    stored.pop("blocks", None)
    assert max(stored.values()) <= len(found)


def people(rows):
    """(uid, dn) -> (least account, number of accounts), by walking from account to account."""
    by_detail, details = {}, {}
    for uid, dn, *values in rows:
        if not uid or dn is None:
            continue
        mine = details.setdefault((uid, dn), set())
        for kind, value in zip(("email", "phone", "qq"), values):
            value = (value or "").strip()
            if kind == "email":
                value = "".join(c.lower() if "A" <= c <= "Z" else c for c in value)
            if value and (kind != "phone" or len(value) >= 11):
                mine.add((kind, value))
                by_detail.setdefault((kind, value), set()).add((uid, dn))
    out = {}
    for account in details:
        if account not in out:
            seen, todo = {account}, [account]
            while todo:
                new = set().union(*[by_detail[d] for d in details[todo.pop()]]) - seen
                seen |= new
                todo += new
            out |= {member: (min(seen), len(seen)) for member in seen}
    return out


def identified(df):
    rows = df.collect()
    assert len({(r.uid, r.dn) for r in rows}) == len(rows)
    return {(r.uid, r.dn): ((r.person_uid, r.person_dn), r.accounts) for r in rows}


def test_accounts_of_one_person(spark):
    """Made-up contact details: chains, padding, letter case, short phones, equal values of other kinds."""
    chain = [(100 + i, "webA", f"m{i}@x.test", f"1390000{i // 2:04d}", f"q{(i + 1) // 2}") for i in range(40)]
    rows = chain + chain[:3] + [
        (1, "webA", " Ann@x.test", None, None), (1, "webB", "aNN@X.test\t", "123", " "), (2, "webA", None, "123", ""),
        (3, "webA", "13900009999", None, "13900009999"), (4, "webA", None, "13900009999", None), (0, "webA", "ann@x.test", None, None),
        (5, None, "ann@x.test", None, None), (6, "webC", "É@x.test", None, None), (7, "webC", "é@x.test", None, None)]
    rows += [(1000 + i, "webH", "shared@x.test", None, None) for i in range(300)]
    df = spark.createDataFrame(rows, "uid long, dn string, email string, phone string, qq string")
    found = identified(identity.link_accounts(df))
    assert found == people(rows)
    assert found[139, "webA"] == ((100, "webA"), 40) and found[1, "webB"] == ((1, "webA"), 2)
    assert identity.link_accounts(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_member_identity(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spec = identity.SPECS["member"]
    members = identity.parse_lines(identity.raw_lines(spark, root, spec), spec)
    rows = [tuple(r) for r in members.select("uid", "dn", "email", "phone", "qq").collect()]
    assert identified(identity.member_identity(spark, root)) == people(rows)
