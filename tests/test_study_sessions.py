"""Study sessions against a plain walk over each learner's answers, in any order of arrival."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from lessonlake import sources
from lessonlake.sources import TOPIC_SCHEMA
from lessonlake.streaming.messages import quiz_events
from lessonlake.streaming.sessions import study_session_stream_job


def walk(events):
    """Sessions of (userid, questionid, istrue, time text)."""
    by_user, out = defaultdict(list), []
    for user, question, right, text in events:
        try:
            by_user[user].append((dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), question, right))
        except (TypeError, ValueError):
            pass
    for user, answers in by_user.items():
        session = []
        for answer in sorted(answers) + [None]:
            if session and (answer is None or (answer[0] - session[-1][0]).total_seconds() >= 1800):
                out.append((user, session[0][0], session[-1][0], len(session), sum(r == "1" for _, _, r in session),
                            len({q for _, q, _ in session})))
                session = []
            session.append(answer)
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_late_answers_join_sessions_across_batches_and_restarts(spark, tmp_path):
    """Made-up answers, one file and batch at a time, with a stop between them."""
    rng = random.Random(5)
    start = dt.datetime(2023, 6, 5, 10)
    events = [(1, 7, "1", "2023-06-05 10:00:00"), (1, 7, "0", "2023-06-05 10:29:59"), (1, 8, "1", "2023-06-05 10:59:59"),
              (2, 1, "1", "2023-06-05 09:00:00"), (2, 1, "1", "2023-06-05 09:50:00"), (2, 2, "1", "never")]
    events += [(rng.randrange(3, 6), rng.randrange(9), rng.choice("01"), str(start + dt.timedelta(seconds=rng.randrange(90_000))))
               for _ in range(200)]
    late = [(2, 3, "0", "2023-06-05 09:25:00")]
    rng.shuffle(events)
    topic, seen = tmp_path / "topic", []
    for number, part in enumerate([events[:60], events[60:], late]):
        rows = [(0, 1000 * number + i, start, f"{u}\t1\t1\t{q}\t{r}\t{t}") for i, (u, q, r, t) in enumerate(part)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(2).write.mode("append").parquet(str(topic))
        seen += part
        result = found(study_session_stream_job(spark, "", sink=str(tmp_path / "sink"), source=str(topic),
                                                checkpoint=str(tmp_path / "progress"), max_files_per_trigger=1))
        assert result == walk(seen)
    assert [r[3:] for r in result if r[0] == 1] == [(2, 1, 1), (1, 1, 1)] and len([r for r in result if r[0] == 2]) == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sessions_of_a_captured_topic(spark, tmp_path, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    events = quiz_events(sources.read_topic(spark, root, "qz_log_topic")).select("userid", "questionid", "istrue", "event_time")
    result = study_session_stream_job(spark, root, sink=str(tmp_path / "sink"), checkpoint=str(tmp_path / "progress"))
    assert found(result) == walk(map(tuple, events.collect()))
