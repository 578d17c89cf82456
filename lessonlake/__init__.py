"""lessonlake: a Spark-native warehouse and streaming toolkit for online-course data.

Raw JSON-line logs and topic messages go in; typed detail tables, wide tables, a
payment history, daily reports and streaming aggregates come out. Everything is
expressed with DataFrames and built-in Spark functions so Catalyst can prune,
push down and pick join strategies.

Subpackages:

- ``sources``: readers for raw logs, dimension dumps, topics and IP ranges.
- ``functions``: column expressions (JSON-line validation, typed extraction,
  masking, code decoding, exact rounding, IPv4 arithmetic).
- ``operators``: reusable DataFrame operators (size-checked broadcast, hot-key
  salted join, IP range lookup, slowly changing history, table writes).
- ``plans``: the detail loads, the member, quiz and course-sales plans, the
  quarantine reports and the layered warehouse with its daily jobs.
- ``streaming``: registration, quiz-mastery and page-funnel streams, with
  per-batch idempotent serving tables.

Run jobs with ``python -m lessonlake <job> --root <raw folder> [--dt yyyyMMdd]``.
"""

__version__ = "0.1.0"
