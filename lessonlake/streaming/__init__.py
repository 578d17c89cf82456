"""Stream jobs: registrations, quiz mastery and the page funnel.

Each job's logic is a set of DataFrame -> DataFrame functions that work on a
batch table and on a streaming source alike; the registered batch queries use
them over whole topic tables, and the ``*_stream_job`` functions run them as
checkpointed Structured Streaming queries.
"""
