"""Structured Streaming jobs over the order-status feed and the order lines.

Each job reads its source folder as a file stream, keeps its state in the
checkpoint folder it is given, and writes either an append-only landing table
(exactly-once through the file sink) or upserts into a keyed table from
foreachBatch (idempotent per batch number). A stopped job restarted on the
same checkpoint resumes after the last committed batch, so no event is lost
or counted twice.
"""
