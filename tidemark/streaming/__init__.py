"""Structured Streaming jobs over the raw feeds.

Streams read Parquet files as they arrive, keep their progress in a
checkpoint under the shared checkpoint folder, and write either to a file
sink (exactly once through Spark's sink log) or, for upserts, through
``foreachBatch`` into versioned tables whose versions are tagged with the
micro-batch id, so a replayed batch is recognised and skipped.
"""
