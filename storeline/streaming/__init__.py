"""Structured Streaming versions of the log-driven jobs.

Logs are read with ``readStream`` from a folder of Parquet files, and every
micro-batch is judged in ``foreachBatch`` by the batch jobs.  Where a verdict
depends on earlier requests (an order's lifecycle, an email's account), the
landed requests of the batch's orders or emails are replayed with it, so late
rows count in their place.  Outputs are keyed by micro-batch or by seq, so
rows delivered again, or a batch repeated after a restart, add nothing.
"""
