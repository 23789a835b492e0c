"""Structured Streaming jobs that keep tables current as extract files arrive.

Rows may be out of order, duplicated or arbitrarily late, so no watermark could safely expire
state. The jobs therefore keep no state in Spark: each micro-batch is compared with the stored
tables, which also makes replaying a batch after a failure idempotent.
"""
