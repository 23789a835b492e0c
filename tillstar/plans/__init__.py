"""Predefined queries. Each takes ``(spark, source_dir)`` and returns a DataFrame.

Queries that write data run the real job against a temporary warehouse and read the result back,
so they also serve as a dry run of that job on a given set of extracts.
"""
