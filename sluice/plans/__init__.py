"""Query plans: each reads the event tables from a folder and returns a DataFrame.

Every plan takes ``(spark, folder)`` where ``folder`` holds one Parquet table
per event log.  Reference SQL for DuckDB sits beside a plan wherever the
result can be stated exactly; the test suite compares the two.
"""
