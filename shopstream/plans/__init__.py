"""Jobs: sources, operators and sinks put together, one function per job.

Batch jobs take ``(spark, data_dir)`` where ``data_dir`` holds the feed's
Parquet tables; stream jobs take the folders they read and write.
"""
