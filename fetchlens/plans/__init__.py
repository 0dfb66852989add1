"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of input tables."""
