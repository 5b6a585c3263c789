"""Jobs: functions of (spark, data folder) that read the raw tables and run operators."""
