"""The named jobs. Each public job is a function of (spark, folder) that reads
the input tables from ``folder`` and returns a DataFrame; jobs that write
tables put them below the shared folder of the session (spark.checkpoint.dir).
"""
