"""End-to-end jobs.  Each ``*_job(spark, folder)`` reads the input tables stored under
``folder`` and returns the job's result DataFrame; the DataFrame-level functions beside
them take and return DataFrames so stages compose without files in between."""
