"""End-to-end job runners that operate on a dataset directory.

Each runner takes `(spark, data_dir)`, creates a new warehouse under `spark.checkpoint.dir`, sets
up the job's initial state, runs the job, and returns the result read back from storage. Use them
to test a job on real data or to simulate failures outside production.
Runners that land rows also register their staging tables in a new database in the session catalog.
"""
