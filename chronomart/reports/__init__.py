"""Historical and current-state analysis.

Each report takes `(spark, location)`. The location is either a loaded warehouse or a dataset
directory, in which case the staging tables are read with the same logic as a full rebuild.
"""
