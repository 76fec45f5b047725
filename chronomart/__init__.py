"""A Spark SCD Type 2 sales warehouse: extraction, staging, dimension and fact loads, audits and reports."""
