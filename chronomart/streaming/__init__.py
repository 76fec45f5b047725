"""Structured Streaming jobs that load the warehouse from the landing zone.

Changes can arrive arbitrarily late and a batch can be heavily skewed toward one key, so these jobs
keep their state in published tables instead of watermarked per-key state stores.
"""
