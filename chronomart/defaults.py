"""Default dates for runs, audits and reports."""

# Dates of the initial full load, the latest landed batch and the next extract.
FIRST_LOAD = "2025-03-01"
LATEST_LOAD = "2025-05-31"
NEXT_LOAD = "2025-06-01"

# The last closed year and month, and the month boundaries of the reporting period.
CLOSED_YEAR = "2024"
LAST_CLOSE = "2025-04-30"
MONTH_STARTS = ("2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01")

# Models train only on data before these dates; the rest is held out for evaluation.
SCORING_CUTOFF = "2025-05-01"
FORECAST_START = "2025-05-18"
