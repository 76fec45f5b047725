"""Statistical estimates and ML models built on historical data. Each takes a dataset folder."""
