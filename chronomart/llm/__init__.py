"""Training corpus preparation: scanning, filtering, deduplication, tokenization and archives."""
