"""Brute-force DuckDB reference SQL that the tests use to verify the exact corpus queries."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

EXACT_DUPLICATE_DOCUMENTS = (_SQL_DIR / "exact_duplicate_documents.sql").read_text()
NEAR_DUPLICATE_DOCUMENTS = (_SQL_DIR / "near_duplicate_documents.sql").read_text()
NEAR_DUPLICATE_VECTORS = (_SQL_DIR / "near_duplicate_vectors.sql").read_text()
