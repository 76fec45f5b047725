"""Normalize free-text values into grouping labels. Stored attributes are never modified."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, lit, lower, trim, when

UNKNOWN = "unknown"
# Placeholder for a rolled-up column. Labels are lowercase, so they cannot collide with it.
ALL = "ALL"
# Membership tiers from lowest to highest.
TIERS = ("basic", "premium", "platinum")


def normalize_text(text_col: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text_col))


def label(text_col: Column | str) -> Column:
    """Normalize a tier or category, returning 'unknown' if it is null or blank."""
    return when(trim(text_col) != "", normalize_text(text_col)).otherwise(UNKNOWN)


def tier(alias: str = "tier") -> Column:
    """Return the customer's normalized membership tier."""
    return label("membership_tier").alias(alias)


def category(alias: str = "category") -> Column:
    """Return the product's normalized category."""
    return label("category").alias(alias)


def town(alias: str) -> Column:
    """Extract the normalized town after the last comma of the customer's address, or 'unknown' if missing."""
    return label(
        expr("if(contains(address, ','), substring_index(address, ',', -1), null)")
    ).alias(alias)


def tier_rank(tier_col: str) -> Column:
    """Return the rank of a tier label, starting at 1 for the lowest tier, or 0 if unrecognized."""
    return array_position(lit(list(TIERS)), col(tier_col))
