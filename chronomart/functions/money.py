"""Exact monetary arithmetic: staged floats are rounded to whole cents, then summed as decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

AMOUNT = "decimal(28,2)"


def round_to_cents(amount_col: str) -> Column:
    """Round a float column half-up to cents, as decimal(12,2).

    A float times 100 is exact in a double, which avoids the per-row string conversion of a
    direct cast to decimal.
    """
    cents_expr = (
        f"bigint(signum({amount_col})) * floor(abs(double({amount_col})) * 100 + 0.5D)"
    )
    return expr(f"cast(cast({cents_expr} as decimal(12,0)) * 0.01 as decimal(12,2))")


def line_amount(price_col: str = "unit_price") -> Column:
    """Multiply `quantity` by a staged price, returning null if either is null."""
    return (col("quantity") * round_to_cents(price_col)).cast(AMOUNT)


def money_sum(amount_col: Column | str) -> Column:
    """Sum decimal amounts, treating nulls as 0."""
    return zeroifnull(F.sum(amount_col)).cast(AMOUNT)


def count_sum(count_col: Column | str) -> Column:
    """Sum integer counts, treating nulls as 0."""
    return zeroifnull(F.sum(count_col))


def units_and_revenue() -> list[Column]:
    """Return the `units` and `revenue` aggregate expressions for staged order lines."""
    return [
        count_sum("quantity").alias("units"),
        money_sum(line_amount()).alias("revenue"),
    ]
