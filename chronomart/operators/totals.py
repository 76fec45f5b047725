"""Recompute order totals from order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from chronomart.functions.money import AMOUNT


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute each source order's `total_amount` from its lines, keeping the original as `old_total`.

    Lines with a null quantity or unit price are excluded from the sum. An order with no lines keeps
    its stored total.
    """
    order_totals = lines.groupBy("order_id").agg(
        expr("sum(quantity * unit_price) as _sum"), expr("count(*) as _lines")
    )
    new_total = expr("if(_lines is null, total_amount, _sum)").cast(AMOUNT)
    return orders.join(order_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        col("total_amount").alias("old_total"),
        new_total.alias("total_amount"),
        zeroifnull("_lines").alias("line_count"),
        (~new_total.eqNullSafe(col("total_amount"))).alias("changed"),
    )
