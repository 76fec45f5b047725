"""Maintain aggregate tables incrementally by applying deltas instead of recomputing totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from chronomart.functions.money import AMOUNT, line_amount
from chronomart.functions.times import utc_date
from chronomart.model import LINES, ORDERS
from chronomart.operators.facts import latest_orders, build_order_lines
from chronomart.operators.rows import union_by_name
from chronomart.sources.dataset import Staging
from chronomart.sources.published import Layout, PublishedTable
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.warehouse import Warehouse


def apply_aggregate_deltas(
    table: PublishedTable,
    group_cols: Sequence[str],
    added_df: DataFrame,
    retracted_df: DataFrame,
    scratch: str | None = None,
    **notes,
) -> DataFrame:
    """Add `added_df` to an aggregate table, subtract `retracted_df`, and return the changed groups.

    Every column outside `group_cols` is an additive measure. The first is a row count, and a group
    is deleted when it reaches 0. The result has each measure as `old_<name>` and `new_<name>`.
    """
    measures = {
        name: dtype for name, dtype in table.schema.items() if name not in group_cols
    }
    negated_df = retracted_df.selectExpr(
        *group_cols, *(f"-{name} as {name}" for name in measures)
    )
    deltas = (
        union_by_name([added_df.select(*group_cols, *measures), negated_df])
        .groupBy(*group_cols)
        .agg(*(expr(f"zeroifnull(sum({name})) as _{name}") for name in measures))
        .filter(" or ".join(f"_{name} != 0" for name in measures))
    )
    measure_exprs = []
    for name, dtype in measures.items():
        measure_exprs.append(f"cast(zeroifnull({name}) as {dtype}) as old_{name}")
        measure_exprs.append(
            f"cast(zeroifnull({name}) + _{name} as {dtype}) as new_{name}"
        )
    joined_df = deltas.join(table.read(), list(group_cols), "left")
    changed_groups = materialize(
        joined_df.selectExpr(*group_cols, *measure_exprs), scratch
    )

    non_empty_groups = changed_groups.filter(f"new_{next(iter(measures))} > 0")
    updates = non_empty_groups.selectExpr(
        *group_cols, *(f"new_{name} as {name}" for name in measures)
    )
    table.upsert(updates, group_cols, replacing=changed_groups, **notes)
    return changed_groups


def _get_line_contributions(
    orders: DataFrame, lines: DataFrame, through: str
) -> DataFrame:
    """Return each line's contribution to the summary, using rows staged on or before `through`."""
    in_load_range = col("load_date") <= through
    headers = latest_orders(orders.filter(in_load_range)).filter(
        "order_date is not null"
    )
    return build_order_lines(lines.filter(in_load_range), headers).select(
        utc_date("order_date").alias("order_day"),
        "product_id",
        lit(1).alias("lines"),
        col("quantity").cast("bigint").alias("units"),
        line_amount().alias("revenue"),
    )


class DailySalesSummary:
    """Maintains line counts, units and revenue per order day and product."""

    CELL = ("order_day", "product_id")
    SUMS = {"lines": "bigint", "units": "bigint", "revenue": AMOUNT}

    def __init__(self, warehouse: Warehouse):
        schema = {"order_day": "date", "product_id": "bigint", **self.SUMS}
        self.table = warehouse.table(
            "daily_sales", schema, Layout({"order_month": "trunc(order_day, 'month')"})
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self, staging: Staging, through: str) -> None:
        """Rebuild the summary from rows staged on or before `through`."""
        lines = _get_line_contributions(
            staging.staged(ORDERS), staging.staged(LINES), through
        )
        agg_exprs = (zeroifnull(F.sum(name)).alias(name) for name in self.SUMS)
        self.table.replace(lines.groupBy(*self.CELL).agg(*agg_exprs), through=through)

    def refresh(self, staging: Staging) -> DataFrame:
        """Apply rows staged after the stored watermark and return the changed groups.

        Only orders referenced by the new rows are processed: their previous contributions are
        retracted and their current contributions are added. The watermark advances in the
        same commit, so no load date is counted twice.
        """
        watermark = self.table.state().notes.get("through", "")
        is_new = col("load_date") > watermark
        staged_dfs = [staging.staged(table) for table in (ORDERS, LINES)]
        arrivals = union_by_name(
            df.filter(is_new).select("order_id", "load_date") for df in staged_dfs
        )
        new_watermark = arrivals.agg(F.max("load_date")).first()[0] or watermark

        with scratch_folder(self.table.spark) as scratch:
            affected_order_ids = materialize(
                arrivals.select("order_id").distinct(), scratch
            )
            affected_dfs = [
                materialize(
                    df.join(affected_order_ids, "order_id", "left_semi"), scratch
                )
                for df in staged_dfs
            ]
            added_df, retracted_df = (
                _get_line_contributions(*affected_dfs, cutoff)
                for cutoff in (new_watermark, watermark)
            )
            return apply_aggregate_deltas(
                self.table, self.CELL, added_df, retracted_df, through=new_watermark
            )
