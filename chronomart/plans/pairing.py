"""Match order lines to order headers that may arrive on different load dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, isnull, struct, to_date, when

from chronomart.model import LINES, ORDERS
from chronomart.operators.rows import union_by_name
from chronomart.operators.skew import has_hot_key, skew_join
from chronomart.sources.published import Layout, semi_join_keys
from chronomart.sources.scratch import materialize, scratch_folder
from chronomart.sources.warehouse import Warehouse

PAIR_SCHEMA = {
    "order_id": "bigint",
    "product_id": "bigint",
    "header_on": "string",
    "line_on": "string",
    "paired_on": "string",
    "wait_days": "int",
    "status": "string",
}


def pair_arrivals(
    existing_pairs: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Merge newly staged rows with `existing_pairs`, returning one row per line and per header without lines.

    Headers and lines are deduplicated to their earliest load date.
    """

    def union_arrivals(
        staged_df: DataFrame, keys: Sequence[str], date_col: str
    ) -> DataFrame:
        existing_arrivals = existing_pairs.filter(f"{date_col} is not null").select(
            *keys, date_col
        )
        return union_by_name(
            [existing_arrivals, staged_df.selectExpr(*keys, f"load_date as {date_col}")]
        )

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        *keys, date_col = df.columns
        return df.groupBy(*keys).agg(F.min(to_date(date_col)).alias(date_col))

    headers = get_first_arrivals(union_arrivals(orders, ORDERS.key, "header_on"))
    line_arrivals = union_arrivals(lines, LINES.key, "line_on")
    if has_hot_key(line_arrivals, "order_id"):
        # Spark can split a skewed key in a left join, but not in a full outer join.
        unmatched_headers = headers.join(
            line_arrivals.select("order_id").distinct(), "order_id", "left_anti"
        )
        pairs = union_by_name(
            [
                skew_join(
                    get_first_arrivals(line_arrivals), headers, "order_id", "left"
                ),
                unmatched_headers,
            ]
        )
    else:
        # min(struct) uses the sort that the join already requires; min(date) would build two hash tables.
        first_load_date = F.min(struct(to_date("line_on").alias("day")))["day"].alias(
            "line_on"
        )
        pairs = (
            line_arrivals.repartition("order_id")
            .groupBy(*LINES.key)
            .agg(first_load_date)
            .join(headers, "order_id", "full")
        )

    line_delay = datediff("line_on", "header_on")
    status = (
        when(isnull("header_on"), "awaiting_header")
        .when(isnull("line_on"), "awaiting_lines")
        .when(line_delay > 0, "line_late")
        .when(line_delay < 0, "header_late")
        .otherwise("same_day")
    )
    paired_on = when(line_delay.isNotNull(), greatest("header_on", "line_on"))
    return pairs.withColumns(
        {"paired_on": paired_on, "wait_days": F.abs(line_delay), "status": status}
    ).select(*(col(name).cast(dtype) for name, dtype in PAIR_SCHEMA.items()))


class LinePairingLoader:
    """Maintains the table of paired and pending order lines. Pending rows never expire."""

    def __init__(self, warehouse: Warehouse):
        schema = {**PAIR_SCHEMA, "is_pending": "boolean"}
        layout = Layout(
            {"is_pending": "is_pending", **Layout.by_id_range("order_id").levels}
        )
        self.table = warehouse.table("line_pairing", schema, layout)

    def read(self) -> DataFrame:
        return self.table.read().drop("is_pending")

    def pending(self) -> DataFrame:
        """Return the unmatched rows carried over to the next run, which are stored in a separate partition."""
        return self.table.read().filter("is_pending").drop("is_pending")

    def pair(self, orders: DataFrame, lines: DataFrame) -> None:
        """Match a staged batch against stored rows and upsert the result, processing only orders in the batch."""
        with scratch_folder(self.table.spark) as scratch:
            batch_order_ids = materialize(
                union_by_name(
                    [orders.select("order_id"), lines.select("order_id")]
                ).distinct(),
                scratch,
            )
            existing_pairs = materialize(
                semi_join_keys(self.read(), batch_order_ids), scratch
            )
            pairs = pair_arrivals(existing_pairs, orders, lines)
            self.table.upsert(
                pairs.withColumn("is_pending", isnull("paired_on")),
                ["order_id"],
                batch_order_ids,
            )
