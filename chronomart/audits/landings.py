"""Audits of landed extracts: load timing and duplicate, late or missing data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    countDistinct,
    datediff,
    expr,
    greatest,
    least,
    length,
    lit,
    to_date,
    when,
    xxhash64,
)

from chronomart.defaults import FIRST_LOAD
from chronomart.functions.money import count_sum
from chronomart.functions.text import normalize_text
from chronomart.functions.times import explode_date_range, utc_date
from chronomart.model import (
    CUSTOMERS,
    DIMENSIONS,
    SOURCE_TABLES,
    LINES,
    ORDERS,
    PRODUCTS,
    Dimension,
    SourceTable,
)
from chronomart.operators.rows import (
    union_table_reports,
    primary_key_columns,
    union_by_name,
)
from chronomart.session import create_literal_df
from chronomart.sources.dataset import Dataset
from chronomart.sources.published import semi_join_keys
from chronomart.sources.scratch import materialize

# Source foreign keys as (name, child, parent). The child references the parent's ID column.
FOREIGN_KEYS = (
    ("order_customer", ORDERS, CUSTOMERS),
    ("line_order", LINES, ORDERS),
    ("line_product", LINES, PRODUCTS),
)


def _count_row_copies(staged: DataFrame) -> DataFrame:
    return staged.groupBy(*staged.columns).agg(count("*").alias("copies"))


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's high-water mark after every load, and the rows that landed behind the last one."""
    dataset = Dataset(spark, data_dir)
    batch_keys = ["table_name", "load_date"]
    check_values = union_table_reports(
        lambda table: dataset.staged(table).selectExpr(
            "load_date", f"{table.check_column} as value"
        )
    )
    prior_loads = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        check_values.groupBy(*batch_keys)
        .agg(F.max("value").alias("batch_max"))
        .withColumn(
            "previous_mark", greatest(lit(0), F.max("batch_max").over(prior_loads))
        )
        .withColumn("mark", greatest("previous_mark", "batch_max"))
    )
    # Safe to broadcast: there are at most four watermarks per day, regardless of table size.
    return (
        check_values.join(broadcast(watermarks), batch_keys)
        .groupBy(*watermarks.columns)
        .agg(
            count("*").alias("row_count"),
            expr("count_if(value <= previous_mark) as rows_behind"),
            expr("count_if(value is null) as rows_unchecked"),
        )
    )


def load_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts per table, exact duplicates, and whether all four tables landed."""
    dataset = Dataset(spark, data_dir)
    count_columns = dict(
        zip(SOURCE_TABLES, ["customer_rows", "product_rows", "order_rows", "line_rows"])
    )
    metrics = [*count_columns.values(), "repeated_rows"]
    daily_counts = materialize(
        union_by_name(
            _count_row_copies(dataset.staged(table)).selectExpr(
                "load_date", f"copies as {name}", "copies - 1 as repeated_rows"
            )
            for table, name in count_columns.items()
        )
        .groupBy("load_date")
        .agg(*(count_sum(name).alias(name) for name in metrics))
    )
    start_date, end_date = daily_counts.agg(
        F.min("load_date"), F.max("load_date")
    ).first()
    date_spine = spark.range(1).select(
        explode_date_range(start_date, end_date).alias("day")
    )
    calendar = (
        date_spine.selectExpr("string(day) as load_date")
        .join(daily_counts, "load_date", "left")
        .fillna(0)
    )
    status = (
        when(greatest(*count_columns.values()) == 0, "missing")
        .when(least(*count_columns.values()) > 0, "complete")
        .otherwise("partial")
    )
    return calendar.withColumn("status", status)


def arrival_delay_profile(
    spark: SparkSession, data_dir: str, after: str = FIRST_LOAD
) -> DataFrame:
    """Profile the arrival delay in days of changes and orders that first landed later than `after`."""
    dataset = Dataset(spark, data_dir)

    def compute_delays(table: SourceTable) -> DataFrame:
        time_column = table.check_column
        events = (
            dataset.staged(table)
            .filter(f"{time_column} is not null")
            .groupBy(table.id_column, time_column)
        )
        arrivals = events.agg(F.min(to_date("load_date")).alias("arrived"))
        delay = datediff("arrived", utc_date(time_column)).alias("delay_days")
        return arrivals.filter(col("arrived") > after).select(delay)

    delays = union_table_reports(
        compute_delays, [table for table in SOURCE_TABLES if table.checks_time]
    )
    counts = delays.groupBy(*delays.columns).agg(count("*").alias("event_count"))
    window = Window.partitionBy("table_name")
    total = F.sum("event_count")
    return counts.withColumn(
        "cumulative_share",
        total.over(window.orderBy("delay_days")) / total.over(window),
    )


def find_duplicate_keys(staged: DataFrame, table: SourceTable) -> DataFrame:
    """Return keys duplicated within a load date. If `variants` is 1, the rows are exact duplicates.

    Counting key hashes first filters out most rows, so only candidate duplicates are compared in full.
    """
    hashed = staged.withColumn("_hash", xxhash64("load_date", *table.key))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    by_key = _count_row_copies(
        semi_join_keys(hashed, duplicate_hashes).drop("_hash")
    ).groupBy("load_date", *primary_key_columns(table))
    return by_key.agg(
        count_sum("copies").alias("copies"), count("*").alias("variants")
    ).filter("copies > 1")


def staging_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source primary keys that occur more than once within a landed batch."""
    dataset = Dataset(spark, data_dir)
    return union_table_reports(
        lambda table: find_duplicate_keys(dataset.staged(table), table)
    )


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Return the `join_key` values whose parent row is missing or landed after its first child row."""
    parent_id = col(join_key).alias("parent_id")
    load_date = to_date("load_date")
    child_counts = (
        children.filter(f"{join_key} is not null")
        .groupBy(parent_id, load_date.alias("day"))
        .count()
    )
    parent_arrivals = parents.groupBy(parent_id).agg(
        F.min(load_date).alias("parent_day")
    )
    return (
        child_counts.join(parent_arrivals, "parent_id", "left")
        .filter("parent_day is null or day < parent_day")
        .groupBy("parent_id", "parent_day")
        .agg(F.min("day").alias("child_day"), count_sum("count").alias("orphan_rows"))
        .selectExpr(
            "parent_id",
            "if(parent_day is null, 'missing', 'late') as status",
            "string(child_day) as child_on",
            "string(parent_day) as parent_on",
            "orphan_rows",
        )
    )


def staging_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and late-arriving parent rows for the source's three foreign keys."""
    read_staged = Dataset(spark, data_dir).staged
    return union_by_name(
        find_orphan_keys(
            read_staged(child), read_staged(parent), parent.id_column
        ).select(lit(name).alias("relation"), "*")
        for name, child, parent in FOREIGN_KEYS
    )


def dimension_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile text attributes for nulls, blanks, padding and spelling variants that cause redundant versions."""
    dataset = Dataset(spark, data_dir)
    group_keys = ["table_name", "column_name"]

    def unpivot_text_columns(dimension: Dimension) -> DataFrame:
        table = dimension.feed
        text_columns = [
            name
            for name in dimension.attributes
            if table.landed_schema[name] == "string"
        ]
        values = dataset.staged(table).unpivot(
            [lit(1).alias("rows")], text_columns, "column_name", "value"
        )
        # Zero-count placeholder rows keep every column in the report even if its table is empty.
        placeholders = create_literal_df(
            spark,
            [(name, 0) for name in text_columns],
            {"column_name": "string", "rows": "int"},
        )
        return union_by_name([values, placeholders]).withColumn(
            "table_name", lit(table.name)
        )

    value_counts = (
        union_by_name(map(unpivot_text_columns, DIMENSIONS))
        .groupBy(*group_keys, "value")
        .agg(F.sum("rows").alias("rows"))
    )
    conditions = {
        "row_count": "true",
        "null_rows": "value is null",
        "blank_rows": "trim(value) = ''",
        "padded_rows": "trim(value) not in ('', value)",
    }
    return value_counts.groupBy(*group_keys).agg(
        *(
            count_sum(expr(f"if({condition}, rows, 0)")).alias(name)
            for name, condition in conditions.items()
        ),
        count("value").alias("distinct_values"),
        countDistinct(normalize_text("value")).alias("distinct_folded"),
        F.max(length("value")).alias("max_length"),
    )
