"""Build fact rows from staged order headers and lines, and resolve their dimension surrogate keys."""

from collections.abc import Callable, Mapping
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    min_by,
    when,
)

from chronomart.functions.money import line_amount
from chronomart.functions.text import UNKNOWN
from chronomart.functions.times import day_number, utc_year
from chronomart.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SCHEMA,
    LINES,
    ORDERS,
    PRODUCT,
    UNKNOWN_KEY,
    Dimension,
)
from chronomart.operators import sieve
from chronomart.operators.history import spans
from chronomart.operators.rows import deduplicate_by_key, union_by_name
from chronomart.operators.skew import mask_partitioning, has_hot_key, skew_join
from chronomart.operators.timeline import SHORT_TIMELINE, Timelines
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize

Histories = Mapping[Dimension, DataFrame]


class UnmatchedPolicy(Enum):
    """How to handle a line whose customer or product has no version at order time."""

    DROP = "drop"
    UNKNOWN_MEMBER = "unknown"
    FIRST_VERSION = "first"


def latest_orders(staged: DataFrame) -> DataFrame:
    """Return the most recently loaded header for each order."""
    return deduplicate_by_key(staged, ORDERS.key, ["load_date"])


def get_latest_keyed_orders(copies: DataFrame, **measures: Column) -> DataFrame:
    """Return each order's latest header if it matched a customer, with `measures` aggregated over all `copies`.

    `copies` must already have been through the customer lookup. Deduplicating after the lookup leaves
    the headers partitioned by order for the join with their lines.
    """
    return deduplicate_by_key(copies, ORDERS.key, ["load_date"], **measures).filter(
        f"{CUSTOMER.fact_key} is not null"
    )


def get_latest_lines(staged: DataFrame, **measures: Column) -> DataFrame:
    """Return the most recently loaded row per order and product, with `measures` aggregated over all copies."""
    return deduplicate_by_key(staged, LINES.key, ["load_date"], **measures)


def _as_headers(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("load_date", "header_on")


def join_order_headers(
    lines: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join lines to their order headers, renaming the header's load date to `header_on`."""
    return skew_join(lines, _as_headers(orders), "order_id", how)


def build_order_lines(
    staged_lines: DataFrame, orders: DataFrame, how: str = "inner", **measures: Column
) -> DataFrame:
    """Deduplicate the lines of a stored table and join them to their order headers.

    Unless `order_id` has a hot key, both steps share a single shuffle of the lines.
    """
    if has_hot_key(staged_lines, "order_id"):
        return join_order_headers(
            get_latest_lines(staged_lines, **measures), orders, how
        )
    lines = get_latest_lines(staged_lines.repartition("order_id"), **measures)
    return lines.join(_as_headers(orders), "order_id", how)


def version_lookup(
    history: DataFrame,
    dimension: Dimension,
    unmatched: UnmatchedPolicy,
    scratch: str | None,
    at: str = "order_date",
    how: str = "inner",
    broadcast: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the surrogate key and effective date of the version valid at `at`.

    Both active and closed versions can match.
    """
    reference_columns = [
        col("surrogate_key").alias(dimension.fact_key),
        col("effective_date").alias(dimension.fact_effective),
    ]
    versions = spans(history, dimension.key, *reference_columns)
    if unmatched is UnmatchedPolicy.FIRST_VERSION:
        first_versions = history.groupBy(dimension.key).agg(
            F.min("effective_date").alias("effective_date"),
            min_by("surrogate_key", "effective_date").alias("surrogate_key"),
        )
        before_first = first_versions.select(
            dimension.key, expr("effective_date as valid_to"), *reference_columns
        )
        versions = union_by_name([versions, before_first])
    if broadcast:
        versions = F.broadcast(versions)
    timelines = Timelines.measured(history, dimension.key, scratch)
    if unmatched is UnmatchedPolicy.UNKNOWN_MEMBER:
        return lambda rows: timelines.look_up(rows, versions, at, "left").fillna(
            {dimension.fact_key: UNKNOWN_KEY}
        )
    return lambda rows: timelines.look_up(rows, versions, at, how)


def as_facts(sales: DataFrame) -> DataFrame:
    """Convert keyed order lines to fact rows, using the later of the line's and header's `load_date`."""
    derived = {
        "order_year": coalesce(utc_year("order_date"), lit(UNKNOWN)),
        "line_amount": line_amount(),
        "load_date": greatest(
            "load_date", "header_on" if "header_on" in sales.columns else "load_date"
        ),
    }
    return sales.withColumns(derived).selectExpr(*FACT_SCHEMA)


def find_hot_products(
    staged_lines: DataFrame, staged_products: DataFrame, scratch: str
) -> DataFrame | None:
    """Return the ids of the products with the most lines per version, capped so their versions can be broadcast.

    Returns None if the catalog is small enough for Spark to broadcast in full, or if no product qualifies.
    """
    if staged_products.count() <= sieve.FEW_KEYS:
        return None
    version_counts = staged_products.groupBy(PRODUCT.key).agg(
        count("*").alias("versions")
    )
    candidates = (
        staged_lines.groupBy(PRODUCT.key).count().join(version_counts, PRODUCT.key)
    )
    candidates = candidates.filter(f"versions <= {SHORT_TIMELINE} and count > versions")
    graded = materialize(
        candidates.withColumn("grade", expr("floor(8 * log2(count / versions))")),
        scratch,
    )
    broadcast_budget, min_grade = sieve.FEW_KEYS, None
    for grade, num_versions in sorted(
        graded.groupBy("grade").sum("versions").collect(), reverse=True
    ):
        if (broadcast_budget := broadcast_budget - num_versions) >= 0:
            min_grade = grade
    return (
        None
        if min_grade is None
        else graded.filter(col("grade") >= min_grade).select(PRODUCT.key)
    )


def build_facts(
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    histories: Histories,
    unmatched: UnmatchedPolicy = UnmatchedPolicy.DROP,
    scratch: str | None = None,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Build one fact per line that has a header, regardless of their load dates.

    Customers are looked up once per order, before the headers are joined to the lines. Lines of the
    products in `hot_keys` (see `find_hot_products`) use a broadcast version lookup, so they shuffle only once.
    """

    def filter_products(rows: DataFrame, is_hot: bool) -> DataFrame:
        how = "left_semi" if is_hot else "left_anti"
        return (
            rows
            if hot_keys is None
            else rows.join(F.broadcast(hot_keys), PRODUCT.key, how).select(
                *rows.columns
            )
        )

    hot_flags = [False] if hot_keys is None else [False, True]
    tasks = [
        partial(
            version_lookup,
            histories[CUSTOMER],
            CUSTOMER,
            unmatched,
            scratch,
            how="left",
        )
    ]
    tasks += [
        partial(
            version_lookup,
            filter_products(histories[PRODUCT], hot),
            PRODUCT,
            unmatched,
            scratch,
            broadcast=hot,
        )
        for hot in hot_flags
    ]
    customer_lookup, *product_lookups = run_concurrently(
        staged_lines.sparkSession, tasks
    )
    orders = get_latest_keyed_orders(customer_lookup(staged_orders))
    lines = (
        build_order_lines(filter_products(staged_lines, hot), orders)
        for hot in hot_flags
    )
    return as_facts(
        union_by_name(
            lookup(rows) for lookup, rows in zip(product_lookups, lines, strict=True)
        )
    )


def rekey_facts(
    sales: DataFrame, histories: Histories, unmatched: UnmatchedPolicy, scratch: str
) -> DataFrame:
    """Return facts with surrogate keys from `histories`, given existing facts or lines joined to their headers."""
    for dimension, history in histories.items():
        unkeyed = sales.drop(dimension.fact_key, dimension.fact_effective)
        sales = version_lookup(history, dimension, unmatched, scratch)(unkeyed)
    return as_facts(sales)


def _with_version_as_loaded(
    rows: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    since: str,
    unmatched: UnmatchedPolicy,
    scratch: str,
) -> DataFrame:
    """Apply a `version_lookup` that ignores versions opened after each row's load date.

    Daily loads only append versions to a history, so the first version opened after a load date
    sets that date's visibility cutoff. Order times at or after the cutoff are clamped to just before it.
    """
    key = dimension.key
    opened = (
        history.filter(col("load_date") > since)
        .groupBy(key, day_number("load_date").alias("valid_to"))
        .agg(F.min("effective_date").alias("_unseen_from"))
    )
    previous_load = lag("valid_to").over(Window.partitionBy(key).orderBy("valid_to"))
    cutoffs = opened.withColumn("valid_from", previous_load)
    with_load_day = rows.withColumn("_day", day_number("load_date"))
    bounded = Timelines.measured(history, key, scratch).look_up(
        with_load_day, cutoffs, "_day", "left"
    )
    bounded = bounded.withColumn(
        "_seen_at", expr("if(order_date >= _unseen_from, _unseen_from - 1, order_date)")
    )
    joined = version_lookup(history, dimension, unmatched, scratch, at="_seen_at")(
        bounded
    )
    # The first-version fallback applies only once that version has been loaded.
    is_visible = f"nvl({dimension.fact_effective} < _unseen_from, true)"
    return joined.filter(is_visible).drop("_day", "_unseen_from", "_seen_at")


def _make_as_loaded_lookup(
    history: DataFrame,
    dimension: Dimension,
    since: str,
    unmatched: UnmatchedPolicy,
    scratch: str,
) -> Callable[[DataFrame], DataFrame]:
    """Return a `_with_version_as_loaded` transform with a single-join fast path for short histories loaded in order.

    On the fast path, a version is visible from its load date and stays open-ended until the next one is loaded.
    """
    key = dimension.key
    timelines = Timelines.measured(history, dimension.key, scratch)
    opened_day = (
        when(col("load_date") > since, day_number("load_date"))
        .otherwise(-(2**31))
        .alias("_opened")
    )
    versions = spans(
        history, key, col("surrogate_key").alias(dimension.fact_key), opened_day
    )
    lead_columns = {"_next_opened": "_opened", "_next_from": "valid_from"}
    versions = timelines.neighbours(
        versions, "valid_from", {"_previous_from": "valid_from"}, lead_columns
    )
    slow_keys = versions.filter("_next_opened < _opened").select(key)
    slow_keys = materialize(
        (
            slow_keys if timelines.short else slow_keys.union(timelines.long_keys)
        ).distinct(),
        scratch,
    )
    fast_path_only = slow_keys.isEmpty()

    closed_day = expr("if(valid_to = _next_from, _next_opened, null)")
    versions = versions.withColumns(
        {dimension.fact_effective: col("valid_from"), "_ended": closed_day}
    )
    if unmatched is UnmatchedPolicy.FIRST_VERSION:
        first_versions = versions.filter("_previous_from is null").drop(
            "valid_to", "_ended"
        )
        versions = union_by_name(
            [versions, first_versions.withColumnRenamed("valid_from", "valid_to")]
        )
    bounds = ["valid_from", "valid_to", "_opened", "_ended"]
    versions = versions.selectExpr(
        f"{mask_partitioning(key)} as _key",
        dimension.fact_key,
        dimension.fact_effective,
        *bounds,
    )
    condition = expr(
        f"{key} = _key and _opened <= _day and (valid_from is null or valid_from <= order_date)"
        " and (valid_to is null or order_date < valid_to or _day < _ended)"
    )

    def look_up_fast_path(rows: DataFrame) -> DataFrame:
        with_load_day = rows.withColumn("_day", day_number("load_date"))
        joined = with_load_day.join(
            versions,
            condition,
            "left" if unmatched is UnmatchedPolicy.UNKNOWN_MEMBER else "inner",
        )
        joined = joined.withColumn(key, expr(mask_partitioning(key))).drop(
            "_key", "_day", *bounds
        )
        return (
            joined.fillna({dimension.fact_key: UNKNOWN_KEY})
            if unmatched is UnmatchedPolicy.UNKNOWN_MEMBER
            else joined
        )

    def look_up_with_fallback(rows: DataFrame) -> DataFrame:
        rows = materialize(rows, scratch)
        fast_rows, slow_rows = (
            skew_join(rows, slow_keys, key, how) for how in ("left_anti", "left_semi")
        )
        slow_rows = _with_version_as_loaded(
            slow_rows, history, dimension, since, unmatched, scratch
        )
        return union_by_name([look_up_fast_path(fast_rows), slow_rows])

    return look_up_fast_path if fast_path_only else look_up_with_fallback


def replay_facts(
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    histories: Histories,
    since: str,
    unmatched: UnmatchedPolicy,
    scratch: str,
) -> DataFrame:
    """Compute in a single pass the facts that sequential daily loads starting at `since` would produce.

    Lines join to headers with the same load date and to versions opened on or before it. If a line
    loads on several dates, the latest is kept. Only orders that landed more than once, and their
    sales, are shuffled for this deduplication.
    """
    join_keys = ["order_id", "load_date"]

    def find_duplicate_order_ids() -> DataFrame:
        return materialize(
            staged_orders.groupBy("order_id")
            .count()
            .filter("count > 1")
            .select("order_id"),
            scratch,
        )

    tasks = [
        partial(_make_as_loaded_lookup, histories[dim], dim, since, unmatched, scratch)
        for dim in DIMENSIONS
    ]
    tasks += [find_duplicate_order_ids, partial(has_hot_key, staged_lines, "order_id")]
    customer_lookup, product_lookup, duplicate_ids, is_skewed = run_concurrently(
        staged_lines.sparkSession, tasks
    )

    def split_duplicates(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidates, known_unique = sieve.split_by_bloom_filter(
            staged, duplicate_ids, duplicate_ids.count()
        )
        keys = duplicate_ids if known_unique else F.broadcast(duplicate_ids)
        unique, duplicates = (
            skew_join(candidates, keys, "order_id", how)
            for how in ("left_anti", "left_semi")
        )
        return union_by_name([unique, *known_unique]), duplicates

    def build_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
        orders = customer_lookup(orders)
        lines = lines if is_skewed else lines.repartition(*join_keys)
        lines = deduplicate_by_key(
            lines, [*join_keys, "product_id"], ["quantity", "unit_price"]
        )
        return product_lookup(
            skew_join(lines, orders, join_keys)
            if is_skewed
            else lines.join(orders, join_keys)
        )

    unique_orders, copies = split_duplicates(staged_orders)
    unique, duplicates = map(
        build_sales,
        (unique_orders, deduplicate_by_key(copies, join_keys)),
        split_duplicates(staged_lines),
    )
    return as_facts(
        union_by_name(
            [unique, deduplicate_by_key(duplicates, LINES.key, ["load_date"])]
        )
    )
