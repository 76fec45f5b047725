"""Synthetic retail data at any scale, for trying out the warehouse without a source database.

Values are derived from a hash of the row ID and a seed, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    inline,
    lit,
    pmod,
    struct,
    timestamp_add,
    when,
    xxhash64,
    zeroifnull,
)

from chronomart.functions.times import DAY_MS, midnight_ms
from chronomart.model import (
    CUSTOMERS,
    LINES,
    MONEY,
    ORDERS,
    PRODUCTS,
    TIME,
    SourceTable,
)
from chronomart.operators.numbering import with_row_number
from chronomart.operators.rows import union_by_name, top_n_per_group
from chronomart.operators.totals import recompute_order_totals
from chronomart.sources.dataset import Source

# Product categories, membership tiers, price range in cents and maximum quantity.
CATEGORIES = ["Electronics", "Clothing", "Books", "Home", "Toys"]
TIERS = ["Basic", "Premium", "Platinum"]
LOWEST_CENTS, HIGHEST_CENTS = 599, 19_999
MAX_QUANTITY = 5
# Row counts at scale 1. Each order has two lines.
BASE_ROW_COUNTS = {CUSTOMERS: 1_000, PRODUCTS: 100, ORDERS: 5_000}
# Daily percentage of customers and products that are updated, and of orders that are repeated.
DAILY_PERCENT = {CUSTOMERS: 5, PRODUCTS: 10, ORDERS: 1}

Tables = dict[SourceTable, DataFrame]


class _SeededRandom:
    """Deterministic pseudorandom values keyed by `id_column`; each `salt` gives an independent draw."""

    def __init__(self, id_column: str, seed: str):
        self._inputs = [col(id_column), lit(seed)]

    def below(self, upper_bound: int, salt: str) -> Column:
        return pmod(xxhash64(*self._inputs, lit(salt)), lit(upper_bound))

    def one_of(self, values: list[str], salt: str) -> Column:
        return get(lit(values), self.below(len(values), salt).cast("int"))

    def price(self) -> Column:
        cents = self.below(HIGHEST_CENTS - LOWEST_CENTS + 1, "price") + LOWEST_CENTS
        return (cents / 100).cast(MONEY)

    def address(self) -> Column:
        return format_string(
            "%d High Street, Town %d",
            self.below(99, "house") + 1,
            self.below(50, "town"),
        )

    def time(self, day: str, from_days: int, to_days: int) -> Column:
        """Return a random timestamp, at second precision, between two day offsets from the start of `day`."""
        offset_seconds = self.below((to_days - from_days) * DAY_MS // 1000, "time")
        start_seconds = (midnight_ms(day) + from_days * DAY_MS) // 1000
        return timestamp_add(
            "SECOND", offset_seconds + start_seconds, lit("1970-01-01").cast(TIME)
        )


def _cast_to_source_schema(df: DataFrame, feed: SourceTable) -> DataFrame:
    return df.select(
        *(col(name).cast(dtype) for name, dtype in feed.source_schema.items())
    )


def _apply_list_prices(
    orders_df: DataFrame, lines_df: DataFrame, products_df: DataFrame
) -> Tables:
    """Apply list prices to the order lines and recompute the order totals."""
    lines_df = lines_df.join(
        products_df.selectExpr("product_id", "price as unit_price"), "product_id"
    )
    orders_df = recompute_order_totals(
        orders_df.withColumn("total_amount", lit(0).cast(MONEY)), lines_df
    )
    return {
        ORDERS: _cast_to_source_schema(orders_df, ORDERS),
        LINES: _cast_to_source_schema(lines_df, LINES),
    }


def generate_initial_tables(
    spark: SparkSession, day: str, scale: float = 1.0, seed: int = 0
) -> Tables:
    """Generate the four operational tables as of the start of `day`, with one year of order history."""
    row_counts = {
        feed: max(2, int(count * scale)) for feed, count in BASE_ROW_COUNTS.items()
    }
    id_dfs = {
        feed: spark.range(1, count + 1).toDF(feed.id_column)
        for feed, count in row_counts.items()
    }
    customer_rng, product_rng, order_rng = (
        _SeededRandom(feed.id_column, f"{seed} {feed.name}") for feed in BASE_ROW_COUNTS
    )

    customers_df = id_dfs[CUSTOMERS].withColumns(
        {
            "first_name": format_string("First%d", customer_rng.below(500, "first")),
            "last_name": format_string("Last%d", customer_rng.below(500, "last")),
            "email": format_string("customer%d@shop.example", "customer_id"),
            "address": customer_rng.address(),
            "membership_tier": customer_rng.one_of(TIERS, "tier"),
            "last_updated": customer_rng.time(day, -730, 0),
        }
    )
    products_df = id_dfs[PRODUCTS].withColumns(
        {
            "product_name": format_string("Product %d", "product_id"),
            "category": product_rng.one_of(CATEGORIES, "category"),
            "price": product_rng.price(),
            "last_updated": product_rng.time(day, -730, 0),
        }
    )
    orders_df = id_dfs[ORDERS].withColumns(
        {
            "customer_id": order_rng.below(row_counts[CUSTOMERS], "buyer") + 1,
            "order_date": order_rng.time(day, -365, 0),
        }
    )
    # The second product has a non-zero offset from the first, so the order line keys are unique.
    first_index = order_rng.below(row_counts[PRODUCTS], "product")
    offset = order_rng.below(row_counts[PRODUCTS] - 1, "step") + 1
    items = (
        struct(
            (product_index % row_counts[PRODUCTS] + 1).alias("product_id"),
            (order_rng.below(MAX_QUANTITY, f"quantity {index}") + 1).alias("quantity"),
        )
        for index, product_index in enumerate([first_index, first_index + offset])
    )
    lines_df = id_dfs[ORDERS].select("order_id", inline(array(*items)))
    return {
        CUSTOMERS: customers_df,
        PRODUCTS: products_df,
        **_apply_list_prices(orders_df, lines_df, products_df),
    }


def simulate_daily_changes(source: Source, day: str, seed: int = 0) -> Tables:
    """Return the tables after one day of address, tier and price updates and new orders of up to three lines."""
    rngs = {
        feed: _SeededRandom(feed.id_column, f"{seed} {day} {feed.name}")
        for feed in DAILY_PERCENT
    }
    is_sampled = {
        feed: rngs[feed].below(100, "chosen") < percent
        for feed, percent in DAILY_PERCENT.items()
    }

    def apply_updates(feed: SourceTable, **updates: Column) -> DataFrame:
        updates["last_updated"] = rngs[feed].time(day, 0, 1)
        return source.source(feed).withColumns(
            {
                name: coalesce(when(is_sampled[feed], value), name)
                for name, value in updates.items()
            }
        )

    change_type = rngs[CUSTOMERS].one_of(["address", "tier", "both"], "change")
    customers_df = apply_updates(
        CUSTOMERS,
        address=when(change_type != "tier", rngs[CUSTOMERS].address()),
        membership_tier=when(
            change_type != "address", rngs[CUSTOMERS].one_of(TIERS, "tier")
        ),
    )
    products_df = apply_updates(PRODUCTS, price=rngs[PRODUCTS].price())

    max_order_id = source.source(ORDERS).agg(zeroifnull(F.max("order_id"))).first()[0]
    repeat_orders_df = with_row_number(
        source.source(ORDERS).filter(is_sampled[ORDERS]),
        ["order_id"],
        "new_id",
        max_order_id + 1,
    )
    id_update = {"order_id": col("new_id")}
    original_lines_df = (
        source.source(LINES).drop("unit_price").join(repeat_orders_df, "order_id")
    )
    ranked_lines_df = top_n_per_group(
        original_lines_df, ["order_id"], ["product_id"], 3, "line"
    )
    new_order_tables = _apply_list_prices(
        repeat_orders_df.withColumns(
            {**id_update, "order_date": rngs[ORDERS].time(day, 0, 1)}
        ),
        ranked_lines_df.filter(
            col("line") <= rngs[ORDERS].below(3, "lines") + 1
        ).withColumns(id_update),
        products_df,
    )
    combined_tables = {
        feed: union_by_name([source.source(feed), df])
        for feed, df in new_order_tables.items()
    }
    return {CUSTOMERS: customers_df, PRODUCTS: products_df, **combined_tables}
