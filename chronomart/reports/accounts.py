"""Customer account reports that read raw tables and therefore take a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from chronomart.defaults import LAST_CLOSE
from chronomart.functions.text import normalize_text
from chronomart.functions.times import DAY_MS, midnight_ms
from chronomart.model import CUSTOMER, CUSTOMERS, ORDERS
from chronomart.operators.components import find_component_roots
from chronomart.operators.history import select_dated_rows, last_state_before
from chronomart.operators.skew import skew_join
from chronomart.sources.dataset import Dataset
from chronomart.sources.star import StagedStarSchema


def order_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source order with the customer version valid at order time, if any."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.source(ORDERS).drop("total_amount")
    customer_cols = ["effective_date", "expiry_date", "membership_tier", "address"]
    return StagedStarSchema(dataset).as_ordered(
        orders, CUSTOMER, *customer_cols, how="left"
    )


def customer_state_as_known(
    spark: SparkSession, data_dir: str, as_of_date: str = LAST_CLOSE
) -> DataFrame:
    """Return each customer's state at the end of `as_of_date`, using loads up to that date and using all loads."""
    cutoff_ms = midnight_ms(as_of_date) + DAY_MS
    versions = select_dated_rows(
        Dataset(spark, data_dir).staged(CUSTOMERS), CUSTOMER
    ).filter(f"effective_date < {cutoff_ms}")
    states = versions.groupBy("customer_id").agg(
        last_state_before(cutoff_ms, CUSTOMER, landed_by=as_of_date).alias("known"),
        last_state_before(cutoff_ms, CUSTOMER).alias("final"),
    )
    column_aliases = {
        "effective_date": "effective",
        "membership_tier": "tier",
        "address": "address",
    }
    is_unchanged = " and ".join(
        f"known.{name} <=> final.{name}" for name in column_aliases
    )
    return states.selectExpr(
        "customer_id",
        *(
            f"{state}.{name} as {state}_{alias}"
            for state in ("known", "final")
            for name, alias in column_aliases.items()
        ),
        f"not ({is_unchanged}) as restated",
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return each `customer_id` with the minimum ID and size of its connected component, linked by `email`.

    Each account is linked only to the lowest ID with the same email, so a widely shared
    placeholder address produces a linear rather than quadratic number of edges.
    """
    emails = customers.select("customer_id", normalize_text("email").alias("email"))
    account_emails = (
        emails.filter("email != ''").distinct().withColumn("_hash", xxhash64("email"))
    )
    min_id_per_email = account_emails.groupBy("_hash", "email").agg(
        F.min("customer_id").alias("parent")
    )
    edges = skew_join(account_emails, min_id_per_email, ["_hash", "email"]).filter(
        "customer_id > parent"
    )
    roots = find_component_roots(edges.selectExpr("customer_id as node", "parent"))

    non_root_counts = roots.groupBy(col("parent").alias("group_id")).agg(
        count("*").alias("others")
    )
    members = (
        customers.select("customer_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .withColumn("group_id", coalesce("parent", "customer_id"))
    )
    return skew_join(members, non_root_counts, "group_id", "left").selectExpr(
        "customer_id", "group_id", "1 + zeroifnull(others) as group_size"
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively."""
    return link_accounts(Dataset(spark, data_dir).staged(CUSTOMERS))
