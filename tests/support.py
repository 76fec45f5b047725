"""Helpers for building small test tables and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chronomart.model import CUSTOMER, SOURCE_TABLES, TRACKING_SCHEMA

SCHEMAS = {
    **{f"source_{table.name}": table.source_schema for table in SOURCE_TABLES},
    **{f"staging_{table.name}": table.staging_schema for table in SOURCE_TABLES},
    "import_tracking": TRACKING_SCHEMA,
    "legacy_dim_customers": CUSTOMER.schema,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
DAY_1 = "2025-03-01"
DAY_2 = "2025-03-02"
DAY_3 = "2025-03-03"


def create_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, **schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_dataset(folder: Path, **tables) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def customer(customer_id, updated_at, load_date, tier="Basic"):
    """Return a staging customer row with a synthetic name, email and address."""
    return (
        customer_id,
        "Ada",
        "Lane",
        "ada@shop.example",
        "1 Road, Town",
        tier,
        updated_at,
        load_date,
    )


def product(product_id, updated_at, load_date, price=10.0):
    return (product_id, "Lamp", "Home", price, updated_at, load_date)


def _row_sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_files(df) -> int:
    """Return the number of files a DataFrame scans after partition pruning."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        scans.apply(index).selectedPartitions().totalNumberOfFiles()
        for index in range(scans.size())
    )


@contextmanager
def rows_moved(spark):
    """Count input (`read`) and shuffle write (`shuffled`) records for the block's tasks, using a Spark event log."""
    sc = spark.sparkContext._jsc.sc()
    metrics = {"read": 0, "shuffled": 0}
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = spark._jvm.java.net.URI(Path(log_dir).as_uri())
        no_attempt_id = spark._jvm.scala.Option.empty()
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", no_attempt_id, log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_text().splitlines())
        for task_metrics in (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def run_sql(folder: str, statement: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    cursor = connection.execute(statement)
    return [column[0] for column in cursor.description], sorted(
        cursor.fetchall(), key=_row_sort_key
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and expected_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-10
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def assert_keys_resolve(warehouse):
    """Assert each fact foreign key resolves to exactly one version with the same natural key and effective date."""
    for dimension, history_df in warehouse.histories().items():
        versions = rows(history_df, "surrogate_key", dimension.key, "effective_date")
        assert len({version[0] for version in versions}) == len(versions)
        fact_references = rows(
            warehouse.fact.read(),
            dimension.fact_key,
            dimension.key,
            dimension.fact_effective,
        )
        assert set(fact_references) <= set(versions)
