"""Register directories as external tables in the Spark catalog (in-memory or Hive metastore)."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from chronomart.model import Schema, to_ddl
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.published import PublishedTable, State, parse_partition_path

# Table property recording the snapshot version that a catalog table was last synced to.
_PUBLISHED_STATE_PROPERTY = "published.state"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    partition_by: Iterable[str],
    folder: str,
) -> None:
    """Create an external Parquet table if it does not exist. Dropping its partitions does not delete files."""
    columns = ", ".join(partition_by)
    partitioned_by_clause = f"PARTITIONED BY ({columns})" if columns else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet {partitioned_by_clause} LOCATION {quote_sql_string(folder)}"
    )


def _partition_clause(folder: str) -> str:
    values = parse_partition_path(folder).items()
    spec = ", ".join(
        f"{name} = {'null' if value is None else quote_sql_string(value)}"
        for name, value in values
    )
    return f"PARTITION ({spec})" if spec else ""


def sync_catalog_table(table: PublishedTable, state: State, name: str) -> None:
    """Point the catalog table `name` at the directories in `state` without copying data.

    Only partitions that changed since the last synced snapshot are altered, each atomically. If the
    sync is interrupted, the next call completes it.
    """
    spark = table.spark
    empty_dir = f"{table.path}/empty"
    HadoopFileSystem(spark, empty_dir).make_folder(empty_dir)
    create_external_table(spark, name, table.schema, table.layout.levels, empty_dir)
    synced_version = int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _PUBLISHED_STATE_PROPERTY, 0
        )
    )
    if synced_version == state.number:
        return
    existing_partitions = {""} if state.folders else set()
    if table.layout.levels:
        existing_partitions = {
            _partition_clause(f"/{row.partition}")
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
    changed_dirs = set(state.folders).difference(
        table.earlier_state(synced_version).folders
    )
    locations = {
        _partition_clause(folder): quote_sql_string(f"{table.path}/data/{folder}")
        for folder in sorted(changed_dirs)
    }

    alter_clauses = [
        f"{clause} SET LOCATION {location}"
        for clause, location in locations.items()
        if clause in existing_partitions
    ]
    if new_partitions := [
        f"{clause} LOCATION {location}"
        for clause, location in locations.items()
        if clause not in existing_partitions
    ]:
        alter_clauses.append(f"ADD {' '.join(new_partitions)}")
    if stale_partitions := existing_partitions.difference(
        map(_partition_clause, state.folders)
    ):
        alter_clauses.append(f"DROP {', '.join(stale_partitions)}")
    for alter_clause in (
        *alter_clauses,
        f"SET TBLPROPERTIES ('{_PUBLISHED_STATE_PROPERTY}' = {state.number})",
    ):
        spark.sql(f"ALTER TABLE {name} {alter_clause}")
    spark.catalog.refreshTable(name)
