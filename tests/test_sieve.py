import pytest

from chronomart.operators import sieve
from chronomart.sources.published import Layout, PublishedTable, semi_join_keys
from chronomart.sources.scratch import materialize
from tests.support import rows, rows_moved


@pytest.fixture
def many_keys(settings, monkeypatch):
    """Treat every key set as too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)


def test_unmatched_rows_are_filtered_before_shuffle(spark, many_keys, tmp_path):
    table = PublishedTable(
        spark, str(tmp_path), {"id": "bigint", "year": "string"}, Layout.by("year")
    )
    table.replace(
        spark.range(20_000).selectExpr("nullif(id, 1) as id", "'2024' as year")
    )
    updates_df = materialize(
        spark.range(0, 20_000, 200).selectExpr("int(id) as id", "'2025' as year")
    )
    with rows_moved(spark) as metrics:
        table.upsert(updates_df, ["id"])
        assert rows(semi_join_keys(table.read(), updates_df.select("id"))) == rows(
            updates_df
        )
    expected = [
        (key, "2024" if key % 200 else "2025") for key in range(20_000) if key != 1
    ]
    assert metrics["shuffled"] < 5_000 and rows(table.read()) == [
        (None, "2024"),
        *expected,
    ]
