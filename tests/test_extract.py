from datetime import datetime
from decimal import Decimal

import pytest

from chronomart.model import SOURCE_TABLES, LINES
from chronomart.plans import loads, staging
from tests.support import DAY_1, DAY_2, create_df, rows


def order(order_id, hour):
    return (order_id, 1, hour and datetime(2025, 3, 1, hour), Decimal("19.99"))


@pytest.fixture
def next_day(make_dataset):
    return make_dataset(
        source_orders=[order(1, 5), order(2, 6), order(3, 5), order(4, None)]
    )


def read_watermarks(warehouse):
    return dict(rows(warehouse.tracking.read(), "table_name", "last_value"))


def test_validation_rejects_type_mismatch_before_writing(make_dataset, tmp_path):
    dataset = make_dataset()
    staged_dfs = {table: dataset.staged(table) for table in SOURCE_TABLES}
    staged_dfs[LINES] = staged_dfs[LINES].withColumn(
        "quantity", staged_dfs[LINES].quantity.cast("bigint")
    )
    with pytest.raises(ValueError, match="staging_order_details"):
        staging.validate(staged_dfs, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_compaction_overwrites_previous_output(spark, tmp_path):
    duplicates = [(1, 1, 5, 1.0, DAY_1), (1, 1, None, 2.0, DAY_2)]
    staging.compact_lines(
        create_df(spark, duplicates[:1], **LINES.staging_schema), str(tmp_path)
    )
    compacted_df = staging.compact_lines(
        create_df(spark, duplicates, **LINES.staging_schema), str(tmp_path)
    )
    assert rows(compacted_df) == [(*duplicates[1], DAY_1, 2)]
