from datetime import datetime

import pytest

from chronomart.audits.histories import audit_history_integrity
from chronomart.functions.times import midnight_ms
from chronomart.model import CUSTOMER, CUSTOMERS, OPEN_END, UNKNOWN_KEY
from chronomart.plans import dimensions
from chronomart.plans.dimensions import CurrentStateLoader, DimensionLoader
from chronomart.sources.dataset import Dataset
from chronomart.sources.published import parse_partition_path
from tests.support import DAY_1, DAY_2, DAY_3, customer, create_df, rows

VERSION_COLUMNS = (
    "customer_id",
    "effective_date",
    "expiry_date",
    "is_active",
    "membership_tier",
)
STAGED_ROWS = [
    *(customer(key, 100, DAY_1) for key in (1, 2, 3, 4)),
    customer(1, 150, DAY_2, "superseded"),
    customer(1, 200, DAY_2, "Premium"),
    customer(1, 200, DAY_2, "Premium"),
    customer(2, 50, DAY_2, "stale"),
    customer(3, 200, DAY_2),
    customer(5, 200, DAY_2, None),
    customer(6, None, DAY_2),
]
EXPECTED_AFTER_DAY_2 = [
    (1, 100, 200, False, "Basic"),
    (1, 200, OPEN_END, True, "Premium"),
    (2, 100, OPEN_END, True, "Basic"),
    (3, 100, 200, False, "Basic"),
    (3, 200, OPEN_END, True, "Basic"),
    (4, 100, OPEN_END, True, "Basic"),
    (5, 200, OPEN_END, True, None),
]


@pytest.fixture
def staged(spark):
    return create_df(spark, STAGED_ROWS, **CUSTOMERS.staging_schema)


@pytest.fixture
def loader(warehouse, staged):
    loader = DimensionLoader(warehouse, CUSTOMER)
    loader.merge_day(staged, DAY_1)
    return loader


def keys(loader):
    return {
        row[:2]: row[2]
        for row in rows(loader.read(), "customer_id", "effective_date", "surrogate_key")
    }


def test_merge_expires_and_inserts_versions_idempotently(loader, staged, warehouse):
    assert [
        parse_partition_path(folder) for folder in loader.table.state().folders
    ] == [{"load_date": DAY_1}]
    initial_keys = keys(loader)
    loader.merge_day(staged, DAY_2)
    merged_keys = keys(loader)
    loader.merge_day(staged, DAY_2)

    assert rows(loader.read(), *VERSION_COLUMNS) == EXPECTED_AFTER_DAY_2
    assert keys(loader) == merged_keys and initial_keys.items() <= merged_keys.items()
    assert min(set(merged_keys.values()) - set(initial_keys.values())) > max(
        initial_keys.values()
    )
    assert rows(warehouse.quarantined("customers"), "customer_id") == [(6,)]


def test_merge_preserves_unaffected_partitions_and_records_last_key(
    spark, loader, staged, monkeypatch
):
    loader.merge_day(staged, DAY_2)
    day_1_partitions = {
        folder for folder in loader.table.state().folders if folder.endswith(DAY_1)
    }
    loader.merge_day(
        create_df(spark, [customer(1, 300, DAY_3)], **CUSTOMERS.staging_schema), DAY_3
    )
    assert day_1_partitions and day_1_partitions < set(loader.table.state().folders)
    monkeypatch.delattr(dimensions, "greatest_key")
    assert loader.last_key() == max(keys(loader).values())


def test_sync_expires_deleted_members_idempotently_and_only_newer_updates_reactivate_them(
    spark, loader, staged
):
    midnight = midnight_ms(DAY_2)
    members = [
        customer(1, None, None, "silent"),
        customer(4, None, None),
        customer(7, datetime(1970, 1, 1), None),
    ]
    snapshot_df = create_df(
        spark, [member[:-1] for member in members], **CUSTOMERS.source_schema
    )
    loader.sync(snapshot_df, DAY_2)
    synced_rows = rows(loader.read())
    loader.sync(snapshot_df, DAY_2)
    assert rows(loader.read()) == synced_rows

    day_3_df = create_df(
        spark,
        [customer(2, 200, DAY_3), customer(3, midnight + 5, DAY_3)],
        **CUSTOMERS.staging_schema,
    )
    loader.merge_day(day_3_df, DAY_3)
    loader.splice_skipped(day_3_df)
    assert rows(loader.read(), *VERSION_COLUMNS) == [
        (1, 100, midnight, False, "Basic"),
        (1, midnight, OPEN_END, True, "silent"),
        (2, 100, 200, False, "Basic"),
        (2, 200, midnight, False, "Basic"),
        (3, 100, midnight, False, "Basic"),
        (3, midnight + 5, OPEN_END, True, "Basic"),
        (4, 100, OPEN_END, True, "Basic"),
        (7, 0, OPEN_END, True, "Basic"),
    ]
    loader.roll_back(DAY_2)
    assert rows(loader.read()) == synced_rows


def test_merge_on_change_skips_no_op_updates(loader, staged):
    loader.merge_day(staged, DAY_2, on_change=True)
    expected = [version for version in EXPECTED_AFTER_DAY_2 if version[0] != 3] + [
        (3, 100, OPEN_END, True, "Basic")
    ]
    assert rows(loader.read(), *VERSION_COLUMNS) == sorted(expected)


def test_skipped_changes_are_backfilled_idempotently_with_new_surrogate_keys(
    loader, staged
):
    loader.merge_day(staged, DAY_2)
    stored_keys = keys(loader)
    loader.splice_skipped(staged)
    repaired_rows = rows(loader.read())
    loader.splice_skipped(staged)

    assert (
        rows(loader.read()) == repaired_rows
        and stored_keys.items() < keys(loader).items()
    )
    assert rows(loader.read().filter("customer_id <= 2"), *VERSION_COLUMNS) == [
        (1, 100, 150, False, "Basic"),
        (1, 150, 200, False, "superseded"),
        (1, 200, OPEN_END, True, "Premium"),
        (2, 50, 100, False, "stale"),
        (2, 100, OPEN_END, True, "Basic"),
    ]


def test_rollback_restores_previous_state_without_reusing_keys(loader, staged):
    initial_rows = rows(loader.read())
    loader.merge_day(staged, DAY_2)
    keys_before_rollback = keys(loader)
    for _ in range(2):
        loader.roll_back(DAY_1)
        assert rows(loader.read()) == initial_rows

    loader.merge_day(staged, DAY_2)
    assert rows(loader.read(), *VERSION_COLUMNS) == EXPECTED_AFTER_DAY_2
    assert keys(loader)[1, 200] > max(keys_before_rollback.values())


def test_merge_preserves_unknown_member(loader, staged):
    loader.rebuild(staged.filter(f"load_date = '{DAY_1}'"), unknown_member=True)
    loader.merge_day(staged, DAY_2)
    assert rows(loader.read().filter("customer_id is null"), "surrogate_key") == [
        (UNKNOWN_KEY,)
    ]
    assert (
        rows(loader.read().filter("customer_id is not null"), *VERSION_COLUMNS)
        == EXPECTED_AFTER_DAY_2
    )


def test_repaired_legacy_dimension_passes_audit_and_preserves_keys_where_possible(
    spark, warehouse, awkward_dir
):
    legacy_df = Dataset(spark, awkward_dir).legacy(CUSTOMER)
    loader = DimensionLoader(warehouse, CUSTOMER)
    key_mapping = rows(loader.adopt(legacy_df), "surrogate_key", "old_key", "rekeyed")

    (max_legacy_key,) = max(rows(legacy_df, "surrogate_key"))
    assert all(
        new_key > max_legacy_key if rekeyed else new_key == old_key
        for new_key, old_key, rekeyed in key_mapping
    )
    assert rows(
        audit_history_integrity(loader.read(), "customer_id").select("sound").distinct()
    ) == [(True,)]
    assert (
        warehouse.quarantined("dim_customers").count()
        == legacy_df.filter("effective_date is null").count()
    )


def test_upsert_ignores_stale_records(warehouse, staged):
    current_loader = CurrentStateLoader(warehouse, CUSTOMER)
    for day in (DAY_2, DAY_1, DAY_2):
        current_loader.upsert(staged.filter(f"load_date = '{day}'"))
    active_rows = [
        (key, start, tier)
        for key, start, _, is_active, tier in EXPECTED_AFTER_DAY_2
        if is_active
    ]
    assert (
        rows(current_loader.read(), "customer_id", "effective_date", "membership_tier")
        == active_rows
    )
