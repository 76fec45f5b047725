from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chronomart.functions.money import round_to_cents
from chronomart.functions.text import tier, town
from chronomart.functions.times import (
    checked_date,
    epoch_ms,
    shift_months,
    utc_date,
    utc_time,
    utc_year,
)
from tests.support import create_df, rows


def test_round_to_cents_rounds_exact_float_value_half_away_from_zero(spark):
    amounts = [
        0.125,
        -0.125,
        0.005,
        -282.6,
        131072.125,
        99999999.99,
        *(n / 100 for n in range(2000)),
    ]
    amounts_df = create_df(
        spark, [(amount,) for amount in amounts + [None]], amount="float"
    )
    for amount, rounded in rows(amounts_df, "amount", round_to_cents("amount")):
        assert rounded == (
            amount and Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_time_functions_use_utc_regardless_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    # The second timestamp falls in the daylight saving time gap in America/New_York.
    timestamps_df = spark.sql(
        "VALUES ('1969-12-31 23:59:59'), ('2025-03-09 02:30:00'), ('2024-12-31 23:59:59')"
    )
    millis_df = timestamps_df.selectExpr("cast(col1 as timestamp_ntz) as at").select(
        epoch_ms("at").alias("ms")
    )
    assert rows(millis_df, "ms", utc_time("ms"), utc_date("ms"), utc_year("ms")) == [
        (-1000, datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), "1969"),
        (1735689599000, datetime(2024, 12, 31, 23, 59, 59), date(2024, 12, 31), "2024"),
        (1741487400000, datetime(2025, 3, 9, 2, 30), date(2025, 3, 9), "2025"),
    ]


def test_labels_are_lowercased_and_trimmed(spark):
    customers = [
        (" BASIC ", "1 Elm, Flat 2,  Ayr "),
        ("  ", "no comma"),
        (None, "1 Elm, "),
        ("\tx", None),
    ]
    customers_df = create_df(
        spark, customers, membership_tier="string", address="string"
    )
    assert rows(customers_df, tier(), town("town")) == [
        ("\tx", "unknown"),
        ("basic", "ayr"),
        ("unknown", "unknown"),
        ("unknown", "unknown"),
    ]


@pytest.mark.parametrize("text", ["", "..", "20250301", "2025-02-30"])
def test_rejects_invalid_partition_dates(text):
    with pytest.raises(ValueError):
        checked_date(text)


def test_shift_months_crosses_year_boundaries():
    assert shift_months("2025-01-31", -1) == "2024-12-01"
    assert shift_months("2024-12-01", 1) == "2025-01-01"
