"""Bitemporal lookups by valid time (when a version applied) and system time (when it was loaded)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from chronomart.operators.rows import union_by_name
from chronomart.operators.timeline import Timelines


def look_up_bitemporal(queries: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Find the version valid at each query's time, using only versions that had arrived by its `known_day`.

    `queries` holds `key`, `at` and `known_day`; `versions` holds `key`, `effective_date` and
    `arrival_day`, with days as integers. Returns each distinct query that has a match, with the
    greatest `effective_date <= at` among the versions with `arrival_day <= known_day`.

    The days up to any `known_day` decompose into a few blocks whose lengths are powers of two, as
    in a Fenwick tree. Versions and queries are exploded into their blocks, and each block is resolved
    with a running maximum over time. Row fan-out is at most logarithmic in the number of days.
    """
    first_day, last_day = versions.agg(
        F.min("arrival_day"), F.max("arrival_day")
    ).first()
    first_day, num_days = (
        (0, 1) if first_day is None else (first_day, last_day - first_day + 1)
    )

    def explode_blocks(day: str, bit: int) -> Column:
        # Day a precedes day b if and only if, at their highest differing bit, a has 0 and b has 1.
        midpoints = ", ".join(
            f"if(getbit({day}, {level}) = {bit}, ({day} | {1 << level}) & -{1 << level}, null)"
            for level in range(num_days.bit_length())
        )
        return expr(f"explode(array_compact(array({midpoints}))) as _block")

    days_known = f"greatest(0, least({num_days}, known_day - {first_day} + 1))"
    query_blocks = queries.select(key, "at", "known_day", explode_blocks(days_known, 1))
    version_blocks = versions.select(
        key, "effective_date", explode_blocks(f"(arrival_day - {first_day})", 0)
    )
    # The set collected for each timestamp is bounded by the number of calendar days.
    events = (
        union_by_name(
            [query_blocks, version_blocks.withColumn("at", col("effective_date"))]
        )
        .groupBy(struct(key, "_block").alias("_timeline"), "at")
        .agg(
            F.max("effective_date").alias("_starting"),
            collect_set("known_day").alias("_days"),
        )
    )
    with_running_max = Timelines("_timeline").running_before(
        events, "at", maxima={"_started": "_starting"}
    )
    candidates = with_running_max.selectExpr(
        f"_timeline.{key}",
        "at",
        "explode(_days) as known_day",
        "nvl(_starting, _started) as _found",
    )
    return (
        candidates.filter("_found is not null")
        .groupBy(key, "at", "known_day")
        .agg(F.max("_found").alias("effective_date"))
    )
