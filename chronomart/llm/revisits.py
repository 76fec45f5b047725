"""Write WARC archives with deduplicated payloads, and reconstruct full captures from them.

A *captures* table has `capture_id`, `url`, `date` (ISO 8601 in UTC), `http_header` and `payload`.
Only headers are shuffled by digest, and they are pre-aggregated, so heavily duplicated payloads
do not cause skew.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    upper,
    when,
    xxhash64,
)

from chronomart.llm.tables import MaterializedTable
from chronomart.llm.tasks import map_values
from chronomart.llm.warc_files import read_records, sha1_digest, write_records
from chronomart.operators.skew import skew_join
from chronomart.sources.scratch import scratch_folder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def pages_to_captures(pages: DataFrame, date: str) -> DataFrame:
    """Convert `pages (page_id, url, html)` to captures made at `date`. Null HTML becomes an empty payload."""
    payload = coalesce("html", lit("")).cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        col("page_id").cast("long").alias("capture_id"),
        col("url").cast("string"),
        lit(date).alias("date"),
        format_string(header_template, length(payload))
        .cast("binary")
        .alias("http_header"),
        payload.alias("payload"),
    )


def _make_record_id(*cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same id."""
    digest = sha2(to_json(struct(*cols)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _earliest_capture(*extra_cols: str) -> Column:
    """Select the original capture for a digest: the first by date, then by id, with null ids last."""
    return F.min(
        struct("date", isnull("capture_id"), "capture_id", "record_id", *extra_cols)
    ).alias("original")


def write_deduplicated(captures: DataFrame, folder: str, min_bytes: int = 0) -> int:
    """Write one record per capture, with new WARC headers, to a new `folder` and return the record count.

    Among identical payloads of at least `min_bytes` bytes, the earliest is written as a response and
    the rest as revisits of it. Ties are broken by lowest `capture_id`, nulls last. A null payload
    defaults to empty, a null URL to `about:blank` and a null date to the epoch; payloads are never
    truncated. Exact duplicate rows are written as identical records. Other columns are ignored, and
    empty input produces a folder with no archives.
    """
    captures = captures.selectExpr(
        "capture_id",
        "coalesce(url, 'about:blank') as url",
        "coalesce(date, '1970-01-01T00:00:00Z') as date",
        "http_header",
        "coalesce(payload, X'') as payload",
    )
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    captures = captures.withColumn("check", xxhash64("payload")).withColumn(
        "record_id", _make_record_id(lit(folder), "capture_id", "url", "date", "check")
    )
    digest = map_values(
        captures,
        col("payload"),
        lambda batch: pa.array(map(sha1_digest, batch.to_pylist())),
        "string",
    )
    headers = captures.filter(length("payload") >= min_bytes).select(
        "capture_id",
        "record_id",
        "url",
        "date",
        "check",
        digest.alias("payload_digest"),
    )
    with scratch_folder(captures.sparkSession) as scratch:
        headers = MaterializedTable(headers, scratch).rows
        originals = headers.groupBy("payload_digest").agg(
            _earliest_capture("url", "check"), count("*").alias("captures")
        )
        duplicates = skew_join(
            headers, originals.filter("captures > 1"), "payload_digest"
        )
        duplicates = duplicates.filter(
            "record_id != original.record_id and check = original.check"
        )
        revisits = MaterializedTable(
            duplicates.select("record_id", "payload_digest", "original").distinct(),
            scratch,
        )
        records = captures.join(revisits.for_lookup(), "record_id", "left")
        is_revisit = col("original").isNotNull()
        fields = {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "capture_id": coalesce(col("capture_id").cast("string"), lit("none")),
            "profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "content_type": when(
                length("http_header") > 0, "application/http;msgtype=response"
            ),
            "payload": when(~is_revisit, col("payload")),
            **{
                f"original_{name}": col("original")[name]
                for name in ("record_id", "url", "date")
            },
        }
        return write_records(records.withColumns(fields), folder)


def _records_to_captures(records: DataFrame) -> DataFrame:
    """Select responses and revisits. Records from other tools get a hash of their record id as `capture_id`."""
    is_external = col("capture_id").isNull()
    capture_id = when(is_external, xxhash64("record_id")).otherwise(
        col("capture_id").try_cast("long")
    )
    normalised_digest = upper(substring_index("payload_digest", ":", -1))
    captures = records.filter("record_type in ('response', 'revisit')")
    return captures.withColumns(
        {"capture_id": capture_id, "payload_digest": normalised_digest}
    )


def resolve_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit headers in `folder` and join each revisit to its original.

    The columns are `capture_id`, `record_id`, `url`, `date`, `record_type`, `payload_digest` (base32
    without the algorithm prefix), `payload_bytes` of the full payload, and `refers_to`, the original's
    `capture_id`. The last two are null for a revisit whose original is not in the folder.
    """
    header_cols = [
        "capture_id",
        "record_id",
        "url",
        "date",
        "record_type",
        "payload_digest",
    ]
    headers = MaterializedTable(
        _records_to_captures(read_records(spark, folder, with_payloads=False)).select(
            *header_cols, "payload_bytes"
        )
    ).rows
    responses = headers.filter("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        _earliest_capture("payload_bytes")
    )
    revisits = skew_join(
        headers.filter("record_type = 'revisit'"), originals, "payload_digest", "left"
    )
    resolved = revisits.selectExpr(
        *header_cols, "original.payload_bytes", "original.capture_id as refers_to"
    )
    return resolved.unionByName(responses, allowMissingColumns=True)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures in `folder`. A revisit gets its original's payload, or null if the original is missing."""
    header_cols = ["capture_id", "url", "date", "http_header"]
    headers = _records_to_captures(read_records(spark, folder, with_payloads=False))
    revisits = MaterializedTable(
        headers.filter("record_type = 'revisit'").select(*header_cols, "payload_digest")
    ).rows
    responses = _records_to_captures(read_records(spark, folder)).filter(
        "record_type = 'response'"
    )
    referenced_digests = MaterializedTable(
        revisits.select("payload_digest").distinct()
    ).for_lookup()
    payloads = responses.join(
        referenced_digests, "payload_digest", "left_semi"
    ).groupBy("payload_digest")
    restored = skew_join(
        revisits, payloads.agg(_earliest_capture("payload")), "payload_digest", "left"
    )
    return responses.select(*header_cols, "payload").union(
        restored.select(*header_cols, "original.payload")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> int:
    """Rewrite the captures under `source` to `target`, deduplicating payloads across all crawls.

    Raises `ValueError` if a revisit's original is missing, since its payload would be lost.
    """
    if not resolve_revisits(spark, source).filter("payload_bytes is null").isEmpty():
        raise ValueError(f"{source} holds revisits without their originals")
    return write_deduplicated(read_captures(spark, source), target, min_bytes)
