"""Exact deduplication using an extendible hash index on shared storage.

A directory maps each hash prefix to a bucket, and each bucket is a Parquet folder of distinct
texts. A bucket that would overflow is split on the next hash bit, doubling the directory if its
global depth is too small (Fagin et al., "Extendible Hashing", 1979). Each bucket affected by a
batch is rewritten by a single task; the other buckets are left unchanged.

    <index>/directory/<number>.json             manifest mapping each bucket to its write ID
    <index>/buckets/<write>/bucket=<code>/      bucket entries, sorted by hash
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    shiftright,
    sum_distinct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chronomart.llm.tables import BROADCAST_ROWS, MaterializedTable
from chronomart.llm.tasks import Batches, as_batches, as_rows, map_batches
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.scratch import scratch_folder

# At this depth, a bucket grows past its size limit instead of doubling the directory again.
MAX_DEPTH = 24
_ENTRY_OVERHEAD = 64
_COMBINER_BYTES = 2**24

# `ticket` is a join key shared by the copies of a text that were combined within one task.
_ENTRY_FIELDS = dict.fromkeys(("hash", "keep_id", "copies", "size"), pa.int64()) | {
    "content": pa.binary()
}
_INCOMING_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_sha256": pa.string(),
        "ticket": pa.int64(),
        **_ENTRY_FIELDS,
    }
)
_STORED_SCHEMA = pa.schema(
    {**_ENTRY_FIELDS, "tickets": pa.list_(pa.int64()), "bucket": pa.int64()}
)


class BucketDirectory:
    """Mapping from the leading `depth` bits of a hash to its bucket.

    A bucket's code is a 1 bit followed by the prefix that its hashes share.
    """

    def __init__(self, codes: Iterable[int]):
        codes = list(codes)
        self.depth = max(codes).bit_length() - 1
        self.slots = np.zeros(2**self.depth, np.int64)
        for code in codes:
            self._point_to(code)

    def _point_to(self, code: int) -> None:
        suffix_bits = self.depth - (code.bit_length() - 1)
        start = (code << suffix_bits) - len(self.slots)
        self.slots[start : start + 2**suffix_bits] = code

    def split(self, code: int, times: int = 1) -> None:
        """Recursively split a bucket in two, `times` levels deep."""
        if code >= len(self.slots):
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        for child_code in (2 * code, 2 * code + 1):
            self._point_to(child_code)
            if times > 1:
                self.split(child_code, times - 1)


def _hash_and_combine_rows(hash_bits: int, docs: Iterable[dict]) -> Iterator[dict]:
    """Yield a small row with the `ticket` join key for each document, and one content row per key.

    A map-side combiner buffers recurring texts, so a task emits even the most duplicated text only once.
    """
    join_keys = count(TaskContext.get().partitionId() << 36)
    buffer: dict[bytes, dict] = {}
    free_bytes = _COMBINER_BYTES
    for doc in docs:
        # The sentinel dots prevent leading and trailing whitespace from being stripped.
        content = b" ".join((b"." + (doc["text"] or b"") + b".").split())[1:-1]
        digest = hashlib.sha256(content)
        if content not in buffer:
            hash_key = int.from_bytes(digest.digest()[:8]) >> (64 - hash_bits)
            size = len(content) + _ENTRY_OVERHEAD
            buffer[content] = dict(
                ticket=next(join_keys),
                hash=hash_key,
                keep_id=None,
                copies=0,
                size=size,
                content=content,
            )
            free_bytes -= size + 512
        entry, doc_id = buffer[content], doc["doc_id"]
        entry["copies"] += 1
        if doc_id is not None and (
            entry["keep_id"] is None or doc_id < entry["keep_id"]
        ):
            entry["keep_id"] = doc_id
        yield {
            "doc_id": doc_id,
            "text_sha256": digest.hexdigest(),
            "ticket": entry["ticket"],
        }
        if free_bytes < 0:
            free_bytes = _COMBINER_BYTES
            for entry in sorted(
                buffer.values(), key=itemgetter("copies"), reverse=True
            ):
                if entry["copies"] > 1 and free_bytes > _COMBINER_BYTES // 2:
                    free_bytes -= entry["size"] + 512
                else:
                    yield buffer.pop(entry["content"])
    yield from buffer.values()


def _deduplicate_entries(rows: Iterable[dict]) -> Iterator[dict]:
    """Merge hash-sorted rows that have identical content, resolving hash collisions by chaining."""
    for _, hash_group in groupby(rows, itemgetter("hash")):
        chain = []
        for row in hash_group:
            entry = next(
                (entry for entry in chain if entry["content"] == row["content"]), None
            )
            if entry is None:
                chain.append(entry := row | {"copies": 0, "tickets": []})
            entry["copies"] += row["copies"]
            if row["ticket"] is not None:
                entry["tickets"].append(row["ticket"])
        yield from chain


def _hash_and_combine_batches(hash_bits: int, batches: Batches) -> Batches:
    return as_batches(
        _hash_and_combine_rows(hash_bits, as_rows(batches, "text")),
        _INCOMING_SCHEMA,
        "content",
    )


def _deduplicate_batches(batches: Batches) -> Batches:
    return as_batches(
        _deduplicate_entries(as_rows(batches, "content")), _STORED_SCHEMA, "content"
    )


class HashIndex:
    """A hash index stored in `folder`, empty until the first insert. Concurrent writers are not supported.

    Each bucket holds up to `bucket_bytes` of text. An existing index keeps the `hash_bits` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = 2**25,
        hash_bits: int = 63,
    ):
        self.spark = spark
        self.folder = folder
        self.bucket_bytes = bucket_bytes
        self._files = HadoopFileSystem(spark, folder)
        manifest_paths = self._files.glob(f"{folder}/directory/*.json")
        manifest = (
            json.loads(self._files.read_text(manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        self._number = len(manifest_paths)
        self.hash_bits = manifest.get("hash_bits", hash_bits)
        self.writes: dict[int, str | None] = dict(manifest.get("buckets", [(1, None)]))

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert `docs (doc_id, text)` and return the deduplication result for each row.

        The result has the columns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

        Full texts are compared byte for byte after collapsing each run of ASCII whitespace to one space
        and treating null as empty. An already indexed text retains its `keep_id`; a new text gets its
        lowest `doc_id`, or null if all its IDs are null. `group_size` counts all rows inserted so far, so
        duplicate rows are each counted and get the same result. Other columns are ignored. Empty input
        returns an empty result. A failed insert leaves the index unchanged.
        """
        texts = docs.selectExpr(
            "bigint(doc_id) as doc_id", "binary(string(text)) as text"
        )
        incoming = map_batches(
            texts, partial(_hash_and_combine_batches, self.hash_bits), _INCOMING_SCHEMA
        )
        directory = BucketDirectory(self.writes)
        write_id = uuid4().hex
        with scratch_folder(self.spark) as scratch:
            incoming = MaterializedTable(incoming, scratch).rows
            entries = self._with_stored(
                incoming.where("hash is not null").select(*_ENTRY_FIELDS, "ticket"),
                directory,
            )
            affected_buckets = self._make_room(entries, directory, scratch)
            stored = self._write(
                entries,
                directory,
                affected_buckets,
                f"{self.folder}/buckets/{write_id}",
            )
            groups = stored.selectExpr(
                "explode(tickets) as ticket", "keep_id", "copies as group_size"
            )
            members = incoming.where("hash is null").select(
                "doc_id", "text_sha256", "ticket"
            )
            result = MaterializedTable(
                members.join(groups, "ticket").selectExpr(
                    "doc_id",
                    "keep_id",
                    "group_size",
                    "doc_id <=> keep_id as kept",
                    "text_sha256",
                )
            )
        write_ids = {
            code: self.writes.get(code) for code in np.unique(directory.slots).tolist()
        }
        self._publish(write_ids | dict.fromkeys(affected_buckets, write_id))
        return result.rows

    def _routed(
        self, df: DataFrame, directory: BucketDirectory, **slot_columns: np.ndarray
    ) -> DataFrame:
        """Join on the directory slot to add `bucket` and any `slot_columns` to each row."""
        slots = pa.table(
            {
                "slot": np.arange(len(directory.slots)),
                "bucket": directory.slots,
                **slot_columns,
            }
        )
        lookup = self.spark.createDataFrame(slots)
        keyed = df.withColumn(
            "slot", shiftright("hash", self.hash_bits - directory.depth)
        )
        return keyed.join(
            broadcast(lookup) if len(slots) <= BROADCAST_ROWS else lookup, "slot"
        ).drop("slot")

    def _with_stored(self, entries: DataFrame, directory: BucketDirectory) -> DataFrame:
        """Union the new entries with those already stored in the affected buckets."""
        if not any(self.writes.values()):
            return entries
        codes = [
            row.bucket
            for row in self._routed(entries, directory)
            .select("bucket")
            .distinct()
            .collect()
        ]
        paths = [
            f"{self.folder}/buckets/{self.writes[code]}/bucket={code}"
            for code in codes
            if self.writes[code]
        ]
        stored = self.spark.read.schema(
            from_arrow_schema(pa.schema(_ENTRY_FIELDS))
        ).parquet(*paths)
        return entries.unionByName(stored, allowMissingColumns=True)

    def _make_room(
        self, entries: DataFrame, directory: BucketDirectory, scratch: str
    ) -> list[int]:
        """Split buckets until the entries fit and return the affected bucket codes. Duplicate texts count once."""
        sizes = MaterializedTable(
            entries.groupBy("hash").agg(sum_distinct("size").alias("size")), scratch
        ).rows
        while True:
            bucket_stats = (
                self._routed(sizes, directory)
                .groupBy("bucket")
                .agg(F.sum("size"), F.count("*"))
                .collect()
            )
            converged = True
            for code, size, num_hashes in bucket_stats:
                remaining_depth = min(MAX_DEPTH, self.hash_bits) - (
                    code.bit_length() - 1
                )
                split_depth = min(
                    remaining_depth,
                    math.ceil(math.log2(min(size / self.bucket_bytes, num_hashes))),
                )
                if split_depth > 0:
                    directory.split(code, split_depth)
                    converged = False
            if converged:
                return sorted(row.bucket for row in bucket_stats)

    def _write(
        self,
        entries: DataFrame,
        directory: BucketDirectory,
        affected_buckets: list[int],
        path: str,
    ) -> DataFrame:
        bucketed = self._routed(
            entries,
            directory,
            owner=np.searchsorted(affected_buckets, directory.slots).astype(np.int32),
        )
        partitioned = bucketed.repartitionById(
            max(len(affected_buckets), 1), "owner"
        ).sortWithinPartitions(
            "hash", col("ticket").isNotNull(), asc_nulls_last("keep_id")
        )
        deduplicated = map_batches(partitioned, _deduplicate_batches, _STORED_SCHEMA)
        deduplicated.write.parquet(path, partitionBy="bucket", compression="zstd")
        return self.spark.read.schema(deduplicated.schema).parquet(path)

    def _publish(self, write_ids: dict[int, str | None]) -> None:
        temp_path = f"{self.folder}/directory/{uuid4().hex}.draft"
        self._files.write_text(
            temp_path,
            json.dumps(
                {"hash_bits": self.hash_bits, "buckets": list(write_ids.items())}
            ),
        )
        self._files.move(temp_path, f"{self.folder}/directory/{self._number:08d}.json")
        self.writes, self._number = write_ids, self._number + 1


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates in `docs` by running `HashIndex.insert` on an empty temporary index."""
    with scratch_folder(docs.sparkSession) as folder:
        return HashIndex(docs.sparkSession, folder).insert(docs)
