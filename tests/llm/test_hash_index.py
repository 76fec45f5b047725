import hashlib
from collections import Counter

from chronomart.llm.hash_index import BucketDirectory, HashIndex, find_exact_duplicates
from tests.llm.support import documents, generate_text
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size")


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = BucketDirectory([0b1])
    directory.split(0b1)
    directory.split(0b11, times=2)
    assert directory.slots.tolist() == [0b10] * 4 + [0b1100, 0b1101, 0b1110, 0b1111]
    directory.split(0b10)
    assert directory.depth == 3 and directory.slots.tolist()[:4] == [
        0b100,
        0b100,
        0b101,
        0b101,
    ]
    assert (
        BucketDirectory(set(directory.slots.tolist())).slots.tolist()
        == directory.slots.tolist()
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    texts = [generate_text(0 if n % 3 == 0 else n % 70, 8) for n in range(300)]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=500, hash_bits=2)
    group_sizes = Counter(texts)
    expected = [
        (doc_id, texts.index(text), group_sizes[text])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            index.insert(documents(spark, enumerate(texts), partitions=3)),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert sorted(index.writes) == [0b100, 0b101, 0b110, 0b111]


def test_incremental_insert_matches_stored_texts_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=3_000)

    open_index().insert(
        documents(spark, [(100 + n, generate_text(n, 8)) for n in range(20)])
    )
    open_index().insert(
        documents(spark, [(200 + n, generate_text(n, 8)) for n in range(90)])
    )
    writes_before = open_index().writes
    assert rows(
        open_index().insert(documents(spark, [(1, generate_text(7, 8))])),
        *RESULT_COLUMNS,
    ) == [(1, 107, 3)]
    assert (
        len(writes_before) >= 4
        and len(writes_before.items() - open_index().writes.items()) == 1
    )


def test_duplicates_are_counted_across_task_flushes(spark):
    text_expr = "concat(repeat('x', 100000), if(id % 3 = 0, 0, id % 450))"
    docs = spark.range(900, numPartitions=1).selectExpr(
        "899 - id as doc_id", f"{text_expr} as text"
    )
    expected = [(n, 2, 300) if n % 3 == 2 else (n, n % 450, 2) for n in range(900)]
    assert rows(find_exact_duplicates(docs), *RESULT_COLUMNS) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    records = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " a\tb"),
        (4, "a \r\n b"),
        *[(5, "a b")] * 2,
        (6, "\v\f"),
    ]
    normalised = ["a b", "", "", " a b", "a b", "a b", "a b", " "]
    expected = [
        (None, 4, 2),
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 2),
        *[(5, 5, 2)] * 2,
        (6, 6, 1),
    ]
    assert rows(
        find_exact_duplicates(documents(spark, records, "hash", "ticket", "kept"))
    ) == [
        (*row, row[0] == row[1], hashlib.sha256(text.encode()).hexdigest())
        for row, text in zip(expected, normalised, strict=True)
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []
