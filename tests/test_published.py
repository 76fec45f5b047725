import re

import pytest

from chronomart.sources import published
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.published import Layout, PublishedTable
from chronomart.sources.scratch import materialize, scratch_folder
from tests.support import create_df, rows

SCHEMA = {"id": "bigint", "year": "string", "load_date": "string"}


@pytest.fixture
def table(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "a table"), SCHEMA, Layout.by("year"))
    table.replace(
        create_df(
            spark, [(1, "2024", "a"), (2, "2025", "a"), (3, "2025", "a")], **SCHEMA
        ).coalesce(1)
    )
    return table


def test_draft_is_hidden_until_published_and_reader_keeps_snapshot(spark, table):
    snapshot_df = table.read()
    draft = table.draft(create_df(spark, [(9, "2025", "b")], **SCHEMA), loaded="b")
    assert rows(table.read(), "id") == [(1,), (2,), (3,)] and table.state().notes == {}

    table.publish(draft)
    assert rows(table.read()) == [(9, "2025", "b")] and table.state().notes == {
        "loaded": "b"
    }
    assert rows(snapshot_df, "id") == [(1,), (2,), (3,)]


def test_second_concurrent_writer_fails_to_publish(spark, table):
    first_draft, second_draft = (
        table.draft(create_df(spark, [(key, "2025", "b")], **SCHEMA)) for key in (8, 9)
    )
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert rows(table.read(), "id") == [(8,)]


def test_upsert_moves_rows_across_partitions_and_rewrites_only_affected_files(
    spark, table
):
    old_2024, old_2025 = table.state().folders
    table.upsert(
        create_df(spark, [(2, "2023", "b"), (4, "2024", "b")], **SCHEMA), ["id"]
    )

    expected = [(1, "2024", "a"), (2, "2023", "b"), (3, "2025", "a"), (4, "2024", "b")]
    assert rows(table.read()) == expected
    assert old_2024 in table.state().folders
    assert [path.endswith(old_2025) for path in table.unused_folders()] == [True]

    table.compact()
    assert rows(table.read()) == expected and len(table.state().folders) == 3


@pytest.mark.parametrize("rows_per_writer, is_dealt_by_folder", [(2, True), (1, False)])
def test_small_upsert_into_many_partitions_uses_multiple_write_tasks(
    spark, tmp_path, monkeypatch, rows_per_writer, is_dealt_by_folder
):
    monkeypatch.setattr(published, "ROWS_PER_WRITER", rows_per_writer)
    table = PublishedTable(spark, str(tmp_path), SCHEMA, Layout.by("year", whole=True))
    table.replace(create_df(spark, [(0, "2000", "a")], **SCHEMA))
    updates = [(key, str(2000 + key // 2), "b") for key in range(40)]
    table.upsert(create_df(spark, updates, **SCHEMA), ["id"])

    write_tasks = {
        re.search(r"part-\d+", file)[0] for file in table.read().inputFiles()
    }
    assert rows(table.read()) == updates and len(table.state().folders) == 20
    assert (len(write_tasks) > 1) == is_dealt_by_folder


def test_glob_preserves_special_characters_in_paths(spark, tmp_path):
    names = ["a b", "c, d", "e\nf"]
    for name in names:
        (tmp_path / name).mkdir()
    fs = HadoopFileSystem(spark, str(tmp_path))
    assert fs.glob(f"{tmp_path}/*") == [f"file:{tmp_path}/{name}" for name in names]
    assert fs.glob(f"{tmp_path}/none") == fs.glob(f"{tmp_path}/none*") == []


def test_upsert_can_empty_a_partition(spark, table):
    table.upsert(
        create_df(spark, [], **SCHEMA),
        ["id"],
        replacing=create_df(spark, [(1,)], id="bigint"),
    )
    assert rows(table.read(), "id") == [(2,), (3,)]


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark, table):
    with scratch_folder(spark) as scratch_dir:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_dir.startswith(checkpoint_dir)
        assert rows(materialize(table.read(), scratch_dir)) == rows(table.read())
    assert not HadoopFileSystem(spark, scratch_dir).exists(scratch_dir)
