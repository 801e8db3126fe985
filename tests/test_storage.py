"""Tests for warehouse tables, file sources and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from leafmill.runtime.scratch import materialize, create_scratch_folder
from leafmill.runtime.scratch import materialize, prompt_shuffle_cleanup, release
from leafmill.sources.blob_store import BlobStore
from leafmill.sources.files import (
    Folder,
    list_files,
    read_binary_files,
    read_contents,
    read_lines,
)
from leafmill.sources.warehouse import Warehouse
from tests.building import read_tree, write_tree
from tests.comparing import collect_sorted

FILE_TREE = {
    "a.pdf": b"1",
    "B.PDF": b"22",
    "empty.pdf": b"",
    "_hidden/c.pdf": b"3",
    "deep/.d.pdf": b"4",
    "deep/er/and deeper/100% é #1+.pdf": b"55",
    "folder.pdf/note.gz": b"6",
}


def test_overwrite_merges_schemas(warehouse, reopen, frame):
    warehouse.overwrite("t", frame("id long, old string", [(1, "x")]))
    warehouse.overwrite("t", frame("new boolean, id int", [(True, 2)]))
    for df in (warehouse.spark.table(f"{warehouse.schema}.t"), reopen().read("t")):
        assert df.dtypes == [("id", "bigint"), ("old", "string"), ("new", "boolean")]
        assert collect_sorted(df) == [(2, None, True)]


def test_interrupted_overwrite_preserves_previous_version(
    warehouse, reopen, spark, stop_before_commit
):
    stop_before_commit("t", nth=2)
    warehouse.overwrite("t", spark.range(1))
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.overwrite("t", spark.range(5))
    assert (
        collect_sorted(warehouse.read("t"))
        == collect_sorted(reopen().read("t"))
        == [(0,)]
    )
    duplicated_df = warehouse.read("t").union(warehouse.read("t"))
    assert collect_sorted(warehouse.overwrite("t", duplicated_df)) == [(0,), (0,)]
    assert len(warehouse.versions("t").superseded()) == 2


def test_read_sees_commits_from_another_warehouse_instance(spark, tmp_path):
    reader, writer = (
        Warehouse(spark, name, f"{tmp_path}/it's 100%", "orc") for name in "ab"
    )
    reader.overwrite("t", spark.range(1))
    writer.overwrite("t", spark.range(2).withColumnRenamed("id", "other"))
    assert collect_sorted(reader.read("t")) == [(None, 0), (None, 1)]


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(warehouse, frame):
    schema = "key int, value int"
    table, expected = warehouse.keyed_table("t", schema, ["key"]), {}
    assert collect_sorted(table.read()) == []
    for step in range(10):
        upserts, deletes = {step % 4: step, 10 + step: None}, [(step % 3,), (8 + step,)]
        table.merge(frame(schema, list(upserts.items())), frame("key int", deletes))
        expected = {
            key: expected[key] for key in expected if (key,) not in deletes
        } | upserts
        if step in (4, 9):
            assert collect_sorted(table.read()) == sorted(expected.items())
    assert len(table.versions.current()) == 2


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_binary_files_returns_logical_paths(spark, tmp_path):
    folder = Folder(
        write_tree(tmp_path / "a b", FILE_TREE | {"minutes 10:30.pdf": b"7"}), "s3://kb"
    )
    files = read_binary_files(spark, folder)
    expected = [
        ("s3://kb/a.pdf", b"1"),
        ("s3://kb/deep/er/and deeper/100% é #1+.pdf", b"55"),
        ("s3://kb/minutes 10:30.pdf", b"7"),
    ]
    assert collect_sorted(files, "path", "content") == expected


@pytest.mark.parametrize("entries_per_walk", [1, 1000])
def test_list_files_returns_all_files(spark, tmp_path, entries_per_walk):
    folder = Folder(write_tree(tmp_path, FILE_TREE), "kb")
    files = read_contents(
        list_files(spark, folder, entries_per_walk=entries_per_walk), folder
    )
    expected = sorted(
        (f"kb/{name}", len(data), data) for name, data in FILE_TREE.items()
    )
    assert collect_sorted(files, "path", "length", "content") == expected


def test_list_files_raises_on_missing_folder_unless_missing_ok(spark, tmp_path):
    missing_folder = Folder(str(tmp_path / "absent"))
    assert list_files(spark, missing_folder, missing_ok=True).count() == 0
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_files(spark, missing_folder)


def test_failed_blob_write_leaves_no_partial_files(tmp_path):
    store = BlobStore(write_tree(tmp_path / "store", {"taken/a": b"1"}))
    with pytest.raises(OSError):
        store.write("taken", b"2")
    with pytest.raises(ValueError, match="leaves its root"):
        store.write("a/../../outside", b"3")
    assert read_tree(tmp_path) == {"store/taken/a": b"1"}


def test_read_lines_derives_corpus_from_file_name_or_partition(spark, tmp_path):
    flat_dir = write_tree(tmp_path / "plain", {"old+new 1.0.txt": b"a\r\n\rb"})
    partitioned_dir = write_tree(
        tmp_path / "nested", {"corpus=007/x.txt": b"c\n", "corpus=007/y": b"d\n"}
    )
    assert collect_sorted(read_lines(spark, flat_dir)) == [
        ("old+new 1.0", line) for line in ("", "a", "b")
    ]
    assert collect_sorted(read_lines(spark, partitioned_dir)) == [
        ("007", "c"),
        ("007", "d"),
    ]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    release(source_df, scratch_df, scratch_df)
    assert source_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scratch_df.collect()


def test_overlapping_shuffle_cleanup_contexts_restore_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    contexts = [prompt_shuffle_cleanup(spark) for _ in range(2)]
    values_after_exit = []
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        values_after_exit.append(spark.conf.get(config_key))
    assert values_after_exit == ["true", "false"]
