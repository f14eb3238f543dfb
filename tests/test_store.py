from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    day,
    make_df,
    collect_rows,
    count_scanned_files,
)
from tillhouse.plans.compaction import compact, compact_fact
from tillhouse.schemas import ID, SALES_FACT, TEXT, Table, schema
from tillhouse.sources.store import ConcurrentLoadError, TableStore

NOTES = Table("notes", schema(id=ID, text=TEXT))
TAGS = Table("tags", NOTES.schema)


def notes(spark, *ids, text="old"):
    return make_df(spark, NOTES, [(note_id, text) for note_id in ids]).coalesce(1)


def make_sales_fact(spark, *dates):
    return make_df(
        spark, SALES_FACT, [(day(date), 1, 1, 1, Decimal(1)) for date in dates]
    )


def test_unloaded_table_is_empty_with_expected_schema(store):
    assert store.read(SALES_FACT).collect() == []
    assert store.read(SALES_FACT).schema == SALES_FACT.schema


def test_append_matches_columns_by_name(spark, store):
    store.append(NOTES, notes(spark, 1))
    store.append(
        NOTES,
        spark.createDataFrame([("new", True, 2)], "text string, x boolean, id int"),
    )
    assert sorted(collect_rows(TableStore(spark, store.root).read(NOTES))) == [
        (1, "old"),
        (2, "new"),
    ]


def test_failed_load_leaves_all_tables_unchanged(spark, store):
    store.append(NOTES, notes(spark, 1))
    text = F.when(F.col("id") == 7, F.raise_error("broken")).otherwise("new")
    with pytest.raises(Exception, match="broken"), store.load() as load:
        load.append(TAGS, notes(spark, 2))
        load.replace(NOTES, spark.range(8).withColumn("text", text))
    assert collect_rows(store.read(NOTES)) == [(1, "old")]
    assert collect_rows(store.read(TAGS)) == []


def test_reader_keeps_snapshot_after_table_is_replaced(spark, store):
    store.append(NOTES, notes(spark, 1))
    snapshot_df = store.read(NOTES)
    store.replace(NOTES, snapshot_df.withColumn("text", F.lit("new")))
    assert collect_rows(snapshot_df) == [(1, "old")]
    assert collect_rows(store.read(NOTES)) == [(1, "new")]


def test_concurrent_loads_conflict_only_on_same_table(spark, store):
    with store.load() as load:
        load.append(NOTES, notes(spark, 1))
        store.append(TAGS, notes(spark, 2))
    with pytest.raises(ConcurrentLoadError, match="notes"), store.load() as load:
        load.replace(NOTES, notes(spark, 3))
        store.append(NOTES, notes(spark, 4))
    assert sorted(collect_rows(store.read(NOTES).select("id"))) == [(1,), (4,)]
    assert collect_rows(store.read(TAGS)) == [(2, "old")]


def test_view_reads_latest_manifest(store):
    for load_number in range(20):
        with store.load() as load:
            load.notes["number"] = load_number
        assert store.view().notes == {"number": load_number}


def test_upsert_rewrites_only_affected_files(spark, store):
    store.append(NOTES, notes(spark, 1, 2))
    unaffected_files = set(store.read(NOTES).inputFiles())
    store.append(NOTES, notes(spark, 3, 3, 4, 5, None))
    with store.load() as load:
        load.upsert(
            NOTES, notes(spark, 3, 4, 6).select("id"), notes(spark, 3, 6, text="new")
        )
    assert collect_multiset(store.read(NOTES)) == collect_multiset(
        notes(spark, 1, 2, 5, None).union(notes(spark, 3, 6, text="new"))
    )
    assert unaffected_files < set(store.read(NOTES).inputFiles())


def test_date_range_read_and_replace_prune_month_partitions(spark, store):
    store.append(
        SALES_FACT,
        make_sales_fact(spark, "2021-01-31", "2021-02-01", "2021-02-02", "2021-03-01"),
    )
    filtered_df = store.view().read_days(
        SALES_FACT, day("2021-02-02"), day("2021-03-01")
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        make_sales_fact(spark, "2021-02-02", "2021-03-01")
    )
    assert count_scanned_files(filtered_df) == 2

    unaffected_files = {
        file for file in store.read(SALES_FACT).inputFiles() if "=2021-02" not in file
    }
    with store.load() as load:
        load.replace_days(
            SALES_FACT, day("2021-02-02"), day("2021-02-02"), make_sales_fact(spark)
        )
    expected_df = make_sales_fact(spark, "2021-01-31", "2021-02-01", "2021-03-01")
    assert collect_multiset(store.read(SALES_FACT)) == collect_multiset(expected_df)
    assert unaffected_files < set(store.read(SALES_FACT).inputFiles())


def test_repeated_upserts_replace_files_from_same_folder(spark, store):
    store.append(
        NOTES, spark.range(4, numPartitions=4).withColumn("text", F.lit("old"))
    )
    for note_id in (0, 2, 0):
        with store.load() as load:
            load.upsert(
                NOTES,
                notes(spark, note_id).select("id"),
                notes(spark, note_id, text="new"),
            )
    assert sorted(collect_rows(store.read(NOTES))) == [
        (0, "new"),
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for note_id in range(3):
        store.append(NOTES, notes(spark, note_id))
    assert store.unused_folders(NOTES) == []
    compact(store, NOTES)
    assert collect_multiset(store.read(NOTES)) == collect_multiset(
        notes(spark, 0, 1, 2)
    )
    assert len(store.read(NOTES).inputFiles()) == 1
    assert [Path(folder).is_dir() for folder in store.unused_folders(NOTES)] == [
        True
    ] * 3


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    for dates in (["2021-01-05", "2021-02-01"], ["2021-02-01"], ["2021-02-28"]):
        store.append(SALES_FACT, make_sales_fact(spark, *dates))
    rows_before = collect_multiset(store.read(SALES_FACT))
    january_files = {
        file for file in store.read(SALES_FACT).inputFiles() if "=2021-01" in file
    }
    assert sorted(collect_rows(compact_fact(store))) == [
        (day("2021-01-31"), 1, 1, 1, 1, 1),
        (day("2021-02-28"), 3, 1, 3, 3, 1),
    ]
    compacted_files = set(store.read(SALES_FACT).inputFiles())
    assert (
        collect_multiset(store.read(SALES_FACT)) == rows_before
        and january_files < compacted_files
    )
    compact_fact(store)
    assert set(store.read(SALES_FACT).inputFiles()) == compacted_files


def test_compaction_is_atomic_and_respects_target_file_size(spark, store, monkeypatch):
    def get_file_sizes() -> dict[str, int]:
        files_df = store.read(NOTES).select(
            "_metadata.file_name", "_metadata.file_size"
        )
        return dict(collect_rows(files_df.distinct()))

    for ids_df in (
        spark.range(4000, numPartitions=1),
        spark.range(4000, numPartitions=40),
    ):
        store.append(
            NOTES, ids_df.withColumn("text", F.sha1(F.col("id").cast("string")))
        )
    rows_before = collect_multiset(store.read(NOTES))
    sizes_before = get_file_sizes()
    target_bytes = 50_000
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_publish", lambda *_: 1 / 0)
        compact(store, NOTES, target_bytes)
    assert get_file_sizes() == sizes_before

    compact(store, NOTES, target_bytes)
    new_sizes = sorted(
        size
        for name, size in get_file_sizes().items()
        if name != max(sizes_before, key=sizes_before.get)
    )
    assert (
        len(new_sizes) == len(get_file_sizes()) - 1
        and target_bytes / 2 <= new_sizes[1] <= new_sizes[-1] <= target_bytes
    )
    assert collect_multiset(store.read(NOTES)) == rows_before
