"""Tests for storage, scan and shuffle volumes when publishing and updating documents."""

import gzip
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docforge.indexes import catalog
from docforge.indexes.catalog import CATALOG, COURSE_ID
from docforge.jobs import catalog_updates, streams
from docforge.operators.batching import BatchLimits
from docforge.operators.compare import compare_documents
from docforge.operators.screens import split_by_bloom_filter
from docforge.session import session_settings
from docforge.sinks import bulk, layers
from docforge.sinks.documents import Writer
from docforge.sinks.journal import record_changes
from docforge.sinks.snapshots import Target
from docforge.sources.connection import read_tables
from docforge.sources.schemas import TAG_COLUMN
from docforge.streaming.documents import follow_catalog_changes
from docforge.streaming.sources import replay_table, replay_tables
from tests.awkward import write_table
from tests.support import (
    at,
    to_multiset,
    with_read_counter,
    with_failing_column,
    make_df,
    count_shuffled_rows,
    read_stored_files,
)

COURSES, CHANGED = 200, 10


@pytest.fixture(autouse=True)
def like_large_tables(spark, monkeypatch):
    monkeypatch.setattr(layers, "MIN_SCREENED_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory, tiny_dir) -> str:
    directory = tmp_path_factory.mktemp("volumes")
    id_rows = [{COURSE_ID: f"c{i}"} for i in range(COURSES)]
    change_metadata = {
        "changed_at": at("2025-01-01T00:00:00+00:00"),
        "change_type": "upsert",
    }
    changes = [
        {**change_metadata, **course, "change_id": i}
        for i, course in enumerate(id_rows[:CHANGED])
    ]
    tables = {
        "courses": id_rows,
        "course_tags": [{**course, TAG_COLUMN: "Skill > Old"} for course in id_rows],
        "course_changes": [{**change, "training_title": "New"} for change in changes],
        "tag_changes": [{**change, TAG_COLUMN: "Skill > New"} for change in changes],
    }
    for table, rows in tables.items():
        write_table(directory, table, rows, tiny_dir)
    return str(directory)


@pytest.fixture
def frames(spark, source_dir):
    return read_tables(spark, source_dir, *catalog_updates.TABLES_AND_LOGS)


def count_compressed_documents(table: layers.LayeredTable) -> int:
    contents = [
        content
        for directory in table.folders()
        for content in read_stored_files(directory).values()
    ]
    return sum(len(gzip.decompress(content).splitlines()) for content in contents)


def parquet_codecs(directory: str) -> set[str]:
    footers = [
        pq.read_metadata(path)
        for path in read_stored_files(directory)
        if path.suffix == ".parquet"
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_gzip_applies_only_to_size_limited_json_without_explicit_codec():
    bounded_writer = Writer(limits=BatchLimits(documents=10))
    assert bounded_writer.compressed().options == {"compression": "gzip"}
    for writer in (Writer(), replace(bounded_writer, options={"Compression": "none"})):
        assert writer.compressed() == writer


def test_bloom_filter_excludes_only_rows_with_absent_keys(spark):
    df, keys_df = (
        spark.range(count).selectExpr("nullif(id, 0) AS key") for count in (1000, 100)
    )
    candidates_df, excluded_df = split_by_bloom_filter(
        df, keys_df.union(keys_df), "key"
    )
    assert (to_multiset(candidates_df), to_multiset(excluded_df)) == (
        to_multiset(keys_df),
        to_multiset(df) - to_multiset(keys_df),
    )
    assert to_multiset(
        split_by_bloom_filter(df, make_df(spark, "key int", [(1,)]), "key").possible
    ) == to_multiset(df)


def test_add_tags_shuffles_only_affected_courses_once(spark, frames, root, monkeypatch):
    target = CATALOG.target(spark, root)
    shuffle_counts = []
    replace_keys = layers.LayeredTable.replace_keys

    def spy_replace_keys(table, keys, rows):
        shuffle_counts.append(count_shuffled_rows(rows, "description"))
        return replace_keys(table, keys, rows)

    monkeypatch.setattr(layers.LayeredTable, "replace_keys", spy_replace_keys)
    CATALOG.load_if_new(frames, target)
    catalog.add_tags(
        target, frames, frames["tag_changes"].select(*frames["course_tags"].columns)
    )
    current = target.state().current
    assert shuffle_counts == [CHANGED]
    assert count_compressed_documents(current.documents) == COURSES + CHANGED
    assert parquet_codecs(current.journal.folders()[0]) == {"ZSTD"}


def test_add_tags_scans_new_tags_and_source_courses_once(
    spark, frames, root, monkeypatch
):
    target = CATALOG.target(spark, root)
    read_last_layer = layers.LayeredTable.read_last_layer
    tag_reads = spark.sparkContext.accumulator(0)
    course_reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        layers.LayeredTable,
        "read_last_layer",
        lambda table: with_read_counter(read_last_layer(table), tag_reads),
    )
    CATALOG.load_if_new(frames, target)
    catalog.add_tags(
        target,
        frames | {"courses": with_read_counter(frames["courses"], course_reads)},
        frames["course_tags"],
    )
    assert (tag_reads.value, course_reads.value) == (COURSES, COURSES)
    assert to_multiset(catalog.summarize(target.read()).select("tag_count")) == {
        (2,): COURSES
    }
    assert target.unused_folders() == []


@pytest.mark.parametrize("replaced", [10, 90])
def test_read_after_upsert_shuffles_smaller_of_replaced_and_unchanged_rows(
    spark, root, replaced
):
    old_df, new_df = (
        spark.range(count).selectExpr("nullif(id, 0) AS key", f"{count} AS text")
        for count in (100, replaced)
    )
    target = Target(spark, root)
    target.publish(old_df)
    target.upsert(new_df, ["key"])
    assert to_multiset(target.read()) == to_multiset(new_df) + to_multiset(
        old_df.filter(f"key >= {replaced}")
    )
    assert count_shuffled_rows(target.read(), "text") == 10


def test_retried_publish_and_previous_snapshot_are_stored_compressed(
    spark, frames, root
):
    target = CATALOG.target(spark, root)
    CATALOG.load_if_new(frames, target)
    with pytest.raises(Exception, match="made to fail"):
        target.publish(with_failing_column(target.read(), "trainingTitle"), "reload")
    target.publish(target.read(), "reload")
    state = target.state()
    assert (
        count_compressed_documents(state.current.documents)
        == count_compressed_documents(state.previous.documents)
        == COURSES
    )


def test_reading_merged_catalog_does_not_shuffle_unchanged_documents(
    spark, source_dir, frames, root
):
    merged_df = catalog_updates.merge_catalog_changes(spark, source_dir, root)
    assert count_shuffled_rows(merged_df, "description") == CHANGED
    assert to_multiset(merged_df) == to_multiset(
        CATALOG.documents(catalog.apply_change_logs(frames))
    )


def test_apply_change_logs_shuffles_only_changes_and_affected_rows(frames):
    courses_df = catalog.apply_change_logs(frames)["courses"]
    assert count_shuffled_rows(courses_df, "description") <= 3 * CHANGED
    assert to_multiset(courses_df.select("training_title")) == {
        ("New",): CHANGED,
        (None,): COURSES - CHANGED,
    }


def test_snapshot_diff_stores_both_snapshots_compressed(spark, source_dir, root):
    assert (
        catalog_updates.catalog_snapshot_diff(spark, source_dir, root).count()
        == CHANGED
    )
    state = CATALOG.target(spark, root).state()
    assert (
        count_compressed_documents(state.current.documents)
        == count_compressed_documents(state.previous.documents)
        == COURSES
    )


def test_snapshot_diff_runs_hot_key_detection_once(
    spark, source_dir, frames, root, monkeypatch
):
    scanned_files = []
    df_class = type(frames["course_tags"])
    original_freq_items = df_class.freqItems

    def spy_freq_items(df, *args):
        scanned_files.append(df.inputFiles())
        return original_freq_items(df, *args)

    monkeypatch.setattr(df_class, "freqItems", spy_freq_items)
    assert (
        catalog_updates.catalog_snapshot_diff(spark, source_dir, root).count()
        == CHANGED
    )
    assert scanned_files == [frames["course_tags"].inputFiles()]


def test_streamed_catalog_summary_does_not_shuffle_unchanged_documents(
    spark, source_dir, root
):
    summary_df = streams.stream_catalog_changes(spark, source_dir, root)
    assert count_shuffled_rows(summary_df, "title") <= 3 * CHANGED
    assert to_multiset(summary_df.select("trainingTitle", "tag_count")) == {
        ("New", 2): CHANGED,
        (None, 1): COURSES - CHANGED,
    }


def test_change_stream_scans_source_tags_only_for_initial_load_and_copy(
    spark, source_dir, frames, root
):
    load_reads = spark.sparkContext.accumulator(0)
    stream_reads = spark.sparkContext.accumulator(0)
    tags_df = frames["course_tags"]
    target = CATALOG.target(spark, root)
    CATALOG.documents(
        frames | {"course_tags": with_read_counter(tags_df, load_reads)}
    ).collect()
    change_logs = replay_tables(
        spark, source_dir, root, "course_changes", "tag_changes"
    )
    follow_catalog_changes(
        frames | {"course_tags": with_read_counter(tags_df, stream_reads)},
        change_logs,
        target,
    ).awaitTermination()
    assert stream_reads.value == load_reads.value + COURSES
    assert to_multiset(target.read()) == to_multiset(
        CATALOG.documents(catalog.apply_change_logs(frames))
    )


def test_record_changes_scans_multi_layer_journal_once(
    spark, frames, root, monkeypatch
):
    journal = layers.LayeredTable(spark, root, Writer("parquet"), max_updates=8)
    changes_df = frames["course_changes"]
    *earlier_batches, last_batch = (
        changes_df.withColumn("change_id", changes_df.change_id + CHANGED * i)
        for i in range(3)
    )
    for batch in earlier_batches:
        journal = record_changes(journal, batch, COURSE_ID, COURSE_ID)
    journal_reads = spark.sparkContext.accumulator(0)
    read_documents = layers.read_documents
    monkeypatch.setattr(
        layers,
        "read_documents",
        lambda *args: with_read_counter(read_documents(*args), journal_reads),
    )
    journal = record_changes(journal, last_batch, COURSE_ID, COURSE_ID)
    assert journal_reads.value == len(earlier_batches) * CHANGED
    assert to_multiset(journal.read()) == to_multiset(last_batch)


def test_byte_limited_batches_are_stored_compressed(spark, root):
    target = Target(spark, root, Writer(limits=BatchLimits(bytes=100)))
    documents_df = spark.range(50, numPartitions=1)
    table = target.publish(documents_df).documents
    assert count_compressed_documents(table) == 50 and to_multiset(
        target.read()
    ) == to_multiset(documents_df)
    assert all(
        len(gzip.decompress(content)) <= 100
        for content in read_stored_files(*table.folders()).values()
    )


def test_rollback_restores_compressed_documents_without_copying(spark, frames, root):
    target = CATALOG.target(spark, root)
    CATALOG.load_if_new(frames, target)
    target.publish(target.read().limit(1))
    files_before = read_stored_files(f"{root}/data")
    assert count_compressed_documents(target.rollback().documents) == COURSES
    assert read_stored_files(f"{root}/data") == files_before


def test_bulk_requests_are_stored_with_zstd(spark, root):
    requests_df = bulk.pack_requests(
        bulk.build_index_entries(spark.range(50, numPartitions=1), "id")
    )
    assert to_multiset(bulk.store_requests(requests_df, root)) == to_multiset(
        requests_df
    )
    assert parquet_codecs(root) == {"ZSTD"}


def test_tag_counting_shuffles_only_hot_keys(spark, many_courses_dir):
    frames = read_tables(spark, many_courses_dir, "courses", "course_tags")
    tags_df = frames["course_tags"]
    skewed_tags_df = spark.range(100_000, numPartitions=2).selectExpr(
        "'c0'", "'Skill > Same'", "NULL"
    )
    frames["course_tags"] = tags_df.union(skewed_tags_df)
    documents_df = CATALOG.documents(frames)
    assert count_shuffled_rows(documents_df, "count") < tags_df.count() / 2
    assert (
        documents_df.filter("trainingObjectId = 'c0'")
        .first()
        .trainingTaxonomies.count(("Skill > Same",))
        == 100_000
    )


def test_changes_spanning_multiple_partitions_are_written_once(
    spark, frames, root, monkeypatch
):
    monkeypatch.setattr(layers, "ROWS_PER_PART", 4)
    journal, changes_df = (
        layers.LayeredTable(spark, root, Writer("parquet"), max_updates=8),
        frames["course_changes"],
    )
    for predicate in ("change_id % 2 = 0", "change_id % 2 = 1"):
        journal = record_changes(
            journal, changes_df.filter(predicate), COURSE_ID, COURSE_ID
        )
    assert all(layer.part_bits for layer in journal.layers) and to_multiset(
        journal.read()
    ) == to_multiset(changes_df)
    assert {path.name for path in Path(root).iterdir()} == {
        layer.folder for layer in journal.layers
    }


def test_repartitioned_layer_preserves_replaced_keys(spark, root, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_PART", 4)
    table = layers.LayeredTable(
        spark, root, Writer("parquet"), max_updates=8
    ).clustered_by("id")
    table = table.append(spark.range(20)).replace_keys(spark.range(15), spark.range(10))
    assert table.layers[-1].part_bits and to_multiset(table.read()) == to_multiset(
        zip([*range(10), *range(15, 20)])
    )


def test_compare_documents_shuffles_one_row_per_key_and_side_despite_duplicate_keys(
    spark,
):
    df = spark.range(1000, numPartitions=1)
    old_df = df.selectExpr("id % 5 AS key", "id AS own", "1 AS shared")
    # Key 0's values are only reordered. Two of key 1's values change, but their sum is unchanged.
    own_expr = "CASE WHEN id % 5 = 0 THEN 995 - id WHEN id IN (1, 11) THEN 6 ELSE id END AS own"
    new_df = df.selectExpr("id % 5 AS key", own_expr, "if(id = 2, 2, 1) AS shared")
    changes_df = compare_documents(
        old_df, new_df, "key", {"a": ["own"]}, {"b": ["shared"]}
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, "changed", True, False), (2, "changed", False, True)]
    )
    assert count_shuffled_rows(changes_df) <= 2 * 5


def test_replay_table_copies_full_change_log_with_zstd(spark, source_dir, frames, root):
    replay_table(spark, source_dir, "course_changes", root)
    assert to_multiset(
        spark.read.parquet(f"{root}/replay/course_changes/taken/*")
    ) == to_multiset(frames["course_changes"])
    assert parquet_codecs(root) == {"ZSTD"}
