import json
import random
import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from docforge.jobs.roles import role_bulk_batches
from docforge.jobs.roles_sql import ROLE_DOCUMENTS
from docforge.operators.batching import BatchLimits, assign_batches
from docforge.session import session_settings
from docforge.sinks.bulk import build_index_entries, pack_requests
from docforge.sinks.documents import Writer, read_documents
from tests.awkward import TEXTS
from tests.support import (
    to_multiset,
    executed_plan,
    make_df,
    run_sql,
    read_stored_documents,
    read_stored_files,
)


def pack_sequentially(sizes: list[int], limits: BatchLimits) -> list[int]:
    batch_ids, batch_id, current_batch = [], 1, []
    for size in sizes:
        is_full = len(current_batch) == limits.documents or (
            limits.bytes and sum(current_batch) + size > limits.bytes
        )
        if current_batch and is_full:
            batch_id, current_batch = batch_id + 1, []
        current_batch.append(size)
        batch_ids.append(batch_id)
    return batch_ids


def assert_packed(entries, limits: BatchLimits) -> None:
    for _, writer_rows in groupby(
        sorted(entries, key=lambda row: (row.writer, row.position)),
        lambda row: row.writer,
    ):
        writer_rows = list(writer_rows)
        assert [row.position for row in writer_rows] == list(
            range(1, len(writer_rows) + 1)
        )
        assert [row.batch for row in writer_rows] == pack_sequentially(
            [row.bytes for row in writer_rows], limits
        )


@pytest.mark.parametrize(
    "limits",
    [BatchLimits(4, 100), BatchLimits(7), BatchLimits(bytes=100), BatchLimits(1, 1)],
)
def test_batches_split_exactly_at_limits_across_arrow_record_batches(spark, limits):
    sizes = random.Random(2).choices([1, 1, 10, 50, 50, 99, 100, 101, 400], k=400)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        entries = assign_batches(
            make_df(spark, "bytes int", zip(sizes)).repartition(3), "bytes", limits
        ).collect()
    assert sorted(row.bytes for row in entries) == sorted(sizes)
    assert_packed(entries, limits)


@pytest.mark.parametrize("limits", [BatchLimits(documents=4), BatchLimits(4, 90)])
def test_files_respect_batch_limits_and_text_round_trips(spark, root, limits):
    documents_df = make_df(
        spark, "id int, text string", enumerate(TEXTS * 3)
    ).repartition(2)
    assert Writer(limits=limits).write(documents_df, root) == len(TEXTS) * 3
    for batch in read_stored_documents(root):
        assert len(batch) <= 4 and all(
            list(document) == ["id", "text"] for document in batch
        )
    assert not limits.bytes or all(
        len(content) <= limits.bytes for content in read_stored_files(root).values()
    )
    assert to_multiset(
        read_documents(spark, [root], documents_df.schema)
    ) == to_multiset(documents_df)


@pytest.mark.parametrize("limits", [BatchLimits(documents=10), BatchLimits(10, 500)])
def test_task_retry_does_not_duplicate_or_double_count_documents(spark, root, limits):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    documents_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert Writer(limits=limits).write(documents_df, root) == 100
    assert sorted(
        document["id"] for batch in read_stored_documents(root) for document in batch
    ) == list(range(100))


def test_oversized_document_is_stored_without_truncation(spark, root):
    documents_df = spark.range(3, numPartitions=1).selectExpr(
        "repeat('x', if(id = 1, 21000000, 1)) AS text"
    )
    Writer(limits=BatchLimits(bytes=1000)).write(documents_df, root)
    assert len(read_stored_files(root)) == 3
    lengths_df = read_documents(spark, [root], documents_df.schema).selectExpr(
        "length(text)"
    )
    assert to_multiset(lengths_df) == to_multiset(zip([1, 21_000_000, 1]))


def test_rejects_invalid_writer_config():
    with pytest.raises(ValueError, match="mode"):
        Writer(mode="overwrite")
    with pytest.raises(ValueError, match="byte limit"):
        Writer("parquet", limits=BatchLimits(bytes=10))
    with pytest.raises(ValueError, match="positive"):
        BatchLimits(documents=0)


def test_role_bulk_requests_contain_each_full_document_once(spark, data_dir, root):
    limits = BatchLimits(documents=60, bytes=70_000)
    manifest_df = role_bulk_batches(spark, data_dir, root, limits)
    entries = manifest_df.collect()
    assert_packed(entries, limits)
    assert not re.search("body|Exchange|Window", executed_plan(manifest_df))
    assert len(read_stored_files(root)) <= len({row.writer for row in entries}) + 1

    expected = {
        document["jobRolePathId"]: document
        for document in run_sql(ROLE_DOCUMENTS, data_dir).to_pylist()
    }
    stored_entries = []
    for request in pq.read_table(root).to_pylist():
        lines = request["body"].encode().splitlines(keepends=True)
        writer = request["writer"]
        batch = request["batch"]
        for action_line, source_line in zip(lines[::2], lines[1::2], strict=True):
            document = json.loads(source_line)
            path_id = document["jobRolePathId"]
            assert json.loads(action_line) == {"index": {"_id": str(path_id)}}
            assert list(document.items()) == list(expected.pop(path_id).items())
            stored_entries.append(
                (
                    writer,
                    batch,
                    path_id,
                    document["jobRoleSubCategoryId"],
                    len(action_line + source_line),
                )
            )
    assert not expected
    assert sorted(stored_entries, key=lambda entry: entry[:2]) == [
        (row.writer, row.batch, row.jobRolePathId, row.jobRoleSubCategoryId, row.bytes)
        for row in sorted(entries, key=lambda row: (row.writer, row.position))
    ]


def test_identical_documents_without_id_field_get_unique_ids(spark):
    requests = pack_requests(
        build_index_entries(
            make_df(spark, "title string", [("same",)] * 6).repartition(2)
        )
    ).collect()
    assert (
        len(
            {
                action_line
                for request in requests
                for action_line in request.body.splitlines()[::2]
            }
        )
        == 6
    )


def test_bulk_request_is_assembled_across_arrow_record_batches(spark):
    entries_df = spark.range(23, numPartitions=1).selectExpr("id || ',' AS entry")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        bodies = [
            request.body
            for request in pack_requests(
                entries_df, BatchLimits(documents=10)
            ).collect()
        ]
    assert bodies == [
        "".join(f"{i}," for i in range(23)[start : start + 10]) for start in (0, 10, 20)
    ]
