import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docforge.errors import FieldError, PublishError
from docforge.operators.batching import BatchLimits
from docforge.sinks.documents import Writer
from docforge.sinks.snapshots import Target
from tests.support import to_multiset, with_failing_column, make_df, read_stored_files


@pytest.fixture
def target(spark, root):
    return Target(
        spark,
        root,
        Writer(limits=BatchLimits(documents=2)),
        make_dataset(spark, "x").schema,
    )


def make_dataset(spark, name: str, num_rows: int = 5):
    return spark.range(num_rows, numPartitions=1).select(
        "id", F.lit(name).alias("name")
    )


def replace_keys(target: Target, keys_df, replacement_df):
    return target.update(
        lambda documents, journal: (
            documents.replace_keys(keys_df, replacement_df),
            journal,
        )
    )


def read_snapshot_names(target: Target) -> tuple[str, str]:
    """Return the sorted dataset names in the current and previous snapshots, one letter per document."""
    snapshots = target.read(), target.read_previous()
    return tuple("".join(sorted(row.name for row in df.collect())) for df in snapshots)


def test_publish_replaces_current_snapshot_and_retains_previous(spark, target):
    assert read_snapshot_names(target) == ("", "")
    target.publish(make_dataset(spark, "x"))
    assert read_snapshot_names(target) == ("xxxxx", "")
    first_snapshot_df = target.read()
    target.publish(make_dataset(spark, "y", 2))
    assert read_snapshot_names(target) == ("yy", "xxxxx")
    assert first_snapshot_df.count() == 5


def test_failed_write_is_not_visible_and_can_be_retried_without_cleanup(spark, target):
    target.publish(make_dataset(spark, "x"))
    with pytest.raises(Exception, match="made to fail"):
        target.publish(
            with_failing_column(make_dataset(spark, "z"), "name", when="id = 4"),
            run_id="nightly",
        )
    assert read_snapshot_names(target) == ("xxxxx", "")
    assert target.staged_runs() == []
    target.publish(make_dataset(spark, "z"), run_id="nightly")
    assert read_snapshot_names(target) == ("zzzzz", "xxxxx")
    assert len(target.unused_folders()) == 1


def test_interrupted_run_resumes_from_persisted_state(spark, target):
    target.publish(make_dataset(spark, "x"))
    target.stage(make_dataset(spark, "y"), run_id="2025-01-01T02:00/a.b")
    assert read_snapshot_names(target) == ("xxxxx", "")
    restarted = Target(spark, target.root)
    assert restarted.unused_folders() == []
    assert restarted.resume().run_id == "2025-01-01T02:00/a.b"
    assert read_snapshot_names(restarted) == ("yyyyy", "xxxxx")
    assert restarted.resume() is None


def test_publish_is_idempotent_for_same_run_id(spark, target):
    target.publish(make_dataset(spark, "x"))
    target.stage(make_dataset(spark, "y"), run_id="second")
    for _ in range(2):
        target.publish(
            with_failing_column(make_dataset(spark, "y"), "name"), run_id="second"
        )
    assert read_snapshot_names(target) == ("yyyyy", "xxxxx")


def test_stale_run_cannot_be_promoted(spark, target):
    stale_run_id = target.stage(make_dataset(spark, "x"))
    target.stage(make_dataset(spark, "y"), run_id="other")
    with pytest.raises(PublishError, match="several runs"):
        target.resume()
    target.promote("other")
    with pytest.raises(PublishError, match="staged nothing"):
        target.promote(stale_run_id)
    assert read_snapshot_names(target) == ("yyyyy", "")


def test_update_fails_on_concurrent_commit(spark, target):
    def append_with_concurrent_publish(documents, journal):
        target.publish(make_dataset(spark, "y"))
        return documents.append(make_dataset(spark, "x")), journal

    with pytest.raises(PublishError, match="another run"):
        target.update(append_with_concurrent_publish)
    assert read_snapshot_names(target) == ("yyyyy", "")


def test_publish_rejects_empty_input_or_schema_mismatch(spark, target):
    target.publish(make_dataset(spark, "x"))
    with pytest.raises(PublishError, match="no documents"):
        target.publish(make_dataset(spark, "y", 0))
    with pytest.raises(FieldError, match="missing field name"):
        target.publish(spark.range(1))
    assert read_snapshot_names(target) == ("xxxxx", "")


def test_rollback_restores_previous_snapshot_only_once(spark, target):
    target.publish(make_dataset(spark, "x"))
    target.publish(make_dataset(spark, "y"))
    target.rollback()
    files = read_stored_files(target.root)
    with pytest.raises(PublishError, match="no previous"):
        target.rollback()
    assert read_stored_files(target.root) == files
    assert read_snapshot_names(target) == ("xxxxx", "")


def test_updates_do_not_modify_existing_files(spark, target):
    target.publish(make_dataset(spark, "x"))
    files = read_stored_files(target.root)
    target.update(
        lambda documents, journal: (
            documents.append(make_dataset(spark, "a", 1)),
            journal,
        )
    )
    assert read_snapshot_names(target) == ("axxxxx", "xxxxx")
    target.upsert(make_dataset(spark, "u", 2), ["id"])
    assert read_snapshot_names(target) == ("uuxxx", "axxxxx")
    replace_keys(target, spark.range(4), make_dataset(spark, "r", 1))
    assert read_snapshot_names(target) == ("rx", "uuxxx")
    assert files.items() <= read_stored_files(target.root).items()

    assert len(target.compact().documents.layers) == 1
    assert read_snapshot_names(target) == ("rx", "uuxxx")
    with pytest.raises(PublishError, match="key"):
        target.upsert(make_dataset(spark, "u"), ["name"])


def test_auto_compaction_preserves_documents(spark, root):
    target = Target(spark, root, Writer("parquet"), max_updates=2)
    rng, ids = random.Random(5), [None, *range(23)]
    expected = [(key, -1) for key in ids]
    base_folders = {
        target.publish(make_df(spark, "id int, step int", expected))
        .documents.layers[0]
        .folder
    }
    for step in range(7):
        keys = rng.sample(ids, 4)
        new_rows = [(key, step) for key in keys[:2] * 2]
        snapshot = replace_keys(
            target,
            make_df(spark, "id int", zip(keys)),
            make_df(spark, "id int, step int", new_rows),
        )
        expected = [row for row in expected if row[0] not in keys] + new_rows
        base_folders.add(snapshot.documents.layers[0].folder)
        assert len(snapshot.documents.layers) <= 3
        assert to_multiset(target.read()) == to_multiset(expected)
    assert len(base_folders) == 2


def test_finds_latest_commit_for_any_log_length(spark, target):
    target.publish(make_dataset(spark, "x"))
    commits_dir = Path(target.root, "commits")
    record = json.loads((commits_dir / "0000000001.json").read_text())
    for commit_number in range(2, 19):
        (commits_dir / f"{commit_number:010d}.json").write_text(json.dumps(record))
        assert target.state().number == commit_number


def test_read_fails_on_malformed_record(spark, target):
    (folder,) = target.publish(make_dataset(spark, "x")).documents.folders()
    # Simulate a partial write with a truncated JSON record.
    Path(folder, "part-damaged.json").write_text('{"id": 7, "na')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        target.read().collect()
