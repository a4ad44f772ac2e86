"""A published dataset: immutable data folders, plus a commit log that determines which ones readers see.

::

    <root>/data/<id>/                the output of one write
    <root>/commits/0000000007.json   the current and previous snapshots; the highest number is the latest commit

Documents are always written to a new folder and become visible only when the next commit record is created. As a
result, a failed or incomplete run is never visible, and retaining or restoring the previous snapshot copies no data.
A target supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docforge.errors import PublishError
from docforge.sinks.documents import Writer
from docforge.sinks.layers import LayeredTable
from docforge.storage import ControlFileStore

Update = Callable[[LayeredTable, LayeredTable], tuple[LayeredTable, LayeredTable]]


@dataclass(frozen=True)
class Snapshot:
    """The documents produced by a run, and a journal of the state needed to update them incrementally."""

    run_id: str
    documents: LayeredTable
    journal: LayeredTable

    def describe(self) -> dict:
        return {
            "run_id": self.run_id,
            "documents": self.documents.describe(),
            "journal": self.journal.describe(),
        }


@dataclass(frozen=True)
class Commit:
    """The committed state of a target. Commit number 0 means that nothing has been published yet."""

    number: int = 0
    current: Snapshot | None = None
    previous: Snapshot | None = None

    def is_by(self, run_id: str) -> bool:
        return self.current is not None and self.current.run_id == run_id


class Target:
    """A dataset under ``root`` that is replaced or updated atomically.

    Every write takes a ``run_id``. Retrying the last run with the same id resumes it where it stopped,
    and is a no-op if it already completed.

    Args:
        writer: The writer used to store documents.
        schema: The required document schema. Also the schema of the empty DataFrame read from a new target.
        key: The upsert key columns. If omitted, the first update sets them.
        max_updates: The maximum number of updates on top of a full load before they are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        writer: Writer = Writer(),
        schema: StructType | None = None,
        key: Sequence[str] = (),
        max_updates: int = 8,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self._no_documents = LayeredTable(
            spark, f"{self.root}/data", writer, max_updates, schema, key=tuple(key)
        )
        self._no_journal = LayeredTable(
            spark, f"{self.root}/data", Writer("parquet"), max_updates
        )
        self._files = ControlFileStore(spark)

    def state(self) -> Commit:
        """Return the latest commit. Commit numbers are contiguous, so a binary search avoids listing them."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._commit_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return (
            Commit(number, **self._read_record(self._commit_path(number)))
            if number
            else Commit()
        )

    def is_new(self) -> bool:
        """Return whether the target has no commits yet."""
        return not self._files.exists(self._commit_path(1))

    def read(self) -> DataFrame:
        """Read the current snapshot's documents. Later commits do not affect the returned DataFrame."""
        return self._tables(self.state().current)[0].read()

    def read_previous(self) -> DataFrame:
        """Read the previous snapshot's documents."""
        return self._tables(self.state().previous)[0].read()

    def publish(
        self, documents: DataFrame, run_id: str | None = None, allow_empty: bool = False
    ) -> Snapshot:
        """Replace all documents and clear the journal, retaining the old state as the previous snapshot."""
        return self.update(self._full_load(documents, allow_empty), run_id)

    def stage(
        self, documents: DataFrame, run_id: str | None = None, allow_empty: bool = False
    ) -> str:
        """Write a full load without committing it, and return the run id to pass to ``promote``."""
        return self._prepare(
            self.state(), self._full_load(documents, allow_empty), run_id
        )

    def promote(self, run_id: str) -> Snapshot:
        """Commit a staged run, making it visible to readers."""
        return self._commit(self.state(), run_id)

    def has_written(self, run_id: str) -> bool:
        """Return whether the run is already staged or current, in which case a retry would write nothing."""
        return self._has_written(self.state(), run_id)

    def staged_runs(self) -> list[str]:
        """Return the ids of runs that finished writing but have not been committed."""
        names = self._files.names(
            f"{self._commit_path(self.state().number + 1)}.*.staged"
        )
        return [
            unquote(name.partition(".json.")[2].removesuffix(".staged"))
            for name in names
        ]

    def resume(self) -> Snapshot | None:
        """Promote the staged run, if there is one."""
        staged_run_ids = self.staged_runs()
        if len(staged_run_ids) > 1:
            raise PublishError(
                f"several runs are staged in {self.root}; promote one of {staged_run_ids}"
            )
        return self.promote(staged_run_ids[0]) if staged_run_ids else None

    def update(self, update_fn: Update, run_id: str | None = None) -> Snapshot | None:
        """Apply ``update_fn(documents, journal)`` to the current tables and commit both results atomically.

        If the tables are returned unchanged, nothing is committed and the previous snapshot is preserved.
        """
        state = self.state()
        run_id = self._prepare(state, update_fn, run_id)
        return (
            self._commit(state, run_id)
            if self._has_written(state, run_id)
            else state.current
        )

    def upsert(
        self, updates_df: DataFrame, key: Sequence[str], run_id: str | None = None
    ) -> Snapshot:
        """Upsert documents, replacing all existing ones with the same ``key``."""
        return self.update(
            lambda documents, journal: (documents.upsert(updates_df, key), journal),
            run_id,
        )

    def compact(self) -> Snapshot | None:
        """Compact all updates into a single layer for faster reads. Neither snapshot's documents change."""
        state = self.state()
        if state.current is None or len(state.current.documents.layers) == 1:
            return state.current
        compacted = Snapshot(
            state.current.run_id,
            *(table.compacted() for table in self._tables(state.current)),
        )
        return self._rewrite(state, compacted, state.previous)

    def rollback(self) -> Snapshot:
        """Restore the previous snapshot. The rolled-back snapshot is not retained as the new previous one."""
        state = self.state()
        if state.previous is None:
            raise PublishError(f"{self.root} has no previous snapshot to roll back to")
        return self._rewrite(state, state.previous, previous=None)

    def unused_folders(self) -> list[str]:
        """List folders that no snapshot or staged run references. Delete them only while no job is writing."""
        state = self.state()
        staged = [
            self._read_record(self._staged_path(state, run_id))["current"]
            for run_id in self.staged_runs()
        ]
        tables = [
            table
            for snapshot in (state.current, state.previous, *staged)
            for table in self._tables(snapshot)
        ]
        used = {layer.folder for table in tables for layer in table.layers}
        return [
            f"{self.root}/data/{name}"
            for name in self._files.names(f"{self.root}/data/*")
            if name not in used
        ]

    def _tables(self, snapshot: Snapshot | None) -> tuple[LayeredTable, LayeredTable]:
        return (
            (snapshot.documents, snapshot.journal)
            if snapshot
            else (self._no_documents, self._no_journal)
        )

    def _full_load(self, documents: DataFrame, allow_empty: bool) -> Update:
        def load(*_: LayeredTable) -> tuple[LayeredTable, LayeredTable]:
            loaded_table = self._no_documents.append(documents)
            if not loaded_table.layers[0].rows and not allow_empty:
                raise PublishError(f"refusing to publish no documents to {self.root}")
            return loaded_table, self._no_journal

        return load

    def _has_written(self, state: Commit, run_id: str) -> bool:
        return state.is_by(run_id) or self._files.exists(
            self._staged_path(state, run_id)
        )

    def _prepare(self, state: Commit, update_fn: Update, run_id: str | None) -> str:
        run_id = run_id or uuid.uuid4().hex
        if not self._has_written(state, run_id):
            current_tables = self._tables(state.current)
            if (updated_tables := update_fn(*current_tables)) != current_tables:
                record = _commit_record(
                    Snapshot(run_id, *updated_tables), state.current
                )
                self._files.create_text(self._staged_path(state, run_id), record)
        return run_id

    def _commit(self, state: Commit, run_id: str) -> Snapshot:
        if state.is_by(run_id):
            return state.current
        staged_path = self._staged_path(state, run_id)
        if not self._files.exists(staged_path):
            raise PublishError(
                f"run {run_id} has staged nothing on the current state of {self.root}"
            )
        commit_path = self._commit_path(state.number + 1)
        self._files.rename(staged_path, commit_path)
        return self._read_record(commit_path)["current"]

    def _rewrite(
        self, state: Commit, current: Snapshot, previous: Snapshot | None
    ) -> Snapshot:
        self._files.create_text(
            self._commit_path(state.number + 1), _commit_record(current, previous)
        )
        return current

    def _read_record(self, path: str) -> dict[str, Snapshot]:
        return {
            field_name: Snapshot(
                metadata["run_id"],
                self._no_documents.as_described(metadata["documents"]),
                self._no_journal.as_described(metadata["journal"]),
            )
            for field_name, metadata in json.loads(self._files.read_text(path)).items()
            if metadata
        }

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:010d}.json"

    def _staged_path(self, state: Commit, run_id: str) -> str:
        """Return the staging path. It includes the next commit number, so a superseded run finds nothing staged."""
        return f"{self._commit_path(state.number + 1)}.{quote(run_id, safe='')}.staged"


def _commit_record(current: Snapshot, previous: Snapshot | None) -> str:
    return json.dumps(
        {"current": current.describe(), "previous": previous and previous.describe()}
    )
