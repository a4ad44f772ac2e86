"""A merge-on-read table that supports updates by key without rewriting existing data.

::

    <root>/<id>/rows/   the rows of one write
    <root>/<id>/keys/   the keys it replaces in earlier layers; omitted if they are just the keys of its rows

A table is a list of these layers: a base load followed by updates. Reads filter out replaced rows with a join.
Layers are immutable, so every update returns a new table and the previous version stays readable.

A clustered table partitions each large layer into ``rows/_part=N/`` by the leading bits of one column's hash.
Lookups on that column can then prune all other partitions.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.errors import PublishError
from docforge.operators.fields import conform_to_schema
from docforge.operators.frames import empty_frame, union_all
from docforge.operators.joins import lookup_join, semi_join
from docforge.operators.screens import split_by_bloom_filter
from docforge.sinks.documents import Writer, read_documents
from docforge.storage import ControlFileStore

ROWS_PER_PART = 1_000_000
# Caps the number of partitions per layer, and therefore the number of paths a read can request.
MAX_PARTITION_BITS = 20
# Up to this limit, each task writes its own file per partition. More partitions would make those files too small.
MAX_UNSHUFFLED_PARTITION_BITS = 6
# Below this row count, joining directly is faster than applying a Bloom filter first.
MIN_SCREENED_ROWS = 100_000


@dataclass(frozen=True)
class Layer:
    """Metadata for one layer: its folder, row count and replaced key count. It has ``2 ** part_bits`` partitions."""

    folder: str
    rows: int
    replaced_keys: int = 0
    lists_keys: bool = False
    part_bits: int = 0


@dataclass(frozen=True)
class KeyList:
    """The keys that a layer will replace, as stored in its ``folder``, and their ``count``."""

    folder: str
    keys: DataFrame
    count: int


@dataclass(frozen=True)
class LayeredTable:
    """A table stored as layers under ``root``, oldest first. A new table takes its schema from the first write.

    Once ``max_updates`` update layers accumulate, they are compacted to keep reads fast.
    """

    spark: SparkSession
    root: str
    writer: Writer
    max_updates: int
    schema: StructType | None = None
    layers: tuple[Layer, ...] = ()
    key: tuple[str, ...] = ()
    cluster: str | None = None

    def describe(self) -> dict:
        """Return the metadata needed to restore this table."""
        schema = self.schema and self.schema.jsonValue()
        layers = list(map(asdict, self.layers))
        layout = {
            "format": self.writer.format,
            "key": self.key,
            "cluster": self.cluster,
        }
        return {**layout, "schema": schema, "layers": layers}

    def as_described(self, metadata: dict) -> "LayeredTable":
        """Restore a table under the same root from the metadata returned by ``describe``."""
        return replace(
            self,
            writer=(
                self.writer
                if self.writer.format == metadata["format"]
                else Writer(metadata["format"])
            ),
            schema=metadata["schema"] and StructType.fromJson(metadata["schema"]),
            layers=tuple(Layer(**layer) for layer in metadata["layers"]),
            key=tuple(metadata["key"]),
            cluster=metadata.get("cluster"),
        )

    def clustered_by(self, column: str) -> "LayeredTable":
        """Return a table that hash-partitions new layers by ``column``, unless it already has a cluster column."""
        return replace(self, cluster=self.cluster or column)

    def folders(self) -> list[str]:
        """Return the data path of each layer."""
        return [f"{self.root}/{layer.folder}/rows" for layer in self.layers]

    def read(self) -> DataFrame:
        """Return all rows that have not been replaced by a later layer."""
        return self._read()

    def read_matching(self, values: DataFrame, replaced_too: bool = False) -> DataFrame:
        """Return the rows that match ``values`` on the cluster column."""
        return semi_join(self.read_covering(values, replaced_too), values, self.cluster)

    def read_covering(self, values: DataFrame, replaced_too: bool = False) -> DataFrame:
        """Return a superset of ``read_matching`` without its shuffle. Any extra cluster value includes all its rows.

        ``replaced_too`` skips the join that removes replaced rows, for callers that only need rows that are never
        replaced.
        """
        hash_prefixes = None
        if any(layer.part_bits for layer in self.layers):
            hash_prefixes = {
                row[0]
                for row in values.select(self._part(MAX_PARTITION_BITS))
                .distinct()
                .collect()
            }
        rows = (
            self._scan(self.layers, self.schema, hash_prefixes)
            if replaced_too
            else self._read(hash_prefixes)
        )
        return (
            split_by_bloom_filter(rows, values, self.cluster).possible
            if _row_count(self.layers) >= MIN_SCREENED_ROWS
            else rows
        )

    def read_last_layer(self) -> DataFrame:
        """Return only the rows from the most recent write."""
        return replace(self, layers=self.layers[-1:]).read()

    def append(self, rows: DataFrame, expected_rows: int = 0) -> "LayeredTable":
        """Append rows. ``expected_rows`` sizes a clustered table's partitions so large inputs are not written twice."""
        table = self._ready_for(rows, ())
        return replace(
            table,
            layers=(*table.layers, table._write(rows, expected_rows=expected_rows)),
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], expected_rows: int = 0
    ) -> "LayeredTable":
        """Insert rows, replacing all existing rows with the same ``key``. See ``append`` for ``expected_rows``."""
        table = self._ready_for(rows, tuple(key))
        layer = table._write(rows, expected_rows=expected_rows)
        return replace(
            table, layers=(*table.layers, replace(layer, replaced_keys=layer.rows))
        )

    def list_keys(self, keys: DataFrame) -> KeyList:
        """Stage the keys for one ``replace_keys`` call so they can be read back while building its rows."""
        schema = StructType(
            [(self.schema or keys.schema)[name] for name in keys.columns]
        )
        folder = uuid.uuid4().hex
        path = f"{self.root}/{folder}/keys"
        key_count = Writer("parquet").write(conform_to_schema(keys, schema), path)
        return KeyList(
            folder, read_documents(self.spark, [path], schema, "parquet"), key_count
        )

    def replace_keys(
        self, keys: DataFrame | KeyList, rows: DataFrame
    ) -> "LayeredTable":
        """Replace all rows matching ``keys`` with ``rows``. Keys with no replacement rows are deleted."""
        key_cols = keys.keys.columns if isinstance(keys, KeyList) else keys.columns
        table = self._ready_for(rows, tuple(key_cols))
        return replace(table, layers=(*table.layers, table._write(rows, keys)))

    def compacted(self) -> "LayeredTable":
        """Return the table compacted into a single layer, which can be read without a join."""
        return (
            replace(self, layers=(self._write(self.read()),))
            if len(self.layers) > 1
            else self
        )

    def _read(self, hash_prefixes: set[int] | None = None) -> DataFrame:
        if not self.layers:
            if self.schema is None:
                raise PublishError(f"there is no such snapshot in {self.root}")
            return empty_frame(self.spark, self.schema)
        replaced_keys = self._replaced_keys(hash_prefixes)
        if replaced_keys is None:
            return self._scan(self.layers, self.schema, hash_prefixes)
        *earlier, last = (
            self._scan([layer], self.schema, hash_prefixes) for layer in self.layers
        )
        return (
            self._without_replaced(
                _union_layers(dict(enumerate(earlier))), replaced_keys
            )
            .drop("_layer")
            .unionByName(last)
        )

    def _without_replaced(self, rows: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        """Filter out rows whose key was replaced in a later layer. ``rows`` covers all layers except the last.

        For large tables, a Bloom filter limits how many full rows are joined. If few keys were replaced, unaffected
        rows bypass the join. If many were, the current rows are first identified by a key-only join.
        """

        def drop_replaced(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(df, replaced_keys, self.key, match_nulls=True)
            return joined_df.filter("_layer >= coalesce(_replaced_in, 0)").drop(
                "_replaced_in"
            )

        row_count = _row_count(self.layers[:-1])
        id_cols = [*self.key, "_layer"]
        if row_count < MIN_SCREENED_ROWS:
            return drop_replaced(rows)
        if 2 * sum(layer.replaced_keys for layer in self.layers[1:]) < row_count:
            candidate_df, unaffected_df = split_by_bloom_filter(
                rows, replaced_keys, self.key
            )
            return unaffected_df.unionByName(drop_replaced(candidate_df))
        return drop_replaced(
            split_by_bloom_filter(
                rows, drop_replaced(rows.select(*id_cols)), id_cols
            ).possible
        )

    def _ready_for(self, rows: DataFrame, key: tuple[str, ...]) -> "LayeredTable":
        if key and self.key and key != self.key:
            raise PublishError(
                f"the table in {self.root} has the key {self.key}, not {key}"
            )
        table = replace(self, schema=self.schema or rows.schema, key=key or self.key)
        return table._folded() if len(table.layers) > table.max_updates else table

    def _folded(self) -> "LayeredTable":
        """Compact the update layers into one. The base layer is rewritten only once they reach half its size."""
        base_layer, *updates = self.layers
        if (
            2 * sum(max(layer.rows, layer.replaced_keys) for layer in updates)
            >= base_layer.rows
        ):
            return self.compacted()
        replaced_keys = self._replaced_keys()
        keys = None if replaced_keys is None else replaced_keys.drop("_replaced_in")
        return replace(
            self,
            layers=(
                base_layer,
                self._write(replace(self, layers=tuple(updates)).read(), keys),
            ),
        )

    def _write(
        self,
        rows: DataFrame,
        keys: DataFrame | KeyList | None = None,
        expected_rows: int = 0,
    ) -> Layer:
        rows = conform_to_schema(rows, self.schema)
        staged = self.list_keys(keys) if isinstance(keys, DataFrame) else keys
        layer = self._write_parts(
            rows,
            self._part_bits(expected_rows),
            staged.folder if staged else uuid.uuid4().hex,
        )
        if layer.part_bits < self._part_bits(layer.rows):
            return self._write(
                self._scan([layer], self.schema), staged and staged.keys, layer.rows
            )
        return (
            replace(layer, replaced_keys=staged.count, lists_keys=True)
            if staged
            else layer
        )

    def _write_parts(self, rows: DataFrame, bits: int, folder: str) -> Layer:
        writer = self.writer.compressed()
        if bits:
            rows = rows.withColumn("_part", self._part(bits))
            writer = replace(writer, partition_by=("_part",))
        if bits > MAX_UNSHUFFLED_PARTITION_BITS:
            # Unlike repartition, rebalance can split a skewed partition across several tasks.
            rows = rows.hint("rebalance", "_part")
        return Layer(
            folder, writer.write(rows, f"{self.root}/{folder}/rows"), part_bits=bits
        )

    def _part_bits(self, rows: int) -> int:
        return (
            min((rows // ROWS_PER_PART).bit_length(), MAX_PARTITION_BITS)
            if self.cluster
            else 0
        )

    def _part(self, bits: int) -> Column:
        cluster_col = F.col(self.cluster).cast(self.schema[self.cluster].dataType)
        return F.shiftrightunsigned(F.xxhash64(cluster_col), 64 - bits)

    def _replaced_keys(self, hash_prefixes: set[int] | None = None) -> DataFrame | None:
        """Return each replaced key with the index of the last layer that replaced it."""
        updates = enumerate(self.layers[1:], start=1)
        keys = {
            index: self._keys_of(layer, hash_prefixes)
            for index, layer in updates
            if layer.replaced_keys
        }
        return (
            _union_layers(keys)
            .groupBy(*self.key)
            .agg(F.expr("max(_layer) AS _replaced_in"))
            if keys
            else None
        )

    def _keys_of(self, layer: Layer, hash_prefixes: set[int] | None) -> DataFrame:
        if layer.lists_keys:
            return read_documents(
                self.spark,
                [f"{self.root}/{layer.folder}/keys"],
                self._key_schema(),
                "parquet",
            )
        return self._scan([layer], self._key_schema(), hash_prefixes)

    def _key_schema(self) -> StructType:
        return StructType([self.schema[name] for name in self.key])

    def _scan(
        self,
        layers: Sequence[Layer],
        schema: StructType,
        hash_prefixes: set[int] | None = None,
    ) -> DataFrame:
        folders = [
            folder
            for layer in layers
            for folder in self._folders_of(layer, hash_prefixes)
        ]
        return read_documents(self.spark, folders, schema, self.writer.format)

    def _folders_of(self, layer: Layer, hash_prefixes: set[int] | None) -> list[str]:
        """Return the layer's data paths, pruned to the partitions that cover ``hash_prefixes`` if given."""
        path = f"{self.root}/{layer.folder}/rows"
        if hash_prefixes is None or not layer.part_bits:
            return [path]
        part_ids = {
            prefix >> (MAX_PARTITION_BITS - layer.part_bits) for prefix in hash_prefixes
        }
        return list(
            filter(
                ControlFileStore(self.spark).exists,
                (f"{path}/_part={part}" for part in sorted(part_ids)),
            )
        )


def _row_count(layers: Sequence[Layer]) -> int:
    return sum(layer.rows for layer in layers)


def _union_layers(layer_dfs: dict[int, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr("*", f"{index} AS _layer") for index, df in layer_dfs.items()
    )
