"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark functions.

A directory maps the leading bits of a text's hash key to a bucket. A bucket over capacity is split on its next
bit, and the directory doubles when it runs out of bits (Fagin et al., "Extendible Hashing", 1979). Each
partition owns the buckets of one key range. It chains texts with the same key and compares them byte for byte,
so hash collisions never merge different texts.

Splitting a bucket cannot separate duplicates of one text. Skewed keys are instead salted across overflow pages
in different partitions, and only the head of each page's chain is compared across pages.

Texts are shuffled once. An index folder contains::

    directory/          slot, local_depth and bucket
    buckets/bucket=N/   one entry per row; the head of each duplicate group also stores the full row
    overflow/           merged groups for keys that span multiple pages
    index.json          written last, so an index is either complete or absent
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.llm.corpus import column, shuffle_partitions, select_texts
from docforge.operators.joins import lookup_join
from docforge.storage import (
    ControlFileStore,
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

KEY_BITS = 62
# Limits directory slots and skewed keys to 2**22 each, which bounds the size of both broadcast tables.
MAX_DEPTH = 22
PAGES_PER_BUCKET = 4
# Buckets shrink for a small corpus so that it still uses every core, but not below this size.
MIN_BUCKET_BYTES = 1 << 18
ENTRY_BYTES = 64

CHAIN_KEY = ["key", "page", "head_id", "text_sha256"]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


class HashIndex:
    """An index of the exact duplicate groups in a corpus, ignoring ASCII case.

    Null and empty texts form one group. Exactly one row is kept per group: the one with the largest id, even if
    that row is itself duplicated. Rows with a null id are dropped, and empty input produces an empty index.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open the index that ``build`` wrote to ``path``."""
        metadata = json.loads(ControlFileStore(spark).read_text(f"{path}/index.json"))
        self.depth = metadata["depth"]
        self._key_bits = metadata["key_bits"]
        self._columns = metadata["columns"]
        self._text_field = metadata["text_field"]
        self.directory = spark.read.parquet(f"{path}/directory")
        self.entries = spark.read.schema(
            StructType.fromJson(metadata["entries"])
        ).parquet(f"{path}/buckets")
        self._overflow = spark.read.parquet(f"{path}/overflow")

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        bucket_bytes: int = 128 << 20,
        key_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Build an index of ``docs`` in the new folder ``path``.

        If ``path`` is omitted, the index is written to a scratch folder that lasts as long as the application.
        Reducing ``key_bits`` lengthens the collision chains but does not affect results.
        """
        spark = docs.sparkSession
        path = path or create_scratch_folder(spark, "hash-index")
        fields = {name: f"c{position}" for position, name in enumerate(docs.columns)}
        row_struct = F.struct(
            *(column(name).alias(field) for name, field in fields.items())
        ).alias("row")
        keyed = select_texts(docs, id_col, text_col, row_struct).withColumn(
            "key", _key(F.col("text"), key_bits)
        )

        key_sizes = keyed.groupBy("key").agg(
            F.sum(F.octet_length("text") + ENTRY_BYTES).alias("bytes")
        )
        key_sizes, total_bytes = materialize_with_metric(
            key_sizes, F.coalesce(F.sum("bytes"), F.lit(0))
        )
        partition_bytes = max(total_bytes // shuffle_partitions(docs), MIN_BUCKET_BYTES)
        capacity = max(
            min(bucket_bytes, partition_bytes),
            (total_bytes * PAGES_PER_BUCKET >> MAX_DEPTH) + 1,
        )
        key_sizes = key_sizes.withColumn(
            "pages", F.ceil(F.col("bytes") * PAGES_PER_BUCKET / capacity)
        )
        max_depth = min(MAX_DEPTH, key_bits)
        min_depth = min(max((total_bytes // capacity).bit_length() - 1, 0), max_depth)
        directory, depth = _grow_directory(key_sizes, min_depth, max_depth, capacity)
        directory.write.parquet(f"{path}/directory")

        bucketed = _partition_by_bucket(
            _lookup_buckets(keyed, directory, depth),
            key_sizes,
            depth,
            owners=2 << min_depth,
        )
        entries = _build_duplicate_chains(bucketed, fields[text_col])
        entries.write.partitionBy("bucket").parquet(f"{path}/buckets")
        stored_entries = spark.read.schema(entries.schema).parquet(f"{path}/buckets")
        _merge_overflow_pages(stored_entries, fields[text_col]).write.parquet(
            f"{path}/overflow"
        )

        metadata = {
            "depth": depth,
            "key_bits": key_bits,
            "columns": docs.columns,
            "text_field": fields[text_col],
            "entries": entries.schema.jsonValue(),
        }
        ControlFileStore(spark).create_text(f"{path}/index.json", json.dumps(metadata))
        return cls(spark, path)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row.

        ``keep_id`` is the id of the row kept for the duplicate group.
        """
        single_page_groups = self.entries.filter("NOT overflows").selectExpr(
            "doc_id",
            "head_id AS keep_id",
            "copies AS group_size",
            "is_head AS kept",
            "text_sha256",
        )
        overflow_groups = lookup_join(
            self.entries.filter("overflows"), self._overflow, CHAIN_KEY
        ).selectExpr(
            "doc_id", "keep_id", "group_size", "is_head AND wins AS kept", "text_sha256"
        )
        return single_page_groups.union(overflow_groups)

    def distinct_rows(self) -> DataFrame:
        """Return the deduplicated rows with the columns of the indexed table."""
        return self._heads().select("row.*").toDF(*self._columns)

    def find(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Look up ``docs`` and return each ``doc_id`` with the ``keep_id`` of its indexed duplicate, or null.

        Only the buckets that these documents hash to are read.
        """
        probes = select_texts(docs, id_col, text_col).withColumn(
            "key", _key(F.col("text"), self._key_bits)
        )
        buckets = (
            _lookup_buckets(probes, self.directory, self.depth)
            .agg(F.collect_set("bucket"))
            .first()[0]
        )
        heads = self._heads().filter(F.col("bucket").isin(buckets))
        lookup = heads.select(
            "key",
            _normalized_text(self._text_field).alias("text"),
            F.col("doc_id").alias("keep_id"),
        )
        joined = lookup_join(
            probes.withColumn("text", ascii_lower(F.col("text"))),
            lookup,
            ["key", "text"],
        )
        return joined.select("doc_id", "keep_id")

    def _heads(self) -> DataFrame:
        heads = self.entries.filter("is_head")
        overflow_heads = lookup_join(
            heads.filter("overflows"),
            self._overflow.filter("wins"),
            CHAIN_KEY,
            "left_semi",
        )
        return heads.filter("NOT overflows").union(overflow_heads)


def _key(text: Column, key_bits: int) -> Column:
    """Compute the hash key. Full lowercasing is faster than ``ascii_lower`` and can only add collisions."""
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.lower(text)), 64 - key_bits),
        KEY_BITS - key_bits,
    )


def _normalized_text(text_field: str) -> Column:
    return ascii_lower(F.coalesce(F.col("row")[text_field].cast("string"), F.lit("")))


def _lookup_buckets(df: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    return df.withColumn("slot", F.shiftright("key", KEY_BITS - depth)).join(
        F.broadcast(directory), "slot", "left"
    )


def _grow_directory(
    key_sizes: DataFrame, depth: int, max_depth: int, capacity: int
) -> tuple[DataFrame, int]:
    """Split buckets until each fits ``capacity`` or reaches ``max_depth``. A bucket's id is its first slot."""
    slots = key_sizes.sparkSession.range(0, 1 << depth, numPartitions=1)
    directory = slots.selectExpr(
        "id AS slot", f"{depth} AS local_depth", "id AS bucket"
    )
    while True:
        by_bucket = _lookup_buckets(key_sizes, directory, depth).groupBy(
            "bucket", "local_depth"
        )
        overfull = by_bucket.agg(F.expr("sum(bytes / pages) AS load")).filter(
            f"load > {capacity}"
        )
        overfull, deepest = materialize_with_metric(
            overfull.filter(f"local_depth < {max_depth}"), F.max("local_depth")
        )
        if deepest is None:
            return directory, depth
        directory = directory.join(
            overfull, ["bucket", "local_depth"], "left"
        ).selectExpr("slot", "local_depth + int(load IS NOT NULL) AS local_depth")
        if deepest == depth:
            directory = directory.selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot", "local_depth"
            )
            depth += 1
        first_slot = F.expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
        directory = materialize(directory.withColumn("bucket", first_slot))


def _partition_by_bucket(
    df: DataFrame, key_sizes: DataFrame, depth: int, owners: int
) -> DataFrame:
    """Range-partition buckets into ``owners`` partitions, spreading overflow pages over subsequent partitions."""
    skewed_keys = key_sizes.filter("pages > 1").select("key", "pages")
    salted = df.join(F.broadcast(skewed_keys), "key", "left").selectExpr(
        "bucket",
        "key",
        "doc_id",
        "row",
        "pages IS NOT NULL AS overflows",
        "pmod(xxhash64(doc_id), coalesce(pages, 1)) AS page",
    )
    partition_id = (
        F.shiftright(F.col("bucket") * owners, depth) + F.col("page")
    ) % owners
    return salted.withColumn("owner", partition_id.cast("int")).repartitionById(
        owners, "owner"
    )


def _build_duplicate_chains(bucketed: DataFrame, text_field: str) -> DataFrame:
    """Group each partition's rows by key and normalized text, marking the largest id as the head of each chain."""
    window = Window.partitionBy("bucket", "owner", "key", "page", "text").orderBy(
        F.desc("doc_id")
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chains = bucketed.withColumn("text", _normalized_text(text_field)).withColumns(
        {
            "is_head": F.row_number().over(window) == 1,
            "head_id": F.max("doc_id").over(unbounded_window),
            "copies": F.count("*").over(unbounded_window),
            "text_sha256": F.sha2("text", 256),
        }
    )
    return chains.withColumn("row", F.when(F.col("is_head"), F.col("row"))).drop(
        "owner", "text"
    )


def _merge_overflow_pages(entries: DataFrame, text_field: str) -> DataFrame:
    """Merge duplicate groups across a skewed key's overflow pages by comparing the chain heads' normalized text."""
    window = Window.partitionBy("key", "text").orderBy(F.desc("doc_id"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    heads = entries.filter("overflows AND is_head").withColumn(
        "text", _normalized_text(text_field)
    )
    return heads.select(
        *CHAIN_KEY,
        F.max("doc_id").over(unbounded_window).alias("keep_id"),
        F.sum("copies").over(unbounded_window).alias("group_size"),
        (F.row_number().over(window) == 1).alias("wins"),
    )
