"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents that share a signature key form a bucket, and every pair of close signatures shares at least one
bucket. A candidate pair becomes an edge only if its full shingle sets meet the similarity threshold. Connected
components need far fewer edges than there are pairs, so a bucket is never expanded into all its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's hub, the document with the smallest id. This connects most
   of even a very large component. Similar documents share many keys, so buckets with the same hub are merged
   into one neighbourhood.
3. Only neighbours still in different components are compared pairwise. These comparisons run in tiles of
   bounded size, which return only the edges that connect two components.

Boilerplate shared by many unrelated documents also produces large neighbourhoods. For these, shared shingles are
counted first to prune the majority of documents, which cannot reach the threshold.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import hint_shuffle_hash, select_texts, exclude_documents
from docforge.llm.minhash import MinHash
from docforge.llm.words import (
    lengths_to_offsets,
    map_texts,
    expand_ranges,
    segment_sums,
)
from docforge.operators.graph import connected_components
from docforge.operators.joins import lookup_join
from docforge.storage import materialize, materialize_with_metric

SIGNATURES_PER_SLICE = 2048
# A document uses one unit of tile capacity, plus one more per this many shingles.
SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class NearDuplicates:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Attributes:
        threshold: Minimum similarity, inclusive. Below 0.75, configure ``minhash`` with more errors per chunk
            or shorter chunks, so that matching pairs stay within its maximum distance.
        minhash: Configuration for shingles, signatures and bucket keys.
        tile: Approximate capacity of each side of a tile (see ``SHINGLES_PER_PLACE``). Affects only performance.
    """

    threshold: float = 0.75
    minhash: MinHash = MinHash()
    tile: int = 512

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

        Null texts and texts without words never match. Rows that share an id are treated as one document,
        which can match through any of its texts. Rows with a null id are dropped.
        """
        corpus = select_texts(docs, id_col, text_col)
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        signatures = materialize(map_texts(corpus, self._sign, schema))
        canonical_ids = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        with_canonical_id = materialize(
            lookup_join(signatures, hint_shuffle_hash(canonical_ids), "digest").drop(
                "digest"
            )
        )
        deduplicated = with_canonical_id.filter("doc_id = first").drop("first")
        duplicates = with_canonical_id.filter("doc_id <> first").select(
            "doc_id", "first"
        )
        labelled = _add_component_id(
            with_canonical_id, self._components(corpus, deduplicated, duplicates)
        )
        return labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id = component AS kept",
        )

    def drop(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove near duplicates from ``docs``, keeping the rows with the smallest id in each group unchanged."""
        duplicate_ids = (
            self.groups(docs, id_col, text_col).filter("NOT kept").select("doc_id")
        )
        return exclude_documents(docs, duplicate_ids, id_col)

    def _components(
        self, corpus: DataFrame, signed: DataFrame, copies: DataFrame
    ) -> DataFrame:
        hub_pairs = materialize(self._spokes(signed))
        candidate_ids = hint_shuffle_hash(
            hub_pairs.selectExpr("explode(array(hub, doc_id)) AS doc_id").distinct()
        )
        corpus = materialize(corpus.join(candidate_ids, "doc_id", "left_semi")).hint(
            "merge"
        )

        close_pairs = _join_pair_documents(
            hub_pairs.filter("is_close").select("hub", "doc_id"), corpus
        )
        components = connected_components(
            map_texts(close_pairs, self._confirm, "hub long, doc_id long")
        )

        members = self._undecided(
            _add_component_id(hub_pairs.drop("is_close"), components), corpus
        )
        tiles = _tiles(lookup_join(members, corpus, "doc_id"), self.tile).groupBy(
            "hub", "i", "j"
        )
        edges = tiles.applyInArrow(lambda tile: self._link_tile(tile), "a long, b long")
        return connected_components(edges.union(components).union(copies))

    def _spokes(self, signed: DataFrame) -> DataFrame:
        """Pair each ``hub`` with each ``doc_id`` in its buckets, adding the latter's ``n_shingles`` and ``is_close``."""
        signatures = signed.select("doc_id", "signature")
        # Nearly all keys are distinct, so Spark's own partial aggregation would only fill memory and spill.
        partial_buckets = signatures.mapInArrow(
            self._bucket_parts, "key long, hub long, size long"
        ).repartition("key")
        buckets = partial_buckets.groupBy("key").agg(
            F.min("hub").alias("hub"), F.sum("size").alias("size")
        )
        keys = signatures.mapInArrow(self._keys, "key long, doc_id long")
        members = lookup_join(
            keys, materialize(buckets.filter("size > 1").drop("size")), "key", "inner"
        )
        pairs = _join_pair_documents(
            members.filter("doc_id <> hub").select("hub", "doc_id").distinct(),
            signed.hint("merge"),
        )
        return pairs.mapInArrow(
            self._measure, "hub long, doc_id long, n_shingles long, is_close boolean"
        )

    def _undecided(self, members: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return the members of neighbourhoods in which two components could still be merged."""
        mixed, max_outsiders = materialize_with_metric(
            _filter_mixed_neighbourhoods(members), F.max("outsiders")
        )
        if (max_outsiders or 0) <= self.tile:
            return mixed
        is_oversized = F.col("outsiders") > self.tile
        oversized = mixed.filter(is_oversized).select(*members.columns)
        oversized = lookup_join(
            oversized, self._shared_shingles(oversized, corpus), "component"
        )
        oversized = materialize(
            oversized.filter(
                F.col("shared") / F.col("n_shingles") >= self.threshold
            ).drop("shared")
        )
        # After pruning, neighbourhoods with the same boilerplate mostly overlap, so merge them under new hubs.
        hubs = oversized.groupBy("hub").agg(F.min("doc_id").alias("new_hub"))
        merged = (
            lookup_join(oversized, hubs, "hub")
            .withColumn("hub", F.col("new_hub"))
            .drop("new_hub")
            .distinct()
        )
        return mixed.filter(~is_oversized).unionByName(
            _filter_mixed_neighbourhoods(materialize(merged))
        )

    def _shared_shingles(self, crowd: DataFrame, corpus: DataFrame) -> DataFrame:
        """Count each ``component``'s shingles ``shared`` with any other, an upper bound on intersection size."""
        members = corpus.join(crowd.select("doc_id", "component").distinct(), "doc_id")
        shingles = materialize(
            map_texts(
                members, self._each_shingle, "component long, shingle long"
            ).distinct()
        )
        frequencies = shingles.groupBy("shingle").agg(
            F.min("component").alias("component"), F.count("*").alias("holders")
        )
        unshared = frequencies.filter("holders = 1")
        count_deltas = shingles.selectExpr("component", "1 AS n").union(
            unshared.selectExpr("component", "-1 AS n")
        )
        return count_deltas.groupBy("component").agg(F.sum("n").alias("shared"))

    def _reaches(self, intersection_size, size, other_size):
        return (
            intersection_size / np.maximum(size + other_size - intersection_size, 1)
            >= self.threshold
        )

    def _sign(self, batch: pa.RecordBatch) -> dict:
        sets = self.minhash.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingle_set) for shingle_set in sets],
            "digest": [
                hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
            ],
            "signature": [row.tobytes() for row in self.minhash.signatures(sets)],
        }

    def _each_shingle(self, batch: pa.RecordBatch) -> dict:
        sets = self.minhash.shingle_sets(batch["text"])
        components = np.repeat(
            batch["component"].to_numpy(), [len(shingle_set) for shingle_set in sets]
        )
        return {"component": components, "shingle": np.concatenate(sets).view(np.int64)}

    def _keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SIGNATURES_PER_SLICE):
                rows = batch[start : start + SIGNATURES_PER_SLICE]
                keys = self.minhash.keys(self.minhash.unpack(rows["signature"]))
                ids = np.repeat(rows["doc_id"].to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_pydict({"key": keys.ravel(), "doc_id": ids})

    def _bucket_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate keys within each slice of signatures, which is enough to reduce hot-key skew."""
        for keys in self._keys(batches):
            partial_buckets = (
                pa.table(keys)
                .group_by("key", use_threads=False)
                .aggregate([("doc_id", "min"), ([], "count_all")])
            )
            yield from partial_buckets.rename_columns(
                {"doc_id_min": "hub", "count_all": "size"}
            ).to_batches()

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_close = self.minhash.are_close(
                *map(self.minhash.unpack, (batch["signature"], batch["hub_signature"]))
            )
            yield batch.select(["hub", "doc_id", "n_shingles"]).append_column(
                "is_close", is_close
            )

    def _confirm(self, batch: pa.RecordBatch) -> dict:
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["hub_text"]]
        ).dictionary_encode()
        sets = self.minhash.shingle_sets(encoded_texts.dictionary)
        is_similar = []
        for member, hub in encoded_texts.indices.to_numpy().reshape(2, -1).T:
            intersection_size = len(
                np.intersect1d(sets[member], sets[hub], assume_unique=True)
            )
            is_similar.append(
                self._reaches(intersection_size, len(sets[member]), len(sets[hub]))
            )
        return {name: batch[name].filter(is_similar) for name in ("hub", "doc_id")}

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare each query document (``asks``) with the targets outside its component and return the new edges."""
        is_query = tile["asks"].to_numpy()
        components = tile["component"].to_numpy().copy()
        sets = self.minhash.shingle_sets(tile["text"].combine_chunks())
        signatures = self.minhash.signatures(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        last_query = np.full(len(vocabulary), -1)
        targets = np.flatnonzero(~is_query)
        edges = []
        for query in np.flatnonzero(is_query):
            candidates = targets[components[targets] != components[query]]
            candidates = candidates[
                self.minhash.are_close(signatures[candidates], signatures[query])
            ]
            if not len(candidates):
                continue
            last_query[shingle_ids[offsets[query] : offsets[query + 1]]] = query
            is_shared = (
                last_query[
                    shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == query
            )
            intersection_sizes = segment_sums(
                is_shared, lengths_to_offsets(sizes[candidates])
            )
            for component in np.unique(
                components[
                    candidates[
                        self._reaches(
                            intersection_sizes, sizes[query], sizes[candidates]
                        )
                    ]
                ]
            ):
                edges.append((components[query], component))
                components[components == component] = components[query]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _add_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, components.toDF("doc_id", "component"), "doc_id")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``documents`` to both sides of each pair, prefixing the hub's columns with ``hub_``."""
    hubs = documents.toDF(
        *("hub" if name == "doc_id" else f"hub_{name}" for name in documents.columns)
    )
    return lookup_join(
        lookup_join(pairs, documents, "doc_id", "inner"), hubs, "hub", "inner"
    )


def _filter_mixed_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep multi-component neighbourhoods, adding the tile capacity used in total (``places``) and by ``outsiders``.

    ``is_outsider`` flags members outside the neighbourhood's largest component, which needs no internal comparisons.
    """
    component_sizes = members.groupBy("hub", "component").agg(
        F.expr(f"sum(1 + n_shingles div {SHINGLES_PER_PLACE}) AS own")
    )
    totals = component_sizes.groupBy("hub").agg(
        F.expr("max(struct(own, component)).component AS largest"),
        F.expr("sum(own) AS places"),
        F.expr("sum(own) - max(own) AS outsiders"),
    )
    mixed = lookup_join(members, totals.filter("outsiders > 0"), "hub", "inner")
    return mixed.withColumn("is_outsider", F.expr("component <> largest")).drop(
        "largest"
    )


def _tiles(members: DataFrame, side: int) -> DataFrame:
    """Assign members to tiles, each comparing a neighbourhood's query block ``i`` with a target block ``j <= i``.

    Only members outside the largest component act as queries. Their blocks are numbered upwards from 0, and
    those of the largest component downwards.
    """
    block_exprs = {
        "top": f"(outsiders - 1) div {side}",
        "bottom": f"-((places - outsiders - 1) div {side})",
        "own": "if(is_outsider, pmod(xxhash64(doc_id), top + 1), -pmod(xxhash64(doc_id), 1 - bottom))",
    }
    for name, block_expr in block_exprs.items():
        members = members.withColumn(name, F.expr(block_expr))
    query_tiles = (
        "transform(sequence(bottom, own), j -> (own AS i, j AS j, true AS asks))"
    )
    target_tiles = "transform(sequence(greatest(own, 0), top), i -> (i AS i, own AS j, false AS asks))"
    tiles = f"inline(if(is_outsider, concat({query_tiles}, {target_tiles}), {target_tiles}))"
    return members.selectExpr("hub", "component", "text", tiles)
