"""Near-duplicate detection using min-max hashing.

Each permutation of the shingles yields two signature values, its minimum and its maximum (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013). This needs half the hashing of standard MinHash, and the
fraction of matching values is still an unbiased estimate of Jaccard similarity, with lower variance.

The algorithm avoids materializing all pairs in a group:

1. Documents with identical shingle sets collapse into one *node*, identified by their minimum id.
2. Nodes that match in an LSH band share a bucket. Overlapping buckets merge into *neighbourhoods*, each
   keyed by a ``hub`` node, so a shingle set is shuffled roughly once instead of once per band.
3. Each neighbourhood is split into chunks of bounded size. A task compares the full sets in a chunk and
   returns a spanning forest of the similarity edges. This connects large duplicate clusters at linear cost.
4. In multi-chunk neighbourhoods, nodes with too many unique shingles to match any other node are pruned.
   This handles large groups that only share a common passage, also at linear cost.
5. The remaining nodes outside a neighbourhood's largest component are compared with all of its chunks,
   one tile (pair of chunks) at a time, so every candidate pair that could change a component is verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from tapemart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    to_list_array,
    counts_to_row_indices,
    runs,
    mix64,
    split_batches,
    rolling_hashes,
)
from tapemart.llm.corpus import join_on_doc_id, select_text_columns
from tapemart.llm.words import split_on_space
from tapemart.operators.graphs import contract_to_stars
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.session import materialize

# Fixed overhead added to a node's shingle count to get its weight. This also bounds the number of nodes per chunk.
_NODE_WEIGHT = 1000
_MATRIX_COLUMNS = 4096
_MAX_LSH_BANDS = 70
_SLICE_SCHEMA = "hub long, slice long, shingles array<long>, holders array<long>, alone array<boolean>"


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes shingle sets, min-max signatures and LSH band keys."""

    shingle_words: int = 5
    bands: int = 40
    permutations_per_band: int = 4
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float = 4e-6
    ) -> "MinMaxHasher":
        """Choose the widest bands, and enough of them, to meet ``false_negative_rate`` for a pair at ``threshold``."""
        for permutations in (4, 3, 2, 1):
            band_match_probability = min(threshold, 0.99) ** (2 * permutations)
            bands = math.ceil(
                math.log(false_negative_rate) / math.log1p(-band_match_probability)
            )
            if bands <= _MAX_LSH_BANDS:
                break
        return cls(bands=bands, permutations_per_band=permutations)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a ragged array of values and offsets."""
        words = split_on_space(texts, fold_case=True)
        padding = self.shingle_words - 1
        padded_offsets = counts_to_offsets(words.counts + padding)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[runs(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = rolling_hashes(padded_hashes, self.shingle_words)[
            runs(padded_offsets[:-1], counts)
        ]

        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts_to_offsets(is_first)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum and maximum under every permutation, interleaved. Empty sets get zeros."""
        permutations = self.bands * self.permutations_per_band
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(permutations, 2), dtype=np.uint32
        )
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = shingles.astype(np.uint32)
        permuted, extrema = np.empty_like(values), []
        for multiplier, increment in coefficients:
            np.multiply(values, multiplier | np.uint32(1), out=permuted)
            permuted += increment
            extrema += [
                np.minimum.reduceat(permuted, starts),
                np.maximum.reduceat(permuted, starts),
            ]
        signatures = np.zeros((len(non_empty), 2 * permutations), np.uint64)
        signatures[non_empty] = np.column_stack(extrema)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in signatures.reshape(len(signatures), self.bands, -1).transpose(
            2, 0, 1
        ):
            keys = mix64(keys * GOLDEN_GAMMA + values)
        return keys


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinMaxHasher | None = None,
    chunk_shingles: int = 2**19,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the
    group) and ``kept`` (whether the row has that id). Every edge is verified against the full sets of hashed
    shingles. ``chunk_shingles`` limits how much one task compares at once and does not affect the result.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and forms a
    singleton group. Rows with the same id count as one document, rows with a null id are dropped, other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_text_columns(docs).filter("doc_id IS NOT NULL")
    hasher = hasher or MinMaxHasher.for_threshold(threshold)
    signatures = _compute_minhash_signatures(texts, hasher)
    members = _build_candidate_neighbourhoods(signatures, chunk_shingles)
    shingle_sets = _compute_shingle_sets(
        join_on_doc_id(texts, members.selectExpr("node AS doc_id"), "left_semi"), hasher
    )

    components = contract_to_stars(
        _find_similarity_edges(
            _assign_chunks(members.join(shingle_sets, "node")), threshold
        )
    )
    multi_chunk_members = members.filter("chunks > 1")
    if not multi_chunk_members.isEmpty():
        candidates = _prune_candidates(
            multi_chunk_members.join(shingle_sets, "node"), threshold
        )
        tiles = _tiles(
            _find_unresolved_members(candidates, components, chunk_shingles).join(
                shingle_sets, "node"
            )
        )
        components = contract_to_stars(
            components.union(_find_similarity_edges(tiles, threshold))
        )

    labelled = signatures.join(
        components.withColumnRenamed("child", "node"), "node", "left"
    )
    groups = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(parent, node) AS component_id"
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Keep exactly one row per group, with the minimum id, even if that id repeats. Rows with a null id are all kept."""
    rows_per_id = (
        near_duplicate_groups(docs, threshold, hasher).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(rows_per_id.filter("NOT kept OR count > 1"), "surplus")
    deduplicated = join_on_doc_id(
        docs, duplicate_ids.filter("kept").select("doc_id"), "left_semi"
    ).dropDuplicates(["doc_id"])
    return join_on_doc_id(docs, duplicate_ids.select("doc_id"), "left_anti").union(
        deduplicated
    )


def _compute_minhash_signatures(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``node`` per row, with ``bands`` set only on the node's representative."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = hasher.shingle_sets(batch["text"])
            band_keys = hasher.band_keys(hasher.signatures(shingles, offsets))
            prefix_sums = np.cumsum(np.insert(shingles, 0, 0))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_sum": np.diff(prefix_sums[offsets]).view(np.int64),
                    "band_sum": band_keys.sum(axis=1).view(np.int64),
                    "bands": to_list_array(
                        band_keys.ravel().view(np.int64),
                        np.arange(len(offsets)) * hasher.bands,
                    ),
                }
            )

    schema = (
        "doc_id long, n_shingles long, set_sum long, band_sum long, bands array<long>"
    )
    signatures = materialize(texts.mapInArrow(hash_batches, schema), "signatures")
    fingerprint_columns = ["n_shingles", "set_sum", "band_sum"]
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy(*fingerprint_columns)
        .agg(F.min("doc_id").alias("lowest"))
    )
    nodes = signatures.join(
        prepare_for_skew_join(representatives), fingerprint_columns, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS node",
        "if(doc_id = lowest, bands, NULL) AS bands",
    )
    return materialize(nodes, "nodes")


def _build_candidate_neighbourhoods(
    signatures: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Return ``hub``, ``node`` and ``weight``, plus each hub's number of ``chunks`` and ``smallest`` set size.

    All nodes in a bucket share a hub: the minimum node that shares any bucket with that bucket's minimum node.
    Stopping after two hops prevents random collisions from chaining the whole corpus together.
    """
    bucket_entries = signatures.selectExpr(
        "node", f"n_shingles + {_NODE_WEIGHT} AS weight", "explode(bands) AS bucket"
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    collisions = bucket_entries.join(
        prepare_for_skew_join(buckets.filter("lowest < highest")), "bucket"
    )
    star_edges = materialize(
        collisions.select("lowest", "node", "weight").distinct(), "stars"
    )

    hubs = (
        star_edges.groupBy("node")
        .agg(F.min("lowest").alias("hub"))
        .withColumnRenamed("node", "lowest")
    )
    members = (
        star_edges.join(prepare_for_skew_join(hubs), "lowest")
        .select("hub", "node", "weight")
        .distinct()
    )
    hub_stats = members.groupBy("hub").agg(
        _chunk_count(F.sum("weight"), count("*"), chunk_shingles).alias("chunks"),
        (F.min("weight") - _NODE_WEIGHT).alias("smallest"),
    )
    return materialize(
        members.join(prepare_for_skew_join(hub_stats), "hub"), "neighbourhoods"
    )


def _compute_shingle_sets(texts: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return the ``shingles`` of each ``node``. Recomputing the few candidates is cheaper than storing every set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = hasher.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    return materialize(
        texts.distinct().mapInArrow(shingle_batches, "node long, shingles array<long>"),
        "shingles",
    )


def _chunk_count(
    total_weight: Column, node_count: Column, chunk_shingles: int
) -> Column:
    return least(ceil(total_weight / chunk_shingles), node_count)


def _node_chunk_id(chunk_count_column: str, salt: Column) -> Column:
    return pmod(xxhash64("node", salt), col(chunk_count_column))


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into chunks. Large ones are partitioned with two salts so chunks overlap."""
    salted = members.withColumn("row", explode(expr("sequence(1, least(chunks, 2))")))
    return salted.withColumn("column", _node_chunk_id("chunks", col("row"))).selectExpr(
        "hub",
        "row",
        "column",
        "node AS component",
        "shingles",
        "true AS probe",
        "true AS target",
    )


def _prune_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``hub``, ``node`` and ``weight`` for members with enough shared shingles to possibly match another.

    Sets of sizes a and b need an overlap of at least ``threshold * (a + b) / (1 + threshold)``, where b is at
    least ``threshold * a`` and at least the hub's smallest set size. Each chunk emits a shingle only once,
    which avoids hot keys.
    """

    def partition_shingles(key: tuple, chunk: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(chunk["shingles"]).to_numpy()
        num_slices = chunk["chunks"][0].as_py()
        shingles, first_indices, counts = np.unique(
            _flatten_to_numpy(chunk["shingles"]), return_index=True, return_counts=True
        )
        order = np.argsort(shingles % num_slices, kind="stable")
        slice_ids, slice_sizes = np.unique(shingles % num_slices, return_counts=True)
        owner_nodes = np.repeat(chunk["node"].to_numpy(), sizes)[first_indices]
        flat_columns = {
            "shingles": shingles,
            "holders": owner_nodes,
            "alone": counts == 1,
        }
        list_columns = {
            name: to_list_array(values[order], counts_to_offsets(slice_sizes))
            for name, values in flat_columns.items()
        }
        return pa.table(
            {
                "hub": pa.repeat(key[0], len(slice_ids)),
                "slice": slice_ids,
                **list_columns,
            }
        )

    def count_unique_shingles(key: tuple, partition: pa.Table) -> pa.Table:
        _, first_indices, counts = np.unique(
            _flatten_to_numpy(partition["shingles"]),
            return_index=True,
            return_counts=True,
        )
        unique_indices = first_indices[
            (counts == 1) & _flatten_to_numpy(partition["alone"])[first_indices]
        ]
        nodes, counts_per_node = np.unique(
            _flatten_to_numpy(partition["holders"])[unique_indices], return_counts=True
        )
        return pa.table(
            [pa.repeat(key[0], len(nodes)), nodes, counts_per_node],
            ["hub", "node", "own"],
        )

    unique_counts = (
        members.withColumn("chunk", _node_chunk_id("chunks", lit(0)))
        .groupBy("hub", "chunk")
        .applyInArrow(partition_shingles, _SLICE_SCHEMA)
        .groupBy("hub", "slice")
        .applyInArrow(count_unique_shingles, "hub long, node long, own long")
    )
    combined = members.select("hub", "node", "weight", "smallest").unionByName(
        unique_counts, allowMissingColumns=True
    )
    node_stats = combined.groupBy("hub", "node").agg(
        F.max("weight").alias("weight"),
        F.max("smallest").alias("smallest"),
        F.sum("own").alias("own"),
    )
    set_size = col("weight") - _NODE_WEIGHT
    min_overlap = floor(
        threshold
        * (set_size + greatest("smallest", threshold * set_size))
        / (1 + threshold)
    )
    candidates = node_stats.filter(set_size - coalesce("own", lit(0)) >= min_overlap)
    return materialize(candidates.select("hub", "node", "weight"), "linkable")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Return the members of neighbourhoods that still contain more than one component.

    Adds each member's ``component``, the hub's ``largest`` component, its number of ``chunks``, and
    ``stray_chunks``, the number of chunks needed for the nodes outside the largest component.
    """
    labelled = members.join(
        components.withColumnRenamed("child", "node"), "node", "left"
    )
    labelled = labelled.selectExpr(
        "hub", "node", "weight", "coalesce(parent, node) AS component"
    )
    component_stats = labelled.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("nodes")
    )
    hub_stats = component_stats.groupBy("hub").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        _chunk_count(F.sum("weight"), F.sum("nodes"), chunk_shingles).alias("chunks"),
        _chunk_count(
            F.sum("weight") - F.max("weight"), F.sum("nodes"), chunk_shingles
        ).alias("stray_chunks"),
    )
    return materialize(
        labelled.join(
            prepare_for_skew_join(hub_stats.filter("stray_chunks > 0")), "hub"
        ),
        "unsettled",
    )


def _tiles(unsettled: DataFrame) -> DataFrame:
    """Pair each chunk of nodes outside the largest component (``row``) with each neighbourhood chunk (``column``)."""
    probes = unsettled.filter("component != largest").withColumn(
        "row", _node_chunk_id("stray_chunks", lit(0))
    )
    probes = probes.selectExpr(
        "*", "explode(sequence(0, chunks - 1)) AS column", "true AS probe"
    )
    targets = unsettled.withColumn("column", _node_chunk_id("chunks", lit(0)))
    targets = targets.selectExpr(
        "*", "explode(sequence(0, stray_chunks - 1)) AS row", "false AS probe"
    )
    return probes.unionByName(targets).selectExpr(
        "hub", "row", "column", "component", "shingles", "probe", "NOT probe AS target"
    )


def _find_similarity_edges(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare each tile's probes with its targets and return a spanning forest of the matching components."""
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def compare_tile(tile: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        probe, target, component = (
            tile[name].to_numpy() for name in ("probe", "target", "component")
        )
        intersection_sizes = _intersection_sizes(
            _flatten_to_numpy(tile["shingles"]), sizes, probe, target
        )
        union_sizes = sizes[probe, None] + sizes[target] - intersection_sizes
        left, right = np.nonzero(
            min_similarity.denominator * intersection_sizes
            >= min_similarity.numerator * union_sizes
        )
        return pa.table(
            _to_star_edges(component[probe][left], component[target][right]),
            ["child", "parent"],
        )

    return tiles.groupBy("hub", "row", "column").applyInArrow(
        compare_tile, "child long, parent long"
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, probe: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with each target other than itself by multiplying incidence matrices."""
    order = np.argsort(shingles)
    is_first = np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_indices = counts_to_row_indices(sizes)[order[is_shared]]
    column_indices = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((probe.sum(), target.sum()), np.int64)
    block_starts = np.flatnonzero(
        np.diff(column_indices // _MATRIX_COLUMNS, prepend=-1)
    )
    for start, stop in pairwise([*block_starts, len(column_indices)]):
        block_columns = column_indices[start:stop] - column_indices[start]
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[row_indices[start:stop], block_columns] = 1
        intersection_sizes += (incidence[probe] @ incidence[target].T).astype(np.int64)
    return intersection_sizes


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Replace the edges with one edge from each non-root vertex to the minimum vertex of its connected component."""
    vertices, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = vertices[root] != vertices
    return [vertices[is_child], vertices[root][is_child]]
