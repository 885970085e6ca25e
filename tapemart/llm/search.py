"""Exact top-k maximum inner product search, using a dual-tree algorithm whose top level runs on Spark.

Queries and data are each clustered into balls around sampled centres. Each ball is hash-partitioned by id into
blocks of bounded size, so large numbers of identical vectors do not cause skew. A *tile* pairs one query block
with one data block. Its task builds a cover tree for each block and runs a dual-tree search.

The first pass searches each query block against its most promising data block, and each query's k-th score
becomes its threshold. A pair of balls whose upper bound is below the query ball's lowest threshold is pruned
before the shuffle. The second pass searches the remaining tiles and returns only scores that meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    size,
    transform,
    xxhash64,
)

from tapemart.llm.arrays import counts_to_row_indices, runs
from tapemart.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    score_upper_bounds,
)
from tapemart.operators.skew import spread_out
from tapemart.session import materialize, run_concurrently

# Centres are sent to every task, so their number is capped. Beyond this limit, balls hold multiple blocks.
MAX_BALLS = 1024

_TILE = ("query_ball", "query_block", "data_ball", "data_block")


@dataclass(frozen=True)
class _BallIndex:
    """``rows`` has ``vec_id``, ``vector``, ``ball`` and ``block``; the arrays have one entry per non-empty ball."""

    rows: DataFrame
    balls: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component to floor(scale * x) so scores and ties are exact.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    is_finite = forall(
        "embedding",
        lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False)),
    )
    vector = transform("embedding", lambda x: floor(scale * x.cast("double")))
    valid_df = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite
    )
    return valid_df.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors for each query, breaking ties by lowest ``vec_id``.

    Both inputs use the output schema of ``quantize_embeddings``. Returns ``query_id``, ``rank`` (one-based), ``vec_id``
    and ``score``. ``block_values`` is the approximate maximum components per block and does not affect the result.

    Shorter vectors are zero-padded, and scores saturate at the limits of a long. Duplicate ids resolve to
    the minimum vector. Other columns are ignored; if either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data.sparkSession
    query_index, data_index = run_concurrently(
        spark,
        lambda: _build_ball_index(queries, block_values),
        lambda: _build_ball_index(data, block_values),
    )

    first_tiles = _tiles(
        query_index, data_index, np.full(len(query_index.balls), np.inf)
    ).filter("is_first")
    unbounded_queries = query_index.rows.withColumn("to_reach", lit(None).cast("long"))
    first_top_k = materialize(
        _select_top_k(
            _search_tiles(
                unbounded_queries, data_index.rows, first_tiles, k, skip_own_id
            ),
            k,
        ),
        "first_scores",
    )

    thresholds = first_top_k.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS to_reach"
    )
    bounded_queries = query_index.rows.join(thresholds, "vec_id", "left")
    min_thresholds = dict(
        bounded_queries.groupBy("ball")
        .agg(F.min(coalesce("to_reach", lit(NO_SCORE))))
        .collect()
    )
    remaining_tiles = _tiles(
        query_index,
        data_index,
        np.array([min_thresholds[ball] for ball in query_index.balls]),
    ).filter("NOT is_first")
    return _select_top_k(
        _search_tiles(
            bounded_queries, data_index.rows, remaining_tiles, k, skip_own_id
        ).unionByName(first_top_k.drop("rank")),
        k,
    )


def _build_ball_index(vectors: DataFrame, block_values: int) -> _BallIndex:
    """Assign each vector to the ball of its nearest centre, sampling about one centre per block of vectors."""
    deduplicated_df = materialize(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    num_vectors, dim = deduplicated_df.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    rows_per_block = max(block_values // dim, 1)
    sample_df = deduplicated_df.orderBy(xxhash64("vec_id")).limit(
        min(1 + num_vectors // rows_per_block, MAX_BALLS)
    )
    centres = _to_matrix(sample_df.toArrow()["vector"], dim).astype(np.float64)

    def assign_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], dim).astype(np.float64)
            ball = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            distance = np.linalg.norm(points - centres[ball], axis=1)
            yield pa.record_batch(
                [*batch.columns, ball, distance],
                ["vec_id", "vector", "ball", "distance"],
            )

    assigned_df = deduplicated_df.mapInArrow(
        assign_balls, "vec_id long, vector array<long>, ball long, distance double"
    )
    rows = materialize(assigned_df, "balls")
    ball_stats = (
        rows.groupBy("ball")
        .agg(F.max("distance"), ceil(count("*") / rows_per_block).alias("blocks"))
        .toArrow()
    )
    balls, radii, block_counts = (column.to_numpy() for column in ball_stats.columns)
    partitioned_df = rows.join(
        broadcast(vectors.sparkSession.createDataFrame(ball_stats)), "ball"
    )
    partitioned_df = partitioned_df.selectExpr(
        "vec_id", "vector", "ball", "pmod(xxhash64(vec_id), blocks) AS block"
    )
    return _BallIndex(partitioned_df, balls, centres[balls], radii, block_counts)


def _tiles(
    query_index: _BallIndex, data_index: _BallIndex, min_thresholds: np.ndarray
) -> DataFrame:
    """Return tiles for each query ball's best data ball and for any other whose upper bound meets its threshold.

    The best data ball has the highest inner product between centres. ``is_first`` marks one of its tiles per query block.
    """
    dim = max(query_index.centres.shape[1], data_index.centres.shape[1])
    query_centres, data_centres = (
        np.pad(index.centres, [(0, 0), (0, dim - index.centres.shape[1])])
        for index in (query_index, data_index)
    )
    is_best_pair = (
        np.argsort(
            np.argsort(-query_centres @ data_centres.T, axis=1, kind="stable"), axis=1
        )
        == 0
    )
    meets_threshold = (
        score_upper_bounds(
            query_centres, query_index.radii, data_centres, data_index.radii
        )
        >= min_thresholds[:, None]
    )
    row, column = np.nonzero(is_best_pair | meets_threshold)
    pairs = {
        "query_ball": query_index.balls[row],
        "query_blocks": query_index.blocks[row],
        "data_ball": data_index.balls[column],
        "data_blocks": data_index.blocks[column],
        "promising": is_best_pair[row, column],
    }
    tiles = data_index.rows.sparkSession.createDataFrame(pa.table(pairs))
    for side in ("query", "data"):
        tiles = tiles.withColumn(
            f"{side}_block", expr(f"explode(sequence(0, {side}_blocks - 1))")
        )
    return tiles.selectExpr(
        *_TILE, "promising AND data_block = query_block % data_blocks AS is_first"
    )


def _search_tiles(
    queries: DataFrame, data: DataFrame, tiles: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Return each query's top ``k`` candidates per tile among those that meet its ``to_reach`` threshold."""

    def search_tile(tile: pa.Table) -> pa.Table:
        dim = max(pc.max(pc.list_value_length(tile["vector"])).as_py(), 1)
        query_rows = tile.filter(tile["is_query"])
        data_rows = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
        trees = [
            CoverTree(_to_matrix(side["vector"], dim))
            for side in (query_rows, data_rows)
        ]
        result = DualTreeSearch(
            *trees,
            k + skip_own_id,
            query_rows["to_reach"].fill_null(NO_SCORE + 1).to_numpy(),
        )
        query_idx, match_idx = np.nonzero(result.rows >= 0)
        ids = [
            query_rows["vec_id"].take(query_idx),
            data_rows["vec_id"].take(result.rows[query_idx, match_idx]),
        ]
        return pa.table(
            [*ids, result.scores[query_idx, match_idx]], ["query_id", "vec_id", "score"]
        )

    # Force a sort-merge join: the tiles are exploded from a small table, so Spark would underestimate and broadcast them.
    sides = [
        rows.withColumnsRenamed({"ball": f"{side}_ball", "block": f"{side}_block"})
        .join(tiles.hint("merge"), [f"{side}_ball", f"{side}_block"])
        .withColumn("is_query", lit(side == "query"))
        for side, rows in (("query", queries), ("data", data))
    ]
    tile_rows = spread_out(
        sides[0].unionByName(sides[1], allowMissingColumns=True), *_TILE
    )
    candidates = tile_rows.groupBy(*_TILE).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    return candidates.filter("query_id != vec_id") if skip_own_id else candidates


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[counts_to_row_indices(lengths), runs(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
