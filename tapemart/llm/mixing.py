"""Mix data sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Blocks are allocated
one at a time to the source with the highest quotient ``demand / (2 * allocated blocks + 1)``, and a shard
is a consecutive range of allocations. Every shard, and every prefix of the shard sequence, therefore has
integer quotas as close to the target shares as possible. A source fills its quotas starting from a seeded
block and uses every block before repeating one. Taking consecutive blocks keeps nearly all documents intact.

Only ids and sizes are shuffled, never the document text.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tapemart.llm.arrays import counts_to_row_indices, runs, split_batches
from tapemart.llm.corpus import join_on_doc_id, select_text_columns
from tapemart.llm.words import split_on_space
from tapemart.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Iterable[float]]

# Sources are planned on the driver and then broadcast, so their count is capped.
MAX_SOURCES = 100_000

# Each source is sorted in 2 ** _BUCKET_BITS hash buckets, so even a very large one is distributed across the cluster.
_BUCKET_BITS = 12
_MIN_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixPlan:
    """The result of planning a source mix.

    - ``quotas``: the ``quota`` of blocks for each ``shard`` and ``source``.
    - ``spans``: the contents of each shard by ``source``, ``epoch`` and ``block``. Each span covers
      ``words`` words of ``doc_id``, starting at the zero-based index ``first_word``.
    - ``documents``: one row per input row, with ``doc_id``, ``size``, ``source_size``, the source's
      ``target``, the number of words ``taken`` from the document (including repeats) and ``source``.
    """

    block_words: int
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def plan_source_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    max_block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources by weight, capped at ``max_epochs`` each.

    ``weights`` maps sources to weights; missing sources get zero. It may also be a callable that receives
    the sources sorted by code point, nulls last. Each source ends up within one block of its target; if the
    corpus is too small for that to be accurate, blocks are shorter than ``max_block_words``. The result is
    deterministic for a given input and seed, regardless of partitioning.

    Null or blank text has size 0 and is never selected. A null source is treated as its own source. Every
    row counts as a document, even if it is a duplicate or has a null id. Other columns are ignored, and
    empty input produces empty DataFrames.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(_count_document_words(docs), "sizes")
    words_by_source = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(words_by_source) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first."
        )
    names = sorted(words_by_source, key=lambda name: (name is None, name))
    sizes = [words_by_source[name] for name in names]
    weights_by_source = (
        dict(zip(names, weights(names))) if callable(weights) else weights
    )
    source_weights = [weights_by_source.get(name, 0) for name in names]
    targets = allocate_capped_targets(
        Fraction(budget) * sum(sizes),
        source_weights,
        [max_epochs * size for size in sizes],
    )

    block_words = max(
        1,
        min(
            max_block_words,
            sum(targets) // (_MIN_BLOCKS_PER_SOURCE * max(len(names), 1)),
        ),
    )
    demands = np.array(
        [
            _target_in_blocks(target, size, block_words)
            for target, size in zip(targets, sizes)
        ],
        float,
    )
    source_columns = {
        "source_no": np.arange(len(names)),
        "source": pa.array(names, pa.string()),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
    }
    sources = broadcast(spark.createDataFrame(pa.table(source_columns)))
    quotas = _compute_shard_quotas(spark, demands, shard_blocks).join(
        sources, "source_no"
    )
    docs_with_source = doc_sizes.withColumnRenamed("source", "name").join(
        sources, col("name").eqNullSafe(col("source"))
    )

    # Force a sort-merge join: Spark would estimate the blocks' size from the small shard range and broadcast them.
    selected_blocks = _select_blocks(quotas, block_words, seed).hint("merge")
    spans = _pieces(
        _with_word_offsets(docs_with_source.filter("size > 0"), seed), block_words
    )
    spans = spans.join(selected_blocks, ["source_no", "block"], "left")
    doc_columns = ["doc_id", "size", "source_size", "target"]
    words_taken = F.sum(
        when(col("shard").isNotNull(), col("words")).otherwise(0)
    ).alias("taken")
    doc_usage = (
        spans.groupBy(*doc_columns, "source", "offset")
        .agg(words_taken)
        .select(*doc_columns, "taken", "source")
    )
    return MixPlan(
        block_words,
        quotas.select("shard", "source", "quota"),
        spans.filter("shard IS NOT NULL").select(
            "shard", "source", "epoch", "block", "doc_id", "first_word", "words"
        ),
        doc_usage.union(
            docs_with_source.filter("size = 0").select(*doc_columns, lit(0), "source")
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` as often as the mix selects it, rounding partial documents to whole copies."""
    copy_counts = (
        mix.documents.filter("taken > 0")
        .groupBy("doc_id")
        .agg(F.round(avg(expr("taken / size"))).alias("n"))
    )
    repeated_ids = copy_counts.select(
        explode(array_repeat("doc_id", col("n").cast("int"))).alias("doc_id")
    )
    return join_on_doc_id(docs, materialize(repeated_ids, "repeats"))


def allocate_capped_targets(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap among the remaining entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: caps[index] / exact_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), budget * exact_weights[index] / remaining_weight
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def apportion_sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate ``seats`` by highest quotient ``votes / (2 * allocated + 1)``, breaking ties by lowest index.

    Rounding changes a party's allocation by at most half a seat, so only quotients near the cutoff are ranked.
    """
    shares = votes / votes.sum()
    margin = len(votes) / 2 + 1
    min_seats, max_seats = np.floor(
        np.outer([max(seats - margin, 0), seats + margin], shares) + 0.5
    ).astype(np.int64)
    party_indices = counts_to_row_indices(max_seats - min_seats)
    quotients = votes[party_indices] / (2 * runs(min_seats, max_seats - min_seats) + 1)
    winners = party_indices[
        np.argsort(-quotients, kind="stable")[: seats - min_seats.sum()]
    ]
    return min_seats + np.bincount(winners, minlength=len(votes))


def _target_in_blocks(target: Fraction, size: int, block_words: int) -> Fraction:
    """Convert a target from words to blocks. The partial block that ends each full epoch counts as one block."""
    full_epochs, remainder = divmod(target, max(size, 1))
    return full_epochs * -(-size // block_words) + remainder / block_words


def _count_document_words(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("text").append_column(
                "size", pa.array(split_on_space(batch["text"]).counts)
            )

    texts = select_text_columns(docs, "source").withColumn(
        "source", col("source").cast("string")
    )
    return texts.mapInArrow(count_words, "doc_id long, source string, size long")


def _compute_shard_quotas(
    spark: SparkSession, demands: np.ndarray, shard_blocks: int
) -> DataFrame:
    """Compute each shard's ``quota`` per source and ``won``, the source's block count in earlier shards.

    Adding seats never reduces a party's allocation (house monotonicity), so a shard's quotas are the
    difference of two apportionments and shards can be computed independently. Allocation stops once
    every source is less than half a block short of its demand.
    """
    total_blocks = int(np.floor(demands + 0.5).sum())

    def apportion_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            prior_blocks = apportion_sainte_lague(demands, shard * shard_blocks)
            quota = (
                apportion_sainte_lague(
                    demands, min((shard + 1) * shard_blocks, total_blocks)
                )
                - prior_blocks
            )
            active_sources = np.flatnonzero(quota)
            columns = [
                np.full(len(active_sources), shard),
                active_sources,
                prior_blocks[active_sources],
                quota[active_sources],
            ]
            yield pa.record_batch(columns, ["shard", "source_no", "won", "quota"])

    shards = spark.range(-(-total_blocks // shard_blocks))
    return shards.mapInArrow(
        apportion_shards, "shard long, source_no long, won long, quota long"
    )


def _select_blocks(quotas: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Select blocks to fill the quotas. Each ``epoch`` takes full blocks from a seeded offset, then the partial one."""
    slots = quotas.selectExpr("*", "explode(sequence(won, won + quota - 1)) AS seat")
    epoch_positions = slots.selectExpr(
        "shard",
        "source_no",
        f"source_size div {block_words} AS full_blocks",
        f"seat div ((source_size - 1) div {block_words} + 1) AS epoch",
        f"seat % ((source_size - 1) div {block_words} + 1) AS turn",
    )
    rotation_expr = (
        f"(turn + pmod(xxhash64(source_no, epoch, {seed}L), full_blocks)) % full_blocks"
    )
    return epoch_positions.selectExpr(
        "shard",
        "source_no",
        "epoch",
        f"if(turn < full_blocks, {rotation_expr}, turn) AS block",
    )


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, each document's word offset in its source's seeded order, using a bucketed prefix sum."""
    hashed = doc_sizes.withColumn("draw", xxhash64("doc_id", lit(seed)))
    hashed = hashed.withColumn("slice", shiftright("draw", 64 - _BUCKET_BITS))
    bucket_sizes = hashed.groupBy("source_no", "slice").agg(
        F.sum("size").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("slice")
    ) - col("words")
    joined = hashed.join(
        bucket_sizes.select("source_no", "slice", bucket_offset.alias("before")),
        ["source_no", "slice"],
    )
    window = (
        Window.partitionBy("source_no", "slice")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumn(
        "offset", col("before") + F.sum("size").over(window) - col("size")
    )


def _pieces(docs_with_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries into spans with ``block``, ``first_word`` and ``words``."""
    block_ids = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words - col("offset")
    first_word = greatest(block_start, lit(0))
    end_word = least(block_start + block_words, col("size"))
    spans = docs_with_offsets.withColumn("block", explode(block_ids))
    return spans.withColumns({"first_word": first_word, "words": end_word - first_word})
