"""Toxicity scoring with two Kneser-Ney trigram models, one for toxic text and one for ordinary text.

Each class has its own trigram counts and its own bigram continuation counts. Both back off to shared
unigram continuation counts, so an expression unseen in one class gets a low but nonzero probability
in that class.

The vocabulary is learned from the words, stems and expressions that indicate toxic text (see
``toxic_terms``); all other words map to the token ``OTHER``. Both classes would model the spelling of such
a word identically, so it cancels in the likelihood ratio instead of adding sampling noise at every position
of a long text. Duplicate documents count once during vocabulary selection. The trigram counts cover all
labelled documents and stay in Spark tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    shiftleft,
    shiftright,
    when,
)

from tapemart.llm.arrays import counts_to_row_indices, split_batches
from tapemart.llm.corpus import to_binary_labels, join_on_doc_id, select_text_columns
from tapemart.llm.toxic_terms import CLASSES, Terms, select_vocabulary
from tapemart.operators.skew import prepare_for_skew_join
from tapemart.session import materialize

OTHER, START, FIRST_TERM = 0, 1, 2

# Bits per token ID. A trigram packs three token IDs into one 64-bit integer.
_TOKEN_BITS = 20
_TOKEN_MASK = 2**_TOKEN_BITS - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Trained vocabulary, trigram counts and class prior.

    ``trigrams`` has the token columns ``first``, ``second`` and ``word`` and a count for each of the ``CLASSES``.
    Token ``FIRST_TERM + i`` represents the hashed word, stem or expression ``vocabulary[i]``.
    """

    vocabulary: np.ndarray
    trigrams: DataFrame
    prior_log_odds: float
    discount: float = 0.75

    def probabilities(self, query_trigrams: DataFrame) -> DataFrame:
        """Return the interpolated probability of ``word`` in each class. Input trigrams must be distinct."""
        continuation_counts = [count_if(col(name) > 0).alias(name) for name in CLASSES]
        bigrams = self.trigrams.groupBy("second", "word").agg(*continuation_counts)
        unigram_counts = bigrams.groupBy("word").agg(F.count("*").alias("shared"))
        total, num_types = unigram_counts.agg(F.sum("shared"), F.count("*")).first()
        uniform_prob = lit(1 / (len(self.vocabulary) + 1))
        unigram_prob = self._interpolate(
            col("shared"), lit(total or 0), lit(num_types), uniform_prob
        )

        base_probs = query_trigrams.join(
            prepare_for_skew_join(unigram_counts), "word", "left"
        ).withColumns(dict.fromkeys(CLASSES, unigram_prob))
        return self._raise_order(
            self._raise_order(base_probs, bigrams, ["second"]),
            self.trigrams,
            ["first", "second"],
        )

    def _raise_order(
        self, lower_order_probs: DataFrame, counts: DataFrame, context: list[str]
    ) -> DataFrame:
        context_stats = counts.groupBy(*context).agg(
            *(F.sum(name).alias(f"{name}_total") for name in CLASSES),
            *(count_if(col(name) > 0).alias(f"{name}_kinds") for name in CLASSES),
        )
        ngram_counts = counts.withColumnsRenamed(
            {name: f"{name}_count" for name in CLASSES}
        )
        joined = lower_order_probs.join(ngram_counts, [*context, "word"], "left").join(
            prepare_for_skew_join(context_stats), context, "left"
        )
        interpolated_probs = [
            self._interpolate(
                *(col(name + suffix) for suffix in ("_count", "_total", "_kinds", ""))
            ).alias(name)
            for name in CLASSES
        ]
        return joined.select("first", "second", "word", *interpolated_probs)

    def _interpolate(
        self, count: Column, total: Column, num_types: Column, lower_order_prob: Column
    ) -> Column:
        """Discount each observed continuation and redistribute that probability mass to the lower-order model."""
        discounted_count = greatest(count - self.discount, lit(0.0))
        return when(
            total > 0,
            (discounted_count + self.discount * num_types * lower_order_prob) / total,
        ).otherwise(lower_order_prob)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    min_ratio: float = 5.0,
    min_evidence: float | None = None,
    max_vocabulary: int = 500_000,
) -> ToxicityModel:
    """Select a vocabulary and count trigrams per class over all labelled documents.

    A term enters the vocabulary if it is ``min_ratio`` times as frequent in toxic text and its G statistic
    reaches ``min_evidence``, with each group of exact or near duplicates counted once per class. Each task
    holds the vocabulary in memory, so it is capped at ``max_vocabulary`` terms; the weakest map to ``OTHER``.

    Null labels and labels without a matching document are ignored. With no usable labels, every score is 0.5.
    """
    if max_vocabulary + FIRST_TERM > _TOKEN_MASK:
        raise ValueError(
            f"The vocabulary can hold {_TOKEN_MASK - FIRST_TERM} terms at most."
        )
    binary_labels = materialize(to_binary_labels(labels, label_column), "labels")
    labelled_docs = materialize(
        join_on_doc_id(select_text_columns(docs), binary_labels), "labelled"
    )
    class_sizes = labelled_docs.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    vocabulary = select_vocabulary(
        labelled_docs, min_ratio, min_evidence, max_vocabulary
    )

    class_sums = [
        F.sum(when(col("label") == i, col("n")).otherwise(0)).alias(c)
        for i, c in enumerate(CLASSES)
    ]
    counts = (
        _count_trigrams(labelled_docs, "label", vocabulary)
        .filter("n > 0")
        .groupBy("trigram")
        .agg(*class_sums)
    )
    trigrams = materialize(counts.select(*_unpack_trigram(), *CLASSES), "trigrams")
    return ToxicityModel(
        vocabulary, trigrams, math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, reference_words: int = 50
) -> DataFrame:
    """Score the full text of each document under both class models.

    Returns ``doc_id``, ``n_words``, the two per-word log-likelihoods and ``score``. The score is the
    probability of the toxic class with the document's log odds rescaled to ``reference_words`` words,
    so it exceeds 0.5 when toxic is the more likely class and is comparable across document lengths.

    A null text or one without words gets the prior and log-likelihoods of zero. Rows with the same ID
    are scored together, as are all rows with a null ID. Other columns are ignored, and empty input
    gives an empty result.
    """
    counts = materialize(
        _count_trigrams(select_text_columns(docs), "doc_id", model.vocabulary),
        "document_trigrams",
    )
    distinct_trigrams = counts.select("trigram").distinct().select(*_unpack_trigram())
    packed_trigram = (
        shiftleft("first", 2 * _TOKEN_BITS)
        + shiftleft("second", _TOKEN_BITS)
        + col("word")
    )
    likelihoods = materialize(
        model.probabilities(distinct_trigrams).select(
            packed_trigram.alias("trigram"), *CLASSES
        ),
        "likelihoods",
    )

    word_count = greatest(F.sum("n"), lit(1))
    mean_log_likelihoods = [
        (F.sum(col("n") * log(name)) / word_count).alias(f"{name}_log_likelihood")
        for name in CLASSES
    ]
    scored = (
        counts.join(likelihoods, "trigram")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_words"), *mean_log_likelihoods)
    )
    prior_per_word = model.prior_log_odds / when(
        col("n_words") > 0, col("n_words")
    ).otherwise(reference_words)
    log_odds = reference_words * (
        col("toxic_log_likelihood") - col("ordinary_log_likelihood") + prior_per_word
    )
    return scored.withColumn("score", F.round(1 / (1 + exp(-log_odds)), 9))


def _count_trigrams(texts: DataFrame, key: str, vocabulary: np.ndarray) -> DataFrame:
    """Count trigrams per input row as ``key``, ``trigram`` and ``n``. A text without words yields one zero count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_by_token = pa.array(np.concatenate([np.full(FIRST_TERM, -1), vocabulary]))
        for batch in split_batches(batches):
            terms = Terms.of(batch["text"])
            candidate_tokens = (
                pc.index_in(term_hashes, terms_by_token)
                for term_hashes in terms.readings()
            )
            tokens = pc.coalesce(*candidate_tokens, OTHER).to_numpy().astype(np.int64)
            trigrams = tokens.copy()
            word_counts = terms.counts
            positions = terms.place
            for lag in (1, 2):
                trigrams |= np.where(positions >= lag, np.roll(tokens, lag), START) << (
                    lag * _TOKEN_BITS
                )

            # Consecutive trigrams are usually identical, so run-length encode them before grouping.
            run_starts = np.flatnonzero(
                (np.diff(trigrams, prepend=-1) != 0) | (positions == 0)
            )
            is_empty = word_counts == 0
            run_counts = pa.table(
                {
                    "row": np.concatenate(
                        [
                            counts_to_row_indices(word_counts)[run_starts],
                            np.flatnonzero(is_empty),
                        ]
                    ),
                    "trigram": np.pad(trigrams[run_starts], (0, is_empty.sum())),
                    "n": np.pad(
                        np.diff(run_starts, append=len(trigrams)), (0, is_empty.sum())
                    ),
                }
            )
            totals = run_counts.group_by(
                ["row", "trigram"], use_threads=False
            ).aggregate([("n", "sum")])
            keys = batch[key].cast(pa.int64()).take(totals["row"])
            yield from pa.table(
                {key: keys, "trigram": totals["trigram"], "n": totals["n_sum"]}
            ).to_batches()

    return texts.select(key, "text").mapInArrow(
        count_partition, f"{key} long, trigram long, n long"
    )


def _unpack_trigram() -> list[Column]:
    names = ("first", "second", "word")
    return [
        shiftright("trigram", (2 - i) * _TOKEN_BITS).bitwiseAND(_TOKEN_MASK).alias(name)
        for i, name in enumerate(names)
    ]
