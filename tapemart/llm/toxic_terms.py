"""Vocabulary selection for the toxicity models: the words, stems and n-grams that indicate toxic text.

A term is selected if it is several times more frequent in toxic than in ordinary text, with statistical significance.
An n-gram (*expression*) is two to four consecutive words, none of which is selected individually, such as a threat
made of everyday words. Longer phrases are learned through their constituent n-grams.
Duplicates add no information, so each group of exact or near duplicates counts once per class.
All counts stay in Spark DataFrames.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    log,
)

from tapemart.llm.arrays import (
    counts_to_row_indices,
    runs,
    split_batches,
    rolling_hashes,
)
from tapemart.llm.bloom import HashFilter, build_bloom_filter
from tapemart.llm.corpus import join_on_doc_id
from tapemart.llm.near_duplicates import MinMaxHasher, near_duplicate_groups
from tapemart.llm.words import split_on_punctuation
from tapemart.session import materialize

CLASSES = ("ordinary", "toxic")

_STEM_BYTES = 6
_NGRAM_SIZES = (4, 3, 2)

# Minimum similarity over word bigrams. Longer shingles would miss short texts that differ by a single edit.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_NEAR_DUPLICATE_HASHER = replace(
    MinMaxHasher.for_threshold(_NEAR_DUPLICATE_THRESHOLD), shingle_words=2
)

# Bits reserved for packing a row index alongside a word hash.
_ROW_BITS = 20

# Each task pre-aggregates n-gram counts and flushes them when its buffer reaches this many entries.
_MAX_BUFFERED_COUNTS = 2**19


@dataclass(frozen=True)
class Terms:
    """Tokenized texts: word ``counts`` per text, and each word's position (``place``), word hash and stem hash."""

    counts: np.ndarray
    place: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize and hash texts, ignoring case and punctuation."""
        tokens = split_on_punctuation(pc.utf8_lower(texts))
        hashes = np.stack([tokens.hashes(), tokens.hashes(_STEM_BYTES)]) >> np.uint64(
            _ROW_BITS + 1
        )
        return cls(tokens.counts, runs(0, tokens.counts), *hashes.view(np.int64))

    def expressions(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, or zero where there are too few preceding words."""
        hashes = rolling_hashes(
            np.pad(self.words, (ngram_size - 1, 0)).view(np.uint64), ngram_size
        ).view(np.int64)
        return np.where(self.place >= ngram_size - 1, hashes, 0)

    def readings(self) -> list[np.ndarray]:
        """Return each word's candidate term hashes in priority order: the word, its stem, then n-grams ending at it."""
        return [self.words, self.stems, *map(self.expressions, _NGRAM_SIZES)]

    def uses(self, ngram_size: int, hash_filter: HashFilter) -> np.ndarray:
        """Return the n-gram hashes that pass ``hash_filter``, deduplicated within each text."""
        hashes = self.expressions(ngram_size)
        positions = hash_filter(hashes)
        positions = positions[hashes[positions] != 0]
        return hashes[
            positions[
                np.unique(
                    hashes[positions] ^ counts_to_row_indices(self.counts)[positions],
                    return_index=True,
                )[1]
            ]
        ]

    def parted_at(self, known_terms: np.ndarray) -> "Terms":
        """Return a copy with positions reset after each word or stem in ``known_terms``, so no n-gram includes one."""
        index = np.arange(len(self.words))
        is_known = np.isin(self.words, known_terms) | np.isin(self.stems, known_terms)
        return replace(
            self,
            place=index
            - np.maximum.accumulate(np.where(is_known, index + 1, index - self.place)),
        )


def select_vocabulary(
    labelled_df: DataFrame, min_ratio: float, min_evidence: float | None, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of up to ``max_terms`` terms most strongly associated with ``label`` 1.

    Evidence is the G statistic. The default threshold for words and stems is the per-parameter penalty of the
    Bayesian information criterion. N-grams are far more numerous, so their threshold is doubled.
    """
    deduplicated_df = _drop_near_duplicates(labelled_df)
    word_counts = materialize(_count_word_doc_frequencies(deduplicated_df), "word_uses")
    totals = [total or 1 for total in word_counts.agg(*_sum_class_counts()).first()]
    evidence_threshold = math.log(sum(totals)) if min_evidence is None else min_evidence

    def select_top_terms(terms: DataFrame, threshold: float, limit: int) -> np.ndarray:
        significant_df = _score_terms(terms, totals, min_ratio).filter(
            col("evidence") >= threshold
        )
        return (
            significant_df.orderBy(desc("evidence"), "term")
            .limit(limit)
            .toArrow()["term"]
            .to_numpy()
        )

    # A stem aggregates the counts of all its words, so it can be significant even if each word is too rare.
    term_counts = word_counts.withColumn(
        "term", explode(array_distinct(array("word", "stem")))
    )
    words = select_top_terms(
        term_counts.groupBy("term").agg(*_sum_class_counts()),
        evidence_threshold,
        max_terms,
    )

    # Below this toxic count, an n-gram cannot reach the threshold even if it never occurs in ordinary text.
    min_toxic_count = evidence_threshold / math.log(sum(totals) / totals[1])
    ordinary_df, toxic_df = (
        deduplicated_df.filter(col("label") == label).select("text") for label in (0, 1)
    )
    toxic_counts = _count_ngram_doc_frequencies(
        toxic_df, "toxic", words, np.flatnonzero
    )
    candidates = materialize(
        toxic_counts.filter(col("toxic") >= min_toxic_count), "expressions"
    )
    ordinary_counts = _count_ngram_doc_frequencies(
        ordinary_df,
        "ordinary",
        words,
        build_bloom_filter(candidates, candidates.count()),
    )
    ngram_counts = candidates.join(ordinary_counts, "hash", "left").fillna(
        0, ["ordinary"]
    )
    ngrams = select_top_terms(
        ngram_counts.withColumnRenamed("hash", "term"),
        2 * evidence_threshold,
        max_terms - len(words),
    )
    return np.union1d(words, ngrams)


def _drop_near_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for the lowest ``doc_id`` in each near-duplicate group and class.

    Adding an insult to an ordinary text creates a near duplicate with the opposite label, and both must be kept.
    """
    groups = near_duplicate_groups(
        labelled_df, _NEAR_DUPLICATE_THRESHOLD, _NEAR_DUPLICATE_HASHER
    )
    members = groups.join(labelled_df.select("doc_id", "label"), "doc_id")
    representative_ids = (
        members.groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return join_on_doc_id(
        labelled_df, materialize(representative_ids, "distinct_texts"), "left_semi"
    ).select("text", "label")


def _sum_class_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in CLASSES]


def _score_terms(
    terms: DataFrame, totals: Sequence[int], min_ratio: float
) -> DataFrame:
    """Return each ``term`` at least ``min_ratio`` times as frequent in toxic text, with its G statistic as ``evidence``."""
    rates = {name: col(name) / total for name, total in zip(CLASSES, totals)}
    pooled_rate = (col("ordinary") + col("toxic")) / sum(totals)
    evidence = 2 * sum(
        coalesce(col(name) * log(rate / pooled_rate), lit(0))
        for name, rate in rates.items()
    )
    return terms.filter(rates["toxic"] >= min_ratio * rates["ordinary"]).select(
        "term", evidence.alias("evidence")
    )


def _count_word_doc_frequencies(labelled_df: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``stem`` and its document frequency per class."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**22):
            terms = Terms.of(batch["text"])
            labels = batch["label"].to_numpy().astype(np.int64)
            rows = counts_to_row_indices(terms.counts)
            _, unique_idx = np.unique(
                (terms.words << _ROW_BITS) | rows, return_index=True
            )
            group_starts = np.flatnonzero(np.diff(terms.words[unique_idx], prepend=-1))
            toxic_counts = np.add.reduceat(labels[rows[unique_idx]], group_starts)
            ordinary_counts = (
                np.diff(group_starts, append=len(unique_idx)) - toxic_counts
            )
            columns = [
                terms.words[unique_idx[group_starts]],
                terms.stems[unique_idx[group_starts]],
                ordinary_counts,
                toxic_counts,
            ]
            yield pa.record_batch(columns, ["word", "stem", *CLASSES])

    partial_counts = labelled_df.mapInArrow(
        count_words, "word long, stem long, ordinary long, toxic long"
    )
    return partial_counts.groupBy("word", "stem").agg(*_sum_class_counts())


def _count_ngram_doc_frequencies(
    texts: DataFrame,
    count_column: str,
    known_terms: np.ndarray,
    hash_filter: HashFilter,
) -> DataFrame:
    """Return ``hash`` and document frequency for n-grams that pass ``hash_filter`` and contain no ``known_terms``."""

    def merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
        hashes, counts = np.hstack(partial_counts)
        order = np.argsort(hashes, kind="stable")
        group_starts = np.flatnonzero(np.diff(hashes[order], prepend=0))
        return np.stack(
            [hashes[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_buffer = np.zeros((2, 0), np.int64)
        for batch in split_batches(batches):
            terms = Terms.of(batch["text"]).parted_at(known_terms)
            hashes = np.concatenate(
                [terms.uses(ngram_size, hash_filter) for ngram_size in _NGRAM_SIZES]
            )
            buffer = merge_counts(
                [buffer, np.stack(np.unique(hashes, return_counts=True))]
            )
            if buffer.shape[1] >= _MAX_BUFFERED_COUNTS:
                yield pa.record_batch(list(buffer), ["hash", "n"])
                buffer = empty_buffer
        yield pa.record_batch(list(buffer), ["hash", "n"])

    return (
        texts.mapInArrow(count_ngrams, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias(count_column))
    )
