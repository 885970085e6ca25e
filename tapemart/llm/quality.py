"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Tasks describe every passage by its characters, words and repetitions,
and a gated attention network weighs the passages and scores their weighted encoding. A few bad
passages can thus decide a long document, and a harmless header or licence line does not.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tapemart.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    runs,
    split_batches,
    rolling_hashes,
)
from tapemart.llm.attention import GatedAttention, fit_attention
from tapemart.llm.corpus import to_binary_labels, select_text_columns
from tapemart.llm.words import split_on_space

MAX_PASSAGE_WORDS = 64

# Bytes that are counted together: letters, digits, blanks, each mark, and the UTF-8 lead bytes by length.
_BYTE_GROUPS = (
    *(
        group.encode()
        for group in (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
    ),
    range(0xC0, 0xE0),
    range(0xE0, 0xF0),
    range(0xF0, 0x100),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i + 1 for i, group in enumerate(_BYTE_GROUPS) if b in group), 0)
        for b in range(256)
    ]
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_OTHER_FEATURES = 4
_NUM_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + _OTHER_FEATURES

_OUTPUT_COLUMN_TYPES = {
    "score": "double",
    "n_passages": "long",
    "key_passage": "long",
    "key_attention": "double",
}


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into equal passages of at most ``PASSAGE_WORDS`` words and describe each in a row of bytes.

    Returns the rows and the bounds of each text's passages. A text without words is one empty passage.
    """
    words = split_on_space(texts)
    per_text = np.maximum(-(-words.counts // MAX_PASSAGE_WORDS), 1)
    text = counts_to_row_indices(per_text)
    place = runs(0, per_text)
    first_word = words.bounds[text] + place * words.counts[text] // per_text[text]
    first_byte = np.where(
        place > 0, np.append(words.starts, 0)[first_word], words.byte_bounds[text]
    )
    word_counts = np.diff(first_word, append=words.bounds[-1])
    passage = counts_to_row_indices(word_counts)
    hashes = words.hashes()
    phrases = rolling_hashes(np.pad(hashes, (0, 2)), 3)
    inside_text = np.flatnonzero(
        runs(2, words.counts) < np.repeat(words.counts, words.counts)
    )
    echoes = inside_text[
        _find_duplicate_positions(phrases[inside_text], text[passage[inside_text]])
    ]

    shares = np.column_stack(
        [
            _shares(
                _BYTE_CLASS_LOOKUP[words.data],
                np.diff(first_byte, append=len(words.data)),
                _BYTE_CLASSES,
            ),
            _shares(
                np.minimum(words.lengths, _WORD_LENGTHS) - 1, word_counts, _WORD_LENGTHS
            ),
            _shares(
                hashes.view(np.int64) & (_WORD_BUCKETS - 1), word_counts, _WORD_BUCKETS
            ),
            np.bincount(
                passage[_find_duplicate_positions(hashes, passage)], minlength=len(text)
            )
            / np.maximum(word_counts, 1),
            np.bincount(passage[echoes], minlength=len(text))
            / np.maximum(word_counts, 1),
            word_counts / MAX_PASSAGE_WORDS,
            1 / per_text[text],
        ]
    )
    return (255 * np.sqrt(shares)).astype(np.uint8), counts_to_offsets(per_text)


def _shares(classes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """For each row of a ragged array, the share of its values in each class."""
    cells = np.repeat(np.arange(len(counts)) * width, counts) + classes
    return (
        np.bincount(cells, minlength=len(counts) * width).reshape(-1, width)
        / np.maximum(counts, 1)[:, None]
    )


def _find_duplicate_positions(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The positions whose hash came earlier in their group. Groups are runs of positions."""
    ordered = np.sort(
        (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = ordered.astype(np.uint32)
    values = ordered >> np.uint64(32)
    return positions[1:][
        (values[1:] == values[:-1]) & (np.diff(groups[positions]) == 0)
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 6000,
    max_passages: int = 128,
    seed: int = 0,
) -> GatedAttention:
    """Fit the network on a seeded sample of at most ``max_documents`` labelled documents.

    A longer document lends ``max_passages`` passages, spread over its whole length, so the sample is at
    most 150 MB with the defaults. Scoring has no such bound. Null labels and labels without a document
    are ignored; without any label the model scores everything one half.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, bounds = extract_passage_features(batch["text"])
            bags = [
                bag[:: -(-len(bag) // max_passages)].tobytes()
                for bag in np.split(features, bounds[1:-1])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], "bag": bags}
            )

    sample = (
        to_binary_labels(labels, label_column)
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_documents)
    )
    labelled = select_text_columns(docs).join(broadcast(sample), "doc_id")
    encoded = labelled.mapInArrow(encode, "doc_id long, label int, bag binary")
    rows = sorted(
        encoded.groupBy("doc_id", "label").agg(F.max("bag").alias("bag")).collect()
    )
    features = np.frombuffer(b"".join(row.bag for row in rows), np.uint8).reshape(
        -1, _NUM_FEATURES
    )
    bounds = counts_to_offsets(
        np.array([len(row.bag) // _NUM_FEATURES for row in rows])
    )
    return fit_attention(features, bounds, np.array([row.label for row in rows]), seed)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the likelihood of label 1 given all passages of ``text``, without a shuffle.

    Also adds ``n_passages``, and ``key_passage`` (from 0) and ``key_attention`` for the passage that
    weighed most. A null or empty text is scored as one empty passage. Rows are treated one by one, so
    repeated rows stay and an empty table stays empty. Columns with the added names are replaced, and
    all others pass through and never affect the score.
    """
    scored = _quality_score_struct(model)
    return docs.withColumns({name: scored[name] for name in _OUTPUT_COLUMN_TYPES})


def filter_by_quality_score(
    docs: DataFrame, model: GatedAttention, min_score: float = 0.5
) -> DataFrame:
    """The rows that ``score_quality`` would give ``min_score`` or more, unchanged."""
    return docs.filter(_quality_score_struct(model)["score"] >= min_score)


def _quality_score_struct(model: GatedAttention) -> Column:
    @arrow_udf(
        ", ".join(f"{name} {kind}" for name, kind in _OUTPUT_COLUMN_TYPES.items())
    )
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            features, bounds = extract_passage_features(batch["text"])
            result = model.forward(features, bounds)
            attention = result.attention.round(9)
            key = np.lexsort([-attention, counts_to_row_indices(np.diff(bounds))])[
                bounds[:-1]
            ]
            columns = [
                result.scores.round(9),
                np.diff(bounds),
                key - bounds[:-1],
                attention[key],
            ]
            yield pa.StructArray.from_arrays(columns, list(_OUTPUT_COLUMN_TYPES))

    return score(make_valid_utf8(col("text").cast("string")))
