"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Texts are normalised into templates: case and punctuation are removed, and each number, name, unit and pronoun
is replaced by one typed placeholder, even if it spans several words, like "Mary Ann" or "twenty-five". Sliding
windows (n-grams) of the templates are joined to the benchmark's windows on their hash. Matches at the same
offset between a document and an item form an *alignment*, which is accepted only if it contains enough literal
words and its slots are consistent: each item value always maps to the same document value, and no two names
map to the same one. This rejects most text that only shares the structure of a question.

Plain-word windows are joined as well, because name detection depends on capitalisation. A Bloom filter built
from the benchmark drops nearly all corpus windows before the shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, size

from tapemart.llm.arrays import (
    to_list_array,
    runs,
    mix64,
    split_batches,
    rolling_hashes,
)
from tapemart.llm.bloom import HashFilter, build_bloom_filter
from tapemart.llm.corpus import select_text_columns
from tapemart.llm.words import WordSpans, split_on_punctuation, split_on_space
from tapemart.session import materialize

LITERAL, NUMBER, UNIT, NAME, PRONOUN = range(5)

# Minimum number of literal words per alignment. Without it, any numeric table would match.
MIN_LITERALS = 4

_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half""".split()

# Units of length, mass, volume, time, currency, etc. Plurals with a trailing "s" also match.
_UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint quart cup
    second minute hour day week month year mph kph dollar cent euro yen rupee peso percent degree celsius
    fahrenheit kelvin watt volt joule newton acre hectare""".split()

_PRONOUNS = "he she him her his hers himself herself".split()

# Words that often start a sentence. They are not treated as names even when capitalised.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can each every find for from given how i if in is
    it of on so suppose that the then there these they this to we what when where which who why with you""".split()

# Two words of the same slot type are merged into one value when separated by exactly one of these characters.
_VALUE_CONNECTOR_BYTES = list(b" \n-/'")

_WINDOW_SCHEMA = """
    id long, words long, length long, position long, hash long, bare boolean,
    slots array<tinyint>, fillers array<long>, first_words array<long>
"""


class _TokenizedTexts(NamedTuple):
    """A batch of texts as a ragged array of either plain-word tokens or template tokens.

    ``symbols`` is the input to the window hashes, and ``fillers`` holds the case-insensitive hash of each token's
    original value. ``first_words`` holds the index of each token's first word, followed by the total word count.
    """

    is_template: bool
    symbols: np.ndarray
    slots: np.ndarray
    fillers: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray


def _classify_words(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot type and case-insensitive hash of each word."""
    encoded = words.strings().dictionary_encode()
    casefolded = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "ß", "ss")
    vocabulary = split_on_space(casefolded)

    def is_in(word_list: Sequence[str]) -> np.ndarray:
        return pc.is_in(casefolded, pa.array(word_list, casefolded.type)).to_numpy(
            zero_copy_only=False
        )

    is_number = (vocabulary.data[vocabulary.starts] <= ord("9")) | is_in(_NUMBER_WORDS)
    is_name = pc.utf8_is_title(encoded.dictionary).to_numpy(
        zero_copy_only=False
    ) & ~is_in(_SENTENCE_STARTERS)
    is_unit = is_in([*_UNITS, *(f"{unit}s" for unit in _UNITS)])
    slots = np.select(
        [is_number, is_unit, is_in(_PRONOUNS), is_name],
        [NUMBER, UNIT, PRONOUN, NAME],
        LITERAL,
    ).astype(np.int8)
    codes = encoded.indices.to_numpy()
    return slots[codes], vocabulary.hashes()[codes]


def _build_token_views(texts: pa.Array) -> tuple[_TokenizedTexts, _TokenizedTexts]:
    """Tokenize texts into a template view, where a multi-word value is one token, and a plain-word view."""
    words = split_on_punctuation(texts)
    slots, hashes = _classify_words(words)
    plain_view = _TokenizedTexts(
        False, hashes, slots, hashes, np.arange(len(slots) + 1), words.bounds
    )

    merge_candidates = (
        np.flatnonzero((slots[1:] == slots[:-1]) & (slots[1:] != LITERAL)) + 1
    )
    prev_ends = words.starts[merge_candidates - 1] + words.lengths[merge_candidates - 1]
    is_token_start = np.ones(len(slots) + 1, bool)
    is_token_start[
        merge_candidates[
            (words.starts[merge_candidates] == prev_ends + 1)
            & np.isin(words.data[prev_ends], _VALUE_CONNECTOR_BYTES)
        ]
    ] = False
    is_token_start[words.bounds] = True
    token_starts = np.flatnonzero(is_token_start)

    fillers = np.add.reduceat(
        hashes * (2 * runs(0, np.diff(token_starts)) + 1).view(np.uint64),
        token_starts[:-1],
    )
    slot_types = slots[token_starts[:-1]]
    placeholders = mix64(np.arange(PRONOUN + 1, dtype=np.uint64))
    symbols = np.where(slot_types, placeholders[slot_types], fillers)
    return (
        _TokenizedTexts(
            True,
            symbols,
            slot_types,
            fillers,
            token_starts,
            np.searchsorted(token_starts, words.bounds),
        ),
        plain_view,
    )


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], hash_filter: HashFilter
) -> DataFrame:
    """Return the template and plain-word windows of each text that pass ``hash_filter``.

    ``length`` and ``position`` are measured in tokens. A ``bare`` window contains only placeholders.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for view, width in product(_build_token_views(batch["text"]), widths):
                yield _build_window_batch(batch["doc_id"], view, width, hash_filter)

    return texts.mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _build_window_batch(
    ids: pa.Array, view: _TokenizedTexts, width: int, hash_filter: HashFilter
) -> pa.RecordBatch:
    hashes = rolling_hashes(view.symbols, width).view(np.int64)
    starts = hash_filter(hashes)
    text_idx = np.searchsorted(view.bounds, starts, "right") - 1
    token_idx = starts[:, None] + np.arange(width)
    literal_counts = (view.slots[token_idx] == LITERAL).sum(axis=1)
    # Skip plain-word windows with no slots, since they duplicate a template window.
    keep_mask = (view.is_template | (literal_counts < width)) & (
        starts + width <= view.bounds[text_idx + 1]
    )
    starts = starts[keep_mask]
    text_idx = text_idx[keep_mask]
    token_idx = token_idx[keep_mask]

    def to_list_column(rows: np.ndarray) -> pa.Array:
        return to_list_array(rows.ravel(), rows.shape[1] * np.arange(len(rows) + 1))

    word_bounds = view.first_words[view.bounds]
    return pa.record_batch(
        {
            "id": ids.take(text_idx),
            "words": np.diff(word_bounds)[text_idx],
            "length": np.diff(view.bounds)[text_idx],
            "position": starts - view.bounds[text_idx],
            "hash": hashes[starts],
            "bare": view.is_template & (literal_counts[keep_mask] == 0),
            "slots": to_list_column(view.slots[token_idx]),
            "fillers": to_list_column(view.fillers[token_idx].view(np.int64)),
            "first_words": to_list_column(
                view.first_words[starts[:, None] + np.arange(width + 1)]
                - word_bounds[text_idx, None]
            ),
        }
    )


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join document windows to the benchmark item windows that have the same hash.

    Any numeric table matches the bare (placeholder-only) windows of many items, so bare windows are joined
    only at offsets where the document and the item already share a non-bare window.
    """
    seeds = doc_windows.filter("NOT bare").join(item_windows, ["hash", "bare"])
    if item_windows.filter("bare").isEmpty():
        return seeds
    seeds = materialize(seeds, "seed_windows")
    offsets = seeds.selectExpr(
        "doc_id AS seed_doc", "id AS seed_item", "doc_position - position AS shift"
    ).distinct()
    expected_windows = (
        offsets.join(item_windows.filter("bare"), expr("seed_item <=> id"))
        .drop("bare")
        .withColumnRenamed("hash", "due")
    )
    join_condition = expr(
        "doc_id <=> seed_doc AND doc_position = position + shift AND hash = due"
    )
    return seeds.union(
        doc_windows.filter("bare")
        .join(expected_windows, join_condition)
        .select(seeds.columns)
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Find (document, item) pairs where the document matches the whole item or at least ``min_words`` of its words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, ``item_words``,
    ``matched_words`` (item words covered by consistent or verbatim windows) and ``reparameterised`` (whether any
    slot value differs). A changed value counts as one word towards ``min_words``, regardless of its length.
    Items shorter than ``window`` must match in full, and items with fewer than ``MIN_LITERALS`` words never match.
    """
    if window < MIN_LITERALS:
        raise ValueError(f"A window needs {MIN_LITERALS} words at least.")
    items = select_text_columns(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    all_item_windows = _extract_windows(
        items, range(MIN_LITERALS, window + 1), lambda hashes: np.arange(len(hashes))
    )
    item_windows = materialize(
        all_item_windows.filter(f"size(slots) = least(length, {window})"),
        "benchmark_windows",
    )
    width_counts = dict(item_windows.groupBy(size("slots")).count().collect())
    doc_windows = _extract_windows(
        select_text_columns(docs),
        sorted(width_counts),
        build_bloom_filter(item_windows, sum(width_counts.values())),
    )

    doc_windows = doc_windows.selectExpr(
        "id AS doc_id", "position AS doc_position", "hash", "bare", "fillers AS found"
    )
    matches = _join_matching_windows(doc_windows, item_windows).selectExpr(
        "doc_id",
        "id AS item_id",
        "words AS item_words",
        "doc_position - position AS shift",
        "sequence(first_words[0], first_words[size(slots)] - 1) AS covered",
        "slice(first_words, 1, size(slots)) AS counted",
        f"filter(slice(first_words, 1, size(slots)), (word, i) -> slots[i] = {LITERAL}) AS literals",
        "fillers = found AS verbatim",
        f"filter(arrays_zip(slots, fillers, found), p -> p.slots IN ({NUMBER}, {UNIT}, {NAME})) AS pairs",
    )
    alignments = matches.groupBy("doc_id", "item_id", "item_words", "shift").agg(
        expr(f"{_array_union_agg('covered')} AS covered"),
        expr(f"{_array_union_agg('if(verbatim, covered, counted)')} AS counted"),
        expr(f"{_array_union_agg('if(verbatim, covered, NULL)')} AS verbatim"),
        expr(f"{_array_union_agg('pairs')} AS pairs"),
        expr(f"size({_array_union_agg('literals')}) AS literals"),
    )
    doc_names = f"filter(pairs, p -> p.slots = {NAME}).found"
    is_consistent = f"size(array_distinct(pairs.fillers)) = size(pairs) AND size(array_distinct({doc_names})) = size({doc_names})"
    is_accepted = f"literals >= {MIN_LITERALS} AND {is_consistent}"
    match_stats = alignments.groupBy("doc_id", "item_id", "item_words").agg(
        expr(
            f"size({_array_union_agg(f'if({is_accepted}, covered, verbatim)')}) AS matched_words"
        ),
        expr(
            f"size({_array_union_agg(f'if({is_accepted}, counted, verbatim)')}) AS counted_words"
        ),
        expr(f"any({is_accepted} AND pairs.fillers != pairs.found) AS reparameterised"),
    )
    return match_stats.filter(
        f"matched_words = item_words OR counted_words >= {min_words}"
    ).drop("counted_words")


def _array_union_agg(array_expr: str) -> str:
    """Build a SQL aggregate that collects the distinct elements of arrays. Item length bounds each group's size."""
    return f"array_distinct(flatten(collect_set({array_expr})))"


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Flag documents that contain benchmark items, returning one row per input row.

    The output has ``doc_id``, ``contaminated``, ``n_items``, total ``matched_words`` and ``reparameterised``.
    Null or empty text in either table never matches, and an empty benchmark flags no documents. Rows with the
    same id get the same result, as do rows with a null id. Duplicate items are counted once. Other columns are
    ignored, and empty input produces empty output.
    """
    totals = (
        find_benchmark_matches(docs, benchmark, window, min_words)
        .groupBy(col("doc_id").alias("hit"))
        .agg(
            count("*").alias("n_items"),
            F.sum("matched_words").alias("matched_words"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        select_text_columns(docs)
        .join(totals, col("doc_id").eqNullSafe(col("hit")), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(matched_words, 0) AS matched_words",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )
