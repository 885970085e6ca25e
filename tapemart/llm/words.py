"""Vectorized tokenization and word hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapemart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    runs,
    mix64,
    to_string_array,
    to_utf8_buffers,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 lead byte and sequence length of the punctuation and symbols in U+0080-00BF and U+2000-2FFF.
_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``, a buffer of UTF-8 texts that are each followed by a space.

    The words of text ``i`` have indices ``bounds[i]`` up to ``bounds[i + 1]``. A null text has no words.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            self.data[runs(self.starts, self.lengths)], counts_to_offsets(self.lengths)
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * runs(1, extra_chunks)
        chunk_hashes = mix64(
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunk_hashes + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(extra_chunks)[:-1],
        )
        return mix64(hashes)


def split_on_space(texts: pa.Array, fold_case: bool = False) -> WordSpans:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). ``fold_case`` lowercases A to Z only."""
    data, byte_bounds = _to_space_terminated_bytes(texts)
    if fold_case:
        data += _in_byte_range(data, "A", "Z").view(np.uint8) << 5
    return _build_word_spans(
        data, byte_bounds, (data != ord(" ")) & ~_in_byte_range(data, "\t", "\r")
    )


def split_on_punctuation(texts: pa.Array) -> WordSpans:
    """Split texts into runs of letters and digits. A period or comma between two digits stays part of the word."""
    data, byte_bounds = _to_space_terminated_bytes(texts)
    is_digit = _in_byte_range(data, "0", "9")
    is_word_byte = is_digit | _in_byte_range(data | 0x20, "a", "z") | (data >= 0x80)
    is_word_byte[1:-1] |= (
        is_digit[:-2] & is_digit[2:] & ((data == ord(".")) | (data == ord(",")))[1:-1]
    )
    for lead_byte, length in _SYMBOL_BLOCKS:
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return _build_word_spans(data, byte_bounds, is_word_byte)


def _in_byte_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_buffers(texts)
    return np.insert(data, bounds[1:], ord(" ")), bounds + np.arange(len(bounds))


def _build_word_spans(
    data: np.ndarray, byte_bounds: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = np.ascontiguousarray(boundaries[0::2])
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, byte_bounds),
        byte_bounds,
    )
