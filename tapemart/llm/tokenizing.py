"""Batch tokenization that matches the tokenizers library exactly, with a cache to avoid re-encoding repeated words."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapemart.llm.arrays import (
    counts_to_offsets,
    runs,
    to_string_array,
    to_utf8_buffers,
)

_PIECES_PER_CALL = 2000

# When the piece cache exceeds this size, the newer half is evicted, since the older half holds the common pieces.
_MEMORY_BYTES = 6 * 2**20


class BatchEncoder:
    """Encodes whole texts without special tokens, truncation or padding. Nulls are treated as empty strings.

    A byte-level tokenizer only merges within matches of its pre-tokenizer regex. Texts can therefore be
    pre-split into pieces at guaranteed match boundaries, and only uncached pieces need encoding. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_pieces = _supports_presplitting(json.loads(definition))
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = counts_to_offsets([])

    @property
    def highest_id(self) -> int:
        """The highest token id in the vocabulary."""
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of values and offsets."""
        if not self._by_pieces:
            return self._encode_whole(texts)
        pieces, text_offsets = _presplit_texts(texts)
        dict_array = pieces.dictionary_encode()
        cache_indices = self._remember(dict_array.dictionary)[
            dict_array.indices.to_numpy()
        ]
        counts = np.diff(self._bounds)[cache_indices]
        return (
            self._ids[runs(self._bounds[cache_indices], counts)],
            counts_to_offsets(counts)[text_offsets],
        )

    def _remember(self, unique_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        if self._pieces.nbytes > _MEMORY_BYTES:
            num_retained = len(self._pieces) // 2
            self._pieces, self._bounds = (
                self._pieces[:num_retained],
                self._bounds[: num_retained + 1],
            )
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        ids, offsets = self._encode_pieces(unique_pieces.take(misses))
        self._pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        self._ids = np.concatenate([self._ids[: self._bounds[-1]], ids])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + offsets[1:]])
        return cache_indices

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            pc.fill_null(texts, "").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, counts_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets. Byte-level tokens are lossless, so their lengths give the offsets."""
        chunks = [np.zeros(0, np.uint32)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = pieces.slice(start, _PIECES_PER_CALL).to_pylist()
            [encoding] = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(chunks)
        return ids, np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), to_utf8_buffers(pieces)[1]
        )


def _supports_presplitting(definition: dict) -> bool:
    """Return whether merge boundaries depend only on the byte-level regex and plain added tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and not set(token["content"]) & set(" \n.,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", ())
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_plain
    )


def _presplit_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, and return the pieces and the offsets of each text's pieces.

    A regex match always ends between a non-whitespace character and a space or newline, and between a letter and a
    period or comma. A character is treated as non-whitespace only if its last two bytes are enough to confirm it.
    """
    data, offsets = to_utf8_buffers(texts)
    prev_byte, curr_byte = data[1:-1], data[2:]
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_non_space & (
        (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
    )
    is_boundary[2:-1] |= after_letter & (
        (curr_byte == ord(".")) | (curr_byte == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
