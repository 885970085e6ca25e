"""A Bloom filter built with Spark and probed with NumPy on executors, so that most hashes are never shuffled."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Takes signed 64-bit hashes and returns the indices of those that may be in the set.
HashFilter = Callable[[np.ndarray], np.ndarray]

_MAX_FILTER_WORDS = 2**20
_BIT_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(df: DataFrame, num_rows: int) -> HashFilter:
    """Build a Bloom filter over the ``hash`` column of ``df``, sized for ``num_rows`` rows.

    It uses at most 8 MB. The false positive rate rises beyond a few million rows, but there are no false negatives.
    """
    num_words = min(2 ** (16 * num_rows).bit_length(), _MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        df.groupBy(expr(f"hash & {num_words - 1}"))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def probe(hashes: np.ndarray) -> np.ndarray:
        words = broadcast_bitset.value[hashes & (num_words - 1)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                (words[candidates] >> (hashes[candidates] >> shift & 63)) & 1 == 1
            ]
        return candidates

    return probe
