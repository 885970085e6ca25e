"""Fuzzy join that finds all pairs of strings within an edit distance of two."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from tapemart.operators.skew import spread_out

MAX_EDIT_DISTANCE = 2


def find_fuzzy_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames on values within Levenshtein distance 2, and add ``distance``.

    Two such strings become equal after deleting up to two characters from each (Bocek et al., "Fast
    Similarity Search in Large Dictionaries", 2007). Joining on these deletion variants misses no match and
    compares only similar strings, so the cost is linear in the number of strings even if they all share
    a long prefix or suffix. It is quadratic in string length, so it suits short values such as names.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    # Force a sort-merge join: Spark underestimates the size of the exploded variants and might broadcast them.
    candidates = (
        _hash_deletion_variants(left)
        .join(_hash_deletion_variants(right).hint("merge"), "_remainder")
        .select(left_column, right_column)
        .distinct()
    )
    distance = levenshtein(left_column, right_column, MAX_EDIT_DISTANCE).cast("bigint")
    return candidates.withColumn("distance", distance).filter("distance >= 0")


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Hash each string with every pair of positions deleted. A position past the end deletes nothing."""
    (column,) = texts.columns
    quoted_column = f"`{column}`"
    substring_exprs = f"left({quoted_column}, _i - 1), substring({quoted_column}, _i + 1, _j - _i - 1), substring({quoted_column}, _j + 1)"
    return (
        spread_out(texts, column)
        .distinct()
        .selectExpr(
            quoted_column, f"explode(sequence(1, length({quoted_column}) + 1)) AS _i"
        )
        .selectExpr(
            quoted_column,
            "_i",
            f"explode(sequence(_i + 1, greatest(_i, length({quoted_column})) + 1)) AS _j",
        )
        .selectExpr(quoted_column, f"xxhash64(concat({substring_exprs})) AS _remainder")
    )
