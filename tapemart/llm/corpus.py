"""Corpus table readers, and join helpers that avoid shuffling document text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8

# A hash table of this many ids with a flag each takes under 100 MB.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Corpus:
    """The input tables, each read from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary ``quality`` and ``toxic`` labels by ``doc_id``, for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages with ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Vectors with ``vec_id`` and ``embedding``."""
        return self._read("embeddings")


def select_text_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` and ``extra_cols``. Invalid UTF-8 in ``text`` becomes U+FFFD."""
    text = make_valid_utf8(col("text").cast("string"))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def join_on_doc_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner, semi or anti join documents with a materialized table of ids and flags on ``doc_id``.

    ``lookup_df`` is counted first. With at most ``MAX_BROADCAST_IDS`` rows it is broadcast to avoid
    shuffling the documents; otherwise both sides are shuffled.
    """
    can_broadcast = lookup_df.count() <= MAX_BROADCAST_IDS
    joined = docs.join(
        broadcast(lookup_df) if can_broadcast else lookup_df, "doc_id", how
    )
    return joined.select(
        docs["*"], *(lookup_df.drop("doc_id").columns if how == "inner" else ())
    )


def to_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
