"""Read the archive, a folder of Parquet tables containing all data received from the feeds."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapemart import schemas


@dataclass(frozen=True)
class Archive:
    """The five input tables, each read from ``<folder>/<name>.parquet`` with an explicit schema.

    ``finwire`` and ``price_lines`` have one row per line of an upload. An upload is identified by its
    file name and ``batch_no``, the number of the batch it arrived in.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def finwire(self) -> DataFrame:
        """Raw lines of the fixed-width company, security and filing feed."""
        return self._read("finwire", schemas.UPLOAD_LINES)

    @cached_property
    def price_lines(self) -> DataFrame:
        """Raw lines of the price files that have not been loaded yet."""
        return self._read("price_lines", schemas.UPLOAD_LINES)

    @cached_property
    def daily_market(self) -> DataFrame:
        """Price bars that have already been loaded."""
        return self._read("daily_market", schemas.BARS)

    @cached_property
    def status_type(self) -> DataFrame:
        """Lookup table of company status codes and names."""
        return self._read("status_type", schemas.STATUS_TYPE)

    @cached_property
    def industry(self) -> DataFrame:
        """Lookup table of industry codes and names."""
        return self._read("industry", schemas.INDUSTRY)


def list_batch_numbers(first_df: DataFrame, *other_dfs: DataFrame) -> list[int]:
    """Return the distinct non-null ``batch_no`` values across the feeds, in ascending (replay) order."""
    batch_numbers_df = first_df.select("batch_no")
    for df in other_dfs:
        batch_numbers_df = batch_numbers_df.union(df.select("batch_no"))
    return sorted(
        row.batch_no for row in batch_numbers_df.dropna().distinct().collect()
    )


def filter_batch(df: DataFrame, batch_no: int) -> DataFrame:
    """Return the rows that belong to the given batch."""
    return df.filter(col("batch_no") == batch_no)


def with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
    """Add a ``batch_no`` column with the given value."""
    return df.withColumn("batch_no", lit(batch_no).cast("bigint"))


def keep_first_uploads(lines_df: DataFrame) -> DataFrame:
    """Deduplicate uploads by file name, keeping only the lines from each file's earliest batch."""
    first_uploads_df = lines_df.groupBy("file_name").agg(
        F.min("batch_no").alias("batch_no")
    )
    return lines_df.join(first_uploads_df, ["file_name", "batch_no"], "left_semi")
