"""Builders for small test DataFrames. All text in these tests is synthetic."""

import io
import random
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapemart.definitions import definition
from tests.feeds import frame

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "label score node hub row bucket bands component_id kept n_shingles size start block shard item_id hash "
    "tie file digest header payload rank query_id vector target taken contaminated first word n"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of document IDs and text, with extra columns to expose column name collisions."""
    return with_conflicting_columns(frame(spark, rows, "doc_id long, text string"))


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "ve", "wu", "zé", "bo"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def get_reference_rows(folder: str, name: str) -> list[tuple]:
    """Run the named reference SQL on a sample corpus and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(definition(name)).fetchall()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
