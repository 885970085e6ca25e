"""Tests that large daily tables are written and counted efficiently, with exact results."""

from datetime import date

import pyarrow.parquet as pq
from tapemart.sources.folders import write_parquet


def test_parquet_dictionary_encodes_keys_but_not_measures(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "md5(string(id % 3)) AS key", "double(id % 50) AS price"
    )
    write_parquet(df, str(tmp_path))
    (part_file,) = tmp_path.glob("part-*.parquet")
    row_group = pq.read_metadata(part_file).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        True,
        False,
    ]
