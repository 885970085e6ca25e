"""Fault injection helpers for tests."""

import pytest
from pyspark.sql import SparkSession

from tapemart.sources import folders, tables


class InjectedFailure(Exception):
    """Raised by a test to deliberately interrupt a job."""


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
