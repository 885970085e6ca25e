"""Queries that run each job on an archive in a new warehouse and read back its output."""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemart.jobs import refresh, withdraw
from tapemart.plans import bronze, gold
from tapemart.plans.marts import Marts
from tapemart.session import materialize, run_concurrently
from tapemart.sources.archive import (
    Archive,
    filter_batch,
    list_batch_numbers,
    keep_first_uploads,
)


class SimulatedRefreshError(Exception):
    """Raised to interrupt a refresh deliberately when testing failure recovery."""


def _fail_after_companies(layer: str, table: str) -> None:
    if (layer, table) == (refresh.SILVER_LAYER, "companies"):
        raise SimulatedRefreshError
