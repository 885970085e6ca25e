"""Queries that replay a full archive through a streaming job and return its stored output.

The archive is replayed in two runs, with the job restarted in between. Every result therefore
depends on state that was restored from a checkpoint and then updated by late-arriving rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemart.plans.marts import Marts
from tapemart.session import make_scratch_path
from tapemart.sources.archive import Archive
from tapemart.streaming.prices import ExchangeTurnover, LatestExtremes, PricedPostings
from tapemart.streaming.records import CurrentCompanies, RecordRouter
