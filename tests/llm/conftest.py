"""Shared fixtures for the sample corpora and the public tokenizer."""

import os

import pytest
from pyspark.sql import SparkSession

from tapemart.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, medium_archive: str) -> Corpus:
    return Corpus(spark, medium_archive)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
