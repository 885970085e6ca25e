"""Settings shared by the queries and the corpus pipeline: holdout folds, source weights and tokenizer."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit

from tapemart.llm.attention import GatedAttention
from tapemart.llm.corpus import Corpus
from tapemart.llm.mixing import MixPlan, plan_source_mix
from tapemart.llm.quality import train_quality_model
from tapemart.llm.token_files import read_document_index, write_token_files
from tapemart.session import make_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def is_quality_holdout() -> Column:
    """Return a predicate for the one third of documents held out from quality model training."""
    return _fold_index(3) == 1


def is_toxicity_holdout() -> Column:
    """Return a predicate for the one fifth of documents held out from toxicity model training."""
    return _fold_index(5) == 0


def fit_corpus_quality_model(corpus: Corpus) -> GatedAttention:
    """Fit the quality classifier on a corpus, excluding the holdout labels."""
    return train_quality_model(
        corpus.documents, corpus.labels.filter(~is_quality_holdout())
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1, 2, a budget of 1.5x the corpus and at most two epochs."""
    return plan_source_mix(
        docs, lambda sources: cycle((3, 1, 2)), budget=1.5, max_epochs=2
    )


def export_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files and return their document index, with the output path in a ``folder`` column.

    ``output`` defaults to a new shared scratch folder. The tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output = output or make_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_document_index(spark, output).withColumn("folder", lit(output))
