"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output and the corpus directory, which also contains
the labels and the benchmark. All stages except the last preserve their input columns. The mixing stage
excludes rows with no words or no ``doc_id``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapemart.llm import recipe
from tapemart.llm.corpus import Corpus, join_on_doc_id
from tapemart.llm.decontamination import find_benchmark_matches
from tapemart.llm.mixing import apply_mix
from tapemart.llm.near_duplicates import drop_near_duplicates
from tapemart.llm.quality import filter_by_quality_score
from tapemart.session import materialize

# Config key for a new output directory for the token files. If unset, they go to the shared scratch directory.
TOKEN_FOLDER_CONF = "spark.tapemart.tokenFolder"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    As the first stage, this also sets a small Arrow batch size unless the session already has a limit. Tasks
    process 1 MB of text at a time, so Spark's 64 MB default would only waste executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    return filter_by_quality_score(
        docs, recipe.fit_corpus_quality_model(Corpus(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    contaminated_ids = find_benchmark_matches(
        docs, Corpus(spark, sf_dir).benchmark
    ).select("doc_id")
    return join_on_doc_id(docs, materialize(contaminated_ids, "leaks"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return apply_mix(docs, recipe.plan_standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position in them, its checksum and the output ``folder``."""
    return recipe.export_tokens(docs, spark.conf.get(TOKEN_FOLDER_CONF, None))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
