"""Queries that each apply one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tapemart.llm import recipe
from tapemart.llm.content_archive import ContentArchive
from tapemart.llm.corpus import Corpus
from tapemart.llm.decontamination import flag_contaminated
from tapemart.llm.extraction import extract_main_text, fit_block_costs
from tapemart.llm.near_duplicates import near_duplicate_groups
from tapemart.llm.pseudonyms import pseudonymise
from tapemart.llm.quality import score_quality
from tapemart.llm.search import quantize_embeddings, top_inner_products
from tapemart.llm.toxicity import score_toxicity, train_toxicity_model
from tapemart.llm.warc import extract_header_field, extract_page_id, build_page_records
from tapemart.session import make_scratch_path

# Spark redacts config keys containing "secret" in its logs. The fallback key is public and provides no security.
PSEUDONYM_KEY_CONF = "spark.tapemart.pseudonym.secret"
_DEMO_KEY = "public key for trials"

# WARC records require a capture timestamp, but the source pages do not have one.
_UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in every document, using the key from the Spark config ``PSEUDONYM_KEY_CONF``."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY).encode()
    pseudonymised_df = pseudonymise(
        Corpus(spark, folder).documents.select("doc_id", "text"), key
    )
    return pseudonymised_df.withColumn("n_pseudonyms", size("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    corpus = Corpus(spark, folder)
    scored_df = score_quality(
        corpus.documents.select("doc_id", "text"),
        recipe.fit_corpus_quality_model(corpus),
    )
    return _select_predictions(scored_df.drop("text"), recipe.is_quality_holdout())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    corpus = Corpus(spark, folder)
    is_holdout = recipe.is_toxicity_holdout()
    model = train_toxicity_model(corpus.documents, corpus.labels.filter(~is_holdout))
    return _select_predictions(score_toxicity(corpus.documents, model), is_holdout)


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    extra_columns = [
        name for name in scored_df.columns if name not in ("doc_id", "score")
    ]
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its source's target and the number of words the standard mix samples from it."""
    return recipe.plan_standard_mix(Corpus(spark, folder).documents).documents


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    corpus = Corpus(spark, folder)
    return flag_contaminated(corpus.documents, corpus.benchmark)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    return recipe.export_tokens(Corpus(spark, folder).documents).drop("folder")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = Corpus(spark, folder).pages.select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_costs(pages))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_groups(Corpus(spark, folder).documents, threshold=0.85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product, excluding itself, of each vector whose id is divisible by 100."""
    vectors = quantize_embeddings(Corpus(spark, folder).embeddings)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, reconstruct the records, and return the metadata of each."""
    archive = ContentArchive(spark, make_scratch_path(spark, "web_archive"))
    archive.write(
        build_page_records(Corpus(spark, folder).pages, _UNKNOWN_CAPTURE_TIME)
    )
    record = col("record")
    return archive.records().select(
        extract_page_id(extract_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        extract_header_field(record, "WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )
