"""End-to-end tests that each pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tapemart.llm.corpus import Corpus
from tapemart.session import materialize
from tests.llm.samples import with_conflicting_columns

COPY, NEAR_COPY, LEAK, JUNK, NO_TEXT = range(10**6, 10**6 + 5)


def make_corpus(sample, folder, documents):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample.folder}/{name}.parquet"), folder / f"{name}.parquet"
        )
    pq.write_table(documents, folder / "documents.parquet")
    return Corpus(sample.spark, str(folder))


def test_injected_documents_are_dropped_at_expected_stage(spark, corpus, tmp_path):
    """The injected rows are synthesised from high-quality sample documents; the JUNK row is deliberately corrupted."""
    high_quality_docs = (
        corpus.documents.join(corpus.labels.filter("quality = 1"), "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
    )
    original_words, other_words = (
        row.text.split() for row in high_quality_docs.take(2)
    )
    random.Random(1).shuffle(other_words)
    injected = {
        COPY: " ".join(original_words),
        NEAR_COPY: " ".join(original_words[5:]),
        LEAK: " ".join([*other_words, corpus.benchmark.first().text]),
        JUNK: "### ".join(other_words),
        NO_TEXT: None,
    }
    sample = pq.read_table(f"{corpus.folder}/documents.parquet")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()],
        sample.schema,
    )
    corpus = make_corpus(corpus, tmp_path, pa.concat_tables([sample, injected_table]))

    docs, id_counts_by_stage = with_conflicting_columns(corpus.documents), []
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs = docs.columns, materialize(
            stage(spark, docs, corpus.folder)
        )
        assert docs.columns == input_columns or name == "token_files"
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage

    assert injected.keys() - filtered.keys() - {NO_TEXT} == {JUNK} and len(
        filtered
    ) > 0.8 * len(sample)
    assert (injected.keys() & filtered.keys()) - deduplicated.keys() == {
        COPY,
        NEAR_COPY,
    }
    assert LEAK not in decontaminated and len(decontaminated) > 0.95 * len(deduplicated)
    assert (
        mixed.keys() < decontaminated.keys()
        and set(mixed.values()) == {1, 2}
        and NO_TEXT not in mixed
    )
    assert encoded == mixed


def test_empty_corpus_produces_no_tokens(spark, corpus, tmp_path):
    empty_corpus = make_corpus(
        corpus,
        tmp_path,
        pq.read_table(f"{corpus.folder}/documents.parquet").slice(0, 0),
    )
    assert corpus_pipeline.run(spark, empty_corpus.folder).collect() == []
