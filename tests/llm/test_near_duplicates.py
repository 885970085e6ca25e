"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapemart.llm import corpus as corpus_tables
from tapemart.llm import near_duplicates, queries
from tapemart.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.samples import get_reference_rows, documents, random_text, random_words


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i, _ in rows
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def found(docs, **options):
    return sorted(map(tuple, near_duplicate_groups(docs, **options).collect()))


def test_sample_corpus_matches_reference(spark, medium_archive):
    assert_same_rows(
        queries.near_duplicates(spark, medium_archive),
        get_reference_rows(medium_archive, "near_duplicates"),
    )


def test_many_near_threshold_duplicates_match_brute_force_across_chunks(cluster_like):
    rng = random.Random(1)
    variants = [random_words(rng, 150)]
    for _ in range(300):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:12]), rng.randint(0, 4))
        )
    edit_chain = [random_words(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [" ".join(words) for words in variants + edit_chain] + [
        random_text(rng, 60) for _ in range(50)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(
        documents(cluster_like, rows), threshold=0.85, chunk_shingles=20_000
    ) == brute_force_duplicate_groups(rows, 85)


def test_documents_sharing_only_a_passage_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda rows: tiled_row_counts.append(rows.count()) or original_tiles(rows),
    )
    rng = random.Random(5)
    passage = random_text(rng, 120)
    texts = [f"{passage} {random_text(rng, 30)}" for _ in range(600)]
    rows = list(enumerate(texts + [f"{text} again" for text in texts[:10]]))
    assert found(
        documents(spark, rows), threshold=0.85, chunk_shingles=20_000
    ) == brute_force_duplicate_groups(rows, 85)
    assert 0 < sum(tiled_row_counts) < 200


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_doc_words = random_words(rng, 200_000)
    distinct_words = [f"w{i}" for i in range(24)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\r\n",
        "one two",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a\u00a0b c d",
    ]
    texts += [
        "x x x x x",
        "x " * 900,
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 50)),
        "y" * 100_000,
    ]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[:21]),
        " ".join(distinct_words[4:]),
    ]
    rows = [(7 - i, text) for i, text in enumerate(texts)]
    rows += rows[4:6]
    result = found(
        documents(spark, [*rows, (None, "one")]), threshold=0.85, chunk_shingles=100_000
    )
    assert result == brute_force_duplicate_groups(rows, 85)
    assert [row[2] for row in result[:3]] == [-12, -11, -11]


def test_keeps_one_row_per_group_when_ids_exceed_broadcast_limit(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(corpus_tables, "MAX_BROADCAST_IDS", 0)
    text = random_text(random.Random(4), 100)
    docs = documents(
        cluster_like,
        [(5, text), (3, text + " more"), (3, text + " more"), (8, "alone"), (9, None)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [3, 8, 9]


def test_empty_table(spark):
    assert found(documents(spark, [])) == []


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_lsh_bands_bound_false_negative_rate_at_threshold(threshold):
    hasher = MinMaxHasher.for_threshold(threshold)
    assert (1 - threshold ** (2 * hasher.permutations_per_band)) ** hasher.bands <= 4e-6


def test_min_max_signatures_give_unbiased_jaccard_estimate():
    rng = random.Random(3)
    hasher = MinMaxHasher(shingle_words=1)
    estimates = []
    for _ in range(300):
        words = [f"w{rng.random()}" for _ in range(50)]
        pair = pa.array([" ".join(words[:40]), " ".join(words[10:])])
        left, right = hasher.signatures(*hasher.shingle_sets(pair))
        assert (left[0::2] < left[1::2]).all()
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.006)
    assert np.var(estimates) < 1.2 * 0.6 * 0.4 / 320
