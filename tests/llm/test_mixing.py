"""Tests for apportionment against sequential seat allocation, and for source mixes against their targets."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tapemart.llm import mixing, queries
from tapemart.llm.mixing import (
    allocate_capped_targets,
    plan_source_mix,
    apply_mix,
    apportion_sainte_lague,
)
from tests.compare import assert_same_rows
from tests.faults import simulate_shuffle_loss
from tests.feeds import frame
from tests.llm.samples import random_text, with_conflicting_columns


def make_docs_with_source(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string, source string")
    )


@pytest.mark.parametrize(
    "votes", [[53, 24, 23], [1, 1, 1, 3, 0, 9], [0.2, 700.5, 31.25], [5]]
)
def test_apportionment_matches_sequential_allocation(votes):
    expected = [0] * len(votes)
    for seats in range(300):
        assert (
            apportion_sainte_lague(np.array(votes, float), seats).tolist() == expected
        )
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party]) / (2 * expected[party] + 1),
            )
        ] += 1


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets(
        Fraction(120), [3, 2, 1, 0], [10, 50, 1000, 1000]
    ) == [10, 50, 60, 0]
    assert allocate_capped_targets(Fraction(120), [1, 1], [10, 20]) == [10, 20]


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, corpus):
    docs = {row.doc_id: row for row in corpus.documents.collect()}
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text))
        for doc_id, row in docs.items()
    }
    totals, sampled_words = Counter(), Counter()
    rows = queries.source_mix(spark, corpus.folder).collect()
    for row in rows:
        totals[docs[row.doc_id].source] += sizes[row.doc_id]
        sampled_words[row.source] += row.taken

    weights, capped_targets = dict(zip(sorted(totals), cycle((3, 1, 2)))), {}
    for _ in totals:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped_targets
        )
        words_per_weight = (
            1.5 * totals.total() - sum(capped_targets.values())
        ) / uncapped_weight
        capped_targets |= {
            name: 2 * totals[name]
            for name in totals
            if words_per_weight * weights[name] > 2 * totals[name]
        }
    assert sorted(row.doc_id for row in rows) == sorted(docs) and capped_targets
    for row in rows:
        assert (row.size, row.source_size) == (
            sizes[row.doc_id],
            totals[row.source],
        ) and row.taken <= 2 * row.size
        assert row.target == pytest.approx(
            capped_targets.get(row.source, words_per_weight * weights[row.source])
        )
        assert sampled_words[row.source] == pytest.approx(row.target, rel=0.005)


def test_shards_match_target_proportions_and_mix_is_deterministic(cluster_like):
    rng = random.Random(1)
    docs = make_docs_with_source(
        cluster_like,
        [(i, random_text(rng, rng.randrange(60)), "aaabc"[i % 5]) for i in range(1500)],
    )
    options = {
        "weights": {"a": 5, "b": 3, "c": 2},
        "budget": 1.0,
        "max_block_words": 8,
        "shard_blocks": 100,
    }
    mix = plan_source_mix(docs, **options)
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    for shard in range(max(quotas)[0]):
        assert sum(quotas[shard, name] for name in "abc") == 100
        assert [quotas[shard, name] for name in "abc"] == pytest.approx(
            [50, 30, 20], abs=1
        )

    spans = mix.spans.collect()
    block_sizes = Counter()
    for span in spans:
        block_sizes[span.shard, span.source, span.epoch, span.block] += span.words
    assert Counter(block_key[:2] for block_key in block_sizes) == quotas
    assert (
        max(block_sizes.values()) == 8
        and sum(size < 8 for size in block_sizes.values()) <= 2
    )
    usage_counts = Counter(
        (span.doc_id, span.epoch, span.first_word + i)
        for span in spans
        for i in range(span.words)
    )
    assert set(usage_counts.values()) == {1}

    simulate_shuffle_loss(cluster_like)
    assert_same_rows(mix.spans, spans)
    assert_same_rows(plan_source_mix(docs.repartition(7), **options).spans, spans)
    assert set(plan_source_mix(docs, **options, seed=1).spans.collect()) != set(spans)


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 300_000)
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (3, long_text, "a"),
        (4, "x y", None),
        (4, "x y", None),
        (None, "z", None),
    ]
    docs = make_docs_with_source(spark, [*rows, (5, "never taken", "unweighted")])
    mix = plan_source_mix(docs, {"a": 1, None: 1, "blank": 1}, budget=1.25)
    planned = (
        mix.documents.select("doc_id", "size", "source_size", "taken")
        .orderBy("doc_id")
        .collect()
    )
    expected_short_docs = [
        (None, 1, 5, 2),
        (1, 0, 300_000, 0),
        (2, 0, 0, 0),
        (4, 2, 5, 4),
        (4, 2, 5, 4),
        (5, 2, 2, 0),
    ]
    assert planned[:3] + planned[4:] == expected_short_docs
    assert planned[3].taken == pytest.approx(1.25 * 300_007 - 10, abs=mix.block_words)
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns and sorted(
        row.doc_id for row in mixed.collect()
    ) == [3, 4, 4, 4, 4]


def test_empty_table(spark):
    mix = plan_source_mix(make_docs_with_source(spark, []), {})
    assert mix.documents.count() == mix.spans.count() == mix.quotas.count() == 0


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources at most"):
        plan_source_mix(
            make_docs_with_source(spark, [(1, "x", "a"), (2, "y", "b")]), {}
        )
