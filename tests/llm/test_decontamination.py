"""Tests for detecting verbatim and reparameterised benchmark contamination. All questions are synthetic."""

import random
import re

from tapemart.llm import queries
from tapemart.llm.decontamination import find_benchmark_matches, flag_contaminated
from tests.compare import assert_same_rows
from tests.feeds import frame
from tests.llm.samples import documents, random_text, with_conflicting_columns

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How many {} does {} walk if {} goes home again?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", 12, "miles", "Tom", "miles", "Maria", "she"
)
NUMERIC_TEXT = " ".join(map(str, range(100, 130)))


def items(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "item_id long, text string")
    ).selectExpr("*", "'extra' AS doc_id")


def test_sample_corpus_flags_match_13_gram_overlap(spark, corpus):
    def get_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(get_ngrams(row.text) for row in corpus.benchmark.collect())
    )
    expected = [
        (row.doc_id, not benchmark_ngrams.isdisjoint(get_ngrams(row.text)))
        for row in corpus.documents.collect()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus.folder).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_flags_reparameterised_items_only_if_slots_are_consistent(cluster_like):
    rng = random.Random(1)
    cases = [
        (ORIGINAL_QUESTION, True, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " \n"), True, False),
        (ORIGINAL_QUESTION.lower().replace(".", " —"), True, False),
        (
            QUESTION_TEMPLATE.format("Émile", "3.5", "km", "Ann", "km", "Émile", "he"),
            True,
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Bo", "seven", "feet", "Maria", "feet", "Bo", "he"
            ),
            True,
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Bo", 7, "km", "Ann", "km", "Carl", "he"),
            False,
            False,
        ),
        (QUESTION_TEMPLATE.format("Bo", 7, "km", "Bo", "km", "Bo", "he"), False, False),
        (
            QUESTION_TEMPLATE.format("Bo", 7, "km", "Ann", "hours", "Bo", "he"),
            False,
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[:10]), False, False),
        (NUMERIC_TEXT, True, False),
        (" ".join(map(str, range(500, 530))), False, False),
    ]
    docs = documents(
        cluster_like,
        enumerate(
            f"{random_text(rng, 30)}. {case[0]} {random_text(rng, 30)}"
            for case in cases
        ),
    )
    flagged = flag_contaminated(
        docs, items(cluster_like, [(1, ORIGINAL_QUESTION), (2, NUMERIC_TEXT)])
    ).orderBy("doc_id")
    assert flagged.select("contaminated", "reparameterised").collect() == [
        case[1:] for case in cases
    ]


def test_matches_slot_values_with_different_word_counts(spark):
    multiword = QUESTION_TEMPLATE.format(
        "Mary Ann Lee",
        "two hundred twenty-five",
        "km",
        "Jo O'Neil",
        "km",
        "Mary Ann Lee",
        "she",
    )
    swapped = QUESTION_TEMPLATE.format(
        "Ann Lee", "1/2", "km", "Lee Ann", "km", "Ann Lee", "she"
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Ann Lee", "1/2", "km", "Tom", "km", "Ann Roe", "she"
    )
    docs = documents(
        spark,
        enumerate(
            [
                ORIGINAL_QUESTION,
                multiword,
                swapped,
                inconsistent,
                "Signed by Al",
                ORIGINAL_QUESTION,
            ]
        ),
    )
    for item, word_count, verbatim_ids in (
        (ORIGINAL_QUESTION, 22, (0, 5)),
        (multiword, 31, (1,)),
    ):
        expected = [
            (doc_id, 1, word_count, word_count, doc_id not in verbatim_ids)
            for doc_id in (0, 1, 2, 5)
        ]
        assert_same_rows(
            find_benchmark_matches(docs, items(spark, [(1, item)])), expected
        )

    prefix_docs = documents(spark, [(1, "Bo walks 7 km to the market and meets Al")])
    assert (
        find_benchmark_matches(prefix_docs, items(spark, [(1, multiword)])).collect()
        == []
    )


def test_slot_heavy_question_requires_literal_words_only_once(spark):
    template = (
        "{} has {} kg, {} {} kg, {} {} kg and {} {} kg. What is the total weight?"
    )
    low_numbers, high_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (10, 50)
    )
    benchmark = [(1, template.format("Tom", 3, "Ann", 5, "Bob", 2, "Eve", 4))]
    benchmark += [
        (None, f"Find the mean of {low_numbers}."),
        (3, f"add up {low_numbers}"),
    ]
    rows = [
        (1, template.format("Al", 7, "Bo", 9, "Cy", 6, "Di", 8)),
        (2, template.format("Al", 7, "Al", 9, "Cy", 6, "Di", 8)),
        (None, f"and now find the mean of {high_numbers}"),
        (4, f"add up {high_numbers}"),
        (5, high_numbers),
    ]
    matches = find_benchmark_matches(documents(spark, rows), items(spark, benchmark))
    assert_same_rows(matches, [(1, 1, 19, 19, True), (None, None, 24, 24, True)])


def test_edge_case_rows_and_short_items(spark):
    short_item, (head, tail) = (
        "name the longest river on Mars",
        ORIGINAL_QUESTION.split(" there"),
    )
    benchmark = items(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "to the market"),
        ],
    )
    long_text = f"{random_text(random.Random(2), 300_000)} {ORIGINAL_QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{short_item}. " * 500),
        (4, short_item),
    ]
    rows += [(5, head), (6, f"there{tail}"), (None, short_item)]
    docs = documents(spark, rows)
    assert_same_rows(
        find_benchmark_matches(docs, benchmark),
        [(3, 1, 22, 22, False), (4, None, 6, 6, False), (None, None, 6, 6, False)],
    )
    flags = flag_contaminated(docs, benchmark).select("doc_id", "contaminated")
    assert_same_rows(flags, [(doc_id, doc_id in (3, 4, None)) for doc_id, _ in rows])


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), items(spark, [(1, ORIGINAL_QUESTION)])
        ).collect()
        == []
    )
    assert flag_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]), items(spark, [])
    ).collect() == [(1, False, 0, 0, False)]
    assert (
        not flag_contaminated(documents(spark, [(1, None)]), items(spark, [(1, None)]))
        .first()
        .contaminated
    )
