"""Test graph operators and the fuzzy join against brute-force results."""

import random
from itertools import pairwise

from tapemart.operators.fuzzy import find_fuzzy_matches
from tapemart.operators.graphs import connected_components, resolve_pointer_chains
from tests.compare import assert_same_rows
from tests.feeds import frame


def test_connected_components_on_long_chain_hub_and_random_links(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    links = [list(pair) for pair in pairwise(chain)] + [
        list(range(100, 400)),
        [400],
        [401, 401],
    ]
    links += [rng.sample(range(500, 600), 2) for _ in range(50)]
    components = []
    for link in links:
        overlapping = [component for component in components if component & set(link)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(link).union(*overlapping)]

    memberships_df = frame(
        spark,
        [(node, i) for i, link in enumerate(links) for node in link],
        "node int, link int",
    )
    assert_same_rows(
        connected_components(memberships_df, "node", "link"),
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


def test_pointer_chains_resolve_at_any_depth_unless_they_reach_a_cycle(spark):
    successors = {node: node + 1 for node in range(70)}
    successors.update(
        {100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 105: 105, 106: 35}
    )
    expected_terminals = {node: (70, 70 - node) for node in range(70)} | {106: (70, 36)}
    resolved_df = resolve_pointer_chains(
        frame(spark, successors.items(), "node int, successor int"), "node", "successor"
    )
    assert_same_rows(
        resolved_df,
        [
            (node, successors[node], *expected_terminals.get(node, (None, None)))
            for node in successors
        ],
    )


def test_empty_graphs(spark):
    empty_df = frame(spark, [], "node int, other int")
    assert connected_components(empty_df, "node", "other").isEmpty()
    assert resolve_pointer_chains(empty_df, "node", "other").isEmpty()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark):
    rng = random.Random(2)
    left, right = (
        {"".join(rng.choices("aab \U0001d11e", k=rng.randrange(8))) for _ in range(150)}
        for _ in range(2)
    )
    matches_df = find_fuzzy_matches(
        frame(spark, [(text,) for text in [*left, *left, None]], "a string"),
        frame(spark, [(text,) for text in right], "b string"),
    )
    pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])
