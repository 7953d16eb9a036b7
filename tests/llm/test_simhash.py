"""Tests comparing SimHash fingerprints, pivot search and connected components with a brute-force reference."""

import random
from collections import defaultdict

import pytest

from areashift.llm import queries
from areashift.llm.components import find_connected_components
from areashift.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.expected import assert_same_rows
from tests.llm.brute_force import compute_simhash, linked_groups
from tests.llm.made_up import make_edge_case_documents


def expected_groups(rows):
    fingerprints = [compute_simhash(row[1]) for row in rows]
    group_of = {
        member: group for group in linked_groups(fingerprints) for member in group
    }
    ids_by_group = defaultdict(list)
    for row, value in zip(rows, fingerprints):
        ids_by_group[group_of[value]] += [] if row[0] is None else [row[0]]
    return [
        (row[0], f"{value:016x}", min(ids_by_group[group_of[value]], default=None))
        for row, value in zip(rows, fingerprints)
    ]


def test_query_matches_brute_force(spark, corpus):
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus.folder),
        expected_groups(corpus.rows),
    )


@pytest.mark.parametrize(("distance", "max_cell"), [(3, 1024), (3, 40), (5, 200)])
def test_splitting_cells_preserves_connected_components(table, distance, max_cell):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        for _ in range(1500)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_df = table(
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint long",
    )
    groups = defaultdict(set)
    for node, root in find_connected_components(
        link_fingerprints(signed_df, distance, max_cell=max_cell)
    ).collect():
        groups[root] |= {node % 2**64, root % 2**64}
    expected = {
        group for group in linked_groups(fingerprints, distance) if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected and 100 < sum(
        map(len, expected)
    ) < len(fingerprints)


def test_long_chain_and_star_form_two_components(table):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (500, leaf) for leaf in range(200, 300)
    ] * 2
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 300), 500]
    ]
    assert_same_rows(
        find_connected_components(table(edges, "node long, root long")), expected
    )


def test_deduplication_keeps_one_row_per_group(clashing, assert_passed_through):
    deduplicated_df = drop_near_duplicates(clashing)
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {
            (component_id,)
            for _, _, component_id in expected_groups(make_edge_case_documents())
        },
    )
    assert_passed_through(deduplicated_df)


def test_other_columns_pass_through(clashing, assert_passed_through):
    assert_passed_through(
        group_near_duplicates(clashing), "fingerprint", "component_id"
    )


def test_query_planning_succeeds_for_chain_requiring_many_iterations(spark):
    components_df = find_connected_components(
        spark.range(3000).selectExpr("id + 1 AS node", "id AS root")
    )
    assert_same_rows(components_df, [(node, 0) for node in range(1, 3001)])
