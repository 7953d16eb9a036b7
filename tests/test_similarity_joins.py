"""Test fuzzy name, nearest-neighbour and spatial joins against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from areashift.areas.crosswalk import compute_match_margins
from areashift.areas.enrichment import with_station_access
from areashift.operators import cell_tree, name_blocks, name_index
from areashift.operators.cell_tree import CellTree
from areashift.operators.name_index import Budget, NameIndex, Sample
from areashift.operators.name_matching import (
    best_matches,
    keep_best_match,
    top_k_matches,
    nearest_matches,
)
from areashift.operators.neighbours import approximate_neighbours, nearest_neighbours
from areashift.operators.pivots import Tile
from areashift.operators.spatial import count_within_radius, with_nearest_facility
from tests import brute_force
from tests.expected import assert_same_rows, get_physical_plan

POINTS_SCHEMA = "id int, latitude double, longitude double"
STATIONS_SCHEMA = "name string, lat double, lon double"


def random_names(seed, count, alphabet="ABÑ |"):
    """Generate short names from a small alphabet, so that many pairs score close to any threshold."""
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(13))) for _ in range(count)}
    )


def random_syllable_names(seed, count):
    """Generate names made of six random syllables."""
    rng = random.Random(seed)
    syllables = [onset + vowel for onset in "BCDFGJLMNRSTVZ" for vowel in "AEIOU"]
    return ["".join(rng.choices(syllables, k=6)) for _ in range(count)]


@pytest.mark.parametrize(
    ("threshold", "rows"), [(0.75, (1, 1)), (0.75, ()), (0.6, (10, 30)), (0.9, ())]
)
def test_candidates_include_every_similar_pair(table, threshold, rows):
    names = random_names(1, 250)
    entries = random_names(2, 250)
    catalogue_df = table(enumerate(entries), "code int, name string")
    index = NameIndex.of(catalogue_df, threshold, Budget(*rows))
    candidates_df = index.candidates(table(zip(names), "name string"), catalogue_df)
    candidate_pairs = {(row.name, row.matched_name) for row in candidates_df.collect()}
    similar_pairs = {
        (a, b)
        for a in names
        for b in entries
        if brute_force.similarity(a, b) > threshold
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(names) * len(entries) / 2


def test_unrelated_names_rarely_share_signatures(table):
    all_names = random_syllable_names(9, 400)
    names_df = table(zip(all_names[:200]), "name string")
    catalogue_df = table(zip(all_names[200:]), "name string")
    index = NameIndex.of(catalogue_df, 0.75)
    assert (
        index.meetings(names_df, catalogue_df)
        .select("name", "matched_name")
        .distinct()
        .count()
        < 0.005 * 200 * 200
    )
    assert index.listed(catalogue_df).count() < 200 * 300


def test_samples_estimate_join_cost_and_larger_inputs_get_more_selective_index(table):
    all_names = random_syllable_names(13, 900)
    names_df = table(zip(all_names[:300]), "name string")
    catalogue_df = table(zip(all_names[300:]), "name string")
    index = NameIndex.of(catalogue_df, 0.75, Budget(10, 30))
    samples = (Sample.of(names_df, 1, 150), Sample.of(catalogue_df, 2, 300))
    cost = index.effort(*samples)
    assert cost.meetings == pytest.approx(
        index.meetings(names_df, catalogue_df).count(), rel=0.2
    )
    assert cost.signatures == pytest.approx(
        index.sought(names_df).count() + index.listed(catalogue_df).count(), rel=0.05
    )

    assert index.fitted(*samples) == index
    tuned_index = index.fitted(
        *(Sample(sample.rows, 3000 * sample.weight) for sample in samples)
    )
    assert tuned_index.effort(*samples).meetings < cost.meetings / 5


def test_candidates_include_long_edited_names_with_unseen_characters(table):
    rng = random.Random(10)

    def add_typos(name):
        return "".join(
            rng.choices([char, "", char + rng.choice("A'\\漢🙂")], [7, 1, 2])[0]
            for char in name
        )

    entries = [
        "".join(rng.choices("AAEEO LRSNTDCMB", k=rng.randrange(14, 60)))
        for _ in range(300)
    ]
    pairs = [(add_typos(add_typos(entry)), entry) for entry in entries]
    names_df, catalogue_df = (table(zip(side), "name string") for side in zip(*pairs))
    similar_pairs = {pair for pair in pairs if brute_force.similarity(*pair) > 0.75}
    candidates = (
        NameIndex.of(catalogue_df, 0.75)
        .candidates(names_df, catalogue_df)
        .select("name", "matched_name")
        .collect()
    )
    assert 50 < len(similar_pairs) < 250 and similar_pairs <= set(
        map(tuple, candidates)
    ) <= set(pairs)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30], ids=["shuffled", "broadcast"])
def test_best_matches_equal_brute_force_within_blocks(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(name_index, "MAX_BROADCAST_BYTES", broadcast_bytes)
    names = [
        (block, name)
        for block in ("x", "y", None)
        for name in [*random_names(3, 120), None]
    ]
    entries = [
        ("xy"[n % 2], name, n % 7) for n, name in enumerate(random_names(4, 200) * 2)
    ]
    expected = []
    for block, name in names:
        candidates = [
            (b, code)
            for entry_block, b, code in entries
            if entry_block == block and name is not None
        ]
        scored = [(brute_force.similarity(name, b), code, b) for b, code in candidates]
        if scored and max(scored)[0] > 0.75:
            score, code, match = max(scored)
            expected.append((block, name, code, match, score))
    matches_df = best_matches(
        table(names, "block string, name string"),
        table(entries, "block string, name string, code int"),
        ["block"],
    )
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize("k", [1, 3])
def test_threshold_relaxation_finds_exact_top_k_with_fewer_queries_each_pass(
    table, monkeypatch, k
):
    query_counts = []
    original_join = NameIndex.meetings

    def spy_join(index, names_df, *args):
        query_counts.append(names_df.count())
        return original_join(index, names_df, *args)

    monkeypatch.setattr(NameIndex, "meetings", spy_join)
    names = [*random_names(5, 150, "AB"), "VWXYZ", "UNLIKE ANY"]
    entries = [
        (name, n % 7) for n, name in enumerate([*random_names(6, 300, "AB"), "VWXYQ"])
    ]
    expected = []
    for name in names:
        scored = sorted(
            ((brute_force.similarity(name, b), code, b) for b, code in entries),
            reverse=True,
        )[:k]
        expected += [
            (name, rank, *match)
            for rank, match in enumerate(scored, start=1)
            if match[0] > 0.75
        ]
    catalogue_df = table(entries, "name string, code int")
    matches_df = top_k_matches(
        table(zip(names), "name string"), catalogue_df, k, budget=Budget(direct_names=0)
    )
    assert_same_rows(
        matches_df.select("name", "position", "similarity", "code", "matched_name"),
        expected,
    )
    assert len(names) == query_counts[0] > query_counts[1] > query_counts[2] > 0


def test_nearest_matches_equal_brute_force_for_skewed_multi_block_group(table):
    long_name = "".join(random.Random(5).choices("ABÑ🙂", k=150))
    names = [
        (group, name)
        for group in ("x", "y", "z", None)
        for name in [*random_names(7, 60), long_name, "Q", None]
    ]
    catalogue_names = [*random_names(8, 150) * 2, long_name[70:], long_name[:75]]
    entries = [("x", name, n % 5) for n, name in enumerate(catalogue_names)]
    entries += [("y", "AB", 1), ("y", "QQ", None), ("z", None, 1)]
    expected = []
    for group, name in names:
        candidates = [
            (b, code)
            for entry_group, b, code in entries
            if entry_group == group and None not in (name, b, code)
        ]
        if candidates:
            score, code, match = max(
                (brute_force.similarity(name, b), code, b) for b, code in candidates
            )
            expected.append((group, name, code, match, score))
    input_dfs = table(names * 2, "block string, name string"), table(
        entries, "block string, name string, code int"
    )
    assert_same_rows(nearest_matches(*input_dfs, ["block"]), expected)
    block_matches_df = name_blocks.best_matches_per_block(
        *input_dfs, ["block"], block_names=20, block_entries=2
    )
    assert_same_rows(keep_best_match(block_matches_df, ["block", "name"]), expected)


def test_nearest_matches_handle_no_group_keys_and_empty_catalogue(table):
    names_df = table(zip(["ABC", ""]), "name string")
    schema = "name string, code long"
    matches_df = nearest_matches(names_df, table([("XC", 1), ("YZ", 2)], schema))
    assert_same_rows(matches_df, [("ABC", 1, "XC", 0.4), ("", 2, "YZ", 0.0)])
    assert nearest_matches(names_df, table([], schema)).collect() == []


def test_similarity_bounds_prune_most_entries_even_for_unrelated_names(monkeypatch):
    all_names = random_syllable_names(14, 5020)
    scored_pairs = []
    monkeypatch.setattr(
        name_blocks,
        "ratio",
        lambda *pair: scored_pairs.append(pair) or brute_force.similarity(*pair),
    )
    matches = list(name_blocks.find_best_entries(all_names[:20], all_names[20:]))
    assert len(scored_pairs) < 0.002 * 20 * 5000
    for name, best_match in zip(all_names[:3], matches):
        scores = [brute_force.similarity(name, entry) for entry in all_names[20:]]
        assert best_match == (scores.index(max(scores)), max(scores))


def test_match_margin_runner_up_excludes_duplicate_catalogue_names(table):
    source_rows = [
        (1, "Abcde"),
        (2, "ABCDF "),
        (2, "ABCDF "),
        (3, "VWXYZ"),
        (4, None),
        (None, "QQQQQ"),
    ]
    catalogue = [
        ("Abcdf", 11),
        ("Abcdg", 12),
        ("Abcde", None),
        ("Vwxyz", 21),
        ("VWXYZ", 22),
        (None, 31),
    ]
    margins_df = compute_match_margins(
        table(source_rows, "id_barrio_local long, desc_barrio_local string"),
        table(catalogue, "nombre string, cod_bar long"),
    )
    expected = [
        (1, "Abcde", 12, "ABCDG", 0.8, 11, "ABCDF", 0.0),
        (2, "ABCDF ", 11, "ABCDF", 1.0, 12, "ABCDG", 0.2),
    ]
    assert_same_rows(
        margins_df, [*expected, (3, "VWXYZ", 22, "VWXYZ", 1.0, None, None, None)]
    )


def test_threshold_is_exclusive_and_long_names_are_not_truncated(table):
    long_name = "".join(random.Random(5).choices("KLMNOPQRSTUVWXYZ", k=600))
    names_df = table(zip(["EL PILAR", "WXYZ", "ABCDE", long_name]), "name string")
    catalogue = [
        ("PILAR", 1),
        ("WXYQ", 2),
        ("ABCDF", 11),
        ("ABCDG", 12),
        (long_name[100:], 3),
        (long_name[:450], 4),
    ]
    matches_df = best_matches(
        names_df, table(catalogue, "name string, code int")
    ).select("name", "code", "similarity")
    assert_same_rows(
        matches_df,
        [("EL PILAR", 1, 10 / 13), ("ABCDE", 12, 0.8), (long_name, 3, 10 / 11)],
    )


@pytest.mark.parametrize("max_shipped", [30, 4096], ids=["in cells", "shipped whole"])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(table, max_shipped):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [np.zeros((150, 5)), rng.normal(size=(290, 5)), 1e4 * rng.normal(size=(3, 5))]
    )
    distances = brute_force.pairwise_distances(points)
    expected = [
        (point_id, int(neighbour_id), float(row[neighbour_id]), rank)
        for point_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(np.argsort(row, kind="stable")[:5], start=1)
    ]
    df = table(enumerate(points.tolist()), "id bigint, vector array<double>")
    assert_same_rows(
        nearest_neighbours(df, 5, max_shipped=max_shipped, cell_rows=40), expected
    )


def test_approximate_neighbours_reach_target_recall_in_high_dimensions(
    table, monkeypatch
):
    monkeypatch.setattr(cell_tree, "CHUNK_ROWS", 700)
    points = np.random.default_rng(7).normal(size=(2000, 26))
    df = table(enumerate(points.tolist()), "id bigint, vector array<double>")
    distances = brute_force.pairwise_distances(points)
    neighbours_pdf = (
        approximate_neighbours(df, 5, recall=0.97, cell_rows=400).toArrow().to_pandas()
    )
    assert (
        len(neighbours_pdf.drop_duplicates(["id", "neighbour_id"]))
        == len(neighbours_pdf)
        == 5 * len(points)
    )
    assert neighbours_pdf.distance.to_numpy() == pytest.approx(
        distances[neighbours_pdf.id, neighbours_pdf.neighbour_id]
    )
    assert (
        0.95
        < (
            neighbours_pdf.distance
            <= np.sort(distances, axis=1)[neighbours_pdf.id, 4] + 1e-9
        ).mean()
        < 1
    )


def test_cell_tree_splits_skewed_points_until_cells_fit_row_limit(table, monkeypatch):
    monkeypatch.setattr(cell_tree, "MAX_CHILDREN", 5)
    rng = np.random.default_rng(11)
    points = np.vstack(
        [1e3 + 1e-7 * rng.normal(size=(500, 3)), rng.normal(size=(300, 3))]
    )
    tree = CellTree.of(
        table(enumerate(points.tolist()), "id bigint, vector array<double>"),
        cell_rows=90,
    )
    cell_sizes = [size for _, size in tree.targets.groupBy("_cell").count().collect()]
    assert (
        len(tree.children) >= 2
        and max(cell_sizes) <= 90
        and sum(cell_sizes) == len(points)
    )


def test_projections_lower_bound_distances_and_prune_most_leaves():
    rng = np.random.default_rng(12)
    points = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 26))
    tile = Tile.of(points)
    squared_distances = brute_force.pairwise_distances(points) ** 2
    bounds = np.repeat(tile.leaves.bounds(points)[1], np.diff(tile.offsets), axis=1)
    assert (bounds <= squared_distances[:, tile.order]).all()
    assert (bounds <= np.sort(squared_distances, axis=1)[:, [4]]).mean() < 0.2


def test_approximate_search_returns_k_neighbours_for_duplicates_and_outliers(table):
    rng = np.random.default_rng(6)
    points = np.vstack(
        [np.zeros((300, 5)), rng.normal(size=(600, 5)), 1e4 * rng.normal(size=(3, 5))]
    )
    neighbours_df = approximate_neighbours(
        table(enumerate(points.tolist()), "id bigint, vector array<double>"),
        5,
        0.5,
        200,
    )
    assert np.bincount([row.id for row in neighbours_df.collect()]).tolist() == [
        5
    ] * len(points)


@pytest.mark.parametrize("count", [0, 1, 3])
@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
def test_search_returns_all_pairs_with_fewer_than_k_points(table, search, count):
    df = table(
        [(n, [float(n)]) for n in range(count)], "id bigint, vector array<double>"
    )
    assert search(df, 5).count() == count * (count - 1)


@pytest.fixture(scope="module")
def globe():
    """Return points and stations in a city, near a pole and across the antimeridian, with duplicate and (0, 0) coordinates."""
    rng = random.Random(8)

    def generate_coordinates(count):
        regions = [(40.4, -3.7, 0.03), (89.99, 0.0, 0.009), (-16.0, 180.0, 0.01)]
        return [
            (
                lat + rng.uniform(-jitter, jitter),
                (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
            )
            for lat, lon, jitter in rng.choices(regions, [8, 1, 1], k=count)
        ]

    sites = generate_coordinates(150)
    stations = [(f"S{n:03}", *site) for n, site in enumerate(sites + sites[:40])]
    return (
        generate_coordinates(200) + [(0.0, 0.0)] * 100 + [(-3.7, 40.4), sites[3]],
        stations,
    )


@pytest.mark.parametrize("max_shipped", [20, 4096], ids=["in cells", "shipped whole"])
def test_nearest_facility_equals_brute_force(table, globe, max_shipped):
    points, stations = globe
    rows = [(n, *point) for n, point in enumerate(points)] + [
        (-1, None, 1.0),
        (-2, math.nan, 1.0),
    ]
    expected = [
        (
            n,
            *min(
                (brute_force.great_circle_km(point, site), name)
                for name, *site in stations
            ),
        )
        for n, point in enumerate(points)
    ]
    nearest_df = with_nearest_facility(
        table(rows, POINTS_SCHEMA), table(stations, STATIONS_SCHEMA), max_shipped
    )
    assert_same_rows(
        nearest_df.select("id", "distance_km", "facility"),
        [*expected, (-1, None, None), (-2, None, None)],
    )


def test_count_within_radius_equals_brute_force(table, globe):
    points, stations = globe
    rows = [(n, *point) for n, point in enumerate(points)] + [(-1, None, None)]
    expected = [
        (
            n,
            sum(
                brute_force.great_circle_km(point, site) <= 0.5 for _, *site in stations
            ),
        )
        for n, point in enumerate(points)
    ]
    counts_df = count_within_radius(
        table(rows, POINTS_SCHEMA), table(stations, STATIONS_SCHEMA), 0.5, "nearby"
    )
    assert_same_rows(counts_df.select("id", "nearby"), [*expected, (-1, 0)])


def test_station_access_minutes_and_band_use_unrounded_distance(table):
    points_df = table(
        [(1, 40.01, -3.0), (2, 40.00899, -3.0), (3, None, None)], POINTS_SCHEMA
    )
    access_df = with_station_access(
        points_df, table([("Only", 40.0, -3.0)], STATIONS_SCHEMA)
    ).drop("latitude", "longitude")
    assert_same_rows(
        access_df,
        [(1, "Only", 1.11, 5, 2), (2, "Only", 1.0, 4, 1), (3, None, None, None, 3)],
    )


def test_station_access_handles_empty_stations_table(table):
    access_df = with_station_access(
        table([(1, 40.0, -3.0)], POINTS_SCHEMA), table([], STATIONS_SCHEMA)
    )
    assert_same_rows(access_df, [(1, 40.0, -3.0, None, None, None, 3)])


def test_signatures_are_generated_by_arrow_udf_and_joined_on_letters(
    table, monkeypatch
):
    monkeypatch.setattr(name_index, "MAX_BROADCAST_BYTES", 0)
    names_df = table([("",), ("AÑAB",)], "name string")
    index = NameIndex.of(names_df, 0.6)
    signatures = {
        row.letters
        for row in index.listed(names_df).where("overlap IN (0, 3)").collect()
    }
    assert signatures == {"", "AÑA", "AÑB", "AAB", "ÑAB"}
    plan = get_physical_plan(index.meetings(names_df, names_df))
    assert "ArrowEvalPython" in plan and "Left keys [3]: [letters#" in plan


@pytest.mark.parametrize(
    ("k", "direct_names", "indexed"), [(1, 5000, 0), (3, 5000, 0), (1, 100, 1)]
)
def test_top_k_matches_skip_index_for_small_query_sets(
    table, monkeypatch, k, direct_names, indexed
):
    join_calls, original_join = [], NameIndex.meetings
    monkeypatch.setattr(
        NameIndex,
        "meetings",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    names = [*random_names(5, 150, "AB"), "VWXYZ", "WXYZ", "UNLIKE ANY"]
    entries = [
        (name, n % 7)
        for n, name in enumerate([*random_names(6, 300, "AB"), "VWXYQ", "WXYQ"])
    ]
    expected = []
    for name in names:
        scored = sorted(
            ((brute_force.similarity(name, b), code, b) for b, code in entries),
            reverse=True,
        )[:k]
        expected += [
            (name, rank, *match)
            for rank, match in enumerate(scored, start=1)
            if match[0] > 0.75
        ]
    catalogue_df = table(entries, "name string, code int")
    matches_df = top_k_matches(
        table(zip(names), "name string"),
        catalogue_df,
        k,
        budget=Budget(direct_names=direct_names),
    )
    assert_same_rows(
        matches_df.select("name", "position", "similarity", "code", "matched_name"),
        expected,
    )
    assert len(join_calls) == indexed


def test_similarity_bounds_match_lcs_reference_at_every_bit_width():
    def compute_lcs_length(name, entry):
        lengths = [0] * (len(entry) + 1)
        for name_char in name:
            previous = lengths.copy()
            for i, entry_char in enumerate(entry):
                lengths[i + 1] = (
                    previous[i] + 1
                    if name_char == entry_char
                    else max(previous[i + 1], lengths[i])
                )
        return lengths[-1]

    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ABÑ", k=size))
        for size in (33, 0, 16, 90, 1, 17, 64, 15, 32, 65)
    ]
    for name, bounds in zip(
        texts, name_blocks.similarity_bounds(texts, texts), strict=True
    ):
        lcs_bounds = [
            min(compute_lcs_length(name, entry[:64]) + len(entry[64:]), len(name))
            for entry in texts
        ]
        assert bounds.tolist() == [
            2 * n / len(name + entry) if name + entry else 1
            for n, entry in zip(lcs_bounds, texts)
        ]


def test_top_k_matches_skip_index_for_thousands_of_names(table, monkeypatch):
    join_calls, original_join = [], NameIndex.meetings
    monkeypatch.setattr(
        NameIndex,
        "meetings",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    names_df = table(
        [("MERCADA",), *((f"{n:05}",) for n in range(9000))], "name string"
    )
    matches_df = top_k_matches(
        names_df, table([("MERCADO", 1), ("PUERTO", 2)], "name string, code int"), 1
    )
    assert_same_rows(matches_df.select("name", "code"), [("MERCADA", 1)])
    assert not join_calls


def test_character_prefilter_prunes_most_entries_without_similarity_bounds(monkeypatch):
    all_names = random_syllable_names(15, 3020)
    names = [name[:-1] + "X" for name in all_names[10:30]]
    entries = all_names[20:]
    unfiltered = list(name_blocks.find_top_k_entries(names, entries, 2))
    monkeypatch.setattr(name_blocks, "similarity_bounds", None)
    filtered = list(name_blocks.find_top_k_entries(names, entries, 2, 0.75))
    assert any(filtered) and filtered == [
        [match for match in matches if match[1] > 0.75] for matches in unfiltered
    ]
    assert (
        sum(
            len(indices)
            for indices, _ in name_blocks.prefilter_candidates(names, entries, 0.75)
        )
        < 0.1 * 20 * 3000
    )


@pytest.mark.parametrize("above", [0.7, 0.75, 0.9, 1.0])
@pytest.mark.parametrize(
    "alphabet",
    ["AB", "ABÑ \0\U0001f600", "".join(map(chr, range(0x4E00, 0x4F00)))],
    ids=len,
)
def test_character_prefilter_has_no_false_negatives(alphabet, above):
    rng = random.Random(4)
    stems = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 1, 4, 8, 12, 20, 64, 70, 300)
    ]
    texts = [
        stem[offset:] + rng.choice(alphabet) * offset
        for stem in stems
        for offset in (0, 1, 3)
    ]
    for name, matches in zip(
        texts, name_blocks.find_top_k_entries(texts, texts, 3, above), strict=True
    ):
        scores = sorted(
            enumerate(name_blocks.ratio(name, entry) for entry in texts),
            key=lambda match: -match[1],
        )
        assert matches == [match for match in scores[:3] if match[1] > above]
    assert list(name_blocks.find_top_k_entries(["A"], [], 1, above)) == [[]]
    assert list(name_blocks.find_top_k_entries([], [], 1, above)) == []
