"""Test fuzzy matching, clustering and transfers against brute-force pairwise comparisons."""

import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations
from random import Random
from string import ascii_uppercase

import duckdb
import pytest

from staffgauge.operators import settlement
from staffgauge.operators.components import connected_components
from staffgauge.operators.similarity import find_fuzzy_matches, generate_candidate_pairs
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.titles import cluster_title_variants
from staffgauge.queries import people, report, stores
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
)

ALL_SIZES = (0, 2, 7, 47, 48, 49, 51, 200)


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def find_pairs_within_edit_distance(left, right, max_distance: int) -> list[tuple]:
    """Return pairs within ``max_distance`` edits. DuckDB counts byte edits, so each character is mapped to one byte."""
    alphabet = {
        ord(character): code
        for code, character in enumerate(sorted(set("".join([*left, *right]))), 1)
    }
    assert len(alphabet) < 128
    with duckdb.connect() as conn:
        for name, texts in {"a": left, "b": right}.items():
            conn.register(
                name,
                make_arrow_table(
                    "text string, coded string",
                    [(t, t.translate(alphabet)) for t in texts],
                ),
            )
        return conn.sql(
            f"SELECT a.text, b.text, levenshtein(a.coded, b.coded) AS d FROM a, b WHERE d <= {max_distance}"
        ).fetchall()


def find_connected_components(nodes, edges) -> dict[str, set]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def apply_random_edits(rng: Random, text: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        idx = rng.randint(0, len(text))
        text = text[:idx] + rng.choice(["", *alphabet]) + text[idx + rng.randrange(2) :]
    return text


def get_store_graph(spark, data_dir) -> tuple[list[str], set[tuple]]:
    feeds = Feeds.read(spark, data_dir, ["store_budget", "roster", "roster_archive"])
    key_by_code = dict(collect_rows(feeds.stores.select("store_code", "store_key")))
    stores_by_person = defaultdict(set)
    for roster_df in (feeds.roster, feeds.roster_archive):
        for person_id, key in collect_rows(
            roster_df.select("person_id", "store_key").distinct()
        ):
            stores_by_person[person_id] |= {
                code
                for code in key_by_code
                if person_id and key and key_by_code[code] == key
            }
    return list(key_by_code), {
        pair for codes in stores_by_person.values() for pair in permutations(codes, 2)
    }


def assert_no_transfers_remaining(
    balances: dict, edges: set, transfers: list[tuple]
) -> None:
    remaining = {party: round(balance * 10**6) for party, balance in balances.items()}
    assert len({transfer[:2] for transfer in transfers}) == len(transfers) > 0
    for src, dst, amount in transfers:
        assert (src, dst) in edges and amount > 0
        remaining[src] -= round(amount * 10**6)
        remaining[dst] += round(amount * 10**6)
        assert remaining[src] >= 0 >= remaining[dst]
    assert not [
        (a, b) for a, b in edges if remaining.get(a, 0) > 0 > remaining.get(b, 0)
    ]


@pytest.mark.parametrize(
    ("edits", "sizes"), [(1, ALL_SIZES), (2, ALL_SIZES), (3, (0, 2, 7, 12))]
)
def test_fuzzy_matching_finds_all_pairs_across_string_lengths(spark, edits, sizes):
    rng = Random(edits)
    base_strings = ["".join(rng.choices("AB ñ", k=size)) for size in sizes]
    probes, targets = (
        {
            apply_random_edits(rng, base, rng.randrange(4), "AB🙂")
            for base in [*base_strings, "A" * 40]
            for _ in range(40)
        }
        for _ in range(2)
    )
    matches_df = find_fuzzy_matches(
        make_df(spark, "probe string", zip(probes)),
        make_df(spark, "target string", zip(targets)),
        edits,
    )
    assert_same_rows(
        matches_df, find_pairs_within_edit_distance(probes, targets, edits)
    )


def test_candidate_pairs_stay_bounded_for_keys_with_long_common_prefix(spark):
    rng = Random(0)
    prefix = "SUPERMERCADOS UNIDOS DEL VALLE CENTRAL SUCURSAL "
    targets = {prefix + "".join(rng.choices(ascii_uppercase, k=6)) for _ in range(1000)}
    probes = {
        apply_random_edits(rng, target, rng.randrange(4), "AB") for target in targets
    }
    input_dfs = make_df(spark, "probe string", zip(probes)), make_df(
        spark, "target string", zip(targets)
    )
    assert generate_candidate_pairs(*input_dfs, 2).distinct().count() < 2 * len(probes)
    assert generate_candidate_pairs(*input_dfs, 2).count() < 100 * len(probes)
    assert_same_rows(
        find_fuzzy_matches(*input_dfs, 2),
        find_pairs_within_edit_distance(probes, targets, 2),
    )


def test_store_label_suggestions(spark, data_dir):
    feeds = Feeds.read(spark, data_dir, ["roster", "store_budget"])
    code_by_key = dict(
        sorted(
            collect_rows(
                feeds.stores.filter("store_key != ''").select("store_key", "store_code")
            ),
            reverse=True,
        )
    )
    unmatched_counts = Counter(
        key
        for (key,) in collect_rows(feeds.roster.select("store_key"))
        if key and key not in code_by_key
    )
    pairs = find_pairs_within_edit_distance(unmatched_counts, code_by_key, 2)
    expected = []
    for key, count in unmatched_counts.items():
        candidates = sorted(
            (distance, target) for probe, target, distance in pairs if probe == key
        )
        distance, best_match = candidates[0] if candidates else (None, None)
        expected.append(
            (
                key,
                count,
                best_match,
                code_by_key.get(best_match),
                distance,
                sum(d == distance for d, _ in candidates),
            )
        )
    assert_same_rows(stores.store_label_suggestions(spark, data_dir), expected)


def get_expected_title_families(raw_titles) -> list[tuple]:
    counts = Counter(
        filter(None, (" ".join((title or "").upper().split()) for title in raw_titles))
    )
    unaccented = {
        title: re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFKD", title))
        for title in counts
    }
    nodes = set(unaccented.values())
    edges = [
        (a, b)
        for a, b, _ in find_pairs_within_edit_distance(nodes, nodes, 1)
        if re.findall("[0-9]", a) == re.findall("[0-9]", b)
    ]
    components = find_connected_components(nodes, edges)
    expected = []
    for title, count in counts.items():
        cluster = [
            other
            for other in counts
            if unaccented[other] in components[unaccented[title]]
        ]
        expected.append(
            (
                title,
                count,
                min(cluster, key=lambda other: (-counts[other], other)),
                len(cluster),
            )
        )
    return expected


def test_title_variant_clusters(spark, data_dir):
    title_indexes = {"raw_roster": 3, "raw_hr": 2, "raw_job_catalog": 1}
    titles = [
        row[idx]
        for name, idx in title_indexes.items()
        for row in read_rows(data_dir, name)
    ]
    assert_same_rows(
        people.title_variant_clusters(spark, data_dir),
        get_expected_title_families(titles),
    )


def test_title_clustering_handles_transpositions_digits_and_diacritics(
    spark, many_tasks
):
    rng = Random(0)
    titles = [
        apply_random_edits(rng, base, rng.randrange(3), "AÁ1:")
        for base in ["CAJA 20", "JEFE:1", "X" * 300] * 40
    ]
    titles += ["Z" * 5000, "Z" * 4999 + "Y"]
    titles += ["QWZ", "WQZ", "\u0301", "Y", "7", None, " "]
    assert_same_rows(
        cluster_title_variants(make_df(spark, "job_title string", zip(titles))),
        get_expected_title_families(titles),
    )


def test_connected_components_on_path_star_and_random_graphs(spark, many_tasks):
    rng = Random(0)
    edges = [(f"chain {n:04}", f"chain {n + 1:04}") for n in range(1500)] + [
        ("hub", f"spoke {n}") for n in range(800)
    ]
    edges += [
        (f"{rng.randrange(600)}", f"{rng.randrange(600)}") for _ in range(300)
    ] + [("self", "self")]
    actual = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, "src string, dst string", edges))
    ):
        actual[component].append(node)
    expected = {
        frozenset(group)
        for group in find_connected_components(
            {endpoint for edge in edges for endpoint in edge}, edges
        ).values()
    }
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_store_sharing_clusters(spark, data_dir):
    codes, edges = get_store_graph(spark, data_dir)
    components = find_connected_components(codes, edges)
    degrees = Counter(code for code, _ in edges)
    expected = [
        (code, min(components[code]), len(components[code]), degrees[code])
        for code in codes
    ]
    assert_same_rows(stores.store_sharing_clusters(spark, data_dir), expected)


def test_surplus_transfer_plan(spark, data_dir):
    gaps = dict(
        collect_rows(
            report.store_summary(spark, data_dir).select("store_code", "gap_fte")
        )
    )
    transfers = collect_rows(stores.surplus_transfer_plan(spark, data_dir))
    assert all(
        (gaps[src], gaps[dst]) == (surplus, shortfall)
        for src, dst, surplus, shortfall, _ in transfers
    )
    assert_no_transfers_remaining(
        gaps,
        get_store_graph(spark, data_dir)[1],
        [(src, dst, amount) for src, dst, *_, amount in transfers],
    )


def test_settlement_is_complete_and_deterministic_on_stars_paths_and_cliques(
    spark, configure, monkeypatch
):
    rng = Random(0)
    balances = {
        f"{n}": Decimal(rng.randint(-3_000_000, 3_000_000)) / 10**6 for n in range(400)
    }
    balances |= {"rich": Decimal(900), "poor": Decimal(-900), "5": Decimal(0)}
    groups = [["rich", f"{n}"] for n in range(100)] + [
        ["poor", f"{n}"] for n in range(100, 200)
    ]
    groups += [[f"{n}", f"{n + 1}"] for n in range(190, 330)] + [
        [f"{n}" for n in range(300, 400)]
    ]
    rows = [
        (f"g{idx}", party, balances[party])
        for idx, group in enumerate(groups)
        for party in group
    ]
    schema = "group string, party string, balance decimal(38,6)"

    transfers = collect_rows(settlement.settle_balances(make_df(spark, schema, rows)))
    assert_no_transfers_remaining(
        balances,
        {pair for group in groups for pair in permutations(group, 2)},
        transfers,
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(settlement, "LANE_BITS", 1)
    assert_same_rows(
        settlement.settle_balances(make_df(spark, schema, rows[::-1])), transfers
    )
