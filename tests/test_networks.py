"""Tests for connected components, PageRank and frequent itemsets against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from showledger.operators.components import LINKS_PER_TASK, connected_components
from showledger.operators.pagerank import pagerank
from showledger.queries.composition import (
    collaboration_groups,
    country_influence_rank,
    frequent_genre_sets,
)
from showledger.queries.quality import relisted_title_groups
from tests.support import (
    assert_same_rows,
    make_df,
    parse_list_cell,
    collect_sorted,
    read_cleaned_shows,
)


def expected_connected_components(cliques) -> list[tuple]:
    """Compute (node, smallest node in its component, component size) by breadth-first search."""
    cliques_by_node = defaultdict(list)
    for clique in cliques:
        for node in clique:
            cliques_by_node[node].append(clique)
    rows, visited = [], set()
    for start in sorted(cliques_by_node):
        if start not in visited:
            visited.add(start)
            component = [start]
            for node in component:
                unvisited = {
                    neighbor for clique in cliques_by_node[node] for neighbor in clique
                } - visited
                visited |= unvisited
                component += unvisited
            rows += [(node, start, len(component)) for node in component]
    return rows


def expected_pagerank(weights: dict[tuple, int], nodes: list) -> list[tuple]:
    num_nodes = len(nodes)
    adjacency = np.array(
        [[weights.get((a, b), 0) for a in nodes] for b in nodes], float
    )
    adjacency = adjacency.reshape(num_nodes, num_nodes)
    out_weights = adjacency.sum(axis=0)
    uniform = np.ones(num_nodes) / max(num_nodes, 1)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), uniform
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix, 0.15 * uniform
    )
    return list(zip(nodes, (adjacency > 0).sum(axis=0).tolist(), scores.tolist()))


def test_collaboration_groups(spark, folder):
    cliques = [
        parse_list_cell(row["director"]) + parse_list_cell(row["cast_members"])
        for row in read_cleaned_shows(folder)
    ]
    assert_same_rows(
        collaboration_groups(spark, str(folder)), expected_connected_components(cliques)
    )


def test_relisted_title_groups(spark, folder):
    ids_by_match_key = defaultdict(set)
    for row in read_cleaned_shows(folder):
        if None not in (row["show_id"], row["title"], row["release_year"]):
            normalized_title = row["title"].encode().lower()
            ids_by_match_key[row["type"], row["release_year"], normalized_title].add(
                row["show_id"]
            )
    expected = [
        row
        for row in expected_connected_components(ids_by_match_key.values())
        if row[2] > 1
    ]
    assert_same_rows(relisted_title_groups(spark, str(folder)), expected)


@pytest.mark.parametrize("links_per_task", [LINKS_PER_TASK, 300])
def test_connected_components_with_long_chains_hub_and_isolated_nodes(
    spark, links_per_task
):
    rng = random.Random(3)
    edges = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(1500)]
    edges += [("hub", f"fan{n}") for n in range(1500)]
    edges += [(f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(300)]
    edges += [("alone", "alone"), ("😀", "\uffee"), ("\uffee", "😀"), ("", "c0700")]
    permuted_ids = rng.sample(range(2000), 2000)
    edges += [(f"d{a}", f"d{b}") for a, b in pairwise(permuted_ids)]
    edges_df = make_df(spark, edges, "a string, b string").repartition(16)
    components_df = connected_components(edges_df, links_per_task)
    assert_same_rows(components_df, expected_connected_components(edges))


@pytest.mark.parametrize("query", [collaboration_groups, frequent_genre_sets])
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, folders, query
):
    result = query(spark, str(folders["awkward"]))
    before = collect_sorted(result)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    assert before and collect_sorted(result) == before


def test_country_influence_rank(spark, folder):
    country_sets = [
        set(parse_list_cell(row["country"])) - {"Unknown"}
        for row in read_cleaned_shows(folder)
    ]
    weights = Counter(
        pair for countries in country_sets for pair in permutations(countries, 2)
    )
    expected = expected_pagerank(weights, sorted(set().union(*country_sets)))
    assert_same_rows(country_influence_rank(spark, str(folder)), expected)


def test_distributed_pagerank_matches_reference(spark):
    edges = [(a, b, ord(a) % 3 + ord(b) % 2 + 1) for a, b in combinations("abcdef", 2)]
    edges += [("a", "a", 9), ("island", "island", 4)]
    weights = {
        pair: weight for a, b, weight in edges if a != b for pair in ((a, b), (b, a))
    }

    edges_df = make_df(spark, edges, "a string, b string, n bigint")
    ranks = sorted(pagerank(edges_df, tolerance=1e-7, arcs_per_lane=2).collect())

    expected = expected_pagerank(weights, [*"abcdef", "island"])
    assert [row[:2] for row in ranks] == [row[:2] for row in expected]
    assert [row.score for row in ranks] == pytest.approx(
        [row[2] for row in expected], abs=1e-7
    )


def test_frequent_genre_sets(spark, folder):
    baskets = [
        genres
        for row in read_cleaned_shows(folder)
        if (genres := parse_list_cell(row["listed_in"]))
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 5 and count * 1000 >= len(baskets)
    ]
    assert_same_rows(frequent_genre_sets(spark, str(folder)), expected)
