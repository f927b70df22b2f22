"""Check the similar titles query against a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from showledger.queries.composition import similar_titles
from showledger.schema import LIST_COLUMNS
from tests.support import parse_list_cell, read_cleaned_shows, title, make_titles_df


def test_similarity_scores_are_exact_and_neighbors_are_near_optimal(spark, folder):
    rows = [row for row in read_cleaned_shows(folder) if row["show_id"]]
    index_by_id = {
        show_id: index for index, show_id in enumerate({row["show_id"] for row in rows})
    }
    inverted_index = defaultdict(set)
    shared_weights = np.zeros((len(index_by_id), len(index_by_id)))
    for row in rows:
        for feature in (
            (column, value)
            for column in LIST_COLUMNS
            for value in parse_list_cell(row[column])
        ):
            inverted_index[feature].add(index_by_id[row["show_id"]])
    for indices in map(list, inverted_index.values()):
        shared_weights[np.ix_(indices, indices)] += math.log(
            1 + len(index_by_id) / len(indices)
        )
    total_weights = shared_weights.diagonal().copy()
    np.fill_diagonal(shared_weights, 0)
    expected = shared_weights / np.maximum(
        total_weights[:, None] + total_weights - shared_weights, 1e-9
    )

    neighbors = defaultdict(list)
    for show_id, rank, neighbor_id, similarity in sorted(
        similar_titles(spark, str(folder)).collect()
    ):
        assert (
            math.isclose(
                similarity, expected[index_by_id[show_id], index_by_id[neighbor_id]]
            )
            and similarity > 0
        )
        neighbors[show_id].append((similarity, neighbor_id))
        assert (
            rank == len(set(neighbors[show_id]))
            and similarity == min(neighbors[show_id])[0]
        )

    expected_counts = np.minimum((expected > 0).sum(axis=1), 5)
    assert [
        len(neighbors[show_id]) for show_id in index_by_id
    ] == expected_counts.tolist()
    total_similarity = sum(
        similarity for matches in neighbors.values() for similarity, _ in matches
    )
    assert total_similarity == pytest.approx(np.sort(expected)[:, -5:].sum(), rel=0.05)


@pytest.fixture
def crowd(spark):
    """Generate synthetic titles with a few common genres, many rare cast members and many ties."""
    rng = random.Random(3)

    def sample_list_cell(prefix, cardinality, max_items):
        return ", ".join(
            f"{prefix}{n}"
            for n in rng.sample(range(cardinality), rng.randint(0, max_items))
        )

    rows = [
        title(
            f"s{n}",
            cast_members=sample_list_cell("P", 900, 8),
            listed_in=sample_list_cell("G", 6, 3),
        )
        for n in range(3000)
    ]
    return make_titles_df(spark, rows)
