"""Tests for label spelling variants, repairs and drift."""

import re
import unicodedata
from collections import Counter, defaultdict

from showledger.plans import labels, repairs
from showledger.queries.preparation import title_cell_repairs
from showledger.queries.quality import label_spelling_variants
from showledger.schema import LIST_COLUMNS
from tests.support import (
    assert_same_rows,
    parse_list_cell,
    collect_sorted,
    read_cleaned_rows,
    title,
    make_titles_df,
)


def normalize_label(label: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFD", label.lower())))


def expected_label_variants(rows, column) -> list[tuple]:
    """Compute (variant, row count, preferred label, row count) tuples in plain Python."""
    spellings = defaultdict(Counter)
    for cell in filter(None, (row[column] for row in rows)):
        for label in parse_list_cell(cell) if column in LIST_COLUMNS else [cell]:
            spellings[normalize_label(label)][label] += 1
    variant_rows = []
    for counts in spellings.values():
        preferred, *variants = sorted(
            counts.items(), key=lambda entry: (-entry[1], entry[0])
        )
        variant_rows += [(*variant, *preferred) for variant in variants]
    return variant_rows


def test_spelling_variants(spark, folder):
    rows = read_cleaned_rows(folder, "titles")
    expected = [
        (column, *row)
        for column in labels.LABEL_COLUMNS
        for row in expected_label_variants(rows, column)
    ]
    assert_same_rows(label_spelling_variants(spark, str(folder)), expected)


def test_repairs(spark, folder):
    rows = read_cleaned_rows(folder, "titles")
    preferred_ratings = {
        variant: preferred
        for variant, _, preferred, _ in expected_label_variants(rows, "rating")
    }
    canonical_types = {"movie": "Movie", "tvshow": "TV Show"}
    expected = []
    for row in rows:
        misplaced_duration = re.fullmatch("[0-9]+ (min|Seasons?)", row["rating"] or "")
        repaired = {
            "type": canonical_types.get(
                normalize_label(row["type"] or ""), row["type"]
            ),
            "rating": (
                None
                if misplaced_duration
                else preferred_ratings.get(row["rating"], row["rating"])
            ),
            "duration": row["duration"]
            or (misplaced_duration[0] if misplaced_duration else None),
        }
        if changed_columns := [
            column for column in repaired if repaired[column] != row[column]
        ]:
            expected.append(
                (row["show_id"], *repaired.values(), ",".join(changed_columns))
            )
    assert_same_rows(title_cell_repairs(spark, str(folder)), expected)


def test_repair_preserves_all_rows_and_valid_values(spark):
    rows = [title("a"), title("b", type="tv  show", rating="2 Seasons", duration=None)]
    valid_row, repaired_row = sorted(
        repairs.repair(make_titles_df(spark, rows)).collect()
    )
    assert valid_row.asDict() == title("a", repaired="")
    assert repaired_row.asDict() == title(
        "b",
        type="TV Show",
        rating=None,
        duration="2 Seasons",
        repaired="type,rating,duration",
    )


def test_variant_matching_ignores_accents_case_and_punctuation(spark):
    names = ["Côte Nord", "Côte Nord", "Co\u0302te Nord", "cote-nord", "Côte Sud"]
    titles = make_titles_df(spark, [title(country=name) for name in names])
    assert collect_sorted(labels.find_spelling_variants(titles)) == [
        ("country", "Co\u0302te Nord", 1, "Côte Nord", 2),
        ("country", "cote-nord", 1, "Côte Nord", 2),
    ]


def test_drift_identifies_changed_columns(spark):
    baseline_df = make_titles_df(spark, [title(), title(country="Borland")])
    export_df = make_titles_df(spark, [title(rating="P.G.")])
    distances = labels.compute_label_drift(baseline_df, export_df).select(
        "column_name", "distance"
    )
    assert dict(distances.collect()) == {
        "type": 0,
        "listed_in": 0,
        "country": 0.5,
        "rating": 1,
    }
