"""Test ties, nulls and gaps in each report, using small catalogs with hand-computed results."""

from datetime import date

import pytest

from showledger.queries.registry import QUERIES
from tests.awkward import to_csv_text
from tests.support import assert_same_rows, title, write_data_folder


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, titles, **tables):
        return QUERIES[name](
            spark, str(write_data_folder(tmp_path, titles=titles, **tables))
        )

    return run_query


def make_titles_with_values(column, values, **overrides):
    return [
        title(f"s{n}", **{column: value}, **overrides) for n, value in enumerate(values)
    ]


def test_genre_diversity_ignores_missing_and_duplicate_genres(run):
    rows = make_titles_with_values("listed_in", ["A, A,", "B, C, D, E", None, ","])
    rows += make_titles_with_values("listed_in", ["A"], date_added="1/1/2019")
    rows += make_titles_with_values("listed_in", [None], date_added="1/1/2018")
    expected = [(2019, 1, 1.0, 1.0, 1.0), (2021, 5, 5 / 16, 4.0, 0.75)]
    assert_same_rows(run("genre_diversity_by_year", rows), expected)


def test_share_change_skips_empty_years_and_includes_added_and_removed_genres(run):
    rows = make_titles_with_values("listed_in", ["A, B"], date_added="1/1/2018")
    rows += make_titles_with_values("listed_in", [None], date_added="1/1/2020")
    rows += make_titles_with_values("listed_in", ["B, C", "B"])
    assert_same_rows(
        run("genre_share_change", rows),
        [
            (2021, "A", 2018, 0.0, 0.5, 0.0),
            (2021, "B", 2018, 0.75, 0.5, 1.5),
            (2021, "C", 2018, 0.25, 0.0, None),
        ],
    )


def test_growth_fills_missing_months_and_uses_twelve_month_rolling_window(run):
    rows = [
        title("s1", date_added="1/31/2020"),
        title("s1", date_added="6/1/2023"),
        title("s1", date_added="1/1/2021", type="TV Show"),
        title(None, date_added="1/1/2010"),
    ]
    months = [date(2020, month, 1) for month in range(1, 13)]
    expected = [("Movie", month, int(month.month == 1), 1, 1) for month in months]
    expected += [("TV Show", month, 0, 0, 0) for month in months]
    expected += [
        ("Movie", date(2021, 1, 1), 0, 0, 1),
        ("TV Show", date(2021, 1, 1), 1, 1, 1),
    ]
    assert_same_rows(run("monthly_catalog_growth", rows), expected)


def test_coverage_attributes_coproduction_to_highest_ranked_country(run):
    assert_same_rows(
        run(
            "country_concentration",
            make_titles_with_values("country", ["B, A", "A, A", "B", ","]),
        ),
        [
            ("A", 1, 2, 1, 1.5, 0.5),
            ("B", 2, 2, 1, 1.5, 0.75),
            ("Unknown", 3, 1, 1, 1.0, 1.0),
        ],
    )


def test_coproduction_pairs_ignore_order_and_unknown_country(run):
    rows = make_titles_with_values(
        "country", ["B, A", "A, C, B, A", "A, Unknown", None]
    )
    expected = [("A", "B", 2, 2 / 3), ("A", "C", 1, 1 / 3), ("B", "C", 1, 0.5)]
    assert_same_rows(run("coproduction_pairs", rows), expected)


def test_country_genres_are_paired_per_row_and_limited_to_top_five(run):
    rows = [
        title("s1", country="A", listed_in="f, e, d, c, b, a"),
        title("s1", country=None, listed_in="a"),
        title("s2", country="A", listed_in=None),
    ]
    expected = [("A", rank, genre, 1, 1.0, 2.0) for rank, genre in enumerate("bcde", 2)]
    expected += [(country, 1, "a", 1, 1.0, 1.0) for country in ("A", "Unknown")]
    assert_same_rows(run("country_genre_sql", rows), expected)


def test_release_lag_uses_lower_median_for_even_count(run):
    rows = make_titles_with_values(
        "release_year", [2022, 2021, 2020, 2016, 2011, 0, None]
    )
    assert_same_rows(
        run("release_lag_by_year", rows), [("Movie", 2021, 6, 2, 1, 1, 2021)]
    )


def test_null_unlisted_and_invalid_bucket_ratings_count_as_unmapped(run):
    buckets = [
        {"rating": "MA", "bucket": "mature"},
        {"rating": "X", "bucket": "Mature"},
    ]
    rows = make_titles_with_values("rating", [" MA ", "X", "ma", None])
    result_df = run("audience_mix_by_year", rows, rating_buckets=buckets)
    assert_same_rows(result_df, [(2021, "Movie", 4, 0, 0, 1, 0, 3, 25.0)])


def test_value_on_iqr_fence_is_not_an_outlier(run):
    minutes = [59, 60, 90, 100, 100, 100, 110, 140, 141]
    rows = make_titles_with_values("duration", [f"{n} min" for n in minutes] + [None])
    outliers = [("s0", 59), ("s8", 141)]
    expected = [
        ("movie_duration_minutes", *outlier, 60.0, 140.0) for outlier in outliers
    ]
    assert_same_rows(run("numeric_outliers", rows), expected)


def test_blanks_count_as_missing_and_complete_rows_have_empty_pattern(run):
    rows = [title(), title(rating=None, director=" "), title(rating="", director=None)]
    assert_same_rows(
        run("missing_value_patterns", [*rows, title(type=None)]),
        [("Movie", "", 1, 1 / 3), ("Movie", "director,rating", 2, 2 / 3)],
    )


def test_list_cell_audit_counts_individual_elements(run):
    rows = make_titles_with_values(
        "country", ["A, a,A,", ",", None], director=None, cast_members=" ", type="Clip"
    )
    assert_same_rows(
        run("list_cell_audit", rows),
        [
            ("cast_members", 0, 0, 0, 0, 0, 0),
            ("country", 2, 6, 3, 1, 2, 4),
            ("director", 0, 0, 0, 0, 0, 0),
            ("listed_in", 3, 3, 0, 0, 1, 1),
        ],
    )


def test_reconciliation_does_not_flag_duplicates_or_blanks_as_changes(run):
    catalog_rows = [
        title("same", rating=None),
        title("more"),
        title("gone"),
        title(None),
    ]
    export_rows = [
        title("same", rating=" "),
        title("more"),
        title("more", rating="R"),
        title("new"),
    ]
    files = [
        {"file_id": count, "csv_text": to_csv_text(export_rows[:count])}
        for count in (4, 1)
    ]
    assert_same_rows(
        run("export_reconcile", catalog_rows, title_files=files),
        [
            ("gone", "only_catalog", 1, 0),
            ("more", "changed", 1, 2),
            ("new", "only_export", 0, 1),
            ("same", "same", 1, 2),
        ],
    )


def test_country_imputation_breaks_ties_alphabetically_and_defaults_to_unknown(run):
    rows = make_titles_with_values("country", ["B", "A, C", None])
    rows += [title("s3", director=None), title("s4", director=None, country=None)]
    rows += [title("s5", director="Bo", country=" ")]
    assert_same_rows(
        run("country_impute_by_director", rows),
        [
            ("s2", "Ann", "A, C", 1),
            ("s4", None, "Unknown", 0),
            ("s5", "Bo", "Unknown", 0),
        ],
    )


def test_yearly_shares_sum_to_more_than_one_with_coproductions(run):
    rows = [
        *make_titles_with_values("country", ["B, A", None]),
        title(date_added="TBD"),
    ]
    expected = [
        (2021, name, 1, 0.5, rank) for rank, name in enumerate(["A", "B", "Unknown"], 1)
    ]
    assert_same_rows(run("yearly_country_trend", rows), expected)


def test_people_are_ranked_by_distinct_ids_and_limited_to_top_ten(run):
    large_cast_row = title("s1", cast_members=",".join("kjihgfedcba"), director="k")
    rows = [
        large_cast_row,
        large_cast_row,
        title("s2", cast_members="k", director=None),
        title(None),
    ]
    expected = [
        ("Aland", "cast", rank, name, 1) for rank, name in enumerate("abcdefghi", 2)
    ]
    expected += [("Aland", "cast", 1, "k", 2), ("Aland", "director", 1, "k", 1)]
    assert_same_rows(run("top_people_by_country", rows), expected)
