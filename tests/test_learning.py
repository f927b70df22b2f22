"""Tests that the models beat their baselines on held-out rows and handle unusual or missing input."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from showledger.jobs import predictions
from showledger.learning import bayes, fills, themes
from showledger.queries import learned
from showledger.queries.folder import read_dated_titles, table
from showledger.schema import RATING_BUCKET_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    parse_list_cell,
    collect_sorted,
    read_cleaned_rows,
    read_cleaned_shows,
    title,
    make_titles_df,
)


def expected_split_row(row, label):
    is_held_out = (row["show_id"] or "").endswith("0")
    return (
        row["show_id"],
        "unlabelled" if label is None else "test" if is_held_out else "train",
        label,
    )


def most_common_value(values):
    return min(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))[0]


def get_train_test_rows(outputs):
    rows = outputs["predictions"].collect()
    return (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )


def test_duration_is_predicted_for_every_movie(spark, folder):
    def parse_minutes(row):
        return (
            int(row["duration"][:-4])
            if minutes_pattern.fullmatch(row["duration"] or "")
            else None
        )

    minutes_pattern = re.compile("[0-9]{1,3} min")
    movies = [
        expected_split_row(row, parse_minutes(row))
        for row in read_cleaned_shows(folder)
        if row["type"] == "Movie"
    ]
    result = learned.learned_duration_impute(spark, str(folder))

    assert_same_rows(result.drop("predicted_minutes"), movies)
    has_training_rows = any(split == "train" for _, split, _ in movies)
    for *_, predicted in result.collect():
        assert 0 <= predicted <= 999 if has_training_rows else predicted is None


def test_every_show_gets_a_rating_seen_in_training(spark, folder):
    known_ratings = {
        row.rating for row in table(spark, str(folder), "rating_buckets").collect()
    }
    shows = [
        expected_split_row(
            row, row["rating"] if row["rating"] in known_ratings else None
        )
        for row in read_cleaned_shows(folder)
    ]
    result = learned.learned_rating_impute(spark, str(folder))

    assert_same_rows(result.drop("predicted_rating"), shows)
    train_ratings = {rating for _, split, rating in shows if split == "train"}
    assert {row.predicted_rating for row in result.collect()} <= (
        train_ratings or {None}
    )


def test_every_show_gets_a_genre_seen_in_training(spark, folder):
    shows = [
        expected_split_row(row, ",".join(parse_list_cell(row["listed_in"])) or None)
        for row in read_cleaned_shows(folder)
    ]
    result = learned.learned_genre_tagging(spark, str(folder))

    assert_same_rows(result.drop("predicted_genre"), shows)
    train_genres = {
        genre
        for _, split, genres in shows
        if split == "train"
        for genre in genres.split(",")
    }
    assert {row.predicted_genre for row in result.collect()} <= (train_genres or {None})


def test_duration_model_beats_mode_baseline(spark, folders, tmp_path):
    outputs = predictions.film_lengths(
        table(spark, folders["realistic"], "titles"), tmp_path
    )
    train, test = get_train_test_rows(outputs)
    mode = most_common_value(row.minutes for row in train)
    mae = mean(abs(row.predicted_minutes - row.minutes) for row in test)
    baseline = mean(abs(mode - row.minutes) for row in test)

    assert mae <= 0.85 * baseline
    assert_same_rows(
        outputs["scores"], [("mean_absolute_error", len(test), mae, baseline)]
    )


def test_rating_model_beats_mode_baseline(spark, folders, tmp_path):
    titles, buckets = (
        table(spark, folders["realistic"], name)
        for name in ("titles", "rating_buckets")
    )
    outputs = predictions.ratings(titles, buckets, tmp_path)
    train, test = get_train_test_rows(outputs)
    mode = most_common_value(row.known_rating for row in train)
    accuracy = mean(row.predicted_rating == row.known_rating for row in test)
    baseline = mean(mode == row.known_rating for row in test)

    assert accuracy >= baseline + 0.08
    assert_same_rows(outputs["scores"], [("accuracy", len(test), accuracy, baseline)])


def test_genre_model_beats_per_type_mode_baseline(spark, folders, tmp_path):
    outputs = predictions.genres(table(spark, folders["realistic"], "titles"), tmp_path)
    train, test = get_train_test_rows(outputs)
    mode_by_type = {
        title_type: most_common_value(
            g
            for row in train
            if row.type == title_type
            for g in parse_list_cell(row.genre_set)
        )
        for title_type in ("Movie", "TV Show")
    }
    hit_rate = mean(
        row.predicted_genre in parse_list_cell(row.genre_set) for row in test
    )
    baseline = mean(
        mode_by_type[row.type] in parse_list_cell(row.genre_set) for row in test
    )

    assert hit_rate >= baseline + 0.1
    assert_same_rows(outputs["scores"], [("hit_rate", len(test), hit_rate, baseline)])


@pytest.mark.parametrize(
    ("column", "other_label"),
    [("duration", "999 min"), ("rating", "R"), ("listed_in", "Unheard")],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, folders, column, other_label
):
    buckets = make_df(
        spark, [(r, "any") for r in ("R", "PG", "TV-MA")], RATING_BUCKET_SCHEMA
    )
    predict = {
        "duration": fills.predict_minutes,
        "rating": lambda titles: fills.predict_ratings(titles, buckets),
        "listed_in": fills.predict_genres,
    }[column]
    rows = read_cleaned_rows(folders["realistic"], "titles")
    relabelled_rows = [
        r | {column: other_label} if (r["show_id"] or "").endswith("0") else r
        for r in rows
    ]

    before, after = (
        predict(make_titles_df(spark, dataset)) for dataset in (rows, relabelled_rows)
    )

    columns = ["show_id", before.columns[-1]]
    assert collect_sorted(before.select(columns)) == collect_sorted(
        after.select(columns)
    )


def test_jobs_sharing_an_output_dir_keep_separate_predictions(spark, tmp_path):
    records = make_titles_df(spark, [title()])
    duration_outputs = predictions.film_lengths(records, tmp_path)
    genre_outputs = predictions.genres(records, tmp_path)
    assert duration_outputs["predictions"].first().predicted_minutes == 90
    assert genre_outputs["predictions"].first().predicted_genre == "Drama"


def test_classifier_matches_reference_naive_bayes(spark):
    rng = random.Random(1)
    train = [
        (rng.choices("abcdefgh", k=n % 5), rng.sample("XYZ", 1 + n % 2))
        for n in range(80)
    ]
    priors, counts = Counter(), defaultdict(Counter)
    for terms, labels in train:
        for label in labels:
            priors[label] += 1 / len(labels)
            counts[label].update(dict.fromkeys(terms, 1 / len(labels)))

    def score_label(label, terms):
        total = counts[label].total() + 8 * 0.5
        return priors[label] * math.prod(
            (counts[label][t] + 0.5) / total for t in {*terms} - {"?"}
        )

    predict = bayes.fit_classifier(
        make_df(spark, train, "terms array<string>, labels array<string>")
    )
    test = [(rng.choices("abcdefgh?", k=n % 6),) for n in range(200)]

    for terms, predicted in predict(
        make_df(spark, test, "terms array<string>")
    ).collect():
        assert predicted == max("XYZ", key=lambda label: score_label(label, terms))


def max_plan_output_rows(df) -> int:
    """Return the largest numOutputRows in the physical plan of an already collected DataFrame."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    assert max_rows > 0
    return max_rows


def test_predictions_do_not_depend_on_block_size(spark):
    train = [([f"w{n}", "the"], [f"L{n}"]) for n in range(30)]
    train = make_df(spark, train, "terms array<string>, labels array<string>")
    cases = [([f"w{n}", "the", "the", "new", None], f"L{n}") for n in range(30)] * 2
    cases += [([], "L0"), (["new", ""], "L0"), (None, None)]
    test_df = make_df(spark, cases, "terms array<string>, wanted string")

    for block_terms in (1, 20, bayes.BLOCK_TERMS):
        rows = bayes.fit_classifier(train, block_terms=block_terms)(test_df).collect()
        assert len(rows) == len(cases) and all(
            row.prediction == row.wanted for row in rows
        )


@pytest.mark.parametrize(
    "lengths",
    [[9] * 2000, [1] * 4000 + [59] * 200],
    ids=["even", "long_texts_together"],
)
def test_block_size_limits_terms_scored_per_partition(spark, lengths):
    train_df = make_df(
        spark, [(["w0"], ["L"])], "terms array<string>, labels array<string>"
    )
    test_df = make_df(
        spark, [([f"w{n}" for n in range(k)],) for k in lengths], "terms array<string>"
    )
    predictions_df = bayes.fit_classifier(train_df, block_terms=1000)(test_df)

    rows = predictions_df.selectExpr(
        "spark_partition_id()", "size(terms)", "prediction"
    ).collect()
    terms_per_partition = Counter()
    for partition_id, term_count, _ in rows:
        terms_per_partition[partition_id] += term_count
    assert sorted(row[1:] for row in rows) == [(k, "L") for k in lengths]
    assert max(terms_per_partition.values()) <= 1200


def test_rating_prediction_avoids_title_rating_cross_product(spark):
    rows = [
        title(f"s{n}1", rating=f"R{n % 40}", description=f"w{n % 40}")
        for n in range(2000)
    ]
    buckets = make_df(spark, [(f"R{n}",) for n in range(40)], "rating string")
    predictions_df = fills.predict_ratings(make_titles_df(spark, rows), buckets)
    assert (
        sum(
            row.predicted_rating == row.known_rating for row in predictions_df.collect()
        )
        == 2000
    )
    assert max_plan_output_rows(predictions_df) < 2000 * 40


def test_genre_model_handles_many_labels_and_large_vocabulary(spark):
    def make_movie(show_id, genre, words):
        text = " ".join(f"g{genre}w{word}" for word in words)
        return title(show_id, title=None, listed_in=f"G{genre}", description=text)

    rows = [make_movie(f"s{genre}1", genre, range(500)) for genre in range(200)]
    rows += [make_movie(f"s{genre}0", genre, [genre]) for genre in range(200)]
    result = fills.predict_genres(make_titles_df(spark, rows)).collect()
    assert len(result) == 400 and all(
        row.predicted_genre == row.genre_set for row in result
    )


def test_duration_model_learns_from_high_cardinality_secondary_countries(spark):
    rows = [
        title(
            f"s{n}{copy}", country=f"Aland, C{n}", duration=f"{60 + 60 * (n % 2)} min"
        )
        for n in range(1100)
        for copy in range(30)
    ]
    test_rows = (
        fills.predict_minutes(make_titles_df(spark, rows))
        .filter("split = 'test'")
        .collect()
    )
    assert max(abs(row.predicted_minutes - row.minutes) for row in test_rows) < 6


def test_segment_clustering_converges(spark, folders, folder):
    genre_set_counts = Counter(
        ",".join(parse_list_cell(row["listed_in"]))
        for row in read_cleaned_shows(folder)
    )
    del genre_set_counts[""]
    result = learned.catalog_segments(spark, str(folder)).collect()

    assert sorted(row[:2] for row in result) == sorted(genre_set_counts.items())
    assert {row.segment for row in result} <= set(range(8))
    if not result:
        return
    genre_lists = [row.genre_set.split(",") for row in result]
    genres = sorted(set().union(*genre_lists))
    points = np.array(
        [
            [(genre in genre_list) / len(genre_list) for genre in genres]
            for genre_list in genre_lists
        ]
    )
    weights = np.array([row.titles for row in result])
    _, cluster_ids = np.unique([row.segment for row in result], return_inverse=True)

    def compute_squared_distances(cluster_mask):
        return (
            (points - np.average(points[cluster_mask], 0, weights[cluster_mask])) ** 2
        ).sum(axis=1)

    distances = np.array(
        [
            compute_squared_distances(cluster_ids == i)
            for i in range(cluster_ids.max() + 1)
        ]
    )
    assigned_distances = distances[cluster_ids, np.arange(len(result))]
    assert (
        np.average(assigned_distances <= distances.min(axis=0) + 1e-12, weights=weights)
        >= 0.98
    )
    if folder == folders.get("realistic"):
        assert assigned_distances @ weights <= 0.8 * (
            compute_squared_distances(cluster_ids >= 0) @ weights
        )


def test_theme_shares_sum_to_one_per_year(spark, folder):
    rows_by_year = defaultdict(list)
    for row in learned.description_themes_by_year(spark, str(folder)).collect():
        rows_by_year[row.year_added].append(row)

    yearly_counts = read_dated_titles(spark, str(folder)).groupBy("year_added").count()
    assert {
        year: sum(row.titles for row in rows) for year, rows in rows_by_year.items()
    } == dict(yearly_counts.collect())
    for rows in rows_by_year.values():
        entropy = -sum(row.share * math.log(row.share) for row in rows)
        assert sum(row.share for row in rows) == pytest.approx(1)
        assert rows[0].effective_themes == pytest.approx(math.exp(entropy))


def test_ubiquitous_terms_form_a_theme_and_titles_without_terms_get_null(spark):
    rows = [title(description=text) for text in ["Tide", "tide", "?!", None, None]]
    result = themes.yearly_themes(make_titles_df(spark, rows)).select(
        "theme", "top_words", "titles"
    )
    assert collect_sorted(result) == [(None, None, 3), (0, "tide", 2)]


def test_themes_do_not_depend_on_partitioning_or_row_order(spark, folders):
    rows = read_cleaned_rows(folders["realistic"], "titles")
    single_partition_df = make_titles_df(spark, rows).coalesce(1)
    repartitioned_df = make_titles_df(spark, rows[::-1]).repartition(3)
    assert_same_rows(
        themes.yearly_themes(single_partition_df),
        collect_sorted(themes.yearly_themes(repartitioned_df)),
    )


@pytest.mark.parametrize("late_titles", [100, 1500])
def test_themes_recover_synthetic_topics_and_declining_diversity(spark, late_titles):
    rng = random.Random(5)
    topics = {
        name: [f"{name}{n}" for n in range(30)] for name in ("sea", "war", "space")
    }
    year_topic_pairs = [(2020, name) for name in topics for _ in range(150)] + [
        (2021, "sea")
    ] * late_titles
    rows = [
        title(
            f"s{n}",
            date_added=f"3/5/{year}",
            description="The story of " + " ".join(rng.sample(topics[name], 5)),
        )
        for n, (year, name) in enumerate(year_topic_pairs)
    ]

    result = themes.yearly_themes(make_titles_df(spark, rows), k=3).collect()

    def get_topic(row):
        (name,) = {word.rstrip("0123456789") for word in row.top_words.split()}
        return name

    assert {(row.year_added, get_topic(row)): row.titles for row in result} == Counter(
        year_topic_pairs
    )
    effective_themes_by_year = {row.year_added: row.effective_themes for row in result}
    assert effective_themes_by_year == pytest.approx({2020: 3, 2021: 1})
