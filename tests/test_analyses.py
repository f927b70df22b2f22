"""Test the analysis jobs' CSV reports against hand-computed results for a small catalog."""

import pytest

from showledger.jobs import analysis
from showledger.schema import RATING_BUCKET_SCHEMA, TITLE_COLUMNS
from tests.support import make_df, read_report_lines, make_titles_df

COLUMNS = (
    "show_id",
    "type",
    "country",
    "date_added",
    "duration",
    "listed_in",
    "rating",
)
ROWS = [
    ("t1", "Movie", "Aland, Borland", "January 5, 2020", "90 min", "G1, G2", "R"),
    ("t2", "Movie", "Aland", "Jan 7, 2020", "110 min", "G1", "R"),
    ("t3", "Movie", None, "5-Feb-2021", None, "G2 , G3,G1", "G"),
    ("t4", "TV Show", ", Borland", "3/9/2020", "1 Season", "G4", None),
    ("t5", "TV Show", "Borland", "March 2, 2020", "2 Seasons", "G4, G1", "R"),
    ("t5", "TV Show", "Borland", "March 2, 2020", "2 Seasons", "G4, G1", " R "),
    ("t6", "TV Show", "   ", "n/a", "1 Season", "G4", "G"),
    ("t7", "Clip", "Aland", "January 5, 2020", "5 min", "G9", "NR"),
]


@pytest.fixture
def records(spark):
    return make_titles_df(spark, [dict(zip(COLUMNS, row)) for row in ROWS])


def assert_one_csv_per_report(output_dir, report_names):
    assert sorted(
        part_file.parent.name for part_file in output_dir.glob("*/*.csv")
    ) == sorted(report_names)


def test_dataset_statistics(records, tmp_path):
    reports = analysis.dataset_statistics(records, tmp_path)

    assert len(reports) == 8
    assert_one_csv_per_report(tmp_path, reports)
    assert read_report_lines(tmp_path / "overview") == [
        "source,row_count,column_count",
        "titles,8,13",
    ]
    column_lines = read_report_lines(tmp_path / "column_summary")[1:]
    assert [line.split(",")[0] for line in column_lines] == [
        *TITLE_COLUMNS,
        "duration_num",
    ]
    assert column_lines[2] == "title,string,8,100.0,1,,0"
    assert column_lines[5] == "country,string,2,25.0,5,Aland,2"
    assert (
        read_report_lines(tmp_path / "numeric_release_year")[1]
        == "release_year,0" + "," * 10
    )
    assert read_report_lines(tmp_path / "numeric_movie_duration_minutes")[1] == (
        f"movie_duration_minutes,2,100.0,{200**0.5},90.0,90.0,90.0,110.0,110.0,20.0,60.0,140.0"
    )
    assert read_report_lines(tmp_path / "medians")[1:] == [
        "Movie duration (minutes),90.0",
        "Release year,",
        "TV seasons (count),1.0",
    ]
    assert read_report_lines(tmp_path / "top_ratings")[1:] == [
        "R,4",
        "G,2",
        "NR,1",
        ",1",
    ]
    assert read_report_lines(tmp_path / "top_genres")[1:] == [
        "G1,5",
        "G4,4",
        "G2,2",
        "G3,1",
        "G9,1",
    ]


def test_duration_summary_overwrites_partial_output(records, tmp_path):
    (tmp_path / "duration_summary" / "_temporary").mkdir(parents=True)
    (tmp_path / "duration_summary" / "part-old.csv").write_text("type,mean\nMovies,1")
    (tmp_path / "notes.txt").write_text("kept")

    reports = analysis.duration_summary(records, tmp_path)

    assert_one_csv_per_report(tmp_path, reports)
    assert (tmp_path / "notes.txt").read_text() == "kept"
    assert read_report_lines(tmp_path / "imputation_audit")[1:] == [
        "8,1,110 min,1 Season,1,0,1"
    ]
    assert read_report_lines(tmp_path / "duration_summary") == [
        "type,mean,median,unit",
        "Movies,103,110,minutes",
        "TV Shows,2,1,seasons",
    ]


def test_genre_and_duration_trends(records, tmp_path):
    reports = analysis.genre_duration_trends(records, tmp_path)

    assert_one_csv_per_report(tmp_path, reports)
    quality_lines = read_report_lines(tmp_path / "data_quality")
    assert quality_lines[6] == "country,2,28.57"
    assert quality_lines[13:] == [
        "TOTAL_ROWS,7,",
        "EXACT_DUPLICATE_ROWS,1,",
        "DUPLICATE_SHOW_ID,1,",
    ]
    assert read_report_lines(tmp_path / "yearly_top_genres") == [
        "year_added,rank,genre,approx_title_count,share",
        "2020,1,G1,2.5,0.625",
        "2020,2,G4,2.0,0.5",
        "2020,3,G2,0.5,0.125",
        *[f"2021,{n},G{n},0.333,0.333" for n in (1, 2, 3)],
    ]
    assert read_report_lines(tmp_path / "film_trends") == [
        "year_added,genre,titles,mean_minutes,median_minutes",
        "2020,G1,2,100.0,90",
        "2020,G2,1,90.0,90",
        *[f"2021,G{n},1,110.0,110" for n in (1, 2, 3)],
    ]
    assert read_report_lines(tmp_path / "series_trends")[1:] == [
        "2020,G4,2,1.7,2",
        "2020,G1,1,2.0,2",
    ]


def test_country_contribution_writes_and_prints_in_descending_order(
    records, tmp_path, capsys
):
    analysis.country_contribution(records, tmp_path, show=1)

    assert read_report_lines(tmp_path / "countries")[1:] == [
        "Borland,4",
        "Aland,2",
        "Unknown,2",
        '"",1',
    ]
    assert read_report_lines(tmp_path / "countries_by_type")[:3] == [
        "country,type,total_titles",
        "Borland,TV Show,3",
        "Aland,Movie,2",
    ]
    stdout = capsys.readouterr().out
    assert stdout.count("Borland") == 2 and "Aland" not in stdout


def test_catalog_balance(spark, records, tmp_path):
    rating_buckets_df = make_df(
        spark, [("R", "restricted"), ("PG", "guided")], RATING_BUCKET_SCHEMA
    )

    assert_one_csv_per_report(
        tmp_path, analysis.catalog_balance(records, rating_buckets_df, tmp_path)
    )

    assert read_report_lines(tmp_path / "type_balance")[1:] == [f"3,4,1,{300 / 7},0.75"]
    assert read_report_lines(tmp_path / "seasons")[1:] == [
        "1,2,50.0,100.0",
        "2,2,50.0,50.0",
    ]
    assert read_report_lines(tmp_path / "maturity_ratings")[1:] == [
        "R,4,50.0,1,50.0",
        "G,2,25.0,2,75.0",
        "NR,1,12.5,3,87.5",
        ",1,12.5,4,100.0",
    ]
    assert read_report_lines(tmp_path / "audiences")[1:] == [
        "guided,0,0.0",
        "restricted,4,50.0",
        "unmapped,4,50.0",
    ]
