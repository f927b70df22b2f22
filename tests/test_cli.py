"""Test the CLI end to end with real CSV files."""

import re

import pytest

from showledger.cli import JOBS, STREAMS, main
from showledger.streaming.running import read_report
from tests.awkward import to_csv_text
from tests.support import read_report_lines, collect_sorted, title


@pytest.fixture
def export(spark, tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rows = [
        title("s1", country="Aland, Borland"),
        title("s2", description="Two\nlines"),
    ]
    (landing_dir / "export.csv").write_text(to_csv_text(rows))
    return str(landing_dir)


@pytest.mark.parametrize("command", [*JOBS, *STREAMS])
def test_jobs_require_input_and_output_arguments(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    error_message = capsys.readouterr().err.splitlines()[-1]
    assert "--output" in error_message and re.search(
        "--input|--updates|--deliveries", error_message
    )


def test_job_writes_and_prints_reports(export, tmp_path, capsys):
    main(["duration-summary", "--input", export, "--output", str(tmp_path)])
    assert read_report_lines(tmp_path / "duration_summary")[1] == "Movies,90,90,minutes"
    assert "90 min" in capsys.readouterr().out


def test_countries_are_printed_once(export, tmp_path, capsys):
    main(["countries", "--input", export, "--output", str(tmp_path), "--show", "1"])
    assert read_report_lines(tmp_path / "countries")[1:] == ["Aland,2", "Borland,1"]
    assert capsys.readouterr().out.count("land") == 2


def test_stream_processes_available_data_and_terminates(spark, export, tmp_path):
    main(["stream-countries", "--input", export, "--output", str(tmp_path)])
    assert collect_sorted(read_report(spark, tmp_path)) == [
        ("Aland", 2, 0, 2),
        ("Borland", 1, 0, 1),
    ]


def test_sql_command_queries_export(export, tmp_path):
    query = "SELECT count(*) AS credits FROM catalog_countries"
    main(["sql", query, "--input", export, "--output", str(tmp_path), "--show", "0"])
    assert read_report_lines(tmp_path / "result") == ["credits", "3"]


def test_expose_command_registers_export_as_table(spark, export):
    main(["expose", "--input", export, "--database", "landed"])
    assert spark.table("landed.exported_titles").count() == 2


def test_query_command_runs_named_query(spark, folders, capsys):
    main(["query", "top_genres", "--data", str(folders["single"])])
    assert "Drama" in capsys.readouterr().out


def test_overview_reports_input_path_without_truncation(export, tmp_path, capsys):
    source = export + "/." * 50
    main(["statistics", "--input", source, "--output", str(tmp_path)])
    assert read_report_lines(tmp_path / "overview")[1] == f"{source},2,13"
    assert source in capsys.readouterr().out
