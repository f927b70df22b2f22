"""Test column expressions on hand-picked values."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sort_array

from showledger.functions import dates, durations, lists, numbers, text
from tests.support import make_df, parse_list_cell, parse_first_int

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate_expressions(spark, values, *expressions, kind="string") -> list:
    """Evaluate expressions on `values` as column `v`; multiple expressions give a tuple per row."""
    rows = (
        make_df(spark, [(value,) for value in values], f"v {kind}")
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_each_date_pattern_is_recognised(spark):
    cases = {
        "March 5, 2021": (1, date(2021, 3, 5)),
        "sEPTEMBER 09, 1999": (1, date(1999, 9, 9)),
        "May 5, 2021": (1, date(2021, 5, 5)),
        "dec 30, 2011": (2, date(2011, 12, 30)),
        "5-Mar-99": (3, date(2099, 3, 5)),
        "29-FEB-2020": (4, date(2020, 2, 29)),
        "03/5/2021": (5, date(2021, 3, 5)),
        "10/10/1582": (5, date(1582, 10, 10)),
    }
    actual = evaluate_expressions(
        spark, cases, dates.date_pattern_position("v"), dates.parse_date("v")
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_malformed_dates_are_null_under_any_parser_policy(spark, configure, policy):
    configure({"spark.sql.legacy.timeParserPolicy": policy})
    inputs = [
        None,
        "",
        "TBD",
        "Sept 8, 2019",
        "February 30, 2020",
        "29-Feb-21",
        "7/14/22",
        "2021-03-05",
        "March 5, 2021 extra",
        "March 5, 2021\n",
        " March 5, 2021",
        "13/1/2020",
        "5-March-2021",
    ]
    actual = evaluate_expressions(
        spark, inputs, dates.date_pattern_position("v"), dates.parse_date("v")
    )
    assert set(actual) == {(None, None)}


def test_parses_all_leap_year_dates_in_every_pattern(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(366)]
    date_formats = ["%B %d, %Y", "%b %d, %Y", "%d-%b-%y", "%d-%b-%Y", "%m/%d/%Y"]
    inputs = [day.strftime(date_format) for date_format in date_formats for day in days]
    assert evaluate_expressions(spark, inputs, dates.parse_date("v")) == days * len(
        date_formats
    )


def test_parses_custom_date_patterns(spark):
    parsed_date = dates.parse_date("v", ["yyyy-M-d", "d.M.yyyy", "d MMMM yyyy"])
    inputs = ["2021-03-05", "5.3.2021", "5 March 2021", "5x3x2021"]
    assert evaluate_expressions(spark, inputs, parsed_date) == [
        date(2021, 3, 5)
    ] * 3 + [None]


@pytest.mark.parametrize("pattern", ["yyyy-M", "yyyyMd", "d-d-yyyy", "EEE d, yyyy"])
def test_rejects_unsupported_date_patterns(spark, pattern):
    with pytest.raises(ValueError):
        dates.parse_date("v", [pattern])


def test_utc_date_around_midnight_and_before_epoch(spark):
    midnights = [
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (1960, 1970, 2025)
    ]
    timestamps = [m - timedelta(microseconds=n) for m in midnights for n in (0, 1)]
    actual = evaluate_expressions(
        spark, timestamps, dates.to_utc_date(col("v")), kind="timestamp"
    )
    assert actual == [timestamp.date() for timestamp in timestamps]


def test_parses_durations(spark):
    cases = {
        "94 min": (94, "minutes", 94),
        "007 min": (7, "minutes", 7),
        "-3.5 min": (3, "minutes", 3),
        "3 Seasons": (3, "seasons", 3),
        "5 seasons": (5, None, None),
        "1h 35m": (1, None, None),
        "2147483648 min": (None, "minutes", None),
        "９０ min": (None, "minutes", None),
        None: (None, None, None),
    }
    parsers = (
        durations.first_number,
        durations.duration_unit,
        durations.number_with_unit,
    )
    assert evaluate_expressions(
        spark, cases, *[parse("v") for parse in parsers]
    ) == list(cases.values())


def test_parses_comma_separated_lists(spark):
    parsers = (lists.pieces, lists.pieces_after_commas, lists.members)
    assert evaluate_expressions(
        spark, [",a , b,a", None], *[parse("v") for parse in parsers]
    ) == [
        (["", "a", "b", "a"], ["", "a ", "b", "a"], ["a", "b"]),
        (None, None, []),
    ]
    with_default = lists.members("v", default="none")
    assert evaluate_expressions(spark, [None, ", ,", "\t"], with_default) == [
        ["none"],
        ["none"],
        ["\t"],
    ]


@few_examples
@given(st.lists(st.text("ab09 ,\t\né", max_size=14), min_size=30, max_size=60))
def test_list_and_number_parsing_match_python_reference(spark, cells):
    actual = evaluate_expressions(
        spark, cells, sort_array(lists.members("v")), durations.first_number("v")
    )
    assert actual == [(parse_list_cell(cell), parse_first_int(cell)) for cell in cells]


def test_parse_strict_int(spark):
    inputs = [
        "+5",
        "-0",
        "007",
        "-2147483648",
        "2147483648",
        " 5",
        "5.0",
        "1e3",
        "",
        None,
    ]
    actual = evaluate_expressions(spark, inputs, numbers.parse_strict_int(col("v")))
    assert actual == [5, 0, 7, -(2**31)] + [None] * 6


def test_ratios_round_half_away_from_zero(spark):
    numerators = range(-1100, 1100)
    expected = [
        float((Decimal(n) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n in numerators
    ]
    assert (
        evaluate_expressions(
            spark, numerators, numbers.rounded_ratio("v", "1000", 2), kind="int"
        )
        == expected
    )


def test_ratios_handle_zero_denominator(spark):
    ratios = [
        numbers.rounded_ratio("1", "v", 2),
        numbers.percent("1", "v"),
        numbers.percent("1", "v", places=2),
    ]
    assert evaluate_expressions(spark, [0, 8], *ratios, kind="int") == [
        (None, 0, 0),
        (0.13, 12.5, 12.5),
    ]


def test_escapes_sql_literals_and_identifiers(spark):
    raw_value = "it's a `back\\slash` ${not.a.setting}"
    result_df = spark.range(1).selectExpr(
        f"{text.literal(raw_value)} AS {text.quoted('a`b.c d')}"
    )
    assert result_df.first().asDict() == {"a`b.c d": raw_value}


def test_lowercases_only_ascii_letters(spark):
    assert evaluate_expressions(spark, ["ÉCLAT İz"], text.lower_ascii("v")) == [
        "Éclat İz"
    ]


def test_row_digest_avoids_concatenation_collisions(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("a,b", None),
        (None, None),
    ]
    digests_df = make_df(spark, rows * 2, "x string, y string").select(
        text.row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)
