"""A small dataset in which nearly every row covers an edge case.

All names and text values are synthetic, including the deliberately corrupted ones.
"""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

from showledger.queries.profiling import LINE_ITEM_MEASURES
from showledger.schema import TITLE_COLUMNS
from tests.support import CSV_HEADER, BASE_TIMESTAMP, title, update, write_data_folder

BLANKS = [None, "", "   "]

EDGE_CASE_VALUES = {
    "show_id": [f"s{n}" for n in range(150)]
    + [" s1 ", "S1", "s1\t", "#s2", "😀", "\uffee"],
    "type": ["Movie", "TV Show"] * 12
    + [" Movie ", "movie", "Clip", "Movie\t", "TV Show\xa0"],
    "title": [
        "Tide",
        "TIDE",
        "Éclat",
        "éclat",
        '"Quoted", twice ""',
        "#1",
        "007",
        "😀",
        "\uffee",
    ],
    "director": ["Ann", "Ann ", "ann", "Ann, Bo", "Bo,Ann", ",", "Zoë", "Zoe\u0308"],
    "cast_members": ["Bo, Cy", "Cy,Cy, ,Di", ", ,", "Ed", "Fay,\tGus", "Hal , Ivy,"],
    "country": [
        "Aland",
        "Borland",
        "Aland, Borland",
        "Borland ,Aland",
        ", Aland",
        "Aland,,Aland",
        ",",
        "Unknown",
        "Unknown, Corland",
        "aland",
        "Corland,\tAland",
        "Dorland",
    ],
    "date_added": [
        "March 5, 2021",
        "MAY 05, 2021",
        "dec 30, 2011",
        "5-Mar-99",
        "29-feb-2020",
        "3/5/2019",
        "12/31/2019",
        " June 1, 2021 ",
        "October 10, 1582",
        "29-Feb-21",
        "Sept 8, 2019",
        "7/14/22",
        "2021-03-05",
        "March 5, 2021\n",
        "March  5, 2021",
        "13/1/2020",
        "0/1/2020",
        "３/5/2019",
    ],
    "release_year": [2020, 2021, 2019, 2010, 1990, 0, -3, 9999, -(2**31), 2**31 - 1],
    "rating": [
        "PG",
        "PG",
        "R",
        "TV-MA",
        "pg",
        "NR",
        "74 min",
        " G",
        "X",
        "unmapped",
        "A",
        "B",
    ],
    "duration": [
        "90 min",
        "110 min",
        "1 Season",
        "3 Seasons",
        "007 min",
        "1h 35m",
        "min",
        "９０ min",
        "2147483647 min",
        "2147483648 min",
        "Season 4",
        "5 seasons",
        "-3.5 min",
        "90 min\n",
    ],
    "listed_in": [
        "Drama",
        "Drama, Comedy",
        "Comedy ,\tDrama,Noir",
        "Drama,Drama",
        ",Noir,",
        ",",
        "drama",
        ", ".join(f"G{n}" for n in range(6)),
        "Drama" + "," * 15,
    ],
    "description": [
        "A tale.",
        'Line one\nline "two", ok',
        "\tTabbed\t",
        "back\\slash\\",
        '\\"',
        "\n",
        '"',
        "null",
        "x" * 30_000,
        "日本語 の 説明",
        "a\n\n\nb",
        "sep\u2028arator",
    ],
}

RATING_BUCKETS = {
    "G": "kids_family",
    "PG": "guided",
    "TV-MA": "mature",
    "X": "other",
    " R": "idle",
}

MALFORMED_RECORDS = [
    "s900,Movie",
    "s901,Movie,T,,,Aland,3/5/2019,2019,PG,5 min,Drama,Text,,",
    *[
        f'" s902",TV Show,"a,b",,,Aland,3/5/2019,{year},PG,,Noir,Text'
        for year in [
            "+5",
            "-0",
            "19l9",
            " 2020",
            "2020.0",
            "2147483648",
            "２０２０",
            '""',
            '"7"',
        ]
    ],
    "   ",
    '""',
    ",",
    "",
    CSV_HEADER,
]


def make_random_title(rng: random.Random) -> dict:
    return {
        column: rng.choice(values + ([None] if column == "release_year" else BLANKS))
        for column, values in EDGE_CASE_VALUES.items()
    }


def to_csv_text(
    rows: list[dict], line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(CSV_HEADER.split(","))
    writer.writerows([row[column] for column in TITLE_COLUMNS] for row in rows)
    return buffer.getvalue()


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    titles = [make_random_title(rng) for _ in range(400)]
    titles += (
        titles[:20]
        + [dict.fromkeys(TITLE_COLUMNS)] * 2
        + [title("s7", country=None)] * 200
    )
    titles += [title("same"), title("unchanged")]

    csv_texts = [
        to_csv_text(titles[:150] + [title("same", title=" Work same ")] * 2),
        "\ufeff" + to_csv_text(titles[300:380], "\r\n", csv.QUOTE_ALL),
        to_csv_text([make_random_title(rng) for _ in range(60)]).rstrip("\n"),
        "\n".join([CSV_HEADER, *MALFORMED_RECORDS]),
        CSV_HEADER,
        "",
    ]

    updates = [update(0, "unchanged")]
    for update_id in range(1, 160):
        updates.append(
            update(
                update_id,
                hour=rng.choice([None, 0, 0, 23.99, 24, 100, -500_000]),
                delay=rng.choice([0, -1, 24, 24.0001, 200]),
                withdrawn=rng.choice([False, False, None, True]),
                **make_random_title(rng),
            )
        )

    edge_case_floats = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.0,
        -0.0,
        1e-300,
        -7.5,
        1e12,
    ]
    line_items = [
        (
            rng.choice(edge_case_floats),
            1000 + rng.random(),
            0.25 if n == 0 else None,
            None,
        )
        for n in range(301)
    ]
    return {
        "titles": titles,
        "title_files": [
            {
                "file_id": n,
                "csv_text": text,
                "landed_at": BASE_TIMESTAMP + timedelta(hours=n % 4 * 14),
            }
            for n, text in enumerate(csv_texts)
        ],
        "title_updates": updates + updates[:30],
        "rating_buckets": [
            {"rating": rating, "bucket": bucket}
            for rating, bucket in RATING_BUCKETS.items()
        ],
        "lineitem": [dict(zip(LINE_ITEM_MEASURES, item)) for item in line_items],
    }


def write(folder: Path) -> Path:
    """Write each table as three files to spread duplicates and conflicting versions across tasks."""
    for part in range(3):
        write_data_folder(
            folder,
            **{name: rows[part::3] for name, rows in build_edge_case_tables().items()},
        )
    return folder
