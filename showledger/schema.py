"""Input table schemas and label constants used by the reports."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a catalog export, in file order.
TITLE_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_members",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Column names in the export header. `cast` is a SQL keyword, so it is renamed internally.
EXPORT_HEADER = tuple(
    "cast" if name == "cast_members" else name for name in TITLE_COLUMNS
)

# The columns that hold comma-separated lists.
LIST_COLUMNS = ("director", "cast_members", "country", "listed_in")

# The two `type` values covered by the reports. "Show" refers to a row of either type.
MOVIE = "Movie"
TV_SHOW = "TV Show"
SHOW_TYPES = (MOVIE, TV_SHOW)

# Placeholders for a missing country or genre, and for a rating with no audience mapping.
UNKNOWN = "Unknown"
UNMAPPED = "unmapped"

TITLE_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name == "release_year" else StringType())
        for name in TITLE_COLUMNS
    ]
)

TITLE_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_text", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("withdrawn", BooleanType()),
        *TITLE_SCHEMA.fields,
    ]
)

RATING_BUCKET_SCHEMA = StructType(
    [StructField("rating", StringType()), StructField("bucket", StringType())]
)
