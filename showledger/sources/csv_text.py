"""Parse CSV exports stored as text, with one (`file_id`, `file_name`, `csv_text`) row per file.

Records and fields are split with regular expressions. Spark's `from_csv` is unsuitable for both:
it parses one record at a time, and when it mistakes a character for a line terminator, the rest
of that record leaks into the next row, which may belong to another file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode_outer, regexp_extract_all

from showledger.functions.numbers import parse_strict_int
from showledger.operators.cleaning import with_computed_once
from showledger.schema import TITLE_COLUMNS

# RFC 4180. Only a leading quote opens a quoted field, so a stray quote can't corrupt other records.
_FIELD_PATTERN = r'(?:"[^"]*")*+[^,\r\n]*'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+((?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"

# Matches a field and its trailing comma. The group captures the text without enclosing quotes.
_FIELD_TEXT_PATTERN = r'"?+((?<=")[^"]*(?:""[^"]*)*+|[^,]*)[^,]*,'


def read_titles(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with `file_id` and the untrimmed title columns."""
    return parse_title_records(split_records(files))


def parse_title_records(records_df: DataFrame) -> DataFrame:
    """Parse titles like `read_titles`, from files already split into records."""
    parsed_df = with_parsed_fields(records_df.filter("record_no > 0"))
    return cast_release_year(parsed_df).select("file_id", *TITLE_COLUMNS)


def split_records(files: DataFrame, deal_out: bool = False) -> DataFrame:
    """Return one row per `record` with its source file and `record_no`, skipping empty lines.

    Every file has a row with `record_no` 0: its header, or null if the file is empty. Records stay
    in their file's partition unless `deal_out` repartitions them, which suits a few huge files.
    """
    exploded_records = posexplode_outer(
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1)
    )
    records_df = files.select(
        "file_id", "file_name", exploded_records.alias("record_no", "record")
    )
    records_df = records_df.fillna({"record_no": 0})
    return records_df.repartition("file_id", "record_no") if deal_out else records_df


def with_parsed_fields(records_df: DataFrame) -> DataFrame:
    """Parse `record`, adding `field_count` and twelve string columns (null if missing or empty)."""
    fields = regexp_extract_all(concat("record", lit(",")), lit(_FIELD_TEXT_PATTERN), 1)
    field_exprs = [
        f"""nullif(replace(get(_fields, {index}), '""', '"'), '') AS {name}"""
        for index, name in enumerate(TITLE_COLUMNS)
    ]
    return with_computed_once(records_df, "_fields", fields).selectExpr(
        *records_df.columns, "array_size(_fields) AS field_count", *field_exprs
    )


def cast_release_year(df: DataFrame) -> DataFrame:
    """Cast `release_year` from string to int. Invalid values become null."""
    return df.withColumn("release_year", parse_strict_int(col("release_year")))
