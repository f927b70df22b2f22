"""Load the curated catalog into SQL tables."""

from pyspark.sql import DataFrame

from showledger.concurrency import run_concurrently
from showledger.operators.cleaning import clean_text
from showledger.plans import warehouse
from showledger.sources.folders import join_path
from showledger.sources.sql_tables import register_table
from showledger.sources.tables import write_table

YEAR_PARTITION_COLUMNS = ("year_added",)

CONTROL_TOTALS_SQL = """
WITH parts (type, year_added, title_rows, duration_sum, genre_rows, genre_weight, country_rows) AS (
    SELECT type, year_added, count(*), coalesce(sum(duration_num), 0), 0, 0D, 0
    FROM IDENTIFIER(:curated_titles) GROUP BY type, year_added
    UNION ALL
    SELECT type, year_added, 0, 0, count(*), sum(weight), 0
    FROM IDENTIFIER(:title_genres) GROUP BY type, year_added
    UNION ALL
    SELECT type, year_added, 0, 0, 0, 0D, count(*)
    FROM IDENTIFIER(:title_countries) GROUP BY type, year_added
)
SELECT
    type,
    year_added,
    sum(title_rows) AS title_rows,
    sum(duration_sum) AS duration_sum,
    sum(genre_rows) AS genre_rows,
    sum(genre_weight) AS genre_weight,
    sum(country_rows) AS country_rows
FROM parts
GROUP BY type, year_added
"""


def load(records: DataFrame, output: str, database: str | None = None) -> DataFrame:
    """Load `curated_titles`, `title_genres` and `title_countries` as tables partitioned by year.

    Returns control totals per type and year, queried from those tables.
    """
    spark = records.sparkSession

    def save_table(name: str, df: DataFrame) -> str:
        path = join_path(output, name)
        write_table(df, path, YEAR_PARTITION_COLUMNS)
        return register_table(
            spark,
            name,
            path,
            df.schema,
            database=database,
            partition_by=YEAR_PARTITION_COLUMNS,
        )

    titles_table = save_table(
        "curated_titles", warehouse.curated_titles(clean_text(records))
    )
    bridge_dfs = {
        "title_genres": warehouse.title_genres(spark.table(titles_table)),
        "title_countries": warehouse.title_countries(spark.table(titles_table)),
    }
    return spark.sql(
        CONTROL_TOTALS_SQL,
        args={
            "curated_titles": titles_table,
            **run_concurrently(bridge_dfs, save_table),
        },
    )
