"""A Parquet table that can be replaced while it is being read."""

from pyspark.sql import DataFrame, SparkSession

from showledger.sources.folders import join_path, list_matching_names, touch
from showledger.sources.tables import write_table

_NUM_SLOTS = 3
_MARKER_PREFIX = "_VERSION_"


class SnapshotTable:
    """A table whose versions rotate through three subfolders; readers see the latest commit.

    A version is committed once its marker file exists, so a failure at any point leaves either the
    old or the new version readable. Concurrent writers are not supported. A DataFrame that reads a
    version stays valid while the next two versions are published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        markers = list_matching_names(
            self._spark, self._path, f"slot-*/{_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_MARKER_PREFIX)) for name in markers), default=0
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"Nothing has been published in {self._path}")
        return self._spark.read.parquet(self._slot(version))

    def publish(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the next version and read it back. `df` may read the current version."""
        version = self.version() + 1
        stored_df = write_table(df, self._slot(version))
        touch(self._spark, join_path(self._slot(version), f"{_MARKER_PREFIX}{version}"))
        return stored_df

    def _slot(self, version: int) -> str:
        return join_path(self._path, f"slot-{version % _NUM_SLOTS}")
