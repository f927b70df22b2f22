"""Store the latest version of each key in Parquet, at a cost proportional to the change size.

Spark's state store is unsuitable here: it keeps rows on the heap by default, and a streaming
aggregation cannot report which row a new version superseded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from showledger.operators.dedup import get_latest_row_per_key
from showledger.operators.joins import flag_matching_keys, semi_join
from showledger.sources.folders import join_path, list_matching_names, touch
from showledger.sources.scratch import staged
from showledger.sources.tables import write_table

STEPS_PER_CYCLE = 64

# Up to this many keys go into an IN filter, so Parquet pushdown can skip the rest of the base.
_MAX_FILTER_KEYS = 200
_MARKER_PREFIX = "_STEP_"


@dataclass(frozen=True)
class VersionLog:
    """A base table sorted by `key`, plus a small delta for each subsequent step.

    A delta holds only rows with a newer `version` than the stored one. After each cycle of steps,
    the deltas are compacted into a new base. Cycles alternate between two subfolders, so a step
    never overwrites its input: it can be replayed, and a failure leaves the last committed step
    readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: str
    version: Sequence[str]
    steps_per_cycle: int = STEPS_PER_CYCLE

    def steps(self) -> int:
        """Return the number of committed steps, which is also the next step number."""
        markers = list_matching_names(self.spark, self.path, f"*/*/{_MARKER_PREFIX}*")
        return max(
            (int(name.removeprefix(_MARKER_PREFIX)) + 1 for name in markers), default=0
        )

    def current(self) -> DataFrame:
        """Return the latest row per key as of the last committed step."""
        if not (num_steps := self.steps()):
            raise FileNotFoundError(f"Nothing has been recorded in {self.path}")
        return self._after(num_steps - 1)

    def record(self, df: DataFrame, step: int) -> DataFrame:
        """Upsert `df` as one step. Return the superseded (`sign` -1) and added (`sign` 1) rows."""
        cycle, offset = divmod(step, self.steps_per_cycle)
        if step == 0:
            base_df = self._write_base(self._newest(df), cycle)
            touch(
                self.spark,
                join_path(self._folder(cycle, "base"), f"{_MARKER_PREFIX}{step}"),
            )
            return base_df.withColumn("sign", lit(1))
        if offset == 0:
            self._write_base(self._after(step - 1), cycle)

        *prior_delta_paths, delta_path = self._deltas(step)
        stored_df = self.spark.read.schema(df.schema).parquet(
            self._folder(cycle, "base"), *prior_delta_paths
        )
        with staged(self._newest(df)) as incoming_df:
            previous_df = self._newest(self.rows_for(stored_df, incoming_df))
            previous_df = previous_df.select(
                self.key, struct(*df.columns).alias("displaced")
            )
            old_version = struct(
                *[col("displaced")[name].alias(name) for name in self.version]
            )
            is_newer = isnull("displaced") | (struct(*self.version) > old_version)
            delta_df = write_table(
                incoming_df.join(previous_df, self.key, "left").filter(is_newer),
                delta_path,
            )
        touch(self.spark, join_path(delta_path, f"{_MARKER_PREFIX}{step}"))
        superseded_df = delta_df.filter("displaced IS NOT NULL").selectExpr(
            "displaced.*", "-1 AS sign"
        )
        return superseded_df.union(delta_df.select(*df.columns, lit(1)))

    def rows_for(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return stored rows matching the incoming keys. Small key sets skip most of the base."""
        keys = [
            row[0]
            for row in incoming_df.select(self.key)
            .limit(_MAX_FILTER_KEYS + 1)
            .collect()
        ]
        if len(keys) <= _MAX_FILTER_KEYS:
            return stored_df.filter(col(self.key).isin(keys))
        return semi_join(stored_df, incoming_df, self.key)

    def _after(self, step: int) -> DataFrame:
        base_df = self.spark.read.parquet(
            self._folder(step // self.steps_per_cycle, "base")
        )
        if step == 0:
            return base_df
        deltas_df = self.spark.read.schema(base_df.schema).parquet(*self._deltas(step))
        unchanged_df = flag_matching_keys(
            base_df, deltas_df, self.key, "_changed"
        ).filter("NOT _changed")
        return unchanged_df.drop("_changed").union(self._newest(deltas_df))

    def _write_base(self, df: DataFrame, cycle: int) -> DataFrame:
        return write_table(df.orderBy(self.key), self._folder(cycle, "base"))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_row_per_key(df, self.key, self.version)

    def _deltas(self, step: int) -> list[str]:
        """Return the cycle's delta paths up to and including `step`. Step 0 has no delta."""
        cycle, offset = divmod(step, self.steps_per_cycle)
        return [
            self._folder(cycle, f"delta-{n}")
            for n in range(0 if cycle else 1, offset + 1)
        ]

    def _folder(self, cycle: int, name: str) -> str:
        return join_path(self.path, str(cycle % 2), name)
