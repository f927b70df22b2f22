"""Scratch storage that survives executor loss.

Data is stored in the shared folder set by `spark.checkpoint.dir`. Only local sessions may omit
that setting; they fall back to a temporary folder that is deleted when the process exits.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.text import literal
from showledger.sources.folders import ManagedFolder, qualify_path, join_path


@dataclass
class _ScratchState:
    """The scratch folder and databases created by one Spark application."""

    folder: ManagedFolder
    databases: list[str] = field(default_factory=list)


_scratch_states: dict[tuple[str, str], _ScratchState] = {}
_lock = threading.Lock()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty folder accessible to all executors."""
    return ManagedFolder(
        spark,
        _get_scratch_state(spark).folder.path,
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database to avoid table name collisions and return its name."""
    name = f"showledger_scratch_{uuid.uuid4().hex[:12]}"
    location = qualify_path(
        spark, join_path(_get_scratch_state(spark).folder.path, name)
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION {literal(location)}")
    _get_scratch_state(spark).databases.append(name)
    return name


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folders and databases, invalidating DataFrames that read them."""
    with _lock:
        app_keys = [
            key for key in _scratch_states if key[0] == spark.sparkContext.applicationId
        ]
        states = [_scratch_states.pop(key) for key in app_keys]
    for state in states:
        for name in state.databases:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        state.folder.remove()


def checkpoint_to_scratch(
    df: DataFrame, folder: ManagedFolder | None = None
) -> DataFrame:
    """Truncate the lineage of `df` by writing it to scratch as Parquet and reading it back."""
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "stage")).path
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `df` to scratch for use in a `with` block and delete the files on exit."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    try:
        yield checkpoint_to_scratch(df, folder)
    finally:
        folder.remove()


def _get_scratch_state(spark: SparkSession) -> _ScratchState:
    shared_folder = _get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_folder
    with _lock:
        if key not in _scratch_states:
            _scratch_states[key] = _ScratchState(
                ManagedFolder(spark, shared_folder, f"showledger-{uuid.uuid4().hex}")
            )
        return _scratch_states[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return _create_temp_folder()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


@cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="showledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
