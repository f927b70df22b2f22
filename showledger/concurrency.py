"""Run independent Spark actions concurrently so that none waits on another's straggler tasks."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

Result = TypeVar("Result")


def run_concurrently(
    dataframes: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Call `action(name, df)` concurrently for each DataFrame and return the results by name.

    Exceptions are raised only after all actions finish. Threads inherit job groups and tags.
    """
    with ThreadPoolExecutor(max(len(dataframes), 1)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(action), name, df
            )
            for name, df in dataframes.items()
        }
    return {name: future.result() for name, future in futures.items()}
