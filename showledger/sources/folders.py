"""File system operations that DataFrame readers and writers do not provide."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the names matching a glob in a folder, or an empty list if the folder is missing."""
    fs, pattern = _get_filesystem_and_path(spark, join_path(escape_glob(folder), glob))
    return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if `df` reads from `path`, since an overwrite would delete the input and then fail."""

    def normalize_uri(uri: str) -> str:
        return re.sub("/+", "/", uri) + "/"

    if exists(df.sparkSession, path):
        output_prefix = normalize_uri(qualify_path(df.sparkSession, path))
        if any(
            normalize_uri(unquote(file)).startswith(output_prefix)
            for file in df.inputFiles()
        ):
            raise ValueError(f"Cannot replace {path}, because the input lies there.")


class ManagedFolder:
    """A folder created by this run. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = join_path(parent, name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
