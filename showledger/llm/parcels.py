"""Pack records of a few bytes into shared rows, since Spark's per-row overhead would dominate.

Each packed row holds its records' partition keys and one binary value per field.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from showledger.llm.arrays import run_offsets
from showledger.llm.texts import TextBuffer, binary_array


def pack(
    keys: Mapping[str, np.ndarray | int], fields: Mapping[str, np.ndarray | TextBuffer]
) -> pa.Table:
    """Pack each run of consecutive records with the same keys into one row."""
    key_columns = dict(zip(keys, np.broadcast_arrays(*keys.values())))
    offsets = run_offsets(*key_columns.values())
    packed = {
        name: column[offsets[:-1]].astype(np.int64)
        for name, column in key_columns.items()
    }
    for name, field in fields.items():
        if isinstance(field, TextBuffer):
            packed[name] = binary_array(field.data, field.offsets[offsets])
        else:
            packed[name] = binary_array(field, offsets)
    return pa.table(packed)


def unpack(packed: pa.Table, **dtypes: DTypeLike) -> dict[str, np.ndarray]:
    """Unpack the named fields and the key columns into arrays with one element per record."""
    records = {
        name: TextBuffer.of(packed[name]).data.view(dtype)
        for name, dtype in dtypes.items()
    }
    name, values = next(iter(records.items()))
    counts = pc.binary_length(packed[name]).to_numpy() // values.itemsize
    key_names = [
        field.name for field in packed.schema if pa.types.is_integer(field.type)
    ]
    return records | {
        name: np.repeat(packed[name].to_numpy(), counts) for name in key_names
    }


@dataclass(frozen=True)
class CompressedTable:
    """A table shipped to tasks. Executors compress and read it; the driver only forwards it."""

    schema: pa.Schema
    parts: list[bytes]

    @staticmethod
    def of(df: DataFrame) -> "CompressedTable":
        """Compress a DataFrame and collect it to the driver. The caller must check its size."""
        collected = df.mapInArrow(_compress, "part binary").collect()
        return CompressedTable(
            to_arrow_schema(df.schema), [row.part for row in collected]
        )

    def read(self) -> pa.Table:
        """Decompress all rows into one Arrow table."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(part, options=options).read_all() for part in self.parts
        ]
        return pa.concat_tables(tables or [self.schema.empty_table()])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})
