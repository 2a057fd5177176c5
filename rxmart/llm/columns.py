"""Shared helpers: Arrow text buffers as numpy arrays, stored intermediate tables, files in shared folders."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxmart.session import scratch_path

MOST_TASKS = 50_000  # of one stage; more work than that makes its tasks longer


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read again.

    Later steps then start from files every executor can read, so neither a lost executor nor a
    second use repeats the work before this point.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of rows made on the driver.

    Sent as an Arrow table. A list of tuples would start Python processes on every executor, which stay and hold memory.
    """
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table([pa.array([row[i] for row in rows]) for i in range(len(names))], names), schema)


def dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Few small rows that each stand for much work, dealt over ``tasks`` tasks.

    The number is explicit because adaptive planning, which sees only the rows' size, would put all into one task.
    """
    return rows.repartition(min(max(tasks, 1), MOST_TASKS), *keys)


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary column, back to back, and the offsets between rows. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64) if len(ends) else np.zeros(1, np.int64)
    first, last = int(ends[0]), int(ends[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if data is not None and last > first else np.zeros(0, np.uint8)
    return raw, ends - first


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder given by any URI that Spark and Arrow both know."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_file(folder: str, name: str, parts) -> str:
    """Write byte strings to a new file and return its path.

    The file appears under its final name only when complete. Each attempt of a task has a name of
    its own, so repeated and speculative attempts never disturb each other; readers only follow
    the names in the task's committed output.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    final = f"{name}-{uuid.uuid4().hex[:12]}"
    with store.open_output_stream(f"{path}/.{final}.part") as out:
        for part in parts:
            out.write(part)
    store.move(f"{path}/.{final}.part", f"{path}/{final}")
    return f"{folder.rstrip('/')}/{final}"
