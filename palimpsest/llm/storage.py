"""Files and tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from palimpsest.session import fresh_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files under the shared folder."""
    path = fresh_dir(spark, "llm", name)
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner, recursive=True)
    return path


def write_new(folder: str, suffix: str, blocks) -> str:
    """Write ``blocks`` (bytes) to a file of a name not used before; its path.

    A task that is retried writes another file.  Only the paths that
    successful tasks return are ever read.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_output_stream(inner, compression=None) as out:
        for block in blocks:
            out.write(block)
    return path


def open_file(path: str):
    """The file at ``path`` for reading, with seek."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back."""
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
