"""The lake: master tables partitioned by wiki, dump and subset.

A write replaces the partitions that it covers and leaves all others as
they are.  The new rows are written beside the old ones first and take their
place when all tasks have succeeded, so readers go on with the old rows and
a run that fails changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from palimpsest.session import work_dir

# Spark's Avro data source, addressed by class name: the short name
# "avro" is only registered when the module is added as a package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = {"parquet": "parquet", "avro": AVRO}
LEVELS = ("wiki", "dump", "subset")


def lake_path(spark: SparkSession, table: str, lake_dir: str | None = None) -> str:
    root = lake_dir.rstrip("/") if lake_dir else work_dir(spark, "lake")
    return f"{root}/{table}"


def _levels(df: DataFrame) -> list[str]:
    return [c for c in LEVELS if c in df.columns]


def _writer(df: DataFrame, fmt: str, avro_schema: str | None):
    writer = df.write.mode("overwrite").format(FORMATS[fmt])
    return writer.option("avroSchema", avro_schema) if avro_schema and fmt == "avro" else writer


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", max_records: int | None = None,
                      avro_schema: str | None = None) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds.

    With ``avro_schema`` a null in a field that the schema requires fails
    the write.
    """
    writer = (_writer(df, fmt, avro_schema)
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(*_levels(df)))
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.save(path)


def _folder(value: str | None) -> str:
    """A partition value as Spark writes it in a folder's name."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda m: f"%{ord(m[0]):02X}", value)


def _places(rows) -> set[tuple]:
    """Partition values as they are read back: an empty string is null."""
    return {tuple(v or None for v in r) for r in rows}


def write_and_read(df: DataFrame, path: str, source: DataFrame, fmt: str = "parquet",
                   max_records: int | None = None, avro_schema: str | None = None) -> DataFrame:
    """Write ``df`` for every partition of ``source`` and return what is stored for them.

    ``source`` has the partition columns of the rows that were read (few
    distinct values).  Partitions for which ``df`` has no rows are emptied once
    the new rows are in place, so nothing of an earlier run stays.  The table
    is read back with the written schema, so a dump such as ``20260201`` stays
    a string.
    """
    levels = _levels(df)
    covered = _places(source.select(*levels).distinct().collect())
    filled = Observation()
    write_partitioned(df.observe(filled, F.collect_set(F.struct(*levels)).alias("places")),
                      path, fmt, max_records, avro_schema)
    none = df.sparkSession.createDataFrame([], df.drop(*levels).schema)
    for place in covered - _places(filled.get.get("places") or []):
        folder = "/".join(f"{c}={_folder(v)}" for c, v in zip(levels, place))
        _writer(none, fmt, avro_schema).save(f"{path}/{folder}")
    stored = df.sparkSession.read.schema(df.schema).format(FORMATS[fmt]).load(path)
    keep = F.lit(False)
    for place in covered:
        same = F.lit(True)
        for c, v in zip(levels, place):
            same = same & F.col(c).eqNullSafe(F.lit(v))
        keep = keep | same
    return stored.where(keep)
