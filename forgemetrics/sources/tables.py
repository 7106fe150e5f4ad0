"""Scans of stored tables with declared schemas, over Parquet or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgemetrics import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, path: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table in full with its declared schema.

    The footer schema is checked first (no data is read for that), so a
    missing or mistyped column fails the job instead of silently reading
    NULLs. Catalyst then prunes columns and pushes filters into the scan, and
    the file source splits it across tasks by ``spark.sql.files.maxPartitionBytes``.
    """
    declared = schema or schemas.TABLES[name]
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Scan ``<folder>/<name>.parquet`` for each name, with declared schemas."""
    return {n: scan_table(spark, f"{folder}/{n}.parquet", n) for n in names}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API pages with their declared schema."""
    return scan_table(spark, path, "api_pages", schemas.API_PAGES)


def scan_jdbc(spark: SparkSession, url: str, table: str, name: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    """Read a base table over JDBC, split into range partitions of a numeric key.

    Without ``partition_column`` the read is a single task, so large tables
    should always name their key and bounds. Columns are cast to the declared
    types; a missing column fails.
    """
    declared = schema or schemas.TABLES[name]
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in lower]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                      for f in declared.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with the DataFrame's rows."""
    df.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
