"""Reading load-partitioned lake paths: merged schemas, external tables, pending loads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_merged(spark: SparkSession, path: str, partition_col: str = "load_id") -> DataFrame:
    """All loads under ``path`` as one table with the union of their columns.

    The merged schema comes from the Parquet footers; the partition column is
    then declared as text so load stamps keep their digits and length.
    Columns a load lacks read as NULL for its rows.
    """
    inferred = spark.read.option("mergeSchema", True).parquet(path).schema
    fields = [f for f in inferred.fields if f.name != partition_col]
    schema = T.StructType(fields + [T.StructField(partition_col, T.StringType())])
    return spark.read.schema(schema).option("mergeSchema", True).parquet(path)


def register_partitioned_table(spark: SparkSession, name: str, path: str,
                               data_schema: T.StructType,
                               partition_col: str = "load_id") -> None:
    """Expose a partitioned lake path as an external catalog table (partition as text)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_schema.fields
                     if f.name != partition_col)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}, `{partition_col}` string) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    discover_partitions(spark, name)


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders added since the table was created."""
    spark.catalog.recoverPartitions(name)


def rows_per_partition(spark: SparkSession, name: str, partition_col: str = "load_id") -> DataFrame:
    return spark.table(name).groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))


@contextmanager
def listed_together(spark: SparkSession) -> Iterator[None]:
    """Paths read inside have their many folders listed by a few tasks per core, not one each."""
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(tasks, before)


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if there is no such path; any other
    failure goes on."""
    try:
        with listed_together(spark):
            return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
