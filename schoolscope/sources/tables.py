"""Table scans and catalog sinks.

Input tables are Parquet, one ``<name>.parquet`` per table under a root
folder.  Outputs go to catalog tables in the ``raw``, ``staging``, ``dim``,
``fact`` and ``analytics`` namespaces, so their location is whatever the
cluster's warehouse setting says.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Column metadata that tells in the files themselves how many buckets they form.
_BUCKETS = "buckets"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of the folder; ``columns`` prunes the scan."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def _default_location(spark: SparkSession, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    db, _, table = name.rpartition(".")
    return f"{warehouse}/{db}.db/{table}" if db else f"{warehouse}/{table}"


def adopt_table(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    """Register a table whose files an earlier session left in the warehouse.

    A session catalog forgets its tables when the session ends, while their
    folders stay; registering the folder again lets a later run (or a
    restarted stream) append to or replace the same table.
    """
    if "." in name:
        ensure_namespace(spark, name.split(".")[0])
    if spark.catalog.tableExists(name):
        return
    location = _default_location(spark, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.listStatus(path):
        found = spark.read.parquet(location)
        key = next((f for f in found.schema.fields if _BUCKETS in f.metadata), None)
        if key:
            spark.sql(f"CREATE TABLE {name} ({found._jdf.schema().toDDL()}) USING parquet "
                      f"CLUSTERED BY ({key.name}) SORTED BY ({key.name}) INTO {key.metadata[_BUCKETS]} BUCKETS "
                      f"LOCATION '{location}'")
            return
        spark.catalog.createTable(name, path=location, source="parquet")
        if partitioned:
            spark.catalog.recoverPartitions(name)


def append_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Append to a catalog table, creating it (and its namespace) when absent.

    ``partition_by`` lays the table out in folders per value (raw tables use
    the run id), so a query for one run reads only that run's files.
    """
    adopt_table(df.sparkSession, name, partitioned=bool(partition_by))
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table with ``df``; a rerun gives the same table."""
    spark = df.sparkSession
    adopt_table(spark, name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        columns = [f.name for f in spark.table(name).schema.fields]
        df.select(*columns).write.mode("overwrite").insertInto(name)
    else:
        df.write.mode("overwrite").format("parquet").saveAsTable(name)


def bucket_count(spark: SparkSession, name: str) -> int:
    """The number of buckets of a catalog table, 0 if it has none."""
    found = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    return int(found["data_type"]) if found else 0


def _by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """One task for each bucket, so that a write adds one file to each."""
    marked = F.col(key).alias(key, metadata={_BUCKETS: buckets})
    return df.repartition(buckets, key).select(*[marked if c == key else c for c in df.columns])


def overwrite_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Replace a catalog table with ``df``, bucketed and sorted by ``key``.

    Joins on the key then read the table where it lies instead of moving it.
    """
    spark = df.sparkSession
    ensure_namespace(spark, name.split(".")[0])
    adopt_table(spark, name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        # An adopted folder keeps its own layout.
        kept = bucket_count(spark, name)
        rows = df.select(*spark.table(name).columns)
        (_by_bucket(rows, key, kept) if kept else rows).write.mode("overwrite").insertInto(name)
    else:
        (_by_bucket(df, key, buckets).write.mode("overwrite").format("parquet")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def append_bucketed(df: DataFrame, name: str, key: str) -> None:
    """Append to an existing catalog table in the layout that it has."""
    rows, buckets = df.select(*df.sparkSession.table(name).columns), bucket_count(df.sparkSession, name)
    (_by_bucket(rows, key, buckets) if buckets else rows).write.insertInto(name)


def append_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Append rows to a session-scoped view, creating it when absent."""
    spark = df.sparkSession
    combined = spark.table(name).unionByName(df) if spark.catalog.tableExists(name) else df
    combined.createOrReplaceTempView(name)
    return combined


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
