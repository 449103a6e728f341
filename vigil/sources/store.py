"""Stored case tables: Parquet folders below a shared store, and JDBC databases.

The store lives in the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system or object store), so written tables survive the loss
of any executor. Each job run writes into its own fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TABLE_NAMES = ("patients", "drugs", "reactions", "badcases")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables and checkpoints")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/vigil/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it has no directory yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/vigil/rdd-checkpoints")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet; ``dynamic`` replaces only the partitions present in ``df``."""
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` computed once: written below the shared store and read back.

    Cuts the lineage like a checkpoint, but runs the plan only once. Later steps read
    the files, so neither a lost executor nor a second use computes anything again.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_tables(tables: dict, folder: str, mode: str = "overwrite", partition_by=None, dynamic: bool = False) -> None:
    """Write each named table to ``<folder>/<name>``."""
    for name, df in tables.items():
        write_parquet(df, f"{folder}/{name}", mode, partition_by, dynamic)


def write_bucketed(tables: dict, folder: str, key: str, buckets: int = 8, dealt: bool = False) -> dict:
    """Store each table below ``folder`` in ``buckets`` files by ``key``, and return the stored tables.

    They are registered in the session's catalog, which remembers the buckets: joins and counts by ``key`` read matching
    files together and move no rows. Choose ``buckets`` so that one of them fits a task; all rows of one key share a bucket.
    ``dealt`` says that the rows already lie in so many partitions by ``key``.
    """
    stored_tables, run = {}, uuid.uuid4().hex[:12]
    for name, df in tables.items():
        rows = df if dealt else df.repartition(buckets, key)
        writer = rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder}/{name}")
        writer.saveAsTable(f"{name}_{run}")
        stored_tables[name] = df.sparkSession.table(f"{name}_{run}")
    return stored_tables


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")


def stored_counts(spark: SparkSession, folder: str, names=TABLE_NAMES) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, read back from storage."""
    parts = [
        read_stored(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --- JDBC ------------------------------------------------------------------


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Columns a relational table can hold: lists, maps and structs become JSON text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


#: Names that columns take in a database, where they are spelled with a hyphen.
JDBC_NAMES = {"drug_key": "drug-key", "reaction_key": "reaction-key"}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict, batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write one table through JDBC (one connection per partition, batched inserts) under its ``JDBC_NAMES``."""
    writer = jdbc_ready(df).withColumnsRenamed(JDBC_NAMES).write.mode(mode).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, predicates: list | None = None) -> DataFrame:
    """Read a table through JDBC; ``predicates`` split the read into parallel tasks."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_counts(spark: SparkSession, url: str, properties: dict, names=TABLE_NAMES) -> DataFrame:
    """``(table_name, row_count)`` read back from the database."""
    parts = [
        read_jdbc(spark, url, n, properties).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def embedded_derby_url(name: str | None = None) -> str:
    """URL of an in-memory Derby database inside this JVM (local mode; no server)."""
    return f"jdbc:derby:memory:{name or 'vigil_' + uuid.uuid4().hex[:12]};create=true"


DERBY_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
