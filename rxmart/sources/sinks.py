"""Writing outputs: whole replacement, partition replacement and sectioned reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.session import scratch_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write a new Parquet folder (Snappy), optionally partitioned.

    By default the folder must not exist yet: outputs never replace files the
    job did not write itself. Replacing published data is left to the
    publishing sinks below.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = True) -> str:
    """Replace only the partitions present in ``df``; all other partitions stay as they are.

    Uses dynamic partition overwrite, so a re-run of one cycle never touches
    other cycles. Rows are clustered by the partition columns first so that
    each task writes few files; a large partition is split over several tasks.
    Rows of one or a few partitions need no clustering (``cluster=False``), which saves a shuffle.
    """
    rows = df.hint("rebalance", *partition_by) if cluster else df
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
    return path


def new_child(path: str, name: str) -> str:
    """A new, unique folder name under ``path``."""
    return f"{path.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _partition_dir(path: str, names: list[str], values: tuple) -> str:
    return path + "".join(f"/{n}={quote(str(v), safe='')}" for n, v in zip(names, values))


def write_sections(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str],
                   expected: list[tuple]) -> str:
    """Store a report partitioned by section; sections without rows are written empty, never skipped.

    The expected section list comes from configuration and is small; only the
    per-section row counts of the written output come back to the driver.
    """
    write_parquet(df, path, partition_by)
    present = {tuple(r) for r in spark.read.schema(df.schema).parquet(path).select(*partition_by).distinct().collect()}
    data_schema = df.drop(*partition_by).schema
    for values in expected:
        if tuple(values) not in present:
            spark.createDataFrame([], data_schema).write.mode("errorifexists") \
                .parquet(_partition_dir(path, partition_by, values))
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write a stage to the shared checkpoint folder and read it back.

    Cuts lineage so that a lost executor re-reads the stage instead of
    recomputing the whole plan above it.
    """
    path = scratch_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table was created with or last moved to."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def beside(spark: SparkSession, table: str) -> str:
    """A new folder name next to a table's present folder, for the table's next rows."""
    parent, name = table_location(spark, table).rstrip("/").rsplit("/", 1)
    return new_child(parent, name.split("-v-")[0] + "-v")


def bound(df: DataFrame, table: StructType) -> DataFrame:
    """``df`` with its columns bound by name to a table's columns, in their order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table])


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace a table's rows with ``df`` in one write, keeping the table's schema.

    The rows go to a new folder beside the present one; only when all of them are written does the table's
    location move there. A failed write leaves the table as it was, and readers see the previous rows
    or the new ones. The previous files stay. For tables without partitions; ``add_partitions``
    replaces parts of others.
    """
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned")
    path = write_parquet(bound(df, spark.table(table).schema), beside(spark, table))
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows to an existing table, bound by column name to the table's order, then refresh it."""
    df.select(*spark.table(table).columns).write.insertInto(table)
    spark.catalog.refreshTable(table)


def partition_spec(keys: list[str], values: Iterable) -> str:
    text = lambda v: "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"`{k}` = {text(v)}" for k, v in zip(keys, values))


def point_partition(spark: SparkSession, table: str, spec: str, path: str) -> None:
    """Let a partition, new or existing, be read from ``path``."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}'")


def add_partitions(spark: SparkSession, df: DataFrame, table: str, stands_for: Iterable[tuple] = ()) -> None:
    """Add whole partitions to an existing partitioned table, columns bound by name; those present already are replaced.

    Each call writes a new folder beside the table. Once it is complete, the catalog is told to read every partition
    in it from there. So a repeated write leaves no second copy of its rows, a failed one changes nothing, and
    the table's other partitions stay, whatever overwrite mode the session has. ``stands_for`` lists partitions
    that the write covers even if it has no rows for them; those become empty. Replaced files stay on disk.
    """
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    schema = spark.table(table).schema
    folder = write_parquet(bound(df, schema).hint("rebalance", *keys), beside(spark, table), keys)
    files = spark.read.schema(schema).parquet(folder).groupBy(*keys).agg(F.min("_metadata.file_path").alias("file")).collect()
    for row in files:  # one row a partition
        point_partition(spark, table, partition_spec(keys, row[:-1]), unquote(row.file.rsplit("/", 1)[0]))
    empty = {tuple(v) for v in stands_for} - {tuple(row[:-1]) for row in files}
    if empty:
        path = write_parquet(spark.createDataFrame([], schema).drop(*keys), f"{folder}-empty")
        for values in empty:
            point_partition(spark, table, partition_spec(keys, values), path)
    spark.catalog.refreshTable(table)


def create_external_table(spark: SparkSession, df: DataFrame, table: str, path: str,
                          partition_by: list[str] | None = None) -> None:
    """Create a new Parquet table at an explicit, new location from ``df``."""
    writer = df.write.format("parquet").option("path", path).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def truncate_table(spark: SparkSession, table: str) -> None:
    """Empty a table, partitioned or not, and keep its schema. Its previous files stay on disk."""
    schema = spark.table(table).schema
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if keys:
        present = spark.table(table).select(*keys).distinct().collect()
        add_partitions(spark, spark.createDataFrame([], schema), table, stands_for=map(tuple, present))
    else:
        replace_table(spark, spark.createDataFrame([], schema), table)
