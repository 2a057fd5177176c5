"""Table access by name under a root folder or catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType


class MissingColumns(ValueError):
    """Raised when an input lacks a required column or has it with another type."""


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


# Fixed lookup tables: configuration and dimensions whose size does not
# grow with the facts, which a session may cache.
REFERENCE_TABLES = frozenset({"rule_config", "time_buckets", "brand_factors", "brand_families", "geo_closure"})


class Tables:
    """Lazy access to the input tables of a run.

    ``Tables(spark, root)["rx_weekly"]`` reads ``{root}/rx_weekly.parquet``.
    A root of ``catalog:`` reads catalog tables or session views instead, so
    the same jobs run against a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, cache_reference: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cache_reference = cache_reference

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if self.root.startswith("catalog:"):
            df = self.spark.table(name)
        else:
            df = read_parquet(self.spark, self.path(name))
        if self.cache_reference and name in REFERENCE_TABLES:
            df = df.cache()
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def register_table(spark: SparkSession, path: str, name: str) -> str:
    """Give a stored Parquet table a new catalog name, so that batch and streaming jobs can read it by that name.

    No rows are copied. A table that is a single file is registered as its folder with a file-name
    filter, because streams watch folders.
    """
    schema = read_parquet(spark, path).schema
    folder, file = path.rstrip("/").rsplit("/", 1)
    single = [f.rstrip("/").rsplit("/", 1)[-1] for f in read_parquet(spark, path).inputFiles()] == [file]
    options = {"path": folder, "pathGlobFilter": file} if single else {"path": path}
    spark.catalog.createTable(name, source="parquet", schema=schema, **options)
    return name


def require_columns(df: DataFrame, required: dict[str, DataType | None], what: str = "input") -> DataFrame:
    """Check names and types from the schema alone, before any row is read."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in fields:
            problems.append(f"missing {name}")
        elif dtype is not None and fields[name] != dtype:
            problems.append(f"{name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise MissingColumns(f"{what}: " + "; ".join(problems))
    return df


def scan_cycle(df: DataFrame, cycle_id: str, column: str = "cycle_id") -> DataFrame:
    """One batch cycle of a published fact; prunes partitions when partitioned by cycle."""
    from pyspark.sql import functions as F
    return df.where(F.col(column) == F.lit(cycle_id))
