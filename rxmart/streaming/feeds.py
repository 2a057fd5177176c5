"""Streaming weekly totals that count re-delivered identical records once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.operators.windows import join_group_values
from rxmart.sources.sinks import new_child
from rxmart.streaming.sources import run_to_completion, table_stream, use_disk_backed_state


def distinct_records(stream: DataFrame) -> DataFrame:
    """Each record once. The state keeps two 64-bit hashes of a record instead of all its columns.

    The hashes pass over nulls, so both also cover which columns are null.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in stream.columns])
    marks = {"_mark": F.xxhash64(nulls, *stream.columns), "_second_mark": F.xxhash64(*reversed(stream.columns), nulls)}
    return stream.withColumns(marks).dropDuplicates(list(marks)).drop(*marks)


def _snapshot_sink(out: str):
    """Each complete-mode result is written to a new folder and then recorded in an append-only log.

    A replayed batch writes another folder with the same content; readers
    take the folder of the highest recorded batch, so nothing is overwritten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = new_child(out, f"batch{batch_id:012d}")
        batch.write.mode("errorifexists").parquet(folder)
        spark.createDataFrame([(batch_id, folder)], "batch bigint, path string").write.mode("append") \
            .parquet(f"{out}/_commits")
    return write


def latest_snapshot(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The snapshot of the highest committed batch, or of the highest below ``before`` (ties: any of its identical replays)."""
    commits = spark.read.parquet(f"{out}/_commits")
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    row = commits.orderBy(F.col("batch").desc(), F.col("path")).first()
    return spark.read.parquet(row.path)


def weekly_totals_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct records per (market, brand, sale week), maintained as the feed arrives.

    De-duplication state (a mark of every distinct record seen) and the aggregation
    state live in the checkpoint, so batch splits, arrival order and restarts
    do not change the totals.
    """
    use_disk_backed_state(spark)
    stream = table_stream(spark, source, max_files_per_trigger)
    totals = distinct_records(stream).groupBy("market_id", "brand_id", "sale_date") \
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trx").alias("trx"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out)) \
        .option("checkpointLocation", checkpoint)
    run_to_completion(writer)
    return latest_snapshot(spark, out)


def _closing_sink(out: str, allowed_days: int):
    """Snapshot sink that also appends each week's totals once, when the week closes.

    A week closes when the latest load seen so far is more than
    ``allowed_days`` after it: no record loaded later may count for it. The
    closed weeks of a batch that were not emitted before are appended with
    the batch id; a replayed batch may append them again, and readers keep
    the earliest emission per week.
    """
    snapshot = _snapshot_sink(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot(batch, batch_id)
        batch = latest_snapshot(spark, out, batch_id + 1)
        latest = batch.agg(F.max("_max_load")).first()[0]
        if latest is None:
            return
        closed = batch.where((F.date_add("sale_date", allowed_days) < F.lit(latest)) & (F.col("records") > 0))
        emitted = final_weeks(spark, out)
        if emitted is not None:
            closed = closed.join(emitted.select("market_id", "sale_date"), ["market_id", "sale_date"], "left_anti")
        closed.drop("_max_load").withColumn("batch", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(f"{out}/_final")
    return write


def final_weeks(spark: SparkSession, out: str) -> DataFrame | None:
    """Weeks emitted as final, each once (its earliest emission)."""
    try:
        log = spark.read.parquet(f"{out}/_final")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return log.groupBy("market_id", "sale_date").agg(F.min_by(F.struct("records", "trx", "dropped", "batch"),
                                                              F.col("batch")).alias("_f")).select(
        "market_id", "sale_date", "_f.*")


def late_cutoff_stream(spark: SparkSession, source: str, out: str, checkpoint: str, allowed_days: int,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly totals counting only records loaded within ``allowed_days`` of their sale week.

    Lateness is judged per record from its own dates, so the totals do not
    depend on arrival order; too-late distinct records are counted as
    dropped. Complete totals are kept as a snapshot, and each week is also
    emitted once to ``{out}/_final`` when it closes (see ``final_weeks``).
    """
    use_disk_backed_state(spark)
    stream = table_stream(spark, source, max_files_per_trigger)
    counted = F.datediff("load_date", "sale_date") <= allowed_days
    totals = distinct_records(stream).withColumn("_counted", counted) \
        .groupBy("market_id", "sale_date").agg(
            F.count_if(F.col("_counted")).alias("records"),
            F.sum(F.when(F.col("_counted"), F.col("trx"))).alias("trx"),
            F.count_if(~F.col("_counted")).alias("dropped"),
            F.max("load_date").alias("_max_load"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_closing_sink(out, allowed_days)) \
        .option("checkpointLocation", checkpoint)
    run_to_completion(writer)
    return latest_snapshot(spark, out).where(F.col("records") > 0).drop("_max_load")


def first_sales_stream(spark: SparkSession, table: str, customers: DataFrame, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per (customer_id, brand_id) with the first new-to-brand sale, kept up as the feed arrives.

    ``table`` is read as a stream by its catalog name. Only the distinct records of each pair's earliest date
    so far are kept, so the state grows with customers and brands, not with the feed. A batch starts from the
    state before it, so a replayed batch or a re-sent record changes nothing, and an earlier sale that
    arrives late corrects its row.
    """
    pair = ["customer_id", "brand_id"]
    save = _snapshot_sink(out)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("nbrx") > 0).join(customers, "customer_id", "left_semi")
        if batch_id:
            rows = rows.unionByName(latest_snapshot(batch.sparkSession, out, batch_id))
        first = join_group_values(rows.dropDuplicates(), pair, [F.min("sale_date").alias("_first")])
        save(first.where(F.col("sale_date") == F.col("_first")).select(*batch.columns), batch_id)

    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_to_completion(reader.table(table).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    sums = latest_snapshot(spark, out).groupBy(*pair, "sale_date", "territory_id").agg(F.sum("nbrx").alias("first_nbrx"))
    first = F.min(F.struct(F.col("sale_date").alias("first_sale_date"), "territory_id", "first_nbrx"))
    return sums.groupBy(*pair).agg(first.alias("_f")).select(*pair, "_f.*")
