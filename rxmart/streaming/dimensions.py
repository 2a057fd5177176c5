"""Customer dimension maintained from streamed change records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.operators.scd import latest_per_key, same_values, utc_ts
from rxmart.operators.windows import distributed_row_number
from rxmart.sources.hashed import HashedTable
from rxmart.sources.sinks import new_child
from rxmart.streaming.sources import run_to_completion, table_stream

APPLIED = ["_applied_at", "_applied_change"]


def upsert_latest(current: DataFrame, changes: DataFrame, key: str, columns: list[str], order: list[str]
                  ) -> DataFrame:
    """Replace a key's row when the batch's latest change is later than the change applied last.

    Rows never changed (the starting rows) carry no applied change and are
    always replaced by their first change.
    """
    win = latest_per_key(changes, key, order).select(
        *columns, *[F.col(o).alias(f"_new_{o}") for o in order])
    cur = current.alias("c")
    new = win.alias("n")
    joined = cur.join(new, key, "full")
    newer = F.col("n._new_" + order[0]).isNotNull() & (
        F.col("c._applied_at").isNull()
        | (F.struct(*[F.col(f"n._new_{o}") for o in order]) > F.struct(*[F.col(f"c.{a}") for a in APPLIED])))
    take = F.coalesce(newer, F.lit(False))
    return joined.select(
        *[F.when(take, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c) if c != key else F.col(key)
          for c in columns],
        *[F.when(take, F.col(f"n._new_{o}")).otherwise(F.col(f"c.{a}")).alias(a) for o, a in zip(order, APPLIED)])


def change_stream_upsert(spark: SparkSession, base: DataFrame, changes_path: str, target: str, checkpoint: str,
                         key: str, order: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed change records to a dimension, one upsert per micro-batch; return the final table.

    A micro-batch rewrites only the buckets of the keys it changes. If it is replayed, it starts from the version before
    its own.
    """
    columns = base.columns
    start = base.select(*columns, *[F.lit(None).cast(t).alias(a) for a, t in
                                    zip(APPLIED, [base.schema[order[0]].dataType.simpleString(), "bigint"])])
    table = HashedTable(spark, target, [key], start.schema)
    if table.version_before() is None:
        table.create(start, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda current, changes: upsert_latest(current, changes, key, columns, order), batch_id)

    stream = table_stream(spark, changes_path, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return table.read().select(*columns)


def append_change_log(spark: SparkSession, changes_path: str, log: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Land streamed change records in a log partitioned by batch; replays rewrite their own batch."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_child(log, f"batch{batch_id:012d}"))

    stream = table_stream(spark, changes_path, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    # A replayed batch lands again in a new folder; identical records collapse here.
    return spark.read.parquet(f"{log}/*").dropDuplicates()


def history_from_changes(base: DataFrame, changes: DataFrame, key: str, tracked: list[str], ts: str, seq: str,
                         open_end: dt.datetime) -> DataFrame:
    """One version per effective change, whatever order the changes arrived in.

    Each base row opens a version at its own time; changes not later than
    the base row are stale. Per key, events are ordered by (time, sequence);
    an event equal to the one before it changes nothing; every other event
    closes the open version and opens a new one.

    Events are numbered per key with range-sliced row numbers and compared
    with their predecessor (and versions with their successor) by joins on
    (key, position), so a key with a very long change history is never held
    by one task.
    """
    base_ts = base.select(key, F.col(ts).alias("_base_ts"))
    fresh = changes.join(base_ts, key, "left").where(F.col("_base_ts").isNull() | (F.col(ts) > F.col("_base_ts")))
    events = base.select(key, *tracked, ts, F.lit(None).cast("bigint").alias(seq)) \
        .unionByName(fresh.select(key, *tracked, ts, seq))
    order = [F.col(ts).asc(), F.col(seq).asc_nulls_first()]
    numbered = distributed_row_number(events, [key], order, "_pos")
    before = numbered.select(F.col(key).alias("_pk"), (F.col("_pos") + 1).alias("_pp"),
                             *[F.col(c).alias(f"_p_{c}") for c in tracked])
    compared = numbered.join(before, (F.col(key) == F.col("_pk")) & (F.col("_pos") == F.col("_pp")), "left")
    effective = compared.where(F.col("_pk").isNull() | ~same_values(tracked, left="", right="_p_")) \
        .select(key, *tracked, ts, seq)
    versions = distributed_row_number(effective, [key], order, "_v")
    after = versions.select(F.col(key).alias("_nk"), (F.col("_v") - 1).alias("_nv"), F.col(ts).alias("_next"))
    linked = versions.join(after, (F.col(key) == F.col("_nk")) & (F.col("_v") == F.col("_nv")), "left")
    return linked.select(key, *tracked, F.col(ts).alias("start_ts"),
                         F.coalesce(F.col("_next"), utc_ts(open_end)).alias("end_ts"),
                         F.col("_next").isNull().alias("is_active"), seq)
