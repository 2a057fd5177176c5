"""Prescriber dimension maintenance: type 1 and type 2 merges of the change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.context import DEFAULT_RUN, RunContext
from rxmart.operators import scd
from rxmart.session import scratch_path
from rxmart.sources.hashed import HashedTable
from rxmart.sources.sinks import write_parquet
from rxmart.sources.tables import Tables

KEY = "customer_id"
CHANGE_ORDER = ["updated_at", "change_id"]


def shared_columns(t: Tables) -> list[str]:
    """Columns the dimension and the change records have in common, in dimension order."""
    updates = set(t.prescriber_updates.columns)
    return [c for c in t.prescribers.columns if c in updates]


def tracked_columns(t: Tables) -> list[str]:
    return [c for c in shared_columns(t) if c not in (KEY, "updated_at")]


def latest_changes(t: Tables) -> DataFrame:
    return scd.latest_per_key(t.prescriber_updates, KEY, CHANGE_ORDER)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write to a new table location and read the stored table back."""
    path = write_parquet(df, scratch_path(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def prescriber_scd1_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored prescriber dimension overwritten by each customer's latest change, in the files of changed customers alone."""
    t = Tables(spark, root)
    cols = shared_columns(t)
    table = HashedTable(spark, scratch_path(spark, "prescribers_scd1"), [KEY], t.prescribers.select(*cols).schema)
    table.create(t.prescribers.select(*cols))
    table.merge(latest_changes(t).select(*cols), lambda stored, changes: scd.scd1_merge(stored, changes, KEY, cols))
    return table.read()


def prescriber_scd2_initial(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """First versioned load from the unversioned dimension and one delta."""
    t = Tables(spark, root)
    cols = [c for c in shared_columns(t) if c != "updated_at"]
    hist = scd.scd2_initial(t.prescribers, latest_changes(t), KEY, cols, run.as_of, run.open_end)
    return _store(spark, hist, "prescribers_scd2_initial")


def prescriber_scd2_merge(spark: SparkSession, root: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Versioned merge of the latest changes into the stored prescriber history, in the files of changed customers alone."""
    t = Tables(spark, root)
    cols = [c for c in shared_columns(t) if c != "updated_at"]
    history = scd.as_history(t.prescribers, cols, "updated_at", run.open_end)
    table = HashedTable(spark, scratch_path(spark, "prescribers_scd2"), [KEY], history.schema)
    table.create(history)
    table.merge(latest_changes(t), lambda stored, changes: scd.scd2_merge(stored, changes, KEY, tracked_columns(t), run.as_of, run.open_end))
    return table.read()


_COLS = "customer_id, customer_name, customer_class, specialty_code, specialty_name, parent_id, status, city, state, opted_out"
_TRACKED = [c for c in _COLS.split(", ") if c != "customer_id"]
_DELTA = """
delta AS (
  SELECT * FROM prescriber_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)"""

PRESCRIBER_SCD1_MERGE_SQL = f"""WITH {_DELTA}
SELECT {_COLS}, updated_at FROM delta
UNION ALL
SELECT {_COLS}, updated_at FROM prescribers p WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = p.customer_id)"""

PRESCRIBER_SCD2_INITIAL_SQL = f"""WITH {_DELTA}
SELECT {_COLS}, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS start_ts,
       CASE WHEN EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = p.customer_id)
            THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE TIMESTAMPTZ '9999-12-31 00:00:00+00' END AS end_ts,
       NOT EXISTS (SELECT 1 FROM delta d WHERE d.customer_id = p.customer_id) AS is_active
FROM prescribers p
UNION ALL
SELECT {_COLS}, TIMESTAMPTZ '2027-01-01 00:00:00+00', TIMESTAMPTZ '9999-12-31 00:00:00+00', true FROM delta"""

_SAME = " AND ".join(f"d.{c} IS NOT DISTINCT FROM p.{c}" for c in _TRACKED)

PRESCRIBER_SCD2_MERGE_SQL = f"""WITH {_DELTA},
cmp AS (
  SELECT p.customer_id, d.customer_id IS NOT NULL AND NOT ({_SAME}) AS changed
  FROM prescribers p LEFT JOIN delta d ON d.customer_id = p.customer_id
)
SELECT {", ".join(f"p.{c}" for c in _COLS.split(", "))}, p.updated_at AS start_ts,
       CASE WHEN c.changed THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE TIMESTAMPTZ '9999-12-31 00:00:00+00' END AS end_ts,
       NOT c.changed AS is_active
FROM prescribers p JOIN cmp c ON c.customer_id = p.customer_id
UNION ALL
SELECT {", ".join(f"d.{c}" for c in _COLS.split(", "))}, TIMESTAMPTZ '2027-01-01 00:00:00+00',
       TIMESTAMPTZ '9999-12-31 00:00:00+00', true
FROM delta d LEFT JOIN prescribers p ON p.customer_id = d.customer_id
WHERE p.customer_id IS NULL OR NOT ({_SAME})"""
