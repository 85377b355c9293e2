"""Type-2 slowly changing dimension ("snapshot") on plain Parquet.

One run compares a full source extract with the current history:

* rows with a NULL update time are dropped and repeated rows count once; a key's
  update time is the latest update time among its rows;
* a key without open versions opens its rows - valid from its update time if the
  key was never seen, else from the run time (never before the end of its last
  version);
* an open key whose update time is strictly later closes all its open rows and
  opens its new rows at that time (never before the closed version began);
  a same or earlier update time changes nothing, whatever else differs;
* an open key missing from the source closes at the run time.

Intervals are half-open ``[valid_from, valid_to)``; ``valid_to`` is NULL while a
version is open.  Applying the same run twice changes nothing.

All rows of a key open together and close together, so a run is decided per key
from one row per key, and the store below writes what changes: the rows that open,
and one row for each key that opened, moved or closed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from courtside.sources.sinks import CommitLog, attempt_folder, path_exists


def history_schema(source_schema: T.StructType) -> T.StructType:
    return T.StructType(list(source_schema.fields) + [
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("scd_id", T.StringType()),
    ])


def _scd_id(columns: list[str], run: Column) -> Column:
    """Deterministic row id: a hash of the row, its update time, its start and the
    run that opened it.  A key dated in the future can leave and come back with the
    same start, so the run is part of the id."""
    opened_by = F.unix_micros(run).alias("opened_by")
    return F.sha2(F.to_json(F.struct(*columns, "updated_at", "valid_from", opened_by)), 256)


_NULL_KEY = "snapshot source has a NULL key"
_REPEATED_KEY = "snapshot source repeats a key"
CHANGES = [T.StructField("version", T.LongType()), T.StructField("action", T.StringType()),
           T.StructField("updated_at", T.TimestampType()), T.StructField("valid_from", T.TimestampType()),
           T.StructField("closed_version", T.LongType()), T.StructField("closed_at", T.TimestampType())]
ADDED, RETURNED, MOVED, REMOVED = "added", "returned", "moved", "removed"


def key_state(changes: DataFrame, key: list[str]) -> DataFrame:
    """One row per key ever opened: the ``open_version`` with its update time and
    start (NULL if the key is closed), and the end of its last closed version."""
    latest = F.max(F.struct("version", "updated_at", "valid_from", (F.col("action") != REMOVED).alias("is_open"))).alias("latest")
    return changes.groupBy(*key).agg(latest, F.max("closed_at").alias("last_closed")).select(
        *key, F.when(F.col("latest.is_open"), F.col("latest.version")).alias("open_version"),
        F.col("latest.updated_at").alias("open_updated_at"), F.col("latest.valid_from").alias("open_from"), "last_closed")


def changed_keys(state: DataFrame, source: DataFrame, key: list[str], updated_at: Column, run_ts: dt.datetime,
                 version: int, unique_keys: bool = False) -> DataFrame:
    """What a run does to each key that it changes, as rows of ``CHANGES``.

    The source is reduced to one update time per key with a map-side combined
    aggregate (a key holding a large share of the rows is reduced inside each
    task).  A NULL key, or a repeated key when ``unique_keys`` is set, fails the job
    that materialises this table."""
    run = F.lit(run_ts).cast("timestamp")
    times = (source.select(*key, updated_at.alias("new")).where("new is not null")
             .groupBy(*key).agg(F.max("new").alias("new"), F.count(F.lit(1)).alias("rows")))
    new, start, last = F.col("new"), F.col("open_from"), F.col("last_closed")
    is_open = F.col("open_version").isNotNull()
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    action = F.when(null_key & new.isNotNull(), F.raise_error(F.lit(_NULL_KEY)).cast("string"))
    if unique_keys:
        action = action.when(F.col("rows") > 1, F.raise_error(F.lit(_REPEATED_KEY)).cast("string"))
    action = (action.when(is_open & new.isNull(), REMOVED).when(is_open & (new > F.col("open_updated_at")), MOVED)
              .when(~is_open & new.isNotNull(), F.when(last.isNull(), ADDED).otherwise(RETURNED)))
    moved_at = F.greatest(new, start)
    opens_at = (F.when(F.col("action") == ADDED, new).when(F.col("action") == RETURNED, F.greatest(run, last))
                .when(F.col("action") == MOVED, moved_at))
    closes_at = F.when(F.col("action") == MOVED, moved_at).when(F.col("action") == REMOVED, F.greatest(run, start))
    return times.join(state, key, "full_outer").withColumn("action", action).where("action is not null").select(
        *key, F.lit(version).cast("long").alias("version"), "action", new.alias("updated_at"), opens_at.alias("valid_from"),
        F.col("open_version").alias("closed_version"), closes_at.alias("closed_at"))


class DuplicateKeyError(RuntimeError):
    """A merge key repeats (or is NULL); the write is refused."""


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by more than one row (a merge on ``key`` would be refused)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


class SnapshotStore:
    """History kept as two append-only tables, so that a run costs what it changes.

    ``<root>/rows/commit=<attempt>`` holds the rows that a run opened and
    ``<root>/changes/commit=<attempt>`` one row per key that it changed, which also
    says when the key's earlier version ended.  An attempt counts once it is in the
    commit log at ``<root>/commits``; one that dies before that leaves folders no
    reader looks at.  Each commit records the run time it applied."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: list[str] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key = key or [schema.fieldNames()[0]]
        self.log = CommitLog(spark, f"{self.root}/commits")
        self._rows_schema = T.StructType([f for f in schema if f.name != "valid_to"] + [T.StructField("version", T.LongType())])
        self._changes_schema = T.StructType([schema[k] for k in self.key] + CHANGES)

    def applied_runs(self) -> list[str]:
        return [tag for _, tag, _ in self.log.entries() if tag]

    def _committed(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of the table ``name`` that committed runs wrote."""
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema, T.StructField("commit", T.StringType())])).parquet(f"{self.root}/{name}")
        return stored.where(F.col("commit").isin(self.log.folders())).drop("commit")

    def changes(self) -> DataFrame:
        """Every change of a key: the run's ``version`` and ``action``, when the key's
        new version starts, and which earlier one it closed at what time."""
        return self._committed("changes", self._changes_schema)

    def history(self) -> DataFrame:
        closed = self.changes().where("closed_version is not null").select(
            *self.key, F.col("closed_version").alias("version"), F.col("closed_at").alias("valid_to"))
        return self._committed("rows", self._rows_schema).join(closed, [*self.key, "version"], "left").select(*self.schema.fieldNames())

    def run_log(self) -> DataFrame:
        """What each run did, one row per run time: keys ``added``, ``returned``,
        ``moved`` and ``removed``, and the history rows it opened, closed and left open."""
        runs = self.spark.createDataFrame([(version, dt.datetime.fromisoformat(tag)) for version, tag, _ in self.log.entries() if tag],
                                          "version long, run_ts timestamp")
        changes = self.changes()
        keys = changes.groupBy("version").agg(*[F.count_if(F.col("action") == a).alias(a) for a in (ADDED, RETURNED, MOVED, REMOVED)])
        opened = self._committed("rows", self._rows_schema).groupBy(*self.key, "version").agg(F.count(F.lit(1)).alias("rows"))
        closings = changes.where("closed_version is not null").select(*self.key, F.col("closed_version").alias("version"), F.col("version").alias("closed_by"))
        closed = opened.join(closings, [*self.key, "version"]).groupBy(F.col("closed_by").alias("version")).agg(F.sum("rows").alias("rows_closed"))
        opened = opened.groupBy("version").agg(F.sum("rows").alias("rows_opened"))
        counts = [ADDED, RETURNED, MOVED, REMOVED, "rows_opened", "rows_closed"]
        by_run = (runs.join(keys, "version", "left").join(opened, "version", "left").join(closed, "version", "left")
                  .groupBy("run_ts").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
        so_far = Window.orderBy("run_ts")  # one row per run
        return by_run.withColumn("rows_open", F.sum(F.col("rows_opened") - F.col("rows_closed")).over(so_far))

    def apply(self, source: DataFrame, key: list[str], updated_at: Column,
              run_ts: dt.datetime, columns: list[str], commit: bool = True,
              unique_keys: bool = False) -> DataFrame:
        """Apply one run and commit it.

        A NULL key cannot be versioned and refuses the run.  By default all rows
        of a key form one version (a key may hold many rows); ``unique_keys``
        refuses a run whose source repeats a key instead.  Either way a refused
        run writes nothing that readers see.  ``commit=False`` stops after writing
        the data, as a job killed before its commit would."""
        if list(key) != self.key:
            raise ValueError(f"store is keyed by {self.key}, not {key}")
        version = self.log.next_version()
        folder = attempt_folder(version)
        path = f"{self.root}/changes/commit={folder}"
        try:
            changed_keys(key_state(self.changes(), key), source, key, updated_at, run_ts, version, unique_keys).write.parquet(path)
        except Exception as exc:
            for marker in (_NULL_KEY, _REPEATED_KEY):
                if marker in str(exc):
                    raise DuplicateKeyError(f"run {run_ts.isoformat()}: {marker}") from None
            raise
        opening = self.spark.read.schema(self._changes_schema).parquet(path).where("valid_from is not null")
        if not opening.isEmpty():
            rows = (source.select(*columns).where(updated_at.isNotNull())
                    .join(opening.select(*key, "version", "updated_at", "valid_from"), key).distinct())
            (rows.withColumn("scd_id", _scd_id(columns, F.lit(run_ts).cast("timestamp"))).select(*self._rows_schema.fieldNames())
             .write.parquet(f"{self.root}/rows/commit={folder}"))
        if commit:
            self.log.append(version, run_ts.isoformat(), folder)
        return self.history()


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions valid at ``instant``: valid_from <= T < valid_to (or open)."""
    t = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())
