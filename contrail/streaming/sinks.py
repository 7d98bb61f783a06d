"""Sinks that make micro-batch output exactly-once and keyed.

Every sink writes micro-batch ``b`` into its own folder ``batch_id=b`` with
overwrite, so a micro-batch that is replayed after a failure replaces its
own output instead of adding to it.  Readers resolve the folders: the last
value per key wins, ordered by batch id.  Nothing here keeps per-key state
in the streaming engine, so state does not grow with the number of keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from contrail.operators.changelog import changed_records, result_changelog, upsert_records


def committed_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Values of an integer partition column among committed files below ``path``.

    Only the file listing is read; files of unfinished writes are not listed.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(rf"/{column}=(\d+)/", f))})


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


class KeyedUpsertSink:
    """``foreachBatch`` sink that upserts rows as JSON key/value records.

    Use with ``outputMode("update")``: each micro-batch holds only the keys
    whose result changed, and only those are written.  With
    ``compact_every=n`` the folders are folded into a snapshot after every
    n-th micro-batch.  Rows where the boolean column ``gone`` is true delete their key.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int | None = None, gone: str | None = None):
        self.path, self.keys, self.compact_every, self.gone = path, keys, compact_every, gone

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(upsert_records(batch, self.keys, self.gone), batch_id)

    def write(self, records: DataFrame, batch_id: int) -> None:
        write_batch(records, f"{self.path.rstrip('/')}/batches", batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact_upserts(records.sparkSession, self.path)


class KeyedTableSink(KeyedUpsertSink):
    """``foreachBatch`` sink for results that come whole each time, such as those of ``outputMode("complete")``.

    Each table is compared with the one before it.  Only keys whose values changed are
    written, and a key that left the table is written with a null value.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = upsert_records(batch, self.keys, self.gone)
        if committed_values(batch.sparkSession, f"{self.path.rstrip('/')}/batches", "batch_id"):
            before = _last_value_per_key(_upsert_rows(batch.sparkSession, self.path, batch_id - 1))
            records = changed_records(before, records)
        self.write(records, batch_id)


def _last_value_per_key(records: DataFrame) -> DataFrame:
    return (records.groupBy("record_key")
            .agg(F.max_by(F.struct("record_value", "batch_id"), "batch_id").alias("r"))
            .select("record_key", "r.record_value", "r.batch_id"))


def _upsert_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    path = path.rstrip("/")
    snapshots = [covered for covered in committed_values(spark, f"{path}/snapshots", "upto")
                 if upto is None or covered <= upto]
    rows = spark.read.parquet(f"{path}/batches")
    if snapshots:
        rows = rows.where(F.col("batch_id") > snapshots[-1])
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    rows = rows.select("record_key", "record_value", "batch_id")
    if snapshots:
        rows = spark.read.parquet(f"{path}/snapshots/upto={snapshots[-1]}").unionByName(rows)
    return rows


def read_upsert_records(spark: SparkSession, path: str) -> DataFrame:
    """The last record per key across all micro-batches (tombstones included)."""
    return _last_value_per_key(_upsert_rows(spark, path)).drop("batch_id")


def compact_upserts(spark: SparkSession, path: str) -> int:
    """Fold every micro-batch so far into a snapshot that later reads start from."""
    path = path.rstrip("/")
    upto = committed_values(spark, f"{path}/batches", "batch_id")[-1]
    (_last_value_per_key(_upsert_rows(spark, path, upto))
     .write.mode("overwrite").parquet(f"{path}/snapshots/upto={upto}"))
    return upto


def read_upsert_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The keyed table: last value per key, tombstoned keys removed, JSON parsed."""
    last = read_upsert_records(spark, path).where(F.col("record_value").isNotNull())
    return last.select(F.from_json("record_value", schema).alias("v")).select("v.*")


class LatestPerKeySink:
    """``foreachBatch`` sink that keeps the latest row per key without streaming state.

    ``reduce`` turns any set of rows into one row per key (for instance a
    ``max_by`` over offsets).  It is applied to each micro-batch before the
    write and again over all batches on read; because "latest" is
    associative, the result equals ``reduce`` over every row ever seen.  Any other
    associative reduction will do too, such as adding up counts and totals.

    Micro-batches land under ``<path>/batches``.  ``compact`` folds them into
    a snapshot under ``<path>/snapshots/upto=<b>``, and later reads start
    from the newest complete snapshot plus the batches after it, so the cost
    of a read does not grow with the job's history.
    """

    def __init__(self, path: str, reduce: Callable[[DataFrame], DataFrame],
                 compact_every: int | None = None):
        self.path, self.reduce, self.compact_every = path.rstrip("/"), reduce, compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.reduce(batch), f"{self.path}/batches", batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        covered = [last for last in committed_values(spark, f"{self.path}/snapshots", "upto")
                   if upto is None or last <= upto]
        return covered[-1] if covered else None

    def _rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snapshot = self._latest_snapshot(spark, upto)
        batches = spark.read.parquet(f"{self.path}/batches")
        if snapshot is not None:
            batches = batches.where(F.col("batch_id") > snapshot)
        if upto is not None:
            batches = batches.where(F.col("batch_id") <= upto)
        rows = batches.drop("batch_id")
        if snapshot is not None:
            base = spark.read.parquet(f"{self.path}/snapshots/upto={snapshot}")
            rows = base.unionByName(rows)
        return rows

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table after all micro-batches, or after those up to ``upto``."""
        return self.reduce(self._rows(spark, upto))

    def last_batch(self, spark: SparkSession) -> int:
        """The last micro-batch that is written whole, -1 before the first."""
        return max(committed_values(spark, f"{self.path}/batches", "batch_id"), default=-1)

    def compact(self, spark: SparkSession) -> int:
        """Write a snapshot covering every batch written so far; returns its last batch id."""
        upto = committed_values(spark, f"{self.path}/batches", "batch_id")[-1]
        self.reduce(self._rows(spark, upto)).write.mode("overwrite").parquet(
            f"{self.path}/snapshots/upto={upto}")
        return upto


class SnapshotSink:
    """``foreachBatch`` sink for complete-mode results: each batch writes a full snapshot.

    ``finish`` may post-process the snapshot (for instance sort and keep the
    top rows) before it is written.
    """

    def __init__(self, path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
        self.path, self.finish = path, finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.finish(batch) if self.finish else batch
        write_batch(out, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The snapshot of the latest micro-batch (only that folder is read)."""
        last = committed_values(spark, self.path, "batch_id")[-1]
        return spark.read.parquet(batch_folder(self.path, last))


class ChangelogSink:
    """``foreachBatch`` sink that keeps a keyed table and emits its changelog per batch.

    With ``outputMode("update")`` each micro-batch holds the new values of
    the changed keys.  Their previous values come from batches before this
    one, so a replayed batch computes the same changelog.  The table is folded into
    a snapshot now and then, so that a micro-batch need not read all earlier ones.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int | None = None):
        self.path, self.keys = path.rstrip("/"), keys
        self.table = LatestPerKeySink(f"{self.path}/table", self._newest, compact_every)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_version").alias("v"))
                .select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            before = spark.createDataFrame([], batch.schema)
            if self.table.last_batch(spark) >= 0:
                changed = batch.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
                same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
                before = self.table.read(spark, batch_id - 1).drop("_version").join(changed, same, "left_semi")
            write_batch(result_changelog(before, batch, self.keys), f"{self.path}/changelog", batch_id)
            self.table(batch.withColumn("_version", F.lit(batch_id).cast("long")), batch_id)
        finally:
            batch.unpersist()

    def read_changelog(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/changelog")
