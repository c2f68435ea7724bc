"""Table upkeep: snapshots, patches against the latest snapshot, restores,
archives of closed log segments and repair of damaged text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvista import schemas
from logvista.functions import text as textf
from logvista.functions import time as tf
from logvista.operators import aggregates
from logvista.plans import inputs
from logvista.session import new_run_dir, parse_as_of

SNAPSHOT_FORMAT = "%Y-%m-%d_%H-%M-%S"


def snapshot_id_for(as_of) -> str:
    """Sortable UTC snapshot name, 'YYYY-MM-DD_HH-MM-SS'."""
    return parse_as_of(as_of).astimezone(_dt.timezone.utc).strftime(SNAPSHOT_FORMAT)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of) -> DataFrame:
    """Write a full zstd Parquet copy of each table under ``root/<snapshot_id>/<table>``.

    Returns the manifest: one row per table with the snapshot id and the
    number of rows written (counted from the written copy).
    """
    snapshot_id = snapshot_id_for(as_of)
    manifests = []
    for name, df in tables.items():
        path = f"{root}/{snapshot_id}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        written = spark.read.parquet(path)
        manifests.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(snapshot_id).alias("snapshot_id"), "rows"))
    manifest = manifests[0]
    for other in manifests[1:]:
        manifest = manifest.unionByName(other)
    return manifest


def latest_snapshot_id(snapshots: DataFrame) -> str | None:
    """The greatest snapshot id (one scalar aggregate), or None without snapshots."""
    return snapshots.agg(F.max("snapshot_id")).first()[0]


def diff_against(current: DataFrame, base: DataFrame, base_id: str, cols: list[str]) -> DataFrame:
    """Rows added to and removed from ``base`` to give ``current``, as multisets."""
    added, removed = aggregates.multiset_difference(current, base, cols)
    tag = [F.lit(base_id).alias("base_snapshot_id")]
    return (added.select(F.lit("added").alias("change"), *tag, *cols)
            .unionByName(removed.select(F.lit("removed").alias("change"), *tag, *cols)))


def diff_from_latest_snapshot(current: DataFrame, snapshots: DataFrame, cols: list[str],
                              patch_path: str | None = None) -> DataFrame:
    """Patch from the latest base snapshot to ``current``, tagged with that snapshot.

    Earlier snapshots play no part; with no snapshot there is no patch. When
    ``patch_path`` is given the patch is written there and read back.
    """
    spark = current.sparkSession
    base_id = latest_snapshot_id(snapshots)
    if base_id is None:
        schema = "change string, base_snapshot_id string, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in current.select(*cols).schema.fields)
        return spark.createDataFrame([], schema)
    base = snapshots.where(F.col("snapshot_id") == base_id).select(*cols)
    patch = diff_against(current.select(*cols), base, base_id, cols)
    if patch_path is None:
        return patch
    patch.write.mode("errorifexists").option("compression", "zstd").parquet(patch_path)
    return spark.read.parquet(patch_path)


def apply_patch(base: DataFrame, patch: DataFrame, cols: list[str]) -> DataFrame:
    """Base rows minus one occurrence per 'removed' row plus one per 'added' row.

    One shuffle: signed counts per distinct row, then the positive remainder
    is repeated back out.
    """
    sign = F.when(F.col("change") == "removed", F.lit(-1)).otherwise(F.lit(1))
    signed = (base.select(*cols, F.lit(1).alias("_n"))
              .unionByName(patch.select(*cols, sign.alias("_n"))))
    net = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") > 0)
    return net.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r")).select(*cols)


def restore_from_snapshot_diff(snapshots: DataFrame, patch: DataFrame, cols: list[str]) -> DataFrame:
    """Rebuild the current table from the latest base snapshot and its patch."""
    base_id = latest_snapshot_id(snapshots)
    base = snapshots.where(F.col("snapshot_id") == base_id).select(*cols)
    return apply_patch(base, patch.where(F.col("base_snapshot_id") == base_id), cols)


def archive_closed_segments(spark: SparkSession, log: DataFrame, manifest_path: str,
                            archive_root: str, run_dir: str, table_name: str = "access",
                            archived_at=None) -> DataFrame:
    """Archive every closed UTC-day segment of a log once; never the newest, open one.

    Segments already in the manifest for ``table_name`` are skipped. The
    report (``segment, rows, archived_now``) is computed and written before
    anything is archived, so it describes this run; all closed segments are
    purgeable once it completes. Archive writes replace whole segment folders,
    so a run interrupted between writing and recording is safe to repeat.
    """
    segmented = log.withColumn("segment", tf.day_key("ts"))
    open_segment = segmented.agg(F.max("segment")).first()[0]
    if open_segment is None:
        return spark.createDataFrame([], "segment string, rows bigint, archived_now boolean")
    closed = segmented.where(F.col("segment") < open_segment)
    counts = closed.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    manifest = spark.read.parquet(manifest_path)
    done = (manifest.where(F.col("table_name") == table_name).select("segment").distinct()
            .withColumn("_done", F.lit(True)))
    report = (counts.join(done, "segment", "left")
              .select("segment", "rows", F.col("_done").isNull().alias("archived_now")))
    report_path = f"{run_dir}/report"
    report.write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)

    todo = report.where("archived_now").select("segment")
    target = f"{archive_root}/table_name={table_name}"
    (closed.join(todo, "segment", "left_semi")
     .repartitionByRange("segment", "ts").sortWithinPartitions("segment", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("segment").parquet(target))
    stamp = F.current_timestamp() if archived_at is None else F.lit(archived_at).cast("timestamp")
    (todo.select(F.lit(table_name).alias("table_name"), "segment", stamp.alias("archived_at"),
                 F.concat(F.lit(f"{target}/segment="), F.col("segment")).alias("location"))
     .write.mode("append").parquet(manifest_path))
    return report


def repair_text_column(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per row: the key, the text and its repaired form with UTF-8 hex and a validity flag."""
    utf8_hex, repaired, ok = textf.repair_double_encoded(F.col(col))
    return df.select(key, col, utf8_hex.alias("utf8_hex"), repaired.alias("repaired"), ok.alias("ok"))


def note_history(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every version of every note through all snapshots up to the current table.

    A version is a longest run of successive states that hold the note unchanged; a note that was
    missing in between starts a new one. ``ended`` tells whether the version is 'current', or the
    next state has the note 'changed' or 'removed'. The current state has no snapshot name.

    A note has one row for each state at most, so notes are compared with themselves in small groups.
    """
    others = [c for c in schemas.NOTE_COLUMNS if c != "note_id"]
    # One row for each snapshot, numbered in order; the current state comes after the last.
    names = snapshots.select("snapshot_id").distinct()
    states = names.select("snapshot_id", F.row_number().over(Window.orderBy("snapshot_id")).alias("state"))
    last_state = names.count() + 1
    rows = (snapshots.join(F.broadcast(states), "snapshot_id").select("state", "snapshot_id", *schemas.NOTE_COLUMNS)
            .union(current.select(F.lit(last_state), F.lit(None).cast("string"), *schemas.NOTE_COLUMNS)))
    timeline = Window.partitionBy("note_id").orderBy("state")
    goes_on = F.lag("state").over(timeline) == F.col("state") - 1
    for column in others:
        goes_on = goes_on & F.lag(column).over(timeline).eqNullSafe(F.col(column))
    versions = (rows.withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
                .withColumn("next_state", F.lead("state").over(timeline))
                .withColumn("version", F.sum("new").over(timeline).cast("int")))
    last = F.struct("state", "snapshot_id", "next_state")
    runs = versions.groupBy("note_id", "version").agg(
        F.min_by(F.struct("snapshot_id", *others), "state").alias("first"), F.max_by(last, "state").alias("last"))
    ended = (F.when(F.col("last.state") == last_state, "current")
             .when(F.col("last.next_state") == F.col("last.state") + 1, "changed").otherwise("removed"))
    return runs.select("note_id", "version", F.col("first.snapshot_id").alias("first_snapshot"),
                       F.col("last.snapshot_id").alias("last_snapshot"), ended.alias("ended"), *[f"first.{c}" for c in others])


# Jobs over a folder of input tables.

def snapshot_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "snapshots")
    return snapshot_tables(spark, {"notes": inputs.read_table(spark, folder, "notes")}, root, inputs.AS_OF)


def diff_from_latest_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    patch_path = new_run_dir(spark, "note-patch")
    return diff_from_latest_snapshot(inputs.read_table(spark, folder, "notes"),
                                     inputs.read_table(spark, folder, "note_snapshots"),
                                     schemas.NOTE_COLUMNS, patch_path)


def restore_from_snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = inputs.read_table(spark, folder, "note_snapshots")
    patch = diff_from_latest_snapshot(inputs.read_table(spark, folder, "notes"), snapshots,
                                      schemas.NOTE_COLUMNS, new_run_dir(spark, "note-patch"))
    return restore_from_snapshot_diff(snapshots, patch, schemas.NOTE_COLUMNS)


def archive_closed_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    run_dir = new_run_dir(spark, "archive")
    manifest_path = f"{run_dir}/manifest"
    # The archive's manifest store starts from the recorded manifest.
    inputs.read_table(spark, folder, "archive_manifest").write.parquet(manifest_path)
    log = inputs.requests(spark, folder)
    return archive_closed_segments(spark, log, manifest_path, f"{run_dir}/archive", run_dir, "access")


def repair_text_column_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_text_column(inputs.read_table(spark, folder, "notes"), "note_id", "title")


def note_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return note_history(inputs.read_table(spark, folder, "notes"), inputs.read_table(spark, folder, "note_snapshots"))
