import datetime as dt

from pyspark.sql import functions as F

from logvista import schemas
from logvista.plans import upkeep
from logvista.session import new_run_dir

T = dt.datetime(2024, 1, 1)


def notes(spark, rows):
    # Made-up notes: (id, title).
    return spark.createDataFrame([(i, "root", t, "text", "text/html", "c", False, False, T) for i, t in rows],
                                 ", ".join(f"{c} {k}" for c, k in zip(
                                     schemas.NOTE_COLUMNS,
                                     ["string"] * 6 + ["boolean", "boolean", "timestamp"])))


def test_diff_and_restore_round_trip(spark):
    base = notes(spark, [("a", "x"), ("b", "y"), ("b", "y"), ("c", "z")])
    snaps = (base.withColumn("snapshot_id", F.lit("2024-01-02_00-00-00"))
             .unionByName(notes(spark, [("q", "old")]).withColumn("snapshot_id", F.lit("2024-01-01_00-00-00"))))
    current = notes(spark, [("a", "x"), ("b", "y"), ("c", "z2"), ("d", "new")])
    patch = upkeep.diff_from_latest_snapshot(current, snaps, schemas.NOTE_COLUMNS)
    got = sorted((r.change, r.note_id, r.title, r.base_snapshot_id) for r in patch.collect())
    assert got == [("added", "c", "z2", "2024-01-02_00-00-00"), ("added", "d", "new", "2024-01-02_00-00-00"),
                   ("removed", "b", "y", "2024-01-02_00-00-00"), ("removed", "c", "z", "2024-01-02_00-00-00")]
    restored = upkeep.restore_from_snapshot_diff(snaps, patch, schemas.NOTE_COLUMNS)
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, current.collect()))


def test_diff_without_snapshots_is_empty(spark):
    current = notes(spark, [("a", "x")])
    empty = current.withColumn("snapshot_id", F.lit("s")).where("false")
    assert upkeep.diff_from_latest_snapshot(current, empty, schemas.NOTE_COLUMNS).count() == 0


def test_repair_examples(spark):
    titles = [("1", "=C3=A4=C2=B8=C2=AD=C3=A6=C2=96=C2=87"), ("2", "=41=42"), ("3", "=C3=B0"), ("4", "=C3"),
              ("5", " =C3=A4=C2=B8\n=C2=AD \n"), ("6", "plain"), ("7", "=C3=A4=C2=B8=C2=AD=41=42"),
              ("8", "=c3=a4=C2=B8=C2=AD"), ("9", "=C3=A4=C2=B8")]
    df = spark.createDataFrame(titles, "note_id string, title string")
    got = {r.note_id: (r.utf8_hex, r.repaired, r.ok) for r in upkeep.repair_text_column(df, "note_id", "title").collect()}
    assert got["1"] == ("E4B8ADE69687", "中文", True)
    assert got["5"] == ("E4B8AD", "中", True)
    for k in ["2", "3", "4", "6", "7", "8", "9"]:
        assert got[k] == (None, None, False), k


def test_snapshot_reads_back(spark):
    df = notes(spark, [("a", "x"), ("b", "y")])
    root = new_run_dir(spark, "snap-test")
    manifest = upkeep.snapshot_tables(spark, {"notes": df}, root, "2024-03-20 00:00:00").collect()
    assert [(m.table_name, m.snapshot_id, m.rows) for m in manifest] == [("notes", "2024-03-20_00-00-00", 2)]
    back = spark.read.parquet(f"{root}/2024-03-20_00-00-00/notes")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_archive_twice_archives_nothing_the_second_time(spark):
    run = new_run_dir(spark, "archive-test")
    days = [dt.datetime(2024, 3, d, 12) for d in (1, 1, 2, 3, 4)]
    log = spark.createDataFrame([(d, "x") for d in days], "ts timestamp, host string")
    manifest = spark.createDataFrame([("access", "20240302", dt.datetime(2024, 3, 5), "old")],
                                     "table_name string, segment string, archived_at timestamp, location string")
    manifest.write.parquet(f"{run}/manifest")
    first = upkeep.archive_closed_segments(spark, log, f"{run}/manifest", f"{run}/archive", f"{run}/r1")
    assert sorted(map(tuple, first.collect())) == [("20240301", 2, True), ("20240302", 1, False),
                                                   ("20240303", 1, True)]
    second = upkeep.archive_closed_segments(spark, log, f"{run}/manifest", f"{run}/archive", f"{run}/r2")
    assert not any(r.archived_now for r in second.collect())
    archived = spark.read.parquet(f"{run}/archive")
    assert archived.count() == 3
