"""Change feeds on a stream: continuous class head-counts, and feeds that start from a snapshot.

Head-counts are kept by differences.  Each micro-batch is reduced to the latest
change per student; compared with the student's stored row, it takes one from
the old class and adds one to the new class.  Only the parts of the student
table that hold the batch's students are read, and classes are never recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import cdc
from eddy.session import path_exists
from eddy.sinks.batches import FolderTable, run_of
from eddy.sinks.tables import add_totals, merge_latest, read_current, read_touched
from eddy.streaming.runner import run_until_caught_up
from eddy.streaming.sinks import run_appends

STUDENT = {"student_id": "bigint", "class_id": "bigint", "create_time": "bigint"}
CLASS = {"class_id": "bigint", "school_id": "bigint", "create_time": "bigint"}
VERSION = ["last_ts_ms", "last_seq"]


def class_differences(changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """How many students each class gains or loses: columns ``class_id`` and ``added``.

    ``changes`` holds the latest change per student, ``stored`` the students' rows so far.
    A change older than the stored row moves nobody.
    """
    now = [F.col("_deleted").alias("_gone"), *VERSION]
    if stored is None:
        moves = changes.select(F.array(F.struct("class_id", F.when(F.col("_deleted"), 0).otherwise(1).alias("n"))).alias("m"))
    else:
        old = stored.select(F.col("student_id").alias("_id"), F.struct("class_id", *now).alias("_old"))
        new = changes.select("student_id", F.struct("class_id", *now).alias("_new"))
        both = new.join(old, F.col("student_id").eqNullSafe(F.col("_id")), "left")
        newer = F.col("_old").isNull() | (F.struct(*(F.col(f"_new.{c}") for c in VERSION)) > F.struct(*(F.col(f"_old.{c}") for c in VERSION)))
        step = lambda row, n: F.struct(F.col(f"{row}.class_id"), F.when(F.col(f"{row}._gone"), 0).otherwise(n).alias("n"))
        moves = both.where(newer).select(F.array(step("_new", 1), step("_old", -1)).alias("m"))
    return (moves.select(F.inline("m")).where("class_id IS NOT NULL AND n <> 0")
                 .groupBy("class_id").agg(F.sum("n").alias("added")).where("added <> 0"))


def run_class_counts(changes: DataFrame, state_dir: str, checkpoint: str) -> None:
    """Keep the current students per class while change records arrive.

    A micro-batch's differences are written down before any merge, since a retried
    batch no longer finds the old class of a student that it has merged.  A run with a new
    checkpoint goes on from the stored rows.
    """
    spark, run = changes.sparkSession, run_of(checkpoint)
    students, classes, members = (f"{state_dir}/{n}" for n in ("students", "classes", "members"))

    def step(batch: DataFrame, batch_id: int) -> None:
        noted, stamp = f"{state_dir}/moved/{run}/{int(batch_id)}", f"{run}/{int(batch_id)}"
        b = cdc.for_tables(batch, ["student_info", "class_info"], "campus").persist()
        try:
            moved = cdc.latest_changes(b, "student_info", "student_id", STUDENT).persist()
            if not path_exists(spark, f"{noted}/_SUCCESS"):
                class_differences(moved, read_touched(spark, students, moved, ["student_id"])).write.mode("overwrite").parquet(noted)
            merge_latest(spark, students, moved, ["student_id"], VERSION)
            merge_latest(spark, classes, cdc.latest_changes(b, "class_info", "class_id", CLASS), ["class_id"], VERSION)
            moved.unpersist()
        finally:
            b.unpersist()
        differences = spark.read.schema("class_id bigint, added bigint").parquet(noted)
        add_totals(spark, members, differences, ["class_id"], stamp)

    run_until_caught_up(changes, checkpoint, "append", for_each_batch=step)


def read_class_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Existing classes with at least one current student: ``class_id``, ``school_id`` and ``students``."""
    members, classes = (read_current(spark, f"{state_dir}/{n}") for n in ("members", "classes"))
    if members is None or classes is None:
        return spark.createDataFrame([], "class_id bigint, school_id bigint, students bigint")
    return members.join(classes, "class_id").select("class_id", "school_id", F.col("total").alias("students"))


CHANGE = "position bigint, table_name string, row_id bigint, op string, before string, after string, ts_ms bigint"


def write_snapshot(rows: DataFrame, position: int, path: str) -> None:
    """Store the rows of a snapshot (columns as in ``CHANGE``) with the log position at which it was taken."""
    rows.write.parquet(f"{path}/rows")
    # Written last: a snapshot without position is not complete.
    rows.sparkSession.range(1).select(F.lit(position).cast("bigint").alias("position")).write.parquet(f"{path}/position")


def run_handover(snapshot: str, changes: DataFrame, out: str, checkpoint: str, files_per_batch: int = 64) -> None:
    """Deliver the rows of a stored snapshot, and then the ``changes`` after its position.

    ``changes`` is a stream of ``operators.cdc.keyed_changes`` over the whole log.  Both parts keep
    their progress below ``checkpoint``: a run that is stopped within the snapshot goes on there,
    and the log starts only when the snapshot has been delivered.
    """
    spark = changes.sparkSession
    position = spark.read.parquet(f"{snapshot}/position").first()[0]
    rows = spark.readStream.schema(CHANGE).option("maxFilesPerTrigger", str(files_per_batch)).parquet(f"{snapshot}/rows")
    run_appends(rows, FolderTable(out), f"{checkpoint}/snapshot")
    run_appends(changes.where(F.col("position") > position), FolderTable(out), f"{checkpoint}/log")
