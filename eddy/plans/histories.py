"""Histories from the change log: which class a student was in, and how large a class was, at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.cdc import image_field, row_image
from eddy.operators import cdc
from eddy.operators.history import latest_per_instant, member_count_states, periods
from eddy.tables import read_table


def _states(log: DataFrame, table: str, key: str) -> DataFrame:
    """Per row of ``table`` and commit time: whether it exists, and its class."""
    rows = cdc.for_tables(log, [table], "campus").select(
        image_field(row_image("after", "before", "op"), key).alias(key), "ts_ms", "seq",
        (F.col("op") != "d").alias("alive"),
        F.when(F.col("op") != "d", image_field("after", "class_id")).alias("_class"))
    return latest_per_instant(rows, key, "ts_ms", "seq", "alive", "_class")


def student_class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every student as validity periods; without a class, ``class_id`` is null."""
    states = _states(read_table(spark, data_dir, "change_log"), "student_info", "student_id")
    return periods(states.withColumnRenamed("_class", "class_id"), "student_id", "ts_ms", "alive", "class_id").select(
        "student_id", "class_id", "valid_from_ms", "valid_to_ms")


_STATES_SQL = """
l AS (SELECT topic, op, seq, ts_ms, after, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM change_log),
ss AS (SELECT (img->>'$.student_id')::BIGINT AS student_id, ts_ms, op <> 'd' AS alive,
              CASE WHEN op <> 'd' THEN (after->>'$.class_id')::BIGINT END AS class_id
       FROM l WHERE topic = 'cdc.campus.student_info' AND student_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY student_id, ts_ms ORDER BY seq DESC) = 1),
sp AS (SELECT *, lag(alive) OVER w AS was, lag(class_id) OVER w AS old FROM ss
       WINDOW w AS (PARTITION BY student_id ORDER BY ts_ms)),
sc AS (SELECT *, lead(ts_ms) OVER (PARTITION BY student_id ORDER BY ts_ms) AS valid_to_ms FROM sp
       WHERE alive <> coalesce(was, false) OR (alive AND class_id IS DISTINCT FROM old)),
history AS (SELECT student_id, class_id, ts_ms AS valid_from_ms, valid_to_ms FROM sc WHERE alive)
"""

STUDENT_CLASS_HISTORY_SQL = f"WITH {_STATES_SQL} SELECT * FROM history"


def class_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of students of every class, as periods in which the class exists and the number stays the same."""
    log = read_table(spark, data_dir, "change_log")
    classes = _states(log, "class_info", "class_id")
    states = member_count_states(student_class_history(spark, data_dir), classes, "class_id", "ts_ms", "alive", "students")
    return periods(states, "class_id", "ts_ms", "alive", "students").select(
        "class_id", "valid_from_ms", "valid_to_ms", "students")


CLASS_SIZE_HISTORY_SQL = f"""
WITH {_STATES_SQL},
k AS (SELECT (img->>'$.class_id')::BIGINT AS class_id, ts_ms, op <> 'd' AS alive
      FROM l WHERE topic = 'cdc.campus.class_info' AND class_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY class_id, ts_ms ORDER BY seq DESC) = 1),
t AS (SELECT class_id, valid_from_ms AS ts_ms, 1 AS d, NULL AS alive FROM history
      UNION ALL SELECT class_id, valid_to_ms, -1, NULL FROM history WHERE valid_to_ms IS NOT NULL
      UNION ALL SELECT class_id, ts_ms, 0, alive FROM k),
g AS (SELECT class_id, ts_ms, sum(d) AS d, bool_or(alive) AS alive FROM t WHERE class_id IS NOT NULL GROUP BY ALL),
n AS (SELECT class_id, ts_ms, (sum(d) OVER w)::BIGINT AS students,
             coalesce(last_value(alive IGNORE NULLS) OVER w, false) AS alive
      FROM g WINDOW w AS (PARTITION BY class_id ORDER BY ts_ms)),
p AS (SELECT *, lag(alive) OVER w AS was, lag(students) OVER w AS old FROM n
      WINDOW w AS (PARTITION BY class_id ORDER BY ts_ms)),
c AS (SELECT *, lead(ts_ms) OVER (PARTITION BY class_id ORDER BY ts_ms) AS valid_to_ms FROM p
      WHERE alive <> coalesce(was, false) OR (alive AND students <> old))
SELECT class_id, ts_ms AS valid_from_ms, valid_to_ms, students FROM c WHERE alive
"""


def student_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school of every student as validity periods: that of the class the student is in, as it is at the time.

    ``school_id`` is null while the student has no class that exists.  A move between classes of one
    school starts no period.
    """
    rows = cdc.for_tables(read_table(spark, data_dir, "change_log"), ["class_info"], "campus").select(
        image_field(row_image("after", "before", "op"), "class_id").alias("class_id"), "ts_ms", "seq", (F.col("op") != "d").alias("alive"),
        F.when(F.col("op") != "d", image_field("after", "school_id")).alias("school_id"))
    schools = periods(latest_per_instant(rows, "class_id", "ts_ms", "seq", "alive", "school_id"), "class_id", "ts_ms", "alive", "school_id").select(
        "class_id", "school_id", F.col("valid_from_ms").alias("_from"), F.col("valid_to_ms").alias("_to"))
    members = student_class_history(spark, data_dir)
    # Of several states at one instant, a school outranks none, and being a student outranks leaving.
    state = lambda at, rank, alive, school: F.struct(F.col(at).alias("ts_ms"), F.lit(rank).alias("rank"), F.lit(alive).alias("alive"),
                                                     (F.col(school) if school else F.lit(None).cast("bigint")).alias("school_id"))
    own = members.select("student_id", F.inline(F.array(state("valid_from_ms", 1, True, None), state("valid_to_ms", 0, False, None))))
    during = members.join(schools, "class_id").where("(_to IS NULL OR _to > valid_from_ms) AND (valid_to_ms IS NULL OR _from < valid_to_ms)").select(
        "student_id", "school_id", F.greatest("_from", "valid_from_ms").alias("_from"), F.when(
            F.col("valid_to_ms").isNull() | (F.col("_to") < F.col("valid_to_ms")), F.col("_to")).alias("_to"))
    taught = during.select("student_id", F.inline(F.array(state("_from", 2, True, "school_id"), state("_to", 1, True, None))))
    states = latest_per_instant(own.unionByName(taught).where("ts_ms IS NOT NULL"), "student_id", "ts_ms", "rank", "alive", "school_id")
    return periods(states, "student_id", "ts_ms", "alive", "school_id").select("student_id", "valid_from_ms", "valid_to_ms", "school_id")


STUDENT_SCHOOL_HISTORY_SQL = f"""
WITH {_STATES_SQL},
k AS (SELECT (img->>'$.class_id')::BIGINT AS class_id, ts_ms AS a, lead(ts_ms) OVER (PARTITION BY (img->>'$.class_id')::BIGINT ORDER BY ts_ms) AS b,
             op <> 'd' AS alive, (after->>'$.school_id')::BIGINT AS school_id
      FROM (SELECT * FROM l WHERE topic = 'cdc.campus.class_info' AND (img->>'$.class_id')::BIGINT IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY (img->>'$.class_id')::BIGINT, ts_ms ORDER BY seq DESC) = 1)),
t AS (SELECT student_id, class_id, valid_to_ms, unnest(list_distinct(list_prepend(valid_from_ms, (SELECT coalesce(list(a), []) FROM k
             WHERE k.class_id = h.class_id AND a > valid_from_ms AND (valid_to_ms IS NULL OR a < valid_to_ms))))) AS tm FROM history h),
s AS (SELECT student_id, tm, valid_to_ms, (SELECT max(school_id) FROM k WHERE k.class_id = t.class_id AND alive AND a <= tm AND (b IS NULL OR b > tm)) AS school_id FROM t),
c AS (SELECT *, lag(tm) OVER w IS NULL OR school_id IS DISTINCT FROM lag(school_id) OVER w
             OR coalesce(lag(valid_to_ms) OVER w < tm, false) AS new FROM s WINDOW w AS (PARTITION BY student_id ORDER BY tm)),
g AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY student_id ORDER BY tm) AS n, coalesce(lead(tm) OVER (PARTITION BY student_id ORDER BY tm), 9223372036854775807) AS next FROM c)
SELECT student_id, min(tm) AS valid_from_ms, nullif(max(least(next, coalesce(valid_to_ms, 9223372036854775807))), 9223372036854775807) AS valid_to_ms, any_value(school_id) AS school_id
FROM g GROUP BY student_id, n
"""
