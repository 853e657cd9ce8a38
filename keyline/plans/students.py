"""Student and school jobs: versioned student records merged with school records.

A student record ``(school_id, student_id)`` is replaced only by a strictly greater ``seq``;
on equal ``seq`` the earlier arrival stays.  Class rosters list a class's sections and names
in event order.  All texts are compared exactly as stored (a trailing space makes another
school).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.running import running_list, running_scan
from keyline.operators.skew import DEFAULT_ROWS_PER_CHUNK
from keyline.sources.feeds import distinct_events, read_table

STUDENT_KEY = ["school_id", "student_id"]
VERSION_COLUMNS = ["school_id", "student_id", "seq", "mesg", "student_name", "event_id", "event_ts"]


def students(spark: SparkSession, base_dir: str, once: bool = True) -> DataFrame:
    """The student feed; with ``once`` each event once (jobs scanning a key's rows in order
    pass ``once=False`` and drop copies inside their window)."""
    raw = read_table(spark, base_dir, "student_feed")
    return distinct_events(raw) if once else raw


def schools(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_events(read_table(spark, base_dir, "school_feed"))


def version_rank():
    """Orders a student's versions so that the winner is the minimum: greatest seq, then earliest."""
    return F.struct((-F.col("seq").cast("long")).alias("s"), "event_ts", "event_id")


def latest_versions(st: DataFrame) -> DataFrame:
    """Highest version of each student, the first arrival winning ties (a mergeable ``min_by``)."""
    row = F.struct(*VERSION_COLUMNS)
    return st.groupBy(*STUDENT_KEY).agg(F.min_by(row, version_rank()).alias("v")).select("v.*")


def latest_student_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the highest version of each student record."""
    return latest_versions(students(spark, base_dir))


def latest_schools(sc: DataFrame) -> DataFrame:
    """Each school's record last in order of event time, then event id."""
    return sc.groupBy("school_id").agg(
        F.max_by(F.struct("school_name", "address"), F.struct("event_ts", "event_id")).alias("s")
    ).select("school_id", "s.school_name", "s.address")


def school_roster_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's accepted latest version with its school's latest record."""
    lv = latest_versions(students(spark, base_dir))
    return lv.join(latest_schools(schools(spark, base_dir)), "school_id", "left").select(
        "school_id", "student_id", "seq", "mesg", "school_name", "address")


def scan_versions(st: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, dedup: bool = True) -> DataFrame:
    """Every student row once (copies dropped inside the per-student window) with ``_prior``,
    the greatest ``seq`` of the student's earlier rows."""
    return running_scan(st, STUDENT_KEY, ["event_ts", "event_id"], "event_ts",
                        {"_prior": ("max_before", F.col("seq"))}, rows_per_chunk, dedup)


def accepted_versions(scanned: DataFrame) -> DataFrame:
    """Student rows that replace the stored version, with the start of the next one.

    A row is accepted when its ``seq`` exceeds every earlier ``seq`` of the same student.  An
    accepted version holds from its own position until the next accepted one.
    """
    acc = scanned.where(F.col("_prior").isNull() | (F.col("seq") > F.col("_prior")))
    # Accepted versions of one student are few (each raises seq), so a plain window suffices.
    w = Window.partitionBy(*STUDENT_KEY).orderBy("event_ts", "event_id")
    return acc.select(
        *STUDENT_KEY, "mesg",
        F.struct("event_ts", "event_id").alias("start"),
        F.lead(F.struct("event_ts", "event_id")).over(w).alias("until"),
    )


def merge_students_schools(st: DataFrame, sc: DataFrame,
                           rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, since: Column | None = None) -> DataFrame:
    """Students pass through unenriched; each school row re-emits its stored students, enriched.

    Students before ``since`` are stored, but do not pass through.

    ``st`` may hold redelivered copies: one scan per student drops them and finds the
    accepted versions, and both outputs come from that scan.

    A school row at position ``(t, school, id)`` sees the student versions whose start lies
    before it (a student precedes a school at equal times) and whose successor does not:
    an equi-join on ``school_id`` with a range condition, which emits exactly the stored
    students.  Skewed schools are split by adaptive execution's skew-join handling.
    """
    scanned = scan_versions(st, rows_per_chunk)
    passthrough = (scanned if since is None else scanned.where(F.col("event_ts") >= since)).select(
        F.col("event_id").alias("trigger_event_id"),
        F.lit("student").alias("kind"),
        "school_id",
        F.lit("").alias("school_name"),
        F.lit("").alias("address"),
        "student_id",
        F.col("mesg").alias("combined_message"),
    )
    versions = accepted_versions(scanned)
    before_school = F.col("start.event_ts") <= F.col("event_ts")
    still_held = F.col("until").isNull() | (F.col("until.event_ts") > F.col("event_ts"))
    enriched = (
        sc.join(versions, "school_id")
        .where(before_school & still_held)
        .select(
            F.col("event_id").alias("trigger_event_id"),
            F.lit("school").alias("kind"),
            "school_id", "school_name", "address", "student_id",
            F.coalesce("mesg", F.lit("null")).alias("combined_message"),
        )
    )
    return passthrough.unionByName(enriched)


def student_school_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge versioned student records with school records."""
    return merge_students_schools(students(spark, base_dir, once=False), schools(spark, base_dir))


def _null_text(c: str):
    return F.coalesce(F.col(c), F.lit("null"))


CLASS_KEY = ["school_id", "class_name"]


def class_rosters(st: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  dedup: bool = True, since: Column | None = None) -> DataFrame:
    """For each student row from ``since`` on, the class's sections and names so far, oldest first."""
    order = ["event_ts", "event_id"]
    out = running_list(st, CLASS_KEY, order, "event_ts", _null_text("section"), "_s",
                       newest_first=False, rows_per_chunk=rows_per_chunk, dedup=dedup)
    out = running_list(out, CLASS_KEY, order, "event_ts", _null_text("student_name"), "_n",
                       newest_first=False, rows_per_chunk=rows_per_chunk)
    out = out if since is None else out.where(F.col("event_ts") >= since)
    return out.select("event_id", "school_id", "class_name",
                      F.concat_ws(" - ", "_s", "_n").alias("roster"))


def class_section_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running class roster per student record (the class roster job, one row per record)."""
    return class_rosters(students(spark, base_dir, once=False))


def class_lists(st: DataFrame) -> DataFrame:
    """Each class as one student row: its last event, with all sections and all names in event order."""
    items = F.sort_array(F.collect_list(F.struct(
        "event_ts", "event_id", _null_text("section").alias("s"), _null_text("student_name").alias("n"))))
    return st.groupBy(*CLASS_KEY).agg(F.count(F.lit(1)).alias("row_count"), items.alias("_i")).select(
        *CLASS_KEY, "row_count", F.element_at("_i", -1)["event_ts"].alias("event_ts"), F.element_at("_i", -1)["event_id"].alias("event_id"),
        F.array_join(F.transform("_i", lambda x: x["s"]), ", ").alias("section"),
        F.array_join(F.transform("_i", lambda x: x["n"]), ", ").alias("student_name"),
    )


def final_rosters(st: DataFrame) -> DataFrame:
    """Each class's complete section and name lists, in event order."""
    return class_lists(st).select(*CLASS_KEY, "row_count", F.concat_ws(" - ", "section", "student_name").alias("roster"))


def class_roster_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete section and name lists of each class."""
    return final_rosters(students(spark, base_dir))


# Reference SQL (DuckDB dialect).

LATEST_STUDENT_VERSION_SQL = """
WITH s AS (SELECT DISTINCT ON (event_id) * FROM student_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY school_id, student_id
                                        ORDER BY seq DESC, event_ts, event_id) AS rn FROM s)
SELECT school_id, student_id, seq, mesg, student_name, event_id, event_ts FROM r WHERE rn = 1
"""

SCHOOL_ROSTER_SNAPSHOT_SQL = f"""
WITH lv AS ({LATEST_STUDENT_VERSION_SQL}),
     sc AS (SELECT DISTINCT ON (event_id) * FROM school_feed),
     ls AS (SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY event_ts DESC, event_id DESC) AS rn FROM sc)
SELECT lv.school_id, lv.student_id, lv.seq, lv.mesg, ls.school_name, ls.address
FROM lv LEFT JOIN ls ON lv.school_id = ls.school_id AND ls.rn = 1
"""

CLASS_ROSTER_FINAL_SQL = """
WITH s AS (SELECT DISTINCT ON (event_id) * FROM student_feed)
SELECT school_id, class_name, count(*) AS row_count,
       string_agg(coalesce(section, 'null'), ', ' ORDER BY event_ts, event_id) || ' - ' ||
       string_agg(coalesce(student_name, 'null'), ', ' ORDER BY event_ts, event_id) AS roster
FROM s GROUP BY school_id, class_name
"""

CLASS_SECTION_LISTS_SQL = """
WITH s AS (SELECT DISTINCT ON (event_id) * FROM student_feed)
SELECT event_id, school_id, class_name,
       string_agg(coalesce(section, 'null'), ', ') OVER w || ' - ' ||
       string_agg(coalesce(student_name, 'null'), ', ') OVER w AS roster
FROM s
WINDOW w AS (PARTITION BY school_id, class_name ORDER BY event_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STUDENT_SCHOOL_MERGE_SQL = """
WITH s AS (SELECT DISTINCT ON (event_id) * FROM student_feed),
     sc AS (SELECT DISTINCT ON (event_id) * FROM school_feed),
     m AS (SELECT *, max(seq) OVER (PARTITION BY school_id, student_id ORDER BY event_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM s),
     acc AS (SELECT school_id, student_id, mesg, event_ts AS start_ts,
                    lead(event_ts) OVER (PARTITION BY school_id, student_id ORDER BY event_ts, event_id) AS until_ts
             FROM m WHERE prior IS NULL OR seq > prior)
SELECT event_id AS trigger_event_id, 'student' AS kind, school_id, '' AS school_name, '' AS address,
       student_id, mesg AS combined_message
FROM s
UNION ALL
SELECT sc.event_id, 'school', sc.school_id, sc.school_name, sc.address, acc.student_id,
       coalesce(acc.mesg, 'null')
FROM sc JOIN acc ON sc.school_id = acc.school_id
WHERE acc.start_ts <= sc.event_ts AND (acc.until_ts IS NULL OR acc.until_ts > sc.event_ts)
"""
