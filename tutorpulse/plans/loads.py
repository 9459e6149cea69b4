"""Load jobs that write clean tables: the visit table, parsed class logs, clean payouts and
the class margin fact table. Bad rows go to a quarantine table beside the clean one.

Each writer takes the output folder as an argument and overwrites only that folder, so a
rerun over the same input leaves the same table. The ``*_job`` functions run a load into a
fresh folder below the session's shared folder and return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tutorpulse.operators import ledger as L
from tutorpulse.operators import margins as M
from tutorpulse.operators import payouts as PO
from tutorpulse.plans.margin_jobs import MarginInputs
from tutorpulse.session import new_run_dir
from tutorpulse.sources import load_table
from tutorpulse.sources.tables import SCHEMAS

VISIT_SCHEMA = f"{SCHEMAS['page_events']}, event_date date"
VISIT_COLUMNS = ["event_id", "event_ts_ist", "event_date", "user_id", "page_url", "page_name",
                 "platform", "received_at"]

FACT_COLUMNS = [
    "segment", "class_log_id", "student_id", "teacher_id", "stream", "class_taken_on",
    "payment_id", "scf_enrollment_type", "payment_tags", "cur", "currency_rpc_rounded",
    "inr_rpc_rounded", "class_payout_og", "derived_region_payout", "gm_pct",
]


def valid_visit(df: DataFrame):
    return (F.col("event_id").isNotNull() & F.col("event_ts_ist").isNotNull()
            & F.col("page_url").isNotNull() & F.col("received_at").isNotNull()
            & (F.col("received_at") >= F.col("event_ts_ist")))


def clean_visits(events: DataFrame) -> DataFrame:
    """Valid visits, one per ``event_id``: the delivery with the earliest ``received_at``.

    Each task already drops all but the earliest delivery it has read, so however often an event
    was delivered, few of its rows are shuffled. Text is kept exactly as received.
    """
    deliveries = Window.partitionBy("event_id").orderBy("received_at")
    return (events.filter(valid_visit(events))
            .withColumn("delivery", F.row_number().over(deliveries)).filter("delivery = 1")
            .withColumn("event_date", F.to_date("event_ts_ist")).select(*VISIT_COLUMNS))


def bad_visits(events: DataFrame) -> DataFrame:
    return events.filter(~F.coalesce(valid_visit(events), F.lit(False)))


def write_visits(events: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the clean visit table partitioned by ``event_date`` and the quarantined rows."""
    bad_visits(events).write.mode("overwrite").parquet(quarantine_dir)
    # A rebalance lets adaptive execution split a busy day over several tasks and files.
    (clean_visits(events).hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(table_dir))


def read_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(VISIT_SCHEMA).parquet(table_dir).select(*VISIT_COLUMNS)


def page_events_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "page_events_ingest")
    table, quarantine = os.path.join(run, "visits"), os.path.join(run, "visits_quarantine")
    write_visits(load_table(spark, base_dir, "page_events"), table, quarantine)
    return read_visits(spark, table)


CLASS_LOG_COLUMNS = ["id", "student_course_id", "teacher_id", "class_taken_on",
                     "student_course_fee_id", "class_lapsed", "student_no_show",
                     "teacher_no_show", "teacher_no_show_present", "meta_valid"]


def invalid_class_logs(parsed: DataFrame) -> DataFrame:
    """Class logs whose ``meta`` is not valid JSON, as they came."""
    return (parsed.filter(~F.col("meta_valid"))
            .select("id", "student_course_id", "teacher_id", "class_taken_on",
                    F.col("invalid_meta").alias("meta")))


def write_parsed_class_log(class_log: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Parse ``meta`` once; write the typed class table and the rows with invalid JSON."""
    parsed = L.parse_class_log(class_log)
    parsed.write.mode("overwrite").parquet(table_dir)
    written = class_log.sparkSession.read.schema(parsed.schema).parquet(table_dir)
    invalid_class_logs(written).write.mode("overwrite").parquet(quarantine_dir)


def class_log_meta_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "class_log_meta_parse")
    table, quarantine = os.path.join(run, "class_log"), os.path.join(run, "class_log_quarantine")
    write_parsed_class_log(load_table(spark, base_dir, "class_log"), table, quarantine)
    return spark.read.parquet(table).select(*CLASS_LOG_COLUMNS)


def class_payout_clean_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "class_payout_clean_load")
    table = os.path.join(run, "class_payout")
    PO.clean_payouts(load_table(spark, base_dir, "class_payout")) \
        .write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def class_margin_facts(m: MarginInputs) -> DataFrame:
    """Cohort and baseline ledger rows with ``gm_pct`` for every row, free or paid."""
    parts = []
    for segment, members in (("cohort", True), ("baseline", False)):
        ledger = M.with_margin(m.ledger(members))
        parts.append(ledger.withColumn("segment", F.lit(segment)).select(*FACT_COLUMNS))
    return parts[0].unionByName(parts[1])


def write_class_margin_facts(m: MarginInputs, table_dir: str, quarantine_dir: str) -> StructType:
    """Write the fact table partitioned by month of ``class_taken_on``, plus bad class logs.

    Returns the schema of the facts.
    """
    m.write_parsed()
    classes, _ = m.parsed()
    invalid_class_logs(classes).write.mode("overwrite").parquet(quarantine_dir)
    facts = class_margin_facts(m).withColumn("month", F.trunc("class_taken_on", "month"))
    (facts.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
     .parquet(table_dir))
    return facts.schema


def class_margin_fact_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "class_margin_fact_build")
    table, quarantine = os.path.join(run, "class_margin_fact"), os.path.join(run, "quarantine")
    schema = write_class_margin_facts(MarginInputs.load(spark, base_dir), table, quarantine)
    return spark.read.schema(schema).parquet(table).select(*FACT_COLUMNS)


def orphan_reference_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from tutorpulse.operators.audits import orphan_reference_audit
    t = {n: load_table(spark, base_dir, n) for n in (
        "class_log", "student_course", "course", "course_fee", "payment", "payment_link")}
    return orphan_reference_audit(t["class_log"], t["student_course"], t["course"],
                                  t["course_fee"], t["payment"], t["payment_link"])


CLASS_LOG_META_PARSE_SQL = """
WITH classes AS (
  SELECT *,
    json_extract_string(jm, '$.student_course_fee_id') AS student_course_fee_id,
    CASE WHEN json_type(jm, '$.class_lapsed') = 'BOOLEAN'
         THEN CAST(json_extract(jm, '$.class_lapsed') AS BOOLEAN) END AS class_lapsed,
    CASE WHEN json_type(jm, '$.student_no_show') = 'BOOLEAN'
         THEN CAST(json_extract(jm, '$.student_no_show') AS BOOLEAN) END AS student_no_show,
    CASE WHEN json_type(jm, '$.teacher_no_show') = 'BOOLEAN'
         THEN CAST(json_extract(jm, '$.teacher_no_show') AS BOOLEAN) END AS teacher_no_show,
    COALESCE(json_type(jm, '$.teacher_no_show') <> 'NULL', FALSE) AS teacher_no_show_present,
    (meta IS NULL OR json_valid(meta)) AS meta_valid
  FROM (SELECT *, CASE WHEN json_valid(meta) THEN meta END AS jm FROM class_log)
)
SELECT id, student_course_id, teacher_id, class_taken_on, student_course_fee_id, class_lapsed,
  student_no_show, teacher_no_show, teacher_no_show_present, meta_valid
FROM classes"""

CLASS_PAYOUT_CLEAN_LOAD_SQL = """
WITH u AS (SELECT DISTINCT ON (id) * FROM class_payout ORDER BY id),
p AS (
  SELECT *,
    CASE WHEN json_type(jm, '$.no_show_payout') = 'BOOLEAN'
         THEN CAST(json_extract(jm, '$.no_show_payout') AS BOOLEAN) END AS no_show_payout,
    json_extract_string(jm, '$.region') AS region
  FROM (SELECT *, CASE WHEN json_valid(meta) THEN meta END AS jm FROM u)
)
SELECT id, class_log_id, amount, amount_pre_tax, no_show_payout, region,
  CASE WHEN region IN ('ROW 1', 'ROW 2') THEN 'ROW'
       WHEN region IN ('India', 'Indian Subcontinent') THEN 'India' ELSE region END
    AS derived_region_payout,
  CAST(CASE WHEN no_show_payout THEN amount_pre_tax * 4 ELSE amount_pre_tax END
       AS DECIMAL(18,2)) AS class_payout_og,
  created_at,
  COUNT(*) OVER (PARTITION BY class_log_id) AS payouts_for_class
FROM p"""

PAGE_EVENTS_INGEST_SQL = """
WITH v AS (
  SELECT * FROM page_events
  WHERE event_id IS NOT NULL AND event_ts_ist IS NOT NULL AND page_url IS NOT NULL
    AND received_at >= event_ts_ist
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS k FROM v
)
SELECT event_id, event_ts_ist, CAST(event_ts_ist AS DATE) AS event_date, user_id, page_url,
  page_name, platform, received_at
FROM r WHERE k = 1"""

ORPHAN_REFERENCE_AUDIT_SQL = """
WITH classes AS (
  SELECT *, json_extract_string(CASE WHEN json_valid(meta) THEN meta END,
                                '$.student_course_fee_id') AS fee_id
  FROM class_log
)
SELECT 'class_student_course' AS check_name, COUNT(*) AS checked,
  COUNT(*) FILTER (WHERE student_course_id IS NULL OR student_course_id NOT IN
                   (SELECT id FROM student_course WHERE id IS NOT NULL)) AS missing
FROM classes
UNION ALL
SELECT 'class_fee', COUNT(*),
  COUNT(*) FILTER (WHERE fee_id IS NULL OR fee_id NOT IN
                   (SELECT id FROM course_fee WHERE id IS NOT NULL))
FROM classes
UNION ALL
SELECT 'fee_payment', COUNT(*),
  COUNT(*) FILTER (WHERE COALESCE(meta.student_payment_link_id, meta.ccw_payment_link_id)
                   IS NULL OR COALESCE(meta.student_payment_link_id, meta.ccw_payment_link_id)
                   NOT IN (SELECT payment_id FROM payment WHERE payment_id IS NOT NULL))
FROM course_fee
UNION ALL
SELECT 'link_payment', COUNT(*),
  COUNT(*) FILTER (WHERE id IS NULL OR id NOT IN
                   (SELECT payment_id FROM payment WHERE payment_id IS NOT NULL))
FROM payment_link
UNION ALL
SELECT 'payment_link', COUNT(*),
  COUNT(*) FILTER (WHERE payment_id IS NULL OR payment_id NOT IN
                   (SELECT id FROM payment_link WHERE id IS NOT NULL))
FROM payment
UNION ALL
SELECT 'course_ref', COUNT(*),
  COUNT(*) FILTER (WHERE course_id IS NULL OR course_id NOT IN
                   (SELECT id FROM course WHERE id IS NOT NULL))
FROM student_course"""
