"""Raw tables of the tutoring business, read with declared schemas.

Reading with a declared schema keeps jobs stable when files gain columns or when a writer
changes a type, and lets the Parquet reader prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,2)"

SCHEMAS: dict[str, str] = {
    "page_events": (
        "event_id string, event_ts_ist timestamp_ntz, user_id string, page_url string, "
        "page_name string, platform string, received_at timestamp_ntz"
    ),
    "students": (
        "student_id string, student_name string, grade string, country string, "
        "signed_up_at timestamp_ntz"
    ),
    "course": "id string, stream string, grade string, title string",
    "student_course": (
        "id string, student_id string, course_id string, access_type string, "
        "created_at timestamp_ntz"
    ),
    "payment": (
        "payment_id string, student_id string, teacher_id string, grade string, paid_on date, "
        f"invoice_number string, coupon_code string, amount {MONEY}, "
        "currency_conversion_rate decimal(18,6), no_classes int, enrollment_type_new string"
    ),
    "payment_link": (
        f"id string, invoice_id string, amount {MONEY}, currency string, credits_used {MONEY}, "
        f"meta struct<credits_data: struct<applied_credits: {MONEY}>>"
    ),
    "payment_link_changes": (
        "change_id string, link_id string, op string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, invoice_id string, amount {MONEY}, currency string, "
        f"credits_used {MONEY}, meta struct<credits_data: struct<applied_credits: {MONEY}>>"
    ),
    "payout_change": "student_id string, change_date date, source string",
    "course_fee": (
        "id string, enrollment_type string, "
        "meta struct<student_payment_link_id: string, ccw_payment_link_id: string>"
    ),
    "class_log": (
        "id string, student_course_id string, teacher_id string, class_taken_on date, meta string"
    ),
    "class_payout": (
        f"id string, class_log_id string, amount {MONEY}, amount_pre_tax {MONEY}, meta string, "
        "created_at timestamp_ntz"
    ),
    "examinations": "student_id string, subject_name string, taken_at timestamp_ntz",
    "machine_activity": (
        "machine_id bigint, process_id bigint, activity_type string, timestamp double"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema.

    JSON columns may repeat a key, so the session is told to accept that when it parses them.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, base_dir, name) for name in names}
