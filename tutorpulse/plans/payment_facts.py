"""Keeps the payment fact table current as payments and their checkout links change.

State lives in three tables below one folder, each bucketed by a hash of its key so that a
batch rewrites only the buckets it touches: current payments, current links and the facts.
A run replaces changed payment and link rows, then recomputes the fact rows that can differ:
payments in the batch, payments whose link is in the batch, and all payments of students
whose transfer-cohort membership changed (a new transfer payment or payout-scheme change).

Every table here grows with the business, so the joins carry a ``merge`` hint: both sides are
shuffled between executors, and none is gathered on the driver to be broadcast, batch after batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorpulse.operators import payments as P
from tutorpulse.plans.tables import read_table, replace_rows
from tutorpulse.sources.tables import SCHEMAS

KEY_BUCKETS = 64

FACTS = {
    "payment_id": "string", "student_id": "string", "paid_on": "date",
    "amount_inr_models": "decimal(18,2)", "amount_currency": "decimal(18,2)", "cur": "string",
    "invoice_id": "string", "no_classes": "int", "enrollment_type_new": "string",
    "currency_rpc_rounded": "decimal(18,1)", "inr_rpc_rounded": "decimal(18,1)",
    "payment_tags": "string", "in_transfer_cohort": "boolean",
}
FACT_COLUMNS = list(FACTS)
FACT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FACTS.items())


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(KEY_BUCKETS)).cast("int")


def _current(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = read_table(spark, path, f"{SCHEMAS[name]}, bucket int")
    if df is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return df.drop("bucket").hint("merge")


def merge_payment_facts(spark: SparkSession, state_dir: str, payment_batch: DataFrame,
                        link_batch: DataFrame, payout_change: DataFrame,
                        cutoff=P.COHORT_CUTOFF, version: str | None = None) -> DataFrame:
    """Apply one batch of new or changed payments and links; return the fact table.

    ``version`` names a column of both batches, such as an update time, that tells which of
    several rows with one id is the newest.
    """
    pay_dir = os.path.join(state_dir, "payment")
    link_dir = os.path.join(state_dir, "payment_link")
    fact_dir = os.path.join(state_dir, "payment_fact")

    new_payments = replace_rows(payment_batch.withColumn("bucket", _bucket("payment_id")), pay_dir,
                                "payment_id", "bucket", version)
    new_links = replace_rows(link_batch.withColumn("bucket", _bucket("id")), link_dir,
                             "id", "bucket", version)
    payment = _current(spark, pay_dir, "payment")
    link = _current(spark, link_dir, "payment_link")

    cohort = P.transfer_cohort(P.transfer_payments(payment, link), payout_change.hint("merge"),
                               cutoff).hint("merge")
    members = cohort.withColumn("_member", F.lit(True))
    in_cohort = F.coalesce("_member", F.lit(False))
    changed_ids = (new_payments.select("payment_id")
                   .unionByName(new_links.select(F.col("id").alias("payment_id"))))
    old_facts = read_table(spark, fact_dir, FACT_SCHEMA)
    if old_facts is not None:
        outdated = (old_facts.join(members, "student_id", "left")
                    .filter(F.col("in_transfer_cohort") != in_cohort))
        changed_ids = changed_ids.unionByName(outdated.select("payment_id"))
    affected = payment.join(changed_ids.distinct(), "payment_id", "left_semi")

    facts = (P.enrich_payments(affected, link)
             .join(members, "student_id", "left").withColumn("in_transfer_cohort", in_cohort)
             .select(*FACT_COLUMNS))
    replace_rows(facts.withColumn("bucket", _bucket("payment_id")), fact_dir,
                 "payment_id", "bucket")
    return spark.read.schema(FACT_SCHEMA).parquet(fact_dir).select(*FACT_COLUMNS)
