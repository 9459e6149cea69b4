"""Payment links as they were on any past day, and what later corrections did to closed months.

Links are corrected, deleted and recorded late. Their change log holds each state of a link with
the time of the change and the time it became known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.operators.payments import PAID_TAG, payment_tag

DELETE = "delete"
TOTAL = "decimal(28,2)"


def link_periods(changes: DataFrame) -> DataFrame:
    """The period in which each state of a link held, ``valid_to`` excluded; null if it still does.

    Of changes of one link at the same instant the one with the greatest id counts. A deletion ends
    a period and begins none.
    """
    per_instant = Window.partitionBy("link_id", "changed_at").orderBy(F.desc("change_id"))
    per_link = Window.partitionBy("link_id").orderBy("changed_at")
    return (changes.withColumn("place", F.row_number().over(per_instant)).filter("place = 1")
            .withColumn("valid_to", F.lead("changed_at").over(per_link))
            .filter(F.col("op") != DELETE)
            .select("link_id", F.col("changed_at").alias("valid_from"), "valid_to", "invoice_id", "amount",
                    "currency", "credits_used",
                    F.col("meta.credits_data.applied_credits").alias("applied_credits")))


def revenue_restatements(payment: DataFrame, changes: DataFrame) -> DataFrame:
    """Each month's paid revenue as known when the month closed, and as known now.

    A payment is paid if the latest change of its link known at the time isn't a deletion and its
    invoice id marks it as paid. ``added`` and ``removed`` count the payments that became paid or
    stopped being so after the close. Changes are reduced to whether they mean paid before the join,
    so no texts but ids are compared.
    """
    paid = (F.col("op") != DELETE) & (payment_tag(F.col("invoice_id")) == PAID_TAG)
    states = changes.select("link_id", "received_at", F.struct("changed_at", "change_id", paid.alias("paid"))
                            .alias("state"))
    payments = payment.select("payment_id", "amount", F.trunc("paid_on", "month").alias("month"))
    closes = F.add_months("month", 1).cast("timestamp_ntz")
    known = (payments.join(states, payments["payment_id"] == states["link_id"], "left")
             .groupBy("payment_id", "month", "amount")
             .agg(F.max(F.when(F.col("received_at") < closes, F.col("state")))["paid"].alias("at_close"),
                  F.max("state")["paid"].alias("now"))
             .select("month", "amount", F.coalesce("at_close", F.lit(False)).alias("at_close"),
                     F.coalesce("now", F.lit(False)).alias("now")))

    def total(which: str):
        return F.coalesce(F.sum(F.when(F.col(which), F.col("amount"))), F.lit(0)).cast(TOTAL)

    return (known.groupBy("month").agg(
        total("at_close").alias("closed_inr"), total("now").alias("current_inr"),
        F.count_if(F.col("now") & ~F.col("at_close")).alias("added"),
        F.count_if(F.col("at_close") & ~F.col("now")).alias("removed"))
        .select("month", "closed_inr", "current_inr",
                (F.col("current_inr") - F.col("closed_inr")).cast(TOTAL).alias("restated_inr"), "added", "removed"))
