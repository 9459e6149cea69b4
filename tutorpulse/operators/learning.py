"""How long students keep learning a subject, and how many classes the next weeks will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorpulse.functions.expressions import parse_json
from tutorpulse.operators.prepaid import teacher_missed

PAUSE_DAYS = 60
WEEKS_AHEAD = 4
#: Numbers of past weeks whose mean may serve as the forecast.
CANDIDATE_WEEKS = (2, 4, 8, 12)


def _enrolments(student_course: DataFrame, course: DataFrame) -> DataFrame:
    streams = course.select(F.col("id").alias("course_id"), "stream")
    return (student_course.select(F.col("id").alias("student_course_id"), "student_id", "course_id")
            .join(streams, "course_id", "left").drop("course_id"))


def learning_survival_curve(class_log: DataFrame, student_course: DataFrame, course: DataFrame,
                            as_of: dt.date, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Share of a subject's learners still learning after so many days, wherever someone stopped.

    This is the product-limit estimate: learners whose last class is at most ``pause_days`` before
    ``as_of`` may go on, so they count among those at risk for as long as they have been seen, and
    never as stopped. Classes are reduced per enrolment before the join, and the curve is worked out
    on one row per subject and number of days.
    """
    per_enrolment = (class_log.filter(F.col("class_taken_on") <= F.lit(as_of))
                     .select("student_course_id", F.when(~teacher_missed(parse_json(F.col("meta"))),
                                                         F.col("class_taken_on")).alias("held_on"))
                     .groupBy("student_course_id")
                     .agg(F.min("held_on").alias("first"), F.max("held_on").alias("last"))
                     .filter(F.col("first").isNotNull()))
    learners = (per_enrolment.join(_enrolments(student_course, course), "student_course_id")
                .groupBy("student_id", "stream").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    tenures = learners.groupBy("stream", F.datediff("last", "first").alias("tenure")).agg(
        F.count("*").alias("learners"),
        F.count_if(F.datediff(F.lit(as_of), "last") > pause_days).alias("stopped"))
    longer = Window.partitionBy("stream").orderBy(F.desc("tenure"))
    shorter = Window.partitionBy("stream").orderBy("tenure")
    return (tenures.withColumn("at_risk", F.sum("learners").over(longer))
            .withColumn("survival", F.product(1 - F.col("stopped") / F.col("at_risk")).over(shorter))
            .filter("stopped > 0").select("stream", "tenure", "at_risk", "stopped", "survival"))


def weekly_classes(class_log: DataFrame, student_course: DataFrame, course: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """``stream, weeks_back, classes``; 0 is the week that ends on ``as_of``, -1 the one after."""
    back = F.floor(F.datediff(F.lit(as_of), "class_taken_on") / 7).cast("int").alias("weeks_back")
    per_enrolment = (class_log.filter(F.col("class_taken_on").isNotNull())
                     .groupBy("student_course_id", back).agg(F.count("*").alias("classes")))
    return (per_enrolment.join(_enrolments(student_course, course), "student_course_id", "left")
            .groupBy("stream", "weeks_back").agg(F.sum("classes").alias("classes")))


def best_span(weekly: DataFrame, candidates: tuple[int, ...] = CANDIDATE_WEEKS,
              ahead: int = WEEKS_AHEAD) -> int:
    """How many past weeks to average, chosen by how well that would have forecast earlier weeks.

    Every past week in turn serves as the present: the mean of the weeks up to it is compared with
    the ``ahead`` weeks that followed, which it hasn't seen. Weeks without enough history before them
    are left out. Only one error per candidate reaches Spark's driver.
    """
    past = weekly.filter("weeks_back >= 0")
    oldest = past.agg(F.max("weeks_back")).first()[0]
    latest_start = -1 if oldest is None else oldest - max(candidates) + 1
    if latest_start < ahead:
        return ahead
    week = F.col("weeks_back")
    spans = F.array(*[F.lit(n) for n in candidates])
    seen = (past.select("stream", "classes", week, F.explode(spans).alias("span"))
            .select("stream", "span", F.explode(F.sequence(week - F.col("span") + 1, week)).alias("present"),
                    (F.col("classes") / F.col("span")).alias("mean"), F.lit(0.0).alias("actual")))
    came = (past.select("stream", "classes", week, F.explode(spans).alias("span"))
            .select("stream", "span", F.explode(F.sequence(week + 1, week + ahead)).alias("present"),
                    F.lit(0.0).alias("mean"), (F.col("classes") / ahead).alias("actual")))
    errors = (seen.unionAll(came).filter(F.col("present").between(ahead, latest_start))
              .groupBy("stream", "span", "present").agg(F.sum("mean").alias("mean"), F.sum("actual").alias("actual"))
              .groupBy("span").agg(F.round(F.sum(F.abs(F.col("mean") - F.col("actual"))), 6).alias("error")))
    return errors.orderBy("error", "span").first().span


def class_demand_forecast(class_log: DataFrame, student_course: DataFrame, course: DataFrame,
                          as_of: dt.date, ahead: int = WEEKS_AHEAD) -> DataFrame:
    """Expected and actual classes per subject in each of the ``ahead`` weeks after ``as_of``.

    Covers subjects with a class in the 28 days up to ``as_of``, the last day of a week. The forecast
    is a mean of past weeks; ``best_span`` chooses how many. Classes after ``as_of`` only change the
    actual numbers.
    """
    weekly = weekly_classes(class_log, student_course, course, as_of)
    span = best_span(weekly, ahead=ahead)
    week, n = F.col("weeks_back"), F.col("classes")

    def classes(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    per_stream = weekly.groupBy("stream").agg(
        classes(week.between(0, 3)).alias("recent"), (classes(week.between(0, span - 1)) / span).alias("forecast"),
        *[classes(week == -i).alias(f"week_{i}") for i in range(1, ahead + 1)]).filter("recent > 0")
    rows = F.array(*[F.struct(F.lit(as_of + dt.timedelta(days=7 * i - 6)).alias("week"), F.col("forecast"),
                              F.col(f"week_{i}").alias("actual")) for i in range(1, ahead + 1)])
    return per_stream.select("stream", F.inline(rows))
