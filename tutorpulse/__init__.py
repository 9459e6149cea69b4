"""tutorpulse: Spark jobs for the product and revenue questions of an online tutoring business.

Three families of analyses, each a chain of ``DataFrame -> DataFrame`` functions built from
native Spark expressions so that Catalyst plans them and they scale with the cluster:

* ``operators.retention`` - page-visit cohorts, day-N retention and the daily user lifecycle
  (gross adds, churn, winbacks).
* ``operators.payments``, ``operators.payouts``, ``operators.ledger``, ``operators.margins`` -
  unit economics: revenue per prepaid class, tutor payout and gross margin per class.
* ``operators.sequences`` - event-sequence reports: day-over-day rises, zero-filled counts and
  start-to-end durations.

``plans`` holds batch load and incremental-merge jobs that write tables, and ``streaming``
holds the Structured Streaming versions of the visit load and the live reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
