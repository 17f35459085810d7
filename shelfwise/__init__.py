"""Retail sales and stock analytics on Spark.

The package turns point-of-sale lines, daily stock snapshots and a fiscal
calendar into a weekly fact per store and product, checks and loads the daily
feed, publishes dated snapshots and answers the dashboard's questions.

Layout:

- ``sources``: table readers, raw CSV feed parsing, landing-area listing,
  and the writers that publish facts, dimensions and exports.
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame -> DataFrame building blocks (line dedup,
  snapshot reduction, week attachment, metrics, fact assembly, checks).
- ``plans``: jobs that read the tables under a root folder and run one
  question end to end; each takes ``(spark, root)``.
- ``streaming``: Structured Streaming versions of the weekly totals and the
  weekly closing stock.
"""

__all__ = ["session"]
