"""The history of a dimension: which attributes a key had, and from when to when.

A dimension arrives as dated snapshots that list every current key. A version is
a run of successive snapshots that list a key with the same attributes. The
history is a released table: each load extends it by the snapshots it
doesn't know yet and replaces it as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.releases import Release, current_release, read_release

HISTORY = "history"


def extend_versions(versions: DataFrame | None, snapshots: DataFrame, key: str) -> DataFrame:
    """Versions after further snapshots, all of which are later than those the versions come from.

    ``snapshots`` has ``snapshot_dt``, ``key`` (once a snapshot) and attributes. Versions have
    ``valid_from`` and ``valid_to`` instead, the latter missing while a version is current.
    """
    attributes = [c for c in snapshots.columns if c not in ("snapshot_dt", key)]
    # snapshots in order: a short list
    dates = snapshots.select("snapshot_dt").distinct().withColumn("n", F.row_number().over(Window.orderBy("snapshot_dt")))
    listed = snapshots.join(dates, "snapshot_dt").select(key, *attributes, F.col("snapshot_dt").alias("valid_from"), "n")
    if versions is not None:  # what is current stands before the first new snapshot
        listed = listed.union(versions.where("valid_to IS NULL").select(key, *attributes, "valid_from", F.lit(0).alias("n")))
    order = Window.partitionBy(key).orderBy("n")
    look = F.struct(*attributes)
    goes_on = (F.lag("n").over(order) == F.col("n") - 1) & F.lag(look).over(order).eqNullSafe(look)
    runs = (listed.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("new").over(order))
            .groupBy(key, "run", *attributes).agg(F.min("valid_from").alias("valid_from"), F.max("n").alias("last")))
    after = dates.select((F.col("n") - 1).alias("last"), F.date_sub("snapshot_dt", 1).alias("valid_to"))
    found = runs.join(after, "last", "left").select(key, *attributes, "valid_from", "valid_to")
    return found if versions is None else versions.where("valid_to IS NOT NULL").select(*found.columns).union(found)


def load_snapshots(spark: SparkSession, root: str, snapshots: DataFrame, key: str) -> DataFrame:
    """Extends the history stored under ``root`` and returns it.

    Snapshots that aren't later than the last one loaded are known, or came too
    late, and change nothing; so loading one again is harmless.
    """
    known = current_release(spark, root)
    if known:
        snapshots = snapshots.where(F.col("snapshot_dt") > F.to_date(F.lit(known["run_date"]), "yyyyMMdd"))
    last = snapshots.agg(F.max("snapshot_dt")).first()[0]
    if last:
        release = Release(spark, root, last, (HISTORY,))
        release.write(HISTORY, extend_versions(read_release(spark, root).get(HISTORY), snapshots, key))
        release.commit()
    found = read_release(spark, root)
    return found[HISTORY] if found else extend_versions(None, snapshots, key)


def lines_by_version(lines: DataFrame, versions: DataFrame, key: str = "prod_key") -> DataFrame:
    """Each version with the number and revenue of the sale lines dated within it.

    Lines are summed by key and day before they meet the periods, so a key that
    holds a large share of all lines is a few hundred rows.
    """
    days = lines.groupBy(key, "trans_dt").agg(F.count("*").alias("n"), F.sum("sales_amt").alias("amt")).withColumnRenamed(key, "_key")
    within = ((F.col("_key") == F.col(key)) & (F.col("trans_dt") >= F.col("valid_from"))
              & F.coalesce(F.col("trans_dt") <= F.col("valid_to"), F.lit(True)))
    return (versions.join(days, within, "left").groupBy(*versions.columns)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"), F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
