"""How stores and products trade: occasional demand, price response, breaks in performance, and gaps in the assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.planning import PAIR, sales_vs_plan
from shelfwise.schemas import WEEK


def full_weeks(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fiscal weeks of seven days that all lie within the dates sold, numbered from 0 in order.

    ``later`` is how many full weeks follow. ``lines`` have their week.
    """
    span = lines.where("yr_num IS NOT NULL").agg(F.min("trans_dt").alias("from"), F.max("trans_dt").alias("to"))
    weeks = calendar.groupBy(*WEEK).agg(F.count("*").alias("days"), F.min("cal_dt").alias("low"), F.max("cal_dt").alias("high"))
    full = weeks.join(F.broadcast(span), F.expr("days = 7 AND low >= `from` AND high <= `to`"))  # the span is one row
    order = Window.orderBy("low")  # weeks of the calendar: a short list
    return full.select(*WEEK, (F.row_number().over(order) - 1).alias("week"),
                       (F.count("*").over(Window.partitionBy()) - F.row_number().over(order)).alias("later"))


def occasional_demand(lines: DataFrame, calendar: DataFrame, decay: float = 0.9, cover: int = 95) -> DataFrame:
    """How often and how much each store sells of a product, the demand to expect per week, and the stock to hold.

    Frequency and size of demand are smoothed apart, as most products of a store
    don't sell every week: a mean or median of all weeks says little about
    either. A full week that n others follow weighs ``decay`` to the power of n.
    A store's weeks begin with the first in which it sold anything. ``cover_qty`` is
    the smallest weekly demand that ``cover`` per cent of the store's weeks don't exceed.
    """
    weeks = full_weeks(lines, calendar)
    sold = (lines.where("sales_qty > 0 AND prod_key IS NOT NULL").groupBy(*WEEK, *PAIR).agg(F.sum("sales_qty").alias("qty"))
            .join(weeks, WEEK))
    weight = F.pow(F.lit(float(decay)), F.col("later"))
    stores = sold.groupBy("store_key").agg((F.max("later") + 1).cast("int").alias("weeks"))
    total = F.aggregate(F.sequence(F.lit(0), F.col("weeks") - 1), F.lit(0.0), lambda s, n: s + F.pow(F.lit(float(decay)), n))
    demand = sold.groupBy(*PAIR).agg(F.sum(weight).alias("seen"), F.sum(weight * F.col("qty").cast("double")).alias("amount"),
                                     F.array_sort(F.collect_list("qty")).alias("sizes"))
    # weeks without demand come first in the order of size
    place = F.expr(f"CAST(({int(cover)} * weeks + 99) DIV 100 AS INT) - (weeks - size(sizes))")
    return (demand.join(stores.withColumn("total", total), "store_key")
            .select(*PAIR, ratio("seen", "total").alias("sale_chance"), ratio("amount", "seen").alias("mean_size"),
                    ratio("amount", "total").alias("expected_qty"),
                    F.when(place < 1, 0).otherwise(F.element_at("sizes", F.greatest(place, F.lit(1)))).cast("decimal(28,2)").alias("cover_qty")))


def price_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, the percentage by which the quantity sold changes with one per cent on the price.

    Least squares over weeks, each store and product measured against its own
    mean, so that dear products and large stores don't count as a response. The
    sums of squares are added up by Spark; no matrix is solved.
    """
    known = products.select("prod_key", "category")
    weekly = (lines.where("yr_num IS NOT NULL AND sales_qty > 0 AND sales_amt > 0").groupBy(*WEEK, *PAIR)
              .agg(F.sum("sales_qty").alias("qty"), F.sum("sales_amt").alias("amt")).join(known, "prod_key"))
    pair = Window.partitionBy("category", *PAIR)
    whole = lambda c: (F.col(c) * 100).cast("long").cast("double")  # whole numbers, so equal prices are equal
    log = weekly.withColumn("x", F.log(whole("amt") / whole("qty"))).withColumn("y", F.log(F.col("qty").cast("double")))
    apart = lambda c: F.when(F.min(c).over(pair) == F.max(c).over(pair), 0.0).otherwise(F.col(c) - F.avg(c).over(pair))
    first = F.row_number().over(pair.orderBy(*WEEK)) == 1
    sums = (log.select("category", apart("x").alias("x"), apart("y").alias("y"), first.cast("long").alias("first"))
            .groupBy("category").agg(F.count("*").alias("n_obs"), F.sum("first").alias("n_pairs"), F.sum(F.col("x") * F.col("x")).alias("xx"),
                                     F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy")))
    free = F.col("n_obs") - F.col("n_pairs") - 1
    slope = ratio("xy", "xx")
    rest = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select("category", "n_obs", "n_pairs", slope.alias("elasticity"),
                       F.when(free > 0, F.sqrt(ratio(ratio(rest, free), "xx"))).alias("std_error"))


def performance_breaks(lines: DataFrame, calendar: DataFrame, plans: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The week in which each store's revenue against plan changed its level, and how sure that is.

    Pettitt's rank test: for each week, how often later weeks beat earlier ones. The
    largest score marks the break, and ``p_value`` is the chance of such a score
    without any. Scores come from sums of ranks, so weeks are never paired.
    """
    reached = (sales_vs_plan(lines, plans).where("attainment_pct IS NOT NULL").join(full_weeks(lines, calendar), WEEK)
               .select("store_key", *WEEK, "week", F.col("attainment_pct").alias("x")))
    store = Window.partitionBy("store_key")
    order = store.orderBy("week")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # twice the rank, equal values sharing the mean of their places
    ranked = reached.withColumn("rank", 2 * F.rank().over(store.orderBy("x")) + F.count("*").over(Window.partitionBy("store_key", "x")) - 1)
    t = F.row_number().over(order) - 1
    scored = (ranked.select("store_key", *WEEK, F.count("*").over(store).alias("n_weeks"), t.alias("t"),
                            (t * (F.count("*").over(store) + 1) - F.sum("rank").over(before)).alias("shift_score"),
                            F.avg("x").over(before).alias("before_pct"), F.avg("x").over(onward).alias("after_pct")).where("t > 0"))
    best = F.max_by(F.struct("n_weeks", *WEEK, "shift_score", "before_pct", "after_pct"), F.struct(F.abs("shift_score"), -F.col("t")))
    n, score = F.col("n_weeks").cast("double"), F.col("shift_score").cast("double")
    chance = F.least(2 * F.exp(-6 * score * score / (n * n * n + n * n)), F.lit(1.0))
    return (scored.groupBy("store_key").agg(best.alias("b")).select("store_key", "b.*").withColumn("p_value", chance)
            .withColumn("changed", F.col("p_value") <= alpha))


def assortment_gaps(lines: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Products that an open store doesn't sell although stores with a similar sales mix do.

    Two stores are as similar as the cosine between their revenues by product.
    ``n_stores`` similar stores sell the product; ``expected_revenue`` is the
    store's revenue times the product's mean share in all other stores, weighted by
    similarity. Closed or unknown stores and discontinued or unknown products
    still count towards the sales mix, but get no row.

    Lines are summed up by store and product first, so a product meets itself once
    for each two stores however often it sells, and the sums for a pair of stores
    are formed before they are shuffled.
    """
    store = Window.partitionBy("store_key")
    amt = F.col("amt")
    mix = (lines.where("sales_amt > 0 AND prod_key IS NOT NULL AND store_key IS NOT NULL")
           .groupBy(*PAIR).agg(F.sum("sales_amt").cast("double").alias("amt"))
           .select(*PAIR, F.sum(amt).over(store).alias("revenue"), (amt / F.sum(amt).over(store)).alias("share"),
                   (amt / F.sqrt(F.sum(amt * amt).over(store))).alias("direction")))
    own = mix.join(shops.where("closed_dt IS NULL"), "store_key", "left_semi")
    others = mix.withColumnRenamed("store_key", "other")
    alike = (own.join(others.select("other", "prod_key", F.col("direction").alias("towards")), "prod_key").where("store_key <> other")
             .groupBy("store_key", "other").agg(F.sum(F.col("direction") * F.col("towards")).alias("similarity"), F.first("revenue").alias("revenue"))
             .withColumn("total", F.sum("similarity").over(store)))
    offered = others.join(products.where("NOT coalesce(discontinued_flg, false)"), "prod_key", "left_semi").select("other", "prod_key", "share")
    expected = (alike.join(offered, "other").groupBy(*PAIR)
                .agg(F.count("*").alias("n_stores"), F.first(F.col("revenue") / F.col("total")).alias("scale"),
                     F.sum(F.col("similarity") * F.col("share")).alias("share")))
    return (expected.join(own.select(*PAIR), PAIR, "left_anti")
            .select(*PAIR, "n_stores", (F.col("scale") * F.col("share")).alias("expected_revenue")))
