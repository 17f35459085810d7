"""Column names, keys and types of the retail tables."""

from pyspark.sql import types as T

# The weekly key of the fact: fiscal year and week, store and product.
WEEK = ["yr_num", "wk_num"]
WEEK_KEY = ["yr_num", "wk_num", "store_key", "prod_key"]
# The daily key of a stock snapshot.
DAY_KEY = ["cal_dt", "store_key", "prod_key"]

SALE_COLUMNS = [
    "trans_id", "line_no", "prod_key", "store_key", "trans_dt", "trans_time",
    "sales_qty", "sales_price", "sales_amt", "discount", "sales_cost",
    "sales_mgrn", "ship_cost", "loaded_at",
]
SNAPSHOT_COLUMNS = [
    "cal_dt", "store_key", "prod_key", "inventory_on_hand_qty",
    "inventory_on_order_qty", "out_of_stock_flg", "waste_qty", "promotion_flg",
    "next_delivery_dt", "snapshot_ts",
]

# When several snapshots share a day key, the kept one has the latest
# snapshot_ts, then the greatest on-hand, on-order and flag, NULLs last.
SNAPSHOT_PRIORITY = [
    "snapshot_ts", "inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg",
]

MONEY = T.DecimalType(18, 2)

# Export names of the five source tables, as the daily extracts call them.
EXTRACT_TABLES = {
    "calendar": "fiscal_days",
    "inventory": "stock_snapshots",
    "product": "products",
    "sales": "txn_lines",
    "store": "shops",
}
EXTRACTS = sorted(EXTRACT_TABLES)

# Raw CSV feed columns, in the order the point-of-sale system writes them.
SALES_FEED_COLUMNS = [
    "trans_id", "prod_key", "store_key", "trans_dt", "trans_time", "sales_qty",
    "sales_price", "sales_amt", "discount", "sales_cost", "sales_mgrn", "ship_cost",
]
INVENTORY_FEED_COLUMNS = [
    "cal_dt", "store_key", "prod_key", "inventory_on_hand_qty",
    "inventory_on_order_qty", "out_of_stock_flg", "waste_qty", "promotion_flg",
    "next_delivery_dt",
]

# The published weekly fact, in its column order.
FACT_COLUMNS = [
    "yr_num", "wk_num", "store_key", "prod_key", "total_sales_qty",
    "total_sales_amt", "avg_sales_price", "inventory_on_hand_qty",
    "inventory_on_order_qty", "total_weekly_cost", "store_in_stock_percent",
    "low_stock_flg", "potential_low_stock_impact", "total_low_stock_impact",
    "no_stock_impact", "low_stock_instance", "no_stock_instances",
    "weeks_on_hand_supply",
]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
    "string": T.StringType(), "money": MONEY, "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name type, ..."`` using the few types the tables hold."""
    fields = [c.split() for c in columns.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


# Typed layouts of the five extracts, used to read their CSV files by column name.
TABLE_SCHEMAS = {
    "txn_lines": _schema(
        "trans_id bigint, line_no int, prod_key bigint, store_key bigint, trans_dt date, "
        "trans_time string, sales_qty money, sales_price money, sales_amt money, "
        "discount money, sales_cost money, sales_mgrn money, ship_cost money, "
        "loaded_at timestamp"),
    "stock_snapshots": _schema(
        "cal_dt date, store_key bigint, prod_key bigint, inventory_on_hand_qty money, "
        "inventory_on_order_qty money, out_of_stock_flg int, waste_qty money, "
        "promotion_flg boolean, next_delivery_dt date, snapshot_ts timestamp"),
    "products": _schema(
        "prod_key bigint, prod_name string, brand string, category string, subcategory string, "
        "uom string, list_price money, case_pack int, launch_dt date, discontinued_flg boolean"),
    "shops": _schema(
        "store_key bigint, store_name string, city string, region string, store_type string, "
        "sqft int, manager_id string, opened_dt date, closed_dt date"),
    "fiscal_days": _schema(
        "cal_dt date, cal_type_desc string, day_of_wk_num int, day_of_wk_desc string, "
        "yr_num int, wk_num int, yr_wk_num int, mnth_num int, yr_mnth_num int, qtr_num int"),
}
