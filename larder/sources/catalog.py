"""The warehouse in Spark's catalogue: seven tables and seven views that can be queried by name.

Tables are external. A dimension points to its newest version, and each month of a fact to the folder that holds it, so a
load only has to move these pointers. Nothing is copied, and views show new data without being declared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.store import complete_versions, month_folders

_MONTH_NAME = "date_format(make_date(f.year, f.month, 1), 'MMMM')"
_ITEM_REVENUE = "CAST(sum(CAST(f.item_subtotal AS DECIMAL(18,2))) AS DOUBLE)"
_ORDER_REVENUE = "sum(CASE WHEN f.is_first_item = 1 THEN CAST(f.order_total AS DECIMAL(18,2)) END)"


def _ratio(part: str, whole: str) -> str:
    """A quotient with two decimals, rounded half away from zero; 11 decimals or more are kept until then."""
    return f"CAST(round(CAST({part} AS DECIMAL(18,2)) / CAST({whole} AS DECIMAL(10,0)), 2) AS DOUBLE)"


#: The views by name. They read the tables ``fact_order_items f``, ``fact_reservations`` and the dimensions.
VIEWS = {
    "revenue_by_month_category": f"""
        SELECT f.year, f.month, {_MONTH_NAME} AS month_name, p.category, count(DISTINCT f.order_id) AS orders,
               sum(f.quantity) AS units, {_ITEM_REVENUE} AS revenue,
               {_ratio("sum(CAST(f.unit_price AS DECIMAL(18,2)))", "count(*)")} AS avg_item_price
        FROM {{schema}}.fact_order_items f JOIN {{schema}}.dim_product p ON f.product_id = p.product_id
        WHERE f.is_cancelled = 0 GROUP BY f.year, f.month, p.category""",
    "activity_by_location": f"""
        SELECT f.location_id, l.restaurant_name, l.address, l.latitude, l.longitude, count(DISTINCT f.user_id) AS customers,
               count(DISTINCT f.order_id) AS orders, {_ratio(_ORDER_REVENUE, "count(DISTINCT f.order_id)")} AS avg_ticket,
               {_ITEM_REVENUE} AS revenue
        FROM {{schema}}.fact_order_items f JOIN {{schema}}.dim_location l ON f.location_id = l.location_id
        WHERE f.is_cancelled = 0 GROUP BY f.location_id, l.restaurant_name, l.address, l.latitude, l.longitude""",
    "order_outcomes": f"""
        SELECT f.year, f.month, {_MONTH_NAME} AS month_name, r.name AS restaurant_name, count(*) AS orders,
               sum(f.is_delivered) AS delivered, sum(f.is_cancelled) AS cancelled,
               {_ratio("100 * sum(f.is_cancelled)", "count(*)")} AS cancellation_pct
        FROM {{schema}}.fact_order_items f JOIN {{schema}}.dim_restaurant r ON f.restaurant_id = r.restaurant_id
        WHERE f.is_first_item = 1 GROUP BY f.year, f.month, r.name""",
    "warehouse_peak_hours": """
        SELECT CAST(time_id % 100 AS INT) AS hour, date_format(day, 'EEEE') AS weekday_name, CAST(weekday(day) >= 5 AS INT) AS is_weekend,
               sum(reservations) AS reservations, sum(guests) AS guests, sum(orders) AS orders,
               CAST(sum(revenue) AS DOUBLE) AS revenue
        FROM (SELECT time_id, to_date(CAST(time_id DIV 100 AS STRING), 'yyyyMMdd') AS day, 1 AS reservations, party_size AS guests,
                     0 AS orders, CAST(0 AS DECIMAL(18,2)) AS revenue FROM {schema}.fact_reservations WHERE time_id IS NOT NULL
              UNION ALL
              SELECT time_id, to_date(CAST(time_id DIV 100 AS STRING), 'yyyyMMdd'), 0, 0, 1, CAST(order_total AS DECIMAL(18,2))
              FROM {schema}.fact_order_items WHERE is_cancelled = 0 AND is_first_item = 1)
        GROUP BY 1, 2, 3""",
    "customer_frequency": f"""
        SELECT u.user_id, u.name, u.email, coalesce(o.orders, 0) AS orders, coalesce(r.reservations, 0) AS reservations,
               coalesce(o.orders, 0) + coalesce(r.reservations, 0) AS interactions, CAST(coalesce(o.spend, 0) AS DOUBLE) AS total_spend,
               CASE WHEN o.orders > 0 THEN {_ratio("o.spend", "o.orders")} END AS avg_spend,
               to_date(CAST(o.first DIV 100 AS STRING), 'yyyyMMdd') AS first_order_date,
               to_date(CAST(o.last DIV 100 AS STRING), 'yyyyMMdd') AS last_order_date
        FROM {{schema}}.dim_user u
        LEFT JOIN (SELECT user_id, sum(is_first_item) AS orders, {_ORDER_REVENUE} AS spend, min(time_id) AS first, max(time_id) AS last
                   FROM {{schema}}.fact_order_items f GROUP BY user_id) o ON u.user_id = o.user_id
        LEFT JOIN (SELECT user_id, count(*) AS reservations FROM {{schema}}.fact_reservations GROUP BY user_id) r ON u.user_id = r.user_id
        WHERE u.role = 'customer'""",
    "restaurant_category_trends": f"""
        SELECT f.year, f.month, {_MONTH_NAME} AS month_name, p.category, p.restaurant_name, sum(f.quantity) AS units,
               {_ITEM_REVENUE} AS revenue, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.user_id) AS customers
        FROM {{schema}}.fact_order_items f JOIN {{schema}}.dim_product p ON f.product_id = p.product_id
        WHERE f.is_cancelled = 0 GROUP BY f.year, f.month, p.category, p.restaurant_name""",
    "monthly_totals": f"""
        SELECT f.year, f.month, {_MONTH_NAME} AS month_name, CAST({_ORDER_REVENUE} AS DOUBLE) AS revenue,
               sum(f.is_first_item) AS orders, count(DISTINCT f.user_id) AS active_customers, sum(f.quantity) AS units
        FROM {{schema}}.fact_order_items f WHERE f.is_cancelled = 0 GROUP BY f.year, f.month""",
}
PARTITION = ("year", "month")


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, schema: str, name: str, columns: T.StructType, folder: str) -> None:
    """Create an external ORC table if there is none; one with a year and a month is partitioned by them."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    parts = f"PARTITIONED BY ({', '.join(PARTITION)})" if {*PARTITION} < {*columns.names} and name.startswith("fact_") else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({fields}) USING ORC OPTIONS (compression 'snappy') {parts} LOCATION {_quoted(folder)}")


def declare_views(spark: SparkSession, schema: str) -> None:
    """Create the seven views if there are none."""
    for name, query in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{name} AS {query.format(schema=schema)}")


def point_to_newest(spark: SparkSession, schema: str, name: str, path: str) -> None:
    """Let a declared table show what was last written to ``path``; a table that isn't declared is left alone."""
    if not spark.catalog.tableExists(f"{schema}.{name}"):
        return
    if not name.startswith("fact_"):
        spark.sql(f"ALTER TABLE {schema}.{name} SET LOCATION {_quoted(complete_versions(spark, path)[0])}")
    else:
        known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {schema}.{name}").collect()}
        for (year, month), folder in month_folders(spark, path).items():
            partition = f"PARTITION (year = {year}, month = {month})"
            change = f"{partition} SET" if f"year={year}/month={month}" in known else f"ADD {partition}"
            spark.sql(f"ALTER TABLE {schema}.{name} {change} LOCATION {_quoted(folder)}")
    spark.catalog.refreshTable(f"{schema}.{name}")


def describe(table: DataFrame, name: str, kind: str) -> DataFrame:
    """One row per column of a table or view: its type, the table's rows, and how many of them fill it."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"c{k}") for k, c in enumerate(table.columns)])
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{k}").alias("filled"))
                        for k, f in enumerate(table.schema)])
    return counts.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows", F.inline(columns)).select(
        "name", "kind", "column_name", "data_type", "rows", "filled")
