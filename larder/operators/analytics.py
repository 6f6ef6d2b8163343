"""Analysis jobs on the canonical operational tables, plus combined reports.

``consumption_trends``, ``peak_hours`` and ``monthly_growth`` are the three
analysis results the daily run publishes. Unlike the warehouse views they read
the canonical tables directly: peak hours and growth count every non-cancelled
order with a timestamp, whether or not its items are known dishes.

The approximate reports use mergeable sketches (Datasketches HLL for distinct
counts, Greenwald-Khanna for quantiles) so that partial aggregates combine
map-side and no group is ever materialised as a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import cents, div_round, hundredths_to_double, mean_money, round_money
from larder.functions.ranking import top_k
from larder.functions.timeparts import weekday_name
from larder.operators.warehouse import booked_at, order_item_lines

HLL_LG_K = 14  # 16384 buckets: ~0.8% relative standard error, exact for small sets
QUANTILE_ACCURACY = 10000  # rank error at most n / 10000


def _live_orders(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("status") != "cancelled") & F.col("created_at").isNotNull())


def consumption_trends(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Monthly orders, units, revenue and mean line price per dish category at current prices."""
    lines = order_item_lines(_live_orders(orders))
    priced = lines.join(dishes.select(F.col("id").alias("menu_id"), "price", "category"), "menu_id", "inner")
    agg = (priced.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "category")
           .agg(F.countDistinct("order_id").alias("orders"), F.sum("quantity").cast("long").alias("units"),
                F.sum(F.col("price") * F.col("quantity")).alias("_rev"), F.sum("price").alias("_price"),
                F.count(F.lit(1)).alias("_n")))
    return (agg.select("year", "month", "category", "orders", "units", round_money(F.col("_rev")).alias("revenue"),
                       mean_money(F.col("_price"), F.col("_n")).alias("avg_price"))
            .orderBy("year", "month", F.desc("revenue"), F.asc_nulls_first("category")))


def peak_hours(orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Orders, revenue, reservations and guests per hour and weekday (Sunday = 1)."""
    o = _live_orders(orders).select(F.col("created_at").alias("ts"), F.lit(0).alias("r"),
                                    F.lit(0).cast("long").alias("g"), F.lit(1).alias("o"), F.col("total").alias("v"))
    b = booked_at(bookings).filter(F.col("booked_at").isNotNull()).select(
        F.col("booked_at").alias("ts"), F.lit(1).alias("r"), F.col("party_size").cast("long").alias("g"),
        F.lit(0).alias("o"), F.lit(None).cast("decimal(18,2)").alias("v"))
    both = o.unionByName(b)
    agg = both.groupBy(F.hour("ts").alias("hour"), F.dayofweek("ts").alias("weekday")).agg(
        F.sum("r").cast("long").alias("reservations"), F.coalesce(F.sum("g"), F.lit(0)).cast("long").alias("guests"),
        F.sum("o").cast("long").alias("orders"), F.sum("v").alias("_rev"))
    day = F.date_add(F.lit("2023-12-30").cast("date"), F.col("weekday"))  # 2023-12-31 was a Sunday
    return (agg.select("hour", "weekday", weekday_name(day).alias("weekday_name"),
                       F.col("weekday").isin(1, 7).cast("int").alias("is_weekend"), "reservations", "guests", "orders",
                       F.coalesce(round_money(F.col("_rev")), F.lit(0.0)).alias("revenue"))
            .orderBy(F.desc(F.col("orders") + F.col("reservations")), "hour", "weekday"))


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Monthly orders, customers, revenue and ticket, with growth against the previous month present."""
    live = _live_orders(orders)
    monthly = live.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("user_id").alias("active_customers"),
        F.sum("total").alias("_sum"))
    monthly = monthly.withColumn("_rev_c", cents(F.round(F.col("_sum"), 2)))
    # One row per month: a global window over the aggregated months is small by construction.
    w = Window.orderBy("year", "month")
    prev_c = F.lag("_rev_c").over(w)
    prev_o = F.lag("orders").over(w)
    return monthly.select(
        "year", "month", "orders", "active_customers", hundredths_to_double(F.col("_rev_c")).alias("revenue"),
        mean_money(F.col("_sum"), F.col("orders")).alias("avg_ticket"),
        hundredths_to_double(prev_c).alias("prev_revenue"), prev_o.alias("prev_orders"),
        hundredths_to_double(div_round((F.col("_rev_c") - prev_c) * 10000, prev_c)).alias("revenue_growth_pct"),
        hundredths_to_double(div_round((F.col("orders") - prev_o) * 10000, prev_o)).alias("orders_growth_pct"),
    ).orderBy("year", "month")


def top_category_months(trends: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue (month, category) rows of the consumption trends."""
    ranked = top_k(trends, [], [F.desc("revenue"), "year", "month", F.asc_nulls_first("category")], k)
    return ranked.select("rank", "year", "month", "category", "orders", "units", "revenue", "avg_price").orderBy("rank")


def top_peak_hours(peaks: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hour and weekday slots by orders plus reservations."""
    ranked = top_k(peaks, [], [F.desc(F.col("orders") + F.col("reservations")), "hour", "weekday"], k)
    return ranked.select("rank", "hour", "weekday", "weekday_name", "is_weekend", "reservations", "guests", "orders",
                         "revenue").orderBy("rank")


def restaurant_scorecard(restaurants: DataFrame, zones_of_restaurants: DataFrame, orders: DataFrame,
                         bookings: DataFrame, dishes: DataFrame) -> DataFrame:
    """One row per restaurant: zone, order outcomes, delivered revenue, active bookings and available dishes."""
    o = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        F.sum(F.when(F.col("status") == "delivered", F.col("total"))).alias("_rev"))
    b = bookings.filter(F.col("status") == "reserved").groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("party_size").cast("long").alias("guests"))
    d = dishes.filter(F.col("available")).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("available_dishes"))
    z = zones_of_restaurants.select(F.col("restaurant_id").alias("id"), "zone")
    joined = (restaurants.select("id", "name").join(z, "id", "left")
              .join(o.withColumnRenamed("restaurant_id", "id"), "id", "left")
              .join(b.withColumnRenamed("restaurant_id", "id"), "id", "left")
              .join(d.withColumnRenamed("restaurant_id", "id"), "id", "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return joined.select(F.col("id").alias("restaurant_id"), "name", "zone", zero("orders"), zero("delivered"),
                         zero("cancelled"), F.coalesce(round_money(F.col("_rev")), F.lit(0.0)).alias("delivered_revenue"),
                         zero("bookings"), zero("guests"), zero("available_dishes"))


def customer_360(users: DataFrame, orders: DataFrame, bookings: DataFrame, referrals: DataFrame) -> DataFrame:
    """One row per customer: orders and spend, bookings and cancellations, direct referrals, first and last order."""
    o = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("_spend"),
                                      F.min("created_at").alias("first_order_at"),
                                      F.max("created_at").alias("last_order_at"))
    b = bookings.groupBy("user_id").agg(F.count(F.lit(1)).alias("bookings"),
                                        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled_bookings"))
    known = users.select(F.col("id").alias("referred_id"))
    r = (referrals.filter(F.col("referrer_id") != F.col("referred_id"))
         .join(known, "referred_id", "left_semi")
         .groupBy(F.col("referrer_id").alias("user_id")).agg(F.countDistinct("referred_id").alias("referred")))
    customers = users.filter(F.col("role") == "customer").select(F.col("id").alias("user_id"), "name", "email")
    joined = customers.join(o, "user_id", "left").join(b, "user_id", "left").join(r, "user_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return joined.select("user_id", "name", "email", zero("orders"),
                         F.coalesce(round_money(F.col("_spend")), F.lit(0.0)).alias("spend"), zero("bookings"),
                         zero("cancelled_bookings"), zero("referred"), "first_order_at", "last_order_at")


def _hll(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per month and restaurant, with exact order counts."""
    live = _live_orders(orders)
    return live.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                        "restaurant_id").agg(F.count(F.lit(1)).alias("orders"),
                                             _hll("user_id").alias("customers_estimate"))


def approx_ticket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile order total per month."""
    live = _live_orders(orders)
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = live.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("year", "month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_restaurant_reach(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers and distinct dishes ordered per restaurant over the whole history."""
    per_order = orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"),
                                                    _hll("user_id").alias("customers_estimate"))
    lines = order_item_lines(orders)
    per_dish = lines.groupBy("restaurant_id").agg(_hll("menu_id").alias("dishes_estimate"))
    return (per_order.join(per_dish, "restaurant_id", "left")
            .select("restaurant_id", "orders", "customers_estimate",
                    F.coalesce(F.col("dishes_estimate"), F.lit(0.0)).alias("dishes_estimate")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again, per calendar month after it."""
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    # A customer's months are few, so one aggregation gives both the cohort and the months of return.
    active = _live_orders(orders).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    returns = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = returns.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("first"))
    share = F.round(F.col("customers").cast("decimal(18,0)") * 100 / F.col("cohort_size"), 2).cast("double")
    return counts.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since", "customers", "cohort_size", share.alias("retention_pct"))
