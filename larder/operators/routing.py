"""Delivery routing over the pending-delivery queue.

Within a restaurant group the greedy nearest-neighbour walk always empties the
current zone first (orders there are at distance 0, oldest first) and then
moves to the nearest zone that still has orders, ties going to the zone whose
oldest order is oldest. So only the group's *distinct places* need ordering:
they are folded with ``aggregate`` over an array bounded by the number of
zones, each place carrying its own row of the (fixed-size) zone distance
matrix as a map. Orders are then numbered inside their place with a
skew-safe sequence, so a restaurant with a huge queue is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ranking import sequence_number
from larder.schemas import OPEN_ORDER_STATUSES

UNREACHABLE_KM = 999


def pending_deliveries(orders: DataFrame, users: DataFrame, restaurants: DataFrame,
                       zones_of_restaurants: DataFrame) -> DataFrame:
    """Home-delivery orders not yet delivered whose user and restaurant exist, oldest first."""
    o = orders.filter((F.col("delivery_type") == "delivery") & F.col("status").isin(*OPEN_ORDER_STATUSES))
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("customer"))
    r = restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name")).join(
        zones_of_restaurants.select("restaurant_id", F.col("zone").alias("restaurant_zone")), "restaurant_id", "left")
    return (o.join(u, "user_id").join(r, "restaurant_id")
            .select(F.col("id").alias("order_id"), "customer", "delivery_zone", "restaurant_name", "restaurant_zone",
                    F.col("total").cast("double").alias("total"), "status", "created_at")
            .orderBy(F.asc_nulls_last("created_at"), "order_id"))


def _age(created_at: Column, order_id: Column) -> Column:
    """Queue order: oldest first, missing timestamps last, then by id."""
    return F.struct(created_at.isNull().alias("late"), created_at.alias("at"), order_id.alias("id"))


def with_zone_distance(pairs: DataFrame, matrix: DataFrame, a: str, b: str, out: str = "km") -> DataFrame:
    """Add the symmetric zone distance of columns ``a`` and ``b``: 0 if equal, matrix km, else 999."""
    m = matrix.select(F.col("zone_a").alias("_za"), F.col("zone_b").alias("_zb"), F.col("km").alias("_mkm"))
    lo = F.least(F.col(a), F.col(b))
    hi = F.greatest(F.col(a), F.col(b))
    joined = pairs.join(m, (lo == F.col("_za")) & (hi == F.col("_zb")), "left")
    km = F.when(F.col(a) == F.col(b), F.lit(0)).otherwise(F.coalesce(F.col("_mkm"), F.lit(UNREACHABLE_KM)))
    return joined.withColumn(out, km.cast("long")).drop("_za", "_zb", "_mkm")


def delivery_leg_distances(pending: DataFrame, matrix: DataFrame) -> DataFrame:
    """Distance from each pending delivery's restaurant zone to its delivery zone."""
    legs = pending.select("order_id", F.col("restaurant_zone").alias("from_zone"), F.col("delivery_zone").alias("to_zone"))
    return with_zone_distance(legs, matrix, "from_zone", "to_zone").select("order_id", "from_zone", "to_zone", "km")


def restaurant_groups(pending: DataFrame) -> DataFrame:
    """One row per restaurant name with its oldest order's key and zone."""
    g = pending.groupBy("restaurant_name").agg(
        F.min(F.struct(_age(F.col("created_at"), F.col("order_id")).alias("age"),
                       F.col("restaurant_zone").alias("zone"))).alias("_o"))
    return g.select("restaurant_name", F.col("_o.age").alias("age"), F.col("_o.zone").alias("group_zone"))


def courier_assignment(pending: DataFrame, couriers: int = 2) -> DataFrame:
    """Deal restaurant groups out to couriers round-robin, oldest group first."""
    if not 1 <= couriers <= 10:
        raise ValueError("couriers must be between 1 and 10")
    numbered = sequence_number(restaurant_groups(pending), [], ["age", "restaurant_name"], "_pos")
    pos = F.col("_pos") - 1
    return numbered.select("restaurant_name", F.col("group_zone").alias("restaurant_zone"),
                           (pos % couriers + 1).cast("int").alias("courier"),
                           (F.floor(pos / couriers) + 1).cast("int").alias("stop_no"))


def _distance_rows(matrix: DataFrame) -> DataFrame:
    """For each zone, a map from every other connected zone to its km (the zone table is fixed-size)."""
    both = matrix.select(F.col("zone_a").alias("zone"), F.col("zone_b").alias("other"), "km").unionByName(
        matrix.select(F.col("zone_b").alias("zone"), F.col("zone_a").alias("other"), "km"))
    return both.groupBy("zone").agg(F.map_from_entries(F.collect_list(F.struct("other", "km"))).alias("dist"))


def nearest_neighbor_routes(pending: DataFrame, matrix: DataFrame) -> DataFrame:
    """Greedy delivery order per restaurant group: always the nearest unserved delivery next."""
    groups = restaurant_groups(pending)
    rows = (pending.join(groups.select("restaurant_name", "group_zone"), "restaurant_name")
            .withColumn("place", F.coalesce(F.col("delivery_zone"), F.col("group_zone")))
            .withColumn("age", _age(F.col("created_at"), F.col("order_id"))))
    dist = _distance_rows(matrix)
    places = (rows.groupBy("restaurant_name", "group_zone", "place")
              .agg(F.min("age").alias("oldest"), F.count(F.lit(1)).alias("n"))
              .join(dist.withColumnRenamed("zone", "place"), "place", "left"))
    per_group = (places.groupBy("restaurant_name", "group_zone")
                 .agg(F.collect_list(F.struct("place", "oldest", "n", "dist")).alias("todo"))
                 .join(dist.select(F.col("zone").alias("group_zone"), F.col("dist").alias("start_dist")),
                       "group_zone", "left"))

    def km_from(cur_place, cur_dist, place):
        return F.when(cur_place == place, F.lit(0)).otherwise(
            F.coalesce(F.try_element_at(cur_dist, place), F.lit(UNREACHABLE_KM))).cast("long")

    def step(state, _):
        todo = state["todo"]
        scored = F.transform(todo, lambda x, i: F.struct(km_from(state["place"], state["dist"], x["place"]).alias("km"),
                                                        x["oldest"].alias("oldest"), i.alias("i")))
        best = F.array_min(scored)
        chosen = F.try_element_at(todo, best["i"] + 1)
        visit = F.struct(chosen["place"].alias("place"), best["km"].alias("km"), chosen["n"].alias("n"))
        return F.struct(chosen["place"].alias("place"), chosen["dist"].alias("dist"),
                        F.filter(todo, lambda x: x["place"] != chosen["place"]).alias("todo"),
                        F.concat(state["route"], F.array(visit)).alias("route"))

    init = F.struct(F.col("group_zone").alias("place"), F.col("start_dist").alias("dist"), F.col("todo").alias("todo"),
                    F.array().cast("array<struct<place:string,km:bigint,n:bigint>>").alias("route"))
    folded = per_group.select("restaurant_name", F.aggregate(F.sequence(F.lit(1), F.size("todo")), init, step)
                              ["route"].alias("route"))
    visits = folded.select("restaurant_name", F.posexplode("route").alias("zone_rank", "v")).select(
        "restaurant_name", "zone_rank", F.col("v.place").alias("place"), F.col("v.km").alias("zone_km"),
        F.col("v.n").alias("n"))
    before = Window.partitionBy("restaurant_name").orderBy("zone_rank").rowsBetween(Window.unboundedPreceding, -1)
    visits = visits.withColumn("_offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = sequence_number(rows.select("order_id", "restaurant_name", "place", "age"),
                               ["restaurant_name", "place"], ["age"], "_k")
    return (numbered.join(visits, ["restaurant_name", "place"])
            .select("order_id", "restaurant_name", (F.col("_offset") + F.col("_k")).cast("int").alias("sequence"),
                    "place", F.when(F.col("_k") == 1, F.col("zone_km")).otherwise(F.lit(0)).cast("long").alias("leg_km")))


def courier_plan(assignment: DataFrame, routes: DataFrame, couriers: int = 2) -> DataFrame:
    """Per courier: stops, kilometres and orders; idle couriers show zeros, an empty queue gives no rows."""
    per_group = routes.groupBy("restaurant_name").agg(F.sum("leg_km").alias("km"), F.count(F.lit(1)).alias("orders"))
    per_courier = (assignment.join(per_group, "restaurant_name", "left").groupBy("courier")
                   .agg(F.count(F.lit(1)).alias("stops"), F.coalesce(F.sum("km"), F.lit(0)).alias("total_km"),
                        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders")))
    spark = assignment.sparkSession
    ids = spark.range(1, couriers + 1).select(F.col("id").cast("int").alias("courier"))
    if assignment.isEmpty():
        ids = ids.limit(0)
    return ids.join(per_courier, "courier", "left").select(
        "courier", F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
        F.coalesce("total_km", F.lit(0)).cast("long").alias("total_km"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders")).orderBy("courier")


def route_documents(plan: DataFrame, assignment: DataFrame, routes: DataFrame, pending: DataFrame) -> DataFrame:
    """One nested JSON document per courier: stops in order, each with its deliveries in sequence."""
    deliveries = routes.join(pending.select("order_id", "customer"), "order_id").select(
        "restaurant_name", F.struct("sequence", "order_id", "customer", F.col("place").alias("zone"), "leg_km").alias("d"))
    per_stop = deliveries.groupBy("restaurant_name").agg(F.sort_array(F.collect_list("d")).alias("deliveries"))
    stops = assignment.join(per_stop, "restaurant_name", "left").select(
        "courier", F.struct("stop_no", F.col("restaurant_name").alias("restaurant"), F.col("restaurant_zone").alias("zone"),
                            "deliveries").alias("s"))
    per_courier = stops.groupBy("courier").agg(F.sort_array(F.collect_list("s")).alias("_stops"))
    in_order = F.transform("_stops", lambda s: F.struct(s["restaurant"].alias("restaurant"), s["zone"].alias("zone"),
                                                         s["deliveries"].alias("deliveries")))
    docs = plan.join(per_courier, "courier", "left").select(
        "courier", F.to_json(F.struct("courier", "total_km", "total_orders", F.coalesce(in_order, F.array()).alias("stops"))).alias("document"))
    return docs.orderBy("courier")
