"""Property graph of users, restaurants, products, orders and zones, and queries over it.

Vertices are one DataFrame ``(label, id, name, category, status, delivery_type,
zone, total)``; edges are ``(type, src, dst, weight)`` with ids as text (zone
names for zones). Edges are kept only when both ends exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import top_k
from larder.operators.warehouse import order_item_lines

VERTEX_COLUMNS = ["label", "id", "name", "category", "status", "delivery_type", "zone", "total"]
EDGE_COLUMNS = ["type", "src", "dst", "weight"]
DEFAULT_ZONE = "Harbor Row"


def restaurant_zones(restaurants: DataFrame, zones: DataFrame, fallback: str = DEFAULT_ZONE) -> DataFrame:
    """Tag each restaurant with the highest-priority zone whose name occurs in its address, else ``fallback``.

    The zone list is a fixed-size reference table (it does not grow with the
    data), so it is broadcast and matched with a substring condition.
    """
    z = F.broadcast(zones.select(F.col("name").alias("zone"), F.lower("name").alias("_zl"), "priority"))
    matched = restaurants.select("id", "name", F.lower("address").alias("_al")).join(
        z, F.col("_al").contains(F.col("_zl")), "left")
    best = matched.groupBy("id", "name").agg(F.min_by("zone", "priority").alias("zone"))
    return best.select(F.col("id").alias("restaurant_id"), "name",
                       F.coalesce(F.col("zone"), F.lit(fallback)).alias("zone"))


def zone_edges(zone_links: DataFrame, zones: DataFrame) -> DataFrame:
    """Directed zone graph: each link between known zones in both directions, smallest km per pair."""
    names = zones.select(F.col("name").alias("_z"))
    known = (zone_links.join(names.withColumnRenamed("_z", "zone_a"), "zone_a", "left_semi")
             .join(names.withColumnRenamed("_z", "zone_b"), "zone_b", "left_semi"))
    both = known.select(F.col("zone_a").alias("src"), F.col("zone_b").alias("dst"), "km").unionByName(
        known.select(F.col("zone_b").alias("src"), F.col("zone_a").alias("dst"), "km"))
    return both.groupBy("src", "dst").agg(F.min("km").cast("int").alias("km"))


def order_contains_edges(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """One row per (order, known product) with the summed quantity of its lines."""
    lines = order_item_lines(orders).join(dishes.select(F.col("id").alias("menu_id")), "menu_id", "left_semi")
    return lines.groupBy("order_id", F.col("menu_id").alias("product_id")).agg(
        F.sum("quantity").cast("long").alias("quantity"))


def _vertex(df: DataFrame, label: str, **cols) -> DataFrame:
    out = [F.lit(label).alias("label")]
    for c in VERTEX_COLUMNS[1:]:
        expr = cols.get(c)
        out.append((expr if expr is not None else F.lit(None)).cast("double" if c == "total" else "string").alias(c))
    return df.select(*out)


def graph_vertices(users: DataFrame, restaurants: DataFrame, dishes: DataFrame, orders: DataFrame,
                   zones: DataFrame, zones_of_restaurants: DataFrame) -> DataFrame:
    """One vertex per user, restaurant, product, order and zone."""
    cat = F.col("category")
    r = restaurants.join(zones_of_restaurants.select(F.col("restaurant_id").alias("id"), "zone"), "id", "left")
    return (_vertex(users, "user", id=F.col("id"), name=F.col("name"))
            .unionByName(_vertex(r, "restaurant", id=F.col("id"), name=F.col("name"), zone=F.col("zone")))
            .unionByName(_vertex(dishes, "product", id=F.col("id"), name=F.col("name"),
                                 category=F.when(cat.isNull() | (F.trim(cat) == ""), F.lit("general")).otherwise(cat)))
            .unionByName(_vertex(orders, "order", id=F.col("id"), status=F.lower("status"),
                                 delivery_type=F.lower("delivery_type"), total=F.col("total")))
            .unionByName(_vertex(zones, "zone", id=F.col("name"), name=F.col("name"))))


def _edge(df: DataFrame, type_: str, src, dst, weight=None) -> DataFrame:
    w = (weight if weight is not None else F.lit(None)).cast("double")
    return df.select(F.lit(type_).alias("type"), src.cast("string").alias("src"), dst.cast("string").alias("dst"),
                     w.alias("weight"))


def referred_users(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """``(referrer_id, referred_id)``: who referred whom, each pair once and only if both users exist."""
    return (referrals.select("referrer_id", "referred_id").distinct()
            .join(users.select(F.col("id").alias("referrer_id")), "referrer_id", "left_semi")
            .join(users.select(F.col("id").alias("referred_id")), "referred_id", "left_semi"))


def graph_edges(users: DataFrame, restaurants: DataFrame, dishes: DataFrame, orders: DataFrame, zones: DataFrame,
                referrals: DataFrame, contains: DataFrame, zone_graph: DataFrame,
                zones_of_restaurants: DataFrame) -> DataFrame:
    """Edges of seven types, each kept only when both ends exist."""
    user_ids = users.select(F.col("id").alias("user_id"))
    rest_ids = restaurants.select(F.col("id").alias("restaurant_id"))
    placed_orders = (orders.select(F.col("id").alias("order_id"), "user_id", "restaurant_id")
                     .join(user_ids, "user_id", "left_semi").join(rest_ids, "restaurant_id", "left_semi"))
    placed = _edge(placed_orders, "placed", F.col("user_id"), F.col("order_id"))
    ordered_at = _edge(placed_orders, "ordered_at", F.col("order_id"), F.col("restaurant_id"))
    belongs = _edge(dishes.join(rest_ids, "restaurant_id", "left_semi"), "belongs_to", F.col("id"),
                    F.col("restaurant_id"))
    zone_names = zones.select(F.col("name").alias("zone"))
    located = _edge(zones_of_restaurants.join(zone_names, "zone", "left_semi"), "located_in",
                    F.col("restaurant_id"), F.col("zone"))
    referred = _edge(referred_users(referrals, users), "referred", F.col("referrer_id"), F.col("referred_id"))
    contains_kept = contains.join(placed_orders.select("order_id"), "order_id", "left_semi")
    contains_e = _edge(contains_kept, "contains", F.col("order_id"), F.col("product_id"), F.col("quantity"))
    connects = _edge(zone_graph, "connects", F.col("src"), F.col("dst"), F.col("km"))
    return (placed.unionByName(ordered_at).unionByName(belongs).unionByName(located).unionByName(referred)
            .unionByName(contains_e).unionByName(connects))


def graph_census(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex counts per label and edge counts per type."""
    v = vertices.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("n")).select(F.lit("vertex").alias("kind"), "label", "n")
    e = edges.groupBy(F.col("type").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("edge").alias("kind"), "label", "n")
    return v.unionByName(e)


def _edges_of(edges: DataFrame, type_: str) -> DataFrame:
    return edges.filter(F.col("type") == type_)


def _vertices_of(vertices: DataFrame, label: str) -> DataFrame:
    return vertices.filter(F.col("label") == label)


def co_purchases(contains: DataFrame, orders: DataFrame, dishes: DataFrame, k: int = 5) -> DataFrame:
    """The k product-name pairs most often bought together in non-cancelled orders.

    Pairs are formed inside each order only (p1 < p2 by id), so the pair volume
    is the sum over orders of C(distinct products, 2).
    """
    live = orders.filter(F.col("status") != "cancelled").select(F.col("id").alias("order_id"))
    items = contains.join(live, "order_id", "left_semi").select("order_id", "product_id")
    pairs = (items.alias("a").join(items.alias("b"), "order_id")
             .filter(F.col("a.product_id") < F.col("b.product_id"))
             .select(F.col("a.product_id").alias("p1"), F.col("b.product_id").alias("p2")))
    by_ids = pairs.groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n"))
    names = dishes.select(F.col("id"), F.col("name"))
    named = (by_ids.join(names.select(F.col("id").alias("p1"), F.col("name").alias("product_1")), "p1")
             .join(names.select(F.col("id").alias("p2"), F.col("name").alias("product_2")), "p2"))
    grouped = named.groupBy("product_1", "product_2").agg(F.sum("n").cast("long").alias("times_together"))
    return (top_k(grouped, [], [F.desc("times_together"), "product_1", "product_2"], k)
            .select("rank", "product_1", "product_2", "times_together").orderBy("rank"))


def top_customers(edges: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users ranked by orders placed (any status), with total spend rounded to a whole number."""
    placed = _edges_of(edges, "placed").select(F.col("src").cast("long").alias("user_id"),
                                                F.col("dst").cast("long").alias("order_id"))
    totals = orders.select(F.col("id").alias("order_id"), "total")
    per_user = placed.join(totals, "order_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("_spend"))
    named = per_user.join(users.select(F.col("id").alias("user_id"), "name", "email"), "user_id")
    agg = named.groupBy("name", "email").agg(F.sum("orders").cast("long").alias("orders"),
                                             F.sum("_spend").alias("_spend"))
    return (agg.select("name", "email", "orders", F.round(F.col("_spend"), 0).cast("double").alias("total_spend"))
            .orderBy(F.desc("orders"), "name", "email"))


def direct_referrals(edges: DataFrame, users: DataFrame, k: int = 10, sample: int = 5) -> DataFrame:
    """The k (name, email) groups with the most direct referrals, with up to ``sample`` referred names."""
    refs = _edges_of(edges, "referred").select(F.col("src").cast("long").alias("referrer_id"),
                                                F.col("dst").cast("long").alias("referred_id"))
    people = users.select(F.col("id"), "name", "email")
    with_ref = refs.join(people.select(F.col("id").alias("referrer_id"), "name", "email"), "referrer_id")
    counts = with_ref.groupBy("name", "email").agg(F.count(F.lit(1)).alias("referred"))
    leaders = top_k(counts, [], [F.desc("referred"), "name", "email"], k)
    # Sample names only for the k leading groups, keeping at most ``sample`` per group before collecting.
    leader_refs = with_ref.join(leaders.select("name", "email"), ["name", "email"], "left_semi").join(
        people.select(F.col("id").alias("referred_id"), F.col("name").alias("referred_name")), "referred_id")
    firsts = top_k(leader_refs, ["name", "email"], ["referred_name", "referred_id"], sample, "_r")
    samples = firsts.groupBy("name", "email").agg(
        F.sort_array(F.collect_list(F.struct("_r", "referred_name"))).alias("_s"))
    return (leaders.join(samples, ["name", "email"], "left")
            .select("rank", "name", "email", "referred",
                    F.coalesce(F.transform("_s", lambda s: s["referred_name"]),
                               F.array().cast("array<string>")).alias("sample_names"))
            .orderBy("rank"))


def best_sellers(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per restaurant name: how many non-cancelled orders contained each product."""
    orders = _vertices_of(vertices, "order").filter(F.col("status") != "cancelled").select(F.col("id").alias("order"))
    at = _edges_of(edges, "ordered_at").select(F.col("src").alias("order"), F.col("dst").alias("restaurant"))
    has = _edges_of(edges, "contains").select(F.col("src").alias("order"), F.col("dst").alias("product"))
    rest = _vertices_of(vertices, "restaurant").select(F.col("id").alias("restaurant"),
                                                       F.col("name").alias("restaurant_name"))
    prod = _vertices_of(vertices, "product").select(F.col("id").alias("product"), F.col("name").alias("product_name"),
                                                    "category")
    rows = (has.join(orders, "order", "left_semi").join(at, "order").join(rest, "restaurant").join(prod, "product"))
    return (rows.groupBy("restaurant_name", "product_name", "category")
            .agg(F.count(F.lit(1)).alias("times_ordered"))
            .orderBy("restaurant_name", F.desc("times_ordered"), "product_name", "category"))


def restaurant_revenue_by_zone(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Delivered orders and revenue (whole number) per restaurant name and zone."""
    delivered = _vertices_of(vertices, "order").filter(F.col("status") == "delivered").select(
        F.col("id").alias("order"), F.col("total").cast("decimal(18,2)").alias("total"))
    at = _edges_of(edges, "ordered_at").select(F.col("src").alias("order"), F.col("dst").alias("restaurant"))
    rest = _vertices_of(vertices, "restaurant").select(F.col("id").alias("restaurant"),
                                                       F.col("name").alias("restaurant_name"), "zone")
    rows = delivered.join(at, "order").join(rest, "restaurant")
    return (rows.groupBy("restaurant_name", "zone")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.round(F.sum("total"), 0).cast("double").alias("revenue"))
            .orderBy(F.desc("revenue"), "restaurant_name", "zone"))


def order_neighborhood(edges: DataFrame, vertices: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Customer, restaurant and each product of the given orders (one row per contains edge)."""
    ids = order_ids.select(F.col("order_id").cast("string").alias("order"))
    has = _edges_of(edges, "contains").select(F.col("src").alias("order"), F.col("dst").alias("product"),
                                              F.col("weight").cast("long").alias("quantity")).join(ids, "order", "left_semi")
    placed = _edges_of(edges, "placed").select(F.col("dst").alias("order"), F.col("src").alias("user"))
    at = _edges_of(edges, "ordered_at").select(F.col("src").alias("order"), F.col("dst").alias("restaurant"))
    users = _vertices_of(vertices, "user").select(F.col("id").alias("user"), F.col("name").alias("customer"))
    rests = _vertices_of(vertices, "restaurant").select(F.col("id").alias("restaurant"), F.col("name").alias("restaurant_name"))
    prods = _vertices_of(vertices, "product").select(F.col("id").alias("product"), F.col("name").alias("product_name"))
    rows = (has.join(placed, "order").join(at, "order").join(users, "user", "left").join(rests, "restaurant", "left")
            .join(prods, "product", "left"))
    return rows.select(F.col("order").cast("long").alias("order_id"), F.col("product").cast("long").alias("product_id"),
                       "customer", F.col("restaurant_name").alias("restaurant"), F.col("product_name").alias("product"),
                       "quantity")
