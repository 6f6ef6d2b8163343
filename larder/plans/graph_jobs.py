"""Entry points of the property graph, its queries and the zone-distance computations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import graph as G
from larder.operators import paths as P
from larder.operators.reach import estimated_reach
from larder.operators.rings import rings
from larder.plans.context import JobContext

NEIGHBORHOOD_DAY = "2025-12-31"
BOUNDED_ORIGIN = "Harbor Row"


class GraphBuild:
    """Vertices, edges and the zone graph of one source folder, built lazily."""

    def __init__(self, ctx: JobContext):
        self.ctx = ctx
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, fn):
        if key not in self._cache:
            self._cache[key] = fn()
        return self._cache[key]

    @property
    def zones_of_restaurants(self) -> DataFrame:
        return self._memo("rz", lambda: G.restaurant_zones(self.ctx.canon.restaurants, self.ctx.raw("zones")))

    @property
    def zone_graph(self) -> DataFrame:
        return self._memo("zg", lambda: G.zone_edges(self.ctx.raw("zone_links"), self.ctx.raw("zones")))

    @property
    def contains(self) -> DataFrame:
        return self._memo("ce", lambda: G.order_contains_edges(self.ctx.canon.orders, self.ctx.canon.dishes))

    @property
    def vertices(self) -> DataFrame:
        c = self.ctx.canon
        return self._memo("v", lambda: G.graph_vertices(c.users, c.restaurants, c.dishes, c.orders,
                                                        self.ctx.raw("zones"), self.zones_of_restaurants))

    @property
    def edges(self) -> DataFrame:
        c = self.ctx.canon
        return self._memo("e", lambda: G.graph_edges(c.users, c.restaurants, c.dishes, c.orders, self.ctx.raw("zones"),
                                                     self.ctx.raw("referrals"), self.contains, self.zone_graph,
                                                     self.zones_of_restaurants))

    @property
    def fewest_hop_paths(self) -> DataFrame:
        return self._memo("sp", lambda: P.fewest_hop_paths(self.zone_graph))

    @property
    def distance_matrix(self) -> DataFrame:
        return self._memo("dm", lambda: P.distance_matrix(self.fewest_hop_paths))


def _graph(spark, source_dir) -> GraphBuild:
    return GraphBuild(JobContext(spark, source_dir))


def restaurant_zones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _graph(spark, source_dir).zones_of_restaurants


def zone_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _graph(spark, source_dir).zone_graph


def order_contains_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _graph(spark, source_dir).contains


def graph_vertices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the vertex table and replace the stored one."""
    g = _graph(spark, source_dir)
    return g.ctx.publish(g.vertices, "graph/vertices")


def graph_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the edge table and replace the stored one."""
    g = _graph(spark, source_dir)
    return g.ctx.publish(g.edges, "graph/edges")


def graph_census_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.graph_census(g.vertices, g.edges)


def co_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.co_purchases(g.contains, g.ctx.canon.orders, g.ctx.canon.dishes)


def top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.top_customers(g.edges, g.ctx.canon.users, g.ctx.canon.orders)


def direct_referrals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.direct_referrals(g.edges, g.ctx.canon.users)


def referral_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return P.referral_reach(g.edges.filter(F.col("type") == "referred"), g.ctx.canon.users)


def referral_depth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return P.referral_depth(g.edges.filter(F.col("type") == "referred"))


def best_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.best_sellers(g.edges, g.vertices)


def restaurant_revenue_by_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    return G.restaurant_revenue_by_zone(g.edges, g.vertices)


def order_neighborhood_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _graph(spark, source_dir)
    day_orders = g.ctx.canon.orders.filter(F.to_date("created_at") == F.lit(NEIGHBORHOOD_DAY).cast("date")).select(
        F.col("id").alias("order_id"))
    return G.order_neighborhood(g.edges, g.vertices, day_orders)


def zone_shortest_path_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _graph(spark, source_dir).fewest_hop_paths


def zone_distance_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _graph(spark, source_dir).distance_matrix


def zone_km_distance_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.km_distance_matrix(_graph(spark, source_dir).zone_graph)


def closest_zone_pair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.closest_pair(_graph(spark, source_dir).distance_matrix)


def bounded_zone_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.bounded_walks(_graph(spark, source_dir).zone_graph, BOUNDED_ORIGIN)


def approx_referral_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per referring user, how many users they referred and about how many their chains of referrals reach."""
    ctx = JobContext(spark, source_dir)
    referred = G.referred_users(ctx.raw("referrals"), ctx.canon.users)
    reach = estimated_reach(referred.select(F.col("referrer_id").alias("src"), F.col("referred_id").alias("dst")))
    return reach.select(F.col("src").alias("user_id"), F.col("direct").alias("referred"), F.col("reach").alias("reach_estimate"))


def referral_rings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who referred each other in a circle, so that their referral bonuses can be reviewed."""
    ctx = JobContext(spark, source_dir)
    referred = G.referred_users(ctx.raw("referrals"), ctx.canon.users)
    found = rings(referred.select(F.col("referrer_id").alias("src"), F.col("referred_id").alias("dst")))
    return found.select(F.col("node").alias("user_id"), F.col("ring").alias("ring_id"), "members")
