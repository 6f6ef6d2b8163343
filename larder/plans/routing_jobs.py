"""Entry points of the delivery-routing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import routing as R
from larder.plans.context import JobContext
from larder.plans.graph_jobs import GraphBuild
from larder.session import cut_lineage

COURIERS = 2


class RoutingBuild:
    """Pending deliveries, distance matrix, assignment and routes of one source folder."""

    def __init__(self, ctx: JobContext, couriers: int = COURIERS):
        self.ctx = ctx
        self.graph = GraphBuild(ctx)
        self.couriers = couriers
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, fn):
        if key not in self._cache:
            self._cache[key] = fn()
        return self._cache[key]

    @property
    def pending(self) -> DataFrame:
        """The queue, materialised once: assignment, routes and documents all read it."""
        c = self.ctx.canon
        return self._memo("p", lambda: cut_lineage(R.pending_deliveries(c.orders, c.users, c.restaurants,
                                                                        self.graph.zones_of_restaurants)))

    @property
    def assignment(self) -> DataFrame:
        return self._memo("a", lambda: R.courier_assignment(self.pending, self.couriers))

    @property
    def routes(self) -> DataFrame:
        return self._memo("r", lambda: R.nearest_neighbor_routes(self.pending, self.graph.distance_matrix))

    @property
    def plan(self) -> DataFrame:
        return self._memo("c", lambda: R.courier_plan(self.assignment, self.routes, self.couriers))


def _routing(spark, source_dir) -> RoutingBuild:
    return RoutingBuild(JobContext(spark, source_dir))


def pending_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _routing(spark, source_dir).pending


def delivery_leg_distances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _routing(spark, source_dir)
    return R.delivery_leg_distances(r.pending, r.graph.distance_matrix)


def courier_assignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _routing(spark, source_dir).assignment


def nearest_neighbor_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _routing(spark, source_dir).routes


def courier_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _routing(spark, source_dir).plan


def delivery_route_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one UTF-8 JSON document per courier to the route export folder and return them."""
    r = _routing(spark, source_dir)
    docs = R.route_documents(r.plan, r.assignment, r.routes, r.pending)
    written = r.ctx.publish(docs, "routes/plan")
    r.ctx.write(written.select("document").coalesce(1), "routes/documents", fmt="text")
    return written.orderBy("courier")
