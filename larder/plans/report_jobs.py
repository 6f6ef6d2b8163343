"""Entry points of the warehouse views, analysis jobs and combined reports.

Each takes ``(spark, source_dir)``, builds the canonical tables it needs and
returns the report. The three analysis jobs also overwrite their result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import analytics, views
from larder.operators import warehouse as W
from larder.operators.graph import restaurant_zones
from larder.operators.recommendations import recommend_dishes
from larder.plans.context import JobContext


class Star:
    """The star schema of one job, built lazily from the canonical tables."""

    def __init__(self, ctx: JobContext):
        self.ctx = ctx
        self._facts: dict[str, DataFrame] = {}

    @property
    def fact_orders(self) -> DataFrame:
        if "orders" not in self._facts:
            self._facts["orders"] = W.fact_order_items(self.ctx.canon.orders, self.ctx.canon.dishes)
        return self._facts["orders"]

    @property
    def fact_reservations(self) -> DataFrame:
        return W.fact_reservations(self.ctx.canon.bookings)

    @property
    def dim_product(self) -> DataFrame:
        return W.dim_product(self.ctx.canon.dishes, self.ctx.canon.restaurants)

    @property
    def dim_restaurant(self) -> DataFrame:
        return W.dim_restaurant(self.ctx.canon.restaurants, self.ctx.canon.users)

    @property
    def dim_location(self) -> DataFrame:
        return W.dim_location(self.ctx.canon.restaurants)

    @property
    def dim_user(self) -> DataFrame:
        return W.dim_user(self.ctx.canon.users)

    @property
    def dim_time(self) -> DataFrame:
        return W.dim_time(self.ctx.canon.orders, self.ctx.canon.bookings)


def _star(spark, source_dir) -> Star:
    return Star(JobContext(spark, source_dir))


# Warehouse views ---------------------------------------------------------------------------------------------------

def revenue_by_month_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.revenue_by_month_category(s.fact_orders, s.dim_product)


def activity_by_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.activity_by_location(s.fact_orders, s.dim_location)


def order_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.order_outcomes(s.fact_orders, s.dim_restaurant)


def warehouse_peak_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.warehouse_peak_hours(s.fact_orders, s.fact_reservations)


def customer_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.customer_frequency(s.dim_user, s.fact_orders, s.fact_reservations)


def restaurant_category_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return views.restaurant_category_trends(s.fact_orders, s.dim_product)


def monthly_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.monthly_totals(_star(spark, source_dir).fact_orders)


# Star schema parts -------------------------------------------------------------------------------------------------

def dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_time


def dim_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_user


def dim_restaurant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_restaurant


def dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_product


def dim_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_location


def fact_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_orders


def fact_reservations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact_reservations


# Analysis jobs -----------------------------------------------------------------------------------------------------

def consumption_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category consumption at current prices, written to its result table."""
    ctx = JobContext(spark, source_dir)
    result = analytics.consumption_trends(ctx.canon.orders, ctx.canon.dishes)
    return ctx.publish(result.coalesce(1), "results/consumption_trends")


def peak_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and reservations per hour and weekday, written to its result table."""
    ctx = JobContext(spark, source_dir)
    result = analytics.peak_hours(ctx.canon.orders, ctx.canon.bookings)
    return ctx.publish(result.coalesce(1), "results/peak_hours")


def monthly_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals with growth against the previous month, written to its result table."""
    ctx = JobContext(spark, source_dir)
    result = analytics.monthly_growth(ctx.canon.orders)
    return ctx.publish(result.coalesce(1), "results/monthly_growth")


def top_category_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return analytics.top_category_months(analytics.consumption_trends(ctx.canon.orders, ctx.canon.dishes))


def top_peak_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    return analytics.top_peak_hours(analytics.peak_hours(ctx.canon.orders, ctx.canon.bookings))


def restaurant_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    zones = restaurant_zones(c.restaurants, ctx.raw("zones"))
    return analytics.restaurant_scorecard(c.restaurants, zones, c.orders, c.bookings, c.dishes)


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext(spark, source_dir)
    c = ctx.canon
    return analytics.customer_360(c.users, c.orders, c.bookings, ctx.raw("referrals"))


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention(JobContext(spark, source_dir).canon.orders)


def approx_monthly_active_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_active_customers(JobContext(spark, source_dir).canon.orders)


def approx_ticket_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(JobContext(spark, source_dir).canon.orders)


def approx_restaurant_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_restaurant_reach(JobContext(spark, source_dir).canon.orders)


def dish_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every customer, the ten dishes they have not had that are most often ordered with those they have."""
    c = JobContext(spark, source_dir).canon
    return recommend_dishes(c.orders, c.dishes)
