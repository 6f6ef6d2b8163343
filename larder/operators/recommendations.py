"""Dishes that customers have not had yet but that go with those they have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import top_k


def recommend_dishes(orders: DataFrame, dishes: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, product_id, score)``: per customer the k available dishes that best go with those they had.

    A dish scores, for each different dish that the customer had, the number of orders with both. Dishes the customer had
    already, cancelled orders and unknown dishes do not count. Pairs of dishes are counted once for all customers, so what
    meets a customer's dishes is the menu around them, not the orders.
    """
    lines = (orders.filter("status != 'cancelled'")
             .select("id", "user_id", F.explode(F.array_distinct("items.menu_id")).alias("dish"))
             .join(dishes.select(F.col("id").alias("dish")), "dish", "left_semi"))
    available = dishes.filter("available").select(F.col("id").alias("product_id"))
    together = (lines.select("id", "dish").join(lines.select("id", F.col("dish").alias("product_id")), "id")
                .filter("dish != product_id").groupBy("dish", "product_id").agg(F.count(F.lit(1)).alias("n"))
                .join(available, "product_id", "left_semi"))
    had = lines.select("user_id", "dish").distinct()
    scores = had.join(together, "dish").groupBy("user_id", "product_id").agg(F.sum("n").alias("score"))
    fresh = scores.join(had.withColumnRenamed("dish", "product_id"), ["user_id", "product_id"], "left_anti")
    return top_k(fresh, ["user_id"], [F.desc("score"), "product_id"], k).select("user_id", "rank", "product_id", "score")
