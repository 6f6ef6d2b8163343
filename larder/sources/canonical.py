"""Canonical tables: raw exports normalised once, on read.

Each ``canonical_*`` function takes the raw DataFrame and returns
``(canonical, quarantine)``; the quarantine holds rows that cannot be used,
with a ``reason`` column. Enum spellings are trimmed and lower-cased, missing
flags take their defaults, times become 'HH:MM:SS', repeated copies collapse
and, for orders, the latest version of each order wins.

Repeated copies are collapsed with aggregations (per-id maximum, ``first``
per id), which Spark combines map-side, so an id with very many copies never
reaches one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalized
from larder.functions.timeparts import clock_time
from larder.schemas import BOOKING_STATUSES, DELIVERY_TYPES, ITEMS, ORDER_STATUSES, ROLES

USER_COLUMNS = ["id", "email", "name", "role", "active", "created_at", "updated_at"]
RESTAURANT_COLUMNS = ["id", "name", "description", "address", "phone", "email", "admin_id", "opens_at", "closes_at",
                      "total_tables", "rating", "created_at", "updated_at"]
DISH_COLUMNS = ["id", "restaurant_id", "name", "description", "price", "available", "prep_minutes", "category",
                "created_at", "updated_at"]
BOOKING_COLUMNS = ["id", "user_id", "restaurant_id", "date", "time", "party_size", "status", "notes", "table_number",
                   "created_at", "updated_at"]
ORDER_COLUMNS = ["id", "user_id", "restaurant_id", "items", "subtotal", "tax", "total", "status", "delivery_type",
                 "delivery_address", "notes", "delivery_zone", "created_at", "updated_at"]

DEFAULT_TABLES = 10


def _split(df: DataFrame, reason, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(*columns)
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def canonical_users(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users with role in (customer, admin) and a defaulted active flag; other roles are quarantined."""
    df = raw.withColumn("role", normalized(F.col("role"))).withColumn("active", F.coalesce("active", F.lit(True)))
    reason = (F.when(F.col("role").isNull(), F.lit("missing_role"))
              .when(~F.col("role").isin(*ROLES), F.lit("unknown_role")))
    return _split(df, reason, USER_COLUMNS)


def canonical_restaurants(raw: DataFrame) -> DataFrame:
    """Restaurants with 'HH:MM:SS' opening times (null if unusable) and a default table count."""
    return (raw.withColumn("opens_at", clock_time(F.col("opens_at")))
            .withColumn("closes_at", clock_time(F.col("closes_at")))
            .withColumn("total_tables", F.coalesce("total_tables", F.lit(DEFAULT_TABLES)))
            .select(*RESTAURANT_COLUMNS))


def canonical_dishes(raw: DataFrame) -> DataFrame:
    """Dishes with a trimmed lower-case category (empty becomes null) and a defaulted availability."""
    category = normalized(F.col("category"))
    return (raw.withColumn("category", F.when(category != "", category))
            .withColumn("available", F.coalesce("available", F.lit(True)))
            .select(*DISH_COLUMNS))


def canonical_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per booking id, status and time normalised; unknown statuses are quarantined."""
    return clean_bookings(raw.dropDuplicates(["id"]))


def clean_bookings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``canonical_bookings`` for rows that have each id once."""
    df = rows.withColumn("status", normalized(F.col("status"))).withColumn("time", clock_time(F.col("time")))
    reason = F.when(F.col("status").isNull() | ~F.col("status").isin(*BOOKING_STATUSES), F.lit("unknown_status"))
    return _split(df, reason, BOOKING_COLUMNS)


def parse_items(text):
    """Parse the items JSON into array<struct<menu_id, quantity>>.

    Null, '[]', malformed text, a JSON value that is not an array, or any
    element whose menu_id or quantity is not a JSON integer gives an empty array.
    """
    parsed = F.from_json(text, ITEMS)
    usable = (parsed.isNotNull() & text.rlike(r"^\s*\[") & text.rlike(r"\]\s*$")
              & F.forall(parsed, lambda e: e.isNotNull() & e["menu_id"].isNotNull() & e["quantity"].isNotNull()))
    return F.when(usable, parsed).otherwise(F.array().cast(ITEMS))


def latest_versions(raw: DataFrame) -> DataFrame:
    """One raw row per order id: the version with the greatest updated_at (identical copies count once).

    Written as a per-id maximum, a semi-join and ``dropDuplicates`` rather than one ``max_by`` over a struct of
    all columns: each step combines map-side, and a downstream query that needs few columns reads only those.
    """
    newest = raw.groupBy("id").agg(F.max("updated_at").alias("updated_at"))
    return raw.join(newest, ["id", "updated_at"], "left_semi").dropDuplicates(["id"]).select(*raw.columns)


def canonical_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest version of each order, enums decoded and items parsed; unusable rows are quarantined."""
    return clean_orders(latest_versions(raw))


def clean_orders(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``canonical_orders`` for rows that have each id once."""
    df = (rows.withColumn("status", normalized(F.col("status")))
          .withColumn("delivery_type", F.coalesce(normalized(F.col("delivery_type")), F.lit("pickup")))
          .withColumn("items", parse_items(F.col("items"))))
    reason = (F.when(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES), F.lit("unknown_status"))
              .when(~F.col("delivery_type").isin(*DELIVERY_TYPES), F.lit("unknown_delivery_type")))
    return _split(df, reason, ORDER_COLUMNS)


class Canonical:
    """The canonical tables of one source folder, each built once per job."""

    def __init__(self, sources):
        self.sources = sources
        self.spark = sources.spark
        self._cache: dict[str, tuple[DataFrame, DataFrame | None]] = {}

    def _get(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        if name not in self._cache:
            s = self.sources
            if name == "users":
                self._cache[name] = canonical_users(s["app_users"])
            elif name == "restaurants":
                self._cache[name] = (canonical_restaurants(s["restaurants"]), None)
            elif name == "dishes":
                self._cache[name] = (canonical_dishes(s["dishes"]), None)
            elif name == "bookings":
                self._cache[name] = canonical_bookings(s["bookings"])
            elif name == "orders":
                self._cache[name] = canonical_orders(s["food_orders"])
            else:
                raise KeyError(name)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self._get("users")[0]

    @property
    def restaurants(self) -> DataFrame:
        return self._get("restaurants")[0]

    @property
    def dishes(self) -> DataFrame:
        return self._get("dishes")[0]

    @property
    def bookings(self) -> DataFrame:
        return self._get("bookings")[0]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders")[0]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All five canonical tables by name."""
        return {name: getattr(self, name) for name in ("users", "restaurants", "dishes", "bookings", "orders")}

    def quarantine(self, name: str) -> DataFrame | None:
        return self._get(name)[1]

    def read_from(self, name: str, written: DataFrame) -> None:
        """Take table ``name`` from its written copy from now on, so that later steps do not derive it again."""
        self._cache[name] = (written, self.quarantine(name))
