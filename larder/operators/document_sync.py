"""Loading the document store's exports over the operational tables.

A document is JSON text with the fields of one operational table. All of its fields are read as text first, so a body that
is cut off is told apart from one with an odd value. Usable documents become rows of the raw table's types and pass through
the same clean-up as the raw tables do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import normalized
from larder.schemas import BOOKING_STATUSES, DELIVERY_TYPES, ORDER_STATUSES, RAW, ROLES
from larder.sources.canonical import (canonical_dishes, canonical_restaurants, canonical_users, clean_bookings,
                                      clean_orders)

#: The raw table that each collection belongs to.
RAW_TABLES = {"users": "app_users", "restaurants": "restaurants", "dishes": "dishes", "bookings": "bookings",
              "orders": "food_orders"}
REQUIRED = {
    "users": ("email", "name", "role"),
    "restaurants": ("name", "address", "email", "opens_at", "closes_at", "total_tables", "admin_id"),
    "dishes": ("name", "price", "restaurant_id"),
    "bookings": ("user_id", "restaurant_id", "date", "time", "party_size", "status"),
    "orders": ("user_id", "restaurant_id", "items", "subtotal", "tax", "total", "delivery_type", "status"),
}
VALUE_SETS = {"users": {"role": ROLES}, "bookings": {"status": BOOKING_STATUSES},
              "orders": {"status": ORDER_STATUSES, "delivery_type": DELIVERY_TYPES}}
#: What an existing row keeps when a document is loaded over it. Documents do not carry the delivery zone.
KEPT_COLUMNS = ("created_at", "delivery_zone")
BROKEN = "_broken"


def parse_documents(exports: DataFrame) -> DataFrame:
    """``(doc_key, collection, exported_at, id, doc, reason)``: fields as text, and why a document cannot be used.

    ``reason`` is null for a usable document, else 'not_an_object', 'unknown_collection', 'missing_id', 'missing_field' or
    'unknown_value'.
    """
    names = sorted({f.name for table in RAW_TABLES.values() for f in RAW[table]})
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, BROKEN]])
    doc = F.from_json("body", schema, {"columnNameOfCorruptRecord": BROKEN})
    rows = exports.withColumn("doc", doc).withColumn("id", F.col("doc.id").try_cast("long"))
    whole = F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$") & F.col(f"doc.{BROKEN}").isNull()
    missing, unknown = F.lit(False), F.lit(False)
    for collection, fields in REQUIRED.items():
        here = F.col("collection") == collection
        for field in fields:
            missing = missing | (here & F.col(f"doc.{field}").isNull())
        for field, values in VALUE_SETS.get(collection, {}).items():
            unknown = unknown | (here & ~normalized(F.col(f"doc.{field}")).isin(*values))
    reason = (F.when(~F.coalesce(whole, F.lit(False)), "not_an_object")
              .when(~F.coalesce(F.col("collection").isin(*REQUIRED), F.lit(False)), "unknown_collection")
              .when(F.col("id").isNull(), "missing_id").when(missing, "missing_field").when(unknown, "unknown_value"))
    return rows.select("doc_key", "collection", "exported_at", "id", "doc", reason.alias("reason"))


def latest_documents(parsed: DataFrame) -> DataFrame:
    """``(collection, id, exported_at, doc_key, doc)``: of each row's usable documents the one exported last."""
    key = F.struct("exported_at", "doc_key")
    latest = parsed.filter("reason is null").groupBy("collection", "id").agg(
        F.max_by(F.struct("exported_at", "doc_key", "doc"), key).alias("latest"))
    return latest.select("collection", "id", "latest.*")


def _written_date(text: Column) -> Column:
    """The date in 'YYYY-MM-DD' or {"$date": "YYYY-MM-DDT..."} as it is written, whatever the session's time zone."""
    return F.regexp_extract(text, r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def _written_time(text: Column) -> Column:
    """The UTC time in {"$date": "YYYY-MM-DDTHH:MM:SSZ"}."""
    return F.regexp_extract(text, r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?", 0).try_cast("timestamp_ntz")


def document_rows(latest: DataFrame, collection: str) -> DataFrame:
    """The documents of a collection as rows of its canonical table, with ``updated_at`` the time of the export."""
    values = []
    for field in RAW[RAW_TABLES[collection]]:
        text = F.col(f"doc.{field.name}")
        if field.name == "updated_at":
            value = F.col("exported_at")
        elif field.name == "delivery_zone" or (field.name == "created_at" and collection != "orders"):
            value = F.lit(None).cast(field.dataType)
        elif field.name == "created_at":
            value = _written_time(text)
        elif isinstance(field.dataType, T.DateType):
            value = _written_date(text)
        else:
            value = text.try_cast(field.dataType)
        values.append(value.alias(field.name))
    rows = latest.filter(F.col("collection") == collection).select(*values)
    clean = {"users": canonical_users, "restaurants": canonical_restaurants, "dishes": canonical_dishes,
             "bookings": clean_bookings, "orders": clean_orders}[collection](rows)
    return clean if isinstance(clean, DataFrame) else clean[0]


def merge_documents(table: DataFrame, latest: DataFrame, collection: str) -> DataFrame:
    """The canonical ``table`` of a collection after its documents are loaded.

    Existing users stay as they are. Any other existing row takes the document's values, nulls included, but keeps its
    creation time and delivery zone. Documents with new ids are added.
    """
    kept = table.columns if collection == "users" else KEPT_COLUMNS
    old = table.select("id", F.struct(*table.columns).alias("_old"))
    new = document_rows(latest, collection)
    both = old.join(new.select("id", F.struct(*table.columns).alias("_new")), "id", "full")
    first, second = F.col("_old"), F.col("_new")
    columns = [F.when(first.isNotNull() if c in kept else second.isNull(), first[c]).otherwise(second[c]).alias(c)
               for c in table.columns if c != "id"]
    return both.select("id", *columns)


def document_outcomes(parsed: DataFrame, latest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``(doc_key, outcome)``: 'rejected', 'superseded', 'inserted', 'kept' (an existing user) or 'updated'."""
    known = None
    for collection in RAW_TABLES:
        ids = tables[collection].select(F.lit(collection).alias("collection"), "id", F.lit(True).alias("exists"))
        known = ids if known is None else known.unionByName(ids)
    loaded = latest.select("collection", "id", "doc_key").join(known, ["collection", "id"], "left")
    outcome = (F.when(F.col("exists").isNull(), "inserted").when(F.col("collection") == "users", "kept")
               .otherwise("updated"))
    loaded = loaded.select("doc_key", outcome.alias("loaded"))
    return parsed.join(loaded, "doc_key", "left").select(
        "doc_key", F.when(F.col("reason").isNotNull(), "rejected").otherwise(
            F.coalesce("loaded", F.lit("superseded"))).alias("outcome"))
