"""Past orders with the values of their day: prices, names, addresses and categories as they were when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.asof import last_fact
from larder.functions.ranking import sequence_number
from larder.operators.change_feed import last_entry

BEFORE_ALL = "0001-01-01 00:00:00"


def items_at_past_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Order lines at the price that their dish had when the order was placed.

    ``prices`` has a row per period ``(product_id, valid_from, valid_to, price)``. A line outside all periods of its dish has no
    amounts but a ``reason``: 'unknown_dish' if the dish never had a price, 'before_first_price', or 'not_on_menu' after the
    dish was taken off the menu. Orders without a creation time are left out.
    """
    placed = lines.filter("created_at is not null").select("order_id", "position", F.col("menu_id").alias("product_id"), "quantity", "created_at")
    found = last_fact(placed, prices, "product_id", "created_at", "valid_from")
    holds = F.col("fact.valid_to").isNull() | (F.col("created_at") < F.col("fact.valid_to"))
    price = F.when(holds, F.col("fact.price"))
    reason = (F.when(~F.col("key_known"), "unknown_dish").when(F.col("fact").isNull(), "before_first_price").when(~holds, "not_on_menu"))
    return found.select("order_id", "position", "product_id", "quantity", price.cast("double").alias("unit_price"),
                        (price * F.col("quantity")).cast("double").alias("item_subtotal"), reason.alias("reason"))


def row_versions(table: DataFrame, writes: DataFrame, removals: DataFrame, births: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``(id, valid_from, valid_to, *fields)``: every state that a table's rows were in, by the writes of a settled feed.

    A version holds from ``valid_from`` up to but not including ``valid_to``. The rows of ``table`` hold for all time before the
    first write, and the latest version has no end. Of several writes at the same time only the state after the last counts,
    and writes that change none of ``fields`` make no version. A removed row has no version until ``births`` bring it back.
    """
    def written(field: str, kind: str):
        entry = last_entry(field)
        usable = entry["value"].isNull() | entry["value"].try_cast(kind).isNotNull()
        return F.when(entry.isNotNull() & usable, F.struct(entry["value"].try_cast(kind).alias("value"))).alias(field)

    start = table.select("id", F.lit(True).alias("exists"), *[F.struct(F.col(f).alias("value")).alias(f) for f in fields])
    events = (start.unionByName(writes.select(F.col("target_id").alias("id"), "k", *[written(f, kind) for f, kind in fields.items()]), True)
              .unionByName(births.select(F.col("target_id").alias("id"), "k", F.lit(True).alias("exists")), True)
              .unionByName(removals.select("id", F.col("gone").alias("k"), F.lit(False).alias("exists")), True))
    of_row = Window.partitionBy("id").orderBy(F.asc_nulls_first("k"))  # Writes of one request share a frame.
    known = [F.last(c, True).over(of_row).alias(c) for c in ("exists", *fields)]
    states = events.select("id", F.col("k.at").alias("at"), "k", *known).dropDuplicates(["id", "k"])
    states = states.withColumn("next", F.lead("at").over(of_row)).filter("next is null or at is null or next != at")
    state = F.when(F.coalesce("exists", F.lit(False)), F.struct(*[F.col(f)["value"].alias(f) for f in fields]))
    changed = states.select("id", "k", "at", state.alias("state")).withColumn("before", F.lag("state").over(of_row)).filter(
        ~F.col("state").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("at").over(of_row)).filter("state is not null").select(
        "id", F.col("at").alias("valid_from"), "valid_to", "state.*")


def versioned_dimension(versions: DataFrame, key: str) -> DataFrame:
    """Row versions with a key of their own: ``key`` counts them by id and time, so the same versions get the same keys."""
    return sequence_number(versions, [], ["id", F.asc_nulls_first("valid_from")], key)


def with_version_then(rows: DataFrame, dimension: DataFrame, row_id: str, key: str) -> DataFrame:
    """``rows`` with ``key``, that of the version of ``row_id`` valid at ``created_at``; null if there was no such row then."""
    since = dimension.select("id", F.coalesce("valid_from", F.lit(BEFORE_ALL).cast("timestamp_ntz")).alias("since"), "valid_to", key)
    found = last_fact(rows.withColumn("id", F.col(row_id)), since, "id", "created_at", "since")
    holds = F.col("fact.valid_to").isNull() | (F.col("created_at") < F.col("fact.valid_to"))
    return found.select(*rows.columns, F.when(holds, F.col(f"fact.{key}")).alias(key))
