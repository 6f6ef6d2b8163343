"""Table assignment replayed in order of arrival, so that the table of a cancelled booking can be given out again.

Which table an arrival gets depends on all arrivals and cancellations of its restaurant and day before it. Each task replays
whole days in order of time, with no more state than the free tables and who has the others. A day with very many arrivals is
thinned out first: between two cancellations no more than ``total_tables`` arrivals can find a table. Those after them are
turned down without a replay, in parts of the day that are looked at side by side.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.operations import judge_booking_cancels
from larder.session import cut_lineage

DAY = ["restaurant_id", "date"]
#: Order of events: time, then cancellations before bookings before requests, then id; a cancellation that would come too
#: early follows right after its booking.
ORDER = ["at", "turn", "id", "follows"]
CANCEL, BOOKING, REQUEST = 0, 1, 2
# Sent with the tasks, so that executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT = "source string, id bigint, table_number int, reason string"


def booking_events(bookings: DataFrame, requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Every booking, request and cancellation with its place in the order of events.

    A booking is cancelled when it was last updated if its stored status says so, or else by the request in ``changes`` that
    succeeds in cancelling it.
    """
    cancels = judge_booking_cancels(changes.filter("entity = 'booking' and action = 'cancel'"), bookings).filter("reason is null")
    freed = bookings.join(cancels.select(F.col("target_id").alias("id"), "requested_at"), "id", "left").withColumn(
        "freed", F.when(F.col("status") == "cancelled", F.col("updated_at")).otherwise(F.col("requested_at")))
    late = F.col("freed") > F.col("created_at")
    arrival = F.struct(F.col("created_at").alias("at"), F.lit(BOOKING).alias("turn"), F.lit(0).alias("follows"), F.lit(False).alias("cancels"))
    cancel = F.struct(F.when(late, F.col("freed")).otherwise(F.col("created_at")).alias("at"),
                      F.when(late, CANCEL).otherwise(BOOKING).alias("turn"), F.when(late, 0).otherwise(1).alias("follows"),
                      F.lit(True).alias("cancels"))
    events = F.when(F.col("freed").isNull(), F.array(arrival)).otherwise(F.array(arrival, cancel))
    asked = requests.select(*DAY, F.col("request_id").alias("id"), F.col("requested_at").alias("at"), F.lit(REQUEST).alias("turn"),
                            F.lit(0).alias("follows"), F.lit(False).alias("cancels"))
    return freed.select(*DAY, "id", F.inline(events)).unionByName(asked)


def _hopeless(events: DataFrame) -> DataFrame:
    """``events`` with ``hopeless``: true for arrivals that more others than there are tables precede since a cancellation.

    Looks at ranges of time one by one, so it may miss some, but never marks an arrival that could get a table.
    """
    parts = events.repartitionByRange(*DAY, "at").withColumn("part", F.spark_partition_id())
    in_part = Window.partitionBy("part", *DAY).orderBy(*ORDER)
    since = parts.withColumn("since", F.count(F.when(F.col("cancels"), 1)).over(in_part))
    arrivals = F.count(F.when(~F.col("cancels"), 1)).over(Window.partitionBy("part", *DAY, "since").orderBy(*ORDER))
    return since.withColumn("hopeless", ~F.col("cancels") & (arrivals > F.col("total_tables"))).drop("part", "since")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay events sorted by day and order; the day in hand goes on in the next batch."""
    day, free, unused, taken = None, [], 1, {}
    for batch in batches:
        columns = [batch[c].to_pylist() for c in (*DAY, "id", "turn", "cancels", "total_tables")]
        out = []
        for restaurant, date, number, turn, cancels, tables in zip(*columns):
            if (restaurant, date) != day:
                day, free, unused, taken = (restaurant, date), [], 1, {}
            if cancels:
                if number in taken:
                    heapq.heappush(free, taken.pop(number))
                continue
            table = None
            if free:  # Tables given back have lower numbers than those never used.
                table = heapq.heappop(free)
            elif unused <= tables:
                table, unused = unused, unused + 1
            if turn == BOOKING and table:
                taken[number] = table
            out.append((turn, number, table))
        turns, numbers, given = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(["booking" if t == BOOKING else "request" for t in turns], pa.string()), pa.array(numbers, pa.int64()),
             pa.array(given, pa.int32()), pa.array([None if g else "full" for g in given], pa.string())],
            ["source", "id", "table_number", "reason"])


def replay_bookings(bookings: DataFrame, requests: DataFrame, changes: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``(source, id, table_number, reason)``: the table that every booking and request gets, or why it gets none.

    All tables start free, and stored table numbers are ignored. Each arrival takes the free table with the lowest number at
    its restaurant on its date, or is turned down as 'full' or 'unknown_restaurant'.
    """
    tables = restaurants.select(F.col("id").alias("restaurant_id"), "total_tables")
    events = booking_events(bookings, requests, changes).join(tables, "restaurant_id", "left")
    source = F.when(F.col("turn") == BOOKING, "booking").otherwise("request").alias("source")
    # Materialised once: both parts below must agree on what is hopeless, and ranges may be cut elsewhere in a second run.
    marked = cut_lineage(_hopeless(events))
    refused = marked.filter(~F.col("cancels") & (F.col("total_tables").isNull() | F.col("hopeless"))).select(
        source, "id", F.lit(None).cast("int").alias("table_number"),
        F.when(F.col("total_tables").isNull(), "unknown_restaurant").otherwise("full").alias("reason"))
    replayed = (marked.filter("total_tables is not null and not hopeless").repartition(*DAY)
                .sortWithinPartitions(*DAY, *ORDER).mapInArrow(_replay, RESULT))
    return replayed.unionByName(refused)
