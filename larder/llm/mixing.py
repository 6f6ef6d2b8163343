"""Mixing sources to target weights that change over the training run.

The run is cut into equally long phases, and each source has a weight for each phase. Integrating a source's share of
the phases gives its target and its cumulative demand over time. Its documents, in a seeded random order, meet that
demand one after the other, and again from the start where it exceeds the source; inverting the demand curve at the place
where a copy lies gives the copy's position in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.texts import word_count
from larder.session import cut_lineage

#: Documents of one source are added up in cells of about this many rows, so that a large source is many tasks' work.
CELL_ROWS = 4096


def source_targets(sources: DataFrame, demand: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size, share, ...)``: its part of ``demand`` words.

    Parts are in proportion to ``share``, but stop at ``most_repeats`` times the source's size; what is above is shared
    again among the others until no source is above.
    """
    most, full, level = F.col("source_size") * most_repeats, -1, 0.0
    while True:
        above = F.col("share") * level >= most
        now, fixed, shares = sources.agg(
            F.count(F.when(above, 1)), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("share")))).first()
        if now == full or not shares:
            return sources.withColumn("target", F.when(above, most).otherwise(F.col("share") * level))
        full, level = now, (demand - (fixed or 0.0)) / shares


def mix_sources(docs: DataFrame, schedule: DataFrame, demand_ratio: float, most_repeats: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, source, size, source_size, target, positions)`` per row of ``docs``.

    ``schedule (source, weights)`` has each source once, null included, with one weight per phase. The mix takes
    ``demand_ratio`` times the corpus's words. ``positions`` lists where in the run, from 0 to 1, the document's copies
    come: none, one, or up to ``most_repeats``. Each source's copies add up to its target, give or take half a document.
    Documents of a source that ``schedule`` lacks are not taken; documents without words are taken like others. Repeated
    rows are documents of their own, and other columns are ignored.
    """
    sizes = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = schedule.select(F.col("source").alias("planned"), F.col("weights").cast("array<double>").alias("weights"))
    sources = totals.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left").drop("planned")
    phases = sources.select(F.posexplode("weights").alias("phase", "weight")).groupBy("phase").agg(
        F.sum("weight").alias("all_weights"))
    parts = (sources.select("source", F.posexplode("weights").alias("phase", "weight")).join(phases, "phase")
             .withColumn("part", F.when(F.col("all_weights") > 0, F.col("weight") / F.col("all_weights")).otherwise(0.0))
             .groupBy("source").agg(F.array_sort(F.collect_list(F.struct("phase", "part"))).alias("parts"))
             .select(F.col("source").alias("planned"), F.col("parts.part").alias("parts")))
    sources = sources.join(parts, F.col("source").eqNullSafe(F.col("planned")), "left").select(
        "source", "source_size", "parts",
        F.coalesce(F.aggregate("parts", F.lit(0.0), lambda total, part: total + part), F.lit(0.0)).alias("share"))
    sources = cut_lineage(sources)
    words, rows = sizes.agg(F.sum("size"), F.count("*")).first()
    sources = source_targets(sources, demand_ratio * (words or 0), most_repeats)

    order = F.xxhash64("doc_id", F.lit(seed))
    placed = sizes.withColumn("order", order).withColumn("cell", F.pmod(F.shiftright("order", 20), F.lit(rows // CELL_ROWS + 1)))
    cells = placed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("source").alias("in_source"), F.col("cell").alias("in_cell"),
                         F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("before_cell"))
    running = Window.partitionBy("source", "cell").orderBy("order", "doc_id", "size")
    middle = F.col("before_cell") + F.col("running") - F.col("size") / 2
    placed = (placed.withColumn("running", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)))
              .join(cells, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("cell") == F.col("in_cell")))
              .select("doc_id", "source", "size", middle.alias("middle")))
    known = sources.select(F.col("source").alias("of_source"), "source_size", "target", "parts", "share")
    places = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                                  lambda again: F.col("middle") + again * F.col("source_size")),
                      lambda place: place < F.col("target"))
    return placed.join(known, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.transform(places, lambda place: _moment(place / F.col("target") * F.col("share"))).alias("positions"))


def _moment(demand: Column) -> Column:
    """When the summed parts of a source reach ``demand``, as a fraction of the run."""
    start = F.struct(F.lit(0.0).alias("time"), demand.alias("left"))
    step = lambda state, part: F.struct(
        (state["time"] + F.when(part > 0, F.least(state["left"] / part, F.lit(1.0))).otherwise(
            F.when(state["left"] > 0, 1.0).otherwise(0.0))).alias("time"),
        F.greatest(state["left"] - part, F.lit(0.0)).alias("left"))
    return F.aggregate("parts", start, step)["time"] / F.size("parts")


def in_training_order(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, sorted by their positions in the run.

    Rows without an id, or of documents that the mix leaves out, do not appear.
    """
    taken = (mixed.filter(F.size("positions") > 0).groupBy(F.col("doc_id").alias("_taken"))
             .agg(F.first("positions").alias("_positions")))
    copies = docs.join(taken, F.col(id_col) == F.col("_taken")).withColumn("_position", F.explode("_positions"))
    return copies.orderBy("_position", "_taken").select(*docs.columns)
