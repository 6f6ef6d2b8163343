"""Iterative graph algorithms as DataFrame loops.

Each round is a join over the current table of pairs. Where the number of
rounds is data-dependent (the referral closure) the Spark driver only checks
whether the frontier (or the set of improved pairs) is empty.
Lineage is cut with reliable checkpoints every few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import top_k
from larder.session import cut_lineage

CHECKPOINT_EVERY = 4


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Transitive closure ``(src, dst)`` of directed ``(src, dst)`` edges; dst reachable in one or more steps."""
    return distances(edges).select("src", "dst")


def distances(edges: DataFrame) -> DataFrame:
    """``(src, dst, hops)`` for each pair that directed ``(src, dst)`` edges connect: the fewest steps, at least one.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round, and stops when no new pair appears. Cycles terminate
    because known pairs are removed from the frontier.
    """
    step = edges.select("src", "dst").distinct()
    step = cut_lineage(step)
    reach = step.withColumn("hops", F.lit(1))
    frontier = step
    for round_no in count(1):
        nxt = (frontier.alias("f").join(step.alias("e"), F.col("f.dst") == F.col("e.src"))
               .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst")).distinct()
               .join(reach, ["src", "dst"], "left_anti"))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return reach
        reach = reach.unionByName(nxt.withColumn("hops", F.lit(round_no + 1)))
        if round_no % CHECKPOINT_EVERY == 0:
            reach = cut_lineage(reach)
        frontier = nxt


def referral_reach(referred_edges: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The k referrer names whose referral chains reach the most distinct users (namesakes merge)."""
    pairs = reachable_pairs(referred_edges.select("src", "dst"))
    names = users.select(F.col("id").cast("string").alias("src"), "name")
    reach = pairs.join(names, "src").groupBy("name").agg(F.countDistinct("dst").alias("reach"))
    return top_k(reach, [], [F.desc("reach"), "name"], k).select("rank", "name", "reach").orderBy("rank")


def referral_depth(referred_edges: DataFrame) -> DataFrame:
    """Per referring user, the distance to the farthest user that their referrals lead to."""
    return (distances(referred_edges.select("src", "dst")).groupBy(F.col("src").cast("long").alias("user_id"))
            .agg(F.max("hops").alias("depth")))


def _best_pairs_by_doubling(seed: DataFrame, rank_cols: list[str], join_path: bool) -> DataFrame:
    """Best path per ordered pair, by path doubling (min-plus squaring).

    ``seed`` holds one-edge paths ``(origin, destination, hops, km[, path])``.
    After round r the table holds the best path of at most 2^r hops per pair:
    a best path of length L splits after its first 2^(r-1) edges into two best
    paths, so combining the table with itself on the middle zone and keeping
    the minimum of ``struct(rank_cols)`` per pair is exact. It stops when no
    pair changes, after about log2(diameter) rounds.
    """
    cols = ["origin", "destination", *rank_cols]

    def keep_best(df: DataFrame) -> DataFrame:
        return (df.groupBy("origin", "destination").agg(F.min(F.struct(*rank_cols)).alias("b"))
                .select("origin", "destination", *[f"b.{c}" for c in rank_cols]))

    best = cut_lineage(keep_best(seed))
    while True:
        left = best.alias("l")
        right = best.alias("r")
        joined = left.join(right, F.col("l.destination") == F.col("r.origin")).filter(
            F.col("l.origin") != F.col("r.destination"))
        combined = {c: F.col(f"l.{c}") + F.col(f"r.{c}") for c in ("hops", "km")}
        if join_path:
            combined["path"] = F.concat(F.col("l.path"), F.slice(F.col("r.path"), 2, 1 << 30))
        cand = joined.select(F.col("l.origin").alias("origin"), F.col("r.destination").alias("destination"),
                             *[combined[c].alias(c) for c in rank_cols])
        merged = keep_best(best.select(*cols).unionByName(cand))
        merged = cut_lineage(merged)
        changed = merged.join(best, cols, "left_anti").count()
        best = merged
        if changed == 0:
            return best


def fewest_hop_paths(zone_graph: DataFrame) -> DataFrame:
    """For every ordered pair of different zones, the fewest-hop path, ties by km then path as text."""
    seed = zone_graph.filter(F.col("src") != F.col("dst")).select(
        F.col("src").alias("origin"), F.col("dst").alias("destination"), F.lit(1).alias("hops"),
        F.col("km").cast("long").alias("km"), F.array("src", "dst").alias("path"))
    best = _best_pairs_by_doubling(seed, ["hops", "km", "path"], join_path=True)
    return best.select("origin", "destination", "path", F.col("hops").cast("int").alias("hops"),
                       F.col("km").cast("long").alias("km"))


def distance_matrix(paths: DataFrame) -> DataFrame:
    """Unordered pairs zone_a < zone_b with the km of a path between them (a to b preferred)."""
    fwd = paths.filter(F.col("origin") < F.col("destination")).select(
        F.col("origin").alias("zone_a"), F.col("destination").alias("zone_b"), "km", F.lit(0).alias("_pref"))
    rev = paths.filter(F.col("origin") > F.col("destination")).select(
        F.col("destination").alias("zone_a"), F.col("origin").alias("zone_b"), "km", F.lit(1).alias("_pref"))
    both = fwd.unionByName(rev)
    return both.groupBy("zone_a", "zone_b").agg(F.min_by("km", "_pref").cast("long").alias("km"))


def shortest_km(zone_graph: DataFrame) -> DataFrame:
    """Smallest total km for every ordered reachable pair, with the fewest hops among such paths.

    Min-plus squaring over (km, hops); link lengths are positive, so a best
    path never repeats a zone and the doubling converges.
    """
    seed = zone_graph.filter(F.col("src") != F.col("dst")).select(
        F.col("src").alias("origin"), F.col("dst").alias("destination"), F.col("km").cast("long").alias("km"),
        F.lit(1).alias("hops"))
    return _best_pairs_by_doubling(seed, ["km", "hops"], join_path=False)


def km_distance_matrix(zone_graph: DataFrame) -> DataFrame:
    """True shortest km for every connected unordered pair zone_a < zone_b, with its fewest hops."""
    d = shortest_km(zone_graph)
    return d.filter(F.col("origin") < F.col("destination")).select(
        F.col("origin").alias("zone_a"), F.col("destination").alias("zone_b"), F.col("km").cast("long").alias("km"),
        F.col("hops").cast("int").alias("hops"))


def closest_pair(matrix: DataFrame) -> DataFrame:
    """The pair of different zones with the smallest km, ties by zone names."""
    return (top_k(matrix, [], ["km", "zone_a", "zone_b"], 1)
            .select(F.col("zone_a").alias("origin"), F.col("zone_b").alias("destination"), "km"))


def bounded_walks(zone_graph: DataFrame, origin: str, max_hops: int = 4, k: int = 20) -> DataFrame:
    """The k shortest walks (by km, then hops, then path) of 1..max_hops edges from ``origin``.

    A directed edge is used at most once per walk; zones may repeat. The walk
    must end somewhere other than the origin. The zone graph is a fixed-size
    reference table, so it is broadcast to every level's join.
    """
    edges = zone_graph.select(F.col("src").alias("_at"), F.col("dst").alias("_to"), F.col("km").cast("long").alias("_km"))
    walks = zone_graph.sparkSession.createDataFrame([(origin,)], "last string").select(
        "last", F.array(F.col("last")).alias("path"), F.array().cast("array<string>").alias("used"),
        F.lit(0).cast("long").alias("km"), F.lit(0).alias("hops"))
    levels = []
    for _ in range(max_hops):
        walks = (walks.join(F.broadcast(edges), F.col("last") == F.col("_at"))
                 .withColumn("_edge", F.concat_ws("\u0000", "_at", "_to"))
                 .filter(~F.array_contains("used", F.col("_edge")))
                 .select(F.col("_to").alias("last"), F.concat("path", F.array("_to")).alias("path"),
                         F.concat("used", F.array("_edge")).alias("used"), (F.col("km") + F.col("_km")).alias("km"),
                         (F.col("hops") + 1).alias("hops")))
        levels.append(walks)
    allw = levels[0]
    for lv in levels[1:]:
        allw = allw.unionByName(lv)
    ends = allw.filter(F.col("last") != F.lit(origin))
    return (top_k(ends, [], ["km", "hops", "path"], k)
            .select("rank", F.col("last").alias("destination"), "path", "km").orderBy("rank"))
