"""SimHash near-duplicates: fingerprints, and the groups that close fingerprints form.

The search splits the 64 bits into parts and gives each part its own threshold. If the thresholds add up to the allowed
distance minus the number of parts plus one, any two fingerprints within that distance agree, up to the threshold of at
least one part, on that part. Correlated bits share a part, and dynamic programming picks the thresholds (and the number
of parts) with the lowest expected work, from bit statistics of all fingerprints. Each fingerprint then probes the keys
that each part's threshold allows, and fingerprints that meet are compared in full.

Only different fingerprints are compared, so copies cost nothing. Inside a key, a search that never visits a reached
fingerprint again returns the links that hold its groups together rather than all pairs; a key with very many
fingerprints is split into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.session import cut_lineage

BITS = 64
HASH_SEED = 42
CHUNK = 1 << 16
#: Cost of sending one probe, counted in comparisons of two fingerprints.
PROBE_COST = 1000.0
#: A key's fingerprints are compared in blocks of this many.
BLOCK = 1 << 14
SMALL = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned integer; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], stops[at : at + CHUNK])
        hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in spans], np.uint64)
        counts += _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``; the fingerprint's 64 bits are held in a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j set (a fixed 64 x 64 table)."""

    def run(batches):
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
        cells = np.append(together.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def _group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from one bit by its most correlated free bits."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        rest = sorted(free)
        group = [max(rest, key=lambda b: correlation[b, rest].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: correlation[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _distance_odds(share: np.ndarray, group: list[int], most: int) -> list[float]:
    """How likely two fingerprints differ in exactly 0..most bits of a part.

    A beta-binomial with the exact mean and variance that the pairwise bit statistics give.
    """
    p, both = np.diag(share)[group], share[np.ix_(group, group)]
    only, none = p[:, None] - both, 1 - p[:, None] - p[None, :] + both
    differ = 2 * (both * none + only * only.T)
    np.fill_diagonal(differ, 2 * p * (1 - p))
    n, mean = len(group), float((2 * p * (1 - p)).sum())
    q = min(max(mean / n, 1e-9), 1 - 1e-9)
    spread = max(float(differ.sum()) - mean * mean, 0.0) / (n * q * (1 - q))
    rho = min(max((spread - 1) / max(n - 1, 1), 1e-6), 0.999)
    a, b = q * (1 / rho - 1), (1 - q) * (1 / rho - 1)
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return [math.comb(n, k) * math.exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(min(most, n) + 1)]


def plan_parts(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint, as lists of bits, with the threshold of each; -1 leaves a part out.

    Two values that differ in up to t bits of a part meet when any t bits of it are left out, so a threshold of t costs
    one probe for each choice of t bits, and a comparison for each pair that then meets.
    """
    share = together / max(n, 1)
    p = np.diag(share)
    scale = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    correlation = np.abs(np.divide(share - np.outer(p, p), scale, out=np.zeros_like(share), where=scale > 1e-12))
    best = (math.inf, [])
    for parts in range(2, distance + 2):
        groups, total = _group_bits(correlation, parts), distance - parts + 1
        state = {0: (0.0, [])}
        for group in groups:
            odds, grown = _distance_odds(share, group, 2), {}
            for t in (-1, 0, 1, 2):
                met = sum(odds[h] * math.comb(len(group) - h, t - h) for h in range(t + 1))
                cost = n * PROBE_COST * math.comb(len(group), t) + n * n / 2 * met if t >= 0 else 0.0
                for used, (before, chosen) in state.items():
                    if before + cost < grown.get(used + t, (math.inf,))[0]:
                        grown[used + t] = (before + cost, [*chosen, t])
            state = grown
        if total in state and state[total][0] < best[0]:
            best = (state[total][0], list(zip(groups, state[total][1])))
    return best[1] or [(list(range(BITS)), distance)]


def _probes(plan: list[tuple[list[int], int]]):
    """A task function that lists the keys each fingerprint probes."""
    choices = [(group, left_out) for group, t in plan if t >= 0 for left_out in combinations(group, t)]
    masks = np.array([sum(1 << b for b in group if b not in left_out) for group, left_out in choices], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at in range(0, len(root), 4096):
                some = prints[at : at + 4096]
                values = (some.view(np.uint64)[:, None] & masks[None, :]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(len(masks), dtype=np.int32), len(some))), pa.array(values.ravel()),
                     pa.array(np.repeat(root[at : at + 4096], len(masks))), pa.array(np.repeat(some, len(masks)))],
                    ["part", "value", "root", "fingerprint"])

    return run


def _links_in_group(root: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in a group: each fingerprint is reached once, then left out."""
    root, prints = root.copy(), prints.copy()
    while len(root):
        queue = [(root[0], prints[0])]
        root, prints = root[1:], prints[1:]
        while queue and len(root):
            node, value = queue.pop()
            near = np.bitwise_count(prints ^ value) <= distance
            if near.any():
                found = root[near]
                yield np.full(len(found), node), found
                queue.extend(zip(found, prints[near]))
                root, prints = root[~near], prints[~near]


def _verify(distance: int):
    """A task function: links between fingerprints that share a key. Rows come sorted by key."""

    def links(key: np.ndarray, root: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        sizes = np.diff(np.append(starts, len(key)))
        group = np.repeat(np.arange(len(starts)), sizes)
        left, right = [], []
        few = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
        for step in range(1, SMALL):
            a, b = few[:-step], few[step:]
            near = (group[a] == group[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
            left.append(root[a[near]])
            right.append(root[b[near]])
        for k in np.flatnonzero(sizes > SMALL):
            own = slice(starts[k], starts[k] + sizes[k])
            for a, b in _links_in_group(root[own], prints[own], distance):
                left.append(a)
                right.append(b)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy() for i in range(5)]
            rows = [np.column_stack(columns[:3]), columns[3], columns[4].view(np.uint64)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            ended = np.flatnonzero((rows[0] != rows[0][-1]).any(axis=1))
            cut = ended[-1] + 1 if len(ended) else 0
            held = [x[cut:] for x in rows]
            if cut:
                yield links(*(x[:cut] for x in rows))
        if held is not None:
            yield links(*held)

    return run


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between rows of ``prints (root, fingerprint)`` that hold all groups within ``distance`` together.

    ``prints`` has each fingerprint once.
    """
    n, together = _bit_statistics(prints)
    plan = plan_parts(n, together, distance)
    probes = prints.select("root", "fingerprint").mapInArrow(
        _probes(plan), "part int, value long, root long, fingerprint long")
    crowded = probes.groupBy("part", "value").count().filter(F.col("count") > BLOCK)
    crowded = cut_lineage(crowded.withColumn("blocks", F.ceil(F.col("count") / (BLOCK // 2)).cast("int")).drop("count"))
    if not crowded.isEmpty():
        block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        pairs = F.expr("transform(filter(sequence(0, blocks - 1), i -> i != block),"
                       " i -> least(i, block) * blocks + greatest(i, block))")
        probes = (probes.join(crowded, ["part", "value"], "left").withColumn("block", block)
                  .withColumn("block", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs))))
    else:
        probes = probes.withColumn("block", F.lit(0))
    keys = ["part", "value", "block"]
    return (probes.select(*[F.col(k).cast("long") for k in keys], "root", "fingerprint")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, distance: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``: its near-duplicate group's smallest id.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; groups are what links connect. A
    null text, an empty one and one of white space alone have fingerprint 0 and are linked like any other. Repeated
    rows stay repeated. Other columns of ``docs`` are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("root"))
    groups = connected_components(fingerprint_links(different.filter("root is not null"), distance))
    named = different.join(groups, different["root"] == groups["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "root").alias("component_id"))
    return (prints.join(named, prints["fingerprint"] == named["print"])
            .select("doc_id", "fingerprint", "component_id"))
