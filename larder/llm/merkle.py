"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it belongs to it.

Rows are the leaves of one tree per group (such as a language), in order of their key. While a level has more than one node,
every ``FANOUT`` consecutive nodes become the digest of their joined digests; the last run may be shorter. The tops of the
groups' trees are the leaves of one more tree, whose top is the root. A proof lists the siblings on the way to the root, so
anyone who knows the root can check a row without the other rows.

Trees are built by grouping. A row's rank is written in digits of base ``FANOUT``, and one digit after the other is grouped
away, each time nesting the nodes of a run below their parent. Nesting stops at ``BLOCK`` rows, so the largest value has a
known size whatever a group holds; the digests of blocks are then the leaves of a smaller tree, treated alike. Going back,
each level lists the siblings of its nodes and unfolds, so rows get their proofs without being joined to them. Only blocks,
one row in ``BLOCK``, are joined with the part of the proof above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import sequence_number
from larder.session import cut_lineage

FANOUT = 8
DIGITS = 4
BLOCK = FANOUT**DIGITS
PROOF = "array<struct<before: string, after: string>>"
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*columns: Column) -> Column:
    """Digest of a row: SHA-256, as lower-case hexadecimal text, of each value's length in bytes, a colon and the value.

    A null is written as ``-``, so it differs from every value, an empty text included.
    """
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row with this digest leads to by its proof; only an unchanged row gives the true root."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the row up to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _nest(nodes: DataFrame) -> DataFrame:
    """``(tree, block, size, digest, below)``: one row per block of nodes ``(tree, rank, size, digest, content)``.

    ``size`` is the number of nodes in the whole tree. A node that is alone on its level is passed up unchanged.
    """
    digits = [f"digit{level}" for level in range(DIGITS)]
    rank = F.col("rank")
    rows = nodes.select("tree", F.floor(rank / BLOCK).cast("long").alias("block"), "size",
                        *[(F.floor(rank / FANOUT**level) % FANOUT).cast("int").alias(d) for level, d in enumerate(digits)],
                        "digest", F.col("content").alias("below")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        # All groupings refine the partitioning by block, so none of them shuffles again.
        rows = rows.groupBy("tree", "block", "size", *digits[level + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "digest", "below"))).alias("below"))
        joined = F.array_join(F.transform("below", lambda node: node["digest"]), "")
        alone = F.col("size") <= FANOUT**level
        rows = rows.withColumn("digest", F.when(alone, F.col("below")[0]["digest"]).otherwise(F.sha2(joined, 256)))
    return rows


def _unfold(blocks: DataFrame) -> DataFrame:
    """``(content, proof, ...)``: the nodes of blocks that have ``proof``, the proof of the block, and further columns."""
    others = [c for c in blocks.columns if c not in ("below", "proof")]
    for level in reversed(range(DIGITS)):
        siblings = F.transform("below", lambda node: node["digest"])
        step = lambda at: F.struct(F.array_join(F.slice(siblings, F.lit(1), at), "").alias("before"),
                                   F.array_join(F.slice(siblings, at + 2, F.lit(FANOUT)), "").alias("after"))
        steps = lambda at: F.when(F.col("size") > FANOUT**level, F.array(step(at))).otherwise(F.array().cast(PROOF))
        nodes = F.transform("below", lambda node, at: F.struct(node["below"].alias("below"), steps(at).alias("steps")))
        blocks = blocks.select(*others, "proof", F.inline(nodes)).select(*others, F.concat("steps", "proof").alias("proof"), "below")
    return blocks.withColumnRenamed("below", "content")


def _tops(blocks: DataFrame) -> DataFrame:
    """``(tree, block, top, proof)``: the top of each block's tree and the way from the block to it."""
    if blocks.filter(F.col("size") > BLOCK).isEmpty():
        return blocks.select("tree", "block", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    upper = cut_lineage(_nest(blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                            "digest", F.struct("block").alias("content"))))
    above = _unfold(upper.join(_tops(upper), ["tree", "block"]))
    return above.select("tree", "content.block", "top", "proof")


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``rank`` (from 0) in and ``size`` of their ``tree``; a tree with very many rows is ranked in parts."""
    numbered = cut_lineage(sequence_number(rows, ["tree"], order, "rank").withColumn("rank", F.col("rank") - 1))
    return numbered.join(numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree")


def add_proofs(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot`` (the top of the row's group), ``root`` and ``proof``.

    Groups are ordered by the bytes of column ``group``, null first; rows of a group by ``key``, null first, then by digest,
    so repeated rows give the same root in any order. Give only the columns needed later: all are carried along. A table
    without rows gives no rows, and has no root.
    """
    # A null group is an empty text here and all others begin with a sign, so that they can be joined and keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    ranked = _ranked(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                 F.struct("*").alias("content")), [F.asc_nulls_first("key"), "digest"])
    blocks = cut_lineage(_nest(ranked))
    tops = cut_lineage(_tops(blocks))
    groups = _ranked(tops.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
                     .withColumn("content", F.struct("name")), ["name"])
    forest = cut_lineage(_nest(groups))
    last = _unfold(forest.join(_tops(forest), ["tree", "block"])).select(
        F.col("content.name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    above = tops.join(last, "tree").select("tree", "block", "top", "root", F.concat("proof", "last").alias("proof"))
    proved = _unfold(blocks.drop("digest").join(above, ["tree", "block"]))
    return proved.select("content.*", F.col("top").alias("subroot"), "root", "proof")


def check_received_texts(docs: DataFrame, received: str) -> DataFrame:
    """Build the manifest of documents and check a received copy of their texts, in column ``received``, against it.

    Returns each document's ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the ``folded_root`` that the received text
    leads to, and whether it is ``verified``. Nulls are values of their own; repeated documents are checked one by one.
    """
    as_received = [F.col(received if c == "text" else c) for c in MANIFEST_COLUMNS]
    leaves = docs.select("doc_id", "lang", row_digest(*[F.col(c) for c in MANIFEST_COLUMNS]).alias("leaf"),
                         row_digest(*as_received).alias("received_leaf"))
    proved = add_proofs(leaves, "lang", "doc_id", "leaf")
    return proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         fold(F.col("received_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
