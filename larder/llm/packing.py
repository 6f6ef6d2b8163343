"""Packing documents into training sequences of bounded length.

Documents are tokenised where they are read; only one small row per piece travels on. Pieces are dealt evenly into
buckets, and each bucket is packed by itself: bounded-space best fit keeps a fixed number of sequences open, finds the
fullest one that still takes a piece through a bitset of free lengths, and closes the fullest when too many are open.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.session import cut_lineage

#: How a byte-level BPE vocabulary of this kind splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: With as many open sequences as a bucket has pieces, none has to close early.
OPEN_SEQUENCES = BUCKET_PIECES = 1 << 14
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def read_vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json``, whose ids follow the order of its merges.

    The second result holds the added tokens, which stand for a whole string wherever a text has it.

    Such files write each byte as a printable character: printable Latin-1 bytes as themselves, the others as the
    characters from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    added = {token["content"]: token["id"] for token in stored["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    return {bytes(byte_of[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in added}, added


def _encoder(ranks: dict[bytes, int], added: dict[str, int], stored: str) -> Callable[[str], list[int]]:
    """The function from a text to its ids.

    ``tiktoken`` is several times faster but gives up on very long runs of white space; such texts go to ``tokenizers``,
    which reads the vocabulary file's content ``stored`` and gives the same ids.
    """
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    patient: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not patient:
                patient.append(Tokenizer.from_str(stored))
            return patient[0].encode(text, add_special_tokens=False).ids

    return encode


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: full pieces at the end, the shorter one, if any, first."""
    first = total % capacity or min(total, capacity)
    starts = [0, *range(first, total, capacity)]
    return [(start, (first if k == 0 else capacity)) for k, start in enumerate(starts)]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: where it starts, its length and the CRC-32 of its ids.

    A document is its text's ids (none for a null text) and ``end_id``. With ``keep_ids`` the column ``ids`` holds the
    ids themselves as little-endian 32-bit integers. The string of an added token in a text becomes that token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((*read_vocabulary(tokenizer_file), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start : start + length].tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if keep_ids else None))
            schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECES)


class BestFit:
    """Bounded-space online best fit: ``place`` gives each length a sequence number and an offset in it."""

    def __init__(self, capacity: int, open_sequences: int = OPEN_SEQUENCES):
        self.capacity, self.most = capacity, open_sequences
        self.spaces = 0  # bit f is set while an open sequence has f ids free
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        own = self.by_space[free].pop()
        if not self.by_space[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return own

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            own = self._take(free)
        else:
            own, free = self.made, self.capacity
            self.made += 1
        left = free - length
        if left:
            self.by_space[left].append(own)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return own, self.capacity - free


def pack(pieces: DataFrame, capacity: int, open_sequences: int = OPEN_SEQUENCES,
         bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence takes each piece, and from where.

    ``length`` is at least 1 and at most ``capacity``. The other columns are carried along. Within a bucket, pieces
    come longest first, which best fit packs most tightly.
    """
    pieces = cut_lineage(pieces)
    buckets = max(1, -(-pieces.count() // bucket_pieces))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, fit = None, None
        for batch in batches:
            placed = []
            for own, length in zip(batch.column("bucket").to_pylist(), batch.column("length").to_pylist()):
                if own != bucket:
                    bucket, fit = own, BestFit(capacity, open_sequences)
                sequence, offset = fit.place(length)
                placed.append((sequence * buckets + bucket, offset))
            sequence, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    # The checkpointed rows have a fixed order, so their numbers deal them out alike however often a task runs.
    dealt = pieces.withColumn("row", F.monotonically_increasing_id())
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    ordered = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.desc("length"), "row")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")])
    return ordered.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every row of ``docs`` and pack the results into sequences of at most ``capacity`` ids.

    Gives one row per piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``. Only documents
    longer than ``capacity`` are cut. Null and empty texts are documents of one id, repeated rows are packed as often as
    they occur, an empty table gives no rows, and other columns are ignored.
    """
    return pack(tokenized_pieces(docs, tokenizer_file, capacity, end_id, keep_ids, id_col, text_col), capacity)
