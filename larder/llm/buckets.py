"""Shuffles of many small records, packed so that Spark moves one row per batch and bucket instead of one per record.

Records are numpy structured arrays. A task packs those of a batch by bucket, which follows from a key; ``by_bucket`` brings
the parts of each bucket together, and ``whole_buckets`` gives them back one bucket at a time. Records with equal keys
share a bucket. Take as many buckets as keep one within a task's memory: ``bucket_count`` lets them grow with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import mix

PACKED = "bucket int, part byte, records binary"
BYTES_PER_BUCKET = 4 << 20


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """One bucket for every 4 MB of text, at least one."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return min(1 + size // BYTES_PER_BUCKET, (1 << 31) - 1)


def pack(records: np.ndarray, keys: np.ndarray, buckets: int, part: int = 0) -> pa.RecordBatch:
    """The records of each bucket as one row. ``part`` tells kinds of records apart, which may differ in type."""
    bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order]
    begins = np.flatnonzero(np.diff(ranked, prepend=-1))
    places = (np.append(begins, len(order)) * records.itemsize).astype(np.int32)
    packed = [None, pa.py_buffer(places), pa.py_buffer(records[order].tobytes())]
    return pa.RecordBatch.from_arrays(
        [pa.array(ranked[begins]), pa.array(np.full(len(begins), part, np.int8)),
         pa.Array.from_buffers(pa.binary(), len(begins), packed)], ["bucket", "part", "records"])


def by_bucket(packed: DataFrame) -> DataFrame:
    """Shuffle packed rows so that ``whole_buckets`` can read them."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def whole_buckets(batches: Iterator[pa.RecordBatch], *kinds: np.dtype) -> Iterator[list[np.ndarray]]:
    """The records of one bucket after the other, an array for each part."""
    current, held = None, [[] for _ in kinds]
    for batch in batches:
        for bucket, part, records in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket != current and current is not None:
                yield [np.frombuffer(b"".join(rows), kind) for rows, kind in zip(held, kinds)]
                held = [[] for _ in kinds]
            current = bucket
            held[part].append(records)
    if current is not None:
        yield [np.frombuffer(b"".join(rows), kind) for rows, kind in zip(held, kinds)]


def as_rows(records: np.ndarray) -> pa.RecordBatch:
    """Records as Arrow columns of the same names."""
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(records[name])) for name in records.dtype.names],
                                      list(records.dtype.names))
