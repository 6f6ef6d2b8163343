"""Shared helpers for operators that work on document texts in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def bound_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Keep Arrow batches small enough that very long texts fit a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def read_documents(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a source folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def in_training_part(doc_id: Column) -> Column:
    """True for the two thirds of documents that models may learn from; the rest is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def split_words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. A text without words gives one empty string."""
    return F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for null."""
    has_words = F.length(F.btrim(text, F.lit(WHITE_SPACE))) > 0
    return F.when(has_words, F.size(split_words(text))).otherwise(0).cast("long")


def word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in a row, and the n + 1 offsets at which each text's words begin.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.values.slice(lists.offsets[0].as_py(), lists.offsets[-1].as_py() - lists.offsets[0].as_py())
    full = pc.not_equal(pc.binary_length(words), 0)
    counts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return words.filter(full), counts[offsets - offsets[0]].astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each different word of the batch is hashed once."""
    coded = words.dictionary_encode()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
