"""Document fingerprints: bottom-k sketches of word-shingle hashes, in SQL functions alone.

A fingerprint is the sorted array of the k smallest different hashes of a text's shingles. Two fingerprints tell how much
two texts resemble each other, how much of one is in the other, and how many different shingles each has; fingerprints of
parts merge into the fingerprint of the whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ranking import top_k
from larder.llm.texts import WHITE_SPACE, split_words

SHINGLE_WORDS = 5
SIZE = 128


def _with(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)`` with ``value`` computed once, however often the result refers to it."""
    return F.element_at(F.transform(F.array(value), build), 1)


def bottom_k(text: Column, k: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: an array of at most ``k`` ascending integers.

    A text with fewer words than a shingle is one shingle; a null text, or one without words, has an empty fingerprint.
    """
    words = F.transform(split_words(text), lambda word: F.xxhash64(word))
    shingles = lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))),
        lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(shingle_words)]))
    smallest = F.slice(F.sort_array(F.array_distinct(_with(words, shingles))), 1, k)
    return F.when(F.length(F.btrim(text, F.lit(WHITE_SPACE))) > 0, smallest).otherwise(F.array().cast("array<long>"))


def _known_up_to(sketch: Column, k: int) -> Column:
    """The hash up to which a fingerprint is complete: a short one has all of its text's hashes."""
    return F.when(F.size(sketch) < k, F.lit((1 << 63) - 1)).otherwise(F.element_at(sketch, -1))


def _shared_and_known(left: Column, right: Column, of: Column, k: int) -> tuple[Column, Column]:
    most = F.least(_known_up_to(left, k), _known_up_to(right, k))
    count = lambda values: F.size(F.filter(values, lambda value: value <= most))
    return count(F.array_intersect(left, right)), count(of)


def resemblance(left: Column, right: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1; two empty fingerprints give 1."""
    shared, known = _shared_and_known(left, right, F.array_union(left, right), k)
    return F.when(known > 0, shared / known).otherwise(F.lit(1.0))


def containment(part: Column, whole: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, 0 to 1; an empty part gives 1.

    A part with a handful of shingles may have none among the hashes that tell about ``whole``; this gives 0.
    """
    shared, known = _shared_and_known(part, whole, part, k)
    return F.when(known > 0, shared / known).when(F.size(part) > 0, 0.0).otherwise(1.0)


def distinct_shingles(sketch: Column, k: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``k``."""
    covered = F.element_at(sketch, -1) / F.lit(2.0**64) + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / covered)


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch_col: str, k: int = SIZE) -> DataFrame:
    """One fingerprint per group of ``keys``: that of all its rows' texts together.

    Each task passes on at most ``k`` hashes per group, however many rows a group has. Groups whose fingerprints are all
    empty or null are left out.
    """
    hashes = df.select(*keys, F.explode(sketch_col).alias("_hash")).distinct()
    smallest = top_k(hashes, keys, ["_hash"], k, "_rank")
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""))
