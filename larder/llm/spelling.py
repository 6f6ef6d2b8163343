"""Spelling variants: words of a corpus that differ by one letter, each with the far more frequent word it probably stands for.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Instead of comparing words, every
word generates what one deletion or replacement makes of it, and looks it up in Bloom filters of the vocabulary, one per word
length. An edit is hashed in constant time from the hashes of the word's beginnings, so a word's hundreds of edits cost little
and most end there. Only those that a filter lets through are shuffled and joined with the vocabulary, which removes the
filters' false positives. Insertions need no lookup: they are the deletions of the longer word, read backwards.

The filters are broadcast. Their size follows the vocabulary up to ``MOST_CELLS``; beyond that, more false positives reach the
join and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import bound_batches, mix
from larder.session import cut_lineage

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: All letters of the pattern after A-Z became a-z. Each fits a byte of Latin-1.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
LEAST_LENGTH = 7
LEAST_COUNT = 2
LEAST_RATIO = 10
#: A cell is 64 bits of a filter, and a word sets bits of one cell only. Four words a cell let about 1 in 100 edits pass.
WORDS_PER_CELL = 4
MOST_CELLS = 1 << 22
BITS_PER_WORD = 5
WORDS_PER_BATCH = 2000
EDITS_PER_BATCH = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: words of all texts with A-Z lower-cased, and how often each occurs.

    Shorter and rarer words are left out. A null text, or one without letters, has no words.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)).alias("word"))
    return (words.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each word length: the length, the places of its words in ``words``, and these words as rows of Latin-1 bytes."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in encoded], np.int64)
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        yield length, own, np.frombuffer(b"".join(encoded[k] for k in own), np.uint8).reshape(-1, length)


def _powers(base: int, count: int) -> np.ndarray:
    return np.array([pow(base, k, 1 << 64) for k in range(count)], np.uint64)


def _beginnings(letters: np.ndarray) -> np.ndarray:
    """Hash of each word's first k letters in column k: letters weighted by powers of an odd base, modulo 2^64."""
    sums = np.cumsum(letters.astype(np.uint64) * _powers(_BASE, letters.shape[1]), axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros((len(letters), 1), np.uint64), sums], axis=1)


def _places(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in a filter of that many cells, and the bits it sets there."""
    mixed = mix(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32), bits


def _build_filters(words: DataFrame) -> Broadcast:
    """One filter per word length, broadcast as ``{length: cells}``."""
    per_length = words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_length.collect()}
    share = min(1.0, MOST_CELLS * WORDS_PER_CELL / max(1, sum(counts.values())))
    sizes = {length: int(n * share / WORDS_PER_CELL) + 1 for length, n in counts.items()}

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own, letters in _by_length(batch["word"]):
                cell, bits = _places(_beginnings(letters)[:, length], sizes[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), length)), pa.array(cell.view(np.int64)),
                                                  pa.array(bits.view(np.int64))], ["length", "cell", "bits"])

    filled = words.select("word").mapInArrow(cells, "length long, cell long, bits long").groupBy("length", "cell").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    length, cell, bits = (filled[c].to_numpy() for c in ("length", "cell", "bits"))
    filters = {}
    for k, size in sizes.items():
        filters[k] = np.zeros(size, np.uint64)
        filters[k][cell[length == k]] = bits[length == k].view(np.uint64)
    return words.sparkSession.sparkContext.broadcast(filters)


def _likely_edits(words: DataFrame, filters: Broadcast) -> DataFrame:
    """``(edit, word, n)``: the deletions and replacements of each word that are probably words themselves."""

    def passing(letters: np.ndarray, length: int, known: dict) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """For words of one length: which word, and what an edit makes of it, for every edit that a filter lets through."""
        starts, powers = _beginnings(letters), _powers(_BASE, length)
        whole = starts[:, length]
        if length - 1 in known:
            hashes = starts[:, :length] + (whole[:, None] - starts[:, 1:length + 1]) * np.uint64(_INVERSE)
            cell, bits = _places(hashes.ravel(), len(known[length - 1]))
            # Of several equal letters in a row only the last is deleted, as each gives the same word.
            other = np.pad(letters[:, 1:] != letters[:, :-1], ((0, 0), (0, 1)), constant_values=True)
            row, at = np.divmod(np.flatnonzero((known[length - 1][cell] & bits == bits) & other.ravel()), length)
            yield row, [letters[r, :k].tobytes() + letters[r, k + 1:].tobytes() for r, k in zip(row.tolist(), at.tolist())]
        for at in range(length):
            change = LETTERS[None, :].astype(np.uint64) - letters[:, at, None].astype(np.uint64)
            hashes = whole[:, None] + change * powers[at]
            cell, bits = _places(hashes.ravel(), len(known[length]))
            row, letter = np.divmod(np.flatnonzero((known[length][cell] & bits == bits) & (change.ravel() != 0)), len(LETTERS))
            made = letters[row]
            made[:, at] = LETTERS[letter]
            yield row, [m.tobytes() for m in made]

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filters.value
        for batch in batches:
            for length, own, letters in _by_length(batch["word"]):
                step = max(1, EDITS_PER_BATCH // (length + len(LETTERS)))
                for start in range(0, len(own), step):
                    for row, made in passing(letters[start:start + step], length, known):
                        if len(row):
                            source = batch.take(pa.array(own[start + row]))
                            yield pa.RecordBatch.from_arrays([pa.array([m.decode("latin-1") for m in made]), source["word"], source["n"]],
                                                             ["edit", "word", "n"])

    return words.select("word", "n").mapInArrow(edits, "edit string, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every pair of words ``(word, n)`` that are near, in both directions."""
    bound_batches(words.sparkSession, WORDS_PER_BATCH)
    likely = _likely_edits(words, _build_filters(words))
    found = cut_lineage(likely.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"))
    longer = F.char_length("word") > F.char_length("edit")
    both = found.select("edit", "edit_n", "word", "n", F.explode(F.when(longer, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("back"))
    back = F.col("back") == 1
    pick = lambda when_back, otherwise: F.when(back, F.col(when_back)).otherwise(F.col(otherwise))
    return both.select(pick("edit", "word").alias("word"), pick("word", "edit").alias("near"), pick("n", "edit_n").alias("near_n"))


def spelling_forms(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``(word, n)``.

    ``form`` is the most frequent near word, the first by its letters among equals, if it occurs ``least_ratio`` times as often
    as the word or more. ``root`` is reached by going on from form to form; a word without a form is its own root.
    """
    words = cut_lineage(words)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("most", -F.col("best.order"))
    likely = F.col("most") >= least_ratio * F.col("n")
    forms = cut_lineage(joined.select("word", F.when(likely, F.col("best.near")).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(likely, F.col("most")).alias("form_n")))
    # Each form is more frequent than the last by the ratio, so ways are short and never return. Each round doubles the steps.
    ways = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        ways = longer.drop("further")
        if longer.filter("further is not null").isEmpty():
            break
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_forms`` of the words of all documents: those of 7 letters or more that occur twice or more."""
    return spelling_forms(count_words(docs))
