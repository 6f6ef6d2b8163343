"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a row binds the first, permuted twice, the
second, permuted once, and the third by multiplication. A text's profile bundles the vectors of all its trigrams by
adding them up, and a language's prototype those of all its texts. A text is compared with each prototype by cosine. As
profiles are sums, their products with a prototype are sums as well, over one number per trigram that is worked out once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 2048
#: Letters a to z have classes of their own, all other letters share the rest; 0 stands for what is between words.
CLASSES = 64
UNDETERMINED = "und"
#: From so many trigrams on, a text in a known language scores clearly more than noise.
ENOUGH_TRIGRAMS = 100


def letter_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x80, len(classes)) if chr(c).isalpha()])
    classes[letters] = 27 + letters % (CLASSES - 27)
    for first in (ord("A"), ord("a")):
        classes[first : first + 26] = np.arange(1, 27)
    return classes


def letter_vectors(seed: int = 0) -> np.ndarray:
    """One random vector per class."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))


def trigram_vectors(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The bound vectors of trigrams, given as numbers in base ``CLASSES``."""
    first, second, third = codes // CLASSES**2, codes // CLASSES % CLASSES, codes % CLASSES
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def trigrams(texts: list[str | None], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all texts, and the number of the text that each is from.

    Case is ignored. A trigram has a letter in its middle; what is between words counts as one letter.
    """
    texts = [(t or "").lower() for t in texts]
    points = np.frombuffer(("\n".join(["", *texts, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.concatenate([[0], owner]) if texts else np.zeros(len(points), np.int64)
    own = classes[points].astype(np.int32)
    kept = np.append(True, (own[1:] > 0) | (own[:-1] > 0))
    own, owner = own[kept], owner[kept]
    whole = own[1:-1] > 0
    codes = own[:-2] * CLASSES**2 + own[1:-1] * CLASSES + own[2:]
    return codes[whole], owner[1:-1][whole]


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``docs``; rows without a language are ignored.

    Tasks bundle what they read and pass on one vector per language, so only the model itself reaches the caller.
    """
    classes, letters = letter_classes(), letter_vectors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            codes, owner = trigrams(batch.column(0).to_pylist(), classes)
            langs = batch.column(1).dictionary_encode()
            of = langs.indices.to_numpy()[owner]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                counts[lang] = counts.get(lang, 0) + np.bincount(codes[of == k], minlength=CLASSES**3)
        for lang, count in counts.items():
            bundle = np.zeros(DIMENSIONS)
            found = np.flatnonzero(count)
            for some in np.array_split(found, len(found) // 4096 + 1):
                bundle += count[some].astype(np.float64) @ trigram_vectors(some, letters)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(bundle)], ["lang", "at", "value"])

    rows = docs.filter(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sums = rows.mapInArrow(run, "lang string, at long, value double").groupBy("lang", "at").agg(F.sum("value"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, at, value in sums.collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return {lang: vector for lang, vector in sorted(prototypes.items()) if vector.any()}


def _judge(spark: SparkSession, prototypes: dict[str, np.ndarray],
           contrast: bool = True) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]:
    """A function for tasks that gives each text's language, its cosines in ascending order, and its number of trigrams.

    With ``contrast``, what all prototypes have in common is taken off first, which tells close languages apart.
    """
    langs, classes, letters = np.array([*prototypes, UNDETERMINED], object), letter_classes(), letter_vectors()
    matrix = np.array([v / np.linalg.norm(v) for v in prototypes.values()]).reshape(-1, DIMENSIONS)
    if contrast and len(matrix) > 1:
        matrix = matrix - matrix.mean(axis=0)
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    matrix = matrix.T.astype(np.float32)
    codes = np.arange(CLASSES**3).reshape(CLASSES, -1)
    likeness = spark.sparkContext.broadcast(np.concatenate([trigram_vectors(c, letters) @ matrix for c in codes]))

    def judge(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        table, n = likeness.value, len(texts)
        found, owner = trigrams(texts.to_pylist(), classes)
        products = np.array([np.bincount(owner, column[found], n) for column in table.T] + [np.full(n, -np.inf)])
        # Trigram vectors are all but orthogonal, so a profile's length follows from how often each trigram occurs.
        pairs, times = np.unique(owner * CLASSES**3 + found, return_counts=True)
        length = np.sqrt(DIMENSIONS * np.bincount(pairs // CLASSES**3, times.astype(float) ** 2, n))
        known = (length > 0) & bool(prototypes)
        cosines = np.maximum(products / np.maximum(length, 1), -1)
        ranked = np.sort(cosines, axis=0)
        best = np.where(known, cosines.argmax(axis=0), len(langs) - 1)
        return pa.array(langs[best], pa.string()), np.where(known, ranked, 0.0), np.bincount(owner, minlength=n)

    return judge


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs``.

    ``score`` tells how clearly the best language stands out: half the difference of the two best cosines, after what
    all prototypes have in common is taken off. A null text and one without a letter get ``und`` and 0, and so do all
    texts if there are no prototypes. Repeated rows are judged each, and other columns of ``docs`` are ignored.
    """
    judge = _judge(docs.sparkSession, prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, ranked, _ = judge(batch.column(1))
            score = np.clip((ranked[-1] - ranked[-2 if len(ranked) > 1 else -1]) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], least_cosine: float,
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a cosine of ``least_cosine`` or more to the prototype of a language.

    How near the other languages are does not matter, so close languages keep their texts. Short texts have smaller cosines
    even if they are clean, so below ``ENOUGH_TRIGRAMS`` the least cosine shrinks with the length. Null texts and those
    without a letter go. Repeated rows are judged each.
    """
    judge, at = _judge(docs.sparkSession, prototypes, contrast=False), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, ranked, length = judge(batch.column(at))
            kept = (ranked[-1] >= least_cosine * np.minimum(length / ENOUGH_TRIGRAMS, 1)) & (langs.to_numpy(zero_copy_only=False) != UNDETERMINED)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
