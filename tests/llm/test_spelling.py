"""Spelling variants against a comparison of all pairs of words. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from larder.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_CELLS", 20)  # Crowded filters let many wrong edits pass; the join must drop them.
    monkeypatch.setattr(spelling, "EDITS_PER_BATCH", 500)
    rng = random.Random(3)
    letters = "abcéÿ×"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 9))) for _ in range(150)]
    words += [w[:k] + rng.choice(letters) + w[k + rng.randint(0, 1):] for w in words for k in (0, 3, len(w))]
    words += ["abcdefgh", "abcdefghi", "abcdefghij", "aaaaaaaa", "aaaaaaa"]
    counts = {w: rng.choice([1, 2, 3, 30, 40, 500]) for w in words} | {"abcdefgh": 2, "abcdefghi": 20, "abcdefghij": 200}
    text = [w.replace("a", "A") if k % 2 else w for w, n in counts.items() for k in range(n)]
    rng.shuffle(text)
    texts = [None, "", "12 34", "x" * 100_000 + " " + "x" * 100_000 + " " + "x" * 99_999 + " " + "x" * 99_999, *(" 7_".join(text[k::50]) for k in range(50))]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = {r["word"]: tuple(r) for r in spelling.spelling_variants(docs).collect()}

    found = Counter("".join(c.lower() if c < "\x7f" else c for c in w) for t in texts if t for w in re.findall(spelling.WORD_PATTERN, t))
    n = {w: k for w, k in found.items() if len(w) >= 7 and k >= 2}
    forms, near = {}, {}
    for word in n:
        near[word] = [v for v in n if is_near(word, v)]
        best = min(near[word], key=lambda v: (-n[v], v), default=None)
        forms[word] = best if best and n[best] >= 10 * n[word] else None
    assert set(got) == set(n) and sum(map(len, near.values())) > 300
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word] == (word, forms[word], root, n[word], len(near[word]), n.get(forms[word])), word
    assert got["abcdefgh"][2] == "abcdefghij"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
