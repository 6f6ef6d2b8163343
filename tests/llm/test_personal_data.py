"""Personal data: fixed patterns against plain regular expressions, the learnt field on lines it has not seen.

All names, numbers and addresses are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from larder.llm import personal_data as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        value = int(d) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, str]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((*m.span(), kind))
    return spans


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", "-", " ", "+", "x", "é", "1", "0", "255", "256", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010",
             "7.", "a.b", "(", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert P.rule_spans(text) == expected(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1 " * 10**5, "+1" * 10**5, "1." * 10**5, "-" * 10**6, "@a.b" * 10**5):
        P.rule_spans(text)
        assert sum(len(chain) for chain in P._chains(text)) <= 10**5


@pytest.fixture(scope="module")
def tagger(spark) -> P.Tagger:
    return P.learn_tagger(P.labelled_examples(spark))


def test_decoding_finds_the_best_of_all_labellings(tagger):
    rng = np.random.default_rng(2)
    field = P.Tagger({str(k): k for k in range(6)}, rng.normal(size=(6, P.LABELS)), rng.normal(size=(P.LABELS, P.LABELS)))
    lengths = [3, 1, 2, 3]
    rows = [[str(k) for k in rng.choice(6, 2)] for _ in range(sum(lengths))]
    got, scores, at = field.decode(rows, lengths), field.scores(rows), 0
    for length in lengths:
        value = lambda way: sum(scores[at + k, way[k]] for k in range(length)) + sum(field.moves[a, b] for a, b in zip(way, way[1:]))
        best = max(np.ndindex(*[P.LABELS] * length), key=value)
        assert tuple(got[at:at + length].tolist()) == best
        at += length


def test_the_field_adds_what_patterns_miss(spark, tagger):
    rng = random.Random(9)
    number = lambda *sizes: ["".join(rng.choice("23456789") for _ in range(n)) for n in sizes]
    lines, truth = [], []
    for k in range(300):
        a, b, c = number(3, 3, 4)
        kind, value = [("phone", f"({a}) {b}-{c}"), ("phone", f"{a}-{b}-{c}"), (None, f"{a},{b}"), (None, f"20{k % 90 + 10}"),
                       (None, f"{a}.{c[0]}%"), (None, f"{k % 28 + 1}.{k % 12 + 1}.2022")][k % 6]
        lines.append(f"please {'call' if kind else 'note'} {value} {rng.choice(['today', 'soon', 'again'])}")
        truth.append(kind and [(kind, lines[-1].index(value), lines[-1].index(value) + len(value), False)])
    docs = spark.createDataFrame(list(enumerate([*lines, None, "", "mail x@y.org\n+1 555 010 0199, é 10.0.0.1"])), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in P.find_personal_data(docs, tagger).collect()}
    right = sum(got[k] == (spans or []) for k, spans in enumerate(truth))
    assert right >= 0.95 * len(lines), right
    assert got[300] == got[301] == []
    assert got[302] == [("email", 5, 12, True), ("phone", 13, 28, True), ("ip", 32, 40, True)]
