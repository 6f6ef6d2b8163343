"""The Merkle manifest against a plain model that builds the trees level by level. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from larder.llm import merkle

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, received string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and, per leaf, the joined siblings before and after the way up."""
    nodes, paths = [(d, [k]) for k, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for at, (_, members) in enumerate(run):
                for k in members:
                    paths[k].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
            above.append((digest(*[d for d, _ in run]), [k for _, members in run for k in members]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("digits", [1, 2])
def test_manifest_equals_a_model_and_finds_changes(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)  # Small blocks make trees of several levels of blocks.
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT**digits)
    rows = [(k * 7, f"Text {k} é", "en", None if k % 5 else "web", k) for k in range(530)]
    rows += [(k, "x" * k, f"l{k}", "web", k) for k in range(1, 12)] + [(5000 + k, "A" if k else None, None, "s", None) for k in range(9)]
    rows += [(9000, "", "ü", "s", 0), (9001, "same", "zz", "s", 4), (9001, "same", "zz", "s", 4), (None, "no id", "zz", "s", 5)]
    made = [(*r, r[1] and (r[1].lower() if r[4] and r[4] % 3 == 0 else r[1]), "clash") for r in rows]
    got = merkle.check_received_texts(spark.createDataFrame(made, COLUMNS), "received").collect()

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for name in order:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0))
    tops = {name: tree([leaf(r[0], r[1], r[2], r[3], r[4]) for r in groups[name]], merkle.FANOUT) for name in order}
    root, last = tree([tops[name][0] for name in order], merkle.FANOUT)
    want = []
    for number, name in enumerate(order):
        for row, path in zip(groups[name], tops[name][1]):
            path = path + last[number]
            received = row[1] and (row[1].lower() if row[4] and row[4] % 3 == 0 else row[1])
            folded = leaf(row[0], received, row[2], row[3], row[4])
            for before, after in path:
                folded = digest(before, folded, after)
            want.append((row[0] or -1, leaf(*row), tops[name][0], root, digest(*[b + a for b, a in path]), folded, received == row[1]))
    assert sorted((r[0] or -1, *r[1:]) for r in got) == sorted(want)
    assert {w[-1] for w in want} == {True, False}


def test_no_documents_and_one(spark):
    one = spark.createDataFrame([(1, "a", "en", None, 1, "a", "")], COLUMNS)
    assert merkle.check_received_texts(one.limit(0), "received").collect() == []
    row = merkle.check_received_texts(one, "received").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(1, "a", "en", None, 1)
    assert row["verified"] and row["proof_sha256"] == digest()
