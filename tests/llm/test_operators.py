"""The training-data operators against brute-force models, on small rows made up for the tests."""

from __future__ import annotations

import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers
from larder.llm import (language_id, mixing, packing, quality, sharding, simhash, sketches, url_rules,
                        vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id long, shard string, bucket int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "pa", "ne") for b in ("ra", "ti", "mo", "lu", "se", "vi", "")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark, texts: list, langs=None, sources=None):
    """Rows with the given texts; the other columns have names that operators use themselves."""
    rows = [(k, t, langs and langs[k], sources and sources[k], 1, -1, "x", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts() -> list:
    base = prose(1, 120)
    return [None, "", " \n\t", "one", "One", "one two three", base, base, base.upper(), base + " end", prose(2, 80),
            "é ß 漢字 \U0001f600", prose(3, 20_000), "word " * 300]


def test_simhash_groups_match_all_pairs(spark, odd_texts):
    near = prose(5, 400).split()
    texts = odd_texts + [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in range(0, 400, 20)]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, texts), 4, 4).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [got[k]["fingerprint"] & (1 << 64) - 1 for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [got[k]["component_id"] for k in range(len(texts))] == group
    assert len(set(group[len(odd_texts):])) < 20


def test_every_plan_finds_all_close_pairs():
    rng = np.random.default_rng(0)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    for n in (0, 1e3, 1e8, 1e11):
        plan = simhash.plan_parts(int(n), bits.T @ bits * n / 500, 4)
        assert sorted(b for group, _ in plan for b in group) == list(range(64))
        for _ in range(200):
            changed = set(rng.choice(64, 4, replace=False).tolist())
            assert any(len(changed & set(group)) <= t for group, t in plan)


def test_crowded_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = spark.range(200).selectExpr("id as root", "id ^ (id << 1) as fingerprint")
    from larder.llm.components import connected_components
    groups = connected_components(simhash.fingerprint_links(prints, 4)).collect()
    assert len(groups) == 200 and {r["component"] for r in groups} == {0}


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory) -> str:
    """A small byte-level vocabulary with a few merges, made up for the test."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    order = [chr(b) for b in printable] + [c for c in alphabet if ord(c) > 0xFF]
    merges = [("a", "r"), ("Ġ", "k"), ("Ġk", "ar"), ("l", "o")]
    vocab = {t: i for i, t in enumerate([*order, *("".join(m) for m in merges), "<|end|>"])}
    model = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    model.pre_tokenizer, model.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    model.add_special_tokens(["<|end|>"])
    path = str(tmp_path_factory.mktemp("vocabulary") / "tokenizer.json")
    model.save(path)
    return path


def test_packing_keeps_every_token(spark, odd_texts, tokenizer_file):
    texts = [*odd_texts, " " * 10**6 + "kar", "a <|end|> b", "<|end|><|end|>kar  <|end|>\n<|end"]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file, 256, 0, keep_ids=True).collect()
    model = Tokenizer.from_file(tokenizer_file)
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 256 for r in own[1:]) and all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in own)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(r["length"] for r in rows) // 256) + 1


def test_best_fit_closes_the_fullest_sequence():
    fit = packing.BestFit(10, open_sequences=2)
    assert [fit.place(n) for n in (6, 7, 8, 3, 2, 4)] == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 6), (3, 0)]


def test_mix_reaches_targets(spark):
    sources = [None if k % 10 == 9 else f"s{k % 3}" for k in range(300)]
    texts = [None if k == 0 else prose(k, 5 + k % 40) for k in range(300)]
    docs = documents(spark, texts, sources=sources)
    schedule = spark.createDataFrame([("s0", [4.0, 0.0]), ("s1", [1.0, 1.0]), ("s2", [1.0, 3.0]), (None, [0.0, 50.0])],
                                     "source string, weights array<double>")
    rows = mixing.mix_sources(docs, schedule, 1.5).collect()
    assert len(rows) == 300 and sum(r["size"] for r in rows) == sum(len((t or "").split()) for t in texts)
    for source in {*sources}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * len(r["positions"]) for r in own)
        assert abs(taken - own[0]["target"]) <= 45 and own[0]["target"] <= 2 * own[0]["source_size"]
        assert all(len(r["positions"]) <= 2 and all(0 <= p <= 1 for p in r["positions"]) for r in own)
    assert max(p for r in rows if r["source"] == "s0" for p in r["positions"]) <= 0.5
    assert min(p for r in rows if r["source"] is None for p in r["positions"]) >= 0.5
    ordered = mixing.in_training_order(docs, mixing.mix_sources(docs, schedule, 1.5))
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r["positions"]) for r in rows)


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-40, 40, (900, 6))
    matrix[100:300] = matrix[100]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(matrix)] + [(900, None), (901, [1, None]), (902, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5, shard_vectors=250).collect()
    matrix = np.vstack([matrix, [5, 0, 0, 0, 0, 0]])
    ids = np.array([*range(900), 902])
    for query in range(0, 900, 50):
        scores = matrix @ matrix[query]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(ids[k], scores[k]) for k in best]
    assert {r["query_id"] for r in found} == set(range(0, 900, 50))


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/", "block"), ("org", "/fr/", "allow"),
             (None, "/", "block")]
    urls = ["http://Example.NET/en/a?x#y", "https://www.example.net/de/", "x://a.b.example.net/en/q", "ftp://myexample.net",
            "http://knet/", "http://a.org/fr/#/", "http://a.org?/fr/", None, "example.net/en/", "http://", "http://a.org/fr/#/"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(
        rules, "host string, path string, action string")).collect()}
    assert [got[k] for k in range(len(urls))] == [
        ("example.net", "/en/a", "example.net/en/", "allow"), ("www.example.net", "/de/", "net/", "block"),
        ("a.b.example.net", "/en/q", "example.net/en/", "allow"), ("myexample.net", "", None, "allow"),
        ("knet", "/", None, "allow"), ("a.org", "/fr/", "org/fr/", "allow"), ("a.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/fr/", "org/fr/", "allow")]


def exact_repeats(texts: list) -> dict[int, set]:
    """By document, the words that lie in 50 words in a row which a document before it has too."""
    seen, repeats = {}, {}
    for k, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), k) < k:
                repeats.setdefault(k, set()).update(range(at, at + 50))
    return repeats


def found_words(rows) -> dict[int, set]:
    found = {}
    for r in rows:
        found.setdefault(r["doc_id"], set()).update(range(r["first_word"], r["first_word"] + r["words"]))
    return found


def test_languages_on_held_out_texts(spark):
    made = {"xx": ("bra", "dol", "kith", "wen"), "yy": ("ñao", "éli", "sou", "tié")}
    texts, langs = [], []
    for k in range(60):
        lang = ("xx", "yy")[k % 2]
        texts.append(" ".join(random.Random(k).choice(made[lang]) + random.Random(k + j).choice(made[lang]) for j in range(30)))
        langs.append(lang if k < 40 else None)
    docs = documents(spark, [*texts, None, "", "12 !?"], [*langs, "xx", "yy", None])
    prototypes = language_id.learn_prototypes(docs)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, prototypes).collect()}
    assert [got[k]["lang_pred"] for k in range(63)] == ["xx", "yy"] * 30 + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[60]["score"] == 0
    assert language_id.keep_languages(docs, prototypes, 0.01).count() == 60
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_shards_are_written_and_read_back(spark, tmp_path):
    docs = documents(spark, [f"text {k}" for k in range(103)] + [None, ""])
    placed = sharding.shuffle_into_shards(docs, 4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select(*placed.columns).collect())) == sorted(map(str, placed.collect()))
    for shard in range(4):
        own = spark.read.parquet(str(tmp_path / f"shards/shard={shard}")).collect()
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and len(own) in (26, 27)


def test_quality_on_held_out_texts(spark):
    texts = [prose(k, 60) if k % 2 else prose(k, 60).replace(" ", " ### ") for k in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.range(200).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(200, 300)]) > 0.95
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert not quality.learn_quality(docs, labels.limit(0)).any()


def test_fingerprints_estimate_resemblance(spark, odd_texts):
    words = prose(9, 600).split()
    texts = [*odd_texts, " ".join(words), " ".join(words[:400]), " ".join(words[200:])]
    sketched = documents(spark, texts).select("doc_id", sketches.bottom_k(F.col("text")).alias("s"))
    both = sketched.crossJoin(sketched.toDF("other", "t")).select(
        "doc_id", "other", sketches.resemblance(F.col("s"), F.col("t")).alias("r"),
        sketches.containment(F.col("s"), F.col("t")).alias("c"), sketches.distinct_shingles(F.col("s")).alias("n"))
    sets = []
    for text in texts:
        own = (text or "").encode().split()
        sets.append({tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    for r in both.collect():
        a, b = sets[r["doc_id"]], sets[r["other"]]
        assert abs(r["r"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert abs(r["c"] - (len(a & b) / len(a) if a else 1)) < 0.2 and abs(r["n"] - len(a)) <= 0.3 * len(a)
    parts = sketched.filter(f"doc_id >= {len(odd_texts)}").withColumn("corpus", F.lit(1))
    every = sorted({h for r in parts.collect() for h in r["s"]})
    assert sketches.merge_sketches(parts, ["corpus"], "s").first()["s"] == every[: sketches.SIZE]


def test_shards_hold_every_row_once(spark, odd_texts):
    docs = documents(spark, odd_texts * 9)
    run = lambda d: sorted(map(tuple, sharding.shuffle_into_shards(d, 7, bucket_bytes=100_000).collect()), key=str)
    rows = run(docs)
    slots = {s: sorted(r[3] for r in rows if r[2] == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted((r[0], str(r[1])) for r in rows) == sorted((k, str(t)) for k, t in enumerate(odd_texts * 9))
    assert rows == run(docs.repartition(5))
    assert sorted(sharding._fisher_yates(50, 3)) == list(range(50))
