"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A linear-chain conditional random field adds what they miss, such as
phone numbers without a country code or card numbers with unusual separators. It labels tokens (text between white space) by
their shape, the shapes next to them and the words before them. Only tokens with a digit or an at sign can be part of personal
data. All others are outside by definition, which cuts a text into short chains. These are decoded exactly by the Viterbi
algorithm, all chains of a batch at once, and plain words cost nothing.

The field is learnt from a small table of labelled lines, by gradient ascent on their likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
#: Labels are 0 for outside, then the first and the further tokens of each kind.
LABELS = 1 + 2 * len(KINDS)
MOST_EXAMPLES = 2000
LEARNING_STEPS = 200
LEARNING_RATE = 0.3
PENALTY = 0.02
LONGEST_GAP = 3
LONGEST_SHAPE = 24

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Runs that can't match are consumed whole, so that no text takes more than linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*$")
_EDGES = "\"'`*#$%&!?.,;:<>[]{}=|~/\\"

#: Lines made up as examples. Personal data is in brackets after its kind; numbers without brackets are something else.
EXAMPLES = """
call me on [phone (212) 555-0142] after six
phone: [phone 212-555-0173] or ask at the desk
tel [phone 020 7946 0018] between 9 and 17
our number is [phone 555-0149] for orders
fax [phone 0171 5550132]
dial [phone (415) 555 0198] and press 2
mobile [phone 07700 900461] any time
reach her at [phone +44 20 7946 0321] today
Tel. [phone 212.555.0164]
you can text [phone (646) 555-0121] too
contact [phone +1 (503) 555-0107] for details
call [phone 1-800-555-0155] now
his mobile was [phone 0151 23456789] then
write to [email anna.lee@example.com] soon
mail [email root@localhost] about it
send it to [email b.ruiz77@mail.example.org] please
contact [email ops@intranet] or the desk
from [email jo_2@example.net] on 12 May
server [ip 10.0.12.7] is down
connect to [ip 192.168.4.20] on port 8080
the address [ip 2001:db8::8a2e:370:7334] answers
host [ip fe80::1ff:fe23:4567:890a] is up
ping [ip 2001:db8:0:1::42] first
login from [ip 203.0.113.77] at 10:42
card [card 4111 1111 1111 1111] was declined
pay with [card 4012888888881881] today
visa [card 4222.2222.2222.2220] expires 11/27
card number [card 5555/5555/5555/4444] on file
charge [card 3782.822463.10005] for the room
credit card [card 6011_1111_1111_1117] please
mastercard [card 5105-1051-0510-5100] ends 04/26
in 1998 there were 12 of them
the meeting of 12.05.2024 starts at 10:30
it rose by 3.5% to 1,250,000 in 2023
see page 214, lines 10 - 24
version 2.10.4 fixes bug 48213
order 2024-000173 was sent on 2024-03-17
chapter 7 verse 12
between 1914 and 1918 about 20 million
ISBN 978-3-16-148410-0 is out of print
it costs 19.99 or 3 for 50
room 404 on floor 4
the 2nd of 3 parts
token = 9f86d081884c7d659a2feaa0c55ad015
id 7f3c-22ab-9910 is unknown
scores of 21-14 and 7-6
from 1000 to 2000 m in 4:12
add 250 g of flour and 2 eggs
flight 815 at gate 23 at 16:45
41.40338, 2.17403 is the place
call 12 people before 2020
invoice 100045 of 1 March 2021
a total of 4 500 000 in 36 months
article 5 of law 12/1998
the number 1234567890123456 means nothing
x1 = 3 and x2 = 14
he bought 2 @ 5 each
serial 555-A-12 of lot 0142
ratio 16:9 or 4:3
population 8 804 190 in 2020
"""


def _is_card(digits: str) -> bool:
    """12 to 19 digits whose check digit is right."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the fixed patterns find; spans of one kind never overlap."""
    spans, last = [], 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        at = found.start()
        before = text[max(last, text.rfind("@", 0, at) + 1):at]
        start = len(before.rstrip(LOCAL_PART)) - len(before) + at
        if start < at:
            last = found.end()
            spans.append((start, last, "email"))
    for found in _IP.finditer(text):
        if found[1] and all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in found[1].split(".")):
            spans.append((*found.span(), "ip"))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12 and _is_card(_digits(found[0])):
            spans.append((*found.span(), "card"))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return spans


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that may be personal data, each token without signs at its edges."""
    chain, end = [], -LONGEST_GAP - 1
    for found in _TOKEN.finditer(text):
        if chain and not (found.start() - end <= LONGEST_GAP and text[end:found.start()].isspace()):
            yield chain
            chain = []
        end = found.end()
        token = found[0]
        left = len(token) - len(token.lstrip(_EDGES))
        core = token.strip(_EDGES)
        if core:
            chain.append((found.start() + left, found.start() + left + len(core)))
    if chain:
        yield chain


def _shape(token: str) -> str:
    """A token with all digits alike and runs of letters as one."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", token[:LONGEST_SHAPE]))


def _features(text: str, chain: list[tuple[int, int]]) -> list[list[str]]:
    """What the field sees of each token of a chain."""
    shapes = ["word", *(_shape(text[start:end]) for start, end in chain), "word"]
    before = _WORD_BEFORE.search(text[max(0, chain[0][0] - 30):chain[0][0]])
    cue = before[1].lower() if before else ""
    rows = []
    for k, (start, end) in enumerate(chain):
        token, shape = text[start:end], shapes[k + 1]
        digits = len(_digits(token))
        rows.append(["any", f"shape {shape}", f"before {shapes[k]}", f"after {shapes[k + 2]}", f"digits {min(digits, 20)}",
                     f"cue {cue}", f"signs {''.join(sorted(set(shape) - {'9', 'a'}))}", f"first {k == 0} {shape}",
                     f"separators {sum(not c.isalnum() for c in token)} of {min(digits, 20)}"])
    return rows


@dataclass
class _Chains:
    """Chains of a batch, longest first, with their tokens in one row; step t touches the t-th token of all that have one."""

    starts: np.ndarray
    lengths: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        for t in range(int(self.lengths.max(initial=0))):
            yield self.starts[:np.searchsorted(-self.lengths, -t, side="left")] + t


def _in_order(lengths: list[int]) -> _Chains:
    sizes = np.array(lengths, np.int64)
    order = np.argsort(-sizes, kind="stable")
    return _Chains((np.cumsum(sizes) - sizes)[order], sizes[order])


@dataclass
class Tagger:
    """A learnt field: weights per feature and label, and per pair of neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, rows: list[list[str]]) -> np.ndarray:
        """Score of every label for every token; features never seen in learning count nothing."""
        out = np.zeros((len(rows), LABELS))
        known = [(k, self.names[f]) for k, row in enumerate(rows) for f in row if f in self.names]
        if known:
            token, feature = np.array(known).T
            np.add.at(out, token, self.weights[feature])
        return out

    def decode(self, rows: list[list[str]], lengths: list[int]) -> np.ndarray:
        """The most likely labels of all tokens of all chains (Viterbi)."""
        best, chains = self.scores(rows), _in_order(lengths)
        came_from = np.zeros(best.shape, np.int8)
        for t, at in enumerate(chains.steps()):
            if t:
                ways = best[at - 1][:, :, None] + self.moves
                came_from[at] = ways.argmax(axis=1)
                best[at] += ways.max(axis=1)
        labels = np.zeros(len(rows), np.int8)
        ends = chains.starts + chains.lengths - 1
        labels[ends] = best[ends].argmax(axis=1)
        for at in reversed(list(chains.steps())[1:]):
            labels[at - 1] = came_from[at, labels[at]]
        return labels


def _allowed_moves() -> np.ndarray:
    """0 where one label may follow another, and a very low score where a further token has no first one."""
    moves = np.zeros((LABELS, LABELS))
    for k in range(len(KINDS)):
        moves[:, 2 + 2 * k] = -1e4
        moves[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = 0
    return moves


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def learn_tagger(examples: DataFrame) -> Tagger:
    """Learn from labelled lines ``(text, spans)``, where ``spans`` is an array of ``(kind, start, end)``.

    At most ``MOST_EXAMPLES`` lines are used, the first in the order of their texts. Null texts are left out.
    """
    lines = examples.filter("text is not null").select("text", "spans").orderBy("text").limit(MOST_EXAMPLES).collect()
    rows, lengths, truth = [], [], []
    for line in lines:
        for chain in _chains(line["text"]):
            rows += _features(line["text"], chain)
            lengths.append(len(chain))
            for start, end in chain:
                inside = [s for s in line["spans"] or [] if s["start"] < end and start < s["end"]]
                truth.append(1 + 2 * KINDS.index(inside[0]["kind"]) + (start > inside[0]["start"]) if inside else 0)
    names = {name: k for k, name in enumerate(sorted({f for row in rows for f in row}))}
    tagger = Tagger(names, np.zeros((len(names), LABELS)), _allowed_moves())
    if not rows:
        return tagger
    token, feature = np.array([(k, names[f]) for k, row in enumerate(rows) for f in row]).T
    chains, truth = _in_order(lengths), np.array(truth)
    steps = list(chains.steps())
    later = np.concatenate([at for at in steps[1:]] or [np.zeros(0, np.int64)])
    free = tagger.moves == 0
    squares = [np.full(tagger.weights.shape, 1e-6), np.full(tagger.moves.shape, 1e-6)]
    for _ in range(LEARNING_STEPS):
        scores = tagger.scores(rows)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for at in steps[1:]:
            ahead[at] += _log_sum(ahead[at - 1][:, :, None] + tagger.moves, 1)
        for at in reversed(steps[1:]):
            behind[at - 1] = _log_sum(tagger.moves + (scores[at] + behind[at])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)
        wrong = np.eye(LABELS)[truth] - np.exp(ahead + behind - total[:, None])
        gradient = np.zeros_like(tagger.weights)
        np.add.at(gradient, feature, wrong[token])
        pairs = np.exp(ahead[later - 1][:, :, None] + tagger.moves + (scores[later] + behind[later])[:, None, :] - total[later][:, None, None])
        seen = np.zeros_like(tagger.moves)
        np.add.at(seen, (truth[later - 1], truth[later]), 1)
        for value, slope, square in ((tagger.weights, gradient, squares[0]), (tagger.moves, (seen - pairs.sum(axis=0)) * free, squares[1])):
            slope = slope - PENALTY * np.where(value > -1e3, value, 0)
            square += slope**2
            value += LEARNING_RATE * slope / np.sqrt(square)
    return tagger


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The built-in labelled lines as a table ``(text, spans)``."""
    table = []
    for line in EXAMPLES.strip().splitlines():
        text, spans = "", []
        for plain, kind, value in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", line):
            text += plain
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
        table.append((text, spans))
    return spark.createDataFrame(table, "text string, spans array<struct<kind: string, start: int, end: int>>")


def _is_plausible(kind: str, value: str) -> bool:
    digits = len(_digits(value))
    return {"email": "@" in value[1:-1], "ip": value.count(":") > 1 or value.count(".") == 3, "card": _is_card(_digits(value)),
            "phone": 7 <= digits <= 15 and not any(c.isalpha() for c in value)}[kind]


def _tagged_spans(texts: list[str], tagger: Tagger) -> Iterator[tuple[int, int, int, str]]:
    """``(text, start, end, kind)`` of what the field finds in a batch of texts."""
    chains = [(k, chain) for k, text in enumerate(texts) for chain in _chains(text)]
    labels = tagger.decode([row for k, chain in chains for row in _features(texts[k], chain)], [len(chain) for _, chain in chains])
    at = 0
    for k, chain in chains:
        own = labels[at:at + len(chain)].tolist()
        at += len(chain)
        first = 0
        while first < len(chain):
            last = first
            while last + 1 < len(chain) and own[first] and own[last + 1] and own[last + 1] % 2 == 0:
                last += 1
            if own[first]:
                kind, start, end = KINDS[(own[first] - 1) // 2], chain[first][0], chain[last][1]
                if _is_plausible(kind, texts[k][start:end]):
                    yield k, start, end, kind
            first = last + 1


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``(doc_id, spans)``: the personal data in every text, as code point positions, ``end`` exclusive.

    ``by_rule`` tells what the fixed patterns found; the field only adds spans that touch none of these. Spans are in order of
    their start, then of their kind in ``KINDS``. Null and empty texts have none. Repeated documents give repeated rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ruled = [rule_spans(text) for text in texts]
            spans = [[(*span, True) for span in own] for own in ruled]
            for k, start, end, kind in _tagged_spans(texts, tagger):
                if not any(s < end and start < e for s, e, _ in ruled[k]):
                    spans[k].append((start, end, kind, False))
            rows = [[{"kind": kind, "start": start, "end": end, "by_rule": rule} for start, end, kind, rule in
                     sorted(own, key=lambda s: (s[0], KINDS.index(s[2])))] for own in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(kind_type))], ["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, spans {SPANS}")


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
