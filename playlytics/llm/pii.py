"""Personal data in text: exact patterns, and a conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers of regular form.  A linear-chain conditional random field, trained on
a small labelled table, finds irregular ones by the shapes of words and their
neighbours.  Only stretches around a digit, an @ or an (at) can hold such data; the
best labels of many stretches are decoded together by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every regular match, leftmost first within a kind
    and without overlaps there.  A match that fails its check is dropped."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        # The part before @ reaches back as far as its characters do, so long runs are read once.
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text) if "." in text else ():
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return spans


# The random field ------------------------------------------------------------

WORD = re.compile(r"\S+")
#: Characters that don't belong to personal data at the end of a word.
EDGE = "\"'.,;:!?<>[]{}#$%&*|"
TELLING = re.compile(r"[0-9@]|\(at\)")
#: Words before and after a telling word that are labelled with it.
AROUND = 3
FEATURES = 1 << 14


def _shape(word: str) -> str:
    """Letters as x, digits as 9 with their number, other characters as they are."""
    shape = re.sub(r"[^\W\d_]+", "x", word)
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 6)}", shape)[:24]


def _marks(word: str) -> str:
    """The different marks between a word's letters and digits, and about how many digits it has."""
    return " ".join(sorted({*re.findall(r"[\W_]+", word)})[:4]) + f" {(_digits(word) + 2) // 3}"


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words (start, end) of one line around telling words, neighbours included."""
    last, run = -1, []
    for m in TELLING.finditer(text):
        if m.start() < last:
            continue
        start = m.start()
        while start > last + 1 and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, start).end()
        before, p = [], start
        floor = run[-1][1] if run else 0
        for _ in range(AROUND):
            while p > floor and text[p - 1] in " \t":
                p -= 1
            q = p
            while p > floor and not text[p - 1].isspace() and q - p < 64:
                p -= 1
            if p == q:
                break
            before.append((p, q))
        joined = run and (before[-1][0] if before else start) - run[-1][1] <= 1 and "\n" not in text[run[-1][1] : start]
        if run and not joined:
            yield _with_following(text, run)
            run = []
        run += before[::-1] + [(start, end)]
        last = end
    if run:
        yield _with_following(text, run)


def _with_following(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int]]:
    p = run[-1][1]
    for _ in range(AROUND):
        m = re.compile(r"[ \t]+([^\s]{1,64})").match(text, p)
        if not m:
            break
        run = [*run, m.span(1)]
        p = m.end()
    return run


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its shape, also without lengths, its marks,
    its neighbours' shapes, and the word before."""
    shapes = ["^", *(_shape(w.strip(EDGE)) for w in words), "$"]
    low = ["", *(w.strip(EDGE).lower() for w in words)]
    parts = ["", *(re.sub(r"[^\W_]+", "w", w.strip(EDGE))[:24] for w in words)]
    rows = [
        (f"s{shapes[i]}", f"b{shapes[i - 1]}", f"a{shapes[i + 1]}", f"p{shapes[i - 1]} {shapes[i]}", f"w{low[i - 1]}", f"o{parts[i]}", f"m{_marks(low[i])}", "-")
        for i in range(1, len(words) + 1)
    ]
    return np.array([[crc32(f.encode()) % FEATURES for f in r] for r in rows], np.int64)


@dataclass(frozen=True)
class PiiModel:
    """Labels (the first is no personal data), their weights by feature, and
    the weights of a label after another."""

    labels: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray


def train_pii(examples: list[tuple[str, list[tuple[int, int, str]]]], passes: int = 60, rate: float = 0.2, decay: float = 1e-3) -> PiiModel:
    """A random field from labelled lines: text, and spans (start, end, kind).
    Follows the gradient of the likelihood, computed forwards and backwards."""
    labels = ("", *sorted({kind for _, spans in examples for *_, kind in spans}))
    data = []
    for text, spans in examples:
        for run in stretches(text):
            marks = [next((labels.index(k) for a, b, k in spans if a < end and start < b), 0) for start, end in run]
            data.append((_features([text[a:b] for a, b in run]), np.array(marks)))
    n = len(labels)
    weights, moves = np.zeros((FEATURES, n)), np.zeros((n, n))
    rng = np.random.default_rng(1)
    for _ in range(passes):
        for k in rng.permutation(len(data)):
            rows, marks = data[k]
            score = weights[rows].sum(axis=1)
            size = len(rows)
            ahead, back = np.zeros((size, n)), np.zeros((size, n))
            ahead[0] = score[0]
            for t in range(1, size):
                ahead[t] = score[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
            for t in range(size - 2, -1, -1):
                back[t] = np.logaddexp.reduce(moves + score[t + 1] + back[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            wrong = np.eye(n)[marks] - np.exp(ahead + back - total)
            np.add.at(weights, rows, rate * wrong[:, None, :])
            for t in range(1, size):
                both = np.exp(ahead[t - 1][:, None] + moves + score[t] + back[t] - total)
                both[marks[t - 1], marks[t]] -= 1
                moves -= rate * both
        weights *= 1 - decay
        moves *= 1 - decay
    return PiiModel(labels, weights, moves)


def best_labels(model: PiiModel, runs: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of each run of words, many runs at a time."""
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(runs)
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
    for i in range(0, len(order), 1024):
        part = order[i : i + 1024]
        sizes = np.array([len(runs[k]) for k in part])
        flat = model.weights[np.concatenate([runs[k] for k in part])].sum(axis=1)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        score, came = flat[first], []
        for t in range(1, sizes[0]):
            # Longer runs come first, so those that go on are the first ones.
            n = int((sizes > t).sum())
            ways = score[:n, :, None] + model.moves
            came.append(ways.argmax(axis=1))
            score = np.concatenate([ways.max(axis=1) + flat[first[:n] + t], score[n:]])
        for j, k in enumerate(part):
            path = [int(score[j].argmax())]
            for t in range(sizes[j] - 1, 0, -1):
                path.append(int(came[t - 1][j, path[-1]]))
            out[k] = np.array(path[::-1])
    return out


def learned_spans(texts: list[str], model: PiiModel) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of the words that the random field labels, neighbours of one kind joined."""
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    places, runs = [], []

    def settle():
        for (i, run), marks in zip(places, best_labels(model, runs)):
            last = 0
            for (a, b), mark in zip(run, marks):
                if mark:
                    word = texts[i][a:b]
                    a, b = a + len(word) - len(word.lstrip(EDGE)), b - len(word) + len(word.rstrip(EDGE))
                    if mark == last and b > a and _digits(texts[i][out[i][-1][0] : b]) <= MOST_DIGITS:
                        out[i][-1] = (out[i][-1][0], b, model.labels[mark])
                    elif b > a:
                        out[i].append((a, b, model.labels[mark]))
                    else:
                        mark = 0
                last = mark
        places.clear()
        runs.clear()

    for i, text in enumerate(texts):
        for run in stretches(text):
            places.append((i, run))
            runs.append(_features([text[a:b] for a, b in run]))
        if len(runs) > 20_000:
            settle()
    settle()
    return [[(a, b, kind) for a, b, kind in spans if _plausible(text[a:b], kind)] for text, spans in zip(texts, out)]


#: No personal data of the known kinds has more digits than a card number.
MOST_DIGITS = 19


def _digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _plausible(text: str, kind: str) -> bool:
    """Whether a labelled span can be what it is taken for: numbers that fail a
    kind's own check are not reported as that kind."""
    n = _digits(text)
    if kind == "card":
        return 13 <= n <= MOST_DIGITS and passes_luhn("".join(c for c in text if c in "0123456789"))
    if kind == "phone":
        return 7 <= n <= 15
    if kind == "ip":
        if text.count(":") > 1:
            return re.fullmatch(r"[0-9A-Fa-f:]+", text) is not None and (text.count(":") == 7 or text.count("::") == 1)
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return "@" in text or "(at)" in text


SPANS = "array<struct<start:long,end:long,kind:string>>"


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """doc_id, base (spans of the patterns) and learned (further spans of the
    random field) for every row.  Spans count characters, the end excluded, and
    are in order.  A learned span that overlaps a pattern's is left out.  A null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    listed = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]) if s[2] in KINDS else len(KINDS)))]

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = [
                [s for s in found if not any(s[0] < b and a < s[1] for a, b, _ in known)]
                for found, known in zip(learned_spans(texts, shared.value), base)
            ]
            columns = [pa.array([listed(s) for s in x], kind) for x in (base, more)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "base", "learned"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {SPANS}, learned {SPANS}")
