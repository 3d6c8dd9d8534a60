"""Each corpus query on a small folder of odd tables, column by column against
plain Python.  All texts, addresses and labels are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from playlytics.llm import queries
from tests.llm.test_corpus_operations import ODD, components, edited, shares, words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PERSONAL = [
    "Mail a.b+c@mail.example.com, or x@y. Call +1 (415) 555-0132 or +12 34.",
    "From 192.0.2.17 and 300.1.1.1 and 1.2.3.4.5, é card 4111 1111 1111 1111 not 4111 1111 1111 1112.",
    "+44 20 7946 0958 me@example.org@example.net 10.0.0.1",
]
LICENSED = ["Under the MIT License and the mit  license.", "GNU General\nPublic License; Apache-License: APACHE LICENSE", "MITlicense general public licenses"]
URLS = [None, "none", "http://A.B.net/en/1?q", "https://m.example.net/en/x", "http://example.com/de/", "http://example.com/fr/", "x://y.org/fr/#a", "http://org"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = words(1, 120)
    rows = [*ODD, *PERSONAL, *LICENSED, "Same Text", "same text", "SAME TEXT", *(" ".join(edited(base, k, k)) for k in range(6))]
    rows += [" ".join([*words(100 + i, 30), *(["blorg"] * 3 if i % 4 == 0 else ["zint"])]) for i in range(160)]
    ids = list(range(3, 3 + len(rows)))
    random.Random(2).shuffle(ids)
    return dict(zip(ids, rows))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", None, "own") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int("zint" in (t or "")), int("blorg" in (t or ""))) for i, t in texts.items() if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    benchmark = [(1, next(t for t in texts.values() if t and "blorg" in t)), (2, None), (3, "")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    pages = [(i, u, None if i % 3 == 0 else "<p>x</p>") for i, u in enumerate(URLS * 9)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def results(df, key: str = "doc_id") -> dict[int, dict]:
    rows = [r.asDict() for r in df.collect()]
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_license_scan(spark, folder, texts):
    found = results(queries.license_scan(spark, folder))
    for i, text in texts.items():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(w)) if w[k : k + len(p := phrase.split())] == p]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        row = found[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(labels) and set(labels) <= set(filter(None, row["labels"].split(","))) and 0 <= row["score"] <= 1


def test_benchmark_contamination(spark, folder, texts):
    found = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_contamination(spark, folder).collect()}
    assert found == {(next(i for i, t in texts.items() if t and "blorg" in t), 1)}


@pytest.mark.parametrize("query,parts,part,least,mark", [(queries.toxicity_scores, 4, 2, 0.3, "blorg"), (queries.quality_scores, 3, 1, 0.5, "zint")])
def test_scores(spark, folder, texts, query, parts, part, least, mark):
    found = results(query(spark, folder))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % parts == part)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
    held = [(r["score"], mark in (texts[i] or "")) for i, r in found.items() if r["held_out"] and len(texts[i] or "") > 100 and "new" not in texts[i]]
    good, bad = [s for s, m in held if m], [s for s, m in held if not m]
    assert sum(a > b for a in good for b in bad) >= 0.9 * len(good) * len(bad) > 0


def test_url_verdicts(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = results(queries.url_verdicts(spark, folder), "page_id")
    for i, url in enumerate(URLS * 9):
        m = re.search(r"^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == rules[rule] if rule else found[i]["verdict"] in ("allow", "block")


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    found = results(queries.exact_copies(spark, folder))
    for text, ids in groups.items():
        for i in ids:
            expected = {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids), "text_sha256": hashlib.sha256(text.encode()).hexdigest()}
            assert found[i] | expected == found[i]


def test_token_files(spark, folder, texts):
    tokenizer, start = Tokenizer.from_str(queries.tokenizer_definition()), 0
    found = results(queries.token_files(spark, folder))
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_near_copies(spark, folder, texts):
    ids = sorted(texts)
    found = results(queries.near_copies(spark, folder))
    for i, component in zip(ids, components([texts[i] for i in ids])):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(texts[i]))
        size = len({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}) if w else 0
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (size, ids[component], i == ids[component])


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder, texts):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    found = results(queries.personal_data(spark, folder))
    for i, text in texts.items():
        text = text if len(text or "") < 50_000 else ""  # the pattern for mail takes too long on the longest, which have no digits
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, good)) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if good(m[0])]
        named = [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]
        assert [found[i][f"n_{kind}"] for kind in patterns] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(found[i]["spans"].split(",")) if named else True


def test_source_mix(spark, folder, texts):
    found = results(queries.source_mix(spark, folder))
    by = defaultdict(list)
    for i, text in texts.items():
        assert found[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and found[i]["taken"] <= 2 * found[i]["size"]
        by[None if i % 7 == 0 else f"s{i % 4}"].append(found[i])
    names = sorted(by, key=lambda s: (s is None, s))
    sizes = [sum(r["size"] for r in by[s]) for s in names]
    for s, size, target in zip(names, sizes, shares(sizes, [(5, 2, 1)[k % 3] for k in range(len(names))], 1.5 * sum(sizes))):
        assert all(r["source_size"] == size and r["target"] == pytest.approx(target) for r in by[s])
        assert abs(sum(r["taken"] for r in by[s]) - target) <= 1


def test_page_archives(spark, folder):
    found = results(queries.page_archives(spark, folder), "page_id")
    for i in range(len(URLS) * 9):
        first = 0 if i % 3 == 0 else 1
        row = found[i]
        assert row["payload_bytes"] == (0 if i % 3 == 0 else 8)
        assert row["record_type"] == ("response" if i == first else "revisit") and row["refers_to"] == (None if i == first else first)
        assert row["payload_digest"] == found[first]["payload_digest"] and len(row["payload_digest"]) == 32
