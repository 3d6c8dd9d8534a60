"""Each corpus operation on small tables that the tests build, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.llm import decontamination, pii, quality, token_store, toxicity
from playlytics.llm.decontamination import find_contamination
from playlytics.llm.exact_dedup import exact_duplicates
from playlytics.llm.license_scan import scan_licenses
from playlytics.llm.near_dedup import NearDuplicates, RareShingles, links_within, near_duplicates
from playlytics.llm.pii_examples import labelled_lines
from playlytics.llm.queries import tokenizer_definition
from playlytics.llm.source_mix import Mix, mix_sources, mixed_documents, mixed_shards
from playlytics.llm.tables import connected_components
from playlytics.llm.url_filter import RuleMining, judge_urls, mine_rules

KIND = "doc_id long, text string, lang string, source string, n_chars long, digest string, key int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def edited(text: list[str], seed: int, edits: int) -> list[str]:
    """A near copy: some words replaced."""
    rng, out = random.Random(seed), list(text)
    for i in rng.sample(range(len(out)), edits):
        out[i] = f"new{seed}x{i}"
    return out


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operations use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0, "own", 1) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, KIND)


ODD = [None, "", "   \n", "a", "One two", "ONE two", "x " * 30_000, "é ü\u00a0ß 中文 🙂", "a" * 100_000]


def components(texts: list[str | None]) -> list[int]:
    """Groups of near duplicates by comparing every pair."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("tile_shingles", [4_000_000, 3000])
def test_near_duplicates_equal_brute_force(spark, tile_shingles):
    texts = list(ODD)
    for family in range(4):
        base = words(family, 200)
        texts += [" ".join(edited(base, 100 * family + k, k % 12)) for k in range(25)]
    p = NearDuplicates(tile_shingles=tile_shingles, shared_members=4)
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, texts), p).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())
    assert [found[i]["n_shingles"] for i in range(6)] == [0, 0, 0, 1, 1, 1]


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in rows) == [(-1, -1, True), (1, 1, True), (3, 1, False), (3, 1, False)]
    assert near_duplicates(table(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3)], "a long, b long")
    found = dict(tuple(r) for r in connected_components(links, "test_components").collect())
    assert found == {**{i: 10 for i in range(10, 61)}, 3: 3, 5: 3}


def test_exact_duplicates(spark):
    texts = ODD + ["Same Text"] * 50 + ["same text", "É", "é"] + [f"single {i}" for i in range(200)]
    found = exact_duplicates(table(spark, texts)).collect()
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    for r in found:
        same = [i for i, t in enumerate(lower) if t == lower[r["doc_id"]]]
        digest = hashlib.sha256(lower[r["doc_id"]].encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], max(same), len(same), r["doc_id"] == max(same), digest)
    assert len(found) == len(texts)
    assert exact_duplicates(table(spark, [])).count() == 0


def test_license_scan(spark):
    texts = ODD + [
        "Released under the MIT License. See: mit\nLICENSE!",
        "This is under the GNU Lesser General Public License, version 2.1.",
        "word " * 500 + "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under CC BY-NC 4.0.",
        "They unite license fees",
    ]
    found = {r["doc_id"]: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(j, label) for label, p in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")) for j in range(len(w)) if w[j : j + len(p.split())] == p.split()]
        assert found[i]["n_words"] == len(w)
        assert sorted((m["first_word"], m["label"]) for m in found[i]["matches"] if m["base"]) == sorted(places)
    labels = lambda i: {m["label"] for m in found[len(ODD) + i]["matches"] if not m["base"]}
    assert [labels(i) for i in range(6)] == [{"mit"}, {"lgpl-2.1"}, {"apache-2.0"}, {"gpl-3.0"}, {"cc-by-nc"}, set()]


def test_license_names_without_the_word_license(spark):
    texts = {
        "This article is available under CC BY-SA 4.0": "cc-by-sa", "Under the NASA Open Source Agreement 1.3": "nasa-1.3", "Terms: MIT No Attribution": "mit-0",
        "Zero-Clause BSD applies": "bsd-0-clause", "CeCILL-B": "cecill-b", "Creative Commons\nAttribution": "cc-by", "Waived by CC0": "cc0-1.0", "According to Bob, no success by then": None,
    }
    found = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in scan_licenses(table(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == [{label} if label else set() for label in texts.values()]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    odd = ["two  spaces", "a\n \nb", " lead", "trail ", "don't 12ab, c.", "<|endoftext|> x", "x\u00a0 y\t z", "中文 字 ²x"]
    texts = ODD[:6] + ODD[7:] + odd + [" ".join(words(i, 60)) for i in range(300)]
    definition = tokenizer_definition()
    path = str(tmp_path / "store")
    token_store.write_tokens(table(spark, texts).repartition(5), path, definition, token_store.StoreFormat(chunk_docs=40))
    found = sorted(token_store.with_checksum(token_store.read_tokens(spark, path)).collect())
    tokenizer, start = Tokenizer.from_str(definition), 0
    for (doc_id, begins, n, crc), text in zip(found, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (begins, n, crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), doc_id
        start += n


def test_token_files_of_no_rows(spark, tmp_path):
    token_store.write_tokens(table(spark, []), str(tmp_path / "empty"), tokenizer_definition())
    assert token_store.read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_long_documents_train_the_dictionary(spark):
    texts = [" ".join(words(i, 900)) for i in range(40)]
    fmt = token_store.StoreFormat(dictionary_bytes=4096, dictionary_chars=1000)
    assert min(map(len, texts)) > fmt.dictionary_chars
    assert token_store.train_dictionary(table(spark, [None, "", *texts]), tokenizer_definition(), fmt)


def test_word_ids_equal_the_tokenizers_with_little_room(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store.TextEncoder, "KEPT_BYTES", 20_000)
    tokenizer, encoder = Tokenizer.from_str(tokenizer_definition()), token_store.TextEncoder(tokenizer_definition())
    rng, parts = random.Random(5), ["the", "Öl", "x", "'s", "'", "!!", ",", ".", "$$$", "12", "\u00b2", "\n", "\t", "_", "\u2019", "\u0301", " ", " ", " ", " "]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == encoder.packed(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
    for i in range(300):
        encoder.encode(" " + " ".join(f"{a}{b}" for a, b in zip(words(i, 30), words(i + 1, 30))))
    assert 0 <= encoder.room < 200


def shares(sizes: list[float], weights: list[float], total: float) -> list[float]:
    """Targets by sharing the excess again and again."""
    target = [0.0] * len(sizes)
    for _ in range(100):
        open_ = [i for i in range(len(sizes)) if target[i] < 2 * sizes[i]]
        rest = total - sum(target)
        if rest < 1e-9 or not open_:
            break
        for i in open_:
            target[i] = min(2 * sizes[i], target[i] + rest * weights[i] / sum(weights[k] for k in open_))
    return target


def test_source_mix(spark):
    texts = ODD[:6] + [" ".join(words(i, 20 + i % 90)) for i in range(400)] + [" ".join(words(9, 5000))]
    docs = table(spark, texts)
    mix = Mix(block_words=64, group_rows=50)
    found = mix_sources(docs, mix)[0].collect()
    by = {}
    for r in found:
        by.setdefault(r["source"], []).append(r)
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and r["taken"] <= 2 * r["size"]
    names = sorted(by, key=lambda s: (s is None, s))
    sizes = [sum(r["size"] for r in by[s]) for s in names]
    for s, target in zip(names, shares(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))], 1.5 * sum(sizes))):
        assert by[s][0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in by[s]) - target) <= 1
    again = mix_sources(docs.repartition(3), mix)[0].collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in found}
    taken = {r["doc_id"]: r["taken"] for r in found}
    for r in mixed_documents(docs, mix).collect():
        taken[r["doc_id"]] -= len(r["text"].split())
        assert r["n_chars"] == len(r["text"]) and r["digest"] == "own"
    assert not any(taken.values())
    assert mix_sources(table(spark, []))[0].count() == 0


def test_source_mix_leaves_other_columns_alone(spark):
    names = ["row", "ranges", "range", "cut", "doc", "key", "start", "use", "a.b", "shard"]
    docs = table(spark, [" ".join(words(i, 300)) for i in range(30)]).drop("key")
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.col("doc_id") * 100 + i)
    mixed = mixed_documents(docs, Mix(block_words=64))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r[name] == r["doc_id"] * 100 + i for r in rows for i, name in enumerate(names))


def test_source_mix_deals_blocks_into_shards(spark):
    """Every block is used once before any is used again, each shard has its share of every source, and another seed gives another order."""
    texts = [" ".join(f"w{i}x{k}" for k in range(320)) for i in range(300)]
    docs = table(spark, [*texts, texts[0]]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3)).withColumn("text", F.when(F.col("doc_id") == 300, None).otherwise(F.col("text")))
    mix = Mix(weights=(3, 2, 1), block_words=16, shard_slots=1500, group_rows=200)
    shards = mixed_shards(docs, mix).collect()
    assert all(len(r["text"].split()) == r["words"] <= 16 for r in shards)
    used = Counter(w for r in shards for w in r["text"].split())
    for s, (target, uses) in enumerate([(64_000, (2, 2)), (53_333, (1, 2)), (26_667, (0, 1))]):
        times = [used[f"w{i}x{k}"] for i in range(s, 300, 3) for k in range(320)]
        assert abs(sum(times) - target) <= 1 and (min(times), max(times)) == uses
    sizes = Counter((r["shard"], r["source"]) for r in shards)
    count = len({r["shard"] for r in shards})
    assert count == 6
    for s, total in enumerate((4000, 3333, 1667)):
        assert all(abs(sizes[k, f"s{s}"] - total / count) < 5 * (total / count) ** 0.5 for k in range(count))
    taken = lambda seed: {r["text"] for r in mixed_shards(docs, replace(mix, seed=seed)).where("source = 's2'").collect()}
    assert taken(1) == {r["text"] for r in shards if r["source"] == "s2"} != taken(2)


def test_source_mix_joins_no_words_across_a_gap(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(3000)) for i in range(6)]
    mixed = mixed_documents(table(spark, texts), Mix(block_words=64)).collect()
    assert len(mixed) > 2 * len(texts)
    assert all(r["text"].strip() in texts[r["doc_id"]] for r in mixed)


def test_maximal_segments_hold_the_best_one():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.integers(-4, 4, rng.integers(0, 30)).astype(float)
        sums = [scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max([0.0, *sums])
        found = toxicity.maximal_segments(scores)
        assert toxicity.best_sum(scores) == best == max([0.0, *(s for *_, s in found)])
        assert all(scores[a:b].sum() == s > 0 for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))


def labelled(spark, insult: str):
    """Every fourth text holds a made-up insult now and then; its label is 1."""
    texts = []
    for i in range(600):
        w = [random.Random(i * 1000 + k).choice(words(1, 300)) for k in range(60)]
        texts.append(" ".join(insult if i % 4 == 0 and k % 20 == 3 else x for k, x in enumerate(w)))
    return texts, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, label int")


def test_toxicity_on_held_out_documents(spark):
    texts, labels = labelled(spark, "zzfool")
    docs = table(spark, texts + ODD)
    model = toxicity.train_toxicity(docs, labels)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert all(found[i]["score"] < 0.3 for i in range(600, len(found))) and len(found) == 600 + len(ODD)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in found if i >= 600 or i % 4}
    none = toxicity.train_toxicity(docs, labels.where("label = 5"))
    assert toxicity.score_toxicity(docs, none).where("score >= 0.3").count() == 0


def test_quality_on_held_out_documents(spark):
    texts, labels = labelled(spark, "##junk##")
    docs = table(spark, texts + ODD)
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 190 and len(found) == 600 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    no_labels = quality.train_quality(docs, labels.where("label = 5"))
    assert {r["score"] for r in quality.score_quality(docs, no_labels).collect()} == {0.5}


def naive_spans(text: str) -> list[tuple[int, int, str]]:
    """The patterns as they are written, without shortcuts."""
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and pii.passes_luhn(digits):
            out.append((*m.span(), "card"))
    return out + [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]


def test_patterns_of_personal_data_equal_the_plain_ones():
    rng = random.Random(5)
    parts = ["a", "b_", "@", ".", "-", "1", "25", "300", " ", "+", "4111111111111111", "(", ")", "x.y@z.com", "10.0.0.1", "+1 (415) 555-0132", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(pii.pattern_spans(text)) == sorted(naive_spans(text)), text


def test_personal_data(spark):
    model = pii.train_pii(labelled_lines())
    texts = ODD + ["Call me at 415-555-0177 tonight.", "Write to eve@mail.example.com now", "Version 2.0 of 2004"]
    found = {r["doc_id"]: r for r in pii.find_pii(table(spark, texts), model).collect()}
    spans = lambda i, c: [texts[len(ODD) + i][s["start"] : s["end"]] for s in found[len(ODD) + i][c]]
    assert (spans(0, "learned"), spans(1, "base"), spans(2, "learned")) == (["415-555-0177"], ["eve@mail.example.com"], [])
    assert not any(found[i]["base"] or found[i]["learned"] for i in range(len(ODD)))


def test_url_verdicts(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net": ("example.net", "", None), "https://m.example.com/de/7#t": ("m.example.com", "/de/7", "example.com/de/"),
        "x://org/fr/": ("org", "/fr/", "org/fr/"), "http://badexample.com/de/": ("badexample.com", "/de/", None), "http://b.net/://c": ("b.net", "/://c", "net/"),
    }
    more = [f"http://h{i}.example.com/de/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate([*urls, *more, "http://h1.other.com/de/5"])), "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(len(urls))] == list(urls.values())
    assert found[len(urls) + 60]["verdict"] == "block" and found[0]["verdict"] == "allow"
    assert judge_urls(pages.where("page_id < 0")).count() == 0


def test_a_rare_url_rule_stays_beside_many_frequent_ones(spark):
    rows = [([f"path:g{g}x{k}" for k in range(10)], "block" if i < 13 else "allow") for g in range(60) for i in range(15)]
    labelled = spark.createDataFrame(rows + [(["path:rare"], "block")] * 10, "tokens array<string>, verdict string")
    assert mine_rules(labelled).where("tokens = array('path:rare')").count() == 1


@pytest.mark.parametrize("most_items", [12, 0])
def test_mined_url_rules_equal_counting(spark, most_items):
    """With FP-growth and with direct counts; tokens p0 to p39 are a shared path, and x and y always go together."""
    rng, rows = random.Random(3), []
    for i in range(400):
        tokens = [t for t in "abcde" if rng.random() < 0.4] + ([f"p{k}" for k in range(40)] if i % 3 == 0 else []) + (["x", "y"] if i % 4 == 0 else [])
        rows.append((tokens, "block" if ("a" in tokens and "b" in tokens) or (i % 4 == 0 and rng.random() < 0.9) else "allow"))
    how = RuleMining(support=0.05, confidence=0.7, most_items=most_items)
    found = {(tuple(r["tokens"]), r["verdict"]): (r["confidence"], r["support"]) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), how).collect()}
    known = {}
    for n in (1, 2, 3):
        for combo in combinations(["a", "b", "c", "d", "e", "p0", "x"], n):
            verdicts = [v for tokens, v in rows if set(combo) <= set(tokens)]
            for v in ("allow", "block"):
                if verdicts.count(v) >= 20 and verdicts.count(v) >= 0.7 * len(verdicts):
                    known[combo, v] = (verdicts.count(v) / len(verdicts), verdicts.count(v) / 400)
    kept = {k: x for k, x in known.items() if not any(known.get((part, k[1]), (0,))[0] >= x[0] for part in combinations(k[0], len(k[0]) - 1))}
    assert set(found) == set(kept)
    assert all(found[k] == pytest.approx(kept[k]) for k in kept)


def test_any_token_of_a_shared_path_stands_for_it(spark):
    path = "/".join(f"part{i}x" for i in range(40))
    urls = [f"http://a{i}.net/{path}/{i}" for i in range(50)] + [f"http://b.example.com/de/{i}" for i in range(50)] + ["http://c.org/part7x", "http://c.org/other"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r["page_id"]: r["verdict"] for r in found if r["page_id"] >= 100} == {100: "block", 101: "allow"}


@pytest.mark.parametrize("seed", range(6))
def test_rare_shingles_lose_no_link(seed):
    """Sets of very different sizes around a few cores, many pairs of them close to the threshold."""
    rng = np.random.default_rng(seed)
    cores = [rng.integers(0, 2**62, rng.integers(8, 120)).astype(np.uint64) for _ in range(12)]
    sets = []
    for _ in range(400):
        core = cores[rng.integers(len(cores))]
        kept = core[rng.random(len(core)) < rng.uniform(0.8, 1)]
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 2**62, rng.integers(0, 2 + len(core) // 5)).astype(np.uint64), core[:1]])))
    rare = RareShingles(sorted(sets, key=len), 75)
    ordered, near = [set(x.tolist()) for x in sorted(sets, key=len)], 0
    for i in range(1, len(sets)):
        found = set(rare.before(i).tolist())
        linked = {j for j in range(i) if 100 * len(ordered[i] & ordered[j]) >= 75 * len(ordered[i] | ordered[j])}
        assert linked <= found
        near += len(linked)
    assert near > 1000
    ids = rng.permutation(len(sets))
    links = dict(links_within(ids, sets, NearDuplicates(miss=1e-12)))
    group = {int(i): int(i) for i in ids}
    for a, b in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[int(ids[a])], group[int(ids[b])]))
            group = {i: low if g == high else g for i, g in group.items()} if low != high else group
    assert {i: links.get(i, i) for i in group} == group


def test_template_pages_below_the_threshold_stay_apart(spark):
    """Pages of one template that differ in a word share buckets, but only some are near enough to be linked."""
    start, end = words(1, 12), words(2, 12)
    texts = [" ".join([*start, f"value{i}", *end]) for i in range(20_000)]
    texts += [" ".join([*words(3, 60), f"value{i}"]) for i in range(300)]
    found = near_duplicates(table(spark, texts), NearDuplicates(tile_members=4000)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: min(i, 20_000) for i in range(len(texts))}


def test_contamination_joins_no_pairs_by_common_phrases(spark, monkeypatch):
    """All documents and items share an opening; each item is in one document."""
    opening = "Which of the following statements is true about the"
    items = [f"{opening} {' '.join(words(i, 14))}?" for i in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{' '.join(words(1000 + i, 40))}. {items[i] if i % 3 == 0 else opening + ' ' + ' '.join(words(5000 + i, 9))}" for i in range(300)]
    sizes = {}
    keep = decontamination.written
    monkeypatch.setattr(decontamination, "written", lambda df, name: sizes.setdefault(len(sizes), keep(df, name)))
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(0, 300, 3)}
    assert all(df.count() < 30 * 300 for df in sizes.values())


def contaminated(texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    """Documents with half of an item's windows, or a run of 50 of its words, by comparing all."""
    out = set()
    grams = lambda w: [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    for j, item in enumerate(items):
        windows = grams(item.split())
        for i, text in enumerate(texts):
            have, run, best = set(grams(text.split())), 0, 0
            for w in windows:
                run = run + 1 if w in have else 0
                best = max(best, run)
            if len({*windows} & have) >= 0.5 * len({*windows}) or best + 7 >= 50:
                out.add((i, j))
    return out


def test_contamination_equals_brute_force(spark):
    rng = random.Random(12)
    phrases = [words(100 + i, 12) for i in range(12)]
    items = [[w for _ in range(rng.randint(2, 14)) for w in rng.choice([rng.choice(phrases), words(rng.random(), 12)])] for _ in range(60)]
    texts = []
    for _ in range(200):
        item = rng.choice(items)
        low = rng.randrange(len(item))
        texts.append(" ".join([*words(rng.random(), 20), *item[low : low + rng.randint(5, 120)], *rng.choice(phrases), *words(rng.random(), 20)]))
    items = [" ".join(i) for i in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(table(spark, texts), benchmark).collect()} == contaminated(texts, items)


def test_contamination_finds_changed_values_and_spares_others(spark):
    question = "On Monday the baker Carla sold 48 loaves to the old miller, and then she sold half as many loaves again for 3 euros. How many loaves did Carla sell in all?"
    changed = question.replace("Carla", "Petra").replace("48", "96").replace("3 euros", "7 dollars")
    mixed_up = question.replace("Carla", "Petra", 1).replace("48", "96")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    around = " ".join(words(2, 80))
    texts = ODD + [f"{around}. {question}", f"{changed} {around}", around, f"{question} {question}"]
    found = {(r["doc_id"], r["item_id"]): r for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert set(found) == {(len(ODD) + i, 7) for i in (0, 1, 3)}
    loose = find_contamination(table(spark, [mixed_up]), benchmark).collect()
    assert loose == [] or loose[0]["consistency"] < 1
    assert find_contamination(table(spark, []), benchmark).count() == 0


def test_contamination_by_short_items_and_items_of_numbers(spark):
    items = ["Name the largest moon of Saturn", "What is a prime", "Compute 12 + 7 * 3 - 9 / 3 + 18 - 4 * 2"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    around = " ".join(words(2, 80))
    texts = [f"{around} {item} {around}" for item in items] + [around, "Compute 13 + 7 * 3 - 9 / 3 + 18 - 4 * 2", "name the largest moon"]
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)}


def test_contamination_by_an_item_that_repeats_a_template(spark):
    room = "Room {} has {} chairs and {} tables. "
    item = room.format(1, 12, 4) + room.format(2, 9, 6)
    part = room.format(3, 12, 5)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    around = " ".join(words(2, 80))
    found = find_contamination(table(spark, [item, f"{part} {around}. {item}", around]), benchmark).collect()
    assert {(r["doc_id"], r["coverage"], r["consistency"]) for r in found} == {(0, 1.0, 1.0), (1, 1.0, 1.0)}


def test_contamination_by_an_excerpt_and_by_a_copy_with_words_put_in(spark):
    passage = words(5, 200)
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    around = " ".join(words(2, 80))
    put_in = " ".join(w + (" more" if i % 45 == 44 else "") for i, w in enumerate(passage))
    texts = [f"{around} {' '.join(passage[60:150])} {around}", put_in, " ".join(passage[60:90])]
    found = {r["doc_id"]: r["coverage"] for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert set(found) == {0, 1} and found[0] < 0.5 < found[1]


def test_pipeline_keeps_what_it_should(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES][1] == "near_duplicates"
    assert os.path.isdir(result.first()["store"].removeprefix("file:"))
