"""License notices in documents, by ordered signature rules.

A document without any of the gate's words and phrases is not looked at further.  In
the others, every window of words that holds a signature's keyword is tried
against its pattern.  Matches carry their place, and one that lies within a
match of higher priority is dropped, so "GNU Lesser General Public License"
isn't reported as the GNU General Public License.  Everything happens in the
document's own row: there is no shuffle, and work grows with the text.
"""

from __future__ import annotations

import json
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.license_rules import LONGEST, gate, signatures

#: Letters, digits and every character outside ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = WORD.replace("[", "[^")
#: Words that a window answers for; it also shows LONGEST words on either side.
STEP = 64

MATCHES = "array<struct<first_word:bigint,last_word:bigint,label:string,priority:int,confidence:double,base:boolean>>"


def _numbered(pattern: str) -> str:
    """``pattern`` for words that are followed by their position, as in ``mit#7 license#8``."""
    return r"(?<![^ ])" + pattern.replace(" ", r"#\d+ ") + r"#\d+"


def _rules() -> Column:
    rules = [
        {"priority": s.priority, "label": s.label, "keyword": s.keyword, "pattern": _numbered(s.pattern), "confidence": s.confidence, "base": s.base}
        for s in signatures()
    ]
    kind = "array<struct<priority:int,label:string,keyword:string,pattern:string,confidence:double,base:boolean>>"
    return F.from_json(F.lit(json.dumps(rules)), kind)


def _windows(text: Column) -> Column:
    """Overlapping windows of numbered words: first word that the window answers for, and its words."""
    words = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))
    numbered = F.transform(words, lambda w, i: F.concat(w, F.lit("#"), i))
    window = lambda all_words, s: F.struct(
        s.alias("first"),
        F.array_join(F.slice(all_words, F.greatest(s - LONGEST, F.lit(0)) + 1, F.lit(STEP + 2 * LONGEST)), " ").alias("words"),
    )
    # The array of one element holds the words, so that they are found once and not for each window.
    return F.transform(
        F.array(numbered),
        lambda n: F.transform(F.sequence(F.lit(0), F.greatest(F.size(n) - 1, F.lit(0)), F.lit(STEP)), lambda s: window(n, s)),
    )[0]


def _matches(window: Column, rules: Column) -> Column:
    """What the rules find in one window, without matches inside better ones."""
    place = lambda m, end: F.regexp_extract(m, r"#(\d+)$" if end else r"#(\d+)", 1).cast("long")
    found = F.flatten(
        F.transform(
            F.filter(rules, lambda r: F.contains(window["words"], r["keyword"])),
            lambda r: F.transform(
                F.regexp_extract_all(window["words"], r["pattern"], F.lit(0)),
                lambda m: F.struct(
                    place(m, False).alias("first_word"), place(m, True).alias("last_word"), r["label"].alias("label"),
                    r["priority"].alias("priority"), r["confidence"].alias("confidence"), r["base"].alias("base"),
                ),
            ),
        )
    )
    inside = lambda m, o: (
        (o["priority"] < m["priority"]) & ~o["base"] & (o["first_word"] <= m["first_word"]) & (o["last_word"] >= m["last_word"])
    )
    own = lambda m: (m["first_word"] >= window["first"]) & (m["first_word"] < window["first"] + STEP)
    return F.transform(
        F.array(found), lambda f: F.filter(f, lambda m: own(m) & (m["base"] | ~F.exists(f, lambda o: inside(m, o))))
    )[0]


def _passes_gate(text: Column, between: str) -> Column:
    """Whether a signature can match in ``text``, whose words have ``between`` (a pattern) between them."""
    openings = gate()
    phrases = "|".join(o.replace(" ", between) for o in openings if " " in o)
    return reduce(Column.__or__, (F.contains(text, F.lit(o)) for o in openings if " " not in o)) | text.rlike(phrases)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and ``matches`` (first_word, last_word, label, priority,
    confidence, base) for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, counted from 0.
    A null or empty text has no words and no matches.
    """
    text = F.coalesce("text", F.lit(""))
    rules = _rules()
    windows = F.filter(_windows(text), lambda w: _passes_gate(w["words"], r"#\d+ "))
    matches = F.flatten(F.transform(windows, lambda w: _matches(w, rules)))
    return docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(_passes_gate(F.lower(text), BETWEEN), matches).alias("matches"),
    ).withColumn("matches", F.coalesce("matches", F.array().cast(MATCHES)))
