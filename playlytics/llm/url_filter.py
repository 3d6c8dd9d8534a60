"""URL filters from association rules.

A list of host and path rules decides the pages that it covers.  Their verdicts
are labels from which FP-growth mines combinations of URL tokens that go
with a verdict.  Combinations with enough support and confidence become rules;
one that a shorter rule makes superfluous is pruned.  Pages that the list leaves open are matched through an
inverted index from tokens to rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import written

#: Host and path, and the verdict on the host, its subdomains and all longer paths.
HOST_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


@dataclass(frozen=True)
class RuleMining:
    """Parameters: the least share of labelled pages that hold a combination,
    the least share of these with its verdict, the most tokens of a rule, and the
    most items of a page with which FP-growth is used."""

    support: float = 0.01
    confidence: float = 0.8
    most_tokens: int = 3
    most_items: int = 12


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, whole, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(text, whole, 2)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = HOST_RULES) -> tuple[Column, Column]:
    """The longest rule of the list that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, answer in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, answer).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: words of the host by their place, words of the path; numbers are one token."""
    words = lambda c, mark: F.transform(
        F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), F.when(w.rlike(r"^\p{N}+$"), F.lit("#")).otherwise(w)),
    )
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def joint_tokens(labelled: DataFrame, how: RuleMining) -> DataFrame:
    """token and item for every token with enough support.  Tokens that always
    occur on the same pages, as those of a shared path do, are one item, named after the first of them.

    Few tokens have enough support: at most the tokens per page over the least share."""
    pages = labelled.agg(F.count("*").alias("pages"))
    each = labelled.select(F.explode(F.array_distinct("tokens")).alias("token"), F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"))
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    where = each.groupBy("token").agg(F.count("*").alias("n"), total("a").alias("a"), total("b").alias("b"))
    frequent = where.join(F.broadcast(pages)).where(F.col("n") >= how.support * F.col("pages"))
    return frequent.select("token", F.min("token").over(Window.partitionBy("n", "a", "b")).alias("item"))


def _counted(kinds: DataFrame, most: int) -> DataFrame:
    """tokens (up to ``most`` of the items of a page), verdict and pages for every combination."""
    combos = F.transform("items", lambda x: F.array(x))
    every = [combos]
    for _ in range(most - 1):
        # Items are in order, so each combination is made once, from its beginning.
        combos = F.flatten(F.transform(combos, lambda c: F.transform(F.filter("items", lambda x: x > F.element_at(c, -1)), lambda x: F.concat(c, F.array(x)))))
        every.append(combos)
    return kinds.select(F.explode(F.concat(*every)).alias("tokens"), "verdict", "pages").groupBy("tokens", "verdict").agg(F.sum("pages").alias("pages"))


def mine_rules(labelled: DataFrame, how: RuleMining = RuleMining(), items: DataFrame | None = None) -> DataFrame:
    """rule (a number), tokens, verdict, confidence and support from
    ``labelled`` (tokens, verdict); a verdict is ``allow`` or ``block``.

    A rule names one token for each item of ``items`` (:func:`joint_tokens`).
    FP-growth lists every subset of the items that often occur together.  Where a page has
    so many of them that these could be millions, combinations of a rule's size are counted directly instead."""
    items = written(joint_tokens(labelled, how), "url_filter") if items is None else items
    names = items.agg(F.map_from_entries(F.collect_list(F.struct("token", "item"))).alias("names"))
    named = F.array_sort(F.array_distinct(F.filter(F.transform("tokens", lambda t: F.col("names")[t]), lambda x: x.isNotNull())))
    kinds = labelled.join(F.broadcast(names)).groupBy(named.alias("items"), "verdict").agg(F.count("*").alias("pages"))
    kinds = written(kinds, "url_filter")
    pages, largest = kinds.agg(F.coalesce(F.sum("pages"), F.lit(0)), F.coalesce(F.max(F.size("items")), F.lit(0))).first()
    if largest <= how.most_items:
        rows = kinds.select(F.concat("items", F.array(F.concat(F.lit("="), "verdict"))).alias("items"), F.explode(F.sequence(F.lit(1), "pages")))
        model = FPGrowth(minSupport=how.support, minConfidence=how.confidence).fit(rows.select("items"))
        verdict = F.col("consequent")[0]
        rules = model.associationRules.where(verdict.startswith("=") & (F.size("antecedent") <= how.most_tokens))
        rules = rules.where(~F.exists("antecedent", lambda t: t.startswith("="))).select(
            F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 2, 9).alias("verdict"), "confidence", "support"
        )
    else:
        counted = _counted(kinds, how.most_tokens)
        share = F.col("pages") / F.sum("pages").over(Window.partitionBy("tokens"))
        rules = counted.select("tokens", "verdict", share.alias("confidence"), (F.col("pages") / pages).alias("support"))
        rules = rules.where((F.col("support") >= how.support) & (F.col("confidence") >= how.confidence))
    rules = written(rules, "url_filter")
    # A longer combination is kept only if it is surer than each of its parts with one token less.
    part = F.explode(F.transform("tokens", lambda t: F.array_except("tokens", F.array(t))))
    better = rules.select("tokens", "verdict", "confidence", part.alias("part")).join(
        rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("known")), ["part", "verdict"]
    )
    superfluous = better.where("known >= confidence").select("tokens", "verdict").distinct()
    return rules.join(superfluous, ["tokens", "verdict"], "left_anti").withColumn("rule", F.xxhash64("tokens", "verdict"))


def judge_urls(pages: DataFrame, host_rules: Sequence[tuple[str, str]] = HOST_RULES, how: RuleMining = RuleMining()) -> DataFrame:
    """page_id, host, path, rule (of the list, else null), verdict and
    confidence for every row of ``pages``.

    The list decides where a rule fits.  Elsewhere the surest mined rule whose
    tokens all occur decides; on a tie, ``block``.  Without any, as for a null URL, the page is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), host_rules)
    parts = written(parts.select("*", rule.alias("rule"), verdict.alias("listed"), url_tokens(F.col("host"), F.col("path")).alias("tokens")), "url_filter")
    labelled = parts.where("listed is not null").select("tokens", F.col("listed").alias("verdict"))
    items = written(joint_tokens(labelled, how), "url_filter")
    rules = written(mine_rules(labelled, how, items), "url_filter")
    index = rules.select(F.explode("tokens").alias("item"), "rule", F.size("tokens").alias("needed"), "verdict", "confidence")
    # Pages with the same tokens get the same answer, which is worked out once.
    kinds = parts.where("listed is null").select("tokens").distinct().withColumn("kind", F.monotonically_increasing_id())
    kinds = written(kinds, "url_filter")
    # Any token of an item stands for it: the labelled pages with one have them all.
    have = kinds.select("kind", F.explode("tokens").alias("token")).join(items, "token").select("kind", "item").distinct()
    hits = have.join(index, "item").groupBy("kind", "rule", "needed", "verdict", "confidence").count()
    best = hits.where("count = needed").groupBy("kind").agg(F.max(F.struct("confidence", "verdict")).alias("best"))
    answers = kinds.join(best, "kind").select("tokens", F.col("best.verdict").alias("mined"), F.col("best.confidence").alias("mined_confidence"))
    return parts.join(answers, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"),
        F.when(F.col("listed").isNotNull(), 1.0).otherwise(F.coalesce("mined_confidence", F.lit(0.0))).alias("confidence"),
    )
