"""URL filter that learns from a few rules which paths of a site to block.

Urls that a rule covers are labelled by it. For the others, each host's paths form a tree.
Segments that vary from page to page become wildcards, which turns a host's many urls into
a few path templates. The tree grows wherever a branch holds both blocked urls and others.
Sibling templates whose labels do not differ significantly are merged. A template is blocked
if its labelled urls mostly are, smoothed towards the same path on other hosts and, beyond
that, towards the share of all urls that the rules block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.session import stored

#: Tasks over which the urls of one host are spread when they meet what is known of it.
SALTS = 32


class Rule(NamedTuple):
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: The site policy applied by :func:`judged_pages`.
POLICY = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, its A-Z lower-cased, and path of a url; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def _joined(many: DataFrame, few: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join facts about hosts to their urls; a host with very many urls is spread over tasks."""
    spread = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return many.join(spread, [*keys, "salt"], how)


def _templates(urls: DataFrame, variety: int) -> DataFrame:
    """``urls`` with ``template``: the path with varying segments as ``*`` and what is not told apart as ``**``.

    A segment varies if it holds a digit, or if its place in the tree has at least ``variety``
    different segments and these make up half of the urls there. A branch goes deeper if some
    of its urls are blocked but not all, counting the same path on all hosts, so every host's
    paths stop at the same depth. Each level is stored, and only open branches go on.
    """
    columns = [*urls.columns, "template"]
    parts = F.array_remove(F.split("path", "/"), "")
    waiting, done = urls.withColumns({"segments": parts, "template": F.lit("")}), []
    while True:
        rows = waiting.withColumn("segment", F.regexp_replace(F.get("segments", F.lit(0)), r"^.*[0-9].*$", "*"))
        children = rows.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        varying = (
            children.groupBy("host", "template")
            .agg(F.count("*").alias("kinds"), F.sum("n").alias("n"))
            .where((F.col("kinds") >= variety) & (F.col("kinds") * 2 >= F.col("n")))
            .select("host", "template", F.lit(True).alias("varies"))
        )
        segment = F.when(F.col("varies"), "*").otherwise(F.col("segment"))
        rows = (
            _joined(rows, varying, ["host", "template"])
            .withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), segment), F.lit(""))))
            .withColumn("segments", F.slice("segments", 2, F.greatest(F.size("segments"), F.lit(1))))
            .drop("varies", "segment")
        )
        mixed = rows.groupBy("template").agg(F.count("*").alias("n"), F.sum("blocked").alias("bad")).where("bad > 0 AND bad < n")
        rows = stored(_joined(rows, mixed.select("template", F.lit(True).alias("mixed")), ["template"]), "url-templates")
        deeper = F.size("segments") > 0
        on = deeper & F.col("mixed").isNotNull()
        done.append(rows.where(~on).withColumn("template", F.concat("template", F.when(deeper, "/**").otherwise(""))).select(columns))
        waiting = rows.where(on).drop("mixed")
        if waiting.isEmpty():
            return reduce(DataFrame.union, done)


def _template_shares(labelled: DataFrame, prior: float) -> DataFrame:
    """(host, template, share): the smoothed blocked share of every template of every host."""
    own = labelled.groupBy("host", "template").agg(F.count("*").alias("urls"), F.count("blocked").alias("n"), F.sum("blocked").alias("bad")).fillna(0, ["bad"])
    own = own.withColumn("parent", F.regexp_replace("template", r"/[^/]*$", ""))
    together = lambda rows, name, *keys: rows.groupBy(*keys).agg(F.sum("n").alias(f"{name}_n"), F.sum("bad").alias(f"{name}_bad"))
    # Two-proportion test of a branch against all siblings, itself included; those that pass are merged.
    mean = F.when(F.col("all_n") > 0, F.col("all_bad") / F.col("all_n")).otherwise(0.0)
    apart = F.abs(F.col("bad") - F.col("n") * mean) > 2 * F.sqrt(F.col("n") * mean * (1 - mean))
    tested = own.join(together(own, "all", "host", "parent"), ["host", "parent"]).withColumn("apart", apart)
    alike = together(tested, "alike", "host", "parent", "apart")
    everywhere = together(own, "path", "template")
    total = own.agg(((F.sum("bad") + 1) / (F.sum("urls") + 2)).alias("base"))
    rows = tested.join(alike, ["host", "parent", "apart"]).join(everywhere, "template").join(F.broadcast(total), F.lit(True))
    expected = (F.col("path_bad") + prior * F.coalesce("base", F.lit(0.5))) / (F.col("path_n") + prior)
    n, bad = (F.when(F.col("apart"), F.col(c)).otherwise(F.col(f"alike_{c}")) for c in ("n", "bad"))
    return rows.select("host", "template", ((bad + prior * expected) / (n + prior)).alias("share"))


def judged(urls: DataFrame, rules: Sequence[Rule], variety: int = 20, prior: float = 4.0, most: float = 0.5) -> DataFrame:
    """Verdict on every row of ``urls`` (page_id, url): page_id, host, path, rule, verdict, template, share.

    ``rules`` is a short list written by hand; the longest rule that fits decides. All
    others are decided by their template: blocked if its ``share`` of blocked urls exceeds
    ``most``. Null urls and urls without a host form a template of their own.
    """
    host, path = host_and_path(F.col("url"))
    rows = urls.select("page_id", host.alias("host"), path.alias("path"), F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int").alias("salt"))
    found = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))) & F.startswith(F.col("path"), F.lit(rule.path))
        found, verdict = F.when(fits, rule.host + rule.path).otherwise(found), F.when(fits, rule.verdict).otherwise(verdict)
    rows = rows.withColumns({"rule": found, "ruled": verdict})
    rows = rows.withColumn("blocked", (F.col("ruled") == "block").cast("int"))
    rows = _templates(rows, variety)
    rows = _joined(rows, _template_shares(rows, prior), ["host", "template"])
    own = F.when(F.col("share") > most, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "template", "share")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judged(table(spark, folder, "pages"), POLICY)
