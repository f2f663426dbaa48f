"""Judging urls by rules and, where no rule fits, by the path templates of their host.

Templates grow level by level below every host. A path segment stays in the template if many of its
siblings' urls share it, or it has enough labels of its own, and its labelled urls are blocked at a
higher rate than its siblings'; all other siblings are alike in that and merge into one wildcard. A template is rejected when the smoothed share of blocked
urls among its labelled ones is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Levels below the host that every template names; deeper ones only as far as segments stay there.
LEVELS = 4
LEAST_SHARE = 0.02
LEAST_DIFFERENCE = 1.96  # standard errors
MOST_CHANCE = 0.025  # that any sibling of a small share is blocked as often by chance
PRIOR_URLS = 5.0
LEAST_PURITY = 0.8


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``text`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(urls: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``template`` to rows of ``host, path, blocked`` (true, false, or null without a label)."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    out = urls.withColumn("template", F.lit(""))
    labelled, blocked = F.count("blocked"), F.count(F.when(F.col("blocked"), 1))
    work = new_run_dir(urls.sparkSession, "url-templates")
    for level in count():
        # Each level reads its rows more than once; written, they are computed once.
        out = written(out, f"{work}/{level}").withColumn("segment", F.get(segments, F.lit(level)))
        if level >= levels:
            mixed = out.filter("segment is not null").groupBy("host", "template").agg(labelled.alias("m"), blocked.alias("b"))
            if mixed.filter("b > 0 and b < m").isEmpty():
                break
        nodes = out.filter("segment is not null").groupBy("host", "template", "segment").agg(
            F.count(F.lit(1)).alias("n"), labelled.alias("m"), blocked.alias("b")
        )
        above = nodes.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "m", "b")], F.count(F.lit(1)).alias("siblings"))
        others, pooled = F.col("all_m") - F.col("m"), F.try_divide("all_b", "all_m")
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "m") + F.try_divide(F.lit(1), others)))
        differs = F.try_divide("b", "m") - F.try_divide(F.col("all_b") - F.col("b"), others) > LEAST_DIFFERENCE * error
        # Chernoff's bound on as many blocked urls at the pooled rate, for all siblings together.
        rate = F.try_divide("b", "m")
        surprise = F.col("m") * (rate * F.ln(rate / pooled) + F.when(rate < 1, (1 - rate) * F.ln((1 - rate) / (1 - pooled))).otherwise(0.0))
        telling = (F.col("n") >= LEAST_SHARE * F.col("all_n")) | (surprise >= F.ln(F.col("siblings") / MOST_CHANCE))
        kept = (
            nodes.join(above, ["host", "template"])
            .filter("b > 0 and all_b < all_m")
            .filter(differs & telling)
            .select("host", "template", "segment", F.lit(True).alias("kept"))
        )
        step = F.when(F.col("segment").isNull(), "").when(F.col("kept"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        out = out.join(kept, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("segment", "kept")
    named = rf"^((?:/[^/]*){{{levels}}}.*?)(?:/\*)+$"
    return out.withColumn("template", F.regexp_replace("template", named, "$1")).drop("segment")


def judge(urls: DataFrame, rules: list[Rule], id_col: str, url_col: str, label_col: str | None = None) -> DataFrame:
    """``<id_col>, host, path, rule, verdict, template, purity`` for every row of ``urls``.

    ``rule`` is the longest fitting rule, or null; its verdict stands. Other urls are blocked if their
    template's ``purity``, the smoothed share of blocked urls, reaches ``LEAST_PURITY``. Labels are the
    rules' verdicts and, where no rule fits, the boolean ``label_col`` if named (true: blocked). Null
    urls and those without ``://`` have an empty host and path and are judged like any other.
    Repeated rows keep their repeats; other columns are ignored.
    """
    url = F.col(f"`{url_col}`")
    label = F.col(f"`{label_col}`") if label_col else F.lit(None).cast("boolean")
    rows = urls.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), label.alias("label"))
    rows = rows.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
    rows = rows.withColumn("blocked", F.coalesce(F.col("found.verdict") == "block", "label"))
    rows = written(with_templates(rows), f"{new_run_dir(urls.sparkSession, 'url-templates')}/judged")
    # A template leans on its first level where it has few labels, and that on its host.
    counts = rows.groupBy("host", "template").agg(F.count("blocked").alias("m"), F.count(F.when(F.col("blocked"), 1)).alias("b"))
    counts = counts.withColumn("branch", F.regexp_extract("template", "^/[^/]*", 0))
    branches = counts.groupBy("host", "branch").agg(F.sum("m").alias("branch_m"), F.sum("b").alias("branch_b"))
    hosts = branches.groupBy("host").agg(F.sum("branch_m").alias("host_m"), F.sum("branch_b").alias("host_b"))
    by_host = (F.col("host_b") + 1) / (F.col("host_m") + 2)
    by_branch = (F.col("branch_b") + PRIOR_URLS * by_host) / (F.col("branch_m") + PRIOR_URLS)
    smoothed = (F.col("b") + PRIOR_URLS * by_branch) / (F.col("m") + PRIOR_URLS)
    purity = counts.join(branches, ["host", "branch"]).join(hosts, "host").select("host", "template", smoothed.alias("purity"))
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= LEAST_PURITY, "block").otherwise("allow"))
    return rows.join(purity, ["host", "template"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.text").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )
