"""URL filter: fixed rules first, then path templates that labelled pages show to be bad.

The paths of a host form a tree of segments.  Segments with digits, and those that
few of their siblings' pages share, become wildcards.  A template whose share of good
pages does not differ clearly from that of its host joins the host's other templates
of that sort; a template is blocked when its smoothed share of good pages is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.page_titles import beginning, page_title
from loanlens.llm.stored import stored

#: Rule and verdict; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    name = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """Between the host and the next ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), else null."""
    cases = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(f"/{start}")
        cases = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(cases)
    return cases


def branches(paths: DataFrame, rare: float) -> DataFrame:
    """Maps every (host, shape) to its ``template``, with its ``pages``, ``labelled`` and ``good`` counts.

    A shape is a path with wildcards for segments that have digits.  A segment is a
    wildcard too when fewer than the share ``rare`` of its parent's pages have it.
    """
    shapes = paths.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good"))
    shapes = stored(shapes, "shapes")
    parts = F.split("shape", "/")
    steps = shapes.select("host", "shape", "pages", F.posexplode(parts).alias("level", "segment"), parts.alias("parts")).select(
        "host",
        "shape",
        "pages",
        "level",
        "segment",
        F.array_join(F.slice("parts", F.lit(1), F.col("level")), "/").alias("parent"),
    )
    nodes = stored(steps.groupBy("host", "level", "parent", "segment").agg(F.sum("pages").alias("own")), "nodes")
    parents = stored(nodes.groupBy("host", "level", "parent").agg(F.sum("own").alias("all")), "parents")
    step = steps.join(nodes, ["host", "level", "parent", "segment"]).join(parents, ["host", "level", "parent"])
    general = F.when(F.col("own") < F.col("all") * rare, F.lit("*")).otherwise(F.col("segment"))
    templates = step.groupBy("host", "shape").agg(F.array_sort(F.collect_list(F.struct("level", general.alias("segment")))).alias("steps"))
    return shapes.join(templates.select("host", "shape", F.array_join("steps.segment", "/").alias("template")), ["host", "shape"])


def template_purity(shapes: DataFrame, prior: float, strength: float, clear: float) -> DataFrame:
    """``host``, ``template`` and ``purity``: the share of good pages, drawn to ``prior`` by ``strength`` pages.

    Templates within ``clear`` standard errors of their host's share count together.
    """
    templates = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    templates = stored(templates, "templates")
    hosts = templates.groupBy("host").agg(((F.sum("good") + prior * strength) / (F.sum("labelled") + strength)).alias("host_purity"))
    error = F.sqrt(F.col("host_purity") * (1 - F.col("host_purity")) / F.greatest(F.col("labelled"), F.lit(1)))
    apart = F.abs(F.col("good") - F.col("host_purity") * F.col("labelled")) > clear * error * F.col("labelled")
    judged = stored(templates.join(stored(hosts, "hosts"), "host").withColumn("branch", F.when(apart, F.col("template")).otherwise(F.lit(""))), "judged")
    purity = (F.sum("good") + prior * strength) / (F.sum("labelled") + strength)
    merged = stored(judged.groupBy("host", "branch").agg(purity.alias("purity")), "merged")
    return judged.join(merged, ["host", "branch"]).select("host", "template", "purity")


def judged_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    least_purity: float = 0.5,
    rare: float = 0.01,
    strength: float = 4.0,
    clear: float = 2.0,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    ``labelled`` has one row per known ``page_id`` with its ``label`` from 0, bad, to
    1, good.  Null URLs and those without ``://`` have an empty host and path.  Where
    nothing is labelled, all that no rule blocks is allowed.
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    shape = F.array_join(F.transform(F.split("path", "/"), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)), "/")
    parsed = parsed.withColumn("shape", shape)
    known = parsed.join(labelled.select("page_id", F.col("label").cast("double").alias("label")), "page_id", "left")
    shapes = stored(branches(known, rare), "branches")
    share = labelled.agg(F.avg("label")).first()[0]
    purity = template_purity(shapes, 1.0 if share is None else float(share), strength, clear)
    verdicts = stored(shapes.select("host", "shape", "template").join(purity, ["host", "template"]), "verdicts")
    ruled = parsed.join(verdicts, ["host", "shape"]).withColumn("match", matching_rule(rules))
    own = F.when(F.col("purity") < least_purity, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", own).alias("verdict"), "template", "purity")


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame, chars: int = 40) -> DataFrame:
    """Labels of the pages that labelled documents were taken from: their titles are how the texts begin.

    The first ``chars`` characters are compared, or all of a shorter title.  Texts that
    begin alike share the mean of their labels.
    """
    known = documents.select("doc_id", beginning(F.col("text"), chars).alias("whole")).where("whole != ''").join(labels.where("quality in (0, 1)"), "doc_id")
    known = known.groupBy("whole").agg(F.sum("quality").alias("good"), F.count("*").alias("texts"))
    starts = F.transform(F.sequence(F.lit(1), F.length("whole")), lambda n: F.substring("whole", F.lit(1), n))
    known = known.select(F.explode(starts).alias("begin"), "good", "texts").groupBy("begin").agg((F.sum("good") / F.sum("texts")).alias("label"))
    titles = pages.select("page_id", beginning(page_title(F.col("html")), chars).alias("begin")).where("begin != ''")
    return titles.join(stored(known, "beginnings"), "begin").groupBy("page_id").agg(F.avg("label").alias("label"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URL of every page by the rules and by the labels of pages with like paths."""
    pages, documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("pages", "documents", "labels"))
    return judged_urls(pages, stored(page_labels(pages, documents, labels), "page-labels"))
