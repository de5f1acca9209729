"""URL filtering by listed rules and, beyond them, by learned path templates.

The paths of each host form a tree. Going down level by level, segments that only a small
share of the URLs has become a wildcard, so ``/en/825`` and ``/en/71`` meet in ``/en/*``. The
share is judged over all hosts, so that small and large ones get the same templates. Pages that a
rule decides are the labelled examples. A template whose share of blocked examples
can't be told apart from that of the same template on all hosts is merged with it, and
a template is rejected when its smoothed share is at least one half.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.storage import stored

#: Verdict and prefix (host, then path) of each listed rule.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Segments that a smaller share of the other URLs of their branch has become a wildcard.
SEGMENT_SHARE = 0.01
#: Examples that the wider estimate counts for.
SMOOTHING = 5.0
#: Standard errors from which a template differs from its like on all hosts.
DIFFERENT = 1.96


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _first_rule(rules: tuple[tuple[str, str], ...], value: int) -> Column:
    """The verdict (``value`` 0) or prefix (1) of the longest rule that fits columns ``host`` and ``path``."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x[1])):
        host, slash, path = rule[1].partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        chosen = F.when(own & F.col("path").startswith(slash + path), F.lit(rule[value])).otherwise(chosen)
    return chosen


def _named_segments(tree: DataFrame) -> DataFrame:
    """``template`` and ``segment`` of the segments that stay in templates.

    Counts how likely another URL of the branch has the segment too, on the same host or
    on any. This doesn't depend on how many URLs there are, and is 0 for a segment seen once.
    """
    own = stored(tree.filter("segment IS NOT NULL").groupBy("template", "host", "segment").agg(F.count("*").alias("n")), "segments")
    hosts = stored(own.groupBy("template", "host").agg(F.sum("n").alias("of_host")), "branches")
    every = hosts.groupBy("template").agg(F.sum("of_host").alias("of_all"))
    again = F.sum(F.when(F.col("of_host") > 1, F.col("n") * (F.col("n") - 1) / (F.col("of_host") - 1)))
    seen = F.sum(F.when(F.col("of_host") > 1, F.col("n")))
    shares = own.join(hosts, ["template", "host"]).groupBy("template", "segment").agg((again / seen).alias("on_host"), F.sum("n").alias("n"))
    on_all = (F.col("n") - 1) / F.greatest(F.lit(1), F.col("of_all") - 1)
    common = shares.join(stored(every, "levels"), "template").filter(F.greatest("on_host", on_all) >= SEGMENT_SHARE)
    return stored(common.select("template", "segment", F.lit(True).alias("named")), "named-segments")


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, ...; each once) with the ``template`` of each path in the tree of its host."""
    segments, level = F.split("path", "/"), 1
    tree = urls.withColumn("template", F.lit(""))
    # A segment that only one URL reaches is a wildcard, and so is all below it.
    while tree.filter(F.size(segments) > level).limit(2).count() > 1:
        tree = tree.withColumn("segment", F.try_element_at(segments, F.lit(level + 1)))
        named = F.when(F.col("named"), F.col("segment")).otherwise("*")
        longer = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), named))
        tree = tree.join(_named_segments(tree), ["template", "segment"], "left").withColumn("template", longer)
        tree, level = stored(tree.drop("named", "segment"), "templates"), level + 1
    return tree.withColumn("template", F.when(F.size(segments) > level, F.concat("template", F.lit("/*"))).otherwise(F.col("template")))


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages`` (page_id, url, ...).

    A rule fits its host and all subdomains where the path starts with the rule's; the
    longest decides. All other URLs get the verdict of their template. A URL that is
    NULL or lacks ``://`` has an empty host and path. A template that has no example on any
    host is allowed. Rows are judged one by one, so NULL and repeated page_ids need
    no rule; an empty table gives no rows; other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Each URL counts once per page, and is generalised once.
    counted = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    ruled = _first_rule(rules, 0)
    examples = F.when(ruled.isNotNull(), F.col("n")).otherwise(0)
    blocked = F.when(ruled == "block", F.col("n")).otherwise(0)
    tree = path_templates(counted.withColumns({"examples": examples, "blocked": blocked}))

    sums = [F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked")]
    own = tree.groupBy("host", "template").agg(*sums)
    alike = own.groupBy("template").agg(F.sum("examples").alias("all_examples"), F.sum("blocked").alias("all_blocked"))
    total = own.agg((F.coalesce(F.sum("blocked"), F.lit(0)) / F.greatest(F.lit(1), F.sum("examples"))).alias("base"))
    base = total.first()["base"] or 0.0
    wide = (F.col("all_blocked") + SMOOTHING * base) / (F.col("all_examples") + SMOOTHING)
    narrow = (F.col("blocked") + SMOOTHING * F.col("wide")) / (F.col("examples") + SMOOTHING)
    error = F.sqrt(F.col("wide") * (1 - F.col("wide")) / F.greatest(F.lit(1), F.col("examples")))
    merged = F.abs(F.col("blocked") / F.greatest(F.lit(1), F.col("examples")) - F.col("wide")) <= DIFFERENT * error
    purity = F.when(F.col("all_examples") == 0, 0.0).when((F.col("examples") == 0) | merged, F.col("wide")).otherwise(narrow)
    templates = own.join(alike, "template").withColumn("wide", wide).select("host", "template", purity.alias("purity"))
    rejected = tree.select("host", "path", "template").join(templates.filter("purity >= 0.5"), ["host", "template"], "left_semi")
    found = urls.join(rejected.select("host", "path", F.lit("block").alias("learned")), ["host", "path"], "left")
    verdict = F.coalesce(_first_rule(rules, 0), "learned", F.lit("allow"))
    return found.select("page_id", "host", "path", _first_rule(rules, 1).alias("rule"), verdict.alias("verdict"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``."""
    return judged_urls(spark.read.parquet(f"{root}/pages.parquet"))
