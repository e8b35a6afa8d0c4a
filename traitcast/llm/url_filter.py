"""Judge page addresses by a tree of path templates per host.

Fixed rules decide what they fit and label those addresses. From them, every host gets a tree of path
templates: segments with digits and segments seen too rarely become wildcards, and so do siblings whose share
of blocked addresses does not differ from their parent's beyond chance. A template is rejected when its
share, smoothed towards its host's and that towards the share of all labelled addresses, is high.

Everything is DataFrame expressions. The tree grows on counts per distinct path pattern, so a host with most
of the rows costs little more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import stored

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DEPTH = 3
#: Addresses below which a segment is no branch of its own.
LEAST_ROWS = 3
#: Weight of the parent's share, in addresses.
SMOOTHING = 10.0


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark, hash or the end, with A-Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule fits its host and all subdomains."""
    found = said = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)) if found is None else found.when(fits, F.lit(rule))
        said = F.when(fits, F.lit(verdict)) if said is None else said.when(fits, F.lit(verdict))
    return (found, said) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def path_pattern(path: Column, depth: int) -> Column:
    """The first segments of a path; those with digits are `*`, and everything deeper is one `**`."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    shown = F.transform(F.slice(segments, 1, depth), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    return F.when(F.size(segments) > depth, F.concat(shown, F.array(F.lit("**")))).otherwise(shown)


def template_tree(patterns: DataFrame, depth: int) -> DataFrame:
    """Add `template` to distinct (host, pattern) rows with counts `n`, `labelled` and `blocked`."""
    tree = patterns.withColumn("template", F.array().cast("array<string>"))
    for level in range(1, depth + 1):
        tree = tree.withColumn("part", F.get("pattern", F.lit(level - 1)))
        sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
        nodes = tree.where("part is not null").groupBy("host", "template", "part").agg(*sums)
        above = nodes.groupBy("host", "template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
        others = F.col("all_labelled") - F.col("labelled")
        rest = F.col("all_blocked") - F.col("blocked")
        pooled = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
        apart = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - rest / F.greatest(others, F.lit(1))) > 1.96 * error
        # labelled next to unlabelled siblings can't be called similar
        known = (F.col("labelled") > 0) != (others > 0)
        branches = nodes.join(above, ["host", "template"]).select(
            "host", "template", "part", F.when((F.col("n") >= LEAST_ROWS) & (apart | known), F.col("part")).otherwise("*").alias("kept"))
        tree = tree.join(branches, ["host", "template", "part"], "left").select(
            "host", "pattern", "n", "labelled", "blocked",
            F.when(F.col("kept").isNull(), F.col("template")).otherwise(F.concat("template", F.array("kept"))).alias("template"))
        tree = stored(tree, "templates")
    return tree


def judge_urls(pages: DataFrame, rules=RULES, depth: int = DEPTH, reject_share: float = 0.5, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """page id, host, path, rule (that fits, else null), template and verdict (block or allow) of every row.

    `rules` is a short list of (host/path, verdict). An address without `://`, or null, has an empty host and
    path and is judged like any other. Without labelled addresses everything that no rule fits is allowed.
    Repeated rows each get a row; other columns are not read."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    rule, said = rule_of(F.col("host"), F.col("path"), rules)
    urls = urls.select("page_id", "host", "path", rule.alias("rule"), said.alias("said"), path_pattern(F.col("path"), depth).alias("pattern"))
    patterns = stored(urls.groupBy("host", "pattern").agg(
        F.count("*").alias("n"), F.count("said").alias("labelled"), F.count_if(F.col("said") == "block").alias("blocked")), "patterns")
    tree = template_tree(patterns, depth)
    overall = patterns.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share")).first()[0] or 0.0

    def smoothed(above):
        return (F.sum("blocked") + SMOOTHING * above) / (F.sum("labelled") + SMOOTHING)
    hosts = tree.groupBy("host").agg(smoothed(F.lit(float(overall))).alias("host_share"))
    shares = (tree.join(hosts, "host").groupBy("host", "template")
              .agg(smoothed(F.max("host_share")).alias("share"), F.sum("labelled").alias("seen")))
    verdicts = tree.join(shares, ["host", "template"]).select(
        "host", "pattern", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        # a template without any labelled address has no purity to be rejected by
        F.when((F.col("seen") > 0) & (F.col("share") > reject_share), "block").otherwise("allow").alias("learned"))
    return urls.join(verdicts, ["host", "pattern"]).select(
        "page_id", "host", "path", "rule", F.coalesce("said", "learned").alias("verdict"), "template")


def url_report(spark, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
