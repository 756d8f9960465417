"""URL filter: fixed rules first, then path templates learned from labelled pages.

The paths of each host form a tree of segments.  Numbers become wildcards at
once; so does every branch that is rare, and every branch whose share of bad
pages is statistically the same as that of its siblings, which merges them.
What is left are templates such as ``/en/*``.  A template is rejected when most
of its labelled pages are bad, smoothed towards its host and all hosts so that
a few labels decide nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.storage import written
from quayline.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

LEVELS = 6  # deeper segments are one wildcard
LEAST_PAGES = 20  # a branch with fewer pages joins the wildcard
LEAST_Z = 3.0  # so does one whose bad share differs less from its siblings'
PRIOR_LABELS = 10  # labels that the level above counts for
MOST_BAD = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; empty without ``://``."""
    def part(group):
        return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``domain/path`` that covers the host and begins the path."""
    def fits(rule):
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    options = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in options), F.lit(None).cast("string"))


def _stats(df: DataFrame, *keys: str, suffix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(c).alias(c + suffix) for c in ("pages", "labels", "bad")))


def _smoothed(bad: Column, labels: Column, prior: Column) -> Column:
    return (bad + PRIOR_LABELS * prior) / (labels + PRIOR_LABELS)


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` to rows of (host, shape, pages, labels, bad)."""
    shapes = shapes.withColumn("template", F.lit("")).withColumn("segments", F.split("shape", "/"))
    for level in range(1, LEVELS + 1):
        shapes = shapes.withColumn("segment", F.get("segments", F.lit(level)))
        of_node = _stats(shapes.where("segment is not null"), "host", "template", suffix="_all")
        branches = _stats(shapes.where("segment is not null"), "host", "template", "segment") \
            .where(F.col("pages") >= LEAST_PAGES).join(of_node, ["host", "template"])
        rest, rest_bad = F.col("labels_all") - F.col("labels"), F.col("bad_all") - F.col("bad")
        share = F.col("bad_all") / F.col("labels_all")
        z = F.abs(F.col("bad") / F.col("labels") - rest_bad / rest) / \
            F.sqrt(share * (1 - share) * (1 / F.col("labels") + 1 / rest))
        apart = branches.where((F.col("labels") > 0) & (rest > 0) & (F.col("bad_all") > 0) &
                               (F.col("bad_all") < F.col("labels_all"))).where(z >= LEAST_Z)
        shapes = shapes.join(apart.select("host", "template", "segment", F.lit(True).alias("own")),
                             ["host", "template", "segment"], "left") \
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                        .otherwise(F.concat_ws("/", "template", F.when(F.col("own"), F.col("segment"))
                                               .otherwise("*")))).drop("own")
        if level in (2, 4):
            shapes = written(shapes, "url_templates")
    return shapes.drop("segment", "segments")


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` needs ``page_id`` and ``url``; ``labelled`` has ``page_id`` and a
    boolean ``bad`` for some pages.  ``rules`` map ``domain/path`` to ``allow``
    or ``block``; a rule covers the domain and its subdomains where the path
    begins with the rule's, and the longest fitting rule wins.  Other pages get
    the verdict of their path template.

    Returns a row per input row: ``page_id``, ``host``, ``path``, ``rule`` (or
    null), ``verdict``, ``template`` and ``bad_share``.  A url that is null or has
    no ``://`` has an empty host and path.  An empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    rules = RULES if rules is None else rules
    rows = pages.select("page_id", host.alias("host"), path.alias("path")) \
        .withColumn("shape", F.regexp_replace("path", "[0-9]+", "*"))
    flags = labelled.groupBy("page_id").agg(F.max(F.col("bad").cast("long")).alias("bad"))
    shapes = written(rows.join(flags, "page_id", "left").groupBy("host", "shape")
                     .agg(F.count("*").alias("pages"), F.count("bad").alias("labels"),
                          F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "url_shapes")
    templates = written(path_templates(shapes), "url_templates")

    everywhere = templates.agg(F.sum("bad") / F.greatest(F.sum("labels"), F.lit(1))).first()[0] or 0.0
    of_host = _stats(templates, "host").select(
        "host", _smoothed(F.col("bad"), F.col("labels"), F.lit(everywhere)).alias("host_share"))
    shares = _stats(templates, "host", "template").join(of_host, "host") \
        .select("host", "template", _smoothed(F.col("bad"), F.col("labels"), F.col("host_share")).alias("bad_share"))
    known = templates.select("host", "shape", "template").join(shares, ["host", "template"])

    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    by_template = F.when(F.col("bad_share") > MOST_BAD, "block").otherwise("allow")
    return rows.join(known, ["host", "shape"], "left").withColumn("rule", rule) \
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template",
                "bad_share")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages, learned from the labels of their documents.

    A page's url ends in the id of the document it shows, which is bad if it is
    labelled as toxic or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages")
    labels = read_table(spark, tables_dir, "labels")
    document = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    labelled = pages.select("page_id", document.try_cast("long").alias("doc_id")).join(labels, "doc_id") \
        .select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_verdicts(pages, labelled)
