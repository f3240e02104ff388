"""Judge URLs by the path templates of their host.

The paths of a host form a tree of segments.  Where a node has many different
children, those that vary freely (numbers, and slugs with few pages below)
become one wildcard.  Sections with many pages keep their names, and so do
small ones whose labels differ from those of their siblings by more than
chance.  Each path so maps to a template.

Templates of a host that differ only in names have one shape.  Those whose
labelled shares of good pages don't differ by more than chance are merged, and
templates without labels join them where nearly all pages of the shape have
labels and these agree.  A merged branch with too small a smoothed share of
good pages is rejected.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import join_found, read_table, stored

#: Levels of the tree that are walked before the result is stored.
LEVELS = 2
#: A node with so many different children, or more, has a wildcard.
VARIED = 8
#: A child with so many different paths, or more, is a section of its own.
SECTION = 8
#: Shares this many standard errors apart stay separate.
APART = 2.0
#: Steps in which shares of good pages are sorted before they are merged.
GRADES = 20
#: Least labelled share of a shape's pages that speaks for the rest of them.
KNOWN = 0.75
#: Good labels that the smoothing adds, and the least share that is kept.
ADDED, LEAST = 3.0, 0.5


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that begin so."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and path; both empty without a ``://``."""
    form = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as written, and its verdict; else nulls."""
    name = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return name, verdict


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows of distinct (host, path)."""
    rest = F.split(F.regexp_replace("path", "^/", ""), "/")
    tree = urls.withColumns({"segments": rest, "template": F.lit("")})
    found, depth = None, 0
    while found is None or not tree.isEmpty():
        for level in range(depth, depth + LEVELS):
            tree = _next_level(tree, level)
        depth += LEVELS
        tree = stored(tree, "templates")
        ended = tree.where(F.size("segments") <= depth).drop("segments")
        found = ended if found is None else found.union(ended)
        tree = tree.where(F.size("segments") > depth)
    return found


def differs(part: Column, size: Column, other: Column, other_size: Column) -> Column:
    """Whether two shares, given as counts, differ by more than chance."""
    pooled = (part + other) / (size + other_size)
    error = F.sqrt(pooled * (1 - pooled) * (1 / size + 1 / other_size))
    return F.abs(part / size - other / other_size) > APART * error


def _next_level(tree: DataFrame, level: int) -> DataFrame:
    """Append each path's segment of this level, or a wildcard."""
    tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
    children = tree.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
        F.count("*").alias("paths"), *[F.sum((F.col(c) > 0).cast("long")).alias(c) for c in ("good", "bad")])
    free = (F.col("paths") < SECTION) | F.col("segment").rlike("^[0-9]+$")
    varied = children.groupBy("host", "template").agg(F.count("*").alias("children"), *[
        F.sum(F.when(free, F.col(c)).otherwise(0)).alias(f"all_{c}") for c in ("paths", "good", "bad")]).where(
        F.col("children") >= VARIED)
    rest = {c: F.col(f"all_{c}") - F.col(c) for c in ("paths", "good", "bad")}
    # A single page is no section, so its label speaks for its siblings too.
    own = (F.col("paths") > 1) & (F.col("good") + F.col("bad") > 0) & (rest["paths"] > 0) & (
        differs(F.col("good"), F.col("paths"), rest["good"], rest["paths"])
        | differs(F.col("bad"), F.col("paths"), rest["bad"], rest["paths"]))
    wild = children.where(free).join(varied, ["host", "template"]).where(~own).select(
        "host", "template", "segment", F.lit("*").alias("wildcard"))
    return tree.join(wild, ["host", "template", "segment"], "left").withColumn(
        "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
            F.concat("template", F.lit("/"), F.coalesce("wildcard", "segment")))).drop("wildcard", "segment")


def merged_branches(templates: DataFrame) -> DataFrame:
    """Merge the labelled templates of each ``branch_of`` (host and shape).

    Templates are first summed by their share of good labels in ``GRADES``
    steps.  From the lowest on, each step joins the branch before it unless
    it differs from all that this branch has gathered.
    """
    steps = templates.groupBy("branch_of", "grade").agg(*[F.sum(c).alias(c) for c in ("good", "labels", "paths", "known")])
    row = F.struct(F.col("grade").alias("least"), F.col("grade").alias("most"), "good", "labels")
    shapes = steps.groupBy("branch_of").agg(
        F.sort_array(F.collect_list(F.when(F.col("labels") > 0, row))).alias("steps"),
        (F.sum("known") >= KNOWN * F.sum("paths")).alias("known_shape"))

    def add(done: Column, step: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(
            last["least"].alias("least"), step["most"].alias("most"),
            (last["good"] + step["good"]).alias("good"), (last["labels"] + step["labels"]).alias("labels"))
        new = last.isNull() | differs(last["good"], last["labels"], step["good"], step["labels"])
        return F.when(new, F.concat(done, F.array(step))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))

    return shapes.select("branch_of", "known_shape", F.aggregate("steps", F.slice("steps", 1, 0), add).alias("branches"))


def rejected_templates(paths: DataFrame) -> DataFrame:
    """Which ``at`` (host and template) to reject, from distinct paths with
    ``good`` and ``bad`` counts of labels."""
    labels = F.col("good") + F.col("bad")
    shape = F.regexp_replace("at.template", r"/(?!\*(/|$))[^/]*", "/#")
    templates = paths.groupBy("at").agg(
        F.sum("good").alias("good"), F.sum(labels).alias("labels"), F.count("*").alias("paths"),
        F.sum((labels > 0).cast("long")).alias("known")).select(
        "*", F.struct("at.host", shape.alias("shape")).alias("branch_of"),
        F.when(F.col("labels") > 0, F.round(GRADES * F.col("good") / F.col("labels"))).alias("grade"))
    judged = join_found(stored(templates, "templates"), merged_branches(templates), "branch_of")
    own = F.get(F.filter("branches", lambda b: F.col("grade").between(b["least"], b["most"])), F.lit(0))
    branch = F.when(F.col("grade").isNotNull(), own).when(F.col("known_shape") & (F.size("branches") == 1), F.get("branches", F.lit(0)))
    return judged.withColumn("branch", branch).where(
        (F.col("branch.good") + ADDED) / (F.col("branch.labels") + ADDED) < LEAST).select(
        "at", F.lit("block").alias("rejected"))


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per url: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``template``.

    Pages that a rule judges are the labels from which templates are judged;
    those verdicts hold where no rule fits.  A null url, or one without a
    host, has an empty host and path and is allowed.  Repeated rows get equal
    verdicts, and other columns of ``urls`` are not read.
    """
    host, path = host_and_path(F.col(url))
    pages = urls.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    count = lambda v: F.sum((F.coalesce(verdict, F.lit("")) == v).cast("long"))
    distinct = pages.groupBy("host", "path").agg(count("allow").alias("good"), count("block").alias("bad"))
    paths = path_templates(distinct).select("host", "path", "good", "bad", F.struct("host", "template").alias("at"))
    judged = join_found(paths, rejected_templates(paths), "at").select(
        F.struct("host", "path").alias("place"), "at.template", "rejected")
    return join_found(pages.select("page_id", F.struct("host", "path").alias("place")), judged, "place").select(
        "page_id", "place.host", "place.path", "template", "rejected").select(
        "page_id", "host", "path", name.alias("rule"),
        F.coalesce(verdict, F.col("rejected"), F.lit("allow")).alias("verdict"), "template")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all crawled pages under the standard rules."""
    return judge_urls(read_table(spark, root, "pages"))
