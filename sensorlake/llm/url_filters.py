"""Allowing and blocking urls by rules and, where none fits, by the templates of a host's paths.

The urls of each host form a tree of path segments. Where a segment takes many
values below one parent, such as an article's number, the rare ones become a
wildcard. Urls that a rule judges are the labels: templates of a host with like shares
of blocked labels are merged, and those that are mostly blocked are rejected. A
template without labels is not, unless its whole host has none: then the labels of the
same paths on other hosts decide. Everything is SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

#: Host, path prefix and verdict. A host stands for its subdomains too.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A parent with n urls has variable segments if it has more distinct ones than this and the root of n.
#: Those that more urls than the root of n share stay fixed.
FIXED_CHILDREN = 4
#: Labels that the half weighs to which shares are drawn.
PRIOR = 4.0
#: Siblings whose smoothed shares of blocked labels round to the same of so many steps are one branch.
STEPS = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a url; both empty for null and without `://`."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule with its verdict, as a struct; null if none fits. Meant for tens of rules."""
    fits = []
    for name, prefix, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        under = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(under & path.startswith(prefix), F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_templates(urls: DataFrame, tree: str, name: str, fixed_children: int = FIXED_CHILDREN) -> DataFrame:
    """Adds `name`: the segments of the path, with `*` for each variable one among the urls of equal `tree`.

    Each pass decides one more segment of the paths that are still open. Below a
    parent with a single path or too few urls nothing can vary, so the rest is kept.
    """
    columns = [*urls.columns, name]
    rest, digest = F.array_join("parts", "/"), F.xxhash64("parts")
    under = urls.withColumn("parts", F.array_remove(F.split("path", "/"), "")).withColumn(name, F.lit(""))
    done, under = under.where(F.size("parts") == 0).select(columns), under.where(F.size("parts") > 0)
    while not under.isEmpty():
        under = under.withColumn("part", F.element_at("parts", 1))
        children = under.groupBy(tree, name, "part").agg(F.count("*").alias("n"), F.min(digest).alias("least"), F.max(digest).alias("most"))
        parents = children.groupBy(tree, name).agg(F.count("*").alias("children"), F.sum("n").alias("urls"), F.min("least").alias("first"), F.max("most").alias("last"))
        root = F.sqrt("urls")
        judged = children.join(parents, [tree, name]).select(
            tree, name, "part",
            ((F.col("children") > fixed_children + root) & (F.col("n") <= root)).alias("variable"),
            ((F.col("urls") <= fixed_children + 1) | (F.col("first") == F.col("last"))).alias("settled"))
        longer = F.concat(name, F.lit("/"), F.when(F.col("settled"), rest).when(F.col("variable"), "*").otherwise(F.col("part")))
        left = F.when(F.col("settled"), F.slice("parts", 1, 0)).otherwise(F.slice("parts", 2, F.size("parts")))
        level = stored(under.join(judged, [tree, name, "part"]).select(*urls.columns, longer.alias(name), left.alias("parts")), "url-templates")
        done, under = done.union(level.where(F.size("parts") == 0).select(columns)), level.where(F.size("parts") > 0)
    return done


def blocked_share(labels: str, blocks: str, prior: float = PRIOR) -> Column:
    """The share of blocked labels, drawn to a half where there are few; null without labels."""
    return F.when(F.col(labels) > 0, (F.col(blocks) + prior / 2) / (F.col(labels) + prior))


def with_blocked_shares(urls: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds blocked: the share of blocked labels of each url's template, or null if there is none to go by.

    `urls` has host, template, common_template and verdict, which is null for urls
    without a label. Labels of a host's other branches say nothing about a template.
    Hosts without any label go by the labels of their common templates.
    """
    counts = (F.count("verdict").alias("labels"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocks"))
    nodes = urls.groupBy("host", "template").agg(*counts).withColumn("shape", F.size(F.split("template", "/")))
    nodes = nodes.where("labels > 0").withColumn("step", F.round(blocked_share("labels", "blocks") * steps))
    branches = nodes.groupBy("host", "shape", "step").agg(F.sum("labels").alias("all_labels"), F.sum("blocks").alias("all_blocks"))
    own = nodes.join(branches, ["host", "shape", "step"]).select("host", "template", blocked_share("all_labels", "all_blocks").alias("own"))
    known = nodes.select("host", F.lit(True).alias("known")).distinct()
    common = urls.groupBy("common_template").agg(*counts).select("common_template", blocked_share("labels", "blocks").alias("common"))
    return (
        urls.join(own, ["host", "template"], "left").join(known, "host", "left").join(common, "common_template")
        .withColumn("blocked", F.when(F.col("known"), F.col("own")).otherwise(F.col("common")))
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and blocked for each row of `pages`.

    verdict is allow or block: the rule's, or else block where the template's share
    of blocked labels is above a half. A null url has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = stored(parsed.select("page_id", "host", "path", "fit.rule", "fit.verdict", F.lit("").alias("all_hosts")), "urls")
    urls = with_templates(with_templates(urls, "host", "template"), "all_hosts", "common_template")
    judged = F.coalesce("verdict", F.when(F.col("blocked") > 0.5, "block").otherwise("allow"))
    return with_blocked_shares(urls).select("page_id", "host", "path", "rule", judged.alias("verdict"), "template", "blocked")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url, allowed or blocked."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
