"""Allow and block rules for URLs, applied with a sort-merge sweep over reversed-host keys.

``blog.example.org/es/1`` has the keys ``org.example.blog/es/1``, ``org.example/es/1`` and ``org/es/1``:
one for its host and one for every domain above it. A rule is then a key prefix, that is, an interval
of the sorted keys, and intervals of prefixes are either nested or apart. The sweep runs over rules and
URLs in key order. The last rule started before a URL key carries the stack of rules it is nested in,
and the longest member of that stack that still contains the key is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.literals import literal_table

#: (rule, verdict): a host with all its subdomains, then the start of the path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _nested_rules(rules: DataFrame) -> DataFrame:
    """key and stack: for each rule, itself and all rules whose prefix contains it."""
    cut = F.instr("rule", "/")
    keyed = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict")).select(
        F.concat(_reversed_host(F.split(F.expr("substr(rule, 1, instr(rule, '/') - 1)"), r"\.")), F.expr("substr(rule, instr(rule, '/'))")).alias("key"),
        F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("entry")).where(cut > 0)
    prefixes = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("prefix"))
    outer = keyed.select(F.col("key").alias("prefix"), F.struct("entry.*", F.col("key").alias("prefix")).alias("outer"))
    return prefixes.join(outer, "prefix").groupBy("key").agg(F.collect_list("outer").alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rows of ``urls`` with host, path, rule and verdict added (replacing columns of these names).

    Host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case;
    path: the rest up to ``?``, ``#`` or the end. A null URL or one without ``://`` has both empty. The
    longest rule that fits wins. Where none fits, rule is null and the verdict is ``default``. Repeated
    rows each get their verdict, and of two verdicts for one rule the first in the alphabet holds. A
    rule without ``/`` is ignored. An empty rule table leaves every URL to ``default``.

    URLs are dealt out evenly, whatever their hosts, and the rules go along to every share.
    """
    shares = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = lambda n: F.coalesce(F.regexp_extract(F.col(url_col), parts, n), F.lit(""))
    rows = urls.select(
        F.struct(*[urls[c] for c in urls.columns]).alias("row"), F.monotonically_increasing_id().alias("place"),
        F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), found(2).alias("path"))
    labels = F.split("host", r"\.")
    probes = rows.select(
        F.pmod(F.xxhash64("place"), F.lit(shares)).alias("share"), "row", "place", "host", "path",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(_reversed_host(F.slice(labels, n, F.size(labels))), F.col("path")))).alias("key"),
        F.lit(None).cast("array<struct<length:int,rule:string,verdict:string,prefix:string>>").alias("stack"))
    starts = _nested_rules(rules).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"), "key", "stack")
    sweep = Window.partitionBy("share").orderBy("key", F.col("stack").isNull())
    swept = probes.unionByName(starts, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("place is not null")
    fits = F.array_max(F.filter("active", lambda r: F.col("key").startswith(r["prefix"])))
    best = swept.withColumn("fit", fits).groupBy("share", "place").agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("fit").alias("fit"))
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return best.select(*kept, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, literal_table(spark, RULES, "rule string, verdict string")).select("page_id", "host", "path", "rule", "verdict")
