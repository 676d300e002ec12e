"""URL filters: which of many host and path rules decides about each URL.

A rule covers all URLs that begin alike once the host is written backwards
(``net.example./en/``), so in sorted order it is an interval, and two rules are either
apart or one lies within the other. One sweep over the sorted URLs and rule ends finds the
innermost open rule: the one opened last at the present depth of the stack. The sweep runs
in blocks of the sorted order, each of which starts with the stack that the ones before it left.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import stored
from ledgerlake.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"
#: No UTF-8 text has this byte, so that it sorts behind all that begins with the text before it.
_AFTER_ALL = "X'FF'"
#: The order at one place: a rule ends, a rule begins, then the URLs.
_END, _BEGIN, _URL = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """The host's labels backwards, each with a point behind it, and the path, as bytes."""
    return F.encode(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."), path), "UTF-8")


def _known(rules: DataFrame) -> DataFrame:
    """One row for each host and path, as the struct ``rule``, with its canonical ``key``."""
    host = F.translate(F.coalesce(rules["host"], F.lit("")), ascii_uppercase, ascii_lowercase)
    return (
        rules.select(host.alias("host"), F.coalesce(rules["path"], F.lit("")).alias("path"), "verdict")
        .where("host != '' and verdict is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            canonical(F.col("host"), F.col("path")).alias("key"),
            F.struct(
                F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"), "host", "path", "verdict"
            ).alias("rule"),
        )
    )


def innermost(places: DataFrame, intervals: DataFrame) -> DataFrame:
    """``places`` with ``rule``, that of the innermost interval around each one's ``key``.

    An interval holds every key that begins with its own. Keys are bytes; places outside
    all intervals are left out.
    """
    others = [c for c in places.columns if c != "key"]
    nothing = F.lit(None).cast(intervals.schema["rule"].dataType)
    empty = [F.lit(None).cast(places.schema[c].dataType).alias(c) for c in others]
    begins = intervals.select("key", F.lit(_BEGIN).alias("kind"), F.lit(1).alias("step"), "rule", *empty)
    ends = intervals.select(
        F.concat("key", F.expr(_AFTER_ALL)).alias("key"), F.lit(_END).alias("kind"), F.lit(-1).alias("step"), nothing.alias("rule"), *empty
    )
    points = places.select("key", F.lit(_URL).alias("kind"), F.lit(0).alias("step"), nothing.alias("rule"), *others)
    # Many places may share a key; the other columns spread them over several blocks.
    ordered = begins.unionByName(ends).unionByName(points).repartitionByRange("key", "kind", *others)
    blocks = stored(ordered.withColumn("block", F.spark_partition_id()), "url-rule-blocks")

    # One row for each block, then one for each open rule at its start: partitions times depth.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("block").agg(F.sum("step").alias("steps"))
        .select("block", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("before"))
    )
    so_far = Window.partitionBy("block").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = blocks.join(F.broadcast(before), "block").withColumn("depth", F.col("before") + F.sum("step").over(so_far))
    swept = swept.where("step >= 0 and depth > 0")
    at_depth = Window.partitionBy("block", "depth").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    inside = swept.withColumn("inner", F.last("rule", ignorenulls=True).over(at_depth)).where(F.col("kind") == _URL)

    opened = swept.where(F.col("kind") == _BEGIN).groupBy("block", "depth").agg(F.max_by("rule", "key").alias("left"))
    starts = before.where("before > 0").select("block", F.explode(F.sequence(F.lit(1), F.col("before"))).alias("depth"))
    of_earlier = Window.partitionBy("depth").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stacks = (
        starts.join(opened, ["block", "depth"], "full")
        .select("block", "depth", F.last("left", ignorenulls=True).over(of_earlier).alias("outer"))
    )
    return (
        inside.join(F.broadcast(stacks), ["block", "depth"], "left")
        .select("key", *others, F.coalesce("inner", "outer").alias("rule"))
    )


def judge_urls(
    df: DataFrame, rules: DataFrame, url_col: str = "url", keep: Sequence[str] | None = None, default: str = ALLOW
) -> DataFrame:
    """Each row with its URL's ``host`` and ``path``, the ``rule`` that decides, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits URLs of its host and all
    subdomains whose path begins with the rule's. Of several, that with the longest host
    counts, then the longest path; of equal rules the greater verdict ('block'). Where none
    fits, ``rule`` is null and the verdict ``default``. Rules without a host or a verdict
    fit nothing. A null URL, or one without '://', has an empty host and path.

    ``keep`` names the input columns to return, all by default; one named like a new
    column gives way to it. Each input row gives one row. URLs are first reduced to the
    distinct parts that rules can tell apart, so a host with most of the rows costs no more.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    known = stored(_known(rules), "url-rules")
    most = known.agg(F.max("rule.labels"), F.max("rule.length")).first()
    labels, length = (int(x or 0) for x in most)

    host, path = url_parts(df[url_col])
    urls = df.select(F.struct(host.alias("host"), path.alias("path"), *(df[c] for c in kept)).alias("_row"))
    urls = urls.select(
        "_row",
        F.substring_index("_row.host", ".", -labels).alias("_host"),
        F.substring("_row.path", 1, length).alias("_path"),
    )
    parts = urls.where("_host != ''").select("_host", "_path").distinct()
    levels = F.sequence(F.lit(1), F.size(F.split("_host", r"\.")))
    places = parts.select("*", F.explode(levels).alias("_level")).select(
        canonical(F.expr("substring_index(_host, '.', -_level)"), F.col("_path")).alias("key"), "_host", "_path"
    )
    decided = innermost(places, known).groupBy("_host", "_path").agg(F.max("rule").alias("_rule"))
    judged = join_dimension(urls, stored(decided, "judged-urls"), ["_host", "_path"])
    return judged.select(
        *(F.col("_row").getField(c).alias(c) for c in [*kept, "host", "path"]),
        F.concat("_rule.host", "_rule.path").alias("rule"),
        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"),
    )
