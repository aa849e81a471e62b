"""Allow and block lists for page addresses.

A rule is a canonical address without scheme: a host, which stands for its
subdomains too, and the beginning of a path. Beside the rules stands a list of
blocked addresses. An address can only match rules with as many host labels and
path characters as some rule has, so it has one candidate for each such shape
and one for the list. A blocked Bloom filter of all entries drops nearly all
candidates that are not listed. The rest is joined with the entries themselves,
so no false hit survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.bloom import BloomFilter
from plantpulse.llm.tables import settle

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands before the query in the entry of a whole address; it occurs in no host or path.
WHOLE = "?"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path of an address; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def whole_address(url: Column) -> Column:
    """An address without scheme, default port and fragment, always with ``?`` before its query."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    return F.concat(F.regexp_replace(host, ":(80|443)$", ""), path, F.lit(WHOLE), F.coalesce(query, F.lit("")))


def _entries(rules: DataFrame, blocked: DataFrame | None) -> DataFrame:
    """``entry, labels, chars, host_chars, verdict``; whole addresses have no shape."""
    entries = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("entry"),
        F.size(F.split("host", "\\.")).alias("labels"),
        F.length("path").alias("chars"),
        F.length("host").alias("host_chars"),
        "verdict",
    )
    if blocked is not None:
        whole = blocked.where(F.contains("url", F.lit("://"))).select(whole_address(F.col("url")).alias("entry"))
        none = F.lit(None).cast("int")
        entries = entries.union(whole.select("entry", none, none, none, F.lit("block")))
    return entries.groupBy("entry", "labels", "chars", "host_chars").agg(F.min("verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block);
    ``blocked`` has ``url``; scheme, default port and fragment do not count. The rule with
    the longest text that fits decides, of equal ones that with the longer
    host. Where none fits, ``rule`` is null and an address is blocked if it is
    on the list. Rows stay apart even if they are equal. Columns with the four
    new names are replaced.
    """
    entries = settle(_entries(rules, blocked), "url_list")
    shapes = [(r["labels"], r["chars"]) for r in entries.where("labels is not null").select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"), whole_address(F.col("url")).alias("address"))
    starts = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in shapes]
    candidates = F.array_distinct(F.array("address", *starts))
    rows = rows.withColumn("possible", BloomFilter(entries).possible(F.array_compact(candidates))).drop("address")
    hits = rows.where(F.size("possible") > 0).withColumn("row", F.monotonically_increasing_id())
    found = hits.select("row", "page", "host", "path", F.explode("possible").alias("entry")).join(entries, "entry", "left")
    rule = F.when(F.col("chars").isNotNull(), F.struct(F.length("entry").alias("length"), "host_chars", "entry", "verdict"))
    listed = F.contains("entry", F.lit(WHOLE)) & F.col("verdict").isNotNull()
    judged = found.groupBy("row").agg(*[F.first(c).alias(c) for c in ("page", "host", "path")], F.max(rule).alias("best"), F.max(listed).alias("listed"))
    verdict = F.coalesce("best.verdict", F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow")))
    judged = judged.select("page.*", "host", "path", F.col("best.entry").alias("rule"), verdict.alias("verdict"))
    clear = rows.where(F.size("possible") == 0)
    return judged.union(clear.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict")))
