"""URL filters: host and path rules found by short hash prefixes and confirmed in full.

Each URL is expanded into expressions: every suffix of its host that starts at a
label, combined with every prefix of its path that ends at a slash (and the empty
prefix). A rule is filed under its host and its path up to the last slash. URLs meet
rules by an equality join on 32-bit hash prefixes; a match counts once the full
SHA-256 digests agree and the URL's path starts with the whole path of the rule. Of
several matching rules the longest wins; of equally long ones the one with the
longer host, then ``block`` before ``allow``.

Each different URL is judged once, however many rows hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def _path_folder(path: Column) -> Column:
    """A path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _path_prefixes(path: Column, most_slashes: Column) -> Column:
    """The empty prefix and those that end at one of the first ``most_slashes`` slashes."""
    parts = F.split(path, "/")
    slashes = F.least(F.size(parts) - 1, most_slashes)
    return F.transform(F.sequence(F.lit(0), slashes), lambda i: F.array_join(F.concat(F.slice(parts, 1, i), F.array(F.lit(""))), "/"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, the winning ``rule`` or NULL, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``). A rule fits
    its host and all subdomains if the URL's path starts with the rule's path. Without a
    fitting rule the verdict is ``default``.

    Defined results: a NULL URL or one without ``://`` has an empty host and path, which
    no rule fits; rules with a NULL host or verdict, or an empty host, are ignored and a
    NULL rule path is empty; repeated rows are judged alike; an empty table gives no rows.
    """
    known = rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict").dropna().where("host <> ''")
    known = known.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    filed = known.withColumn("rule_digest", _digest(F.col("rule_host"), _path_folder(F.col("rule_path")))).withColumn("short", _short(F.col("rule_digest")))
    folder = _path_folder(F.col("rule_path"))
    deepest = known.agg(F.max(F.length(folder) - F.length(F.replace(folder, F.lit("/"), F.lit(""))))).first()[0] or 0

    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = parts.select("host", "path").where("host <> ''").distinct()
    expanded = urls.withColumn("suffix", F.explode(_host_suffixes(F.col("host")))).withColumn(
        "prefix", F.explode(_path_prefixes(F.col("path"), F.lit(deepest)))
    )
    keyed = expanded.select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest")).withColumn("short", _short(F.col("digest")))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    order = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    won = keyed.join(filed, "short").where(fits).groupBy("host", "path").agg(F.max(order).alias("won"))
    return parts.join(won, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")
    )
