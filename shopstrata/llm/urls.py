"""URL filtering by host and path, with allowlists and blocklists of any size.

Each URL is expanded into the lookup expressions a rule could match, such as ``example.com/de/`` and
``com/``. Expressions are joined to rules on a four-byte SHA-256 prefix, and matches are verified
against the full digest. This avoids comparing every URL with every rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
)

from shopstrata.llm.columns import unique_column_name
from shopstrata.llm.steps import save_result
from shopstrata.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

# Maximum rule count for broadcasting the hash prefixes (tens of megabytes at this size).
BROADCAST_RULES = 2_000_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its URL.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go
    to blocking rules, then to the last rule in sort order. URLs are not decoded or resolved, and
    the port is part of the host. A null URL, or one without ``://``, has an empty host and path and
    matches no rule. Duplicate pages are preserved, and empty input produces an empty result.

    Args:
        rules: Rules with ``host``, ``path`` (null matches any path) and ``verdict`` columns. Rules
            missing a host or verdict are ignored.
        default: Verdict to use when no rule matches.
        prefix_bytes: Digest bytes used as the join key, from 1 to 7. Does not affect the result.

    Returns:
        All pages, with ``host``, ``path``, ``rule`` (the applied rule, or null) and ``verdict``
        columns added or replaced.
    """
    rules = save_result(
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .select(_ascii_lower("host").alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .withColumn("rule", concat("host", "path"))
        .withColumn("rule_digest", sha2("rule", 256))
        .withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))
        .distinct()
    )
    url_digests = _build_lookup_digests(
        pages.select(col(url_column).alias("url")), rules
    ).withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    if rules.count() <= BROADCAST_RULES:
        url_digests = url_digests.join(
            broadcast(rules[["prefix"]]), "prefix", "left_semi"
        )

    join_key = unique_column_name(pages, "judged_url")
    decision_column = unique_column_name(pages, "decision")
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    decisions = (
        lookup_join(url_digests, rules, ["prefix"], "inner")
        .filter(col("digest") == col("rule_digest"))
        .groupBy(col("url").alias(join_key))
        .agg(F.max(precedence).alias(decision_column))
    )
    keyed = pages.withColumn(join_key, col(url_column))
    return (
        lookup_join(keyed, decisions, [join_key], spread_by=[join_key])
        .withColumns(
            {
                "host": url_host(join_key),
                "path": url_path(join_key),
                "rule": col(decision_column)["rule"],
                "verdict": coalesce(col(decision_column)["verdict"], lit(default)),
            }
        )
        .drop(join_key, decision_column)
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_prefix(digest: str, prefix_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")


def _label_count(host: str) -> Column:
    return size(split(host, r"\."))


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a ``digest`` for each host suffix and path prefix pair that matches a rule shape.

    A shape is a (host label count, path length) pair. The number of shapes is bounded by rule
    length, regardless of the number of rules or the length of a URL.
    """
    shapes = rules.select(_label_count("host"), length("path")).distinct().collect()
    num_labels = col("shape")[0]
    path_length = col("shape")[1]
    host_suffix = array_join(
        F.slice(split("host", r"\."), -num_labels, num_labels), "."
    )
    all_shapes = from_json(lit(str(sorted(map(list, shapes)))), "array<array<int>>")
    return (
        urls.select("url", url_host("url").alias("host"), url_path("url").alias("path"))
        .withColumn("shape", explode(all_shapes))
        .filter((num_labels <= _label_count("host")) & (path_length <= length("path")))
        .select(
            "url",
            sha2(concat(host_suffix, left("path", path_length)), 256).alias("digest"),
        )
    )
