"""URL filtering by pattern rules, each indexed under its rarest literal token.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches a URL on that host or any subdomain
whose path starts with the rule's path. In both, ``*`` matches any sequence of characters.

A *token* is a maximal run of ASCII letters and digits. A matching URL contains all of the rule's
tokens, so the rule only needs to be indexed under one: the token that occurs in the fewest URLs.
Each URL is then tested against the regular expressions of only the rules indexed under its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    nullif,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from patronlake.operators.joins import fits_broadcast
from patronlake.workspace import pin

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL as the join key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, key: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``.

    The host follows the first ``://`` and is lower-cased (ASCII only); the path ends before ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes
    precedence, then a blocking rule, then the first by code point. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    All rows are kept, including duplicates, and empty input returns no rows. ``key`` is only a salt
    that spreads duplicate URLs across tasks, and may be null. Other columns are preserved unless
    they share a name with one of the four output columns. URLs may be of any length. A rule's null
    host or path matches everything; a rule with a null verdict is ignored.
    """
    host, path = (
        nvl(regexp_extract("url", _HOST_AND_PATH_PATTERN, i), lit("")) for i in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    tokens = parsed.select(
        xxhash64(key).alias("salt"),
        "host",
        "path",
        explode(
            _extract_tokens(_concat_host_and_path("host", "path"), "[A-Za-z0-9]+")
        ).alias("token"),
    )
    precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches = (
        tokens.join(_broadcast_if_small(build_rule_index(rules, tokens)), "token")
        .filter(regexp_like(_concat_host_and_path("host", "path"), "pattern"))
        .groupBy("salt", "host", "path")
        .agg(F.min(precedence).alias("best"))
    )
    join_conditions = [xxhash64(f"page.{key}") == col("found.salt")]
    join_conditions += [
        col(f"page.{column}") == col(f"found.{column}") for column in ("host", "path")
    ]
    return (
        parsed.alias("page")
        .join(best_matches.alias("found"), join_conditions, "left")
        .select(
            "page.*",
            "found.best.rule",
            nvl("found.best.verdict", lit(default)).alias("verdict"),
        )
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``pattern`` and index ``token``.

    ``url_tokens`` has one row per URL and ``token``, and is used to find each rule's rarest token.
    """
    host = _ascii_lower(nvl(nullif("host", lit("")), lit("*")))
    path = nvl("path", lit(""))
    subdomain_prefix = lit(r"(?s)\A(?:[^?]*\.)?")
    pattern = concat(
        subdomain_prefix,
        _wildcard_to_regex(host, "[^?]*"),
        lit(r"\?"),
        _wildcard_to_regex(path, ".*"),
    )
    # Skip runs at the end of the path or next to a wildcard: they may be only part of a URL token.
    whole_tokens = _extract_tokens(
        _concat_host_and_path(host, path),
        "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])",
    )
    rule_tokens = rules.filter(col("verdict").isNotNull()).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(whole_tokens).alias("token"),
    )
    distinct_tokens = _broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "semi").groupBy("token").count()
    )
    sort_key = struct(col("token") == _CATCH_ALL_TOKEN, zeroifnull("count"), "token")
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small enough. Otherwise, rely on Spark's skew join handling."""
    df = pin(df)
    return broadcast(df) if fits_broadcast(df) else df


def _concat_host_and_path(host: Column | str, path: Column | str) -> Column:
    """Concatenate host and path with a ``?`` separator, which neither can contain."""
    return concat(host, lit("?"), path)


def _extract_tokens(address: Column, token_pattern: str) -> Column:
    return array_union(
        regexp_extract_all(address, lit(token_pattern), 0), array(lit(_CATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    """Convert a host or path pattern to a regex, treating everything but ``*`` as a literal."""
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
