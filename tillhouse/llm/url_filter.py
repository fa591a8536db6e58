"""Allow or block URLs against an arbitrarily large rule list, using only equi-joins.

Each URL is expanded into lookup expressions: the host suffixes and path prefixes that a rule could match. These are
joined to the rules on the first four bytes of their SHA-256 digests, and matches are verified on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    ascii_lower,
    pack_row,
    sha256_digest,
    text_or_empty,
    unpack_row,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` (its host and path concatenated) and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties prefer block, then the longer host. Unmatched URLs get the ``default`` verdict, including
    those that are null, empty or lack ``://``, whose host and path are empty. Expressions per URL are bounded
    by the combinations of host depth and path length in the rules, regardless of URL length. Duplicate rows
    are preserved, and empty input gives empty output.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (allow or block). A null path is treated as empty and matches
            every path. Rules without a host or a verdict are ignored, and duplicates are removed.
        prefix_bytes: Number of digest bytes used as the join key, at most 7. Does not affect the result.
    """
    rules = materialize(_normalise_rules(rules))
    depths, lengths = rules.agg(
        F.collect_set(F.size(_split_host("host"))), F.collect_set(F.length("path"))
    ).first()

    # The stem is the path truncated to the longest rule path, so each (host, stem) only needs evaluating once.
    parsed_df = pack_row(pages, host=url_host(url), path=url_path(url))
    parsed_df = parsed_df.withColumn(
        "stem", F.substring("path", 1, max(lengths, default=0))
    )
    url_keys = parsed_df.select("host", "stem")
    expressions = _with_digest(
        _expand_lookup_expressions(materialize(url_keys.distinct()), depths, lengths),
        prefix_bytes,
    )

    # When several rules match, the maximum struct takes precedence; "block" sorts after "allow".
    precedence = F.struct(
        F.length("expression").alias("length"),
        "verdict",
        F.length("host").alias("host_length"),
        "expression",
    )
    rules_by_prefix = (
        _with_digest(
            rules.withColumn("expression", F.concat("host", "path")), prefix_bytes
        )
        .groupBy("prefix")
        .agg(
            F.collect_list(F.struct("digest", precedence.alias("rule"))).alias(
                "candidates"
            )
        )
    )
    digest_matches = F.filter(
        "candidates", lambda candidate: candidate["digest"] == F.col("digest")
    )
    best_matches = (
        lookup(expressions, materialize(rules_by_prefix), "prefix")
        .select("host", "stem", F.explode(digest_matches["rule"]).alias("rule"))
        .groupBy("host", "stem")
        .agg(F.max("rule").alias("rule"))
    )
    return unpack_row(
        lookup(
            parsed_df,
            materialize(best_matches),
            ["host", "stem"],
            "left",
            origin=url_keys,
        ),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("rule.expression"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        },
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule's verdict must be allow or block, not "), "verdict")
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .select(
            ascii_lower("host").alias("host"),
            text_or_empty("path").alias("path"),
            F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
            .otherwise(verdict_error)
            .alias("verdict"),
        )
        .distinct()
    )


def _expand_lookup_expressions(
    url_keys: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Generate every combination of host suffix (label counts in ``depths``) and path prefix (sizes in ``lengths``)."""
    labels = _split_host("host")
    suffixes = F.transform(
        _array_up_to(depths, F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        _array_up_to(lengths, F.length("stem")), lambda n: F.left("stem", n)
    )
    return (
        url_keys.withColumn("suffix", F.explode(suffixes))
        .withColumn("start", F.explode(prefixes))
        .select("host", "stem", F.concat("suffix", "start").alias("expression"))
    )


def _with_digest(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    return expressions.withColumn("digest", sha256_digest("expression")).withColumn(
        "prefix", prefix
    )


def _split_host(host: str) -> Column:
    return F.split(host, r"\.")


def _array_up_to(values: list[int], max_value: Column) -> Column:
    return F.filter(
        F.lit(sorted(values)).cast("array<int>"), lambda value: value <= max_value
    )
