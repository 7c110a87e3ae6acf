"""URL filtering with rules indexed by their rarest literal token.

Each URL is only tested against the regular expressions of rules indexed under one of its tokens.
Rules are joined as a table, so the same code scales from a handful of rules to millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    when,
    xxhash64,
)

from pulsegrid.llm.columns import (
    pack_row,
    fingerprint,
    lowercase_ascii,
    null_to_empty,
    unpack_row,
)
from pulsegrid.operators.ordering import first_per_group
from pulsegrid.operators.skew import compute_group_sizes, salted_join
from pulsegrid.sources.scratch import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may be part of a longer token in the URL.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` based on its ``url`` column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` must contain ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. ``*`` matches any
    characters, a null or empty host matches any host, and a null path matches any path. ``rule``
    is the matched rule's host and path concatenated. The longest rule takes precedence, with ties
    broken by block over allow, then by code point order. Unmatched URLs get the ``default`` verdict.

    Duplicate rows and rules do not affect verdicts, and URLs may be any length. Input columns with
    the same names as the output columns are overwritten. Rows are shuffled once, so drop large
    columns first where possible.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = materialize(
        pack_row(
            pages,
            host=lowercase_ascii(host),
            path=path,
            row_no=monotonically_increasing_id(),
        )
    ).withColumn("address", fingerprint(concat("host", "path")))
    addresses = parsed.select("address", "host", "path").distinct()
    tokens = addresses.withColumn(
        "token", explode(_hash_tokens(col("host"), col("path"), _TOKEN))
    )
    token_counts = materialize(compute_group_sizes(tokens, "token"))

    rule_index = materialize(index_rules(rules, token_counts))
    candidates = salted_join(tokens, rule_index, "token", "address", sizes=token_counts)
    matches = candidates.filter(
        rlike("host", "host_pattern") & rlike("path", "path_pattern")
    )
    precedence = [desc(length("rule")), desc("verdict"), "rule"]
    best_matches = first_per_group(
        matches.select("address", "rule", "verdict"), ["address"], precedence
    )
    joined = salted_join(parsed, best_matches, "address", "row_no", "left")
    return unpack_row(
        joined, "host", "path", "rule", verdict=coalesce("verdict", lit(default))
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Deduplicate rules, build their regexes and index each by its ``token`` in the fewest URLs.

    Every URL and rule also has the empty token, so rules with no literal token are always checked.
    """
    host = coalesce(nullif(lowercase_ascii(col("host")), lit("")), lit("*"))
    path = null_to_empty("path")
    verdict_error = raise_error(
        concat(lit("unknown verdict: "), null_to_empty("verdict"))
    )
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        verdict_error
    )
    rule_tokens = rules.select(
        concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        concat(lit(r"(?s)(?:\A|\.)"), _glob_to_regex(host), lit(r"\z")).alias(
            "host_pattern"
        ),
        concat(lit(r"(?s)\A"), _glob_to_regex(path)).alias("path_pattern"),
        explode(_hash_tokens(host, concat(path, lit("*")), _LITERAL_TOKEN)).alias(
            "token"
        ),
    )
    with_counts = salted_join(rule_tokens, token_counts, "token", "rule", "left")
    rarest_first = [asc_nulls_first("group_size"), "token"]
    rule_keys = ["host_pattern", "path_pattern", "verdict"]
    return first_per_group(with_counts, rule_keys, rarest_first).drop("group_size")


def _hash_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return distinct token hashes, using separate namespaces for host and path tokens."""

    def hash_component(component: Column, namespace: str) -> Column:
        tokens = regexp_extract_all(component, lit(pattern), 0)
        return transform(tokens, lambda token: xxhash64(lit(namespace), token))

    empty_token = array(xxhash64(lit("")))
    return array_distinct(
        concat(hash_component(host, "host"), hash_component(path, "path"), empty_token)
    )


def _glob_to_regex(glob: Column) -> Column:
    """Convert a wildcard pattern to a regular expression.

    Segments between wildcards use atomic groups to commit to the first match and avoid backtracking.
    """
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    with_atomic_groups = regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)")
    return replace(with_atomic_groups, lit("*"), lit(".*"))
