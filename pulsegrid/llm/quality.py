"""Quality rules that compare a document's histograms with those of ordinary prose.

The rules use only built-in functions and run in a single pass without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    nullifzero,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pulsegrid.llm.columns import (
    WHITESPACE,
    pack_row,
    with_columns_no_inline,
    let,
    named_struct,
    null_to_empty,
    unpack_row,
    split_words,
)
from pulsegrid.llm.languages import LANGUAGE_PROFILES, LanguageProfile

_LOWERCASE_AND_WHITESPACE = rf"a-z{WHITESPACE}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}"
_CAPITALS, _DIGITS = r"\p{Lu}\p{Lt}", r"\p{N}"
_PUNCTUATION = r""".,;:!?¡¿'"()„…。、，！？\p{Pd}\p{Pi}\p{Pf}"""
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules reject texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated trigrams. The distance limits apply to very
    long texts. A short text's histogram is noisy, so it may diverge further by ``noise_allowance``
    times the sampling noise expected at its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.22
    noise_allowance: float = 2.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    languages: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row of ``docs`` (``text``, ``lang``).

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts over
      the whole text, with words split on ASCII whitespace.
    - ``nearest_lang``: the language whose common words match best, to tolerate mislabelled rows.
    - ``character_distance``, ``word_distance``: Jensen-Shannon distances to that language (0 to 1).
    - ``base_failed``, ``kept``: whether a base rule fails, and whether all rules pass.

    The word distance check is skipped when ``lang`` is null or not in ``languages``. A null or
    blank text has zero words and null distances, and fails. Rows are evaluated independently, and
    other columns are preserved unless an output column has the same name.
    """
    evaluated = _evaluate_rules(docs, rules, languages)
    return unpack_row(evaluated, *evaluated.drop("row").columns)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    languages: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return unpack_row(_evaluate_rules(docs, rules, languages).filter("kept"))


def fit_language_profiles(
    docs: DataFrame, langs: Sequence[str], n_words: int = 16
) -> dict[str, LanguageProfile]:
    """Fit a profile for each of ``langs`` from trusted ``docs``, skipping any without words."""
    texts = docs.select("lang", null_to_empty().alias("text")).filter(
        col("lang").isin(*langs)
    )
    features = with_columns_no_inline(
        texts,
        marks=_strip_lowercase_and_whitespace(col("text")),
        word_chars=_total_word_length(split_words(col("text"))),
    )
    classes = features.select("lang", posexplode(_character_counts()).alias("key", "n"))
    char_counts = (
        classes.groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .orderBy("key")
        .collect()
    )

    words = array_remove(_normalize_words(split_words(col("text"))), "")
    word_counts = (
        texts.select("lang", explode(words).alias("key")).groupBy("lang", "key").count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "key"))
    top_words = (
        word_counts.withColumn("rank", rank).filter(col("rank") <= n_words).collect()
    )
    totals = dict(word_counts.groupBy("lang").sum("count").collect())

    def build_profile(lang: str) -> LanguageProfile:
        counts = [row.n for row in char_counts if row.lang == lang]
        word_probs = {
            row.key: row["count"] / totals[lang]
            for row in top_words
            if row.lang == lang
        }
        return LanguageProfile(tuple(n / sum(counts) for n in counts), word_probs)

    return {lang: build_profile(lang) for lang in sorted(totals)}


def jensen_shannon(counts: Column, reference_probs: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a distribution.

    The result is null if the histogram is empty.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    def compute_distance(histogram: Column) -> Column:
        probs = let(
            _array_sum(histogram),
            lambda n: transform(histogram, lambda c: try_divide(c, n)),
        )
        terms = zip_with(
            probs, reference_probs, lambda p, q: kl_term(p, q) + kl_term(q, p)
        )
        return sqrt(F.abs(_array_sum(terms)) / 2)

    return let(counts, compute_distance)


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, languages: Mapping[str, LanguageProfile]
) -> DataFrame:
    if not languages:
        raise ValueError("at least one language is needed")
    text = col("text")
    words = col("words")
    n_words = col("n_words")
    tokenized = with_columns_no_inline(
        pack_row(docs, text=null_to_empty()), words=split_words(text)
    )
    features = with_columns_no_inline(
        tokenized,
        n_words=size(words).cast("long"),
        word_chars=_total_word_length(words).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        windows=_sorted_trigrams(words),
        marks=_strip_lowercase_and_whitespace(text),
        common=_extract_common_words(
            words, {word for profile in languages.values() for word in profile.words}
        ),
    )
    features = with_columns_no_inline(
        features, keys=col("windows.key"), starts=col("windows.start")
    )
    distances = [
        _language_distances(lang, profile) for lang, profile in languages.items()
    ]
    metrics = with_columns_no_inline(
        with_columns_no_inline(features, characters=_character_counts()),
        n_repeat_words=_count_repeated_words(col("keys"), col("starts")).cast("long"),
        fit=when(n_words > 0, array_min(array(*distances))),
    )

    def is_within_limit(kind: str, limit: float) -> Column:
        noise = (col(f"fit.{kind}_bins") - 1) / (8 * math.log(2) * nullifzero(n_words))
        return (
            col(f"fit.{kind}_distance") ** 2 <= limit**2 + rules.noise_allowance * noise
        )

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_unknown_lang = ~coalesce(col("row.lang").isin(*languages), lit(False))
    is_prose = is_within_limit("character", rules.max_character_distance) & (
        is_unknown_lang | is_within_limit("word", rules.max_word_distance)
    )
    return metrics.select(
        "row",
        "n_words",
        "word_chars",
        _count_matching_chars(col("marks"), _SYMBOLS).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(is_prose, lit(False))).alias("kept"),
        "fit.nearest_lang",
        "fit.character_distance",
        "fit.word_distance",
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _total_word_length(words: Column) -> Column:
    return length(concat_ws("", words))


def _sorted_trigrams(words: Column) -> Column:
    """Return the hash and start position of each word trigram, sorted so duplicates are adjacent.

    The last two trigrams are incomplete, so they never match another.
    """
    keys = transform(
        words, lambda w, i: xxhash64(w, get(words, i + 1), get(words, i + 2))
    )
    starts = sequence(lit(1), size(words))
    return sort_array(arrays_zip(keys.alias("key"), starts.alias("start")))


def _count_repeated_words(keys: Column, starts: Column) -> Column:
    """Count the words covered by a duplicate trigram, given the output of ``_sorted_trigrams``."""
    dup_idx = F.filter(
        sequence(lit(1), size(keys)), lambda i: get(keys, i) == keys[i - 1]
    )

    def get_word_positions(i: Column) -> Column:
        return array(*(starts[j] + offset for j in (i - 1, i) for offset in range(3)))

    return size(array_distinct(flatten(transform(dup_idx, get_word_positions))))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _strip_lowercase_and_whitespace(text: Column) -> Column:
    """Remove lowercase letters and whitespace, leaving a short string that is cheap to scan."""
    return regexp_replace(text, f"[{_LOWERCASE_AND_WHITESPACE}]+", "")


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _character_counts() -> Column:
    """Build the character class histogram, with the same bins as ``LanguageProfile.characters``.

    Requires the ``text``, ``marks`` and ``word_chars`` columns.
    """
    marks = col("marks")
    word_chars = col("word_chars")
    counts = (
        _count_matching_chars(marks, char_class)
        for char_class in (_CAPITALS, _DIGITS, _PUNCTUATION)
    )
    n_other = length(
        regexp_replace(marks, f"[{_CAPITALS}{_DIGITS}{_PUNCTUATION}]+", "")
    )
    return array(
        word_chars - length(marks), length("text") - word_chars, *counts, n_other
    )


def _normalize_words(words: Column) -> Column:
    return transform(words, lambda word: lower(btrim(word, lit(string.punctuation))))


def _extract_common_words(words: Column, vocabulary: Iterable[str]) -> Column:
    """Concatenate the in-vocabulary words, padding each with its own space on both sides."""
    matches = F.filter(
        _normalize_words(words), lambda word: word.isin(sorted(vocabulary))
    )
    return concat(lit(" "), concat_ws("  ", matches), lit(" "))


def _language_distances(lang: str, profile: LanguageProfile) -> Column:
    """Compute the distances to a profile from ``common``, ``n_words`` and ``characters``."""

    def count_occurrences(padded_word: Column) -> Column:
        removed_bytes = octet_length("common") - octet_length(
            replace("common", padded_word)
        )
        return removed_bytes / octet_length(padded_word)

    def append_oov_count(counts: Column) -> Column:
        return array_append(
            counts, greatest(col("n_words") - _array_sum(counts), lit(0.0))
        )

    counts = transform(lit([f" {word} " for word in profile.words]), count_occurrences)
    word_probs = [*profile.words.values(), max(0.0, 1 - sum(profile.words.values()))]
    return named_struct(
        word_distance=jensen_shannon(let(counts, append_oov_count), lit(word_probs)),
        character_distance=jensen_shannon(
            col("characters"), lit(list(profile.characters))
        ),
        nearest_lang=lit(lang),
        word_bins=lit(len(word_probs)),
        character_bins=lit(len(profile.characters)),
    )
