"""Detect licences by TF-IDF cosine similarity to templates, with directory-based inheritance."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from pulsegrid.llm.columns import pack_row, fingerprint, null_to_empty, unpack_row
from pulsegrid.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pulsegrid.operators.ordering import first_per_group
from pulsegrid.operators.skew import salted_join
from pulsegrid.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
# Only paragraphs with one of these phrases are compared with the templates.
LICENCE_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|public domain"
_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(md|rst|txt|lesser|lib))?$"
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_BREAK = re.compile(r"\n|(?<=[.!?])\s+(?=[A-Z])")
_MATCH_COLUMNS = ("licence", "similarity", "licence_path")


class TemplateIndex:
    """An inverted index of the templates' TF-IDF vectors, over word unigrams and bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        entries = [(name, text) for name, texts in templates.items() for text in texts]
        entries += [(name, f"SPDX-License-Identifier: {name}") for name in templates]
        self._names = [name for name, _ in entries]
        self._frequency = Counter(
            term for _, text in entries for term in _count_terms(text)
        )
        self._postings = defaultdict(list)
        for template_idx, (_, text) in enumerate(entries):
            for term, weight in self.vector(text).items():
                self._postings[term].append((template_idx, weight))

    def vector(self, text: str) -> dict[str, float]:
        """Return the L2-normalized TF-IDF vector of ``text``, using sublinear term frequency.

        Out-of-vocabulary terms get the highest IDF, so they lower the similarity to every template.
        """
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(self._names)) / (1 + self._frequency[term])))
            for term, count in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosines(self, text: str) -> list[tuple[str, float]]:
        """Return (licence, cosine similarity) for each template that shares a term with ``text``."""
        scores = defaultdict(float)
        for term, weight in self.vector(text).items():
            for template_idx, template_weight in self._postings.get(term, ()):
                scores[template_idx] += weight * template_weight
        return [
            (self._names[template_idx], round(score, 9))
            for template_idx, score in scores.items()
        ]

    def best(
        self, passages: Iterable[str], min_similarity: float
    ) -> tuple[str, float] | None:
        """Return the best match in ``passages``, preferring any licence to ``ALL_RIGHTS_RESERVED``."""
        matches = (
            m
            for passage in passages
            for m in self.cosines(passage)
            if m[1] >= min_similarity
        )
        return max(
            matches,
            key=lambda m: (m[0] != ALL_RIGHTS_RESERVED, m[1], m[0]),
            default=None,
        )


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
    keyword_pattern: str = LICENCE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``path``, ``text``) and drop the ``text`` column.

    A notice anywhere in the file's own text takes precedence. Otherwise the file inherits from the
    nearest licence file (LICENSE, COPYING, etc.) in its directory or an ancestor. A licence file
    that matches no template propagates ``NOASSERTION``, since its terms override those of ancestor
    directories. If a directory has several, the best match is used, with ties broken by path.

    Adds ``licence``, ``similarity``, ``licence_path`` (the declaring file) and ``origin``
    (``own``, ``inherited`` or ``none``), replacing any columns with these names. A null or empty
    text has no notice, a null path has no ancestors, and rows that share a path are evaluated
    independently.
    """
    is_licence_file = coalesce(col("path").rlike(_LICENCE_FILE_PATTERN), lit(False))
    matched = pack_row(
        files,
        path=col("path"),
        is_licence_file=is_licence_file,
        match=_best_match(
            null_to_empty(), TemplateIndex(templates), min_similarity, keyword_pattern
        ),
    )
    fallback_licence = when(col("is_licence_file"), UNRECOGNISED)
    directory = regexp_replace("path", r"(^|/)[^/]*+\z", "")
    scanned = materialize(
        matched.select(
            col("row").dropFields("text").alias("row"),
            "is_licence_file",
            F.filter(split(directory, "/"), lambda name: ~name.isin("", ".")).alias(
                "folders"
            ),
            coalesce("match.licence", fallback_licence).alias("licence"),
            "match.similarity",
            col("path").alias("licence_path"),
        ).withColumn("directory", _directory_key(col("folders")))
    )
    joined = salted_join(
        scanned,
        _resolve_directory_licences(scanned),
        "directory",
        col("row").cast("string"),
        "left",
    )
    has_own_licence = col("licence").isNotNull()
    resolved = when(has_own_licence, struct(*_MATCH_COLUMNS)).otherwise(
        col("inherited")
    )
    origin = (
        when(has_own_licence, "own")
        .when(resolved.isNotNull(), "inherited")
        .otherwise("none")
    )
    return unpack_row(
        joined, **{name: resolved[name] for name in _MATCH_COLUMNS}, origin=origin
    )


def _count_terms(text: str) -> Counter[str]:
    words = re.findall(
        r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower().replace("licenc", "licens")
    )
    return Counter([*words, *map(" ".join, pairwise(words))])


def _best_match(
    text: Column, index: TemplateIndex, min_similarity: float, keyword_pattern: str
) -> Column:
    """Return the best template match among the paragraphs that contain a licence keyword.

    Scores each such paragraph, their concatenation, and each of their sentences with a keyword.
    """
    keyword_regex = re.compile(keyword_pattern, re.IGNORECASE)

    def extract_passages(paragraphs: tuple[str, ...]) -> set[str]:
        combined = "\n".join(paragraphs)
        return {
            combined,
            *paragraphs,
            *filter(keyword_regex.search, _SENTENCE_BREAK.split(combined)),
        }

    @arrow_udf("licence string, similarity double")
    def match_notices(notices: pa.Array) -> pa.Array:
        rows = list(map(tuple, notices.to_pylist()))
        best_matches = {
            row: index.best(extract_passages(row), min_similarity) for row in set(rows)
        }
        result_type = pa.struct({"licence": pa.string(), "similarity": pa.float64()})
        return pa.array(
            [best_matches[row] or (None, None) for row in rows], result_type
        )

    paragraphs = split(make_valid_utf8(text), _PARAGRAPH_BREAK)
    return match_notices(
        F.filter(
            paragraphs, lambda paragraph: paragraph.rlike(f"(?i){keyword_pattern}")
        )
    )


def _directory_key(path_segments: Column) -> Column:
    return fingerprint(array_join(path_segments, "/"))


def _resolve_directory_licences(scanned: DataFrame) -> DataFrame:
    """Return the nearest licence file's match for each ``directory``, resolving each only once."""
    priority_order = [
        col("licence") == ALL_RIGHTS_RESERVED,
        desc("similarity"),
        "licence_path",
        "licence",
    ]
    licence_files = first_per_group(
        scanned.filter("is_licence_file"), ["directory"], priority_order
    )
    declared_licences = licence_files.select(
        col("directory").alias("ancestor"), struct(*_MATCH_COLUMNS).alias("inherited")
    )
    ancestors = (
        scanned.select("directory", "folders")
        .filter(col("directory").isNotNull())
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("folders"))))
        .withColumn("ancestor", _directory_key(F.slice("folders", 1, "depth")))
    )
    ancestor_licences = salted_join(
        ancestors, declared_licences, "ancestor", "directory"
    )
    nearest = first_per_group(ancestor_licences, ["directory"], [desc("depth")])
    return nearest.select("directory", "inherited")
