"""Test licence template matching and inheritance on synthetic source trees."""

import random
from collections import Counter
from pathlib import PurePosixPath

import pytest

from pulsegrid.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pulsegrid.llm.licences import UNRECOGNISED, TemplateIndex, scan_licences
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import values

FILES_SCHEMA = "path string, text string"
MIT = TEMPLATES["MIT"][1]
GPL = TEMPLATES["GPL-2.0"][1]


def test_sparse_cosine_matches_dense_and_templates_match_themselves():
    index = TemplateIndex(TEMPLATES)
    query = "Distributed under the terms of the GNU General Public Licence, version 2 or later."
    for name, templates in TEMPLATES.items():
        for template in templates:
            assert index.best([template], 0.6) == (name, 1)
            query_vec, template_vec = index.vector(query), index.vector(template)
            dense_cosine = sum(
                query_vec.get(t, 0) * template_vec.get(t, 0)
                for t in {*query_vec, *template_vec}
            )
            assert not dense_cosine or (
                name,
                pytest.approx(dense_cosine),
            ) in index.cosines(query)


def test_detects_licence_notices(frame):
    header = "\n".join(
        f" * {part}" for part in TEMPLATES["Apache-2.0"][1].split("the ")
    )
    cases = [
        (
            f"/* Copyright Made Up. All rights reserved.\n *\n{header}\n */\nint x;",
            "Apache-2.0",
        ),
        ("# SPDX-License-Identifier: LGPL-2.1\nimport os", "LGPL-2.1"),
        (
            f"{generate_text(50_000, 0)} Released under the MIT License. {generate_text(30, 1)}",
            "MIT",
        ),
        (f"{generate_text(80, 2)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Copyright 2020 Made Up. All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "She lost her driving licence under the sofa in the general public library.",
            None,
        ),
        ("", None),
        (None, None),
    ]
    files = frame(
        FILES_SCHEMA, [(f"{n}.txt", text) for n, (text, _) in enumerate(cases)]
    )
    assert values(scan_licences(files), "licence", by="path") == [
        name for _, name in cases
    ]


def test_inherits_licence_from_nearest_ancestor(frame):
    rng, names = random.Random(0), ["a", "ab", "é"]
    folders = [
        PurePosixPath(*rng.choices(names, k=rng.randint(1, 5))) for _ in range(150)
    ]
    licences = [("MIT", MIT), ("GPL-2.0", GPL), (UNRECOGNISED, "Ask us first.")]
    declared = {
        folder: rng.choice(licences)
        for folder in folders[:40]
        if folder.parts != ("a",)
    }
    rows = [(f"{folder}/COPYING", text) for folder, (_, text) in declared.items()]
    expected = [
        (f"{f}/COPYING", name, f"{f}/COPYING", "own")
        for f, (name, _) in declared.items()
    ]
    for folder in folders:
        nearest = next(
            (path for path in (folder, *folder.parents) if path in declared), None
        )
        inherited = (
            (declared[nearest][0], f"{nearest}/COPYING", "inherited")
            if nearest
            else None
        )
        rows.append((f"{folder}/license.py", "pass"))
        expected.append((rows[-1][0], *(inherited or (None, None, "none"))))
    actual = values(
        scan_licences(frame(FILES_SCHEMA, rows)),
        "path",
        "licence",
        "licence_path",
        "origin",
    )
    assert Counter(actual) == Counter(expected)
    assert {row[3] for row in actual} == {"own", "inherited", "none"}


def test_notice_precedence_tie_breaking_and_path_edge_cases(frame):
    rows = [
        ("LICENSE.md", MIT, "MIT"),
        ("./x//y.c", None, "MIT"),
        ("x/own.c", GPL, "GPL-2.0"),
        ("two/LICENSE-B", MIT, "MIT"),
        ("two/LICENSE-A", GPL, "GPL-2.0"),
        ("two/z.c", "", "GPL-2.0"),
        ("two/z.c", "", "GPL-2.0"),
        (None, "", None),
        (None, GPL, "GPL-2.0"),
    ]
    result = scan_licences(
        add_conflicting_columns(frame(f"{FILES_SCHEMA}, expected string", rows))
    )
    assert [row.licence == row.expected for row in result.collect()] == [True] * len(
        rows
    )
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMNS) - {
        "licence",
        "origin",
    }


def test_empty_table(frame):
    assert scan_licences(frame(FILES_SCHEMA, [])).isEmpty()
