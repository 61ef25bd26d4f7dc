"""Tests for license detection, template cosine similarity and license inheritance. All files are synthetic."""

import math
import textwrap
from collections import Counter

import pytest

from featuretide.llm.license_templates import PASSAGES, PROPRIETARY
from featuretide.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

GPL_HEADER = """
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
]
BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def create_files_df(spark, rows):
    return create_df(
        spark,
        "doc_id bigint, path string, text string",
        [(n, *row) for n, row in enumerate(rows)],
    )


def test_detects_license_notices_anywhere_in_text(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the GNU Lesser General Public Licence version 3": "LGPL-3.0",
        GPL_HEADER: "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "All rights reserved.": PROPRIETARY,
        "All rights reserved.\n\nReleased under the ISC license": "ISC",
        "She lost her driving license in the park last week.": None,
    }
    texts = [
        f"{generate_text(n, 100_000 if n == 0 else 50)}\n{notice}\n{generate_text(1)}"
        for n, notice in enumerate(notices)
    ]
    licenses_df = scan_licenses(
        create_files_df(
            spark, [("notes.txt", text) for text in [*texts, *EDGE_CASE_TEXTS]]
        )
    )
    assert [row["license"] for row in collect_sorted_by_id(licenses_df)] == [
        *notices.values(),
        *[None] * len(EDGE_CASE_TEXTS),
    ]
    assert not any(
        node in get_physical_plan(licenses_df)
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )


def test_detects_line_wrapped_headers_in_source_files(spark):
    def format_header(paragraphs, width, prefix, separator):
        wrapped = (
            textwrap.wrap(" ".join(paragraph.split()), width)
            for paragraph in paragraphs
        )
        return separator.join(
            "\n".join(prefix + line for line in paragraph) for paragraph in wrapped
        )

    # The copyright holder is fictional.
    copyright_lines = ["Copyright (c) 2020 Example Widgets", "All rights reserved."]
    headers = {
        "BSD-2-Clause": [*BSD_CLAUSES[:3], BSD_DISCLAIMER],
        "BSD-3-Clause": [*BSD_CLAUSES, BSD_DISCLAIMER],
        **{
            name: [PASSAGES[name]]
            for name in ("MIT", "ISC", "MPL-2.0", "GPL-3.0", "LGPL-3.0")
        },
    }
    layouts = [
        (78, "# ", "\n#\n"),
        (72, " * ", "\r\n *\r\n"),
        (60, "// ", "\n"),
        (80, "", "\n\n"),
        (80, "", "\n"),
    ]
    sources = [
        (
            name,
            separator.join(
                [
                    generate_text(1, 500),
                    format_header([*copyright_lines, *header], *layout),
                    generate_text(2, 500),
                ]
            ),
        )
        for name, header in headers.items()
        for layout in layouts
        for separator in ("\n\n", "\n")
    ]
    files = [
        ("LICENSE", PASSAGES["Apache-2.0"]),
        *(("src/a.c", text) for _, text in sources),
    ]
    _, *source_rows = collect_sorted_by_id(scan_licenses(create_files_df(spark, files)))
    assert [(row["license"], row["origin"]) for row in source_rows] == [
        (name, "own") for name, _ in sources
    ]


def test_header_includes_lines_before_keyword_and_spans_paragraphs(spark):
    header = "# Anyone may have\n# this under a license\n#\n# and needs no\n# permission to\n# pass it on."
    [row] = collect_sorted_by_id(
        scan_licenses(
            create_files_df(
                spark, [("a.py", f"{generate_text(1)}\n\n{header}\n\npass")]
            ),
            [("A", header)],
        )
    )
    assert (row["license"], row["similarity"]) == ("A", 1)


@pytest.mark.usefixtures("no_broadcasts")
def test_file_inherits_from_nearest_ancestor_license_file(spark):
    cases = [
        ("p/LICENSE", PASSAGES["MIT"], ("MIT", "own", "p/LICENSE")),
        ("p/src/deep/a.py", "pass", ("MIT", "inherited", "p/LICENSE")),
        ("p/src/b.py", GPL_HEADER, ("GPL-2.0", "own", "p/src/b.py")),
        ("p/src/LICENSE.md", "To be decided.", ("MIT", "inherited", "p/LICENSE")),
        (
            "p/lib/COPYING.txt",
            PASSAGES["BSD-3-Clause"],
            ("BSD-3-Clause", "own", "p/lib/COPYING.txt"),
        ),
        (
            "p/lib/licence",
            PASSAGES["BSD-3-Clause"],
            ("BSD-3-Clause", "own", "p/lib/licence"),
        ),
        ("p/lib/x/c.py", None, ("BSD-3-Clause", "inherited", "p/lib/COPYING.txt")),
        ("p/library/d.py", "", ("MIT", "inherited", "p/LICENSE")),
        ("q/e.py", "pass", (None, None, None)),
        ("top.py", "pass", (None, None, None)),
        (None, "pass", (None, None, None)),
        (None, GPL_HEADER, ("GPL-2.0", "own", None)),
    ]
    files_df = with_conflicting_columns(
        create_files_df(spark, [case[:2] for case in cases])
    )
    rows = collect_sorted_by_id(scan_licenses(files_df.union(files_df)))
    actual = [(row["license"], row["origin"], row["license_path"]) for row in rows]
    assert actual[::2] == actual[1::2] == [case[2] for case in cases]


def test_similarity_matches_tf_idf_cosine(spark):
    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        idf = {
            term: 1
            + math.log(
                3
                / (1 + sum(term in count_terms(template) for _, template in templates))
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [("A", "the red license is red"), ("B", "the blue license")]
    text = "my red red license"
    files_df = create_files_df(spark, [("LICENSE", text), ("/a/b", "")])
    license_row, inherited_row = collect_sorted_by_id(
        scan_licenses(files_df, templates, min_similarity=0)
    )
    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    assert license_row["license"] == inherited_row["license"] == "A"
    assert license_row["similarity"] == pytest.approx(cosine, abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).count() == 0
