import textwrap

import pytest

from tablework.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    TEXTS,
    read_bundled_texts,
)
from tablework.llm.licences import (
    UNKNOWN_TERMS,
    builtin_catalogue,
    read_catalogue,
    scan_licences,
)
from tablework.llm.queries import licence_report
from tests.llm.corpora import edge_case_documents, generate_text, read_stored_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


@pytest.fixture
def scan(spark, documents):
    return (
        lambda texts: scan_licences(documents(texts), builtin_catalogue(spark))
        .orderBy("doc_id")
        .collect()
    )


def test_full_text_match_ignores_case_layout_copyright_holder_and_spelling(scan):
    # The copyright holders are fictional.
    commented = textwrap.indent(
        textwrap.fill(TEXTS["MIT"].replace("sublicense", "sub-licence"), 33), " * "
    )
    bulleted = (
        TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "iii.")
    )
    texts = [
        f"MIT License\r\n\r\nCopyright (c) 2031 Ada Example\r\n{commented}",
        "© 1999 Example Ltd. All rights reserved.\n"
        + bulleted.replace("copyright holder", "copyright owner").upper(),
        "Copyright <year> <owner>\nAll rights reserved.\n"
        + TEXTS["BSD-2-Clause"].replace(" and ", " & "),
    ]
    actual = [
        [match.licence for match in row.matches if match.unit == "text"]
        for row in scan(texts)
    ]
    assert actual == [["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"]]
    assert [row.terms for row in scan(texts)] == ["permissive"] * 3


def test_modified_or_merely_mentioned_licences_do_not_match(scan):
    texts = [
        TEXTS["MIT"].replace("free of charge", "for a fee"),
        TEXTS["MIT"] + "It shall be used for good, not evil.",
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert [(row.licences, row.terms) for row in scan(texts)] == [([], None)] * 4


def test_detects_notices_at_any_position_and_reports_strictest_terms(
    scan, either_scale
):
    [row] = scan(
        [
            f"{generate_text(1, 30_000)}\n{TEXTS['GPL-2.0']}\nmore\n# LICENCED UNDER CC-BY-NC 4.0"
        ]
    )
    assert row.matches == [("CC-BY-NC-4.0", "line", 8), ("GPL-2.0", "paragraph", 2)]
    assert (row.licences, row.terms) == (["CC-BY-NC-4.0", "GPL-2.0"], "non-commercial")


def test_detects_standalone_and_embedded_long_licences(scan):
    texts = read_bundled_texts()
    assert {"Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Zlib"} <= set(texts)
    rows = scan(
        [
            *texts.values(),
            *(
                f"{generate_text(1, 50)}\n\n{text}\n\n{generate_text(2, 50)}"
                for text in texts.values()
            ),
        ]
    )
    assert [row.licences for row in rows] == [[licence] for licence in texts] * 2
    assert all(
        (licence, "paragraphs", 2) in row.matches
        for licence, row in zip(texts, rows[len(texts) :])
    )


def test_detects_headers_and_multi_paragraph_licences_before_code(scan, either_scale):
    # The copyright holder is fictional.
    bsd = "Copyright 2031 Ada Example\nAll rights reserved.\n" + TEXTS["BSD-3-Clause"]
    headers = [
        TEXTS["MIT"].replace(":\n", ":\n\n").replace(".\n", ".\n\n"),
        bsd,
        bsd.replace("are permitted", "are forbidden"),
        f"{bsd}\nThe pictures:\n\nAll rights reserved.",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
        "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
        "General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or "
        "(at your option) any later version.",
    ]
    rows = scan(
        [textwrap.indent(header, "# ") + "\n\nimport os\n" for header in headers]
    )
    expected = [
        ["MIT"],
        ["BSD-3-Clause"],
        [ALL_RIGHTS_RESERVED],
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ["MPL-2.0"],
        ["LGPL-2.1"],
    ]
    assert [row.licences for row in rows] == expected


def test_supports_custom_catalogue(spark, documents, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text(generate_text(1, 500))
    row = scan_licences(
        documents([generate_text(1, 500).title()]), read_catalogue(spark, str(tmp_path))
    ).first()
    assert (row.licences, row.terms) == (["Example-1.0"], UNKNOWN_TERMS)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    rows = scan_licences(odd_docs, builtin_catalogue(spark)).collect()
    assert len(rows) == len({row[:2] for row in edge_case_documents()})
    assert all(len(row.canonical_sha256) == 64 and row.licences == [] for row in rows)
    assert scan_licences(no_docs, builtin_catalogue(spark)).collect() == []


def test_query_reports_exactly_the_declared_licences(spark, data_dir):
    def get_declared_licences(text):
        return (
            " AND ".join(
                sorted({NOTICES[line] for line in text.splitlines() if line in NOTICES})
            )
            or None
        )

    actual = {
        row.doc_id: row.licences for row in licence_report(spark, data_dir).collect()
    }
    assert actual == {
        row["doc_id"]: get_declared_licences(row["text"])
        for row in read_stored_rows(data_dir)
    } and any(actual.values())
