import hashlib
import textwrap
from pathlib import Path

import pytest

from sievefold.llm import queries
from sievefold.llm.license_texts import FULL_TEXTS, LONG_TEXT_DIGESTS, RIGHTS_RESERVED
from sievefold.llm.licenses import read_catalogue, scan_licenses
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    assert_same_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_license_matching_ignores_cosmetic_but_not_substantive_changes(spark):
    # The copyright holders are fictional.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    rewrapped = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence").replace('"', "”"), 50),
        " * ",
    )
    reworded = (
        bsd.replace("HOLDERS AND", "OWNERS &").replace("1.", "*").replace("2.", "(b)")
    )
    cases = [
        (
            f"The MIT License\r\n\r\n * Copyright (c) 2031 Nobody Ltd\r\n{rewrapped}",
            "MIT",
            ["MIT"],
        ),
        (f"© 1999 Ka Lo\nCopyright 2001-2004, Mi Ne\n{mit.upper()}", "MIT", ["MIT"]),
        (
            f"(c) 2030 Su Ta. All rights reserved.\n{reworded}",
            "BSD-3-Clause",
            ["BSD-3-Clause", RIGHTS_RESERVED],
        ),
        (
            FULL_TEXTS["Apache-2.0"].replace("http:", "https:"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (mit.replace("without restriction", "with restriction"), None, []),
        (f"{mit}\nNot for sale.", None, []),
        (
            f"{generate_text(9, 1)}\n// SPDX-License-Identifier: ISC\nlicenced under GPLv2",
            None,
            ["GPL-2.0", "ISC"],
        ),
        ("This is not released under the MIT License.", None, []),
    ]
    scanned_df = scan_licenses(
        table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert_same_rows(
        scanned_df.drop("digest"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_detects_notices_in_sample_documents_without_python_udfs(spark, medium_tables):
    def normalize(line: str) -> str:
        return "".join(filter(str.isalnum, line.lower().replace("&", "and")))

    license_by_notice = {normalize(notice): name for notice, name in NOTICES.items()}
    rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    expected = [
        (
            i,
            sorted(
                {license_by_notice.get(normalize(line)) for line in text.split("\n")}
                - {None}
            ),
        )
        for i, text in rows
    ]
    scanned_df = queries.license_scan(spark, medium_tables)
    assert not any(
        node in get_query_plan(scanned_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert any(names for _, names in expected)
    assert_same_rows(scanned_df.select("doc_id", "licenses"), expected)


def test_handles_edge_case_rows_with_file_catalogue(spark, tmp_path):
    for name, text in {
        "Own-1.0.txt": generate_text(80, 7),
        "Alias": generate_text(80, 7) + "!",
        "Blank": "--",
    }.items():
        (tmp_path / name).write_text(text)
    null_entries_df = table(
        spark, [(None, "One"), ("Textless", None)], "license string, text string"
    ).select("license", "text")
    scanned_df = scan_licenses(
        table(spark, make_edge_case_rows()),
        read_catalogue(spark, str(tmp_path)).union(null_entries_df),
    )
    expected_by_text = {generate_text(80, 7): ("Alias", ["Alias", "Own-1.0"])}
    assert_same_rows(
        scanned_df.drop("digest"),
        [
            (i, *expected_by_text.get(text, (None, [])))
            for i, text in make_edge_case_rows()
        ],
    )
    digests = [hashlib.sha256(text).hexdigest() for text in (b"", b"", b"", b"one")]
    assert_same_rows(
        scanned_df.where("doc_id BETWEEN 1 AND 4").select("doc_id", "digest"),
        enumerate(digests, 1),
    )
    assert scan_licenses(table(spark, [])).collect() == []


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence files"
)
def test_detects_long_licenses_when_rewrapped_or_missing_appendix(spark):
    def rewrap(text: str) -> str:
        lines = (
            line if "Copyright" in line else textwrap.fill(line, 45)
            for line in text.split("\n")
        )
        return (
            textwrap.indent("\n".join(lines), "// ").replace("icense", "icence").upper()
        )

    cases = []
    for name in LONG_TEXT_DIGESTS:
        candidate_paths = (
            SYSTEM_LICENSES / file
            for file in (name, name.removesuffix(".0"), name.partition("-")[0])
        )
        text = next(filter(Path.exists, candidate_paths)).read_text()
        terms = "".join(text.partition(END_OF_TERMS)[:2])
        # The copyright holder is fictional.
        cases += [
            (name, text),
            (name, f"Copyright 2031 Nobody Ltd\n{terms}"),
            (name, rewrap(text)),
        ]
        cases.append((None, text.replace(" not ", " ", 1)))
    scanned_df = scan_licenses(
        table(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert_same_rows(
        scanned_df.select("doc_id", "text_license"),
        [(doc_id, name) for doc_id, (name, _) in enumerate(cases)],
    )


def test_ignores_list_number_placement_but_distinguishes_versions(spark):
    one_line = " ".join(FULL_TEXTS["BSD-3-Clause"].split())
    notice = "Licensed under the GNU General Public License, version {}. "
    texts = [
        one_line,
        one_line.replace(". ", ".\n"),
        notice.format(2),
        notice.format(3),
        notice.format(4),
    ]
    scanned_df = scan_licenses(table(spark, enumerate(texts))).select(
        "doc_id", "text_license"
    )
    assert_same_rows(
        scanned_df,
        enumerate(["BSD-3-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", None]),
    )
