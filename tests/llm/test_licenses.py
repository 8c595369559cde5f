"""Tests for licence detection on modified licence texts. All copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from popatlas.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS, LICENSE_HEADERS
from popatlas.llm.licenses import (
    compute_license_digests,
    read_license_folder,
    scan_licenses,
)
from popatlas.llm.queries import document_licenses
from popatlas.runtime import create_local_table
from tests.compare import rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns

TEXTS = dict(LICENSE_TEXTS + LICENSE_HEADERS)
# Debian-based distributions install the published texts of long licences here.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}

requires_system_licenses = pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system has no licence texts"
)


def strip_license_appendix(text: str) -> str:
    return "".join(text.partition(END_OF_TERMS)[:2])


@pytest.mark.scenario
def test_detected_notices_match_reference(spark, given):
    def normalise_line(line: str) -> str:
        return "".join(filter(str.isalnum, line.lower().replace("&", "and")))

    expected = {}
    for row in table(given, "documents"):
        lines = set(map(normalise_line, (row["text"] or "").split("\n")))
        expected[row["doc_id"]] = [
            license_id
            for notice, license_id in NOTICES.items()
            if normalise_line(notice) in lines
        ]
    assert any(expected.values())
    assert {
        row["doc_id"]: row["notices"] for row in rows(document_licenses(spark, given))
    } == expected


@pytest.mark.scenario
def test_ignores_only_non_substantive_differences(spark):
    mit = TEXTS["MIT"]
    bsd = TEXTS["BSD-3-Clause"].replace("T HOLDER OR", "T\nOWNER OR")
    british_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and this", " & this")
    )
    cases = [
        (
            "MIT",
            f"MIT Licence\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{british_mit}",
        ),
        (
            "MIT",
            textwrap.indent(f"© Example Ltd\n{textwrap.fill(mit.upper(), 10)}", " * "),
        ),
        ("BSD-3-Clause", f"Copyright 2030 Example\nAll rights reserved.\n\n{bsd}"),
        ("Apache-2.0", TEXTS["Apache-2.0"].replace("http:", "https:")),
        (None, mit.replace("free of charge", "for a fee")),
        (None, mit + "\nThe Software shall not be sold."),
        (None, mit[:-20]),
    ]
    actual = rows(
        scan_licenses(
            documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
        ).sort("doc_id")
    )
    assert [row["license"] for row in actual] == [license_id for license_id, _ in cases]


@pytest.mark.scenario
def test_allows_copyright_holder_names_in_clauses(spark):
    def render_bsd_license(holder: str) -> str:
        placeholder_pattern = "the copyright holder|THE COPYRIGHT HOLDERS AND CONTRIBUTORS|THE COPYRIGHT HOLDER OR CONTRIBUTORS"
        return re.sub(placeholder_pattern, holder, TEXTS["BSD-3-Clause"])

    cases = [
        ("BSD-3-Clause", render_bsd_license("Example & Söhne, Inc.")),
        ("BSD-3-Clause", "\n".join(render_bsd_license("the Example Project").split())),
        (
            "MIT",
            TEXTS["MIT"].replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ADA EXAMPLE"),
        ),
        (
            None,
            render_bsd_license("Example Ltd").replace("without specific", "without"),
        ),
        (None, render_bsd_license(prose(1, 40))),
    ]
    actual = rows(
        scan_licenses(
            documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
        ).sort("doc_id")
    )
    assert [row["license"] for row in actual] == [license_id for license_id, _ in cases]


@requires_system_licenses
def test_stored_digests_match_published_texts(spark):
    texts = [file.read_text() for file in SYSTEM_LICENSES_DIR.iterdir()]
    texts += [
        truncated
        for text in texts
        for truncated in (strip_license_appendix(text), text.partition(END_OF_TERMS)[0])
    ]
    catalogue_df = create_local_table(
        spark, [("", text) for text in set(texts)], "license string, text string"
    )
    assert {digest for _, digest in LICENSE_DIGESTS} <= {
        row["digest"] for row in rows(compute_license_digests(catalogue_df))
    }


@requires_system_licenses
def test_identifies_long_licenses_by_digest(spark):
    license_ids_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for filename, license_id in license_ids_by_file.items():
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        filled_in = text.replace("[yyyy] [name of copyright owner]", "2031 Ada Example")
        commented = textwrap.indent(text.replace("icense", "icence"), "# ").replace(
            "\n", "\r\n"
        )
        cases += [
            (license_id, variant)
            for variant in (text, filled_in, strip_license_appendix(text), commented)
        ]
        cases.append((None, text.replace(" not ", " ", 1)))
    actual = rows(
        scan_licenses(
            documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
        ).sort("doc_id")
    )
    assert [row["license"] for row in actual] == [license_id for license_id, _ in cases]


@pytest.mark.scenario
def test_accepts_digest_catalogue_built_from_folder(spark, tmp_path):
    files = {
        "Own-1.0+.txt": "Use it\n\nanywhere.",
        "Own 2.txt": "Use it here.",
        "index.html": "Licences",
    }
    for filename, text in files.items():
        (tmp_path / filename).write_text(text)
    catalogue_df = compute_license_digests(read_license_folder(spark, str(tmp_path)))
    actual = rows(
        scan_licenses(documents(spark, enumerate(files.values())), catalogue_df).sort(
            "doc_id"
        )
    )
    assert [row["license"] for row in actual] == ["Own-1.0+", "Own 2", None]


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    long_text = (
        f"{prose(1, 200_000)}\n\n{TEXTS['MPL-2.0']}\n\n// SPDX-License-Identifier: MIT"
    )
    docs = [
        (1, None),
        (2, "..."),
        (3, long_text),
        (None, "Released under the MIT licence"),
    ] + [(4, "Not MIT.")] * 2
    actual = rows(
        scan_licenses(
            with_conflicting_columns(
                documents(spark, docs), "license", "digest", "plain"
            )
        ).sort("doc_id")
    )
    assert [(row["license"], row["notices"]) for row in actual] == [
        ("MIT", ["MIT"]),
        (None, []),
        (None, []),
        (None, ["MIT", "MPL-2.0"]),
        (None, []),
    ]


@pytest.mark.scenario
def test_handles_custom_catalogue_and_empty_table(spark):
    catalogue_df = create_local_table(
        spark,
        [("Own", "Use it ÜBERALL."), ("Blank", None)],
        "license string, text string",
    )
    actual = rows(
        scan_licenses(
            documents(spark, [(1, "use it, überall!"), (2, "")]), catalogue_df
        ).sort("doc_id")
    )
    assert [row["license"] for row in actual] == ["Own", None]
    assert rows(scan_licenses(documents(spark, []), catalogue_df)) == []
