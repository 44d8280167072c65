import textwrap
from pathlib import Path

import pytest

from offerlens.llm import jobs, license_texts
from offerlens.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matching_ignores_formatting_spelling_and_copyright_but_not_wording(spark):
    # The copyright holders are made up for the test.
    commented_apache = textwrap.indent(
        textwrap.fill(license_texts.APACHE_HEADER.replace("http:", "https:"), 50), " * "
    )
    bulleted_bsd = (
        license_texts.THREE_CLAUSE_BSD.replace("1. ", "  * ")
        .replace("2. ", "(b) ")
        .replace("3. ", "- ")
    )
    british_mit = license_texts.MIT.replace("sublicense", "sub-licence").replace(
        "software and", "software &"
    )
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{license_texts.MIT}\n",
            "MIT",
            ["MIT"],
        ),
        (british_mit.upper().replace("\n", "\r\n").replace('"', "“"), "MIT", ["MIT"]),
        (
            f"/*\n * © Example Ltd\n * Copyright [yyyy] [owner]\n{commented_apache}\n */",
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (
            "Copyright 1999, Example\nAll rights reserved.\n"
            + bulleted_bsd.replace("HOLDER OR", "\nOWNER OR"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (license_texts.TWO_CLAUSE_BSD, "BSD-2-Clause", ["BSD-2-Clause"]),
        (
            license_texts.MIT.replace("without restriction", "with restriction"),
            None,
            [],
        ),
        (f"{license_texts.MIT}\nIt shall be used for good only.", None, []),
        (
            f"{generate_text(1, 30)}\nReleased under the MIT licence\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MIT"],
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        ("It is not released under the MIT License.", None, []),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert sort_rows(
        result_df.select("doc_id", "text_license", "licenses").collect()
    ) == sort_rows(expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_identifies_long_licenses_from_full_text(spark):
    filenames = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    filenames |= {f"{name}.0": name for name in ("GPL-2", "GPL-3", "LGPL-3")}
    full_texts = {
        license_id: (SYSTEM_LICENSES / name).read_text()
        for license_id, name in filenames.items()
    }
    cases = [
        *full_texts.items(),
        ("Apache-2.0", full_texts["Apache-2.0"].partition("APPENDIX")[0].upper()),
        (None, full_texts["Apache-2.0"].replace("irrevocable", "revocable")),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in cases))
    ).orderBy("doc_id")
    assert [row.text_license for row in result_df.collect()] == [
        license_id for license_id, _ in cases
    ]


def test_job_accepts_custom_catalogue_table(spark, tmp_path):
    # This licence is made up for the test.
    table(
        spark, "license_id string, text string", [("Own", "Use it freely.")]
    ).write.parquet(f"{tmp_path}/own.parquet")
    make_documents_df(
        spark, [(1, "USE IT, FREELY"), (2, license_texts.MIT)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.license_scan(spark, str(tmp_path), catalogue_table="own")
    assert sort_rows(result_df.select("doc_id", "text_license").collect()) == [
        (1, "Own"),
        (2, None),
    ]


def test_edge_case_documents_have_no_license(spark):
    result_df = scan_licenses(
        make_documents_df(spark, make_edge_case_documents())
    ).select("doc_id", "text_license", "licenses")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, None, []) for doc_id, _ in set(make_edge_case_documents())
    )
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_supports_custom_catalogue_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("offerlens.llm.licenses.MAX_BROADCAST_DIGESTS", 0)
    entries = [
        ("B", "Use it freely."),
        ("A", "use it\nfreely"),
        ("Blank", "..."),
        ("Null", None),
        (None, "other"),
    ]
    docs_df = make_documents_df(spark, [(1, "USE IT, FREELY"), (2, ""), (3, "other")])
    result_df = scan_licenses(
        docs_df, table(spark, "license_id string, text string", entries)
    )
    assert sort_rows(result_df.select("doc_id", "text_license").collect()) == [
        (1, "A"),
        (2, None),
        (3, None),
    ]


def test_job_detects_all_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row.doc_id,
            [
                license_id
                for notice, license_id in notices.items()
                if notice in (row.text or "").split("\n")
            ],
        )
        for row in jobs.corpus_table(spark, sample_dir).collect()
    ]
    result_df = jobs.license_scan(spark, sample_dir)
    assert sort_rows(result_df.select("doc_id", "licenses").collect()) == sort_rows(
        expected
    )
    assert any(license_ids for _, license_ids in expected)
    assert "BroadcastHashJoin" in get_physical_plan(result_df)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
