import hashlib
import textwrap

from fundtide.llm import queries
from fundtide.llm.license_scan import scan_licenses
from fundtide.llm.license_texts import LICENSE_TEXTS
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matches_license_variants_but_not_altered_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    british_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bulleted_bsd = (
        bsd.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER\nOR")
    )
    apache_header = textwrap.indent(
        f"Copyright 2020 X\n{LICENSE_TEXTS['Apache-2.0']}", "# ", lambda line: True
    )
    # The copyright holders are fictitious.
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2019 Ann Other\n\n{mit}",
            "MIT",
            "MIT",
            "permissive",
        ),
        (british_mit.upper().replace("\n", "\r\n"), "MIT", "MIT", "permissive"),
        (
            mit.replace("above copyright", "above\ncopyright"),
            "MIT",
            "MIT",
            "permissive",
        ),
        (
            f"© Nobody\nAll rights reserved.\n{bulleted_bsd}",
            *["BSD-3-Clause"] * 2,
            "permissive",
        ),
        (f"{apache_header}\n\nimport os", None, "Apache-2.0", "permissive"),
        (mit.replace("free of charge", "for a fee"), None, "", None),
        ("It is not released under the MIT License.", None, "", None),
        (
            f"Released under the MIT licence\n{generate_text(1)}\nAll Rights Reserved",
            None,
            f"{ALL_RIGHTS_RESERVED},MIT",
            "proprietary",
        ),
    ]
    actual = scan_licenses(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert_rows_equal(
        actual.drop("text_sha256"), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_detects_builtin_licenses_regardless_of_line_wrapping(spark):
    rows = [
        (n, textwrap.fill(text, 37)) for n, text in enumerate(LICENSE_TEXTS.values())
    ]
    actual = scan_licenses(make_documents(spark, rows)).select(
        "doc_id", "whole_text_license"
    )
    assert_rows_equal(actual, enumerate(LICENSE_TEXTS))


def test_detects_spdx_tags_and_notices_in_source_files(spark):
    notices = {
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": "LGPL-2.1",
        "# SPDX-License-Identifier: GPL-3.0+": "GPL-3.0",
        "// Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "# This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "# SPDX-License-Identifier: MIT-only": "",
    }
    docs = make_documents(
        spark, [(n, f"{line}\nint x;") for n, line in enumerate(notices)]
    )
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "licenses"), enumerate(notices.values())
    )


def test_edge_case_documents_and_catalogue_with_shuffle_join(spark, many_partitions):
    entries = [
        ("B", "own", "one"),
        ("A", "own", "ONE!"),
        ("C", None, "..."),
        ("D", None, None),
    ]
    catalogue = table(spark, "license STRING, category STRING, text STRING", entries)
    actual = scan_licenses(make_documents(spark, EDGE_CASE_ROWS), catalogue)

    def hash_normalised_text(text):
        return hashlib.sha256(
            "".join(filter(str.isalnum, text.lower())).encode()
        ).hexdigest()

    expected = [
        (n, hash_normalised_text(text or ""), "A" if text == "One" else "")
        for n, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(actual.select("doc_id", "text_sha256", "licenses"), expected)


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_document_licenses_query_detects_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for line, license_id in notices.items()
                if line in text.split("\n")
            ),
        )
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    ]
    actual = queries.document_licenses(spark, data_dir)
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(actual.select("doc_id", "licenses"), expected)
