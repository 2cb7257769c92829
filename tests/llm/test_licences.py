import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from skyledger.llm import queries
from skyledger.llm.known_licences import ALL_RIGHTS_RESERVED, read_licence_folder
from skyledger.llm.licences import scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

# Location of the standard licence texts on Debian-based systems.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def read_licence_text(licence):
    return files("skyledger.llm").joinpath(f"licence_texts/{licence}.txt").read_text()


def test_scans_full_text_for_notices(spark, tmp_path, test_data):
    long_text = "\n".join([generate_text(100_000, 0), *NOTICES])
    rows = (
        read_sample_rows(test_data, scale="sf0.01")
        + assign_ids([*EDGE_CASE_TEXTS, long_text]) * 2
    )
    rows.append((None, "Words.\nAll rights reserved."))
    expected = [
        (
            row[0],
            ",".join(sorted({*map(NOTICES.get, (row[1] or "").split("\n"))} - {None})),
        )
        for row in rows
    ]
    result = queries.licence_scan(spark, write_data_folder(tmp_path, rows))
    assert collect_sorted_rows(result, "doc_id", "licences") == sort_rows(expected)


def test_matches_licence_variants_but_not_modified_terms(spark):
    # The copyright holders are fictional.
    mit = read_licence_text("MIT")
    bsd = read_licence_text("BSD-3-Clause")
    rewrapped = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace('"', "”"), 25
    )
    commented = textwrap.indent(f"© Nobody\n{mit.upper()}", " * ").replace("\n", "\r\n")
    bulleted = bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2031 A. Nobody, Inc.\n\n{rewrapped}",
            "MIT",
            "document",
        ),
        (commented, "MIT", "document"),
        (
            f"Copyright 2031 Nobody\nAll rights reserved.\n\n{bulleted}",
            "BSD-3-Clause",
            "document",
        ),
        (
            read_licence_text("BSD-2-Clause").replace("HOLDER OR", "OWNER OR"),
            "BSD-2-Clause",
            "document",
        ),
        (
            f"Intro\n\n{read_licence_text('MPL-2.0').replace('https', 'http')}\ncode()",
            "MPL-2.0",
            "paragraph",
        ),
        ("Title\nCopyright 2031 Nobody. Released under the MIT licence", "MIT", "line"),
        ("// SPDX-License-Identifier: AGPL-3.0\ncode()", "AGPL-3.0", "line"),
    ]
    negative_cases = [
        mit.replace("free of charge", "for a fee"),
        "Not released under the MIT License.",
    ]
    result = scan_licences(
        make_df(spark, assign_ids([case[0] for case in cases] + negative_cases))
    )
    expected = [[case[1:]] for case in cases] + [[], []]
    assert collect_sorted_rows(result, "doc_id", "findings") == assign_ids(expected)


def test_line_breaks_do_not_change_a_digest(spark):
    # A fictional licence.
    text = (
        "You may (1) use it and (2) share it, if the copyright owner agrees under section 7. "
        "Keep (a) this text, or (b) a link to it, as in sections 10 and 11. Program means it."
    )
    known_licences = spark.createDataFrame(
        [("Own", text)], "licence string, text string"
    )
    wrapped = [textwrap.fill(text, width) for width in range(12, 120)]
    modified = [variant.replace("7.", "8.") for variant in wrapped]
    result = scan_licences(
        make_df(spark, assign_ids(wrapped + modified)), known_licences
    )
    expected = [["Own"]] * len(wrapped) + [[]] * len(modified)
    assert collect_sorted_rows(result, "doc_id", "licences") == assign_ids(expected)


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="This system has no licence texts."
)
def test_identifies_long_licences_by_digest(spark):
    spdx_ids = {"GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"}
    cases = []
    for filename in (
        *spdx_ids,
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "LGPL-2.1",
        "MPL-2.0",
    ):
        text, expected = (SYSTEM_LICENCES / filename).read_text("utf-8"), [
            spdx_ids.get(filename, filename)
        ]
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("icense", "icence"), "# ").replace(
            "\n", "\r\n"
        )
        cases += [(text, expected), (terms, expected), (commented, expected)]
        cases.append((text.replace(" any ", " no ", 1), []))
    result = scan_licences(make_df(spark, assign_ids(text for text, _ in cases)))
    document_matches = result.selectExpr(
        "doc_id", "filter(findings, one -> one.scope = 'document').licence"
    )
    assert collect_sorted_rows(document_matches) == assign_ids(
        expected for _, expected in cases
    )


def test_supports_custom_licence_texts(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Use it well.",
        "Twin": "use it, well",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_df(spark, [(1, "USE IT\nWELL"), (2, "")])
    result = scan_licences(docs, read_licence_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(result, "doc_id", "licences") == [
        (1, ["Own-1.0", "Twin"]),
        (2, []),
    ]
