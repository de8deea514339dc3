"""Example-based tests for license detection. The copyright holders are fictional."""

import random
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_document_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.llm.license_texts import (
    FULL_TEXTS,
    HEADERS,
    LONG_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED,
)
from thawline.llm.licenses import built_in_catalogue, find_licenses, read_catalogue
from thawline.llm.queries import license_report

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def rewrap_text(text, width, prefix=""):
    paragraphs = (textwrap.fill(paragraph, width) for paragraph in text.split("\n\n"))
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


def test_ignores_only_differences_allowed_by_matching_guidelines(table):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 Ada Example\n\n{mit}\n",
            "MIT",
            "document",
        ),
        (
            mit_variant.upper().replace('"', "”").replace("\n", "\r\n"),
            "MIT",
            "document",
        ),
        *(
            (rewrap_text(mit, width, " * "), "MIT", "document")
            for width in range(30, 80)
        ),
        (
            f"© Example Ltd\nAll rights reserved.\n\n{bsd.replace('2. ', ' - ')}",
            "BSD-3-Clause",
            "document",
        ),
        (
            f"# Copyright 2021 Bo\n#\n{rewrap_text(HEADERS['Apache-2.0'], 70, '# ')}\n#\nx = 1",
            "Apache-2.0",
            "paragraph",
        ),
        (
            f"{generate_text(0, 100_000)}\nReleased under the MIT Licence!",
            "MIT",
            "line",
        ),
        (
            "x\nThis work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0-only",
            "line",
        ),
        ("Licensed under CC BY-NC 4.0.\nAll rights reserved.", "CC-BY-NC-4.0", "line"),
        ("// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0", "line"),
        ("All rights reserved.\n", ALL_RIGHTS_RESERVED, "document"),
        (mit.replace("without restriction", "with restriction"), None, None),
        (mit + " The Software shall be used for good.", None, None),
        ("It was never released under the MIT License.", None, None),
        *(
            (text, None, None)
            for text in (None, "", "***\n", "Copyright 2020 Ada Example")
        ),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[0]), (None, cases[-1])]
    result_df = find_licenses(
        with_conflicting_columns(
            table(DOCS_SCHEMA, [(doc_id, case[0]) for doc_id, case in rows])
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "license", "scope"),
        [(doc_id, *case[1:]) for doc_id, case in rows],
    )


def test_strips_copyright_notice_and_preserves_rest_of_line(table):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_with_holder = bsd.replace(
        "the copyright holder nor", "Example Ltd. nor"
    ).replace("THE COPYRIGHT HOLDER OR", "EXAMPLE OR")
    notices = [
        "Copyright (c) 2020 Ada Example",
        "MIT License Copyright 2020 Ada.",
        "© 2019-2021, J. R. Example et al.",
    ]
    notices += [
        "Copyright (c) 2020. Example, Inc. <https://example.org/> All rights reserved.",
        "© 1 Ada. © 2 Bo May",
    ]
    cases = [
        *(
            (f"{notice} {' '.join(mit.split())}", "MIT", "document")
            for notice in notices
        ),
        *((f"{notice}\r\n{mit}", "MIT", "document") for notice in notices),
        ("Copyright 2020 Ada. Licensed under the MIT License.", "MIT", "document"),
        (
            "x = 1\n/* Copyright 2020 Example Inc. Released under the ISC License */",
            "ISC",
            "line",
        ),
        (
            "x = 1\n# Copyright 2020 Ada, all rights reserved",
            ALL_RIGHTS_RESERVED,
            "line",
        ),
        (f"Copyright 2020 Ada. Commercial use is forbidden.\n{mit}", None, None),
        (f"Copyright 2020 Ada, not for resale\n\n{mit}", None, None),
        (bsd_with_holder, "BSD-3-Clause", "document"),
        (bsd_with_holder.replace("written ", ""), None, None),
        ("Copyright 2020 " + "Ada " * 200_000, None, None),
    ]
    result_df = find_licenses(
        table(DOCS_SCHEMA, enumerate(text for text, _, _ in cases))
    )
    assert collect_sorted_rows(result_df, "doc_id", "license", "scope") == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_query_matches_brute_force_over_documents_paragraphs_and_lines(spark, tmp_path):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    rng = random.Random(0)
    catalogue_rows = [
        row
        for row in collect_sorted_rows(built_in_catalogue(spark))
        if "\n1." not in row[1] and row[0] != ALL_RIGHTS_RESERVED
    ]
    normalized_licenses, parts = [
        (name, normalize(text)) for name, text in catalogue_rows
    ], [text for _, text in rng.sample(catalogue_rows, 10)]
    parts += [
        FULL_TEXTS["MIT"],
        FULL_TEXTS["ISC"].upper(),
        *HEADERS.values(),
        generate_text(0, 30),
    ]
    texts = [
        rng.choice([" ", "\n", "\n\n"]).join(rng.choices(parts, k=rng.randint(1, 3)))
        for _ in range(400)
    ]
    segments_per_doc = (
        {*map(normalize, [text, *text.split("\n\n"), *text.split("\n")])}
        for text in texts
    )
    expected = [
        sorted(
            {
                name
                for name, license_text in normalized_licenses
                if license_text in segments
            }
        )
        for segments in segments_per_doc
    ]
    result_df = license_report(
        spark, write_document_rows(tmp_path, list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(expected)
    )


def test_each_catalogue_entry_matches_only_its_own_license(spark):
    docs = built_in_catalogue(spark).withColumnRenamed("license", "doc_id")
    assert all(
        actual == [expected]
        for expected, actual in collect_sorted_rows(
            find_licenses(docs), "doc_id", "licenses"
        )
    )


def test_supports_custom_catalogue(table):
    catalogue_rows = [
        ("B", "Use it freely."),
        ("A", "use it, freely"),
        ("Blank", "--"),
        (None, "x"),
        ("Null", None),
    ]
    catalogue = table("license string, text string", catalogue_rows)
    result_df = find_licenses(
        table(DOCS_SCHEMA, [(1, "USE IT\nFREELY"), (2, ""), (3, "x")]), catalogue
    )
    assert collect_sorted_rows(result_df) == [
        (1, "A", "document", ["A", "B"]),
        (2, None, None, []),
        (3, None, None, []),
    ]
    assert collect_sorted_rows(find_licenses(table(DOCS_SCHEMA, []), catalogue)) == []


def test_reads_catalogue_from_directory(spark, table, tmp_path):
    (tmp_path / "Free-1.0.txt").write_text(
        "Use it\nfreely.\n\nEND OF TERMS AND CONDITIONS\n\nHow to apply them."
    )
    (tmp_path / "Strict").write_text("Do not use it.")
    docs = table(
        DOCS_SCHEMA,
        [(1, "Use it freely!"), (2, "do NOT use it"), (3, "How to apply them.")],
    )
    result_df = find_licenses(docs, read_catalogue(spark, tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (1, "Free-1.0"),
        (2, "Strict"),
        (3, None),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_long_licenses_are_matched_by_digest(spark, table):
    system_matches_df = find_licenses(
        read_catalogue(spark, SYSTEM_LICENSES_DIR).withColumnRenamed(
            "license", "doc_id"
        )
    )
    assert {
        name
        for (name,) in collect_sorted_rows(
            system_matches_df.filter("scope = 'document'"), "license"
        )
    } >= LONG_TEXT_DIGESTS.keys()

    apache = (SYSTEM_LICENSES_DIR / "Apache-2.0").read_text()
    variants = [
        apache.replace("[yyyy]", "2024").upper(),
        apache.partition("APPENDIX")[0],
    ]
    result_df = find_licenses(
        table(
            DOCS_SCHEMA,
            enumerate([*variants, apache.replace("irrevocable", "revocable")]),
        )
    )
    assert collect_sorted_rows(
        result_df.filter("scope = 'document'"), "doc_id", "license"
    ) == [(0, "Apache-2.0"), (1, "Apache-2.0")]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_long_license_with_added_terms_has_no_document_match(table):
    # The added clause is fictional.
    end_marker, clause, cases = (
        "END OF TERMS AND CONDITIONS",
        "\n\nYou may not sell the Software.",
        [],
    )
    for filename, name in (
        ("Apache-2.0", "Apache-2.0"),
        ("GPL-2", "GPL-2.0-only"),
        ("GPL-3", "GPL-3.0-only"),
    ):
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = text.partition(end_marker)[0]
        cases += [
            (equivalent_text, name)
            for equivalent_text in (text, terms, terms + end_marker)
        ]
        cases += [
            (extended_text, None)
            for extended_text in (
                text + clause,
                terms + end_marker + clause,
                f"{text}\n\n{FULL_TEXTS['MIT']}",
            )
        ]
    result_df = find_licenses(
        table(DOCS_SCHEMA, enumerate(text for text, _ in cases))
    ).filter("scope = 'document'")
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases) if name
    ]


def test_catalogue_distinguishes_base_license_from_variants_with_exception(table):
    # These licenses are fictional.
    terms = "Use it.\nEND OF TERMS AND CONDITIONS\n"
    appendix = "How to apply them.\n"
    exception = "Do not sell it."
    texts = {
        "Plain": terms + appendix,
        "After": terms + appendix + exception,
        "Instead": terms + exception,
    }
    docs = table(DOCS_SCHEMA, enumerate([*texts.values(), terms]))
    result_df = find_licenses(
        docs, table("license string, text string", list(texts.items()))
    )
    expected = [
        (doc_id, name, "document") for doc_id, name in enumerate([*texts, "Plain"])
    ]
    assert collect_sorted_rows(result_df, "doc_id", "license", "scope") == expected
