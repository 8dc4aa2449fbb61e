import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from logloom.llm import licences, queries
from logloom.llm.licence_catalogue import (
    RIGHTS_RESERVED,
    text_variants,
    read_licences,
    long_licence_digests,
    standard_licences,
)
from logloom.llm.licences import known_digests, scan_licences
from tests.llm.support import get_executed_plan, uses_python_udf, table

LICENCE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text()
    for file in (files("logloom.llm") / "licence_texts").iterdir()
}

# Licence text directory on Debian-based systems, and the SPDX identifier of each file in it.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENCE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
}


def scan(spark, texts, known=None, known_by_digest=None):
    documents = table(spark, "doc_id long, text string", enumerate(texts))
    rows = scan_licences(documents, known, known_by_digest).collect()
    return [(row.text_licence, row.licences) for row in sorted(rows)]


def test_detected_notices_match_exact_line_search(spark, corpus):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [
            licence for notice, licence in notices.items() if notice in text.split("\n")
        ]
        for doc_id, text in corpus.texts().items()
    }
    result = queries.document_licences(spark, corpus.path)
    assert not uses_python_udf(result) and "BroadcastHashJoin" in get_executed_plan(
        result
    )
    assert sorted((row.doc_id, row.licences) for row in result.collect()) == sorted(
        expected.items()
    )
    assert any(expected.values())


def test_matching_ignores_layout_case_copyright_lines_and_spelling_variants(spark):
    def generate_variants(text):
        british = (
            text.replace("icense", "icence")
            .replace("HOLDER", "OWNER")
            .replace(" and ", " & ")
        )
        yield f"Copyright (c) 2031 Made Up Ltd.\r\n© Someone Else\n\n{british.upper()}"
        yield text.replace('"', "”").replace("1. ", "* ").replace(
            "2. ", "(b) "
        ).replace("http:", "https:")
        yield f"/*\n * Copyright Made Up Ltd. and other contributors\n\n{text}"
        for width in (30, 47, 72):
            paragraphs = (
                textwrap.fill(" ".join(part.split()), width)
                for part in text.split("\n\n")
            )
            yield textwrap.indent(
                "Copyright 2030-2031 Nobody\n" + "\n".join(paragraphs), " * "
            )

    cases = [
        (name, variant)
        for name, text in LICENCE_TEXTS.items()
        for variant in generate_variants(text)
    ]
    assert [licence for licence, _ in scan(spark, [text for _, text in cases])] == [
        name for name, _ in cases
    ]


def test_matching_allows_copyright_holder_name_in_licence_body(spark):
    def substitute_holder(text):
        pattern = r"(?i)the (copyright holders?( (and|or) contributors)?|authors?( or copyright holders)?)\b"
        paragraphs = (
            re.sub(pattern, "Made Up, Inc.", " ".join(part.split()))
            for part in text.split("\n\n")
        )
        return "\n\n".join(textwrap.fill(paragraph, 40) for paragraph in paragraphs)

    names = ["0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    texts = [substitute_holder(LICENCE_TEXTS[name]) for name in names]
    assert all("Inc." in text for text in texts)
    assert [licence for licence, _ in scan(spark, texts)] == names


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(), reason="the published texts are not installed"
)
def test_long_licence_variants_match_unless_wording_changes(spark):
    cases = [
        (identifier, variant)
        for name, identifier in SYSTEM_LICENCE_FILES.items()
        for variant in text_variants((SYSTEM_LICENCE_DIR / name).read_text())
    ]
    assert {identifier for identifier, _ in cases} == {
        identifier for identifier, _ in long_licence_digests()
    }
    copies = [
        textwrap.indent(f"© Nobody\n{text}", "# ").replace("icense", "icence")
        for _, text in cases
    ]
    reworded = [text.replace(" not ", " ", 1) for _, text in cases]
    expected = [identifier for identifier, _ in cases] + [None] * len(cases)
    assert [licence for licence, _ in scan(spark, copies + reworded)] == expected


def test_digest_from_previous_scan_identifies_licence(spark):
    [row] = scan_licences(
        table(spark, "doc_id long, text string", [(1, "Do as you like.")])
    ).collect()
    assert scan(
        spark, ["DO AS\nYOU LIKE"], known_by_digest=[("A", row.text_digest)]
    ) == [("A", ["A"])]


def test_changed_or_added_words_prevent_a_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"].replace("hereby granted", "hereby not granted"),
        LICENCE_TEXTS["MIT"] + "The Software shall not be used on Sundays.",
        LICENCE_TEXTS["MIT"].replace(
            "AUTHORS", "AUTHORS, UNLESS THE USER HAS PAID THE FEE THAT THEY ASKED FOR,"
        ),
        "Not released under the MIT License.",
        "Licensed under CC BY-NC 5.0.",
    ]
    assert scan(spark, texts) == [(None, [])] * len(texts)


def test_detects_multiple_licences_in_lines_and_paragraphs(spark):
    text = "Intro.\n// SPDX-License-Identifier: MIT\nBody.\n\n"
    text += "Licensed under the Apache\nLicence, Version 2.0\n\nEnd."
    assert scan(spark, [text, f"The MIT License (MIT)\n\n{LICENCE_TEXTS['MIT']}"]) == [
        (None, ["Apache-2.0", "MIT"]),
        ("MIT", ["MIT"]),
    ]


def test_custom_catalogue_handles_ties_and_empty_texts(spark):
    known = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("Blank", "© 2031"),
        ("Nothing", None),
    ]
    assert scan(spark, ["DO AS YOU LIKE!", None, "", "..."], known) == [
        ("A", ["A", "B"]),
        *[(None, [])] * 3,
    ]
    assert scan(spark, ["anything"], known=[]) == [(None, [])]


def test_reads_licences_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text("Do as you like.")
    (tmp_path / "README.md").write_text("Other files.")
    texts = [
        "The Made-Up 1.0 Licence\n© 2031 Nobody\nAll rights reserved.\nDo as\nyou like",
        "Other files.",
    ]
    assert [licence for licence, _ in scan(spark, texts, read_licences(tmp_path))] == [
        "Made-Up-1.0",
        None,
    ]


def test_scan_deduplicates_rows_and_ignores_extra_columns(spark):
    rows = [(None, "License: MIT", "x", "y")] * 2
    [row] = scan_licences(
        table(spark, "doc_id long, text string, digest string, licence string", rows)
    ).collect()
    assert (row.doc_id, row.text_licence) == (None, "MIT")


def test_standard_licence_digests_are_unique(spark):
    digests = known_digests(spark, standard_licences(), long_licence_digests())
    assert digests.groupBy("digest").count().filter("count > 1").isEmpty()


def test_rejects_catalogue_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licences, "MAX_KNOWN_TEXTS", 1)
    with pytest.raises(ValueError, match="at most 1"):
        known_digests(spark, [("A", "a"), ("B", "b")])
