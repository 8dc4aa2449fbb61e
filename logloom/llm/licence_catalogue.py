"""The default catalogue of known licences for licence scans."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_RIGHTS_RESERVED_NOTICE = "All rights reserved."
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Maps each SPDX identifier to the aliases used in notices and titles.
_LICENCE_ALIASES = {
    "0BSD": ("BSD Zero Clause", "Zero-Clause BSD"),
    "AGPL-3.0-only": (
        "AGPL-3.0",
        "AGPLv3",
        "GNU Affero General Public License, version 3",
    ),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GPL-2.0", "GPLv2", "GNU General Public License, version 2"),
    "GPL-2.0-or-later": (
        "GPLv2 or later",
        "GNU General Public License, version 2 or later",
    ),
    "GPL-3.0-only": ("GPL-3.0", "GPLv3", "GNU General Public License, version 3"),
    "GPL-3.0-or-later": (
        "GPLv3 or later",
        "GNU General Public License, version 3 or later",
    ),
    "ISC": (),
    "LGPL-3.0-only": (
        "LGPL-3.0",
        "LGPLv3",
        "GNU Lesser General Public License, version 3",
    ),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "Unlicense": (),
    "Zlib": (),
}

# Templates for licence titles and one-sentence licence notices.
_TITLE_TEMPLATES = ("{}", "{} License", "the {}", "the {} License", "a {} License")
_NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is licensed under {}",
    "Content is available under {}",
)


def standard_licences() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` pairs for the built-in licences.

    Includes one-sentence notices, plus the full licences and standard headers in ``licence_texts``.
    """
    yield RIGHTS_RESERVED, _RIGHTS_RESERVED_NOTICE
    for identifier in _LICENCE_ALIASES:
        for template, title in product(_NOTICE_TEMPLATES, _title_variants(identifier)):
            yield identifier, template.format(title)
    yield from read_licences(files(__package__) / "licence_texts")


def read_licences(directory: Traversable) -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` pairs from a local directory of ``<identifier>.txt`` files.

    This is the layout of the published SPDX licence list. Each variant from :func:`text_variants` is
    yielded with and without a title, and with and without an "All rights reserved." line.
    """
    for file in directory.iterdir():
        if file.name.endswith(".txt"):
            identifier = file.name.removesuffix(".txt")
            variants = text_variants(file.read_text(encoding="utf-8"))
            for title, rights_notice, text in product(
                ("", *_title_variants(identifier)),
                ("", _RIGHTS_RESERVED_NOTICE),
                variants,
            ):
                yield identifier, f"{title}\n{rights_notice}\n{text}"


def long_licence_digests() -> Iterator[tuple[str, str]]:
    """Yield precomputed ``(identifier, canonical digest)`` pairs for long licences."""
    for line in (
        (files(__package__) / "licence_digests.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if not line.startswith("#"):
            digest, identifier = line.split()
            yield identifier, digest


def text_variants(text: str) -> list[str]:
    """Return the full licence, plus variants without the often omitted appendix and end-of-terms line."""
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    return [text, terms + end_marker, terms] if end_marker else [text]


def _title_variants(identifier: str) -> list[str]:
    return [
        template.format(name)
        for name in (identifier, *_LICENCE_ALIASES.get(identifier, ()))
        for template in _TITLE_TEMPLATES
    ]
