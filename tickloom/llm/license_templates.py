"""Templates for the license scan: exact phrases and the standard notices of well-known public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern for `label`. A match needs at least `min_share` of its weight and all `key_phrases` nearby."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    min_share: float = 1.0


def _make_notice_template(label: str, text: str, *key_phrases: str) -> LicenseTemplate:
    """Build a template that tolerates shortened or reworded notices, provided their key phrases are present."""
    return LicenseTemplate(label, text, key_phrases, min_share=0.5)


BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

_GNU_GRANT_TEXT = "under the terms of the GNU {} as published by the Free Software Foundation, either version {}"

# SPDX identifiers of common licenses, as they appear in SPDX-License-Identifier tags in source files.
_SPDX_IDS = (
    "AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 "
    "LGPL-3.0 MIT MPL-2.0 Unlicense Zlib"
)

# Labels are lowercase SPDX identifiers, without the version suffix when the notice does not specify one.
NOTICE_TEMPLATES = (
    _make_notice_template("mit", "Released under the MIT License", "MIT License"),
    _make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "permission is hereby granted",
        "free of charge",
    ),
    _make_notice_template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Apache License",
        "2.0",
    ),
    _make_notice_template(
        "gpl-2.0",
        "GNU General Public License, version 2",
        "GNU General Public License",
        "version 2",
    ),
    _make_notice_template(
        "gpl-3.0",
        "GNU General Public License, version 3",
        "GNU General Public License",
        "version 3",
    ),
    _make_notice_template(
        "gpl-2.0",
        _GNU_GRANT_TEXT.format("General Public License", 2),
        "GNU General Public License",
        "version 2",
    ),
    _make_notice_template(
        "gpl-3.0",
        _GNU_GRANT_TEXT.format("General Public License", 3),
        "GNU General Public License",
        "version 3",
    ),
    _make_notice_template(
        "lgpl", "GNU Lesser General Public License", "Lesser General Public License"
    ),
    _make_notice_template(
        "agpl", "GNU Affero General Public License", "Affero General Public License"
    ),
    _make_notice_template(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
        "2.0",
    ),
    _make_notice_template(
        "epl", "the terms of the Eclipse Public License", "Eclipse Public License"
    ),
    _make_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "source and binary forms",
        "are permitted",
    ),
    _make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "with or without fee",
        "hereby granted",
    ),
    _make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
    _make_notice_template("cc0-1.0", "CC0 1.0 Universal", "CC0 1.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    _make_notice_template(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International",
        "Commons Attribution 4.0",
    ),
    _make_notice_template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        "Attribution-NonCommercial",
    ),
    _make_notice_template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        "Attribution-NoDerivatives",
    ),
    _make_notice_template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", "Attribution-ShareAlike"
    ),
    *(
        LicenseTemplate(name.lower(), f"SPDX-License-Identifier: {name}")
        for name in _SPDX_IDS.split()
    ),
)
