"""Text templates for license detection, labeled with SPDX identifiers."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Many open licenses also contain this phrase, so it applies only when no other license matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    """A reference text for a license: its body, title, standard header or a short notice."""

    license: str
    text: str


# License names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
}

# The name, version and date of each GNU license, and the header that they all recommend.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# The published grants, conditions, titles and headers of the other licenses.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_TEXT_TEMPLATES = [
    Template("MIT", MIT_GRANT),
    Template("ISC", ISC_GRANT),
    Template("Apache-2.0", APACHE_HEADER),
    Template("Apache-2.0", APACHE_TITLE),
    Template("MPL-2.0", MPL_HEADER),
    Template("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    Template("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
    Template("Unlicense", UNLICENSE_OPENING),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
]


def standard_templates() -> list[Template]:
    """Return the built-in templates for sixteen common licenses."""
    templates = list(_TEXT_TEMPLATES)
    for license_id, (name, version, date) in _GNU_LICENSES.items():
        header = _GNU_HEADER.format(name=name, version=version)
        texts = header, f"{name} Version {version}, {date}"
        templates += [Template(license_id, text) for text in texts]
        templates += _build_notice_templates(
            license_id, [f"the {name}, version {version}"]
        )
    for license_id, names in _LICENSE_NAMES.items():
        templates += _build_notice_templates(license_id, names)
    return templates


def read_templates(directory: str) -> list[Template]:
    """Read one template per ``<identifier>.txt`` in a local directory, such as the SPDX list."""
    files = sorted(Path(directory).glob("*.txt"))
    return [Template(file.stem, file.read_text(encoding="utf-8")) for file in files]


def _build_notice_templates(license_id: str, names: list[str]) -> Iterator[Template]:
    yield Template(license_id, f"SPDX-License-Identifier: {license_id}")
    for name in names:
        for prefix in (
            "Licensed under",
            "Released under",
            "This work is licensed under",
        ):
            yield Template(license_id, f"{prefix} {name}.")
