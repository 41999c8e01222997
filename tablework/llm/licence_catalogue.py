"""Built-in catalogue of licence texts, file headers and notices used for licence detection."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers grouped by reuse terms, ordered from least to most restrictive.
TERMS = {
    "public-domain": "0BSD CC0-1.0 Unlicense",
    "permissive": "Apache-2.0 BSD-2-Clause BSD-3-Clause CC-BY-4.0 ISC MIT Zlib",
    "copyleft": "AGPL-3.0 CC-BY-SA-4.0 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0",
    "no-derivatives": "CC-BY-ND-4.0",
    "non-commercial": "CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0",
    "reserved": ALL_RIGHTS_RESERVED,
}

# Licence aliases used in notices, in addition to the SPDX identifier. The version follows the name.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache-2.0": ["Apache License", "Apache"],
    "CC-BY-4.0": ["Creative Commons Attribution"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike"],
    "GFDL-1.3": ["GNU Free Documentation License"],
    "GPL-2.0": ["GNU General Public License", "GNU GPL", "GPL"],
    "GPL-3.0": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL-2.1": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "LGPL-3.0": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MPL-2.0": ["Mozilla Public License"],
}

# A one-line notice consists of an optional subject, a verb, "under" and a licence name.
SUBJECTS = ["code", "content", "document", "file", "project", "software", "work"]
VERBS = ["available", "distributed", "licensed", "published", "released"]

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
use of this software, even if advised of the possibility of such damage.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
The software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""
_GNU_HEADER = """
This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version 1.3 or any later version published by the Free Software Foundation; with no Invariant Sections, no
Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled "GNU Free
Documentation License".
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
# Matches the start of a licence's usage appendix, which copies often omit.
_USAGE_APPENDIX_PATTERN = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|(?=For more information, please refer to)"
)

# Full texts of short licences and standard file headers for long ones.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield a (licence identifier, text) pair for every built-in text variant."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, text in (*TEXTS.items(), *read_bundled_texts().items()):
        for title in (
            "",
            f"{licence} License\n",
            f"The {licence} License\n",
            f"The {licence} License ({licence})\n",
        ):
            yield licence, title + text
    yield from _iter_headers()
    prefixes = ["", *(f"This {subject} is" for subject in SUBJECTS)]
    for licence in " ".join(TERMS.values()).removesuffix(ALL_RIGHTS_RESERVED).split():
        for suffix in ("", "-only", "-or-later"):
            yield licence, f"SPDX-License-Identifier: {licence}{suffix}"
        for prefix, verb, name in product(prefixes, VERBS, _name_variants(licence)):
            yield licence, f"{prefix} {verb} under {name}."


def read_bundled_texts() -> dict[str, str]:
    """Read the full texts in `licence_texts`, keyed by the licence identifier in each file name."""
    texts_dir = files(__package__) / "licence_texts"
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in texts_dir.iterdir()
    }


def _iter_headers() -> Iterator[tuple[str, str]]:
    """Yield (licence identifier, header) pairs for the file headers recommended by licence publishers."""
    yield from {"GFDL-1.3": _GFDL_HEADER, "MPL-2.0": _MPL_HEADER}.items()
    for licence, (name, *_) in NAMES.items():
        family, _, version = licence.rpartition("-")
        if family.endswith("GPL"):
            for subject in ("library", "program"):
                yield licence, _GNU_HEADER.format(
                    subject=subject, name=name, version=version.removesuffix(".0")
                )
        elif family.startswith("CC-"):
            url = f"http://creativecommons.org/licenses/{family.removeprefix('CC-').lower()}/{version}/"
            for article, link in product(
                ("a", "the"), ("", f"To view a copy of this license, visit {url}")
            ):
                yield licence, f"This work is licensed under {article} {name} {version} International License. {link}"


def _name_variants(licence: str) -> list[str]:
    version = licence.rpartition("-")[2]
    version_numbers = sorted({version, version.removesuffix(".0")})
    versions = [
        f"{prefix} {number}"
        for prefix, number in product(("", "v", "version"), version_numbers)
    ]
    if licence.startswith("CC-"):
        versions = [version, f"{version} License", f"{version} International License"]
    return [
        licence,
        f"the {licence} License",
        *(f"the {n} {v}" for n, v in product(NAMES.get(licence, []), versions)),
    ]
