"""Built-in licence templates: short licences, standard notices, titles and statements.

Names are SPDX identifiers where available. Long licences are detected by their titles and
notices; to match their full texts, pass those to the scan as additional templates.
"""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Licence text to match. If set, ``keyword`` is required in a passage whatever its score."""

    license: str
    text: str
    keyword: str | None = None


# Published text of the licences and of the notices they ask authors to include.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License.
"""
APACHE_TERMS = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
APACHE_CONTRIBUTION = """The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with the License.
"""
GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.
"""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
# Published titles of long licences. The first word is used as the keyword.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
}

GNU_FAMILIES = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
STATEMENT_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)


def default_templates() -> list[LicenseTemplate]:
    texts = [
        ("MIT", MIT_GRANT),
        ("MIT", MIT_GRANT + MIT_TERMS),
        ("BSD-2-Clause", BSD_GRANT + BSD_DISCLAIMER),
        ("BSD-3-Clause", BSD_THIRD_CLAUSE),
        ("BSD-3-Clause", BSD_GRANT + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
        ("ISC", ISC_GRANT),
        ("Apache-2.0", APACHE_GRANT),
        ("Apache-2.0", APACHE_GRANT + APACHE_TERMS),
        ("Apache-2.0", APACHE_CONTRIBUTION),
        (
            "LGPL-2.0",
            GNU_GRANT.format(name="Library General Public License", version="2"),
        ),
        ("MPL-2.0", MPL_NOTICE),
        ("Unlicense", UNLICENSE_GRANT),
        ("All-Rights-Reserved", "All rights reserved."),
    ]
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            notice = GNU_GRANT.format(name=name, version=version.removesuffix(".0"))
            texts.append((f"{family}-{version}", notice))
    statements = [
        LicenseTemplate(identifier, f"{prefix} {name}", keyword)
        for identifier, name, keyword in _iter_license_aliases()
        for prefix in STATEMENT_PREFIXES
    ]
    spdx_tags = [
        LicenseTemplate(
            name, f"SPDX-License-Identifier: {name}", name.split("-")[0].lower()
        )
        for name in dict.fromkeys(statement.license for statement in statements)
    ]
    titles = [
        LicenseTemplate(name, text, text.split()[0].lower())
        for name, text in TITLES.items()
    ]
    return [LicenseTemplate(*text) for text in texts] + titles + statements + spdx_tags


def _iter_license_aliases() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, alias, keyword)`` for each name used for a licence in prose."""
    yield "MIT", "the MIT License", "mit"
    yield "ISC", "the ISC License", "isc"
    yield "BSD-2-Clause", "the BSD 2-Clause License", "bsd"
    yield "BSD-3-Clause", "the BSD 3-Clause License", "bsd"
    yield "Apache-2.0", "the Apache License, Version 2.0", "apache"
    yield "Apache-2.0", "the Apache License 2.0", "apache"
    yield "MPL-2.0", "the Mozilla Public License 2.0", "mozilla"
    yield "Unlicense", "the Unlicense", "unlicense"
    yield "CC0-1.0", "CC0 1.0", "cc0"
    for family, (name, versions) in GNU_FAMILIES.items():
        yield family, f"the GNU {name}", "gnu"
        for version in versions:
            short_version = version.removesuffix(".0")
            yield f"{family}-{version}", f"the GNU {name}, version {short_version}", "gnu"
            yield f"{family}-{version}", f"the GNU {name} v{version}", "gnu"
    for kind in CREATIVE_COMMONS_KINDS:
        elements = "-".join(map(CREATIVE_COMMONS_ELEMENTS.get, kind.split("-")))
        full_name = f"a Creative Commons {elements} 4.0 International License"
        yield f"CC-{kind}-4.0", full_name, "commons"
        for version in ("3.0", "4.0"):
            yield f"CC-{kind}-{version}", f"CC {kind} {version}", "cc"
