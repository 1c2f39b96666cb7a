"""Well-known licence texts and notices, keyed by SPDX identifier."""

import itertools
from collections.abc import Iterator

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "reserved",
)

# Each licence's category, followed by its common names.
LICENCE_NAMES = {
    "0BSD": ("public-domain", "BSD Zero Clause License", "Zero-Clause BSD"),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal", "CC0"),
    "Unlicense": ("public-domain", "Unlicense"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive", "ISC License"),
    "MIT": ("permissive", "MIT License", "MIT License (MIT)"),
    "Zlib": ("permissive", "zlib License"),
    "LGPL-2.1-only": (
        "weak-copyleft",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0-only": (
        "weak-copyleft",
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
    ),
    "MPL-2.0": ("weak-copyleft", "Mozilla Public License, Version 2.0"),
    "AGPL-3.0-only": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "AGPLv3",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0-only": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": ("copyleft", "GNU General Public License, version 2 or later"),
    "GPL-3.0-only": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": ("copyleft", "GNU General Public License, version 3 or later"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("restricted",),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
}

# Phrases that precede the licence name in a one-line notice.
SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
VERBS = ("licensed under", "released under", "distributed under", "available under")
ARTICLES = ("", "a", "the", "the terms of the")

RESERVED_ID = "LicenseRef-All-Rights-Reserved"
RESERVED_NOTICE = "All rights reserved."

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

# Opening paragraphs that are sufficient to identify the licence.
LICENCE_GRANTS = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
""",
}

# The full texts of the short licences, and the standard headers of the long ones.
LICENCE_TEXTS = {
    "0BSD": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.
{_ISC_DISCLAIMER}""",
    "Apache-2.0": f"""{LICENCE_GRANTS["Apache-2.0"]}
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}""",
    "GPL-2.0-or-later": _GPL_GRANT.format(2),
    "GPL-3.0-or-later": _GPL_GRANT.format(3),
    "ISC": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
{_ISC_DISCLAIMER}""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}


def known_licences() -> Iterator[dict[str, str]]:
    """Yield a `(licence, category, text)` row for every accepted text variant of each licence."""
    yield {"licence": RESERVED_ID, "category": "reserved", "text": RESERVED_NOTICE}
    for licence, (category, *names) in LICENCE_NAMES.items():
        for text in _generate_text_variants(licence, names):
            yield {"licence": licence, "category": category, "text": text}


def _generate_text_variants(licence: str, names: list[str]) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {licence}"
    base_names = [licence, *names]
    aliases = [
        *base_names,
        *(f"{name} License" for name in base_names if "License" not in name),
    ]
    yield from map(" ".join, itertools.product(SUBJECTS, VERBS, ARTICLES, aliases))
    if licence in LICENCE_GRANTS:
        yield LICENCE_GRANTS[licence]
    if licence in LICENCE_TEXTS:
        titles = ["", *names, *(f"The {name}" for name in names)]
        for title, notice in itertools.product(titles, ("", RESERVED_NOTICE)):
            yield f"{title}\n{notice}\n{LICENCE_TEXTS[licence]}"
