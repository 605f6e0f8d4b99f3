"""The built-in licence catalogue: full texts, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Texts of short public licences and headers, keyed by SPDX identifier in `LICENSE_TEXTS`.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_APACHE_FOUNDATION_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements. See the NOTICE file distributed with this work for additional
information regarding copyright ownership. The ASF licenses this file to You under the Apache
License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at"""

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    "Zlib": _ZLIB,
    "GPL-2.0": _GNU_HEADER.format("program", "General", 2),
    "GPL-3.0": _GNU_HEADER.format("program", "General", 3),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("program", "Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero General", 3),
}

# Opening paragraphs that are enough to identify the licence within a longer file.
_LICENSE_OPENINGS = {
    "Apache-2.0": (_APACHE_HEADER.partition("\n\n")[0], _APACHE_FOUNDATION_HEADER),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category and full name.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "Unlicense"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "Zlib": ("permissive", "zlib License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, Version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, Version 3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, Version 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, Version 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, Version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

# One-line notices are the Cartesian product of these parts, followed by a licence name or identifier.
_NOTICE_PARTS = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under"),
    ("", "a", "the", "the terms of the"),
)


def iter_catalogue_entries() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and text of every catalogue entry."""
    yield "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    for identifier, (category, name) in _LICENSES.items():
        texts = [
            " ".join(parts) for parts in product(*_NOTICE_PARTS, (name, identifier))
        ]
        suffixes = ("", "-only", "-or-later") if "GPL" in identifier else ("",)
        texts += [
            f"SPDX-License-Identifier: {identifier}{suffix}" for suffix in suffixes
        ]
        texts += _LICENSE_OPENINGS.get(identifier, ())
        if body := LICENSE_TEXTS.get(identifier):
            titles = ("", name, f"The {name}", f"The {name} ({identifier})")
            texts += [f"{title}\n\n{body}" for title in titles]
        yield from ((identifier, category, text) for text in texts)
