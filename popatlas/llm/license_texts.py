"""Default licence detection catalogue, keyed by SPDX identifier: short texts, digests of long ones, common notices."""

from pyspark.sql import DataFrame, SparkSession

from popatlas.runtime import create_local_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_ENDORSEMENT = """
{2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BULLET_STYLES = (("1.", "2.", "3."), ("*", "*", "*"))

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.

You should have received a copy of the GNU {0} Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = [
    ("MIT", _MIT),
    ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    ("ISC", _ISC.format(condition=_ISC_CONDITION).replace("and/or", "and")),
    ("0BSD", _ISC.format(condition="")),
    *(
        ("BSD-2-Clause", _BSD.format(*bullets, endorsement=""))
        for bullets in _BULLET_STYLES
    ),
    *(
        (
            "BSD-3-Clause",
            _BSD.format(*bullets, endorsement=_BSD_ENDORSEMENT.format(*bullets)),
        )
        for bullets in _BULLET_STYLES
    ),
    ("Zlib", _ZLIB),
]

# Digests of the published texts of long licences, from ``compute_license_digests``. Extra entries cover the text
# without its appendix, truncated at "END OF TERMS AND CONDITIONS". Regenerate them if the canonical form changes.
LICENSE_DIGESTS = [
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    ("Apache-2.0", "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    (
        "GFDL-1.2-only",
        "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    ),
    (
        "GFDL-1.3-only",
        "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    ),
    (
        "GPL-1.0-only",
        "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    ),
    (
        "GPL-1.0-only",
        "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1",
    ),
    (
        "GPL-2.0-only",
        "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
    ),
    (
        "GPL-2.0-only",
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    ),
    (
        "GPL-3.0-only",
        "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64",
    ),
    (
        "GPL-3.0-only",
        "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42",
    ),
    (
        "LGPL-2.0-only",
        "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    ),
    (
        "LGPL-2.0-only",
        "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    ),
    (
        "LGPL-2.1-only",
        "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    ),
    (
        "LGPL-2.1-only",
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
    ),
    (
        "LGPL-3.0-only",
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    ),
    ("MPL-1.1", "0681c93d88621f00c0fd4af9e1a2cbc5561de76df757c144199d57a7baf7a2ce"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
]

# The first paragraph of each header names the licence, so it also counts as a standalone notice.
LICENSE_HEADERS = [
    ("Apache-2.0", _APACHE_HEADER),
    ("GPL-2.0-or-later", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0-or-later", _GNU_HEADER.format("General", 3)),
    ("LGPL-3.0-or-later", _GNU_HEADER.format("Lesser General", 3)),
    ("AGPL-3.0-or-later", _GNU_HEADER.format("Affero General", 3)),
    ("MPL-2.0", _MOZILLA_HEADER),
]

# Names used for each licence in notices, in addition to its SPDX identifier.
LICENSE_ALIASES = {
    "0BSD": ["Zero-Clause BSD"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "ODbL-1.0": ["Open Database License"],
    "Zlib": ["zlib License"],
}

NOTICE_PREFIXES = (
    "Available under",
    "Distributed under",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of ``license`` with either ``text`` or ``digest``. Append rows to detect more licences."""
    rows = [
        *LICENSE_TEXTS,
        *LICENSE_HEADERS,
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    rows += [
        (spdx_id, f"{title}\n\n{text}")
        for spdx_id, text in LICENSE_TEXTS
        for title in LICENSE_ALIASES[spdx_id]
    ]
    rows += [(spdx_id, text.split("\n\n")[0]) for spdx_id, text in LICENSE_HEADERS]
    for spdx_id, aliases in LICENSE_ALIASES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        for prefix in NOTICE_PREFIXES:
            rows += [
                (spdx_id, f"{prefix} {article} {name}")
                for name in (spdx_id, *aliases)
                for article in ("", "a", "the")
            ]
    entries = [(spdx_id, text, None) for spdx_id, text in rows] + [
        (spdx_id, None, digest) for spdx_id, digest in LICENSE_DIGESTS
    ]
    return create_local_table(
        spark, entries, "license string, text string, digest string"
    )
