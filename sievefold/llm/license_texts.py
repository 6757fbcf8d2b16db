"""The default license catalogue: full texts of short licenses, digests of long ones, and license notices.

Licenses are named by SPDX identifier. To load other licenses from files, see `licenses.read_catalogue`.
"""

from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
}

# Canonical digests of the published texts of long licenses. A second digest covers the text up to
# "END OF TERMS AND CONDITIONS", since the appendix that follows is often omitted.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "80c444e4d07e17de052f9f31516cdcacb8bd04f14ba98fd4b0b1ec0116d6411f",
        "aeb8b06f9817e0ca635acc8242d0d2c7c68a33ab5f9926c854406ccb8cc60865",
    ],
    "Artistic-1.0-Perl": [
        "e87cf48f8040b683df8b8b98961958631fd6508b0781da2fa5b56671df7b5301"
    ],
    "CC0-1.0": ["08947f46b89686b8feb6d7db276cd2c03a2ebcf76de8a8a17d64e93c793e0d9e"],
    "GFDL-1.2": ["adea4076fc221365fc745fbc312e6f723e8943cb93b324d3858305c0023ab221"],
    "GFDL-1.3": ["e3fa1d92d34aff6bb2ebd5d787e8a55848620e23264c120e57d08ee8ad0012b3"],
    "GPL-1.0": [
        "b9137337ed5a8dfd98e79769ae02ed70a8204d663d26cdf8f27b98deacbea7d2",
        "43a2aede284c1490d2525de198f986a7a7048c28b67de3f56e8cad940e53a245",
    ],
    "GPL-2.0": [
        "d66a325b63a9ce4dce79664fe81fd5d5b64d44d01f6b1ecc69cd3395eb2a297c",
        "fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef",
    ],
    "GPL-3.0": [
        "d54f339975a6db4728b2b34331c62bc87ee432b407782030088e328cce0b7710",
        "12932ce2e2333ad3cef8e249ac7cdad0cc9695a6b43b8524c2621f8bd86875ed",
    ],
    "LGPL-2.0": [
        "a8c68c146edace0ba39a1cfd62a515dec3b6e4463c506896efd50c0f2c513510",
        "8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2",
    ],
    "LGPL-2.1": [
        "ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f",
        "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516",
    ],
    "LGPL-3.0": ["a8afee8633f22eb88d21e147d6d7a9211fd052364f78a1714bb6b148c385e4a4"],
    "MPL-1.1": ["41b7321bf8e80b6f5ba6fb5a26dbabdb6c805184cd62d4ceb8c3d2b8d20d2a3e"],
    "MPL-2.0": ["df80a9abce8a5eccc0aa9ef436cc2f54fa63c34214442cb21846fc0f999fa3b4"],
}

# GNU license variants and versions, and the Creative Commons license elements.
_GNU = {
    "GPL": ("", ["2.0", "3.0"]),
    "LGPL": ("Lesser", ["2.1", "3.0"]),
    "AGPL": ("Affero", ["3.0"]),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

# Notices follow the template "<subject> <verb> under <license alias>".
_SUBJECTS = ("", "This work is", "This software is", "This project is", "Text is")
_VERBS = ("licensed", "released", "distributed", "available")


def get_license_aliases() -> dict[str, list[str]]:
    """Map each SPDX identifier to the aliases used for it in titles and notices."""
    aliases_by_id = {
        "MIT": ["MIT License", "MIT License (MIT)"],
        "ISC": ["ISC License"],
        "0BSD": ["BSD Zero Clause License"],
        "BSD-2-Clause": ["BSD 2-Clause License"],
        "BSD-3-Clause": ["BSD 3-Clause License"],
        "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    }
    for acronym, (variant, versions) in _GNU.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            title = f"GNU {variant} General Public License"
            aliases_by_id[f"{acronym}-{version}"] = [
                f"{title}, version {short_version}",
                f"{title} v{version}",
                f"{acronym}v{short_version}",
            ]
    for commercial_terms, derivative_terms, version in product(
        ([], ["NC"]), ([], ["SA"], ["ND"]), ("3.0", "4.0")
    ):
        elements = ["BY", *commercial_terms, *derivative_terms]
        title = (
            f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, elements))} {version}"
        )
        aliases_by_id["-".join(["CC", *elements, version])] = [
            title,
            f"{title} International License",
        ]
    return {spdx_id: [spdx_id, *aliases] for spdx_id, aliases in aliases_by_id.items()}


def get_known_license_texts() -> list[tuple[str, str]]:
    """Return (license, text) pairs for full texts, with and without a title, and for license notices."""
    aliases_by_id = get_license_aliases()
    texts = [(RIGHTS_RESERVED, "All rights reserved."), *FULL_TEXTS.items()]
    for spdx_id, text in FULL_TEXTS.items():
        texts += [
            (spdx_id, f"{prefix} {alias}\n{text}")
            for prefix, alias in product(("", "The"), aliases_by_id[spdx_id])
        ]
    for spdx_id, aliases in aliases_by_id.items():
        texts.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        notices = product(_SUBJECTS, _VERBS, ["under"], ("", "the", "a"), aliases)
        texts += [(spdx_id, " ".join(words)) for words in notices]
    return texts
