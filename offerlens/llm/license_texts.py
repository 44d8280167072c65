"""Built-in licence catalogue: short licences, standard headers, one-line notices and digests of long licences."""

from __future__ import annotations

# The published text of each licence or header, without its title and copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_FAMILY = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZERO_CLAUSE_BSD = _ISC_FAMILY.format(condition="")
ISC = _ISC_FAMILY.format(
    condition=", provided that the above copyright notice and this permission notice appear in all copies"
)

_BSD_FAMILY = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TWO_CLAUSE_BSD = _BSD_FAMILY.format(third_clause="")
THREE_CLAUSE_BSD = _BSD_FAMILY.format(
    third_clause="""3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Maps each SPDX identifier to its licence text and the optional titles that may precede it.
_LICENSE_TEXTS = {
    "0BSD": (ZERO_CLAUSE_BSD, "BSD Zero Clause License"),
    "Apache-2.0": (APACHE_HEADER,),
    "BSD-2-Clause": (TWO_CLAUSE_BSD, "BSD 2-Clause License"),
    "BSD-3-Clause": (THREE_CLAUSE_BSD, "BSD 3-Clause License"),
    "GPL-3.0-or-later": (GPL_HEADER,),
    "ISC": (ISC, "ISC License"),
    "MIT": (MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
    "MPL-2.0": (MPL_HEADER,),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

# Canonical full-text digests of long licences as shipped by Debian. Recompute them if the canonical form changes.
# Where an appendix follows "END OF TERMS AND CONDITIONS", the second digest excludes it. CC-BY-SA-4.0 has one
# digest for each of two editions.
LONG_TEXT_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC-BY-3.0", "9715908187b554026515e4fb0a75cf1287bea66426816e149399550b80c429ac"),
    (
        "CC-BY-SA-3.0",
        "aba3e60a82163346eed60f8cc5a03031211fba961ca1d0e46d50affe794d59d7",
    ),
    (
        "CC-BY-SA-4.0",
        "ef2f236072c006a3df999fbda955065f6f2c046493471904c01b64636245bca5",
    ),
    (
        "CC-BY-SA-4.0",
        "4dfe2d25ec58c1b80e6acf7b39439c414bdf2a85c16b0ebffc5d4450b6837a67",
    ),
    ("CC0-1.0", "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"),
    ("EPL-1.0", "f5ffa042c4d6896b910bab17460d2413f0861561d2ae1635bccfc9ad868be3f1"),
    ("GFDL-1.2", "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"),
    ("GFDL-1.3", "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "e674dc41ee9954c0ed158db59e09bf76e571077f12ba472c9f24ff0bda4ef152"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]

# Aliases for each licence identifier, followed by the sentence fragments used to generate one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD",),
    "BSD-3-Clause": ("3-Clause BSD",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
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
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "ISC": (),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed")
_OBJECTS = ("{}", "the {}", "the {} License", "a {} License")


def known_texts() -> list[tuple[str, str]]:
    """Return all built-in ``(license_id, text)`` pairs."""
    entries = []
    for license_id, (body, *titles) in _LICENSE_TEXTS.items():
        entries += [(license_id, f"{title}\n{body}") for title in ("", *titles)]
    for license_id, aliases in _LICENSE_NAMES.items():
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for name in (
            template.format(name)
            for name in (license_id, *aliases)
            for template in _OBJECTS
        ):
            entries += [
                (license_id, f"{subject} {verb} under {name}.")
                for subject in _SUBJECTS
                for verb in _VERBS
            ]
    return entries
