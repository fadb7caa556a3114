"""The default license catalog: full texts, standard file headers and one-line notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The published text of each license or header, without its copyright line.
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "GPL-2.0-or-later": _GPL_GRANT.format(2),
    "GPL-3.0-or-later": _GPL_GRANT.format(3),
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "MIT": MIT,
    "MPL-2.0": _MPL_HEADER,
}

# The names used for each license in titles and notices.
LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-2.0-or-later": ("GNU General Public License, version 2 or later",),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
)

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_standard_texts() -> dict[str, str]:
    """Load the official texts of the long licenses, which are packaged as one file each."""
    paths = files(__package__).joinpath("standard_licenses").iterdir()
    return {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in paths}


def iter_license_variants() -> Iterator[tuple[str, str]]:
    """Yield (license id, text) pairs for each license text, with and without a title, and for each notice.

    Long licenses are also yielded without the instructions that follow their terms, since many copies omit them.
    """
    for license_id, license_text in load_standard_texts().items():
        terms, end_marker, _ = license_text.partition(_END_OF_TERMS)
        yield from (
            (license_id, variant)
            for variant in dict.fromkeys((license_text, terms + end_marker, terms))
        )
    yield RIGHTS_RESERVED, "All rights reserved."
    for license_id, license_text in LICENSE_TEXTS.items():
        yield license_id, license_text
        for name in LICENSE_NAMES[license_id]:
            yield from (
                (license_id, f"{article}{name}\n\n{license_text}")
                for article in ("", "The ")
            )
    for license_id, names in LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix in _NOTICE_PREFIXES:
            for name in (license_id, *names):
                yield from (
                    (license_id, f"{prefix} {article}{name}.")
                    for article in ("", "a ", "the ")
                )
