"""Published licence texts, keyed by SPDX identifier. Used by default when a scan is not given a catalogue."""

from itertools import product

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

# Digests of long licences, precomputed from their published terms with `licenses.compute_catalogue_digests`.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",
    "GFDL-1.2-only": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3-only": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0-only": "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    "GPL-2.0-only": "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    "GPL-3.0-only": "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    "LGPL-2.0-only": "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    "LGPL-2.1-only": "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    "LGPL-3.0-only": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
}

# Digests including the "how to apply" appendix, for licences published with one.
WITH_APPENDIX_DIGESTS = {
    "Apache-2.0": "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    "GPL-1.0-only": "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    "GPL-2.0-only": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0-only": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0-only": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1-only": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
}

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

# The first paragraph of each standard file header.
HEADERS = {
    "AGPL-3.0-or-later": _GNU_GRANT.format(
        work="program", name="Affero General", version="3"
    ),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0-or-later": _GNU_GRANT.format(work="program", name="General", version="2"),
    "GPL-3.0-or-later": _GNU_GRANT.format(work="program", name="General", version="3"),
    "LGPL-2.1-or-later": _GNU_GRANT.format(
        work="library", name="Lesser General", version="2.1"
    ),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-line notices have the form "<subject> <verb> under <licence name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": [],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License 2.0"],
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

NOTICE_PREFIXES = tuple(
    " ".join(words) + " "
    for words in product(_SUBJECTS, _VERBS, ["under"], ["", "the"])
)


def names() -> list[tuple[str, str]]:
    """Return (identifier, name) pairs for every licence alias that can follow one of `NOTICE_PREFIXES`."""
    cc_names = {
        f"CC-{code}-4.0": [
            f"{article}Creative Commons {terms} 4.0 International License"
            for article in ("", "a ")
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    }
    return [
        (spdx_id, name)
        for spdx_id, aliases in (_LICENSE_NAMES | cc_names).items()
        for name in (spdx_id, f"{spdx_id} License", *aliases)
    ]


def list_license_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for the full texts, file headers and SPDX tags."""
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in sorted({*HEADERS, *dict(names())})
    ]
    return [
        *FULL_TEXTS.items(),
        *HEADERS.items(),
        *tags,
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
