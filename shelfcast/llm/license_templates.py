"""Wording of common license texts and notices, in the template markup of the public license list.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be missing. ``<<var;...>>`` stands for
wording that may be replaced: ``match`` holds either the allowed phrases, parted by ``|``, or ``.*`` or ``.+``
for any words.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One wording; several may share a label."""

    name: str
    label: str
    wording: str


# The shortest wording that names each license.
PHRASES = (
    Template("mit phrase", "mit", "under the MIT license"),
    Template("apache phrase", "apache-2", "Apache License, Version 2"),
    Template("cc phrase", "cc-by-nc", "CC BY-NC"),
)

_AS_IS = """THIS SOFTWARE IS PROVIDED BY <<var;name="provider";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".+">>
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name="liable";original="THE COPYRIGHT HOLDER OR
CONTRIBUTORS";match=".+">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_SOURCE_AND_BINARY = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

TEXTS = (
    Template(
        "mit text",
        "mit",
        """<<beginOptional>><<var;name="title";original="The MIT License";match="The MIT License|MIT License|The MIT License (MIT)">>
        <<endOptional>><<beginOptional>>Copyright <<var;name="holder";original="(c) the authors";match=".*">><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
        NO EVENT SHALL <<var;name="liable";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".+">> BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    Template(
        "isc text",
        "isc",
        """<<beginOptional>>ISC License<<endOptional>> <<beginOptional>>Copyright <<var;name="holder";original="(c) the authors";
        match=".*">><<endOptional>> Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND <<var;name="disclaimer";original="THE AUTHOR";match=".+">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="liable";original="THE
        AUTHOR";match=".+">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    Template("bsd-2 text", "bsd-2-clause", f"{_SOURCE_AND_BINARY} {_AS_IS}"),
    Template(
        "bsd-3 text",
        "bsd-3-clause",
        f"""{_SOURCE_AND_BINARY} <<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder";original="the copyright
        holder";match=".+">> nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission. {_AS_IS}""",
    ),
    Template(
        "apache-2 notice",
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at <<beginOptional>>http<<beginOptional>>s<<endOptional>>://www.apache.org/licenses/LICENSE-2.0
        <<endOptional>> Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    ),
    Template(
        "mpl-2 notice",
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. <<beginOptional>>If a copy of the MPL was
        not distributed with this file, You can obtain one at http<<beginOptional>>s<<endOptional>>://mozilla.org/MPL/2.0/.<<endOptional>>""",
    ),
    Template(
        "public domain dedication",
        "unlicense",
        """This is free and unencumbered software released into the public domain. <<beginOptional>>Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.<<endOptional>>""",
    ),
)

_GNU = """GNU {} <<beginOptional>>as published by the Free Software Foundation<<endOptional>> <<beginOptional>>, either<<endOptional>>
<<var;name="version";original="version";match="version|v">> {}<<beginOptional>>.0<<endOptional>> <<beginOptional>><<var;name="later";
original="or later";match="or later|or any later version|of the License, or (at your option) any later version">><<endOptional>>"""

_CC = """<<var;name="kind";original="CC {}";match="CC {}|Creative Commons {}">> <<beginOptional>><<var;name="version";original="4.0";
match="4.0|3.0|2.5|2.0">><<endOptional>> <<beginOptional>>International<<endOptional>> <<beginOptional>>License<<endOptional>>"""

NOTICES = (
    Template("gpl-2 notice", "gpl-2", _GNU.format("General Public License", 2)),
    Template("gpl-3 notice", "gpl-3", _GNU.format("General Public License", 3)),
    Template("lgpl-2 notice", "lgpl-2.1", _GNU.format("Lesser General Public License", "2.1")),
    Template("lgpl-3 notice", "lgpl-3", _GNU.format("Lesser General Public License", 3)),
    Template("agpl-3 notice", "agpl-3", _GNU.format("Affero General Public License", 3)),
    Template("cc-by-nc notice", "cc-by-nc", f"under {_CC.format('BY-NC', 'BY-NC', 'Attribution-NonCommercial')}"),
    Template("cc-by-sa notice", "cc-by-sa", f"under {_CC.format('BY-SA', 'BY-SA', 'Attribution-ShareAlike')}"),
    Template("cc0 notice", "cc0", """<<var;name="kind";original="CC0 1.0";match="CC0 1.0|Creative Commons Zero">> <<beginOptional>>Universal<<endOptional>>"""),
)

TEMPLATES = PHRASES + TEXTS + NOTICES
