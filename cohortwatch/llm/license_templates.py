"""The built-in licence templates: names, one-line statements and the standard notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence pattern in template markup, with the label and confidence assigned to a match."""

    label: str
    confidence: float
    markup: str


# Confidence by match type: the licence name alone, the opening of its notice (the rest may differ),
# a "licensed under" statement, and the full notice.
NAMED, BEGUN, STATED, QUOTED = 0.5, 0.7, 0.8, 1.0


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


def _any_words(name: str, most: int, least: int = 1) -> str:
    return f'<<var;name="{name}";words="{least},{most}">>'


_VERB = _one_of(
    "verb", "licensed", "licenced", "released", "distributed", "published", "available"
)
_LICENSED_UNDER = f"{_VERB} under {_optional('the terms of')} {_optional(_one_of('article', 'the', 'a'))}"
_LICENSE = _one_of("spelling", "license", "licence")
_HOLDER = _any_words("holder", 15)

# The permission notices below are taken from the published licence texts.
_MIT = f"""
    {_optional(f"Copyright {_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_any_words("work", 12)}, to deal in the {_any_words("work", 2)} without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the {_any_words("work", 2)}, and to permit persons to whom the
    {_any_words("work", 3)} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_any_words("work", 1)}.
"""
_APACHE = f"""
    Licensed under the Apache License, Version 2.0 {_optional('(the "License")')};
    you may not use this {_any_words("work", 3)} except in compliance with the License.
"""
_BSD = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_any_words("bullet", 1, least=0)}
    Redistributions of source code must retain the {_optional("above")} copyright notice, this list
    of conditions and the following disclaimer.
"""
_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License"
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_notice(variant: str) -> str:
    return f"""
        is free software: you can redistribute it and/or modify it under the terms of the GNU
        {variant} General Public License {_optional(f"version {_any_words('version', 2)}")} as
        published by the Free Software Foundation
    """


_LESSER = _one_of("variant", "lesser", "library")
_LICENSE_NAMES = {
    "agpl": f"Affero General Public {_LICENSE}",
    "apache": f"Apache {_optional('Software')} {_LICENSE}",
    "bsd": f"BSD {_optional(_one_of('clauses', '2 clause', '3 clause'))} {_LICENSE}",
    "gpl": f"{_optional('GNU')} General Public {_LICENSE}",
    "isc": f"ISC {_LICENSE}",
    "lgpl": f"{_optional('GNU')} {_LESSER} General Public {_LICENSE}",
    "mit": f"MIT {_LICENSE}",
    "mpl": f"Mozilla Public {_LICENSE}",
    "cc0": "CC0 1.0",
}
_LICENSE_OPENINGS = {
    "agpl": _gnu_notice("Affero"),
    "apache": _APACHE,
    "bsd": _BSD,
    "gpl": _gnu_notice(""),
    "isc": _ISC,
    "lgpl": _gnu_notice(_LESSER),
    "mit": _MIT,
    "mpl": _MPL,
    "unlicense": _UNLICENSE,
}

# Typographic quotes are tokenised as part of the adjacent word.
_AS_IS = _one_of("quotes", "as is", "“as is”", "‘as is’", "‘‘as is’’")
_BULLET = _any_words("bullet", 1, least=0)
_HTTP = _one_of("scheme", "http", "https")
_NO_WARRANTY = f"""
    THE {_any_words("work", 3)} PROVIDED {_AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND {_one_of("spelling", "noninfringement", "non infringement")}. IN NO EVENT SHALL {_HOLDER} BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_any_words("work", 2)} OR THE USE OR
    OTHER DEALINGS IN THE {_any_words("work", 1)}.
"""
_APACHE_BODY = f"""
    You may obtain a copy of the License {_optional("in the LICENSE file, or")} at
    {_HTTP}://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an {_AS_IS} BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and
    limitations under the License.
"""
_BSD_ADVERTISING = f"""
    {_BULLET} All advertising materials mentioning features or use of this software must display the
    following {_one_of("spelling", "acknowledgement", "acknowledgment")}: This product includes
    software developed by {_HOLDER}.
"""
_BSD_ENDORSEMENT = f"""
    {_BULLET} {_optional("Neither")} the {_one_of("number", "name", "names")} {_HOLDER}
    {_optional(f"nor the names of {_any_words('whose', 3)} contributors")} may {_optional("not")} be
    used to endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_BODY = f"""
    {_BULLET} Redistributions in binary form must reproduce the {_optional("above")} copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
    {_optional(_BSD_ADVERTISING)} {_optional(_BSD_ENDORSEMENT)}
    THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} {_AS_IS} AND ANY
    {_one_of("spelling", "express", "expressed")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
    TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_BODY = f"""
    THE SOFTWARE IS PROVIDED {_AS_IS} AND {_HOLDER} {_one_of("number", "disclaims", "disclaim")} ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_MPL_BODY = f"""
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
    {_HTTP}://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_BODY = f"""
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means.
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication for
    the benefit of the public at large and to the detriment of our heirs and successors. We intend
    this dedication to be an overt act of relinquishment in perpetuity of all present and future
    rights to this software under copyright law.
    {_NO_WARRANTY}
"""


def _gnu_body(variant: str) -> str:
    version = f"""
        {_optional("either")} version {_any_words("version", 2)} {_optional("of the License")},
        {_optional(f"or {_optional('(at your option)')} any later version")}
    """
    return f"""
        {_optional(version)}.
        {_any_words("work", 5)} is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU {variant} General Public License for more details.
    """


# The required text that follows each opening.
_LICENSE_BODIES = {
    "agpl": _gnu_body("Affero"),
    "apache": _APACHE_BODY,
    "bsd": _BSD_BODY,
    "gpl": _gnu_body(""),
    "isc": _ISC_BODY,
    "lgpl": _gnu_body(_LESSER),
    "mit": _NO_WARRANTY,
    "mpl": _MPL_BODY,
    "unlicense": _UNLICENSE_BODY,
}

# The conditions of the Creative Commons licences, abbreviated and spelled out.
_CONDITIONS = {
    "by": ("by", "attribution"),
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": ("nd", "noderivatives", "noderivs"),
    "sa": ("sa", "sharealike", "share alike"),
}


def _creative_commons(label: str) -> str:
    conditions = [_one_of(part, *_CONDITIONS[part]) for part in label.split("-")[1:]]
    suffix = _one_of("version", "1.0", "2.0", "2.5", "3.0", "4.0", "license", "licence")
    return " ".join([_one_of("family", "cc", "creative commons"), *conditions, suffix])


_LICENSE_NAMES |= {
    label: _creative_commons(label)
    for label in (
        "cc-by",
        "cc-by-sa",
        "cc-by-nd",
        "cc-by-nc",
        "cc-by-nc-sa",
        "cc-by-nc-nd",
    )
}

TEMPLATES = (
    *(Template(label, NAMED, name) for label, name in _LICENSE_NAMES.items()),
    *(
        Template(label, STATED, f"{_LICENSED_UNDER} {name}")
        for label, name in _LICENSE_NAMES.items()
    ),
    *(Template(label, BEGUN, opening) for label, opening in _LICENSE_OPENINGS.items()),
    *(
        Template(label, QUOTED, f"{_LICENSE_OPENINGS[label]} {body}")
        for label, body in _LICENSE_BODIES.items()
    ),
    Template("all-rights-reserved", NAMED, "All rights reserved"),
)
