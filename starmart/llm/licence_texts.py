"""Known licence texts and the short notices that name a licence, by SPDX identifier.

Long licences are kept as published, in ``licence_files``.
"""

from pathlib import Path

AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software. "
) + AS_IS
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
ISC_END = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."


def _notices(*names: str) -> list[str]:
    """The usual one-line notices for a licence of these names."""
    openings = ("Licensed under the", "Released under the", "This work is licensed under the", "Distributed under the")
    return [f"{opening} {name}" for name in names for opening in (*openings, *(o.removesuffix(" the") for o in openings))]


def _published(name: str, end: str = "END OF TERMS AND CONDITIONS") -> list[str]:
    """A published licence, and the same without what follows its terms."""
    text = (Path(__file__).parent / "licence_files" / f"{name}.txt").read_text(encoding="utf-8")
    terms, mark, _ = text.partition(end)
    return [text, terms + mark, terms] if mark else [text]


def _bsd() -> list[str]:
    """The 3-clause BSD licence with its clauses numbered or not, for one holder or several."""
    texts = []
    for one, two, three in (("1. ", "2. ", "3. "), ("", "", "")):
        for holders in ("HOLDERS", "HOLDER"):
            for liable in ("HOLDERS", "HOLDER"):
                for name in ("the copyright holder", "the copyright holders", "the <organization>"):
                    texts.append(
                        "Redistribution and use in source and binary forms, with or without modification, are permitted "
                        f"provided that the following conditions are met: {one}Redistributions of source code must retain "
                        "the above copyright notice, this list of conditions and the following disclaimer. "
                        f"{two}Redistributions in binary form must reproduce the above copyright notice, this list of "
                        "conditions and the following disclaimer in the documentation and/or other materials provided with "
                        f"the distribution. {three}Neither the name of {name} nor the names of its contributors may be used "
                        "to endorse or promote products derived from this software without specific prior written "
                        f'permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT {holders} AND CONTRIBUTORS "AS IS" AND ANY '
                        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
                        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
                        f"{liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
                        "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
                        "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
                        "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
                        "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
                    )
    titles = ("", "BSD 3-Clause License ", "The 3-Clause BSD License ")
    return [title + text for title in titles for text in texts]


APACHE_LINE = 'Licensed under the Apache License, Version 2.0 (the "License");'
APACHE_USE = f"{APACHE_LINE} you may not use this file except in compliance with the License."
APACHE_HEADER = (
    f"{APACHE_USE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
# The header's last line, which names the licence by itself, and the whole header.
MPL_LINE = "file, You can obtain one at http://mozilla.org/MPL/2.0/."
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    f"distributed with this {MPL_LINE}"
)


def _gpl_headers(version: int) -> list[str]:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
        "for more details. You should have received a copy of the GNU General Public License along with this program; if not, "
    )
    address = "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
    return [header + "see <http://www.gnu.org/licenses/>.", header + address]


KNOWN = {
    "MIT": [MIT, f"MIT License {MIT}", f"The MIT License (MIT) {MIT}", *_notices("MIT License")],
    "ISC": [ISC_GRANT + ISC_NOTICE + ISC_END, f"ISC License {ISC_GRANT}{ISC_NOTICE}{ISC_END}", *_notices("ISC License")],
    "0BSD": [f"{ISC_GRANT}.{ISC_END}", *_notices("Zero-Clause BSD License")],
    "Apache-2.0": [
        *_published("Apache-2.0"),
        *(APACHE_LINE, APACHE_USE, APACHE_HEADER),
        *_notices("Apache License, Version 2.0", "Apache License 2.0"),
    ],
    "GPL-2.0": [*_published("GPL-2.0"), *_gpl_headers(2), *_notices("GNU General Public License, version 2", "GPL version 2")],
    "GPL-3.0": [*_published("GPL-3.0"), *_gpl_headers(3), *_notices("GNU General Public License, version 3", "GPL version 3")],
    "BSD-3-Clause": [*_bsd(), *_notices("BSD 3-Clause License", "3-Clause BSD License")],
    "MPL-2.0": [
        *_published("MPL-2.0", "Exhibit A - Source Code Form License Notice"),
        *(MPL_LINE, MPL_HEADER),
        *_notices("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    ],
    "CC-BY-4.0": _notices("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": [
        *_published("CC-BY-SA-4.0"),
        *_notices("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ],
    "CC-BY-NC-4.0": _notices("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": [*_published("CC0-1.0"), *_notices("CC0 1.0")],
}
