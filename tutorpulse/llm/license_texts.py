"""Wording of common public licenses, as templates for ``licenses``.

Case, punctuation and line breaks don't count. ``[words]`` may be missing and ``{n}`` stands for up
to n words, such as the name of a copyright holder.
"""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
[1.] Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
[2.] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NAMES = """
[3.] Neither the name of {12} nor the names of {4} contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {12} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

LICENSE_TEXTS = {
    "bsd-2-clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER,
    "isc": """
Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {12} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {12} BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    "zlib": """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
[1.] The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
[2.] Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
[3.] This notice may not be removed or altered from any source distribution.
""",
    "unlicense": """
Free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
""",
    "apache-2.0-notice": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use {3} except in
compliance with the License. You may obtain a copy of the License at
[http://www.apache.org/licenses/LICENSE-2.0] [https://www.apache.org/licenses/LICENSE-2.0]
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "gpl-or-later": """
GNU General Public License as published by the Free Software Foundation, either version {1} of the
License, or (at your option) any later version
""",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "mpl-2.0": """
subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with {2} file, You can obtain one at
""",
    "cc-by-4.0": "Creative Commons Attribution 4.0 [International]",
    "cc-by-sa-4.0": "Creative Commons Attribution ShareAlike 4.0 [International]",
}
