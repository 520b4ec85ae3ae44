"""Finding licence texts and notices in documents by digests of their canonical form.

A text is brought to a canonical form: lower case, copyright lines dropped, spellings
that licences treat as equal made one, and punctuation and white space reduced to single
blanks. Texts with equal forms have equal digests, so whole documents and whole lines
are looked up in a table of known licences by one hash join.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences by identifier, under the names that notices call them.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0", 'the Apache License, Version 2.0 (the "License")'],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "Unlicense": ["the Unlicense"],
} | {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"the Creative Commons {kind} {version} License"]
    for kind, version in product(["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"], ["3.0", "4.0"])
}
#: What notices say before the name.
NOTICES = [
    "{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Published under {}",
    "This work is licensed under {}", "This work is released under {}", "This software is licensed under {}",
    "This software is released under {}", "This project is licensed under {}", "SPDX-License-Identifier: {}",
]
#: Short texts that follow an optional title and copyright lines.
SHORT_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}
#: The BSD licences, with places for the items' numbers, the third item, and who gives no warranty and isn't liable.
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY {giver} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {liable} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD = "{2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
BSD_PARTIES = [
    ("the copyright holders and contributors", "the copyright holder or contributors"),
    ("the copyright holders and contributors", "the copyright owner or contributors"),
    ("the copyright holders and contributors", "the copyright holders or contributors"),
    ("the regents and contributors", "the regents or contributors"),
    ("the author and contributors", "the author or contributors"),
    ("the author", "the author"),
]
#: Where the Free Software Foundation had its office when a copy of the GPL was made.
FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA",
]
#: After this line, licences say how to apply them; copies often leave that out.
LAST_TERMS = "END OF TERMS AND CONDITIONS"
#: Lines, in lower case, that name a copyright holder. Wrapped sentences and items (c) of lists aren't among them.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\r\n]*?(?:copyright\b[^\p{L}\p{N}\r\n]*(?:\(c\)|©|\d{4}|yyyy|year\b|by\b|the\b|.*\b(?:19|20)\d\d\b)"
    r"|©|\(c\).*\b(?:19|20)\d\d\b|all rights reserved\W*$).*$"
)
#: Words that licence texts spell in more than one way, and the spelling kept.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "organisation": "organization", "favour": "favor", "judgement": "judgment", "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability", "noncommercial": "non commercial", "https": "http",
}


def canonical(text: Column) -> Column:
    """The canonical form of a text; null for null."""
    form = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    form = F.concat(F.lit(" "), F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for found, kept in SPELLINGS.items():
        form = F.replace(form, F.lit(f" {found} "), F.lit(f" {kept} "))
    # The BSD licence's third item names the holder.
    return F.trim(F.regexp_replace(form, r" neither the names? of .{1,200}? nor the names of (?:its|any|the) contributors ", " neither holder nor contributors "))


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of all full texts, in the versions that are in use."""
    short = list(SHORT_TEXTS.items())
    for (giver, liable), items in product(BSD_PARTIES, [("1.", "2.", "3."), ("*", "*", "*"), ("a.", "b.", "c."), ("(1)", "(2)", "(3)")]):
        for licence, third in (("BSD-2-Clause", ""), ("BSD-3-Clause", BSD_THIRD.format(*items))):
            short.append((licence, BSD_TEXT.format(*items, third=third, giver=giver, liable=liable)))
    titles = {licence: ["", *names, *(name.removeprefix("the ") for name in names)] for licence, names in LICENCE_NAMES.items()}
    found = [(licence, f"{title}\n\n{text}") for licence, text in short for title in titles[licence]]
    for file in files("ratewise.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        for version in {text.replace(FSF_ADDRESSES[0], address) for address in FSF_ADDRESSES}:
            terms, last, _ = version.partition(LAST_TERMS)
            found += [(licence, version), (licence, terms), (licence, terms + last)]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the full texts and of every notice that the phrases and names make up."""
    notices = [(licence, notice.format(name)) for licence, names in LICENCE_NAMES.items() for name in names for notice in NOTICES]
    return spark.createDataFrame([*full_texts(), *notices], "licence string, text string")


def find_licences(documents: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that are a known licence or hold one as a whole line.

    ``known`` has (licence, text). Returns id, ``line`` (from 1; 0 where the whole document
    is the licence) and ``licence``, a row for each find. Null and blank texts and lines
    match nothing. Repeated rows and rows with a null id are found like others. If two
    licences have the same canonical text, the first by name is returned.
    """
    digest = F.sha2(canonical(F.col("text")), 256)
    digests = known.where(F.length(canonical(F.col("text"))) > 0).groupBy(digest.alias("digest")).agg(F.min("licence").alias("licence"))
    whole = documents.select(F.col(id_col).alias("id"), F.lit(0).alias("line"), F.col(text_col).alias("text"))
    lines = documents.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, r"\r\n|\r|\n")).alias("line", "text"))
    several = whole.where(F.col("text").rlike(r"[\r\n]"))
    parts = several.union(lines.withColumn("line", F.col("line") + 1))
    found = parts.withColumn("digest", digest).join(digests, "digest")
    return found.select(F.col("id").alias(id_col), "line", "licence")
