"""Licence texts and notices in documents, found by canonical digests.

Texts are brought into a canonical form without case, punctuation, copyright
lines and differences of spelling. Notices are short and match a whole text, a
paragraph (between blank lines) or a line. Longer licence texts may stand
anywhere: where a document has the first words of one, the digest of as many
words as the licence has is looked up among those of known texts. So only
complete texts and notices match, wherever lines and paragraphs break.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Licence identifiers with the names that notices give them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}
#: How notices introduce a licence.
PHRASES = [
    f"{what}{how} under the {{}}"
    for what in ("", "This work is ", "This software is ", "This project is ", "This file is ", "This document is ")
    for how in ("licensed", "released", "distributed")
]
#: Complete texts, without their copyright lines.
TEXTS = {
    "reserved": "All rights reserved.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEXTS["BSD-2-Clause"] = _BSD.format("")
TEXTS["BSD-3-Clause"] = _BSD.format("""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
""")
_GNU = [
    "free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version",
    "free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation, version {1} of the License",
    "free software: you can redistribute it and/or modify it under the terms of the GNU {0} version {1} as published by the Free Software Foundation",
]
#: What files say at their top instead of the whole licence.
HEADERS = [
    *(("AGPL-3.0", x.format("Affero General Public License", "3")) for x in _GNU),
    *(("GPL-2.0", x.format("General Public License", "2")) for x in _GNU),
    *(("GPL-3.0", x.format("General Public License", "3")) for x in _GNU),
    *(("LGPL-2.1", x.format("Lesser General Public License", "2.1")) for x in _GNU),
    *(("LGPL-3.0", x.format("Lesser General Public License", "3")) for x in _GNU),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
]
#: Long licences, each in a file of the folder ``licenses``.
FILES = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
#: Lines that name the owner of the copyright; other lines may begin with the word as well.
COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}©\n(]*(?:(?i:copyright)?[ \t:]*©|(?i:copyright)[ \t:]*(?i:\(c\)|by\b|[<\[{(]?(?:\d{4}|y{4}|year))"
    r"|\([cC]\)[ \t]*(?i:copyright|[<\[{(]?(?:\d{4}|y{4}|year))|Copyright (?!Holder|Owner|Notice|Licen|Law|Act\b|Statement|Interest)\p{Lu})[^\n]*\n?"
)
#: Spellings that mean the same in licences: a pattern and what it becomes.
SPELLINGS = [
    ("licen[cs]", "licens"),
    ("sublicens", "sub licens"),
    ("non ?commercial", "noncommercial"),
    ("non ?infringement", "noninfringement"),
    (r"\bv(?:ersion)? ?(?=[0-9])", ""),
    ("https?", "http"),
    ("modify and or distribute", "modify and distribute"),
    ("copyright (?:holders|owners?)", "copyright holder"),
    ("neither the names? of (?:[^ ]+ ){1,15}?nor the names of (?:its|their|any|other) ", "neither the name of the copyright holder nor the names of its "),
    (r"including the next paragraph ", ""),
]
#: First letters of words that the canonical form drops or changes.
LOOSE_HEADS = ["the", "v", "ver", *(f"v{i}" for i in range(10)), *(f"v{i}{j}" for i in range(10) for j in range(10))]
#: Texts of so many words are found anywhere, by their first OPENING words.
RUNNING = 20
OPENING = 6
#: Words before a licence that can be its title.
TITLE = 12


def canonical(text: Column) -> Column:
    """Lower-case words and numbers with one space between; copyright lines are dropped."""
    text = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT, "")), r"[^\p{L}\p{N}]+", " ")
    for pattern, form in SPELLINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.trim(F.regexp_replace(text, r"\bthe (?=cc |gpl|lgpl|agpl|mpl)", ""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the built-in texts and headers, and of notices for every name."""
    notices = [(key, phrase.format(name)) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    texts = [*TEXTS.items(), *HEADERS]
    # The numbers of the conditions are often left out or dots instead.
    texts += [(key, re.sub(r"(?m)^\d\. ", "", text)) for key, text in TEXTS.items() if key.startswith("BSD")]
    for key in FILES:
        text = resources.files("epochlens.llm").joinpath("licenses", f"{key}.txt").read_text("utf-8")
        texts.append((key, text))
        # The terms also stand without the preamble and the advice on how to apply them.
        if terms := re.search(r"(?s)[^\n]*TERMS AND CONDITIONS.*END OF TERMS AND CONDITIONS", text):
            texts.append((key, terms[0]))
    return spark.createDataFrame([*notices, *texts], "license string, text string")


def _running(words: Column, lengths: dict[str, list[int]], titles: list[str]) -> Column:
    """A candidate for each place with the first words of a long text, and each length of such texts."""
    known = F.create_map(*(x for opening, sizes in lengths.items() for x in (F.lit(opening), F.array(*map(F.lit, sizes)))))
    opening = lambda i: F.array_join(F.slice(words, i, OPENING), " ")
    before = lambda i: F.regexp_replace(F.array_join(F.slice(words, 1, i - 1), " "), "(?:^| )all rights reserved$", "")

    def candidate(i: Column, n: Column) -> Column:
        alone = (i <= TITLE + 1) & (i + n - 1 == F.size(words)) & before(F.least(i, F.lit(TITLE + 1))).isin(["", *titles])
        return _candidate(F.array_join(F.slice(words, i, n), " "), alone, F.lit(True), i, i + n)

    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words) - (OPENING - 1), F.lit(1))), lambda i: F.map_contains_key(known, opening(i)))
    return F.flatten(F.transform(starts, lambda i: F.transform(F.filter(known[opening(i)], lambda n: i + n - 1 <= F.size(words)), lambda n: candidate(i, n))))


def _candidate(form: Column, whole: Column, place: Column, start: Column, end: Column) -> Column:
    return F.struct(F.sha2(form, 256).alias("digest"), whole.alias("whole"), place.alias("place"), start.cast("int").alias("start"), end.cast("int").alias("end"))


def scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, license, whole_text, n_places) for each document and licence found in it.

    ``known`` has the columns license and text. ``whole_text`` tells that the
    document is nothing but the licence, its title and copyright lines;
    ``n_places`` counts long texts, and lines and paragraphs of several lines
    that are notices. Null and empty texts match nothing. A text that is listed
    under several licences counts for each.
    """
    listed = known.select("license", canonical(F.col("text")).alias("form")).where("form <> ''").distinct()
    listed = listed.withColumn("n", F.size(F.split("form", " "))).withColumn("running", F.col("n") >= RUNNING)
    lengths: dict[str, list[int]] = {}
    for r in listed.where("running").select(F.substring_index("form", " ", OPENING).alias("opening"), "n").distinct().collect():
        lengths.setdefault(r["opening"], []).append(r["n"])
    names = [(f"{the}{name}{more}",) for key, names in NAMES.items() for name in names for the in ("", "The ") for more in ("", f" ({key})")]
    titles = [r[0] for r in docs.sparkSession.createDataFrame(names, "name string").select(canonical(F.col("name"))).distinct().collect()]
    # Only parts that begin like a known notice need the canonical form.
    heads = [r["head"] for r in listed.where("not running").select(F.substring("form", 1, 3).alias("head")).distinct().collect()]
    first = F.lower(F.regexp_extract("part.text", r"[\p{L}\p{N}]{1,3}", 0))
    text = F.regexp_replace(text_col, COPYRIGHT, "")
    part = lambda kind: lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("text"))
    own = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.explode(F.array(text)).alias("plain"))
    paragraphs = F.filter(F.split("plain", r"\n[^\S\n]*\n\s*"), lambda p: p.contains("\n"))
    parts = F.concat(F.array(part("text")(F.col("plain"))), F.transform(paragraphs, part("paragraph")), F.transform(F.split("plain", "\n"), part("line")))
    whole = F.col("kind") == "text"
    forms = (
        own.select(id_col, F.explode(parts).alias("part"))
        .where((F.col("part.kind") == "text") | first.isin([*heads, *LOOSE_HEADS]))
        .select(id_col, "part.kind", F.explode(F.array(canonical(F.col("part.text")))).alias("form"))
    )
    notice = F.array(F.struct(F.lit(False).alias("running"), _candidate(F.col("form"), whole, ~whole, F.lit(None), F.lit(None)).alias("c")))
    if lengths:
        opened = whole & F.col("form").rlike(rf"\b(?:{'|'.join(lengths)})\b")
        forms = forms.select(id_col, "kind", "form", F.explode(F.array(F.when(opened, F.split("form", " ")))).alias("words"))
        long = F.transform(_running(F.col("words"), lengths, titles), lambda c: F.struct(F.lit(True).alias("running"), c.alias("c")))
        notice = F.when(F.col("words").isNull(), notice).otherwise(F.concat(notice, long))
    found = forms.select(id_col, F.explode(notice).alias("x")).select(id_col, "x.*")
    hits = found.select(id_col, "running", "c.*").join(listed.select("license", "running", F.sha2("form", 256).alias("digest")), ["digest", "running"])
    # A header inside the licence's own text is no place of its own.
    earlier = Window.partitionBy(id_col, "license", "running").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.col("running") & (F.coalesce(F.max("end").over(earlier), F.lit(0)) >= F.col("end"))
    return (
        hits.withColumn("inside", inside)
        .groupBy(id_col, "license")
        .agg(F.max("whole").alias("whole_text"), F.sum((F.col("place") & ~F.col("inside")).cast("long")).alias("n_places"))
    )
