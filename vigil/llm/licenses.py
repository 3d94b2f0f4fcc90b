"""Licence scan by canonical digests.

A text is brought to one canonical form (case, punctuation, copyright lines
and equivalent spellings are levelled) and its digest is looked up among those
of known licence texts and notices.  A whole document, each of its paragraphs
and each of its lines count as a text, so a notice on a line of its own and the
header of a source file are found as well.  Long licences are kept in
``license_texts.json``, with and without what follows their terms.
"""

from __future__ import annotations

import json
import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import keyed

#: Equivalent spellings: what is written (lower case, punctuation gone), and the canonical form.
SPELLINGS = (("licence", "license"), (r"\bversion (?=\d)|\bv ?(?=\d)", ""), ("noncommercial", "non commercial"),
             ("https", "http"),
             (r"neither the names? of [^\n]{1,100}(?:\n[^\n]{1,100})?[ \n]nor[ \n]+the[ \n]+names[ \n]+of",
              "neither the name of the holder nor the names of"),
             (r"\b(?:regents|authors?|copyright[ \n]+(?:holders?|owners?))[ \n]+(and|or)[ \n]+contributors", "holder $1 contributors"))

#: Lines that differ between copies of one licence: copyright, reserved rights and titles.
_VARYING = (r"(?m)^[^\p{L}\p{N}\n©]*(?:(?:copyright|\(c\)|©|c\))[^\n]*(?:\d{4}|<year>|\[yyyy\])[^\n]*|all rights reserved\.?"
            r"|(?:the )?(?:mit|isc|zlib|apache|boost software|mozilla public|sil open font|gnu (?:lesser |library |affero )?general public"
            r"|(?:new |modified |revised |simplified )?bsd(?: [23]-clause)?(?: \"?(?:new|simplified|revised)\"?(?: or \"?revised\"?)?)?"
            r"|[23]-clause bsd) licen[cs]e(?:(?:,| -)? (?:version|v\.?) ?[\d.]+(?: - [^\n]{1,30})?)?(?: \([a-z0-9. -]+\))?"
            r"|the unlicense|creative commons legal code|(?:creative commons )?attribution-sharealike 4\.0 international|cc0 1\.0 universal"
            r")[ \t\r]*$|^[ \t]*\(?\d{1,2}[.)](?=[ \t])")

#: Licence notices as authors write them, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This work is licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)

#: Full texts of short licences, without title and copyright line.
TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
)

#: First paragraphs of the headers that licences prescribe for source files.
_GNU = ("This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
        "License as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.")
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the
Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of
the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0-or-later", _GNU.format(";", "", ";", "2")),
    ("GPL-3.0-or-later", _GNU.format(":", "", ",", "3")),
    ("LGPL-3.0-or-later", _GNU.format(":", "Lesser ", ",", "3")),
    ("AGPL-3.0-or-later", _GNU.format(":", "Affero ", ",", "3")),
)


def license_texts() -> list[tuple[str, str]]:
    """Identifier and full text of the long licences."""
    return [(name, text) for name, text in json.loads(pkgutil.get_data(__package__, "license_texts.json"))]


def canonical(text: Column) -> Column:
    """Lower case, spellings levelled, without copyright lines, titles, numbers
    of list items and punctuation; line breaks stay."""
    out = F.regexp_replace(F.lower(text), _VARYING, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for written, word in SPELLINGS:
        out = F.regexp_replace(out, written, word)
    return out


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " ")), 256)


#: Lists of licences up to this length are copied to the executors.
COPIED = 20_000


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` (sorted identifiers found), ``n_notices``
(distinct texts that matched) and ``whole_license`` (what the document as a
    whole is, else null) for every row of ``docs``.

    ``known`` has columns license and text; by default the notices and texts of
    this module.  Null and blank texts match nothing.  If one canonical text
    has two identifiers, both are listed and ``whole_license`` is the smaller.
    Notices inside a document that is a licence as a whole don't count.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame([*NOTICES, *HEADERS, *TEXTS, *license_texts()], "license string, text string")
    table = known.select("license", _digest(canonical(F.col("text"))).alias("digest")).filter(
        F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.array_sort(F.collect_set("license")).alias("names"))
    if known.limit(COPIED + 1).count() <= COPIED:
        table = F.broadcast(table)  # so only digests that it has are shuffled
    rows = keyed(docs, doc_id, text)
    level = rows.select("key", canonical(F.col("text")).alias("level"))
    texts = level.select("key", _digest(F.col("level")).alias("whole"), F.array_distinct(F.transform(
        F.filter(F.concat(F.split("level", "\n"), F.split("level", r"\n ?\n")), lambda x: F.trim(F.translate(x, "\n", " ")) != ""),
        _digest)).alias("texts"))
    digests = texts.select("key", "whole", F.explode(F.array_union("texts", F.array("whole"))).alias("digest"))
    whole = F.max(F.when(F.col("digest") == F.col("whole"), F.col("names")))
    found = digests.join(table, "digest").groupBy("key").agg(
        F.coalesce(whole, F.array_sort(F.array_distinct(F.flatten(F.collect_set("names"))))).alias("licenses"),
        F.when(whole.isNotNull(), 1).otherwise(F.countDistinct("digest")).alias("n_notices"), whole[0].alias("whole_license"))
    return rows.select("doc", "key").join(found, "key", "left").select(
        F.col("doc").alias("doc_id"), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "whole_license")
