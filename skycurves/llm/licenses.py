"""Licence texts by canonical digest.

Texts are brought to one form: lower case, British spellings and ``http`` links as their
common equivalents, copyright statements removed, punctuation and white space reduced to single spaces.
Equal forms have equal digests, so a hash join finds every text that is a known licence or
notice, whatever its layout.  All steps are SQL expressions.

Known as full texts are MIT, ISC, BSD-2-Clause, BSD-3-Clause, Apache-2.0, MPL-2.0, GPL-2.0, GPL-3.0,
LGPL-2.1, LGPL-3.0, CC0-1.0 and CC-BY-SA-4.0.  Notices are known for these, for AGPL-3.0 and for the other
Creative Commons 4.0 licences, whose full texts are not known.  Texts with changed terms match nothing.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts without punctuation, as (variant, common form).
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"), ("acknowledgement", "acknowledgment"), ("favour", "favor"),
    ("organisation", "organization"), ("merchantibility", "merchantability"), ("whilst", "while"),
    ("per cent", "percent"), ("https ", "http "),
    ("59 temple place suite 330 boston ma 02111 1307", "51 franklin street fifth floor boston ma 02110 1301"),
]

#: A copyright statement: the word with (c), a sign, a year or a blank for one, up to the end of the
#: holder's line or to the terms that follow on it.  The foundation's statement may go on with its address.
STATEMENT = (
    r"\bcopyright\s*(?:\(c\)|©)[\d,\s]*free software foundation(?s:.{0,200}?)(?=everyone is permitted)"
    r"|\bcopyright\s*(?:\(c\)|©)?\s*[\[<{]?(?:year|yyyy)[\]>}]?\s+[\[<{]?name\s+of\s+(?:copyright\s+owner|author)[\]>}]?"
    r"|(?:\bcopyright\s*(?:\(c\)|©|(?=\d{4})|[\[<{]\s*(?:yyyy|year))|(?:\(c\)|©)\s*(?=\d{4}))"
    r".*?(?:all\s+rights\s+reserved.*?)?(?=\n|\z|permission is hereby|permission to use|redistribution and use|licen[cs]ed under|everyone is permitted"
    r"|this program|this library|gnomovision comes)"
    r"|(?m:^\W*all rights reserved\W*$)")

#: Known licences: short identifier and text.  Short notices name a licence; the others grant it.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]


#: Headings under which short licences are published; they are also published without one.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause New or Revised License"],
}

#: Names by which notices call a licence, besides its identifier.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
}
_GNU = [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: How notices begin, without punctuation; all of these count as "licensed under".
LEAD = (r"^(?:(?:(?:this|the) (?:work|project|software|program|library|package|code|file|document|text|page|article|content) is )?"
        r"(?:licensed|released|distributed|published|available) under (?:the terms of )?(?:the |an? )?"
        r"|(?:spdx license identifier|license) )")


def known_texts() -> list[tuple[str, str]]:
    """Identifier and text of all known licences and notices, in the forms in which they are published."""
    full = [(name, text) for name, text in KNOWN if name in HEADINGS and text.startswith(HEADINGS[name][0] + "\n")]
    full = [(name, text.split("\n", 1)[1]) for name, text in full]
    full += [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    texts = list(KNOWN)
    for name, text in full:
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        bodies = {text, terms, terms + end, re.sub(r"(?m)^\d\. ", "* ", text) if name.startswith("BSD") else text}
        texts += [(name, f"{heading}\n\n{body}") for heading in ("", *HEADINGS.get(name, [])) for body in sorted(bodies)]

    names = {name: [name, f"{name} License", *called] for name, called in NAMES.items()}
    for short, kind, version in _GNU:
        called, number = f"{kind} Public License", version.removesuffix(".0")
        names[f"{short}-{version}"] = [f"{short}-{version}", f"{short}v{number}", *(
            f"{gnu}{called}{v}{n}" for gnu in ("GNU ", "") for v in (", version ", " v", " ") for n in {number, version})]
        for subject in ("program", "library", "file", "software"):
            for later in ("either version {} of the License, or (at your option) any later version", "version {} of the License",
                          "version {}"):
                texts += [(f"{short}-{version}", f"This {subject} is free software; you can redistribute it and/or modify it under "
                           f"the terms of the GNU {called} as published by the Free Software Foundation; {later.format(n)}.")
                          for n in {number, version}]
    for short, called in _COMMONS.items():
        names[f"CC-{short}-4.0"] = [f"CC-{short}-4.0", f"CC {short} 4.0", f"CC {short} 4.0 License", *(
            f"Creative Commons {called} 4.0{area}{end}" for area in ("", " International") for end in ("", " License"))]
    for name, called in names.items():
        texts += [(name, f"Licensed under {c}") for c in called]
    texts += [(name, f"SPDX-License-Identifier: {name}-{end}") for name in names if "GPL" in name for end in ("only", "or-later")]
    return texts + [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                       "compliance with the License."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                    "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ]


def canonical(text: Column) -> Column:
    """The common form of a licence text; empty for null and for texts of copyright statements alone."""
    form = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), STATEMENT, " ")
    form = F.trim(F.regexp_replace(F.replace(form, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " "))
    for variant, common in EQUIVALENT:
        form = F.replace(form, F.lit(variant), F.lit(common))
    return F.regexp_replace(form, LEAD, "licensed under ")


def known_licenses(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest and identifier of each known text, one row per digest."""
    rows = spark.createDataFrame(known_texts() if known is None else known, "license string, text string")
    return rows.groupBy(_digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))


def _digest(text: Column) -> Column:
    """Digest of the common form; null for texts without letters or digits."""
    form = canonical(text)
    return F.when(form != "", F.sha2(form, 256))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licence that each whole text is, and those that whole lines or paragraphs of it name.

    Returns one row per row of ``docs``: ``doc_id``, ``digest`` of the whole text, ``license`` (null when
    the text is no known licence) and ``notices``, the distinct licences these name, sorted.  Null
    texts and texts without letters or digits have no digest and no licence.

    Whole texts are joined to ``known`` by digest.  Lines and paragraphs are looked up in place, in a
    map of the known digests, so nothing but ids and digests leaves the scan.
    """
    whole = F.coalesce("text", F.lit(""))
    paragraphs = F.filter(F.split(whole, r"\n[^\p{L}\p{N}\n]*\n"), lambda part: part.contains("\n"))
    about = F.filter(F.concat(F.split(whole, r"\n"), paragraphs), lambda part: part.rlike("(?i)licen[cs]|permission"))
    notices = {r["digest"]: r["license"] for r in known.collect()}
    names = F.create_map(*(F.lit(x) for pair in sorted(notices.items()) for x in pair)) if notices else None
    named = F.transform(about, lambda line: F.element_at(names, _digest(line))) if notices else F.array().cast("array<string>")
    scanned = docs.select("doc_id", _digest(F.col("text")).alias("digest"),
                          F.array_sort(F.array_distinct(F.array_compact(named))).alias("notices"))
    return scanned.join(known, "digest", "left").select("doc_id", "digest", "license", "notices")
