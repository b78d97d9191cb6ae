"""Licence notices in texts, recognised sentence by sentence with DataFrame functions only."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.sources.tables import read_input

# Names that may follow a notice such as "Licensed under the", by licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"],
    "Zlib": ["zlib License", "zlib"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal", "CC0 1.0", "CC0"],
}
# Known licence sentences by identifier, as they stand in the public licence texts. One that begins or ends with
# "..." may begin or end inside a sentence.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-asf-terms": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "...may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0...",
    "zlib-origin": "The origin of this software must not be misrepresented;",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "...has waived all copyright and related or neighboring rights to...",
    "cc0-title": "CC0 1.0 Universal",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "reserved": "All rights reserved.",
}
# Licence rules: the identifiers that must follow each other, with only other text between them.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-terms", "apache-compliance"]),
    ("Apache-2.0", ["apache-asf-terms", "apache-compliance"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("EPL-2.0", ["epl-terms"]),
    ("Zlib", ["zlib-origin", "zlib-altered"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl2.1-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("all-rights-reserved", ["reserved"]),
]
# The words before a licence's name; "<notice>" stands for them in a known sentence.
NOTICE = (r"(?:(?:this \w+ is )?(?:released|licensed|distributed|available|published) under(?: the terms of)?(?: the| an?)?"
          r"|this \w+ is|spdx license identifier|license)")


def _add_gnu_licences() -> None:
    """The GNU licences: their names with a version, and the terms at the head of a file."""
    for short, full, version in (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
                                 ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")):
        full, number = f"GNU {full} Public License", version if "." in version else f"{version}.0"
        only, later = f"{short}-{number}-only", f"{short}-{number}-or-later"
        names = [f"{name}{v}" for v in {version, number} for name in (f"{full}, version ", f"{full} v", f"{full} ", f"{short}v", f"{short} v", f"{short} ")]
        NAMES.setdefault(only, []).extend([*names, *[f"{n} only" for n in names]])
        NAMES.setdefault(later, []).extend(f"{n} {end}" for n in names for end in ("or later", "or any later version", "or (at your option) any later version"))
        terms, by = "...you can redistribute it and/or modify it under the terms of the", "as published by the Free Software Foundation"
        for licence, sentence in ((later, f"{terms} {full} {by}, either version {version} of the License, or (at your option) any later version."),
                                  (only, f"{terms} {full} version {version} {by}."), (only, f"{terms} {full} {by}, version {version}."),
                                  (only, f"{terms} {full} {by}, version {version} of the License.")):
            SENTENCES[sentence] = sentence
            RULES.append((licence, [sentence]))


def _add_creative_commons() -> None:
    """The Creative Commons licences of versions 3.0 and 4.0 by their short and full names."""
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "Creative Commons " + "-".join(parts[p] for p in code.split("-"))
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            ends = ("", " License", f" {scope}", f" {scope} License", f" {scope} Public License")
            NAMES[f"CC-{code}-{version}"] = [f"CC {code} {version}", *[f"{full} {version}{end}" for end in ends]]


_add_gnu_licences()
_add_creative_commons()
for _licence, _names in NAMES.items():
    for _name in _names:
        for _end in ("", " licensed"):
            SENTENCES[f"notice of {_name}{_end}"] = f"<notice> {_name}{_end}"
            RULES.append((_licence, [f"notice of {_name}{_end}"]))


def normalised(sentence: str) -> str:
    """The lower-case words of a known sentence, with one blank between any two."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def _marked(text: Column) -> Column:
    """The lower-case words of a text, with a line feed between two where a sentence may begin or end, else a blank."""
    # Looking for the plus sign or blank first spares most characters a look at what stands before them.
    later = F.regexp_replace(F.lower(text), r"(?=\+)(?<=\d)\+", " or later")
    cut = F.regexp_replace(later, r"(?=\s)(?:(?<=[.;:!?]|\b\w\)|license,)\s+|[\r\n]+)", "\n")
    words = F.regexp_replace(cut, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?\n[ \n]*", "\n")


def _tree(phrases: list[list[str]]) -> str:
    """Matches any of the lists of parts, the earlier first; shared beginnings are read once."""
    by_first = {}
    for first, *rest in phrases:
        by_first.setdefault(first, []).extend([rest] if rest else [])
    parts = [first + (_tree(rest) if rest else "") for first, rest in by_first.items()]
    return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"


def _pattern(sentences: list[str]) -> str:
    """Matches a known sentence, the longest first, and the mark before it, however its lines are broken."""
    phrases = []
    for s in sorted(sentences, key=lambda s: (s.startswith("<notice>"), -len(normalised(s)), s)):
        first, *words = normalised(s).split(" ")
        if s.startswith("<notice>"):
            first = NOTICE.replace(" ", "[ \n]").removesuffix("[ \n]")
        begin, end = "" if s.startswith("...") else r"(?<=\n)", r"(?=[ \n])" if s.endswith("...") else r"(?=\n)"
        phrases.append([begin, first, *["[ \n]" + w for w in words], end])
    return "[ \n]" + _tree(phrases)


def _constant(table: dict, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(table)), f"map<string, {kind}>")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: dict[str, str] | None = None,
                  rules: list | None = None) -> DataFrame:
    """The licences named in each row: id, ``n_sentences`` (known licence sentences) and ``licences``,
    distinct and sorted.

    Covered are, as notices, file headers or licence texts: MIT, Apache-2.0, BSD with two to four clauses, ISC,
    GPL-2.0 and 3.0, LGPL-2.0, 2.1 and 3.0, AGPL-3.0 (each "only" or "or later"), MPL-2.0, EPL-2.0, BSL-1.0, Zlib,
    Unlicense, CC0-1.0, the six Creative Commons licences in versions 3.0 and 4.0, and "All rights reserved", which
    is also named beside a licence. Other licences are not recognised; ``sentences`` and ``rules`` replace the tables.

    A known sentence counts where it begins and ends at a line end, after ``. ; : ! ?`` or "license," followed by
    white space, or after a list mark such as ``1)``. Inside it, line breaks, comment marks and punctuation of any length make no difference. The known
    sentences give the document's sequence of identifiers; a rule matches where its identifiers stand next to
    each other in it. A match inside a longer one is dropped. Rows with null or empty texts have none; repeated
    rows give equal rows. Each text is read on its own, so no row is moved.
    """
    known = {normalised(text): name for name, text in (sentences or SENTENCES).items()}
    by_ids = {"\n".join(ids): {"n": len(ids), "licence": name} for name, ids in reversed(rules or RULES)}
    most = max(rule["n"] for rule in by_ids.values())
    names, licences = _constant(known, "string"), _constant(by_ids, "struct<n: int, licence: string>")

    found = F.regexp_extract_all(_marked(F.col(text_col)), F.lit(_pattern(list((sentences or SENTENCES).values()))), F.lit(0))
    words = F.transform(found, lambda s: F.translate(F.substring(s, 2, 1 << 30), "\n", " "))
    ids = F.transform(words, lambda s: F.coalesce(F.element_at(names, s), F.element_at(names, F.regexp_replace(s, "^" + NOTICE, "notice"))))
    rows = docs.select(F.col(id_col), F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))
    longest = F.transform("ids", lambda _, i: F.coalesce(*[
        F.element_at(licences, F.array_join(F.slice("ids", i + 1, n), "\n")) for n in range(most, 0, -1)]))
    matched = rows.select(id_col, "ids", longest.alias("matches"))
    reach = lambda i, back: F.coalesce(F.get("matches", i - back)["n"], F.lit(0)) - back
    whole = F.filter("matches", lambda m, i: m.isNotNull() & (m["n"] > F.greatest(F.lit(0), F.lit(0), *[reach(i, b) for b in range(1, most)])))
    return matched.select(id_col, F.size("ids").cast("long").alias("n_sentences"),
                          F.array_sort(F.array_distinct(F.transform(whole, lambda m: m["licence"]))).alias("licences"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return find_licences(read_input(spark, folder, "documents"))
