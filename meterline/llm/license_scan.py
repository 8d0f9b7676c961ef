"""Licence recognition by sentences, in DataFrame expressions alone.

A text is cut into sentences, which are folded to lower-case words. Known licence sentences have
identifiers; each licence is an ordered rule of them. A rule matches when its identifiers follow
one another in the text's sequence of known sentences, whatever unknown text lies between. Known
sentences are cut like the texts; one that falls into several parts has an identifier for each. Each
text is handled in its own row, so the scan needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import read_table

#: Known licence sentences, by identifier.
SENTENCES = {
    "apache2-notice": "Licensed under the Apache License, Version 2.0",
    "apache2-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache2-use": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"
    " (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT'
    " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by4-notice": "Licensed under CC BY 4.0",
    "cc-by-sa4-notice": "Licensed under CC BY-SA 4.0",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"
    " (at your option) any later version",
    "agpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or"
    " (at your option) any later version",
    "lgpl21-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License,"
    " or (at your option) any later version",
    "lgpl-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
    " fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
    " the following disclaimer",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission",
}

#: Ordered rules: a licence and the sentences that must follow one another.
RULES = [
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-header", "apache2-use"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl-redistribute", "gpl-warranty"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-condition", "mit-as-is"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-notice"]),
    ("CC-BY-4.0", ["cc-by4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-notice"]),
    ("BSD-3-Clause", ["bsd-conditions", "bsd-source", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-conditions", "bsd-source"]),
    ("GPL-2.0", ["gpl2-redistribute", "gpl-warranty"]),
    ("AGPL-3.0", ["agpl3-redistribute", "gpl-warranty"]),
    ("LGPL-2.1", ["lgpl21-redistribute", "lgpl-warranty"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-permission"]),
    ("Unlicense", ["unlicense"]),
]

#: Creative Commons 4.0 licences with the words of their notices.
CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
for _licence, _words in CREATIVE_COMMONS.items():
    for _article in ("a", "the"):
        _name = f"{_licence.lower()}-{_article}"
        SENTENCES[_name] = f"This work is licensed under {_article} Creative Commons {_words} 4.0 International License"
        RULES.append((_licence, [_name]))

#: One-line notices in source files; GNU licences also come with a suffix there.
SPDX = "SPDX-License-Identifier: "
for _licence in dict.fromkeys(name for name, _ in list(RULES)):
    for _suffix in ("", "-only", "-or-later") if "GPL" in _licence else ("",):
        SENTENCES[f"spdx-{_licence}{_suffix}"] = f"{SPDX}{_licence}{_suffix}"
        RULES.append((_licence, [f"spdx-{_licence}{_suffix}"]))

SENTENCE_END = r"[.:;!?](?=\s|$)|\n\s*\n|(?<=[.:;!?\x22'])\n"
CUES = r"(?i)licen[sc]|warrant|redistribut|copyright|free\s+software|public\s+domain"


def folded_text(sentence: str) -> str:
    """A known sentence as :func:`folded` makes it."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def sentence_parts(sentence: str) -> list[str]:
    """The folded parts into which a known sentence is cut, without those that hold no cue word."""
    parts = re.split(SENTENCE_END, sentence.replace(SPDX, SPDX.replace(":", "")))
    return [folded_text(part) for part in parts if re.search(CUES, part)]


#: Identifier of each known part; licences share some. A sentence in one part keeps its name.
PARTS: dict[str, str] = {}
for _name, _sentence in SENTENCES.items():
    _parts = sentence_parts(_sentence)
    for _number, _part in enumerate(_parts, 1):
        PARTS.setdefault(_part, _name if len(_parts) == 1 else f"{_name}-{_number}")


def folded(sentence: Column) -> Column:
    """Lower-case words and numbers of a sentence, one blank apart."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    Every part of a known sentence holds a cue word, so the rest is skipped before folding.
    """
    joined = F.replace(text, F.lit(SPDX), F.lit(SPDX.replace(":", "")))
    cued = F.filter(F.split(joined, SENTENCE_END), lambda s: s.rlike(CUES))
    # A licence line may follow a line without end mark: each line counts as a sentence as well.
    lines = F.flatten(F.transform(cued, lambda s: F.when(s.contains("\n"), F.array_append(F.split(s, "\n"), s)).otherwise(F.array(s))))
    known = F.create_map(*[F.lit(x) for part in PARTS.items() for x in part])
    return F.filter(F.transform(lines, lambda s: F.element_at(known, folded(s))), lambda name: name.isNotNull())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find licences in every text: doc_id, sentence_ids in order and the distinct licenses by rule order.

    Texts without a known sentence, empty and null ones get empty arrays; repeated rows are scanned one
    by one. When a longer rule of the
    same family matches, its shorter form is not reported.
    """
    rows = documents.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentence_ids"))
    sequence = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))
    rules = [(name, "|".join(PARTS[part] for i in ids for part in sentence_parts(SENTENCES[i]))) for name, ids in RULES]
    matches = [F.when(sequence.contains(f"|{ids}|"), F.lit(name)) for name, ids in rules]
    found = F.array_distinct(F.array_compact(F.array(*matches)))
    short = F.array_remove(found, "BSD-2-Clause")
    return rows.withColumn("licenses", F.when(F.array_contains(found, "BSD-3-Clause"), short).otherwise(found))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and known licence sentences of all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
