"""Licence notices in documents, found by the words they share with templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
# Paragraphs of public licences and the notices that refer to them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Released under the BSD License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("all-rights-reserved", "All rights reserved."),
]
# The conditions that Creative Commons licences add, short and in full, and the versions with the words that follow them.
COMMONS = [("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
           ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")]
COMMONS_VERSIONS = [("4.0", "4.0 International"), ("3.0", "3.0 Unported")]
for _version, _printed in COMMONS_VERSIONS:
    for _short, _full in COMMONS:
        _full = _full.replace("NoDerivatives", "NoDerivs") if _version == "3.0" else _full
        TEMPLATES += [(f"CC-BY{_short}-{_version}", f"Licensed under CC BY{_short} {_version}."),
                      (f"CC-BY{_short}-{_version}", f"This work is licensed under a Creative Commons Attribution{_full} {_printed} License.")]
# Words, and a word pair, that tell a licence from its relatives, besides the number of its version.
TELLING = {"lesser", "gnu library", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "sa", "nc", "nd"}


def word_pairs(text: str) -> list[str]:
    """All pairs of neighbouring words of a text in lower case."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def telling_pairs(text: str) -> set[str]:
    """The word pairs of a template that end in a telling word or a version; addresses, often left out, do not count."""
    ends = {p: p.split()[1] for p in word_pairs(re.sub(r"http\S+", " ", text))}
    return {p for p, end in ends.items() if {p, end} & TELLING or re.fullmatch("[1-9]", end)}


def anchor_words(templates: list[tuple[str, str]], least: float) -> list[str]:
    """Words of which every text has one that can reach the Dice coefficient ``least`` with a template.

    Such a text has at least ``least / (2 - least)`` of the template's word pairs.  So it has
    one of any set of them that is large enough.  The longest words of such a set are the anchors.
    """
    found = set()
    for _, text in templates:
        pairs = sorted(set(word_pairs(text)), key=lambda p: (-max(map(len, p.split())), p))
        found |= {max(p.split(), key=len) for p in pairs[:len(pairs) - shared_pairs(len(pairs), least) + 1]}
    return sorted(found)


def shared_pairs(pairs: int, least: float) -> int:
    """How many of a template's pairs a passage must have to reach the Dice coefficient ``least``."""
    return math.ceil(pairs * least / (2 - least) - 1e-9)


def template_list(templates: list[tuple[str, str]], least: float) -> Column:
    """The templates as an array: ``rank`` (higher for earlier ones), ``license``, distinct ``pairs``, the ``telling`` ones, ``length``.

    ``low`` and ``high`` bound the number of distinct pairs of a passage that can reach ``least``.
    """
    rows, texts = [], lambda pairs: F.array(*map(F.lit, sorted(pairs))).cast("array<string>")
    for number, (name, text) in enumerate(templates):
        own = set(word_pairs(text))
        rows.append(F.struct(F.lit(-number).alias("rank"), F.lit(name).alias("license"), texts(own).alias("pairs"), texts(telling_pairs(text)).alias("telling"),
                             F.lit(shared_pairs(len(own), least)).alias("low"), F.lit(math.floor(len(own) * (2 - least) / least + 1e-9)).alias("high"),
                             F.lit(len(word_pairs(text))).alias("length")))
    return F.array(*rows)


def pairs_of(text: Column) -> Column:
    """The same as ``word_pairs`` for a column."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rest = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    pairs = lambda w: F.zip_with(F.slice(w, F.lit(1), rest(w)), F.slice(w, F.lit(2), rest(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.transform(F.array(words), pairs)[0]  # so that the text is cut only once


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Licences that documents name or contain.

    Passages are compared with templates by the Dice coefficient of their distinct word pairs.
    A passage is a line, a paragraph of several lines, or a window of as many words as a template
    has, from any place where one of its pairs stands.  Windows go over the whole text, across line
    ends and comment marks, so a notice is also found amid other text.  A passage names the licence
    it is most like, and a window none if a better one for another licence covers its middle.
    Word pairs that tell related licences apart, such as "gnu lesser" or "version 3", must agree exactly.
    Among equally good templates the first counts.
    Returns ``doc_id``, ``license`` and ``dice`` for every licence found: the best of its lines and
    paragraphs or, where only windows name it, of those.  Null and empty texts have none; rows repeated under one ``doc_id`` count as one document.
    """
    words = anchor_words(templates, least)
    # An anchor as a whole word; found before any cutting, which most text is thus spared.
    anchored = F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])")
    known = F.array(*map(F.lit, sorted({p for _, text in templates for p in word_pairs(text)})))
    cut = (docs.where(anchored).select("doc_id", "text", pairs_of(F.col("text")).alias("all"))
           .withColumn("own", F.array_intersect("all", known)))
    telling = F.array(*map(F.lit, sorted(set().union(*(telling_pairs(text) for _, text in templates))))).cast("array<string>")
    # Bound as a variable: Spark moves this into a filter, which would else cut the text again for every template.
    near = F.transform(F.array("own"), lambda own: F.filter(template_list(templates, least), lambda t: (
        F.size(F.array_except(t["telling"], own)) == 0) & (F.size(F.array_intersect(t["pairs"], own)) >= t["low"])))[0]
    cut = cut.withColumn("near", near).where(F.size("near") > 0)

    def match(own: Column, t: Column, start: Column, end: Column) -> Column:
        """How like a template a passage with the distinct pairs ``own`` is; sizes too far apart are not compared."""
        told = F.array_intersect(own, telling)
        agree = (F.size(told) == F.size(t["telling"])) & (F.size(F.array_except(told, t["telling"])) == 0)
        dice = F.when(F.size(own).between(t["low"], t["high"]) & agree, 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + F.size(t["pairs"])))
        return F.struct(F.coalesce(dice, F.lit(0.0)).alias("dice"), t["rank"].alias("rank"), t["license"].alias("license"), start.alias("start"), end.alias("end"))

    def windows(t: Column) -> Column:
        """Matches of one template; a window near the text's end is moved back to be whole."""
        last = F.greatest(F.size("all") - t["length"], F.lit(0)) + 1
        places = F.filter(F.transform("all", lambda p, i: F.when(F.array_contains(t["pairs"], p), F.least(i + 1, last))), lambda i: i.isNotNull())
        cuts = F.transform(F.array_distinct(places), lambda i: F.struct(i.alias("at"), F.array_distinct(F.slice("all", i, t["length"])).alias("own")))
        return F.filter(F.transform(cuts, lambda w: match(w["own"], t, w["at"], w["at"] + t["length"])), lambda m: m["dice"] >= least)

    passages = F.concat(F.split("text", "\n"), F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda x: x.contains("\n")))
    best = F.transform(F.transform(passages, lambda x: F.array_distinct(pairs_of(x))),
                       lambda own: F.array_max(F.transform("near", lambda t: match(own, t, F.lit(0), F.lit(0)))))
    cut = cut.select("doc_id", F.filter(best, lambda m: m["dice"] >= least).alias("lines"),
                     F.flatten(F.transform("near", windows)).alias("windows"))
    better = lambda o, m: ((o["license"] != m["license"]) & (F.struct(o["dice"], o["rank"]) > F.struct(m["dice"], m["rank"]))
                           & (2 * o["start"] <= m["start"] + m["end"]) & (m["start"] + m["end"] <= 2 * o["end"]))
    alone = F.filter("windows", lambda m: ~F.exists("windows", lambda o: better(o, m)))
    # The outer form keeps Spark from comparing every text once more to skip empty arrays.
    return (cut.select("doc_id", F.explode_outer(F.concat("lines", alone)).alias("m")).where("m is not null")
            .groupBy("doc_id", "m.license").agg(F.coalesce(F.max(F.when(F.col("m.end") == 0, F.col("m.dice"))), F.max("m.dice")).alias("dice")))
