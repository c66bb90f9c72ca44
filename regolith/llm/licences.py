"""Finds licence notices and licence texts in documents.

Templates are short notices, the standard headers of source files and full
licence texts.  Each is compared, by the Dice coefficient of the sets of word
pairs, with every stretch of a document that has as many words as the template,
across line breaks, and with the document's lines and the document as a whole.
Only documents that hold enough of a template's pairs are compared with it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

#: Words that tell little about whether a text holds a licence.
EVERYDAY = frozenset("a all an and any are as at be but by for from has have if in is it its may no not of on or other such that the "
                     "their this to under which will with work you your".split())

#: Notices, headers and licence texts by SPDX identifier; full texts are files named after theirs.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                         "or (at your option) any later version."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                     "General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                          "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                          "License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                          "License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))],
]


def template_words(text: str) -> list[str]:
    """The words of a template, normalised as documents are."""
    return re.findall(r"[a-z0-9]+", text.lower())


def template_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = template_words(text)
    return sorted({" ".join(p) for p in zip(words, words[1:])})


def telling_words(pairs: list[str], spare: float) -> tuple[list[str], int]:
    """Words of a template, and how many of them a text that lacks at most ``spare`` of its ``pairs`` has at least.

    Each word stands for pairs that no other chosen word stands for, so the
    text lacks all these pairs with the word.  Everyday words are taken last.
    """
    left: dict[str, set[str]] = {}
    for pair in pairs:
        for word in pair.split(" "):
            left.setdefault(word, set()).add(pair)
    chosen, weights, covered = [], [], set()
    for word in sorted(left, key=lambda w: (w in EVERYDAY or len(w) < 2, -len(left[w]), w)):
        if (word in EVERYDAY or len(word) < 2) and len(covered) > spare:
            break
        if new := left[word] - covered:
            chosen.append(word)
            weights.append(len(new))
            covered |= new
    least, weight = 0, 0
    for heavy in sorted(weights, reverse=True):
        if weight >= len(covered) - spare:
            break
        least, weight = least + 1, weight + heavy
    return chosen, least


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _table(pairs: list[str]) -> Column:
    """A constant array that :func:`_listed` looks pairs up in, each in the place that its CRC-32 gives."""
    places = [","] * (4 * len(pairs))
    for pair in pairs:
        places[zlib.crc32(pair.encode()) % len(places)] += f"{pair},"
    return F.split(F.lit("\n".join(places)), "\n")


def _listed(table: Column, pair: Column) -> Column:
    place = F.get(table, (F.crc32(pair.cast("binary")) % F.size(table)).cast("int"))
    return F.contains(place, F.concat(F.lit(","), pair, F.lit(",")))


def _pairs(text: Column) -> Column:
    """All pairs of neighbouring words of a lower-case text, in order and with repeats."""
    return _let(F.array_remove(F.split(text, "[^a-z0-9]+"), ""), lambda words: F.when(F.size(words) > 1, F.transform(
        F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1))))
        .otherwise(F.array().cast("array<string>")))


def _occurrences(pairs: Column) -> Column:
    """Each pair with its place ``at`` and the places of the same pair before and after it, in text order."""
    def link(ordered: Column) -> Column:
        def same(x: Column, k: Column, none: int) -> Column:
            other = F.get(ordered, k)
            return F.when(other["pair"] == x["pair"], other["at"]).otherwise(F.lit(none))
        return F.transform(ordered, lambda x, k: F.struct(
            x["at"].alias("at"), same(x, k - 1, -2**30).alias("before"), same(x, k + 1, 2**30).alias("after"), x["pair"].alias("pair")))
    return F.array_sort(_let(F.array_sort(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at")))), link))


def _best_window(occurrences: Column, template: Column) -> Column:
    """The highest coefficient of ``template`` with any stretch of as many pairs, or with the whole of a shorter text.

    The stretch moves on by one pair at a time.  A pair that enters or leaves
    changes the counts of distinct pairs only if the stretch holds no other like it.
    """
    length, size = template["length"], F.size(template["pairs"])

    def dice(state: Column) -> Column:
        return 2.0 * state["shared"] / (size + state["distinct"])

    def slide(places: Column) -> Column:
        def move(state: Column, new: Column) -> Column:
            old = F.get(places, new["at"] - length)
            enters = F.when(new["before"] <= new["at"] - length, 1).otherwise(0)
            leaves = F.when(old["after"] >= new["at"], 1).otherwise(0)
            return F.struct(
                (state["shared"] + enters * new["known"] - leaves * F.coalesce(old["known"], F.lit(0))).alias("shared"),
                (state["distinct"] + enters - leaves).alias("distinct"),
                F.when(new["at"] >= length, F.greatest(state["best"], dice(state))).otherwise(state["best"]).alias("best"))
        start = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("distinct"), F.lit(0.0).alias("best"))
        return F.aggregate(places, start, move, lambda state: F.greatest(state["best"], dice(state)))
    return _let(F.transform(occurrences, lambda o: F.struct(
        o["at"].alias("at"), o["before"].alias("before"), o["after"].alias("after"),
        _listed(template["table"], o["pair"]).cast("int").alias("known"))), slide)


def find_licences(docs: DataFrame, min_dice: float = MIN_DICE, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``licence``, ``dice`` and ``licences`` of every row of ``docs(doc_id, text)``.

    ``licences`` lists each licence found with its best coefficient;
    ``licence`` is the best of them, the first by name in a tie, NULL where
    none reaches ``min_dice``.  Texts are lower-cased and cut at everything but
    a-z and 0-9.  NULL and empty texts have no licence.  Nothing is shuffled.
    """
    known = [(name, template_pairs(text), len(template_words(text)) - 1)
             for name, text in (TEMPLATES if templates is None else templates)]
    known = [t for t in known if t[1]]
    kind = "array<struct<licence:string,dice:double>>"
    if not known:
        return docs.select("doc_id", F.lit(None).cast("string").alias("licence"), F.lit(None).cast("double").alias("dice"),
                           F.array().cast(kind).alias("licences"))
    # a coefficient of d needs the share d / (2 - d) of either text's pairs in the other
    ratio = min_dice / (2 - min_dice) - 1e-9
    telling = [telling_words(pairs, len(pairs) * (1 - ratio)) for _, pairs, _ in known]
    constant = lambda values: F.split(F.lit("\n".join(values)), "\n")
    templates_column = F.array(*[
        F.struct(F.lit(name).alias("licence"), constant(pairs).alias("pairs"), F.lit(length).alias("length"),
                 _table(pairs).alias("table"), constant(words).alias("telling"), F.lit(least).alias("least"))
        for (name, pairs, length), (words, least) in zip(known, telling)])
    any_telling = constant(sorted({word for words, _ in telling for word in words}))

    def possible(words: Column) -> Column:
        return F.filter(templates_column, lambda t: (F.size(words) >= t["least"])
                        & (F.size(F.array_intersect(t["telling"], words)) >= t["least"]))

    def held(pairs: Column) -> Column:
        return F.filter("near", lambda t: (F.size(pairs) >= F.size(t["pairs"]) * ratio)
                        & (F.size(F.array_intersect(t["pairs"], pairs)) >= F.size(t["pairs"]) * ratio))

    def compare(pairs: Column) -> Column:
        fits = F.filter("near", lambda t: (F.size(t["pairs"]) >= F.size(pairs) * ratio)
                        & (F.size(t["pairs"]) * ratio <= F.size(pairs)))
        return F.transform(fits, lambda t: F.struct(t["licence"].alias("licence"), (
            2.0 * F.size(F.array_intersect(t["pairs"], pairs)) / (F.size(t["pairs"]) + F.size(pairs))).alias("dice")))

    lowered = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    near = lowered.select("doc_id", "text", _let(F.array_intersect(F.split("text", "[^a-z0-9]+"), any_telling), possible).alias("near"))
    near = near.select("doc_id", "text", F.when(F.size("near") > 0, _let(F.array_distinct(_pairs(F.col("text"))), held))
                       .otherwise(F.col("near")).alias("near"))
    # lines and the whole text count beside the windows, since their wording may be longer or shorter than the template's
    parts = F.transform(F.concat(F.split("text", r"[\r\n]+"), F.array("text")), lambda part: F.array_distinct(_pairs(part)))
    windows = _let(_occurrences(_pairs(F.col("text"))), lambda o: F.transform("near", lambda t: F.struct(
        t["licence"].alias("licence"), _best_window(o, t).alias("dice"))))
    matches = F.filter(F.concat(F.flatten(F.transform(parts, compare)), windows), lambda s: s["dice"] >= min_dice)
    found = near.select("doc_id", F.when(F.size("near") > 0, matches).otherwise(F.array().cast(kind)).alias("found"))
    names = F.array_sort(F.array_distinct(F.transform("found", lambda s: s["licence"])))
    best = F.transform(names, lambda name: F.struct(name.alias("licence"), F.array_max(F.transform(
        F.filter("found", lambda s: s["licence"] == name), lambda s: s["dice"])).alias("dice")))
    top = F.array_max(F.transform("licences", lambda s: s["dice"]))
    return found.select("doc_id", best.alias("licences")).select("doc_id", top.alias("dice"), "licences") \
        .select("doc_id", F.get(F.filter("licences", lambda s: s["dice"] == F.col("dice")), F.lit(0))["licence"].alias("licence"), "dice", "licences")
