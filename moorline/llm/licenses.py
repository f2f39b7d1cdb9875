"""Licence notices found by comparing text with templates.

A notice is a line, a paragraph or a whole text. It is normalised to lower-case
words and compared with each template by the Dice coefficient of their sets
of word pairs. That coefficient cannot reach the threshold when one set is
much larger than the other, so sizes alone rule out most comparisons. Notices
inside longer text are found by laying templates over it where licence words stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import let

# Short notices by which texts state their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
}

# Titles, which state a licence only where they stand alone.
TITLES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0, January 2004"],
    "GPL-3.0": ["GNU General Public License v3.0",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": ["GNU General Public License v2.0",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    # A title without a version is no version's.
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

_SPDX = "SPDX-License-Identifier: "
_GNU_HEADER = (
    "This program is free software{}you can redistribute it and/or modify it under the terms of the "
    "GNU {}General Public License as published by the Free Software Foundation, {} of the "
    "License, or (at your option) any later version. This program is distributed in the hope that it "
    "will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}General Public License for more details.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")

# Headers, identifiers and whole licences, found wherever they stand. The GNU licences are
# known by their opening words, the BSD licences by all before the list of damages.
PASSAGES = {
    "Apache-2.0": [
        _SPDX + "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at"],
    "GPL-3.0": [
        _SPDX + "GPL-3.0", _SPDX + "GPL-3.0-only", _SPDX + "GPL-3.0-or-later",
        _GNU_HEADER.format(": ", "", "either version 3", ""),
        "The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "GPL-2.0": [
        _SPDX + "GPL-2.0", _SPDX + "GPL-2.0-only", _SPDX + "GPL-2.0-or-later",
        _GNU_HEADER.format("; ", "", "either version 2", ""),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-1.0": [
        _SPDX + "GPL-1.0-only", _SPDX + "GPL-1.0-or-later",
        _GNU_HEADER.format("; ", "", "either version 1", ""),
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"],
    "LGPL-3.0": [
        _SPDX + "LGPL-3.0", _SPDX + "LGPL-3.0-only", _SPDX + "LGPL-3.0-or-later",
        _GNU_HEADER.format(": ", "Lesser ", "either version 3", "Lesser "),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
        "version 3 of the GNU General Public License, supplemented by the additional permissions listed "
        "below."],
    "LGPL-2.1": [
        _SPDX + "LGPL-2.1", _SPDX + "LGPL-2.1-only", _SPDX + "LGPL-2.1-or-later",
        _GNU_HEADER.format("; ", "Lesser ", "either version 2.1", "Lesser "),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-2.0": [
        _SPDX + "LGPL-2.0-only", _SPDX + "LGPL-2.0-or-later",
        _GNU_HEADER.format("; ", "Library ", "either version 2", "Library ").replace("program", "library"),
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "AGPL-3.0": [
        _SPDX + "AGPL-3.0", _SPDX + "AGPL-3.0-only", _SPDX + "AGPL-3.0-or-later",
        _GNU_HEADER.format(": ", "Affero ", "either version 3", "Affero "),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds "
        "of works, specifically designed to ensure cooperation with the community in the case of network "
        "server software."],
    "MIT": [
        _SPDX + "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:"],
    "BSD-3-Clause": [
        _SPDX + "BSD-3-Clause",
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission. " + _BSD_DISCLAIMER],
    "BSD-2-Clause": [_SPDX + "BSD-2-Clause", _BSD + _BSD_DISCLAIMER],
    "MPL-2.0": [_SPDX + "MPL-2.0"],
    "CC-BY-4.0": [_SPDX + "CC-BY-4.0"],
    "CC-BY-SA-4.0": [_SPDX + "CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": [_SPDX + "CC-BY-NC-4.0"],
    "CC0-1.0": [_SPDX + "CC0-1.0"],
}

#: Words around which passages are compared; every template but the titles has one.
ANCHORS = ("license", "licensed", "licenses", "permission", "redistribution", "redistributions",
           "redistribute", "sublicense", "dedicated", "cc0")

_NOT_WORD = r"[^a-z0-9]+"
NOTICES = "array<struct<notice:string,best:struct<minus:double,name:string>>>"


def _pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words, lower-case, without punctuation."""
    return let(F.array_remove(F.split(F.lower(text), _NOT_WORD), ""), _word_pairs)


def _word_pairs(w: Column) -> Column:
    return F.when(F.size(w) >= 2, F.array_distinct(F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1),
        lambda a, b: F.concat_ws(" ", a, b)))).otherwise(F.array().cast("array<string>"))


def words_of(text: str) -> list[str]:
    """A template's words, normalised like the texts."""
    return "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()


def template_pairs(templates: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """The templates' names and sets of word pairs."""
    found = []
    for name, text in templates:
        w = words_of(text)
        found.append((name, sorted({f"{a} {b}" for a, b in zip(w, w[1:])})))
    return found


def _passages(text: Column, templates: list[tuple[str, str]], least: float) -> Column:
    """Stretches of a template's length that reach ``least``, laid so that an anchor fits.

    Of overlapping stretches only the most similar stay.
    """
    rows = []
    for (name, theirs), (_, whole) in zip(template_pairs(templates), templates):
        w = words_of(whole)
        rows += [F.struct(F.lit(x).alias("word"), F.lit(i).alias("offset"), F.lit(len(w)).alias("n"),
                          F.lit(name).alias("name"), F.lit(theirs).alias("pairs"))
                 for i, x in enumerate(w) if x in ANCHORS]
    if not rows:
        return F.array().cast(NOTICES)
    known = F.array(*rows)

    def search(w: Column) -> Column:
        places = F.filter(F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
                          lambda p: p["word"].isin(*ANCHORS))

        def compare(p: Column, t: Column) -> Column:
            start = F.greatest(p["at"] - t["offset"], F.lit(0))
            own = F.slice(w, start + 1, t["n"])
            return let(_word_pairs(own), lambda pairs: F.struct(
                (-2.0 * F.size(F.array_intersect(pairs, t["pairs"]))
                 / (F.size(pairs) + F.size(t["pairs"]))).alias("minus"),
                start.alias("start"), (start + F.size(own)).alias("end"),
                F.array_join(own, " ").alias("notice"), t["name"].alias("name")))

        near = F.filter(F.flatten(F.transform(places, lambda p: F.transform(
            F.filter(known, lambda t: t["word"] == p["word"]), lambda t: compare(p, t)))),
            lambda x: x["minus"] <= -least)
        return let(F.array_distinct(near), lambda found: F.filter(found, lambda x: ~F.exists(
            found, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])
            & (y["minus"] < x["minus"]))))

    found = let(F.array_remove(F.split(F.lower(text), _NOT_WORD), ""), search)
    notices = F.transform(found, lambda x: F.struct(x["notice"].alias("notice"), F.struct(
        x["minus"].alias("minus"), x["name"].alias("name")).alias("best")))
    there = text.rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(ANCHORS)})(?![a-z0-9])")
    return F.when(there, notices).otherwise(F.array().cast(NOTICES))


def find_licenses(docs: DataFrame, text_col: str = "text", least: float = 0.8,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Add ``licenses``: each template that is the best for a notice and reaches ``least``.

    Each entry has the template's name and its most similar notice with the
    Dice coefficient; equally similar templates are settled by name.
    NULL and empty texts have none. Lines longer than any template could
    match are skipped by their length, as are texts and paragraphs. Templates
    with one of ``ANCHORS`` are also found inside longer lines and across lines;
    such a notice is given as its lower-case words. ``templates`` replace all others.
    """
    inside = list((templates or TEMPLATES).items())
    alone = list(inside)
    if templates is None:
        alone += [(name, t) for name, texts in TITLES.items() for t in texts]
        inside += [(name, t) for name, texts in PASSAGES.items() for t in texts]
    pairs = template_pairs(alone)
    sizes = [len(p) for _, p in pairs]
    # Dice of sets of a and b members is at most 2 * min(a, b) / (a + b).
    lowest, highest = least / (2 - least) * min(sizes), (2 - least) / least * max(sizes)
    text = F.coalesce(F.col(text_col), F.lit(""))
    notices = F.array_distinct(F.concat(
        F.split(text, "\n"), F.split(text, r"\n[\x20\x09-\x0D]*\n"), F.array(text)))
    # A set of n pairs needs more than n spaces or other separators.
    fitting = F.filter(notices, lambda x: F.length(x) > 2 * lowest)

    def best(notice: Column) -> Column:
        def scored(own: Column) -> Column:
            size = F.size(own)
            tests = []
            for name, theirs in pairs:
                fits = size.between(least / (2 - least) * len(theirs),
                                    (2 - least) / least * len(theirs))
                shared = F.size(F.array_intersect(own, F.lit(theirs)))
                tests.append(F.when(fits, F.struct(
                    (-2.0 * shared / (size + len(theirs))).alias("minus"),
                    F.lit(name).alias("name"))))
            return F.array_min(F.array(*tests))

        return let(_pairs(notice), scored)

    def judged(found: Column) -> Column:
        return F.filter(
            F.transform(found, lambda x: F.struct(x.alias("notice"), best(x).alias("best"))),
            lambda x: x["best"]["minus"] <= -least)

    # More words than the largest template could match: no need to build their pairs.
    short = F.filter(fitting, lambda x: ~x.rlike(
        rf"^[^A-Za-z0-9]*+(?:[A-Za-z0-9]++[^A-Za-z0-9]++){{{int(2 * highest) + 2}}}"))

    def nearest(found: Column) -> Column:
        names = F.array_sort(F.array_distinct(F.transform(found, lambda x: x["best"]["name"])))
        return F.transform(names, lambda n: F.array_min(F.transform(
            F.filter(found, lambda x: x["best"]["name"] == n),
            lambda x: F.struct(x["best"]["minus"].alias("minus"), x["notice"].alias("notice"),
                               n.alias("name")))))

    return docs.withColumn("licenses", F.transform(
        let(F.concat(judged(short), _passages(text, inside, least)), nearest), lambda x: F.struct(
        x["name"].alias("license"), (-x["minus"]).alias("dice"), x["notice"].alias("notice"))))
