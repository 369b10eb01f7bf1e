"""Find licence notices in texts by the Dice coefficient over word bigrams.

A text is normalised to lower-case words, and every passage of it is compared with the usual
notices of each licence. A passage is any run of words within the size bounds below, so a notice
is found on a line of its own as well as inside a sentence or across lines of a comment. The
coefficient, twice the shared bigrams over the sum of both counts, can only reach the threshold
if the two counts are close; these size bounds rule out most passages before any bigram is
compared. Reaching it also takes so many of a template's bigrams that, of any few more than may
be missing, one must occur: texts without any of these anchors are passed over. Licences copy from
each other, so a passage counts only for the licence that it is most like. All of it is one
projection: no shuffle, and no code outside Spark's own functions.

Defined results: a null or empty text, or one of fewer than two words, has no licence; a passage
that is equally like two licences counts for the first in name order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

# Usual notices of public licences, by SPDX identifier ("BSD" leaves open which one).
TEMPLATES = {
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD": [
        "Released under the BSD License.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Released under the MIT License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, normalised as `find_licences` does with texts."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _fewest_shared(count: int, threshold: float) -> float:
    """Least size of a bigram set that can reach the threshold with one of `count`, all shared."""
    return threshold / (2 - threshold) * count


def anchors(known: list[tuple[str, list[str]]], threshold: float) -> list[str]:
    """Bigrams of which every text that reaches the threshold with a template holds one.

    The longest of each template, being the rarest in other text.
    """
    chosen: set[str] = set()
    for _, pairs in known:
        missing = len(pairs) - math.ceil(_fewest_shared(len(pairs), threshold) - 1e-9)
        chosen.update(sorted(pairs, key=lambda p: (-len(p), p))[:missing + 1])
    return sorted(chosen)


def find_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and `licences`: an array of structs (licence, score), best first.

    `docs` needs doc_id and text; other columns are ignored. Each licence found counts once,
    with its best score.
    """
    known = [(name, template_bigrams(t)) for name, texts in sorted(templates.items()) for t in texts]
    flat = docs.select(F.col("doc_id").cast("long"),
                       F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ").alias("flat"))
    possible = reduce(Column.__or__, [F.contains("flat", F.lit(a)) for a in anchors(known, threshold)])
    return flat.select("doc_id", F.when(possible, _ranked(_notices(known, threshold))).otherwise(
        F.array().cast("array<struct<licence:string,score:double>>")).alias("licences"))


def _ranked(notices: Column) -> Column:
    """Each licence with its best score, the best first."""
    names = F.array_distinct(F.transform(notices, lambda n: n.licence))
    best = F.transform(names, lambda name: F.struct(
        name.alias("licence"),
        F.array_max(F.transform(F.filter(notices, lambda n: n.licence == name), lambda n: n.score)).alias("score")))
    return F.array_sort(best, lambda a, b: F.when(a.score > b.score, -1).when(a.score < b.score, 1)
                        .when(a.licence < b.licence, -1).when(a.licence > b.licence, 1).otherwise(0))


def _once(value: Column, use) -> Column:
    """`use(value)`, with the value computed once: a transform of one element does that."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _notices(known: list[tuple[str, list[str]]], threshold: float) -> Column:
    """The best passage of `flat` for each template (score, first, last, licence), if no other licence is nearer to it.

    The best passage begins and ends with bigrams of the template, since any others there
    would only lower its score.
    """
    words = F.split(F.trim("flat"), " +")
    text = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat(a, F.lit(" "), b))
    every = sorted({pair for _, pairs in known for pair in pairs})

    def dice(passage: Column, pairs: list[str]) -> Column:
        return 2 * F.size(F.array_intersect(passage, F.lit(pairs))) / (F.size(F.array_distinct(passage)) + len(pairs))

    def best(name: str, pairs: list[str], text: Column, places: Column) -> Column:
        fewest = math.ceil(_fewest_shared(len(pairs), threshold) - 1e-9)
        most = math.floor((2 - threshold) / threshold * len(pairs) + 1e-9)

        def passage(first: Column, last: Column) -> Column:
            run = F.slice(text, first.at + 1, last.at - first.at + 1)
            return F.struct(dice(run, pairs).alias("score"), first.at.alias("first"), last.at.alias("last"))

        def from_places(own: Column) -> Column:
            return F.array_max(F.flatten(F.transform(own, lambda first, i: F.transform(
                F.filter(F.slice(own, i + fewest, most), lambda last: last.at - first.at < most),
                lambda last: passage(first, last)))))

        own = F.filter(places, lambda place: F.array_contains(F.lit(pairs), place.pair))
        return _once(own, lambda own: _once(from_places(own), lambda b: F.struct(
            b.score.alias("score"), b["first"].alias("first"), b["last"].alias("last"), F.lit(name).alias("licence"))))

    def nearest(notice: Column, text: Column) -> Column:
        """Whether no template of another licence is nearer to the notice's passage."""
        def holds(run: Column) -> Column:
            return ~reduce(Column.__or__, [
                (notice.licence != name) & ((dice(run, pairs) > notice.score)
                                            | (dice(run, pairs) == notice.score) & (F.lit(name) < notice.licence))
                for name, pairs in known])
        return _once(F.slice(text, notice["first"] + 1, notice["last"] - notice["first"] + 1), holds)

    def find(text: Column) -> Column:
        places = F.filter(F.transform(text, lambda pair, i: F.struct(i.alias("at"), pair.alias("pair"))),
                          lambda place: F.array_contains(F.lit(every), place.pair))
        found = _once(places, lambda places: F.array(*[best(name, pairs, text, places) for name, pairs in known if pairs]))
        return F.filter(F.filter(found, lambda n: n.score >= threshold), lambda n: nearest(n, text))

    return _once(text, find)
