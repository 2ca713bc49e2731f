"""Find the licence of every file, from its own text or from the nearest licence file above it.

Passages of a text are compared with statements and opening words of licences by the cosine of their TF-IDF vectors.
A passage lies around a licence's family name, such as "GNU" or "Apache", as the name lies in the template, whatever lines
it stands on. Family names and version numbers are decisive: a passage without its template's names and numbers
does not count, however similar it is. SPDX tags are taken as they are. A file without a statement of its own takes the licence of
the nearest ancestor directory that holds a licence file.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import written

# Usual short statements, notices in source files, and opening or telling words of licence files.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "This program is free software; you can redistribute it under the terms of the GNU General Public License version 2."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
# Licences whose text is also a part of another licence's text.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
# Every template has one of these, also if line breaks or comment signs stand between the words.
MARKS = r"(?i)licen[sc]e|hereby\W+granted|permission\W+is\W+hereby|unencumbered|binary\W+forms|to\W+endorse"
# Family names and other words that only one family's texts use, and version numbers. Every template has a name.
NAMES = r"mit|isc|apache|gnu|affero|lesser|mozilla|[23]-clause|cc|by(-sa|-nc)|attribution(-sharealike|-noncommercial)?|unencumbered|hereby|fee|forms|endorse"
NUMBERS = r"[0-9]|2\.1"
# Names that make a family of their own out of "GNU General Public License".
BRANCHES = ("affero", "lesser")
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?: (?:AND|OR|WITH) [A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"

_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_VERSION = r"\bv?([0-9]+)(?:\.0)?\b(?!\.[0-9])"


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits, with dots and hyphens inside them; "v2" and "2.0" are "2"."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), _VERSION, "$1"), F.lit(_WORD), 0)


SPLIT = [re.findall(_WORD, re.sub(_VERSION, r"\1", text.lower())) for _, text in TEMPLATES]
FIRST = [next(i for i, word in enumerate(words) if re.fullmatch(NAMES, word)) for words in SPLIT]  # place of the first name


def _named_places(words: Column) -> Column:
    """``word, at`` of the words by which passages are laid over a text."""
    anchors = {split[first] for split, first in zip(SPLIT, FIRST, strict=True)}
    return F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), (i + 1).alias("at"))), lambda p: p["word"].isin(sorted(anchors)))


def _passages(number: int, words: Column, places: Column) -> Column:
    """``template, at, words`` of each passage of a text that may be like one template.

    Passages are as long as the template and have its first name in the same place. They need all of its names and
    numbers, none of a branch that it does not name, and half of its words.
    """
    own, before = SPLIT[number], FIRST[number]
    decisive = sorted({word for word in own if re.fullmatch(f"{NAMES}|{NUMBERS}", word)})
    barred = [word for word in BRANCHES if word not in own]
    distinct = F.array(*map(F.lit, sorted(set(own))))

    def passage(place: Column) -> Column:
        missing = F.greatest(before + 1 - place["at"], F.lit(0))  # words that would lie before the text
        some = F.slice(words, place["at"] - before + missing, len(own) - missing)
        return F.struct(F.lit(number).alias("template"), place["at"].alias("at"), some.alias("words"))

    def fits(found: Column) -> Column:
        named = [F.array_contains(found["words"], word) for word in decisive] + [~F.array_contains(found["words"], word) for word in barred]
        return reduce(and_, named) & (F.size(F.array_intersect(found["words"], distinct)) * 2 >= len(set(own)))

    return F.filter(F.transform(F.filter(places, lambda place: place["word"] == own[before]), passage), fits)


def _weighted(rows: DataFrame, key: list[str], rarity: DataFrame, rarest: float) -> DataFrame:
    """``key, word, weight``; words that no template has are as rare as can be."""
    terms = rows.select(*key, F.explode("words").alias("word")).groupBy(*key, "word").count()
    return terms.join(F.broadcast(rarity), "word", "left").select(*key, "word", (F.col("count") * F.coalesce("rarity", F.lit(rarest))).alias("weight"))


def file_licences(files: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``doc_id, path, licence, origin, similarity`` for every row of ``files`` (``doc_id, path, text``).

    ``origin`` is ``own`` for a licence stated in the text, ``inherited`` for the licence file of the nearest directory
    above, and null, like ``licence``, if there is neither. An SPDX tag states a licence with similarity 1, in the tag's
    words but for "-only", "-or-later" and "+"; the first tag counts. Otherwise the most similar statement with a cosine of
    at least ``threshold`` counts. Equally similar licences are chosen by name, and so are those of several licence files in a
    directory. Null and empty texts have no statement; rows without a path inherit nothing; repeated rows get the same
    licence each; an empty table gives an empty result.
    """
    spark = files.sparkSession
    templates = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, licence string, passage string")
    templates = templates.withColumn("words", _words(F.col("passage")))
    known = templates.select(F.explode("words").alias("word")).distinct()
    vocabulary = F.array(*(F.lit(r["word"]) for r in known.orderBy("word").collect()))  # the words of the templates
    spread = files.select(F.explode(F.array_intersect(_words(F.coalesce("text", F.lit(""))), vocabulary)).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    total = files.count()
    rarity = known.join(spread, "word", "left").select("word", F.log((total + 2) / (F.coalesce("files", F.lit(0)) + 1)).alias("rarity"))
    rarity = written(rarity, "word-rarity")  # one row per word of the templates
    rarest = math.log(total + 2)
    pattern = _weighted(templates, ["template", "licence"], rarity, rarest).withColumnRenamed("weight", "expected")
    lengths = pattern.groupBy("template", "licence").agg(F.sqrt(F.sum(F.col("expected") * F.col("expected"))).alias("length"))

    key = F.xxhash64("path", "text")
    marked = files.where(F.col("text").rlike(MARKS)).select(key.alias("file"), "text").distinct()
    named = marked.select("file", _words(F.col("text")).alias("all")).withColumn("places", _named_places(F.col("all"))).where(F.size("places") > 0)
    passages = F.flatten(F.array(*(_passages(i, F.col("all"), F.col("places")) for i in range(len(TEMPLATES)))))
    laid = named.select("file", F.explode(passages).alias("passage"))
    weighted = _weighted(laid.select("file", "passage.*"), ["file", "at", "template"], rarity, rarest)
    likeness = (
        weighted.join(F.broadcast(pattern.drop("licence")), ["template", "word"], "left")
        .groupBy("file", "at", "template")
        .agg(F.sum(F.col("weight") * F.col("expected")).alias("product"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("own_length"))
        .join(F.broadcast(lengths), "template")
        .select("file", "licence", F.round(F.col("product") / F.col("own_length") / F.col("length"), 9).alias("similarity"))
    )
    stated = likeness.where(F.col("similarity") >= threshold).groupBy("file", "licence").agg(F.max("similarity").alias("similarity"))
    found = stated.groupBy("file").agg(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "licence"))).alias("found"))
    whole = F.lit(True)
    names = F.transform("found", lambda s: s["licence"])
    for part, other in PART_OF.items():
        whole = whole & ~(F.array_contains(names, part) & F.array_contains(names, other))
    parts = list(PART_OF)
    best = F.when(whole, F.get("found", F.lit(0))).otherwise(F.get(F.filter("found", lambda s: ~s["licence"].isin(parts)), F.lit(0)))
    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|\+", "")
    tagged = marked.where(F.col("text").contains("SPDX-License-Identifier:")).select("file", tag.alias("tag")).where("tag != ''")
    own = found.select("file", best.alias("best")).join(tagged, "file", "full").select(
        "file", F.coalesce("tag", "best.licence").alias("own"), F.when(F.col("tag").isNotNull(), 1.0).otherwise(-F.col("best.order")).alias("similarity")
    )
    own = written(own, "own-licences")

    slim = files.select("doc_id", "path", key.alias("file"), F.regexp_replace("path", "/?[^/]*$", "").alias("folder"))
    slim = slim.join(own, "file", "left")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    granted = slim.where(F.col("own").isNotNull() & name.rlike(LICENCE_FILE)).groupBy(F.col("folder").alias("above")).agg(F.min("own").alias("granted"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    folders = slim.where(F.col("folder").isNotNull()).select("folder").distinct()
    nearest = (
        folders.select("folder", F.posexplode(F.array_distinct(above)).alias("depth", "above"))
        .join(granted, "above")
        .groupBy("folder")
        .agg(F.max_by("granted", "depth").alias("inherited"))
    )
    return slim.join(nearest, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("own", "inherited").alias("licence"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        "similarity",
    )
