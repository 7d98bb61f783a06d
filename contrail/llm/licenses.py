"""Find licence notices in texts with a classifier trained on their wording.

Each line, and each paragraph of several lines, is described by the word pairs and
triples that it shares with known notices.  A multinomial logistic regression gives the chance of each
licence family and of an unknown paragraph.  A temperature, fitted on examples that
training did not see, makes those chances honest.  A prediction only counts
when the paragraph also repeats enough of one of the family's notices.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

UNKNOWN = "unknown"

# Customary notices of licence families, as projects and publications print them.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ),
    "BSD": (
        "This software is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Zlib": (
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission.",
    ),
}
FAMILIES = [UNKNOWN, *NOTICES]
# Words that name a licence.  A text that repeats a notice must have those of the notice, as other licences share the rest.
NAMES = {"mit", "apache", "bsd", "gnu", "lesser", "affero", "eclipse", "isc", "zlib", "boost", "mozilla", "cc", "creative",
         "by", "attribution", "sa", "sharealike", "nc", "noncommercial", "nd", "noderivatives", "reserved"}
SHORT = 20  # words of a notice that does little more than name its licence
PUNCTUATION = re.compile(r"[^\w.]+|\.(?!\d)")
SENTENCE_END = re.compile(r"\.(?=\s)")


@dataclass(frozen=True)
class LicenceModel:
    grams: dict[str, int]
    weights: np.ndarray
    temperature: float


def word_grams(paragraph: str) -> set[str]:
    """Word pairs and triples of each sentence, whose start and end count as words."""
    found = set()
    for sentence in SENTENCE_END.split(paragraph.lower()):
        words = ["^", *PUNCTUATION.sub(" ", sentence).split(), "$"]
        if len(words) > 2:
            pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
            found.update(pairs, (f"{a} {b}" for a, b in zip(pairs, words[2:])))
    return found


def words_of(grams: set[str]) -> set[str]:
    return {word for gram in grams for word in gram.split()}


def paragraphs(text: str) -> Iterator[tuple[int, list[str]]]:
    """Runs of neighbouring lines that hold words, each with the number of its first line.

    A line with nothing but comment marks parts paragraphs as a blank one does.
    """
    held: list[str] = []
    for number, line in enumerate([*text.split("\n"), ""]):
        if re.search(r"\w", line):
            held.append(line)
        elif held:
            yield number - len(held), held
            held = []


def examples(ordinary: list[str], copies: int, chance: random.Random) -> list[tuple[set[str], int]]:
    """Notices with words left out or put before and after them, and ordinary paragraphs."""
    prose = [paragraph.split() for paragraph in ordinary] or [[]]
    found = [(word_grams(paragraph), 0) for paragraph in ordinary]
    for family, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            found.append((word_grams(notice), family))
            for _ in range(copies):
                words = [word for word in notice.split() if chance.random() > 0.08]
                before, after = chance.choice(prose)[:chance.randrange(6)], chance.choice(prose)[:chance.randrange(6)]
                found.append((word_grams(" ".join([*before, *words, *after])), family))
    # Single words and pairs of a notice prove nothing, and another licence's short notice may only differ by its name.
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        words = notice.split()
        named = [NAMES.isdisjoint(PUNCTUATION.sub(" ", word.lower()).split()) for word in words]
        if not all(named) and len(words) <= SHORT:
            for _ in range(copies):
                other = iter(chance.choice(prose) * 3)
                found.append((word_grams(" ".join(word if plain else next(other, "other")
                                                  for word, plain in zip(words, named))), 0))
        for _ in range(copies):
            at = chance.randrange(len(words))
            found.append((word_grams(" ".join([*chance.choice(prose)[:8], *words[at:at + 2],
                                               *chance.choice(prose)[:8]])), 0))
    return found


def chances(counts: np.ndarray, weights: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    logits = counts @ weights / temperature
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_licences(ordinary: list[str], copies: int = 20, steps: int = 300, penalty: float = 1e-4) -> LicenceModel:
    """Fit the classifier; ``ordinary`` are paragraphs without a notice, or nearly always so."""
    grams = sorted(set().union(*(word_grams(n) for notices in NOTICES.values() for n in notices)))
    columns = {gram: i for i, gram in enumerate(grams, 1)}

    def matrix(part: list[tuple[set[str], int]]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros((len(part), len(columns) + 1))
        counts[:, 0] = 1
        for row, (found, _) in enumerate(part):
            counts[row, [columns[gram] for gram in found if gram in columns]] = 1
        return counts, np.array([family for _, family in part])

    made = examples([p for p in ordinary if not re.search("licen[sc]e|rights reserved", p.lower())],
                    copies, random.Random(3))
    train, labels = matrix([x for i, x in enumerate(made) if i % 4])
    held, held_labels = matrix(made[::4])
    wanted = np.eye(len(FAMILIES))[labels]
    weights, speed = np.zeros((len(columns) + 1, len(FAMILIES))), np.zeros((len(columns) + 1, len(FAMILIES)))
    for _ in range(steps):
        slope = train.T @ (chances(train, weights) - wanted) / len(train) + penalty * weights
        speed = 0.9 * speed - 2.0 * slope
        weights += speed
    loss = {t: -np.log(chances(held, weights, t)[np.arange(len(held)), held_labels] + 1e-12).mean()
            for t in np.geomspace(0.2, 5, 30)}
    return LicenceModel(columns, weights, float(min(loss, key=loss.get)))


def ordinary_paragraphs(docs: DataFrame, text_col: str = "text", n_docs: int = 500) -> list[str]:
    """The first short paragraph of ``n_docs`` documents, chosen by the hash of their text."""
    first = F.get(F.filter(F.split(text_col, "\n"), lambda line: F.length(line).between(20, 400)), 0)
    # Only lines below a bound can be among the first; it leaves each task a few lines to send, however many it reads.
    share = min(1.0, 8 * n_docs / max(docs.count(), 1))
    low = F.xxhash64("line") <= F.lit(int((share - 0.5) * 2.0 ** 64) if share < 1 else 2 ** 63 - 1)
    rows = (docs.select(first.alias("line")).filter(F.col("line").isNotNull() & low)
            .orderBy(F.xxhash64("line"), "line").limit(n_docs).collect())
    return [row.line for row in rows]


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text",
                  least_chance: float = 0.5, least_repeated: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, family, chance, repeated`` for each licence notice in ``docs``.

    ``paragraph`` is the line, counted from 0, that holds the notice.  For a
    notice wrapped over several lines it is the first line of their paragraph, which
    tells only of families that none of its lines names alone.  ``repeated`` is
    the share of the nearest notice's word pairs and triples that the text
    repeats; below ``least_repeated``, or without the words that name the licence, a
    prediction is not confirmed and left out.
    Null and empty texts have no notices; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [[word_grams(notice) for notice in NOTICES[family]] for family in FAMILIES[1:]]
        names = {id(notice): words_of(notice) & NAMES for family in notices for notice in family}
        fewest = least_repeated * min(len(notice) for family in notices for notice in family)

        def families(found: set[str]) -> Iterator[tuple[str, float, float]]:
            """The most likely family, then that of what its notices leave over, while they are confirmed."""
            every, found = found, found & model.grams.keys()
            if len(found) < fewest:
                return
            # Families that are named by words the text lacks are out of the question.
            words, left = words_of(every), found
            possible = [True, *(any(names[id(notice)] <= words for notice in family) for family in notices)]
            while left:
                counts = np.zeros((1, len(model.grams) + 1))
                counts[0, [0, *(model.grams[gram] for gram in left)]] = 1
                chance = chances(counts, model.weights, model.temperature)[0] * possible
                chance /= chance.sum()
                best = int(chance.argmax())
                if not best or chance[best] < least_chance:
                    return
                repeated = max((len(notice & found) / len(notice) for notice in notices[best - 1]
                                if names[id(notice)] <= words), default=0)
                rest = left.difference(*notices[best - 1])
                if repeated < least_repeated or rest == left:
                    return
                yield FAMILIES[best], float(chance[best]), repeated
                left = rest

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for first, lines in paragraphs(text.as_py() or ""):
                    named = set()
                    for number, line in enumerate(lines, first):
                        for found in families(word_grams(line)):
                            rows.append((doc_id, number, *found))
                            named.add(found[0])
                    if len(lines) > 1:
                        rows += [(doc_id, first, *found) for found in families(word_grams(" ".join(lines)))
                                 if found[0] not in named]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (
                    batch.column(0).type, pa.int32(), pa.string(), pa.float64(), pa.float64()))],
                ["doc_id", "paragraph", "family", "chance", "repeated"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, paragraph int, family string, chance double, repeated double")
