"""Corpus operators against plain restatements of what they compute, odd rows included.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import (licenses, neighbours, ngram_join, packing, quality, secret_scan, source_mix,
                          substring_dedup, suffix_sort, token_counts, toxicity)
from contrail.llm.components import connected_components
from contrail.llm.text import read_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, grams string, key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, langs=("en",), sources=("a", "b", None)):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, text, langs[i % len(langs)], sources[i % len(sources)], None, "x", 1) for i, text in enumerate(texts)],
        SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Prose of invented words, near copies of one text, repeated rows, null, blank and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 160))) for _ in range(60)]
    base = [rng.choice(words) for _ in range(120)]
    near = []
    for edits in (0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 9):
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = "New" + str(rng.random())[2:6]
        near.append(" ".join(copy))
    passage = " ".join(base[:90])
    return [*prose, *near, prose[3], prose[3].upper(), None, "", " \n\t ", "one", "one", "one two", "é ﬁ　ß",
            passage + "\n" + prose[5], prose[6] + " " + passage, "ab" * 900, " ".join(prose) * 4, "x\n\nx\ny\nx"]


def test_near_copy_groups_match_all_pairs(spark, texts):
    for n, percent in ((3, 90), (5, 80)):
        sets = []
        for text in texts:
            found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
            width = min(n, len(found))
            sets.append({tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set())
        group = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
        got = ngram_join.near_copy_groups(table(spark, texts), n, percent).collect()
        assert {tuple(row) for row in got} == {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40, 70)] + [(5, 9), (9, 3), (7, 7), (100, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 40) for i in range(40, 71)} | {(i, 3) for i in (3, 5, 9, 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_statistics_and_quality(spark, texts):
    got = quality.judge_quality(table(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(row)[1:6] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(covered)), row.doc_id
        assert row.base_failed == (len(found) < 50 or 2 * len(covered) > len(found))
        assert (row.distance is None) == row.base_failed and row.kept == (not row.base_failed and row.distance <= 13)


def test_quality_rejects_outliers_of_a_group(spark):
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choice("abcde") for _ in range(rng.randint(2, 8))) for _ in range(80))
             for _ in range(150)]
    junk = [" ".join(f"{word}!!" for word in text.upper().split()) for text in prose[:5]]
    got = quality.judge_quality(table(spark, prose + junk, sources=("a",)))
    assert {r.doc_id for r in got.filter("not kept").collect()} == set(range(150, 155))


def test_quality_rejects_outliers_where_few_are_alike(spark):
    """Junk in a source of six documents, and in a table of twenty, is compared with all documents."""
    rng = random.Random(2)
    prose = [" ".join("".join(rng.choice("abcde") for _ in range(rng.randint(2, 8))) for _ in range(80))
             for _ in range(156)]
    prose[150] = " ".join(f"{word}!!" for word in prose[150].upper().split())
    docs = table(spark, prose, sources=("a",)).withColumn("source", F.when(F.col("doc_id") < 150, "a").otherwise("b"))
    for some in (docs, docs.filter("doc_id > 135")):
        got = quality.judge_quality(some)
        assert [r.doc_id for r in got.filter("not kept").collect()] == [150]
        assert got.filter("distance is null").count() == 0


def plain_distances(stats: np.ndarray, share: float, steps: int) -> np.ndarray:
    """Squared robust distances of one group, scaled by their median."""
    def nearest(values, part):
        return np.sort(values, axis=0)[max(int(np.ceil(part * len(values))) - 1, 0)]

    floors = np.array(list(quality.FLOORS.values())) ** 2
    centre = nearest(stats, 0.5)
    covariance = np.diag((1.4826 * nearest(abs(stats - centre), 0.5)) ** 2)
    for step in range(steps + 1):
        root = np.zeros_like(covariance)
        for j in range(len(root)):
            root[j, j] = np.sqrt(max(covariance[j, j] - root[j, :j] @ root[j, :j], floors[j]))
            root[j + 1:, j] = (covariance[j + 1:, j] - root[j + 1:, :j] @ root[j, :j]) / root[j, j]
        distance = (np.linalg.solve(root, (stats - centre).T) ** 2).sum(axis=0)
        if step < steps:
            central = stats[distance <= nearest(distance, share)]
            centre, covariance = central.mean(axis=0), np.cov(central.T, bias=True)
    return np.minimum(distance, distance * quality.CHI2_MEDIAN / nearest(distance, 0.5))


def test_quality_distances_match_a_plain_fit(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choice("abcdeAB.") for _ in range(rng.randint(2, 8))) for _ in range(60))
             + "\nsame line\n" * rng.choice((0, 0, 2)) for _ in range(140)]
    docs = table(spark, prose, sources=("a",))
    rows = quality.text_statistics(docs).withColumns(quality.vector()).orderBy("doc_id").select(*quality.STATS).collect()
    got = [r.distance for r in quality.judge_quality(docs).orderBy("doc_id").collect()]
    assert np.allclose(got, plain_distances(np.array(rows), 0.75, 3), rtol=1e-6)


def test_repeated_passages_match_a_count_of_all_strings(spark, texts, monkeypatch):
    rng = random.Random(8)
    common = texts[0] * 3 + " ".join(str(rng.random()) for _ in range(40))
    texts = [*texts, *(f"{rng.random()} {rng.random()} {common} {rng.random()}" * (1 + i % 2) for i in range(25)), "a" * 900]
    for width, crowded in itertools.product((40, 400), (0, 8, substring_dedup.CROWDED)):
        monkeypatch.setattr(substring_dedup, "CROWDED", crowded)  # from all runs counted in pieces to none
        data = [(text or "").encode() for text in texts]
        counts = Counter(b[i:i + width] for b in data for i in range(len(b) - width + 1))
        got = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, texts), width).collect()}
        for i, b in enumerate(data):
            gone = np.zeros(len(b), bool)
            for at in range(len(b) - width + 1):
                if counts[b[at:at + width]] > 1:
                    gone[at:at + width] = True
            kept = bytes(np.frombuffer(b, np.uint8)[~gone])
            spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
                len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_suffixes_sorted_in_memory_and_on_disk(monkeypatch):
    rng = random.Random(3)
    for in_memory in (suffix_sort.IN_MEMORY, 30):  # few entries in memory force recursion and files
        monkeypatch.setattr(suffix_sort, "IN_MEMORY", in_memory)
        for case in range(40):
            n_symbols = rng.choice([1, 2, 3, 40])
            unit = [rng.randint(1, n_symbols) for _ in range(rng.choice([1, 5, 300]))]
            text = bytes([*(unit * 300)[:rng.randint(0, 250)], rng.randint(1, n_symbols), *unit[:20], 0])
            order = sorted(range(len(text)), key=lambda i: text[i:])
            shared = [len(os.path.commonprefix([text[a:a + 50], text[b:b + 50]])) for a, b in zip(order, order[1:])]
            suffixes, common = suffix_sort.sort_suffixes(np.frombuffer(text, np.uint8), n_symbols + 1, 50)
            assert (suffixes.tolist(), common.tolist()) == (order, [0, *shared]), case


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(dict)
    for r in neighbours.nearest_vectors(df, df.filter("vec_id % 50 = 0 or vec_id = 3")).collect():
        got[r.query_id][r.rank] = (r.vec_id, r.score)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len({v for v, _ in found.values()} & set(np.argsort(-scores)[:5].tolist()))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in found.values()) and sorted(found) == [1, 2, 3, 4, 5]
    assert len(got) == 31 and hits >= 0.9 * 5 * len(got) and got[3][1][0] == 7


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_neighbours_recall_on_small_tables(spark, request, folder):
    df = read_corpus(spark, request.getfixturevalue(folder), "embeddings").filter(neighbours.usable(F.col("embedding")))
    df = df.dropDuplicates(["vec_id"]).select("vec_id", "embedding").localCheckpoint()
    rows = df.collect()
    ids = np.array([r.vec_id for r in rows])
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    fifth = dict(zip(ids.tolist(), np.sort(scores, axis=1)[:, -5]))
    found = neighbours.nearest_vectors(df, df).collect()
    assert sum(r.score >= fifth[r.query_id] - 1e-9 for r in found) >= 0.9 * 5 * len(rows)


def test_token_counts_of_whole_and_chunked_texts(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [*texts, "y" * 3000 + " z" * 500, "a  b   " * 300, " " * 900, "</s> <s>"]
    for chunk in (150, 50_000):
        got = token_counts.count_tokens(table(spark, odd), path, limit=100, chunk_chars=chunk, overlap_chars=10)
        for r in got.collect():
            n = len(encoder.encode(odd[r.doc_id] or ""))
            assert tuple(r)[1:] == (len((odd[r.doc_id] or "").encode()), n, n > 100)


def test_packing_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, "<|endoftext|> Don't <|endoftext|>x"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(table(spark, odd), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(odd):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_secrets(spark):
    odd = [None, "", "password = 'abc' token:abcdef1", "API-key=zzzzzz api_key = \"q.w/e+r=\" x",
           "AKIA" + "Q7" * 8 + " AKIA12", "deadbeef" * 3 + "g" + "0" * 23, "passwd=" + "0123456789abcdef" * 2]
    rng = random.Random(4)
    key = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789") for _ in range(40))
    odd += [f"see {key} here", "internationalisation of misunderstandings"]
    samples = [("".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789") for _ in range(40)), True)
               for _ in range(300)] + [("internationalisation_of_misunderstandings", False)] * 50
    ratios = secret_scan.train_randomness(spark.createDataFrame(samples, "value string, is_random boolean"))
    got = secret_scan.scan_secrets(table(spark, odd), ratios).select(
        "doc_id", secret_scan.write_spans(F.col("spans")).alias("spans"),
        secret_scan.mask_secrets(F.col("text"), F.col("spans")).alias("text")).collect()
    spans = {r.doc_id: r.spans for r in got}
    assert spans == {0: "", 1: "", 2: "assign:17:30", 3: "assign:15:34", 4: "access:0:20", 5: "hex:0:24",
                     6: "assign:0:39,hex:7:39", 7: "random:4:44", 8: ""}
    masked = {r.doc_id: r.text for r in got}
    assert masked[7] == "see [secret] here" and masked[6] == "passwd=[secret]" and masked[0] is None


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_keys_of_every_alphabet_look_random(spark, request, folder):
    docs = read_corpus(spark, request.getfixturevalue(folder))
    ratios = secret_scan.train_randomness(secret_scan.labelled_strings(docs))
    rng = random.Random(21)  # the keys are made up for this test
    keys = [(kind, "".join(rng.choice(letters) for _ in range(length)))
            for kind, letters in secret_scan.KEY_ALPHABETS.items() for length in (32, 40) for _ in range(200)]
    found = (spark.createDataFrame(keys, "kind string, value string")
             .groupBy("kind", F.length("value")).agg(F.avg((secret_scan.randomness(F.col("value"), ratios) >= 12)
                                                           .cast("int")).alias("share")).collect())
    assert len(found) == 14 and min(r.share for r in found) >= 0.95
    ordinary = docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{16,}"), F.lit(0))).alias("value"))
    assert ordinary.filter(secret_scan.randomness(F.col("value"), ratios) >= 12).count() == 0


def test_licences(spark, texts):
    odd = ["Intro\nReleased under the MIT License.", "He licensed the song under his own name.", None, "",
           "Licensed under CC BY-NC 4.0.\n\nLicensed under the Apache License, Version 2.0."]
    model = licenses.train_licences([t for t in texts if t and len(t) < 400])
    got = licenses.find_licences(table(spark, odd), model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {
        (0, 1, "MIT"), (4, 0, "CC-BY-NC"), (4, 2, "Apache-2.0")}


def test_short_licence_notices(spark, texts):
    short = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
             "BSD": "Released under the BSD 3-Clause License.",
             "GPL": "Licensed under the GNU General Public License, version 3.",
             "LGPL": "Licensed under the GNU Lesser General Public License, version 3.",
             "AGPL": "Licensed under the GNU Affero General Public License, version 3.",
             "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0.", "ISC": "Released under the ISC License.",
             "Zlib": "Released under the zlib License.", "BSL-1.0": "Licensed under the Boost Software License, Version 1.0.",
             "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.", "CC-BY": "Licensed under CC BY 4.0.",
             "CC-BY-SA": "Licensed under CC BY-SA 4.0.", "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
             "CC-BY-ND": "Licensed under CC BY-ND 4.0.", "CC-BY-NC-SA": "Licensed under CC BY-NC-SA 4.0.",
             "CC-BY-NC-ND": "Licensed under CC BY-NC-ND 4.0.",
             "all-rights-reserved": "All rights reserved."}
    assert [*short] == licenses.FAMILIES[1:]
    ordinary = [t for t in texts if t and len(t) < 400] + ["All rights reserved."] * 20
    odd = [f"Some words\n{notice}" for notice in short.values()] + ["Copyright 2020 A. Person. All rights reserved.",
                                                                    "All seats were reserved by rights."]
    got = licenses.find_licences(table(spark, odd), licenses.train_licences(ordinary)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        *((i, 1, family) for i, family in enumerate(short)), (len(short), 0, "all-rights-reserved")]


def test_licences_without_a_template_get_no_wrong_name(spark, texts):
    """Names of real licences in notices made up for the test."""
    other = ["European Union Public Licence, version 1.2", "Microsoft Public License", "Open Software License, version 3.0",
             "Academic Free License, version 3.0", "SIL Open Font License, Version 1.1", "Artistic License 2.0",
             "Common Development and Distribution License, version 1.0", "Python Software Foundation License, Version 2",
             "PostgreSQL License", "IBM Public License, version 1.0", "Common Public License, version 1.0",
             "Sleepycat License", "Elastic License, Version 2.0"]
    known = {"Eclipse Public License, version 2.0": "EPL-2.0", "CC BY-ND 4.0": "CC-BY-ND", "CC BY-NC-SA 4.0": "CC-BY-NC-SA",
             "CC BY-NC-ND 4.0": "CC-BY-NC-ND", "CC BY 4.0": "CC-BY", "GNU Lesser General Public License, version 3": "LGPL",
             "GNU Affero General Public License, version 3": "AGPL", "GNU General Public License, version 3": "GPL",
             "Apache License, Version 2.0": "Apache-2.0", "Mozilla Public License, version 2.0": "MPL-2.0",
             "ISC License": "ISC", "zlib License": "Zlib", "Boost Software License, Version 1.0": "BSL-1.0"}
    model = licenses.train_licences([t for t in texts if t and len(t) < 400])
    notices = [f"{start} {'' if name.startswith('CC') else 'the '}{name}." for name in [*other, *known]
               for start in ("Licensed under", "This work is licensed under", "Released under", "Distributed under")]
    got = defaultdict(list)
    for r in licenses.find_licences(table(spark, notices), model).collect():
        got[r.doc_id // 4].append(r.family)
    assert not any(got[i] for i in range(len(other)))
    for i, (name, family) in enumerate(known.items(), len(other)):
        assert set(got[i]) == {family} and len(got[i]) >= 2, (name, got[i])


def test_wrapped_licence_notices(spark, texts):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    mit, bsd, gpl = (textwrap.wrap(notice, 60) for notice in (mit, bsd, gpl))
    odd = ["\n".join(["Some words", "", *mit]), "\n".join(bsd), "\n".join(f"# {line}" for line in ["A tool.", "", *gpl]),
           "\n".join([*bsd, *gpl]), "\n".join(["Intro", "Released under the MIT License.", "Copyright A. Person. All rights",
                                              "reserved. Ask first."])]
    got = licenses.find_licences(table(spark, odd), licenses.train_licences([t for t in texts if t and len(t) < 400]))
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got.collect()) == [
        (0, 2, "MIT"), (1, 0, "BSD"), (2, 2, "GPL"), (3, 0, "BSD"), (3, 0, "GPL"), (4, 0, "all-rights-reserved"),
        (4, 1, "MIT")]


def test_source_mix_reaches_its_targets(spark, texts):
    docs = table(spark, texts * 3, sources=("a", "b", None, "a", "a"))
    schedule, placed = source_mix.mix_sources(docs, block_words=16)
    got = source_mix.words_taken(schedule, placed).collect()
    assert len(got) == 3 * len(texts)
    by_source = defaultdict(list)
    for r in got:
        assert r.size == len(WORD.findall((texts * 3)[r.doc_id] or "")) and r.taken <= 3 * r.size
        by_source[r.source_size, r.target].append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    firsts = schedule.groupBy("doc_id").agg(F.min("slot").alias("slot")).collect()
    assert {r.doc_id: r.first_slot for r in got if r.first_slot is not None} == {r.doc_id: r.slot for r in firsts}
    mixed = source_mix.mixed_documents(docs, schedule)
    words = mixed.select(F.sum(F.size(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0))))).first()[0]
    assert mixed.columns == docs.columns and words == sum(r.taken for r in got)


def test_every_long_stretch_of_the_mix_has_the_target_shares(spark):
    """The rows of the mix alternate between sources, whatever order the documents came in."""
    docs = table(spark, [f"{i} " + "word " * 15 for i in range(900)]).withColumn(
        "source", F.when(F.col("doc_id") < 300, "a").when(F.col("doc_id") < 700, "b").otherwise("c"))
    schedule, _ = source_mix.mix_sources(docs, block_words=16)
    order = [r.source for r in source_mix.mixed_documents(docs, schedule).select("source").collect()]
    for at in range(0, len(order) - 120, 60):
        stretch = Counter(order[at:at + 120])
        assert all(abs(stretch[source] / 120 - share / 6) < 0.06 for source, share in (("a", 1), ("b", 2), ("c", 3)))


def test_toxicity_on_texts_it_has_not_seen(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def text(toxic):
        found = [rng.choice(words) for _ in range(120)]
        for _ in range(6 * toxic):
            found[rng.randrange(120)] = rng.choice(["gruffwob", "zigpomf", "bikkmuz"])  # stand for insults
        return " ".join(found)

    model = toxicity.fit_toxicity([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(450)])
    rows = [text(i % 2) for i in range(100)] + [None, ""]
    got = {r.doc_id: r for r in toxicity.score_toxicity(table(spark, rows), model).collect()}
    assert sum(got[i].predicted == i % 2 for i in range(100)) >= 95
    assert got[100].predicted == got[101].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizers = os.environ["TOKENIZER_DIR"]
    schedule, placed = source_mix.mix_sources(none)
    for result in (ngram_join.near_copy_groups(none), quality.judge_quality(none), substring_dedup.remove_repeats(none),
                   token_counts.count_tokens(none, f"{tokenizers}/piece_bpe_32k.model"),
                   packing.pack_documents(none, f"{tokenizers}/word_bpe_49k.json"),
                   source_mix.words_taken(schedule, placed), source_mix.mixed_documents(none, schedule)):
        assert result.count() == 0
