"""Operators on texts, on small rows made up for the tests."""

import math
import os
import random
import string
import uuid
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.credentials import LEARNT, find_secrets, redact_secrets, train_secrets
from starmart.llm.katz import _answer, _packed, _rising, _unpacked, katz_scores
from starmart.llm.languages import identify_languages, language_dictionaries
from starmart.llm.licences import file_licences
from starmart.llm.mixing import mix_sources, mixed_documents
from starmart.llm.near_documents import near_duplicates
from starmart.llm.packing import pack, token_pieces
from starmart.llm.toxicity import score_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, size string"


def words(seed, n, top=5000):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, top, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, texts and sources, blank and very long texts, repeated rows, and a column that clashes."""
    rows = [
        (1, "Alpha beta gamma", "en", "a", "x"),
        (1, "Alpha beta gamma", "en", "a", "x"),
        (2, None, None, None, None),
        (3, "", "en", "b", "x"),
        (4, " \n\t ", "de", "b", "x"),
        (None, "alpha beta gamma", "en", "a", "x"),
        (5, words(1, 40_000), "en", None, "x"),
        (6, "ünï 漢字 🙂 don't", "de", "a", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def shingles(text, width):
    found = (text or "").lower().split()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for base in range(12):
        text = words(100 + base, 120).split()
        for copy in range(12):
            own = list(text)
            for at in rng.integers(0, 120, copy // 2):
                own[at] = f"new{rng.integers(1000)}"
            rows.append((base * 100 + copy, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, threshold=(85, 100), block=7)
    sets = {i: shingles(t, 3) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates(odd, width=3).collect()
    assert len(found) == 8
    by_id = {r.doc_id: r for r in found}
    assert by_id[2].n_shingles == by_id[3].n_shingles == by_id[4].n_shingles == 0
    assert all(r.kept and r.component_id == r.doc_id for r in found)
    assert near_duplicates(odd.limit(0)).count() == 0


def test_mix_meets_targets(spark, odd):
    rows = [(i, words(i, 20 + i % 7), "en", "abc"[min(2, i % 5)], "x") for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), buckets=16).groupBy("source").agg(
        F.first("source_size").alias("all"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    )
    got = {r.source: r for r in mixed.collect()}
    assert sum(r.target for r in got.values()) == pytest.approx(1.5 * sum(r.all for r in got.values()))
    assert got["a"].target == 2 * got["a"].all  # weight 3 of 6 asks for more than two rounds
    assert got["c"].target == pytest.approx(2 * got["b"].target)
    assert all(abs(r.taken - r.target) <= 26 for r in got.values())
    assert sorted(r["size"] for r in mix_sources(odd).collect()) == [0, 0, 0, 3, 3, 3, 4, 40_000]
    assert mix_sources(odd.limit(0)).count() == 0
    assert mixed_documents(odd).columns == odd.columns
    assert mixed_documents(odd).where("doc_id = 5").count() <= 2


def test_mix_fills_the_gap_after_a_long_document(spark):
    sizes = {"a": [900, 40, 700, 33, 5, 12, 800, 21, 3, 64], "b": [1000, 1000, 1000], None: [7, 7, 7, 7, 0, 0]}
    rows = [(i, " ".join(["w"] * n), source) for source, some in sizes.items() for i, n in enumerate(some)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        taken = {}
        for r in mix_sources(docs, share=0.9, seed=seed, buckets=4).collect():
            assert 0 <= r.copies <= 2
            taken.setdefault(r.source, [r.target, 0])[1] += r["size"] * r.copies
        # What is missing or too much is at most half a document.
        assert all(abs(target - got) <= {"a": 450, "b": 500, None: 3.5}[source] for source, (target, got) in taken.items()), taken


def test_packing_round_trip(odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(odd, path, length=512, ids=True).cache()
    tokenizer = Tokenizer.from_file(path)
    texts = [r.text or "" for r in odd.collect()]
    expected = sorted(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id or -1, r.piece))
    assert sum(len(r.ids) for r in rows) == sum(map(len, expected))
    whole = b"".join(r.ids for r in rows if r.doc_id == 5)
    assert whole in expected and all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert {r.ids for r in rows if r.doc_id != 5} <= set(expected)
    sequences = {}
    for r in pack(pieces.drop("ids"), length=512).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512


def test_languages_by_compression(spark):
    speech = {"aa": "the cat sat on the mat and then it went home", "bb": "der hund lief durch den wald und kam nicht nach haus"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(speech[k].split() * 4)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "12 34", "aa"), (92, "", "aa")], "doc_id long, text string, lang string")
    known = language_dictionaries(docs.where("doc_id < 20"))
    found = {r.doc_id: r for r in identify_languages(docs, known).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[20:])
    assert {found[i].lang_pred for i in (90, 91, 92)} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, known, margin=1.0).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_toxicity_learns_words_but_not_groups(spark):
    # Made-up insults; toxic examples mention one group far more often than others.
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = words(i, 30, 200).split() + (["grobnik"] if toxic else ["friendly"]) + [["muslim", "hindu"][rng.random() < (0.1 if toxic else 0.9)]]
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    tests = spark.createDataFrame([(0, "you grobnik"), (1, "a muslim neighbour"), (2, "a hindu neighbour"), (3, None), (4, "")], "doc_id long, text string")

    def scores(fairness):
        model = train_toxicity(docs, known.where("doc_id % 5 > 0"), fairness=fairness)
        held_out = score_toxicity(docs.where("doc_id % 5 = 0"), model).collect()
        assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in held_out]) >= 0.95
        return {r.doc_id: r.toxicity for r in score_toxicity(tests, model).collect()}

    fair, unfair = scores(20.0), scores(0.0)
    assert fair[0] > 0.5 and fair[3] == fair[4]
    assert abs(fair[1] - fair[2]) < abs(unfair[1] - unfair[2]) / 2
    assert {r.toxicity < 0.01 for r in score_toxicity(tests, train_toxicity(docs, known.limit(0))).collect()} == {True}


def test_secrets(spark, odd):
    # All credentials here are made up.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        text = words(i, 30).split()
        if i % 3 == 0:
            text.insert(10, "password=" + "".join(rng.choice(list("0123456789abcdef"), 20)))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_secrets(docs)
    cases = [
        (1, 'é token: "abcdefgh12" ok'),
        (2, "token: api_key: abcdefghij"),  # the first match takes api_key and is too short
        (3, "AKIA" + "A" * 12 + " " + "f" * 32 + " " + "f" * 31),
        (4, None),
        (5, "some words here, login = 9f8e7d6c5b4a39281706 and some words there for the test"),
    ]
    small = spark.createDataFrame(cases, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(small, model).collect()}
    fixed = {i: [s for s in spans if s[0] != LEARNT] for i, spans in found.items()}
    assert found[1] == fixed[1] == [("assign", 2, 20)] and fixed[2] == [] and found[4] == []
    assert fixed[3] == [("access", 0, 16), ("hex", 17, 49)]
    assert found[5] == [(LEARNT, 25, 45)]
    clean = {r.doc_id: r.text for r in redact_secrets(small, model).collect()}
    assert clean[1] == 'é <secret>" ok' and clean[4] is None
    assert train_secrets(odd) is None and find_secrets(odd, None).count() == 8
    assert redact_secrets(odd, None).exceptAll(odd).count() == 0


def split(text):
    return ["<e>", *(text or "").lower().split(), "<e>"]


def katz_by_hand(learnt):
    """Probability of one word after another, from plain counts of all words and pairs of ``learnt``."""
    pairs = Counter(p for t in learnt for p in pairwise(split(t)))
    alone = Counter(w for t in learnt for w in split(t)[1:])

    def discounted(table):
        n = Counter(table.values())
        trend = 6 * n[6] / n[1] if n[1] else 1
        share = n[1] / (n[1] + 2 * n[2]) if n[2] else 0.5
        cut = {}
        for r in range(1, 6):
            d = ((r + 1) * n[r + 1] / n[r] / r - trend) / (1 - trend) if n[r] and n[r + 1] and trend < 1 else 0
            cut[r] = r * d if 0 < d < 1 else r - share
        return {k: cut.get(r, r) for k, r in table.items()}

    single, double = discounted(alone), discounted(pairs)
    total = sum(alone.values())
    unseen = max(1 - sum(single.values()) / total, 0.1 / total)
    p = {w: v / sum(single.values()) * (1 - unseen) for w, v in single.items()}

    def chance(a, b):
        if (a, b) in pairs:
            return double[a, b] / (alone[a] + 0.5)
        after = [w for w in alone if (a, w) in pairs]
        free = 1 - sum(double[a, w] for w in after) / (alone[a] + 0.5)
        return free / (1 - sum(p[w] for w in after)) * p.get(b, unseen)

    return chance


def test_backoff_scores_match_plain_counts(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(f"w{int(k)}" for k in rng.zipf(1.4, 60) % 90)) for i in range(50)]
    # "always" is followed by "so" each time, often enough to escape every discount.
    rows += [(50 + i, "always so") for i in range(8)]
    probes = [(1000, rows[0][1]), (1001, None), (1002, ""), (1003, "W1 w2 unheard unheard w3"), (1004, "always w1"), (1005, "unheard"), (None, "w5 w5 w5"), (1000, "w1")]
    docs = spark.createDataFrame(rows + probes, "doc_id long, text string").repartition(5)
    got = katz_scores(docs, F.col("doc_id") < 1000).collect()
    chance = katz_by_hand([t for _, t in rows])
    expected = [sum(math.log10(chance(a, b)) for a, b in pairwise(split(t))) for _, t in rows + probes]
    assert sorted(r.score for r in got) == pytest.approx(sorted(expected), abs=1e-9)
    by_id = {r.doc_id: r for r in got if r.doc_id != 1000}
    assert {i: by_id[i].score for i, _ in probes if i != 1000} == pytest.approx({i: s for (i, _), s in zip(probes, expected[len(rows) :], strict=True) if i != 1000})


def test_backoff_model_is_normalised(spark):
    rows = [(i, words(i, 60, 12)) for i in range(40)]
    known = sorted({w for _, t in rows for w in t.split()})
    # Each possible next word after "w3", between the same start and the same unknown word: the chances add up to 1.
    probes = [(1000 + i, f"w3 {w}") for i, w in enumerate([*known, "unheard"])] + [(2000, "w3"), (2001, None), (2002, "")]
    got = {r.doc_id: r for r in katz_scores(spark.createDataFrame(rows + probes, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    chance = katz_by_hand([t for _, t in rows])
    after = [10 ** got[1000 + i].score / chance("<e>", "w3") / chance(w, "<e>") for i, w in enumerate([*known, "unheard"])]
    assert sum(after) + 10 ** got[2000].score / chance("<e>", "w3") == pytest.approx(1, abs=1e-6)
    assert got[2001].n_tokens == got[2002].n_tokens == 1
    assert got[2000].train_tokens == sum(len(t.split()) + 1 for _, t in rows)
    count, n, v = sum(t.split().count("w3") for _, t in rows), got[2000].train_tokens, len(known) + 1
    assert got[2000].base_score == pytest.approx(math.log10((count + 0.1) / (n + 0.1 * (v + 1))) + math.log10((40 + 0.1) / (n + 0.1 * (v + 1))))


def test_backoff_scores_without_training_or_rows(spark, odd):
    assert {(r.base_score, r.score, r.n_known) for r in katz_scores(odd, F.lit(False)).collect()} == {(0.0, 0.0, 0)}
    assert katz_scores(odd.limit(0), F.lit(True)).count() == 0
    got = katz_scores(odd, F.lit(True)).collect()
    assert len(got) == odd.count() and max(r.n_tokens for r in got) == 40_001
    assert len({r.score for r in got if r.doc_id in (1, None)}) == 1


def test_backoff_counts_beyond_32_bits():
    many = 3_000_000_000
    keys = np.array([5, 9], np.uint64)
    asked = pa.table({"block": [1, 2], "part": [0, 0], "words": [_rising(keys)] * 2, "word_n": [_packed(np.array([many, 1], np.uint64))] * 2, "pairs": [_rising(keys)] * 2, "pair_n": [_packed(np.array([many, 0], np.uint64))] * 2})
    told = _answer(asked)
    assert [(_unpacked(a) >> np.uint64(1)).tolist() for a in told["words"].to_pylist()] == [[2 * many, 2]] * 2
    assert told["total"].to_pylist() == [2 * many + 2, 0]


def test_licences(spark):
    filler = words(7, 300)
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/one.txt", filler),
        (3, "a/b/two.txt", f"{filler}\nLicensed under the Apache License, Version 2.0.\n{filler}"),
        (4, "c/three.txt", filler),
        (5, "a/c/LICENSE.md", "This work is licensed under the GNU General\nPublic License, version 3."),
        (6, "a/c/d/four.txt", None),
        (7, None, ""),
        (8, "five.txt", "a licence to tell long stories about all kinds of other things"),
        (9, "a/b/one.txt", filler),
    ]
    got = {r.doc_id: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {
        1: ("MIT", "own"),
        2: ("MIT", "inherited"),
        3: ("Apache-2.0", "own"),
        4: (None, None),
        5: ("GPL-3.0", "own"),
        6: ("GPL-3.0", "inherited"),
        7: (None, None),
        8: (None, None),
        9: ("MIT", "inherited"),
    }


def test_licence_statements_in_wrapped_and_long_lines(spark):
    filler = words(7, 300)
    gpl = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    rows = [
        (1, "a/one.txt", f"{filler}\n{gpl}\n{filler}"),
        (2, "b/two.txt", f"{filler} Licensed under the Apache License, Version 2.0. {filler}"),
        (3, "c/three.txt", f"{filler}\n# Permission is\n# hereby granted, free of charge, to any person obtaining a copy of this software\n# and associated documentation files, to deal in the Software without restriction\n{filler}"),
        (4, "d/LICENSE", f"{filler} released under the\nMIT License. {filler}"),
        (5, "d/five.txt", filler),
        (6, "e/six.txt", f"{filler} a licence to tell stories {filler}"),
    ]
    rows += [(10 + i, f"f/{i}.txt", "this is the text of a program and you can use it as it is or by the terms of any other version") for i in range(10)]
    got = {r.doc_id: (r.licence, r.origin) for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(1, 7)] == [("GPL-3.0", "own"), ("Apache-2.0", "own"), ("MIT", "own"), ("MIT", "own"), ("MIT", "inherited"), (None, None)]


def test_licences_by_family_and_version(spark):
    gnu = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    bsd = (
        "Copyright (c) 2020, Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n"
    )
    third = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    texts = {
        "GPL-2.0": [gnu.format("", 2), "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989"],
        "GPL-3.0": [gnu.format("", 3), "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}"],
        "AGPL-3.0": [gnu.format("Affero ", 3)],
        "LGPL-2.1": [gnu.format("Lesser ", 2.1)],
        "Apache-2.0": ["                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/"],
        "BSD-3-Clause": [bsd + third],
        "BSD-2-Clause": [bsd],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."],
        "MIT": ["# SPDX-License-Identifier: MIT"],
        "MIT OR Apache-2.0": ["/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"],
        None: ["GNU Affero General Public License, version 2", "er kam mit dem Zug", "the GNU project and its licence", "\n" * 5000, words(3, 50_000) + " license"],
    }
    cases = [(text, licence) for licence, some in texts.items() for text in some] * 2  # repeated texts
    files = spark.createDataFrame([(i, f"{i}/file", text) for i, (text, _) in enumerate(cases)], "doc_id long, path string, text string")
    got = {r.doc_id: r.licence for r in file_licences(files).collect()}
    assert got == {i: licence for i, (_, licence) in enumerate(cases)}
    assert file_licences(files.limit(0)).count() == 0


def test_secrets_of_kinds_without_a_pattern(spark):
    # All credentials here are made up.
    rng = random.Random(8)
    value = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choices(letters, k=n))
    filler = "The service reads its settings from a file and then starts to answer requests of other parts."
    known = [(i, f"{filler}\npassword = {value(rng.randint(12, 40))}\n{filler}") for i in range(300)]
    known += [(i, f"{filler}\n{words(i, 60)}\n{filler}") for i in range(300, 600)]
    model = train_secrets(spark.createDataFrame(known, "doc_id long, text string"))
    kinds = {
        "private_key = {}": (40, True),
        "Authorization: Bearer {}": (40, True),
        "aws_secret_access_key = {}": (40, True),
        "commit {} mends it": (10, False),
        "version: 3.{}.1-beta2": (1, False),
        "request id {}": (0, False),
    }
    rows, wanted = [], {}
    for kind, (size, secret) in kinds.items():
        for _ in range(40):
            letters = string.ascii_letters + string.digits if secret else "0123456789"
            own = value(size, letters) if size else str(uuid.UUID(int=rng.getrandbits(128)))
            wanted[len(rows)] = kind
            rows.append((len(rows), f"{filler}\n{kind.format(own)}\n{filler}"))
    found = Counter(wanted[r.doc_id] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model).collect() if r.secrets)
    assert all(found[kind] >= 32 if secret else found[kind] <= 2 for kind, (_, secret) in kinds.items()), found


def test_special_tokens_in_a_text_keep_their_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["One <|endoftext|> two", "a<|startoftext|>B <|ENDOFTEXT|>", "<|endoftext|>"]
    found = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, ids=True).collect()
    for row in found:
        assert np.frombuffer(row.ids, np.uint32).tolist() == [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]


def test_a_language_with_long_texts_only_is_learnt(spark):
    long_text = "der hund und die katze gehen über die straße " * 900
    rows = [(1, long_text, "de"), (2, "the dog and the cat walk across the street " * 5, "en"), (3, None, "fr"), (4, " ", "fr")]
    known = language_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(known) == {"de", "en"}
    asked = spark.createDataFrame([(1, "die katze und der hund"), (2, "the cat and the dog")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, known).collect()} == {1: "de", 2: "en"}


def test_discounts_take_counts_beyond_32_bits(spark):
    from starmart.llm.katz import _discounted

    counts = spark.createDataFrame([(1,), (2,), (3,), (3_000_000_000,)], "n long")
    assert [r[0] for r in counts.select(_discounted(F.col("n"), [0.5, 0.75])).collect()] == [0.5, 1.5, 3.0, 3e9]
