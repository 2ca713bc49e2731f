"""Stages of the corpus pipeline on small rows made up for the tests."""

import numpy as np

from corpus_pipeline import drop_near_copies, mask_secrets, mix

DOCS = "doc_id long, text string, lang string, source string, n_chars int, finish string"


def row(i, text, source="a"):
    return i, text, "en", source, len(text or ""), f"own {i}"


def words(seed, n=80):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def test_one_near_copy_stays_and_different_texts_all_do(spark):
    copy = words(1) + " more"
    rows = [row(1, words(1)), row(2, copy), row(3, words(3)), row(3, words(4)), row(3, words(4)), row(None, words(5)), row(None, words(6)), row(7, None), row(8, "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_copies(spark, docs, "")
    found = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sum(t in (words(1), copy) for t in found) == 1
    assert sorted(t for t in found if t and t not in (words(1), copy)) == sorted(words(i) for i in (3, 4, 5, 6))
    assert found.count(None) == found.count("") == 1
    assert drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_the_mix_keeps_all_columns_and_their_values(spark):
    docs = spark.createDataFrame([row(i, words(i), "ab"[i % 2]) for i in range(20)] + [row(99, None)], DOCS)
    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()} and mixed.count() > 20
    assert mix(spark, docs.limit(0), "").count() == 0


def test_masking_changes_secrets_only(spark):
    secret = "api_key = Zx81kQp0vB27mLs9"  # made up
    docs = spark.createDataFrame([row(1, f"first {secret} last"), row(2, "nothing here"), row(3, None)], DOCS)
    found = {r.doc_id: r for r in mask_secrets(spark, docs, "").collect()}
    assert "Zx81kQp0vB27mLs9" not in found[1].text and found[1].text.startswith("first ") and found[1].text.endswith(" last")
    assert found[1].n_chars == len(found[1].text) and found[2].text == "nothing here" and found[3].text is None
