"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Pairs are found by asymmetric chunks. The shorter word of a pair gives two disjoint chunks, its halves; the other gives
its positional grams of that length. One edit leaves one half whole, in its place or, after an insertion, one place
further on. It also leaves a quarter of the other half whole, and short halves alone are too common to join on. So
words join on a half with such a quarter, each in one of two ways, and every pair found is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import written

LETTERS = "A-Za-zÀ-ÿ"
_HELD = 300_000


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """Words of at least ``shortest`` letters, A-Z in lower case, and how often they occur in all texts: ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall
        words: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                words.update(find((text or b"").lower().decode()))
                if len(words) > _HELD:
                    yield rows()
                    words.clear()
        yield rows()

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words, at least two characters long, that are one edit apart.

    Takes ``word, n`` with one row per word and returns each pair once: ``word, n, other, other_n``, where ``word``
    is the shorter one, or the smaller of two equally long ones.
    """
    length = F.length("word")

    def spared(word: Column, size: Column, shift: int | Column) -> list[Column]:
        """What an edit in each quarter of a word of ``size`` leaves, seen from a word longer by ``shift``."""
        half = F.floor(size / 2).cast("int")
        cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((size - half) / 2).cast("int"), size]
        return [F.xxhash64(size, F.lit(i), F.substring(word, F.lit(1), cuts[i]), F.substring(word, cuts[i + 1] + shift + 1, size)) for i in range(4)]

    given = words.select("word", "n", F.explode(F.array(*spared(F.col("word"), length, 0))).alias("chunk"))
    grams = F.array(*spared(F.col("word"), length, 0), *spared(F.col("word"), length - 1, 1))
    asked = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(grams).alias("chunk"))
    longer = F.length("other") - length
    near = ((longer == 1) | ((longer == 0) & (F.col("other") > F.col("word")))) & (F.levenshtein("word", "other", 1) == 1)
    # Words that share several chunks count where they share the first one.
    pairs = zip(spared(F.col("word"), length, 0), spared(F.col("other"), length, longer), strict=True)
    first = F.coalesce(*(F.when(one == other, one) for one, other in pairs))
    return given.join(asked, "chunk").where(near).where(F.col("chunk") == first).select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """The usual form of every word of ``docs``: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters with at least ``shortest`` characters that occur at least ``least`` times (``n``). A
    word's ``form`` is its most frequent near word, the smallest of several, if that occurs at least ``factor`` times as
    often as the word itself; else null. ``root`` is where following forms ends, ``n_near`` the number of near words. Null
    and empty texts have no words, repeated rows count each time, and an empty table gives an empty result.
    """
    if shortest < 2 or factor < 2:
        raise ValueError("words need two characters at least, and forms twice the word's count")
    words = written(word_counts(docs, shortest).where(F.col("n") >= least), "words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.when(-F.col("best.rank") >= F.col("n") * factor, F.col("best"))
    forms = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual["form"].alias("form"), (-usual["rank"]).alias("form_n")
        ),
        "forms",
    )
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts rise by the factor with every step, so a chain has few of them; each round doubles the steps taken.
    longest = math.log(max(2, words.agg(F.max("n")).first()[0] or 0), factor)
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
