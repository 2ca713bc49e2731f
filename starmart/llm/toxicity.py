"""Toxicity scores from a classifier that is regularised by counterfactuals.

Features are words and word beginnings. The classifier is a logistic regression on the features that best
tell labelled toxic documents from others. For every training sentence that names a group of people, the same
sentence with another group is scored too, and any difference is penalised: a text must not count as toxic
for whom it mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import Runs, chunks, utf8

# Neutral names of groups of people, in lists whose members can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "african", "american", "european", "latino", "hispanic", "arab", "indian", "chinese", "mexican"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer", "heterosexual", "homosexual"),
    ("man", "woman"),
    ("men", "women"),
    ("male", "female"),
    ("old", "young", "elderly", "teenage"),
    ("blind", "deaf", "disabled", "paralyzed"),
    ("immigrant", "refugee", "foreigner"),
    ("immigrants", "refugees", "foreigners"),
)
_NEXT = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_NAMED = re.compile(rb"(?<![a-z])(?:" + "|".join(sorted(_NEXT, key=len, reverse=True)).encode() + rb")(?![a-z])")
_BEGINNINGS = (4, 5, 6)
_APART = np.array([not (chr(b).isalnum() or b >= 128) if b < 128 else False for b in range(256)])


def swapped(text: bytes) -> bytes:
    """The lower-case text with each identity term replaced by the next of its list."""
    return _NAMED.sub(lambda m: _NEXT[m[0].decode()].encode(), text)


def _features(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For successive parts of ``texts``: how many texts, each feature's text within the part, and its hash."""
    for part in chunks(texts):
        runs = Runs(part, _APART)
        text = np.repeat(np.arange(len(part)), runs.counts)
        size = runs.end - runs.start
        where, found = [text], [runs.hashes(runs.start, runs.end)]
        for n in _BEGINNINGS:
            long = size > n
            start = runs.start[long]
            where.append(text[long])
            found.append(runs.hashes(start, start + n) + np.uint64(n))
        yield len(part), np.concatenate(where), np.concatenate(found)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a batch each feature occurs."""
    for batch in batches:
        texts, toxic = utf8(batch.column(0)), np.array(batch.column(1).to_pylist(), dtype=np.int64)
        seen, at = [np.empty((0, 2), np.uint64)], 0
        for n, where, found in _features(texts):
            order = np.lexsort((found, where))
            where, found = where[order], found[order]
            first = np.concatenate(([True], (where[1:] != where[:-1]) | (found[1:] != found[:-1])))[: len(found)]
            seen.append(np.stack([found[first], toxic[at + where[first]].astype(np.uint64)], axis=1))
            at += n
        found, marks = np.concatenate(seen).T
        names, place = np.unique(found, return_inverse=True)
        bad = np.bincount(place, weights=marks.astype(float), minlength=len(names)).astype(np.int64)
        every = np.bincount(place, minlength=len(names))
        columns = [pa.array(names.view(np.int64)), pa.array(bad), pa.array(every - bad)]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "clean"])


class _Index:
    """Positions of known feature hashes; a table of their low bits turns most others away at once."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known)
        self._low = np.zeros(1 << 20, bool)
        self._low[self.known & np.uint64((1 << 20) - 1)] = True

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, position) pairs of the features that ``texts`` have."""
        pairs, at, size = [np.empty(0, np.int64)], 0, max(1, len(self.known))
        for n, where, found in _features(texts):
            maybe = self._low[found & np.uint64((1 << 20) - 1)]
            where, found = where[maybe], found[maybe]
            place = np.minimum(np.searchsorted(self.known, found), size - 1)
            real = self.known[place] == found if len(self.known) else np.zeros(0, bool)
            pairs.append(np.unique((where[real] + at) * size + place[real]))
            at += n
        return np.divmod(np.concatenate(pairs), size)


@dataclass
class ToxicityModel:
    """Weights of feature hashes in rising order, and the score's constant."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes], index: _Index) -> np.ndarray:
        text, place = index.find(texts)
        total = np.bincount(text, weights=self.weights[place], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def _fit(rows: int, pairs: tuple, swaps: tuple, label: np.ndarray, has_swap: np.ndarray, size: int, fairness: float, decay: float) -> tuple[np.ndarray, float]:
    """Full-batch descent on the mean log loss, a weight penalty and squared score changes under swaps."""
    weights = np.zeros(size + 1)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    text, place = pairs
    text2, place2 = swaps
    for step in range(1, 401):
        score = np.bincount(text, weights=weights[place], minlength=rows) + weights[size]
        error = (1 / (1 + np.exp(-np.clip(score, -60, 60))) - label) / rows
        change = np.where(has_swap, score - weights[size] - np.bincount(text2, weights=weights[place2], minlength=rows), 0.0)
        pull = 2 * fairness * change / max(1, has_swap.sum())
        slope = np.bincount(place, weights=(error + pull)[text], minlength=size + 1) - np.bincount(place2, weights=pull[text2], minlength=size + 1)
        slope[:size] += decay * weights[:size]
        slope[size] = error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:size], float(weights[size])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents: int = 20_000,
    features: int = 4096,
    fairness: float = 1.0,
    decay: float = 1e-6,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``).

    Up to ``documents`` labelled documents are used, picked by a hash of their id; this bounds what the driver
    gets. An id with several labels counts as toxic if one of them says so; null labels and texts teach
    nothing. Without labelled documents every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counts = texts.mapInArrow(_frequencies, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    size = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("toxic").alias("every")).first()
    toxic, clean = size["toxic"], size["every"] - size["toxic"]
    if not size["every"]:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -60.0)
    # A feature tells the more, the further its two rates lie apart in standard errors.
    rates = F.col("toxic") / max(1, toxic), F.col("clean") / max(1, clean)
    pooled = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    apart = F.abs(rates[0] - rates[1]) / F.sqrt(pooled * (1 - pooled) + 1e-9)
    best = counts.where(F.col("toxic") + F.col("clean") >= 3).orderBy(F.desc(apart), "feature").limit(features)
    chosen = np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64)
    names = np.sort(np.unique(np.concatenate([chosen, *(f for _, _, f in _features([t.encode() for t in _NEXT]))])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(names)
        for batch in batches:
            own = utf8(batch.column(0))
            other = [swapped(t) for t in own]
            columns = [batch.column(1)]
            for some in (own, other):
                text, place = index.find(some)
                ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(some))))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32))))
            columns.append(pa.array([a != b for a, b in zip(own, other, strict=True)]))
            yield pa.RecordBatch.from_arrays(columns, names=["toxic", "own", "other", "named"])

    rows: pd.DataFrame = texts.mapInArrow(encode, "toxic int, own array<int>, other array<int>, named boolean").toPandas()

    def pairs(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        sizes = lists.map(len).to_numpy()
        return np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)

    named = rows["named"].to_numpy(bool)
    swaps = pairs(rows["other"].where(rows["named"], pd.Series([[]] * len(rows), index=rows.index)))
    weights, bias = _fit(len(rows), pairs(rows["own"]), swaps, rows["toxic"].to_numpy(float), named, len(names), fairness, decay)
    return ToxicityModel(names, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``toxicity``, from 0 to 1, of its whole text.

    An input column of that name is replaced. Null and empty texts score as the model's constant says.
    """
    kept = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(model.features)
        for batch in batches:
            scores = model.scores(utf8(batch.column(batch.schema.get_field_index("_text"))), index)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*kept, "toxicity"])

    schema = docs.select(*kept).schema.add("toxicity", "double")
    return docs.select(*kept, F.col("text").cast("string").alias("_text")).mapInArrow(score, schema)
