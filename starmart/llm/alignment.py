"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes. Where tokens of both end together, the text falls into groups: the shortest
stretches that are whole tokens on either side. The ends are intersected by galloping: each end of the shorter
list is searched in the longer one by steps that double, then by halving.

The tokenizers never join a letter with a space after it, so no group crosses such a space. Texts are encoded and
aligned in runs from one such space to the next, and a run's tokens are remembered in their groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.packing import _byte_letters
from starmart.session import written

_REMEMBERED = 700_000
_BLOCK = 4_000_000
_SPACE = "▁"


class TokenPair:
    """Tokens of a text under a byte-level BPE (``tokenizers`` file) and a piece model (``sentencepiece`` file)."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        import sentencepiece
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(byte_level)
        self._first.encode_special_tokens = True
        self._second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters = {letter: byte for byte, letter in _byte_letters().items()}
        names = (self._first.id_to_token(i) for i in range(self._first.get_vocab_size()))
        self._bytes = [bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode() for name in names], []
        for i in range(self._second.get_piece_size()):
            name = self._second.id_to_piece(i)
            if _SPACE in name.lstrip(_SPACE):
                raise ValueError(f"{pieces} has pieces across spaces")
            self._bytes[1].append(bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace(_SPACE, " ").encode())
        self._lengths = [np.array([len(b) for b in side], np.int64) for side in self._bytes]
        self.sizes = len(self._bytes[0]), len(self._bytes[1])
        # Tokens are held as 2 * id, with the second side's ids after the first's, plus 1 for the last one in a group.
        self._names = np.concatenate([_decimals(size, ends) for size, ends in zip(self.sizes, "|;", strict=True)])
        self._code = np.min_scalar_type(self.sizes[0] * self.sizes[1])
        self._known: dict[str, bytes | None] = {}
        self._runs = re.compile(r" (?<=\S )").split  # at each space after a letter or mark

    def _align(self, runs: list[str]) -> Iterator[bytes | None]:
        """Tokens of each run with a space before it, group by group; None where they don't spell it out."""
        spaced = [" " + run for run in runs]
        first = [e.ids for e in self._first.encode_batch_fast(spaced, add_special_tokens=False)]
        second = self._second.encode(runs, num_threads=1)  # adds the space itself
        name_a, name_b = (names.__getitem__ for names in self._bytes)
        spelt = [b"".join(map(name_a, a)) == b"".join(map(name_b, b)) == run.encode() for run, a, b in zip(spaced, first, second, strict=True)]
        sides = [list(compress(side, spelt)) for side in (first, second)]
        if not sides[0]:
            yield from (None for _ in runs)
            return
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in sides)
        at_a, at_b = common_ends(*(np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b), strict=True)))
        sizes_a, sizes_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        tokens = np.empty(len(a) + len(b), np.uint32)
        a, b = 2 * a, 2 * (b + self.sizes[0])
        a[at_a] += 1
        b[at_b] += 1
        tokens[np.arange(len(a)) + np.repeat(at_b + 1 - sizes_b, sizes_a)] = a
        tokens[np.arange(len(b)) + np.repeat(at_a + 1, sizes_b)] = b
        data, stops = tokens.tobytes(), np.cumsum([4 * (len(x) + len(y)) for x, y in zip(*sides, strict=True)]).tolist()
        found = (data[i:j] for i, j in pairwise([0, *stops]))
        yield from (next(found) if whole else None for whole in spelt)

    def groups(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """For each text, both numbers of tokens, its groups in writing and its links.

        Zeros and empty for null, empty and unfaithfully encoded texts.
        """
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        runs = [self._runs(t) if t else [] for t in texts]
        new = list(set().union(*runs).difference(self._known))
        self._known.update(zip(new, self._align(new), strict=True))
        for text, own in zip(texts, runs, strict=True):
            try:
                data = b"".join(map(self._known.__getitem__, own))
            except TypeError:  # a run is not spelt out alone; the whole text decides
                data = next(self._align([text])) or b""
            tokens = np.frombuffer(data, np.uint32)
            n_a = int(np.count_nonzero(tokens < 2 * self.sizes[0]))
            ends = tokens[tokens % 2 == 1].astype(np.int64) // 2
            links = ends[::2] * self.sizes[1] + ends[1::2] - self.sizes[0]
            yield n_a, len(tokens) - n_a, self._names[tokens].tobytes().translate(None, b"\0")[:-1], links.astype(self._code)


def common_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two rising lists share, in either list, by galloping from the shorter into the longer."""
    if len(one) > len(other):
        there, here = common_ends(other, one)
        return here, there
    if not len(one):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bounded = np.concatenate(([-1], other, [np.iinfo(np.int64).max]))
    last = len(bounded) - 1
    start = 1 + np.arange(len(one)) * len(other) // len(one)
    low, high = start - 1, start.copy()
    step, open_ = 1, np.flatnonzero(bounded[low] >= one)
    while len(open_):
        high[open_] = low[open_]
        low[open_] = np.maximum(low[open_] - step, 0)
        step, open_ = 2 * step, open_[bounded[low[open_]] >= one[open_]]
    step, open_ = 1, np.flatnonzero(bounded[high] < one)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, last)
        step, open_ = 2 * step, open_[bounded[high[open_]] < one[open_]]
    while (high - low).max() > 1:
        middle = (low + high) // 2
        before = bounded[middle] < one
        low, high = np.where(before, middle, low), np.where(before, high, middle)
    here = np.flatnonzero(bounded[high] == one)
    return here, high[here] - 1


def _decimals(size: int, end: str) -> np.ndarray:
    """Each id in decimal, up to seven digits, before a comma and before ``end``, as eight bytes with zeros between."""
    digits = np.array([str(i) for i in range(size)], "S8").view(np.uint64)
    return np.column_stack([digits | np.uint64(ord(sign) << 56) for sign in (",", end)]).ravel()


def token_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align both tokenizers' tokens over every text: ``doc_id, n_a, n_b, n_groups, n_links, groups, links, block``.

    ``byte_level`` is a byte-level BPE file, applied to a space and the text, ``pieces`` a piece model that adds this
    space itself. ``groups`` writes both sides' ids of each group as ``a1,a2|b1;a3|b2,b3``. A link is a pair of
    tokens that end together; ``links`` holds them as unsigned integers, first id * size of the second vocabulary +
    second id, in as few bytes as that needs. ``block`` numbers stretches of documents with about four million links.

    Null and empty texts, and texts that a tokenizer doesn't spell out byte for byte, have no tokens: zeros and
    empty values. Each row stands for itself, so ids may repeat or be null; an empty table gives an empty result.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TokenPair(byte_level, pieces)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for n_a, n_b, groups, links in both.groups(part.column(1).to_pylist()):
                    rows.append((n_a, n_b, len(links), groups, links.tobytes(), block))
                    held += len(links)
                    if held >= _BLOCK:
                        block, held = block + 1, 0
                n_a, n_b, n, groups, links, blocks = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in (n_a, n_b, n, n)), pa.array(groups, pa.string()), pa.array(links, pa.binary()), pa.array(blocks, pa.int64())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "block"],
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, block long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(align, schema)


def link_frequencies(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Replace ``links`` and ``block`` of a written ``token_groups`` table by how usual each document's links are.

    Adds ``count_sum``, the sum over a document's links of how often all documents link the same two ids, and
    ``n_best``, how many of its links are the most frequent one (or one of several) for their second id. Each block
    of documents asks once for every pair of ids that it holds.
    """
    both = TokenPair(byte_level, pieces)
    size, code = both.sizes[1], np.min_scalar_type(both.sizes[0] * both.sizes[1])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for block in np.unique(blocks):
                own = batch.column(1).filter(pa.array(blocks == block)).to_pylist()
                links, times = np.unique(np.frombuffer(b"".join(own), code), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(links), block)), pa.array(links.astype(np.int64)), pa.array(times)], names=["block", "link", "n"])

    asked = written(
        aligned.select("block", "links").mapInArrow(distinct, "block long, link long, n long").groupBy("block", "link").agg(F.sum("n").alias("n")), "links"
    )
    counts = asked.groupBy("link").agg(F.sum("n").alias("count")).withColumn("second", F.col("link") % size)
    best = counts.groupBy("second").agg(F.max("count").alias("most"))
    usual = written(counts.join(best, "second").select("link", "count", (F.col("count") == F.col("most")).alias("best")), "link-counts")
    answers = asked.select("block", "link").join(usual, "link").select("block", "link", "count", "best")
    kept = [c for c in aligned.columns if c not in ("links", "block")]

    def add_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["link"].to_numpy())
        links, count = found["link"].to_numpy()[order], found["count"].to_numpy()[order]
        best = found["best"].to_numpy()[order]
        sums, bests = [], []
        for own in rows["links"].to_pylist():
            at = np.searchsorted(links, np.frombuffer(own, code).astype(np.int64))
            sums.append(int(count[at].sum())), bests.append(int(best[at].sum()))
        return rows.select(kept).append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
