"""Language-model scores by Katz backoff over word pairs.

Rare pairs are discounted by Good-Turing; what that frees goes to words not seen after the same predecessor, in
proportion to their own discounted probability. Backoff weights are normalised exactly, from sums over all words that
were seen.

Documents are held in blocks of some million tokens. A block asks once for each word and pair that it holds, however
often they occur: it sends their hashes, sorted and packed, to the part of the count tables that each belongs to. Parts
cut the range of hashes evenly, so a common word weighs no more than a rare one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.words import mix, utf8, word_hashes
from starmart.session import written

END = zlib.crc32(b"end of text")
RARE = 5
SPARE = 0.5
_BLOCK = 1 << 20
_PART = 1 << 20
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def good_turing(types: dict[int, int], rare: int = RARE) -> list[float]:
    """Discounts for counts 1 to ``rare``, from how many types occur once, twice and so on.

    Counts that follow no usable trend, as in small samples, are discounted by a constant share of one type:
    singles / (singles + 2 * pairs).
    """
    n = [0, *(types.get(r, 0) for r in range(1, rare + 2))]
    beyond = (rare + 1) * n[rare + 1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, rare + 1):
        usable = n[r] and n[r + 1] and beyond < 1
        kept = ((r + 1) * n[r + 1] / (n[r] * r) - beyond) / (1 - beyond) if usable else 0.0
        constant = 1 - (n[1] / (n[1] + 2 * n[2]) if n[2] else 0.5) / r
        found.append(kept if 0 < kept < 1 else constant)
    return found


def _discounted(counts: np.ndarray | Column, discounts: list[float]) -> np.ndarray | Column:
    """Counts with Good-Turing discounts applied."""
    if isinstance(counts, Column):
        return counts * F.get(F.lit([1.0, *discounts, 1.0]), F.least(counts, F.lit(len(discounts) + 1)).cast("int"))
    return counts * np.array([1.0, *discounts, 1.0])[np.minimum(counts, len(discounts) + 1)]


def _packed(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs, sorted by significance so that they compress."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view(np.uint64).ravel()


def _rising(values: np.ndarray) -> bytes:
    """Sorted integers, packed as steps from one to the next."""
    return _packed(np.diff(values, prepend=np.uint64(0)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Successive documents with their tokens numbered within the block; ``END`` closes every text."""
    block = TaskContext.get().partitionId() << 24
    held: list[tuple] = []

    def close() -> pa.RecordBatch:
        ids, learn, counts, hashes = zip(*held, strict=True)
        counts = np.concatenate(counts)
        words, tokens = np.unique(np.insert(np.concatenate(hashes), np.cumsum(counts), np.uint64(END)), return_inverse=True)
        ids, learn = pa.concat_arrays(ids), pa.concat_arrays(learn)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), own) for own in (ids, learn)]
        data = [pa.array([d], pa.binary()) for d in (_packed(counts + 1), _rising(words), _packed(tokens))]
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([len(tokens)]), *lists, *data], names=["block", "size", "ids", "learn", "lengths", "words", "tokens"])

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            hashes, counts = word_hashes(utf8(part.column(1)))
            held.append((part.column(0), part.column(2), counts, hashes))
            if sum(len(h[3]) for h in held) >= _BLOCK:
                yield close()
                block, held = block + 1, []
    if held:
        yield close()


class _Block:
    """The tokens of one row of the blocks table, with its distinct words and pairs in the order of their hashes."""

    def __init__(self, row: dict):
        self.lengths = _unpacked(row["lengths"]).astype(np.int64)
        self.words = np.cumsum(_unpacked(row["words"]), dtype=np.uint64)
        self.now = _unpacked(row["tokens"]).astype(np.int64)
        self.before = np.concatenate((self.now[-1:], self.now[:-1]))
        keys = mix(self.words[self.before] * _NEXT + self.words[self.now])
        self.pairs, self.first, self.pair = np.unique(keys, return_index=True, return_inverse=True)


def _ask(parts: int):
    """Distinct words and pairs of each block with their counts in training documents, cut into ``parts``."""
    half = np.uint64(32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                own = _Block(row)
                learnt = np.repeat(np.array(row["learn"], np.float64), own.lengths)
                places = [(keys >> half) * np.uint64(parts) >> half for keys in (own.words, own.pairs)]
                used = np.union1d(*places)
                columns = [pa.array(np.full(len(used), row["block"])), pa.array(used.astype(np.int64))]
                for keys, place, part in zip((own.words, own.pairs), (own.now, own.pair), places, strict=True):
                    counts = np.bincount(place, learnt, len(keys)).astype(np.uint64)
                    cuts = np.searchsorted(part, used[1:])
                    columns += [pa.array([pack(v) for v in np.split(values, cuts)], pa.binary()) for pack, values in ((_rising, keys), (_packed, counts))]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "part", "words", "word_n", "pairs", "pair_n"])

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all blocks for each word and pair that the blocks asked one part for.

    Counts are doubled, and odd for one of the blocks that asked. ``types`` and ``pair_types``, in the first row only,
    tell how many have a count of 0, 1 and so on, and last how many have more; ``total`` sums the counts of words.
    """
    n = asked.num_rows
    columns, total = [asked["block"], asked["part"]], 0
    for keys, counts in (("words", "word_n"), ("pairs", "pair_n")):
        found = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in asked[keys].to_pylist()]
        every = np.concatenate(found)
        times = np.concatenate([_unpacked(c) for c in asked[counts].to_pylist()])
        order = np.argsort(every, kind="stable")
        new = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        sums = np.add.reduceat(times[order], new) if len(new) else times
        answers = np.empty(len(every), np.uint64)
        answers[order] = np.repeat(sums, np.diff(np.append(new, len(every)))) * np.uint64(2)
        answers[order[new]] += np.uint64(1)
        types = np.bincount(np.minimum(sums, RARE + 2).astype(np.int64), minlength=RARE + 3).tolist()
        columns += [pa.array([_packed(a) for a in np.split(answers, np.cumsum([len(f) for f in found])[:-1])], pa.binary())]
        columns += [pa.array([types] + [None] * (n - 1), pa.list_(pa.int64()))]
        total = total or int(sums.sum())
    columns += [pa.array([total] + [0] * (n - 1), pa.int64())]
    return pa.table(columns, names=["block", "part", "words", "types", "pairs", "pair_types", "total"])


def _score(trained: int, types: int, single: list[float], double: list[float], seen: float, unseen: float, schema: pa.Schema):
    """Scores of a block's documents but for their backoff weights, and the block's share of the sums behind those."""

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        own, answers = _Block(row), answers.sort_by("part")
        told = [np.concatenate([_unpacked(a) for a in answers[side].to_pylist()]).astype(np.int64) for side in ("words", "pairs")]
        count, together, first = told[0] >> 1, told[1] >> 1, told[1] & 1 == 1
        alone = np.where(count > 0, _discounted(count, single) * seen, unseen)
        base = np.log10((count + 0.1) / (trained + 0.1 * (types + 1)))
        before, now = own.before[own.first], own.now[own.first]
        known = together > 0
        chance = np.log10(np.where(known, _discounted(together, double) / (count[before] + SPARE), alone[now]))
        starts = np.cumsum(own.lengths) - own.lengths
        add = lambda values: np.add.reduceat(values, starts)
        open_ = (~known & (count[before] > 0))[own.pair]
        hashes = own.words.view(np.int64)
        counted = known & first
        used, covered = (np.bincount(before[counted], w[counted], len(count)) for w in (_discounted(together, double), alone[now]))
        met = np.flatnonzero(np.bincount(before[counted], minlength=len(count)))
        texts = {
            "block": np.full(len(starts), row["block"]), "place": np.arange(len(starts)), "n_tokens": own.lengths,
            "n_known": add((count > 0)[own.now].astype(np.int64)), "base_score": add(base[own.now]), "score": add(chance[own.pair]),
        }
        owed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(add(open_.astype(np.int64)))), pa.int32()), pa.array(hashes[own.before[open_]]))
        sums = {"word": hashes[met], "times": count[met], "used": used[met], "covered": covered[met]}
        parts = [{"doc_id": blocks["ids"].combine_chunks().flatten(), "open": owed, **texts}, sums]
        tables = []
        for part in parts:
            size = len(next(iter(part.values())))
            tables.append(pa.table([pa.array(part[f.name]).cast(f.type) if f.name in part else pa.nulls(size, f.type) for f in schema], schema=schema))
        return pa.concat_tables(tables)

    return score


def katz_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) with a model of those rows where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are lower-cased words and one
    end per text, so null and empty texts have one token. ``n_known`` counts tokens seen in training,
    ``base_score`` is the log10 probability under single-word counts with 0.1 added, and ``score`` that of the
    backoff model, in which all unseen words share one probability. After every word half a count is set aside, so
    that a word whose successors are all frequent leaves something for others too.

    Each row stands for itself, so ids may repeat or be null, and equal texts get equal results. If nothing was
    learnt, both scores are 0. An empty table gives an empty result.
    """
    named = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shape = f"block long, size long, ids array<{id_type}>, learn array<boolean>, lengths binary, words binary, tokens binary"
    blocks = written(named.mapInArrow(_blocks, shape), "token-blocks")
    parts = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // _PART
    asked = blocks.mapInArrow(_ask(parts), "block long, part long, words binary, word_n binary, pairs binary, pair_n binary")
    shape = "block long, part long, words binary, types array<long>, pairs binary, pair_types array<long>, total long"
    answers = written(asked.groupBy("part").applyInArrow(_answer, shape), "token-counts")

    tallies = [F.coalesce(F.sum(F.col(side)[r]), F.lit(0)) for side in ("types", "pair_types") for r in range(RARE + 3)]
    trained, *tally = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), *tallies).first()
    words, pairs = tally[: RARE + 3], tally[RARE + 3 :]
    single, double = (good_turing(dict(enumerate(side[: RARE + 2]))) for side in (words, pairs))
    kept = trained - sum((1 - d) * r * words[r] for r, d in enumerate(single, 1))
    # Discounted probabilities of known words and the one of unseen words add up to 1.
    unseen = max(1 - kept / trained, 0.1 / trained) if trained else 1.0
    seen = (1 - unseen) / kept if trained else 0.0

    shape = (
        f"block long, place long, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, open array<long>, "
        "word long, times long, used double, covered double"
    )
    score = _score(trained, sum(words[1:]), single, double, seen, unseen, to_arrow_schema(StructType.fromDDL(shape)))
    told = answers.select("block", "part", "words", "pairs")
    scored = written(blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, shape), "token-scores")

    sums = scored.where(F.col("word").isNotNull()).groupBy("word").agg(*(F.sum(c).alias(c) for c in ("used", "covered")), F.max("times").alias("times"))
    free = (1 - F.col("used") / (F.col("times") + SPARE)) / F.greatest(1 - F.col("covered"), F.lit(1e-12))
    texts = scored.where(F.col("word").isNull())
    owed = texts.select("block", "place", F.explode("open").alias("word")).join(sums.select("word", F.log10(free).alias("backoff")), "word")
    result = texts.join(owed.groupBy("block", "place").agg(F.sum("backoff").alias("backoff")), ["block", "place"], "left")
    learnt = lambda value: value if trained else F.lit(0.0)
    return result.select(
        "doc_id", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        learnt(F.col("base_score")).alias("base_score"), learnt(F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
