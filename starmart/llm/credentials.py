"""Find and redact secrets with a linear-chain conditional random field beside fixed patterns.

Fixed patterns find assignments to secret names, cloud access keys and long hex strings. The random field
learns from these where secrets stand, and from made-up values in their places what other secrets and
harmless ids, versions and paths look like. It tags every token of a text as the begin
of a secret, inside one or outside. Its features are a token's shape and texture, the shapes of its neighbours, the word
and mark before it, and how much of the file consists of digits. Viterbi decoding finds the best tags; tokens that can't be
part of a secret under any neighbours' tags are settled beforehand, which changes no result.
"""

from __future__ import annotations

import random
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import chunks

# kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
LEARNT = "learnt"
KINDS = (*(p[0] for p in PATTERNS), LEARNT)
_COMPILED = [(kind, re.compile(p.replace("]+", "]{32,}") if kind == "hex" else p, re.ASCII), group, least) for kind, p, group, least in PATTERNS]
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"""
_NAMES = frozenset(b"password passwd pass pwd secret token api_key apikey api-key key auth bearer credential credentials private".split())
# Alphabets of made-up secrets, and words around made-up names of secrets and of harmless values.
_ALPHABETS = (string.ascii_letters + string.digits,) * 3 + (string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_", string.digits + "abcdef", string.digits + string.ascii_lowercase)
_AROUND = ("", "", "", "my_", "db_", "app_", "user-", "client.")
_PLAIN = ("commit", "version", "id", "request_id", "path", "build", "file", "release", "see", "url", "date", "name", "value", "call", "the", "and")
SPANS = "array<struct<kind:string,start:long,end:long>>"

_byte = np.arange(256)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_UPPER = (_byte >= 65) & (_byte <= 90)
_LOWER = ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
_TOKEN = _DIGIT | _UPPER | _LOWER | np.isin(_byte, list(b"+/_.-"))
_LENGTHS = np.array([4, 8, 12, 16, 24, 40])
_SHAPES = 7 * 4 * 4
# Features of a token: its shape, the previous and next shape, a mark of assignment before it, a secret's name before it, the
# file, and its texture: how often letters, digits and marks take turns, and how many marks it has.
_FIRST = np.cumsum([0, _SHAPES, _SHAPES + 1, _SHAPES + 1, 2, 2, 3, 9])
_OUT, _BEGIN, _IN = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed patterns' matches, by start and then kind."""
    found = [(m.start(), m.end(), kind) for kind, p, group, least in _COMPILED for m in p.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class _Tokens:
    """Tokens of several texts and their features: features x tokens."""

    def __init__(self, texts: list[bytes]):
        self.raw = b"\n" + b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.raw, np.uint8)
        inside = _TOKEN[data]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edge[0::2], edge[1::2]
        self.text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text = np.searchsorted(self.text_start, self.start, side="right") - 1
        size = self.end - self.start
        digits, upper, lower = (self._count(c[data]) for c in (_DIGIT, _UPPER, _LOWER))
        digit = (digits > 0).astype(np.int64) + (digits * 4 >= size) * (digits > 0) + (digits * 2 >= size) * (digits > 0)
        shape = (np.searchsorted(_LENGTHS, size, side="right") * 4 + digit) * 4 + (upper > 0) * 2 + (lower > 0)
        n = len(shape)
        same = self.text[1:] == self.text[:-1]
        before, after = np.full(n, _SHAPES), np.full(n, _SHAPES)
        before[1:][same], after[:-1][same] = shape[:-1][same], shape[1:][same]
        marks = self._count((data == 61) | (data == 58), whole=True)
        assigned = np.zeros(n, np.int64)
        if n:
            assigned[1:] = (marks[self.start[1:]] > marks[self.end[:-1]]) & same
        per_text = np.maximum(1, np.bincount(self.text, minlength=len(texts)))
        share = np.bincount(self.text, weights=digits > 0, minlength=len(texts)) / per_text
        file = np.searchsorted([0.05, 0.3], share)[self.text] if n else np.zeros(0, np.int64)
        kind = _DIGIT[data] + _UPPER[data] * np.int8(2) + _LOWER[data] * np.int8(3)
        turns = self._count(np.concatenate(([False], kind[1:] != kind[:-1]))) / np.maximum(size, 1)
        texture = np.searchsorted([0.25, 0.45], turns) * 3 + np.searchsorted([1, 3], size - digits - upper - lower, side="right")
        self.features = np.stack([shape, before, after, assigned, self._named(), file, texture]) + _FIRST[:-1, None]

    def _count(self, marked: np.ndarray, whole: bool = False) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int32)))
        return total if whole else total[self.end] - total[self.start]

    def _named(self) -> np.ndarray:
        """Whether each token follows one that is a secret's name or has it as a part, as "db_password" has."""
        after, small = np.zeros(len(self.start), np.int64), self.raw.lower()
        for name in _NAMES:
            at = small.find(name)
            while at >= 0:
                end = at + len(name)
                if not small[at - 1 : at].isalnum() and not small[end : end + 1].isalnum():
                    i = int(np.searchsorted(self.start, at, side="right")) - 1
                    if i + 1 < len(self.start) and end <= self.end[i] and self.text[i] == self.text[i + 1]:
                        after[i + 1] = 1
                at = small.find(name, end)
        return after


@dataclass
class SecretModel:
    """Weights of features by tag, and of each tag after each other."""

    emit: np.ndarray
    move: np.ndarray

    def tag(self, tokens: _Tokens) -> list[tuple[int, int]]:
        """First and last token of each secret on the best path."""
        emit, move = self.emit, self.move
        gain = emit[:, 1:] - emit[:, :1]
        score = gain[tokens.features[0]]
        for features in tokens.features[1:]:
            score = score + gain[features]
        # The most that a tag can win over "outside" by the moves to it and from it; a token that loses more is outside.
        swing = (move[:, 1:] - move[:, :1]).max(axis=0) + (move[1:] - move[:1]).max(axis=1)
        scores = {int(i): (0.0, *score[i].tolist()) for i in np.flatnonzero((score + swing >= 0).any(axis=1))}
        found, places, at = [], list(scores), 0
        moves = move.tolist()
        while at < len(places):
            run = [places[at]]
            while at + 1 < len(places) and places[at + 1] == run[-1] + 1 and tokens.text[places[at + 1]] == tokens.text[run[-1]]:
                at += 1
                run.append(places[at])
            at += 1
            tags = _viterbi([scores[i] for i in run], moves)
            for i, tag in zip(run, tags, strict=True):
                if tag == _BEGIN or tag == _IN and not (found and found[-1][1] == i - 1 and tokens.text[i] == tokens.text[i - 1]):
                    found.append((i, i))
                elif tag == _IN:
                    found[-1] = (found[-1][0], i)
        return found


def _viterbi(scores: list[tuple[float, ...]], move: list[list[float]]) -> list[int]:
    """Best tags for a run of tokens between tokens outside."""
    total, back = [move[_OUT][t] + scores[0][t] for t in range(3)], []
    for own in scores[1:]:
        come = [max(range(3), key=lambda s, t=t: total[s] + move[s][t]) for t in range(3)]
        total = [total[come[t]] + move[come[t]][t] + own[t] for t in range(3)]
        back.append(come)
    tags = [max(range(3), key=lambda s: total[s] + move[s][_OUT])]
    for come in reversed(back):
        tags.append(come[tags[-1]])
    return tags[::-1]


def _made_up(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[str, tuple[int, int], bool]]:
    """Surroundings of one of a text's secrets with made-up values in its place, their place, and whether they are secret."""
    rng = random.Random(zlib.crc32(text.encode()))
    start, end, _ = rng.choice(spans)
    before, behind = text[max(0, start - 200) : start], text[end : end + 200]
    pick = lambda letters, least, most: "".join(rng.choices(letters, k=rng.randint(least, most)))
    names = sorted(n.decode() for n in _NAMES)
    word = lambda: pick(string.ascii_lowercase, 3, 9)
    harmless = (
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
        lambda: pick(string.digits + "abcdef", 7, 12),
        lambda: f"v{rng.randint(0, 20)}.{rng.randint(0, 40)}.{rng.randint(0, 99)}-rc{rng.randint(1, 9)}",
        lambda: "/".join(word().title() if rng.random() < 0.3 else word() for _ in range(rng.randint(2, 6))) + f"{rng.randint(0, 99)}.txt",
        lambda: pick(string.ascii_uppercase, 8, 40),
        lambda: f"{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        lambda: word() + "".join(rng.choice((word().title(), word().title(), str(rng.randint(0, 99)))) for _ in range(rng.randint(2, 7))),
    )
    for secret in (True, True, False, False, False):
        if secret:
            alphabet = rng.choice(_ALPHABETS)
            value = pick(alphabet, 16, 64)
            # Only values with letters of both cases are told by their looks; others need a name.
            known = alphabet.islower() or len(value) < 24 or rng.random() < 0.8
            name = rng.choice(_AROUND) + rng.choice(names) + rng.choice(("", "", "_id", "-1")) if known else rng.choice(_PLAIN)
            mark = rng.choice((": ", "=", " = ", '": "', " ")) if known else " = "
        else:
            value, name = rng.choice(harmless)(), rng.choice(_PLAIN)
            value = value.upper() if rng.random() < 0.1 else value
            mark = rng.choice((": ", "=", " = ", " "))
            if rng.random() < 0.2:
                name, value = rng.choice(names), word()
        head = f"{before} {name}{mark}"
        yield f"{head}{value} {behind}", (len(head), len(head) + len(value)), secret


def _windows(reach: int):
    """Windows of tokens around secrets, around the longest other token and from the middle of a text, with tags.

    Each text with secrets also gives windows around made-up values in the place of one.
    """
    width = 2 * reach + 1

    def tagged(text: str, more: list[tuple[int, int]]) -> tuple[_Tokens, np.ndarray]:
        tokens = _Tokens([text.encode()])
        tag = np.zeros(len(tokens.start), np.int64)
        for start, end in [(a, b) for a, b, _ in pattern_spans(text)] + more:
            a, b = (len(text[:x].encode()) + 1 for x in (start, end))
            own = np.flatnonzero((tokens.start < b) & (tokens.end > a))
            own = own[[tokens.raw[tokens.start[i] : tokens.end[i]].lower() not in _NAMES for i in own]]
            tag[own] = _IN
            tag[own[:1]] = _BEGIN
        return tokens, tag

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for some, place, secret in [(text, None, False), *(_made_up(text, spans) if spans else ())]:
                    tokens, tag = tagged(some, [place] if secret else [])
                    n = len(tag)
                    if n < width:
                        continue
                    size = np.where(tag == 0, tokens.end - tokens.start, 0)
                    if place:
                        centres = {int(np.searchsorted(tokens.start, len(some[: place[0]].encode()) + 1))}
                    else:
                        centres = {int(i) for i in np.flatnonzero(tag == _BEGIN)} | {int(size.argmax()), n // 2}
                    for centre in sorted(centres):
                        first = min(max(0, centre - reach), n - width)
                        features.append(tokens.features[:, first : first + width].T.reshape(-1))
                        tags.append(tag[first : first + width])
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tolist() for f in features], pa.list_(pa.int32())), pa.array([t.tolist() for t in tags], pa.list_(pa.int32()))], names=["features", "tags"]
            )

    return cut


def _fit(features: np.ndarray, tags: np.ndarray, steps: int = 250, decay: float = 2e-4) -> SecretModel:
    """Maximum likelihood for windows x tokens x features, by forward-backward sums over all windows at once."""
    n, width, each_has = features.shape
    kinds, kind = np.unique(features.reshape(-1, each_has), axis=0, return_inverse=True)  # many tokens look the same
    kind = kind.reshape(-1)
    size = int(_FIRST[-1])
    weights = np.zeros((size + 3, 3))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    truth = np.eye(3)[tags]
    moved = np.einsum("nts,ntu->su", truth[:, :-1], truth[:, 1:])
    for step in range(1, steps + 1):
        emit, move = weights[kinds].sum(axis=1)[kind].reshape(n, width, 3), weights[size:]
        factor = np.exp(move)
        local = np.exp(emit - emit.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, width):
            ahead[:, t] = (ahead[:, t - 1] @ factor) * local[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * local[:, t + 1]) @ factor.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        each = ahead * behind
        each /= each.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * factor * (behind * local)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        slope = np.empty_like(weights)
        for tag in range(3):
            error = np.bincount(kind, weights=(each - truth)[:, :, tag].reshape(-1))
            slope[:size, tag] = np.bincount(kinds.reshape(-1), weights=np.repeat(error, each_has), minlength=size)
        slope[size:] = pair.sum(axis=(0, 1)) - moved
        slope = slope / n + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights[size:] = np.clip(weights[size:], -2, 2)
    return SecretModel(weights[:size], weights[size:])


def train_secrets(docs: DataFrame, documents: int = 1_500, reach: int = 4) -> SecretModel | None:
    """Fit the random field on up to ``documents`` documents with matches of the patterns and as many without.

    Both are picked from the whole table by a hash of their id, so that rare secrets are learnt from as well.
    Without any match, as in an empty table, there is no model. Repeated rows count as often as they occur.
    """
    known = docs.where("text is not null and doc_id is not null")
    marked = known.select("doc_id", F.col("text").rlike(_ANY).alias("holds"))
    some = lambda rows: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = some(marked.where("holds")).union(some(marked.where("not holds"))).distinct()
    rows = known.join(F.broadcast(sample), "doc_id").select("text").mapInArrow(_windows(reach), "features array<int>, tags array<int>").toPandas()
    if not any(_BEGIN in t for t in rows["tags"]):
        return None
    tags = np.stack(rows["tags"].to_list())
    return _fit(np.stack(rows["features"].to_list()).reshape(*tags.shape, -1), tags)


def _found(texts: pa.Array, model: SecretModel | None) -> Iterator[list[tuple[int, int, str]]]:
    """Spans of each text in code points; learnt spans never overlap those of the patterns."""
    hits = pc.match_substring_regex(texts, _ANY).to_pylist()
    plain = [t or "" for t in texts.to_pylist()]
    at = 0
    for part in chunks([t.encode() for t in plain]):
        learnt: dict[int, list[tuple[int, int]]] = {}
        if model is not None:
            tokens = _Tokens(part)
            for first, last in model.tag(tokens):
                text = int(tokens.text[first])
                learnt.setdefault(text, []).append((tokens.start[first] - tokens.text_start[text], tokens.end[last] - tokens.text_start[text]))
        for i, raw in enumerate(part):
            spans = pattern_spans(plain[at + i]) if hits[at + i] else []
            for a, b in learnt.get(i, ()):
                start = len(raw[:a].decode())
                end = start + len(raw[a:b].decode())
                if end - start >= 8 and all(end <= s or start >= e for s, e, _ in spans):
                    spans.append((start, end, LEARNT))
            yield sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
        at += len(part)


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``: kind, start and end (exclusive) in code points of its whole text.

    Spans are sorted by start and then kind. Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in some] for some in _found(batch.column(1), model)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, f"doc_id long, secrets {SPANS}")


def redact_secrets(docs: DataFrame, model: SecretModel | None, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``. Other columns and null texts stay as they are."""
    place = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place).to_pylist(), _found(batch.column(place), model), strict=True):
                parts, at = [], 0
                for start, end, _ in spans:
                    if end > at:
                        parts += [text[at:start], mask] if start >= at else []
                        at = end
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
