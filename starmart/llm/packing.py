"""Pack tokenised documents into training sequences of fixed length, by bounded-space online best fit.

Documents are tokenised word by word: a word's ids are looked up once per process and joined as bytes.
Pieces of documents then arrive in a random order at packers that each keep a fixed number of open
sequences. A piece goes to the open sequence that it fills best; when too many are open, the fullest closes.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATIN = 0x250
_REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write bytes 33-126, 161-172 and 174-255 as themselves and the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of words without white space.

    For tokenizers that drop white space, so that a text's ids are those of its words in a row. Words are
    remembered up to a fixed number, after which the memory starts afresh.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        steps = told["normalizer"]["normalizers"] if told.get("normalizer") else []
        if not any(s["type"] == "Replace" and s["pattern"].get("Regex") == r"\s+" for s in steps):
            raise ValueError(f"{path} keeps white space; its words can't be tokenised one by one")
        self._letters = _byte_letters()
        self._special = tuple(t["content"].encode() for t in told.get("added_tokens", ()) if t["special"])
        self._whole = Tokenizer.from_file(path)

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole text. Special tokens written in it keep their own ids, which only the whole text tells."""
        if any(name in text for name in self._special):
            return array("I", self._whole.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.lower().split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        body = text.rstrip(".,!?;:")
        # A run of lower-case Latin letters is one unit of the vocabulary's splitting rule, and so is a run of marks after it.
        if body and body.isalpha() and max(body) < chr(_LATIN) and body == body.lower():
            if len(body) < len(text):
                return self[body.encode()] + self[text[len(body) :].encode()]
            return array("I", [t.id for t in self._tokenizer.model.tokenize(word.decode("latin-1").translate(self._letters))]).tobytes()
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, ids: bool = False) -> DataFrame:
    """Cut every document's token ids, followed by the id ``end``, into pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)
    and, if asked for, the ``ids`` themselves. A null or empty text has the end id only.
    """
    step = 4 * length
    stop = array("I", [end]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                data = words.of_text(text.as_py() or b"") + stop
                for piece, at in enumerate(range(0, len(data), step)):
                    part = data[at : at + step]
                    for column, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if ids else None), strict=True):
                        column.append(value)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(out, types, strict=True)][: 5 + ids]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


class OpenSequences:
    """A fixed number of open sequences, found by free space through a bitset."""

    def __init__(self, length: int, most: int):
        self._length, self._most = length, most
        self._by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self._bits = self._open = self._next = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size``: the open sequence with the least sufficient space."""
        fitting = self._bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self._length, self._next
            self._next += 1
            if self._open >= self._most:
                self._take((self._bits & -self._bits).bit_length() - 1)  # the fullest closes
        left = free - size
        if left:
            self._by_free[left].append(number)
            self._bits |= 1 << left
            self._open += 1
        return number, self._length - free

    def _take(self, free: int) -> int:
        number = self._by_free[free].pop()
        if not self._by_free[free]:
            self._bits &= ~(1 << free)
        self._open -= 1
        return number


def pack(pieces: DataFrame, length: int = 2048, open_sequences: int = 4096, pieces_per_task: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, start, length``.

    Pieces lie in their sequence without gaps, in order of ``offset``. Full pieces are sequences of their own.
    The rest is dealt at random, but repeatably, to packers of about ``pieces_per_task`` pieces, each of
    which keeps up to ``open_sequences`` sequences open. ``pieces`` is read twice, so it should be a written table.
    """
    short = pieces.where(F.col("length") < length).count()
    packers = max(1, -(-short // pieces_per_task))
    names = pieces.columns

    def place(key: tuple, groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequences = key[0].as_py(), OpenSequences(length, open_sequences)
        table = pa.Table.from_batches(groups)
        table = table.sort_by([("_order", "ascending"), ("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending"), ("ids_crc32", "ascending")])
        placed = [sequences.place(n) for n in table["length"].to_pylist()]
        table = table.select(names).append_column("sequence_id", pa.array([packer << 40 | n for n, _ in placed], pa.int64()))
        yield from table.append_column("offset", pa.array([o for _, o in placed], pa.int64())).to_batches()

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_order", order).withColumn("_packer", F.pmod("_order", F.lit(packers)))
    part = dealt.where(F.col("length") < length).groupBy("_packer").applyInArrow(place, schema)
    whole = pieces.where(F.col("length") == length).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(part)
