"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed against every dictionary, piece by piece,
and belongs to the language whose dictionary makes it smallest. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


def language_dictionaries(labelled: DataFrame, size: int = 96 << 10, documents: int = 64) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang``, from ``text, lang, doc_id`` rows.

    The sample is bounded: up to ``documents`` texts a language, picked by a hash of id and text, and of those what
    fits into ``size`` bytes. Texts that would fill more than a quarter of it come last, and only their first
    ``size`` characters count. Null languages and blank texts teach nothing.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    picked = Window.partitionBy("lang").orderBy(F.length("text") > size // 4, F.xxhash64("doc_id", "text"), "doc_id", "text")
    sample = rows.select("doc_id", "lang", F.substring("text", 1, size).alias("text")).withColumn("_n", F.row_number().over(picked)).where(F.col("_n") <= documents)
    found: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "_n").select("lang", "text").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["text"].lower().encode())
    return {lang: b"\n".join(texts)[-size:] for lang, texts in found.items()}


def _pieces(text: bytes, piece: int) -> list[bytes]:
    return [text[i : i + piece] for i in range(0, len(text), piece)]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.0, piece: int = 8 << 10, level: int = 6) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the share by which the best language's compressed size undercuts the second best, from 0 to 1;
    with only one language it is 1. Texts whose score is below ``margin`` are rejected as ``und``, and so are null texts and
    texts without a letter. Long texts are compressed in pieces, so that the dictionary counts throughout.
    Ties go to the language that sorts first.
    """
    names = sorted(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))
        for batch in batches:
            guesses, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if not names or text is None or not any(map(str.isalpha, text)):
                    guesses.append(UNKNOWN), scores.append(0.0)
                    continue
                parts = _pieces(text.lower().encode(), piece)
                sizes = [sum(len(coder.compress(p)) for p in parts) for coder in coders]
                best = min(range(len(names)), key=sizes.__getitem__)
                second = min((s for i, s in enumerate(sizes) if i != best), default=None)
                score = 1.0 if second is None else 1 - sizes[best] / second
                guesses.append(names[best] if score >= margin else UNKNOWN), scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(guesses, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(identify, "doc_id long, lang_pred string, score double")
