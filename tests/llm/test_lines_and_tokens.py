"""Shared lines, spelling variants and token alignment, against plain versions on small rows made up for the tests."""

import bisect
import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import alignment
from starmart.llm.alignment import TokenPair, common_ends, link_frequencies, token_groups
from starmart.llm.repeated_lines import without_repeated_lines
from starmart.llm.spellings import spelling_variants
from starmart.session import written

DOCS = "doc_id long, text string, keep string, word string"
LONG = "A line that is shared and has more than forty characters"


def docs(spark, rows):
    """Rows with two columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def plain_lines(rows, shortest, documents):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    order = lambda i: (i is not None, i or 0)
    held = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    gone = {k: max(v, key=order) for k, v in held.items() if len(k) >= shortest and len(v) >= documents}
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [line for line in lines if gone.get(key(line), i) == i]
        result.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(result, key=str)


def test_shared_lines_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    shared = [f"{'ü' * 20} shared line number {n} {'x' * (n % 9)}" for n in range(60)]
    rows = [(i, "\n".join([f"\t{LONG.upper()} " * (i % 3 > 0), *(shared[k] for k in rng.integers(0, 60, 6)), f"own {i}"])) for i in range(1, 400)]
    rows += [(0, None), (500, ""), (501, "\n\n"), (None, f"{LONG}\n{shared[0]}"), (None, LONG), (7, LONG), (502, f"a\n{LONG}\nb\n" * 3000), (1, rows[0][1])]
    found = without_repeated_lines(docs(spark, rows).repartition(5), shortest=40, documents=5)
    assert sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in found.collect()), key=str) == plain_lines(rows, 40, 5)


def test_a_line_in_most_documents_spans_batches(spark):
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, f"{LONG}\n{LONG} {i % 20}\n{i}") for i in range(200)]
        found = without_repeated_lines(docs(spark, rows)).collect()
        assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found), key=str) == plain_lines(rows, 40, 5)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert without_repeated_lines(docs(spark, [])).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_spelling_variants_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = []
    for base in ["marketplace", "deliver", "été-résumé", "aaaaaaaa", "ababababab", "Customer"]:
        for _ in range(40):
            word = list(base)
            for _ in range(rng.integers(0, 3)):
                at, kind = rng.integers(0, len(word)), rng.integers(0, 3)
                word[at : at + (kind > 0)] = [] if kind == 1 else ["aébx"[rng.integers(0, 4)]]
            texts.append(" ".join(["".join(word)] * int(rng.choice([1, 2, 3, 25, 400]))))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "x"), (None, "marketplace marketplace"), (3, texts[3]), (3, texts[3])]
    rows += [(950, "kingdoms " * 900 + "kingdomz " * 40 + "kingdomzz " * 3)]
    counts = collections.Counter(w for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").lower()) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in form), "a chain of forms is part of the test"
    assert {tuple(r) for r in spelling_variants(docs(spark, rows)).collect()} == expected
    assert spelling_variants(docs(spark, [])).count() == 0


def test_galloping_finds_all_common_values():
    rng = np.random.default_rng(1)
    for n, m in [(0, 5), (1, 1), (3, 400), (400, 3), (300, 310), (50, 50)]:
        a, b = (np.unique(rng.integers(0, 900, k)) for k in (n, m))
        here, there = common_ends(a, b)
        assert a[here].tolist() == b[there].tolist() == np.intersect1d(a, b).tolist()


@pytest.fixture(scope="module")
def tokenizers():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(rows, paths):
    """Whole texts by both libraries, and byte positions compared one by one."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    name = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    groups, pairs = {}, collections.Counter()
    for number, (_, text) in enumerate(rows):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, name(i)) for i in second.encode(text or "")]
        data = f" {text}".encode()
        groups[number] = []
        if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        start = (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = tuple(bisect.bisect(at, end) for at in ends)
            groups[number].append([[i for i, _ in side[x:y]] for side, x, y in zip((a, b), start, stop)])
            start = stop
        pairs.update((x[-1], y[-1]) for x, y in groups[number])
    best = collections.Counter()
    for (_, y), n in pairs.items():
        best[y] = max(best[y], n)
    result = []
    for number, (i, _) in enumerate(rows):
        own = groups[number]
        links = [(x[-1], y[-1]) for x, y in own]
        told = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        sizes = sum(len(x) for x, _ in own), sum(len(y) for _, y in own)
        result.append((i, *sizes, len(own), len(links), told, sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links)))
    return sorted(result, key=str)


def test_alignment_matches_whole_texts(spark, data_dir, tokenizers):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").limit(60)
    odd = ["", None, " ", "a ", " a", "a  b\n  c\t\td \r\n", "x;\r\ny", "漢字 🙂 é ﬁ   　 b", "<|endoftext|> <s> </s> ▁ a▁b", "it's 1234  \n\n  end\n", "\x1c a\x1c \x00b", "w" * 3000]
    rows = [tuple(r) for r in given.collect()] + [(1000 + i, t) for i, t in enumerate(odd)] + [(None, "no id"), (1000, "same id"), (5, "long text " * 20_000)]
    found = link_frequencies(written(token_groups(docs(spark, rows), *tokenizers), "groups"), *tokenizers)
    assert sorted(map(tuple, found.collect()), key=str) == plain_alignment(rows, tokenizers)
    assert link_frequencies(written(token_groups(docs(spark, []), *tokenizers), "groups"), *tokenizers).count() == 0


def test_repeated_words_are_aligned_once(tokenizers, monkeypatch):
    aligned = []
    monkeypatch.setattr(alignment, "common_ends", lambda one, other: aligned.append(len(one)) or common_ends(one, other))
    both = TokenPair(*tokenizers)
    text = "every word stands here again " * 500 + "end"
    (_, _, told, links), (*counts, empty, none) = both.groups([text, None])
    assert told.count(b";") + 1 == len(links) >= 2501 and sum(aligned) < 50
    assert (counts, empty, len(none)) == ([0, 0], b"", 0)
