"""Phrase counts and token alignment against plain Python versions, on invented texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tapclear.llm import collocations, token_alignment

SCHEMA = "doc_id long, text string, lang string, n long, words string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["New", "york", "city", "hall", "of", "the", "é", "日本", "x1", "a-b", "the", "of", *(f"w{k}" for k in range(25))]
    text = lambda n: "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(n))
    texts = [text(r.randint(1, 80)) + r.choice(["", "new York city hall. ", "of the of the of the"]) for _ in range(120)]
    texts += [None, "", "  ", "...", "one", "a\x00b ▁c", "<|endoftext|> </s> <s>", "ab" * 3000, text(2000), "  two  blanks ", " 　x\r\n\x0b"]
    rows = [(i, t, ["en", None, "de", "en"][i % 4], 1, "x") for i, t in enumerate(texts)]
    return rows + rows[:5]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def plain_collocations(rows, longest, least, best):
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + n]) for i in range(len(words)) for n in range(1, longest + 1) if i + n <= len(words))
    phrases = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= found[(p[0], *p[i:j])]}
    by_language = {}
    for (lang, *words), a in phrases.items():
        if (lang, *words) not in inside:
            parts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            by_language.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, x, y, total[lang], -score) for lang, all_ in by_language.items()
                  for rank, (score, a, p, x, y) in enumerate(sorted(all_)[:best], 1))


@pytest.mark.parametrize("longest, least, best", [(5, 5, 2000), (5, 20, 10), (3, 3, 50)])
def test_collocations_equal_plain_counts(docs, rows, longest, least, best, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_WORDS", 1000)  # many ranges of beginnings
    monkeypatch.setattr(collocations, "SHARD_BYTES", 2000)
    got = sorted(tuple(r) for r in collocations.collocations(docs, longest, least, best).collect())
    assert got == plain_collocations(rows, longest, least, best) and len(got) > 10


def test_no_phrases(docs):
    assert collocations.collocations(docs.limit(0)).collect() == []
    assert collocations.collocations(docs.limit(1)).collect() == []


def test_transducers_add_up_and_weigh_parts():
    r = np.random.default_rng(1)
    whole = r.integers(1, 4, (500, 4)).astype(np.uint64)
    whole[np.arange(500) % 3 == 0, 2:] = 0
    parts = [collocations.CountTransducer.from_sequences(p, np.ones(len(p), np.int64)) for p in np.array_split(whole, 7)]
    united = collocations.CountTransducer.union([collocations.CountTransducer.from_bytes(p.to_bytes(), 4) for p in parts])
    counts = Counter(tuple(row[:n]) + (0,) * (4 - n) for row in whole.tolist() for n in range(1, 5) if row[n - 1])
    assert dict(zip(map(tuple, united.words.tolist()), united.weights.tolist())) == counts
    asked = np.array([[1, 2, 0, 0], [9, 0, 0, 0], [1, 2, 0, 0], [3, 3, 3, 3]], np.uint64)
    assert united.compose(asked).tolist() == [counts[tuple(a)] for a in asked.tolist()]


def plain_alignment(rows, byte_file, piece_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    by_bytes, by_piece = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    by_bytes.encode_special_tokens = True
    piece = lambda i: bytes([int(by_piece.id_to_piece(i)[3:5], 16)]) if by_piece.is_byte(i) else by_piece.id_to_piece(i).replace("▁", " ").encode()
    documents, linked = [], Counter()
    for doc_id, text, *_ in rows:
        a, b = (by_bytes.encode(" " + text, add_special_tokens=False).ids, by_piece.encode(text)) if text else ([], [])
        if b"".join(map(piece, b)) != (" " + text).encode() if text else True:
            documents.append((doc_id, [], [], []))
            continue
        ends = lambda ids, length: np.cumsum([length(i) for i in ids]).tolist()  # a byte-level token has a letter for each byte
        a_ends, b_ends = ends(a, lambda i: len(by_bytes.id_to_token(i))), ends(b, lambda i: len(piece(i)))
        groups, links = [], []
        at_a = at_b = 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_a, to_b = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a[at_a:to_a], b[at_b:to_b]))
            links.append((a[to_a - 1], b[to_b - 1]))
            at_a, at_b = to_a, to_b
        linked.update(links)
        documents.append((doc_id, a, b, list(zip(groups, links))))
    highest = {}
    for (_, b), n in linked.items():
        highest[b] = max(highest.get(b, 0), n)
    out = []
    for doc_id, a, b, found in documents:
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group, _ in found)
        counts = [(linked[link], highest[link[1]]) for _, link in found]
        out.append((doc_id, len(a), len(b), len(found), len(found), sum(n == most for n, most in counts), sum(n for n, _ in counts),
                    sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out)


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 100])
def test_alignment_equals_plain_version(docs, rows, pairs_at_once):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    got = sorted(tuple(r) for r in token_alignment.align(docs, *files, pairs_at_once).collect())
    assert got == plain_alignment(rows, *files)


def test_no_texts_to_align(docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    assert token_alignment.align(docs.limit(0), *files).collect() == []
    assert {tuple(r)[1:] for r in token_alignment.align(docs.where("text is null"), *files).collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 20_000))
    made = token_alignment.PerfectHash(keys)
    assert sorted(made.find(keys).tolist()) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(5000), keys)
    assert (made.find(others) == -1).all()
