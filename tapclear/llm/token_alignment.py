"""How the tokens of two tokenizers go together in a corpus, by counting pairs that end at the same byte.

The distinct pairs get a minimal perfect hash, which maps each to its own place in one dense vector. Every task counts into such a
vector, and a tree of sums makes them one. A second pass aligns the documents again and looks up how
often each of their pairs occurs in the whole corpus.
"""

from __future__ import annotations

import base64
import json
import math
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.tables import stored, table
from tapclear.llm.text import mix, total_by_text

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Pairs counted in one pass: each has 8 bytes in a task's vector. More are counted in several passes.
PAIRS_AT_ONCE = 1 << 23
#: Entries of a vector that are summed in one group of the tree.
SUMMED_TOGETHER = 1 << 16
#: Tokens aligned at once.
TOKENS_AT_ONCE = 1 << 19

#: How byte-level BPE cuts a text before it merges bytes.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable bytes for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file in which merges stand in the order of the ids they make."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if made != sorted(made):
        raise ValueError(f"{path} merges tokens in another order than that of their ids")
    used = {**{c: model["vocab"][c] for c in letters}, **{a + b: i for (a, b), i in zip(pairs, made)}}
    return {bytes(letters[c] for c in token): i for token, i in used.items()}


def _contents(byte_file: str, piece_file: str) -> tuple[bytes, bytes]:
    """What tasks need of both files: the byte-level tokens in the order of their ids, and the whole piece model."""
    ids = byte_vocabulary(byte_file)
    lines = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        lines[i] = base64.b64encode(token)
    with open(piece_file, "rb") as file:
        return b"\n".join(lines), file.read()


def _tokenizers(vocabulary: bytes, model: bytes) -> tuple:
    """Both tokenizers and the bytes of their tokens by id."""
    tokens = {base64.b64decode(t): i for i, t in enumerate(vocabulary.split(b"\n")) if t}
    by_bytes = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=tokens, special_tokens={})
    by_piece = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(by_piece.vocab_size()):
        piece = by_piece.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if by_piece.is_byte(i) else piece.replace("▁", " ").encode())
    known = dict(map(reversed, tokens.items()))
    return by_bytes, by_piece, [known.get(i, b"") for i in range(max(known) + 1)], pieces


class PerfectHash:
    """A minimal perfect hash of distinct numbers, which it keeps to tell them from others.

    Each level is a row of bits. A key has its place where, of the keys left, it alone sets a bit; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, n = [], keys, 0
        while len(left):
            size = 2 * len(left) + 64
            at = self._bit(left, len(self.levels), size)
            taken = np.bincount(at, minlength=size)
            bits = np.zeros(-(-size // 64) * 64, bool)
            bits[:size] = taken == 1
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, (np.cumsum(counts) - counts + n).astype(np.uint32)))
            n += int(counts.sum())
            left = left[taken[at] > 1]
        self.keys = np.empty(len(keys), np.min_scalar_type(int(keys.max()) if len(keys) else 0))
        self.keys[self._place(keys)] = keys

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            bit = self._bit(keys[left], level, size)
            word, shift = words[bit >> 6], (bit & 63).astype(np.uint64)
            found = (word >> shift) & np.uint64(1) > 0
            lower = word & ((np.uint64(1) << shift) - np.uint64(1))
            out[left[found]] = (before[bit >> 6] + np.bitwise_count(lower))[found]
            left = left[~found]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place from 0 on; -1 for one that isn't among the hashed keys."""
        at = self._place(keys)
        at[(at >= 0) & (self.keys[at] != keys)] = -1
        return at


def _number_type(*kinds: int) -> type:
    """The type in which ids are stored."""
    return np.uint16 if max(kinds) <= 1 << 16 else np.uint32


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All rows' ids one after another, and where each row's begin."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    size, body = np.dtype(kind).itemsize, column.buffers()[2]
    flat = np.frombuffer(body, kind, (offsets[-1] - offsets[0]) // size, offsets[0]) if offsets[-1] > offsets[0] else np.zeros(0, kind)
    return flat, (offsets - offsets[0]) // size


def encoded(docs: DataFrame, contents: tuple[bytes, bytes]) -> DataFrame:
    """A row per document with its ``a`` and ``b`` ids as plain numbers in a row, both empty where a tokenizer doesn't give back the text's bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(contents)  # of the size of the vocabularies

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bytes, by_piece, a_bytes, b_bytes = _tokenizers(*shared.value)
        kind = _number_type(len(a_bytes), len(b_bytes))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column("text").to_pylist()]
                a_ids, b_ids = [], []
                for text, b in zip(texts, by_piece.encode(texts, num_threads=1)):
                    whole = " " + text
                    a = by_bytes.encode_ordinary(whole)
                    same = text and b"".join(map(a_bytes.__getitem__, a)) == whole.encode() == b"".join(map(b_bytes.__getitem__, b))
                    a_ids.append(np.array(a if same else [], kind).tobytes())
                    b_ids.append(np.array(b if same else [], kind).tobytes())
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), pa.array(a_ids, pa.binary()), pa.array(b_ids, pa.binary())],
                                                 ["row", "doc_id", "a", "b"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(encode, "row long, doc_id long, a binary, b binary"))


class _Aligned:
    """The tokens of some documents, A first, and where tokens of both kinds end together."""

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        self.ids, self.first, ends = [], [], []
        for name, size in zip("ab", sizes):
            ids, first = _numbers(batch.column(name), _number_type(*map(len, sizes)))
            self.ids.append(ids)
            self.first.append(first)
            ends.append(np.cumsum(size[self.ids[-1]]))
        bytes_ = int(ends[0][-1]) + 1 if len(ends[0]) else 1
        self.closes = []  # for each token, whether one of the other kind ends with it, which closes a group
        for own, other in (ends, ends[::-1]):
            marks = np.zeros(bytes_, bool)
            marks[other] = True
            self.closes.append(marks[own])
        self.links = [ids[closes] for ids, closes in zip(self.ids, self.closes)]
        self.first_link = np.concatenate([[0], np.cumsum(self.closes[0])])[self.first[0]]

    def pairs(self, kinds: int) -> np.ndarray:
        return self.links[0].astype(np.int64) * kinds + self.links[1]

    def digests(self, spelled: list[bytes], most: int) -> list[str]:
        """For each document the digest of its groups; ``spelled`` has all ids after a comma, then after ; and then after |."""
        group = [np.cumsum(c) - c for c in self.closes]
        begin = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in self.closes]
        merged = np.empty(sum(map(len, self.ids)), np.int64)
        for side, (ids, own) in enumerate(zip(self.ids, group)):
            at = np.arange(len(ids))
            opens = at == begin[side][own]
            merged[at + begin[1 - side][own + side]] = ids + opens * ((side + 1) * most)
        first = (self.first[0] + self.first[1]).tolist()
        return [sha256(b"".join(map(spelled.__getitem__, merged[a:b].tolist()))[1:]).hexdigest() if b > a else "" for a, b in zip(first, first[1:])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches of about half a million tokens, or of one longer document."""
    for batch in batches:
        _, offsets = _numbers(batch.column("b"), np.uint16)
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + TOKENS_AT_ONCE, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _summed(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' vectors, of which each row has a part: first within each ``leaf`` of the tree, then over all."""

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(SUMMED_TOGETHER, np.int64)
        for part in group["counts"]:
            counts = np.frombuffer(part.as_buffer(), np.int64)
            total[: len(counts)] += counts
        return pa.table({"leaf": group["leaf"][:1], "at": group["at"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "leaf int, at int, counts binary"
    parts = vectors.groupBy("leaf", "at").applyInArrow(add, schema).groupBy("at").applyInArrow(add, schema).toArrow()
    out = np.zeros(-(-size // SUMMED_TOGETHER) * SUMMED_TOGETHER, np.int64)
    for at, counts in zip(parts["at"].to_pylist(), parts["counts"]):
        out[at * SUMMED_TOGETHER : (at + 1) * SUMMED_TOGETHER] = np.frombuffer(counts.as_buffer(), np.int64)
    return out[:size]


def _pair_counts(tokens: DataFrame, keys: PerfectHash, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each hashed pair is linked in all documents, in the order of the hash."""
    context, n = tokens.sparkSession.sparkContext, len(keys.keys)
    shared, tasks = context.broadcast(keys), 3 * context.defaultParallelism
    leaves = math.isqrt(tasks) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for part in _slices(batches):
            at = shared.value.find(_Aligned(part, sizes).pairs(len(sizes[1])))
            np.add.at(total, at[at >= 0], 1)
        leaf = TaskContext.get().partitionId() % leaves
        for at in range(0, n, SUMMED_TOGETHER):
            yield pa.record_batch({"leaf": pa.array([leaf], pa.int32()), "at": pa.array([at // SUMMED_TOGETHER], pa.int32()),
                                   "counts": pa.array([total[at : at + SUMMED_TOGETHER].tobytes()], pa.binary())})

    # Few tasks, so that the vectors to sum grow with the cluster and not with the corpus.
    return _summed(tokens.select("a", "b").coalesce(tasks).mapInArrow(count, "leaf int, at int, counts binary"), n)


def align(docs: DataFrame, byte_file: str, piece_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a SentencePiece model (B) go together in each document.

    Needs ``doc_id`` and ``text``; other columns are ignored. Both tokenizers get the text after a blank. Bytes at which tokens of both end
    cut them into groups; the two tokens that end there are linked. Returns for each row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is, in all texts, the most frequent of its B token, ties included), ``count_sum`` (how often each
    link's pair occurs in all texts, summed) and ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2``. Null and empty texts,
    and those that a tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty digest. Repeated rows and ids count each time.

    Memory doesn't grow with the corpus: of more than ``pairs_at_once`` distinct pairs, each pass over the tokens counts those of some B tokens.
    """
    context = docs.sparkSession.sparkContext
    contents = _contents(byte_file, piece_file)
    tokens = encoded(docs, contents)
    sizes = tuple(np.array([len(t) for t in known], np.int64) for known in _tokenizers(*contents)[2:])
    kinds, most = len(sizes[1]), max(map(len, sizes))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield pa.record_batch({"pair": pa.array(np.unique(_Aligned(part, sizes).pairs(kinds)))})

    def looked_up(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, counts, highest = shared.value
            spelled = [b"%c%d" % (mark, i) for mark in b",;|" for i in range(most)] if last else []
            for part in _slices(batches):
                found = _Aligned(part, sizes)
                at = keys.find(found.pairs(kinds))
                count = np.where(at >= 0, counts[at], 0) if len(counts) else np.zeros(len(at), np.int64)
                best = (at >= 0) & (count == highest[found.links[1]])
                links = np.diff(found.first_link)
                columns = {"row": part.column("row"), "n_best": total_by_text(best, found.first_link), "count_sum": total_by_text(count, found.first_link)}
                if last:
                    columns |= {"doc_id": part.column("doc_id"), "n_a": np.diff(found.first[0]), "n_b": np.diff(found.first[1]), "n_groups": links, "n_links": links,
                                "groups_sha256": pa.array(found.digests(spelled, most), pa.string())}
                yield pa.record_batch({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})
        return run

    pairs = stored(tokens.select("a", "b").mapInArrow(distinct, "pair long").distinct())
    passes = max(1, -(-pairs.count() // pairs_at_once))
    parts = []
    for k in range(passes):
        keys = PerfectHash(pairs.where(F.col("pair") % kinds % passes == k).toArrow()["pair"].to_numpy())
        counts, highest = _pair_counts(tokens, keys, sizes), np.zeros(kinds, np.int64)
        np.maximum.at(highest, keys.keys.astype(np.int64) % kinds, counts)
        last = k == passes - 1
        schema = "row long, n_best long, count_sum long" + ", doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string" * last
        parts.append(tokens.mapInArrow(looked_up(context.broadcast((keys, counts, highest)), last), schema))
    whole = parts.pop()
    if parts:
        more = parts[0]
        for part in parts[1:]:
            more = more.unionByName(part)
        more = more.groupBy("row").agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_count"))
        whole = whole.join(more, "row").withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_count")})
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of both tokenizers' tokens in all documents; their files are in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(table(spark, base_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
