"""SentencePiece tokenization as the shortest path through a weighted transducer.

The transducer maps characters to pieces. An arc reads a piece's characters and writes its id;
characters outside the vocabulary have arcs that write their UTF-8 bytes. Composed with a text, it
has a path for every segmentation, and the tokenization is the path of least total weight in the
tropical semiring (weights add along a path, the least path wins).

In a unigram model an arc weighs minus its piece's log probability. A byte-pair model merges
neighbours in order of rank instead of adding up weights. A sequence is what those merges give exactly
if each two neighbours in it are what merging gives for the two alone, so there an arc weighs
nothing after a piece that it may follow and infinitely much after any other.

No piece goes on after a blank that follows another character, so a text is composed in parts
from blank to blank, and parts that occur again are looked up.
"""

from __future__ import annotations

import os
import pickle
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.tables import table
from tapclear.llm.text import give_back_memory

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
#: Parts of texts whose ids a task remembers, and pairs of pieces; it begins anew when there are more.
REMEMBERED = 200_000


def _fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, raw[at : at + size]
        at += size


@dataclass
class Transducer:
    """A compiled model: ``encode`` texts to ids and ``decode`` ids to texts."""

    pieces: list[tuple[str, float, int]]
    merges: bool
    normal_form: str | None = None
    blank_first: bool = True
    squeeze: bool = False
    _parts: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.ids = {p.replace(BLANK, " "): i for i, (p, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER)}
        self.score = [s for _, s, _ in self.pieces]
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(self.pieces) if kind == BYTE}
        self.unknown = next((i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN), 0)
        self.least = min((self.score[i] for i in self.ids.values()), default=0.0)
        self.raw = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else b" \xe2\x81\x87 " if kind == UNKNOWN
                    else p.replace(BLANK, " ").encode() for p, _, kind in self.pieces]
        self._table = np.frombuffer(b"".join(self.raw), np.uint8)
        self._sizes = np.array([len(r) for r in self.raw], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("the model has pieces that go on after a blank")
        feed = "" if any("\n" in p for p in self.ids) else "\n"
        self.split = re.compile(rf"{feed}+| *[^ {feed}]+| +" if feed else " *[^ ]+| +").findall
        # Marks that no piece has right after a letter: a word and the marks behind it are apart.
        joined = {b for piece in self.ids for a, b in pairwise(piece) if a.isalpha()}
        marks = "".join(re.escape(c) for c in map(chr, range(33, 127)) if not c.isalnum() and c not in joined)
        self.border = re.compile(rf"[^\W\d_](?=[{marks}])" if marks else "(?!)").search
        self.follows: dict[int, bool] = {}
        self._compile_arcs()
        if self.merges:
            self._compile_merges()

    def _compile_arcs(self) -> None:
        """``arcs``: by the characters read so far, the pieces that end among them, longest first.

        Characters that end no piece share the arcs of those before them.
        """
        self.arcs: dict[str, tuple[tuple[int, int], ...]] = {}
        for piece in self.ids:
            arcs = ()
            for k in range(1, len(piece) + 1):
                read = piece[:k]
                if read not in self.arcs:
                    self.arcs[read] = ((k, self.ids[read]), *arcs) if read in self.ids else arcs
                arcs = self.arcs[read]

    def _compile_merges(self) -> None:
        """For each piece, what its first and last parts are while merging builds it, and until when.

        ``heads[i]`` and ``tails[i]`` list (part, score of the merge that takes it up) from the single character to
        the whole piece. Pieces that merging never builds lose their arcs.
        """
        self.heads: dict[int, tuple[tuple[str, float], ...]] = {}
        self.tails: dict[int, tuple[tuple[str, float], ...]] = {}
        pairs: dict[tuple[str, float], tuple[str, float]] = {}  # pieces that begin or end alike share their parts
        for piece, i in self.ids.items():
            parts, head, tail = list(piece), [], []
            while len(parts) > 1:
                best = max(((self.score[j], -k) for k, (a, b) in enumerate(pairwise(parts)) if (j := self.ids.get(a + b)) is not None), default=None)
                if best is None:
                    break
                k = -best[1]
                if k == 0:
                    head.append(pairs.setdefault(pair := (parts[0], best[0]), pair))
                if k == len(parts) - 2:
                    tail.append(pairs.setdefault(pair := (parts[-1], best[0]), pair))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:
                whole = (piece, -np.inf)
                self.heads[i], self.tails[i] = (*head, whole), (*tail, whole)
        if len(self.heads) < len(self.ids):
            self.arcs = {k: tuple(a for a in arcs if a[1] in self.heads) for k, arcs in self.arcs.items()}

    def may_follow(self, one: int, two: int) -> bool:
        """Whether merging leaves the border between two neighbouring pieces as it is.

        Both sides grow towards the border merge by merge, the best score first and the left one on
        a tie. The border falls as soon as the parts beside it merge before either is taken up.
        """
        left, right = iter(self.tails[one]), iter(self.heads[two])
        (a, until_a), (b, until_b) = next(left), next(right)
        while True:
            both = self.ids.get(a + b)
            if both is not None and self.score[both] > until_a and self.score[both] >= until_b:
                return False
            if until_a == until_b == -np.inf:
                return True
            if until_a >= until_b:
                a, until_a = next(left)
            else:
                b, until_b = next(right)

    def _least_sum(self, part: str) -> list[int]:
        """The least path where weights are minus the pieces' scores."""
        n = len(part)
        weight, last = [0.0] + [np.inf] * n, [(0, -1)] * (n + 1)
        for begin in range(n):
            end = begin + 1
            while end < n and part[begin : end + 1] in self.arcs:
                end += 1
            for size, piece in self.arcs.get(part[begin:end], ()):
                if weight[begin] - self.score[piece] < weight[begin + size]:
                    weight[begin + size], last[begin + size] = weight[begin] - self.score[piece], (size, piece)
            if part[begin] not in self.ids and weight[begin] + 10 - self.least < weight[begin + 1]:
                weight[begin + 1], last[begin + 1] = weight[begin] + 10 - self.least, (1, -1)
        out, at = [], n
        while at:
            size, piece = last[at]
            out.extend([piece] if piece >= 0 else reversed(self._spell(part[at - 1])))
            at -= size
        return out[::-1]

    def _spell(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def shortest_path(self, part: str) -> list[int]:
        """Ids along the least path through the composition with ``part``.

        With merges just one path has a finite weight. The search follows the longest arcs first and
        never enters a position twice that it had to leave.
        """
        if not self.merges:
            return self._least_sum(part)
        whole = self.ids.get(part)
        if whole in self.heads:
            return [whole]
        n, at, skip, before = len(part), 0, 0, -1
        path: list[tuple[int, int, int]] = []  # where an arc begins, its number among the arcs there, its piece
        closed, arcs_from, follows, known = set(), {}, self.follows, self.arcs
        while at < n:
            arcs = arcs_from.get(at)
            if arcs is None:
                # All beginnings of what has arcs have arcs, so the search may start at the third character.
                end = at + 3
                if end > n or (arcs := known.get(part[at:end])) is None:
                    end = at + 2
                    arcs = known.get(part[at:end]) or known.get(part[at])
                else:
                    while end < n:
                        end += 1
                        longer = known.get(part[at:end])
                        if longer is None:
                            break
                        arcs = longer
                arcs = arcs_from[at] = arcs or ((1, -1),)
            k = skip
            for size, piece in arcs[skip:] if skip else arcs:
                if at + size not in closed:
                    if before < 0 or piece < 0:
                        break
                    pair = before << 32 | piece
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self.may_follow(before, piece)
                    if fits:
                        break
                k += 1
            else:
                closed.add(at)
                at, k, _ = path.pop()
                skip, before = k + 1, path[-1][2] if path else -1
                continue
            path.append((at, k, piece))
            at, skip, before = at + size, 0, piece
        return [i for begin, _, piece in path for i in ((piece,) if piece >= 0 else self._spell(part[begin]))]

    def _ids_of(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            ids = self._parts[part] = array("i", self.shortest_path(part)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text's pieces as 32-bit integers; an empty text has none."""
        if self.normal_form:
            text = unicodedata.normalize(self.normal_form, text)
        text = text.replace(BLANK, " ")
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return b""
        parts, known = self.split(" " + text if self.blank_first else text), self._parts
        if len(known) > REMEMBERED:
            known.clear()
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        for part in [p for p in set(parts) if p not in known]:
            border = self.border(part)
            if border:
                cut = border.start() + 1
                known[part] = self._ids_of(part[:cut]) + self._ids_of(part[cut:])
            else:
                self._ids_of(part)
        return b"".join(map(known.__getitem__, parts))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of sequences of ids, sequence k being ``ids[ends[k]:ends[k + 1]]``.

        Bytes that are no UTF-8 become replacement characters.
        """
        sizes = self._sizes[ids]
        after = np.concatenate([[0], np.cumsum(sizes)])
        data = self._table[np.repeat(self._starts[ids] - after[:-1], sizes) + np.arange(after[-1])]
        cuts = after[ends]
        begins = cuts[:-1].copy()
        if self.blank_first:
            filled = np.flatnonzero(cuts[1:] > begins)
            begins[filled[data[begins[filled]] == 32]] += 1
            keep = np.ones(len(data), bool)
            keep[cuts[:-1][begins > cuts[:-1]]] = False
            data, cuts = data[keep], np.concatenate([[0], np.cumsum(cuts[1:] - begins)])
        texts = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.tobytes()
            return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts.tolist())], pa.string())
        return texts.cast(pa.string())


def compile_model(path: str) -> Transducer:
    """Read a SentencePiece model file of type unigram or BPE."""
    with open(path, "rb") as file:
        model = list(_fields(file.read()))
    pieces = []
    for piece in (dict(_fields(raw)) for key, raw in model if key == 1):
        pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    trainer, normalizer = ({k: v for key, raw in model if key == part for k, v in _fields(raw)} for part in (2, 3))
    kind, name = trainer.get(3, 1), normalizer.get(1, b"identity").decode()
    forms = {"identity": None, "nfkc": "NFKC"}
    if kind not in (1, 2) or name not in forms or normalizer.get(5, 1) != 1:
        raise ValueError(f"model type {kind} with normalizer {name} isn't supported")
    return Transducer(pieces, kind == 2, forms[name], bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def tokenize(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with the ``token_ids`` of each whole text, their number and the text decoded from them.

    Needs ``text``; other columns stay, but for ``token_ids``, ``n_tokens`` and ``decoded``. Null and empty texts have no
    tokens and decode to an empty text. ``model_file`` is read on the driver alone; by default
    it's the model in the folder that TOKENIZER_DIR names.
    """
    compiled = compile_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    # Workers keep what was broadcast while they wait, so the model is sent packed and each task has its own for as long as it runs.
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(compiled))  # of the size of the vocabulary
    added = ("token_ids", "n_tokens", "decoded")
    kept = docs.drop(*added)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(packed.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                coded = [model.encode(t or "") for t in part.column("text").to_pylist()]
                ids, ends = np.frombuffer(b"".join(coded), np.int32), np.cumsum([0, *(len(c) // 4 for c in coded)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(ends), pa.int32()), model.decode(ids, ends)],
                    [*part.schema.names, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encoded(batches)
        give_back_memory()  # the process goes on to other tasks

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "token_ids array<int>, n_tokens int, decoded string"])
    return kept.mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return tokenize(table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "n_tokens", "token_ids", F.col("decoded").alias("text"))
