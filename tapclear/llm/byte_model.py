"""Code lengths of texts under a context-tree weighting model of bytes, beside a word-frequency base.

Each byte is eight binary decisions. For every decision, each context of zero to ``DEPTH`` preceding bytes has its own
Krichevsky-Trofimov estimate, and context-tree weighting mixes the estimates of all depths by how
well each explained the training texts: a node's weighted probability is the mean of its own
estimate's and of the product of its children's.

Every sequence that occurs has its nodes, however rare. The tree is dealt out by the last ``SPLIT`` bytes of the contexts, so
each part holds whole subtrees, and its size doesn't depend on the corpus. Only the nodes above them, of shorter contexts, are
held in one place: there are at most 256 ** ``SPLIT`` sequences of them. Texts don't meet the tree: each group of texts asks the
parts for the distinct sequences in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.tables import stored, table
from tapclear.llm.text import find_words, mix, runs, text_bytes, total_by_text

DEPTH = 5
SPLIT = 3
#: A part of the tree is made from about so many bytes of training texts, and a group of texts has about so many.
PART_BYTES = 32 << 20
GROUP_BYTES = 16 << 20
#: Words at least this share of all tokens are looked up in memory, the others in a join.
FREQUENT_WORDS = 4_000_000
#: Marks the end of a text; no UTF-8 text holds this byte.
END = 0xFF
END_WORD = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_sequences(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end, the number made of it and the ``depth`` bytes before; and where texts begin."""
    count = len(offsets) - 1
    begins = offsets + np.arange(count + 1) * (depth + 1)
    whole = np.full(len(data) + (depth + 1) * count + depth, END, np.uint8)
    at = np.ones(len(data) + (depth + 1) * count, bool)  # each text follows ``depth`` end marks
    for k in range(depth):
        at[begins[:-1] + k] = False
    place = np.arange(len(data)) + np.repeat((np.arange(count) + 1) * (depth + 1) - 1, np.diff(offsets))
    whole[place] = _LOWER[data]
    code = np.zeros(len(at), np.int64)
    for k in range(depth + 1):
        code |= np.concatenate([np.full(k, END, np.int64), whole[: len(at) - k].astype(np.int64)]) << (8 * k)
    return code[at], offsets + np.arange(count + 1)


def distinct_codes(codes: np.ndarray) -> np.ndarray:
    """Distinct codes in ascending order. ``np.unique`` alone would hash them, which takes several times as long as sorting where many differ."""
    codes = np.sort(codes)
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    return codes[new]


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their total counts."""
    codes, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*held)) if held else (np.zeros(0, np.int64),) * 2
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    begin = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _by_part(codes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions in ``codes`` that belong to each part of the tree."""
    part = (mix((codes >> 8 & (1 << 8 * SPLIT) - 1).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for at in np.split(order, cuts[1:]) if len(cuts) else []:
        yield int(part[at[0]]), at


PACKED = "part int, texts int, codes binary, numbers binary"


def pack(values: np.ndarray) -> bytes:
    """Ascending codes, or counts, in a form that compresses well: the steps between them, all first bytes before all second ones."""
    return np.ascontiguousarray(np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).reshape(-1))


def _packed(part: list[int], texts: list[int | None], codes: list[np.ndarray], numbers: list[np.ndarray | None]) -> pa.RecordBatch:
    raw = lambda arrays: pa.array([None if a is None else pack(a) if a.dtype == np.int64 else a.tobytes() for a in arrays], pa.binary())
    return pa.record_batch({"part": pa.array(part, pa.int32()), "texts": pa.array(texts, pa.int32()), "codes": raw(codes), "numbers": raw(numbers)})


def _count_sequences(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> Iterator[pa.RecordBatch]:
            codes, counts = _merged(held)
            for part, at in _by_part(codes, parts):
                yield _packed([part], [None], [codes[at]], [counts[at]])

        for batch in batches:
            for _, data, offsets in runs(batch.column("text")):
                held.append(np.unique(byte_sequences(data, offsets)[0], return_counts=True))
                if len(held) > 8:
                    held[:] = [_merged(held)]
                    if len(held[0][0]) > 3_000_000:
                        yield from dealt()
                        held.clear()
        yield from dealt()

    return count


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _nodes(codes: np.ndarray, bit: int) -> np.ndarray:
    """For each code, the node that decides this bit of its last byte: the context, and the bits before after a leading one."""
    return (codes >> 8 << 8) | 1 << bit | (codes & 255) >> (8 - bit)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys, the position of each key among them, and the sums of the values."""
    found, where = np.unique(keys, return_inverse=True)
    return found, where, [np.bincount(where, v, len(found)).astype(float) for v in values]


def count_nodes(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the longest contexts, and how often a zero and a one followed in each."""
    keys = np.concatenate([_nodes(codes, bit) for bit in range(8)])
    one = np.concatenate([codes >> (7 - bit) & 1 for bit in range(8)])
    every = np.tile(n, 8)
    found, _, (zeros, ones) = _summed(keys, every * (1 - one), every * one)
    return found, zeros, ones


class ContextTree:
    """Probabilities of one bits in the nodes of contexts from ``first`` to ``last`` bytes.

    Built from the nodes of the longest contexts. ``below`` holds the log of the product of their children's
    weighted probabilities, if they have any. ``above`` is the tree of all shorter contexts; without it, only ``roots`` is known.
    """

    def __init__(self, first: int, last: int, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None, above: ContextTree | None = None):
        self.first, self.above, self.nodes, self.ones = first, above, [keys], []
        seen, parents = [(zeros, ones)], []
        own = _log_estimate(zeros, ones)
        weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        share = [np.exp(own - np.log(2) - weighted) if below is not None else np.ones(len(own))]
        for depth in range(last - 1, first - 1, -1):
            keys, up, (zeros, ones, below) = _summed(keys & (1 << 8 * depth + 8) - 1, zeros, ones, weighted)
            own = _log_estimate(zeros, ones)
            weighted = np.logaddexp(own, below) - np.log(2)
            self.nodes.insert(0, keys)
            seen.insert(0, (zeros, ones))
            parents.insert(0, up)
            share.insert(0, np.exp(own - np.log(2) - weighted))
        if first:
            keys, up, sums = _summed(keys & (1 << 8 * first) - 1, zeros, ones, weighted)
            self.roots = (keys, *sums)
            if above is None:
                return
            at = np.searchsorted(above.nodes[-1], keys)[up]
            mixed, left = above.mixed[at], above.left[at]
        else:
            mixed, left = np.zeros(len(keys)), np.ones(len(keys))
        for k, (zeros, ones) in enumerate(seen):
            if k:
                mixed, left = mixed[parents[k - 1]], left[parents[k - 1]]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            self.ones.append(mixed + left * estimate)
            mixed, left = mixed + left * share[k] * estimate, left * (1 - share[k])
        self.mixed, self.left = mixed, left

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each code's last byte after the others, from the longest context known for each bit."""
        total = np.zeros(len(codes))
        for bit in range(8):
            one = self._chances(_nodes(codes, bit))
            total += np.log10(np.where(codes >> (7 - bit) & 1, one, 1 - one))
        return total

    def _chances(self, keys: np.ndarray) -> np.ndarray:
        chance, open_ = np.full(len(keys), 0.5), np.arange(len(keys))
        for k in range(len(self.nodes) - 1, -1, -1):
            nodes = self.nodes[k]
            if not len(nodes) or not len(open_):
                continue
            own = keys[open_] & (1 << 8 * (self.first + k) + 8) - 1
            at = np.minimum(np.searchsorted(nodes, own), len(nodes) - 1)
            known = nodes[at] == own
            chance[open_[known]] = self.ones[k][at[known]]
            open_ = open_[~known]
        if self.above is not None and len(open_):
            chance[open_] = self.above._chances(keys[open_])
        return chance


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, np.ndarray, np.ndarray | None]]:
    for batch in batches:
        for k in range(batch.num_rows):
            part, texts, codes, numbers = (batch.column(c)[k] for c in ("part", "texts", "codes", "numbers"))
            yield part.as_py(), texts.as_py(), unpack(codes.as_buffer()), unpack(numbers.as_buffer()) if numbers.is_valid else None


def _total(held: list[tuple[np.ndarray, np.ndarray]], more: tuple[np.ndarray, np.ndarray]) -> None:
    """Add counts to those held, merged whenever the new ones are as many as the old."""
    held.append(more)
    if sum(len(c) for c, _ in held[1:]) > max(1_000_000, len(held[0][0])):
        held[:] = [_merged(held)]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the subtrees in a part add to the nodes above them."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for _, _, codes, counts in _unpacked(batches):
        _total(held, (codes, counts))
    if held:
        roots = ContextTree(SPLIT, DEPTH, *count_nodes(*_merged(held))).roots
        yield pa.record_batch(dict(zip(("node", "zeros", "ones", "below"), map(pa.array, roots))))


def _answer(top, kind: type):
    """Log probabilities for the codes asked for; the counts of the part come first."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        tree = None
        for part, texts, codes, counts in _unpacked(batches):
            if counts is not None:
                _total(held, (codes, counts))
                continue
            if tree is None:
                known, counts = _merged(held)
                tree = ContextTree(SPLIT, DEPTH, *count_nodes(known, counts), above=top.value) if len(known) else top.value
                values = tree.log10(known)
                held.clear()
            at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
            old = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            chance = np.empty(len(codes))
            chance[old], chance[~old] = values[at[old]], tree.log10(codes[~old])
            yield _packed([part], [texts], [None], [chance.astype(kind)])  # the asker knows the codes and their order

    return answer


def _pieces(texts: DataFrame, size: int) -> int:
    """How many pieces of about ``size`` bytes the texts make, but no fewer than a shuffle has partitions."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // size))


def sequence_chances(training: DataFrame, asked: Callable[[int], DataFrame], parts: int | None = None, kind: type = np.float64) -> DataFrame:
    """Log10 probabilities, under a model of all of ``training`` (``text``; nulls are empty), of the codes asked for.

    ``asked`` gets the number of parts and returns ``PACKED`` rows: ascending codes of one part, without numbers. For each row one comes back that has their
    probabilities, as floats of this ``kind`` in the same order, instead of the codes.
    """
    parts = parts or _pieces(training, PART_BYTES)
    counted = stored(training.select("text").mapInArrow(_count_sequences(parts), PACKED))
    roots = (counted.repartitionById(parts, F.col("part")).mapInArrow(_weigh, "node long, zeros double, ones double, below double")
             .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toPandas().sort_values("node"))
    keys, zeros, ones, below = (roots[c].to_numpy() for c in roots.columns)
    top = training.sparkSession.sparkContext.broadcast(ContextTree(0, SPLIT - 1, keys.astype(np.int64), zeros, ones, below))
    return (counted.unionByName(asked(parts)).repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("numbers").isNull())
            .mapInArrow(_answer(top, kind), PACKED))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_words(data, offsets).hashes() for _, data, offsets in runs(batch.column("text"))]
        words, n = np.unique(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64), return_counts=True)
        yield pa.record_batch({"word": pa.array(np.append(words, END_WORD)), "n": pa.array(np.append(n, batch.num_rows), pa.int64())})


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each group in a batch as one compressed block, which takes a third of their size in a shuffle."""
    for batch in batches:
        group = batch.column("texts").to_numpy()
        order = np.argsort(group, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
            own, sink = batch.select(["doc_id", "text"]).take(pa.array(at)), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(own)
            yield pa.record_batch({"texts": pa.array([group[at[0]]], pa.int32()), "block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _opened(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The texts in the blocks of a batch."""
    for block in batch.column("block"):
        if block.is_valid:
            yield from pa.ipc.open_stream(block.as_buffer())


def _ask(parts: int):
    """The distinct codes in each group of texts, by part of the tree."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, [np.zeros(0, np.int64)]
        for batch in batches:
            group = batch.column("texts")[0].as_py()
            for texts in _opened(batch):
                for _, data, offsets in runs(texts.column("text")):
                    held.append(distinct_codes(byte_sequences(data, offsets)[0]))
                    if len(held) > 8:
                        held[:] = [distinct_codes(np.concatenate(held))]
        codes = distinct_codes(np.concatenate(held))
        for part, at in _by_part(codes, parts):
            yield _packed([part], [group], [codes[at]], [None])

    return ask


def _score(shared, parts: int):
    """Scores of a group's texts from the probabilities of all codes in them, which come in the order in which the group asked."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = shared.value
        answers: dict[int, np.ndarray] = {}
        coded: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]] = []
        group = None
        for batch in batches:
            group = batch.column("texts")[0].as_py()
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                if numbers.is_valid:
                    answers[part] = np.frombuffer(numbers.as_buffer(), np.float32)
            for texts in _opened(batch):
                for rows, data, offsets in runs(texts.column("text")):
                    codes, begins = byte_sequences(data, offsets)
                    distinct, place = np.unique(codes, return_inverse=True)
                    coded.append((texts.slice(rows.start, rows.stop - rows.start), distinct, place.astype(np.int32), begins))
        known = distinct_codes(np.concatenate([np.zeros(0, np.int64), *(distinct for _, distinct, _, _ in coded)]))
        values = np.empty(len(known))
        for part, at in _by_part(known, parts):
            values[at] = answers.pop(part)
        row = 0
        for own, distinct, place, begins in coded:
            chance = values[np.searchsorted(known, distinct)][place]
            found = find_words(*text_bytes(own.column("text")))
            hashes = found.hashes().view(np.int64)
            at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
            often = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            logs = np.zeros(len(hashes))
            logs[often] = np.log10(counts[at[often]] + 1.0)
            seldom = np.concatenate([[0], np.cumsum(~often)])[found.first]
            yield pa.record_batch({
                "row": pa.array((group << 32) + row + np.arange(own.num_rows)), "doc_id": own.column("doc_id"),
                "n_tokens": pa.array(found.counts + 1, pa.int64()), "often": pa.array(total_by_text(often, found.first), pa.int64()),
                "logs": pa.array(total_by_text(logs, found.first)), "seldom": pa.ListArray.from_arrays(pa.array(seldom, pa.int32()), pa.array(hashes[~often])),
                "score": pa.array(np.add.reduceat(chance, begins[:-1])), "n_bytes": pa.array(np.diff(found.offsets), pa.int64()),
            })
            row += own.num_rows

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Each text's log10 probability under the byte model (``score``) and under word frequencies (``base_score``).

    ``docs`` needs ``doc_id`` and ``text``, ``training`` just ``text``. A-Z count as a-z, null texts as empty; repeated and null ids are scored each on its own. Also returns
    ``n_tokens`` (words and the end), ``n_known`` (tokens in the training texts), ``train_tokens`` and ``bits_per_byte``.
    """
    spark = docs.sparkSession
    words = stored(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = (words.where(F.col("word") == END_WORD).first() or (0, 0))[1]
    frequent = F.col("n") >= size / FREQUENT_WORDS
    often = words.where(frequent).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))
    groups = _pieces(docs, GROUP_BYTES)
    # Each partition is a group: the texts are dealt the same way both times.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("texts", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    texts = texts.mapInArrow(_deal, "texts int, block binary")
    parts = _pieces(training, PART_BYTES)
    answers = sequence_chances(training, lambda _: texts.repartitionById(groups, F.col("texts")).mapInArrow(_ask(parts), PACKED), parts, np.float32)
    rows = stored(texts.unionByName(answers.select("part", "texts", "numbers"), allowMissingColumns=True).repartitionById(groups, F.col("texts")).mapInArrow(
        _score(shared, parts), "row long, doc_id long, n_tokens long, often long, logs double, seldom array<long>, score double, n_bytes long"))
    rare = (rows.select("row", F.explode("seldom").alias("word")).join(words.where(~frequent), "word")
            .groupBy("row").agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs")))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(size + kinds + 1))
    return rows.drop("seldom").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("often") + F.coalesce("rare", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(int(size)).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", (-F.col("score") / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents from a model of six sevenths of them."""
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
