"""Multi-word phrases whose words occur together more often than chance, found with counting automata.

Every shard of texts builds a count transducer from its sorted word sequences: an acyclic automaton
whose states are the sequences' beginnings, each weighted by how often it occurs. Transducers are cut by ranges of
beginnings; those of one range are united and their weights summed. Composing phrases with the result
gives the weights of their parts.

Only phrases of which every two neighbouring words are frequent can be frequent. The pairs are counted
first, and rarer ones end a sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapclear.llm.hash_filter import hash_filter, may_be_in
from tapclear.llm.tables import stored, table
from tapclear.llm.text import find_words, mix, runs

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
NO_LANGUAGE = "und"

#: Text counted at once, and words of the corpus per range of beginnings.
SHARD_BYTES = 1 << 21
RANGE_WORDS = 1 << 20
#: Words at the front of a sequence that decide its range.
FRONT = 3
#: The filter of frequent pairs has a bit for each value of so many bits of their hashes: 8 MB.
FILTER_BITS = 26

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _PIECE_ENDS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def sequence_hash(words: np.ndarray) -> np.ndarray:
    """A hash of each row of word hashes; rows end with zeros after their last word, which don't count."""
    out = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        out = np.where(words[:, k] > 0, mix(out * np.uint64(31) + words[:, k] + np.uint64(k)), out)
    return out


@dataclass
class CountTransducer:
    """An acyclic automaton over word hashes that weights each sequence with how often it occurs.

    Its states in the order of their sequences are the beginnings of all sequences added: ``words`` has a row for each, with zeros after
    its end, and ``weights`` how often it occurs.
    """

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_sequences(cls, words: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Sorts the sequences and adds each behind the beginning that it shares with the one before."""
        order = np.lexsort(words.T[::-1])
        words, weights = words[order], weights[order]
        total = np.concatenate([[0], np.cumsum(weights)])
        new = np.zeros(len(words), bool)
        new[:1] = True
        states, sums = [], []
        for depth in range(words.shape[1]):
            new[1:] |= words[1:, depth] != words[:-1, depth]
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(words))
            real = words[begin, depth] > 0
            state = words[begin[real]]
            state[:, depth + 1 :] = 0
            states.append(state)
            sums.append(total[end[real]] - total[begin[real]])
        return cls(np.concatenate(states), np.concatenate(sums))

    def cut(self, keep: np.ndarray) -> CountTransducer:
        return CountTransducer(self.words[keep], self.weights[keep])

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        """One transducer with the states of all; equal ones become one with the sum of their weights."""
        words, weights = np.concatenate([p.words for p in parts]), np.concatenate([p.weights for p in parts])
        order = np.lexsort(words.T[::-1])
        words, weights = words[order], weights[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]).any(axis=1)
        begin = np.flatnonzero(new)
        return cls(words[begin], np.add.reduceat(weights, begin) if len(begin) else weights)

    def compose(self, asked: np.ndarray) -> np.ndarray:
        """The weight of each asked sequence, 0 for one that the transducer doesn't accept."""
        both = np.concatenate([self.words, asked])
        asks = np.arange(len(both)) >= len(self.words)
        order = np.lexsort((asks, *both.T[::-1]))
        both, asks = both[order], asks[order]
        new = np.ones(len(both), bool)
        new[1:] = (both[1:] != both[:-1]).any(axis=1)
        state = np.flatnonzero(new)[np.cumsum(new) - 1]  # the first of equal rows is the transducer's, if it has one
        weights = np.concatenate([self.weights, np.zeros(len(asked), np.int64)])[order]
        out = np.empty(len(both), np.int64)
        out[order] = np.where(asks[state], 0, weights[state])
        return out[len(self.words) :]

    def to_bytes(self) -> bytes:
        return self.words.tobytes() + self.weights.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, longest: int) -> CountTransducer:
        n = len(data) // 8 // (longest + 1)
        flat = np.frombuffer(data, np.uint64)
        return cls(flat[: n * longest].reshape(n, longest), flat[n * longest :].view(np.int64))


def range_of(words: np.ndarray, ranges: int) -> np.ndarray:
    """The range of beginnings that each sequence belongs to, by its first words."""
    return (sequence_hash(words[:, :FRONT]) % np.uint64(ranges)).astype(np.int64)


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class _Shard:
    """The words of a run of texts: hashes that differ by language, and whether a word follows the one before in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.words = find_words(_LOWER[data], offsets, _GAPS)
        coded = langs.dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        owners = self.words.owners()
        self.lang = coded.indices.to_numpy(zero_copy_only=False)[owners]
        salts = np.array([_language_hash(n) for n in self.names] or [0], np.uint64)
        self.hashes = np.maximum(mix(self.words.hashes(lower=False) ^ salts[self.lang]), 1) if len(owners) else np.zeros(0, np.uint64)
        piece = np.cumsum(_PIECE_ENDS[data])[self.words.starts] if len(owners) else owners
        self.follows = np.zeros(len(owners), bool)
        self.follows[1:] = (owners[1:] == owners[:-1]) & (piece[1:] == piece[:-1])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of neighbouring words of one piece, and the place of the second."""
        second = np.flatnonzero(self.follows)
        return sequence_hash(np.stack([self.hashes[second - 1], self.hashes[second]], axis=1)), second

    def spelled(self, places: np.ndarray) -> pa.Array:
        """The words at these places as strings."""
        begin, size = self.words.starts[places], (self.words.ends - self.words.starts)[places]
        ends = np.concatenate([[0], np.cumsum(size)])
        body = self.words.data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(places), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(body)]).cast(pa.string())


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for rows, data, offsets in runs(batch.column("text"), SHARD_BYTES):
            yield _Shard(data, offsets, batch.column("lang")[rows])


def _small_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words (size 0), each word (1) and each pair of neighbours (2) of a shard."""
    for shard in _shards(batches):
        names = pa.array(shard.names, pa.string())
        total = np.bincount(shard.lang, minlength=len(names))
        _, first, count = np.unique(shard.hashes, return_index=True, return_counts=True)
        pairs, second = shard.pairs()
        keys, pair_first, pair_count = np.unique(pairs, return_index=True, return_counts=True)
        for size, lang, key, word, n in (
            (0, np.arange(len(names)), np.zeros(len(names), np.uint64), pa.nulls(len(names), pa.string()), total),
            (1, shard.lang[first], shard.hashes[first], shard.spelled(first), count),
            (2, shard.lang[second[pair_first]], keys, pa.nulls(len(keys), pa.string()), pair_count),
        ):
            yield pa.record_batch({"lang": names.take(pa.array(lang)), "size": pa.array(np.full(len(lang), size, np.int32)),
                                   "key": pa.array(key.view(np.int64)), "word": word, "n": pa.array(n.astype(np.int64))})


def _sequences(shard: _Shard, frequent: np.ndarray, longest: int) -> np.ndarray:
    """From each word on, up to ``longest`` words of its piece, ending before the first rare pair."""
    pairs, second = shard.pairs()
    linked = np.zeros(len(shard.hashes) + longest, bool)
    linked[second] = may_be_in(frequent, pairs)
    begin = np.flatnonzero(linked[1 : len(shard.hashes) + 1])
    out = np.zeros((len(begin), longest), np.uint64)
    out[:, 0] = shard.hashes[begin]
    alive = np.ones(len(begin), bool)
    for k in range(1, longest):
        alive &= linked[begin + k]
        out[alive, k] = shard.hashes[begin[alive] + k]
    return out


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame, int]:
    """All phrases of up to ``longest`` words that occur ``least`` times, the words' own counts, and the number of ranges.

    The phrases have ``range``, ``words`` (their words' hashes, which differ by language) and ``n``; the counts have ``lang``, ``size``, ``key``,
    ``word`` and ``n``, size 0 standing for all words of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    small = texts.mapInArrow(_small_counts, "lang string, size int, key long, word string, n long")
    small = stored(small.groupBy("lang", "size", "key", "word").agg(F.sum("n").alias("n")).where(F.col("size").eqNullSafe(0) | (F.col("n") >= least)))
    ranges = (small.where("size = 0").agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS + 1
    filter_ = texts.sparkSession.sparkContext.broadcast(hash_filter(small.where("size = 2"), "key", FILTER_BITS))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            found = _sequences(shard, filter_.value, longest)
            counted = CountTransducer.from_sequences(found, np.ones(len(found), np.int64))
            counted = counted.cut(counted.words[:, 1] > 0)
            where = range_of(counted.words, ranges)
            order = np.argsort(where, kind="stable")
            which, begin = np.unique(where[order], return_index=True)
            parts = [counted.cut(order[a:b]).to_bytes() for a, b in zip(begin, [*begin[1:], len(order)])]
            yield pa.record_batch({"range": pa.array(which), "states": pa.array(parts, pa.binary())})

    def unite(group: pa.Table) -> pa.Table:
        whole = CountTransducer.union([CountTransducer.from_bytes(b, longest) for b in group["states"].to_pylist()])
        whole = whole.cut(whole.weights >= least)
        sizes = (whole.words > 0).sum(axis=1)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(whole.words[whole.words > 0].view(np.int64)))
        return pa.table({"range": pa.array(np.full(len(sizes), group["range"][0].as_py())), "words": words, "n": pa.array(whole.weights)})

    united = texts.mapInArrow(shards, "range long, states binary").groupBy("range").applyInArrow(unite, "range long, words array<long>, n long")
    return stored(united), small, ranges


def _rows(words: pa.ChunkedArray, longest: int) -> np.ndarray:
    """Lists of word hashes as rows that end with zeros."""
    lists = words.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), longest), np.uint64)
    out[np.arange(longest) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    return out


def _part_counts(phrases: DataFrame, single: DataFrame, ranges: int, longest: int) -> DataFrame:
    """For each phrase and each cut after ``k`` words, how often the first (``side`` 0) and the second part (1) occur."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(pa.chunked_array([batch.column("words")]), longest)
            sizes = (rows > 0).sum(axis=1)
            for k in range(1, longest):
                have = np.flatnonzero(sizes > k)
                front, back = rows[have].copy(), np.zeros((len(have), longest), np.uint64)
                front[:, k:] = 0
                back[:, : longest - k] = rows[have, k:]
                for side, part in enumerate((front, back)):
                    words = pa.ListArray.from_arrays(pa.array(np.arange(len(have) + 1) * longest, pa.int32()), pa.array(part.reshape(-1).view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(range_of(part, ranges)), words, batch.column("words").take(pa.array(have)), batch.column("n").take(pa.array(have)),
                         pa.array(np.full(len(have), k, np.int32)), pa.array(np.full(len(have), side, np.int32))],
                        ["range", "part", "words", "a", "k", "side"])

    def compose(known: pa.Table, asked: pa.Table) -> pa.Table:
        transducer = CountTransducer(_rows(known["words"], longest), known["n"].to_numpy())
        counts = transducer.compose(_rows(asked["part"], longest)) if asked.num_rows else np.zeros(0, np.int64)
        return asked.drop_columns(["range"]).append_column("n", pa.array(counts, pa.int64()))

    schema = "part array<long>, words array<long>, a long, k int, side int"
    asked = phrases.mapInArrow(ask, f"range long, {schema}")
    one = F.col("part")[1] == 0
    # A single word can be part of very many phrases, so its count comes from a join, which Spark splits where a key is frequent.
    words = asked.where(one).drop("range").join(single.select(F.col("key").alias("word_key"), "n"), F.col("part")[0] == F.col("word_key")).drop("word_key")
    longer = phrases.groupBy("range").cogroup(asked.where(~one).groupBy("range")).applyInArrow(compose, f"{schema}, n long")
    return words.unionByName(longer)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts would by chance.

    Needs ``text`` and ``lang``; other columns are ignored. A null language is ``und``; null and empty texts have no words; repeated rows count each time.
    Letters A-Z count as a-z, and a phrase doesn't reach over a full stop, comma, other mark of ``.,;:!?`` or line end. Phrases of 2 to ``longest``
    words that occur ``a`` >= ``least`` times are scored by the cut into two parts, occurring ``l`` and ``r`` times, for which
    1000 * a * n / (l * r), rounded down, is lowest; ``n`` is the number of words of the language. A phrase that never occurs outside one longer phrase is
    left out. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    phrases, small, ranges = frequent_phrases(docs, longest, least)
    single = small.where("size = 1")
    parts = stored(_part_counts(phrases, single, ranges, longest))

    whole = F.filter("part", lambda w: w != 0)
    within = parts.where((F.size(whole) == F.size("words") - 1) & (F.size(whole) > 1) & (F.col("n") == F.col("a"))).select(whole.alias("words")).distinct()
    cuts = parts.groupBy("words", "a", "k").agg(F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
    totals = small.where("size = 0").select("lang", F.col("n"))
    names = single.select(F.col("key").alias("first_word"), "lang").join(totals, "lang")
    scored = cuts.join(within, "words", "left_anti").join(names, F.col("words")[0] == F.col("first_word"))
    exact = scored.withColumn("score", F.expr("cast(floor(cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(17,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))) as long)"))
    lowest = exact.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    lowest = lowest.select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score")

    # Ties need the phrases' spelling, so all that could still be among the best get it.
    order = [F.desc("score"), F.desc("a")]
    near = stored(lowest.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= best).drop("place"))
    spelled = near.select("words", F.posexplode("words").alias("at", "key")).join(single.select("key", "word"), "key").groupBy("words").agg(
        F.concat_ws(" ", F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])).alias("phrase"))
    ranked = near.join(spelled, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(table(spark, base_dir, "documents"))
