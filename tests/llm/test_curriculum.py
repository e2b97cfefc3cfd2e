"""Training positions against a plain walk through the schedule, on invented sources with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapclear.llm import curriculum

#: Sizes in words by source; "none" stands for a null source and "blank" has only texts without words.
SIZES = {"a": [5, 0, 30, 7, 7], "b": [400] * 6, "c": [1, 2, 3], "blank": [0, 0], "none": [50, 60], "idle": [9]}
WEIGHTS = {"a": [4.0, 0.0, 2.0], "b": [1.0], "c": [8.0, 8.0], "blank": [3.0], "none": [0.0, 6.0]}


@pytest.fixture(scope="module")
def docs(spark):
    name = lambda s: None if s == "none" else s
    rows = [(k, name(s), "  ".join(["w\tx"] * (n // 2) + ["y"] * (n % 2)) if n else [None, " \n"][i % 2], 1, "c")
            for k, (s, i, n) in enumerate((s, i, n) for s, sizes in SIZES.items() for i, n in enumerate(sizes))]
    rows.append(rows[3])  # a repeated row
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int, key string").repartition(3)


@pytest.fixture(scope="module")
def mix(spark, docs):
    schedules = spark.createDataFrame([(None if s == "none" else s, w) for s, w in WEIGHTS.items()], "source string, weights array<double>")
    return curriculum.training_mix(docs, schedules).collect()


def integral(weights, t):
    """The integral of a schedule from 0 to ``t``, by many small steps."""
    points, n = weights if len(weights) > 1 else weights * 2, 20_000
    at = lambda x: (lambda k: points[k] + (points[k + 1] - points[k]) * (x - k))(min(int(x), len(points) - 2))
    return sum(at((i + 0.5) / n * t * (len(points) - 1)) for i in range(n)) * t / n


def test_sources_get_their_share_up_to_three_reads(mix):
    sizes = {s: sum(n) for s, n in SIZES.items()}
    sizes["a"] += 7
    total, target = sum(sizes.values()), dict.fromkeys(SIZES, 0.0)
    full = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weight = {s: integral(w, 1) for s, w in WEIGHTS.items() if s not in full}
        target |= {s: rest * w / sum(weight.values()) for s, w in weight.items()} | {s: 3 * sizes[s] for s in full}
        above = {s for s in weight if target[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s in SIZES:
        rows = [r for r in mix if r.source == (None if s == "none" else s)]
        assert {r.source_size for r in rows} == {sizes[s]}
        assert rows[0].target == pytest.approx(target[s], abs=1e-3)
        assert sum(r.taken for r in rows) == round(rows[0].target)
        assert all(r.taken <= 3 * r.size for r in rows)


def test_positions_invert_the_demand(mix):
    for s, weights in WEIGHTS.items():
        rows = [r for r in mix if r.source == (None if s == "none" else s)]
        reads = sorted((read.position, read.words) for r in rows for read in r.reads)
        read = 0
        for position, words in reads:
            assert integral(weights, position) / integral(weights, 1) == pytest.approx(read / rows[0].target, abs=1e-3)
            read += words


def test_texts_follow_in_order_and_reruns_agree(spark, docs):
    schedules = spark.createDataFrame([("b", [1.0, 3.0]), ("a", [1.0])], "source string, weights array<double>")
    first, again = (curriculum.training_mix(docs.repartition(n), schedules) for n in (1, 5))
    order = [tuple(r) for r in curriculum.in_reading_order(docs, first).collect()]
    assert [r[0] for r in order] == sorted(r[0] for r in order)
    assert order == [tuple(r) for r in curriculum.in_reading_order(docs, again).collect()]
    assert sum(r[2] for r in order) == first.agg(F.sum("taken")).first()[0]
    assert all(len(text.split()) >= words for _, _, words, text in order)


def test_no_documents(spark, docs):
    schedules = spark.createDataFrame([("a", [1.0])], "source string, weights array<double>")
    assert curriculum.training_mix(docs.limit(0), schedules).collect() == []
