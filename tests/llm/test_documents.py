"""The document tools against plain Python versions, on small texts made up here, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapclear.llm import byte_model, decontaminate, license_scan, line_dedup, quality, sentencepiece_fst, toxicity

BLANK = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cluster string, spans int, signature string"


def words_of(text, pattern=BLANK):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, repeated lines, nulls, empty texts, ties and one long text, all invented."""
    r = random.Random(5)
    vocabulary = ["the", "of", "Stone", "river", "é", "日本", "x1", "a,b", "moss", "lamp", "grey", "walks", "under", "cold", "wind"] + [f"w{k}" for k in range(60)]
    sentence = lambda: " ".join(r.choices(vocabulary, k=r.randint(3, 12))) + r.choice([".", "!", "\n", ".\n", ". "])
    plain = ["".join(sentence() + " " for _ in range(r.randint(1, 12))) for _ in range(60)]
    out = [*plain, *plain[:8], None, "", "   \n ", "one", "one", "one two", "one TWO"]
    for base in plain[:20]:
        w = base.split(" ")
        w[r.randrange(len(w))] = "changed"
        out.append(" ".join(w))
    out.append(" ".join(plain * 5))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, r, None if i % 9 == 0 else "s", 1, "x", 2, "y") for i, t in texts.items() for r in [["en", None, "de"][i % 3]]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def pieces_of(line):
    """A line of (place, word), cut before words whose hash is less than those of three words on either side."""
    import numpy as np

    if len(line) <= 12:
        return [line]
    h = [int(line_dedup.find_words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())])).hashes(lower=False)[0]) for _, w in line]
    cuts = [k for k in range(4, len(line) - 3) if h[k] < min(h[k - 3 : k]) and h[k] <= min(h[k + 1 : k + 4])]
    return [line[a:b] for a, b in zip([0, *cuts], [*cuts, len(line)])]


@pytest.mark.parametrize("mark, gap", [("", " "), ("।", " "), ('."', " "), ("。", "")])
def test_repeated_passages_go_whatever_ends_their_sentences(spark, mark, gap):
    """Invented passages of 60 words or characters between other ones, without line feeds."""
    r = random.Random(3)
    word = lambda: chr(r.randrange(0x4E00, 0x9000)) if not gap else f"w{r.randrange(10**6)}"
    passage = lambda: gap.join(word() + (mark if k % 20 == 19 else "") for k in range(60))
    shared = passage()
    rows = [(k, gap.join([passage(), shared, passage()])) for k in (1, 2)]
    found = {x.doc_id: x.removed_words for x in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == 0 and 30 <= found[2] <= 63


def test_repeated_lines_equal_a_scan_in_order(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        found = list(re.finditer(BLANK, text or ""))
        lines = []
        for k, m in enumerate(found):
            if not k or found[k - 1][0][-1] in ".!?" or "\n" in text[found[k - 1].end() : m.start()]:
                lines.append([])
            lines[-1].append((k, m[0]))
        lines = [piece for line in lines for piece in pieces_of(line)]
        gone = set()
        for k in range(len(lines) - 2):
            window = lines[k : k + 3]
            if sum(map(len, window)) >= line_dedup.LEAST_WORDS:
                key = tuple(tuple(w for _, w in line) for line in window)
                gone.update(n for line in window for n, _ in line) if key in seen else seen.add(key)
        expected[i] = ([m[0] for k, m in enumerate(found) if k not in gone], len(gone))
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_words"]
    assert {r.spans for r in result.select("spans").collect()} == {2}  # a column of the caller's own
    rows = {r.doc_id: r for r in result.collect()}
    assert {i: (re.findall(BLANK, r.text or ""), r.removed_words) for i, r in rows.items()} == expected
    assert all(rows[i].text == t for i, t in texts.items() if not expected[i][1])


def test_cut_keeps_the_lines_around():
    assert line_dedup.cut_words("a b. c d.\ne f\n g", [(2, 4)]) == ("a b. \ne f\n g", 2)
    assert line_dedup.cut_words("a b\nc d\ne", [(2, 4)]) == ("a b\ne", 2)
    assert line_dedup.cut_words(" a b", [(0, 1), (1, 2)]) == ("", 2)


def test_contamination_equals_a_scan(spark, docs, texts):
    items = [("b", " ".join(words_of(texts[3])[:14])), ("a", texts[70]), (None, texts[4]), ("c", None), ("d", "..."), ("e", "moss lamp"), ("e", texts[5])]
    pattern, expected = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for i, text in texts.items():
        w, hit, names = words_of(text, pattern), set(), set()
        for name, item in items:
            v = words_of(item, pattern)
            for k in range(max(1, len(v) - 9)) if v else ():
                window = v[k : k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        expected[i] = (len(w), len(hit), sorted(names - {None}), bool(hit))
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


def test_proximity_match_allows_words_between(spark):
    item = "red fox jumps over nine lazy dogs near old barn"
    docs = spark.createDataFrame([(1, item.replace("over", "over some")), (2, item), (3, "red fox jumps over nine lazy dogs")], "doc_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()}
    assert (rows[1].near_ids, rows[1].contaminated) == (["7"], False)
    assert (rows[2].near_ids, rows[2].contaminated, rows[3].near_ids) == ([], True, [])


def test_an_exact_copy_hides_no_proximity_match_beside_it(spark):
    item = "red fox jumps over nine lazy dogs near old barn"
    docs = spark.createDataFrame([(1, item.replace("over", "over some")), (2, item)], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()}
    assert (rows[1].near_ids, rows[1].item_ids, rows[2].near_ids, rows[2].item_ids) == (["a"], [], [], ["a"])


def test_toxic_words_are_learned_and_held_out_texts_judged(spark):
    r = random.Random(2)
    common = [f"c{k}" for k in range(200)]

    def text(toxic):
        w = r.choices(common, k=r.randint(20, 80))
        for _ in range(4 if toxic else 0):
            w.insert(r.randrange(len(w)), r.choice(["vilewort", "Grimsnarl!", "blightful"]))  # stand-ins for insults
        return " ".join(w)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    schema = "doc_id long, text string, toxic int"
    model = toxicity.train(spark.createDataFrame([*rows[:400], (900, None, 0), (901, "c1", None)], schema))
    held = spark.createDataFrame([*rows[400:], (902, None, None), (903, "", None)], schema)
    found = {x.doc_id: x for x in toxicity.score_documents(held, model).collect()}
    assert len(found) == 202 and all(0 <= x.score <= 1 for x in found.values())
    assert sum(found[i].predicted == y for i, _, y in rows[400:]) >= 195
    assert found[902].predicted == found[903].predicted == 0
    assert toxicity.keep_clean(held, model).columns == held.columns


def test_every_term_that_tells_the_classes_apart_gets_its_weight(spark):
    """Against counts made one by one, on invented texts with terms of all frequencies."""
    r = random.Random(9)
    words = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(r.choices(words, [1 / (k + 1) for k in range(60)], k=12)), int(i % 4 == 0)) for i in range(400)]
    rows = [(i, text + (" vex" if y and i % 32 == 0 else " bile" if y else ""), y) for i, text, y in rows]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    size = [sum(y == k for *_, y in rows) for k in (0, 1)]
    weights = []
    for term in {w for _, text, _ in rows for w in text.split()}:  # none is long enough for prefixes but "bile", which equals its own
        good, bad = (sum(term in text.split() for _, text, y in rows if y == k) for k in (0, 1))
        prior = 0.5 + toxicity.PRIOR_SHARE * (good + bad)
        weight = math.log((bad + prior) / (size[1] + 2 * prior)) - math.log((good + prior) / (size[0] + 2 * prior))
        if bad >= toxicity.LEAST_DOCUMENTS and weight > 1 and weight / math.sqrt(1 / (bad + prior) + 1 / (good + prior)) >= toxicity.LEAST_DEVIATIONS:
            weights.append(weight)
    assert weights and sorted(model.weights) == pytest.approx(sorted(weights))
    assert list(model.terms) == sorted(model.terms)


def test_affero_terms_are_told_from_those_of_the_general_public_license(spark):
    """Also without preamble or appendix."""
    full = dict(license_scan.TEMPLATES[-len(license_scan.FULL_TEXTS):])["GPL-3.0"]
    start, end = full.index("TERMS AND CONDITIONS"), full.index("END OF TERMS")
    affero = next(text for name, text in license_scan.TEMPLATES if name == "AGPL-3.0" and len(text) > 20_000)
    named = full[:start].replace("GNU General", "GNU Affero General")
    rows = [(1, full), (2, full[:end]), (3, full[start:end]), (4, affero), (5, named + affero), (6, named + affero + full[end:].replace("GNU General", "GNU Affero General"))]
    found = {r.doc_id: {n.license for n in r.notices} for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("GPL-3.0" in found[k] and "AGPL-3.0" not in found[k] for k in (1, 2, 3))
    assert all("AGPL-3.0" in found[k] and "GPL-3.0" not in found[k] for k in (4, 5, 6))


def test_maximal_segments_equal_the_definition():
    """Cut out the segment of the largest sum, then go on left and right of it."""
    import numpy as np

    def split(scores, first):
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return [*split(scores[:a], first), (first + a, first + b - 1, total), *split(scores[b:], first + b)]

    r = random.Random(1)
    for _ in range(200):
        scores = [r.choice([-1.0, -1.0, -1.0, 1.37, 2.11, 0.53]) for _ in range(r.randint(0, 14))]
        at = np.array([k for k, s in enumerate(scores) if s > 0], int)
        found = toxicity.segments(at, np.array([scores[k] for k in at]), gap=1.0)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in split(scores, 0)]


def test_quality_counts_and_outliers(spark, docs, texts):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        w, lines = re.findall(BLANK, text or ""), [x for x in (text or "").split("\n") if re.search(BLANK, x)]
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        repeated = {n for k, x in enumerate(windows) if windows.count(x) > 1 for n in range(k, k + 5)}
        assert tuple(found[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert found[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    r = random.Random(4)
    clean = [(i, " ".join(r.choices([f"word{k}" for k in range(900)], k=100 + i)), "en", "a") for i in range(200)]
    junk = [(1000 + i, " ".join(f"w{r.randrange(900)}***" for _ in range(150)), "en", "a") for i in range(30)]
    kept = {x.doc_id for x in quality.quality_verdicts(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == {i for i, *_ in clean}


def byte_chances(spark, docs, codes):
    """Log probabilities of sorted codes under a byte model of ``docs``, in the codes' order."""
    import numpy as np

    def asked(parts):
        return spark.createDataFrame([(part, 0, byte_model.pack(np.sort(codes[at])), None) for part, at in byte_model._by_part(codes, parts)], byte_model.PACKED)

    asked_by_part = {}

    def remembered(parts):
        asked_by_part.update((part, np.sort(codes[at]).tolist()) for part, at in byte_model._by_part(codes, parts))
        return asked(parts)

    found = byte_model.sequence_chances(docs.select("text"), remembered).collect()
    values = {c: v for r in found for c, v in zip(asked_by_part[r.part], np.frombuffer(r.numbers).tolist())}
    return np.array([values[c] for c in codes.tolist()])


def test_byte_model_keeps_rare_sequences_of_a_large_corpus(spark):
    """A sequence seen once counts however long the other texts are, and the parts of the tree give what a whole one does."""
    import numpy as np

    data = spark.createDataFrame([("a quick brown fox " * 1_000_000,), ("zebra",)], "text string")
    codes = np.array([int.from_bytes(b"zebr" + b, "big") | 0xFF << 40 for b in (b"a", b"o")])
    once, never = byte_chances(spark, data, codes)
    counted = [np.unique(byte_model.byte_sequences(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0], return_counts=True) for (t,) in data.collect()]
    whole = byte_model.ContextTree(0, byte_model.DEPTH, *byte_model.count_nodes(*byte_model._merged(counted)))
    assert np.allclose([once, never], whole.log10(codes)) and once > never


def test_distinct_codes_ascend():
    import numpy as np

    for codes in ([], [7], [5, 5, 5], [1 << 47, 0, 3, 0, 1 << 47, 2]):
        found = byte_model.distinct_codes(np.array(codes, np.int64))
        assert found.dtype == np.int64 and found.tolist() == sorted(set(codes))


def test_byte_model_scores_repeated_and_null_ids_alike(spark, docs, texts, monkeypatch):
    rows = [(1, texts[2]), (1, texts[2]), (None, texts[3]), (None, "moss lamp"), (1, "moss lamp"), (2, None)]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    score = lambda: sorted(((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in byte_model.score_texts(held, docs.select("text")).collect()))
    in_memory = score()
    monkeypatch.setattr(byte_model, "FREQUENT_WORDS", 1)  # all words are looked up in the join
    assert score() == in_memory and len(in_memory) == len(rows)
    assert all(n_known <= n for _, n, n_known, *_ in in_memory)


def test_byte_model_scores_whole_texts(spark, docs, texts):
    """Probabilities of all next bytes add up to one, and related texts cost fewer bits than noise."""
    import numpy as np

    for context in (b"\xff\xff\xff\xff\xff", b"e riv", b"zzzzz", b"under"):
        codes = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert abs((10 ** byte_chances(spark, docs, codes)).sum() - 1) < 1e-9
    noise = "qzj kvx wqp zzk jjq"
    held = spark.createDataFrame([(1, texts[2]), (2, noise), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in byte_model.score_texts(held, docs.select("text")).collect()}
    assert found[1].bits_per_byte < 3 < found[2].bits_per_byte
    assert found[3].score == found[4].score < 0 and found[3].n_tokens == 1
    tokens = {i: [*words_of(t), "\n"] for i, t in texts.items()}
    every = [w for t in tokens.values() for w in t]
    expected = sum(np.log10((every.count(w) + 1) / (len(every) + len(set(every)) + 1)) for w in tokens[2])
    assert abs(found[1].base_score - expected) < 1e-6 and found[1].train_tokens == len(every) and found[2].n_known == 1


def test_tokenizer_equals_the_library_and_round_trips(docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_fst.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model, r = sentencepiece_fst.compile_model(path), random.Random(3)
    for _ in range(3000):
        text = "".join(r.choice(["a", "the ", "ing", "  ", "\n", "é", "😀", "日本", "\t", "er", "</s>", "\0", "...", " ", "1"]) for _ in range(r.randint(0, 14)))
        assert [int.from_bytes(b, "little") for b in zip(*[iter(model.encode(text))] * 4)] == library.encode(text)
    rows = sentencepiece_fst.tokenize(docs).collect()
    assert all(x.decoded == (x.text or "") and x.n_tokens == len(x.token_ids) for x in rows) and len(rows) == len(texts)


def test_long_texts_go_to_python_tasks_in_small_batches(spark, docs):
    spark.conf.unset(name := "spark.sql.execution.arrow.maxBytesPerBatch")
    try:
        corpus_pipeline.tokens(spark, docs, "")
        texts = spark.range(0, 48, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
        assert sum(r["size"] for r in sizes) >= 48 << 20
        assert max(r["size"] for r in sizes) <= 8 << 20
    finally:
        spark.conf.unset(name)


def test_unigram_path_has_the_least_weight():
    pieces = [("<unk>", 0.0, 2), ("▁a", -1.0, 1), ("b", -1.0, 1), ("ab", -3.0, 1), ("▁", -0.5, 1), ("bb", -1.5, 1), ("▁ab", -2.5, 1)]
    model = sentencepiece_fst.Transducer(pieces, merges=False)
    assert model.shortest_path(" abb") == [1, 5] and model.shortest_path(" a?") == [1, 0]


def test_licences_need_a_close_wording(spark):
    mit = license_scan.TEMPLATES[1][1]
    rows = [(1, "Some prose here. Licensed under CC BY-NC 4.0."), (2, "The licence of the land. Under the hill."), (3, None), (4, ""), (5, "Intro line\n" + mit.replace("free of charge", "gratis") + "\nmore")]
    found = {r.doc_id: [n.license for n in r.notices] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: [], 5: ["MIT"]}


def test_neighbouring_licences_and_full_texts_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    full = dict(license_scan.TEMPLATES[-len(license_scan.FULL_TEXTS):])
    cases = [("GPL-2.0", gnu.format(2)), ("GPL-3.0", gnu.format(3)), ("AGPL-3.0", gnu.format(3).replace("GNU", "GNU Affero")),
             ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."), *full.items()]
    rows = [(k, f"Some prose here.\n{text}\nMore prose.") for k, (_, text) in enumerate(cases)]
    found = {r.doc_id: [n.license for n in r.notices] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(cases)}
