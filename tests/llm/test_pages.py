"""Web pages through archives and article extraction, on small pages made up here, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import pytest

from tapclear.llm import html_extract, warc

PAGE = "page_id long, url string, html string, digest string"


@pytest.fixture(scope="module")
def pages():
    """Copies, nulls, empty pages, one long page, and payloads that hold what looks like records."""
    r = random.Random(11)
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: {}\r\n\r\nnot a record\r\n\r\n"
    bodies = ["<p>é 日本</p>", "", None, "<p>same</p>", "\r\n\r\n", "WARC/1.", "x" * 70_000]
    bodies += ["text\r\n\r\n" + "".join(fake.format(r.choice([0, 5, 12, 40, 3000])) for _ in range(r.randint(1, 6))) for _ in range(25)]
    bodies += [f"<p>{'word ' * r.randint(1, 300)}</p>" for _ in range(25)] + ["<p>same</p>", "<p>same</p>", None, bodies[9]]
    return [(i, None if i % 10 == 3 else f"http://h{i % 4}.example/{i}", b, "x") for i, b in enumerate(bodies)]


@pytest.mark.parametrize("split, least_revisit", [("128m", 0), ("700b", 0), ("4k", 12)])
def test_archives_give_back_every_payload(spark, pages, tmp_path, split, least_revisit):
    """Also where splits begin inside payloads that hold false records."""
    path, before = str(tmp_path / "archive"), {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    warc.write_archive(spark.createDataFrame(pages, PAGE).repartition(3), path, least_revisit)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        found = warc.read_archive(spark, path).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    payloads = {i: (html or "").encode() for i, _, html, _ in pages}
    largest = {p: i for i, p in sorted(payloads.items())}
    number = lambda name: name and int(name.removeprefix("<urn:page:").removesuffix(">"))
    assert sorted(number(r.record_id) for r in found) == sorted(payloads)
    for r in found:
        i = number(r.record_id)
        origin = largest[payloads[i]] if len(payloads[i]) >= least_revisit else i
        assert r.digest == "sha1:" + base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode()
        assert (r.record_type, number(r.refers_to), bytes(r.payload)) == (("response", None, payloads[i]) if origin == i else ("revisit", origin, b""))
        assert r.target_uri == pages[i][1]


def test_an_empty_archive_has_no_records(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], PAGE), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_articles_lose_what_pages_of_a_host_share(spark):
    """Constant blocks go even without telling markup; the text that varies stays whole and in order."""
    body = lambda k: (f"<html><head><title>T{k}</title></head><body><div>Our site &amp; friends</div><nav><a>Home</a></nav><div><h1>Title  {k}</h1>\n<p>First <b>bold</b>\n"
                      f"line {k} &eacute;&#33;</p><p>Second {k}</p></div><div class='comments'><p>I agree {k}</p></div><script>var x = {k};</script><div>All rights kept</div></body></html>")
    rows = [(k, f"http://one.example/{k}", body(k), "x") for k in range(12)]
    odd = [(100, "http://two.example/", "<p>Alone &lt;here&gt;", "x"), (101, None, "<p>No address", "x"), (102, "http://one.example/n", None, "x"), (103, "http://one.example/e", "", "x"),
           (104, "http://two.example/deep", "<div>" * 3000 + "Deep", "x"), (105, "http://two.example/", "<p>Alone &lt;here&gt;", "x")]
    odd += [(-1, "http://one.example/first", "  ", "x")] + [(200 + k, "http://copies.example/", body(50), "x") for k in range(9)]
    found = {r.page_id: r for r in html_extract.extract_articles(spark.createDataFrame(rows + odd, PAGE)).collect()}
    assert len(found) == len(rows) + len(odd) and found[-1].text == ""
    assert all("First bold line 50 é!\nSecond 50" in found[200 + k].text for k in range(9))
    for k in range(12):
        assert found[k].text == f"Title {k}\nFirst bold line {k} é!\nSecond {k}"
    assert [found[k].text for k in range(100, 106)] == ["Alone <here>", "No address", "", "", "Deep", "Alone <here>"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert html_extract.extract_articles(spark.createDataFrame([], PAGE)).count() == 0


def test_aligned_blocks_keep_tags_and_order():
    one, left = html_extract.read_page("<div><p>a</p><p>b</p></div><ul><li>x</li></ul><p>end</p>")
    two, right = html_extract.read_page("<div><p>a</p></div><table><tr><td>n</td></tr></table><ul><li>x</li><li>y</li></ul><p>end</p>")
    found = html_extract.Matching().blocks(left, right)
    assert found == sorted(found) and all(one[i].path == two[j].path for i, j in found)
    assert {(0, 0), (2, 2), (3, 4)} <= set(found)


def _most_pairs(a, b):
    """Simple tree matching as it is defined, with a full table for each pair of nodes."""
    if a.tag != b.tag:
        return 0
    table = [[0] * (len(b.parts) + 1) for _ in range(len(a.parts) + 1)]
    for i, x in enumerate(a.parts, 1):
        for j, y in enumerate(b.parts, 1):
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + _most_pairs(x, y))
    return 1 + table[-1][-1]


def test_matches_are_as_large_as_a_full_search_finds():
    r = random.Random(5)

    def element(depth):
        tag = r.choice(["div", "section", "ul"])
        inner = "".join(element(depth - 1) if depth and r.random() < 0.6 else f"<p>{r.choice('abc')}</p>" for _ in range(r.randint(1, 4)))
        return f"<{tag}>{inner}</{tag}>"

    for _ in range(150):
        (one, left), (two, right) = (html_extract.read_page("".join(element(3) for _ in range(r.randint(0, 3)))) for _ in range(2))
        assert html_extract.Matching().size(left, right) == _most_pairs(left, right)
        found = html_extract.Matching().blocks(left, right)
        assert all(one[i].path == two[j].path for i, j in found)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(found, found[1:]))


def test_long_pages_are_aligned_in_usable_time():
    r = random.Random(6)
    items = [f"<div><p>{k}</p></div>" if k % 2 else f"<ul><li>{k}</li><li>more</li></ul>" for k in range(3200)]
    one = html_extract.read_page("".join(items))[1]
    r.shuffle(items)
    start = time.process_time()
    assert html_extract.Matching().blocks(one, html_extract.read_page("".join(items))[1])
    assert time.process_time() - start < 3


def test_articles_stay_whole_whatever_surrounds_them(spark):
    """Invented pages whose markup misleads: forms around all, names that only look like menus, teasers, deep nesting."""
    long = "The council met on Monday and agreed on a new bridge across the river."
    alone = {
        f"<form id='aspnet'><div><h2>Bridge</h2><p>{long}</p></div></form>": f"Bridge\n{long}",
        f"<p>{long}</p><form>Your name <input> <p>Send</p></form>": long,
        f"<div class='navy-text'>{long}</div><div class='share-prices'>Up 3</div><div class='share-buttons'>Tell all</div>": f"{long}\nUp 3",
        f"<div><p>{long}</p><p>{long}</p></div><article><h3>Also read</h3></article>": f"{long}\n{long}\nAlso read",
        f"<div class='sidebar'><h1>Bridge</h1><p>{long}</p></div><div class='site-footer'>Imprint</div>": f"Bridge\n{long}",
        f"<p>{long}</p><div id='comments'><article class='comment'>{long * 3}</article></div>": long,
    }
    rows = [(k, f"http://h{k}.example/", html, "x") for k, html in enumerate(alone)]
    # Every tenth page of this host lacks the menu, and all text lies deep within it.
    deep = "<div>" * 60
    rows += [(100 + k, f"http://deep.example/{k}", f"{deep}{'<p>Start Shop Help</p>' if k % 10 else ''}<p>Story {k}</p><p>More of {k}</p>", "x") for k in range(20)]
    found = {r.page_id: r.text for r in html_extract.extract_articles(spark.createDataFrame(rows, PAGE)).collect()}
    assert [found[k] for k in range(len(alone))] == list(alone.values())
    assert all(found[100 + k] == f"Story {k}\nMore of {k}" for k in range(20))
