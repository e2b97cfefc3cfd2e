"""WARC archives of web pages: writing with revisit records, and reading in parallel splits.

A WARC file has no index, and a page's text may itself hold what looks like the start of a record.
So a reader that begins in the middle of a file can't trust what it finds there. Each task lists the
*candidates* in its split and where the successor of each would begin, by its declared length, and
follows those steps to the end of the split. Pointer jumping from the start of each file then finds the one candidate
in each split that the chain of records really reaches; everything that the chain
passes over is payload.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapclear.llm.tables import join_counted, stored, table
from tapclear.session import shared_work_dir

END = "\r\n\r\n"
MAGIC = "WARC/1."
_HEADER = re.compile(rb"\A(?:WARC/1\.)?\d\r\n((?:[^\r\n]+\r\n)*?[^\r\n]+)\r\n\r\n")
_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r?$")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers give it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_revisit: int = 0, date: str = "2024-01-15T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to files in the new folder ``path``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, that with the largest ``page_id`` becomes a
    response record, the others revisit records without the payload. A null html is an empty
    payload; null urls and ids leave their headers out.
    """
    body = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    body = body.withColumn("digest", base32_sha1(F.col("html"))).withColumn("size", F.octet_length("html"))
    shared = stored(body.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("origin"), F.count("*").alias("n"))
                    .where("n > 1 and origin is not null").select("digest", "origin"))
    revisit = F.coalesce((F.col("size") >= least_revisit) & (F.col("origin") != F.coalesce("page_id", F.col("origin") - 1)), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    record = F.concat(
        F.lit(f"{MAGIC}1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("origin").cast("string"), F.lit(">"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    join_counted(body, shared, "digest", "left").select(record.alias("value")).write.option("lineSep", END).text(path)


def _step(chunk: bytes, start: int) -> int | None:
    """Where the record that seems to begin at ``start`` would end, or None if it has no readable header."""
    header = _HEADER.match(chunk)
    length = header and _LENGTH.search(header[1])
    # All chunks but a file's first begin after the magic.
    lead = 0 if chunk.startswith(MAGIC.encode()) else len(MAGIC)
    return start + lead + header.end() + int(length[1]) + len(END) if length else None


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What lies between possible record starts, in file order within each split."""
    return spark.read.option("lineSep", END + MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("chunk"))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, bytes, dict]]:
    """(file and split, start of the possible record from the split's first chunk on, chunk, row)."""
    now, at = None, 0
    for batch in batches:
        for row in (r for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
            if (row["file"], row["split"]) != now:
                now, at = (row["file"], row["split"]), 0
            yield now, at - (len(MAGIC) if row["split"] or at else 0), row["chunk"], row
            at += len(row["chunk"]) + len(END) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, split), rows in groupby(_located(batches), key=lambda r: r[0]):
        steps, size = {}, 0
        for _, start, chunk, _ in rows:
            size = start + (len(MAGIC) if split or start else 0) + len(chunk) + len(END) + len(MAGIC)
            steps[start] = _step(chunk, start)
        leaves: dict[int, int | None] = {}
        for start in reversed(steps):
            leaves[start] = leaves.get(steps[start], steps[start])
        yield pa.record_batch({"file": pa.array([file] * len(leaves)), "split": pa.array([split] * len(leaves), pa.int64()), "size": pa.array([size] * len(leaves), pa.int64()),
                               "start": pa.array(leaves.keys(), pa.int64()), "leaves_to": pa.array(leaves.values(), pa.int64())})


def split_entries(candidates: DataFrame) -> DataFrame:
    """For each split: its ``base`` in the file, and the first true record start in it or after it (``entry``)."""
    splits = stored(candidates.groupBy("file", "split").agg(F.first("size").alias("size")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    based = stored(splits.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    steps = candidates.join(based, ["file", "split"]).select("file", (F.col("start") + F.col("base")).alias("at"), (F.col("leaves_to") + F.col("base")).alias("to"))
    steps = stored(steps)
    # Only a file's start and what some split leaves to can be where a split is entered.
    entered = steps.select("file", F.col("to").alias("at")).union(based.select("file", F.lit(0).alias("at"))).distinct()
    jumps = stored(steps.join(entered, ["file", "at"]))
    reached = stored(jumps.where("at = 0").select("file", "at"))
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at")).join(jumps.select("file", "at"), ["file", "at"])
        reached = stored(reached.union(further).distinct())
        if (now := reached.count()) == count:
            break
        count = now
        jumps = stored(jumps.join(jumps.select("file", F.col("at").alias("to"), F.col("to").alias("next")), ["file", "to"], "left").select("file", "at", F.coalesce("next", "to").alias("to")))
    # The magic before a split's first chunk counts to the split before.
    own = based.join(reached, "file").where(F.col("at") >= F.col("base") - len(MAGIC)).groupBy("file", "split", "base").agg(F.min("at").alias("entry"))
    return based.join(own.select("file", "split", "entry"), ["file", "split"], "left")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raw records along the chain; the last one of a split, and what precedes a split's entry, may be parts of one."""
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch({"file": pa.array([o[0] for o in out], pa.string()), "until": pa.array([o[1] for o in out], pa.int64()),
                                 "at": pa.array([o[2] for o in out], pa.int64()), "whole": pa.array([o[3] for o in out], pa.bool_()), "raw": pa.array([o[4] for o in out], pa.binary())})
        out.clear()
        return batch

    for (file, _), rows in groupby(_located(batches), key=lambda r: r[0]):
        until, held, begin, first = None, b"", 0, False
        for _, start, chunk, row in rows:
            start += row["base"]
            piece = chunk if chunk.startswith(MAGIC.encode()) and not start else MAGIC.encode() + chunk
            if until is None:
                until, begin = (row["entry"], start)
            if start == until:
                if held:
                    out.append((file, until, begin, first, held))
                held, begin, first = b"", start, True
                until = (_step(chunk, start - row["base"]) or 0) + row["base"]
            held += (END.encode() if held else b"") + piece
            if len(out) >= 200:
                yield flush()
        if held:
            size = until is not None and first and begin + len(held) >= until - len(END)
            out.append((file, until, begin, bool(size), held))
    yield flush()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all uncompressed WARC files under ``path``, in any number of splits.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``digest``, ``http`` (header) and ``payload``. An
    archive without records gives no rows. Chains end where a record's header can't be read.
    """
    entries = stored(split_entries(stored(_chunks(spark, path).mapInArrow(_candidates, "file string, split long, size long, start long, leaves_to long"))))
    # One row for each split, so it grows with the files' size over the split size.
    chunks = join_counted(_chunks(spark, path), entries, ["file", "split"], "inner")
    pieces = chunks.mapInArrow(_records, "file string, until long, at long, whole boolean, raw binary")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "raw"))), lambda p: p["raw"])
    joined = F.aggregate(parts, F.lit(None).cast("binary"), lambda a, b: F.coalesce(F.concat(a, F.lit(END).cast("binary"), b), b))
    # Parts of records that splits cut are few; the others aren't stored or shuffled.
    records = pieces.where("whole").select("raw").unionByName(pieces.where("not whole").groupBy("file", "until").agg(joined.alias("raw")).select("raw"))
    return records.mapInArrow(_parse, "record_type string, record_id string, refers_to string, target_uri string, digest string, http string, payload binary")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"record_type": b"warc-type", "record_id": b"warc-record-id", "refers_to": b"warc-refers-to", "target_uri": b"warc-target-uri", "digest": b"warc-payload-digest"}
    for batch in batches:
        rows = []
        for raw in batch.column("raw").to_pylist():
            head, _, rest = raw.partition(END.encode())
            fields = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
            block = rest[: int(fields.get(b"content-length", b"0"))]
            http, payload = b"", block
            if fields.get(b"content-type", b"").startswith(b"application/http"):
                http, _, payload = block.partition(END.encode())
            rows.append({k: fields[v].decode("utf-8", "replace") if v in fields else None for k, v in names.items()} | {"http": http.decode("latin-1"), "payload": payload})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*((k, pa.string()) for k in names), ("http", pa.string()), ("payload", pa.binary())]))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's payload from what they hold."""
    path = f"{shared_work_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archive(table(spark, base_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.regexp_extract("http", r"(?i)Content-Length: *(\d+)", 1).cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha1:", "")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), "target_uri")
