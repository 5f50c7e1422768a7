"""WARC archives: write pages as records, cut into segments, and read them back whole.

Every record is a gzip member of its own, so tools can seek to one record.
Archives are written with Spark's text writer, so they land on any file system
Spark can write to.  A payload longer than a segment continues in records that
name the first one as their origin; reading groups them by origin, orders them
by segment number, checks the total length and undoes the chunked transfer
framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.common import write_once
from stormline.session import ship_package, work_dir

END = b"\r\n"
BLANK = b"\r\n\r\n"
GZIP = b"\x1f\x8b"
#: Bytes of a record's block beyond which a payload continues in another record.
SEGMENT = 1 << 14
CHUNK = 1 << 12
DATE = "2000-01-01T00:00:00Z"
_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Names the page and its payload, so records with one name are interchangeable."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing: hexadecimal length, data, and a chunk of length 0 at the end."""
    parts = []
    for start in range(0, len(payload), size):
        piece = payload[start : start + size]
        parts += [b"%x" % len(piece), END, piece, END]
    return b"".join([*parts, b"0", BLANK])


def unchunked(framed: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = framed.index(END, at)
        length = int(framed[at:line].split(b";")[0], 16)
        if not length:
            return b"".join(parts)
        parts.append(framed[line + 2 : line + 2 + length])
        at = line + 4 + length


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.0", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BLANK + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None, segment: int) -> list[bytes]:
    """The records of one page: a revisit of ``response_id``, or a response in one or more segments."""
    name = record_id(page_id, digest)
    common = {"WARC-Record-ID": name, "WARC-Date": DATE, "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if response_id != page_id:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", **common, "WARC-Profile": profile, "WARC-Refers-To": record_id(response_id, digest)}, head)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment:
        return [_record({"WARC-Type": "response", **common}, block)]
    records = [_record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, block[:segment])]
    for number, start in enumerate(range(segment, len(block), segment), 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": DATE, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
        if start + segment >= len(block):
            more["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(more, block[start : start + segment]))
    return records


def gzip_member(record: bytes) -> bytes:
    """The record as gzip data that ends with a zero byte.

    The data end with the record's length, low byte first, so only a record of
    16 MiB or more needs an empty member after it.
    """
    member = gzip.compress(record + BLANK, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def gzip_members(content: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """Decompress one member after the other."""
    at, view = 0, memoryview(content)
    while at < len(view):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(view[at : at + step]))
            at += min(step, len(view) - at) - len(member.unused_data)
        yield b"".join(parts)


def _digests(batches):
    for batch in batches:
        payloads = [(html or "").encode("utf-8", "replace") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(payloads, pa.binary()), pa.array(map(payload_digest, payloads), pa.string())],
            names=["page_id", "url", "payload", "digest"],
        )


def _records(batches, segment: int):
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            rows = whole.slice(start, 200).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([gzip_member(r)[:-1] for row in rows for r in page_records(**row, segment=segment)], pa.binary())], names=["record"]
            )


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment: int = SEGMENT, records_per_file: int = 2000) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` as WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest identifier is written whole and the others refer to it.
    A null html is an empty payload.  Rows that repeat that identifier are all
    written whole.
    """
    ship_package(pages.sparkSession)
    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    found = pages.select(*columns).mapInArrow(_digests, "page_id long, url string, payload binary, digest string")
    keys = write_once(found.select("digest", "page_id", F.octet_length("payload").alias("bytes")), "payload-digests")
    shared = (
        keys.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    named = found.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", F.coalesce("response_id", "page_id").alias("response_id"))
    records = named.mapInArrow(partial(_records, segment=segment), "record binary")
    # Bytes pass through the text writer unchanged, and its separator gives back each member's last byte.
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of uncompressed archive data."""
    at = 0
    while at < len(archive):
        end = archive.index(BLANK, at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, length = end + 4, int(headers["content-length"])
        yield headers, archive[start : start + length]
        at = start + length + 4


_FIELDS = {
    "type": "warc-type",
    "id": "warc-record-id",
    "url": "warc-target-uri",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin": "warc-segment-origin-id",
}


def _parse(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            content = batch["content"][i].as_py()
            members = gzip_members(content) if content[:2] == GZIP else [content]
            records = (record for member in members for record in parse_records(member))
            while part := list(islice(records, 200)):
                columns = [pa.array([h.get(name) for h, _ in part], pa.string()) for name in _FIELDS.values()]
                for name in ("warc-segment-number", "warc-segment-total-length"):
                    columns.append(pa.array([int(h[name]) if name in h else None for h, _ in part], pa.int64()))
                columns.append(pa.array([block for _, block in part], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=[*_FIELDS, "segment", "total", "block"])


def _decode(batches):
    for batch in batches:
        rows = batch.to_pylist()
        payloads, sizes = [], []
        for row in rows:
            block = b"".join(part["block"] for part in row["parts"])
            if row["total"] is not None and row["total"] != len(block) or row["segment"] is not None and row["total"] is None:
                raise ValueError(f"record {row['id']} is incomplete: {len(block)} of {row['total']} bytes")
            head, _, body = block.partition(BLANK)
            if row["type"] == "revisit":
                payloads.append(None)
                sizes.append(int(_LENGTH.search(head)[1]))
                continue
            payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            if f"sha1:{payload_digest(payload)}" != row["digest"]:
                raise ValueError(f"record {row['id']} doesn't match its digest")
            payloads.append(payload)
            sizes.append(len(payload))
        columns = [batch[c] for c in ("type", "id", "url", "digest", "refers_to")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
            names=["type", "id", "url", "digest", "refers_to", "payload_bytes", "payload"],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all archives under ``path``, with segments joined and framing removed.

    Each file is read as one value, so archives should stay well below the 2 GB
    that Spark allows for one; its records are decompressed one by one.  A
    payload must fit into a task's memory.  A
    record whose segments are missing, or whose payload doesn't match its
    digest, raises an error.
    """
    ship_package(spark)
    schema = ", ".join(f"{name} string" for name in _FIELDS) + ", segment long, total long, block binary"
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, schema)
    headers = ["type", "id", "url", "digest", "refers_to"]
    whole = records.where("segment is null").select(*headers, "segment", "total", F.array(F.struct("segment", "block")).alias("parts"))
    # Only segmented records move.  Rows that repeat a page repeat its segments, which are interchangeable.
    cut = records.where("segment is not null").withColumn("origin", F.coalesce("origin", "id"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in headers]
    parts = cut.groupBy("origin", "segment").agg(*first, F.max("total").alias("total"), F.first("block").alias("block"), F.count("*").alias("n"))
    joined = parts.groupBy("origin").agg(
        *(F.max(name).alias(name) for name in headers),
        F.max("segment").alias("segment"),
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max(F.when(F.col("segment") == 1, F.col("n"))).alias("n"),
    )
    repeated = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    return whole.union(repeated.select(whole.columns)).mapInArrow(
        _decode, "type string, id string, url string, digest string, refers_to string, payload_bytes long, payload binary"
    )


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and list the records."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path)

    def page(column: str):
        number = F.regexp_extract(column, "^<urn:page:(-?[0-9]*):", 1)
        return F.when(number != "", number.cast("long"))

    return read_archives(spark, path).select(
        page("id").alias("page_id"),
        "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
