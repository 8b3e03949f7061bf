"""Web archives (WARC 1.1) written and read by Spark.

Large records are split into segments, so every record is small enough to be
one row. Reading groups continuation records by the record they continue,
orders them by segment number, verifies the total length, and decodes the
chunked transfer framing of the HTTP message inside.

Archives are plain files of whole records. They are read by splitting at the
line that opens each record, so one file can be of any size and is read by many
tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import read_table, run_dir

OPENING = "WARC/1.1\r\n"
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORD = "record_id string, origin_id string, segment int, total_length long, record_type string, target_uri string, refers_to string, payload_digest string, block binary"


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing.

    A chunk also ends inside any text that looks like the opening of a record,
    so that the framed bytes never hold one.
    """
    parts = []
    for piece in re.split(rb"(?<=WARC)(?=/1\.1\r\n)", payload):
        for at in range(0, len(piece), CHUNK_BYTES):
            chunk = piece[at : at + CHUNK_BYTES]
            parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; null if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        at, length = end + 2, int(size, 16)
        if not length:
            return b"".join(parts)
        if body[at + length : at + length + 2] != b"\r\n":
            return None
        parts.append(body[at : at + length])
        at += length + 2
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    return OPENING.encode() + lines.encode() + b"\r\n" + block


def write_archive(responses: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``responses (record_id, target_uri, payload, refers_to)`` as archive files in the new folder ``path``.

    A row with ``refers_to`` becomes a revisit record: it names the record
    that holds the same payload, and keeps the payload's digest and length
    only. Others become response records. A null payload is empty; white space
    and control characters in a URI are escaped, and a null URI is left out.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(record_id: str, uri: str | None, payload: bytes | None, refers_to: str | None) -> Iterator[bytes]:
        payload = payload or b""
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{'Transfer-Encoding: chunked' if refers_to is None else f'Content-Length: {len(payload)}'}\r\n\r\n"
        block = head.encode() + (chunked(payload) if refers_to is None else b"")
        fields = {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if refers_to is not None:
            fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        if len(block) <= segment_bytes:
            yield _record(fields, block)
            return
        yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
        for n, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
            last = at + segment_bytes >= len(block)
            yield _record(
                {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"<{record_id}:{n}>",
                    "WARC-Date": date,
                    "WARC-Segment-Origin-ID": f"<{record_id}>",
                    "WARC-Segment-Number": n,
                    "WARC-Segment-Total-Length": len(block) if last else None,
                },
                block[at : at + segment_bytes],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in records(*row)], pa.binary())], ["record"])

    rows = responses.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to")
    rows.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raw records as rows of ``RECORD``; the block is null if it is shorter than its stated length."""
    bare = lambda x: x and x.strip("<>")
    schema = pa.schema([(n, t) for n, t in zip([c.split()[0] for c in RECORD.split(", ")], [pa.string()] * 2 + [pa.int32(), pa.int64()] + [pa.string()] * 4 + [pa.binary()])])
    for batch in batches:
        rows = []
        for raw in batch.column(0).to_pylist():
            head, _, rest = raw.removeprefix(OPENING.encode()).partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
            length, record_id = int(fields.get("content-length", 0)), bare(fields.get("warc-record-id"))
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            rows.append(
                (
                    record_id,
                    bare(fields.get("warc-segment-origin-id")) or record_id,
                    number and int(number),
                    total and int(total),
                    fields.get("warc-type"),
                    fields.get("warc-target-uri"),
                    bare(fields.get("warc-refers-to")),
                    (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                    rest[:length] if len(rest) >= length else None,
                )
            )
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """HTTP blocks decoded to payloads; ``payload_bytes`` of a revisit is the length that its HTTP header states."""
    for batch in batches:
        payloads, lengths, digests = [], [], []
        for kind, block in zip(batch.column("record_type").to_pylist(), batch.column("block").to_pylist()):
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
            payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
            payload = None if block is None or kind == "revisit" else payload
            payloads.append(payload)
            lengths.append(int(stated[1]) if kind == "revisit" and stated else None if payload is None else len(payload))
            digests.append(None if payload is None else digest(payload))
        columns = [pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64()), pa.array(digests, pa.string())]
        kept = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, "payload", "payload_bytes", "actual_digest"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in ``path``, whole again.

    Returns ``(record_id, record_type, target_uri, refers_to, payload_digest,
    payload, payload_bytes, intact)``. A record is not ``intact``, and has no
    payload, if a segment is missing, its length or framing is wrong, or the
    payload doesn't match the stated digest. Revisits have no payload of their
    own; they are intact if they state its digest and length.
    """
    raw = spark.read.option("lineSep", "\n" + OPENING).text(path)
    raw = raw.select(F.col("value").cast("binary").alias("value"), F.contains(F.substring_index("value", "\r\n\r\n", 1), F.lit("WARC-Segment-Number")).alias("part"))
    whole = raw.where("not part").select("value").mapInArrow(_parsed, RECORD)
    parts = raw.where("part").select("value").mapInArrow(_parsed, RECORD)
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = (
        parts.groupBy(F.col("origin_id").alias("record_id"))
        .agg(
            *(first(c) for c in ("record_type", "target_uri", "refers_to", "payload_digest")),
            F.max("total_length").alias("total"),
            F.sort_array(F.collect_list(F.struct("segment", F.col("block").cast("string").alias("block")))).alias("segments"),
        )
        .withColumn("block", F.array_join("segments.block", "").cast("binary"))
        .withColumn("block", F.when((F.octet_length("block") == F.col("total")) & (F.element_at("segments.segment", -1) == F.size("segments")), F.col("block")))
    )
    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "block"]
    decoded = whole.select(columns).union(joined.select(columns)).mapInArrow(
        _payloads, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary, payload_bytes long, actual_digest string"
    )
    matches = F.coalesce(F.col("actual_digest") == F.coalesce("payload_digest", "actual_digest"), F.lit(False))
    revisit = (F.col("record_type") == "revisit") & F.col("payload_digest").isNotNull() & F.col("payload_bytes").isNotNull()
    return decoded.select(
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        F.coalesce("payload_digest", "actual_digest").alias("payload_digest"),
        F.when(matches, F.col("payload")).alias("payload"),
        "payload_bytes",
        (matches | F.coalesce(revisit, F.lit(False))).alias("intact"),
    )


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages (page_id, url, html)`` as an archive in which equal payloads are kept once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id is the response and the others revisit it. Rows that
    repeat an id with an equal payload are all responses.

    Records are named ``urn:page:<page_id>``. Where several rows have the id, a
    number of its own follows for each: ``urn:page:<page_id>:<number>``. A null
    id is written as ``none``; such rows are all responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = stored(pages.groupBy(F.col("page_id").alias("_id")).count().where("count > 1").select("_id"), "shared-ids")
    has_shared_id = F.col("page_id").eqNullSafe(F.col("_id"))
    # Only rows with a shared id are written to be numbered.
    several = stored(pages.join(shared, has_shared_id, "left_semi").withColumn("number", F.monotonically_increasing_id()), "pages-of-shared-ids")
    pages = pages.join(shared, has_shared_id, "left_anti").withColumn("number", F.lit(None).cast("long")).union(several)

    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    repeated = repeated.where("first < last").drop("last")
    numbers = several.groupBy("digest", F.col("page_id").alias("first")).agg(F.min("number").alias("first_number"))
    repeated = stored(repeated.join(numbers, ["digest", "first"], "left"), "repeated-payloads")
    name = lambda page, number: F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.col(number).cast("string"))
    responses = pages.join(repeated, "digest", "left").select(
        name("page_id", "number").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("html").alias("payload"),
        F.when(F.col("first") < F.col("page_id"), name("first", "first_number")).alias("refers_to"),
    )
    write_archive(responses, path, segment_bytes)


def page_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every page written to a web archive (``path``, or a new shared folder), as read back from it."""
    path = path or run_dir(spark, "archive")
    archive_pages(read_table(spark, folder, "pages"), path)
    page = lambda c: F.split_part(c, F.lit(":"), F.lit(3)).try_cast("long")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "intact"
    )
