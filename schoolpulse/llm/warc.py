"""WARC archives: one gzip member per record, written and read through Spark's own file access.

Archives are written as text files whose rows end in a zero byte. A gzip
member ends in the high byte of its length, which is zero below 16 MB, so the
row ending completes the member; an empty member follows a larger one. The
files are plain concatenated WARC records that any WARC tool reads.

Reading splits large files: every task scans its own byte range for the magic
bytes of gzip, checks each candidate by inflating it up to the record header,
and owns the records that begin in its range. Magic bytes that occur by chance
inside a member only divide it, and the pieces are joined again, across ranges
too.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.groups import join_groups

MAGIC = b"\x1f\x8b\x08"
END = "\x00"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, uri string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to string, payload binary")
_FIELDS = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                     ("payload", pa.binary())])
_EMPTY = zlib.compressobj(9, zlib.DEFLATED, 31).flush()


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add `digest` (hexadecimal SHA-1) and `refers_to` to rows of (id long, uri, payload binary).

    Of the rows with an equal payload of at least `min_bytes` bytes, that with
    the largest id is stored in full; `refers_to` of the others is its id.
    """
    pages = pages.withColumn("digest", F.sha1("payload"))
    keys = pages.where(F.octet_length("payload") >= min_bytes).select("id", "digest")
    last = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = join_groups(keys, last, "digest", pages.count()).where("id < refers_to").drop("n").distinct()
    return pages.join(again, ["id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write rows of (id, uri, payload, digest, refers_to) as WARC files in a new `folder`.

    A null uri leaves the target header out, and a null payload is an empty
    one. `date` is the capture time, e.g. 2025-01-31T00:00:00Z.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_member(r, date) for r in rows], pa.binary())], ["member"])

    (pages.select("id", "uri", "payload", "digest", "refers_to")
     .mapInArrow(members, "member binary")
     .select(F.col("member").cast("string"))
     .write.option("lineSep", END).text(folder))


def _member(row: dict, date: str) -> bytes:
    """The gzip member of one record without its closing zero byte."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(row['id'])}",
            f"WARC-Date: {date}"]
    if row["uri"] is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["uri"]))
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        head += [f"WARC-Refers-To: {_urn(row['refers_to'])}", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    member = packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return member[:-1] if member[-1] == 0 else member + _EMPTY[:-1]


def _urn(record: int | None) -> str:
    return f"<urn:x-page:{'' if record is None else record}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip-compressed WARC files at `path`, with the columns of RECORD.

    `payload_bytes` and `payload_digest` come from the stored headers, so they
    describe the full payload of revisit records too, whose own `payload` is
    empty. Bytes between members that are no WARC record are skipped.
    """
    pieces = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                      F.col("value").cast("binary").alias("piece")))
    found = pieces.mapInArrow(_records, f"{RECORD}, file string, start long, place int, rest binary")
    whole = found.where("file is null")
    torn = found.where("file is not null").select("file", "start", "place", "rest")
    joined = torn.groupBy("file").applyInArrow(_join_torn, RECORD)
    return whole.select(*_FIELDS.names).unionByName(joined)


class Members:
    """Finds gzip members with WARC records in consecutive pieces, each of which begins with the magic bytes."""

    def __init__(self) -> None:
        self.lead: list[bytes] = []
        """Pieces before the first record: the end of a member that began earlier."""
        self.open: list[bytes] = []
        """Pieces of a member that has not ended yet."""
        self.seen = False

    def add(self, piece: bytes) -> list[dict]:
        """Records that this piece completes."""
        waiting, out = [piece], []
        while waiting:
            self.open.append(waiting.pop(0))
            text = self._inflate() if len(self.open) > 1 or _may_be_record(piece) else None
            if text is None:  # the first piece begins no member, but a later one may
                first, *waiting = self.open + waiting
                self.open = []
                if not self.seen:
                    self.lead.append(first)
            elif text:
                self.open, self.seen = [], True
                out.append(_parse(text))
            if waiting:
                piece = waiting[0]
        return out

    def _inflate(self) -> bytes | None:
        """The record in the open pieces, nothing if it goes on, None if they hold none."""
        packer = zlib.decompressobj(31)
        try:
            text = packer.decompress(b"".join(self.open))
        except zlib.error:
            return None
        if not packer.eof:
            return b"" if b"WARC/".startswith(text[:5]) else None
        return text if text.startswith(b"WARC/") else None


def _may_be_record(data: bytes) -> bool:
    """Whether a gzip member with a WARC record can begin here; a few inflated bytes decide."""
    try:
        return b"WARC/".startswith(zlib.decompressobj(31).decompress(data, 5))
    except zlib.error:
        return False


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each byte range; pieces of members that its ends cut come as rows of file, start, place and rest."""
    here, members, out = None, Members(), []

    def torn() -> list[dict]:
        return [{"file": here[0], "start": here[1], "place": n, "rest": x} for n, x in enumerate(members.lead + members.open)]

    for batch in batches:
        for file, start, piece in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
            if (file, start) != here:
                out += torn()
                here, members = (file, start), Members()
                if start == 0:
                    continue  # what stands before the first magic bytes of a file
            out += members.add(MAGIC + piece)
            if len(out) >= 256:
                yield _batch(out)
                out = []
    yield _batch(out + torn())


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    return {"record_id": fields.get("warc-record-id"), "uri": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"), "payload_bytes": int(length[1]) if length else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to"), "payload": payload}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([*_FIELDS, ("file", pa.string()), ("start", pa.int64()), ("place", pa.int32()), ("rest", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, schema)


def _join_torn(torn: pa.Table) -> pa.Table:
    """Records whose member runs over the end of a byte range, from the pieces that one file left."""
    members, out = Members(), []
    for row in sorted(torn.to_pylist(), key=lambda r: (r["start"], r["place"])):
        out += members.add(row["rest"])
    return pa.Table.from_pylist(out, _FIELDS)
