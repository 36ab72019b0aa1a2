"""WARC archives: one gzip member a record, written and read back by Spark jobs.

Archives are committed by Spark's text writer, so a lost task leaves no partial
file and they can live in any store that Spark writes to.  The writer puts a
line separator after each row; here that is a zero byte.  A gzip member ends
with the high byte of its size, which is zero below 16 MiB, so the row leaves it
out and the file is a plain sequence of members.  Larger members keep it and are
followed by a zero byte of padding, which gzip readers skip.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT = 1000  # bytes of payload from which an equal payload is stored once
RECORDS_PER_FILE = 1024  # a reader holds one archive at a time
CHUNK = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, " \
         "payload_digest string, payload binary"


def gzip_record(page: str, url: str | None, payload: bytes, refers_to: str | None = None,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit that stores no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:page:{page}"
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<urn:page:{page}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(archive: bytes) -> Iterator[dict]:
    """Records of an archive in order, one member decompressed at a time.

    A cut member, a record whose length differs from its Content-Length and a
    payload that differs from its SHA-1 digest raise ValueError.  Records of other types,
    such as ``warcinfo``, are returned with their whole block as payload.  Where a record
    states no digest, that of its payload is returned.
    """
    data, at = memoryview(archive), 0
    while True:
        while at < len(data) and data[at] == 0:
            at += 1
        if at == len(data):
            return
        start, member, record = at, zlib.decompressobj(31), bytearray()
        while not member.eof:
            if at == len(data):
                raise ValueError(f"record at byte {start} is cut short")
            part = data[at:at + CHUNK]
            record += member.decompress(part)
            at += len(part) - len(member.unused_data)
        split = record.find(b"\r\n\r\n") + 4
        head = _fields(bytes(record[:split - 4]))
        block = bytes(record[split:split + int(head["content-length"])])
        if split < 4 or len(record) != split + int(head["content-length"]) + 4 or record[-4:] != b"\r\n\r\n":
            raise ValueError(f"record at byte {start} does not have the length it states")
        kind, http, payload = head["warc-type"], {}, block
        if "application/http" in head.get("content-type", ""):
            top, _, payload = block.partition(b"\r\n\r\n")
            http = _fields(top)
        revisit, digest = kind == "revisit", hashlib.sha1(payload).digest()
        stated = head.get("warc-payload-digest", "")
        if stated.startswith("sha1:"):
            stated = base64.b32decode(stated.removeprefix("sha1:"))
            if not revisit and stated != digest:
                raise ValueError(f"payload of the record at byte {start} differs from its digest")
            digest = stated
        elif revisit:
            digest = None
        size = len(payload)
        if revisit:
            size = int(http["content-length"]) if "content-length" in http else None
        name = lambda field: head[field].strip("<>").removeprefix("urn:page:") if field in head else None
        yield {"record_id": name("warc-record-id"), "record_type": kind, "target_uri": head.get("warc-target-uri"),
               "refers_to": name("warc-refers-to"), "payload_bytes": size,
               "payload_digest": digest and digest.hex(), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, path: str, records: int = RECORDS_PER_FILE) -> None:
    """Write one record for each row of (page_id, url, html) to archives under ``path``.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, that with the largest
    page_id is the response and the others revisit it.  A NULL html is an empty
    payload.  Rows that repeat the largest page_id are responses all.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.when(F.octet_length("html") >= LEAST_REVISIT, F.sha1(F.encode("html", "UTF-8"))))
    last = (rows.where("digest IS NOT NULL").groupBy("digest")
            .agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last")).cast("string").alias("refers_to")
    # Short pages have no digest and stay where they are.
    rows = (rows.where("digest IS NOT NULL").join(last, "digest", "left")
            .unionByName(rows.where("digest IS NULL"), allowMissingColumns=True)
            .select(F.col("page_id").cast("string").alias("page"), "url", "html", refers))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (gzip_record(page.as_py() or "", url.as_py(), html.as_py().encode(), refers.as_py())
                    for page, url, html, refers in zip(*batch.columns, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([m[:-1] if m[-1] == 0 else m for m in made], pa.binary())], ["member"])

    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records).text(path))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives under ``path``; without ``payload`` that column stays NULL."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])
        for batch in batches:
            for archive in batch.column(0):
                held = []
                for record in read_records(archive.as_py()):
                    held.append(record if payload else record | {"payload": None})
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)
