"""Legacy ARC archives as WARC archives, and reading these back."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.stage import maybe_in, stored

END = "\r\n\r\n"               # closes every WARC record
FILE_BYTES = 256 << 20         # a file is read as one value, so this bounds a task's memory
ARC_FIELDS = {                 # header fields of a record, by ARC version
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD = ("record_id string, url string, ip string, date string, http_headers binary, payload binary, "
          "payload_bytes long, payload_digest string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_date(date: str) -> str:
    """An ARC date (up to 14 digits, yyyyMMddHHmmss) as a WARC date; missing parts are the earliest."""
    digits = re.sub(r"\D", "", date or "")[:14]
    full = digits + "00000101000000"[len(digits):] if len(digits) >= 4 else "19700101000000"
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def parse_arc(content: bytes):
    """The records of an ARC file as (fields, block), without its version block.

    The version block's first line names the version, which fixes the fields of all header lines. They
    are split from the right, since only a URL may hold blanks; the declared length ends the block.
    """
    at, version = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if not line:
            at += 1 if end == at else 2
            continue
        if end < 0:
            raise ValueError("ARC header line without a block")
        fields = line.rsplit(" ", len(ARC_FIELDS[version or 1]) - 1)
        length = int(fields[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"ARC record is shorter than declared: {line[:200]}")
        if version is None:
            version = int(block.split(b" ", 1)[0])
        else:
            yield dict(zip(ARC_FIELDS[version], fields)), block
        at = end + 1 + length


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows with their bytes in ``content`` (as ``binaryFile`` reads them).

    Record ids are made from url, date and payload digest, so a rerun gives the same ones. A block
    without HTTP headers is all payload. Null and empty files have no records; a damaged file fails.
    """
    def run(batches):
        for b in batches:
            for content in b["content"]:
                out = []
                for r, block in parse_arc(bytes(content or b"")):
                    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    digest = sha1_base32(payload)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{r['url']} {r['date']} {digest} {hashlib.sha1(head).hexdigest()}")
                    out.append((f"<urn:uuid:{name}>", r["url"], r["ip"], warc_date(r["date"]), head, payload, len(payload), digest))
                yield pd.DataFrame(out, columns=[f.split()[0] for f in RECORD.split(", ")])
    return archives.select("content").mapInPandas(run, RECORD)


def write_warc(records: DataFrame, folder: str, order_by: str, least_bytes: int = 0) -> None:
    """Write the records of ``arc_records`` as WARC/1.1 files.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the greatest
    ``order_by`` (a column of ``records``) is a response; the others are revisits that refer to it and
    keep only their HTTP headers. Spark's text writer ends each record with two line breaks, which makes its part
    files plain WARC files. A file holds so many records that even the largest ones would fit ``FILE_BYTES``.

    Ids and digests are grouped first. Records whose digest occurs once are written from where they are read;
    only those of repeated digests go through a join. Without records, nothing but empty files is written.
    """
    named = F.struct(F.col(order_by), "record_id")
    digests = stored(records.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.max(named).alias("o"), F.count("*").alias("n"), F.max(F.col("payload_bytes") + F.length("http_headers")).alias("bytes")), "digests")
    repeated = digests.where((F.col("n") > 1) & (F.col("bytes") >= least_bytes)).select("digest", F.col("o.record_id").alias("original"))
    per_file = max(FILE_BYTES // (2000 + (digests.agg(F.max("bytes")).first()[0] or 0)), 1)
    joined = maybe_in(F.xxhash64("payload_digest"), repeated.select(F.xxhash64("digest")))
    r = records.where(~joined).withColumn("original", F.lit(None).cast("string")).unionByName(records.where(joined).join(
        repeated, (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= least_bytes), "left").drop("digest"))
    again = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    text = lambda c: F.col(c).cast("string")
    head = F.when(F.length("http_headers") > 0, F.concat(text("http_headers"), F.lit(END))).otherwise("")
    block = F.concat(head, F.when(again, "").otherwise(text("payload")))
    kind = F.when(F.length("http_headers") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")
    lines = [("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", F.col("record_id")),
             ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("url")), ("WARC-IP-Address", F.col("ip")),
             ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
             ("WARC-Refers-To", F.when(again, F.col("original"))),
             ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             ("Content-Type", kind), ("Content-Length", F.octet_length(block).cast("string"))]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in lines])
    r.select(F.concat(header, F.lit(END), block)).write.option("lineSep", END).option(
        "maxRecordsPerFile", per_file).text(folder)


def parse_warc(content: bytes):
    """The records of a WARC file as (header fields in lower case, block)."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + length]
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files in a folder: record_id, record_type, refers_to_id, url, http_headers,
    payload (empty for revisits), payload_digest."""
    def run(batches):
        for b in batches:
            for content in b["content"]:
                out = []
                for f, block in parse_warc(bytes(content)):
                    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    out.append((f["warc-record-id"], f["warc-type"], f.get("warc-refers-to"), f.get("warc-target-uri"), head, payload,
                                f["warc-payload-digest"].removeprefix("sha1:")))
                yield pd.DataFrame(out, columns=["record_id", "record_type", "refers_to_id", "url", "http_headers", "payload", "payload_digest"])
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(
        run, "record_id string, record_type string, refers_to_id string, url string, http_headers binary, payload binary, payload_digest string")
