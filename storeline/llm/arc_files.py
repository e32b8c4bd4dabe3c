"""Convert legacy ARC archives to WARC records, and write and read WARC files.

An ARC file begins with a version block whose second line names the version and whose third
names the fields of a record's header line: version 1 has five (address, IP address, date, type,
length), version 2 ten. After each header line come as many bytes as it declares, which hold the
server's answer: status line, header lines, an empty line and the payload. The converter reads
all fields by name and makes up what WARC needs and ARC lacks: record ids derived from the
record's own content (a repeated conversion gives the same ids), ISO timestamps, types and SHA-1 digests.

Of records with equal payloads one is written whole, as a response, and the others as revisits
that name it; ``keep_last`` decides which. Digests are compared in Spark, so a payload that a third of
all records share is counted before it is shuffled. WARC files are written with gzip and read as streams.

Defined cases: a payload may be empty, and empty payloads are equal to one another; a null archive has no
records; line breaks in an address are written as %0D and %0A; a length beyond the end of a file, a missing version
block, or a record that does not match its digest is an error that names the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from io import BytesIO
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.byte_files import read_files, write_records
from storeline.session import saved

VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
VERSION_2 = ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
             "Filename", "Archive-length"]
RECORD = ("record_id string, url string, ip string, date string, block binary, payload_start int, "
          "payload_digest string, block_digest string")
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(date: str) -> str:
    """An ARC date of 14 digits (or 12, without seconds) as WARC writes it."""
    return datetime.strptime(date.ljust(14, "0")[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def payload_start(block: bytes) -> int:
    """Where the payload begins in a server's answer; 0 if there are no header lines."""
    if not block.startswith(b"HTTP/"):
        return 0
    ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0]
    return min(ends, default=len(block))


def arc_records(name: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields and the bytes it declares, without the version block."""
    fields, at = VERSION_1, 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r") if end >= 0 else ""
        # The address may hold spaces, the other fields do not.
        values = line.rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"{name}: bad ARC header line or length at byte {at}")
        body = content[end + 1:end + 1 + int(values[-1])]
        if at == 0:
            if not line.startswith("filedesc:"):
                raise ValueError(f"{name}: no ARC version block")
            fields = VERSION_2 if body.startswith(b"2") else VERSION_1
        else:
            yield dict(zip(fields, values, strict=True)), body
        at = end + 1 + int(values[-1])
        while content[at:at + 1] in (b"\n", b"\r"):
            at += 1


def convert(archives: DataFrame) -> DataFrame:
    """The WARC records (columns of ``RECORD``) of ARC files given as path and content."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for files in frames:
            for path, content in zip(files["path"], files["content"], strict=True):
                rows = []
                for number, (head, block) in enumerate(arc_records(path, content or b"")):
                    start = payload_start(block)
                    own = digest(block)
                    # The number tells apart records that are equal in all else.
                    key = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {number} {head['URL']} {head['Archive-date']} {own}")
                    rows.append((f"<urn:uuid:{key}>", head["URL"], head["IP-address"], iso_date(head["Archive-date"]),
                                 block, start, digest(block[start:]), own))
                yield pd.DataFrame(rows, columns=names)
    return archives.select("path", "content").mapInPandas(run, RECORD)


def header(block: Column, start: Column, name: str) -> Column:
    """A header line's value from a server's answer whose payload begins at ``start``, or null."""
    head = F.decode(F.substring(block, F.lit(1), start), "ISO-8859-1")
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def one_line(text: Column) -> Column:
    """``text`` with line breaks written as in web addresses, so that it fits a header line."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_warc(records: DataFrame, path: str, keep_last: Column) -> None:
    """Write compressed WARC files; of equal payloads the record with the largest ``keep_last`` is written whole."""
    records = saved(records.withColumn("rank", keep_last), "archive-records")
    repeated = (records.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
                .filter("n > 1").drop("n"))
    # One record for each repeated digest, even if several have the largest rank.
    kept = records.select("payload_digest", "record_id", "rank").join(repeated, "payload_digest").filter("rank <=> top")
    kept = kept.groupBy("payload_digest").agg(F.max(F.struct("record_id", "rank")).alias("kept"))
    revisits = (records.select("record_id", "payload_digest").join(kept, "payload_digest")
                .filter("record_id <> kept.record_id").select("record_id", F.col("kept.record_id").alias("refers_to")))
    marked = records.join(revisits, "record_id", "left")
    whole = F.col("refers_to").isNull()
    block = F.when(whole, F.col("block")).otherwise(F.substring(F.col("block"), F.lit(1), F.col("payload_start")))
    lines = [("WARC-Type", F.when(whole, "response").otherwise("revisit")), ("WARC-Record-ID", F.col("record_id")),
             ("WARC-Date", F.col("date")), ("WARC-Target-URI", one_line(F.col("url"))), ("WARC-IP-Address", F.col("ip")),
             ("WARC-Refers-To", F.col("refers_to")), ("WARC-Profile", F.when(~whole, SAME_PAYLOAD)),
             ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
             ("WARC-Block-Digest", F.when(whole, F.concat(F.lit("sha1:"), "block_digest"))),
             ("Content-Type", F.lit("application/http; msgtype=response")),
             ("Content-Length", F.octet_length(block).cast("string"))]
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{name}: "), value) for name, value in lines))
    write_records(marked, F.concat(F.concat(head, F.lit(END)).cast("binary"), block), END, path, "gzip")


def warc_records(name: str, file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header lines, with names in lower case, and its block."""
    while first := file.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record at byte {file.tell() - len(first)}")
        head = {}
        while (line := file.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"{name}: the last record's header has no end")
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        if file.read(len(END)) != END.encode():
            raise ValueError(f"{name}: the record before byte {file.tell()} does not end where its length says")
        if head.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
            raise ValueError(f"{name}: the record before byte {file.tell()} does not match its digest")
        yield head, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, url, date, refers_to, payload_digest, block and payload_start of every record in a folder of WARC files."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in frames:
            for name, content in zip(files["path"], files["content"], strict=True):
                rows = [(h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri"), h.get("warc-date"),
                         h.get("warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:"), block, payload_start(block))
                        for h, block in warc_records(name, gzip.GzipFile(fileobj=BytesIO(content)))]
                yield pd.DataFrame(rows, columns=["record_id", "record_type", "url", "date", "refers_to", "payload_digest", "block", "payload_start"])
    return read_files(spark, path).mapInPandas(
        run, "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, block binary, "
             "payload_start int")
