"""Web archives (WARC) with one gzip member per record.

Spark's text writer produces archives as one gzip stream per file, and so do
some crawlers.  Such a file can only be read from its start.  ``normalise``
inflates each stream once, compresses every record as a member of its own, and
writes an index with the offset and length of each member, so that any record
can be fetched alone.

Files are read and written through Spark's readers and writers, on whatever file
system holds them.  The text writer ends every row with a separator byte.  Rows
are therefore cut from the compressed stream where it holds a zero byte anyway,
and the separator is that byte; a member ends with one unless its record is
larger than 16 MB.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.keys import stage
from cadenza.session import work_dir
from cadenza.sources.tables import read_input

END = b"\r\n\r\n"
HEADER = re.compile(rb"^([A-Za-z-]+): *(.*?)\r?$", re.MULTILINE)
# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
INDEX = ("archive int, record_no long, offset long, length long, record_id string, record_type string, "
         "target_uri string, payload_digest string")


def with_copies(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, refers_to): ``refers_to`` is the largest page with the same payload,
    for payloads of at least ``MIN_SHARED_BYTES``; NULL for that page itself and for smaller payloads."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Written first, so that Spark knows its size when it plans the join.
    joined = rows.join(stage(shared, "shared-payloads"), "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    return joined.select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_streams(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``with_copies``, each file as one gzip stream.

    A row with ``refers_to`` becomes a revisit record, which has the HTTP
    headers but not the payload.
    """
    line = F.lit("\r\n")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), line, line)
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    refers = F.coalesce(F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">\r\n")),
                        F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", " "), F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        line, refers, F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), line, line, block)
    pages.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", END.decode()).text(path)


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, whole record) of each record in rows (file, value) cut at ``END``."""
    file, buffer, need = None, bytearray(), 0
    for frame in frames:
        for name, value in zip(frame["file"], frame["value"]):
            if name != file:
                file, buffer, need = name, bytearray(), 0
            buffer += value
            buffer += END
            while len(buffer) >= max(need, 1):
                if not need:
                    head = buffer.find(END)
                    if head < 0:
                        break
                    length = re.search(rb"(?im)^content-length: *(\d+)", buffer[:head])
                    if not length:
                        # Only line ends after the last record.
                        buffer.clear()
                        break
                    need = head + len(END) + int(length[1]) + len(END)
                    continue
                record = bytes(buffer[:need])
                del buffer[:need]
                need = 0
                head = record[:record.find(END)]
                yield {k.decode().lower(): v.decode("utf-8", "replace") for k, v in HEADER.findall(head)}, record


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The inflated text of gzip archives under ``path`` in order, cut at ``END``.

    A gzip file is never split, so one task sees it from start to end, row by row.
    """
    rows = spark.read.option("lineSep", END.decode()).text(path)
    return rows.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))


def _members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    names = ["bytes", *[field.split()[0] for field in INDEX.split(", ")]]
    archive, offset, rest, rows, held = TaskContext.get().partitionId(), 0, b"", [], 0
    for number, (headers, record) in enumerate(_records(frames)):
        packer = zlib.compressobj(wbits=31)
        member = packer.compress(record) + packer.flush()
        piece, _, rest = (rest + member).rpartition(b"\0")
        rows.append((piece, archive, number, offset, len(member), headers.get("warc-record-id"),
                     headers.get("warc-type"), headers.get("warc-target-uri"), headers.get("warc-payload-digest")))
        offset += len(member)
        held += len(member)
        if held > 4_000_000:
            yield pd.DataFrame(rows, columns=names)
            rows, held = [], 0
    if rest:
        # An empty member ends with a zero byte.
        rows.append(((rest + gzip.compress(b"", mtime=0))[:-1], archive, *[None] * 7))
    if rows:
        yield pd.DataFrame(rows, columns=names).astype({"record_no": "Int64", "offset": "Int64", "length": "Int64"})


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives under ``source`` with one member per record, and return their index.

    Writes ``target``/archives/archive-NNNNN.warc.gz and the index as
    ``target``/index.  The compressed members are kept on the executors' disks
    between the two writes; what a lost executor held is made again.
    """
    members = _chunks(spark, source).mapInPandas(_members, f"bytes binary, {INDEX}").persist(StorageLevel.DISK_ONLY)
    archives = f"{target}/archives"
    members.select(F.col("bytes").cast("string").alias("value")).write.option("lineSep", "\0").text(archives)
    members.where("record_no IS NOT NULL").drop("bytes").withColumn(
        "archive", F.format_string("archive-%05d.warc.gz", "archive")).write.parquet(f"{target}/index")
    members.unpersist()
    # Only now do the files get the name by which readers know that they are compressed.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(archives)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        part = re.match(r"part-(\d+)-", status.getPath().getName())
        if part:
            files.rename(status.getPath(), folder.suffix(f"/archive-{part[1]}.warc.gz"))
    return spark.read.parquet(f"{target}/index")


def _payloads(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    columns = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    held = 0
    for headers, record in _records(frames):
        block = record[record.find(END) + len(END):-len(END)]
        head, _, payload = block.partition(END)
        kind = headers.get("warc-type")
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if kind == "revisit":
            size = int(re.search(rb"(?im)^content-length: *(\d+)", head)[1])
            digest, payload = headers.get("warc-payload-digest", "").removeprefix("sha1:"), None
        rows.append((headers.get("warc-record-id"), kind, headers.get("warc-refers-to"), size, digest, payload))
        held += len(record)
        if held > 8_000_000:
            yield pd.DataFrame(rows, columns=columns)
            rows, held = [], 0
    yield pd.DataFrame(rows, columns=columns)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest, payload) of HTTP records under ``path``.

    Reads gzip archives of either kind.  Size and digest are computed from the
    payload; a revisit record has no payload and states those of the full one.
    """
    return _chunks(spark, path).mapInPandas(_payloads, (
        "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
        "payload binary"))


def archive_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to archives, give each record a member of its own, and read the archives back."""
    folder = work_dir(spark, "warc")
    write_streams(with_copies(read_input(spark, input_dir, "pages")), f"{folder}/streams")
    normalise(spark, f"{folder}/streams", folder)
    return read_archives(spark, f"{folder}/archives").select(
        F.expr("try_cast(regexp_extract(record_id, 'urn:page:(-?[0-9]+)', 1) AS bigint)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, 'urn:page:(-?[0-9]+)', 1) AS bigint)").alias("refers_to"))
