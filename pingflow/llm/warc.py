"""Web captures as WARC 1.1 archives: written, read back and assembled into one row each.

A capture is three records.  The response (or, for a payload that another capture already
holds, a revisit) has an id; the request and the metadata name it as concurrent to theirs.
Archives are uncompressed ``.txt`` part files of whole records, each file small enough for
one task to read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingflow.llm.staging import sized, staged
from pingflow.session import new_run_dir

RECORD_END = "\r\n\r\n"
#: Captures in a file at most, and the bytes after which no further capture is added.
FILE_CAPTURES, FILE_BYTES = 1000, 1 << 26


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of a record up to its end mark; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"),
        *(F.coalesce(x, F.lit("")) for x in lines),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )


def first_captures(spark: SparkSession, pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(payload_digest, holder): for payloads of several pages, the largest page_id."""
    same = pages.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    return staged(spark, same.where("n > 1").drop("n"), "repeated-payloads")


def _file_number(size: Column, file_bytes: int) -> Column:
    """Numbers a task's rows so that those of one number have ``file_bytes`` and one row at most."""

    def numbered(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for part in sizes:
            sums = total + np.cumsum(part.to_numpy(zero_copy_only=False))
            total = int(sums[-1]) if len(sums) else total
            yield pa.array(sums // file_bytes, pa.int64())

    return F.arrow_udf(numbered, "long").asNondeterministic()(size)


def write_archives(spark: SparkSession, pages: DataFrame, path: str, least_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> None:
    """Three records for each row of ``pages`` (page_id, url, html) under the new folder ``path``.

    Null html is an empty payload; a null url has no target header, and a null page_id is left out
    of the record's name.  Of equal payloads of at
    least ``least_bytes`` bytes, the capture with the largest page_id holds the payload and
    the others refer to it.  A file ends after ``file_bytes`` bytes, so large pages share it with few others.
    """
    held = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("payload")).withColumn("payload_digest", F.sha1(F.col("payload").cast("binary")))
    repeated = first_captures(spark, held, least_bytes)
    marked = held.join(sized(repeated), "payload_digest", "left").withColumn(
        "refers_to", F.when((F.col("holder") != F.col("page_id")) & (F.octet_length("payload") >= least_bytes), F.col("holder"))
    )
    name = lambda part, page: F.concat(F.lit(f"urn:capture:{part}:"), page.cast("string"))
    page, target = F.coalesce(F.col("page_id").cast("string"), F.lit("")), ("WARC-Target-URI", F.col("url"))
    main, link = name("response", page), ("WARC-Concurrent-To", F.concat(F.lit("<"), name("response", page), F.lit(">")))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"))
    http = lambda n: F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), n.cast("string"), F.lit("\r\n\r\n"))
    size = F.octet_length("payload")
    response = F.when(F.col("refers_to").isNull(), _record("response", main, [target, digest], F.concat(http(size), "payload"))).otherwise(
        _record("revisit", main, [target, digest, ("WARC-Refers-To", F.concat(F.lit("<"), name("response", F.col("refers_to")), F.lit(">")))], http(size))
    )
    path_of = F.coalesce(F.regexp_extract("url", r"^[^:/?#]*://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record("request", name("request", page), [target, link], F.concat(F.lit("GET "), path_of, F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record("metadata", name("metadata", page), [target, link], F.concat(F.lit("payload-bytes: "), size.cast("string"), F.lit("\r\n")))
    stored = F.when(F.col("refers_to").isNull(), size).otherwise(0) + 4 * F.coalesce(F.octet_length("url"), F.lit(0)) + 1024
    numbered = marked.withColumn("file", _file_number(stored.cast("long"), file_bytes))
    text = numbered.select("file", F.explode(F.array(request, response, metadata)).alias("value"))
    text.write.partitionBy("file").option("lineSep", RECORD_END).option("maxRecordsPerFile", 3 * FILE_CAPTURES).text(path)


RECORDS = "kind string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, note string"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in records(memoryview(content.as_buffer()))], pa.schema(list(zip(names, [pa.string()] * 6 + [pa.int64(), pa.string()]))))


def records(content: memoryview) -> Iterator[tuple]:
    """The records of an archive; lengths, not end marks, bound them, so payloads may hold any
    text.  A stored payload's digest is computed, and must equal the record's header.  An archive
    that was cut off within a record is an error."""
    at = 0
    while at < len(content):
        head_end = at
        step = 1 << 12
        while (found := bytes(content[at : at + step]).find(b"\r\n\r\n")) < 0:
            if at + step >= len(content):
                raise ValueError(f"the archive ends within the header of a record at byte {at}")
            step *= 4
        head_end = at + found
        headers = dict(x.split(": ", 1) for x in str(content[at:head_end], "utf-8", "replace").split("\r\n")[1:])
        begin = head_end + 4
        end = begin + int(headers["Content-Length"])
        if end > len(content):
            raise ValueError(f"the archive ends within the record at byte {at}")
        block, kind = content[begin:end], headers["WARC-Type"]
        digest, size, note = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, None, None
        if kind == "response":
            payload = block[bytes(block[: 1 << 12]).find(b"\r\n\r\n") + 4 :]
            size = len(payload)
            if hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
        elif kind in ("request", "metadata"):
            note = str(block, "utf-8", "replace")
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        yield kind, bare("WARC-Record-ID"), bare("WARC-Concurrent-To"), bare("WARC-Refers-To"), headers.get("WARC-Target-URI"), digest, size, note
        at = end + len(RECORD_END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row per record below ``path``, without the payloads themselves."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORDS)


def captures(spark: SparkSession, archive: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit, with ``request`` and ``metadata`` nested.

    Requests and metadata join through the id they are concurrent to.  A revisit takes its
    payload's size from the record it refers to.  Captures that lack a request or metadata
    have null there; strays that are concurrent to no capture are left out.
    """
    archive = staged(spark, archive, "records")
    main = archive.where("kind IN ('response', 'revisit')")
    note = lambda kind: F.first(F.when(F.col("kind") == kind, F.struct("record_id", "note")), ignorenulls=True).alias(kind)
    beside = archive.where("concurrent_to IS NOT NULL").groupBy(F.col("concurrent_to").alias("capture_id")).agg(note("request"), note("metadata"))
    referred = staged(spark, archive.where("kind = 'revisit'").select(F.col("refers_to").alias("held_id")).distinct(), "referred")
    sizes = main.join(sized(referred), F.col("record_id") == F.col("held_id")).select("held_id", F.col("payload_bytes").alias("held_bytes")).dropDuplicates(["held_id"])
    sizes = staged(spark, sizes, "held-payloads")
    return main.join(beside, F.col("record_id") == F.col("capture_id"), "left").join(sized(sizes), F.col("refers_to") == F.col("held_id"), "left").select(
        "record_id", F.col("kind").alias("record_type"), "target_uri", "refers_to",
        F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"), "payload_digest", "request", "metadata",
    )


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` written as archives below the shared folder and read back as captures."""
    path = new_run_dir(spark, "archives")
    write_archives(spark, pages, path)
    return captures(spark, read_records(spark, path))
