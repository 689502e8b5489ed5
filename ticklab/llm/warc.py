"""Web archives (WARC): writing captures, and assembling them again from their records.

A capture is a request, a response and a metadata record. The request and the metadata name
the response they belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

import datetime
import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm.tables import in_small_batches, written
from ticklab.session import run_dir

#: Shorter payloads are always stored in full; a reference to another record would be no smaller.
REVISIT_BYTES = 1000

#: The two line ends after each record also end a "line" of Spark's text writer.
_RECORD_END = "\r\n\r\n"
_HEADER_END = b"\r\n\r\n"
_VERSION = b"WARC/1."

_RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, body binary"
)


def _record(kind: str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {now}\r\nWARC-Record-ID: "),
        record_id,
        F.lit(f"\r\nContent-Type: {content_type}\r\n"),
        *headers,
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_id(key: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), key.cast("string"), F.lit(f":{part}>"))


def write_archives(captures: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write captures (key, url, payload) as gzipped WARC files, one for each task.

    Of captures with equal payloads of at least `revisit_bytes` bytes, that with the largest
    key holds the payload and the others are revisit records that refer to it. A null
    payload is written as an empty one. Characters that may not stand in a header are
    percent-encoded in the url; a null url is empty. Keys are integers; a
    capture without one gets record ids of its own, and none refers to it.
    """
    payload = F.coalesce("payload", F.lit(""))
    captures = captures.select("key", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    long_ = captures.where(F.octet_length("payload") >= revisit_bytes)
    first = long_.groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    captures = captures.join(written(first.drop("n"), "repeated-payloads"), "digest", "left")
    captures = captures.withColumn("name", F.coalesce(F.col("key").cast("string"), F.concat(F.lit("unnamed-"), F.uuid())))

    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    target, response = _header("WARC-Target-URI", url), _record_id(F.col("name"), "response")
    together = _header("WARC-Concurrent-To", response)
    digest = _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    message = "application/http; msgtype=response"
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    refers = _header("WARC-Refers-To", _record_id(F.col("first"), "response"))
    records = F.concat(
        _record("request", _record_id(F.col("name"), "request"), "application/http; msgtype=request", F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n")), target, together),
        F.lit(_RECORD_END),
        F.when((F.octet_length("payload") < revisit_bytes) | F.col("first").isNull() | F.col("first").eqNullSafe(F.col("key")), _record("response", response, message, F.concat(http, "payload"), target, digest))
        .otherwise(_record("revisit", response, message, http, target, digest, profile, refers)),
        F.lit(_RECORD_END),
        _record("metadata", _record_id(F.col("name"), "metadata"), "application/warc-fields", F.concat(F.lit("capture: "), "name"), target, together),
    )
    captures.select(records.alias("value")).write.option("lineSep", _RECORD_END).option("compression", "gzip").text(folder)


def _parse(record: bytes, payloads: bool) -> tuple:
    """The fields of _RECORD_SCHEMA for one record without its version."""
    head, _, block = record.partition(_HEADER_END)
    lines = re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", head.decode("utf-8", "replace"), re.M)
    headers = {name.lower(): value.strip() for name, value in lines}
    kind, body = headers.get("warc-type"), block[: int(headers.get("content-length", len(block)))]
    size = digest = None
    if kind in ("response", "revisit"):
        http, _, body = body.partition(_HEADER_END)
        if kind == "response":
            size, digest = len(body), hashlib.sha1(body).hexdigest()
        else:
            length = re.search(rb"^content-length:[ \t]*(\d+)", http, re.M | re.I)
            size, digest = length and int(length[1]), headers.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
    return (
        headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
        headers.get("warc-target-uri"), size, digest, body if payloads or kind not in ("response", "revisit") else None,
    )


def _complete(record: bytes) -> bool:
    """Whether the block is as long as its header says; a payload may hold the text that separates records."""
    head, end, block = record.partition(_HEADER_END)
    length = re.search(rb"^content-length:[ \t]*(\d+)", head, re.M | re.I)
    return bool(end) and (not length or len(block) >= int(length[1]))


def _records(payloads: bool):
    names = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    def run(batches):
        rows, pending, source = [], b"", None
        for batch in batches:
            for piece, file in zip(batch.column(0), batch.column(1)):
                piece, file = piece.as_py(), file.as_py()
                if pending and file == source and not _complete(pending):
                    pending += _VERSION + piece
                    continue
                if _complete(pending):
                    rows.append(_parse(pending, payloads))
                pending, source = piece, file
            if rows:
                yield batch_of(rows)
                rows = []
        if _complete(pending):
            yield batch_of([_parse(pending, payloads)])

    return run


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of WARC files, gzipped or plain, one file a task.

    A payload may hold whole records of another archive, so only what comes before tells where a
    record begins. Spark cuts large plain files; their pieces are put in order again first.

    payload_bytes and payload_digest (SHA-1 in hex) describe the full payload of responses,
    and of revisits what their headers say of it. body is the payload, or the block of other
    records; with payloads=False it is null for responses. Records cut off at the end of a
    file are left out.
    """
    pieces = spark.read.option("lineSep", _VERSION.decode()).text(folder)
    columns = [F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")]
    gzipped = F.col("_metadata.file_path").endswith(".gz")
    place = [F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("number")]
    cut = pieces.where(~gzipped).select(*columns, *place).repartition("file").sortWithinPartitions("file", "start", "number")
    return in_small_batches(pieces.where(gzipped).select(*columns).unionAll(cut.drop("start", "number"))).mapInArrow(_records(payloads), _RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row.

    Returns record_id, type, target_uri, refers_to, payload_bytes, payload_digest and payload
    of each response or revisit record, with arrays of its request and metadata records
    (record_id, body), which are empty if it has none. Records that occur twice count once
    among them. Requests and metadata that name no known response belong to no capture.
    """
    answers = records.where("type in ('response', 'revisit')").withColumnRenamed("body", "payload").drop("concurrent_to")
    one = F.struct("record_id", "body")
    sides = (
        records.where("type in ('request', 'metadata') and concurrent_to is not null")
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(
            F.collect_set(F.when(F.col("type") == "request", one)).alias("requests"),
            F.collect_set(F.when(F.col("type") == "metadata", one)).alias("metadata"),
        )
    )
    none = F.array().cast("array<struct<record_id: string, body: binary>>")
    return answers.join(sides, "record_id", "left").withColumns({c: F.coalesce(c, none) for c in ("requests", "metadata")})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = run_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload")), folder)
    captures = assemble_captures(written(read_records(spark, folder, payloads=False), "records"))
    page_id = r"capture:(-?\d+):"
    return captures.select(
        F.regexp_extract("record_id", page_id, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", page_id, 1).cast("long")).alias("refers_to"),
        "target_uri",
        F.size("requests").alias("n_requests"),
        F.size("metadata").alias("n_metadata"),
    )
