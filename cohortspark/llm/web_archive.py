"""WARC archives of page payloads, written and read as tables of bounded chunks.

A payload longer than a chunk becomes a first record and continuation records,
as the WARC standard provides. Every record is one row of Spark's text writer
and reader. Reading holds no more of a payload than a chunk at a time, and
digests of long payloads are carried from chunk to chunk; writing cuts up one
whole payload at a time. The reader splits
archives at the line that starts each record; the writer cuts payloads that
hold the text of this line in two within it, so archives read back exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import lookup, settle

VERSION = "WARC/1.1"
END = "\r\n"
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
CHUNK = 1_000_000


def base32_sha1(payload: Column) -> Column:
    """Base32 of the SHA-1 digest: each 5 of its 40 hexadecimal digits are 4 base32 characters."""
    digits = F.sha1(payload.cast("binary"))
    fours = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(*parts: Column) -> Column:
    digits = F.md5(F.concat_ws("/", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts]))
    return F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def chunks(payload: Column, size: int) -> Column:
    """The payload in pieces of at most ``size`` characters, none of which holds the start line of a record."""

    def cut(piece: Column) -> Column:
        last = F.greatest(F.lit(0), F.ceil(F.length(piece) / F.lit(size)) - 1)
        return F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(piece, i * size + 1, F.lit(size)))

    whole = (F.length(payload) <= size) & ~F.contains(payload, F.lit(VERSION))
    name, number = VERSION.split("/")
    pieces = F.split(payload, f"(?<={name}/)(?={number})".replace(".", r"\."))
    return F.when(whole, F.array(payload)).otherwise(F.flatten(F.transform(pieces, cut)))


def segments(pages: DataFrame, chunk: int) -> DataFrame:
    """A row for each chunk of the records of ``pages``, with the length of the whole payload but not the payload."""
    payload = F.coalesce("html", F.lit(""))
    origins = pages.groupBy(base32_sha1(payload).alias("digest")).agg(F.max("page_id").alias("origin"))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.join(lookup(settle(origins)), "digest").withColumn("row", F.monotonically_increasing_id())
    response = F.col("page_id").eqNullSafe(F.col("origin"))
    origin = record_uri(F.col("origin"), F.col("digest"))
    name = F.when(response, origin).otherwise(record_uri(F.col("page_id"), F.col("digest"), F.col("row")))
    parts = F.when(response, chunks(F.col("payload"), chunk)).otherwise(F.array(F.lit("")))
    rows = rows.select("*", F.octet_length("payload").alias("length"), response.alias("response"), name.alias("name"), parts.alias("pieces"))
    rows = rows.drop("payload").withColumn("parts", F.size("pieces"))
    return rows.select("*", F.posexplode("pieces").alias("k", "part")).drop("pieces")


def write_archives(pages: DataFrame, folder: str, chunk: int = CHUNK) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to gzip archives in the new ``folder``.

    Of pages with equal payloads the one with the largest id is written as
    response; the others are revisits without a payload that refer to it. Null
    payloads are empty. Pages without an id revisit one that has an id. Rows
    that repeat id and payload of a response are responses with its record id,
    told apart by their ``Row`` field.
    """
    parts = segments(pages, chunk)
    origin = record_uri(F.col("origin"), F.col("digest"))

    def field(key: str, value: Column) -> Column:
        return F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(END))

    first, many = F.col("k") == 0, F.col("parts") > 1
    kind = F.when(~first, "continuation").when(F.col("response"), "response").otherwise("revisit")
    block = F.concat(F.when(first, F.lit(HTTP)).otherwise(""), "part")
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\p{Cntrl}\s]", "")
    total = F.col("length") + len(HTTP)
    head = [
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.when(first, F.col("name")).otherwise(record_uri(F.col("name"), F.col("row"), F.col("k")))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", uri),
        F.when(F.col("page_id").isNotNull(), field("Page", F.col("page_id"))),
        field("Row", F.col("row")),
        F.when(first, field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))),
        F.when(~F.col("response"), field("WARC-Refers-To", origin)),
        F.when(~F.col("response"), field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(many, field("WARC-Segment-Number", F.col("k") + 1)),
        F.when(~first, field("WARC-Segment-Origin-ID", F.col("name"))),
        F.when(many & (F.col("k") + 1 == F.col("parts")), field("WARC-Segment-Total-Length", total)),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
    ]
    record = F.concat(F.lit(VERSION + END), *[F.coalesce(h, F.lit("")) for h in head], F.lit(END), block, F.lit(END))
    parts.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``, a row each: its main fields and its part of the payload."""
    rows = spark.read.option("lineSep", VERSION + END).text(folder).where("value <> ''")
    rows = rows.select("value", F.substring_index("value", END + END, 1).alias("head"))

    def field(key: str) -> Column:
        found = F.regexp_extract("head", rf"(?:^|\n){key}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    number = F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1))
    body = F.length("head") + len(END + END) + F.when(number == 1, len(HTTP)).otherwise(0)
    return rows.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        field("Row").cast("long").alias("row"),
        number.alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("chunked"),
        field("WARC-Type").alias("type"),
        field("Page").cast("long").alias("page_id"),
        field("WARC-Refers-To").alias("refers_to"),
        F.substring("value", body + 1, F.length("value") - body - len(END + END)).alias("payload"),
    )


def digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of payloads whose chunks arrive in order, one chunk at a time."""
    key, size, digest = None, 0, hashlib.sha1()
    kind = pa.schema([("record", pa.string()), ("row", pa.int64()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    for batch in batches:
        done = []
        for record, row, page, payload in zip(*(batch.column(c) for c in ("record", "row", "page_id", "payload"))):
            now = (record.as_py(), row.as_py(), page.as_py())
            if now != key:
                if key:
                    done.append((*key, size, base64.b32encode(digest.digest()).decode()))
                key, size, digest = now, 0, hashlib.sha1()
            data = payload.as_buffer()
            size += data.size
            digest.update(data)
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, x)) for x in done], schema=kind)
    if key:
        last = (*key, size, base64.b32encode(digest.digest()).decode())
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, last))], schema=kind)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived page with length and digest of its payload, as read back, and the page that holds a revisit's payload."""
    records = read_records(spark, folder)
    found = ["record", "row", "page_id", "payload_bytes", "payload_digest"]
    whole = records.where("type = 'response' and not chunked").select(
        "record", "row", "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    long = records.where("chunked").select("record", "row", "chunk", "page_id", "payload").repartition("record", "row")
    long = long.sortWithinPartitions("record", "row", "chunk").mapInArrow(
        digest_chunks, "record string, row long, page_id long, payload_bytes long, payload_digest string"
    )
    responses = settle(whole.union(long.select(*found)))
    held = responses.groupBy("record").agg(*[F.first(c).alias(c) for c in found[2:]]).withColumnRenamed("page_id", "holder")
    revisits = records.where("type = 'revisit'").select("page_id", F.col("refers_to").alias("record")).join(held, "record")
    return responses.select(*found[2:], F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).union(
        revisits.select(*found[2:], F.lit("revisit"), "holder")
    )
