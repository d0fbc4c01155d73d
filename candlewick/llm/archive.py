"""Content-addressed web archive.

A crawl holds the same payload many times.  The archive stores every payload
once, under its SHA-256 address, and keeps the exact WARC and HTTP header bytes
of every record in a table of their own.  The first copy's record is a
``response``; the others are ``revisit`` records that refer to it.  Joining the
two tables on the address gives back every original record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.words import utf8

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), *BASE32)


def _header(*lines: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is null, and the empty line that ends them."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines], F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id`` long, unique; ``url``; ``html``) as an archive in the folder ``path``.

    Of the pages with equal payloads the one with the largest ``page_id`` is the
    response.  A null html is an empty payload; a null url leaves out the
    target header; rows without an id are archived as responses of their own
    payload only if no other row has it.  ``date`` is the crawl time that the
    headers give.
    """
    known = pages.select("page_id", "url", utf8(F.col("html")).alias("payload"))
    known = known.withColumn("address", F.sha2("payload", 256))
    light = known.select("page_id", "url", "address", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    owners = light.groupBy("address").agg(F.max("page_id").alias("owner"))
    records = light.join(owners, "address")
    revisit = F.col("page_id").isNull() & F.col("owner").isNotNull() | (F.col("page_id") < F.col("owner"))
    identity = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    records = records.withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn("http_header", http)
    block = F.length("http_header") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header(
            ("WARC-Type", F.col("record_type")),
            ("WARC-Record-ID", identity(F.coalesce("page_id", F.lit(-1)))),
            ("WARC-Date", F.lit(date)),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
            ("WARC-Refers-To", F.when(revisit, identity(F.col("owner")))),
            ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", block.cast("string")),
        ),
    )
    records.select("page_id", "address", header.cast("binary").alias("warc_header"), F.col("http_header").cast("binary").alias("http_header")).write.parquet(f"{path}/records")
    known.select("address", "payload").dropDuplicates(["address"]).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: its headers, its payload and what the headers say.

    The payload is joined by its address and hashed again on the way; a payload
    that no longer has its address fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary")
    )
    payloads = payloads.select("address", intact.alias("payload"))
    records = spark.read.parquet(f"{path}/records")
    text = F.col("warc_header").cast("string")
    said = lambda name, form: F.nullif(F.regexp_extract(text, rf"\r\n{name}: {form}\r\n", 1), F.lit(""))
    return records.join(payloads, "address").select(
        "page_id",
        "warc_header",
        "http_header",
        "payload",
        said("WARC-Type", r"(\w+)").alias("record_type"),
        said("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        said("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )


def warc_record(row_type: str = "record_type") -> Column:
    """The whole WARC record of a row of :func:`read_archive`, as bytes."""
    body = F.when(F.col(row_type) == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat("warc_header", "http_header", body, F.lit(b"\r\n\r\n"))
