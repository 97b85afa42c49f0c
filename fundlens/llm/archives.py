"""WARC archives in which equal pages are stored once.

Pages are compared by the SHA-1 of their payload.  Only headers travel for
that: the page with the smallest id becomes a response record, and the others
revisit records that refer to it and carry no payload.

Spark's text writer and reader do the file work: a record ends with two blank
lines, which is the writer's line separator, and begins with the version line and
a field that names the archive, which are the reader's.  That name is drawn anew
for each archive, so no payload can hold it, and every payload is stored as it is.
The files are not compressed: any WARC reader can start at a record's offset, and
Spark reads large files in parts.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import keep, read
from fundlens.session import new_run_dir

LINE, GAP = "\r\n", "\r\n\r\n"
VERSION, ARCHIVE = "WARC/1.1", "X-Archive: "
BASE32_FROM, BASE32_TO = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in base 32, as WARC headers give it."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), BASE32_FROM, BASE32_TO)


def find_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The first page with the same payload, for each page that has one before it.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``.  Payloads under
    ``least_bytes`` are never revisits.
    """
    large = headers.where(F.col("payload_bytes") >= least_bytes)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (large.join(first.where("n > 1").drop("n"), "payload_digest")
            .where("page_id > refers_to").select("page_id", "refers_to").distinct())


def _record(archive: str, written: str) -> Column:
    """The record of a row, without the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    stored = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "payload_bytes", F.lit(GAP))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = F.concat_ws(
        LINE, F.lit(VERSION), F.lit(ARCHIVE + archive),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.lit(f"WARC-Date: {written}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(stored)).cast("string")))
    return F.concat(header, F.lit(GAP), http, stored)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for every page to WARC files in a new ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null
    ``html`` is an empty payload, equal to other empty ones; a null ``url`` gives
    no target address.  Rows without a ``page_id`` are left out.  Rows that
    repeat an id are stored as often as they occur.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", base32_sha1(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes")).where("page_id is not null")
    revisits = keep(find_revisits(pages.drop("url", "html"), least_bytes), "revisits")
    written = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (pages.join(revisits, "page_id", "left").select(_record(uuid.uuid4().hex, written))
     .write.option("lineSep", GAP).option("compression", "none").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of archives that ``write_archives`` wrote.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``
    (response or revisit), ``refers_to`` (null for responses) and ``html`` (null for
    revisits).  Size and digest are those of the payload read, or for a revisit,
    of the payload it refers to.
    """
    # The second line of any file names the archive; an empty archive has none.
    named = spark.read.option("lineSep", LINE).text(folder).where(F.col("value").startswith(ARCHIVE)).first()
    start = LINE.join([VERSION, named.value if named else ARCHIVE, ""])
    raw = spark.read.option("lineSep", start).text(folder).where("value != ''")  # before a file's first record
    cut = raw.select(F.split("value", GAP, 3).alias("part"))
    header, http = F.col("part")[0], F.col("part")[1]

    def field(source: Column, name: str, pattern: str) -> Column:
        value = F.regexp_extract(source, rf"(?m)^{name}: {pattern}\r?$", 1)
        return F.when(value != "", value)
    size = field(header, "Content-Length", r"(\d+)").cast("long") - F.octet_length(http) - len(GAP)
    body = F.substr(F.col("part")[2].cast("binary"), F.lit(1), size.cast("int"))
    records = cut.select(
        field(header, "WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field(header, "WARC-Target-URI", "(.*?)").alias("url"),
        field(header, "WARC-Type", "(.*?)").alias("record_type"),
        field(header, "WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field(header, "WARC-Payload-Digest", "sha1:(.*?)").alias("digest"),
        field(http, "Content-Length", r"(\d+)").cast("long").alias("full"),
        body.alias("payload"))
    response = F.col("record_type") == "response"
    return records.select(
        "page_id", "url", F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("full"))
        .alias("payload_bytes"), F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("digest"))
        .alias("payload_digest"), "record_type", "refers_to",
        F.when(response, F.col("payload").cast("string")).alias("html"))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    folder = new_run_dir(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).drop("url", "html")
