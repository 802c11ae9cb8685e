"""A content-addressed archive of web captures.

Payload bytes are stored once, under their SHA-256 digest, which is checked when they are read.
Record headers are stored apart, exactly as they stand in a WARC file. Joining both restores every
original record byte by byte, and :func:`export_warc` writes them as plain ``.warc`` files. What is
reported of a record is parsed from its restored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import materialize, work_path

CRLF = "\r\n"
CAPTURED = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as WARC writes it: each 20 bits, five hexadecimal digits, are four base32 letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_field(headers: Column, name: str) -> Column:
    """A named header's value, or null."""
    value = F.regexp_extract(headers, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, archive: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``(page_id, url, html)`` to a new archive folder.

    Among records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    page id is the response and the others revisit it; smaller payloads are all responses. A null
    html is an empty payload, a null url leaves out its header. Rows that repeat a page id with the
    same payload are equal records. Rows with a null page id are never referred to unless all are.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # one copy of each payload, chosen before any bytes move
    first = rows.groupBy("digest").agg(F.min(F.xxhash64("page_id", "url")).alias("at"))
    (rows.withColumn("at", F.xxhash64("page_id", "url")).join(first, ["digest", "at"])
     .groupBy("digest", "at").agg(F.first("payload").alias("payload")).drop("at").write.parquet(f"{archive}/payloads"))
    heads = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    # written first, so that the join can split a payload that very many pages share
    last = materialize(heads.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("digest", "last"), "warc-shared")
    revisit = F.coalesce((F.col("bytes") >= least_bytes) & (F.coalesce("page_id", F.lit(-(1 << 63))) < F.col("last")), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))

    url = F.regexp_replace("url", r"[\r\n]", " ")
    headers = F.concat_ws(
        "", F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Date", F.lit(CAPTURED)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("last"))), line("WARC-Profile", F.lit(PROFILE)))),
        line("Content-Type", F.lit("text/html")), line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))))
    heads.join(last, "digest", "left").select("page_id", "digest", headers.alias("headers")).write.parquet(f"{archive}/headers")


def read_archive(spark, archive: str) -> DataFrame:
    """Every record as it stands in a WARC file, ``record``, with its ``page_id``.

    A revisit's record has no payload of its own; ``revisited`` holds that of the response it refers
    to, and is null for responses. Reading fails on a payload that does not match its digest.
    """
    stored = spark.read.parquet(f"{archive}/payloads")
    checked = stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    revisit = header_field(F.col("headers"), "WARC-Type") == "revisit"
    end = F.lit((CRLF * 2).encode())
    head = F.encode(F.concat("headers", F.lit(CRLF)), "UTF-8")
    return spark.read.parquet(f"{archive}/headers").join(checked, "digest").select(
        "page_id", F.when(revisit, F.concat(head, end)).otherwise(F.concat(head, "payload", end)).alias("record"),
        F.when(revisit, F.col("payload")).alias("revisited"))


def export_warc(spark, archive: str, folder: str, records_per_file: int = 10_000) -> None:
    """Write the archive's records as plain WARC files."""
    # the writer ends each record with the two line breaks itself
    body = F.col("record").substr(F.lit(1), F.octet_length("record") - 2 * len(CRLF))
    (read_archive(spark, archive).select(body.cast("string").alias("value")).write.option("lineSep", CRLF * 2)
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(records: DataFrame) -> DataFrame:
    """``page_id``, ``headers`` and full ``payload`` of whole records, read from their bytes.

    The header block ends at the first empty line; ``Content-Length`` bytes follow it.
    """
    text = F.col("record").cast("string")
    headers = F.concat(F.substring_index(text, CRLF * 2, 1), F.lit(CRLF))
    parsed = records.select("page_id", "record", "revisited", headers.alias("headers"))
    length = header_field(F.col("headers"), "Content-Length").cast("int")
    own = F.col("record").substr(F.octet_length("headers") + len(CRLF) + 1, length)
    return parsed.select("page_id", "headers", F.coalesce("revisited", own).alias("payload"))


def describe_records(records: DataFrame) -> DataFrame:
    """What whole records say of each page, with the size and SHA-1 of the payload that was read."""
    head = F.col("headers")
    page = lambda name: F.regexp_extract(header_field(head, name), r"<urn:page:(-?\d+)>", 1)
    return parse_records(records).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field(head, "WARC-Type").alias("record_type"),
        F.when(page("WARC-Refers-To") != "", page("WARC-Refers-To").cast("long")).alias("refers_to"))


def archive_report(spark, root: str) -> DataFrame:
    """Archive all pages, read the archive back and describe its records."""
    archive = work_path(spark, "warc")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), archive)
    return describe_records(read_archive(spark, archive))
