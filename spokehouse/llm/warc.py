"""Web archives (WARC 1.1) in which a page that repeats another's payload is a revisit record.

Only headers are shuffled to find repeats: each payload's digest, length and
page id.  Of pages with one payload, the one with the smallest id is written as
a response; the others become revisit records, which refer to it and carry no
payload.  Archives are gzip files written and committed by Spark, so a lost
executor leaves no half-written archive behind.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.store import stage

#: Payloads shorter than this are always written out.
LEAST_BYTES = 100
#: Most payload bytes in one archive, which a reader holds in memory.  Only a longer payload makes one larger.
ARCHIVE_BYTES = 512 << 20
#: Archives hold payloads of up to this size, or up to 16 times the size of those before.
SHORT_PAYLOAD = 256 << 10
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
           "payload binary")


def resolve_revisits(heads: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of each page that repeats another's payload.

    ``heads`` has (page_id, digest, bytes).
    """
    long = heads.filter(F.col("bytes") >= least_bytes)
    originals = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return long.join(originals.filter(F.col("copies") > 1), "digest").filter(
        ~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull()).select(
        "page_id", "digest", "refers_to")


def _headers(**fields: Column) -> Column:
    """Header lines; a field that is null is left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value, F.lit(END)) for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), F.concat_ws("", *lines), F.lit(END))


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(page_id.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least_bytes: int = LEAST_BYTES, date: dt.datetime | None = None,
                   archive_bytes: int = ARCHIVE_BYTES, short_payload: int = SHORT_PAYLOAD) -> None:
    """Write one record for each row of ``pages`` to archives in the new folder ``path``.

    Spark begins a new file after a number of records, not bytes.  So payloads
    are written by size, each size with as many records to a file as fit.

    A null payload is empty.  A null id or address leaves its header out; line
    ends in an address become spaces.  Rows that repeat an id are written each,
    and other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.regexp_replace(uri_col, r"[\r\n]+", " ").alias("uri"),
                        payload.alias("payload"))
    digest = F.sha2("payload", 256)
    heads = stage(rows.select("page_id", digest.alias("digest"), F.octet_length("payload").alias("bytes")), "page-heads")
    revisits = resolve_revisits(heads, least_bytes)
    # A page id may repeat with other payloads, so the digest belongs to the key.
    found = revisits.dropDuplicates(["page_id", "digest"]).select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to")
    joined = rows.join(found, F.col("page_id").eqNullSafe(F.col("_page")) & (digest == F.col("_digest")), "left")
    revisit = F.col("refers_to").isNotNull()
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(_headers(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"), WARC_Record_ID=_record_uri(F.col("page_id")),
        WARC_Date=F.lit(when), WARC_Target_URI=F.col("uri"), WARC_Payload_Digest=F.concat(F.lit("sha256:"), digest),
        WARC_Profile=F.when(revisit, REVISIT_PROFILE), WARC_Refers_To=_record_uri(F.col("refers_to")),
        Content_Type=F.lit("application/http;msgtype=response"), Content_Length=F.octet_length(body).cast("string"),
    ), body)
    longest = heads.agg(F.max("bytes")).first()[0] or 0
    over, most = -1, short_payload
    while over < longest:
        size = F.octet_length("payload")
        # Two line ends close a record.
        joined.filter((size > over) & (size <= most)).select(record.alias("record")).write.mode("errorifexists").options(
            lineSep=END * 2, compression="gzip", maxRecordsPerFile=max(1, archive_bytes // most)).text(f"{path}/to-{most}")
        over, most = most, most * 16


def _records(content: bytes) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as archive:
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record begins with {line[:40]!r}")
            fields = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            body = archive.read(int(fields["content-length"]))
            if archive.read(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its Content-Length")
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
            yield {"record_id": fields.get("warc-record-id"), "record_type": fields["warc-type"],
                   "target_uri": fields.get("warc-target-uri"), "payload_digest": digest or None,
                   "refers_to": fields.get("warc-refers-to"), "payload": body.partition(b"\r\n\r\n")[2]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives in ``path``: headers, and the payload without its HTTP head."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], pa.binary() if n == "payload" else pa.string()) for n in names], names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in _records(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pack(rows)
                        rows, size = [], 0
                yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True).load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def page_id(record_uri: Column) -> Column:
    """The page id in a record's or reference's address, as text."""
    return F.url_decode(F.regexp_extract(record_uri, r"^<urn:page:(.*)>$", 1))


def resolved(records: DataFrame) -> DataFrame:
    """Headers of all records, with the digest and length of the whole payload.

    Those of a response are taken from its payload.  A revisit has those of the
    response that it refers to; they are null if that response is missing.
    """
    heads = records.select("record_id", "record_type", "refers_to", "payload_digest",
                           F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"))
    heads = stage(heads, "warc-heads")
    columns = ["record_id", "record_type", "refers_to", "bytes", "digest"]
    # Responses may repeat an id with other payloads, so the digest belongs to the key.
    originals = heads.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("_response"), "bytes", "digest").distinct()
    revisits = heads.filter(F.col("record_type") == "revisit").drop("bytes", "digest").join(
        originals, (F.col("refers_to") == F.col("_response")) & (F.col("payload_digest") == F.col("digest")), "left")
    return heads.filter(F.col("record_type") == "response").select(*columns).unionByName(revisits.select(*columns))
