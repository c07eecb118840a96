"""Web captures as WARC archives, written and read back as whole transactions.

A capture is three records: the request, the response (or a revisit, if an earlier page has the same
payload) and metadata. Request and metadata name the response's record in ``WARC-Concurrent-To``. Reading
joins the records of a transaction through that identifier and gives one nested row per capture.

Archives are gzip files of text records; a record ends with two line ends, as the format asks. They are
read in pieces that begin at a version mark. A payload may hold that mark itself, so pieces are put
together until a record has its declared length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_MARK = "WARC/1."
LINE, RECORD_END = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT_BYTES = 100

RECORD = ("record_id string, concurrent_to string, type string, target_uri string, date string, refers_to string, "
          "payload_bytes long, payload_digest string, digest_matches boolean, payload binary, fields map<string,string>")


def record_id(kind: str, key: Column) -> Column:
    """A URN fixed by the kind of record and the capture's key."""
    digest = F.md5(F.concat(F.lit(f"{kind}:"), key.cast("string")))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record(kind: Column | str, identifier: Column, uri: Column, date: str, block: Column, *headers: Column) -> Column:
    """The text of one record; null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = F.concat_ws(
        LINE, F.lit(f"{VERSION_MARK}1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), identifier), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri), *headers,
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(RECORD_END), block)


def write_captures(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write every page as a transaction of three records into a new folder of ``.gz`` archives.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the smallest id
    is a response; the others are revisits that leave the payload out. A null payload is empty; white
    space in a URL is escaped, and a null URL is empty. Every row is a capture of its own, also where page
    ids are null or repeated: records are named by the folder and the row's number, not by the page id.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    # stored once, so that a row has the same number whenever it is read
    (pages.select(F.col(page_id).alias("page"), F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20").alias("uri"),
                  payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"),
                  F.monotonically_increasing_id().alias("number"))
     .write.parquet(f"{folder}/pages"))
    rows = pages.sparkSession.read.parquet(f"{folder}/pages")
    # only payloads that occur twice matter; read back, the table has a known size
    named_first = F.struct(F.col("page").isNull().alias("unnamed"), "page", "number")
    (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
     .agg(F.min(named_first).alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first")
     .write.parquet(f"{folder}/repeated"))
    repeated = pages.sparkSession.read.parquet(f"{folder}/repeated")
    rows = rows.join(repeated, "digest", "left")

    key = lambda number: F.concat(F.lit(f"{folder}:"), F.col(number))
    revisit = F.col("first.number") != F.col("number")
    response = record_id("response", key("number"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size"), F.lit(RECORD_END))
    host = F.regexp_extract("uri", r"^\w+://([^/?#]+)", 1)
    path = F.regexp_extract("uri", r"^\w+://[^/?#]+([^#]*)", 1)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))
    records = F.array(
        record("request", record_id("request", key("number")), F.col("uri"), date,
               F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{LINE}Host: "), host,
                        F.lit(RECORD_END)), concurrent, F.lit("Content-Type: application/http; msgtype=request")),
        record(F.when(revisit, "revisit").otherwise("response"), response, F.col("uri"), date,
               F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))), digest,
               F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
               F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("response", key("first.number")))),
               F.lit("Content-Type: application/http; msgtype=response")),
        record("metadata", record_id("metadata", key("number")), F.col("uri"), date,
               F.concat(F.lit("page-id: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(LINE),
                        F.when(revisit & F.col("first.page").isNotNull(),
                               F.concat(F.lit("first-page-id: "), F.col("first.page"), F.lit(LINE))).otherwise("")),
               concurrent, F.lit("Content-Type: application/warc-fields")))
    (rows.select(F.explode(records)).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .text(f"{folder}/archives"))


def header_fields(lines: bytes) -> dict[str, str]:
    """Named fields of header lines, names in lower case."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(LINE) if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class RecordReader:
    """Puts records together from the pieces between version marks."""

    def __init__(self, with_payload: bool):
        self.with_payload = with_payload
        self.file, self.parts, self.size, self.wanted = None, [], 0, None

    def feed(self, file: str, piece: bytes) -> dict | None:
        """Take the next piece of a file; the record, if this completes one."""
        if file != self.file:
            self.file, self.parts = file, []
        elif self.parts:
            self.parts.append(VERSION_MARK.encode())
            self.size += len(VERSION_MARK)
        if not self.parts:
            head = piece.find(RECORD_END.encode())
            if head < 0:
                return None  # what stands before the first record of a file
            self.size = 0
            self.head = header_fields(piece[:head])
            self.wanted = head + 4 + int(self.head.get("content-length", 0))
            self.start = head + 4
        self.parts.append(piece)
        self.size += len(piece)
        if self.size < self.wanted:
            return None
        whole, self.parts = b"".join(self.parts), []
        return self.parsed(whole[self.start:self.wanted])

    def parsed(self, block: bytes) -> dict:
        head, kind = self.head, self.head.get("warc-type")
        row = {"record_id": head.get("warc-record-id"), "concurrent_to": head.get("warc-concurrent-to"), "type": kind,
               "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "refers_to": head.get("warc-refers-to")}
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(RECORD_END.encode())
            row["fields"] = header_fields(http.partition(LINE.encode())[2])
        else:
            row["fields"], payload = header_fields(block), b""
        declared = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if kind == "revisit":
            row |= {"payload_bytes": int(row["fields"].get("content-length", 0)), "payload_digest": declared}
        elif kind == "response":
            digest = hashlib.sha256(payload).hexdigest()
            row |= {"payload_bytes": len(payload), "payload_digest": digest, "digest_matches": declared in (None, digest)}
            if self.with_payload:
                row["payload"] = payload
        return row


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, one row each; a record cut off by its file's end is left out."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader(with_payload)
        text = pa.string()
        shape = pa.schema([("record_id", text), ("concurrent_to", text), ("type", text), ("target_uri", text),
                           ("date", text), ("refers_to", text), ("payload_bytes", pa.int64()), ("payload_digest", text),
                           ("digest_matches", pa.bool_()), ("payload", pa.binary()), ("fields", pa.map_(text, text))])
        for batch in batches:
            found = [reader.feed(file.as_py(), piece.as_py()) for file, piece in zip(*batch.columns)]
            rows = [row | {"fields": list(row["fields"].items())} for row in found if row]
            yield pa.RecordBatch.from_pylist(rows, schema=shape)

    pieces = spark.read.option("lineSep", VERSION_MARK).text(path)
    return (pieces.select(F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("piece"))
            .mapInArrow(parse, RECORD))


def read_transactions(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata``.

    A record belongs to the transaction of the record it is concurrent to, or else to its own. What a
    capture lacks is null. Without ``with_payload``, payloads are measured and digested but not kept, and
    only headers are shuffled.
    """
    records = read_records(spark, path, with_payload)
    whole = F.struct(*[name for name in records.columns if name != "fields"], F.map_entries("fields").alias("fields"))
    of = lambda *kinds: F.max(F.when(F.col("type").isin(*kinds), whole))
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")))


def captured_pages(transactions: DataFrame) -> DataFrame:
    """Page id, payload size and digest, record type and the page that a revisit refers to."""
    fields = F.map_from_entries("metadata.fields")
    return transactions.select(
        fields["page-id"].try_cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), fields["first-page-id"].try_cast("long").alias("refers_to"),
        "response.target_uri", "response.digest_matches")
