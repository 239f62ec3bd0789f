"""WARC archives: a Spark writer with revisit records, and a Python data source that reads them.

Writing needs only DataFrame functions: each record becomes one string (headers and payload) and
Spark's text writer puts it into compressed files of any file system it knows, with the blank
lines that end a record as line separator. Captures with equal payloads are stored once: the one
with the largest key keeps its payload, and the others become ``revisit`` records that refer to it.

Reading goes through ``spark.read.format("warc")``. A file is the unit of work and small files
share a partition. Filters on the record type and on other headers are pushed into the reader,
which parses the headers of a record first and skips the body of records nobody wants. With the
option ``payload=false`` no body is decoded at all.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
)

from tvlens.session import cut_lineage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
#: Header of each column that a filter can be tested on before the body is read.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
BATCH_BYTES = 16 << 20
#: Most compressed bytes that one task reads, unless a single file is larger; opened they are several times as many.
PARTITION_BYTES = 32 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary or text data in upper-case base32, as WARC headers write it (32 characters)."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, key: str, uri: str, payload: str) -> None:
    """Write one record per row of ``pages`` to gzip-compressed WARC files in the folder ``path``.

    ``key`` is an integer column that names the record (``<urn:capture:KEY>``), ``uri`` its
    address and ``payload`` its text. Of rows with equal payloads the one with the largest key is
    the ``response``; the others are ``revisit`` records without a body. A null payload counts as
    empty, a null address gives no address header, a null key gives the id ``urn:capture:null``.
    Rows repeated as a whole are written as often as they occur. Only the revisit list, three
    short columns, is grouped by payload, so a payload shared by a third of all pages never
    gathers texts in one task.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(uri).cast("string").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    digests = cut_lineage(rows.select("key", F.length("payload").alias("bytes"),
                                      base32_sha1(F.col("payload")).alias("digest")))
    # Grouped by digest but joined on length too: both sides are then exchanged anew, and adaptive
    # execution can split the partition of a payload that very many pages share.
    kept = digests.groupBy("digest").agg(F.max("key").alias("kept"), F.first("bytes").alias("bytes"))
    revisits = (digests.join(kept, ["digest", "bytes"]).where("key < kept or (key is null and kept is not null)")
                .select("key", "digest", "kept").distinct())
    # Keys are as good as unique, so the texts spread evenly.
    digested = rows.withColumn("digest", base32_sha1(F.col("payload")))
    joined = digested.alias("r").join(
        revisits.alias("v"), F.col("r.key").eqNullSafe(F.col("v.key")) & (F.col("r.digest") == F.col("v.digest")),
        "left").select("r.*", "kept")
    crlf = "\r\n"
    name = lambda c: F.concat(F.lit("<urn:capture:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "),
                    F.length("payload").cast("string"), F.lit(crlf * 2))
    revisit = F.col("kept").isNotNull()
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    # Control characters and blanks would break the header block.
    safe_uri = F.regexp_replace("uri", r"[\x00-\x20\x7f]", "%20")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    head = F.concat(
        F.lit(f"WARC/1.1{crlf}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{crlf}WARC-Record-ID: "), name(F.col("key")),
        F.lit(f"{crlf}WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit(f"{crlf}WARC-Target-URI: "), safe_uri), F.lit("")),
        F.lit(f"{crlf}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{crlf}WARC-Refers-To: "), name(F.col("kept")),
                                 F.lit(f"{crlf}WARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit(f"{crlf}Content-Type: application/http; msgtype=response{crlf}Content-Length: "),
        (F.length(http) + F.length(body)).cast("string"), F.lit(crlf * 2), http)
    record = F.concat(head.cast("binary"), body).cast("string")
    (joined.select(record.alias("value")).write.option("lineSep", crlf * 2).option("compression", "gzip")
     .text(path))


@dataclass
class Files(InputPartition):
    """Archive files that one task reads, as paths of the source's file system."""

    paths: list[str]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank line, names in lower case; a folded line continues the one before."""
    found, last = {}, ""
    while (line := stream.readline().rstrip(b"\r\n")):
        if line[:1] in b" \t" and last:
            found[last] += " " + line.strip().decode("utf-8", "replace")
        else:
            last, _, value = line.decode("utf-8", "replace").partition(":")
            last = last.strip().lower()
            found[last] = value.strip()
    return found


def _skip(stream: io.BufferedIOBase, n: int) -> None:
    while n > 0 and (got := len(stream.read(min(n, 1 << 20)))):
        n -= got


class WarcReader(DataSourceReader):
    """Reads the records of all ``.warc`` and ``.gz`` files below a path."""

    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self.path = options["path"]
        self.payload = str(options.get("payload", "true")).lower() != "false"
        self.tasks = int(options.get("tasks", 1))
        self.schema = schema
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that headers alone can answer; hand the others back to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in HEADERS:
                self.tests.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in order of name, put together up to a partition's size; a larger file stands alone.

        Small archives make smaller partitions, so that all of the option ``tasks`` get some.
        """
        files, root = _file_system(self.path)
        info = files.get_file_info(root)
        found = [info] if info.is_file else files.get_file_info(fs.FileSelector(root, recursive=True))
        archives = sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path)
        most = min(PARTITION_BYTES, sum(f.size for f in archives) / self.tasks)
        groups, held = [Files([])], 0
        for f in archives:
            if groups[-1].paths and held + f.size > most:
                groups, held = [*groups, Files([])], 0
            groups[-1].paths.append(f.path)
            held += f.size
        return groups

    def _wanted(self, row: dict[str, str | None]) -> bool:
        for f in self.tests:
            value = row[f.attribute[0]]
            if value is None or not (
                    isinstance(f, IsNotNull) or isinstance(f, EqualTo) and value == f.value
                    or isinstance(f, In) and value in f.value
                    or isinstance(f, StringStartsWith) and value.startswith(f.value)):
                return False
        return True

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while (line := stream.readline()):
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            head = _headers(stream)
            left = int(head.get("content-length", 0))
            row = {column: head.get(name) for column, name in HEADERS.items()}
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
            if not self._wanted(row):
                _skip(stream, left)
                continue
            size = left
            if head.get("content-type", "").startswith("application/http"):
                block = io.BytesIO(stream.read(left)) if self.payload else stream
                start = block.tell()
                block.readline()
                http = _headers(block)
                left = size = left - (block.tell() - start)
                if row["record_type"] == "revisit":
                    size = int(http.get("content-length", size))
            else:
                block = stream
            row["payload_bytes"] = size
            if self.payload and row["record_type"] != "revisit":
                row["payload"] = block.read(left)
            elif block is stream:
                _skip(stream, left)
            yield row

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        """Arrow batches of about 16 MB; a single larger record makes a batch of its own."""
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string())
                            for n in self.schema.names])
        files, _ = _file_system(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_stream(path, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for row in self._records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payload=false`` leaves bodies undecoded, and ``tasks`` asks for as many."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options), schema)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below ``path``: type, ids, address, digest, payload size and payload.

    The payload is null for revisits, and for all records if ``payload`` is false; its size and
    digest are there either way. Turns on filter push-down for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    tasks = spark.sparkContext.defaultParallelism
    return spark.read.format("warc").options(payload=str(payload).lower(), tasks=tasks).load(path)
