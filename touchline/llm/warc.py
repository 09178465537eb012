"""Read and write web archives in the WARC 1.1 format (ISO 28500)."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from touchline.llm.frames import flat_map_rows, broadcast_or_salted_join
from touchline.session import clone_session
from touchline.sources import files
from touchline.workspace import materialize

DAMAGED = "damaged"
WHOLE_FILE_BYTES = 32 << 20
RECORD_SCHEMA = """path string, record_id string, record_type string, concurrent_to array<string>, refers_to string,
    url string, headers map<string, string>, http_head string, payload binary"""

_IDENTICAL_PAYLOAD_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ORIGINAL_ROW_BYTES = 128
_RECORD_BATCH_SIZE = 64
# The CRLF CRLF that terminates a record's header and its content block, minus the last byte.
_SEPARATOR = "\r\n\r"
_HEADER_FIELD_RE = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n|\Z")


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC headers."""
    return _hex_to_base32(F.sha1(payload))


def write_archives(fetches: DataFrame, folder: str, min_revisit_bytes: int = 0, per_file: int = 5000) -> None:
    """Write each fetch as request, response and metadata records to ``.warc.gz`` files in a new folder.

    ``fetches`` must have ``fetch_id``, ``url``, ``fetched_at``, the HTTP headers ``request`` and ``response``, a binary
    ``payload`` and a ``metadata`` map. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the fetch
    with the smallest ID (nulls last) is written as the response, and the others as revisit records that refer to it.

    A null payload defaults to empty, a null URL to ``about:blank`` and a null timestamp to the epoch. A null request or
    metadata omits that record. Record IDs are deterministic, so retries and duplicate rows write the same bytes. Other
    columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    utc_time = F.convert_timezone(None, F.lit("UTC"), F.coalesce("fetched_at", F.timestamp_seconds(F.lit(0))))
    date = F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    fetch_cols = ["url", "request", "response", "metadata"]
    df = fetches.select("fetch_id", *fetch_cols, date, payload.alias("payload"), F.sha1(payload).alias("sha1"))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("fetch_id", *fetch_cols, "date", "sha1"))))
    original = F.min(F.struct(F.isnull("fetch_id"), "fetch_id", "name"))["name"].alias("original")
    groups = df.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1").agg(original, F.count("*").alias("n"))
    originals = materialize(groups.where("n > 1").drop("n"))
    df = broadcast_or_salted_join(df, originals, "sha1", "name", originals.count() * _ORIGINAL_ROW_BYTES, "left")

    captures = df.select("name", "original", *fetch_cols, "date", "payload", _hex_to_base32(F.col("sha1")).alias("digest"))
    # Spark's text writer commits tasks atomically on any file system, but appends a separator to every row. A gzip
    # member under 16 MB ends in a zero byte, so that byte is stripped from each row and restored by the separator.
    members = flat_map_rows(captures, _serialize_capture, "value binary").select(F.col("value").cast("string"))
    members.write.options(lineSep="\0", maxRecordsPerFile=per_file, compression="none").text(folder)
    for part_file in files.matching(fetches.sparkSession, f"{folder}/part-*.txt"):
        files.rename(fetches.sparkSession, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, one row per record. The result is empty if none exist.

    ``headers`` holds the fields that have no dedicated column, keyed by lowercase name. An HTTP message is split into
    ``http_head`` and ``payload``; any other block goes entirely into ``payload``. A truncated or corrupt file yields
    the records before the error, followed by one record of type ``damaged``.

    Files can be any size, and records up to 2 GB. A file larger than ``WHOLE_FILE_BYTES`` is streamed by a single task,
    in which case the record immediately before a corrupt section may also be lost.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    is_large = F.col("length") > WHOLE_FILE_BYTES
    files_df = spark.read.format("binaryFile").load(folder, **options).withColumn("path", F.col("_metadata.file_path"))
    records = flat_map_rows(files_df.where(~is_large).select("path", "content"), _parse_file_records, RECORD_SCHEMA)
    if files_df.where(is_large).isEmpty():
        return records
    # The text source decompresses as it reads. These settings disable file splitting and give each file its own task.
    no_split_conf = dict.fromkeys(("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t")
    reader = clone_session(spark, no_split_conf).read.options(**options, lineSep=_SEPARATOR, ignoreCorruptFiles=True)
    text_df = reader.text(folder).where(F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
    chunks = text_df.selectExpr("_metadata.file_path", "binary(value)")
    streamed_df = materialize(chunks.mapInArrow(partial(_parse_streamed_records, to_arrow_type(records.schema)), RECORD_SCHEMA))
    unreadable_df = files_df.where(is_large).select("path").join(streamed_df.select("path").distinct(), "path", "left_anti")
    return records.union(streamed_df).union(flat_map_rows(unreadable_df, lambda path: [_make_damaged_record(path, "Nothing is readable.")], RECORD_SCHEMA))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex digest to Base32, mapping each group of ten hex digits to eight Base32 digits."""
    groups = F.transform(F.regexp_extract_all(sha1, F.lit(".{10}"), 0), lambda x: F.lpad(F.conv(x, 16, 32), 8, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)


def _record_id(name: str, part: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=int(name, 16) ^ part, version=3)}>"


def _serialize_capture(
    name: str,
    original: str | None,
    url: str | None,
    request: str | None,
    response: str | None,
    metadata: list[tuple[str, str | None]] | None,
    date: str,
    payload: bytes,
    digest: str,
) -> Iterator[tuple[bytes]]:
    """Serialize a fetch as concatenated gzip members, one per record, omitting the final zero byte."""
    target_uri = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")

    def encode_record(part: int, record_type: str, content_type: str, block: bytes, *fields: str) -> bytes:
        lines = "WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: {_record_id(name, part)}", f"WARC-Date: {date}"
        lines += f"WARC-Target-URI: {target_uri}", *fields
        lines += f"Content-Type: {content_type}", f"Content-Length: {len(block)}"
        return zlib.compress(b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""]), 4, wbits=31)

    concurrent_to, members = f"WARC-Concurrent-To: {_record_id(name, 0)}", []
    if request is not None:
        members.append(encode_record(1, "request", "application/http; msgtype=request", _encode_http_headers(request), concurrent_to))
    http_head, digest_field = _encode_http_headers(response or "HTTP/1.1 200 OK"), f"WARC-Payload-Digest: sha1:{digest}"
    if original in (None, name):
        members.append(encode_record(0, "response", "application/http; msgtype=response", http_head + payload, digest_field))
    else:
        fields = digest_field, f"WARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}", f"WARC-Refers-To: {_record_id(original, 0)}"
        members.append(encode_record(0, "revisit", "application/http; msgtype=response", http_head, *fields))
    if metadata is not None:
        lines = (" ".join(f"{key}: {value}".split()) + "\r\n" for key, value in metadata if value is not None)
        members.append(encode_record(2, "metadata", "application/warc-fields", "".join(lines).encode(), concurrent_to))
    if members[-1][-1]:
        members.append(zlib.compress(b"", wbits=31))
    yield (b"".join(members)[:-1],)


def _encode_http_headers(http_head: str) -> bytes:
    return b"\r\n".join(filter(None, http_head.encode().splitlines())) + b"\r\n\r\n"


def _parse_file_records(path: str, content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    return _parse_records(path, gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream)


def _parse_streamed_records(record_type: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
    for path, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(_ReassembledStream(chunk.as_py() for _, chunk in chunks))
        for records in batched(_parse_records(path, stream), _RECORD_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from its separator-delimited chunks.

    If Spark cannot decompress a file, the chunks end without an error. To detect truncation, the stream checks that the
    last chunk is the remainder of the blank line that terminates the final record.
    """

    def __init__(self, chunks: Iterator[bytes]):
        self.parts, self.last = chunks, next(chunks)
        self.held = io.BytesIO(self.last)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self.held.readinto(buffer)) and (chunk := next(self.parts, None)) is not None:
            self.last, self.held = chunk, io.BytesIO(_SEPARATOR.encode() + chunk)
        if not size and (not self.last or self.last.strip(b"\r\n")):
            raise EOFError("The file ends within a record.")
        return size


def _parse_records(path: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    try:
        while line := stream.readline():
            if line.strip():
                yield path, *_read_record(line, stream)
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield _make_damaged_record(path, str(error))


def _make_damaged_record(path: str, error: str) -> tuple:
    return path, None, DAMAGED, [], None, None, {"error": error}, None, None


def _read_record(version: bytes, stream: io.BufferedIOBase) -> tuple:
    if not version.startswith(b"WARC/"):
        raise ValueError("A record does not start with its version.")
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = _HEADER_FIELD_RE.findall(b"".join(lines).decode(errors="replace"))
    fields = [(name.lower(), " ".join(value.split())) for name, value in fields]
    headers = {name: value for name, value in fields if name != "warc-concurrent-to"}
    content_length = int(headers.pop("content-length", -1))
    if not 0 <= content_length < 2**31 or len(payload := stream.read(content_length)) < content_length:
        raise ValueError("A record is not as long as it says.")
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        header_end = _HEADER_END_RE.search(payload)
        http_head, payload = payload[: header_end.start()].decode(errors="replace"), payload[header_end.end() :]
    concurrent_to = [value for name, value in fields if name == "warc-concurrent-to"]
    column_values = (headers.pop(f"warc-{name}", None) for name in ("record-id", "type", "refers-to", "target-uri"))
    record_id, record_type, refers_to, url = column_values
    return record_id, record_type, concurrent_to, refers_to, url, headers, http_head, payload
