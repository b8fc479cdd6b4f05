"""Read and write web archive (WARC, ISO 28500) files as DataFrames with one row per record."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, endswith, lit, substring, when

WARC_VERSION = "WARC/1.1"
RECORD_TERMINATOR = b"\r\n\r\n"
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 8 * 2**20

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class Message:
    """The format shared by WARC records and HTTP responses: a start line, header fields, a blank line and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse arbitrary bytes, preserving header order, case and duplicates. Lines without a colon are ignored."""
        header_bytes, *body = _BLANK_LINE_RE.split(data, maxsplit=1)
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *lines = _HEADER_FOLD_RE.sub(" ", header_text).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, colon, value in (x.partition(":") for x in lines)
            if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)

    @property
    def declared_length(self) -> int | None:
        """``Content-Length``, if it is a number."""
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def digest(data: bytes) -> str:
    """Return a labelled digest in the conventional WARC format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a labelled Base32 or hex digest. Returns None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().rstrip("=").lower(),
    )


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block's digest and length. Fields with no value are omitted."""
    headers = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        WARC_VERSION,
        *(
            f"{name}: {re.sub(r'[\r\n]', ' ', value)}"
            for name, value in headers
            if value
        ),
    ]
    return "\r\n".join(lines).encode() + RECORD_TERMINATOR + block + RECORD_TERMINATOR


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` of the plain or gzipped files at ``path``, with its ``file`` and uncompressed ``offset``.

    A task loads a whole file as stored, which Spark limits to 2 GB, and decompresses it one record at a time. Bytes
    between records are skipped. A truncated or corrupt file yields its records up to that point, and the last one may
    be incomplete.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for offset, record in _iter_records(content.as_py()):
                    rows.append({"file": file, "offset": offset, "record": record})
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "file string, offset bigint, record binary")


def write_warc(
    records: DataFrame,
    path: str,
    compress: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write the ``record`` column as WARC files to a new directory. Null records are skipped."""
    # Spark's text writer copies bytes verbatim and adds the stripped record terminator back as its line separator.
    record = col("record")
    stripped = when(
        endswith(record, lit(RECORD_TERMINATOR)),
        substring(record, 1, F.length(record) - len(RECORD_TERMINATOR)),
    )
    lines = records.filter(record.isNotNull()).select(
        stripped.otherwise(record).cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(
        path,
        compression="gzip" if compress else "none",
        lineSep=RECORD_TERMINATOR.decode(),
    )


def _iter_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    record = bytearray()
    try:
        for line in stream:
            if not line.startswith(b"WARC/"):
                continue
            offset = stream.tell() - len(line)
            record += line
            while line.strip(b"\r\n"):
                record += (line := stream.readline())
            end = len(record) + (Message.parse(bytes(record)).declared_length or 0)
            while len(record) < end and (
                chunk := stream.read1(min(end - len(record), BATCH_BYTES))
            ):
                record += chunk
            yield offset, bytes(
                record + RECORD_TERMINATOR if len(record) == end else record
            )
            record.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        if record:
            yield offset, bytes(record)
