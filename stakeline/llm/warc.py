"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

Each row contains the record's raw ``header`` and ``block``, its most commonly used fields as
columns, and a ``problem`` column that is null for valid records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring

from stakeline.llm.batches import SLICE_BYTES, arrow_schema, map_rows
from stakeline.sources.files import Folder

RECORD_COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, header string, "
    "block binary, problem string"
)
COLUMN_FIELDS = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Spark's size limit for a single value.
MAX_BLOCK_BYTES = 2**31 - 1

Fields = list[tuple[str, str]]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the uncompressed or gzipped WARC files at ``path``.

    Each file is read by one task, which keeps the raw file and a few records at a time in memory.
    Malformed input produces a row with a ``problem`` and no ``header`` or ``block``. Parsing then
    resumes at the next record, unless the compressed stream itself is corrupt.
    """
    schema = arrow_schema(RECORD_COLUMNS)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _batch_rows(_parse_file(name, content.as_py())):
                    yield pa.record_batch(
                        [list(column) for column in zip(*rows)], schema=schema
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, RECORD_COLUMNS)


def write_warc(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 2000
) -> None:
    """Write the rows that have a ``header`` and a ``block`` as WARC files in a new directory.

    Spark's built-in writer commits the files, so a lost executor leaves no partial output. The
    suffix is ``.warc``, or ``.warc.gz`` with one gzip member per record so that each record can be
    indexed and decompressed independently.
    """
    blank_line = lit(BLANK_LINE.encode())
    record = concat(col("header").cast("binary"), blank_line, "block", blank_line)
    serialized = records.select(record.alias("record")).dropna()
    if compress:
        serialized = map_rows(serialized, _compress_record, "record binary")
    last_byte, suffix = ("\0", ".warc.gz") if compress else ("\n", ".warc")

    # Drop each record's last byte, since the text writer adds it back as the line separator.
    rows = serialized.select(
        substring("record", 1, F.length("record") - 1).cast("string")
    )
    writer = rows.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="none", lineSep=last_byte)
    Folder(records.sparkSession, path).replace_suffix(".txt", suffix)


def parse_fields(header: str) -> Fields:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, skipping the first line."""
    fields = []
    for line in header.split("\n")[1:]:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def digest(data: bytes) -> str:
    """Return a labelled digest in the conventional ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def is_digest_mismatch(labelled_digest: str | None, data: bytes) -> bool:
    """Return whether a base32 or hex digest uses a supported algorithm but fails verification."""
    algorithm, _, expected = (
        (labelled_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def build_record(
    fields: Iterable[tuple[str, str | None]], block: bytes, problem: str | None = None
) -> tuple:
    """Build a record row from the non-null fields, adding a block digest and content length."""
    fields = [
        (name, " ".join(value.splitlines()))
        for name, value in fields
        if value is not None
    ]
    fields += [
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    header = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields)])
    return _build_row(fields_to_dict(fields), header, block, problem)


def _build_row(
    fields: dict[str, str], header: str, block: bytes, problem: str | None
) -> tuple:
    return (*map(fields.get, COLUMN_FIELDS), header, block, problem)


def _compress_record(record: bytes) -> Iterator[tuple[bytes]]:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records
    of 16 MiB or more, so an empty member is appended to those.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    yield (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0),)


def _parse_file(name: str, content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    try:
        decompressed = (
            gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream
        )
        yield from _parse_records(decompressed, name)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield _build_row({}, None, None, f"broken compression in {name}")


def _parse_records(stream: BinaryIO, name: str) -> Iterator[tuple]:
    skipping = False
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip() and not skipping:
                skipping = True
                yield _build_row({}, None, None, f"bytes outside any record in {name}")
            continue
        lines = [line]
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
        header = b"".join(lines).rstrip(b"\r\n").decode(errors="replace")
        fields = fields_to_dict(parse_fields(header))
        length = fields.get("content-length", "")
        skipping = not (
            length.isdecimal() and len(length) <= 10 and int(length) <= MAX_BLOCK_BYTES
        )
        if skipping:
            yield _build_row(fields, None, None, f"no usable Content-Length in {name}")
        elif len(block := stream.read(int(length))) < int(length):
            yield _build_row(fields, None, None, f"record cut short in {name}")
        else:
            yield _build_row(fields, header, block, None)


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(len(value) for value in row if value)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
