"""Column expressions for WARC 1.1 records (ISO 28500), and I/O for standard WARC files.

A record is represented as its bytes, excluding the two line breaks that follow it in a file. Its
head consists of the WARC header and any HTTP header; the rest is its payload.
"""

import gzip
import io
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    sha1,
    substring,
    transform,
    translate,
    when,
)

from trefoil.llm.batches import Columns, map_partitions

CRLF = "\r\n"

# The standard profile URI for revisit records with a byte-identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Spark's radix-32 digits and the RFC 4648 base32 alphabet.
_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORDS_PER_BATCH = 256


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 of `data` in uppercase base32, the usual format for WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        # Ten hex digits convert to exactly eight base-32 digits.
        groups = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return translate(concat(*(lpad(g, 8, "0") for g in groups)), _RADIX_32, _BASE32)

    return transform(array(sha1(data)), hex_to_base32)[0]


def header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(CRLF, lit("WARC/1.1"), *lines, lit(CRLF))


def header_value(record: Column | str, name: str) -> Column:
    """Extract a WARC header field from a record or its head, or null if the field is missing."""
    header_text = substring(record, 1, _header_end(record, lit(1))).cast("string")
    return nullif(
        regexp_extract(header_text, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def head_length(record: Column | str) -> Column:
    """Return the number of bytes before a record's payload."""
    warc_end = _header_end(record, lit(1))
    is_http = lower(header_value(record, "Content-Type")).startswith("application/http")
    return when(is_http, _header_end(record, warc_end + 1)).otherwise(warc_end)


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write each partition's non-null `record` values as one gzipped WARC file in a new directory."""
    lines = records.select(col("record").cast("string")).dropna()
    lines.write.text(output_dir, compression="gzip", lineSep=2 * CRLF)


def read_warc_files(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files from Spark's `binaryFile` source into `record` rows.

    A truncated or malformed file fails the job with an error that includes its path.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for records in batched(
                    _parse_records(path.as_py(), content.as_py()), _RECORDS_PER_BATCH
                ):
                    yield {"record": records}

    return map_partitions(
        files.select("path", "content"), parse_partition, "record binary"
    )


def _header_end(record: Column | str, start: Column) -> Column:
    """Locate the last byte of the first blank line from `start`, defaulting to the record length."""
    # Latin-1 maps each byte to one character, so character positions equal byte positions.
    position = F.position(lit(2 * CRLF), decode(record, "ISO-8859-1"), start)
    return coalesce(nullif(position, lit(0)) + len(_BLANK_LINE) - 1, F.length(record))


def _parse_records(path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    stream = gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
    for version_line in filter(bytes.strip, stream):
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = dict(line.lower().partition(b":")[::2] for line in lines)
        length = fields.get(b"content-length", b"").strip()
        if not version_line.startswith(b"WARC/") or not length.isdigit():
            raise ValueError(f"{path} holds no WARC record at {version_line[:40]!r}")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends in the middle of a record")
        yield b"".join([*lines, block])
