"""A content-addressed WARC archive implemented in plain Spark SQL.

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads keyed by
SHA-256. `heads` stores each record's exact header bytes and payload digest. Joining them
reconstructs the original records, and each payload is verified against its digest on read.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    unhex,
    when,
)

from trefoil.llm import warc
from trefoil.llm.rows import lookup_join
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.runtime.joins import skew_join, stage_with_hot_keys
from trefoil.runtime.staging import Staged, materialize

# `embedded` is false for records that only reference their payload, such as revisit records.
_HEADS_SCHEMA = "head binary, sha256 binary, embedded boolean, place bigint"
_PAYLOADS_SCHEMA = "sha256 binary, payload binary"

# WARC extension fields for page ids.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_EPOCH = datetime.fromtimestamp(0, UTC)


def archive_records(records: DataFrame, path: str) -> None:
    """Write each WARC `record` to a new archive, keeping duplicates and treating nulls as empty."""
    normalized = records.select(coalesce("record", lit(b"")).alias("record"))
    parsed = normalized.withColumn("cut", warc.head_length("record")).selectExpr(
        "substring(record, 1, cut) AS head", "substring(record, cut + 1) AS payload"
    )
    parsed = parsed.withColumn("sha256", _sha256("payload"))
    headers = _with_row_id(parsed.selectExpr("head", "sha256", "true AS embedded"))
    duplicates = aggregate(headers, ["sha256"], uses="count(*)").where("uses > 1")
    _write_archive(
        path, headers, parsed, stage_with_hot_keys(duplicates, ["sha256"], "uses")[0]
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
) -> None:
    """Write one record per `(page_id, url, html)` row to a new archive.

    The payload is the UTF-8 encoded html, or empty if null. Among identical payloads of at least
    `min_revisit_bytes`, the row with the smallest id becomes the response record and the others
    become revisit records. Null ids sort last, and ties between duplicate rows yield exactly one
    response. A null id is omitted from the header, a null url becomes `about:blank`, and line
    breaks in a url are percent-encoded.
    """
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("sha256", _sha256("payload"))
    payload_metadata = {"size": length("payload"), "sha1": warc.sha1_base32("payload")}
    index = _with_row_id(captures.withColumns(payload_metadata).drop("payload"))

    first_sql = (
        "min(struct(page_id IS NULL AS unnamed, page_id, url, place, size, sha1))"
    )
    duplicates = aggregate(
        index, ["sha256"], uses="count(*)", original=first_sql
    ).where("uses > 1")
    duplicates, hot_keys = stage_with_hot_keys(duplicates, ["sha256"], "uses")
    joined = skew_join(index, duplicates, ["sha256"], "left", hot=hot_keys)
    no_collision = expr(
        "original IS NULL OR (size = original.size AND sha1 = original.sha1)"
    )
    is_revisit = expr(
        f"coalesce(place != original.place AND size >= {min_revisit_bytes}, false)"
    )
    headers = joined.where(
        _assert_filter(no_collision, "Different payloads share the digest")
    ).select(
        _build_record_head(is_revisit, captured_at).alias("head"),
        "sha256",
        (~is_revisit).alias("embedded"),
        "place",
    )
    _write_archive(path, headers, captures, duplicates)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each original `record` with its `head` and its embedded or referenced `payload`.

    The job fails if a payload is missing or does not match its digest.
    """
    headers = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    payloads = payloads.where(
        _assert_filter(_sha256("payload") == col("sha256"), "Corrupt payload")
    )
    duplicates = aggregate(headers, ["sha256"], uses="count(*)").where("uses > 1")
    _, hot_keys = stage_with_hot_keys(duplicates, ["sha256"], "uses")

    joined = hot_keys.join(headers, payloads.hint("merge"), ["sha256"], "left")
    joined = joined.where(_assert_filter(col("payload").isNotNull(), "Missing payload"))
    record_sql = "IF(embedded, concat(head, payload), head) AS record"
    return joined.selectExpr(record_sql, "head", "payload")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records as `(page_id, url, record_type, refers_to, payload)` rows."""
    return read_records(spark, path).select(
        warc.header_value("head", _PAGE_ID).try_cast("bigint").alias("page_id"),
        warc.header_value("head", "WARC-Target-URI").alias("url"),
        warc.header_value("head", "WARC-Type").alias("record_type"),
        warc.header_value("head", _REFERS_TO_PAGE_ID)
        .try_cast("bigint")
        .alias("refers_to"),
        expr(
            "IF(record = head, payload, substring(record, length(head) + 1)) AS payload"
        ),
    )


def _write_archive(
    path: str, headers: DataFrame, contents: DataFrame, duplicates: Staged
) -> None:
    """Write the deduplicated payloads, then the headers.

    Only payloads listed in `duplicates` are shuffled. Headers are written last so they never
    reference a missing payload.
    """
    payloads = contents.select("sha256", "payload")
    digests = duplicates.select("sha256")
    deduped = lookup_join(payloads, digests, ["sha256"], "left_anti")
    if duplicates.rows:
        deduped = union_by_name(
            deduped, lookup_join(payloads, digests, ["sha256"], "left_semi").distinct()
        )
    deduped.write.parquet(f"{path}/payloads", compression="zstd")
    headers.write.parquet(f"{path}/heads", compression="zstd")


def _build_record_head(is_revisit: Column, captured_at: datetime) -> Column:
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = format_string(_HTTP_HEADER, "size")
    revisit_fields = {
        "WARC-Profile": lit(warc.REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(date, "original.url", "original.place"),
        "WARC-Refers-To-Target-URI": _escape_newlines("original.url"),
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: col("original.page_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(date, "url", "place"),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_newlines("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        _PAGE_ID: col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(warc.header(fields), http_header).cast("binary")


def _record_id(*key_columns: Column | str) -> Column:
    """Build a name-based UUID from the payload digest and `key_columns`."""
    hex_digest = md5(concat_ws(" ", F.hex("sha256"), *key_columns))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_newlines(url: str) -> Column:
    return replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _sha256(column: str) -> Column:
    return unhex(sha2(column, 256))


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a materialized row id (`place`) to distinguish otherwise identical records."""
    return materialize(df.withColumn("place", monotonically_increasing_id()))


def _assert_filter(condition: Column, message: str) -> Column:
    """Return a filter that passes every row or fails the job, regardless of column pruning."""
    return assert_true(
        condition, concat_ws(" ", lit(message), F.hex("sha256"))
    ).isNull()
