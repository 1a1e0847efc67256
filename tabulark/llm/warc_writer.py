"""Write web pages to Zstandard-compressed web archives and extract pages from archived records."""

import hashlib
import string
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)

from tabulark import storage
from tabulark.frames import repartition_if_small
from tabulark.llm.batches import split_batches
from tabulark.llm.corpus import document_key, sanitize_text, with_group_totals
from tabulark.llm.warc_reader import DICTIONARY_MAGIC, SKIPPABLE_MAGIC, SUFFIX
from tabulark.operators.joins import hint_build_side

_DICTIONARY_BYTES = 2**16
_SAMPLE_PAGES, _SAMPLE_PAGE_BYTES = 1_000, 2**14
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1_000,
    date: datetime | None = None,
    file_bytes: int = 2**25,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Files roll over after the record that reaches ``file_bytes``, so file size doesn't depend on the partitioning
    and Spark can load them from any filesystem.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID is stored as a response and
    the others as revisit records that refer to it. Null HTML is treated as empty, a null or empty URL becomes
    ``about:blank``, and null IDs sort first. Duplicate rows produce identical records. All records are timestamped
    with ``date``, which defaults to the current time.
    """
    spark = pages.sparkSession
    timestamp = f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    url = sanitize_text("url").alias("url")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads_df = repartition_if_small(
        pages.select(document_key("page_id", "html").alias("document"), url, payload)
    )
    large_df = payloads_df.filter(octet_length("payload") >= revisit_bytes)
    digests_df = storage.stage(
        large_df.select(
            "document", unhex(sha2("payload", 256)).alias("digest")
        ).distinct()
    )
    with_original_df = with_group_totals(
        digests_df, ["digest"], original=(F.max, col("document"))
    )
    revisits_df = storage.stage(
        with_original_df.filter(col("document") != col("original")).drop("digest")
    )

    compress = partial(
        _compress,
        dictionary=_train_dictionary(payloads_df, pages.count(), timestamp),
        stamp=timestamp,
        limit=file_bytes,
    )
    files_df = payloads_df.join(
        hint_build_side(revisits_df), "document", "left"
    ).mapInArrow(compress, "frames binary")
    # Spark's text writer copies bytes unchanged and commits files safely on any filesystem, even if tasks fail.
    # It requires a separator after each row, so use an empty skippable frame, which all readers ignore.
    separator = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
    writer = files_df.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=separator)
    for name in storage.list_dir(spark, path):
        if name.endswith(".txt"):
            storage.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{SUFFIX}"
            )


def archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by :func:`write_archives`, failing on any corrupt record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` (for a
    revisit, the ID of the page that stores its payload), ``url`` and ``html`` (null for a revisit).
    """

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    is_response = col("record_type") == "response"
    headers = col("headers")
    error_expr = raise_error(concat_ws(": ", "path", "offset", "error"))
    content_length = col("http_headers")["content-length"].cast("long")
    return records.filter(
        when(col("error").isNull(), True).otherwise(error_expr)
    ).select(
        parse_page_id(col("record_id")).alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def _train_dictionary(df: DataFrame, n_rows: int, stamp: str) -> bytes:
    """Train a compression dictionary on a fixed-size sample. It only affects file size and is empty for tiny tables."""
    sample_df = df.sample(min(_SAMPLE_PAGES / max(n_rows, 1), 1.0), seed=0)
    truncated_df = sample_df.withColumn(
        "payload", substring("payload", 1, _SAMPLE_PAGE_BYTES)
    )
    records = [
        _serialize_record(stamp, **row)
        for row in truncated_df.limit(2 * _SAMPLE_PAGES).toArrow().to_pylist()
    ]
    if len(records) < 10 or sum(map(len, records)) < 2 * _DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _compress(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, stamp: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per output file: the dictionary frame, if any, followed by one frame per record."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    compressed_dict = zstandard.compress(dictionary)
    dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        if dictionary
        else b""
    )
    frames = bytearray()
    for batch in split_batches(batches, column="payload"):
        for row in batch.to_pylist():
            frames += compressor.compress(_serialize_record(stamp, **row))
            if len(dict_frame) + len(frames) >= limit:
                yield pa.record_batch({"frames": [dict_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"frames": [dict_frame + frames]})


def _serialize_record(
    stamp: str, document: dict, url: str, payload: bytes, original: dict | None = None
) -> bytes:
    raw_http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = raw_http_headers.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(document),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": _record_id(original)}
            if original
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    raw_headers = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{raw_headers}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(document: dict) -> str:
    return f"<urn:page:{document['id']}:{document['text_hash'] % 2**64:016x}>"
