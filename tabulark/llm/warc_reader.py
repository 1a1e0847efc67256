"""Reader for Zstandard-compressed web archives (``.warc.zst``). Each file is read by a single task.

A file may start with a skippable frame containing a dictionary, which may itself be compressed. Each subsequent frame
contains one WARC record. Other skippable frames are ignored.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

SUFFIX = ".warc.zst"
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Headers that the WARC standard requires for all records and for specific record types.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
_FIELD = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_BLANK_LINE = b"\r\n\r\n"
_MAX_FRAME_HEADER_BYTES = 18
_RUN_LENGTH_BLOCK = 1
_BUFFER_BYTES = 2**22


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 2**28,
    max_loaded_bytes: int = 2**27,
) -> DataFrame:
    """Recursively read the archives under a directory.

    Returns one row per frame: ``path``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, ``headers`` and
    ``http_headers`` (both keyed by lowercase name), ``payload`` and ``error``. If a record is corrupt, violates the
    standard or exceeds ``max_record_bytes``, only ``path``, ``offset`` and ``error`` are set, and reading resumes at
    the next frame.

    Spark loads files up to ``max_loaded_bytes``. Larger files are streamed from any filesystem ``pyarrow.fs`` supports.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    loaded_df = files_df.where(col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    streamed_df = files_df.where(col("length") > max_loaded_bytes).select(
        "path", lit(None).cast("binary")
    )
    return loaded_df.union(streamed_df).mapInArrow(
        partial(_read_files, limit=max_record_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(path)
            ) as stream:
                for record in _iter_records(stream, limit):
                    rows.append({"path": path, **record})
                    buffered_bytes += len(record.get("payload", b"")) + 1_000
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(path: str) -> BinaryIO:
    fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


def _iter_records(stream: BinaryIO, limit: int) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        magic_number = int.from_bytes(magic, "little")
        try:
            if magic == zstandard.FRAME_HEADER:
                yield {
                    "offset": offset,
                    **_parse_record(_decode_frame(stream, offset, decompressor, limit)),
                }
            elif magic_number & ~0xF == SKIPPABLE_MAGIC:
                content = _read(
                    stream, int.from_bytes(_read(stream, 4, limit), "little"), limit
                )
                if magic_number == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, limit)
            else:
                raise ValueError("no Zstandard frame starts here")
        except (ValueError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            _seek_frame(stream, offset + 1)


def _create_decompressor(dictionary: bytes, limit: int) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decode_frame(
            io.BytesIO(dictionary), 0, zstandard.ZstdDecompressor(), limit
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read(stream: BinaryIO, size: int, limit: int) -> bytes:
    if size > limit:
        raise ValueError(f"the frame exceeds {limit} bytes")
    if len(data := stream.read(size)) < size:
        raise ValueError("the file ends inside a frame")
    return data


def _decode_frame(
    stream: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    """Decompress one frame block by block so that ``limit`` bounds memory use. Leave the stream at the frame's end."""
    stream.seek(offset)
    header_size = zstandard.frame_header_size(stream.read(_MAX_FRAME_HEADER_BYTES))
    stream.seek(offset)
    header = _read(stream, header_size, limit)
    decoder = decompressor.decompressobj()
    content = bytearray()
    decoder.decompress(header)
    is_last = False
    while not is_last:
        block_header = _read(stream, 3, limit)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        size = 1 if header_bits >> 1 & 3 == _RUN_LENGTH_BLOCK else header_bits >> 3
        content += decoder.decompress(block_header + _read(stream, size, limit))
        if len(content) > limit:
            raise ValueError(f"the frame exceeds {limit} bytes")
    if zstandard.get_frame_parameters(header).has_checksum:
        decoder.decompress(_read(stream, 4, limit))
    return bytes(content)


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the next frame's magic number, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(_BUFFER_BYTES)
        if (pos := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(start + pos)
        if pos >= 0 or len(chunk) < _BUFFER_BYTES:
            return
        start += _BUFFER_BYTES - len(zstandard.FRAME_HEADER)


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record and validate its version, headers, content length and digests."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, headers, is_well_formed = _parse_headers(raw_headers)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record has no WARC version line")
    if not is_well_formed:
        raise ValueError("a header line is malformed")
    record_type = headers.get("warc-type")
    if missing := [
        name
        for name in (
            *_REQUIRED_HEADERS,
            *_REQUIRED_HEADERS_BY_TYPE.get(record_type, ()),
        )
        if not headers.get(name)
    ]:
        raise ValueError(f"the record lacks {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ValueError("warc-date is malformed")
    block = body.removesuffix(_BLANK_LINE)
    content_length = headers["content-length"]
    if (
        len(block) == len(body)
        or not content_length.isdecimal()
        or int(content_length) != len(block)
    ):
        raise ValueError("content-length doesn't lead to the end of the record")
    _check_digest(headers, "warc-block-digest", block)
    payload, http_headers = block, None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers, _ = _parse_headers(raw_http_headers)
    if record_type != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the start line, the headers (repeated ones joined by commas) and whether all header lines were valid."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    matches = [_FIELD.fullmatch(line) for line in lines]
    headers = {}
    for match in filter(None, matches):
        name, value = match[1].lower(), match[2].strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, all(matches)


def _check_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    """Verify a hex or Base32 digest. Skip the check if the header is missing or the algorithm is unsupported."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"{header_name} doesn't match")
