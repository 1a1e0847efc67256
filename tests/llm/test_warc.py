import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from tabulark.llm import jobs
from tabulark.llm.warc_reader import read_archives
from tabulark.llm.warc_writer import archived_pages, write_archives
from tests.llm.conftest import LONG_TEXT, generate_text
from tests.support import assert_same_rows, connect_duckdb, write_tables

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(body, **overrides):
    """Build a synthetic WARC record without using the library's writer."""
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2024-05-01T12:00:00Z",
        "WARC_Target_URI": "https://example.org/",
        "WARC_Block_Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(body).digest()).decode(),
        "X_Note": "folded\r\n\tline",
        "content_length": len(body),
    }
    lines = [
        f"{name.replace('_', '-')}: {value}"
        for name, value in (headers | overrides).items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize(
    "pack, max_loaded_bytes", [(bytes, 2**20), (zstandard.compress, 0)]
)
def test_reads_dictionary_from_in_memory_and_streamed_files(
    spark, tmp_path, pack, max_loaded_bytes
):
    bodies = [
        b"",
        b"\0" * 400_000,
        b"\r\n\r\nWARC/1.0\r\n",
        *(generate_text(seed, 200).encode() for seed in range(60)),
    ]
    dictionary = zstandard.train_dictionary(
        2048, [make_warc_record(body) for body in bodies[3:]]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = make_skippable_frame(0x184D2A51, b"ignored").join(
        compressor.compress(make_warc_record(body)) for body in bodies
    )
    (tmp_path / "a b.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes())) + frames
    )
    rows = read_archives(
        spark, str(tmp_path), max_loaded_bytes=max_loaded_bytes
    ).collect()
    assert [(row.payload, row.error) for row in rows] == [
        (body, None) for body in bodies
    ]
    assert rows[0].headers["x-note"] == "folded line"


def test_reports_corrupt_records_and_keeps_valid_records(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(make_warc_record(b"good"))
    # Deliberately corrupt frames, each paired with a substring of the expected error.
    corrupt_cases = [
        (compress(make_warc_record(b"x", content_length=2)), "content-length"),
        (compress(make_warc_record(b"x") * 2), "content-length"),
        (compress(make_warc_record(b"x")[:-4]), "content-length"),
        (compress(make_warc_record(b"x", WARC_Record_ID=None)), "lacks warc-record-id"),
        (compress(make_warc_record(b"x", WARC_Type="revisit")), "lacks warc-profile"),
        (compress(make_warc_record(b"x", WARC_Date="May")), "warc-date"),
        (compress(make_warc_record(b"x", X_Note="a\r\nno colon")), "malformed"),
        (
            compress(make_warc_record(b"x", WARC_Payload_Digest="sha256:00")),
            "warc-payload-digest",
        ),
        (compress(b"HTTP/1.1 200 OK\r\n\r\n"), "version"),
        (compress(make_warc_record(b"x" * 10**6)), "exceeds"),
        (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), "checksum"),
        (b"plain rubbish", "no Zstandard frame"),
        (valid_frame[:-20], "ends inside"),
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(
        b"".join(valid_frame + frame for frame, _ in corrupt_cases)
    )
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_archives(spark, str(tmp_path), max_record_bytes=10**5)
    rows = records_df.collect()
    assert [row.payload for row in rows[::2]] == [b"good"] * len(corrupt_cases)
    assert all(
        reason in row.error
        for row, (_, reason) in zip(rows[1::2], corrupt_cases, strict=True)
    )
    with pytest.raises(Exception, match="content-length"):
        archived_pages(records_df).collect()


def test_edge_case_pages_round_trip(spark, corpus, tmp_path, tiny_blocks):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nWARC-Type: x é", "\r\n\r\n\0🙂"),
        (4, "u", LONG_TEXT),
    ]
    rows += [
        (5, "u", "x" * 999),
        (6, "u", "x" * 999),
        (None, "u", "alone"),
        (-7, "u", LONG_TEXT),
    ]
    rows += [
        (page_id, "u", "é" * 500)
        for page_id in (None, 10, 10, 400, 400, *range(100, 300))
    ]
    write_archives(corpus(rows, PAGE_SCHEMA), str(tmp_path / "out"))

    def build_expected_row(page_id, html):
        original_id = (
            4
            if page_id == -7
            else 400 if html.startswith("é") and page_id != 400 else None
        )
        digest = hashlib.sha1(html.encode()).hexdigest()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(html.encode()),
            digest,
            record_type,
            original_id,
            None if original_id else html,
        )

    pages = archived_pages(read_archives(spark, str(tmp_path / "out"))).collect()
    assert Counter((*row[:5], row.html) for row in pages) == Counter(
        build_expected_row(row[0], row[2] or "") for row in rows
    )
    assert {row.url for row in pages} == {
        "about:blank",
        "u",
        "a%0D%0AWARC-Type:%20x%20%C3%A9",
    }


def test_output_is_readable_by_standard_zstd_decoder(corpus, tmp_path):
    write_archives(
        corpus(
            [(seed, "u", generate_text(seed, 400)) for seed in range(100)], PAGE_SCHEMA
        ),
        str(tmp_path / "out"),
    )
    content = b""
    for file in (tmp_path / "out").glob("*.warc.zst"):
        stream = io.BytesIO(file.read_bytes())
        magic, size = struct.unpack("<II", stream.read(8))
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(stream.read(size))
        )
        content += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(stream, read_across_frames=True)
            .readall()
        )
    assert content.count(b"WARC/1.1\r\n") == 100


def test_splits_large_partitions_into_files_with_embedded_dictionary(
    spark, corpus, tmp_path
):
    rows = [(seed, "u", generate_text(seed, 400)) for seed in range(400)]
    write_archives(corpus(rows, PAGE_SCHEMA), str(tmp_path / "out"), file_bytes=40_000)
    files = [file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")]
    assert len(files) > 2 * spark.sparkContext.defaultParallelism
    assert all(
        len(file) < 42_000 and file.startswith(struct.pack("<I", 0x184D2A5D))
        for file in files
    )
    pages_df = archived_pages(read_archives(spark, str(tmp_path / "out")))
    assert (
        sorted(map(tuple, pages_df.select("page_id", "url", "html").collect())) == rows
    )


def test_empty_input_round_trip(spark, corpus, tmp_path):
    write_archives(corpus([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert archived_pages(read_archives(spark, str(tmp_path / "out"))).isEmpty()


def test_job_matches_reference_sql_with_duplicate_pages(spark, medium_dir, tmp_path):
    pages = [
        row.asDict()
        for row in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    ]
    duplicates = [
        page | {"page_id": -1 - index} for index, page in enumerate(pages[::3] * 2)
    ]
    data_dir = write_tables(tmp_path, medium_dir, pages=pages + duplicates)
    expected = connect_duckdb(data_dir).sql(jobs.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(jobs.archive_round_trip(spark, data_dir).toArrow(), expected)
