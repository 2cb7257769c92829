import gzip
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.content_archive import ContentArchive
from skyledger.llm.warc import capture_pages, read_warc_files, write_warc_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    write_data_folder,
    make_df,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Synthetic pages, including WARC header injection attempts.
FORGED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
EDGE_CASE_PAGES = [
    *(
        (page_id, "http://example.org/é", "é" * 500)
        for page_id in (9_009, 10_000, 9_001, 9_001)
    ),
    *((page_id, None, "x" * 999) for page_id in (9_002, 9_003)),
    *((page_id, "", html) for page_id, html in enumerate(EDGE_CASE_TEXTS, 9_100)),
    (None, "http://example.org/", "é" * 500),
    (9_004, f"http://example.org/{FORGED_WARC_HEADER}", FORGED_WARC_HEADER),
    *[(9_005, "http://example.org/long", "<p>long</p>" * 300_000)] * 2,
]


def make_warc_record(content_type, block):
    header = b"WARC/1.0\r\ncontent-type:  %b\r\nCONTENT-LENGTH: %d\r\n\r\n" % (
        content_type,
        len(block),
    )
    return header + block


# Synthetic records that mimic third-party writers and contain non-UTF-8 bytes.
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\n\xe2"
THIRD_PARTY_RECORDS = [
    make_warc_record(b"image/png", BINARY_PAYLOAD),
    make_warc_record(
        b"Application/HTTP", b"HTTP/1.0 200 \xff\xf0\r\n\r\n" + BINARY_PAYLOAD
    ),
    make_warc_record(b"application/http", b"GET / HTTP/1.0\r\n"),
    make_warc_record(b"text/plain", b""),
]


def make_records_df(spark, records):
    return spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))


def brute_force(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        later_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and (other_id or 0) > (page_id or 10**9)
        ]
        original_id = max(later_ids) if later_ids and len(payload) >= 1000 else None
        record_type = "revisit" if original_id else "response"
        yield page_id, len(payload), sha1(payload).hexdigest(), record_type, original_id


def test_archive_lists_every_page(spark, tmp_path, test_data):
    pages = read_sample_rows(test_data, "pages") + EDGE_CASE_PAGES
    listing_df = queries.warc_archive(spark, write_data_folder(tmp_path, pages=pages))
    assert collect_sorted_rows(listing_df.drop("url")) == sort_rows(brute_force(pages))


def test_warc_files_are_well_formed_and_round_trip(spark, tmp_path):
    records = capture_pages(make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), NOON)
    for (record,) in records.collect():
        header, _, block = record.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
        fields = BytesHeaderParser().parsebytes(header)
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Date"] == "2024-03-01T12:00:00Z"
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Refers-To" in fields)
    records = records.union(make_records_df(spark, THIRD_PARTY_RECORDS))
    write_warc_files(records, str(tmp_path / "files"), records_per_file=3)
    assert collect_sorted_rows(
        read_warc_files(spark, str(tmp_path / "files"))
    ) == collect_sorted_rows(records)


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    gzip_members = b"".join(
        gzip.compress(record + b"\r\n\r\n") for record in THIRD_PARTY_RECORDS * 2
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip_members)
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store(read_warc_files(spark, str(tmp_path / "crawl.warc.gz")))
    new_record = make_warc_record(b"image/gif", BINARY_PAYLOAD)
    archive.store(make_records_df(spark, [*THIRD_PARTY_RECORDS, new_record, None]))
    assert collect_sorted_rows(archive.records()) == sort_rows(
        zip([*THIRD_PARTY_RECORDS * 2, new_record])
    )
    assert pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist() == [
        BINARY_PAYLOAD
    ]
    assert archive.faults().isEmpty()


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    valid_archive = ContentArchive(spark, str(tmp_path / "sound"))
    valid_archive.store(make_records_df(spark, THIRD_PARTY_RECORDS))
    # Copy the archive and deliberately corrupt its payloads.
    spark.read.parquet(f"{valid_archive.folder}/heads").write.parquet(
        f"{tmp_path}/copy/heads"
    )
    payloads = spark.read.parquet(f"{valid_archive.folder}/payloads")
    payloads.selectExpr("digest", "X'00' AS payload").write.parquet(
        f"{tmp_path}/copy/payloads"
    )
    corrupted_archive = ContentArchive(spark, f"{tmp_path}/copy")
    assert collect_sorted_rows(corrupted_archive.faults(), "fault") == [("damaged",)]
    with pytest.raises(Exception, match="missing or damaged"):
        corrupted_archive.records().collect()


def test_reads_exact_records_from_plain_and_gzip_files(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n",
        b"\r\n" * 5,
        b"\r\r\n\r\n\r",
        b"\xef\xbb\xbf\xff",
        BINARY_PAYLOAD,
    ]
    records = [
        make_warc_record(b"text/plain", block)
        for block in (*blocks, b"x\r\n\r\n" * 30_000)
    ]
    content = b"".join(record + b"\r\n\r\n" for record in records)
    compressed = gzip.compress(content)
    files = {
        "a.warc": content,
        "b.warc.gz": compressed,
        "c.warc.gz": compressed,
        "unnamed": compressed,
    }
    for name, file_bytes in {
        **files,
        "empty.warc.gz": gzip.compress(b""),
        "empty.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(file_bytes)
    actual_df = read_warc_files(spark, str(tmp_path))
    assert collect_sorted_rows(actual_df) == sort_rows(zip(records * len(files)))


@pytest.mark.parametrize(
    "name, pack", [("cut.warc", bytes), ("cut.warc.gz", gzip.compress)]
)
def test_truncated_file_raises_on_read(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(THIRD_PARTY_RECORDS[0][:-1]))
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc_files(spark, str(tmp_path)).collect()
