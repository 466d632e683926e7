"""Tests that WARC archives round-trip exactly, are deterministic and are readable only after commit."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest

from cardloom.llm.jobs import read_corpus_table, warc_round_trip
from cardloom.llm.warc import ArchiveSettings, read_archives, write_archives
from cardloom.llm.warc_files import build_page_record, read_pages, write_files
from cardloom.operators.reshape import create_local_frame
from tests.llm.corpus import collect_row_counts, generate_text, add_conflicting_columns

SMALL_FILE_SETTINGS = ArchiveSettings(file_bytes=8_000, min_shards=3)

# The forged header and record are synthetic inputs that test protection against header and record injection.
PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://a.test/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀",
    ),
    (4, "http://a.test/long", generate_text(4, 50_000)),
    (5, "http://a.test/twice", "twice"),
    (5, "http://a.test/twice", "twice"),
    (5, "http://a.test/other", "<p>same</p>"),
    (None, "http://a.test/no-id", "no id"),
    (2**63 - 1, "http://a.test/last", "no id"),
    *(
        (
            page_id,
            f"http://b.test/{page_id}",
            generate_text(page_id, 80) if page_id % 3 else "<p>same</p>",
        )
        for page_id in range(9, 400)
    ),
]


def pages(spark, rows, num_partitions=3):
    return add_conflicting_columns(
        create_local_frame(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(num_partitions)
    )


def compute_expected_records(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields
        first_id_by_payload.setdefault(payload, page_id)


def archives(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, min_revisit_bytes):
    output_dir = str(tmp_path / "with space")
    write_archives(
        pages(spark, PAGES),
        output_dir,
        ArchiveSettings(min_revisit_bytes=min_revisit_bytes),
    )
    records_df = read_archives(spark, output_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_row_counts(records_df, *columns) == Counter(
        compute_expected_records(PAGES, min_revisit_bytes)
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[1], urls[3]) == (
        "about:blank",
        "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    )


def test_files_roll_over_by_size_in_id_order_deterministically(spark, tmp_path):
    manifest = sorted(
        write_archives(
            pages(spark, PAGES), str(tmp_path / "a"), SMALL_FILE_SETTINGS
        ).collect()
    )
    write_archives(
        pages(spark, PAGES[::-1], 7), str(tmp_path / "b"), SMALL_FILE_SETTINGS
    )
    files = archives(tmp_path / "a")
    assert files == archives(tmp_path / "b") and not list(tmp_path.rglob("*.open"))
    assert [entry.sha256 for entry in manifest] == [
        hashlib.sha256(data).hexdigest() for data in files.values()
    ]
    assert all(
        len(files[entry.file]) <= 8_000 or entry.records == 1 for entry in manifest
    )
    assert 1 < len({name[:6] for name in files}) < len(files)

    content = gzip.decompress(b"".join(files.values())).decode()
    page_ids = list(map(int, re.findall(r"WARC-Page-ID: (\d+)", content)))
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", content)
    assert page_ids == sorted(page_ids) and len(set(record_ids)) == len(PAGES) + len(
        files
    )
    assert set(re.findall(r"WARC-Refers-To: (\S+)", content)) < set(record_ids)


def test_writes_are_idempotent_and_reads_detect_corruption(spark, tmp_path):
    record = build_page_record(
        {"page_id": 1, "url": None, "payload": b"payload"},
        None,
        0,
        SMALL_FILE_SETTINGS.captured,
    )
    attempts = [
        write_files(
            iter([(1, record)]), tmp_path.as_uri(), 0, 99, SMALL_FILE_SETTINGS.captured
        )
        for _ in range(2)
    ]
    [first_entry], [second_entry] = attempts
    assert first_entry == second_entry and [
        path.name for path in tmp_path.iterdir()
    ] == [first_entry["file"]]
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    with pytest.raises(ValueError, match="as many records"):
        list(read_pages(tmp_path.as_uri(), first_entry["file"], 2))
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(record).replace(b"\npayload", b"\npaylaod"))
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_pages(tmp_path.as_uri(), "bad.warc.gz", 1))


def test_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_job_returns_one_record_per_page(spark, small_dir):
    expected = compute_expected_records(
        read_corpus_table(spark, small_dir, "pages").collect()
    )
    assert collect_row_counts(
        warc_round_trip(spark, small_dir).drop("file")
    ) == Counter(record[:-1] for record in expected)
