import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from latebird.llm import jobs
from latebird.llm.index_merge import loser_tree_merge
from latebird.llm.warc import (
    ArchiveLayout,
    fetch_records,
    read_archive,
    read_captures,
    write_archive,
)
from latebird.llm.warc_records import format_record, parse_records, url_key
from tests.llm.corpus import (
    by_id,
    losing_executors,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

TINY_LAYOUT = ArchiveLayout(file_bytes=6000, fan_in=4, block_lines=3, blocks_per_task=9)


def pages(spark, rows):
    schema = "page_id long, url string, html string, seen timestamp"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def expected_records(rows, min_revisit_bytes=0):
    first_id_by_payload, records = {}, {}
    for page_id, _, html, *_ in sorted(rows):
        payload = (html or "").encode()
        may_revisit = len(payload) >= min_revisit_bytes
        original_id = (
            first_id_by_payload.setdefault(payload, page_id) if may_revisit else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[page_id] = (len(payload), digest, *type_and_ref)
    return records


def summarise_records(records):
    return by_id(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 4 + [
        None,
        "",
        "not a url\r\nWARC-Type: x",
        "http://é.example/ä",
    ]
    urls += ["https://WWW.b.example:443/p?b=2&a=1#top", "http://b.example/p?a=1&b=2"]
    urls += ["http://a.b.example"]
    bodies = [
        None,
        "",
        "é\x00\r\n\r\nWARC/1.1\r\n",
        random_text(0, 50_000),
        *(random_text(n, 30) for n in range(90)),
    ]
    timestamps = [None, *(datetime(2020, 1, day, 5, tzinfo=UTC) for day in range(1, 9))]
    return [
        (n, rng.choice(urls), bodies[n % len(bodies)], rng.choice(timestamps))
        for n in range(-20, 180)
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    dirty_rows = [*rows, rows[0], (None, "http://lost.example", "x", None)]
    write_archive(
        pages(spark, dirty_rows), str(archive_dir), "seen", layout=TINY_LAYOUT
    )
    return archive_dir


def test_round_trip(spark, rows, archive):
    records = read_archive(spark, str(archive))
    assert summarise_records(records) == expected_records(rows)
    bodies = {page_id: (html or "").encode() for page_id, _, html, _ in rows}
    for record in records.filter("record_type = 'response'").collect():
        assert record.payload == bodies[record.page_id]
    warc_file = next(archive.glob("records/*.warc.gz"))
    assert gzip.decompress(warc_file.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: re"
    )


def test_multi_pass_merge_sorts_all_captures(spark, rows, archive):
    assert len(list(archive.glob("records/*.warc.gz"))) > TINY_LAYOUT.fan_in
    captures = read_captures(spark, str(archive)).orderBy("position").collect()
    assert [tuple(capture)[:3] for capture in captures] == sorted(
        (
            url_key(url),
            f"{captured_at or datetime(1970, 1, 1):%Y-%m-%dT%H:%M:%SZ}",
            page_id,
        )
        for page_id, url, _, captured_at in rows
    )


def test_url_lookup_fetches_matching_records(spark, rows, archive):
    captures = read_captures(spark, str(archive), "http://b.example/p?a=1&b=2")
    expected_ids = {page_id for page_id, url, *_ in rows if "/p?" in (url or "")}
    expected = {
        key: row for key, row in expected_records(rows).items() if key in expected_ids
    }
    assert summarise_records(fetch_records(captures, str(archive))) == expected


def test_small_payloads_skip_dedup_and_rerun_overwrites_archive(
    spark, rows, tmp_path, as_if_large
):
    write_archive(pages(spark, rows), str(tmp_path), min_revisit_bytes=40)
    assert summarise_records(read_archive(spark, str(tmp_path))) == expected_records(
        rows, 40
    )
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
    assert read_captures(spark, str(tmp_path)).count() == 0


def test_job_round_trips_every_page_despite_executor_loss(spark, small_data):
    source_rows = [
        tuple(page.values()) for page in read_table_rows(small_data, "pages")
    ]
    with losing_executors(spark):
        assert summarise_records(
            jobs.archived_pages(spark, small_data)
        ) == expected_records(source_rows)


def test_rejects_corrupt_records():
    page = {
        "page_id": 1,
        "url": None,
        "date": "",
        "payload": b"intact",
        "original": None,
    }
    record = format_record(page)
    # Deliberately corrupt inputs: an altered payload, a truncated record and non-WARC data.
    for corrupt in (record.replace(b"intact", b"broken"), record[:-7], b"<html>"):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt)))


def test_url_key():
    assert (
        url_key("HTTPS://me@www.Example.com:443/A?z=1&b=2#x")
        == "com,example)/a?b=2&z=1"
    )
    assert url_key("http://blog.example.com:8080") == "com,example,blog:8080)/"


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)
