import base64
import datetime
import gzip
import hashlib
import zlib

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    records,
    rows,
    settings_changed,
    read_input_rows,
)
from touchline.llm import frames, jobs, warc
from touchline.llm.captures import (
    assemble_captures,
    assemble_captures_with_members,
    resolve_revisits,
)
from touchline.llm.warc import read_records, write_archives
from touchline.operators.combine import create_small_dataframe

FETCH_SCHEMA = """fetch_id long, url string, fetched_at timestamp, request string, response string, payload binary,
    metadata map<string, string>"""
FETCHED_AT = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)


# All HTTP traffic and archives in this module, including the corrupt ones, are synthetic test data.
def make_fetch_row(fetch_id, payload):
    http_heads = f"GET /{fetch_id} HTTP/1.1", "HTTP/1.1 200 OK"
    return (
        fetch_id,
        f"http://a.example/{fetch_id}",
        FETCHED_AT,
        *http_heads,
        payload,
        {"n": str(fetch_id)},
    )


def make_warc_record(record_type, record_id, *concurrent_ids):
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n {record_id}",
        *(f"WARC-Concurrent-To: {other_id}" for other_id in concurrent_ids),
    ]
    return "\r\n".join(
        ["WARC/1.0", *headers, "Content-Length: 2", "", "ok", "", ""]
    ).encode()


def collect_captures(spark, archive_dir, **options):
    captures_df = assemble_captures(
        with_conflicting_columns(read_records(spark, str(archive_dir))), **options
    )
    record_id_exprs = (
        f"array_join({column}.record_id, ' ')" for column in ("requests", "metadata")
    )
    return rows(
        captures_df.selectExpr("capture_id", "response.record_type", *record_id_exprs)
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_fetches_round_trip_with_deduplicated_payloads(
    spark, target, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    nested_payload = (
        bytes(range(256)) + b"\r\n\r\n" + make_warc_record("response", "<inner>")
    )
    payloads = {
        3: nested_payload,
        None: nested_payload,
        2: nested_payload,
        4: b"",
        5: None,
        6: b"long " * 4_000_000,
    }
    fetches_df = create_small_dataframe(
        spark, [make_fetch_row(*item) for item in payloads.items()], FETCH_SCHEMA
    )
    write_archives(with_conflicting_columns(fetches_df), target, per_file=2)
    result_df = resolve_revisits(
        assemble_captures(read_records(spark, target))
    ).selectExpr(
        "requests[0].http_head",
        "string(original.metadata[0].payload)",
        "coalesce(original.response, response).payload",
        "response.headers['warc-payload-digest']",
    )
    original_metadata = {3: "n: 2\r\n", None: "n: 2\r\n", 5: "n: 4\r\n"}
    expected = []
    for fetch_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
        expected.append(
            (
                f"GET /{fetch_id} HTTP/1.1",
                original_metadata.get(fetch_id),
                payload or b"",
                f"sha1:{digest}",
            )
        )
    assert_same_rows(result_df, expected)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    fetches_df = create_small_dataframe(
        spark, [make_fetch_row(1, b"x"), make_fetch_row(2, b"x")], FETCH_SCHEMA
    ).coalesce(1)
    write_archives(fetches_df, str(tmp_path / "out"), min_revisit_bytes=2)
    [part_file] = (tmp_path / "out").glob("part-*")
    remaining = part_file.read_bytes()
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        lines = decompressor.decompress(remaining).split(b"\r\n")
        remaining = decompressor.unused_data
        assert (
            lines[0] == b"WARC/1.1"
            and b"WARC-Date: 2024-03-01T12:00:00Z" in lines
            and decompressor.eof
        )
        record_types.append(lines[1].split()[1])
    assert (
        part_file.name.endswith(".warc.gz")
        and record_types == [b"request", b"response", b"metadata"] * 2
    )


def test_handles_nulls_duplicate_rows_and_line_breaks_in_url(spark, target):
    bad_url_row = (1, "http://é\r\nWARC-Type: x", *make_fetch_row(1, b"x")[2:])
    write_archives(
        create_small_dataframe(
            spark, [(None,) * 7, bad_url_row, bad_url_row], FETCH_SCHEMA
        ),
        target,
    )
    captures_df = assemble_captures(read_records(spark, target))
    result_df = captures_df.selectExpr(
        "response.url", "size(requests)", "size(metadata)"
    )
    assert_same_rows(
        result_df,
        [("about:blank", 0, 0), *[("http://%C3%A9%0D%0AWARC-Type:%20x", 1, 1)] * 2],
    )


def test_resolves_links_bidirectionally_transitively_and_across_files(spark, tmp_path):
    records_a = [
        ("warcinfo", "i"),
        ("response", "r1", "q1"),
        ("metadata", "m1", "q1"),
        ("request", "q2", "r3", "r2"),
    ]
    records_b = [
        ("request", "q1"),
        ("metadata", "m2", "r1"),
        ("revisit", "r2"),
        ("resource", "r3"),
    ]
    records_b += [("request", "q4", "r4")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_warc_record(*fields) for fields in [*records_a, records_b[0]])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(make_warc_record(*fields) for fields in records_b))
    )
    expected = [("r1", "response", "q1", "m1 m2"), ("r2", "revisit", "q2", "")]
    expected += [("r3", "resource", "", ""), ("q4", None, "q4", "")]
    assert_same_rows(collect_captures(spark, tmp_path), expected)


def test_large_capture_caps_nested_records_and_returns_all_members_separately(
    spark, tmp_path
):
    metadata_ids = sorted(f"m{i}" for i in range(200))
    metadata_records = b"".join(
        make_warc_record("metadata", record_id, "r") for record_id in metadata_ids
    )
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("response", "r")
        + metadata_records
        + make_warc_record("request", "z", "r")
    )
    captures_df, members_df = assemble_captures_with_members(
        read_records(spark, str(tmp_path)), nested_records=50
    )
    result_df = captures_df.select(
        "capture_id", "n_members", "requests.record_id", "metadata.record_id"
    )
    assert rows(result_df.toDF(*"abcd")) == [("r", 201, ["z"], metadata_ids[:49])]
    assert_same_rows(
        members_df.select("capture_id", "record.record_id"),
        [("r", record_id) for record_id in [*metadata_ids, "z"]],
    )


def test_streamed_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    payloads = [
        bytes(range(256)) * 300,
        b"\r\n\r\n\r",
        b"",
        b"\n",
        make_warc_record("response", "<inner>"),
    ]
    fetches_df = create_small_dataframe(
        spark, [make_fetch_row(*item) for item in enumerate(payloads)], FETCH_SCHEMA
    )
    write_archives(fetches_df, archive_dir := f"{tmp_path}/a b")
    (tmp_path / "a b/plain.warc").write_bytes(
        b"".join(make_warc_record("resource", i) for i in range(300))
    )
    whole_file_rows = sorted(map(repr, rows(read_records(spark, archive_dir))))
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 0)
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert (
            len(whole_file_rows) == 315
            and sorted(map(repr, rows(read_records(spark, archive_dir))))
            == whole_file_rows
        )


def test_sample_pages_round_trip_with_sizes_and_digests(spark, sample, target):
    pages = sorted(read_input_rows(sample, "pages"), key=lambda page: page["page_id"])
    first_url_by_payload = {}
    expected = []
    fetches = [
        make_fetch_row(page["page_id"], page["html"] and page["html"].encode())
        for page in pages
    ]
    for _, url, *_, payload, _ in fetches:
        original_url = first_url_by_payload.setdefault(payload := payload or b"", url)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_original = (
            ("response", None) if original_url == url else ("revisit", original_url)
        )
        expected.append((url, len(payload), digest, *type_and_original))
    result_df = jobs.archive_and_verify(
        create_small_dataframe(spark, fetches, FETCH_SCHEMA), target
    )
    columns = (
        "response.url",
        "payload_bytes",
        "payload_digest",
        "response.record_type",
        "original.response.url AS of",
    )
    assert_same_rows(result_df.selectExpr(*columns), expected)


@pytest.mark.parametrize("whole_file_bytes", [warc.WHOLE_FILE_BYTES, 0])
def test_reports_corruption_after_valid_records(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    valid_record = make_warc_record("response", "r")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-5])
    (tmp_path / "garbled.warc").write_bytes(valid_record + b"nonsense")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    actual = records(read_records(spark, str(tmp_path)))
    assert [row["record_type"] for row in actual] == ["response", "damaged"] * 3


def test_empty_input_returns_no_captures(spark, target):
    write_archives(create_small_dataframe(spark, [], FETCH_SCHEMA), target)
    assert rows(resolve_revisits(assemble_captures(read_records(spark, target)))) == []
