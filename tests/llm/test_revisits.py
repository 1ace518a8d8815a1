"""Test WARC parsing and revisit resolution, using synthetic records."""

import gzip
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PythonException

from coldslate.llm.queries import revisit_digests
from coldslate.llm.revisits import resolve_revisits
from coldslate.llm.warc import parse_records, read_records
from tests.llm.support import with_clashing_columns
from tests.support.compare import make_dataframe, rows
from tests.test_retries import fail_first_attempt

SITE = "http://example.org"
START = datetime(2024, 3, 10, tzinfo=UTC)


def make_warc_record(
    record_id: str,
    path: str,
    seconds: int,
    status: int,
    headers="",
    body=b"",
    extra="",
    line_end="\r\n",
) -> bytes:
    message = (
        f"HTTP/1.1 {status} Reason{headers}\r\n\r\n".replace("\r\n", line_end).encode()
        + body
    )
    timestamp = START + timedelta(seconds=seconds)
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {'revisit' if status == 304 else 'response'}\r\n"
        f"WARC-Record-ID: {record_id}\r\nWARC-Target-URI: {SITE}{path}\r\n"
        f"WARC-Date: {timestamp:%Y-%m-%dT%H:%M:%SZ}{extra}\r\nContent-Length: {len(message)}\r\n\r\n"
    )
    return warc_header.encode() + message + b"\r\n\r\n"


def resolve(spark, records: list[bytes | None]):
    records_df = fail_first_attempt(
        make_dataframe(spark, zip(records), "record binary").coalesce(2)
    )
    return resolve_revisits(with_clashing_columns(parse_records(records_df)))


def test_handles_cache_validators_and_edge_case_records(spark):
    etag_1 = '\r\nETag: "1"'
    etag_2 = '\r\nETag: "2"'
    last_modified = "\r\nLast-Modified: Monday"
    payload = bytes(range(256)) * 4000 + b"\r\n\r\n"
    records = [
        make_warc_record("early", "/a", 0, 304, etag_1),
        *[make_warc_record("first", "/a", 1, 200, etag_1 + last_modified, payload)] * 2,
        make_warc_record("tied", "/a", 1, 304, etag_1),
        *[make_warc_record("weak", "/a/?utm_source=x#top", 2, 304, '\r\netag: W/"1"')]
        * 2,
        make_warc_record(
            "cut", "/a", 3, 200, etag_2, b"half", "\r\nWARC-Truncated: time"
        ),
        make_warc_record("error", "/a", 3, 503, etag_2, b"busy"),
        make_warc_record("changed", "/a", 4, 304, etag_2 + last_modified),
        make_warc_record("dated", "/a", 5, 304, last_modified),
        make_warc_record("b1", "/b", 1, 200, body=b"old"),
        make_warc_record("b2", "/b", 1, 200),
        make_warc_record("bare", "/b", 2, 304),
        make_warc_record("tagged", "/b", 2, 304, etag_1),
        make_warc_record("timeless", "/b", 2, 304).replace(b"2024", b"soon"),
        make_warc_record("homeless", "/b", 2, 304).replace(b"http:", b"dns:"),
        None,
        b"\xff no record",
    ]
    assert rows(
        resolve(spark, records), "record_id", "outcome", "original_id", "payload"
    ) == [
        ("bare", "resolved", "b2", b""),
        ("changed", "validator_mismatch", "first", None),
        ("dated", "resolved", "first", payload),
        ("early", "no_original", None, None),
        ("homeless", "no_original", None, None),
        ("tagged", "unverifiable", "b2", None),
        ("tied", "no_original", None, None),
        ("timeless", "no_original", None, None),
        *[("weak", "resolved", "first", payload)] * 2,
    ]


def test_only_permitted_headers_are_updated(spark):
    cached = "\r\nContent-Type: text/html\r\nContent-Length: 4\r\nDate: old\r\nVary: a\r\nVary: b"
    updates = "\r\nContent-Length: 0\r\nDATE: new\r\nConnection: X-Hop\r\nX-Hop: 1\r\nAge: 1,\r\n 2"
    records = [
        make_warc_record("page", "/", 1, 200, cached, b"page"),
        make_warc_record("again", "/", 2, 304, updates),
    ]
    assert resolve(spark, records).first()["headers"] == {
        "content-type": "text/html",
        "content-length": "4",
        "date": "new",
        "vary": "a, b",
        "age": "1, 2",
    }


def test_resolves_hot_url_spanning_all_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = random.Random(0)
    paths = [rng.choice(["/hot", f"/{index % 40}"]) for index in range(1500)]
    visits = [
        (f"r{index:04}", path, rng.randrange(300), 304 if index % 150 else 200)
        for index, path in enumerate(paths)
    ]
    expected = []
    for record_id, path, seconds, status in visits:
        earlier = [
            (x[2], x[0]) for x in visits[::150] if x[1] == path and x[2] < seconds
        ]
        original_id = max(earlier, default=(0, None))[1]
        expected += [(record_id, original_id, original_id and original_id.encode())] * (
            status == 304
        )
    result = resolve(
        spark, [make_warc_record(*visit, body=visit[0].encode()) for visit in visits]
    )
    assert rows(result, "record_id", "original_id", "payload") == expected


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).collect() == []


def test_random_records_match_reference_cache(spark):
    rng = random.Random(1)
    records = []
    expected = []
    cache = {}
    for seconds in range(600):
        record_id = f"r{seconds:03}"
        page = rng.randrange(25)
        path = rng.choice([f"/~user/{page}", f"/%7Euser/./{page}"])
        headers = {"date": record_id, "content-type": record_id}
        for validator in rng.sample(["etag", "last-modified"], rng.randrange(3)):
            headers[validator] = rng.choice("112")
        raw_headers = "".join(f"\r\n{key}: {value}" for key, value in headers.items())
        if rng.random() < 0.3:
            body = f"{record_id}\n\nend".encode()
            line_end = rng.choice(["\r\n", "\n"])
            records.append(
                make_warc_record(
                    record_id, path, seconds, 200, raw_headers, body, line_end=line_end
                )
            )
            cache[page] = (seconds, headers, body)
            continue

        cached_at, cached, body = cache.get(page, (1, None, None))
        ref_time = cached_at - (rng.random() < 0.3)
        ref_type = rng.choice(["", "", "id", "date", "tag"])
        ref_headers = {
            "id": f"\r\nWARC-Refers-To: r{ref_time:03}",
            "date": f"\r\nWARC-Refers-To-Date: {START + timedelta(seconds=ref_time):%FT%TZ}",
            "tag": '\r\nWARC-Etag: "1"',
        }
        records.append(
            make_warc_record(
                record_id,
                path,
                seconds,
                304,
                raw_headers,
                extra=ref_headers.get(ref_type, ""),
            )
        )
        incoming = ({"etag": "1"} if ref_type == "tag" else {}) | headers
        shared_validators = [
            key
            for key in ("etag", "last-modified")
            if key in incoming and key in (cached or {})
        ]
        checks = [incoming[key] == cached[key] for key in shared_validators[:1]]
        checks += [ref_time == cached_at] * (ref_type in ("id", "date"))
        if cached is None or not all(checks):
            outcome = "validator_mismatch" if cached else "no_original"
            expected.append((record_id, outcome, headers, None))
        elif checks or len(incoming) == len(cached) == 2:
            merged = cached | headers | {"content-type": cached["content-type"]}
            expected.append((record_id, "resolved", merged, body))
        else:
            expected.append((record_id, "unverifiable", headers, None))
    assert len({outcome for _, outcome, _, _ in expected}) == 4

    report = revisit_digests(make_dataframe(spark, zip(records), "record binary"))
    actual = rows(report, "record_id", "outcome", "headers", "payload_sha256")
    assert [(*row[:2], json.loads(row[2]), row[3]) for row in actual] == [
        (*row[:3], row[3] and hashlib.sha256(row[3]).hexdigest()) for row in expected
    ]


def test_splits_plain_and_gzipped_archives_by_content_length(spark, tmp_path):
    nested = make_warc_record("inner", "/", 0, 200)
    records = [
        make_warc_record("a", "/", 1, 200, body=nested),
        make_warc_record("b", "/", 2, 304),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    captures = parse_records(read_records(spark, str(tmp_path)))
    assert (
        rows(captures, "record_id", "payload") == [("a", nested)] * 2 + [("b", b"")] * 2
    )

    (tmp_path / "cut.warc").write_bytes(records[0][:-30])
    with pytest.raises(PythonException, match="cut off"):
        read_records(spark, str(tmp_path / "cut.warc")).collect()
