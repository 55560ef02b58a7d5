"""All WARC records in these tests are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazegraph.llm.revisits import canonical_url, resolve_revisits
from hazegraph.llm.warc import parse_records, read_warc
from hazegraph.operators import ordered
from tests.support.compare import assert_rows, to_records
from tests.support.inputs import utc_at

WARC_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def record(
    warc_type: str,
    record_id: str,
    url_path: str,
    hours: float,
    block: bytes,
    more: str = "",
) -> bytes:
    warc_header = (
        f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n{more}"
        f"WARC-Target-URI: {url_path and 'http://example.org/' + url_path}\r\n"
        f"WARC-Date: {utc_at(hours):%Y-%m-%dT%H:%M:%SZ}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def response(
    record_id,
    url_path,
    hours,
    headers='ETag: "1"\r\n',
    body=b"page",
    status=200,
    more="",
):
    block = f"HTTP/1.1 {status} OK\r\n{headers}\r\n".encode() + body
    return record("response", record_id, url_path, hours, block, more)


def revisit(record_id, url_path, hours, headers='etag: "1"\r\n', more=""):
    block = f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    return record(
        "revisit", record_id, url_path, hours, block, WARC_PROFILE_HEADER + more
    )


@pytest.fixture
def resolve(cluttered):
    def parse_and_resolve(records: list):
        parsed = parse_records(
            cluttered([(raw_record,) for raw_record in records], "record binary")
        )
        return resolve_revisits(
            parsed.withColumns({"url": F.lit(1), "source": F.lit(1)})
        )

    return parse_and_resolve


def test_canonical_urls(frame):
    cases = [
        (
            "HTTPS://user@WWW.Example.org.:443?b=2&&utm_source=x&a=1#top",
            "example.org/?a=1&b=2",
        ),
        ("http://example.org:8080/A/b/?", "example.org:8080/A/b/"),
        ("dns:example.org", "dns:example.org"),
        (" ", None),
        (None, None),
    ]
    assert_rows(
        frame(cases, "uri string, url string").select(
            "uri", canonical_url(F.col("uri"))
        ),
        cases,
    )


def test_revisit_resolution_outcomes(resolve):
    binary_body = b"\xff\x00\r\n\r\n\n\n\xc3" * 200_000
    last_modified = "Last-Modified: Monday\r\n"
    records = [
        *[response("old", "é", 1, body=binary_body)] * 2,
        response("error", "é", 2, status=500),
        response("cut", "é", 2, more="WARC-Truncated: length\r\n"),
        response("short", "é", 2)[:-6],
        response("new", "é", 4, headers='ETag: W/"2"\r\n' + last_modified, body=b""),
        response("tie a", "t", 1, body=b"a"),
        response("tie b", "t", 1, body=b"b", more="WARC-Payload-Digest: sha1:B\r\n"),
        record(
            "response", "bare", "lf", 1, b'HTTP/1.0 200 OK\nETag: "1"\n\nx\r\n\r\ny'
        ),
        revisit("same instant", "é", 1),
        *[revisit("twice", "é#part", 3)] * 2,
        revisit("weak to strong", "é", 3, 'ETag: W/"1"\r\n'),
        revisit("strong to weak", "é", 5, 'ETag: "2"\r\n' + last_modified),
        revisit("older version", "é", 5),
        revisit("by date", "é", 5, last_modified),
        revisit("other date", "é", 5, "Last-Modified: Friday\r\n"),
        revisit("other digest", "t", 2, more="WARC-Payload-Digest: sha1:A\r\n"),
        record("revisit", "no block", "t", 2, b"", WARC_PROFILE_HEADER),
        record("revisit", "other profile", "t", 2, b""),
        response("plain 304", "lf", 2, body=b"", status=304),
        revisit("no url", "", 2),
        revisit("no date", "t", 2).replace(b"2024-03", b"2024-13"),
        *[None, b"", b"\xff no record"],
    ]
    expected = [
        ("same instant", "no_earlier_response", None, None),
        *[("twice", "resolved", "old", binary_body)] * 2,
        ("weak to strong", "resolved", "old", binary_body),
        ("strong to weak", "validator_mismatch", "new", None),
        ("older version", "validator_mismatch", "new", None),
        ("by date", "resolved", "new", b""),
        ("other date", "validator_mismatch", "new", None),
        ("other digest", "validator_mismatch", "tie b", None),
        ("no block", "unverified", "tie b", b"b"),
        ("plain 304", "resolved", "bare", b"x\r\n\r\ny"),
        ("no url", "unplaced", None, None),
        ("no date", "unplaced", None, None),
    ]
    assert_rows(
        resolve(records).select("record_id", "outcome", "original_id", "payload"),
        expected,
    )


def test_only_permitted_headers_are_merged(resolve):
    stored_headers = "Content-Length: 4\r\nVary: a\r\nVary: b\r\nX-Hop: old\r\nServer: one\r\n two\r\n"
    revisit_headers = "content-length: 0\r\nVARY: c:d\r\nConnection: close, X-Hop\r\nX-Hop: new\r\nAge: 1\r\n"
    [row] = to_records(
        resolve(
            [
                response("r", "p", 1, stored_headers),
                revisit("v", "p", 2, revisit_headers),
            ]
        )
    )
    merged = [f"{header['name']}={header['value']}" for header in row["headers"]]
    assert merged == [
        "Content-Length=4",
        "X-Hop=old",
        "Server=one two",
        "VARY=c:d",
        "Age=1",
    ]


def test_hot_url_matches_brute_force_search(resolve, monkeypatch):
    monkeypatch.setattr(ordered, "_RANK_BLOCK_BITS", 3)
    rng = random.Random(1)
    events = [(rng.randrange(200), f"{n:04}", rng.choice("hhhhab")) for n in range(900)]
    responses, revisits = events[:40], events[40:]
    records = [
        response(record_id, url_path, hours, body=record_id.encode())
        for hours, record_id, url_path in responses
    ]
    records += [
        revisit(record_id, url_path, hours) for hours, record_id, url_path in revisits
    ]
    expected = []
    for hours, record_id, url_path in revisits:
        earlier_responses = [
            event for event in responses if event[0] < hours and event[2] == url_path
        ]
        expected.append(
            (
                record_id,
                max(earlier_responses)[1].encode() if earlier_responses else None,
            )
        )
    assert_rows(resolve(records).select("record_id", "payload"), expected)


def test_empty_input_returns_no_rows(resolve):
    assert_rows(resolve([]), [])


def test_plain_and_gzipped_files_are_split_by_content_length(spark, folder):
    body = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\xff"
    records = [response("r", "p", 1, body=body), revisit("v", "p", 2)]
    Path(folder, "a.warc").write_bytes(b"".join(records))
    Path(folder, "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result = read_warc(spark, folder).select("record_id", "status", "payload")
    assert_rows(result, [("r", 200, body), ("v", 304, b"")] * 2)


def test_corrupt_files_yield_readable_records_and_a_null_row(spark, folder):
    def gzip_response(record_id: str) -> bytes:
        return gzip.compress(response(record_id, "p", 1))

    # Synthetic corruption: truncation, a bad gzip member, trailing bytes and an oversized length.
    bad_length_record = response("boastful", "p", 1).replace(
        b"Length: ", b"Length: " + b"9" * 20
    )
    files = {
        "cut.warc.gz": gzip_response("a") + gzip_response("lost")[:40],
        "garbled.warc.gz": gzip_response("b")
        + gzip_response("lost")[:10]
        + b"\xff" * 50,
        "trailing.warc.gz": gzip_response("c") + b"no gzip",
        "stump.warc.gz": gzip_response("lost")[:5],
        "length.warc": bad_length_record + response("d", "p", 1),
    }
    for file_name, content in files.items():
        Path(folder, file_name).write_bytes(content)
    expected = [
        *[(record_id, b"page") for record_id in "abcd"],
        ("boastful", None),
        *[(None, None)] * 4,
    ]
    assert_rows(read_warc(spark, folder).select("record_id", "payload"), expected)


def test_accepts_profile_uri_in_angle_brackets(resolve):
    bracketed_header = WARC_PROFILE_HEADER.replace("http:", "<http:").replace(
        "\r", ">\r"
    )
    revisit_record = revisit("later", "p", 2).replace(
        WARC_PROFILE_HEADER.encode(), bracketed_header.encode()
    )
    resolved = resolve([response("first", "p", 1), revisit_record])
    assert_rows(resolved.select("outcome", "payload"), [("resolved", b"page")])
