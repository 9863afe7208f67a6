"""ARC files through the converter, against a plain version, and odd records."""

import base64
import gzip
import hashlib

from trestle.llm import archives

NAMES = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
OPENING = b"filedesc://a 0.0.0.0 20100101000000 text/plain %d\n%s\n" % (len(NAMES), NAMES)


def record(number, payload, uri=b"http://a/", kind=b"text/html"):
    body = b"HTTP/1.1 200 OK\r\nX-N: %s\r\n\r\n%s" % (b"%d" % number if number is not None else b"?", payload)
    return b"%s 192.0.2.1 20100102030405 %s %d\n%s\n" % (uri, kind, len(body), body)


def test_conversion_matches_a_plain_version(spark, tmp_path):
    payloads = {7: b"one", 3: b"one", 12: b"", 5: b"two\r\n\r\nWARC/1.0\r\n\r\n", 4: b"", 9: "é".encode() * 40_000, 1: b"three", 8: b"one"}
    folder = tmp_path / "arc"
    folder.mkdir()
    numbers = list(payloads)
    (folder / "plain.arc").write_bytes(OPENING + b"".join(record(n, payloads[n]) for n in numbers[:4]))
    members = [OPENING, *(record(n, payloads[n]) for n in numbers[4:])]
    (folder / "members.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    found = {r.number: r for r in archives.converted_payloads(spark, str(folder), "X-N").collect()}
    assert sorted(found) == sorted(payloads)
    for number, payload in payloads.items():
        first = min(n for n, other in payloads.items() if other == payload)
        row = found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if number == first else ("revisit", first))
        assert row.intact


def test_odd_records_are_read_or_kept_as_metadata(spark, tmp_path):
    # made-up faults: spaces in address and type, no length, a number that isn't one, and a cut end
    odd = record(1, b"a", uri=b"http://a/b c 7", kind=b"text/html; charset=utf-8")
    bad = b"http://a/ 192.0.2.1 20100102030405 text/html -\nlost text\n"
    data = OPENING + odd + bad + record(None, b"b") + record(2, b"c" * 99)[:-50]
    found = list(archives.arc_records(data))
    assert [fields and fields["URL"] for fields, _ in found] == ["http://a/b c 7", None, "http://a/", None]
    assert found[0][0]["Content-type"] == "text/html; charset=utf-8" and found[1][1] == bad.strip()
    folder, target = tmp_path / "arc", str(tmp_path / "warc")
    folder.mkdir()
    (folder / "odd.arc").write_bytes(data)
    archives.convert_archives(spark, str(folder), target, "X-N")
    kinds = sorted(r.record_type for r in archives.read_warcs(spark, target, "X-N").collect())
    assert kinds == ["metadata", "metadata", "response", "response"]


def test_many_gzip_members_take_one_pass():
    member = gzip.compress(record(1, b"x" * 2000))
    assert sum(1 for _ in archives.arc_records(archives.unzipped(member * 20_000))) == 20_000
    assert archives.unzipped(member + b"end") == record(1, b"x" * 2000)
