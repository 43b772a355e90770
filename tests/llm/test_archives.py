"""ARC files made up for the test, converted, written and read back."""

from pyspark.sql import functions as F

import pytest

from asset_insights.llm import archives


def arc(version, *pages):
    names = archives.ARC_FIELDS[version]
    extra = b" 200 - - 0 f" if version == b"2" else b""
    block = version + b" 0 Made-Up\n" + " ".join(names).encode() + b"\n"
    out = b"filedesc://f 0.0.0.0 20240102030405 text/plain%s %d\n%s\n" % (extra, len(block), block)
    for url, payload in pages:
        content = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(payload), payload)
        out += b"%s 192.0.2.1 20240102030405 text/html%s %d\n%s\n" % (url, extra, len(content), content)
    return out


def test_round_trip_with_revisits(spark, scratch):
    tricky = b"WARC/1.1\r\n\r\nfiledesc:// \xc3\xa9\n" * 3
    files = [(arc(b"1", (b"http://a/1", tricky), (b"http://a/2", b""), (b"http://a/3", b"\r\n\r\n")),),
             (arc(b"2", (b"http://a/4", tricky), (b"http://a/5", b""), (b"http://a/6", b"only once")),), (None,)]
    table = spark.createDataFrame(files, "content binary")
    repeated = archives.repeated_payloads(archives.converted(table, payloads=False), F.col("url"))
    archives.write_warc(archives.with_revisits(archives.converted(table), repeated), f"{scratch}/warc")
    rows = {r.url[-1]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    payloads = {"1": tricky, "2": b"", "3": b"\r\n\r\n", "4": tricky, "5": b"", "6": b"only once"}
    assert rows.keys() == payloads.keys()
    for name, row in rows.items():
        assert (row.digest, row.payload_bytes) == (archives.sha1_base32(payloads[name]), len(payloads[name]))
        assert row.date == "2024-01-02T03:04:05Z"
        if row.record_type == "response":
            assert bytes(row.payload) == payloads[name]
    assert {n: r.refers_to for n, r in rows.items() if r.refers_to} == {"1": rows["4"].record_id, "2": rows["5"].record_id}


def test_small_payloads_can_stay_responses(spark):
    table = spark.createDataFrame([(arc(b"1", (b"http://a/1", b"x"), (b"http://a/2", b"x")),)], "content binary")
    records = archives.converted(table)
    assert archives.repeated_payloads(records, F.col("url"), least_bytes=2).isEmpty()


def test_responses_without_a_true_content_length(spark, scratch):
    """Chunked, cut short, with bare line feeds, and not HTTP at all; each comes twice."""
    contents = {
        "chunked": (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n", b"4\r\nbody\r\n0\r\n\r\n"),
        "short": (b"HTTP/1.1 200 OK\r\nContent-Length: 5000\r\n\r\n", b"cut off"),
        "feeds": (b"HTTP/1.0 200 OK\nServer: old\n\n", b"one page\r\n\r\nof two parts"),
        "others": (b"HTTP/1.0 200 OK\nServer: old\n\n", b"another page"),
        "dns": (b"", b"20240102030405\na.example. 300 IN A 192.0.2.1\n"),
    }
    archive = arc(b"1")
    for name, (head, payload) in contents.items():
        for copy in (b"1", b"2"):
            content = head + payload
            archive += b"x://%s/%s 192.0.2.1 20240102030405 text/html %d\n%s\n" % (name.encode(), copy, len(content), content)
    records = archives.converted(spark.createDataFrame([(archive,)], "content binary"))
    repeated = archives.repeated_payloads(records, F.col("url"))
    archives.write_warc(archives.with_revisits(records, repeated), f"{scratch}/warc")
    found = {r.url: (r.record_type, r.payload_bytes, r.digest) for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    expected = {}
    for name, (head, payload) in contents.items():
        size_and_digest = (len(payload), archives.sha1_base32(payload))
        expected[f"x://{name}/1"] = ("revisit", *size_and_digest)
        expected[f"x://{name}/2"] = ("response" if head else "resource", *size_and_digest)
    assert found == expected


def test_arc_lines_with_blanks_and_damage():
    """The archive is made up for the test."""
    block = b"1 0 crawler\nURL IP-address Archive-date Content-type Archive-length\n"
    one = b"http://a.example/b c d 192.0.2.1 20240131120000 text/html 5\nhello\n"
    damaged = b"http://lost.example 192.0.2.1 2024013112 text/html\nits content\n\n"
    archive = b"filedesc://x.arc 0.0.0.0 20240131120000 text/plain %d\n%s\n" % (len(block), block) + one + damaged + one
    found = list(archives.arc_records(archive))
    assert [(fields["URL"], fields["Content-type"], content) for fields, content in found] == [("http://a.example/b c d", "text/html", b"hello")] * 2
    with pytest.raises(ValueError, match="not known"):
        list(archives.arc_records(archive.replace(b"\n1 0", b"\n9 0")))
