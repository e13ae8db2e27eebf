"""WARC derivatives: links, digests and text of responses that the test makes up."""

import base64
import gzip
import hashlib
import zlib

from snapdiff.llm.warc import as_record, decoded, derive_records, plain_text

PAGE = (
    '<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head>'
    "<body><nav><li><a>Home</a></li></nav><p>One\n two<br>three &lt;3<p><b>é</b>nd<noscript>no</noscript></body></html>"
)
TEXT = "Home\nOne two\nthree <3\nénd"


def message(body, *headers):
    return b"\r\n".join([b"HTTP/1.1 200 OK", *headers, b"", body])


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived(spark, rows):
    schema = "page_id long, record_id string, target_uri string, date string, message binary, block int"
    return derive_records(spark.createDataFrame([(i, f"<urn:uuid:{i}>", f"http://x/{i}", "2026-01-01T00:00:00Z", m, 1) for i, m in rows], schema))


def test_records_link_to_their_response_and_carry_its_headers_and_digest(spark):
    rows = {r.warc_type: r for r in derived(spark, [(1, message(PAGE.encode(), b"Content-Type: text/html", b"X-Odd: a:b"))]).collect()}
    text, told = rows["conversion"], rows["metadata"]
    assert text.block == TEXT and text.page_id == told.page_id == 1
    assert text.warc_refers_to == told.warc_refers_to == "<urn:uuid:1>" and text.warc_record_id != told.warc_record_id
    assert text.source_payload_digest == told.source_payload_digest == sha1(PAGE.encode())
    fields = dict(line.split(": ", 1) for line in told.block.splitlines())
    assert fields["source-header-X-Odd"] == "a:b" and fields["source-status"] == "HTTP/1.1 200 OK" and fields["title"] == "A & B"
    assert fields["conversion-record-id"] == text.warc_record_id and fields["source-payload-digest"] == sha1(PAGE.encode())


def test_a_record_reads_back(spark):
    row = derived(spark, [(1, message(PAGE.encode()))]).where("warc_type = 'conversion'").first()
    head, _, rest = as_record(row).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    assert version == "WARC/1.1" and rest[len(block) :] == b"\r\n\r\n"
    assert block.decode() == TEXT and fields["WARC-Block-Digest"] == sha1(block)


def test_encodings_other_media_and_odd_messages(spark):
    body = PAGE.encode()
    rows = [
        (1, message(gzip.compress(body), b"Content-Encoding: gzip")), (2, message(b"5\r\n<p>ab\r\n3;x=y\r\ncde\r\n0\r\n\r\n", b"Transfer-Encoding: chunked")),
        (3, message("é".encode("latin-1"), b"Content-Type: text/plain; charset=latin-1")), (4, message(b"\x89PNG", b"Content-Type: image/png")),
        (5, message(b"junk", b"Content-Encoding: gzip")), (6, None), (7, b""), (8, b"<p>no head"), (9, message(b"\xff\xfe", b"Content-Type: text/html; charset=nonsense")),
        (10, message(b"<p>" + b"word " * 200_000)), (8, b"<p>no head"), (None, b"HTTP/1.0 200"),
    ]
    made = derived(spark, rows).collect()
    texts = {r.page_id: r.block for r in made if r.warc_type == "conversion"}
    assert len([r for r in made if r.warc_type == "metadata"]) == len(rows)
    assert texts.keys() == {1, 2, 3, 6, 7, 8, 9, 10, None}
    assert (texts[1], texts[2], texts[3], texts[6], texts[8], len(texts[10])) == (TEXT, "abcde", "é", "", "no head", 999_999)
    assert derived(spark, []).count() == 0


def test_unclosed_elements_hide_no_text():
    assert plain_text("<head><title>t</title><body>seen<p>too") == ("seen\ntoo", "t")
    assert plain_text("a<script>x</script>b </style> c") == ("ab c", "")


def test_a_head_that_is_not_closed_ends_where_the_page_begins():
    assert plain_text("<head><title>t</title><meta name=a><script>no</script><h1>One</h1><p>two") == ("One\ntwo", "t")
    assert plain_text("<html><head>\n<title>t</title>\nplain <b>text</b>") == ("plain text", "t")
    assert plain_text("<head><noscript><img>no</noscript><title>t</title></head>seen") == ("seen", "t")


def test_all_members_of_a_packed_body_are_read(spark):
    body = gzip.compress(b"<p>one") + gzip.compress(b"<p>two") + gzip.compress(b"<p>three")
    rows = [(1, message(body, b"Content-Encoding: gzip")), (2, message(body + bytes(8), b"Content-Encoding: gzip"))]
    assert [r.block for r in derived(spark, rows).where("warc_type = 'conversion'").collect()] == ["one\ntwo\nthree"] * 2


def test_bodies_of_every_usual_compression_are_read():
    page = b"<p>" + b"seen text " * 50
    bare = zlib.compressobj(wbits=-15)
    for name, body in (("x-gzip", gzip.compress(page)), ("deflate", zlib.compress(page)), ("deflate", bare.compress(page) + bare.flush())):
        assert decoded(body, {"content-encoding": name}) == page.decode()
    assert decoded(b"\xff not packed", {"content-encoding": "deflate"}) is None
