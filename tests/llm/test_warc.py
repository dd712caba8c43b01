import gzip
import io
import random

from spendlens.config import run_dir
from spendlens.llm import warc

# Made-up pages for the test.
PAGES = [(5, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://c", None), (7, "http://d\n", ""),
         (8, "x", "WARC/1.1\r\n\r\n" * 9), (None, "y", "<p>é</p>"), (None, None, "z" * 300_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "odd") for p in PAGES], "page_id long, url string, html string, sha string")
    folder = run_dir(spark, "warc-test")
    whole = warc.write_archives(pages, f"{folder}/whole", "2025-01-01T00:00:00Z")
    normal = warc.normalise(whole, f"{folder}/records")
    rows = warc.page_records(warc.read_records(normal)).collect()
    assert all(r["intact"] == (True if r["record_type"] == "response" else None) for r in rows)
    want = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        first = min(k for k, _, h in PAGES if (h or "") == (html or "") and k is not None) if i else None
        want.append((i, len(payload), warc.payload_digest(payload), "response" if i == first else "revisit",
                     None if i == first else first))
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    for r in normal.collect():  # every member inflates alone
        with warc._open(r["archive"]) as a, warc._open(r["offsets"]) as o:
            data = a.read()
            spans = [tuple(map(int, x.split()[:2])) for x in o.read().splitlines()]
        assert sum(n for _, n in spans) == len(data)
        assert all(gzip.decompress(data[s:s + n]).startswith(b"WARC/1.1") for s, n in spans)
    assert warc.read_records(warc.normalise(warc.write_archives(pages.limit(0), folder, "x"), folder)).count() == 0


def test_records_survive_any_payload():
    rng = random.Random(7)
    payloads = [rng.randbytes(rng.randint(0, 2000)) for _ in range(50)]
    stream = io.BytesIO(b"".join(warc.page_record(i, "u", p, None, "d") for i, p in enumerate(payloads)))
    got = [block.partition(b"\r\n\r\n")[2] for _, block, _ in warc.split_records(stream)]
    assert got == payloads


def record(block, version=b"WARC/1.0", **fields):
    """A record as another writer might put it; made up for the test."""
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return version + b"\r\n" + head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark):
    body = b"<p>a</p>\r\n\r\nb"
    http = b"HTTP/1.1 200 OK\r\ncontent-length:  %d\r\nServer: x:1\r\n\r\n" % len(body)
    kind = {"Content_Type": "application/http; msgtype=response"}
    digest = warc.payload_digest(body)
    records = [
        record(b"software: x\r\n", WARC_Type="warcinfo", WARC_Record_ID="<urn:uuid:1>", Content_Type="application/warc-fields"),
        record(b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", WARC_Type="request", WARC_Record_ID="<urn:uuid:2>", **kind),
        record(http + body, WARC_Type="response", WARC_Record_ID="<urn:uuid:3>", WARC_Target_URI="http://a/\r\n b", **kind),
        record(http + body, WARC_Type="response", WARC_Record_ID="<urn:uuid:4>",
               WARC_Payload_Digest="sha1:" + warc.sha1(body).hexdigest(), **kind),
        record(http + body, WARC_Type="response", WARC_Record_ID="<urn:uuid:5>", WARC_Payload_Digest="sha1:" + "A" * 32, **kind),
        record(http, b"WARC/1.1", WARC_Type="revisit", WARC_Record_ID="<urn:uuid:6>", WARC_Refers_To="<urn:uuid:3>",
               WARC_Payload_Digest=f"sha1:{digest}", **kind),
        record(b"", WARC_Type="metadata", WARC_Payload_Digest="md5:0"),
    ]
    folder = run_dir(spark, "warc-others")
    paths = []
    for data in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        path, out = warc._create(folder, ".warc")
        with out:
            out.write(data)
        paths.append((path,))
    rows = warc.read_records(warc.normalise(spark.createDataFrame(paths, "archive string"), f"{folder}/records"))
    n, empty = len(body), warc.payload_digest(b"")
    want = [
        ("<urn:uuid:1>", "warcinfo", None, 13, warc.payload_digest(b"software: x\r\n"), None, None),
        ("<urn:uuid:2>", "request", None, 0, empty, None, None),
        ("<urn:uuid:3>", "response", "http://a/ b", n, digest, None, None), ("<urn:uuid:4>", "response", None, n, digest, True, None),
        ("<urn:uuid:5>", "response", None, n, digest, False, None), ("<urn:uuid:6>", "revisit", None, n, digest, None, "<urn:uuid:3>"),
        (None, "metadata", None, 0, empty, None, None),
    ]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(want * 3, key=str)
    assert warc.page_records(rows).count() == 0
