"""WARC archives of pages: write them, rewrite whole-file gzip streams record by record, read them back.

An archive compressed as one gzip stream has to be inflated from its start to
reach any record.  ``normalise`` inflates each such file once and writes every
record as a gzip member of its own, with a sidecar index of offsets, so that
``read_records`` can fetch any record alone.

Files are written straight to shared storage under names no other attempt uses;
a lost task leaves an unlisted file behind and never a half-listed one.  The
folder may be any that ``pyarrow.fs`` can open.

Archives of other writers can be normalised and read too, whatever their record
types, ids and headers, be they one gzip stream, many members or not compressed.  A
record's payload is what follows the HTTP headers, as it was sent; of records that
hold no HTTP message it is the whole block.

Defined results: a null page is an empty payload; of equal payloads the page
with the smallest id is stored and the others refer to it; pages without an id
are stored as responses of their own, and a null address is left out.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BufferedReader, BytesIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A new archive is begun once one holds this many payload bytes.
ARCHIVE_BYTES = 256 << 20
LEVEL = 3


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def page_record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One response or revisit record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def split_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The fields, the block and the raw bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        raw, fields = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            text = line.decode("utf-8", "replace")
            if text[0] in " \t":  # the last field goes on
                fields[name] += " " + text.strip()
                continue
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise EOFError("the archive ends inside a record")
        yield fields, block, b"".join([*raw, b"\r\n", block, b"\r\n\r\n"])


def _create(folder: str, suffix: str) -> tuple[str, object]:
    """A new file under a name of its own."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    files, local = FileSystem.from_uri(path)
    files.create_dir(local.rpartition("/")[0], recursive=True)
    return path, files.open_output_stream(local, compression=None)


def _open(path: str):
    files, local = FileSystem.from_uri(path)
    return files.open_input_file(local)


def _inflated(file):
    """An archive's records as one stream."""
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return gzip.GzipFile(fileobj=file) if packed else BufferedReader(file)


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write every page to archives under ``folder``, each one gzip stream; returns their paths."""
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    repeated = materialize(
        read.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("n")).where("n > 1")
        .select("sha", "first_id"), "repeated-payloads"
    )
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    rows = read.join(repeated, "sha", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches):
        path, raw, out, size = None, None, None, 0
        for batch in batches:
            for page_id, url, html, refers in zip(*batch.columns):
                if out is None:
                    path, raw = _create(folder, ".warc.gz")
                    out, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0), 0
                payload = html.as_py().encode("utf-8", "surrogatepass")
                out.write(page_record(page_id.as_py(), url.as_py(), payload, refers.as_py(), date))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.close(), raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
        if out is not None:
            out.close(), raw.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return materialize(rows.mapInArrow(write, "archive string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each listed archive with one gzip member per record; returns (archive, offsets) paths."""

    def rewrite(batches):
        for batch in batches:
            for source in batch.column("archive").to_pylist():
                path, out = _create(folder, ".warc.gz")
                listed, index = _create(folder, ".offsets")
                at = 0
                with _open(source) as file, _inflated(file) as stream, out, index:
                    for fields, _, raw in split_records(stream):
                        member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                        packed = member.compress(raw) + member.flush()
                        out.write(packed)
                        index.write(f"{at} {len(packed)} {fields.get('warc-record-id', '')}\n".encode())
                        at += len(packed)
                yield pa.RecordBatch.from_pydict({"archive": [path], "offsets": [listed]})

    spread = archives.repartition(max(1, archives.count()))
    return materialize(spread.mapInArrow(rewrite, "archive string, offsets string"), "normalised")


def read_records(normalised: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each fetched by its offset.

    ``record_id`` and ``refers_to`` are the ids that the archive gives.  The digest is the
    payload's own; ``intact`` says whether it is the one that the record states, and is null if
    that isn't a SHA-1.  Size and digest of a revisit are those stated of the payload it left out.
    """

    def read(batches):
        for batch in batches:
            for archive, offsets in zip(*(c.to_pylist() for c in batch.select(["archive", "offsets"]).columns)):
                rows = []
                with _open(archive) as file, _open(offsets) as index:
                    for line in index.read().splitlines():
                        start, length, _ = line.split(b" ", 2)
                        file.seek(int(start))
                        rows.append(_row(zlib.decompress(file.read(int(length)), 31)))
                yield pa.RecordBatch.from_pylist(rows, ROW)

    spread = normalised.repartition(max(1, normalised.count()))
    return spread.mapInArrow(read, "record_id string, record_type string, url string, payload_bytes long, payload_digest string, "
                                   "intact boolean, refers_to string")


def page_records(records: DataFrame) -> DataFrame:
    """The records that ``write_archives`` made of pages, with page ids for record ids."""
    number = r"^<urn:page:(-?[0-9]*)>$"
    return records.where(F.col("record_id").rlike(number)).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
        "url", "intact")


ROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                 ("payload_digest", pa.string()), ("intact", pa.bool_()), ("refers_to", pa.string())])


def _stated_digest(fields: dict[str, str]) -> str | None:
    """The payload's SHA-1 in base32, which some writers give in hexadecimal."""
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return b32encode(bytes.fromhex(digest)).decode() if re.fullmatch("[0-9A-Fa-f]{40}", digest) else digest.upper()


def _row(record: bytes) -> dict:
    fields, block, _ = next(split_records(BytesIO(record)))
    kind, stated, payload, length = fields.get("warc-type"), _stated_digest(fields), block, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", head)
    own = payload_digest(payload)
    left_out = kind == "revisit"
    return {
        "record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"),
        "payload_bytes": (int(length[1]) if length else None) if left_out else len(payload),
        "payload_digest": stated if left_out else own, "intact": None if left_out or stated is None else own == stated,
        "refers_to": fields.get("warc-refers-to"),
    }
