"""Web archive collections: WARC records in a ZIP file, with an index, read in place.

Each archive is a ZIP file with two members stored without compression:
`archive/data.warc.gz`, every record its own gzip member, and
`indexes/index.cdxj`, one line per record with its place. A reader needs the
end of the ZIP file, the index and then only the bytes of the records it wants.

Archives are written and read through Arrow's file systems, in a folder that all
executors share. A task that runs again writes a file of its own name; only
files named in the stored list count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.flat import checkpointed, shared_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record; a revisit holds the HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Type, id, target, payload, its length and digest, and the id it refers to."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda x: int(x.strip("<>").rpartition(":")[2]) if x else None
    return {"record_type": fields["WARC-Type"], "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload": None if revisit else payload, "payload_bytes": length, "payload_digest": digest, "refers_to": number(fields.get("WARC-Refers-To"))}


def stored_members(read, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes are in a ZIP file: name to (offset, length). read(offset, length) gives bytes."""
    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut off")
    count, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        count, length, start = struct.unpack("<QQQ", read(at, 56)[32:56])
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged central directory")
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<LLHHH", directory[at + 20 : at + 34])
        local, = struct.unpack("<L", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:  # the ZIP64 field holds only what didn't fit above, in this order
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<HH", read(local + 26, 4))
            members[name] = (local + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


class _Counted:
    """A stream that only goes forward, as remote stores offer."""

    def __init__(self, to):
        self.to, self.at = to, 0

    def write(self, data) -> int:
        self.to.write(data)
        self.at += len(data)
        return len(data)

    def flush(self) -> None:
        self.to.flush()


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes page_id, url, payload, refers_to into archives; the result lists their paths and record counts."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        row, number = next(rows, None), 0
        while row is not None:
            path = f"{root}/part-{TaskContext.get().taskAttemptId()}-{number}.wacz"
            lines, at = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(_Counted(out), "w", zipfile.ZIP_STORED) as pack:
                with pack.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row is not None and at < archive_bytes:
                        payload = (row.payload or "").encode()
                        refers = None if pd.isna(row.refers_to) else int(row.refers_to)
                        raw = gzip.compress(warc_record(row.page_id, row.url, payload, _digest(payload), refers), 1, mtime=0)
                        data.write(raw)
                        lines.append(f"{row.page_id} {json.dumps({'offset': at, 'length': len(raw)})}\n")
                        at += len(raw)
                        row = next(rows, None)
                pack.writestr(zipfile.ZipInfo(INDEX), "".join(lines))
            yield pd.DataFrame({"path": [path], "n_records": [len(lines)]})
            number += 1

    return checkpointed(records.select("page_id", "url", "payload", "refers_to").mapInPandas(write, "path string, n_records long"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed in column `path`, each read by its range."""
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", *["payload"] * payloads]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for frame in frames for p in frame["path"]):
            with store.open_input_file(path) as file:
                get = lambda offset, length: file.read_at(length, offset)
                members = stored_members(get, file.size())
                data, held, size = members[DATA][0], [], 0
                for line in get(*members[INDEX]).decode().splitlines():
                    place = json.loads(line.partition(" ")[2])
                    record = parse_record(gzip.decompress(get(data + place["offset"], place["length"])))
                    held.append([record[n] for n in names])
                    size += record["payload_bytes"] if payloads else 100
                    if size > 16 << 20:
                        yield pd.DataFrame(held, columns=names).astype({"refers_to": "Int64"})
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=names).astype({"refers_to": "Int64"})

    kinds = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payloads
    # a list of paths looks small; with a number given, its partitions aren't merged and each archive has its own task
    return archives.repartition(max(1, archives.count())).mapInPandas(read, kinds)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and refers_to: the smallest page_id with the same payload, null for that page itself.

    Payloads of fewer than `least_bytes` bytes never refer to others.
    """
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    keys = records.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1(F.encode("payload", "utf-8")).alias("digest"))
    shared = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(shared, "digest").where("page_id > refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    return records.join(revisits, "page_id", "left")


def archive_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 0, payloads: bool = False) -> DataFrame:
    """Archives pages (page_id, url, html) in a new folder and reads the archives back.

    A null html is an empty payload, a null url an empty target; pages without a
    page_id have no record id and are left out. An empty table gives no rows.
    """
    folder = f"{shared_folder(spark).rstrip('/')}/web-archives-{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_archives(with_revisits(pages.where("page_id is not null"), least_bytes), folder)
    return read_archives(written, folder, payloads)
