"""Web archives packaged in ZIP files: writing them, and reading records without unpacking.

A package holds WARC files, each record compressed on its own, and an index with the offset and
length of every record. Members are stored, not compressed, so a record can be fetched
with one ranged read: the ZIP directory at the end of the file says where a member starts,
and the index where the record lies in it. Packages may exceed 4 GB (ZIP64). Files are opened through
``pyarrow.fs``, so a path may lie in any store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
_RECORD = "archive string, at bigint, size bigint"
_READ = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, str]) -> bytes:
    """A header block; line breaks in a value would start a new field, so they become spaces."""
    lines = (f"{k}: {' '.join(v.splitlines())}\r\n" for k, v in fields.items())
    return f"{first}\r\n{''.join(lines)}\r\n".encode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response with its payload, or a revisit that keeps only the response's headers."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    content = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri, "WARC-Date": date}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(content))}
    return gzip.compress(_headers("WARC/1.1", fields) + content + b"\r\n\r\n", 1, mtime=0)


def write_packages(pages: DataFrame, folder: str, package_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` (``record_id, uri, payload, refers_to``) as packages in ``folder``; returns ``archive, n_records``.

    Every task writes its own files, under names that no other attempt uses. Only those of
    finished tasks are returned, so a task that is repeated after a lost executor adds no record twice.
    A package is closed once its records exceed ``package_bytes``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for part in _small(batch) for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        data = record(row["record_id"], row["uri"] or "", row["payload"] or b"", row["refers_to"])
                        member.write(data)
                        entry = {"url": row["uri"], "filename": WARC_MEMBER.split("/")[-1], "offset": str(at), "length": str(len(data))}
                        index.append(f"{row['record_id']} 19700101000000 {json.dumps(entry)}\n")
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "".join(index))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "n_records": [len(index)]})

    rows = pages.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return materialise(rows.mapInArrow(run, "archive string, n_records bigint"))


def _small(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """``name: (offset, length)`` of the stored members of a ZIP file, from its directory alone."""
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF) and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, stored, full = *struct.unpack_from("<H", directory, at + 10), *struct.unpack_from("<II", directory, at + 20)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra, i = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while i + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, i)
            if kind == 1:  # 64-bit values, only for the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            i += 4 + n
        if method == 0:
            n_local = sum(struct.unpack("<HH", file.read_at(4, header + 26)))
            found[name] = (header + 30 + n_local, stored)
        at += 46 + n_name + n_extra + n_comment
    return found


def _index(file, size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of every record in a package, from its indexes; WARC files without one are read through."""
    inside = members(file, size)
    indexed = set()
    for name, (at, length) in inside.items():
        if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj")):
            for line in file.read_at(length, at).splitlines():
                entry = json.loads(line[line.index(b"{") :])
                member = f"archive/{entry['filename']}"
                indexed.add(member)
                yield inside[member][0] + int(entry["offset"]), int(entry["length"])
    for name, (at, length) in inside.items():
        if name.endswith(".warc.gz") and name not in indexed:
            yield from _walk(file, at, at + length)


def _walk(file, at: int, end: int, step: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Where each separately compressed record between two offsets starts, and its length."""
    while at < end:
        read, unpacker = at, zlib.decompressobj(31)
        while not unpacker.eof and read < end:
            data = file.read_at(min(step, end - read), read)
            unpacker.decompress(data)
            read += len(data)
        if not unpacker.eof:
            raise ValueError(f"a record is cut off at byte {at}")
        size = read - len(unpacker.unused_data) - at
        yield at, size
        at += size


def _parse(data: bytes) -> dict:
    """The fields of one record. A revisit has no payload, and reports the length its headers give."""
    head, _, content = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    content = content[: int(fields["content-length"])]
    http, _, payload = content.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, code = int(lengths[0]) if lengths else None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        size, code = len(payload), digest(payload)
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": code,
        "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def read_packages(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all packages whose paths stand in the column ``archive``.

    First the directories and indexes are read, which are small; then the records, dealt out
    evenly however large a package is. The digest of a response is computed from its payload,
    that of a revisit is the one it states. Without ``with_payload`` the payload is null. A file
    that is no ZIP file, or is cut off, fails the job with its path.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist() if p):
            store, inner = fs.FileSystem.from_uri(path)
            try:
                with store.open_input_file(inner) as file:
                    found = list(_index(file, file.size()))
            except (ValueError, struct.error, KeyError) as e:
                raise ValueError(f"{path}: {e}") from e
            for i in range(0, len(found), 10_000):
                part = found[i : i + 10_000]
                yield pa.RecordBatch.from_pydict({"archive": [path] * len(part), "at": [a for a, _ in part], "size": [n for _, n in part]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for part in _small(batch):
                rows = []
                for place in part.to_pylist():
                    if place["archive"] != path:
                        path = place["archive"]
                        store, inner = fs.FileSystem.from_uri(path)
                        file = store.open_input_file(inner)
                    rows.append(_parse(file.read_at(place["size"], place["at"])))
                    if not with_payload:
                        rows[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
    schema = pa.schema([*((n, pa.string()) for n in text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    places = archives.select("archive").mapInArrow(locate, _RECORD)
    block = F.floor(F.col("at") / (1 << 24))
    # A fixed number of tasks: the places are few bytes, so adaptive execution would read all records in one.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "archive", block).sortWithinPartitions("archive", "at").mapInArrow(fetch, _READ)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (``id, uri, payload``) with ``refers_to``: of equal payloads, the one with the largest id is kept in full.

    Payloads under ``min_bytes`` bytes are all kept; a null payload is an empty one. The
    largest id per payload is found on every task before the shuffle, and stored, so that a payload with
    a third of all pages is joined in several tasks.
    """
    full = pages.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary")))
    full = full.withColumn("sha", F.sha2("payload", 256))
    kept = materialise(full.groupBy("sha").agg(F.max("id").alias("kept")))
    repeats = (F.col("id") != F.col("kept")) & (F.length("payload") >= min_bytes)
    return full.join(kept, "sha").select("id", "uri", "payload", F.when(repeats, F.col("kept")).alias("refers_to"))
