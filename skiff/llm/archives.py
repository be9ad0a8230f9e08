"""Writing pages to WARC files and reading them back."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import stored
from skiff.session import lookup_side

FILE_BYTES = 256 << 20
SHARD_BYTES = 32 << 20
MAX_SHARDS = 10_000
MANIFEST = "manifest.json"
CAPTURED_AT = "2024-01-01T00:00:00Z"
_SAMPLE_ROWS = 100_000
_LENGTH = "X-Payload-Length"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "file string, records long, bytes long, sha1 string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, fields: dict, block: bytes, captured_at: str) -> bytes:
    """One WARC record with fresh length and digests, as its own gzip member."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{record_id}>", "WARC-Date": captured_at, **fields,
            "WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class _Shard:
    """Files of one shard. Each is written under a temporary name and takes its
    own name when complete; a repeated task writes the same bytes again."""

    def __init__(self, folder: str, shard: int, file_bytes: int, captured_at: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.captured_at = shard, file_bytes, captured_at
        self.done: list[tuple] = []
        self.out = None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/_temporary/{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sha1 = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha1()
            self._write(record("warcinfo", f"file:{self.shard}:{len(self.done)}", {"Content-Type": "application/warc-fields"},
                               b"format: WARC File Format 1.1\r\n", self.captured_at))
        self._write(data)
        self.records += 1
        if self.bytes >= self.file_bytes:
            self.roll()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.sha1.update(data)
        self.bytes += len(data)

    def roll(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append((name, self.records, self.bytes, self.sha1.hexdigest()))
            self.out = None


def _page_record(page, repeated: bool, copy: int, captured_at: str) -> bytes:
    own = "none" if pd.isna(page.page_id) else int(page.page_id)
    target = own if repeated else None if pd.isna(page.refers_to) else int(page.refers_to)
    url = None if page.url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page.url)
    digest = base64.b32encode(bytes.fromhex(page.sha1)).decode()
    fields = {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}", _LENGTH: page.n_bytes,
              "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % page.n_bytes
    name = f"page:{own}" + (f":{copy}" if copy else "")
    if target is None:
        return record("response", name, fields, head + (page.html or "").encode(), captured_at)
    return record("revisit", name, fields | {"WARC-Refers-To": f"<urn:page:{target}>", "WARC-Profile": REVISIT_PROFILE},
                  head, captured_at)


def _shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Smallest page_id of each shard but the first. They follow from the rows
    alone (a sample chosen by hash, weighted by size), not from how Spark
    happens to read them, so a repeated run cuts the same shards."""
    total, rows = pages.agg(F.sum("n_bytes"), F.count("page_id")).first()
    shards = min(MAX_SHARDS, -(-(total or 0) // shard_bytes))
    if shards < 2 or not rows:
        return np.zeros(0, np.int64)
    every = -(-rows // _SAMPLE_ROWS)
    sample = pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)).select(
        "page_id", "n_bytes").toPandas().sort_values(["page_id", "n_bytes"])
    share = sample["n_bytes"].cumsum() / max(1, sample["n_bytes"].sum())
    firsts = np.searchsorted(share.to_numpy(), np.arange(1, shards) / shards)
    return np.unique(sample["page_id"].to_numpy()[np.minimum(firsts, len(sample) - 1)])


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES,
                  shard_bytes: int = SHARD_BYTES, captured_at: str = CAPTURED_AT) -> str:
    """Write ``pages`` (page_id, url, html) as WARC files in the new folder
    ``folder`` and return the path of its manifest.

    Records are sorted by page_id over all files; a file ends when its
    compressed size reaches ``file_bytes``. Null html is an empty payload. Of
    equal payloads of at least ``min_revisit_bytes`` bytes the largest page_id
    is stored in full and the others refer to it; a repeated row refers to its
    first copy. The manifest lists the complete files and appears last, under a
    temporary name first: without it the archive doesn't count as written."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumns(
        {"sha1": F.sha1(F.col("html").cast("binary")), "n_bytes": F.octet_length("html").cast("long")})
    equal = stored(rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("full"), F.count("*").alias("n")).where("n > 1").select("sha1", "full"))
    starts = _shard_starts(rows.select("page_id", "n_bytes"), shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.fillna(-(1 << 62)).astype("int64"), "right").astype(np.int32))

    rows = rows.join(lookup_side(equal), "sha1", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("full")), F.col("full")))
    rows = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).withColumn("shard", shard_of("page_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, before, copy = None, None, 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                if files is None:
                    files = _Shard(folder, page.shard, file_bytes, captured_at)
                key = (str(page.page_id), page.sha1)
                copy = copy + 1 if before is not None and before[0] == key[0] else 0
                repeated = before == key and page.n_bytes >= min_revisit_bytes and not pd.isna(page.page_id) and pd.isna(page.refers_to)
                files.add(_page_record(page, repeated, copy, captured_at))
                before = key
        if files is not None:
            files.roll()
            yield pd.DataFrame(files.done, columns=["file", "records", "bytes", "sha1"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    sharded = rows.repartitionById(len(starts) + 1, "shard").sortWithinPartitions("page_id", "sha1", "url")
    files = sorted(map(tuple, sharded.select("page_id", "url", "html", "sha1", "n_bytes", "refers_to", "shard")
                       .mapInPandas(write, WRITTEN).collect()))
    with store.open_output_stream(f"{root}/_temporary/{MANIFEST}") as out:
        out.write(json.dumps([dict(zip(("file", "records", "bytes", "sha1"), f)) for f in files], indent=1).encode())
    store.move(f"{root}/_temporary/{MANIFEST}", f"{root}/{MANIFEST}")
    return f"{folder}/{MANIFEST}"


def members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The contents of each gzip member of a file, one at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(chunk)
    while data:
        parts.append(unpacker.decompress(data))
        if unpacker.eof:
            yield b"".join(parts)
            data, unpacker, parts = unpacker.unused_data, zlib.decompressobj(31), []
            data = data or stream.read(chunk)
        else:
            data = stream.read(chunk)
    if any(parts):
        raise ValueError("the last record of the file is cut off")


def parse_record(data: bytes) -> tuple | None:
    """A row of ``RECORD`` for a page's record, None for others. The payload's
    digest is computed anew and must be the one stated."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    number = lambda name: next((int(x) for x in re.findall(r"<urn:page:(\d+|-\d+)", fields.get(name, ""))), None)
    digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if base32_sha1(payload) != digest or len(payload) != int(fields[_LENGTH]):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), digest,
            int(fields[_LENGTH]), None if payload is None else payload.decode())


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of all files in the archive's manifest, checked against
    their digests. payload is null for revisits, and if not asked for."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        files = [f["file"] for f in json.loads(manifest.read())]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split(" ")[0] for c in RECORD.split(", ")]
        store, root = fs.FileSystem.from_uri(folder)

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=columns)
            return out.astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for file in batch["file"]:
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for row in filter(None, map(parse_record, members(stream))):
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(row[-1] or "") if payloads else 1
                        if size > 1 << 24 or len(rows) >= 10_000:
                            yield frame(rows)
                            rows, size = [], 0
                yield frame(rows)

    listed = spark.createDataFrame([(i, f) for i, f in enumerate(files)], "n int, file string")
    return listed.repartitionById(max(1, len(files)), "n").mapInPandas(read, RECORD)
