"""Web archives whose records can be fetched one by one.

A crawler's archive is often one gzip stream over the whole file, which nobody
can enter half way.  ``normalise`` inflates such a stream once, writes every
record as a gzip member of its own, turns repeated payloads into revisit
records, and lists the place of each record in an offset index (Parquet).
"""

import base64
import gzip
import hashlib
import io
import re
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices, written

ARCHIVED = "file string, number long, page_id long, digest string, payload_bytes long"
OFFSETS = "file string, position long, bytes long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record_id(page: int | None, file: str, number: int) -> str:
    """The id of the record at that place of a crawler's archive."""
    return f"<urn:page:{'' if page is None else page}:{file.removeprefix('crawl/').removesuffix('.warc.gz')}:{number}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict, block: bytes) -> bytes:
    """A WARC record; Content-Length is set here."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(source) -> tuple[dict, bytes] | None:
    """Headers and block of the next record of a binary stream, None at its end."""
    if not source.readline():
        return None
    headers = {}
    while (line := source.readline().decode()) not in ("\r\n", ""):
        name, _, value = line.partition(":")
        headers[name] = value.strip()
    block = source.read(int(headers["Content-Length"]))
    source.read(4)
    return headers, block


def write_crawl(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each,
    one for each task, and list their records with payload digest and size.
    A null html is an empty payload; null ids and urls and repeated rows are kept."""
    def write(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/crawl", recursive=True)
        name, number = f"crawl/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4, mtime=0) as out:
            for batch in slices(batches, "html"):
                rows = []
                for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                    payload = (html or "").encode()
                    digest = _digest(payload)
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    out.write(record({
                        "WARC-Type": "response", "WARC-Record-ID": _record_id(page, name, number), "WARC-Date": date,
                        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
                    }, http + payload))
                    rows.append((name, number, page, digest, len(payload)))
                    number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [x.split()[0] for x in ARCHIVED.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
    return written(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(write, ARCHIVED), "crawl_records")


def revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The records that repeat another's payload of at least ``min_bytes``, with
    the page they refer to: that with the largest page_id (of equal ones, any
    one).  One row for each file, with its revisits in the order of the file."""
    place = F.struct("page_id", "file", "number")
    first = records.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(F.max(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = records.join(first, "digest").where(place != F.col("first"))
    listed = repeated.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("number", "first"))).alias("revisits"))
    return records.select("file").distinct().join(listed, "file", "left")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (a row with ``file`` and its ``revisits``) record by
    record under ``folder/records``; returns the offset index of all records."""
    def rewrite(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/records", recursive=True)
        for batch in batches:
            for row in batch.to_pylist():
                refers = {x["number"]: _record_id(*x["first"].values()) for x in row["revisits"] or ()}
                name, position, places, number = f"records/{uuid.uuid4().hex}.warc.gz", 0, [], 0
                with files.open_input_stream(f"{root}/{row['file']}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source, files.open_output_stream(f"{root}/{name}", compression=None) as out:
                    while found := read_record(source):
                        headers, block = found
                        if number in refers:
                            headers |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                        "WARC-Refers-To": refers[number]}
                            block = block[: block.index(b"\r\n\r\n") + 4]  # the HTTP headers still tell the payload's size
                        out.write(member := gzip.compress(record(headers, block), 6, mtime=0))
                        places.append((name, position, len(member)))
                        position, number = position + len(member), number + 1
                columns = zip(*places, strict=True) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["file", "position", "bytes"])

    return written(_spread(archives, "file").mapInArrow(rewrite, OFFSETS), "record_offsets")


def _spread(rows: DataFrame, *order: str) -> DataFrame:
    """The rows in that order, in as many tasks as they name archives: they are
    few and short, but each stands for much work."""
    return rows.repartitionByRange(max(rows.select("file").distinct().count(), 1), *order)


def read_records(offsets: DataFrame, folder: str) -> DataFrame:
    """Fetch every record of the offset index on its own.  Size and digest are
    taken from the payload itself, and from the headers of revisit records, which
    hold none."""
    def fetch(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        open_name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != open_name:
                    open_name, source = row["file"], files.open_input_file(f"{root}/{row['file']}")
                source.seek(row["position"])
                headers, block = read_record(io.BytesIO(gzip.decompress(source.read(row["bytes"]))))
                http, _, payload = block.partition(b"\r\n\r\n")
                page, refers = (headers.get(k, "").split(":")[2:3] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                visited = headers["WARC-Type"] == "revisit"
                size, digest = (int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")) if visited else (len(payload), _digest(payload))
                rows.append((int(page[0]) if page[0] else None, size, digest, headers["WARC-Type"], int(refers[0]) if refers and refers[0] else None, None if visited else payload))
                held += len(payload)
                if held > 4_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    def batch_of(rows):
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [x.split()[0] for x in PAGES.split(", ")])

    return _spread(offsets, "file", "position").sortWithinPartitions("file", "position").mapInArrow(fetch, PAGES)
