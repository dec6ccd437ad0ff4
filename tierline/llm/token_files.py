"""Token ids of a corpus in compact binary files.

Ids are cut into fixed-size blocks.  Of each block the first, second, third and
fourth bytes of all ids are stored one plane after the other, each compressed
with zstandard: bytes of the same rank resemble each other far more than
neighbouring bytes do.  A Parquet index names the file and place of each chunk
and the documents in it, so a reader can fetch any of them on its own.
"""

import struct
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tierline.llm.batches import slices
from tierline.llm.tokens import encoder

#: Ids in a block, and about how many a chunk holds.  A document stays in one chunk.
BLOCK_IDS, CHUNK_IDS = 65_536, 1_000_000

INDEX = "part int, file string, position long, bytes long, ids_before long, n_ids long, doc_ids array<long>, doc_tokens array<long>"


def to_planes(ids: np.ndarray) -> bytes:
    """Blocks of ids as compressed byte planes: for each block its number of
    ids and the sizes of its four planes, then the planes."""
    pack, out = zstandard.ZstdCompressor(level=3).compress, []
    for begin in range(0, len(ids), BLOCK_IDS):
        block = ids[begin : begin + BLOCK_IDS].astype("<u4")
        planes = [pack(p.tobytes()) for p in block.view(np.uint8).reshape(-1, 4).T]
        out += [struct.pack("<5I", len(block), *map(len, planes)), *planes]
    return b"".join(out)


def from_planes(data: bytes) -> np.ndarray:
    """The ids that ``to_planes`` stored."""
    unpack, at, out = zstandard.ZstdDecompressor().decompress, 0, [np.zeros(0, np.uint32)]
    while at < len(data):
        count, *sizes = struct.unpack_from("<5I", data, at)
        at += 20
        planes = []
        for size in sizes:
            planes.append(np.frombuffer(unpack(data[at : at + size]), np.uint8))
            at += size
        out.append(np.stack(planes, axis=1).reshape(-1).view("<u4")[:count])
    return np.concatenate(out)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``, in ascending
    order of doc_id, and return the index, stored in ``folder/index``.

    ``end_id`` follows each document.  A null text has only that id; a null
    doc_id comes first; rows of one doc_id stay apart, in any order.  A task
    that runs again writes a new file, and the index names the files of
    successful tasks only.
    """
    def encode(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/data", recursive=True)
        part, name, position, before = TaskContext.get().partitionId(), f"data/{uuid.uuid4().hex}.planes", 0, 0
        with files.open_output_stream(f"{root}/{name}") as out:
            held, doc_ids, counts = [], [], []

            def chunk():
                nonlocal position, before, held, doc_ids, counts
                ids = np.concatenate(held)
                out.write(data := to_planes(ids))
                row = [part, name, position, len(data), before, len(ids), doc_ids, counts]
                position, before, held, doc_ids, counts = position + len(data), before + len(ids), [], [], []
                return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)

            for batch in slices(batches):
                ids, lengths = encoder(tokenizer).encode(batch.column("text").to_pylist())
                held.append(np.insert(ids, np.cumsum(lengths), end_id))
                doc_ids += batch.column("doc_id").to_pylist()
                counts += (lengths + 1).tolist()
                if sum(map(len, held)) >= CHUNK_IDS:
                    yield chunk()
            if held:
                yield chunk()

    schema = pa.schema([("part", pa.int32()), ("file", pa.string()), *((c, pa.int64()) for c in ("position", "bytes", "ids_before", "n_ids")),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The documents of the files: doc_id, start (ids of all documents before
    it), n_tokens and ids (binary, little-endian unsigned 32-bit)."""
    # One row per written file, so the running sum over them stays small.
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))

    def decode(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['file']}") as source:
                    source.seek(row["position"])
                    ids = from_planes(source.read(row["bytes"]))
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["part_start"] + row["ids_before"]),
                    pa.array(row["doc_tokens"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return index.join(before, "part").repartition("file", "position").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
