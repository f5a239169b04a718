"""Token ids of a corpus in seekable files.

A file holds one zstandard frame per document, so any zstandard reader can
decompress it and a reader of some documents decompresses only theirs.  Two
skippable frames follow, which decompressors pass over:

* the documents' ids, little-endian signed 64-bit integers in ascending order;
* the seek table in the public zstandard seekable format: compressed size,
  decompressed size and checksum (the low 32 bits of XXH64 of the content) of
  every frame, then the number of frames, a flag byte and a magic number.

The content of a frame is the document's token ids as little-endian unsigned
32-bit integers.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketloom.llm.storage import stored
from marketloom.llm.word_encoder import word_encoder

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"
DOCS_AT_ONCE = 200


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_frames(out, docs: Iterable[tuple[int, bytes]], level: int = 1) -> tuple[list[int], int]:
    """Write ``(id, content)`` pairs as one seekable file; return the ids and the content's size."""
    packer = zstandard.ZstdCompressor(level=level, write_content_size=True)
    ids, entries, total = [], [], 0
    for doc_id, content in docs:
        frame = packer.compress(content)
        out.write(frame)
        ids.append(doc_id)
        entries.append((len(frame), len(content), checksum(content)))
        total += len(content)
    listed = np.array(ids, dtype="<i8").tobytes()
    table = np.array(entries, dtype=ENTRY).tobytes()
    out.write(HEADER.pack(SKIPPABLE_IDS, len(listed)) + listed)
    out.write(HEADER.pack(SKIPPABLE_SEEK_TABLE, len(table) + FOOTER.size) + table)
    out.write(FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))
    return ids, total


class FrameReader:
    """Reads chosen documents of one seekable file."""

    def __init__(self, file):
        self._file = file
        size = file.seek(0, os.SEEK_END)
        frames, flags, magic = FOOTER.unpack(self._read(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file")
        at = size - FOOTER.size - frames * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(at, frames * ENTRY.itemsize), dtype=ENTRY)
        at -= HEADER.size + 8 * frames
        self.ids = np.frombuffer(self._read(at, 8 * frames), dtype="<i8")
        self._starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self._unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(at)
        return self._file.read(size)

    def content(self, frame: int) -> bytes:
        """The content of one frame; raises if it differs from its checksum."""
        entry = self.entries[frame]
        packed = self._read(int(self._starts[frame]), int(entry["packed"]))
        content = self._unpacker.decompress(packed) if entry["size"] else b""
        if checksum(content) != entry["checksum"]:
            raise ValueError(f"document {self.ids[frame]} is damaged")
        return content

    def document(self, doc_id: int) -> np.ndarray:
        """The token ids of one document."""
        frame = int(np.searchsorted(self.ids, doc_id))
        if frame == len(self.ids) or self.ids[frame] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(self.content(frame), dtype="<u4")


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS ...) and the path within it."""
    return fs.FileSystem.from_uri(path)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Encode ``docs`` into seekable files below ``folder`` and return their manifest.

    The manifest has a row per file: ``file, first_id, n_docs, n_tokens``.  Files
    hold ranges of ids, in ascending order within and between them.  Each
    document ends with ``end_id``; a null text is empty.  Rows without an id
    are left out, since nothing could ask for them.  Rows that repeat an id
    are all written.

    A task writes under a name of its own attempt and the manifest lists only
    files of attempts that ended, so a task may run again after a failure.
    ``folder`` must be one that all executors reach.
    """
    run = uuid.uuid4().hex[:8]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, bytes]]:
        encoder, end = word_encoder(tokenizer_file), struct.pack("<I", end_id)
        for batch in batches:
            for i in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.iloc[i : i + DOCS_AT_ONCE]
                yield from zip(some["id"], (ids + end for ids in encoder.encode(some["text"])))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = encode(batches)
        first = next(docs, None)
        if first is None:
            return
        task = TaskContext.get()
        store, root = open_path(folder)
        store.create_dir(root)
        name = f"tokens-{run}-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            ids, size = write_frames(out, (d for part in ([first], docs) for d in part))
        yield pd.DataFrame({"file": [name], "first_id": [ids[0]], "n_docs": [len(ids)], "n_tokens": [size // 4]})

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).where("id is not null")
    ranged = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ranged.mapInPandas(write, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Read every document back: ``(id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    in_order = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so the running total is small however large the corpus is.
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0)))
    files = based.select("file", "base").repartition(max(1, manifest.count()), "file")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_path(folder)
        for batch in batches:
            for name, base in zip(batch["file"], batch["base"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    reader = FrameReader(file)
                    crcs = [zlib.crc32(reader.content(i)) for i in range(len(reader.ids))]
                counts = reader.entries["size"].astype(np.int64) // 4
                starts = base + np.cumsum(counts) - counts
                yield pd.DataFrame({"id": reader.ids, "start": starts, "n_tokens": counts, "ids_crc32": crcs})

    return files.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
