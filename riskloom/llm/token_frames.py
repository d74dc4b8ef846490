"""Token ids in seekable zstandard files.

A file holds one zstandard frame for each document, in document order.  A
skippable frame with the document ids follows, then the seek table of the
zstandard seekable format: for each frame its compressed size, its plain size
and a checksum.  Any zstandard tool can unpack the file; :func:`read_frames`
unpacks the requested documents alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .subwords import word_ids
from .tables import texts_of, written

_SKIPPABLE, _SEEK, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOC = np.dtype([("id", "<i8"), ("known", "u1")])
READ_BYTES = 4 << 20

_FILE = pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
_IDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def write_file(out, docs: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs to the open file ``out``; counts of documents and bytes."""
    pack, entries, names = zstandard.ZstdCompressor(level=3), [], []
    for doc_id, ids in docs:
        frame = pack.compress(ids)
        out.write(frame)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        names.append((doc_id or 0, doc_id is not None))
    index, table = np.array(names, _DOC).tobytes(), np.array(entries, _ENTRY).tobytes()
    out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
    out.write(struct.pack("<II", _SEEK, len(table) + 9) + table)
    out.write(struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, _SEEK_END))
    return len(entries), sum(e[1] for e in entries)


def read_file(file, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, position, ids)`` of each document in the open ``file``, or of the
    ``wanted`` ids alone; ``position`` counts the tokens before it in this file.
    A frame that does not match its checksum raises ``ValueError``."""
    file.seek(0, 2)
    size = file.tell()
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_END:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - n * _ENTRY.itemsize - 8 - n * _DOC.itemsize)
    names = np.frombuffer(file.read(n * _DOC.itemsize), _DOC)
    file.seek(size - 9 - n * _ENTRY.itemsize)
    entries = np.frombuffer(file.read(n * _ENTRY.itemsize), _ENTRY)
    ends = np.cumsum(entries["packed"], dtype=np.int64)
    before = (np.cumsum(entries["plain"], dtype=np.int64) - entries["plain"]) // 4
    rows = np.arange(n) if wanted is None else np.flatnonzero(np.isin(names["id"], list(wanted)) & (names["known"] == 1))
    unpack, held, at = zstandard.ZstdDecompressor(), b"", 0
    for i in rows.tolist():
        start, end = int(ends[i]) - int(entries["packed"][i]), int(ends[i])
        if end > at + len(held) or start < at:
            # neighbouring frames come in one read; a lone frame is read alone
            stop = int(ends[min(np.searchsorted(ends, start + READ_BYTES), n - 1)]) if wanted is None else end
            file.seek(start)
            held, at = file.read(max(stop, end) - start), start
        ids = unpack.decompress(held[start - at:end - at], max_output_size=int(entries["plain"][i]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entries["checksum"][i]:
            raise ValueError(f"frame {i} does not match its checksum")
        yield int(names["id"][i]) if names["known"][i] else None, int(before[i]), ids


def write_frames(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and write the files under
    ``folder`` in ascending id order (null ids first); returns the list of files.

    ``folder`` is a URI that all executors share.  A null text is empty and
    gives ``end_id`` alone.  Rows that repeat an id follow one another.  A task
    that runs again writes a new file, and the list names one file per part.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), struct.pack("<I", end_id)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"

        def rows():
            for batch in chain([first], batches):
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                    yield doc_id.as_py(), words.encode(text.as_py()) + end

        with closing(store.open_output_stream(path, compression=None)) as out:
            n, size = write_file(out, rows())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n, "n_tokens": size // 4}], _FILE)

    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    order = ["doc_id", "tie"]
    ranged = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.select("doc_id", "text").mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "token_frames")


def read_frames(files: DataFrame, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in ``files``, or of ``doc_ids``
    alone; ``start`` counts the tokens of all documents before it, ``ids`` holds
    little-endian unsigned 32-bit numbers."""
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            rows, size = [], 0
            with closing(store.open_input_file(row["path"])) as file:
                for doc_id, position, ids in read_file(file, wanted):
                    rows.append({"doc_id": doc_id, "start": row["before"] + position, "ids": ids})
                    size += len(ids)
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _IDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _IDS)

    # one row per file: the running total is short whatever the corpus holds
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return placed.select("path", "before").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
