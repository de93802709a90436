"""Token-id files of patched frame-of-reference blocks, in document order.

A file holds the ids of consecutive documents, cut into blocks of ``BLOCK`` ids:

* each id is stored as its distance to the block's minimum, packed at a width that a
  percentile of the distances needs;
* wider distances keep their low bits in place; their positions and high bits stand in the
  block's exception list;
* the index at the end of the file has the start of each block and the documents' lengths.

Executors write to any folder that ``pyarrow.fs`` reaches, each attempt under a name of its own.
The manifest, a table written by Spark, names the files of the attempts that counted, so a lost
executor or a repeated task leaves no trace in what readers see.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.llm.tokens import encoder_in_worker, read_tokenizer_file

MAGIC, BLOCK, PERCENTILE = b"PFR1", 1024, 97
#: Ids held before their blocks are written.
BUFFERED = 1 << 18
HEAD = struct.Struct("<IBH")  # minimum, width, exceptions
TAIL = struct.Struct("<QQQ4s")  # documents, ids, blocks


def _pack_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Each row's values, ``width`` bits each."""
    bits = (values[:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).reshape(len(values), -1), axis=1, bitorder="little")


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK`` ids (uint32); only the last one may be shorter."""
    full = len(ids) // BLOCK * BLOCK
    out: list[bytes] = [b""] * -(-len(ids) // BLOCK)
    for first, rows in ((0, ids[:full].reshape(-1, BLOCK)), (full // BLOCK, ids[full:].reshape(1, -1))):
        if not rows.size:
            continue
        least = rows.min(1)
        rows = rows - least[:, None]
        needed = np.ceil(np.log2(np.percentile(rows, PERCENTILE, axis=1, method="higher") + 1.0)).astype(int)
        for width in np.unique(needed):
            at = np.flatnonzero(needed == width)
            packed = _pack_rows(rows[at], int(width))
            high = rows[at].astype(np.uint64) >> np.uint64(width)
            for k, i in enumerate(at):
                odd = np.flatnonzero(high[k])
                out[first + i] = b"".join((HEAD.pack(int(least[i]), int(width), len(odd)), packed[k].tobytes(),
                                           odd.astype("<u2").tobytes(), high[k][odd].astype("<u4").tobytes()))
    return out


def decode_block(block: bytes, n: int = BLOCK) -> np.ndarray:
    """The ``n`` ids of a block."""
    least, width, exceptions = HEAD.unpack_from(block)
    size = (n * width + 7) // 8
    values = np.zeros(n, np.uint32)
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, size, HEAD.size), count=n * width, bitorder="little")
        values = (bits.reshape(n, width).astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)
    at = np.frombuffer(block, "<u2", exceptions, HEAD.size + size)
    values[at] |= np.frombuffer(block, "<u4", exceptions, HEAD.size + size + 2 * exceptions) << np.uint32(width)
    return values + np.uint32(least)


class TokenFile:
    """Writes one file; documents are added in order."""

    def __init__(self, sink):
        self.sink, self.at, self.ids = sink, sink.write(MAGIC), 0
        self.starts: list[int] = []
        self.lengths: list[int] = []
        self.doc_ids: list[int | None] = []
        self._held: list[bytes] = []
        self._n = 0

    def add(self, doc_id: int | None, packed: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(packed) // 4)
        self._held.append(packed)
        self._n += len(packed) // 4
        if self._n >= BUFFERED:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self._held), "<u4")
        cut = len(ids) if last else len(ids) // BLOCK * BLOCK
        for block in encode_blocks(ids[:cut]):
            self.starts.append(self.at)
            self.at += self.sink.write(block)
        self.ids += cut
        self._held, self._n = [ids[cut:].tobytes()], len(ids) - cut

    def close(self) -> None:
        self._flush(True)
        known = np.array([d is not None for d in self.doc_ids], np.uint8)
        for column in (np.array(self.starts, "<u8"), np.array(self.lengths, "<u8"),
                       np.array([d or 0 for d in self.doc_ids], "<i8"), known):
            self.sink.write(column.tobytes())
        self.sink.write(TAIL.pack(len(self.doc_ids), self.ids, len(self.starts), MAGIC))


def read_file(source) -> Iterator[tuple[int | None, int, bytes]]:
    """``doc_id, start in the file, packed ids`` of each document, a few blocks in memory at a time."""
    size = source.size()
    docs, ids, blocks, magic = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    index_at = size - TAIL.size - 17 * docs - 8 * blocks
    index = source.read_at(size - TAIL.size - index_at, index_at)
    starts = [*np.frombuffer(index, "<u8", blocks).tolist(), index_at]
    lengths = np.frombuffer(index, "<u8", docs, 8 * blocks).tolist()
    doc_ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + docs)).tolist()
    known = index[8 * blocks + 16 * docs:]
    held, block, start = b"", 0, 0
    for doc_id, length, is_known in zip(doc_ids, lengths, known):
        parts, have = [held], len(held)
        while have < 4 * length:
            step = min(block + 64, blocks)
            raw = source.read_at(starts[step] - starts[block], starts[block])
            for b in range(block, step):
                parts.append(decode_block(raw[starts[b] - starts[block]:starts[b + 1] - starts[block]],
                                          min(BLOCK, ids - b * BLOCK)).astype("<u4").tobytes())
                have += len(parts[-1])
            block = step
        held = b"".join(parts)
        yield (doc_id if is_known else None), start, held[:4 * length]
        held = held[4 * length:]
        start += length


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, doc_id: str = "doc_id",
                      text: str = "text", *, end_id: int = 2) -> None:
    """Writes all documents to ``folder`` (a URI or path that every executor reaches), in ascending ``doc_id`` order.

    A document is its text's ids and ``end_id``; null and empty texts are the end id alone.
    Null ids come first; rows of one id are ordered by their text.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer_file(spark, tokenizer_path)
    run, end = uuid.uuid4().hex, end_id.to_bytes(4, "little")
    uri = folder if ":/" in folder else f"file://{folder}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, context = encoder_in_worker(tokenizer.value), TaskContext.get()
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(f"{path}/ids", recursive=True)
        name = f"ids/{context.partitionId():06d}-{run}-{context.taskAttemptId()}.tok"
        with store.open_output_stream(f"{path}/{name}") as sink:
            file = TokenFile(sink)
            for batch in batches:
                for i, t in zip(batch["doc_id"], batch["text"]):
                    file.add(None if pd.isna(i) else int(i), encoder.packed_ids(t) + end)
            file.close()
        yield pd.DataFrame({"part": [context.partitionId()], "name": [name], "docs": [len(file.doc_ids)], "ids": [file.ids]})

    order = F.xxhash64("text")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id", order).sortWithinPartitions("doc_id", order)
     .mapInPandas(write, "part int, name string, docs long, ids long")
     .write.parquet(f"{uri}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``ids`` are packed little-endian unsigned 32-bit ids.

    ``start`` counts the ids of all documents before it, over all files.
    """
    uri = folder if ":/" in folder else f"file://{folder}"
    # one row for each file: a single partition holds them all
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.parquet(f"{uri}/manifest").where("docs > 0")
             .withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(uri)

        def frame(rows: list) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for name, base in zip(batch["name"], batch["base"]):
                with store.open_input_file(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for doc_id, start, ids in read_file(source):
                        rows.append((doc_id, base + start, len(ids) // 4, ids))
                        size += len(ids)
                        if size > 16 << 20:
                            yield frame(rows)
                            rows, size = [], 0
                    yield frame(rows)

    return (files.select("name", "base").repartition(max(1, files.count()))  # a task for each file
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))
