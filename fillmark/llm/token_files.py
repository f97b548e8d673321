"""Token ids as flat binary files with 64-bit document offsets, read back through memory maps.

A corpus folder holds, for each part ``p`` of the documents in ascending id order:

* ``p.tokens`` - the ids of its documents one after another, as little-endian
  unsigned integers of 16 bits where the vocabulary allows it, else 32;
* ``p.offsets`` - signed 64-bit integers: where each document starts within the
  part, and the part's end;
* ``p.documents`` - the document ids, signed 64-bit;

and ``index.json``, which lists the parts with their sizes and bases. A part's
base, the number of tokens before it, is the prefix sum of the parts before; a
document's place in the corpus is its part's base plus its offset.

A task writes its part under a name of its own and renames it when complete, so
a repeated or lost task leaves no half-written part. The folder must be one that
all executors reach: a ``file:`` path on a shared disk.

Null texts are written like empty ones (the end id alone). Documents without an
id come first and are read back without one. Repeated ids keep all their rows, in the
order of their texts. A very long text is held whole by one task.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillmark.functions.shipping import ship_by_value
from fillmark.llm.pieces import HashedPieces
from fillmark.llm.textblocks import text_blocks

ship_by_value(__name__)

_NO_ID = np.iinfo(np.int64).min


def piece_encoder(tokenizer: tokenizers.Tokenizer, kind: str) -> HashedPieces:
    """Gives the ids of texts in integers of the numpy type ``kind``.

    A call of the library costs more than encoding a word, so new words go to it as one text. A
    byte-level token stands for as many bytes as it has characters, which tells where each word's ids end.
    """
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = len(token)

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, kind) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(pieces: list[str]) -> list[bytes]:
        words = [p for p in pieces if p[:1] == " " and p[1:2].strip() and "<|" not in p]
        (ids,) = encode(["".join(words)])
        ends = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum([len(p.encode()) for p in words])) + 1
        ends, joined = (ends * ids.itemsize).tolist(), ids.tobytes()
        found = {p: joined[a:b] for p, a, b in zip(words, [0, *ends], ends)}
        others = [p for p in pieces if p not in found]
        found.update(zip(others, (x.tobytes() for x in encode(others)), strict=True))
        return [found[p] for p in pieces]

    return HashedPieces(encode_all, kind)


def local_path(folder: str) -> str:
    """The path of a ``file:`` URL or plain path."""
    parts = urlsplit(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a shared disk, not {folder}")
    return unquote(parts.path)


def write_token_files(docs: DataFrame, source: str, folder: str, end_id: int, parts: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the corpus into a new folder in ``parts`` parts.

    ``source`` is the JSON text of a byte-level tokenizer of the ``tokenizers`` library.
    """
    path = local_path(folder)
    os.makedirs(path)
    sent = docs.sparkSession.sparkContext.broadcast(source)
    size = tokenizers.Tokenizer.from_str(source).get_vocab_size()
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(parts, F.col("id").asc_nulls_first())
    # Rows that share an id lie in the order of their texts, however often a task is repeated.
    rows = rows.sortWithinPartitions(F.col("id").asc_nulls_first(), "text")

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(sent.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = piece_encoder(tokenizer, kind)
        part = TaskContext.get().partitionId()
        name, own = f"{part:06d}", f"{part:06d}-{uuid.uuid4().hex}"
        place, count = 0, 0
        files = [open(os.path.join(path, f"{own}.{x}"), "wb") for x in ("tokens", "offsets", "documents")]
        for batch in batches:
            for first, after, block in text_blocks(batch.column(1)):
                ids, lengths = encoder(block)
                ends = np.cumsum(lengths)
                files[0].write(np.insert(ids, ends, end_id).tobytes())
                starts = place + np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                files[1].write(starts[:-1].astype("<i8").tobytes())
                files[2].write(batch.column(0).slice(first, after - first).fill_null(_NO_ID).to_numpy().astype("<i8").tobytes())
                place, count = int(starts[-1]), count + len(lengths)
        files[1].write(np.array([place], "<i8").tobytes())
        for file in files:
            file.close()
            os.replace(file.name, os.path.join(path, name + os.path.splitext(file.name)[1]))
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([count]), pa.array([place])], ["part", "documents", "tokens"])

    written = sorted(rows.mapInArrow(write, "part long, documents long, tokens long").collect())
    bases = np.cumsum([0, *(r.tokens for r in written)]).tolist()
    index = {"kind": kind, "tokens": bases[-1], "parts": [
        {"name": f"{r.part:06d}", "documents": r.documents, "tokens": r.tokens, "base": base}
        for r, base in zip(written, bases)]}
    with open(os.path.join(path, "index.json"), "w") as f:
        json.dump(index, f)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids_crc32``, from the files alone.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    path = local_path(folder)
    with open(os.path.join(path, "index.json")) as f:
        index = json.load(f)
    parts = [(p["name"], p["base"]) for p in index["parts"] if p["documents"]]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not parts:
        return spark.createDataFrame([], schema)
    kind = index["kind"]

    def read(batches):
        for batch in batches:
            for name, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = os.path.join(path, name)
                tokens = np.memmap(f"{file}.tokens", kind, "r")
                offsets = np.memmap(f"{file}.offsets", "<i8", "r")
                ids = np.memmap(f"{file}.documents", "<i8", "r")
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=np.asarray(ids == _NO_ID)), pa.array(base + offsets[:-1]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(parts, "name string, base long").repartition(len(parts))
    return table.mapInArrow(read, schema)
