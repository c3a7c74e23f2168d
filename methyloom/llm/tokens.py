"""Token ids of a corpus in Arrow files of equal-length sequences.

A data file holds record batches with two columns: ``tokens``, a fixed-size list of
unsigned integers, and ``mask``, a fixed-size list that is true for real tokens and
false for padding.  Files are uncompressed, so a reader can map one into memory and
take any sequence without copying or parsing.  A second file beside it lists the
documents with their offsets.  Documents follow each other without gaps;
only the last sequence of a file is padded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from methyloom.llm.files import create, listed, open_file
from methyloom.llm.tables import in_small_batches
from methyloom.session import scratch_path
from methyloom.sources.tables import read_table

SEQUENCE = 2048
BATCH = 512  # sequences in a record batch
FILE_TOKENS = 16_000_000
KNOWN_PIECES = 1_000_000  # encoded pieces that a Python worker remembers, some 200 bytes each
# A piece is a run of white space with the word after it.  Byte-level encoders of
# this kind always split where white space follows a word, so pieces can be
# encoded one by one, and each distinct piece only once.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class Encoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of little-endian integers.  Texts that spell
        out a special token are encoded in one go, because it may stand inside a word."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        whole = {i for i, x in enumerate(texts) if self.added.search(x)}
        pieces = [[] if i in whole else PIECE.findall(x) for i, x in enumerate(texts)]
        new = list({x for some in pieces for x in some if x not in self.known})
        for at in range(0, len(new), 2000):
            some = new[at : at + 2000]
            for x, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[x] = np.array(found.ids, self.kind).tobytes()
        return [np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.kind).tobytes() if i in whole
                else b"".join(map(self.known.__getitem__, some)) for i, some in enumerate(pieces)]


@lru_cache(1)
def encoder_of(path: str) -> Encoder:
    """The encoder of a Python worker, which its tasks share with all pieces they know."""
    return Encoder(path)


class SequenceFile:
    """One data file and its list of documents, while they are written."""

    def __init__(self, folder: str, kind: np.dtype, length: int):
        self.length, self.kind = length, kind
        token = pa.from_numpy_dtype(kind.newbyteorder("="))
        self.schema = pa.schema([("tokens", pa.list_(token, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.address, self.stream = create(folder, ".arrow")
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.folder, self.waiting, self.size, self.total = folder, [], 0, 0
        self.ids, self.starts, self.counts = [], [], []

    def add(self, doc, tokens: bytes) -> None:
        n = len(tokens) // self.kind.itemsize
        self.ids.append(doc), self.starts.append(self.total), self.counts.append(n)
        self.waiting.append(tokens)
        self.size, self.total = self.size + n, self.total + n
        if self.size >= BATCH * self.length:
            self._write(self.size // (BATCH * self.length) * BATCH * self.length)

    def _write(self, count: int) -> None:
        tokens = np.frombuffer(b"".join(self.waiting), self.kind)
        self.waiting, self.size = [tokens[count:].tobytes()], len(tokens[count:])
        tokens = tokens[:count]
        for at in range(0, count, BATCH * self.length):
            some = tokens[at : at + BATCH * self.length]
            space = -len(some) % self.length
            mask = np.arange(len(some) + space) < len(some)
            some = np.concatenate([some, np.zeros(space, self.kind)])
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (some, mask)], schema=self.schema))

    def close(self) -> dict:
        if self.size:
            self._write(self.size)
        self.writer.close()
        self.stream.close()
        documents = pa.table({"doc_id": pa.array(self.ids, pa.int64()), "start": pa.array(self.starts, pa.int64()),
                              "n_tokens": pa.array(self.counts, pa.int64())})
        index, stream = create(self.folder, ".documents.arrow")
        with stream, pa.ipc.new_file(stream, documents.schema) as writer:
            writer.write_table(documents)
        return {"address": self.address, "documents": index, "n_tokens": self.total}


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 0, length: int = SEQUENCE) -> DataFrame:
    """Encode documents (id long, text string) into files in ascending id order.

    Returns the list of files: address, documents, n_tokens, and ``before``, the
    tokens in all earlier files.  ``end_id`` is appended to each document.  Null texts
    are empty; documents without an id come first; repeated rows are written
    as often as they occur.  An empty table makes no file.
    """
    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, number = encoder_of(tokenizer), None, 0
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()

        def listing():
            return pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "number": number} | file.close()])

        for part in parts:
            for at in range(0, part.num_rows, 256):
                some = part.slice(at, 256)
                for doc, tokens in zip(some["id"].to_pylist(), encoder.encode([x or "" for x in some["text"].to_pylist()])):
                    file = file or SequenceFile(folder, encoder.kind, length)
                    file.add(doc, tokens + end)
                    if file.total >= FILE_TOKENS:
                        yield listing()
                        file, number = None, number + 1
        if file:
            yield listing()

    ordered = in_small_batches(docs).select("id", "text").repartitionByRange("id").sortWithinPartitions("id")
    files = listed(ordered.mapInArrow(write, "part long, number long, address string, documents string, n_tokens long"), "token-files")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return files.select("address", "documents", "n_tokens", before.alias("before"))


def read_sequences(address: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and masks of a data file, batch by batch, one row per sequence."""
    with open_file(address) as file, pa.ipc.open_file(file) as reader:
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            yield tuple(column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) for column in batch.columns)


def read_documents(files: DataFrame) -> DataFrame:
    """Every document in the listed files: id, start (tokens before it in
    the corpus), n_tokens and ``tokens``, its ids as little-endian 32-bit integers."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                tokens = np.concatenate([x[mask] for x, mask in read_sequences(row["address"])])
                with open_file(row["documents"]) as file, pa.ipc.open_file(file) as reader:
                    documents = reader.read_all()
                for some in documents.to_batches(max_chunksize=1000):
                    spans = zip(some["start"].to_pylist(), some["n_tokens"].to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [some["doc_id"], pa.compute.add(some["start"], row["before"]), some["n_tokens"],
                         pa.array([tokens[a : a + n].astype("<u4").tobytes() for a, n in spans], pa.binary())],
                        names=["id", "start", "n_tokens", "tokens"])

    return files.repartition(max(1, files.count())).mapInArrow(read, "id long, start long, n_tokens long, tokens binary")


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    found = read_documents(write_tokens(docs, scratch_path(spark, "tokens"), tokenizer))
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
