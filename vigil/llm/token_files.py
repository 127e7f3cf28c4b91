"""Token ids of documents in Arrow files of equal-length sequences.

Every task writes one shard, which is a pair of Arrow files with the same stem:

* ``.tokens.arrow``: record batches with ``input_ids``, a fixed-size list of token ids, and
  ``mask``, a fixed-size list of booleans that is false where the last sequence is padded. Row
  *i* starts at a known offset, so a memory-mapped file gives any sequence without copying.
* ``.documents.arrow``: ``doc_id``, ``start`` and ``n_tokens`` of each document in the shard.

Documents lie in ascending ``doc_id`` order within and across shards, each closed by an end id. A
task that runs again writes under a new name; the table of shards lists only finished ones.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.shared import share, shared
from vigil.session import work_dir, written

SHARD = "shard int, stem string, n_documents bigint, n_tokens bigint"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a folder address such as ``file:/data`` or ``s3://bucket/data``."""
    if re.match(r"file:", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, remembering the ids of words it has met.

    Such tokenizers never join characters across a single space or line break between two words,
    nor a letter with a mark after it, so a text may be cut there. Texts that hold one of the
    tokenizer's added tokens, such as an end mark, are encoded whole. Sent to the workers once, it
    keeps its memory from task to task.
    """

    _between_words = re.compile(r"(?<=\S) (?=\S)")
    _any_space, _two_spaces = re.compile(r"\s"), re.compile(r"\s\s")
    _marks = ".,;:!?#$%&*"

    def __init__(self, definition: str, limit: int = 800_000):
        self.definition, self.limit = definition, limit
        self._start()

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "limit": self.limit}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _start(self) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        # Tokens that open a word after a space, and the line break, which stands alone.
        self.opens = {" ": np.zeros(max(vocabulary.values()) + 1, bool)}
        self.opens["\n"] = self.opens[" "].copy()
        self.opens[" "][[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.opens["\n"][vocabulary["Ċ"]] = True
        self.line_break = self._ids("\n")
        self.known: dict[str, dict[str, bytes]] = {" ": {}, "\n": {}}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, before: str, words: set[str]) -> None:
        """Remember words that follow a space, or that open a line or follow a letter."""
        known, opening = self.known[before], self.known["\n"]
        stems = {word: word.rstrip(self._marks) for word in words if word and word[-1] in self._marks}
        stems = {word: stem for word, stem in stems.items() if stem and stem[-1].isalnum()}
        marks = {word[len(stem) :] for word, stem in stems.items()}
        self._encode("\n", {x for x in marks if x not in opening})
        self._encode(before, {x for x in (stems.get(word, word) for word in words) if x not in known})
        for word, stem in stems.items():
            known[word] = known[stem] + opening[word[len(stem) :]]

    def _encode(self, before: str, words: set[str]) -> None:
        """Encode many words to a call, and cut the ids where the next word begins."""
        known, size, skip = self.known[before], self.dtype.itemsize, before == "\n"
        plain = [word for word in words if word and not self._any_space.search(word)]
        groups = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        found = self.tokenizer.encode_batch_fast(
            [before + before.join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, self.dtype)
            starts = np.flatnonzero(self.opens[before][ids])
            if len(starts) == len(group):
                raw, ends = ids.tobytes(), [*(starts[1:] * size).tolist(), len(ids) * size]
                first = ((starts + skip) * size).tolist()
                known.update(zip(group, (raw[i:j] for i, j in zip(first, ends))))
        for word in words:
            if word not in known:
                known[word] = self._ids(word if skip else f" {word}")

    def _forget(self, needed: set[str]) -> None:
        """Keep only the words that the present texts hold; most others came once."""
        self.known = {before: {word: ids for word, ids in known.items() if word in needed}
                      for before, known in self.known.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian token ids of each text."""
        whole = [any(token in text for token in self.added) for text in texts]
        others = iter(self._by_words([text for text, added in zip(texts, whole) if not added]))
        return [self._ids(text) if added else next(others) for text, added in zip(texts, whole)]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        cut = [[self._between_words.split(text)] if self._two_spaces.search(text)
               else [line.split(" ") for line in text.split("\n")] for text in texts]
        if sum(map(len, self.known.values())) > self.limit:
            self._forget({word for lines in cut for line in lines for word in line})
        later, opening = self.known[" "], self.known["\n"]
        self._learn("\n", {line[0] for lines in cut for line in lines if line[0] not in opening})
        self._learn(" ", {word for lines in cut for line in lines for word in line[1:] if word not in later})
        return [self.line_break.join([opening[line[0]] + b"".join(map(later.__getitem__, line[1:]))
                                      for line in lines]) for lines in cut]


def _write_shard(folder: str, encoder, end_id: int, length: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, tool = TaskContext.get().partitionId(), shared(encoder)
        stem = f"{shard:06d}-{uuid.uuid4().hex}"
        files, root = open_folder(folder)
        sequences = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(tool.dtype), length)),
                               ("mask", pa.list_(pa.bool_(), length))])
        index = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        end, held, documents, total = np.array([end_id], tool.dtype).tobytes(), b"", 0, 0
        with (files.open_output_stream(f"{root}/{stem}.tokens.arrow") as token_file,
              pa.ipc.new_file(token_file, sequences) as token_rows,
              files.open_output_stream(f"{root}/{stem}.documents.arrow") as document_file,
              pa.ipc.new_file(document_file, index) as document_rows):

            def put(raw: bytes, real: int) -> None:
                ids, mask = np.frombuffer(raw, tool.dtype), np.arange(len(raw) // tool.dtype.itemsize) < real
                token_rows.write_batch(pa.record_batch([
                    pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                    pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=sequences))

            row_bytes = length * tool.dtype.itemsize
            for batch in batches:
                for first in range(0, batch.num_rows, 512):
                    part = batch.slice(first, 512)
                    coded = [x + end for x in tool.encode([text or "" for text in part["text"].to_pylist()])]
                    sizes = np.array([len(x) // tool.dtype.itemsize for x in coded], np.int64)
                    document_rows.write_batch(pa.record_batch([
                        part["doc_id"], pa.array(total + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=index))
                    documents, total = documents + part.num_rows, total + int(sizes.sum())
                    held += b"".join(coded)
                    whole = len(held) // row_bytes * row_bytes
                    if whole:
                        put(held[:whole], whole)
                        held = held[whole:]
            if held:
                put(held + bytes(row_bytes - len(held)), len(held) // tool.dtype.itemsize)
        if documents:
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([stem]), pa.array([documents]),
                                   pa.array([total])], names=["shard", "stem", "n_documents", "n_tokens"])
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      length: int = 2048) -> DataFrame:
    """Write ``doc_id`` and ``text`` of ``docs`` as token files; returns the table of shards.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on the driver. Missing texts
    count as empty and hold the end id alone; documents without id come first; repeated rows are
    written as often as they come. The rows of the result are ``shard`` (its place in the order),
    ``stem``, ``n_documents`` and ``n_tokens``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = share(docs.sparkSession, WordEncoder(file.read()))
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return written(ordered.mapInArrow(_write_shard(folder, encoder, end_id, length), SHARD), "token-shards")


def _read_shard(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for shard, stem in zip(batch["shard"], batch["stem"]):
                with (files.open_input_file(f"{root}/{stem}.tokens.arrow") as token_file,
                      files.open_input_file(f"{root}/{stem}.documents.arrow") as document_file):
                    tokens, index = pa.ipc.open_file(token_file), pa.ipc.open_file(document_file)
                    held, at, row = np.zeros(0, "<u4"), 0, 0
                    for i in range(index.num_record_batches):
                        part = index.get_batch(i).to_pandas()
                        until = int(part["start"].iloc[-1] + part["n_tokens"].iloc[-1])
                        pieces, there = [held], at + len(held)
                        while there < until:
                            sequences = tokens.get_batch(row)
                            ids = sequences["input_ids"].flatten().to_numpy()
                            mask = sequences["mask"].flatten().to_numpy(zero_copy_only=False)
                            pieces.append(ids[mask].astype("<u4"))
                            row, there = row + 1, there + len(pieces[-1])
                        held = np.concatenate(pieces)
                        starts = part["start"].to_numpy() - at
                        part["ids"] = [held[a : a + n] for a, n in zip(starts, part["n_tokens"])]
                        held, at = held[until - at :], until
                        yield part.assign(shard=shard)
    return read


def read_token_files(shards: DataFrame, folder: str, result, schema: str) -> DataFrame:
    """Apply ``result`` to the documents of token files, shard by shard.

    ``result`` takes a pandas frame with ``shard``, ``doc_id``, ``start`` (within the shard),
    ``n_tokens`` and ``ids`` (a NumPy array each), and returns one that fits ``schema``.
    """
    read = _read_shard(folder)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(result, read(batches))

    return shards.repartition(max(1, shards.count())).mapInPandas(apply, schema)


def token_file_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token files and list what the files hold.

    ``tokenizer`` is the path of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token-files")
    shards = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder,
                               tokenizer, end_id)

    def digest(part: pd.DataFrame) -> pd.DataFrame:
        return part.assign(ids_crc32=[zlib.crc32(ids.tobytes()) for ids in part["ids"]]).drop(columns="ids")

    found = read_token_files(shards, folder, digest, (
        "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
