"""Encode texts as sentence pieces and decode them.

Each text is cut into the pieces with the largest sum of log scores (Viterbi search). A
double-array trie finds the pieces that start at a place. Spaces belong to pieces, as the marker
U+2581 in the vocabulary; a text gets one more space in front, which decoding removes. Characters
that no piece covers are spelled by the pieces of their UTF-8 bytes. Decoding therefore gives
back every text unchanged, markers and repeated white space included.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.shared import share, shared

MARKER = "▁"
ENTRY_BYTES = 150  # what Python takes to remember a unit, besides its characters and ids


def log_scores(file_scores: list[float]) -> list[float]:
    """Scores as log probabilities.

    Vocabularies made by merging carry ranks (0, -1, -2, ...) in place of log probabilities.
    Their pieces are in order of frequency, for which Zipf's law gives the probabilities.
    """
    usual = [score for score in file_scores if -1e8 < score < 0]
    if any(score != int(score) for score in usual):
        return [score if score > -1e8 else min(usual) for score in file_scores]
    whole = math.log(sum(1 / (i + 1) for i in range(len(file_scores))))
    return [-math.log(i + 1) - whole for i in range(len(file_scores))]


class Trie:
    """A double-array trie over bytes.

    From state ``s`` the byte ``c`` leads to ``base[s] + c`` if ``check`` there says ``s``.
    ``value`` holds the piece that ends in a state, or -1.
    """

    def __init__(self, pieces: dict[bytes, int]):
        self.base, self.check, self.value = [0] * 256, [-1] * 256, [-1] * 256  # any byte leads to a place in the lists
        children: dict[bytes, set[int]] = {b"": set()}
        for piece in pieces:
            for i in range(len(piece)):
                children.setdefault(piece[:i], set()).add(piece[i])
        free, waiting = 1, [(b"", 0)]
        for prefix, state in waiting:
            following = sorted(children.get(prefix, ()))
            if not following:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            first = base = max(1, free - following[0])
            while not all(base + c >= len(self.check) or self.check[base + c] < 0 for c in following):
                base += 1
            if base - first > 50:  # leave small gaps behind rather than try them again and again
                free = base + following[0]
            room = base + 256 - len(self.check)
            if room > 0:
                for column, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                    column.extend([empty] * room)
            self.base[state] = base
            for c in following:
                self.check[base + c] = state
                self.value[base + c] = pieces.get(prefix + bytes([c]), -1)
                waiting.append((prefix + bytes([c]), base + c))


class PieceEncoder:
    """Encodes and decodes with one vocabulary.

    ``pieces`` are (text, score) by id; byte pieces read ``<0x00>`` to ``<0xFF>``. Pieces listed
    in ``special`` never match text. Remembers the ids of the units it has met (a word with the
    spaces before it), up to about ``memory`` bytes; broadcast once, it keeps them from task to task of a
    Python worker. When half of that is full, it forgets the units that were not met since the last time.
    """

    _byte = re.compile(r"<0x([0-9A-F]{2})>")
    _unit = re.compile(r" +[^ \n]*|[^ \n]+|\n")

    def __init__(self, pieces: list[tuple[str, float]], special: set[int], memory: int = 64 << 20):
        scores = log_scores([score for _, score in pieces])
        self.memory, self.known, self.older, self.held = memory, {}, {}, 0
        self.text = [b""] * len(pieces)
        self.bytes = [-1] * 256
        ordinary = {}
        for i, (piece, _) in enumerate(pieces):
            if i in special:
                continue
            if found := self._byte.fullmatch(piece):
                self.bytes[int(found[1], 16)] = i
                self.text[i] = bytes([int(found[1], 16)])
            else:
                self.text[i] = piece.replace(MARKER, " ").encode()
                ordinary[self.text[i]] = i
        if min(self.bytes) < 0:
            raise ValueError("the vocabulary lacks pieces for single bytes")
        self.scores = scores
        self.fallback = min(scores) - 10
        self.trie = Trie(ordinary)
        self.gain = [scores[piece] if piece >= 0 else -math.inf for piece in self.trie.value]
        # A piece with a space after another character, or with a line break, could cross units.
        self.whole = any(b" " in p.lstrip(b" ") or b"\n" in p for p in ordinary)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "older": {}, "held": 0}

    def best(self, text: bytes) -> list[int]:
        """Ids of the best-scoring pieces of a text; of equal sums, the one with longer last pieces."""
        base, check, value, gain = self.trie.base, self.trie.check, self.trie.value, self.gain
        size, fallback = len(text), self.fallback
        total, came, last = [0.0] + [-math.inf] * size, [0] * (size + 1), [0] * (size + 1)
        for start in range(size):
            so_far, state, end = total[start], 0, start + 1
            if so_far + fallback > total[end]:
                total[end], came[end], last[end] = so_far + fallback, start, -1
            for byte in text[start:]:
                following = base[state] + byte
                if check[following] != state:
                    break
                state = following
                if so_far + gain[state] > total[end]:
                    total[end], came[end], last[end] = so_far + gain[state], start, state
                end += 1
        found, end = [], size
        while end:
            start, state = came[end], last[end]
            found.append(value[state] if state >= 0 else self.bytes[text[start]])
            end = start
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        if self.whole:
            return np.array(self.best(f" {text}".encode()), np.int32)
        if 2 * self.held > self.memory:
            self.older, self.known, self.held = self.known, {}, 0
        units, known = self._unit.findall(f" {text}"), self.known
        for unit in units:
            if unit not in known:
                ids = self.older.pop(unit, None) or np.array(self.best(unit.encode()), np.int32).tobytes()
                known[unit] = ids
                self.held += len(unit) + len(ids) + ENTRY_BYTES
        return np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def read_vocabulary(path: str) -> PieceEncoder:
    """The encoder for a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    return PieceEncoder([(model.id_to_piece(i), model.get_score(i)) for i in ids],
                        {i for i in ids if model.is_control(i) or model.is_unknown(i)})


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and the ``decoded`` text of every document.

    ``vocabulary`` is the path of a model file on the driver, by default ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names. A missing text counts as
    empty: no pieces, and an empty decoded text. Repeated rows are encoded as often as they come.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = share(docs.sparkSession, read_vocabulary(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = shared(encoder)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [tool.encode(text.as_py() or "") for text in part.column("text")]
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(sizes), pa.array([tool.decode(x.tolist()) for x in ids], pa.string())],
                    names=["doc_id", "piece_ids", "n_pieces", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, piece_ids array<int>, n_pieces bigint, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all ``documents``, and the texts decoded from them."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
