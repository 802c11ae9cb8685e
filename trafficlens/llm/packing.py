"""Packing of documents into training sequences of a fixed length.

Documents arrive one after another. Full windows become sequences of their own; what remains of a
document goes to the partially filled sequence, or to a new one, that keeps the sum of squares of
the counts per fill level smallest. The counts stand in an array with one entry per level, so a
decision takes time in proportion to the length, whatever was packed before. Every task packs the
documents it reads: nothing is shuffled. At its end a task cuts the emptiest sequences up to fill
the others, so at most one per task is padded.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 2048
END = 1
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's published split pattern and its only special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=2)
def _any_text(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


@lru_cache(maxsize=2)
def encoder(folder: str):
    """A function from a text to its token ids.

    The faster library gives up on very long runs of white space; such texts go to the other one, which
    gives the same ids.
    """
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(_any_text(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


class Packer:
    """Places documents one by one; ``closed`` collects the pieces of full sequences."""

    def __init__(self, length: int = LENGTH, first_sequence: int = 0):
        self.length, self.next = length, first_sequence
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.closed: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.closed.append((doc, start, len(ids), total, self.next, offset, ids.tobytes()))
            offset += len(ids)
        self.next += 1

    def level_for(self, size: int) -> int:
        """The fill level to add ``size`` tokens to, 0 for a new sequence; ties go to the fuller."""
        n = self.levels
        change = 2 * (n[size:] - n[:self.length + 1 - size]) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][n[1:self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, total, ids[start:start + self.length])])
        if whole == total:
            return
        level = self.level_for(total - whole)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((doc, whole, total, ids[whole:].copy()))
        level += total - whole
        if level == self.length:
            self._close(pieces)
        else:
            self.open.setdefault(level, []).append(pieces)
            self.levels[level] += 1

    def finish(self) -> None:
        """Close what is open, filling the fullest sequences with pieces of the emptiest."""
        rest = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        first, spare = 0, []
        last = len(rest) - 1
        while first <= last:
            level, pieces = rest[last]
            last -= 1
            while level < self.length and (spare or first <= last):
                if not spare:
                    spare = rest[first][1]
                    first += 1
                doc, start, total, ids = spare.pop()
                room = self.length - level
                pieces.append((doc, start, total, ids[:room]))
                level += len(ids[:room])
                if len(ids) > room:
                    spare.append((doc, start + room, total, ids[room:]))
            self._close(pieces)
        if spare:
            self._close(spare)
        self.open, self.levels[:] = {}, 0


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None, end: int = END,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents, end each with the id ``end`` and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence and the
    piece's ``ids`` as little-endian 32-bit numbers. Pieces fill a sequence from offset 0 without
    gaps. A null text counts as empty and has the end id alone; repeated rows are packed as often as
    they occur. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR. Other columns
    are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches):
        encode, tail = encoder(folder), np.array([end])
        packer = Packer(length, TaskContext.get().partitionId() << 33)

        def closed():
            columns = list(zip(*packer.closed)) or [()] * 7
            packer.closed = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                packer.add(doc, np.append(encode(text.as_py() or ""), tail).astype("<u4"))
            yield closed()
        packer.finish()
        yield closed()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(pack, _PIECES)


def packing_report(spark, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
