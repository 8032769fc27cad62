"""Packing of tokenized documents into fixed-length training sequences.

Each partition packs its own documents in one pass with bounded space: a fixed number of windows stays
open, a piece goes into the open window it fills best, and when none has room the fullest is completed
and emitted.  The windows left at the end are merged.  Nothing is shuffled and no window leaves its task.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm.tables import read_table

TOKEN_BYTES = 4
SEQUENCE_TOKENS = 4096
DOCUMENT_END = 2

_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) by text without spaces or line ends, filled on demand.

    The tokenizer drops white space and never joins tokens across it, so a document's ids are those of
    its parts.  Plain Latin words go straight to the merge table; all else takes the tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str, most: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.model = self.tokenizer.model
        kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in kept]  # bytes without a visible sign are written as 256 and up
        self.signs = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, text: str) -> bytes:
        if plain := _PLAIN.fullmatch(text):
            word, stop = plain.groups()
            if stop:
                ids = self[word] + self[stop]
            else:
                signs = word.lower().encode().decode("latin-1").translate(self.signs)
                ids = b"".join(struct.pack("<I", t.id) for t in self.model.tokenize(signs))
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """Kept by a worker process from task to task."""
    return WordIds(tokenizer_json)


class Packer:
    """Bounded-space best fit over windows of ``size`` tokens.

    A gap below ``least_cut`` tokens is padded; a larger one in an emitted window is filled with the head of
    the piece at hand.  Emitted pieces are (key, start, ids, document tokens, sequence, offset).
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, windows: int = 32, least_cut: int = 16, first_sequence: int = 0):
        self.size, self.windows, self.least_cut = size, windows, least_cut
        self.open: list[tuple[int, list]] = []
        self.next, self.out = first_sequence, []

    def emit(self, pieces: list) -> None:
        at = 0
        for key, start, ids, total in pieces:
            self.out.append((key, start, ids, total, self.next, at))
            at += len(ids) // TOKEN_BYTES
        self.next += 1

    def add(self, key, ids: bytes) -> None:
        total, start = len(ids) // TOKEN_BYTES, 0
        while total - start >= self.size:
            self.emit([(key, start, ids[start * TOKEN_BYTES : (start + self.size) * TOKEN_BYTES], total)])
            start += self.size
        while start < total:
            need = total - start
            fits = [(self.size - used, i) for i, (used, _) in enumerate(self.open) if self.size - used >= need]
            if fits:
                _, i = min(fits)
            elif len(self.open) < self.windows:
                self.open.append((0, []))
                i = len(self.open) - 1
            else:
                i = max(range(len(self.open)), key=lambda w: self.open[w][0])
                gap = self.size - self.open[i][0]
                if gap < self.least_cut:
                    self.emit(self.open.pop(i)[1])
                    continue
                need = gap
            used, pieces = self.open[i]
            pieces.append((key, start, ids[start * TOKEN_BYTES : (start + need) * TOKEN_BYTES], total))
            start += need
            self.open[i] = (used + need, pieces)
            if used + need == self.size:
                self.emit(self.open.pop(i)[1])

    def finish(self) -> None:
        """Merges the open windows into full ones; what is left over fills sequences of power-of-two lengths."""
        left = [p for _, pieces in sorted(self.open, key=lambda w: -w[0]) for p in pieces]
        self.open = []
        rest = sum(len(p[2]) for p in left) // TOKEN_BYTES
        while rest:
            room = self.size if rest >= self.size else 1 << (rest.bit_length() - 1)
            rest -= room
            taken = []
            while room:
                key, start, ids, total = left.pop(0)
                cut = min(room, len(ids) // TOKEN_BYTES)
                taken.append((key, start, ids[: cut * TOKEN_BYTES], total))
                if cut * TOKEN_BYTES < len(ids):
                    left.insert(0, (key, start + cut, ids[cut * TOKEN_BYTES :], total))
                room -= cut
            self.emit(taken)


def pack(docs: DataFrame, tokenizer_file: str, windows: int = 32, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts ``docs`` (doc_id, text) into pieces laid out in sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, its ``start`` among the document's tokens, ``length``, ``ids`` (4 bytes
    a token, little-endian), ``doc_tokens`` with the closing token, ``sequence_id`` and the ``offset`` there.
    Each token lies in one piece.  A null or empty text is its closing token alone; a null doc_id is kept;
    repeated rows are packed as separate documents; other columns are ignored.  A sequence is shorter than
    ``size`` only by a gap of under 16 tokens, or at a partition's end, where lengths are powers of two.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = struct.pack("<I", DOCUMENT_END)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")  # executors need not have the file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = word_ids(tokenizer_json)
        packer = Packer(size, windows, first_sequence=TaskContext.get().partitionId() << 33)

        def rows() -> pa.RecordBatch:
            keys, starts, ids, totals, sequences, offsets = zip(*packer.out, strict=True)
            packer.out = []
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array([len(x) // TOKEN_BYTES for x in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                packer.add(key.as_py(), words.encode(text.as_py() or "") + end)
                if len(packer.out) >= 4096:
                    yield rows()
        packer.finish()
        if packer.out:
            yield rows()

    return docs.mapInArrow(run, f"doc_id {kind}, {PIECES}")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the unsigned checksum of the id bytes, in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies in the packed training sequences."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_checksums(pack(read_table(spark, folder, "documents"), f"{tokenizer_dir}/word_bpe_49k.json"))
