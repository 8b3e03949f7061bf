"""Packing of tokenised documents into training sequences of balanced attention cost.

Attention within a document costs a linear plus a quadratic term of its length,
so sequences with equally many tokens can differ widely in cost. Documents are
assigned in descending order, each to the cheapest sequence that still has room.

Each task packs the documents of its own partition, a bounded window at a time,
so packing needs no shuffle. Sequences come out full; what is left at the end
of a partition is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.spans import WHITE_SPACE, span_hashes, split_spans, text_blocks
from tidewater.llm.word_table import WordTable
from tidewater.session import read_table

WINDOW_TOKENS = 1 << 21
LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])


class WordIds:
    """Token ids of texts under a tokenizer that drops white space, so that a text's ids are those of its words in turn.

    Words recur, also capitalised or before a comma or full stop. Each is
    encoded once, many in one call, and kept under its 64-bit hash.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.mark_id = np.zeros(256, "<u4")
        for mark in ",.":
            self.mark_id[ord(mark)] = np.frombuffer(self._encode([mark])[0], "<u4")[0]
        self.known = WordTable()

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word: those of letters alone end with the one token that closes a word, others are told apart by place."""
        plain = [w for w in words if w.isalpha()]
        known: dict[str, bytes] = {}
        for i in range(0, len(plain), 20_000):
            part = plain[i : i + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(part):
                known.update(zip(part, self._cut(ids, np.concatenate([[0], ends]))))
        others = [w for w in words if w not in known]
        for i in range(0, len(others), 20_000):
            part = others[i : i + 20_000]
            encoding = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.array([a for a, _ in encoding.offsets], np.int64)
            ends = np.cumsum([len(w) + 1 for w in part])
            known.update(zip(part, self._cut(np.array(encoding.ids, "<u4"), np.concatenate([[0], np.searchsorted(begins, ends)]))))
        return [known[w] for w in words]

    @staticmethod
    def _cut(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        flat, places = ids.tobytes(), (4 * bounds).tolist()
        return [flat[a:b] for a, b in zip(places[:-1], places[1:])]

    @staticmethod
    def _fold(data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """``data`` with A-Z in lower case, as the tokenizer sees it, but for words with letters beyond ASCII."""
        plain = np.ones(len(start), bool)
        plain[np.searchsorted(start, np.flatnonzero(data >= 0x80), "right") - 1] = False
        upper = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
        folded = data.copy()
        folded[upper[plain[np.searchsorted(start, upper, "right") - 1]]] += 32
        return folded

    @staticmethod
    def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
        """The words at the given spans."""
        size = end - start + 1
        opens = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(start - opens, size)
        flat = data[np.minimum(at, len(data) - 1)]
        flat[opens[1:] - 1] = 32
        return flat[:-1].tobytes().decode().split(" ") if len(start) else []

    def encode(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Token ids of each text of a block as little-endian unsigned 32-bit integers."""
        start, end, row = split_spans(data, offsets, WHITE_SPACE)
        # A comma or full stop after a letter or digit is a word of its own.
        closing = data[end - 1]
        marked = (end - start > 1) & (self.mark_id[closing] > 0) & LETTER_OR_DIGIT[data[end - 2]]
        stop = end - marked
        folded = self._fold(data, start)
        keys, sample, word = np.unique(span_hashes(folded, start, stop), return_index=True, return_inverse=True)
        new = self.known.unknown(keys)
        if len(new):
            self.known.add(keys[new], self._encode(self._texts(folded, start[sample[new]], stop[sample[new]])))
        first, count = (x[word] for x in self.known.places(keys))

        size = count + marked
        after = np.cumsum(size, dtype=np.int64)
        ids = np.empty(int(after[-1]) if len(after) else 0, "<u4")
        own = np.ones(len(ids), bool)
        own[after[marked] - 1] = False
        ids[~own] = self.mark_id[closing[marked]]
        ids[own] = self.known.ids[np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count, dtype=np.int64) - count), count)]
        flat = ids.tobytes()
        bounds = (4 * np.concatenate([[0], after])[np.searchsorted(row, np.arange(len(texts) + 1))]).tolist()
        found = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        whole = data.tobytes()
        if any(s.encode() in whole for s in self.special):
            for i, text in enumerate(texts.to_pylist()):
                if any(s in text for s in self.special):
                    found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return found


@cache
def word_ids(definition: str) -> WordIds:
    """One encoder per tokenizer and Python worker."""
    return WordIds(definition)


def assign(lengths: np.ndarray, sequences: int, size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Assign documents to sequences as ``(document, start, length, sequence)`` pieces, in order of place.

    The longest documents come first, each to the cheapest sequence with room
    for it. One that fits nowhere whole is cut to fill the cheapest sequence
    with any room. What is left once all sequences are full is in no piece.
    """
    cost, room = np.zeros(sequences), np.full(sequences, size)
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[document])
        while left and room.any():
            fits = room >= min(left, size)
            sequence = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            length = min(left, int(room[sequence]))
            pieces.append((document, start, length, sequence))
            cost[sequence] += linear * length + quadratic * length * length
            room[sequence] -= length
            start, left = start + length, left - length
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, linear: float = 1.0, quadratic: float = 1 / 2048, window_tokens: int = WINDOW_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens (a power of two).

    Returns ``(id, start, ids, doc_tokens, sequence_id, offset)`` per piece:
    its document, the number of the document's tokens before it, its ids as
    little-endian unsigned 32-bit integers, the document's token count, and
    its place. Each document ends with ``end_id``; a null text is empty, so it
    has that token alone. Rows that repeat an id are packed as documents of
    their own. A sequence's id holds its partition in the upper bits.
    """
    definition = Path(tokenizer_file).read_text()
    end_token = np.array([end_id], "<u4").tobytes()

    def packed(window: list[tuple], last: bool, sequence: int) -> tuple[list[tuple], list[tuple], int]:
        """Rows for the sequences that the window fills, the pieces left over, and the next sequence id."""
        lengths = np.array([len(ids) // 4 for _, _, ids, _ in window])
        pieces = assign(lengths, int(lengths.sum()) // size, size, linear, quadratic)
        rows, used, filled = [], np.zeros(len(window), np.int64), np.zeros(int(lengths.sum()) // size, np.int64)
        for document, start, length, place in pieces:
            key, before, ids, total = window[document]
            rows.append((key, before + start, ids[4 * start : 4 * (start + length)], total, sequence + place, int(filled[place])))
            filled[place] += length
            used[document] = start + length
        rest = [(key, before + n, ids[4 * n :], total) for (key, before, ids, total), n in zip(window, used.tolist()) if 4 * n < len(ids)]
        sequence += len(filled)
        if last:
            left, offset = sum(len(r[2]) // 4 for r in rest), 0
            room = 1 << left.bit_length() >> 1
            for key, before, ids, total in rest:
                while ids:
                    length = min(room - offset, len(ids) // 4)
                    rows.append((key, before, ids[: 4 * length], total, sequence, offset))
                    before, ids, offset, left = before + length, ids[4 * length :], offset + length, left - length
                    if offset == room:
                        sequence, offset, room = sequence + 1, 0, 1 << left.bit_length() >> 1
            rest = []
        return rows, rest, sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, window, tokens, sequence = word_ids(definition), [], 0, TaskContext.get().partitionId() << 40
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        for batch in batches:
            types = [batch.schema.types[0], pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            texts = batch.column(1).fill_null("")
            for first, end, data, offsets in text_blocks(texts):
                for key, ids in zip(batch.column(0)[first:end].to_pylist(), encoder.encode(texts[first:end], data, offsets)):
                    window.append((key, 0, ids + end_token, len(ids) // 4 + 1))
                    tokens += len(ids) // 4 + 1
                if tokens >= window_tokens:
                    rows, window, sequence = packed(window, False, sequence)
                    tokens = sum(len(w[2]) // 4 for w in window)
                    yield to_batch(rows)
        encoder.known.forget()
        if window:
            yield to_batch(packed(window, True, sequence)[0])

    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of every document lies in sequences of at most 2,048 tokens, with a checksum per piece."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_checksums(pack(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their ids replaced by length and CRC-32."""
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
