"""Byte-level BPE encoding and decoding of whole texts by speculation and verification.

A word's BPE encoding is the only way to write it as tokens in which every two
neighbours could have been left side by side by the merges. So the longest
matching tokens are proposed first, all neighbouring pairs are checked at once
against the merge order, and only words with a failing pair are merged step by
step. Words recur, so each Python worker keeps the encodings it has made.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import text_blocks
from tidewater.llm.word_cache import WordCache
from tidewater.session import read_table, spread

# How byte-level tokenizers cut a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Bytes that a vocabulary file writes as themselves; the others follow from U+0100 on.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BETWEEN_WORDS = "Ā"
NEVER = 1 << 40


class ByteBpe:
    """The encoder and decoder of one vocabulary, given as the JSON text of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        hidden = [b for b in range(256) if b not in set(VISIBLE)]
        byte_of = {chr(b): b for b in VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        size = 1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])])

        self.bytes_of = [b""] * size
        for text, token in vocabulary.items():
            if all(c in byte_of for c in text):
                self.bytes_of[token] = bytes(byte_of[c] for c in text)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        for t in spec["added_tokens"]:
            self.bytes_of[t["id"]] = t["content"].encode()
        self.special_text = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None

        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right, merged = (np.array([vocabulary[x] for x in column], np.int64) for column in zip(*((a, b, a + b) for a, b in pairs)))
        self.size = size
        order = np.argsort(left * size + right, kind="stable")
        self.keys, self.ranks, self.results = (left * size + right)[order], order, merged[order]
        self.made = np.full(size, -1)
        self.made[merged[::-1]] = np.arange(len(pairs))[::-1]
        self.first_part, self.last_part = np.arange(size), np.arange(size)
        self.first_part[merged[::-1]], self.last_part[merged[::-1]] = left[::-1], right[::-1]

        self.token_of_byte = np.array([vocabulary[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        sound = self._sound_tokens(merged)
        self.words = ahocorasick.Automaton()
        for token in [*self.token_of_byte.tolist(), *merged[sound[merged]].tolist()]:
            self.words.add_word(self.bytes_of[token].decode("latin-1"), token)
        self.words.make_automaton()
        self.known = WordCache(self.encode_words)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of merging each pair (``NEVER`` if it isn't merged) and the merge's place in ``results``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), at

    def _compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether the merges leave each pair of neighbouring tokens apart, up to the moment ``until``.

        Both tokens are taken apart again, the later merge first. At each step
        two parts faced each other until the next merge; had the merge order
        preferred joining them before that, the pair could not have come about.
        Moments are doubled ranks, odd where an equal rank further left wins.
        """
        good = np.ones(len(left), bool)
        open_pairs = np.arange(len(left))
        while len(open_pairs):
            joined = 2 * self._rank(left, right)[0] < until
            good[open_pairs[joined]] = False
            made_left, made_right = self.made[left], self.made[right]
            go_on = ~joined & (np.maximum(made_left, made_right) >= 0)
            undo_left = made_left > made_right
            until = np.where(undo_left, 2 * made_left, 2 * made_right + 1)[go_on]
            left, right = np.where(undo_left, self.last_part[left], left)[go_on], np.where(undo_left, right, self.first_part[right])[go_on]
            open_pairs = open_pairs[go_on]
        return good

    def _sound_tokens(self, merged: np.ndarray) -> np.ndarray:
        """Tokens whose own bytes are encoded as that one token."""
        sound = np.ones(self.size, bool)
        own = self._compatible(self.first_part[merged], self.last_part[merged], 2 * self.made[merged])
        for token, good in zip(merged.tolist(), own.tolist()):
            sound[token] = good and sound[self.first_part[token]] and sound[self.last_part[token]]
        return sound

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact merging of all words side by side: each round applies every word's lowest-ranked merge."""
        out: list[np.ndarray] = [None] * len(words)
        tokens = self.token_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(tokens):
            rank, at = self._rank(tokens[:-1], tokens[1:])
            rank[word[:-1] != word[1:]] = NEVER
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.minimum.reduceat(np.append(rank, NEVER), starts)
            for i in np.flatnonzero(least == NEVER).tolist():
                out[word[starts[i]]] = tokens[starts[i] : starts[i + 1] if i + 1 < len(starts) else len(tokens)]
            sizes = np.diff(np.append(starts, len(tokens)))
            least = np.repeat(least, sizes)
            here = np.flatnonzero((rank == least[:-1]) & (rank < NEVER))
            run = np.concatenate([[True], np.diff(here) != 1])[: len(here)]
            since = np.arange(len(here)) - np.maximum.accumulate(np.where(run, np.arange(len(here)), 0))
            here = here[since % 2 == 0]
            tokens[here] = self.results[at[here]]
            stay = least < NEVER
            stay[here + 1] = False
            tokens, word = tokens[stay], word[stay]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        found = np.array(list(self.words.iter_long(BETWEEN_WORDS.join(w.decode("latin-1") for w in raw))), np.int64).reshape(-1, 2)
        lengths = np.array([len(w) for w in raw])
        ends = np.cumsum(lengths + 1) - 1
        word, tokens = np.searchsorted(ends, found[:, 0]), found[:, 1]
        covered = np.bincount(word, np.array([len(self.bytes_of[t]) for t in range(self.size)])[tokens], len(words))
        failed = covered != lengths
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, place = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        good = self._compatible(pairs // self.size, pairs % self.size, np.full(len(pairs), NEVER))
        failed[word[inner[~good[place]]]] = True
        bounds = 4 * np.searchsorted(word, np.arange(len(words) + 1))
        flat = tokens.astype("<u4").tobytes()
        out = [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        again = np.flatnonzero(failed).tolist()
        for i, ids in zip(again, self._merge([raw[i] for i in again])):
            out[i] = ids.astype("<u4").tobytes()
        return [self.special.get(w, ids) for w, ids in zip(words, out)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            if self.special_text and self.special_text.search(text):
                parts = self.special_text.split(text)
                cut.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))])
            else:
                cut.append(WORD.findall(text))
        return self.known.joined(cut)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@cache
def vocabulary(definition: str) -> ByteBpe:
    """One encoder per vocabulary and Python worker."""
    return ByteBpe(definition)


def bpe_encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` per document: its token ids as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is read where the job is started. A null text is empty,
    and an empty text has no tokens.
    """
    definition = Path(tokenizer_file).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, end, _, _ in text_blocks(texts):
                ids = bpe.encode(texts[first:end].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(ids, pa.binary())], ["id", "ids"])
        bpe.known.forget()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary")


def bpe_decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded (id, ids)`` with the decoded ``text`` as a further column; null ids give an empty text."""
    definition = Path(tokenizer_file).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(definition)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = pa.array([bpe.decode(ids or b"") for ids in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["id", "ids", "text"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, text string")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return bpe_decode(bpe_encode(docs, tokenizer_file), tokenizer_file).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
