"""Language identification of whole texts, with the spans of mixed-language ones.

Each word is scored for every learned language by its byte trigrams; the
scripts of its letters narrow the languages first, if they are among those
told apart here. The best sequence of
languages over a text, with a penalty for each switch, gives its spans
(Viterbi). The language with the largest part of the text is the prediction.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import WHITE_SPACE, split_spans, text_blocks
from tidewater.session import read_table

TRIGRAMS = 1 << 16
SWITCH_PENALTY = 12.0
OUT_OF_SCRIPT = -30.0
# First and last code points of letters, by script.
SCRIPTS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x2AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Thai": [(0xE00, 0xE7F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
# The bit of letters in all other scripts. Any language may have them, so trigrams decide.
OTHER_SCRIPT = 1 << 15
# Letters end below this code point.
CODE_POINTS = 0x33480


def _script_table() -> np.ndarray:
    """A bit per script for each code point."""
    table = np.zeros(0x200000, np.uint16)
    table[0x2B0:CODE_POINTS] = [OTHER_SCRIPT * (unicodedata.category(chr(c)) in ("Lu", "Ll", "Lo")) for c in range(0x2B0, CODE_POINTS)]
    for bit, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            table[first : last + 1] = 1 << bit
    return table


SCRIPT_OF = _script_table()
FOLDED = np.where(WHITE_SPACE, 32, np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))).astype(np.uint32)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row, scripts, trigrams)``: the words of a block, their scripts as bits, and a trigram per byte."""
    start, end, row = split_spans(data, offsets, WHITE_SPACE)
    folded = FOLDED[data]
    before, earlier = np.empty_like(folded), np.empty_like(folded)
    before[:1], earlier[:2] = 32, 32
    before[1:], earlier[2:] = folded[:-1], folded[:-2]
    before[start] = earlier[start] = 32
    second = start + 1
    earlier[second[second < len(data)]] = 32
    trigrams = ((earlier * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + folded * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)

    points = data.astype(np.uint16)
    wide = data >= 0x80
    if wide.any():
        points[wide] = 0
        two = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
        points[two] = (data[two] & 0x1F).astype(np.uint16) << 6 | data[two + 1] & 0x3F
        three = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
        points[three] = (data[three] & 0xF).astype(np.uint16) << 12 | (data[three + 1] & 0x3F).astype(np.uint16) << 6 | data[three + 2] & 0x3F
    of_byte = SCRIPT_OF[points]
    four = np.flatnonzero(data >= 0xF0)
    if len(four):
        low = [(data[four + n] & 0x3F).astype(np.uint32) for n in (1, 2, 3)]
        of_byte[four] = SCRIPT_OF[(data[four] & 0x7).astype(np.uint32) << 18 | low[0] << 12 | low[1] << 6 | low[2]]
    scripts = np.bitwise_or.reduceat(of_byte, start) if len(start) else np.zeros(0, np.uint16)
    return start, end, row, scripts, trigrams


@dataclass
class LanguageModel:
    """Learned languages, their trigram log-odds against the mean of all, and the scripts that each is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, start: np.ndarray, scripts: np.ndarray, trigrams: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """A score per word and language; 0 for words without letters or in a script of no learned language."""
        scores = np.empty((len(start), len(self.languages)), np.float32)
        for i, (weights, own) in enumerate(zip(self.weights, self.scripts)):
            scores[:, i] = np.add.reduceat(np.where(inside, weights[trigrams], np.float32(0)), start)
            scores[(scripts & own) == 0, i] = OUT_OF_SCRIPT
        scores[(scripts & np.bitwise_or.reduce(self.scripts)) == 0] = 0
        return scores


def learn(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a language.

    Each task counts trigrams and scripts by language; only these totals, whose
    number doesn't grow with the table, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(0)):
                start, stop, row, scripts, trigrams = word_features(data, offsets)
                languages = np.array(batch.column(1)[first:end].to_pylist(), object)
                filled = ~WHITE_SPACE[data]
                of_byte = np.repeat(np.arange(end - first), np.diff(offsets))
                for language in set(languages.tolist()):
                    rows = languages == language
                    total = totals.setdefault(language, np.zeros(TRIGRAMS + len(SCRIPTS), np.int64))
                    total[:TRIGRAMS] += np.bincount(trigrams[filled & rows[of_byte]], minlength=TRIGRAMS)
                    mine = scripts[rows[row]]
                    total[TRIGRAMS:] += [int((mine >> bit & 1).sum()) for bit in range(len(SCRIPTS))]
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])], ["language", "feature", "n"])

    rows = docs.select(text_column, language_column).dropna()
    found = rows.mapInArrow(count, "language string, feature int, n long").groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(found.column("language").to_pylist(), object)
    languages = sorted(set(names.tolist()))
    counts = np.zeros((len(languages), TRIGRAMS + len(SCRIPTS)))
    counts[np.searchsorted(languages, names) if len(names) else [], found.column("feature").to_numpy()] = found.column("n").to_numpy()
    trigrams, scripts = counts[:, :TRIGRAMS] + 0.5, counts[:, TRIGRAMS:]
    logs = np.log(trigrams / trigrams.sum(axis=1, keepdims=True))
    used = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True).clip(1)
    own = (used << np.arange(len(SCRIPTS))).sum(axis=1) | OTHER_SCRIPT
    return LanguageModel(languages, (logs - logs.mean(axis=0)).astype(np.float32) if languages else logs, own.astype(np.uint16))


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for many texts at once; text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.

    Texts are ordered by length, so that step ``t`` works on the ``t``-th words
    of all texts that have one.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(alive.tolist()):
        now, at = value[:n], first[:n] + t
        if t:
            top = now.argmax(axis=1)
            other = now[np.arange(n), top][:, None] - penalty
            switched[at], source[at] = other > now, top
            np.maximum(now, other, out=now)
        now += scores[at]
    label = value.argmax(axis=1)
    out = np.zeros(len(scores), np.int16)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = first[:n] + t
        out[at] = label[:n]
        label[:n] = np.where(switched[at, label[:n]], source[at], label[:n])
    return out


def language_of(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """``(lang_pred, score, spans)`` of a text column, as ``identify`` returns them."""
    shipped = SparkSession.active().sparkContext.broadcast(model)  # trigram weights per language
    names = np.array([*model.languages, "und"], object)

    def found(texts: pa.Array, lettered: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        rows = len(texts)
        start, stop, row, scripts, trigrams = word_features(data, offsets)
        bounds = np.searchsorted(row, np.arange(rows + 1))
        share = np.zeros((rows, len(model.languages) + 1))
        share[:, -1] = 1e-9
        label = np.zeros(len(start), np.int16)
        if len(start) and model.languages:
            label = best_path(shipped.value.word_scores(start, scripts, trigrams, ~WHITE_SPACE[data]), bounds, penalty)
            np.add.at(share, (row, label), (stop - start) * (scripts > 0) + 1e-6)
        best = np.where(lettered, share.argmax(axis=1), len(model.languages))
        score = np.where(lettered, share[np.arange(rows), best] / share.sum(axis=1), 0.0).clip(0, 1)
        kept = lettered[row]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (label[1:] != label[:-1])
        opens = np.flatnonzero(fresh & kept)
        closes = np.append(np.flatnonzero(fresh), len(row))
        closes = closes[np.searchsorted(closes, opens, "right")]
        spans = pa.StructArray.from_arrays(
            [pa.array((opens - bounds[row[opens]]).astype(np.int32)), pa.array((closes - opens).astype(np.int32)), pa.array(names[label[opens]], pa.string())],
            ["first_word", "words", "lang"],
        )
        at = np.searchsorted(row[opens], np.arange(rows + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(at), spans)], ["lang_pred", "score", "spans"])

    @F.arrow_udf("lang_pred string, score double, spans array<struct<first_word: int, words: int, lang: string>>")
    def language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        lettered = has_letter.to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
        parts = [found(texts[a:b], lettered[a:b], data, offsets) for a, b, data, offsets in text_blocks(texts)]
        return pa.concat_arrays(parts) if parts else found(texts, lettered, np.zeros(0, np.uint8), np.zeros(1, np.int64))

    return language(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(id, lang_pred, score, spans)`` per document; rows that share an id are judged one by one.

    ``spans`` holds ``(first_word, words, lang)`` for each stretch in one
    language, words being parted by ASCII white space. ``score`` is the part of
    the text's words, by bytes, that lies in spans of ``lang_pred``. A text that
    is null or has no letter is ``und`` with score 0 and no spans, and so is
    every text if no language was learned.
    """
    return docs.select(F.col(id_column).alias("id"), language_of(F.col(text_column), model, penalty).alias("found")).select("id", "found.*")


def held_out(id_column: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a row is left out of learning: a fixed share of ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the two thirds that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out()))
    return identify(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "spans")
