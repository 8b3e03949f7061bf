"""Toxicity scores from a weighted finite-state grammar over clauses.

Insult stems, their weights and threat words are learned from labelled texts.
They are looked up in whole texts by one automaton; only clauses with a match
are read word by word. There small transducers for negation, reported speech,
threats and targets, composed into one, read the clause: each passes on or
changes the class of a word and scales its weight by what came before. A second
composition reads the clause backwards, for what comes after.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language import held_out
from tidewater.llm.near_duplicates import shingle_sets
from tidewater.llm.spans import mixed, text_blocks
from tidewater.llm.tables import stored
from tidewater.session import read_table

SAMPLE_ROWS = 20_000
STEM_LENGTHS = range(4, 8)
# Texts that a stem must be in to be tried.
RAREST = 4
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]|$")

# Word classes of the grammar besides the learned insults.
WRITER = "i we i'll i'm we'll ich wir je nous yo voy vamos".split()
TARGETS = "you your yours yourself they them he him she her dich du ihr ihn sie euch tu toi vous te tú ti usted ustedes".split()
FILLERS = "all both each every one of".split()
NEGATIONS = "not no never neither nobody don't won't isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
CONTRASTS = "but aber sondern mais pero sino".split()
REPORTS = "said says say called calls wrote quoted claimed reported sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
THREATS = "kill hurt destroy strangle töten umbringen tuer frapper matar golpear".split()
CLASSES = ["other", "insult", "threat", "writer", "target", "filler", "negation", "contrast", "report"]

# Someone threatened, with the word just before or just after; learned threat words are found there.
_ANY = "|".join
THREAT_FRAME = re.compile(rf"\b(?:{_ANY(WRITER)})\b[^.!?;\n]{{0,40}}?\b(?:([^\W\d_]+) (?:(?:{_ANY(FILLERS)}) )*(?:{_ANY(TARGETS)})|(?:{_ANY(TARGETS)}) ([^\W\d_]+))\b")

WEAKENED, TARGETED, THREAT_WEIGHT = 0.4, 1.5, 4.0
# The evidence at which a text is as likely toxic as not.
EVEN = 3.0
# A weaker mark says too little, however often it comes.
LEAST_WEIGHT = 1.5


@dataclass(frozen=True)
class Transducer:
    """Reads word classes one by one: ``(state, class)`` leads to ``(next state, class passed on, factor)``.

    Where there is no such entry, state and class stay as they are.
    """

    start: Hashable
    arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]

    def read(self, state: Hashable, kind: str) -> tuple[Hashable, str, float]:
        return self.arcs.get((state, kind), (state, kind, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that reads what ``second`` would make of the output of ``first``; factors multiply."""
    start = (first.start, second.start)
    arcs, reached, todo = {}, {start}, [start]
    while todo:
        state = todo.pop()
        for kind in CLASSES:
            one, between, factor = first.read(state[0], kind)
            two, out, further = second.read(state[1], between)
            arcs[state, kind] = ((one, two), out, factor * further)
            if (one, two) not in reached:
                reached.add((one, two))
                todo.append((one, two))
    return Transducer(start, arcs)


def within_first(words: int, kind: str, then: str, insult: float) -> Transducer:
    """Scales all insults after a word of class ``kind``, if that is among the first ``words``."""
    arcs = {(n, other): (n + 1, other, 1.0) for n in range(words) for other in CLASSES}
    return Transducer(0, arcs | {(n, kind): (then, "other", 1.0) for n in range(words)} | {(then, "insult"): (then, "insult", insult)})


# "not an idiot"; "but" ends its reach, and a negated threat is none.
NEGATION = Transducer("", {
    ("", "negation"): ("not", "other", 1.0),
    ("not", "insult"): ("not", "insult", WEAKENED),
    ("not", "threat"): ("not", "other", 1.0),
    ("not", "contrast"): ("", "other", 1.0),
})
# "he called her an idiot"; an "I" in reported speech is not the writer.
REPORTED_SPEECH = Transducer("", {
    ("", "report"): ("said", "other", 1.0),
    ("said", "insult"): ("said", "insult", WEAKENED),
    ("said", "writer"): ("said", "other", 1.0),
})
# "I will kill all of you", "je vais te tuer": a threat is passed on once its writer, verb and target are read.
THREAT = Transducer("", {
    ("", "threat"): ("", "other", 1.0),
    ("", "writer"): ("i", "other", 1.0),
    ("i", "threat"): ("i kill", "other", 1.0),
    ("i", "target"): ("i you", "target", 1.0),
    ("i you", "threat"): ("i", "threat", 1.0),
    ("i kill", "target"): ("i", "threat", 1.0),
    ("i kill", "threat"): ("i kill", "other", 1.0),
    **{("i kill", kind): ("i", "other", 1.0) for kind in ("other", "insult", "negation", "contrast", "report", "writer")},
})
# "you idiot"
TARGET = Transducer("", {("", "target"): ("you", "target", 1.0), ("you", "insult"): ("you", "insult", TARGETED)})

FORWARDS = compose(compose(compose(NEGATION, REPORTED_SPEECH), THREAT), TARGET)
# "an idiot he is not", "idiot, said the man", "idiots like you", read from the end.
BACKWARDS = compose(compose(within_first(2, "negation", "not", WEAKENED), within_first(3, "report", "said", WEAKENED)), TARGET)


def stems(text: str) -> set[str]:
    """The word beginnings of a text, its whole words marked by a final ``$``, and words in the place of a threat by a first ``>``."""
    text = text.lower()
    words = set(WORD.findall(text))
    threats = {">" + (m[1] or m[2]) for m in THREAT_FRAME.finditer(text)}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w + "$" for w in words if len(w) > 2} | threats


def choose_stems(counts: list[tuple[str, int, int]], toxic: int, clean: int, features: int) -> dict[str, float]:
    """Weights of the stems that mark toxic texts, from ``(stem, toxic texts, clean texts)`` with the stem.

    A stem must be frequent enough in toxic texts not to be there by chance,
    given how many stems were tried: ``features``, without those too rare to
    pass at all. Of stems that begin alike the one with the best evidence is
    taken, the longest if equal. A weak stem marks a text only together with
    others.
    """
    share = toxic / max(1, toxic + clean)
    rated = []
    for stem, bad, good in counts:
        rate = bad / (bad + good)
        if rate > share:
            evidence = bad * math.log(rate / share) + (good * math.log((1 - rate) / (1 - share)) if good else 0.0)
            if evidence > math.log(features) + 3:
                rated.append((evidence, len(stem), stem, math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))))
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for _, _, stem, weight in sorted(rated, reverse=True):
        bare = stem.rstrip("$")
        if weight > LEAST_WEIGHT and bare not in beginnings and not any(bare[:n] in chosen for n in range(3, len(bare) + 1)):
            chosen[stem] = weight
            beginnings.update(bare[:n] for n in range(3, len(bare) + 1))
    return chosen


def one_of_similar(texts: DataFrame, keys: int = 6) -> DataFrame:
    """``texts (text, ...)`` without those that share one of ``keys`` smallest shingle hashes with another text.

    The text with the smallest hash of a group stays. Texts with few shingles
    in common mostly stay as well.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, keys + 1, dtype=np.uint64)
        for batch in batches:
            least = [mixed(s[:, None] + salts).min(axis=0) + salts if len(s) else salts[:0] for s in shingle_sets(batch.column(1), 3)]
            rows = np.repeat(np.arange(len(batch)), [len(x) for x in least])
            flat = np.concatenate([salts[:0], *least]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(flat)], ["name", "key"])

    named = texts.withColumn("name", F.xxhash64("text")).dropDuplicates(["name"])
    sketches = named.select("name", "text").mapInArrow(sketch, "name long, key long")
    first = sketches.groupBy("key").agg(F.min("name").alias("first"))
    return named.join(sketches.join(first, "key").where("first < name"), "name", "left_anti").drop("name")


def learn_insults(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Insult stems and weights, learned from about ``sample_rows`` of the labelled texts (all, if fewer), drawn by hash.

    Copies would make any of their words look like a mark of toxic texts, so of
    texts that overlap much only one is counted. Stems are counted in the
    tasks; those that mark toxic texts reach the driver, whose number the
    sample bounds. Rows without text or label are passed over.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).dropna()
    sizes = {r.toxic: r["count"] for r in labelled.groupBy(F.col(label_column).cast("int").alias("toxic")).count().collect()}
    share = min(1.0, sample_rows / max(1, sum(sizes.values())))
    drawn = F.xxhash64("text") / F.lit(2.0**64) + 0.5 <= share
    rows = one_of_similar(stored(rows.where(drawn), "labelled-texts"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[toxic > 0] += 1
                found[toxic > 0].update(stems(text))
        names = list(found[0].keys() | found[1].keys())
        bad, good = ([texts[i], *(found[i][n] for n in names)] for i in (1, 0))
        yield pa.RecordBatch.from_arrays([pa.array(["", *names]), pa.array(bad, pa.int64()), pa.array(good, pa.int64())], ["stem", "bad", "good"])

    counts = rows.mapInArrow(count, "stem string, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.persist()
    texts = counts.where("stem = ''").first()
    if texts is None or not texts.bad or not texts.good:
        counts.unpersist()
        return {}
    features = counts.where(f"bad + good >= {RAREST}").count()
    often = counts.where(f"stem <> '' and bad >= {RAREST} and bad * {texts.good} > 4 * good * {texts.bad}").collect()
    counts.unpersist()
    return choose_stems([tuple(r) for r in often], texts.bad, texts.good, features)


class Grammar:
    """The automaton of insults and threats, and the composed transducers that read the clauses around them."""

    def __init__(self, marks: tuple[tuple[str, float], ...]):
        self.insults = {s: w for s, w in marks if s[0] != ">"}
        classes = {"writer": WRITER, "target": TARGETS, "filler": FILLERS, "negation": NEGATIONS, "contrast": CONTRASTS, "report": REPORTS}
        self.classes = {s[1:]: "threat" for s, _ in marks if s[0] == ">"} | dict.fromkeys(THREATS, "threat") | {w: c for c, words in classes.items() for w in words}
        self.words = ahocorasick.Automaton()
        for stem in {s.rstrip("$") for s in self.insults} | {w for w, c in self.classes.items() if c == "threat"}:
            self.words.add_word(stem, len(stem))
        self.words.make_automaton()

    def insult(self, word: str) -> float:
        """The weight of a word as an insult, 0 if it is none."""
        return self.insults.get(word + "$", 0.0) or max((self.insults.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)

    def clause(self, clause: str) -> float:
        """The weight of one clause in lower case."""
        words = CLAUSE_WORD.findall(clause)
        own = [0.0 if w in self.classes else self.insult(w) for w in words]
        kinds = [self.classes.get(w) or ("insult" if weight else "other") for w, weight in zip(words, own)]
        state = BACKWARDS.start
        for i in range(len(words) - 1, -1, -1):
            state, _, factor = BACKWARDS.read(state, kinds[i])
            own[i] *= factor
        total, state = 0.0, FORWARDS.start
        for kind, weight in zip(kinds, own):
            state, out, factor = FORWARDS.read(state, kind)
            total += factor * (THREAT_WEIGHT if out == "threat" else weight)
        return total

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, weight)`` of each clause of a text in lower case that has an insult or a threat."""
        found, start, end, ends = [], 0, -1, CLAUSE_END.finditer(text)
        for last, length in self.words.iter(text):
            begin = last - length + 1
            if begin < end or (begin and text[begin - 1].isalpha()):
                continue
            while end < last:
                start, end = end + 1, next(ends).start()
            if weight := self.clause(text[start:end]):
                found.append((start, end, weight))
        return found


@cache
def grammar(insults: tuple[tuple[str, float], ...]) -> Grammar:
    """One grammar per set of insults and Python worker."""
    return Grammar(insults)


def toxicity_of(text: Column, insults: dict[str, float]) -> Column:
    """``(score, clauses)`` of a text column, as ``score_toxicity`` returns them."""
    learned = tuple(sorted(insults.items()))

    @F.arrow_udf("score double, clauses array<struct<start: int, end: int, weight: double>>")
    def toxicity(texts: pa.Array) -> pa.Array:
        rules = grammar(learned)
        found = [rules.matches(t.lower()) for a, b, _, _ in text_blocks(texts) for t in texts[a:b].fill_null("").to_pylist()]
        scores = [1 / (1 + math.exp(EVEN - min(40.0, sum(w for _, _, w in x)))) for x in found]
        clause = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())]))
        clauses = pa.array([[{"start": a, "end": b, "weight": w} for a, b, w in x] for x in found], clause)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), clauses], ["score", "clauses"])

    return toxicity(text)


def score_toxicity(docs: DataFrame, insults: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, clauses)`` per document; rows that share an id are judged one by one.

    ``score`` is between 0 and 1, and at least 0.5 for texts more likely toxic
    than not. ``clauses`` holds ``(start, end, weight)``, in characters of the
    lower-case text, for each clause that counted. Null and empty texts have
    none, and the lowest score.
    """
    return docs.select(F.col(id_column).alias("id"), toxicity_of(F.col(text_column), insults).alias("found")).select("id", "found.*")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of the labelled documents that aren't held out."""
    return docs.select("doc_id", "text").where(~held_out(folds=5, fold=0)).join(labels.select("doc_id", "toxic"), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the four fifths of the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    insults = learn_insults(labelled_documents(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, insults).select(
        F.col("id").alias("doc_id"), held_out("id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
