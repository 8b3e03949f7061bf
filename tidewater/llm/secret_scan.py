"""Finding passwords, keys and tokens left in texts.

Patterns find what is named or shaped like a secret beyond doubt. Every other
long run of key characters with a digit in it is a candidate. A convolutional
network learns from the patterns' findings what secrets look like, with and
without the text around them, and marks the candidates that look the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.character_network import CONTEXT, INSIDE, CharacterNetwork
from tidewater.llm.spans import split_spans, text_blocks
from tidewater.llm.tables import stored
from tidewater.session import read_table, spread

# What is found by pattern, in the order in which findings at one place are listed.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "likely"]
LEAST_ASSIGNED = 8
# Only texts with such a name and sign can hold an assigned secret.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""

NOT_KEY = np.array([not re.match(r"[A-Za-z0-9+/_.=-]", chr(b)) for b in range(256)])
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
LEAST_CANDIDATE = 16
LEAST_FINDINGS = 20
# The share of secrets to find among those held back.
RECALL = 0.98
# Training: rounds over all candidates, epochs in each, and about how many windows of characters a task takes.
ROUNDS, EPOCHS = 4, 3
PART_WINDOWS = 5_000
# Outputs of the network are counted in steps of this size.
STEP = 0.01

SPANS = "array<struct<kind: string, start: int, end: int>>"
CANDIDATES = "array<struct<start: int, end: int, before: string, value: string, after: string, known: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
CANDIDATE_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()), ("value", pa.string()), ("after", pa.string()), ("known", pa.bool_())])
)


def certain_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, place in KINDS, end)`` of all that the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)])


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, found, candidates)`` per document: certain secrets, and all runs of key characters with a digit.

    Places are code points, the end is the first one after. A candidate that
    shares a place with a certain secret is ``known``. Null texts are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            named = pc.match_substring_regex(texts, ASSIGNMENT).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(texts):
                start, stop, row = split_spans(data, offsets, NOT_KEY)
                digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
                long = (stop - start >= LEAST_CANDIDATE) & (digits[stop] > digits[start])
                keyed = np.zeros(end - first, bool)
                keyed[row[stop - start >= LEAST_CANDIDATE]] = True
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                bounds = np.searchsorted(row[long], np.arange(end - first + 1))
                begins, ends = (points[x[long]] - points[offsets[:-1]][row[long]] for x in (start, stop))
                found, candidates = [[] for _ in range(end - first)], [[] for _ in range(end - first)]
                for i in np.flatnonzero(keyed | named[first:end]).tolist():
                    text = texts[first + i].as_py()
                    certain = certain_secrets(text)
                    found[i] = [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in certain]
                    reach = np.maximum.accumulate([0, *(b for _, _, b in certain)])
                    starts = [a for a, _, _ in certain]
                    for a, b in zip(*(x[bounds[i] : bounds[i + 1]].tolist() for x in (begins, ends))):
                        known = bool(reach[np.searchsorted(starts, b)] > a)
                        candidates[i].append({"start": a, "end": b, "before": text[max(0, a - CONTEXT) : a], "value": text[a:b], "after": text[b : b + CONTEXT], "known": known})
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(found, SPAN_TYPE), pa.array(candidates, CANDIDATE_TYPE)], ["id", "found", "candidates"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, found {SPANS}, candidates {CANDIDATES}")


def shape(value: str) -> str:
    """Which characters a candidate is made of; each shape has a threshold of its own."""
    return "hex" if re.fullmatch("[0-9a-f]+", value) else "upper" if re.fullmatch("[A-Z0-9]+", value) else "mixed"


@dataclass
class SecretModel:
    """A trained network, the slope and level that turn its output into a probability, and the least probability that counts, by shape."""

    network: CharacterNetwork
    slope: float
    level: float
    thresholds: dict[str, float]

    def curve(self, output: np.ndarray) -> np.ndarray:
        """Probability of a secret by the network's output."""
        return 1 / (1 + np.exp(-(self.slope * output + self.level).clip(-40, 40)))

    def marks(self, passages: list[tuple[str, str, str]]) -> np.ndarray:
        """Whether each passage is taken for a secret."""
        return self.curve(self.network.score(passages)) >= np.array([self.thresholds.get(shape(v), self.thresholds[""]) for _, v, _ in passages])


def calibrate(output: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve that best gives ``labels`` from ``output``, each seen ``counts`` times, by Newton's method."""
    # Targets a little inside 0 and 1 keep the curve finite where the outputs part the labels.
    positive, negative = (counts * labels).sum(), (counts * (1 - labels)).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, w = np.column_stack([output / max(np.abs(output).max(), 1e-9), np.ones(len(output))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-40, 40)))
        w -= np.linalg.solve(x.T @ (x * (counts * p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (counts * (p - target)) + 1e-6 * w)
    return float(w[0] / max(np.abs(output).max(), 1e-9)), float(w[1])


def outputs(network: CharacterNetwork, passages: list[tuple[str, str, str]], known: np.ndarray) -> pd.DataFrame:
    """``(known, shape, output)``: the network's output for each passage, without a shape, and for each secret without its surroundings."""
    secrets = [value for (_, value, _), k in zip(passages, known) if k]
    output = np.concatenate([network.score(passages), network.score([("", value, "") for value in secrets])])
    shapes = [None] * len(passages) + [shape(value) for value in secrets]
    return pd.DataFrame({"known": np.concatenate([known, np.ones(len(secrets))]).astype(bool), "shape": pd.Series(shapes, dtype=object), "output": np.round(output / STEP) * STEP})


def fitted(network: CharacterNetwork, seen: pd.DataFrame, recall: float) -> SecretModel:
    """Probabilities and thresholds for a trained network, from how often it gave which of ``outputs``.

    What is more likely a secret than not counts; thresholds are lower where
    that takes them to find the ``recall`` share of secrets, even without
    surroundings.
    """
    whole, bare = seen[seen["shape"].isna()], seen[seen["shape"].notna()]
    model = SecretModel(network, *calibrate(*(whole[c].to_numpy(float) for c in ("output", "known", "n"))), {})
    for name in ["", *sorted(bare["shape"].unique())]:
        of_shape = bare[bare["shape"] == name] if name else bare
        total = of_shape["n"].sum()
        if not name or total >= LEAST_FINDINGS:
            # Outputs are rounded; the lower end of each step keeps all that belong to it.
            chance = model.curve(of_shape["output"].to_numpy() - STEP / 2)
            order = np.argsort(chance)
            place = np.searchsorted(np.cumsum(of_shape["n"].to_numpy()[order]), int((1 - recall) * (total - 1)), side="right")
            model.thresholds[name] = min(0.5, float(chance[order][place]))
    return model


def enough(secrets: int, others: int, held_secrets: int, held_others: int) -> bool:
    """Whether there is enough of both labels to learn from, and to hold back."""
    return min(secrets, others) >= LEAST_FINDINGS and min(held_secrets, held_others) > 0


def with_bare(passages: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Each passage also without its surroundings, so that the names before secrets aren't all that is learned."""
    return passages + [("", value, "") for _, value, _ in passages]


def train(passages: list[tuple[str, str, str]], labels: np.ndarray, recall: float = RECALL, seed: int = 0) -> SecretModel | None:
    """Learn from ``(before, value, after)`` passages in memory, labelled 1 for secrets; None if either label is too rare.

    A quarter is held back for probabilities and thresholds.
    """
    held = np.random.default_rng(seed).permutation(len(labels)) % 4 == 0
    if not enough(*((labels[part] == label).sum() for part in (~held, held) for label in (1, 0))):
        return None
    network = CharacterNetwork(seed)
    network.train(with_bare([p for p, h in zip(passages, held) if not h]), np.tile(labels[~held], 2), seed=seed)
    return fitted(network, outputs(network, [p for p, h in zip(passages, held) if h], labels[held]).assign(n=1), recall)


def learn_secrets(scanned: DataFrame, recall: float = RECALL, seed: int = 0) -> SecretModel | None:
    """Train on all different candidates in ``scanned``; None if there are too few certain secrets or others.

    Candidates are dealt into parts that fit into a task each. In every round
    each part trains the network further on its own, and the weights are
    averaged. A quarter is held back for probabilities and thresholds.
    """
    columns = ["before", "value", "after", "known"]
    candidates = scanned.select(F.explode("candidates").alias("c")).select(*(f"c.{c}" for c in columns)).distinct()
    candidates = stored(candidates.withColumn("held", F.pmod(F.xxhash64(*columns[:3]), F.lit(4)) == 0), "candidates")
    windows = F.sum(F.ceil(F.length("value") / INSIDE)).alias("windows")
    sizes = {(r.held, r.known): r for r in candidates.groupBy("held", "known").agg(F.count("*").alias("n"), windows).collect()}
    if len(sizes) < 4 or not enough(*(sizes[held, known].n for held in (False, True) for known in (True, False))):
        return None
    secrets, others = sizes[False, True], sizes[False, False]
    positive, parts = secrets.n / (secrets.n + others.n), math.ceil((secrets.windows + others.windows) / PART_WINDOWS)
    own = candidates.where(~F.col("held")).select(F.pmod(F.xxhash64(F.lit("part"), *columns[:3]), F.lit(parts)).alias("part"), *columns)
    network = CharacterNetwork(seed)
    listed = lambda rows: list(zip(rows["before"], rows["value"], rows["after"]))

    for n in range(ROUNDS):

        def further(rows: pd.DataFrame) -> pd.DataFrame:
            rows, trained = rows.sort_values(columns), CharacterNetwork()
            trained.set_flat(network.flat())
            trained.train(with_bare(listed(rows)), np.tile(rows["known"].to_numpy(int), 2), epochs=EPOCHS, seed=seed + n, positive=positive)
            return pd.DataFrame({"place": range(len(trained.flat())), "weight": trained.flat()})

        # Decimals add up to the same in any order.
        weight = F.avg(F.col("weight").cast("decimal(24,15)")).cast("double").alias("weight")
        # With a set number of partitions, parts aren't put together into few tasks because they are small.
        averaged = own.repartition(parts, "part").groupBy("part").applyInPandas(further, "place int, weight double").groupBy("place").agg(weight).orderBy("place").collect()
        network.set_flat(np.array([r.weight for r in averaged]))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield outputs(network, listed(rows), rows["known"].to_numpy())

    judged = candidates.where("held").mapInPandas(judge, "known boolean, shape string, output double")
    seen = judged.groupBy("known", "shape", "output").agg(F.count("*").alias("n")).orderBy("known", "shape", "output").collect()
    return fitted(network, pd.DataFrame(seen, columns=["known", "shape", "output", "n"]), recall)


def likely_secrets(candidates: Column, model: SecretModel | None) -> Column:
    """Spans of those ``candidates`` that aren't known but look like secrets to ``model``."""

    @F.arrow_udf(SPANS)
    def likely(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            unknown = [c for c in row.as_py() or [] if not c["known"]]
            marked = model.marks([(c["before"], c["value"], c["after"]) for c in unknown]).tolist() if unknown else []
            found.append([{"kind": KINDS[3], "start": c["start"], "end": c["end"]} for c, m in zip(unknown, marked) if m])
        return pa.array(found, SPAN_TYPE)

    return likely(candidates) if model else F.array().cast(SPANS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of the certain ones, and all spans."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    scanned = stored(scan(docs), "scanned")
    model = learn_secrets(scanned)
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    in_order = F.transform(F.array_sort(F.transform(F.concat("found", "likely"), lambda s: F.struct(s["start"], place(s), s["end"], s["kind"]))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.withColumn("likely", likely_secrets(F.col("candidates"), model)).select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("found")).cast("binary"), 256).alias("base_sha256"), listed(in_order).alias("spans")
    )
