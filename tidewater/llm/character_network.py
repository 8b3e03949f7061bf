"""A small convolutional network over the characters of a text passage and its surroundings.

Every passage is read in windows with some context to each side. A passage of
any length is read whole; its score is that of its most telling window.
"""

from __future__ import annotations

import numpy as np

CONTEXT, INSIDE = 16, 48
WIDTH, EMBEDDED, FILTERS = 5, 8, 24
# Code 0 is no character, 1 to 95 are those of ASCII that can be printed, 96 is any other.
CODES = 97
Passage = tuple[str, str, str]


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) - 31
    return np.where((points >= 1) & (points <= 95), points, 96)


def windows(passages: list[Passage]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, inside, passage)`` of all windows of ``(before, passage, after)``: characters, whether each is of the passage, and whose they are."""
    codes, inside, owner = [], [], []
    for n, (before, value, after) in enumerate(passages):
        whole = np.concatenate([np.zeros(CONTEXT, np.int64), _codes(before), _codes(value), _codes(after), np.zeros(CONTEXT + INSIDE, np.int64)])
        first = CONTEXT + len(before)
        for at in range(0, max(1, len(value)), INSIDE):
            begin = first + max(0, min(at, len(value) - INSIDE))
            codes.append(whole[begin - CONTEXT : begin + INSIDE + CONTEXT])
            place = np.arange(begin - CONTEXT, begin + INSIDE + CONTEXT)
            inside.append((place >= first) & (place < first + len(value)))
            owner.append(n)
    length = 2 * CONTEXT + INSIDE
    return np.array(codes, np.int64).reshape(-1, length), np.array(inside, bool).reshape(-1, length), np.array(owner, np.int64)


class CharacterNetwork:
    """Embedding, one convolution, pooling inside and around the passage, and a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {
            "embedding": random.normal(0, 0.5, (CODES, EMBEDDED)),
            "filters": random.normal(0, (WIDTH * (EMBEDDED + 1)) ** -0.5, (WIDTH * (EMBEDDED + 1), FILTERS)),
            "bias": np.zeros(FILTERS),
            "output": random.normal(0, 0.1, 3 * FILTERS),
            "level": np.zeros(1),
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        """Take over weights from another network's ``flat``."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape).copy() for (k, w), part in zip(self.weights.items(), np.split(values, ends[:-1]))}

    def _forward(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        x = np.concatenate([w["embedding"][codes], inside[..., None]], axis=2)
        x = np.pad(x, ((0, 0), (WIDTH // 2, WIDTH // 2), (0, 0)))
        patches = np.concatenate([x[:, i : i + codes.shape[1]] for i in range(WIDTH)], axis=2)
        active = np.maximum(patches @ w["filters"] + w["bias"], 0)
        size = inside.sum(axis=1, keepdims=True).clip(1)
        mean = (active * inside[..., None]).sum(axis=1) / size
        top_inside, top_around = (np.where(m[..., None], active, 0).argmax(axis=1) for m in (inside, ~inside))
        most = lambda top, m: np.take_along_axis(active * m[..., None], top[:, None], axis=1)[:, 0]
        pooled = np.concatenate([mean, most(top_inside, inside), most(top_around, ~inside)], axis=1)
        return pooled @ w["output"] + w["level"], (patches, active, size, top_inside, top_around, pooled)

    def _gradients(self, codes: np.ndarray, inside: np.ndarray, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative by the output."""
        patches, active, size, top_inside, top_around, pooled = kept
        back = error[:, None] * self.weights["output"]
        spread = back[:, None, :FILTERS] * inside[..., None] / size[..., None]
        for top, mask, part in ((top_inside, inside, back[:, FILTERS : 2 * FILTERS]), (top_around, ~inside, back[:, 2 * FILTERS :])):
            row, column = np.ogrid[: len(codes), :FILTERS]
            np.add.at(spread, (row, top, column), part * mask[row, top])
        spread = spread * (active > 0)
        flat = spread.reshape(-1, FILTERS)
        to_patches = (flat @ self.weights["filters"].T).reshape(*codes.shape, WIDTH, EMBEDDED + 1)[..., :EMBEDDED]
        embedding = np.zeros((codes.shape[1] + WIDTH - 1, len(codes), EMBEDDED))
        for i in range(WIDTH):
            embedding[i : i + codes.shape[1]] += to_patches[:, :, i].transpose(1, 0, 2)
        embedding = embedding[WIDTH // 2 : WIDTH // 2 + codes.shape[1]].transpose(1, 0, 2).reshape(-1, EMBEDDED)
        by_code = np.column_stack([np.bincount(codes.ravel(), column, CODES) for column in embedding.T])
        return {"embedding": by_code, "filters": patches.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "output": pooled.T @ error, "level": error.sum(keepdims=True)}

    def train(self, passages: list[Passage], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0, positive: float | None = None) -> None:
        """Fit to labelled passages by Adam; both labels weigh the same in total, and so do all passages of a label.

        ``positive`` is the share of label 1; set it where these passages are part of more.
        """
        codes, inside, owner = windows(passages)
        positive = labels.mean() if positive is None else positive
        weight = np.where(labels > 0, 0.5 / max(positive, 1e-9), 0.5 / max(1 - positive, 1e-9))[owner]
        weight = weight / np.bincount(owner)[owner] * len(owner) / max(len(passages), 1)
        labels = labels[owner].astype(float)
        random, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(codes))
            for at in range(0, len(order), batch):
                some, step = order[at : at + batch], step + 1
                output, kept = self._forward(codes[some], inside[some])
                error = (1 / (1 + np.exp(-output.clip(-40, 40))) - labels[some]) * weight[some] / len(some)
                for k, g in self._gradients(codes[some], inside[some], error, kept).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, passages: list[Passage], at_once: int = 1024) -> np.ndarray:
        """The output for each passage, positive for those that look like label 1."""
        codes, inside, owner = windows(passages)
        output = [self._forward(codes[i : i + at_once], inside[i : i + at_once])[0] for i in range(0, len(codes), at_once)]
        best = np.full(len(passages), -np.inf)
        np.maximum.at(best, owner, np.concatenate(output) if output else np.zeros(0))
        return best
