"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own make-up and that of its neighbours
(shares of letters, capitals, digits, symbols and so on) speak for either
label, and so does the label of the line before.  The forward-backward
algorithm gives each line's probability of being good; a document's score is
their mean, weighted by the length of the lines.

Only whole documents are labelled, so each line is taught its document's label.
The model is small and is fitted on the driver, from the measured lines of a
bounded number of documents.  A null or empty text is one empty line.  Rows
are scored one by one, so repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marquee.llm.tables import small_side, stored

TRAINING_ROWS = 4000  # labelled documents to learn from, about
LONGEST = 64  # lines of a document that are taught as one chain
STEPS = 250
RATE = 0.05
PENALTY = 1e-3

# Kinds of bytes whose share is measured.  Bytes above 127 belong to letters.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"0123456789",
    b" \t\r\x0b\x0c",
    b".,;:'\"-()",
    b"!?",
    b"|",
    b"#*$%&<>@=+_~^\\/{}[]",
)
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _kind, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _kind


@dataclass
class Lines:
    """The lines of some documents, one after the other."""

    features: np.ndarray  # one row per line
    lengths: np.ndarray  # in bytes, line end included
    counts: np.ndarray  # lines of each document


def measure(texts: list[str | None]) -> Lines:
    data = [(text or "").encode() + b"\n" for text in texts]
    kinds = KIND_OF[whole := np.frombuffer(b"".join(data), np.uint8)]
    ends = np.flatnonzero(whole == 10)
    starts = np.r_[0, ends[:-1] + 1]
    lengths = ends - starts + 1
    counts = np.array([one.count(b"\n") for one in data])
    shares = [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / lengths for kind in range(len(KINDS))]
    own = np.column_stack([*shares, np.log(lengths) / 5, (1 - shares[3]) / (shares[3] + 1 / lengths) / 10])
    first = np.zeros(len(own), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[np.roll(first, -1)] = 0, 0
    return Lines(np.column_stack([own, before, after, first, np.ones(len(own))]), lengths, counts)


def marginals(scores: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of ``counts`` lines.  ``scores`` are the
    log-odds of good from the features, ``links`` the log-weights of label
    pairs.  Returns each line's probability of being good, and the expected
    number of each pair of labels."""
    scores = np.clip(scores, -30, 30)
    local = np.column_stack([np.exp(-scores / 2), np.exp(scores / 2)])
    follow = np.exp(links)
    order = np.argsort(-counts, kind="stable")
    begins, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    alive = [int(np.searchsorted(-sizes, -at, "left")) for at in range(int(sizes.max(initial=0)) + 1)]
    forward, backward = np.empty_like(local), np.ones_like(local)
    for at in range(len(alive) - 1):
        here = begins[: alive[at]][sizes[: alive[at]] > at] + at
        value = local[here] * (forward[here - 1] @ follow if at else 1.0)
        forward[here] = value / value.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for at in range(len(alive) - 2, 0, -1):
        here = begins[: alive[at]][sizes[: alive[at]] > at] + at
        later = local[here] * backward[here]
        joint = forward[here - 1][:, :, None] * follow * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = later @ follow.T
        backward[here - 1] = value / value.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class Model:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of every text, from 0 to 1."""
        if not texts:
            return np.empty(0)
        lines = measure(texts)
        good, _ = marginals((lines.features - self.centre) / self.spread @ self.weights, lines.counts, self.links)
        begins = np.cumsum(lines.counts) - lines.counts
        return np.clip(np.add.reduceat(good * lines.lengths, begins) / np.add.reduceat(lines.lengths, begins), 0, 1)


def fit(lines: Lines, labels: np.ndarray) -> Model:
    """Maximize the likelihood of the documents' labels, with a penalty on
    large weights.  Without documents, every score is one half."""
    width = lines.features.shape[1] if len(lines.features) else measure([""]).features.shape[1]
    centre, spread, values = np.zeros(width), np.ones(width), np.zeros(width + 4)
    if not len(labels):
        return Model(centre, spread, values[:width], values[width:].reshape(2, 2))
    centre[:-1] = lines.features[:, :-1].mean(axis=0)
    spread[:-1] = lines.features[:, :-1].std(axis=0) + 1e-6
    features = (lines.features - centre) / spread
    # Long documents are taught as several chains.
    counts = [min(LONGEST, n - at) for n in lines.counts for at in range(0, n, LONGEST)]
    chains = np.array(counts)
    truth = np.repeat(labels, lines.counts).astype(float)
    begins = np.cumsum(chains) - chains
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[begins].astype(int),) * 2, chains - 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, pairs = marginals(features @ values[:width], chains, values[width:].reshape(2, 2))
        slope = np.r_[features.T @ (truth - good), (seen - pairs).ravel()] / len(truth) - PENALTY * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(centre, spread, values[:width], values[width:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, row_limit: int = TRAINING_ROWS) -> Model:
    """Fit a model.  ``docs`` has ``doc_id`` and ``text``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).  About
    ``row_limit`` labelled documents are read, chosen by a hash of their id."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = row_limit / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(small_side(stored(chosen, "quality")), "doc_id")

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = measure(batch["text"].tolist())
            parts = np.split(found.features.astype(np.float32), np.cumsum(found.counts)[:-1])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": [part.tobytes() for part in parts]})

    rows = texts.mapInPandas(lines, "doc_id long, quality int, features binary").toPandas().sort_values(["doc_id", "quality", "features"])
    width = measure([""]).features.shape[1]
    parts = [np.frombuffer(part, np.float32).reshape(-1, width) for part in rows["features"]]
    features = np.concatenate([np.empty((0, width), np.float32), *parts]).astype(float)
    return fit(Lines(features, np.ones(len(features)), np.array([len(part) for part in parts], int)), rows["quality"].to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` to every row."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[at : at + 500].tolist() for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.empty(0), *map(model.score, parts)]))

    return docs.withColumn("score", of(text))
