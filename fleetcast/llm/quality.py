"""Quality of documents by supervised subword embeddings.

Every word and every run of characters in it hashes to a bucket that has a learned
vector; words that repeat the one before share a bucket of their own.  A document is
the average of its vectors, and a softmax layer over that average says how likely the
document is good.  Vectors and layer are learned together
by stochastic gradient descent.  Case and signs count, as they tell a lot about quality.

The layer is linear, so after training each bucket folds into one number and a
document's score is an average of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the fit reads, for each label.
SAMPLE_DOCS = 1500

BUCKET_BITS = 18
GRAMS = (2, 3, 4)  # characters in a run; a word's edges count as one each
SIZE = 16
ROUNDS = 12
RATE = 0.4

#: Empty places in each average, so that a few words don't decide much.
BLANKS = 20

#: Score from which a document counts as good.
GOOD = 0.7

#: Characters read at a time; longer texts are cut after white space, where there is any.
PART = 1 << 19

_FACTOR = 0x9E3779B1
_AGAIN = np.uint32(1)
_POWERS = np.cumprod(np.full(PART + 3, _FACTOR, np.uint32), dtype=np.uint32)
_INVERSE = np.cumprod(np.full(PART + 3, pow(_FACTOR, -1, 1 << 32), np.uint32), dtype=np.uint32)


def _parts(text: str) -> Iterator[str]:
    begin = 0
    while len(text) - begin > PART:
        end = max(text.rfind(" ", begin, begin + PART), text.rfind("\n", begin, begin + PART)) + 1 or begin + PART
        yield text[begin:end]
        begin = end
    yield text[begin:]


def _part_features(text: str) -> np.ndarray:
    """Buckets of all words and character runs, repeats included."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    points = np.where(points > 32, points, 32).astype(np.uint32)
    blank = points == 32
    # A run's hash is a difference of sums, moved to the start of the text.
    sums = np.append(np.uint32(0), np.cumsum(points * _POWERS[: len(points)], dtype=np.uint32))
    blanks = np.append(0, np.cumsum(blank))
    found = []
    for size in GRAMS:
        begins = np.flatnonzero(blanks[size - 1 : -1] == blanks[1 : len(points) - size + 2])[: len(points) - size + 1]
        found.append((sums[begins + size] - sums[begins]) * _INVERSE[begins] * np.uint32(2 * size + 1))
    begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    words = (sums[ends] - sums[begins]) * _INVERSE[begins]
    found += [words, np.full((words[1:] == words[:-1]).sum(), _AGAIN)]
    hashes = np.concatenate(found)
    return (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a whole text, and how often each occurs."""
    count = np.zeros(1 << BUCKET_BITS, np.int64)
    for part in _parts(text or ""):
        count += np.bincount(_part_features(part), minlength=len(count))
    used = np.flatnonzero(count)
    return used, count[used]


@dataclass
class Model:
    """What each bucket adds to the average, and the average where good and bad are even."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Between 0 and 1; the higher, the likelier good."""
        total, n = 0.0, 0
        for part in _parts(text or ""):
            own = _part_features(part)
            total += float(self.weights[own].sum(dtype=np.float64))
            n += len(own)
        return float(1 / (1 + np.exp(-np.clip(total / (n + BLANKS) + self.bias, -30, 30))))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 3) -> Model:
    """Learn from the features of labelled texts.

    Without texts of both labels every text scores the same: 1, 0 or, without any, 0.5.
    """
    good = sum(labels)
    if not 0 < good < len(labels):
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 30.0 * ((good > 0) - (good < len(labels))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    own = [(used, (count / (count.sum() + BLANKS)).astype(np.float32)) for used, count in texts]
    steps = ROUNDS * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = random.permutation(len(labels))
        at = order[step % len(labels)]
        (used, weight), label = own[at], labels[at]
        middle = weight @ vectors[used]
        odds = layer @ middle + bias
        odds = np.exp(odds - odds.max())
        miss = -odds / odds.sum()
        miss[label] += 1
        miss *= RATE * (1 - step / steps)
        back = miss @ layer
        layer += np.outer(miss, middle)
        bias += miss
        # Weights sum to one, so rare buckets would hardly move; their root lets them.
        vectors[used] += np.outer(np.sqrt(weight), back)
    return Model(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def fit_sample(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Model:
    """Fit on a bounded sample of the labelled ``docs(doc_id, text)``.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null for unknown), and
    ``learn_from`` says which of its rows may be used.  Of each label,
    ``SAMPLE_DOCS`` documents are taken by the hash of their id.  Executors read their
    whole texts and return buckets with counts, of which there are no more than
    ``2**BUCKET_BITS`` however long a text is.  An id labelled twice counts as good
    if one label says so; of rows that repeat an id, one is learnt from.
    """
    usable = labels.where(learn_from).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = {}
    for label in (0, 1):
        chosen = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
        labelled |= {r[0]: label for r in chosen.select("doc_id").collect()}
    texts = docs.where(F.col("doc_id").isin(list(labelled)) & (F.length("text") > 0))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.stack(features(text)).astype("<u4").tobytes())

    rows = sorted(texts.select("doc_id", counted("text")).dropDuplicates(["doc_id"]).collect())
    return fit([tuple(np.frombuffer(r[1], "<u4").reshape(2, -1)) for r in rows], [labelled[r[0]] for r in rows])


def quality(text: Column, model: Model) -> Column:
    """Score of each whole text; null and empty texts have that of a text without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(x) for x in texts], dtype="float64")

    return score(text)
