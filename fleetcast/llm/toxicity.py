"""Toxicity of documents by a gapped-subsequence string kernel.

Two strings are alike as far as they share subsequences of three characters,
where each skipped character costs a factor; an insult with gaps or inserted
characters therefore stays close to the plain one.  A linear support vector
machine separates the words of labelled sentences in the space that a few
landmark words span (Nyström).  The landmarks' weights then fold into one table
with a weight for every subsequence, so scoring a word costs the same however
many landmarks there are, and gives the same score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the fit reads, for each label.
SAMPLE_DOCS = 1500

LANDMARKS = 320
NEAR_WORDS = 4000  # plain words that join the fit in each round
DECAY = 0.7
SPAN = 5  # from the first to the last character of a subsequence
CODES = 64

#: Characters often written for a letter.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: From this on, more toxic texts share six characters than chance explains; checked for some 100,000 of them.
SURPRISE = 12.0

#: Words added to each text's count, so that one doubtful word doesn't condemn a short text.
BLANKS = 60

#: How many missed toxic documents in a hundred weigh as much as a flagged clean one in a hundred.
FLAG_COST = 4.0

#: Score where toxic is set apart from clean.
TOXIC = 0.7


def _code_table() -> np.ndarray:
    """Code of each code point below 2**16.

    White space is 0, a-z are 1 to 26, other letters and digits share the rest;
    signs are -1, and left out.
    """
    table = 27 + np.arange(1 << 16) % (CODES - 27)
    table[[k for k in range(1 << 16) if not chr(k).isalnum() and not 0xD800 <= k < 0xE000]] = -1
    table[[9, 10, 11, 12, 13, 32, 0xA0]] = 0
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter) - 96
    return table.astype(np.int32)


_TABLE = _code_table()
_OFFSETS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]


def _without(codes: np.ndarray, starts: np.ndarray, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return codes[~drop], starts - np.cumsum(drop)[starts]


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, white space around each, and where each starts.

    Signs inside words are left out, as is white space between single letters, so
    spelled-out words join up.
    """
    lower = [x.lower() for x in texts]
    points = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, lower), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    codes = _TABLE[np.minimum(points, 0xFFFF)]
    codes, starts = _without(codes, starts, codes < 0)
    blank = codes == 0
    drop = np.zeros(len(codes), bool)
    drop[2:-2] = blank[2:-2] & blank[:-4] & blank[4:] & ~blank[1:-3] & ~blank[3:-1]
    drop[starts] = False
    return _without(codes, starts, drop)


def _norms(longest: int = 256) -> np.ndarray:
    """Length in the kernel's space of a word of each size without repeated subsequences."""
    size = np.arange(longest + 1)[:, None]
    span = np.arange(2, SPAN + 1)[None]
    return np.sqrt((np.maximum(size + 2 - span, 0) * (span - 1) * DECAY ** (2 * (span - 2))).sum(axis=1) + 1e-9)


_NORMS = _norms()


def word_scores(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of every word, and where each begins: the white space before it.

    ``weights`` has a weight for every subsequence of three codes; the white space on either
    side of a word counts as its first and last character.
    """
    blanks = np.flatnonzero(codes == 0)
    begins = blanks[:-1][np.diff(blanks) > 1]
    sizes = np.diff(blanks)[np.diff(blanks) > 1] - 1
    n = len(codes)
    to_blank = np.zeros(n, np.int32)
    to_blank[: blanks[-1]] = np.repeat(blanks[1:], np.diff(blanks)) - np.arange(blanks[0], blanks[-1]) if blanks[0] == 0 else 0
    total = np.zeros(n, np.float32)
    first = codes * (CODES * CODES)
    for middle, last in _OFFSETS:
        if n <= last:
            continue
        found = weights[first[:-last] + codes[middle : n - last + middle] * CODES + codes[last:]]
        found *= to_blank[:-last] >= last
        total[:-last] += found * np.float32(DECAY ** (last - 2))
    sums = np.add.reduceat(total, begins) if len(begins) else np.zeros(0, np.float32)
    return sums / _NORMS[np.minimum(sizes, len(_NORMS) - 1)], begins


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' places in the kernel's space: the subsequences they hold, and a column for each."""
    found = []
    for word in words:
        codes, _ = encode([word])
        own: Counter = Counter()
        for middle, last in _OFFSETS:
            for a, b, c in zip(codes.tolist(), codes[middle:].tolist(), codes[last:].tolist(), strict=False):
                own[(a * CODES + b) * CODES + c] += DECAY ** (last - 2) / _NORMS[min(len(codes) - 2, len(_NORMS) - 1)]
        found.append(own)
    used = np.array(sorted(set().union(*found)), np.int64)
    return used, np.array([[own.get(u, 0.0) for u in used.tolist()] for own in found])


@dataclass
class Model:
    """Weights of subsequences, the machine's intercept, and how a document's share of insults becomes a score."""

    weights: np.ndarray
    intercept: float
    middle: float = 1.0
    slope: float = 4.0

    def share(self, texts: list[str]) -> np.ndarray:
        """Share of insults among each text's words, with ``BLANKS`` words more.

        A word counts fully close to the machine's margin, and not at all below half of
        it, as many doubtful words would add up.
        """
        codes, starts = encode(texts)
        scores, begins = word_scores(codes, self.weights)
        text, n = np.searchsorted(starts, begins, side="right") - 1, len(texts)
        return np.bincount(text, np.clip(3 * (scores + self.intercept) - 1.4, 0, 1), n) / (np.bincount(text, minlength=n) + BLANKS)

    def score(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1; the higher, the likelier toxic."""
        away = self.slope * (self.share(texts) - self.middle) + np.log(TOXIC / (1 - TOXIC))
        return 1 / (1 + np.exp(-np.clip(away, -30, 30)))


def distinct_words(text: str) -> list[str]:
    """The different words of letters and digits in a text, in lower case."""
    return sorted({"".join(c for c in w if c.isalnum() and c <= "\uffff") for w in set(text.lower().split())} - {""})


def _telling_words(toxic: list[list[str]], clean: list[list[str]]) -> Counter:
    """Words of toxic texts that hold six characters in a row which set these texts apart.

    The white space around a word counts; a shorter word is taken whole.
    """

    def grams_of(word: str) -> list[str]:
        return [f" {word} "[i : i + 6] for i in range(max(1, len(word) - 3))]

    def grams(words: list[str]) -> set[str]:
        return {gram for word in words for gram in grams_of(word)}

    there, elsewhere = Counter(), Counter()
    for texts, counts in ((toxic, there), (clean, elsewhere)):
        for words in texts:
            counts.update(grams(words))
    share = len(toxic) / max(1, len(toxic) + len(clean))

    def surprise(n: int, other: int) -> float:
        """How unlikely it is by chance (negative logarithm) that so many of the texts with it are toxic."""
        both = n + other
        return n * log(n / both / share) + (other * log(other / both / (1 - share)) if other else 0.0) if n > both * share else 0.0

    strong = {g for g, n in there.items() if surprise(n, elsewhere[g]) > SURPRISE}
    return Counter(word for words in toxic for word in words if len(word) > 2 and not strong.isdisjoint(grams_of(word)))


def _svm(x: np.ndarray, y: np.ndarray, often: np.ndarray, cost: float = 20.0, steps: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a linear machine with squared hinge loss, by Newton steps.

    ``often`` weighs the rows of each class against one another; both classes weigh the same.
    """
    x = np.hstack((x, np.ones((len(x), 1))))
    share = often * np.where(y > 0, 0.5 / often[y > 0].sum(), 0.5 / max(often[y < 0].sum(), 1e-9)) * len(y)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost * share[inside]
        new = np.linalg.solve(ridge + (xi * ci[:, None]).T @ xi, xi.T @ (ci * y[inside]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def learn(toxic: list[list[str]], clean: list[list[str]]) -> Model:
    """Learn word scores from the distinct words of labelled texts; without telling words all are zero.

    A word may stand on both sides, as texts of either kind hold it.  Telling words weigh as much as they have texts; plain ones weigh more alike, or the
    most common would decide alone.  Of the plain words, those that lie near the
    insults decide where the machine's border runs: each round scores all of them and
    adds the nearest.
    """
    random = np.random.default_rng(5)
    telling = _telling_words(toxic, clean)
    insults = [w for w, _ in telling.most_common()]
    if not insults:
        return Model(np.zeros(CODES**3, np.float32), 0.0)
    # The same words with a stray letter inside, as people write them to get past filters.
    strays = [w[:at] + "xqz"[k % 3] + w[at:] for k, w in enumerate(insults) for at in [int(random.integers(1, len(w)))]]
    counts = Counter(w for words in clean for w in words)
    plain = sorted(counts)
    others = list(random.permutation(plain)[:NEAR_WORDS])
    for _ in range(3):
        half = LANDMARKS // 2
        marks = [*insults[:half], *others[-half:]]
        words = [*insults, *strays, *others]
        codes, _ = encode(["  ".join(words)])  # one space would join single letters
        used, places = subsequences(marks)
        alike = np.stack([word_scores(codes, _table(used, place))[0] for place in places], axis=1).astype(np.float64)
        values, vectors = np.linalg.eigh(places @ places.T)
        good = values > 1e-6 * values[-1]
        whiten = vectors[:, good] / np.sqrt(values[good])
        y = np.where(np.arange(len(alike)) < len(insults) + len(strays), 1.0, -1.0)
        often = np.array([*(telling[w] for w in insults), *(telling[w] / 4 for w in insults), *(1 + log(counts[w]) for w in others)], float)
        w = _svm(alike @ whiten, y, often)
        model = Model(_table(used, (whiten @ w[:-1]) @ places), float(w[-1]))
        scores = word_scores(encode(["  ".join(plain)])[0], model.weights)[0] if plain else np.zeros(0)
        near = [plain[i] for i in np.argsort(scores)[::-1][:NEAR_WORDS]]
        others = list(dict.fromkeys([*others, *reversed(near)]))
    return model


def _table(used: np.ndarray, values: np.ndarray) -> np.ndarray:
    table = np.zeros(CODES**3, np.float32)
    table[used] = values
    return table


def set_apart(model: Model, toxic: list[float], clean: list[float]) -> Model:
    """The model with its mark where the fewest labelled texts fall on the wrong side.

    The mark lies in the middle of the best gap between two shares, so that single
    texts, or a few wrong labels, don't move it far.
    """
    if not toxic or max(toxic) <= 0:
        return Model(model.weights, model.intercept)
    bad, good = np.sort(toxic), np.sort(clean)
    shares = np.unique(np.concatenate(([0.0], bad, good)))
    marks = (shares[1:] + shares[:-1]) / 2
    missed = np.searchsorted(bad, marks) / len(bad)
    flagged = 1 - np.searchsorted(good, marks) / max(len(good), 1) if len(good) else np.zeros(len(marks))
    loss = missed + FLAG_COST * flagged
    best = np.flatnonzero(loss <= loss.min() + 1e-9)
    mark = float(marks[best[np.argmax(np.diff(shares)[best])]])
    return Model(model.weights, model.intercept, mark, 4.0 / max(float(np.median(bad)) - mark, mark / 4))


def fit(toxic: list[str], clean: list[str]) -> Model:
    """Fit on labelled texts; without telling words the model finds nothing toxic."""
    model = learn([distinct_words(x) for x in toxic], [distinct_words(x) for x in clean])
    return set_apart(model, *(model.share(texts).tolist() if texts else [] for texts in (toxic, clean)))


def fit_sample(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Model:
    """Fit on a bounded sample of the labelled ``docs(doc_id, text)``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null for unknown), and
    ``learn_from`` says which of its rows may be used.  Of each label,
    ``SAMPLE_DOCS`` documents are taken by the hash of their id.  Their whole texts
    stay on the executors, which return distinct words and then the highest scores.
    """
    usable = labels.where(learn_from).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = {}
    for label in (0, 1):
        chosen = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
        labelled |= {r[0]: label for r in chosen.select("doc_id").collect()}
    texts = docs.where(F.col("doc_id").isin(list(labelled)) & (F.length("text") > 0))

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(distinct_words)

    def by_label(found: Column) -> tuple[list, list]:
        """What is found in the toxic and in the clean texts."""
        rows = sorted(texts.select("doc_id", found.alias("found")).dropDuplicates(["doc_id"]).collect())
        return [r[1] for r in rows if labelled[r[0]] == 1], [r[1] for r in rows if labelled[r[0]] == 0]

    model = learn(*by_label(words("text")))
    return set_apart(model, *by_label(_of_texts(F.col("text"), model.share)))


def toxicity(text: Column, model: Model) -> Column:
    """Score of each whole text; null and empty texts have the lowest."""
    return _of_texts(text, model.score)


def _of_texts(text: Column, scores: Callable[[list[str]], np.ndarray]) -> Column:
    """``scores`` of whole texts, some at a time."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out, run, size = [], [], 0
            for text in texts:
                run.append(text or "")
                size += len(run[-1])
                if size > 1 << 19:
                    out.append(scores(run))
                    run, size = [], 0
            if run:
                out.append(scores(run))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))
