"""Toxicity: averaged subword embeddings and a linear softmax, trained together.

A word is the bag of its character sequences, so a misspelt insult that was never seen
still shares most of its vectors with the known one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import Spans, compute, documents, gathered, mixed

#: Hash buckets of subwords, and the size of their vectors.
BUCKETS, SIZE = 1 << 18, 4
#: Lengths in characters of a word's subwords; the whole word counts too.
SUBWORDS = (3, 4, 5, 6)
#: How many standard deviations from chance a subword's number of toxic texts must lie.
MIN_SURPRISE = 4.0
DECAY = 1e-5
#: The training sample is bounded in rows, and each of its texts in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 6_000, 50_000
#: Distinct words whose scores a task remembers, and how many it works out at a time.
REMEMBERED, LEARNED = 200_000, 10_000

_WORD = re.compile(r"[^\W\d_]+")


def subwords(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words' subwords one after another, and how many each word has."""
    marked = [f"<{w}>" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    spans, ends = Spans(mixed(letters + np.uint64(1))), np.cumsum(lengths)
    starts = ends - lengths
    found, owner = [spans.hashes(starts, ends)], [np.arange(len(marked))]
    for n in SUBWORDS:
        counts = np.maximum(lengths - n + 1, 0) * (lengths != n)  # a subword that is the whole word counts once
        at = gathered(np.arange(len(letters)), starts, counts)
        found.append(spans.hashes(at, at + n))
        owner.append(np.repeat(np.arange(len(marked)), counts))
    who = np.concatenate(owner)
    order = np.argsort(who, kind="stable")
    return (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(who, minlength=len(marked))


@dataclass
class Model:
    """What a subword adds to the log-odds of toxicity, averaged over the text, and the rest."""

    weights: np.ndarray
    bias: float


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and each one's share of all its subwords."""
    words: dict[str, int] = {}
    for w in _WORD.findall(text.lower()):
        words[w] = words.get(w, 0) + 1
    found, counts = subwords(list(words))
    times = np.repeat(np.fromiter(words.values(), float, len(words)), counts)
    kinds, place = np.unique(found, return_inverse=True)
    part = np.bincount(place, times, len(kinds)) / max(times.sum(), 1)
    return kinds.astype(np.int32), part.astype(np.float32)  # a training sample holds many millions of them


def train(texts: Sequence[str], labels: Sequence[int], steps: int = 100, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit vectors and softmax together by gradient descent over all texts (Adam).

    Only subwords that toxic texts use more or less often than chance explains take part;
    the rest would let the model learn its sample by heart. Without texts, with one label
    only, or without such subwords, every text scores the share of toxic texts.
    """
    labels = np.asarray(labels, int)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    nothing = Model(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return nothing
    bags = [_bag(t) for t in texts]
    seen, toxic = np.zeros(BUCKETS, int), np.zeros(BUCKETS, int)
    for (kinds, _), label in zip(bags, labels, strict=True):
        seen[kinds] += 1
        toxic[kinds] += label
    expected = seen * labels.mean()
    surprise = (toxic - expected) / np.sqrt(expected * (1 - labels.mean()) + 1)
    telling = np.abs(surprise) >= MIN_SURPRISE
    if not telling.any():
        return nothing

    bags = [(kinds[telling[kinds]], part[telling[kinds]]) for kinds, part in bags]
    text = np.repeat(np.arange(len(bags)), [len(kinds) for kinds, _ in bags])
    kinds, part = (np.concatenate(x) for x in zip(*bags, strict=True))
    kinds, part = (np.cumsum(telling) - 1)[kinds], part.astype(float)
    # Frequent and rare subwords learn alike when each share is measured against its usual size.
    scale = 1 / np.sqrt(np.bincount(kinds, part, telling.sum()) / len(bags) + 1e-5)
    part = part * scale[kinds]
    rng = np.random.default_rng(seed)
    vectors, softmax, bias = rng.normal(0, 0.01, (telling.sum(), SIZE)), rng.normal(0, 1, (SIZE, 2)), np.zeros(2)
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) ** 0.5
    importance /= importance.sum()
    moments = [np.zeros((2, *x.shape)) for x in (vectors, softmax)]
    total = lambda by, values, size: np.stack([np.bincount(by, v, size) for v in values.T], 1)
    for step in range(1, steps + 1):
        means = total(text, part[:, None] * vectors[kinds], len(bags))
        logits = means @ softmax + bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error *= importance[:, None]
        back = total(kinds, part[:, None] * (error @ softmax.T)[text], len(vectors)) + DECAY * vectors
        bias -= 0.5 * error.sum(0)
        for value, slope, (mean, square) in zip(
            (vectors, softmax), (back, means.T @ error + DECAY * softmax), moments, strict=True
        ):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # Averaging and the softmax's odds are linear, so each subword's vector shrinks to one number.
    weights = np.zeros(BUCKETS)
    weights[telling] = vectors @ (softmax[:, 1] - softmax[:, 0]) * scale
    return Model(weights, float(bias[1] - bias[0]))


def fit(df: DataFrame, labels: DataFrame, label: str = "toxic", text_col: str = "text", id_col: str = "doc_id") -> Model:
    """A model of the labelled texts, from a sample that no text or corpus can outgrow.

    Of the labels 0 and 1, the ``SAMPLE_ROWS`` with the smallest hashes of their id are
    taken, and of their texts those of at most ``SAMPLE_CHARS`` characters.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    texts = documents(df, id_col, text_col).where(F.length("text") <= SAMPLE_CHARS)
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("text", "label").collect())
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score(df: DataFrame, model: Model, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``toxicity``, between 0 and 1, of each whole text.

    Null and empty texts, and those without a letter, have the score of the bias alone.
    """

    weights, bias = model.weights.astype(np.float32), model.bias

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        known: dict[str, int] = {}
        sums, sizes = np.zeros(0), np.zeros(0)

        def work(texts: pa.Array) -> list[pa.Array]:
            nonlocal sums, sizes
            if len(known) > REMEMBERED:
                known.clear()
                sums, sizes = np.zeros(0), np.zeros(0)
            words: list[str] = []
            upto = np.zeros(len(texts) + 1, np.int64)
            for i, text in enumerate(texts.to_pylist()):
                words += _WORD.findall(text.lower())
                upto[i + 1] = len(words)
            if new := [w for w in dict.fromkeys(words) if w not in known]:
                for i in range(0, len(new), LEARNED):
                    found, counts = subwords(new[i : i + LEARNED])
                    sums = np.append(sums, np.add.reduceat(weights[found].astype(float), np.cumsum(counts) - counts))
                    sizes = np.append(sizes, counts)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            total = np.concatenate([[0], np.cumsum(sums[codes])])
            size = np.concatenate([[0], np.cumsum(sizes[codes])])
            mean = np.diff(total[upto]) / np.maximum(np.diff(size[upto]), 1)
            return [pa.array(1 / (1 + np.exp(-np.clip(mean + bias, -500, 500))))]

        return work

    return compute(df, make, "toxicity double", keep, text_col)
