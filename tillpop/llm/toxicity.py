"""Toxicity scores from a small convolutional network over words, trained in numpy.

Words are hashed into a fixed number of embeddings.  Filters of several widths slide over the
text, each keeps its largest answer anywhere in it, and a logistic layer turns these into a
score.  Embeddings start from how much more often their words stand in toxic examples, so
few examples suffice; where there are many, tasks learn from groups of them side by side.  Only the text enters a score; the language only selects the
threshold that a score must reach to be flagged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
EPOCHS = 4
#: Labelled documents that one task learns from; more are learned from side by side.
EXAMPLES_EACH = 12_000
#: One in so many examples, by the hash of its id, calibrates scores and thresholds instead of training.
CALIBRATION_SHARE = 4
#: Languages with fewer toxic calibration examples use the common threshold.
MIN_CALIBRATION = 15
#: Steps in which weights are averaged.
FINENESS = 1 << 32

_WORDS = re.compile(r"\w+")


class WordHasher(dict):
    """word -> bucket, remembering the words of one task up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bucket = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket

    def text(self, text: str | None) -> np.ndarray:
        words = _WORDS.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class Network:
    """Weights; ``answers[width]`` holds each word's share in the filters, by place."""

    answers: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def pooled(self, words: np.ndarray) -> np.ndarray:
        """The largest non-negative answer of every filter."""
        found = np.zeros((len(WIDTHS), FILTERS), dtype=np.float32)
        for row, width in enumerate(WIDTHS):
            count = len(words) - width + 1
            if count > 0:
                table = self.answers[width]
                total = table[0, words[:count]]
                for place in range(1, width):
                    total = total + table[place, words[place:place + count]]
                found[row] = np.maximum(total.max(axis=0), 0)
        return found.ravel()

    def score(self, words: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(words) @ self.output + self.bias, -30, 30))))


def _parts(weights: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Views of one table of weights: embeddings by word, filters by width, output and bias."""
    rest, filters, at = weights[BUCKETS:].reshape(-1), {}, 0
    for w in WIDTHS:
        size = w * DIMENSIONS * FILTERS
        filters[w] = rest[at:at + size].reshape(w, DIMENSIONS, FILTERS)
        at += size
    pooled = len(WIDTHS) * FILTERS
    return weights[:BUCKETS], filters, rest[at:at + pooled], rest[at + pooled:at + pooled + 1]


def first_weights(seen: np.ndarray, examples: np.ndarray, seed: int = 7) -> np.ndarray:
    """Small random numbers; the first dimension of a word says how typical it is of toxic texts.

    ``seen`` counts the examples that hold a word and ``examples`` all of them, clean and toxic.
    """
    rng = np.random.default_rng(seed)
    share = (seen + 0.5) / (examples[:, None] + 1)
    values = sum(WIDTHS) * DIMENSIONS * FILTERS + len(WIDTHS) * FILTERS + 1
    weights = np.zeros((BUCKETS - -values // DIMENSIONS, DIMENSIONS))
    vectors, filters, output, bias = _parts(weights)
    vectors[:] = rng.normal(0, 0.05, vectors.shape)
    vectors[:, 0] = np.log(share[1] / share[0]) * np.sqrt(np.minimum(seen.sum(axis=0), 20) / 20)
    for w in WIDTHS:
        filters[w][:] = rng.normal(0, 0.1, filters[w].shape)
        filters[w][:, 0] += 0.5 / w
    output[:], bias[:] = 0.1, -1.0
    return weights


def train(weights: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> np.ndarray:
    """Improve ``weights`` in place; returns which of their rows changed.

    Stochastic gradient descent with a step size of its own for every weight.
    """
    rng = np.random.default_rng(seed)
    vectors, filters, output, bias = _parts(weights)
    grown = np.full(weights.shape, 1e-2)
    grown_vectors, grown_filters, grown_output, grown_bias = _parts(grown)
    rate, decay = 0.05, 1e-4
    each = np.arange(FILTERS)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            words = texts[i]
            inputs, peaks, pooled = vectors[words], {}, np.zeros((len(WIDTHS), FILTERS))
            for row, w in enumerate(WIDTHS):
                count = len(words) - w + 1
                if count > 0:
                    total = sum(inputs[p:p + count] @ filters[w][p] for p in range(w))
                    peaks[row] = total.argmax(axis=0)
                    pooled[row] = np.maximum(total[peaks[row], each], 0)
            score = 1 / (1 + np.exp(-np.clip(pooled.ravel() @ output + bias[0], -30, 30)))
            error = score - toxic[i]
            back = (error * output).reshape(pooled.shape) * (pooled > 0)
            step = error * pooled.ravel() + decay * output
            grown_output += step**2
            output -= rate * step / np.sqrt(grown_output)
            grown_bias += error**2
            bias -= rate * error / np.sqrt(grown_bias)
            for row, peak in peaks.items():
                w = WIDTHS[row]
                for p in range(w):
                    at = words[peak + p]
                    to_filter = (inputs[peak + p] * back[row][:, None]).T
                    to_word = (filters[w][p] * back[row]).T
                    grown_filters[w][p] += to_filter**2
                    filters[w][p] -= rate * to_filter / np.sqrt(grown_filters[w][p])
                    np.add.at(grown_vectors, at, to_word**2)
                    np.subtract.at(vectors, at, rate * to_word / np.sqrt(grown_vectors[at]))
    return (grown > 1e-2).any(axis=1)


def network_of(weights: np.ndarray) -> Network:
    vectors, filters, output, bias = _parts(weights)
    answers = {w: np.stack([vectors @ filters[w][p] for p in range(w)]).astype(np.float32) for w in WIDTHS}
    return Network(answers, output, float(bias[0]))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> float:
    """Half-way between the two scores whose separation gives the best F1."""
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(count[order]) + max(toxic.sum(), 1))
    last = int(f1.argmax())
    below = scores[order[last + 1]] if last + 1 < len(scores) else 0.0
    return float((scores[order[last]] + below) / 2)


def calibrate(network: Network, answers: pd.DataFrame) -> None:
    """Fit the output to unseen examples, then a threshold for every language.

    ``answers`` has a row per language and answer of the network: lang, raw (before the logistic
    function), count (examples) and toxic (those of them that are).
    """
    raw, toxic, count = (answers[c].to_numpy(dtype=float) for c in ("raw", "toxic", "count"))
    if not 0 < toxic.sum() < count.sum():
        return
    slope, shift = 1.0, 0.0
    for _ in range(25):  # Newton's method for a logistic fit, held near the identity
        p = 1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30)))
        weight, error = count * p * (1 - p), count * p - toxic
        gradient = np.array([(error * raw).sum() + slope - 1, error.sum() + shift])
        curve = np.array([[(weight * raw**2).sum() + 1, (weight * raw).sum()],
                          [(weight * raw).sum(), weight.sum() + 1]])
        slope, shift = np.array([slope, shift]) - np.linalg.solve(curve, gradient)
    if slope > 0:
        network.output, network.bias = network.output * slope, network.bias * slope + shift
        raw = raw * slope + shift
    scores = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
    together = pd.DataFrame({"score": scores, "toxic": toxic, "count": count}).groupby("score", as_index=False).sum()
    network.threshold = _best_threshold(*(together[c].to_numpy() for c in ("score", "toxic", "count")))
    for lang, own in answers.groupby("lang").indices.items():
        if toxic[own].sum() >= MIN_CALIBRATION:
            network.thresholds[str(lang)] = _best_threshold(scores[own], toxic[own], count[own])


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        yield batch.assign(words=[hasher.text(t) for t in batch.pop("text")])


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Clean and toxic examples by word; the place after the last word counts all of them."""
    seen = np.zeros((2, BUCKETS + 1), dtype=np.int64)
    for batch in batches:
        for words, toxic in zip(batch["words"], batch["toxic"]):
            seen[toxic, np.append(np.unique(words), BUCKETS).astype(int)] += 1
    used = np.flatnonzero(seen.any(axis=0))
    yield pd.DataFrame({"word": used, "clean": seen[0, used], "toxic": seen[1, used]})


def _start(training: DataFrame) -> np.ndarray:
    counts = (training.select("toxic", "words").mapInPandas(_count_words, "word int, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, counts["word"].to_numpy(dtype=int)] = counts[["clean", "toxic"]].to_numpy(dtype=float).T
    return first_weights(seen[:, :BUCKETS], seen[:, BUCKETS])


def _train_together(training: DataFrame, groups: int) -> np.ndarray:
    """Every group of examples improves the same first weights; each row is averaged over those that changed it."""
    weights = _start(training)
    first = training.sparkSession.sparkContext.broadcast(weights)
    columns = [f"w{i}" for i in range(DIMENSIONS)]

    def improve(key: tuple, examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values("doc_id")
        own = first.value.copy()
        changed = np.flatnonzero(train(own, list(examples["words"]), examples["toxic"].to_numpy(dtype=float), key[0]))
        found = pd.DataFrame(np.rint(own[changed] * FINENESS).astype(np.int64), columns=columns)
        return found.assign(place=changed)

    # A task for each group: they are small, but take long.  Whole numbers have the same sum in any
    # order, so that scores do not differ between runs.
    mean = (training.select("part", "doc_id", "toxic", "words").repartitionById(groups, "part").groupBy("part")
            .applyInPandas(improve, ", ".join(f"{c} long" for c in columns) + ", place int")
            .groupBy("place").agg(*((F.sum(c) / F.count(c) / FINENESS).alias(c) for c in columns)).toPandas())
    weights[mean["place"].to_numpy(dtype=int)] = mean[columns].to_numpy(dtype=float)
    first.destroy()
    return weights


def _answers(examples: DataFrame, network: Network) -> pd.DataFrame:
    """The examples counted by language and answer, in steps of a thousandth, for :func:`calibrate`."""
    known = examples.sparkSession.sparkContext.broadcast(network)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = known.value
        for batch in batches:
            raw = [net.pooled(words) @ net.output + net.bias for words in batch.pop("words")]
            yield batch.assign(step=np.rint(np.clip(np.array(raw, dtype=float), -30, 30) * 1000).astype(int))

    found = (examples.select("lang", "toxic", "words").mapInPandas(answer, "lang string, toxic int, step int")
             .groupBy("lang", "step").agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic")).toPandas())
    return found.assign(raw=found["step"] / 1000)


def learn_toxicity(docs: DataFrame, labels: DataFrame, examples_each: int = EXAMPLES_EACH) -> Network:
    """Train on all labelled documents: ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic).

    Groups of about ``examples_each`` documents, dealt by the hash of their id, are learned from side by
    side and their weights averaged.  Rows without a label are ignored.  Without labels every score is
    near the starting bias.
    """
    known = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates(["doc_id"]))
    groups = max(1, -(-known.count() // examples_each))
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(groups * CALIBRATION_SHARE))
    # Labels grow with the documents, so they are never sent whole to every task.
    examples = (docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
                .join(known.hint("merge"), "doc_id")
                .select("doc_id", "toxic", "lang", (dealt % CALIBRATION_SHARE == 0).alias("held"),
                        F.floor(dealt / CALIBRATION_SHARE).cast("int").alias("part"), "text")
                .mapInPandas(_encode, "doc_id long, toxic int, lang string, held boolean, part int, words array<int>")
                .persist())
    try:
        network = network_of(_train_together(examples.where("not held"), groups))
        calibrate(network, _answers(examples.where("held"), network))
    finally:
        examples.unpersist()
    return network


def score_toxicity(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """(doc_id, score, flagged) per row: the score of the whole text, 0 to 1.

    ``flagged`` compares it with the threshold of the row's language.  A null text is scored as
    an empty one; a null or unknown language has the common threshold.
    """
    known = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, net = WordHasher(), known.value
        for batch in batches:
            scores = np.array([net.score(hasher.text(t)) for t in batch["text"]], dtype=float)
            limits = np.array([net.thresholds.get(lang, net.threshold) for lang in batch["lang"]], dtype=float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "flagged": scores >= limits})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang"))
            .mapInPandas(score, f"doc_id {id_type}, score double, flagged boolean"))
