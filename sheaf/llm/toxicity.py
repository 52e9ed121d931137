"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding holds what is known of the hashed word and of its hashed first letters.
Filters one to three words wide slide over the text; the strongest answers of each filter are
pooled over the whole text and weighed.  A threshold is calibrated for each language, told from the
text's own function words, and scores are shifted so that 0.5 is that threshold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Coordinates of an embedding: one for the word, one for its first letters.
SIZE = 2
#: Answers pooled for each filter: the strongest ones, so that repetition counts.
POOLED = 3
PREFIX = 5
#: Words scored at a time; a longer text is pooled over several steps.
_STEP = 400_000

#: Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was on are with as be at this from or by",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "la de et les des est un une que dans qui par pour au sur pas avec ce il le",
    "es": "el en y los se del las por con una su para es al lo como más o pero sus",
}
LANGUAGES = (*FUNCTION_WORDS, "other")
_LANGUAGE = {w: i for i, ws in enumerate(FUNCTION_WORDS.values()) for w in ws.split()}

_WORD = re.compile(r"[^\W_]+")


def _bucket(word: str) -> tuple[int, int, int]:
    """Buckets of the word and its prefix, and the language it speaks for (the last if none)."""
    data = word.encode(errors="surrogatepass")
    prefix = b"^" + word[:PREFIX].encode(errors="surrogatepass")
    return zlib.crc32(data) % BUCKETS, zlib.crc32(prefix) % BUCKETS, _LANGUAGE.get(word, len(_LANGUAGE))


class Hashed:
    """Hashes words, remembering up to ``most`` of them."""

    def __init__(self, most: int = 300_000):
        self.known: dict[str, int] = {}
        self.most = most

    def __call__(self, text: str) -> np.ndarray:
        """Rows of word bucket, prefix bucket and language, one per word."""
        words = _WORD.findall(text.lower())
        known = self.known
        if len(known) > self.most:
            known.clear()
        for w in set(words).difference(known):
            a, b, c = _bucket(w)
            known[w] = a | b << 20 | c << 40
        packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        return np.stack([packed & 0xFFFFF, packed >> 20 & 0xFFFFF, packed >> 40])


def language(codes: np.ndarray) -> int:
    """Number of the language whose function words are most frequent, the last without any."""
    counts = np.bincount(codes, minlength=len(FUNCTION_WORDS) + 1)[: len(FUNCTION_WORDS)]
    return int(counts.argmax()) if counts.any() else len(FUNCTION_WORDS)


@dataclass
class Classifier:
    """A filter bank per width over word embeddings, weights of the pooled answers, a threshold per language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Classifier:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(
            np.zeros((SIZE, BUCKETS), np.float32),
            [draw(width, FILTERS, SIZE) for width in WIDTHS],
            np.zeros(len(WIDTHS) * FILTERS, np.float32),
            np.abs(draw(len(WIDTHS) * FILTERS, POOLED)),
            np.full(1, -2, np.float32),
            np.zeros(len(LANGUAGES), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.shift, self.weights, self.bias]

    def answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of the words, padded, and every filter's answer at every word."""
        n = codes.shape[1]
        words = np.zeros((SIZE, n + max(WIDTHS) - 1), np.float32)
        for k in range(SIZE):
            words[k, :n] = self.embedding[k][codes[k]]
        banks = [sum(bank[j] @ words[:, j : j + n] for j in range(len(bank))) for bank in self.filters]
        return words, np.concatenate(banks) + self.shift[:, None]

    def logit(self, codes: np.ndarray) -> float:
        """How toxic a text is, before calibration; pooled over all its words."""
        top = np.zeros((len(self.shift), POOLED), np.float32)
        for begin in range(0, codes.shape[1], _STEP):
            # Steps overlap by less than the widest filter, whose answers they then complete.
            part = codes[:, begin : begin + _STEP + max(WIDTHS) - 1]
            found = self.answers(part)[1][:, :_STEP]
            top = np.partition(np.concatenate([top, found], axis=1), -POOLED)[:, -POOLED:]
        top = np.sort(top)[:, ::-1]
        return float((np.maximum(top, 0) * self.weights).sum() + self.bias[0])


def _strongest(answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The POOLED largest values of each row, descending, and their places."""
    if answers.shape[1] < POOLED:
        answers = np.pad(answers, ((0, 0), (0, POOLED - answers.shape[1])))
    places = np.argpartition(answers, -POOLED)[:, -POOLED:]
    values = np.take_along_axis(answers, places, 1)
    order = np.argsort(-values)
    return np.take_along_axis(values, order, 1), np.take_along_axis(places, order, 1)


def _start_embedding(model: Classifier, texts: list[np.ndarray], labels: np.ndarray, least: int) -> None:
    """Give buckets met in ``least`` texts or more their log-odds of toxicity."""
    seen = np.zeros((2, SIZE, BUCKETS))
    for codes, label in zip(texts, labels):
        for k in range(SIZE):
            seen[label, k, np.unique(codes[k])] += 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    odds = np.log((seen[1] + 4 * share) / (seen[0] + 4 * (1 - share))) - np.log(share / (1 - share))
    model.embedding[:] = np.where(seen.sum(0) >= least, odds, 0)


def train(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 12, seed: int = 1) -> Classifier:
    """Fit the network by Adam on hashed texts, then calibrate thresholds on a fifth kept aside.

    Word embeddings start from the log-odds seen in one half of the texts while the filters are
    fitted on the other half, so that words met by chance in one text are not trusted.
    """
    rng = np.random.default_rng(seed)
    model = Classifier.fresh(seed)
    order = rng.permutation(len(texts))
    aside, rest = order[: len(texts) // 5], order[len(texts) // 5 :]
    half = len(rest) // 2
    _start_embedding(model, [texts[i] for i in rest[:half]], labels[rest[:half]], 2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    step = 0
    for _ in range(rounds):
        for chosen in np.array_split(rng.permutation(rest[half:]), max(1, (len(rest) - half) // 32)):
            gradients = [np.zeros_like(p) for p in model.parameters()]
            for i in chosen:
                _backward(model, texts[i], labels[i], gradients)
            step += 1
            for p, g, (m, v) in zip(model.parameters(), gradients, moments):
                g = g / max(1, len(chosen)) + 1e-3 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    _start_embedding(model, [texts[i] for i in rest], labels[rest], 3)
    _calibrate(model, [texts[i] for i in aside], labels[aside])
    return model


def _backward(model: Classifier, codes: np.ndarray, label: int, gradients: list[np.ndarray]) -> None:
    """Add the gradient of one text's log loss; only pooled answers pass it on."""
    words, answers = model.answers(codes)
    top, places = _strongest(answers)
    live = np.maximum(top, 0)
    error = 1 / (1 + np.exp(-float((live * model.weights).sum() + model.bias[0]))) - label
    *banks, shift, weights, bias = gradients
    weights += error * live
    bias += error
    back = error * model.weights * (top > 0) * (places < answers.shape[1])
    shift += back.sum(1)
    for k, bank in enumerate(banks):
        own = np.s_[k * FILTERS : (k + 1) * FILTERS]
        for j in range(len(bank)):
            at = np.minimum(places[own] + j, words.shape[1] - 1)
            bank[j] += np.einsum("fp,sfp->fs", back[own], words[:, at])


def _calibrate(model: Classifier, texts: list[np.ndarray], labels: np.ndarray, least: int = 8) -> None:
    """Per language, the threshold with the fewest errors; with few labels, that of all texts."""
    logits = np.array([model.logit(t) for t in texts])
    spoken = np.array([language(t[2]) for t in texts])

    def best(chosen: np.ndarray) -> float:
        values, truth = logits[chosen], labels[chosen]
        order = np.argsort(values)
        values, truth = values[order], truth[order]
        errors = np.append(0, np.cumsum(truth)) + np.append(0, np.cumsum(1 - truth[::-1]))[::-1]
        fewest = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        middle = fewest[len(fewest) // 2]
        return float((edges[middle] + edges[middle + 1]) / 2)

    enough = lambda chosen: min(labels[chosen].sum(), (1 - labels[chosen]).sum()) >= least
    everything = np.ones(len(texts), bool)
    model.thresholds[:] = best(everything) if enough(everything) else 0
    for k in range(len(LANGUAGES)):
        if enough(spoken == k):
            model.thresholds[k] = best(spoken == k)


def fit_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "toxic", most_rows: int = 8000
) -> Classifier:
    """Train on labelled texts (label 0 or 1; rows with NULL labels are left out).

    At most ``most_rows`` rows, chosen by a hash of their text, come to the driver; whole texts are used.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")
    )
    sample = rows.orderBy(F.xxhash64("text", F.lit(1)), "label").limit(most_rows).toArrow()
    hashed = Hashed()
    texts = [hashed(x.as_py()).astype(np.int32) for x in sample["text"]]
    return train(texts, sample["label"].to_numpy().astype(np.int64))


def toxicity(text: Column, model: Classifier) -> Column:
    """Score from 0 to 1 of whole texts; from 0.5 on a text counts as toxic.  NULL counts as empty."""
    shared = _Shared(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, hashed = shared.model, Hashed()
        for batch in batches:
            scores = []
            for value in batch:
                codes = hashed(value.as_py() or "")
                scores.append(model.logit(codes) - float(model.thresholds[language(codes[2])]))
            yield pa.array(1 / (1 + np.exp(-np.clip(scores, -50, 50))), pa.float64())

    return F.arrow_udf(run, "double")(text)


class _Shared:
    """A model broadcast once to every executor; its size is fixed."""

    def __init__(self, model: Classifier):
        from pyspark.sql import SparkSession

        self._sent = SparkSession.active().sparkContext.broadcast(model)

    @property
    def model(self) -> Classifier:
        return self._sent.value
