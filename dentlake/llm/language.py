"""Language identification with a bidirectional recurrent network over bytes.

The network reads the bytes of each word (a run of letters, in lower case) from
both ends with gated recurrent units and gives every byte a probability for
each language.  A document's probabilities are the means over all its bytes.
As a word is read by itself, its sums are computed once and used wherever the
word occurs again.
"""

from __future__ import annotations

import pickle
import re
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dentlake.llm.worker_models import kept

UNDETERMINED = "und"

#: The training sample: documents of each language, and words of each document.
SAMPLE_DOCS = 400
SAMPLE_WORDS = 100

#: Longer words are read in parts of so many bytes.
PART_BYTES = 64
#: Words that a Python worker remembers at most.
MAX_KNOWN_WORDS = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")


@lru_cache
def number_signs() -> frozenset[str]:
    """Signs such as ½ and ², which regular expressions count as parts of words."""
    return frozenset(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())


def find_words(text: str) -> list[str]:
    """Runs of letters."""
    if not text.isascii() and not number_signs().isdisjoint(text):
        text = text.translate(dict.fromkeys(map(ord, number_signs()), " "))
    return _LETTERS.findall(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Direction:
    """Gated recurrent units that read words from one end.

    ``into`` holds, by byte, the input's part of the update gate, the reset
    gate and the candidate; ``own`` the state's part of them.
    """

    def __init__(self, size: int, rng: np.random.Generator):
        self.size = size
        self.weights = {
            "into": rng.normal(0, 0.3, (256, 3 * size)).astype("f4"),
            "own": rng.normal(0, size**-0.5, (size, 3 * size)).astype("f4"),
        }

    def read(self, data: np.ndarray, lengths: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte; words in ``data`` are sorted from long to short."""
        n, steps = data.shape
        into, own, size = self.weights["into"], self.weights["own"], self.size
        out, state = np.zeros((steps, n, size), "f4"), np.zeros((n, size), "f4")
        for t in range(steps):
            live = int(np.searchsorted(-lengths, -t, "left"))
            before, given = state[:live], into[data[:live, t]]
            back = before @ own
            gates = _sigmoid(given[:, : 2 * size] + back[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * back[:, 2 * size :])
            state = new + update * (before - new)
            out[t, :live] = state
            if keep is not None:
                keep.append((live, before, update, reset, new, back[:, 2 * size :]))
        return out

    def gradients(self, data: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time; ``slope`` is the loss by each state."""
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        own, size = self.weights["own"], self.size
        later = np.zeros((0, size), "f4")
        for t in range(len(kept) - 1, -1, -1):
            live, before, update, reset, new, back = kept[t]
            by_state = slope[t, :live].copy()
            by_state[: len(later)] += later
            by_new = by_state * (1 - update) * (1 - new * new)
            by_update = by_state * (before - new) * update * (1 - update)
            by_reset = by_new * back * reset * (1 - reset)
            np.add.at(found["into"], data[:live, t], np.hstack([by_update, by_reset, by_new]))
            by_back = np.hstack([by_update, by_reset, by_new * reset])
            found["own"] += before.T @ by_back
            later = by_state * update + by_back @ own.T
        return found


@dataclass
class Model:
    languages: list[str]
    forward: Direction
    backward: Direction
    top: dict[str, np.ndarray]

    @staticmethod
    def arrange(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words as rows of bytes from either end, their lengths, and their places in ``words``."""
        lengths = np.fromiter(map(len, words), "i4", len(words))
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        data = np.zeros((len(words), int(lengths[0])), "u1")
        data[np.arange(data.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join([words[i] for i in order]), "u1")
        return data, _turned(data, lengths), lengths, order

    def probabilities(self, data: np.ndarray, turned: np.ndarray, lengths: np.ndarray, keep=(None, None)):
        """The joined states and the language probabilities of each byte."""
        ahead = self.forward.read(data, lengths, keep[0]).transpose(1, 0, 2)
        behind = _turned(self.backward.read(turned, lengths, keep[1]).transpose(1, 0, 2), lengths)
        states = np.concatenate([ahead, behind], 2)
        scores = states @ self.top["by_state"] + self.top["bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return states, scores / scores.sum(2, keepdims=True)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the sums of its bytes' probabilities."""
        out = np.zeros((len(words), len(self.languages)), "f4")
        for i in range(0, len(words), 8192):
            data, turned, lengths, order = self.arrange(words[i : i + 8192])
            inside = np.arange(data.shape[1]) < lengths[:, None]
            out[i + order] = (self.probabilities(data, turned, lengths)[1] * inside[:, :, None]).sum(1)
        return out


def _turned(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each row's first ``length`` entries in reverse."""
    at = lengths[:, None] - 1 - np.arange(rows.shape[1])
    out = np.take_along_axis(rows, np.maximum(at, 0).reshape(at.shape + (1,) * (rows.ndim - 2)), 1)
    out[at < 0] = 0
    return out


def word_parts(word: str) -> list[bytes]:
    data = word.lower().encode("utf-8", "replace")
    return [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]


def train(words: list[tuple[str, str]], size: int = 16, steps: int = 700, batch: int = 512, rate: float = 0.01, seed: int = 7) -> Model:
    """A model of (word, language) pairs, by backpropagation through time and Adam.

    Languages weigh the same, however many words each has.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in words})
    model = Model(languages, Direction(size, rng), Direction(size, rng), {
        "by_state": rng.normal(0, 0.1, (2 * size, len(languages))).astype("f4"), "bias": np.zeros(len(languages), "f4")})
    by_language = [[part for word, language in words if language == name for part in word_parts(word)] for name in languages]
    groups = [model.forward.weights, model.backward.weights, model.top]
    means = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        truth = rng.integers(len(languages), size=batch)
        data, turned, lengths, order = model.arrange([by_language[k][rng.integers(len(by_language[k]))] for k in truth])
        kept: tuple[list, list] = ([], [])
        states, slope = model.probabilities(data, turned, lengths, kept)
        slope[np.arange(batch), :, truth[order]] -= 1
        slope *= ((np.arange(data.shape[1]) < lengths[:, None]) / lengths.sum())[:, :, None]
        slope = slope.astype("f4")
        by_state = slope @ model.top["by_state"].T
        behind = _turned(by_state[:, :, size:], lengths)
        found = [
            model.forward.gradients(data, kept[0], by_state[:, :, :size].transpose(1, 0, 2)),
            model.backward.gradients(turned, kept[1], behind.transpose(1, 0, 2)),
            {"by_state": np.einsum("nti,ntj->ij", states, slope), "bias": slope.sum((0, 1))},
        ]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, gradients, mean in zip(groups, found, means):
            for k, gradient in gradients.items():
                first, second = mean[k]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                weights[k] -= now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def training_words(docs: DataFrame, text: str, language: str) -> list[tuple[str, str]]:
    """(word, language) of a bounded sample: SAMPLE_DOCS documents of each
    language, chosen by hash, and SAMPLE_WORDS words spread over each whole text."""
    words = F.regexp_extract_all(F.col("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    every = F.ceil(F.size("words") / SAMPLE_WORDS)
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    labelled = labelled.select(F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    least = labelled.select("language", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCS)
    least = least.groupBy("language").agg(F.max("hash").alias("last")).collect()
    chosen = reduce(or_, [(F.col("language") == row.language) & (F.col("hash") <= row["last"]) for row in least], F.lit(False))
    sample = labelled.where(chosen).select("language", "hash", words.alias("words")).dropDuplicates(["language", "hash"])
    sample = sample.select("language", F.filter("words", lambda w, i: i % every == 0).alias("words"))
    return sorted((word, row.language) for row in sample.collect() for word in row.words)


class Reader:
    """Adds up the words of whole texts and remembers the sums of each word."""

    def __init__(self, model: Model):
        self.model = model
        self.places: dict[str, int] = {}
        self.sums = np.zeros((MAX_KNOWN_WORDS, len(model.languages) + 1), "f4")  # the last column counts bytes

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.places]
        if len(self.places) + len(new) > len(self.sums):
            self.places, new = {}, list(words)
            if len(new) > len(self.sums):
                self.sums = np.zeros((len(new), self.sums.shape[1]), "f4")
        if new:
            parts = [word_parts(w) for w in new]
            flat = [p for ps in parts for p in ps]
            sums = np.column_stack([self.model.word_sums(flat), [len(p) for p in flat]])
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            self.sums[len(self.places) : len(self.places) + len(new)] = np.add.reduceat(sums, starts)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split = [find_words(t or "") if self.model.languages else [] for t in texts]
        self.learn(set().union(*split))
        found = []
        for words in split:
            if words:
                total = self.sums[np.fromiter(map(self.places.__getitem__, words), "i8", len(words))].sum(0, dtype="f8")
                best = int(total[:-1].argmax())
                found.append((self.model.languages[best], float(min(1.0, total[best] / total[-1]))))
            else:
                found.append((UNDETERMINED, 0.0))
        return found


def reader_of(packed: bytes) -> Reader:
    return Reader(pickle.loads(packed))


def predict_language(text: Column, model: Model) -> Column:
    """struct<language, score>: the most probable language of each whole text.

    Texts that are null or have no letter get ``und`` and the score 0; so do
    all texts if the model has seen no labelled row.
    """
    packed = pickle.dumps(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        reader = kept(reader_of, packed)
        found = [f for i in range(0, len(texts), 200) for f in reader.predict(texts[i : i + 200].to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return predicted(text)
