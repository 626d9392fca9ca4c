"""Score texts for toxicity by how well compression dictionaries of ordinary and of toxic texts fit them."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import map_texts

#: Words per window. Long enough for a compressed block to show a match, short enough for one word to matter.
WINDOW_WORDS = 8
#: A window counts at each of these savings, in bytes that the toxic dictionary needs less.
SAVINGS = range(1, 8)
ORDINARY_BYTES, LEVEL = 262144, 4
#: Bytes of the most telling toxic words in each toxic dictionary; None: all words. What a few clear words say is thus
#: told apart from what many faint ones say, and the calibration decides how much each counts.
TOXIC_BYTES = (64, 256, 1024, None)


def windows(text: str) -> list[bytes]:
    """The lower-cased words of a whole text in windows of ``WINDOW_WORDS``; one empty window without words."""
    words = text.lower().encode("utf-8", "replace").split()
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, max(1, len(words)), WINDOW_WORDS)]


def train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """A trained dictionary of about ``size`` bytes; with too few samples to train on, their last bytes."""
    try:
        return zstandard.train_dictionary(size, list(samples), k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def telling_words(toxic: Sequence[str], ordinary: Sequence[str]) -> bytes:
    """All words that toxic texts have at least as often as ordinary ones, the most telling last.

    How telling a word is, is the log-likelihood ratio of its having one share in toxic
    texts and another in ordinary ones, against one share in both. A rare word thus
    counts less than a common one, but none is left out.
    """
    in_toxic, in_ordinary = (Counter(w for t in texts for w in set(t.lower().split())) for texts in (toxic, ordinary))
    toxic_part = len(toxic) / max(1, len(toxic) + len(ordinary))

    def evidence(word: str) -> float:
        n, other = in_toxic[word], in_ordinary[word]
        rest = other * math.log(other / (n + other) / (1 - toxic_part)) if other else 0.0
        return n * math.log(n / (n + other) / toxic_part) + rest

    words = [w for w, n in in_toxic.items() if n * len(ordinary) >= in_ordinary[w] * len(toxic)]
    return " ".join(["", *sorted(words, key=lambda w: (evidence(w), w)), ""]).encode("utf-8", "replace")


@dataclass
class ToxicityModel:
    """Dictionaries and the weights that turn window savings into a score from 0 to 1.

    ``toxic`` are the words of toxic texts, the most telling last. Each toxic dictionary
    is the ordinary one and an end of them, so that they differ only in what toxic texts add.
    """

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def measure(self) -> Callable[[str], np.ndarray]:
        """A function giving a text's features: per toxic dictionary, how many windows save so many bytes, and their share."""
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        compressors = []
        for content in (self.ordinary, *(self.ordinary + self.toxic[-(n or len(self.toxic)) :] for n in TOXIC_BYTES)):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, **plain).compress)
        least = np.array(SAVINGS)[:, None, None]

        def features(text: str) -> np.ndarray:
            parts = windows(text)
            lengths = np.array([[len(compress(w)) for w in parts] for compress in compressors])
            counts = (lengths[0] - lengths[1:] >= least).sum(axis=2, dtype=float).ravel()
            return np.concatenate([[1.0], np.log1p(counts), np.sqrt(counts / len(parts))])

        return features

    def scorer(self) -> Callable[[str], float]:
        features = self.measure()
        return lambda text: float(1 / (1 + math.exp(-max(-30.0, min(30.0, features(text) @ self.weights)))))


def calibrate(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, with a squared penalty on all but the constant."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (features.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - ridge @ weights
        curve = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + ridge
        weights += np.linalg.solve(curve, slope)
    return weights


def fit(labelled: Iterable[tuple[str, int]]) -> ToxicityModel:
    """Train on (text, toxic) rows: dictionaries on one half of the distinct texts, weights on the other.

    With one class missing every text gets the share of the class that is there.
    """
    rows = sorted(dict(labelled).items())
    learn, check = rows[::2], rows[1::2] or rows
    toxic, ordinary = ([t for t, y in learn if y == c] for c in (1, 0))
    model = ToxicityModel(
        train_dictionary([t.lower().encode() for t in ordinary] or [b" "], ORDINARY_BYTES) or b" ",
        telling_words(toxic, ordinary) if toxic else b"",
        np.zeros(1 + 2 * len(SAVINGS) * len(TOXIC_BYTES)),
    )
    if check:
        features = model.measure()
        model.weights = calibrate(np.array([features(t) for t, _ in check]), np.array([float(y) for _, y in check]))
    return model


def training_rows(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts and labels to learn from: rows whose crc32(doc_id as text) mod 5 is not 0, by hash order up to ``per_class``."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most 2 * per_class rows of two numbers
    return docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "toxic")


def is_held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _scored(texts: DataFrame, docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """The first column of ``texts`` with score and predicted for the text in its second, by a model learned from ``docs``."""
    model = fit((r["text"], int(r["toxic"])) for r in training_rows(docs, labels, per_class).toLocalIterator())

    def make() -> Callable[[str], tuple]:
        score = model.scorer()

        def row(text: str) -> tuple:
            s = score(text)
            return s, int(s >= 0.5)

        return row

    return map_texts(texts, "score double,predicted int", make)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on) for every row of ``docs``.

    The model is fitted on at most ``per_class`` labelled texts of each class, which
    pass through the driver; every whole text is then scored on its own. ``labels``
    has doc_id and toxic (1, 0 or null). Null texts are scored as empty ones; held-out
    rows are never learned from; repeated rows are scored each.
    """
    scored = _scored(docs.select("doc_id", "text"), docs, labels, per_class)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns.

    Every row is judged by its own text, also where ids are null or repeated.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return _scored(rows, docs, labels, per_class).where("predicted = 0").select("doc.*")
