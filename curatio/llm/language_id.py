"""Language identification by multinomial logistic regression on character n-grams.

Weights are learned online by follow-the-regularised-leader with elastic-net
penalties, which leaves most of them at zero, and the probabilities are then
calibrated by one temperature on texts that the weights haven't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.sampling import bounded_sample

UNKNOWN = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
PIECE = 1 << 19  # characters of a text handled at once
WORD_CHARACTER = re.compile(r"[^\W\d_]")
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# Letters stay, other ASCII characters become spaces, so that n-grams see the ends of words.
_ASCII = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character n-grams of the lower-cased text and a space at each end, and how many fall into each."""
    padded = f" {text.lower()} "
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(padded), PIECE):
        codes = np.frombuffer(padded[start : start + PIECE + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
        found = []
        for n in ORDERS:
            size = max(0, min(PIECE, len(codes) - n + 1))  # n-grams that begin in this piece
            mixed = np.full(size, n, np.uint32)
            for i in range(n):
                mixed = (mixed ^ codes[i : i + size]) * MULTIPLIERS[i]
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed & np.uint32(BUCKETS - 1))
        total += np.bincount(np.concatenate(found), minlength=BUCKETS)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as ½ and Ⅷ count as word characters, but aren't letters."""
    return any(found.group().isalpha() for found in WORD_CHARACTER.finditer(text))


@dataclass
class LanguageModel:
    """``weights`` holds each bucket's weights by language, times its inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        buckets, counts = ngram_counts(text)
        return counts @ self.weights[buckets] / counts.sum() + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(
    labelled: list[tuple[str, str]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 2, seed: int = 1
) -> LanguageModel:
    """Learn from (text, language) pairs; a tenth of them sets the temperature alone."""
    texts = [(t, y) for t, y in dict(labelled).items() if has_letter(t)]
    languages = sorted({y for _, y in texts})
    if not texts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    order = np.random.default_rng(seed).permutation(len(texts))
    held = set(order[: len(texts) // 10].tolist())
    rows = []
    frequency = np.zeros(BUCKETS)
    for i, (text, language) in enumerate(texts):
        if i not in held:
            buckets, counts = ngram_counts(text)
            frequency[buckets] += 1
            rows.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32), languages.index(language)))
    idf = np.log((1 + len(rows)) / (1 + frequency)) + 1
    scale = 30.0  # brings the shares of n-grams near 1
    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def solved(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng([seed, epoch]).permutation(len(rows)):
            buckets, share, label = rows[i]
            at = np.append(buckets, BUCKETS)  # the last row is the bias
            x = np.append(share * idf[buckets] * scale, 1.0)
            w = solved(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    weights = solved(slice(None))
    model = LanguageModel(languages, (weights[:-1] * idf[:, None] * scale).astype(np.float32), weights[-1])
    if held:
        logits = np.array([model.logits(texts[i][0]) for i in held])
        labels = np.array([languages.index(texts[i][1]) for i in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of ``docs`` with a text and a ``lang``."""
    return fit_language_model(bounded_sample(docs.select("doc_id", "text", F.col("lang").alias("label"))))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``lang_score``, from the whole text.

    Null texts and texts without a letter get ``und`` and 0. Every row is kept;
    columns of these two names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    return kept.select(F.struct(*kept.columns).alias("row"), identify("text").alias("found")).select("row.*", "found.*")
