"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

The lexicon is learned from labelled texts. Its entries are beginnings of words
that toxic texts have and others lack, so that inflected forms match too. Texts
are folded first, since abuse is often written with digits for letters or in
letters of other scripts that look alike.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.sampling import SAMPLE_ROWS, bounded_sample

# Letters of other scripts, by the Latin letter that they look like.
HOMOGLYPHS = {
    "a": "аα", "b": "ьβ", "c": "сϲ", "d": "ԁ", "e": "еε", "h": "һ", "i": "іιӏ", "j": "јϳ", "k": "кκ", "m": "м",
    "n": "пո", "o": "оοօ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "тτ", "u": "υս", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
# Digits and signs that stand for a letter inside a word.
SUBSTITUTES = str.maketrans("0134578@$!|", "oieastbasil")
SIGNS = re.compile(r"[0134578@$!|]+")
ENTRY_LENGTHS = range(3, 13)
LEAST_TEXTS = 4
LEAST_WEIGHT = 2.5

_FOLD = {ord(x): " " for x in string.punctuation + string.whitespace + "«»“”„‘’…–—¿¡·"}
_FOLD |= {ord(x): latin for latin, alike in HOMOGLYPHS.items() for x in alike}
_FOLD |= {x: None for x in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # characters without width


def fold(text: str) -> str:
    """Lower-case words, each after one space or more, with look-alikes replaced by Latin letters."""
    text = text.lower()
    if not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    text = SIGNS.sub(_letters, text)
    return f" {text.translate(_FOLD)} "


def _letters(signs: re.Match[str]) -> str:
    """The letters that signs stand for if they begin, end or are within a word with letters."""
    text, (start, end) = signs.string, signs.span()
    before, after = text[max(start - 2, 0) : start], text[end : end + 2]
    starts_word = not before[-1:].isalpha() and after[:1].isalpha() and signs[0][0] not in "!|"
    inside_word = before[-1:].isalpha() and after[:1].isalpha()
    ends_word = len(before) == 2 and before.isalpha() and not after[:1].isalnum() and signs[0].isdigit()
    return signs[0].translate(SUBSTITUTES) if starts_word or inside_word or ends_word else signs[0]


@dataclass
class ToxicityModel:
    """``lexicon``: weights of word beginnings; ``exceptions``: phrases in which they are harmless."""

    lexicon: dict[str, float]
    exceptions: list[str]
    coefficients: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def matcher(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def features(self, automaton, text: str | None) -> tuple[float, float]:
        """The weight of all matches outside exception phrases: in total, and per hundred words."""
        folded = fold(text or "")
        total, weights, harmless = 0.0, {}, []
        if len(automaton):
            for end, (length, weight) in automaton.iter(folded):
                start = end - length + 1
                if weight is None:
                    harmless.append((start, end))
                else:
                    weights[start] = max(weight, weights.get(start, 0.0))  # one match for each word
        for start, weight in weights.items():
            if not any(a <= start < b for a, b in harmless):
                total += weight
        return math.log1p(total), math.log1p(100 * total / (1 + len(folded.split()))) if total else 0.0

    def score(self, total: float, density: float) -> float:
        """The probability that a text with these features is toxic."""
        bias, by_total, by_density = self.coefficients
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + by_total * total + by_density * density))))


def _beginnings(folded: str) -> set[str]:
    return {word[:n] for word in set(folded.split()) for n in ENTRY_LENGTHS if n <= len(word)}


def _texts_with(entries: Iterable[str], texts: list[str]) -> Counter[str]:
    """In how many of the folded texts a word begins with each entry."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry in entries:
        automaton.add_word(f" {entry}", entry)
    if not len(automaton):
        return Counter()
    automaton.make_automaton()
    return Counter(x for text in texts for x in {entry for _, entry in automaton.iter(text)})


def fit_toxicity(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """Learn the lexicon, its exceptions and the scale of scores from (text, 0 or 1) pairs.

    Entries are taken greedily by the evidence that they add: a toxic text counts
    half as much for each entry already found in it, so that what else copies of one
    text have in common soon counts for nothing. Without texts of both labels
    the lexicon is empty and every score is low.
    """
    texts = dict(labelled)  # equal texts count once
    folded = [fold(t) for t, label in texts.items() if label]
    toxic = [_beginnings(t) for t in folded]
    clean = [fold(t) for t, label in texts.items() if not label]
    support = Counter(x for entries in toxic for x in entries)
    support = {x: n for x, n in support.items() if n >= LEAST_TEXTS}
    against = _texts_with(support, clean)
    weight = {
        x: math.log((n + 0.5) / (len(toxic) + 1)) - math.log((against[x] + 0.5) / (len(clean) + 1))
        for x, n in support.items()
    }
    open_entries = {x for x, w in weight.items() if w >= LEAST_WEIGHT and support[x] >= 5 * against[x]}
    holders: dict[str, list[int]] = {x: [] for x in open_entries}
    for i, entries in enumerate(toxic):
        for x in entries & open_entries:
            holders[x].append(i)
    counts = np.ones(len(toxic))
    lexicon: dict[str, float] = {}
    gain = {x: weight[x] * len(rows) for x, rows in holders.items()}
    while gain:
        best = max(gain, key=lambda x: (gain[x], len(x), x))
        fresh = weight[best] * float(counts[holders[best]].sum())
        if fresh < gain[best] - 1e-9:
            gain[best] = fresh
            if fresh < LEAST_TEXTS * LEAST_WEIGHT:
                del gain[best]
            continue
        lexicon[best] = weight[best]
        counts[holders[best]] /= 2
        gain = {x: g for x, g in gain.items() if not x.startswith(best) and not best.startswith(x)}
    model = ToxicityModel(lexicon, _exceptions(lexicon, clean, folded))
    return _scaled(model, list(texts.items()))


def _exceptions(lexicon: dict[str, float], clean: list[str], toxic: list[str]) -> list[str]:
    """Words and word pairs with a lexicon entry that several clean texts have and no toxic one."""
    if not lexicon:
        return []
    entry = re.compile(r" (?=(" + "|".join(map(re.escape, lexicon)) + "))")

    def phrases(text: str) -> set[str]:
        if not entry.search(text):
            return set()
        words = text.split()
        hit = [i for i, w in enumerate(words) if entry.match(f" {w}")]
        return {" ".join(words[a:b]) for i in hit for a, b in ((i, i + 1), (max(i - 1, 0), i + 1), (i, i + 2))}

    found = Counter(x for t in clean for x in phrases(t))
    found = {x for x, n in found.items() if n >= LEAST_TEXTS}
    return sorted(found - {x for t in toxic for x in phrases(t)}) if found else []


def _scaled(model: ToxicityModel, texts: list[tuple[str, int]]) -> ToxicityModel:
    """``model`` with a logistic regression of the labels on its two features."""
    labels = np.array([float(bool(label)) for _, label in texts])
    if not 0 < labels.sum() < len(labels):
        return model
    automaton = model.matcher()
    x = np.array([(1.0, *model.features(automaton, t)) for t, _ in texts])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta += np.linalg.solve(slope, x.T @ (labels - p) - 0.1 * beta)
    model.coefficients = tuple(float(b) for b in beta)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that ``labels`` marks (``doc_id, toxic``)."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = known.where(F.shiftrightunsigned(F.xxhash64(F.lit(2), "doc_id"), 11) * 2.0**-53 < share)
    marked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # about SAMPLE_ROWS rows at most
    return fit_toxicity(bounded_sample(marked))


def toxicity_of(text: str, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that the whole text is toxic; null and empty texts are scored as texts without a match."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.matcher()
        for texts in batches:
            yield pd.Series([model.score(*model.features(automaton, t)) for t in texts], dtype="float64")

    return toxicity(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with :func:`toxicity_of` their ``text``. Every row is kept; a column named ``toxicity`` is replaced."""
    return docs.withColumn("toxicity", toxicity_of("text", model))
