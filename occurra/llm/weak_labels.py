"""A quality classifier on words and word beginnings, trained on a bounded sample of labelled texts.

Heuristic labellers vote on every text. Expectation-maximisation over the counts of all vote patterns estimates how often each
labeller fires on good and on bad texts; texts with a known label anchor it. The estimated labels of the other texts train a
linear scorer, and the known ones then correct it. Votes are features of it like words are, and the scorer alone decides, so it also
rejects texts on which no labeller fires, such as insults in a language that they don't know. A null text counts as an empty one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .corpus import WORD, read_table, stored
from .quality_rules import repeated_words

#: Insults that mark a text as toxic.
INSULTS = re.compile(r"\b(?:idiot|moron|stupid|trash|scum|loser|worthless|pathetic|disgusting|clown|dumb|imbecile)s?\b", re.I)
BINS, SAMPLE, PASSES = 1 << 18, 8000, 10
#: A word counts as itself and by its beginnings of these lengths, which inflected and compound forms share.
BEGINNINGS = range(3, 8)
#: Features in fewer training texts than this tell nothing.
LEAST_TEXTS = 5
#: Where the estimation starts: how often a labeller fires on bad and on good texts, and the share of bad texts.
BAD_RATE, GOOD_RATE, BAD_SHARE = 0.3, 0.0001, 0.1
#: The starting rates weigh as much as so many texts.
START_WEIGHT = 20
#: The labellers are written to be precise: none is taken to fire on more good texts than this, or than on known good ones.
MOST_GOOD = 0.0005


@lru_cache(maxsize=300_000)
def word_bins(word: str) -> tuple[int, ...]:
    word = word.lower()
    return tuple({zlib.crc32(part.encode()) % BINS for part in (word, *(word[:n] for n in BEGINNINGS))})


def votes(text: str, words: list[str]) -> int:
    """One bit for each labeller that finds the text bad."""
    n, chars, seen = len(words), sum(map(len, words)), Counter(text)
    letters, capitals = (sum(k for c, k in seen.items() if kind(c)) for kind in (str.isalpha, str.isupper))
    fired = (n < 5, 10 * sum(seen[c] for c in "#*$%&|<>") > chars, 2 * capitals > letters,
             2 * repeated_words(words) > n, 10 * letters < 7 * chars, INSULTS.search(text) is not None)
    return sum(bool(f) << k for k, f in enumerate(fired))


LABELLERS = 6


def text_features(text: str) -> tuple[int, np.ndarray]:
    """The pattern of votes, and the numbers of all features that the text has; the last one is in every text."""
    words = WORD.findall(text)
    pattern = votes(text, words)
    bins = set().union(*map(word_bins, set(words)))
    return pattern, np.array([*bins, *(BINS + k for k in range(LABELLERS) if pattern >> k & 1), BINS + LABELLERS], np.int32)


def fit_labellers(counts: dict[tuple[int, float | None], int]) -> np.ndarray:
    """Log odds of a bad text for every pattern of votes.

    `counts` has the number of documents with each pattern and known label: 1 is bad, 0 good, None unknown.
    """
    fired = (np.arange(1 << LABELLERS)[:, None] >> np.arange(LABELLERS)) & 1
    n, known_good, known_bad = (np.array([counts.get((k, label), 0) for k in range(1 << LABELLERS)], float) for label in (None, 0.0, 1.0))
    most = np.maximum(MOST_GOOD, fired.T @ known_good / max(known_good.sum(), 1))
    bad, good, share = np.full(LABELLERS, BAD_RATE), np.full(LABELLERS, GOOD_RATE), BAD_SHARE
    for _ in range(50):
        odds = np.log(share / (1 - share)) + (fired * np.log(bad / good) + (1 - fired) * np.log((1 - bad) / (1 - good))).sum(axis=1)
        p = 1 / (1 + np.exp(-odds))
        in_bad, in_good = n * p + known_bad, n * (1 - p) + known_good
        bad = (fired.T @ in_bad + START_WEIGHT * BAD_RATE) / (in_bad.sum() + START_WEIGHT)
        good = (fired.T @ in_good + START_WEIGHT * GOOD_RATE) / (in_good.sum() + START_WEIGHT)
        good = np.minimum(good, most)
        share = (in_bad.sum() + START_WEIGHT * BAD_SHARE) / (in_bad.sum() + in_good.sum() + START_WEIGHT)
    return odds


def fit_scorer(estimated: list[tuple[np.ndarray, float]], known: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Weights of a logistic model on the features, by adaptive gradient steps on texts with estimated, then on those with known labels.

    A feature is scaled by the square of how many standard deviations its count in bad texts lies off the expected one, so
    that a few telling features outweigh the many that occur by chance.
    """
    every, bad = np.zeros(BINS + LABELLERS + 1), np.zeros(BINS + LABELLERS + 1)
    for at, label in known or estimated:
        every[at] += 1
        bad[at] += label
    expected = every * (bad[-1] / max(every[-1], 1))
    off = np.where(every >= LEAST_TEXTS, (bad - expected) / np.sqrt(expected + 1), 0)
    scale = off * np.abs(off)
    scale[-1] = 9
    weights = np.zeros(len(scale))
    for rows in (estimated, known):
        squares = np.full(len(scale), 1e-6)
        for at, label in rows * PASSES:
            x = scale[at]
            step = (1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30))) - label) * x
            squares[at] += step ** 2
            weights[at] -= 0.1 * step / np.sqrt(squares[at])
    return (weights * scale).astype(np.float32)


def classify(docs: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE) -> DataFrame:
    """doc_id, the probability that the text is bad, and kept.

    `labels` has doc_id, quality and toxic; a text of quality 0 or a toxic one is bad. `sample` bounds the texts with and
    those without a known label that train the scorer.
    """
    texts = docs.select("doc_id", "text")

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "pattern": [votes(t, WORD.findall(t)) for t in batch["text"].fillna("")]})

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, p, at.tobytes()) for label, (p, at) in zip(batch["label"], map(text_features, batch["text"].fillna("")))]
            yield pd.DataFrame(rows, columns=["label", "pattern", "features"])

    def described(chosen: DataFrame) -> list[tuple[Row, np.ndarray]]:
        chosen = chosen.select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        found = texts.join(F.broadcast(chosen), "doc_id").mapInPandas(describe, "label double, pattern int, features binary").collect()
        return [(r, np.frombuffer(r["features"], np.int32)) for r in found]

    voted = stored(texts.mapInPandas(vote, "doc_id long, pattern int"), "votes")
    if labels is None:
        voted = voted.withColumn("label", F.lit(None).cast("double"))
    else:
        bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1.0).when(F.col("quality").isNotNull(), 0.0)
        voted = voted.join(labels.groupBy("doc_id").agg(F.max(bad).alias("label")), "doc_id", "left")
    counts = {(r["pattern"], r["label"]): r["count"] for r in voted.groupBy("pattern", "label").count().collect()}
    odds = fit_labellers(counts)
    chances = 1 / (1 + np.exp(-odds))
    known = []
    if {0.0, 1.0} <= {label for _, label in counts}:
        known = [(at, r["label"]) for r, at in described(voted.where("label is not null"))]
    else:  # nothing corrects the scorer later, so it learns the likelier label
        chances = np.round(chances)
    estimated = [(at, float(chances[r["pattern"]])) for r, at in described(voted.where("label is null"))]
    weights = fit_scorer(estimated, known)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.array([weights[text_features(t)[1]].sum() for t in batch["text"].fillna("")], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bad": 1 / (1 + np.exp(-np.clip(out, -30, 30)))})

    return texts.mapInPandas(score, "doc_id long, bad double").withColumn("kept", F.col("bad") < 0.5)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
