"""Toxicity from two language models, one of toxic and one of ordinary texts.

Both models are bigram models over the same words.  As Kneser and Ney proposed, an
expression does not count as often as it occurs but once for each new surrounding, and a
discount estimated from the counts is taken off.  A text adds at most one, so neither a
passage that is copied many times nor a name that one text repeats weighs much.

Both models back off to what the classes share: ``word_prior`` and ``pair_prior`` counts at
the shared rate are added to each class.  An expression that is rare in both is therefore
about as likely in both, and the difference grows with every further text.

A text is compared in stretches of ``stretch`` words: the difference of the two models'
log-likelihoods, divided by the stretch's length.  Its most toxic stretch decides, so an
insult weighs the same in a short text and in a long one.  A logistic curve turns that
into a probability, fitted on labelled texts that the models have not counted.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import fold, read_documents, text_bytes
from quarry.llm.samples import labelled_sample
from quarry.sources.tables import read_table

# Words are runs of letters and digits; A-Z is lower-cased, other ASCII separates.
LETTERS = bytes(c if chr(c).isalnum() else 32
                for c in bytes(range(128)).lower()) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _texts_with_news(units: np.ndarray, before: np.ndarray, after: np.ndarray,
                     text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every unit, and how many texts have it between two words where no earlier text has it."""
    places = sum(x.astype(np.uint64) * m for x, m in zip((units, before, after), MIX))
    first = np.unique(places, return_index=True)[1]
    many = int(text.max(initial=0)) + 1
    return np.unique(np.unique(units[first] * many + text[first]) // many, return_counts=True)


def _discount(counts: np.ndarray) -> float:
    """Kneser and Ney's estimate from how many counts are 1 and how many are 2."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once else 0.0


def _gain(counts: np.ndarray, toxic_share: np.ndarray | float, prior: float) -> np.ndarray:
    """Log-ratio of the toxic to the ordinary rate, from the counts of both (2 rows)."""
    left = np.maximum(counts - [[_discount(row)] for row in counts], 0)
    shared = left.sum(0)
    return (np.log((left[0] + prior) / (shared * toxic_share + prior))
            - np.log((left[1] + prior) / (shared * (1 - toxic_share) + prior)))


class ClassModels:
    """Per word and per word pair, how much likelier the toxic model finds it."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], word_prior: float = 2.0,
                 pair_prior: float = 4.0, stretch: int = 3) -> None:
        self.stretch = stretch
        self.ids: dict[bytes, int] = {}  # 0 is any other word
        classes = [[np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(t)] + [0],
                             np.int64) for t in texts] for texts in (toxic, ordinary)]
        size = len(self.ids) + 1
        words, pairs = np.zeros((2, size)), []
        for row, texts in zip(words, classes):
            flat = np.concatenate([[0], *texts, [0]]).astype(np.int64)
            text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            word = flat[1:-1]
            inside = word > 0
            found, n = _texts_with_news(word[inside], flat[:-2][inside], flat[2:][inside], text[inside])
            row[found] = n
            inside = (word[:-1] > 0) & (word[1:] > 0)
            pairs.append(_texts_with_news((word[:-1] * size + word[1:])[inside], flat[:-3][inside],
                                          flat[3:][inside], text[:-1][inside]))
        self.word = _gain(words, words[0].sum() / max(1, words.sum()), word_prior)
        keys = np.unique(np.concatenate([found for found, _ in pairs]))
        counts = np.zeros((2, len(keys)))
        for row, (found, n) in zip(counts, pairs):
            row[np.searchsorted(keys, found)] = n
        # A pair only adds what its second word does not say already.
        second = self.word[keys % size]
        share = counts[0].sum() / max(1, counts.sum())
        likely = share * np.exp(second)
        self.pair_keys = np.append(keys, 1 << 62)
        self.pair = np.append(second + _gain(counts, likely / (likely + 1 - share), pair_prior), 0.0)
        self.slope, self.offset = 1.0, 0.0

    def difference(self, words: list[bytes]) -> float:
        """Log-likelihood difference per word of the most toxic stretch."""
        if not words:
            return 0.0
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))
        gain = self.word[ids]
        keys = ids[:-1] * len(self.word) + ids[1:]
        at = np.searchsorted(self.pair_keys, keys)
        gain[1:] = np.where(self.pair_keys[at] == keys, self.pair[at], gain[1:])
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        width = min(self.stretch, len(words))
        return float((sums[width:] - sums[:-width]).max() / self.stretch)

    def calibrate(self, differences: np.ndarray, labels: np.ndarray, toxic_share: float) -> None:
        """Fit the logistic curve by Newton steps, at the share of toxic texts at large."""
        x = np.stack([differences, np.ones(len(differences))], 1)
        weight = np.where(labels == 1, toxic_share / max(labels.mean(), 1e-9),
                          (1 - toxic_share) / max(1 - labels.mean(), 1e-9))
        theta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (weight * (p - labels)) + 1e-3 * theta
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            theta = theta - np.clip(np.linalg.solve(bend, slope), -5, 5)
        self.slope, self.offset = theta

    def probability(self, difference: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * difference + self.offset, -30, 30))))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", toxic: str = "toxic", per_class: int = 4000) -> ClassModels:
    """Fit the models to at most ``per_class`` texts labelled 1 and as many labelled 0.

    The sample is drawn from the labels, so only its ids are sent to the documents.  Three
    of four sampled texts are counted, the fourth calibrates.
    """
    rows = labels.where(F.col(toxic).isin(0, 1)).select(
        F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    ids = docs.sparkSession.createDataFrame(
        labelled_sample(rows, "toxic", F.col("doc_id"), per_class))
    sample = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text).alias("text")).join(
        F.broadcast(ids.distinct()), "doc_id").select("doc_id", "toxic", "text").toArrow().sort_by(
        [("toxic", "ascending"), ("doc_id", "ascending")])
    labels = np.array(sample["toxic"].to_pylist(), np.int64)
    texts = sample["text"].to_pylist()
    order = np.arange(len(texts))
    counted = [t for k, t in enumerate(texts) if k % 4]
    kinds = labels[order % 4 > 0]
    models = ClassModels([t for t, y in zip(counted, kinds) if y == 1],
                         [t for t, y in zip(counted, kinds) if y == 0])
    rest = order % 4 == 0
    if len(set(labels[rest].tolist())) > 1:
        models.calibrate(np.array([models.difference(words_of(t)) for t, r in zip(texts, rest) if r]),
                         labels[rest], share)
    return models


def toxicity(spark: SparkSession, models: ClassModels, text: str = "text") -> Column:
    """Column with the probability that whole ``text`` is toxic.

    Null and empty texts, and texts of unknown words, get the probability of a text that
    both models find equally likely.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        m = shared.value
        return pd.Series([m.probability(m.difference(words_of(t))) for t in texts], dtype=float)

    return score(text_bytes(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.

    The models learn from labelled documents whose fold (crc32 of the id modulo 4) is not
    2; those with fold 2 measure their quality.  ``predicted`` is 1 from 0.3 on: a missed
    toxic text costs more than a second look at a clean one.
    """
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    models = train_toxicity(docs, labels)
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       toxicity(spark, models).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
