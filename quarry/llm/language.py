"""Language of a text from a convolutional network over its bytes.

The network reads fixed windows of bytes: filters of several widths slide over them, each
filter keeps its largest response, and a softmax layer turns the responses into language
probabilities.  It is trained in numpy on a bounded sample of labelled texts and applied
to every window of every text; a text's probabilities are the mean over its windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.documents import fold, read_documents
from quarry.llm.samples import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 10
UNDETERMINED = "und"
WINDOWS_AT_ONCE = 64


def cut_windows(text: bytes, window: int = WINDOW) -> np.ndarray:
    """The bytes of ``text`` in rows of ``window``; the last row is padded with blanks."""
    rows = max(1, -(-len(text) // window))
    return np.frombuffer(text.ljust(rows * window), np.uint8).reshape(rows, window)


class ByteNetwork:
    """Filters as tables: the response to a byte at a place of the filter is one lookup."""

    def __init__(self, classes: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 128,
            rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the cross-entropy; a pooled response passes its gradient to one place."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.output, self.bias]
        first = [np.zeros_like(w) for w in weights]
        second = [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            x, y = windows[pick], labels[pick]
            best, pooled = [], []
            for table in self.filters:
                n = x.shape[1] - len(table) + 1
                response = sum(table[j][x[:, j:j + n]] for j in range(len(table)))
                best.append(response.argmax(1))
                pooled.append(response.max(1))
            hidden = np.maximum(np.concatenate(pooled, 1), 0)
            error = _softmax(hidden @ self.output + self.bias)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.output.T) * (hidden > 0)
            slopes = []
            for k, table in enumerate(self.filters):
                slope = np.zeros_like(table)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(table)):
                    byte = x[np.arange(batch)[:, None], best[k] + j]
                    np.add.at(slope[j], (byte, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(0)]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def compile(self) -> None:
        """Tables for pairs of bytes, which halve the lookups of a trained network."""
        self.pairs = [[(t[j][:, None] + t[j + 1][None]).reshape(65536, FILTERS)
                       for j in range(0, len(t) - 1, 2)] for t in self.filters]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            x = windows[at:at + WINDOWS_AT_ONCE]
            two = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            pooled = []
            for table, pairs in zip(self.filters, self.pairs):
                n = x.shape[1] - len(table) + 1
                response = pairs[0].take(two[:, :n], axis=0)
                for k, pair in enumerate(pairs[1:], 1):
                    response += pair.take(two[:, 2 * k:2 * k + n], axis=0)
                if len(table) % 2:
                    response += table[-1].take(x[:, len(table) - 1:], axis=0)
                pooled.append(response.max(1))
            out.append(_softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.output + self.bias))
        return np.concatenate(out)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def train_language_network(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           lang: str = "lang", per_language: int = 1000,
                           slice_chars: int = 1500) -> ByteNetwork:
    """Fit the network to at most ``per_language`` texts of each language.

    Of a long text, one slice of ``slice_chars`` characters from a place chosen by hash is
    used for training.
    """
    place = F.pmod(F.xxhash64(doc_id, F.lit("slice")),
                   F.greatest(F.length(text) - slice_chars, F.lit(1))).cast("int") + 1
    sample = labelled_sample(
        labelled.where(F.col(text).rlike(r"\p{L}")).select(
            F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
            F.lower(F.substring(F.col(text), place, F.lit(slice_chars))).alias("text")),
        "lang", F.col("doc_id"), per_language)
    languages = sorted(set(sample["lang"].to_pylist()))
    network = ByteNetwork(languages)
    windows = [cut_windows(t.encode()) for t in sample["text"].to_pylist()]
    if len(languages) > 1:
        labels = np.repeat([languages.index(x) for x in sample["lang"].to_pylist()],
                           [len(w) for w in windows])
        network.fit(np.concatenate(windows), labels)
    network.compile()
    return network


def language(spark: SparkSession, network: ByteNetwork, text: str = "text") -> Column:
    """Column with the language of whole ``text``: a struct of ``lang`` and ``score``.

    ``score`` is the probability of ``lang``.  Texts without a letter, empty ones and
    nulls are ``und`` with score 1.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        net = shared.value
        rows = []
        for text in texts:
            if not text or not net.classes:
                rows.append((UNDETERMINED, 1.0))
                continue
            mean = net.probabilities(cut_windows(text)).mean(0)
            rows.append((net.classes[mean.argmax()], float(mean.max())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    # Only texts with a letter reach the network.
    return predict(F.when(F.col(text).rlike(r"\p{L}"), F.lower(text).cast("binary")))


def keep_known_languages(docs: DataFrame, network: ByteNetwork, text: str = "text",
                         languages: list[str] | None = None) -> DataFrame:
    """``docs`` without texts of undetermined language or, if given, outside ``languages``.

    When no language could be learned, as from a corpus without labels, only texts without
    a letter are dropped; no text then counts as one of the given ``languages``.
    """
    if languages is None and not network.classes:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = language(docs.sparkSession, network, text)["lang"]
    wanted = network.classes if languages is None else languages
    return docs.where(found.isin(wanted))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    The network learns from documents whose fold (crc32 of the id modulo 5) is not 0, so
    those with fold 0 measure its accuracy.
    """
    docs = read_documents(spark, data_dir)
    network = train_language_network(docs.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                        language(spark, network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score")
