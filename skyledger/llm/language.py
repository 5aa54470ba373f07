"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The weights are
trained with follow-the-regularised-leader steps under L1 and L2 penalties, and
a temperature fitted on documents outside the training makes the scores
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.columns import extend, with_fields, without

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
#: Labelled documents that the weights are fitted on, and characters of each that are hashed at once.
TRAINING_DOCUMENTS = 6000
BLOCK = 1 << 20


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), BLOCK):
        block = codes[at : at + BLOCK + max(ORDERS) - 1]
        for n in ORDERS:
            value = np.full(max(0, min(len(block) - n + 1, BLOCK)), n, np.uint32)
            for k in range(n):
                value = (value ^ block[k : k + len(value)]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
            counts += np.bincount(value % np.uint32(FEATURES), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found]


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's TF-IDF vector with unit length: features and values."""
    found, counts = gram_counts(text)
    values = np.log1p(counts) * idf[found]
    return found, values / max(np.linalg.norm(values), 1e-12)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        found, values = vector(text, self.idf)
        p = softmax(values @ self.weights[found] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def follow_the_leader(rows, n_classes: int, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights by FTRL-proximal steps over (features, values, class) rows; the L1 penalty leaves weak features at zero."""
    z, n = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def weights(i):
        active = np.abs(z[i]) > l1
        return np.where(active, -(z[i] - np.sign(z[i]) * l1) / ((1 + np.sqrt(n[i])) / rate + l2), 0)

    for _ in range(epochs):
        for found, values, label in rows:
            w = weights(found)
            error = softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            sigma = (np.sqrt(n[found] + g * g) - np.sqrt(n[found])) / rate
            z[found] += g - sigma * w
            n[found] += g * g
    return weights(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    choices = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_counts(batches):
    counts = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts[gram_counts(text.as_py())[0]] += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["feature", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model to rows with a text and a language.

    Document frequencies count every row. The weights are fitted on a sample of
    about ``documents`` distinct texts, chosen by a hash and evenly over
    languages; a fifth of it is left for the temperature. Rows without a
    language or a letter are ignored; without any row the model answers
    ``und``.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: (r["n"], r["n_distinct"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct("hash").alias("n_distinct")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    frequency = np.zeros(FEATURES)
    for r in rows.select("text").mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        frequency[r["feature"]] = r["n"]
    idf = np.log((1 + sum(n for n, _ in sizes.values())) / (1 + frequency)) + 0.1
    share = documents / len(languages)
    wanted = F.create_map(*[x for k, (_, n) in sizes.items() for x in (F.lit(k), F.lit(min(1.0, share / n)))])
    place = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)

    def vectors(batches):
        for batch in batches:
            found = [(label, *vector(t, idf)) for t, label in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()) if has_letter(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in found], pa.string()), pa.array([r[1].tobytes() for r in found], pa.binary()), pa.array([r[2].astype("<f4").tobytes() for r in found], pa.binary())], names=["lang", "features", "values"])

    chosen = rows.where(place < wanted[F.col("lang")]).dropDuplicates(["hash", "lang"])
    # Sorted, as rows come out of a shuffle in any order and the weights depend on it.
    sample = sorted(chosen.mapInArrow(vectors, "lang string, features binary, values binary").collect())
    sample = [(np.frombuffer(r["features"], "<i4"), np.frombuffer(r["values"], "<f4").astype(float), languages.index(r["lang"])) for r in sample]
    np.random.default_rng(7).shuffle(order := list(range(len(sample))))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    weights = follow_the_leader([sample[i] for i in used], len(languages))
    temperature = _fit_temperature(np.array([sample[i][1] @ weights[sample[i][0]] for i in held]), np.array([sample[i][2] for i in held])) if held else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Documents with ``lang_pred`` and ``score`` (the probability of that language).

    Texts that are null or have no letter are ``und`` with score 0. Columns of
    the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(text)]
            yield extend(batch, {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())})

    docs = without(docs, ["lang_pred", "score"])
    return docs.mapInArrow(run, with_fields(docs.schema, ("lang_pred", T.StringType()), ("score", T.DoubleType())))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A stable fold from 0 to ``folds`` - 1 by a checksum of the id's text; rows without an id are in none."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(folds))
