"""Language-model scores against plain counts, on made-up texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import maxent
from skyledger.llm.jobs import language_model_scores

TEXTS = [None, "", " \t\n", "One", "the cat sat. The CAT sat", "ÄÖ äö x", "her mother", "rare " * 3000] + [
    f"the {w} of {w}ing, and {w}" for w in ("red", "blue", "green", "odd") for _ in range(5)
]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def test_scores_follow_word_counts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(TEXTS))}
    counts = Counter(w for i, text in enumerate(TEXTS) if not held[i] for w in words(text))
    total, distinct = sum(counts.values()), len(counts)
    found = {r["doc_id"]: r for r in language_model_scores(spark, str(tmp_path)).collect()}
    assert len(found) == len(TEXTS) and any(held.values())
    for i, text in enumerate(TEXTS):
        tokens, row = words(text), found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(tokens), total)
        assert row["n_known"] == sum(w in counts for w in tokens)
        assert row["base_score"] == pytest.approx(base) and math.isfinite(row["score"]) and row["score"] < 0


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    codes = maxent.WordCodes()
    text = codes.of_text("the cat sat on the mat and the dog sat on the cat")
    groups = rng.integers(maxent.FREQUENT, maxent.CLASSES, maxent.ENDINGS)
    model = maxent.ClassModel(np.unique(text), groups, np.zeros(maxent.CLASSES, np.float32))
    features, classes = model.features(text, np.array([0]))
    before = model.log_probability(features, classes).sum()
    for _ in range(20):
        model.step(features, classes, 0.3)
    assert model.log_probability(features, classes).sum() > before
    for k in range(len(text)):
        each = model.log_probability(np.repeat(features[k : k + 1], maxent.CLASSES, axis=0), np.arange(maxent.CLASSES))
        assert np.exp(each).sum() == pytest.approx(1, abs=1e-5)


def test_larger_corpora_give_more_words_their_own_weights():
    assert maxent.context_words(10**10) == 10 * maxent.context_words(10**8) > maxent.context_words(100)
