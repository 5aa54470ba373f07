"""Stages of the corpus pipeline on small made-up tables."""

import pytest

from corpus_pipeline import STAGES, keep_identified


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_stay_without_a_language_to_learn_from(spark, lang):
    # The only label is that of id 6.
    rows = [(1, "plain words", None), (2, "слова", None), (3, "12 34", None), (4, None, None), (5, "", None), (6, "more words", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6]


def test_stages_keep_all_columns_and_take_empty_tables(spark, scratch):
    """The texts, the address and the benchmark item are made up; every extra column has a name that some stage adds."""
    extra = ["score", "lang_pred", "n_words", "n_entities", "node", "digest"]
    passage = " ".join(f"item{i}" for i in range(12))
    plain = " ".join(f"word{i}" for i in range(40))
    texts = [plain, plain.upper(), f"{plain} more {passage} and so on for a while", "write to jo@mail.test today please", None, "", "жж " * 30_000]
    rows = [(i, t, "en", *range(len(extra))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'{c} int' for c in extra)}")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    empty = docs.limit(0)
    for _, stage in STAGES[:-1]:
        docs, empty = stage(spark, docs, scratch), stage(spark, empty, scratch)
        assert docs.columns == empty.columns == ["doc_id", "text", "lang", *extra]
    found = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(found) == [0, 2, 3, 6] and all(tuple(r)[3:] == tuple(range(len(extra))) for r in found.values())
    assert "item3" not in found[2]["text"] and "jo@mail" not in found[3]["text"] and found[0]["text"] == plain
    assert empty.count() == 0 and STAGES[-1][1](spark, empty, scratch).count() == 0
