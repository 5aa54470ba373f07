"""The sample of texts that language weights are fitted on."""

from skyledger.llm import language


def test_copies_count_once_in_the_training_sample(spark, monkeypatch):
    # Made-up texts, one of them with very many copies.
    rows = [("same words again", "aa")] * 2000 + [(f"text {'abcdefghij'[i % 10]} {'klmno'[i // 10]}", "aa") for i in range(50)]
    used = []
    fit = language.follow_the_leader
    monkeypatch.setattr(language, "follow_the_leader", lambda rows, n: used.append(len(rows)) or fit(rows, n))
    language.train(spark.createDataFrame(rows, "text string, lang string"), documents=100)
    assert used == [51 - 51 // 5]
