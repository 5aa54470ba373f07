"""Text operators against brute force on small made-up tables with odd rows."""

import json
import os
import re

import pytest
from tokenizers import Tokenizer
from pyspark.sql import functions as F

from skyledger.llm import repeats
from skyledger.llm.chat import END, START, format_conversations, read_back
from skyledger.llm.decontaminate import match_passages, remove_passages
from skyledger.llm.language import fold, identify, train
from skyledger.llm.maxent import score_texts
from skyledger.llm.minhash import BAND_ROWS, BANDS, fewest_matches, keep_one_of_each, near_duplicates
from skyledger.llm.packing import encoder, pack_documents
from skyledger.llm.surrogates import pseudonymise

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:200])


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, a repeated row, a shared passage, empty and null ones, and a long one."""
    rows = [
        (1, BASE), (2, BASE.upper()), (3, BASE.replace("w100 ", "other ")), (3, BASE.replace("w100 ", "other ")),
        (4, "start " + " ".join(WORDS[50:90]) + " end"), (5, ""), (6, None), (None, BASE), (7, " \n"),
        (8, " ".join(WORDS[200:]) * 60), (9, "two words"), (10, "Two  words"),
    ]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n_words int")


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, None: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]


def test_pruning_keeps_pairs_at_the_threshold():
    assert fewest_matches(16, 0.8) < 16 * 0.8 < fewest_matches(16, 0.8, 0.6)


def test_bands_miss_few_pairs_at_the_threshold():
    assert (1 - 0.8**BAND_ROWS) ** BANDS < 3.2e-6


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[60:75])), (2, "Two words"), (3, None), (None, ""), (10, " ".join(WORDS[64:80]))], "item_id long, text string")
    found = {r["doc_id"]: r for r in match_passages(docs, items).collect()}
    assert [(s["first"], s["end"]) for s in found[1]["matched_spans"]] == [(60, 80)]
    assert found[1]["matched_items"] == ["1", "10"] and found[9]["matched_items"] == ["2"]
    assert found[6]["n_words"] == 0 and not found[8]["matched_spans"]
    cleaned = {r["doc_id"]: r["text"] for r in remove_passages(docs, items).collect()}
    assert "w59 … w80" in cleaned[1] and cleaned[8] == found[8]["text"] and 9 not in cleaned
    assert all(not r["matched_spans"] for r in match_passages(remove_passages(docs, items), items).collect())


def test_repeats_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    rows = [(r["doc_id"] or 1 << 62, (r["text"] or "").encode()) for r in docs.collect()]
    first = {}
    for i, data in sorted(rows):
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    expected = []
    for i, data in rows:
        gone = {q for p in range(len(data) - 49) if first[data[p : p + 50]] < i for q in range(p, p + 50)}
        expected.append((i, len(data), len(gone), bytes(c for q, c in enumerate(data) if q not in gone)))
    found = [(r["doc_id"] or 1 << 62, r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_packing_holds_every_token_once(docs):
    pieces = pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], p["length"]))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(n for _, n in by_doc[(8, max(t for i, t in by_doc if i == 8))]) == max(t for i, t in by_doc if i == 8)
    assert by_doc[(6, 1)] == [(0, 1)]


def test_ids_equal_those_of_the_tokenizer_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encode = encoder(json.load(f))
    exact = Tokenizer.from_file(path)
    assert encode("a <|endoftext|> b") == [64, 220, 50256, 275]
    for text in ["", "plain  text\n", "<|endoftext|>", "<|endoftext|><|endoftext|>\n x", "é <|endoftext|", "x<|endoftext|>  "]:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids


def test_chat_round_trip(spark):
    # Made-up turns, some of which hold the template's own marks.
    texts = ["hi", f"a {END}\n{START}assistant\nb", f"<\\|im_end|> {START}", "", None, "tail <"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, "a\nb%0A<", "x"), (2, None, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    read = {r["conv_id"]: r for r in read_back(format_conversations(turns)).collect()}
    assert [t["text"] for t in read[1]["turns"]] == [t or "" for t in texts]
    assert read[1]["loss_text"] == "".join(t or "" for t in texts[1::2]) and read[1]["escaped"]
    assert [(t["role"], t["text"]) for t in read[2]["turns"]] == [("", "y"), ("a\nb%0A<", "x")]


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data.
    rows = [(i, f"Mail u{i % 40}@mail.example.com or 10.0.{i % 40}.7 now") for i in range(80)] + [(80, None), (81, ""), (82, "Nothing here.")]
    rows += [(83, "Mrs. Anna Berg met Mr. Berg"), (84, "password=abcdefghij")]
    out = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    assert len({out[i]["text"] for i in range(80)}) == 40 and out[0]["text"] == out[40]["text"]
    assert not any(f"u{i % 40}@mail.example.com" in out[i]["text"] for i in range(80))
    assert (out[80]["text"], out[81]["text"], out[82]["text"]) == (None, "", "Nothing here.")
    assert re.fullmatch(r"Mrs\. \w+a (\w+) met Mr\. \1", out[83]["text"]) and "abcdefghij" not in out[84]["text"]


def test_language_model_and_language(spark):
    # Made-up sentences of two vocabularies.
    import random

    rng = random.Random(1)
    vocabulary = {"aa": ["der", "und", "nicht", "schein"], "bb": ["the", "of", "thing", "with"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=30)), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (998, None, None), (999, "123", "aa")], "doc_id long, text string, lang string")
    held = fold(F.col("doc_id")) == 0
    found = {r["doc_id"]: r["lang_pred"] for r in identify(table.where(held | (F.col("doc_id") > 900)), train(table.where(~held))).collect()}
    assert found.pop(998) == found.pop(999) == "und"
    assert all(lang == ("aa", "bb")[i % 2] for i, lang in found.items())
    scores = score_texts(table.where(held), table.where(~held)).agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]
    empty = table.limit(0)
    assert identify(empty, train(empty)).count() == score_texts(empty, empty).count() == 0


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert near_duplicates(empty).count() == repeats.remove_repeats(empty).count() == pack_documents(empty).count() == 0
