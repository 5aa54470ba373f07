"""Groups of near copies, and passages that many documents share, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import repeats
from skyledger.llm.minhash import Verifier, near_duplicates
from skyledger.llm.repeats import LENGTH, SuffixIndexes, Suffixes, _answered, _offered, _sent, _table, TEXTS, remove_repeats


def edited(words, changes, draw):
    """A made-up near copy: so many words replaced, dropped or doubled."""
    words = list(words)
    for _ in range(changes):
        at = draw.randrange(len(words))
        words[at : at + 1] = draw.choice([[f"new{draw.randrange(10**6)}"], [], [words[at]] * 2, ["common"]])
    return " ".join(words)


def test_near_copies_of_one_text_are_grouped_as_by_all_pairs(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(base, draw.randint(0, 9), draw) for _ in range(150)]
    texts += [edited(texts[7].split(), draw.randint(1, 3), draw) for _ in range(30)]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    smallest = list(range(len(texts)))

    def root(i):
        return i if smallest[i] == i else root(smallest[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                smallest[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, shingle_words=4).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert 1 < len(set(found.values())) < len(texts)


def test_copies_of_a_missing_text_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Made-up copies, each too far from the others: whichever is the hub, all others share what it changed."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for copy in range(150):
        words = list(base)
        for at in draw.sample(range(400), 11):
            words[at] = f"new{copy}-{at}"
        texts.append(" ".join(words))
    compared = []
    links = Verifier.links
    monkeypatch.setattr(Verifier, "links", lambda self, pairs: compared.append(pairs.count()) or links(self, pairs))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates(docs)
    assert found.where("component_id = doc_id").count() > 140
    assert sum(compared) < 2 * len(texts)


def test_shared_passages_go_from_all_but_the_first_document(spark):
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdé ", k=n))
    passages = [letters(n) for n in (49, 50, 80, 300)]
    texts = ["".join(draw.choice([letters(draw.randint(0, 90)), draw.choice(passages)]) for _ in range(draw.randint(0, 5))) for _ in range(120)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        strings = [data[k : k + LENGTH] for k in range(len(data) - LENGTH + 1)]
        gone = {k + n for k, string in enumerate(strings) if string in seen for n in range(LENGTH)}
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
        seen |= set(strings)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs).collect()} == want


def test_indexes_mark_the_larger_document_in_any_order():
    draw = np.random.default_rng(3)
    prints, ids = draw.integers(0, 500, 4000).astype(np.uint64), draw.integers(0, 50, 4000)
    index, lost = SuffixIndexes(), []
    for part in np.array_split(np.arange(4000), 37):
        lost += index.add(Suffixes(prints[part], ids[part], ids[part], part))[2].tolist()
    first = {p: ids[prints == p].min() for p in set(prints.tolist())}
    assert sorted(lost) == [k for k in range(4000) if ids[k] > first[int(prints[k])]]
    sizes = [len(level) for level in index.levels]
    assert sum(sizes) == 4000 - len(lost) and len(sizes) < 8


@pytest.mark.parametrize("shards", [16, 160])
def test_what_is_sent_does_not_grow_with_the_shards(shards):
    draw = random.Random(7)
    texts = [" ".join(f"word{draw.randrange(3000)}" for _ in range(300)) for _ in range(1500)]
    data = "".join(texts).encode()
    batch = _table(TEXTS, [(0, list(range(len(texts))), [len(t) for t in texts], pa.compress(data, "zstd", asbytes=True))])
    offered = pa.Table.from_batches(_offered(shards)([batch])).sort_by("shard")
    answered = pa.Table.from_batches(_answered(offered.to_batches()))
    answers = pa.array([answered.select(["shard", "shared"]).to_pylist()])
    sent = sum(row.nbytes for row in _sent(shards)([batch.append_column("answers", answers)]))
    assert answered.num_rows and sent and offered.nbytes + answered.nbytes + sent < len(data)


def test_additions_to_a_shard_follow_its_text_not_its_batches(monkeypatch):
    """A shard that gets its text in many small pieces adds them together."""
    text = " ".join(f"{k}" for k in range(300))
    texts = [_table(TEXTS, [(n, [n], [len(text)], pa.compress(text.encode(), "zstd", asbytes=True))]) for n in range(40)]
    answers = list(_answered(_offered(1)(texts)))
    shared = {r["batch"]: r["shared"] for a in answers for r in a.to_pylist()}
    struct = pa.list_(pa.struct([("shard", pa.int32()), ("shared", pa.binary())]))
    wanted = [t.append_column("answers", pa.array([[{"shard": 0, "shared": shared[n]}]], struct)) for n, t in enumerate(texts)]
    added = []
    add = SuffixIndexes.add
    monkeypatch.setattr(SuffixIndexes, "add", lambda self, new: added.append(len(new)) or add(self, new))
    spans = [r["batch"] for found in repeats._matched(_sent(1)(wanted)) for r in found.to_pylist()]
    assert sorted(spans) == list(range(1, 40))
    assert added == [40 * (len(text) - LENGTH + 1)]
