"""Lexical search, sharding and sealing against brute force, on made-up texts with odd rows."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, lexical
from skyledger.llm.lexical import search_documents
from skyledger.llm.merkle import digest, manifest, prove
from skyledger.llm.sharding import assign_shards, shard_of, write_shards


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of random words, with ties, copies, odd characters, empty and null ones, and a long one."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "日本"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for i in range(300)]
    rows += [(i, "W1 w2, w3-w4") for i in range(300, 340)]
    return rows + [(400, None), (401, ""), (402, "?!"), (403, "w5 " * 50_000), (None, "w1 w2 w3 w4")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    schema = "doc_id long, text string, lang string, shard string, query int, rank int, source string, n_chars int"
    return spark.createDataFrame([(i, t, [None, "", "de", "en", "en"][k % 5], "x", 1, 2, "s", k) for k, (i, t) in enumerate(texts)], schema).repartition(5)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(texts, wanted, k):
    counts = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, c in counts:
        norm = 50 + 50 * sum(c.values()) * len(counts) // total
        score = 0
        for t in wanted:
            holding = sum(t in other for _, other in counts)
            score += floor(1000 * log((2 * len(counts) + 2) / (2 * holding + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
        if score:
            scores.append((-score, i is None, i))
    return [(r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]


@pytest.mark.parametrize("at_once", [5, 100_000])
def test_search_finds_the_best_documents(spark, docs, texts, monkeypatch, at_once):
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", at_once)
    queries = {"a": "W1 w2 w2 w3 unknown", "b": "é 日本", "c": "w5", "d": None, "e": "nowhere"}
    rows = [*queries.items(), ("b", "w9")]
    found = search_documents(docs, spark.createDataFrame(rows, "item_id string, text string"), k=30).collect()
    want = {q: ranking(texts, {w for i, t in rows if i == q for w in terms(t)}, 30) for q in queries}
    for q, expected in want.items():
        assert sorted(tuple(r)[1:] for r in found if r["item_id"] == q) == expected
    assert len(want["a"]) == 30 and not want["d"] and not want["e"]


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0


def test_buckets_end_a_search_without_losing_documents(spark, docs, texts):
    found = search_documents(docs, spark.createDataFrame([(1, "w7 w8 w9")], "item_id int, text string"), k=3, bucket=8).collect()
    assert sorted(tuple(r)[1:] for r in found) == ranking(texts, {"w7", "w8", "w9"}, 3)


def test_shards_hold_every_record_once(docs, scratch):
    sharded = assign_shards(docs.union(docs), "doc_id", [1, 2, 0, 1])
    assert sharded.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    rows = sharded.collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == {0, 1, 3} and len(rows) == 2 * docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(sharded, f"{scratch}/shards")
    assert docs.sparkSession.read.parquet(f"{scratch}/shards").where("shard = 3").count() == len(slots[3])
    assert assign_shards(docs.limit(0), "doc_id", [1]).count() == 0


def test_shards_follow_weights_and_move_few_records(spark):
    keys = spark.range(40_000)
    ways = {"old": [1, 1, 2], "new": [1, 1, 2, 1], "heavier": [1, 3, 2]}
    rows = keys.select(*[shard_of(F.col("id"), w).alias(n) for n, w in ways.items()], shard_of(F.col("id").cast("string"), ways["old"]).alias("as_text")).collect()
    shares = Counter(r["old"] for r in rows)
    assert abs(shares[2] - 20_000) < 600 and abs(shares[0] - 10_000) < 600
    assert all(r["new"] in (r["old"], 3) and r["heavier"] in (r["old"], 1) and r["as_text"] == r["old"] for r in rows)
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [0, 0])


def sealed(rows):
    """Root, and per row its leaf and proof, by building the whole tree of each group."""
    digest_of = lambda text: sha256(text.encode()).hexdigest()

    def tree(nodes):
        proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            for i, node in enumerate(nodes):
                first = i - i % 8
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
            under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
            nodes = [digest_of("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        return nodes[0], proofs

    leaf = lambda row: digest_of("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf((key, text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[g])]) for g in names]
    root, above = tree([t[0] for t in trees])
    found = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for (_, _, own), proof in zip(sorted(groups[name]), proofs):
            found.append((own, subroot, root, digest_of("".join(a + b for a, b in [*proof, *rest]))))
    return sorted(found)


@pytest.mark.parametrize("levels", [2, 4])
def test_proofs_lead_to_the_root(docs, levels):
    """With two levels a task, trees of this size take several rounds."""
    columns = [F.col("doc_id"), F.col("text")]
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    rows = prove(docs, "doc_id", "lang", digest(*columns), digest(F.col("doc_id"), changed), levels).collect()
    want = sealed([(r["doc_id"], r["lang"], r["text"]) for r in docs.collect()])
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in rows) == want
    odd = lambda i: i is None or i % 2 == 1 or i == 400  # nothing can be added to a null text
    assert all((r["folded_root"] == r["root"]) == odd(r["doc_id"]) for r in rows)
    groups = manifest(docs, "doc_id", "lang", ["doc_id", "text"], levels).collect()
    assert {r["tree"] for r in groups} == {None, "", "de", "en"}
    assert {(r["subroot"], r["root"]) for r in groups} == {(w[1], w[2]) for w in want}


def test_sealing_an_empty_table_and_a_single_record(docs):
    assert manifest(docs.limit(0), "doc_id", "lang", ["text"]).count() == 0
    one = prove(docs.where("doc_id = 7"), "doc_id", "lang", digest(F.col("text")), digest(F.col("text"))).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"]
    assert one["proof_sha256"] == sha256(b"").hexdigest()


def test_jobs_over_written_tables(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", "w1 w2")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ranked = jobs.ranked_documents(spark, scratch)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"] and ranked.count() == 50
    sharded = jobs.sharded_documents(spark, scratch).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) and r["law"] == "key" for r in sharded)
    assert {r["size"] for r in sharded if r["doc_id"] in (400, 401)} == {1}
    proofs = jobs.sealed_documents(spark, scratch)
    assert proofs.where("verified").count() > proofs.where("not verified").count() > 0
