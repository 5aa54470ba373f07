"""The vector join and the archives against brute force."""

import hashlib

import numpy as np

from skyledger.llm.embeddings import near_vectors
from skyledger.llm.warc import CHUNK, plan_records, read_warc, write_warc


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.1).tolist(), i % 2) for i in range(1500)]
    rows += [(2000, rows[0][1], 0), (2001, None, 0), (2002, [0.0] * 16, 0), (2003, [float("nan")] * 16, 0), (2004, rows[0][1], None), (2005, [None] * 16, 0), (2006, [1.0, 2.0], 0)]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    good = [i for i, (k, v, label) in enumerate(rows) if k < 2001]
    units = np.array([rows[i][1] for i in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    same = np.array([rows[i][2] for i in good])
    for a, b in zip(*np.nonzero((units @ units.T >= 0.98) & (same[:, None] == same))):
        if a != b:
            links[a] += 1
            parent[max(top(a), top(b))] = min(top(a), top(b))
    expected = {r[0]: (links[i], rows[top(i)][0]) for i, r in enumerate(rows)}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == expected
    assert sum(links) > 1000


def test_archive_round_trip(spark, scratch):
    # Made-up payloads: line breaks at the ends, record marks inside, one longer than a chunk.
    long = "é\r\n" * CHUNK
    payloads = ["a\r", "b\r\n\r\n", "\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "", None, long, long, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a/ b\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    write_warc(plan_records(pages), f"{scratch}/warc")
    chunks = read_warc(spark, f"{scratch}/warc").collect()
    last = {int(c["record_id"]): c for c in chunks if c["last"]}
    assert len(last) == len(payloads)
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        assert (last[i]["bytes_so_far"], last[i]["digest_so_far"]) == (len(data), hashlib.sha1(data).hexdigest())
        if last[i]["record_type"] == "response":
            own = sorted((c["chunk_no"], bytes(c["chunk"])) for c in chunks if c["record_id"] == str(i))
            assert b"".join(c for _, c in own) == data
    assert {i: c["refers_to"] for i, c in last.items() if c["record_type"] == "revisit"} == {5: "6", 9: "10"}
