"""SimHash fingerprints and components against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from kirana.llm import simhash
from kirana.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(ids, prints, distance):
    root = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints, strict=True):
            for j, b in zip(ids, prints, strict=True):
                if (a ^ b).bit_count() <= distance and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_components_match_all_pairs(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    docs |= {1000: None, 1001: "", 1002: "One two", 1003: "one  TWO", 1004: "É", 1005: docs[7] + " more"}
    df = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, root string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: slow_fingerprint(t) for i, t in docs.items()}
    root = groups(list(got), [f for f, _ in got.values()], 4)
    assert {i: c for i, (_, c) in got.items()} == root


def test_close_fingerprints_in_large_and_small_keys(spark, monkeypatch):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(12)}
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    expected = groups(prints, [p % 2**64 for p in prints], 4)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for rows in (4096, 6):
        monkeypatch.setattr(simhash, "TILE_ROWS", rows)
        roots = {r.node: r.root for r in connected_components(simhash.near_links(df)).collect()}
        assert {p: roots.get(p, p) for p in prints} == expected


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    df = spark.createDataFrame([*zip(order, order[1:], strict=False), (900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(df).collect()}
    assert roots == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (None, None), (9, "q r s t u v")]
    got = sorted(((r.doc_id, r.component_id) for r in
                  simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(4, 4), (4, 4), (None, 4), (None, None), (9, 9)], key=str)
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
