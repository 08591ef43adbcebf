"""Classifiers on held-out text, fingerprints, vectors and mixing against direct computation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from kirana.llm import fingerprints, language, mixing, storage, toxicity, vectors


def test_language(spark, sf001):
    """Four fifths of the labelled documents predict the rest."""
    got = language.identify_languages_job(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.97
    model = language.train(["the cat sat on the mat"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5)
    assert [model.predict(t)[0] for t in (None, "", "12 !?", "½ ②", "the mat")] == ["und", "und", "und", "und", "en"]
    assert language.train([], []).predict("text") == ("und", 0.0, True)


def test_toxicity():
    """Insults and texts are made up for the test."""
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["table", "green", "house", "river", "cloud", "stone"], 30)) for _ in range(200)]
    rude = [f"{t} you wretched blorgon {t}" for t in plain[:40]]
    index = toxicity.build_index(list(range(240)), plain + rude, [0] * 200 + [1] * 40)
    assert index.score("a Blorgon, stone")[0] > 0.7 and index.score("green river")[0] < 0.3 and index.score(None)[0] < 0.3
    terms, weights = index.vector("wretched blorgon blorgon")
    best, cosines = index.nearest(terms, weights, 5)
    dense = np.zeros((len(index.toxic), len(index.terms)))
    term_of = np.repeat(np.arange(len(index.terms)), np.diff(index.edges))
    dense[index.examples, term_of] = index.weights
    assert np.allclose(np.sort(dense[:, terms] @ weights)[::-1][:5], cosines)
    assert toxicity.build_index([], [], []).score("text") == (0.0, [])


def test_every_text_is_compared_with_its_nearest_examples():
    """A copy of a toxic example is found though no other example has its insults, which are made up."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in rng.zipf(1.3, 60) % 600) for _ in range(500)]
    texts[7] += " you zog krimblat"
    labels = [int(i == 7 or i % 10 == 0) for i in range(500)]
    index = toxicity.build_index(list(range(500)), texts, labels)
    score, evidence = index.score(texts[7])
    assert score > toxicity.TOXIC_FROM and evidence[0]["doc_id"] == 7 and evidence[0]["cosine"] > 0.999
    bounds, terms, weights = index.vectors(pa.array(texts))
    dense = np.zeros((500, len(index.terms)))
    dense[np.repeat(np.arange(500), np.diff(bounds)), terms] = weights
    for i in range(0, 500, 25):
        part = slice(bounds[i], bounds[i + 1])
        best, cosines = index.nearest(terms[part], weights[part])
        assert np.allclose(np.sort(dense @ dense[i])[::-1][:len(best)], cosines, atol=1e-5) and len(best) == toxicity.NEAREST


def test_scores_do_not_depend_on_how_thinly_clean_examples_were_sampled(spark):
    """The word that toxic and clean texts share is made up; toxic texts are 50 of 850, as in the whole table."""
    rows = [(i, f"zork {chr(97 + i % 25)}{chr(97 + i // 25 % 25)}x", int(i % 17 == 0)) for i in range(850)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, part = toxicity.fit_examples(labelled), toxicity.fit_examples(labelled, clean_examples=100)
    assert len(part.ids) < 200 and abs(part.prior - whole.prior) < 0.01
    assert part.score("zork")[0] < toxicity.TOXIC_FROM
    toxic, clean = ["zork"] * 50, ["zork"] * 8 + ["plain"] * 92
    assert len(toxicity.telling_terms(toxic, clean)) and not len(toxicity.telling_terms(toxic, clean, 8.0))


def test_words_are_told_apart_by_their_tenth_letter():
    """The words are made up: toxic and clean ones begin with the same nine letters."""
    toxic, clean = ([f"abcdefghi{tenth}{chr(97 + i)}" for i in range(26)] for tenth in "xy")
    assert len(toxicity.telling_terms(toxic, clean)) == 1


def test_only_near_copies_count_once():
    """Texts with one passage in common are no copies, nor are the ends of a chain of copies."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"t{k}w{i}" for i in range(100)) for k in range(20)]
    assert toxicity.originals([*texts, texts[3] + " end", "", ""]) == [True] * 20 + [False, True, True]
    words = [f"w{i}" for i in range(300)]
    assert toxicity.originals([" ".join(words[i:i + 200]) for i in (0, 15, 30)]) == [True, False, True]


def test_fingerprints_estimate_the_overlap():
    words = [f"w{i}" for i in range(1200)]
    texts = [" ".join(words[:1000]), " ".join(words[200:]), " ".join(reversed(words)), "", None, "one two", "one  two"]
    prints = fingerprints.fingerprints(pa.array(texts))
    assert prints[3] == prints[4] == "" and prints[5] == prints[6] != ""
    like = fingerprints.likeness.func(pa.array([prints[0], prints[0], prints[0], "", ""]), pa.array([prints[0], prints[1], prints[2], "", prints[0]])).to_pylist()
    assert like[0] == 1 and abs(like[1] - 796 / 1196) < 0.12 and like[2] < 0.12 and like[3:] == [1, 0]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 400)] + rng.normal(scale=0.25, size=(400, 16))).astype("float32")
    points[50:60] = points[50]
    labels = rng.integers(0, 3, 400)
    rows = [(i, p.tolist(), int(y)) for i, (p, y) in enumerate(zip(points, labels, strict=True))]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, points[0].tolist(), None), (504, [None] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(df).collect()}
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(400)
    while (new := np.where(near, root, 999).min(1)).tolist() != root.tolist():
        root = new
    assert got == {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(400)} | {i: (0, i) for i, *_ in odd}


def test_vectors_move_once_however_many_blocks_a_label_has(spark, monkeypatch):
    """Every two blocks of a label are compared, and and zeros of either sign are equal."""
    tables = {}
    monkeypatch.setattr(vectors, "stored", lambda df, name: tables.setdefault(name, storage.stored(df, name)))
    monkeypatch.setattr(vectors, "LIST_VECTORS", 80)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(40, 12))[rng.integers(0, 40, 300)] + rng.normal(scale=0.25, size=(300, 12))
    points[20:40] = points[20]
    points[:2] = np.eye(1, 12)
    points[1, 3] = -0.0
    labels = ["a" if i % 10 else "b" for i in range(300)]
    rows = [(i, p.tolist(), y) for i, (p, y) in enumerate(zip(points, labels, strict=True))]
    df = spark.createDataFrame([*rows, (300, [1.0, 0.0], "a")], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    assert got == {i: int(near[i].sum()) - 1 for i in range(300)} | {300: 0}
    blocks = tables["vector_blocks"].collect()
    assert len(blocks) > 5 and sum(len(b.node) // 8 for b in blocks) == tables["vectors"].count()


def test_mixing_keeps_every_document_and_meets_weights(spark):
    rows = [(i, "w " * 50, "big" if i % 4 else f"s{i % 3}", 1) for i in range(400)] + [(900, None, None, 2), (901, "a b", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, MIX_EPOCH int")
    mixed = mixing.mix_sources(docs, entropy_share=None, max_repetition=3.0, block_tokens=5000).cache()
    assert mixed.columns == ["doc_id", "text", "source", "mix_epoch", "mix_block", "mix_slot"]
    assert {r.doc_id for r in mixed.collect()} == {r[0] for r in rows}
    passes = {r.source: r.n / r.d for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    assert passes["big"] == 1 and 1 < passes["s0"] <= 3.1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_are_stored_in_the_order_of_the_mixture(spark):
    docs = spark.createDataFrame([(i, "w " * 50, f"s{i % 7 % 3}") for i in range(400)], "doc_id long, text string, source string")
    order = [r.doc_id for r in mixing.mix_sources(docs).orderBy("mix_block", "mix_slot").collect()]
    assert [r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()] == order
