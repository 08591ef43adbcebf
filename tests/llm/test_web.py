"""Main text of pages, and archives that are read back as they were written."""

import gzip
import hashlib
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm import html_text, warc
from kirana.llm.labelled_pages import labelled_pages


def test_main_text():
    """The pages are made up for the test."""
    model = html_text.train_article_model()
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>Caf&eacute;  &amp;\n Bar</h1><p>One <b>bold</b> word.<p>Two<br>lines"
            "<div class='ad'>Buy now!</div></article><section class='comments'><p>Nice article, thank you for it.</p></section>"
            "<footer>&copy; us</footer></body></html>")
    assert model.extract([page, None, "", "<p", "<nav>x</nav>"]) == ["Café & Bar\nOne bold word.\nTwo\nlines", "", "", "", ""]


#: Made up for the tests.
PROSE = "The harbour was quiet that morning, and the boats lay still. Nobody had expected the news to travel so fast. " * 4
PARAGRAPHS = f"<p>{PROSE}</p>" * 5


@pytest.fixture(scope="module")
def article_model():
    return html_text.train_article_model()


@pytest.mark.parametrize(("page", "blocks"), [
    (f"<body><article><p>{PROSE}</p></article></body>", 1),
    (f"<body><div>{PARAGRAPHS}</div></body>", 5),
    (f"<body><div class=artikel>{PARAGRAPHS}</div></body>", 5),
    (f"<body><div class='mw-parser-output'>{PARAGRAPHS}</div></body>", 5),
    (PROSE, 1),
    (f"<body><nav><a href='/'>Home</a></nav>{PARAGRAPHS}<footer>Imprint</footer></body>", 5),
    (f"<body><nav><a href='/'>Home</a></nav>{PROSE}<br>{PROSE}</body>", 2),
    (f"<body><article><p>{PROSE}</p></article><div class=comments><p>{PROSE}</p></div></body>", 1),
    ("<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul>", 0)])
def test_articles_without_telling_names(article_model, page, blocks):
    assert article_model.extract([page]) == ["\n".join([PROSE.strip()] * blocks)]


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<!", "<i>", "</i><b>"])
def test_broken_pages_take_no_longer(article_model, part):
    start = time.perf_counter()
    article_model.extract([part * (200_000 // len(part))])
    assert time.perf_counter() - start < 20


def test_marginals_equal_the_sum_over_all_states():
    rng, parent = np.random.default_rng(3), np.array([-1, 0, 0, 1, 1, 2, -1, 6])
    depth = np.array([0, 1, 1, 2, 2, 2, 0, 1])
    own, pair = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    want = np.zeros((8, 2))
    for states in product((0, 1), repeat=8):
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(pair[states[p], states[i]] for i, p in enumerate(parent) if p >= 0))
        want[np.arange(8), states] += weight
    belief, _ = html_text.marginals(own, pair, parent, depth)
    assert np.allclose(np.exp(belief), want / want.sum(axis=1, keepdims=True))


def test_text_after_elements_without_end_tag():
    """The pages are made up for the test."""
    def texts(page: str) -> list[str]:
        forest = html_text.Forest()
        forest.add(page)
        return [text for _, _, text in forest.texts]

    assert texts("<p>One<svg class='a' />two</p><svg><text>x</text></svg>three") == ["One", "two", "three"]
    assert texts("<html><head><meta a=b><title>T</title><script>'<p>'</script>\n<p>One<p>two") == ["One", "two"]
    assert texts("<head><title>T</title><link href=/a/></head><body>One") == ["One"]


def test_held_out_pages():
    forest, model = html_text.Forest(), html_text.train_article_model()
    for page in labelled_pages(150, seed=5):
        forest.add(page)
    belief, _ = html_text.marginals(model._own(*forest.features(), len(forest.parent)), model.pair,
                                    html_text.np.array(forest.parent), html_text.np.array(forest.depth))
    right = (belief[:, 1] > belief[:, 0]) == html_text.np.array(forest.labels)
    assert right.mean() > 0.97


def test_archive_round_trip(spark, tmp_path):
    payloads = [b"", b"short", "é漢".encode() * 40_000, b"0\r\n\r\nWARC/1.1\r\n" * 900, b"x" * 4096, None]
    rows = [(f"urn:page:{i}:a", None if i == 1 else f"http://x/{i} a", p, None) for i, p in enumerate(payloads)]
    rows += [rows[2], ("urn:page:9:a", "http://x", payloads[2], "urn:page:2:a")]
    pages = spark.createDataFrame(rows, "record_id string, url string, payload binary, refers_to string")
    path = str(tmp_path / "archive")
    warc.write_warc(pages.repartition(2), path, segment_bytes=10_001)
    got = warc.read_warc(spark, path).collect()
    assert all(r.complete for r in got)
    assert sorted((r.record_id, bytes(r.payload)) for r in got if r.record_type == "response") == sorted(
        (i, p or b"") for i, _, p, to in rows if to is None)
    (again,) = [r for r in got if r.record_type == "revisit"]
    assert (again.refers_to, again.payload_bytes, again.payload_digest) == (
        "urn:page:2:a", len(payloads[2]), hashlib.sha1(payloads[2]).hexdigest())


def test_lost_segment_is_reported(spark, tmp_path):
    records = warc.page_records("urn:a", None, b"y" * 30_000, None, 10_000)
    second = records.index(b"WARC/1.1", 10)
    third = records.index(b"WARC/1.1", second + 10)
    (tmp_path / "a.gz").write_bytes(gzip.compress(records[:second] + records[third:]))
    (row,) = warc.read_warc(spark, str(tmp_path)).collect()
    assert (row.record_id, row.complete, row.payload) == ("urn:a", False, None)
    assert warc.dechunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    assert warc.dechunked(b"5\r\nab\r\n0\r\n\r\n") is None


def test_cut_archives_are_read_as_far_as_they_go(spark, tmp_path):
    """Archives cut off in a header, in a block and within the compressed data, and a record without length."""
    one, two = (warc.page_records(f"urn:{i}", None, b"z" * 900, None) for i in "ab")
    (tmp_path / "header.warc").write_bytes(one + two[:40])
    (tmp_path / "block.warc").write_bytes(one + two[:-300])
    (tmp_path / "length.warc").write_bytes(two.replace(b"\r\nContent-Length", b"\r\nX-Length", 1) + one)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(one * 3 + two)[:-9])
    got = warc.read_warc(spark, str(tmp_path)).collect()
    assert sum(r.complete for r in got if r.record_id == "urn:a") >= 3
    assert [r.complete for r in got if r.record_id == "urn:b"].count(False) >= 2
    assert all(r.payload == b"z" * 900 for r in got if r.complete)


def test_equal_pages_are_archived_once(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a" * 1000), (3, "u", "a" * 1000), (None, "u", "a" * 1000), (4, "u", "b"), (5, None, "b"), (6, "u", None)],
                                  "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages_job(spark, str(tmp_path)).collect()}
    assert got == {1: ("revisit", 3, 1000), None: ("revisit", 3, 1000), 3: ("response", None, 1000),
                   4: ("response", None, 1), 5: ("response", None, 1), 6: ("response", None, 0)}
    pages.where(F.lit(False)).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert warc.archive_pages_job(spark, str(tmp_path / "none")).count() == 0
    assert html_text.extract_pages_job(spark, str(tmp_path / "none")).count() == 0
