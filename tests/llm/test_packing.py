"""Packing: token ids as the tokenizer gives them, every id in one place, no padding."""

import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kirana.llm.packing import WordEncoder, assign, pack

#: Odd texts made up for the test: control characters, marks, special tokens and combining accents.
ODD = [None, "", " ", "It's THE end., of,, the. İstanbul Σίσυφος ΣΑΣ, éa ́x", "a\x1cb\x1d c d e\x85f",
       "<|endoftext|> a<|startoftext|>b", "x" * 5000, "漢字 🙂🙂 1234 5.6, 7,8. A. B, ...", "don't, can't. O'Re 're. l,"]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(spark, sf0001):
    texts = [t or "" for t in ODD] + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_letters_and_marks_of_all_scripts():
    texts = [f"{c.upper()}b{c}{marks}" for c in map(chr, range(33, 0x3000)) for marks in (",.", "'!")]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [
        e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_known_words_take_little_memory():
    # Made-up words, and texts without blanks that count as one long word each.
    def texts():
        return [" ".join(f"{'abcdefghij'[i % 10]}{i}" for i in range(20_000)), *[f"{i}" + "漢字" * 2000 for i in range(200)]]

    with open(tokenizer_file(), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    words.encode(["warm up"])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        first = [zlib.crc32(ids) for ids in words.encode(texts())]
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert taken < 80 * 20_000
    assert [zlib.crc32(ids) for ids in words.encode(texts())] == first


def test_every_id_lies_in_one_piece_of_a_gapless_sequence(spark):
    docs = list(enumerate(ODD)) + [(100 + i, "word " * (i * 37 % 900)) for i in range(80)] + [(100, "again"), (None, "no id")]
    pieces = pack(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), sequence_tokens=256).collect()
    sequences, found = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert len(p.input_ids) == p.length and zlib.crc32(np.array(p.input_ids, "<u4").tobytes()) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id] += p.length
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1].bit_count() == 1
    assert found[0] == 1 and found[100] == 1 + 2 and found[101] == 38
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_costs_are_balanced():
    lengths = [900, 700, 650, 400, 380, 300, 200, 200, 150, 120, 60, 36] * 20
    pieces, sequences = assign(lengths, 1024)
    cost = np.zeros(sequences)
    for _, _, n, sequence, _ in pieces:
        cost[sequence] += n + n * n / 1024
    full = cost[:sum(lengths) // 1024]
    assert full.max() < 1.5 * full.mean()
