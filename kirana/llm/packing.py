"""Packing documents into token sequences of a fixed length.

Every document becomes its token ids and an end id.  Whole sequences are cut
off documents that exceed one; what remains is packed in groups of documents
read by the same task.  In a group, documents go in descending length to the
sequence of the lowest estimated cost that still has room for them.  The cost
of a piece is linear in its tokens plus quadratic, as attention is.  A document
that fits nowhere is cut to fill the roomiest sequence.  What is left over at
the end of a group is cut at powers of two, which need no padding.

Nothing is shuffled, memory is bounded by the group size, and a lost task is
simply run again.  Defined cases: a null text is empty and consists of the end
id alone; repeated rows are packed once each; no rows give no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kirana.llm import arrow_text as at

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 20
END_ID = 1
KNOWN_WORDS, KNOWN_LETTERS = 500_000, 64
#: Text encoded at once; finding its words among the known ones costs the same for any amount.
ENCODED_BYTES = 1 << 21
#: Estimated cost of a piece of n tokens: n + n * n / ATTENTION_TOKENS.
ATTENTION_TOKENS = 1024
#: Ends every token that closes a run of letters, digits or marks.
WORD_END = "</w>"


def _is_letters(word: str) -> bool:
    """Whether a word consists of letters that every Unicode version knows as such, each with one lower case."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def _plain(word: str) -> tuple[str, str]:
    """A word without capitals and its closing marks, which the tokenizer encodes apart."""
    stem = word.rstrip(punctuation)
    return (stem.lower(), word[len(stem):]) if _is_letters(stem) else (word, "")


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row.  Words met first stay known.  They lie in
    Arrow arrays, which take a tenth of the memory of a Python object per word.
    Long words seldom recur and are not kept, so text without blanks cannot
    fill the memory.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, asked: list[str]) -> dict[str, bytes]:
        """Encode new words: those of letters alone as one text, cut after each token that closes a word."""
        found, letters = {}, [w for w in asked if _is_letters(w)]
        for i in range(0, len(letters), 4096):
            data = self._ids([" ".join(letters[i:i + 4096])])[0]
            ends = (4 * np.flatnonzero(self.closes[np.frombuffer(data, "<u4")]) + 4).tolist()
            found.update(zip(letters[i:i + 4096], [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        others = [w for w in asked if not _is_letters(w)]
        found.update(zip(others, self._ids(others), strict=True))
        return found

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, which are kept while there is room."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null()).to_pylist()
        plain = [_plain(w) for w in new]
        asked = pa.array(list({part for pair in plain for part in pair}), pa.string())
        asked_place = pc.index_in(asked, value_set=self.words)
        known = asked_place.is_valid()
        found = dict(zip(asked.filter(known).to_pylist(), self.ids.take(asked_place.filter(known)).to_pylist(), strict=True))
        learnt = self._learn(asked.filter(pc.invert(known)).to_pylist())
        found |= learnt
        new_ids = pa.array([found[stem] + found[mark] for stem, mark in plain], pa.large_binary())
        ids = pa.concat_arrays([self.ids.take(place.drop_null()), new_ids])
        order = np.argsort(np.argsort(place.is_null().to_numpy(zero_copy_only=False), kind="stable"))
        if len(self.words) < KNOWN_WORDS:
            learnt |= zip(new, new_ids.to_pylist(), strict=True)
            kept = [w for w in learnt if len(w) <= KNOWN_LETTERS]
            self.words = pa.concat_arrays([self.words, pa.array(kept, pa.string())])
            self.ids = pa.concat_arrays([self.ids, pa.array([learnt[w] for w in kept], pa.large_binary())])
        return ids.take(pa.array(order))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        data, ends = at.text_bytes(self._ids_of(words.dictionary).take(words.indices))
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that tasks of one Python worker share."""
    return WordEncoder(tokenizer_json)


def assign(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces ``(document, start, length, sequence, offset)`` of one group, and its number of sequences."""
    full, rest = divmod(sum(lengths), capacity)
    room, cost = np.full(full, capacity), np.zeros(full)
    pieces, left = [], []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[doc]:
            n = lengths[doc] - start
            if not full or not (widest := room.max()):
                left.append((doc, start, n))
                break
            n = min(n, int(widest))
            into = int(np.where(room >= n, cost, np.inf).argmin())
            pieces.append((doc, start, n, into, capacity - int(room[into])))
            room[into] -= n
            cost[into] += n + n * n / ATTENTION_TOKENS
            start += n
    sizes = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    sequence, offset = 0, 0
    for doc, start, n in left:
        while n:
            take = min(n, sizes[sequence] - offset)
            pieces.append((doc, start, take, full + sequence, offset))
            start, n, offset = start + take, n - take, offset + take
            if offset == sizes[sequence]:
                sequence, offset = sequence + 1, 0
    return pieces, full + len(sizes)


def pack(docs: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
         with_ids: bool = True) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece of a document in a sequence.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    ids, ``sequence_id`` and ``offset`` in its sequence.  ``ids_crc32`` is the
    checksum of its ids, which ``input_ids`` holds unless ``with_ids`` is off.
    ``tokenizer_file`` defaults to the word tokenizer in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", input_ids array<int>" * with_ids)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, next_sequence = encoder(tokenizer_json), TaskContext.get().partitionId() << 40

        def packed(group: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
            nonlocal next_sequence
            pieces, sequences = assign([len(ids) // 4 for _, _, ids, _ in group], sequence_tokens)
            rows, ids_of = [], []
            for doc, start, n, sequence, offset in pieces:
                doc_id, before, ids, total = group[doc]
                ids_of.append(ids[4 * start:4 * (start + n)])
                rows.append((doc_id, before + start, n, zlib.crc32(ids_of[-1]), total, next_sequence + sequence, offset))
            next_sequence += sequences
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids_of])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids_of), "<i4"))))
                names.append("input_ids")
            return pa.RecordBatch.from_arrays(columns, names)

        group, tokens = [], 0
        for batch in at.slices(batches, limit=ENCODED_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                for before in range(0, total, sequence_tokens):
                    piece = ids[4 * before:4 * (before + sequence_tokens)]
                    group.append((doc_id, before, piece, total))
                    tokens += len(piece) // 4
                    if tokens >= GROUP_TOKENS:
                        yield packed(group)
                        group, tokens = [], 0
        if group:
            yield packed(group)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)
