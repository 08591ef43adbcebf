"""MinHash fingerprints of documents by one permutation.

Each word shingle is hashed once.  The high bits of the hash choose one of
``BINS`` bins, which keeps its smallest hash.  An empty bin copies the first
filled one in an order of its own that is the same for all texts (optimal
densification), so that two fingerprints still agree in a bin as often as their
shingle sets overlap.  Only the ``BITS`` lowest bits per bin are stored, packed
in hexadecimal; likeness corrects for bins that agree in so few bits by chance.

Defined cases: a text with fewer words than a shingle is one shingle; a text
without words (null, empty) has the empty fingerprint, which is like itself
and unlike any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kirana.llm import arrow_text as at

SHINGLE_WORDS, BINS, BITS = 5, 512, 2
EMPTY = np.uint64(2**64 - 1)
#: Per bin the order in which it looks for a filled one.
ORDERS = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle of a text column."""
    words, rows = at.word_hashes(column)
    counts = np.diff(rows)
    starts = np.arange(len(words))
    row = np.repeat(np.arange(len(counts)), counts)
    whole = starts + SHINGLE_WORDS <= rows[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    starts = np.concatenate([starts[whole], rows[short]])
    ends = np.concatenate([starts[:whole.sum()] + SHINGLE_WORDS, rows[short + 1]])
    return at.run_hashes(words, starts, ends), np.concatenate([row[whole], short])


def smallest_hashes(column: pa.Array, bins: int = BINS) -> np.ndarray:
    """Per text and bin (a power of two of them) the smallest shingle hash, ``EMPTY`` if none."""
    hashes, row = shingles(column)
    out = np.full((len(column), bins), EMPTY)
    bin_ = (hashes >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    np.minimum.at(out.reshape(-1), row * bins + bin_, hashes)
    return out


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    bins = smallest_hashes(column)
    filled = bins != EMPTY
    some = filled.any(1)
    doc, bin_ = np.nonzero(~filled & some[:, None])
    for step in range(BINS):
        if not len(doc):
            break
        source = ORDERS[bin_, step]
        found = filled[doc, source]
        bins[doc[found], bin_[found]] = bins[doc[found], source[found]]
        doc, bin_ = doc[~found], bin_[~found]
    low = (bins & np.uint64((1 << BITS) - 1)).astype(np.uint8).reshape(len(column), -1, 4 // BITS)
    digits = sum(low[..., i] << BITS * i for i in range(4 // BITS))
    return [HEX[d].tobytes().decode() if s else "" for d, s in zip(digits, some, strict=True)]


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each whole text."""
    batch = pa.RecordBatch.from_arrays([text], ["text"])
    return pa.array([f for part in at.slices([batch]) for f in fingerprints(part.column("text"))], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of shingles that two fingerprints have in common, from 0 to 1."""
    chance, out = 0.5**BITS, []
    shifts = np.arange(0, 4, BITS, dtype=np.uint8)[:, None]
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        if not a or not b:
            out.append(None if a is None or b is None else float(a == b))
            continue
        differ = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
        digits = np.concatenate([differ >> 4, differ & 15])
        equal = float(((digits >> shifts & ((1 << BITS) - 1)) == 0).mean())
        out.append(min(1.0, max(0.0, (equal - chance) / (1 - chance))))
    return pa.array(out, pa.float64())
