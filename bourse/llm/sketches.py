"""Document fingerprints that scale with the text.

The sketch of a text keeps every hash of its word shingles that lies below a
fixed fraction of the hash range, so a long text keeps more hashes than a short
one.  Sketches of parts merge into that of the whole by taking the union, and
the share of a small sketch found in a large one estimates how much of the small
text the large one contains, however unequal they are.

A short text has few hashes below the limit, or none, so it keeps a fixed number of
its smallest ones instead.  Two sketches are compared in the part of the hash range
that both cover in full.  A text with fewer words than a shingle has one shingle; a
null text or one without words has an empty sketch, which is like other empty
sketches only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bourse.session import ship_package

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 8
#: A text keeps at least so many of its smallest hashes, or all it has.
LEAST_HASHES = 32
HASH_RANGE = 2**63


def sketch(text: bytes, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> np.ndarray:
    """Kept shingle hashes of a UTF-8 text, A-Z in lower case, in ascending order."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    length = min(shingle_words, len(words))
    count = len(words) - length + 1
    mixed = np.full(count, length, np.uint64)
    for place in range(length):
        mixed = (mixed ^ hashes[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed >>= np.uint64(1)
    kept = np.unique(mixed[mixed < np.uint64(HASH_RANGE // scale)])
    return kept if len(kept) >= LEAST_HASHES else np.unique(mixed)[:LEAST_HASHES]


def sketch_of(spark: SparkSession, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Callable[[Column], Column]:
    """The sketch as a column function from a text to an array of hashes."""
    ship_package(spark)

    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(t.as_py() or b"", shingle_words, scale).view(np.int64) for t in texts],
                        pa.list_(pa.int64()))

    return lambda text: of(text.cast("binary"))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts together, but for shingles that cross from one to the other."""
    every = F.array_sort(F.array_union(a, b))
    below = F.filter(every, lambda h: h < HASH_RANGE // scale)
    return F.when(F.size(below) >= LEAST_HASHES, below).otherwise(F.slice(every, 1, LEAST_HASHES))


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the smaller text that the larger one contains, from columns that hold sketches."""
    def covered(hashes: Column) -> Column:
        whole = F.size(hashes) < LEAST_HASHES
        return F.when(whole, HASH_RANGE - 1).otherwise(F.greatest(F.array_max(hashes), F.lit(HASH_RANGE // scale - 1)))

    def share(both: Column) -> Column:
        common, a_part, b_part = (F.size(F.filter(hashes, lambda h: h <= both)) for hashes in (F.array_intersect(a, b), a, b))
        return F.when((a_part > 0) & (b_part > 0), common / F.least(a_part, b_part)).otherwise(
            ((F.size(a) == 0) & (F.size(b) == 0)).cast("double"))

    # As an array of one element, the limit is worked out once and not for every hash.
    return F.transform(F.array(F.least(covered(a), covered(b))), share)[0]


def as_text(hashes: Column) -> Column:
    """A sketch as comma-joined hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")
