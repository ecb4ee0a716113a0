"""A Bloom filter for detecting hashes that may occur more than once.

Each task builds two bitmaps: the bits set at least `once`, and those set at least `twice`. Partial
results merge losslessly: a bit is set twice if it is set twice on either side, or once on both. A duplicate
hash sets all its bits twice, so the merged `twice` bitmap has no false negatives. All bits of a hash
fall in a single 64-bit word, and tasks emit only the words they modified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from linelytics.functions.sql import to_columns

# With this many bits per hash and `NUM_PROBES` probes, the false positive rate is about 1 in 200.
BITS_PER_HASH = 16
NUM_PROBES = 4
# Maximum broadcast size (128 MiB). Larger filters are folded down to this size, raising the false positive rate.
MAX_WORDS = 1 << 24
# Partial filters are merged in at least `MIN_SEGMENTS` segments of at most `SEGMENT_WORDS` words each.
SEGMENT_WORDS = 1 << 18
MIN_SEGMENTS = 16
BATCHES_PER_FILTER = 100

_SEGMENT_SCHEMA = (
    "segment bigint, word array<bigint>, once array<bigint>, twice array<bigint>"
)


class RepeatFilter:
    """Two-pass duplicate filter, built in the first pass from a materialized column of non-null 64-bit hashes."""

    def __init__(self, hashes: DataFrame, max_words: int = MAX_WORDS):
        if max_words.bit_count() != 1:
            raise ValueError(
                f"A filter can only be folded onto a power of two, not onto {max_words} words"
            )
        num_words = 1 << (hashes.count() * BITS_PER_HASH // 64).bit_length()
        bits = np.zeros(min(num_words, max_words), np.int64)
        segments = hashes.mapInArrow(
            partial(_build_partial_filters, words=num_words), _SEGMENT_SCHEMA
        )
        merged = segments.groupBy("segment").applyInArrow(
            _merge_segment, "word bigint, twice bigint"
        )
        folded = (
            merged.groupBy(*to_columns(f"word % {len(bits)} AS word"))
            .agg(*to_columns("bit_or(twice) AS twice"))
            .toArrow()
        )
        bits[folded["word"].to_numpy()] = folded["twice"].to_numpy()
        self._bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_repeat(self, hashes: Column) -> Column:
        """Probe the filter (the second pass). The result is false only for hashes that are definitely unique."""
        broadcast_bits = self._bits

        def probe(batch: pa.Array) -> pa.Array:
            word_indices, masks = _word_index_and_mask(
                batch.to_numpy(), len(broadcast_bits.value)
            )
            return pa.array(broadcast_bits.value[word_indices] & masks == masks)

        return arrow_udf(probe, "boolean")(hashes)


def _word_index_and_mask(
    hashes: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask in a filter of `words` 64-bit words."""
    bits = [1 << (hashes >> 6 * probe & 63) for probe in range(NUM_PROBES)]
    return hashes >> 6 * NUM_PROBES & words - 1, np.bitwise_or.reduce(bits)


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    segment_words = min(max(words // MIN_SEGMENTS, 1), SEGMENT_WORDS)
    for chunk in batched(filter(len, batches), BATCHES_PER_FILTER):
        word_indices, masks = _word_index_and_mask(
            pa.concat_batches(chunk).column(0).to_numpy(), words
        )
        columns = _merge(word_indices, masks, np.zeros_like(masks))
        segments, starts = np.unique(columns[0] // segment_words, return_index=True)
        offsets = np.append(starts, len(columns[0])).astype(np.int32)
        list_columns = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        yield pa.record_batch(
            [segments, *list_columns], ["segment", "word", "once", "twice"]
        )


def _merge_segment(parts: pa.Table) -> pa.Table:
    word_indices, _, twice = _merge(
        *(pc.list_flatten(parts[name]).to_numpy() for name in ("word", "once", "twice"))
    )
    return pa.table({"word": word_indices[twice != 0], "twice": twice[twice != 0]})


def _merge(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the `once` and `twice` masks into one entry per distinct word index, sorted by index."""
    order = np.argsort(word_indices)
    word_indices, starts = np.unique(word_indices[order], return_index=True)
    once = once[order]
    twice = np.bitwise_or.reduceat(twice[order], starts)
    for bit in range(64):
        twice |= (np.add.reduceat(once >> bit & 1, starts) > 1).astype(np.int64) << bit
    return word_indices, np.bitwise_or.reduceat(once, starts), twice
