"""Flat NumPy representations of text, for vectorized processing of many documents without per-word loops."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in chunks of about this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 64
SPACE = ord(" ")
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array with one row per text: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def firsts(self) -> np.ndarray:
        """Return the start offset of each non-empty row."""
        return self.offsets[:-1][self.sizes > 0]

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, for a ragged array with these row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    Executors and their Python workers retain the buffers of their largest batch, and Spark's default is 64 MiB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def runs(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole UTF-8 encoded texts, treating null as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    cumulative_bytes = np.cumsum(
        pc.binary_length(encoded).to_numpy() + ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        if start < stop:
            yield encoded[start:stop].to_pylist()


def map_texts(
    func: Callable[[list[bytes]], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to the `text` column in an Arrow UDF, one chunk of texts at a time."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in runs(batch)])

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and it runs twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(text)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_words(texts: list[bytes]) -> Ragged:
    """Compute a 64-bit hash of each space-separated word, reading it in 8-byte blocks."""
    data = b" " + b" ".join(texts) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    block_counts = (lengths + 7) >> 3
    word_idx, block_idx = ragged_indices(block_counts)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = (
        uint64_windows[starts[word_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    sums = np.add.reduceat(
        mix_hash64(blocks + block_idx.astype(np.uint64) * _GOLDEN),
        sizes_to_offsets(block_counts)[:-1],
    )

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return Ragged(
        mix_hash64(sums + lengths.astype(np.uint64)),
        np.searchsorted(starts, text_starts),
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles. Shorter non-empty texts give one shingle."""
    padding = width - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(words.sizes - padding, words.sizes > 0)
    text_idx, shingle_idx = ragged_indices(shingle_counts)
    starts = words.offsets[text_idx] + padding * text_idx + shingle_idx
    hashes = padded[starts]
    for offset in range(1, width):
        hashes = hashes * _GOLDEN + padded[starts + offset]

    shingles = Ragged(mix_hash64(hashes), sizes_to_offsets(shingle_counts))
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.firsts()] = True
    return shingles.where(is_first_occurrence)


def letter_code_points(texts: list[bytes]) -> Ragged:
    """Return the code points of each text's lowercased words (letters and marks only), with one space around each word."""
    lowercased = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    letters = [
        code
        for code in np.flatnonzero(counts).tolist()
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    translation_table = np.full(len(counts), SPACE, np.uint32)
    translation_table[letters] = letters

    normalized = Ragged(
        translation_table.take(code_points),
        sizes_to_offsets([len(text) for text in lowercased]),
    )
    in_word = normalized.values != SPACE
    mask = in_word | np.roll(in_word, 1)
    mask[normalized.firsts()] = True
    return normalized.where(mask)
