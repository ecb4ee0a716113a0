"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is hash-partitioned into shards, which are scanned round-robin, one per iteration (*stop*).
Single words are counted from the first stop. A longer phrase is activated at the stop after both its
prefix (all but the last word) and its suffix (all but the first) have reached the threshold, so all lengths
are counted concurrently. Each phrase is counted for exactly one full cycle, and the scan ends when none is active.

Candidates are never enumerated. Instead, a fixed-size activation schedule (`calendar`) is broadcast that
maps a phrase's hash to the stop from which its extensions are counted. A hash collision only activates a
phrase early or unnecessarily, since the counters are keyed by the full phrase. Because most phrases occur
only once, counters are shuffled in bundles: one row packs a block's phrases that share a shuffle key.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.llm.text_arrays import ragged_indices, hash_words, use_small_batches
from linelytics.llm.workspace import Workspace

# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
# Text is counted in blocks of this size. A task buffers at most `OPEN_BLOCKS` blocks' worth at a time.
BLOCK_BYTES = 4 << 20
OPEN_BLOCKS = 12
# Counters are hash-partitioned into one slice per this many corpus words. Each slice is merged in memory.
WORDS_PER_SLICE = 1_000_000
PHRASES_PER_BUNDLE = 4096

_NEVER_ACTIVE = np.iinfo(np.uint8).max
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {'\n' * len(SEGMENT_DELIMITERS)}".encode(),
)
_BLOCK_SCHEMA = (
    "shard int, lang string, seed bigint, words bigint, vocabulary binary, codes binary"
)
_SHUFFLE_KEYS = ("lang", "seed", "last_stop", "slice")
_BUNDLE_SCHEMA = "lang string, seed bigint, last_stop bigint, slice bigint, phrases binary, counts binary"
_MERGED_SCHEMA = f"{_BUNDLE_SCHEMA}, reached array<bigint>, finished array<struct<phrase: binary, n: bigint>>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PhraseCountConfig:
    """Phrase thresholds and scan tuning parameters. Tuning never affects the counts.

    More `shards` activate phrases sooner but merge the counters more often. The activation schedule
    takes `2 ** calendar_bits` bytes, and prunes well as long as it has several slots per frequent phrase.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 4
    calendar_bits: int = 25

    def __post_init__(self):
        if (
            min(self.min_count, self.max_words, self.shards) < 1
            or not 1 <= self.calendar_bits <= 30
        ):
            raise ValueError(
                f"{self} needs positive numbers and a calendar of at most 30 bits"
            )
        if self.max_words * self.shards >= _NEVER_ACTIVE:
            raise ValueError(f"{self} could take {_NEVER_ACTIVE} stops or more")


def count_frequent_phrases(
    texts: DataFrame, counting: PhraseCountConfig, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Count frequent phrases in non-null `(lang, text)` rows. The results are valid for the lifetime of the workspace.

    Returns `(lang, phrase, n, last_stop)` for every phrase that reaches the threshold, including single
    words, with the stop at which its cycle ended; and `(lang, words)`, the word count per language.
    """
    spark = texts.sparkSession
    use_small_batches(spark)
    sharded = texts.selectExpr(
        f"int(pmod(xxhash64(text), {counting.shards})) AS shard",
        "lang",
        "xxhash64(lang) AS seed",
        "binary(text)",
    )
    blocks = work.store(
        sharded.mapInArrow(_encode_blocks, _BLOCK_SCHEMA),
        split_by=["shard"],
        bulky=True,
    )
    (total_words,) = blocks.selectExpr("coalesce(sum(words), 0)").first()
    slices = total_words // WORDS_PER_SLICE + 1

    calendar = np.full(1 << counting.calendar_bits, _NEVER_ACTIVE, np.uint8)
    stop = 0
    final_stop = counting.shards - 1
    counters = None
    result_dfs = []
    while stop <= final_stop:
        broadcast_calendar = spark.sparkContext.broadcast(calendar)
        scan = partial(
            _count_active_phrases,
            stop=stop,
            calendar=broadcast_calendar,
            slices=slices,
            counting=counting,
        )
        bundles = blocks.where(f"shard = {stop % counting.shards}").mapInArrow(
            scan, _BUNDLE_SCHEMA
        )
        if counters is not None:
            bundles = bundles.union(
                counters.where("phrases IS NOT NULL").select(*bundles.columns)
            )
        prev_counters = counters
        counters = work.store(_merge_bundles(bundles, stop, counting), bulky=True)
        broadcast_calendar.destroy()
        if prev_counters is not None:
            work.discard(prev_counters)

        if _update_activation_schedule(calendar, counters, stop + 1):
            final_stop = stop + counting.shards
        if stop >= counting.shards - 1:
            final_counts = counters.selectExpr("lang", "inline(finished)", "last_stop")
            result_dfs.append(
                work.store(
                    final_counts.selectExpr(
                        "lang", "string(phrase) AS phrase", "n", "last_stop"
                    )
                )
            )
        stop += 1
    return reduce(DataFrame.union, result_dfs), blocks.groupBy("lang").agg(
        *to_columns("sum(words) AS words")
    )


def _encode_blocks(batches: Batches) -> Batches:
    """Buffer texts into blocks by shard and language, and tokenize each block once for reuse across scans."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in batches:
        for shard, lang, seed, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            key = shard, lang, seed
            buffers[key] += b"\n" + text
            buffered_bytes += len(text) + 1
            if buffered_bytes > OPEN_BLOCKS * BLOCK_BYTES:
                key = max(buffers, key=lambda k: len(buffers[k]))
            elif len(buffers[key]) < BLOCK_BYTES:
                continue
            buffered_bytes -= len(buffers[key])
            yield _encode_block(*key, buffers.pop(key))
    for key, text in buffers.items():
        yield _encode_block(*key, text)


def _encode_block(shard: int, lang: str, seed: int, text: bytearray) -> pa.RecordBatch:
    """Dictionary-encode the text against its own space-separated vocabulary. Code 0 marks a segment boundary."""
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE).replace(b"\n", b" \n ")], pa.binary()
    )
    # A block starts with a newline, so the empty string gets index 0 and the segment delimiter index 1.
    tokens = pc.split_pattern(normalized, b" ").flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    codes = token_ids[token_ids > 0] - 1
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "lang": [lang],
            "seed": [seed],
            "words": [np.count_nonzero(codes)],
            "vocabulary": _join_strings(
                tokens.dictionary, [1, len(tokens.dictionary)], b" "
            ),
            "codes": [codes.tobytes()],
        }
    )


def _count_active_phrases(
    batches: Batches,
    stop: int,
    calendar: Broadcast,
    slices: int,
    counting: PhraseCountConfig,
) -> Batches:
    """Yield bundled per-block counts of the phrases that are active at this stop."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        codes = np.frombuffer(block["codes"], np.int32)
        vocabulary = pc.split_pattern(pa.array([block["vocabulary"]]), b" ").flatten()
        word_hashes = hash_words([block["vocabulary"]]).values.take(codes)
        # Hash and activation stop of the phrase of the current length that starts at each position.
        hashes = np.full(len(codes), block["seed"], np.int64).view(np.uint64)
        first_stops = np.where(codes > 0, np.uint8(0), np.uint8(_NEVER_ACTIVE))
        for length, weight in enumerate(_position_weights(counting), 1):
            hashes += word_hashes[length - 1 :] * weight
            active = np.flatnonzero(
                (first_stops <= stop) & (first_stops > stop - counting.shards)
            )
            if len(active):
                positions, counts = _count_distinct_phrases(codes, active, length)
                shuffle_keys = first_stops[positions].astype(np.int64) * slices + (
                    hashes[positions] % slices
                ).astype(np.int64)
                order = np.argsort(shuffle_keys)
                words = (
                    vocabulary.take(codes[positions[order] + offset])
                    for offset in range(length)
                )
                phrases = pc.binary_join_element_wise(*words, b" ")
                bundle_starts, bundle_columns = _bundle_phrases(
                    phrases,
                    counts[order],
                    np.flatnonzero(np.diff(shuffle_keys[order])) + 1,
                )
                first_stop, slice_id = np.divmod(
                    shuffle_keys[order][bundle_starts], slices
                )
                lang_columns = {
                    name: pa.repeat(block[name], len(bundle_starts))
                    for name in ("lang", "seed")
                }
                key_columns = {
                    "last_stop": first_stop + counting.shards - 1,
                    "slice": slice_id,
                }
                yield pa.record_batch(lang_columns | key_columns | bundle_columns)
            if length < counting.max_words:
                extension_stops = np.maximum(
                    first_stops, calendar.value.take(_hash_slots(hashes, counting))
                )
                first_stops = np.maximum(extension_stops[:-1], extension_stops[1:])
                hashes = hashes[:-1]


def _count_distinct_phrases(
    codes: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative position and the count of each distinct phrase starting at `positions`."""
    phrase_ids = codes[positions].astype(np.int64)
    for offset in range(1, length):
        phrase_ids, _ = pd.factorize(
            phrase_ids * len(codes) + codes[positions + offset]
        )
    counts = np.bincount(phrase_ids)
    example_positions = np.empty(len(counts), np.int64)
    example_positions[phrase_ids] = positions
    return example_positions[counts > 0], counts[counts > 0]


def _merge_bundles(
    bundles: DataFrame, stop: int, counting: PhraseCountConfig
) -> DataFrame:
    """Sum the counters for each shuffle key, and rebundle them unless their cycle is complete.

    One extra row per key holds the schedule slots of the phrases that `reached` the threshold and,
    at their last stop, their `finished` counts.
    """

    def merge(group: pa.Table) -> pa.Table:
        group_key = {name: group[name][0] for name in _SHUFFLE_KEYS}
        is_last_stop = group_key["last_stop"].as_py() == stop
        encoded = (
            pc.split_pattern(group["phrases"].combine_chunks(), b"\n")
            .flatten()
            .dictionary_encode()
        )
        phrases = encoded.dictionary
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals,
            encoded.indices.to_numpy(),
            np.frombuffer(b"".join(group["counts"].to_pylist()), np.int64),
        )

        is_frequent = totals >= counting.min_count
        frequent = pa.StructArray.from_arrays(
            [phrases.filter(is_frequent), totals[is_frequent]], ["phrase", "n"]
        )
        reached_slots = _get_extensible_slots(
            frequent.field("phrase"), group_key["seed"].as_py(), counting
        )
        num_pending = 0 if is_last_stop else len(phrases)
        _, bundle_columns = _bundle_phrases(phrases[:num_pending], totals[:num_pending])
        finished = pa.ListArray.from_arrays(
            [0, len(frequent) if is_last_stop else 0], frequent
        )
        summary_row = pa.table(
            {
                "reached": pa.ListArray.from_arrays(
                    [0, len(reached_slots)], reached_slots
                ),
                "finished": finished,
            }
        )
        rows = pa.concat_tables(
            [pa.table(bundle_columns), summary_row], promote_options="default"
        )
        key_columns = {
            name: pa.repeat(value, len(rows)) for name, value in group_key.items()
        }
        return pa.table(key_columns | dict(zip(rows.column_names, rows.columns)))

    return bundles.groupBy(*_SHUFFLE_KEYS).applyInArrow(merge, _MERGED_SCHEMA)


def _update_activation_schedule(
    calendar: np.ndarray, counters: DataFrame, next_stop: int
) -> bool:
    """Set newly reached slots to `next_stop` in place, and return whether there were any.

    The slots are collected as a bitmap, so the driver receives at most a quarter of the schedule's size.
    """
    slots = counters.selectExpr("explode(reached) AS slot")
    bitmap = (
        slots.groupBy(*to_columns("slot >> 6 AS word"))
        .agg(*to_columns("bit_or(1L << int(slot & 63)) AS bits"))
        .toArrow()
    )
    bitmap_words = np.zeros(len(calendar) // 64 + 1, "<i8")
    bitmap_words[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy()
    is_new = np.unpackbits(
        bitmap_words.view(np.uint8), count=len(calendar), bitorder="little"
    ).view(bool)
    is_new &= calendar == _NEVER_ACTIVE
    calendar[is_new] = next_stop
    return is_new.any()


def _get_extensible_slots(
    phrases: pa.Array, seed: int, counting: PhraseCountConfig
) -> np.ndarray:
    """Return the schedule slots of the phrases that are short enough to be extended."""
    if not len(phrases):
        return np.empty(0, np.int64)
    word_hashes = hash_words(phrases.to_pylist())
    _, positions = ragged_indices(word_hashes.sizes)
    weighted_sums = np.add.reduceat(
        word_hashes.values * _position_weights(counting)[positions],
        word_hashes.firsts(),
    )
    return _hash_slots(weighted_sums + np.int64(seed).view(np.uint64), counting)[
        word_hashes.sizes < counting.max_words
    ]


def _position_weights(counting: PhraseCountConfig) -> np.ndarray:
    """Return the weight of each word position. A phrase's hash is its language seed plus the weighted sum of its word hashes."""
    return np.full(counting.max_words, _POSITION_HASH_MULTIPLIER).cumprod()


def _hash_slots(hashes: np.ndarray, counting: PhraseCountConfig) -> np.ndarray:
    return (hashes >> (64 - counting.calendar_bits)).view(np.int64)


def _bundle_phrases(
    phrases: pa.Array, counts: np.ndarray, cuts: np.ndarray = ()
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the bundles' start offsets and their `phrases` and `counts` columns. No bundle spans an offset in `cuts`."""
    starts = np.union1d(np.arange(0, len(phrases), PHRASES_PER_BUNDLE), cuts).astype(
        np.int32
    )
    offsets = np.append(starts, np.int32(len(phrases)))
    packed_counts = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets * 8), pa.py_buffer(counts)],
    )
    return starts, {
        "phrases": _join_strings(phrases, offsets, b"\n"),
        "counts": packed_counts,
    }


def _join_strings(
    values: pa.Array, offsets: np.ndarray | list[int], separator: bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)
