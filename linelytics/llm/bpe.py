"""Streaming byte-level BPE encoder and decoder whose memory use is independent of input length.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that applying a merge
list requires only bounded lookahead.
"""

import codecs
import re
import sys
from array import array
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

# Pieces (pre-tokens) up to this length are cached, with at most `PIECE_CACHE_SIZE` entries.
SHORT_PIECE_LENGTH = 48
PIECE_CACHE_SIZE = 400_000
# Maximum pre-tokenizer lookahead past the end of a piece, needed to recognise contractions such as 'll.
SPLIT_LOOKAHEAD = 2

_NO_MERGE = sys.maxsize
_MAX_BMP_CODE_POINT = 0xFFFF

CodeRanges = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer definition: token bytes by id, `(left, right, merged)` merges by rank, and pre-tokenization rules."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    special_ids: dict[str, int]
    letters: CodeRanges
    numbers: CodeRanges
    spaces: CodeRanges

    @cached_property
    def lookahead(self) -> int:
        """The maximum number of trailing bytes that may be tokenized differently once more input arrives.

        A difference starts at the end and propagates one token to the left with each merge that applies
        in only one of two continuations. `max_distance[t]` is the farthest it can have propagated while
        token t begins at its left edge. Merges apply in order, so one pass over the list computes it.
        """
        max_distance = Counter()
        for left, right, merged in self.merges:
            max_distance[left] = max_distance[merged] = max(
                max_distance[left], len(self.tokens[left]) + max_distance[right]
            )
        return max(max_distance.values(), default=0)

    def splitter(self, max_code_point: int) -> re.Pattern:
        """Compile the pre-tokenization regex for text up to `max_code_point`. Merges never cross piece boundaries."""
        letter, number, space = (
            "".join(
                rf"\U{first:08x}-\U{last:08x}"
                for first, last in ranges
                if first <= max_code_point
            )
            for ranges in (self.letters, self.numbers, self.spaces)
        )
        return re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )


class _BpeMerger(dict):
    """Applies BPE merges. Also acts as a cache that maps a complete piece to its packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._lookahead = vocabulary.lookahead
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._window = 2 * (self._lookahead + max(self._lengths))
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._merged = [merged for _, _, merged in vocabulary.merges]
        self._byte_ids = [vocabulary.tokens.index(bytes([byte])) for byte in range(256)]

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > SHORT_PIECE_LENGTH:
            return self.finish(piece.encode())
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        packed = self[piece] = _pack_ids(self._merge(piece.encode()))
        return packed

    def advance(self, data: bytes) -> tuple[bytes, bytes]:
        """Encode a piece prefix, returning the ids no further input can change and at most one window of leftover bytes."""
        stable_ids, start = array("i"), 0
        while len(data) - start > self._window:
            stable_end = start + self._window - self._lookahead
            for token_id in self._merge(data[start : start + self._window]):
                if start + self._lengths[token_id] > stable_end:
                    break
                stable_ids.append(token_id)
                start += self._lengths[token_id]
        return stable_ids.tobytes(), data[start:]

    def finish(self, data: bytes) -> bytes:
        stable_ids, remainder = self.advance(data)
        return stable_ids + _pack_ids(self._merge(remainder))

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly merge the lowest-rank adjacent pair, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        ids = [None, *map(self._byte_ids.__getitem__, data), None]
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            ids[index] = merged = self._merged[rank]
            del ids[index + 1], ranks[index]
            ranks[index - 1] = get_rank((ids[index - 1], merged), _NO_MERGE)
            ranks[index] = get_rank((merged, ids[index + 1]), _NO_MERGE)
        return ids[1:-1]


class StreamEncoder:
    """Incrementally encodes text chunks of any size, emitting token ids as soon as they are stable.

    Between chunks it buffers a few characters whose piece boundary is not yet known and, within a
    very long piece, one window of bytes. Ids are returned packed as 32-bit integers.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merger = _BpeMerger(vocabulary)
        # Character classes are several times faster without the supplementary planes.
        self._split_basic = vocabulary.splitter(_MAX_BMP_CODE_POINT).findall
        self._split_any = vocabulary.splitter(sys.maxunicode).findall
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._margin = max(map(len, longest_first), default=0) + SPLIT_LOOKAHEAD
        self._undecided, self._open_piece = "", b""

    @property
    def held_bytes(self) -> int:
        """The number of input bytes buffered but not yet emitted."""
        return len(self._undecided.encode()) + len(self._open_piece)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode a chunk and return the newly stable ids. `final` flushes the buffer so the encoder can be reused."""
        text = self._undecided + chunk
        stable_end = len(text) if final else len(text) - self._margin
        output, start = [], 0
        for match in self._specials.finditer(text):
            if match.start() > stable_end:
                break
            output += self._close(self._split(text[start : match.start()])), _pack_ids(
                [self._special_ids[match[0]]]
            )
            start = match.end()

        pieces, pending = self._split(text[start:]), ""
        # Also buffer a piece that ends exactly at `stable_end`: a special token could still change its boundary.
        while pieces and not final and len(pending) <= self._margin:
            pending = pieces.pop() + pending
        output.append(self._close(pieces))
        if (overflow := len(pending) - 2 * self._margin) > 0:
            stable_ids, self._open_piece = self._merger.advance(
                self._open_piece + pending[:overflow].encode()
            )
            output.append(stable_ids)
        self._undecided = pending[max(overflow, 0) :]
        return b"".join(output)

    def _split(self, text: str) -> list[str]:
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return self._split_basic(text) if is_bmp else self._split_any(text)

    def _close(self, pieces: list[str]) -> bytes:
        """Encode complete pieces. The first one completes the buffered partial piece, if there is one."""
        if self._open_piece and pieces:
            prefix, self._open_piece = self._open_piece, b""
            return self._merger.finish(prefix + pieces[0].encode()) + self._close(
                pieces[1:]
            )
        return b"".join(map(self._merger.__getitem__, pieces))


class StreamDecoder:
    """Incrementally decodes token ids, fed in chunks of any size, into text.

    Between chunks it buffers up to three bytes of an incomplete UTF-8 character. Invalid byte
    sequences are replaced with U+FFFD, and null or unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = dict(enumerate(vocabulary.tokens))
        self._incomplete = b""

    def feed(self, ids: Iterable[int | None], final: bool = False) -> str:
        data = self._incomplete + b"".join(map(self._tokens.get, ids, repeat(b"")))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._incomplete = data[consumed:]
        return text


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
