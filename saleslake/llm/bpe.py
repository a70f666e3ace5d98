"""Byte-level byte-pair encoding and decoding with a rank file.

A text is cut into pre-tokens by a split pattern, and each pre-token is merged on its own: the
pair of neighbours whose joined bytes have the lowest rank becomes one token, the leftmost first,
until no pair has a rank.

`RankQueue` finds the next merge without scanning.  It keeps one bucket of positions per rank and
a two-level bitmap of the buckets in use; the lowest set bit is the next rank.  A position whose
pair has changed since it was put in is skipped.  The work therefore grows with the number of
merges and not with the square of a pre-token's length.  Many pre-tokens share one queue, as
merges in one never touch another, so a bucket often holds many merges that are done at once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.text import text_groups

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 100_000  # words that a task keeps with their ids, or a few more
PIECE_BYTES = 2 << 20  # of text that is encoded at once
AT_ONCE = 24  # from this size on, a bucket's merges are done as arrays; the result is the same


def rank_file(folder: str | None = None) -> str:
    """The path of the rank file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class RankQueue:
    """Positions by rank, lowest rank first."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int] | None] = [None] * ranks
        self.bits = [0] * (ranks // 64 + 1)
        self.summary = 0  # bit i: bits[i] is not 0

    def fill(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        self.bits[rank >> 6] |= 1 << (rank & 63)
        self.summary |= 1 << (rank >> 6)

    def put(self, rank: int, position: int) -> None:
        if (bucket := self.buckets[rank]) is None:
            self.fill(rank, [position])
        else:
            bucket.append(position)

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions from left to right; they leave the queue."""
        block = (self.summary & -self.summary).bit_length() - 1
        word = self.bits[block]
        low = word & -word
        rank = (block << 6) + low.bit_length() - 1
        self.bits[block] = word ^ low
        if word == low:
            self.summary ^= 1 << block
        positions, self.buckets[rank] = self.buckets[rank], None
        positions.sort()
        return rank, positions


class Merges:
    """The tokens of some pre-tokens as one linked list, while they are merged.

    `data` holds the pre-tokens' bytes and `ends` where each of them ends.  A token stands at the
    position of its first byte.  The position after the last stands for "no neighbour".
    """

    def __init__(self, encoder: BytePairEncoder, data: np.ndarray, ends: np.ndarray):
        n = len(data)
        self.encoder, self.ends = encoder, ends
        self.ids = np.append(encoder.of_byte[data], encoder.size).astype(np.int32)  # -1: part of an earlier token
        self.after, self.before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        self.after[ends - 1] = n
        self.before[0] = self.before[ends] = n
        self.rank = np.full(n + 1, -1, dtype=np.int32)  # of the pair that begins at a position
        self.rank[: n - 1] = encoder.byte_pairs[data[:-1], data[1:]]
        self.rank[ends - 1] = -1
        self.queue = RankQueue(encoder.size)
        order = np.argsort(self.rank, kind="stable")[np.count_nonzero(self.rank < 0) :]
        cuts = [*np.flatnonzero(np.diff(self.rank[order], prepend=-1)).tolist(), len(order)]
        for a, b in zip(cuts, cuts[1:]):
            self.queue.fill(int(self.rank[order[a]]), order[a:b].tolist())

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge all there is; the ids of all tokens, and how many there are up to each pre-token's end."""
        while self.queue.summary:
            rank, positions = self.queue.take()
            (self._many if len(positions) >= AT_ONCE else self._few)(rank, positions)
        stays = self.ids[:-1] >= 0
        return self.ids[:-1][stays], np.cumsum(stays)[self.ends - 1]

    def _few(self, rank: int, positions: list[int]) -> None:
        """Merge the pairs of one rank, one after the other."""
        ids, after, before, current = map(memoryview, (self.ids, self.after, self.before, self.rank))
        pairs, base, put = self.encoder.pairs, self.encoder.base, self.queue.put
        for at, i in enumerate(positions):
            if current[i] != rank:
                continue  # stale: one of the two has merged with another neighbour
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone], current[gone], after[i], before[right] = rank, -1, -1, right, i
            new_right = current[i] = pairs.get(rank * base + ids[right], -1)
            new_left = current[left] = pairs.get(ids[left] * base + rank, -1)
            if new_right >= 0:
                put(new_right, i)
            if new_left >= 0:
                put(new_left, left)
            if 0 <= new_right < rank or 0 <= new_left < rank:  # a better pair came up: the rest of this rank waits
                for later in positions[at + 1 :]:
                    put(rank, later)
                break

    def _many(self, rank: int, positions: list[int]) -> None:
        """The same for many pairs at once."""
        ids, after, before, put = self.ids, self.after, self.before, self.queue.put
        live = np.array(positions)
        at = live = live[self.rank[live] == rank]
        if not len(at):
            return
        gone = after[at]
        overlaps = np.append(False, gone[:-1] == at[1:])
        if overlaps.any():  # of pairs that share tokens, every second one goes
            index = np.arange(len(at))
            goes = (index - np.maximum.accumulate(np.where(overlaps, 0, index))) % 2 == 0
            at, gone = at[goes], gone[goes]
        right, left = after[gone], before[at]
        beside = np.append(False, left[1:] == gone[:-1])  # the token before is the merge before
        new_left = self.encoder.joined(np.where(beside, rank, ids[left]), rank)
        new_right = self.encoder.joined(rank, ids[right])
        better = (new_left >= 0) & (new_left < rank) | (new_right >= 0) & (new_right < rank)
        if better.any():  # within a pre-token, what follows a merge that brings up a better pair waits
            piece = np.searchsorted(self.ends, at, side="right")
            earlier = np.cumsum(better) - better
            waits = earlier > earlier[np.searchsorted(piece, piece)]
            for later in live[np.isin(np.searchsorted(self.ends, live, side="right"), piece[waits])].tolist():
                put(rank, later)
            at, gone, right, left, beside, new_left, new_right = (x[~waits] for x in (at, gone, right, left, beside, new_left, new_right))
        new_right[:-1][beside[1:]] = new_left[1:][beside[1:]]
        ids[at], ids[gone], self.rank[gone], after[at], before[right] = rank, -1, -1, right, at
        left, new_left = left[~beside], new_left[~beside]
        self.rank[at], self.rank[left] = new_right, new_left
        for new, where in ((new_right, at), (new_left, left)):
            ranked = new >= 0
            for one, position in zip(new[ranked].tolist(), where[ranked].tolist()):
                put(one, position)


class BytePairEncoder:
    """Encode and decode with the ranks of one file; a token's id is its rank.

    The split pattern must leave out no character, and a space before other than white space must
    always start a pre-token.  What lies between two such spaces is encoded once and then looked up.
    """

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        self.base = self.size + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        #: left id * base + right id -> rank of the joined bytes
        self.pairs = {
            ranks[token[:cut]] * self.base + ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        }
        #: the same as sorted arrays, with an end that no pair reaches
        self.pair_keys = np.array([*sorted(self.pairs), self.base**2])
        self.pair_ranks = np.array([*map(self.pairs.get, self.pair_keys[:-1].tolist()), -1])
        #: the same by the values of two bytes
        self.byte_pairs = self.joined(self.of_byte[:, None], self.of_byte[None, :])
        self.split = regex.compile(pattern).findall
        self.blank_after_space = re.compile(r" (?=\s|\Z)").search
        self.split_spaced = re.compile(r" (?=\S)").split
        self.known: dict[str, bytes] = {}  # by what follows a space, up to the next: 32-bit ids

    def joined(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """The ranks of pairs of ids, -1 for those without."""
        keys = np.asarray(left, dtype=np.int64) * self.base + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def _runs(self, text: str) -> list[str]:
        """Cut a text at each space before other than white space."""
        return self.split_spaced(text) if self.blank_after_space(text) else text.split(" ")

    def _encode_runs(self, spaced: list[str], first: list[str]) -> list[bytes]:
        """The ids of some runs of text that follow a space, which counts, and of some that don't."""
        text = "".join([" " + run for run in spaced])
        pieces = [*self.split(text), *chain.from_iterable(map(self.split, first))]
        if not pieces:
            return [b""] * len(first)
        data = (text + "".join(first)).encode()
        run_ends = np.cumsum([*[len(run) + 1 for run in spaced], *map(len, first)])
        piece_ends = np.cumsum([*map(len, pieces)])
        byte_ends = piece_ends if len(data) == piece_ends[-1] else np.cumsum([len(piece.encode()) for piece in pieces])
        ids, token_ends = Merges(self, np.frombuffer(data, dtype=np.uint8), byte_ends).run()
        ends = np.append(0, token_ends)[np.searchsorted(piece_ends, run_ends, side="right")] * 4
        ids, ends = ids.tobytes(), ends.tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_packed(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as 32-bit integers; none for null and empty texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        runs = [self._runs(text or "") for text in texts]
        first = [own[0] for own in runs]
        for own in runs:
            del own[0]
        new = [*set(chain.from_iterable(runs)).difference(self.known)]
        encoded = self._encode_runs(new, first)
        self.known.update(zip(new, encoded))
        return [b"".join([start, *map(self.known.__getitem__, own)]) for start, own in zip(encoded[len(new) :], runs)]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The token ids of each text; none for null and empty texts."""
        return [np.frombuffer(ids, dtype=np.int32).tolist() for ids in self.encode_packed(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per file and Python process; its tables take some seconds to build."""
    return BytePairEncoder(path)


def encode(docs: DataFrame, path: str | None = None, keep_text: bool = True) -> DataFrame:
    """Add `token_ids`, the ids of the whole `text`; without `keep_text`, `text` is left out.

    `path` names the rank file, which every executor must be able to read.  Strings that look
    like special tokens are ordinary text.  A column named `token_ids` is replaced.
    """
    path = path or rank_file()
    docs = docs.drop("token_ids")
    columns = [c for c in docs.columns if keep_text or c != "text"]
    schema = docs.select(columns).withColumn("token_ids", F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = None
        for batch in text_groups(batches, PIECE_BYTES):
            used = encoder(path)
            packed = used.encode_packed(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], ids], [*columns, "token_ids"])
        if used:
            used.known.clear()  # the process lives on and needs its memory for other work
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add `decoded`, the bytes that `token_ids` stand for; null ids give no bytes."""
    path = path or rank_file()
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = some.column("token_ids")
                ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
                flat = ids.flatten().to_numpy()
                texts = [encoder(path).decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], [*some.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
