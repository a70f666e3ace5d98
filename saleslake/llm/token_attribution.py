"""Count the tokens of each section of a document without encoding the sections apart.

A tokenizer gives other tokens for a section alone than for the same section within its document.
So the whole document is encoded once, every token gets its span of bytes, and the spans are
joined with those of the sections.  A token that crosses a boundary goes to one section by an
explicit rule: `first` (where it starts), `last` (where it ends) or `most` (where most of its
bytes lie; the first of equals).  The counts of a document therefore always add up to its tokens.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from saleslake.llm.bpe import SPLIT_PATTERN, rank_file
from saleslake.llm.text import text_groups

RULES = ("first", "last", "most")
SCHEMA = "doc_id bigint, section int, start_byte bigint, end_byte bigint, n_tokens bigint, n_crossing bigint"


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file and the number of bytes of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether it crosses into another.

    Both arrays hold the exclusive ends of spans that follow one another from 0.
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    if rule == "first":
        return first, first != last
    if rule == "last":
        return last, first != last
    chosen = first.copy()
    for i in np.flatnonzero(first != last):  # few: most tokens lie within one section
        a, b = first[i], last[i]
        cuts = np.clip(np.concatenate([[starts[i]], section_ends[a : b + 1]]), starts[i], token_ends[i])
        chosen[i] = a + int(np.argmax(np.diff(cuts)))
    return chosen, first != last


def section_ends(text: bytes, separator: bytes = b"\n") -> np.ndarray:
    """The ends of the pieces of a text, each with the separator that closes it."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends = np.flatnonzero(data == separator[0]) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def tokens_by_section(docs: DataFrame, path: str | None = None, rule: str = "most") -> DataFrame:
    """One row per document and line: its bytes, its tokens, and how many of them cross a boundary.

    A text that is null or empty has one section without tokens.  An empty line is a section of
    its own line feed.  Repeated documents give repeated rows.  Only `doc_id` is carried.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = path or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sizes = _tokenizer(path)
        for batch in text_groups(batches):
            ids, parts = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, batch.column("text").to_pylist()):
                ends = section_ends((text or "").encode())
                tokens = np.cumsum(sizes[np.array(tokenizer.encode_ordinary(text or ""), dtype=np.int64)])
                own, crossing = allocate(tokens, ends, rule) if len(tokens) else (np.zeros(0, np.int64), np.zeros(0, bool))
                n = len(ends)
                parts.append((
                    [doc_id] * n, np.arange(n, dtype=np.int32), np.concatenate([[0], ends[:-1]]), ends,
                    np.bincount(own, minlength=n), np.bincount(own[crossing], minlength=n),
                ))
            if parts:
                columns = [pa.array([x for p in parts for x in p[0]], pa.int64()), pa.array(np.concatenate([p[1] for p in parts]), pa.int32())]
                columns += [pa.array(np.concatenate([p[k] for p in parts]), pa.int64()) for k in range(2, 6)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "start_byte", "end_byte", "n_tokens", "n_crossing"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
