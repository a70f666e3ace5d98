"""Score texts with a Katz backoff n-gram model that is counted, stored and applied on Spark.

The probability of a word after a history is its Good-Turing discounted share of what followed
that history in training.  A word that never followed it gets the probability after the history
without its first word, times a backoff weight.  The weight of a history is what the discounts
left over, divided by what the shorter history gives to all words not seen after the longer one,
so the probabilities of all words after any history add up to exactly 1.

The work is done on blocks of documents.  `read_blocks` turns words into 64-bit hashes.
`count_grams` sends the distinct n-grams of each block to tables partitioned by a range of
hashes; they are counted there, and every block gets the counts of its own n-grams back.
`evaluate` then walks every token from the longest history down, and sums up what the backoff
weights need; `backoff_weights` answers each block in the same way.  Only n-grams that a block
holds, each once, cross the network, so frequent words and repeated documents weigh little.

Every n-gram of a training text has been seen, so only held-out texts back off.  Weights are
therefore made for the histories that some held-out text contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.text import free_space, lower_words, mixed_hash, packed, stored, text_groups, unpacked, word_hashes, written
from saleslake.session import work_dir

START, END = np.uint64(2), np.uint64(1)
BLOCK_TOKENS = 600_000  # a task holds some twenty arrays of this length
RANGE_TOKENS = 3_000_000
PARTS = 4  # blocks and ranges are exchanged in so many parts, one after the other, to save disk
DISCOUNTED = 5  # counts above this are taken as they are, but for `KEPT_BACK`
KEPT_BACK = 0.1

BLOCKS = "block string, tokens bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, dictionary binary, codes binary"
COUNTS = "kind string, gram_order int, range int, block string, grams binary, counts binary, summary array<bigint>"
EVALUATED = "kind string, block string, gram_order int, range int, asked binary, data binary"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
SCORE_TYPES = (np.int64, np.bool_, np.int64, np.int64, np.float64, np.float64)


@dataclass(frozen=True)
class Statistics:
    """What is known of all n-grams of one order: tokens, distinct n-grams, discounts by count."""

    tokens: int
    distinct: int
    discounts: np.ndarray
    unseen: float  # the share that the discounts take from all n-grams together

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """The factor by which the share of an n-gram with this count shrinks."""
        return np.where(counts > DISCOUNTED, 1 - KEPT_BACK / np.maximum(counts, 1), self.discounts[np.minimum(counts, DISCOUNTED)])


def good_turing(of_count: list[int]) -> np.ndarray:
    """Discount factors for the counts 0 to `DISCOUNTED`; of_count[r - 1] n-grams occur r times.

    Where a small corpus gives no usable factor between 0 and 1, half an occurrence is kept back.
    """
    n = [0, *of_count]
    factors = np.ones(DISCOUNTED + 1)
    shared = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - shared) / (1 - shared) if n[r] and shared < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def read_blocks(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of about `block_tokens` tokens from rows of (doc_id, held_out, text).

    Words are lower-cased (A-Z); every text, also a null or empty one, ends with one more token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, hashes, made = [], [], [], 0
        task = TaskContext.get().partitionId()

        def block() -> pa.RecordBatch:
            words, codes, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            by_frequency = np.argsort(-times, kind="stable")  # small codes for frequent words compress best
            codes = np.argsort(by_frequency)[codes]
            row = {
                "block": f"{task}-{made}", "tokens": len(codes), "doc_ids": ids, "held_out": held, "lengths": [len(h) for h in hashes],
                "dictionary": packed(words[by_frequency]), "codes": packed(codes.astype(np.uint32)),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([
            ("block", pa.string()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
            ("lengths", pa.list_(pa.int32())), ("dictionary", pa.binary()), ("codes", pa.binary()),
        ])
        size = 0
        for batch in text_groups(batches, 1 << 20):
            ids += batch.column("doc_id").to_pylist()
            held += batch.column("held_out").to_pylist()
            for text in batch.column("text").to_pylist():
                hashes.append(np.append(word_hashes(lower_words(text)), END))
                size += len(hashes[-1])
            if size >= block_tokens:
                yield block()
                ids, held, hashes, made, size = [], [], [], made + 1, 0
        if ids:
            yield block()

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, BLOCKS)


def _grams(block: dict, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each position of a block, by order; the document and kind of each position.

    Before every document stands one position for the start of its text, of which the history
    of its first words is made.  The last array is False there.
    """
    words = unpacked(block["dictionary"], np.uint64)[unpacked(block["codes"], np.uint32)]
    lengths = np.asarray(block["lengths"], dtype=np.int64)
    document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    first = np.cumsum(lengths + 1) - lengths - 1
    real = np.ones(len(document), dtype=bool)
    real[first] = False
    grams = [np.full(len(document), START)]
    grams[0][real] = words
    for _ in range(1, order):
        longer = mixed_hash(np.concatenate([[START], grams[-1][:-1]]), grams[0])
        longer[first] = START  # the start of a text is the same history at every length
        grams.append(longer)
    return grams, document, real


def _ranges(sorted_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits equal ranges of hashes begins and ends in a sorted array."""
    inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, inner), [len(sorted_hashes)]])


def count_grams(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """Count the n-grams of `order` words in the training documents of all blocks.

    Rows of kind `table` hold the n-grams of a range with their counts; rows of kind `answer`
    hold, for one block and range, the counts of the block's own n-grams in order of their hash.
    Sent and answered counts are doubled, plus 1 where a held-out document has the n-gram.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                grams, document, _ = _grams(block, order)
                del grams[:-1]
                training = ~np.asarray(block["held_out"], dtype=bool)[document]
                distinct, own = np.unique(grams.pop(), return_inverse=True)
                in_held_out = np.bincount(own[~training], minlength=len(distinct)) > 0
                counts = (2 * np.bincount(own[training], minlength=len(distinct)) + in_held_out).astype(np.uint32)
                cuts = _ranges(distinct, bits)
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _, _ in parts], pa.int32()), pa.array([block["block"]] * len(parts)),
                    pa.array([packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary()),
                ], ["range", "block", "grams", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        r = part["range"][0].as_py()
        distinct, own = np.unique(np.concatenate([np.cumsum(unpacked(g.as_py(), np.uint64)) for g in part["grams"]]), return_inverse=True)
        sent = [unpacked(c.as_py(), np.uint32) for c in part["counts"]]
        ends, sent = np.cumsum([len(c) for c in sent]).tolist(), np.concatenate(sent)
        counts = np.bincount(own, weights=sent >> 1).astype(np.int64)
        answered = 2 * counts + (np.bincount(own, weights=sent & 1) > 0)
        answers = [packed(answered[own[a:b]]) for a, b in zip([0, *ends], ends)]
        seen = counts > 0
        tokens = counts[seen & (distinct != START)]
        summary = [int(tokens.sum()), len(tokens), *np.bincount(tokens[tokens <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]
        n = len(answers)
        return pa.table({
            "kind": ["table", *["answer"] * n], "gram_order": pa.array([order] * (n + 1), pa.int32()), "range": pa.array([r] * (n + 1), pa.int32()),
            "block": pa.array([None, *part["block"].to_pylist()], pa.string()),
            "grams": pa.array([packed(np.diff(distinct[seen], prepend=np.uint64(0))), *[None] * n], pa.binary()),
            "counts": pa.array([packed(counts[seen]), *answers], pa.binary()), "summary": pa.array([summary, *[None] * n], pa.list_(pa.int64())),
        })

    sent = blocks.mapInArrow(send, "range int, block string, grams binary, counts binary")
    return sent.groupBy("range").applyInArrow(add_up, COUNTS)


def statistics(counts: DataFrame, order: int) -> list[Statistics]:
    """Totals over the tables of each order: a few numbers per order reach the driver."""
    size = DISCOUNTED + 3
    sums = counts.where("kind = 'table'").groupBy("gram_order").agg(*[F.sum(F.get("summary", F.lit(i))).alias(f"s{i}") for i in range(size)])
    by_order = {row["gram_order"]: [row[f"s{i}"] for i in range(size)] for row in sums.collect()}
    known = []
    for tokens, distinct, *of_count in (by_order.get(m, [0] * size) for m in range(1, order + 1)):
        discounts, low = good_turing(of_count), of_count[:DISCOUNTED]
        taken = sum((1 - discounts[r]) * r * n for r, n in enumerate(low, 1)) + KEPT_BACK * (distinct - sum(low))
        known.append(Statistics(tokens, distinct, discounts, taken / tokens if tokens else 1.0))
    return known


def evaluate(blocks: DataFrame, counts: DataFrame, known: list[Statistics], bits: int) -> DataFrame:
    """Score every token of every block, from the longest history down.

    A row of kind `scores` holds the scores of a block's documents without backoff weights, and
    which documents wait for which weights.  Rows of kind `history` hold, for a block and range,
    the histories whose weights it asks for and its part of the shares that weights are made of.
    """
    order, unigrams = len(known), known[0]

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = own.to_pylist()[0]
        name, held = block["block"], np.asarray(block["held_out"], dtype=bool)
        grams, document, real = _grams(block, order)
        lasts, training = np.flatnonzero(real), ~held[document]
        found, needed, given = [], [], answers.select(["gram_order", "range", "counts"]).sort_by([("gram_order", "ascending"), ("range", "ascending")])
        for m, hashes in enumerate(grams, 1):
            back = np.concatenate([unpacked(c.as_py(), np.int64) for o, c in zip(given["gram_order"].to_pylist(), given["counts"]) if o == m])
            back = back[np.unique(hashes, return_inverse=True)[1]]
            found.append(back >> 1)
            needed.append((back & 1).astype(bool))
        seen_mass = unigrams.discounted(found[0]) * found[0] / max(unigrams.tokens, 1)
        # all unknown words together get what the discounts on single words leave
        share = np.where(found[0] > 0, seen_mass, unigrams.unseen)
        shares = {}
        del back, seen_mass
        waiting = np.zeros((order + 1, len(document)), dtype=bool)
        for m in range(2, order + 1):
            count, history = found[m - 1], np.concatenate([[0], found[m - 2][:-1]])
            context = np.concatenate([[START], grams[m - 2][:-1]])
            seen = (count > 0) & real
            discounted = known[m - 1].discounted(count)
            longer = discounted * count / np.maximum(history, 1)
            learned = np.flatnonzero(seen & training & np.concatenate([[False], needed[m - 2][:-1]]))
            contexts, at = np.unique(context[learned], return_inverse=True)
            left = np.bincount(at, weights=((1 - discounted) / np.maximum(history, 1))[learned], minlength=len(contexts))
            covered = np.bincount(at, weights=(share / np.maximum(count, 1))[learned], minlength=len(contexts))
            shares[m] = contexts, left, covered
            waiting[2 : m] &= ~seen  # a token seen after the longer history needs no weight of a shorter one
            waiting[m] = ~seen & real & (history > 0)
            share = np.where(seen, longer, share)
            del count, history, context, seen, discounted, longer, learned, at  # each is as long as the block
        histories, places, weights, n_asked = [], [], [], 0
        for m, (contexts, left, covered) in shares.items():
            at = np.flatnonzero(waiting[m])
            asked, number = np.unique(np.concatenate([[START], grams[m - 2][:-1]])[at], return_inverse=True)
            places.append(document[at])
            weights.append(number + n_asked)
            n_asked += len(asked)
            asked_cuts, cuts = _ranges(asked, bits), _ranges(contexts, bits)
            for r, (i, j, a, b) in enumerate(zip(asked_cuts, asked_cuts[1:], cuts, cuts[1:])):
                if j > i or b > a:
                    data = _joined(np.diff(contexts[a:b], prepend=np.uint64(0)), _rounded(left[a:b], 24), _rounded(covered[a:b], 16))
                    histories.append(("history", name, m, r, packed(np.diff(asked[i:j], prepend=np.uint64(0))) if j > i else None, data))
        base = np.log10((found[0] + 0.1) / (unigrams.tokens + 0.1 * (unigrams.distinct + 1)))
        total = lambda values: np.bincount(document[lasts], weights=values[lasts], minlength=len(held))
        scores = (block["doc_ids"], held, block["lengths"], total(found[0] > 0), total(base), total(np.log10(share)))
        waits = (np.concatenate(x).astype(np.uint32) if x else np.zeros(0, np.uint32) for x in (places, weights))
        data = _joined(*(np.asarray(x, dtype=kind) for x, kind in zip(scores, SCORE_TYPES)), *waits)
        columns = zip(("scores", name, None, None, None, data), *histories)
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["kind", "block", "gram_order", "range", "asked", "data"])

    answers = counts.where("kind = 'answer'").select("block", "gram_order", "range", "counts")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, EVALUATED)


def _rounded(values: np.ndarray, bits: int) -> np.ndarray:
    """The values without their last `bits` of 52 binary places, which are then nothing to store."""
    return (values.view(np.uint64) + np.uint64(1 << bits - 1) >> np.uint64(bits) << np.uint64(bits)).view(np.float64)


def _joined(*arrays: np.ndarray) -> bytes:
    """Several packed arrays in one value, each after its length in bytes."""
    return b"".join(len(data).to_bytes(4, "little") + data for data in map(packed, arrays))


def _parted(data: bytes, *kinds: type) -> list[np.ndarray]:
    arrays, at = [], 0
    for kind in kinds:
        size = int.from_bytes(data[at : at + 4], "little")
        arrays.append(unpacked(data[at + 4 : at + 4 + size], kind))
        at += 4 + size
    return arrays


def backoff_weights(evaluated: DataFrame) -> DataFrame:
    """For each block and range, the log10 weights of the histories that the block asked for, in their order."""

    def weigh(part: pa.Table) -> pa.Table:
        parts = [_parted(data.as_py(), np.uint64, np.float64, np.float64) for data in part["data"]]
        contexts, own = np.unique(np.concatenate([np.cumsum(p[0]) for p in parts]), return_inverse=True)
        left, covered = (np.bincount(own, weights=np.concatenate([p[k] for p in parts])) for k in (1, 2))
        log_weights = np.log10(np.maximum(left, 1e-12) / np.maximum(1 - covered, 1e-12))
        asking = part.filter(pc.is_valid(part["asked"]))
        answers = [packed(log_weights[np.searchsorted(contexts, np.cumsum(unpacked(asked.as_py(), np.uint64)))]) for asked in asking["asked"]]
        return asking.select(["block", "gram_order", "range"]).append_column("weights", pa.array(answers, pa.binary()))

    histories = evaluated.where("kind = 'history'").select("block", "gram_order", "range", "asked", "data")
    return histories.groupBy("gram_order", "range").applyInArrow(weigh, "block string, gram_order int, range int, weights binary")


def add_weights(evaluated: DataFrame, weights: DataFrame) -> DataFrame:
    """A row per document, its score completed by the weights it waited for."""

    def add(own: pa.Table, answers: pa.Table) -> pa.Table:
        *scores, places, numbers = _parted(own["data"][0].as_py(), *SCORE_TYPES, np.uint32, np.uint32)
        if len(places):
            given = answers.sort_by([("gram_order", "ascending"), ("range", "ascending")])["weights"]
            found = np.concatenate([unpacked(w.as_py(), np.float64) for w in given])
            scores[-1] = scores[-1] + np.bincount(places, weights=found[numbers], minlength=len(scores[-1]))
        return pa.table(scores, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scores = evaluated.where("kind = 'scores'").select("block", "data")
    return scores.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(add, SCORES)


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """Train on the rows that are not held out and score all: rows of (doc_id, held_out, text).

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words with 0.1 added to every count) and score, the log10 probability of
    the text.  Repeated rows count and are scored as often as they occur.  A null `held_out`
    counts as false.  Without any training text every probability is 1 for the unknown word.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    spark = docs.sparkSession
    part = lambda column: F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")
    blocks_path = work_dir(spark, "katz-blocks")
    blocks = stored(read_blocks(docs).withColumn("part", part("block")), blocks_path, "part")
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    bits = (tokens // RANGE_TOKENS).bit_length()
    # one order at a time, the largest first, so that the disks hold the exchanged n-grams of one order only
    counts_paths = {m: work_dir(spark, f"katz-counts-{m}") for m in range(order, 0, -1)}
    counts = _union(stored(count_grams(blocks, m, bits).withColumn("part", part("block")), path, "kind", "part") for m, path in counts_paths.items())
    known = statistics(counts, order)
    scored = []
    for i in range(PARTS):
        own = F.col("part") == i
        scored.append(written(evaluate(blocks.where(own), counts.where(own), known, bits), "katz-evaluated", "kind"))
        # blocks and the counts sent back to them are of no use once they are scored; the tables of n-grams stay
        for path in (f"{blocks_path}/part={i}", *(f"{path}/kind=answer/part={i}" for path in counts_paths.values())):
            free_space(spark, path)
    evaluated = _union(scored)
    weights = _union(written(backoff_weights(evaluated.where(part("range") == i)), "katz-weights") for i in range(PARTS))
    return add_weights(evaluated, weights).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(known[0].tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
