"""Group documents whose sets of word sequences have a Jaccard similarity of 0.8 or more.

The join is exact.  Two sets that are similar enough differ in few elements: in at most H, which
follows from their sizes.  All possible elements are dealt by hash into segments, more than H of
them, so two similar sets agree completely on some segment.  Every set therefore files a key for
each of its segments, and only sets that meet under a key are compared element by element.

* Sets are dealt by size band.  A set is filed in its own band and, as a possible smaller
  partner, in the next one.
* Large sets use more segments than H + 1.  Similar sets then agree on several, so each may leave
  out the keys that most others share and file only its H + 1 rarest (the cheapest allocation).
  Passages that many documents contain thus bring hardly any needless comparisons.
* Small sets use about H / 2 segments and also file each segment with one element left out, so
  that segments which differ by a single element meet as well.

Equal sets are put together first and take part once.  A set with more rare elements than similar
sets may lack shares a rare one with each of them.  Its partners are found by these elements, and it
leaves the keys, where it would meet every copy of a passage that it contains.  Within a key, the set
with the fewest rare elements is then compared with all others, another with those that are not in
its group yet, and at last all that are still apart, each pair under one of the first keys that it
shares.  Pairs whose sizes and parity bits rule out enough common elements are left out before any
elements are fetched.  Groups of thousands of near copies so need about one comparison per document,
and no link between groups is missed.

The number of links of each document needs every pair of different sets in a group.  It is counted
on request, in blocks of sets that are compared by separate tasks; no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.katz import END, RANGE_TOKENS, _ranges, read_blocks
from saleslake.llm.text import mixed_hash, packed, unpacked, written

WORDS = 5
PIVOT_ROUNDS = 2
BLOCK_TOKENS = 400_000  # a task holds several arrays of this length
BLOCK_SETS = 2048  # sets of one group that are compared with as many others at once
BLOCK_ELEMENTS = 2_000_000  # and how many elements they have at most, but for a single larger set
RARE = 8  # sets that hold a rare element, at most
EARLIER = 16  # keys of a set that are looked at to see whether a pair was tried before
SMALL = 100  # sets up to this size file one-deletion neighbourhoods

_bounds = [1]
while _bounds[-1] < 1 << 40:
    _bounds.append(-(-_bounds[-1] * 5 // 4))
    _bounds[-1] += _bounds[-1] == _bounds[-2]
BOUNDS = np.array(_bounds)  # the least size of each band; each is 5/4 of the one before or more
DIFFERING = 2 * (BOUNDS[1:] - 1) // 9  # H: similar sets, the larger in this band, differ in no more elements
SEGMENTS = np.where(BOUNDS[1:] - 1 <= SMALL, DIFFERING // 2 + 1, np.maximum(DIFFERING + 1, BOUNDS[1:] // 4 + 1))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets, as arrays of distinct elements, have a similarity of at least 0.8."""
    union = len(np.unique(np.concatenate([a, b])))
    return 100 * (len(a) + len(b) - union) >= 80 * union


def parity(elements: np.ndarray) -> np.ndarray:
    """256 bits that say for each of as many ranges whether it holds an odd number of elements.

    Two sets differ in at least as many elements as their bits do.
    """
    return np.packbits(np.bincount((elements >> np.uint64(56)).astype(np.int64), minlength=256) % 2 == 1).view(np.int64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Such bits for as many ranges as the set has elements, or up to four times as many."""
    width = max(8, len(elements).bit_length() + 1)
    return np.bincount((elements >> np.uint64(64 - width)).astype(np.int64), minlength=1 << width) % 2 == 1


def may_be_similar(a: bytes, b: bytes, elements: int) -> bool:
    """Whether two sets with so many elements in all can be similar, by their packed sketches."""
    x, y = sorted((np.unpackbits(np.frombuffer(bits, dtype=np.uint8)) for bits in (a, b)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(len(x), -1), axis=1)
    return 9 * np.count_nonzero(x != y) <= elements


def shingle_sets(block: dict) -> list[np.ndarray]:
    """The set of each document of a block, as sorted hashes: all sequences of `WORDS` words.

    A shorter text is one sequence; a text without words has none.
    """
    words = unpacked(block["dictionary"], np.uint64)[unpacked(block["codes"], np.uint32)]
    longer = words
    for k in range(1, WORDS):
        longer = mixed_hash(longer[: len(longer) - 1], words[k:]) if len(longer) > 1 else longer[:0]
    sets, start = [], 0
    for length in block["lengths"]:
        n = length - 1  # the last token marks the end
        if n >= WORDS:
            sets.append(np.unique(longer[start : start + n - WORDS + 1]))
        else:
            short = np.full(min(n, 1), END)
            for word in words[start : start + n]:
                short = mixed_hash(short, np.full(1, word))
            sets.append(short)
        start += length
    return sets


def file_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of some non-empty sets, the filing that each belongs to, and how many a filing needs.

    Filings 2i and 2i + 1 are those of set i in its own band and in the next.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    spread = mixed_hash(elements, elements)
    own_band = np.searchsorted(BOUNDS, sizes, side="right") - 1
    keys, filings, needed = [], [], np.zeros(2 * len(sets), dtype=np.int64)
    for guest in (0, 1):
        band = own_band + guest
        segments = SEGMENTS[band]
        first = np.cumsum(segments) - segments
        at = first[owner] + ((elements >> np.uint64(20)) % segments[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(segments.sum()), dtype=np.uint64)
        np.add.at(sums, at, spread)
        holder = np.repeat(np.arange(len(sets)), segments)
        place = (band[holder] << 32 | (np.arange(len(sums)) - first[holder])).astype(np.uint64)
        keys.append(mixed_hash(place, sums))
        filings.append(2 * holder + guest)
        small = BOUNDS[band + 1] - 1 <= SMALL
        needed[guest::2] = np.where(small, np.iinfo(np.int64).max, DIFFERING[band] + 1)
        short = (small & (DIFFERING[band] > 0))[owner]  # without, only equal sets are similar
        keys.append(mixed_hash(place[at[short]], sums[at[short]] - spread[short]))
        filings.append(2 * owner[short] + guest)
    return np.concatenate(keys), np.concatenate(filings), needed


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def describe(blocks: DataFrame) -> DataFrame:
    """A row per document: where it lies, its id, the size of its set and a hash of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            sets = shingle_sets(block)
            keys = [int(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array([block["block"]] * len(sets)), pa.array(range(len(sets)), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
            ], ["block", "place", "doc_id", "n_shingles", "set_key"])

    return blocks.mapInArrow(run, "block string, place int, doc_id bigint, n_shingles bigint, set_key bigint")


def count_keys(blocks: DataFrame, bits: int) -> DataFrame:
    """For each block and range of keys, by how many documents each of the block's own keys is filed."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            sets = [s for s in shingle_sets(block) if len(s)]
            if not sets:
                continue
            keys, counts = np.unique(file_keys(sets)[0], return_counts=True)
            cuts = _ranges(keys, bits)
            parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([r for r, _, _ in parts], pa.int32()), pa.array([block["block"]] * len(parts)),
                pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                pa.array([packed(counts[a:b].astype(np.uint32)) for _, a, b in parts], pa.binary()),
            ], ["range", "block", "keys", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        own = np.unique(np.concatenate([np.cumsum(unpacked(k.as_py(), np.uint64)) for k in part["keys"]]), return_inverse=True)[1]
        sent = [unpacked(c.as_py(), np.uint32) for c in part["counts"]]
        ends = np.cumsum([len(c) for c in sent]).tolist()
        counts = np.bincount(own, weights=np.concatenate(sent)).astype(np.int64)
        return pa.table({"range": part["range"], "block": part["block"], "counts": pa.array([packed(counts[own[a:b]]) for a, b in zip([0, *ends], ends)], pa.binary())})

    sent = blocks.mapInArrow(send, "range int, block string, keys binary, counts binary")
    return sent.groupBy("range").applyInArrow(add_up, "range int, block string, counts binary")


def choose_keys(blocks: DataFrame, counted: DataFrame, classes: DataFrame) -> DataFrame:
    """File the first document of each class of equal sets under its rarest keys.

    Rows of kind `key` hold (key, set_key), those of kind `set` the elements of each set filed.
    Keys that only equal sets share are left out.
    """
    schema = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("set_key", pa.int64()), ("elements", pa.binary()), ("size", pa.int64()), ("parity", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def choose(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = own.to_pylist()[0]
        firsts = answers.filter(pa.compute.is_valid(answers["place"])).to_pydict()
        back = answers.filter(pa.compute.is_valid(answers["range"])).sort_by("range")["counts"]
        sets = shingle_sets(block)
        full = np.flatnonzero([len(s) > 0 for s in sets])
        if not len(full) or not firsts["place"]:
            return schema.empty_table()
        copies, set_keys = np.zeros(len(sets), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
        copies[firsts["place"]], set_keys[firsts["place"]] = firsts["copies"], firsts["set_key"]
        keys, filing, needed = file_keys([sets[i] for i in full])
        counts = np.concatenate([unpacked(c.as_py(), np.int64) for c in back])[np.unique(keys, return_inverse=True)[1]]
        document = full[filing // 2]
        shared = counts > copies[document]
        missing = needed - np.bincount(filing[~shared], minlength=len(needed))  # keys still to file once the unshared ones are
        left = np.flatnonzero(shared & (copies[document] > 0) & (missing[filing] > 0))
        left = left[np.lexsort((keys[left], counts[left], filing[left]))]
        starts = np.flatnonzero(np.diff(filing[left], prepend=-1))
        rank = np.arange(len(left)) - np.repeat(starts, np.diff(np.append(starts, len(left))))
        left = left[rank < missing[filing[left]]]
        pairs = np.unique(np.stack([keys[left].view(np.int64), set_keys[document[left]]]), axis=1) if len(left) else np.zeros((2, 0), np.int64)
        filed = np.unique(document[left])
        n, m = pairs.shape[1], len(filed)
        return pa.table({
            "kind": ["key"] * n + ["set"] * m, "key": pa.array([*pairs[0].tolist(), *[None] * m], pa.int64()),
            "set_key": pa.array(np.concatenate([pairs[1], set_keys[filed]]), pa.int64()),
            "elements": pa.array([*[None] * n, *[sets[i].tobytes() for i in filed]], pa.binary()),
            "size": pa.array([*[None] * n, *[len(sets[i]) for i in filed]], pa.int64()),
            "parity": pa.array([*[None] * n, *[parity(sets[i]).tolist() for i in filed]], pa.list_(pa.int64())),
            "sketch": pa.array([*[None] * n, *[np.packbits(sketch(sets[i])).tobytes() for i in filed]], pa.binary()),
        }, schema=schema)

    empty = lambda kind: F.lit(None).cast(kind)
    firsts = classes.select("block", empty("int").alias("range"), empty("binary").alias("counts"), "place", "copies", "set_key")
    answers = counted.select("block", "range", "counts", empty("int").alias("place"), empty("bigint").alias("copies"), empty("bigint").alias("set_key"))
    both = firsts.unionByName(answers)
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(choose, "kind string, key bigint, set_key bigint, elements binary, size bigint, parity array<bigint>, sketch binary")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar; elements are fetched only where sketches allow it."""

    def keep(test: Callable[..., bool], *columns: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = zip(*(batch.column(name) for name in columns))
                yield batch.select(["a", "b"]).filter(pa.array([test(*(v.as_py() for v in row)) for row in values], pa.bool_()))

        return run

    def beside(pairs: DataFrame, column: str) -> DataFrame:
        of = lambda end: sets.select(F.col("set_key").alias(end), F.col(column).alias(f"{column}_{end}"), F.col("size").alias(f"size_{end}"))
        return pairs.join(of("a"), "a").join(of("b"), "b").withColumn("all", F.col("size_a") + F.col("size_b"))

    sketched = beside(pairs, "sketch").select("a", "b", "sketch_a", "sketch_b", "all")
    possible = sketched.mapInArrow(keep(may_be_similar, "sketch_a", "sketch_b", "all"), "a bigint, b bigint")
    exact = keep(lambda x, y: similar(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)), "elements_a", "elements_b")
    return beside(possible, "elements").select("a", "b", "elements_a", "elements_b").mapInArrow(exact, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of some links (a, b); a component is named by its smallest node.

    Every round links the neighbours of a node to the smallest of them, in turn those above the
    node and those below it, until only stars are left.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a <> b").distinct()
        down = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(down, "a")
        below = below.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(down.select("a", F.col("least").alias("b")))
        edges = written(below.where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def list_elements(sets: DataFrame) -> DataFrame:
    """A row (set_key, element) for each element of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, elements in zip(batch.column("set_key").to_pylist(), batch.column("elements")):
                own = np.frombuffer(elements.as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), key)), pa.array(own)], ["set_key", "element"])

    return sets.select("set_key", "elements").mapInArrow(run, "set_key bigint, element bigint")


def pairs_by_rare_elements(keys: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the partners of all sets that have enough rare elements to be found by them.

    Returns the pairs (a, b) that may be similar, and (set_key, rare, settled) for the sets with
    rare elements.  Every set that is similar to a settled one and shares a key with it is in a pair.
    """
    nth = F.row_number().over(Window.partitionBy("element").orderBy("set_key"))
    holders = list_elements(sets).withColumn("nth", nth).where(F.col("nth") <= RARE + 1).groupBy("element").agg(F.collect_list("set_key").alias("holders"))
    holders = holders.where(F.size("holders") <= RARE).select(F.explode("holders").alias("x"), "holders")
    common = written(holders.select("x", F.explode("holders").alias("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("common")), "sets-common")

    sizes = sets.select("set_key", "size")
    met = keys.join(sizes, "set_key")
    least = met.join(met.groupBy("key").agg(F.min("size").alias("least")), "key").groupBy("set_key").agg(F.min("least").alias("least"))
    rare = common.where("x = y").select(F.col("x").alias("set_key"), F.col("common").alias("rare")).join(sizes, "set_key").join(least, "set_key")
    # of its elements, a set lacks at most (5 * size - 4 * other size) / 9 in a similar one, which has 4/5 of its size or more
    rare = written(rare.withColumn("settled", 45 * F.col("rare") > 25 * F.col("size") - F.greatest(20 * F.col("least"), 16 * F.col("size"))), "sets-rare")
    pairs = common.where("x <> y").join(rare.where("settled").withColumnRenamed("set_key", "x"), "x").join(sizes.toDF("y", "size_y"), "y")
    pairs = pairs.where(9 * (F.col("rare") - F.col("common")) <= 5 * F.col("size") - 4 * F.col("size_y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), rare.select("set_key", "rare", "settled")


def _met(asked: DataFrame, rest: DataFrame, *conditions: Column) -> DataFrame:
    """The pairs (a, b) of the sets asked (key, x) and others under the same key that may be similar."""
    both = F.col("x.size") + F.col("size")
    differing = sum((F.bit_count(F.get("x.parity", i).bitwiseXOR(F.get("parity", i))) for i in range(4)), F.lit(0))
    possible = [F.col("key") == F.col("key_"), F.col("x.component") != F.col("component"), 9 * F.abs(F.col("x.size") - F.col("size")) <= both, 9 * differing <= both]
    pairs = asked.join(rest.withColumnRenamed("key", "key_"), [*possible, *conditions])
    return pairs.select(F.least("x.set_key", "set_key").alias("a"), F.greatest("x.set_key", "set_key").alias("b"))


def pairs_with_one(rest: DataFrame, turn: int) -> DataFrame:
    """One set of each key, another in each turn, with those under the key that are not in its group.

    The first is one with few rare elements, to which most near copies are similar.
    """
    order = F.xxhash64("set_key", F.lit(turn))
    one = F.min_by(F.struct("set_key", "component", "size", "parity"), order if turn else F.struct("rare", order))
    return _met(rest.groupBy("key").agg(one.alias("x")), rest)


def pairs_apart(rest: DataFrame) -> DataFrame:
    """All pairs that share a key and are in different groups, though not again for every key they share.

    A pair is passed over where both sets have a common key among the few before this one.  Its
    first common key has none before it, so there the pair is always tried.
    """
    before = Window.partitionBy("set_key").orderBy("key").rowsBetween(-EARLIER, -1)
    rest = rest.withColumn("earlier", F.collect_list("key").over(before))
    asked = rest.where("component <> largest").select("key", F.struct("set_key", "component", "size", "parity", "earlier").alias("x"))
    once = (F.col("component") == F.col("largest")) | (F.col("x.set_key") < F.col("set_key"))
    return _met(asked, rest, once, ~F.arrays_overlap("x.earlier", "earlier"))


def _grouped(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of all sets that are similar to another, found among sets under a common key.

    Sets with many rare elements are settled by these.  In the first rounds every key has one of its sets compared with those that are not in its group
    yet, another one in each round and the same for as many keys as possible.  The last round
    compares all sets that share a key and are still in different groups.
    """
    pairs, rare = pairs_by_rare_elements(keys, sets)
    tried = written(pairs, "sets-pairs")
    links = written(verify(tried, sets), "sets-near")
    groups = components(links)
    keys = keys.join(rare, "set_key", "left").where("settled is not true").select("key", "set_key", F.coalesce("rare", F.lit(0)).alias("rare"))
    for turn in range(PIVOT_ROUNDS + 1):
        placed = keys.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.max("n").alias("most"), F.sum("n").alias("all"))
        rest = placed.join(largest.where("all > most"), "key").join(sets.select("set_key", "size", "parity"), "set_key")
        rest = written(rest, "sets-open")
        if rest.isEmpty():
            return groups
        last = turn == PIVOT_ROUNDS
        pairs = (pairs_apart(rest) if last else pairs_with_one(rest, turn)).distinct()
        pairs = written(pairs.join(tried, ["a", "b"], "left_anti"), "sets-pairs")
        links = links.unionByName(written(verify(pairs, sets), "sets-near"))
        tried = tried.unionByName(pairs)
        groups = components(links)
        if last:
            return groups


def similar_copies(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the copies of all other sets that are similar to it; with `side`, of those on another side only."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes, copies = np.array([len(s) for s in sets])[order], copies[order]
    side = None if side is None else side[order]
    distinct, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    held, found = np.zeros(len(distinct), dtype=bool), np.zeros(len(sets), dtype=np.int64)
    for i, size in enumerate(sizes):
        end = np.searchsorted(sizes, 5 * size // 4, side="right")  # larger sets have too few elements in common
        if end <= i + 1:
            continue
        own = codes[starts[i] : starts[i + 1]]
        held[own] = True
        common = np.add.reduceat(held[codes[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=np.int64)
        held[own] = False
        near = 100 * common >= 80 * (size + sizes[i + 1 : end] - common)
        if side is not None:
            near &= side[i + 1 : end] != side[i]
        found[i] += copies[i + 1 : end][near].sum()
        found[i + 1 : end][near] += copies[i]
    out = np.empty_like(found)
    out[order] = found
    return out


def count_similar(groups: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """(set_key, similar): how many documents have another set that is similar, for all sets in `groups`.

    The sets of a group are dealt into blocks, and each pair of blocks is compared by itself.
    """

    def count(part: pa.Table) -> pa.Table:
        within = part["low"][0] == part["high"][0]
        elements = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in part["elements"]]
        similar_to = similar_copies(elements, part["copies"].to_numpy(), None if within else part["own"].to_numpy())
        return pa.table({"set_key": part["set_key"], "similar": pa.array(similar_to, pa.int64())})

    groups = groups.withColumnRenamed("node", "set_key").join(sets.select("set_key", "size"), "set_key")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / F.lit(BLOCK_SETS), F.sum("size") / F.lit(BLOCK_ELEMENTS))).cast("int")
    dealt = groups.join(groups.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn("own", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    dealt = dealt.join(sets.select("set_key", "elements"), "set_key").join(classes.select("set_key", "copies"), "set_key")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "set_key", "elements", "copies")
    counted = dealt.groupBy("component", "low", "high").applyInArrow(count, "set_key bigint, similar bigint")
    return counted.groupBy("set_key").agg(F.sum("similar").alias("similar"))


def link(docs: DataFrame, count_links: bool = False) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles and component_id.

    With `count_links` also n_links, the number of other documents with a similarity of 0.8 or
    more, equal ones included.

    component_id is the smallest doc_id that similar documents lead to, step by step, the
    document's own included.  Words are lower-cased (A-Z).  Null and blank texts are linked with
    nothing.  Repeated rows are equal documents.  Null ids never name a component, unless nothing
    else is in it.
    """
    blocks = written(read_blocks(docs.select("doc_id", F.lit(False).alias("held_out"), "text"), BLOCK_TOKENS), "sets-blocks")
    members = written(describe(blocks), "sets-members")
    first = F.min(F.struct("block", "place")).alias("first")
    classes = members.where("set_key is not null").groupBy("set_key").agg(first, F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    classes = written(classes.select("set_key", "first.block", "first.place", "doc_id", "copies"), "sets-classes")
    bits = ((blocks.agg(F.sum("tokens")).first()[0] or 0) // RANGE_TOKENS).bit_length()
    counted = written(count_keys(blocks, bits), "sets-counted")
    filed = written(choose_keys(blocks, counted, classes), "sets-filed", "kind")
    keys, sets = filed.where("kind = 'key'").select("key", "set_key"), filed.where("kind = 'set'").select("set_key", "elements", "size", "parity", "sketch")

    groups = _grouped(keys, sets)
    named = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(names, "component").select("set_key", "component_id", "copies")
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        by_set = by_set.join(count_similar(groups, sets, classes), "set_key", "left")
        columns.append(F.coalesce(F.col("copies") - 1 + F.coalesce("similar", F.lit(0)), F.lit(0)).alias("n_links"))
    return members.join(by_set, "set_key", "left").select(columns)
