"""Near-duplicate detection by SimHash, linked through a hierarchical index in Gray order.

A text's fingerprint holds one bit per position of the hashes of its word shingles; similar texts
differ in few bits. To find all pairs within ``max_bits`` differing bits without comparing all
pairs, distinct fingerprints are dealt to blocks that share some bits, sorted there by Gray rank,
and indexed: each node keeps the bits that all codes below it share. The differing shared bits of
two nodes are a lower bound for every pair below them, so whole groups are dropped at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import map_rows, read_table, store, text_bytes

SHINGLE = 3
MAX_BITS = 2
SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; zero when it has no word.

    A-Z are lower-cased. A bit is set if more than half of the shingles' hashes have it, repeated
    shingles counted each time. Texts shorter than a shingle are hashed whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(w), SEED) for w in windows), np.dtype(">u8"), count)
    bits = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        bits += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > count).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""

    def make(batch: pa.RecordBatch) -> list:
        return [batch.column(0), [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", text_bytes(text)), make, f"doc_id {kind}, fingerprint bigint")


def _gray_rank(code: Column) -> Column:
    """The place of a code in the Gray sequence, as a sortable long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def _blocks(codes: DataFrame, parts: int, max_bits: int) -> DataFrame:
    """Each code once for every choice of ``parts - max_bits`` of its ``parts`` equal bit ranges.

    Codes within ``max_bits`` differing bits agree in at least one such choice.
    """
    width = 64 // parts
    keys = []
    for n, chosen in enumerate(combinations(range(parts), parts - max_bits)):
        mask = sum(((1 << width) - 1) << (width * i) for i in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(parts * 1000 + n).alias("part"), F.col("code").bitwiseAND(F.lit(mask)).alias("bits")))
    return codes.select("code", F.explode(F.array(*keys)).alias("key")).select("key.part", "key.bits", "code")


def _near_pairs(codes: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes of one group that differ in at most ``max_bits`` bits; sorted input."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), group, None)]
    while len(levels[-1][0]) > 1 and (levels[-1][2][1:] == levels[-1][2][:-1]).any():
        value, shared, of, _ = levels[-1]
        first = np.r_[True, of[1:] != of[:-1]]
        place = np.arange(len(of)) - np.maximum.accumulate(np.where(first, np.arange(len(of)), 0))
        starts = np.flatnonzero(place % FANOUT == 0)
        every, some = np.bitwise_and.reduceat(value, starts), np.bitwise_or.reduceat(value, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(every ^ some)
        levels.append((every & shared, shared, of[starts], np.r_[starts, len(of)]))
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, top, top)]
    while stack:
        level, a, b = stack.pop()
        value, shared, _, starts = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        step = PAIRS_AT_ONCE // FANOUT**2
        for i in range(0, len(a), step):
            x, y = a[i : i + step], b[i : i + step]
            left = (starts[x][:, None] + np.arange(FANOUT))[:, :, None]
            right = (starts[y][:, None] + np.arange(FANOUT))[:, None, :]
            ok = (left < starts[x + 1][:, None, None]) & (right < starts[y + 1][:, None, None]) & (left <= right)
            left, right = np.broadcast_arrays(left, right)
            stack.append((level - 1, left[ok], right[ok]))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_blocks(blocks: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all near codes of a block; at most one for each code of a block."""

    def links(part: np.ndarray, bits: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (part[1:] != part[:-1]) | (bits[1:] != bits[:-1])]
        pairs = list(_near_pairs(code.view(np.uint64), np.cumsum(new), max_bits))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        root = _roots(len(code), a, b)
        at = np.flatnonzero(root != np.arange(len(code)))
        return pa.RecordBatch.from_arrays([pa.array(code[at]), pa.array(code[root[at]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            if not len(rows[0]):
                continue
            # The last block may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(*(x[:cut] for x in rows))
            held = [x[cut:] for x in rows]
        if held is not None and len(held[0]):
            yield links(*held)

    dealt = blocks.repartition("part", "bits").sortWithinPartitions("part", "bits", _gray_rank(F.col("code")))
    return dealt.mapInArrow(run, "a bigint, b bigint")


def link_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) under which codes within ``max_bits`` bits are connected; ``code`` is distinct.

    Blocks share half of the bits. Blocks with over 65,536 codes are dealt again to blocks that
    share 48 bits and so cannot hold more than that, whatever the data.
    """
    if max_bits != 2:
        raise ValueError("blocks are laid out for two differing bits")
    wide = _blocks(codes, 4, max_bits)
    sizes = wide.groupBy("part", "bits").count().where("count > 1")
    sized = store(wide.join(sizes, ["part", "bits"]), "simhash-blocks")
    large = sized.where("count > 65536").select("code").distinct()
    blocks = sized.where("count <= 65536").drop("count").unionByName(_blocks(large, 8, max_bits))
    return _link_blocks(blocks, max_bits)


def connect(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b): ``node`` and ``root``, the smallest node it reaches.

    Alternates large-star and small-star steps, which hang neighbours on the smallest one they
    know; the number of rounds grows with the logarithm of a component's size.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")


def group_codes(marked: DataFrame) -> DataFrame:
    """For every fingerprint of ``marked``: its ``root`` fingerprint and the group's smallest doc_id."""
    codes = store(
        marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")), "simhash-codes"
    )
    roots = connect(link_codes(codes.select("code")))
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    groups = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(groups, "root").select(F.col("code").alias("fingerprint"), "root", "component_id")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that links of at most two differing bits reach. NULL and
    wordless texts have fingerprint zero and are linked like any other; a NULL doc_id never is the
    smallest, and stays NULL only where a whole group has none. Repeated rows come back repeated.
    """
    marked = store(with_fingerprint(docs, text), "simhash")
    return marked.join(group_codes(marked), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``<root>/documents.parquet``."""
    return near_duplicates(read_table(spark, root, "documents", "doc_id", "text"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest doc_id; columns unchanged."""
    numbered = store(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    marked = store(
        with_fingerprint(numbered.select(F.struct("doc_id", "__row").alias("doc_id"), "text")).select(
            "doc_id.*", "fingerprint"
        ),
        "simhash",
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = marked.join(group_codes(marked), "fingerprint").groupBy("root").agg(F.min(order)["__row"].alias("__row"))
    return numbered.join(first, "__row", "left_semi").select(*docs.columns)
