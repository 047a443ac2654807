"""Removes long strings that an earlier document, or an earlier place, already holds.

Every window of LENGTH bytes belongs to the rarest-looking short string inside it (its anchor, the
least hash), so equal windows have equal anchors, and only places with the same anchor need to meet.
Where their surroundings differ, they are split once more by the bytes beside the anchor. There a Burrows-Wheeler transform of their surroundings is extended backwards from the empty string,
breadth first: each step finds the places where sorted suffixes stop sharing one more byte. After
LENGTH steps the suffixes that were never parted share at least LENGTH bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.tables import map_rows, read_table, store, text_bytes

LENGTH = 100
ANCHOR = 48
CHUNK_BYTES = 4_000_000
WIDE = 64
# Windows are split by the depth of their anchor, this many depths together.
DEPTHS = 14


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from every position on."""
    h = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < ANCHOR:
        step = min(covered, ANCHOR - covered)
        h = (h[:-step] * np.uint64(0xBF58476D1CE4E5B9) + h[step:]) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(29)
        covered += step
    return h


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash and place of every anchor of a text, and the first and last window start that belong to it."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    h = _anchor_hashes(np.frombuffer(text, np.uint8))
    least, at, width, total = h, np.arange(len(h)), 1, LENGTH - ANCHOR + 1
    while width < total:
        # Of two equal hashes the left one counts.
        step = min(width, total - width)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        width += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return h[at[first]].view(np.int64), at[first], first, np.r_[first[1:], len(at)] - 1


def split_windows(text: bytes, at: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """The windows of the anchor at ``at`` by how deep it lies in them, as (key, first, last).

    Windows in which it lies about as deep share more than the anchor: all bytes that each of them
    covers. The key stands for these, so equal windows have equal keys, and places around a
    common line meet only if they agree beyond it.
    """
    for depth in range(0, LENGTH - ANCHOR + 1, DEPTHS):
        a, b = max(first, at - depth - DEPTHS + 1), min(last, at - depth)
        if a <= b:
            shared = text[at - depth : at - depth - DEPTHS + 1 + LENGTH]
            yield xxhash.xxh64_intdigest(shared, depth) - 2**63, a, b


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix starts in the order of at least their first LENGTH symbols."""
    rank, width = text.astype(np.int64), 1
    while True:
        key = rank << 32 | np.r_[rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)][: len(rank)]
        order = np.argsort(key, kind="stable")
        key = key[order]
        width *= 2
        if width >= LENGTH:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])


def shared_windows(text: np.ndarray) -> np.ndarray:
    """A class for every position; positions of one class start the same LENGTH symbols."""
    n = len(text)
    order = _sorted_suffixes(text)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    symbols, starts = np.unique(before[by_symbol], return_index=True)
    places = np.split(by_symbol, starts[1:])
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(LENGTH):
        wide = high - low > WIDE
        a, b = low[wide], high[wide]
        new = []
        if len(a):
            for start, place in zip(starts, places):
                x, y = np.searchsorted(place, a), np.searchsorted(place, b)
                new.append((start + x[y > x], start + y[y > x]))
        a, sizes = low[~wide], (high - low)[~wide]
        if len(a):
            owner = np.repeat(np.arange(len(a)), sizes)
            row = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + a[owner]
            kind = owner << 16 | before[row]
            by = np.argsort(kind, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(kind[by]) > 0])
            # Equal symbols of a range stay neighbours when the string grows by them.
            at = step[row[by[first]]]
            new.append((at, at + np.diff(np.r_[first, len(by)])))
        low, high = (np.concatenate(x) for x in zip(*new))
        fresh = ~parted[high]
        low, high = low[fresh], high[fresh]
        parted[high] = True
        if not len(low):
            break
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(parted[:n])
    return classes


def _later_windows(slices: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(slice, first, last) of the windows that an earlier slice, or the same one earlier, holds."""
    text = np.concatenate([np.r_[np.frombuffer(s, np.uint8).astype(np.int64) + 1, 0] for s in slices])
    sizes = np.array([len(s) + 1 for s in slices])
    owner = np.repeat(np.arange(len(slices)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + LENGTH < sizes[owner])
    _, first = np.unique(shared_windows(text)[whole], return_index=True)
    later = np.ones(len(whole), bool)
    later[first] = False
    at = whole[later]
    runs = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else []
    for a, b in zip(runs, [*runs[1:], len(at)]):
        yield int(owner[at[a]]), int(place[at[a]]), int(place[at[b - 1]])


def _find_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Windows to remove, as (doc_id, mark, first, last), from slices sorted by key and place."""
    held: list[tuple] = []
    size = 0

    def close() -> Iterator[tuple]:
        for n, first, last in _later_windows([h[3] for h in held]) if held else ():
            doc_id, mark, start, _ = held[n]
            yield doc_id, mark, start + first, start + last

    current, group = None, {}
    for key, doc_id, mark, start, piece in _ended(rows):
        if key != current:
            if len(group) > 1:
                held += [(*place, text) for text, place in group.items()]
                size += sum(map(len, group))
            if size > CHUNK_BYTES or piece is None:
                yield from close()
                held, size = [], 0
            current, group = key, {}
        if piece is None:
            return
        known = group.setdefault(piece, (doc_id, mark, start))
        if known != (doc_id, mark, start):
            yield doc_id, mark, start, start + len(piece) - LENGTH


def _ended(rows: Iterator[tuple]) -> Iterator[tuple]:
    yield from rows
    yield (None,) * 5


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, mark and the list of windows (first, last) to remove; needs doc_id, mark and text."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batch: pa.RecordBatch) -> list:
        texts = batch.column(2).to_pylist()
        found = [anchors(t) for t in texts]
        row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        hashes, at, first, last = (np.concatenate(x) for x in zip(*found))
        digests = [
            xxhash.xxh64_intdigest(t[a:b]) - 2**63
            for t, (_, _, starts, ends) in zip(texts, found)
            for a, b in zip(starts.tolist(), (ends + LENGTH).tolist())
        ]
        return [batch.column(0).take(row), batch.column(1).take(row), hashes, first << 16 | at - first << 8 | last - first, digests]

    names = "doc_id mark anchor span digest".split()
    schema = f"doc_id {kind}, mark bigint, anchor bigint, span bigint"
    places = map_rows(docs, find, f"{schema}, digest bigint", CHUNK_BYTES)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Rows whose anchor stands more than once; the last row waits for the next batch."""
        last, joined = None, False
        for batch in batches:
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            anchor = batch.column(2).to_numpy()
            same = np.r_[joined, anchor[1:] == anchor[:-1]]
            keep = same | np.r_[same[1:], False]
            yield list(zip(*(c.to_pylist() for c in batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1])).columns)))
            last, joined = batch.slice(batch.num_rows - 1), bool(same[-1])
        if last is not None and joined:
            yield list(zip(*(c.to_pylist() for c in last.columns)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Later copies of an anchor's whole surroundings are settled; the rest has to be compared."""
        current, opening, seen = None, None, {}
        for rows in often(batches):
            out = []
            for doc_id, mark, anchor, span, digest in rows:
                place = doc_id, mark, anchor, span
                if anchor != current:
                    current, opening, seen = anchor, place, {digest: place}
                elif digest in seen:
                    if seen[digest] != place:
                        out.append((*place, True))
                else:
                    if opening:
                        out.append((*opening, False))
                        opening = None
                    seen[digest] = place
                    out.append((*place, False))
            if out:
                types = [places_type, pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(columns, [*names[:4], "settled"])

    places_type = to_arrow_type(docs.schema["doc_id"].dataType)
    dealt = places.repartition("anchor").sortWithinPartitions("anchor", F.col("doc_id").asc_nulls_last(), "mark", "span")
    found = store(dealt.mapInArrow(settle, f"{schema}, settled boolean"), "places")
    shared = found.where("not settled").groupBy("doc_id", "mark").agg(F.collect_set("span").alias("spans"))
    near = docs.join(shared.withColumnRenamed("doc_id", "__id"), (F.col("doc_id").eqNullSafe(F.col("__id"))) & (docs["mark"] == shared["mark"]))

    def cut(batch: pa.RecordBatch) -> list:
        row, keys, starts, pieces = [], [], [], []
        for n, (spans, text) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            for span in spans:
                first, at, more = span >> 16, span >> 8 & 255, span & 255
                for key, a, b in split_windows(text, first + at, first, first + more):
                    row.append(n), keys.append(key), starts.append(a)
                    pieces.append(text[a : b + LENGTH])
        at = pa.array(row, pa.int64())
        return [pa.array(keys, pa.int64()), batch.column(0).take(at), batch.column(1).take(at), starts, pa.array(pieces, pa.binary())]

    slices = map_rows(
        near.select("doc_id", docs["mark"], "spans", "text"),
        cut,
        f"key bigint, doc_id {kind}, mark bigint, first bigint, piece binary",
        CHUNK_BYTES,
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _find_repeats(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        while rows := [row for _, row in zip(range(100_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n else places_type) for n, c in enumerate(zip(*rows))], ["doc_id", "mark", "first", "last"])

    ordered = slices.repartition("key").sortWithinPartitions("key", F.col("doc_id").asc_nulls_last(), "mark", "first")
    start = F.shiftright("span", 16)
    copies = found.where("settled").select("doc_id", "mark", start.alias("first"), (start + F.col("span").bitwiseAND(255)).alias("last"))
    windows = ordered.mapInArrow(compare, f"doc_id {kind}, mark bigint, first bigint, last bigint").unionByName(copies)
    return windows.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("first", "last")).alias("windows"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row, and the kept bytes as ``kept``.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a smaller doc_id, NULL
    last, or earlier in the same text. Strings are judged on the input. NULL texts count as empty,
    texts below LENGTH bytes stay, and rows equal in doc_id and text count as one document.
    """
    docs = docs.select("doc_id", F.xxhash64(F.coalesce(text, F.lit(""))).alias("mark"), text_bytes(text).alias("text"))
    windows = store(repeated_windows(docs), "repeats").toDF("__id", "__mark", "windows")
    joined = docs.join(windows, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("mark") == F.col("__mark")), "left")

    def clean(batch: pa.RecordBatch) -> list:
        rows = []
        for windows, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            parts, at, removed, spans, end = [], 0, 0, 0, -1
            for first, last in sorted((w["first"], w["last"] + LENGTH) for w in windows or ()):
                if first > end:
                    parts.append(text[at:first])
                    spans += 1
                removed += max(0, last - max(first, end))
                end = at = max(end, last)
            kept = b"".join([*parts, text[at:]])
            rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        return [batch.column(0), *map(list, zip(*rows))]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return map_rows(joined.select("doc_id", "windows", "text"), clean, schema, CHUNK_BYTES)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What is repeated in the documents of ``<root>/documents.parquet``."""
    return remove_repeats(read_table(spark, root, "documents", "doc_id", "text")).drop("kept")
