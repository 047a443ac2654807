"""Scores texts with a Katz back-off bigram model whose counts cover the whole training part.

A word pair seen r times in training gets its Good-Turing discounted share of its first word's
count. What the discounts free goes to the pairs not seen, in proportion to single-word
probabilities, with a weight for each first word that makes its probabilities add up to one.

Texts are encoded in chunks. A chunk asks once for each of its words and word pairs, however often
they occur in it, so a common word or pair burdens no task. The pairs of all chunks meet in buckets,
where every pair is counted, and each chunk gets back the counts of its own pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import map_rows, read_table, store, text_bytes
from starmart.operators.keys import assign_keys

# Words of at least this share are few whatever the size of the corpus (1 / SHARE at most).
SHARE = 1e-5
DISCOUNTED = 5
CHUNK_BYTES = 8_000_000
BUCKET_TOKENS = 2_000_000
# A word never holds a space, so this cannot be one.
END = b" "


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only) and one end."""
    words = text.lower().split()
    words.append(END)
    return words


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts up to DISCOUNTED; ``times[r]`` is how many things were seen r times.

    Counts above are trusted. Where the counts of counts give no factor in (0, 1), it is one half
    for a single sight and one for others.
    """
    factors = np.ones(DISCOUNTED + 1)
    factors[1] = 0.5
    n = [times.get(r, 0) for r in range(DISCOUNTED + 2)]
    if n[1]:
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] and tail < 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
                if 0 < factor < 1:
                    factors[r] = factor
    return factors


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of their places."""
    data = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8])
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _lists(values: pa.Array | np.ndarray, starts: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def encode_chunks(docs: DataFrame) -> DataFrame:
    """A row for every chunk of (doc_id, held_out, text): its texts as places in its own list of words.

    ``n`` are the words' numbers in the chunk's training texts. The end is always the first word.
    """

    def make(batch: pa.RecordBatch) -> list:
        places, ids, sizes = {END: 0}, [], []
        for text in batch.column(2).to_pylist():
            words = tokens(text)
            sizes.append(len(words))
            ids.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words)))
        every = np.concatenate(ids)
        training = np.repeat(~batch.column(1).to_numpy(zero_copy_only=False).astype(bool), sizes)
        n = np.bincount(every[training], minlength=len(places))
        whole = [0, batch.num_rows]
        lists = [_lists(batch.column(0), whole), _lists(batch.column(1), whole), _lists(np.array(sizes), whole)]
        return [*lists, [_pack(every)], _lists(pa.array(places, pa.binary()), [0, len(places)]), _lists(n, [0, len(n)])]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id array<{kind}>, held_out array<boolean>, size array<bigint>, ids binary, word array<binary>, n array<bigint>"
    return map_rows(docs, make, schema, CHUNK_BYTES).withColumn("chunk", F.monotonically_increasing_id())


def _pairs(ids: np.ndarray, numbers: np.ndarray, distinct: int, buckets: int) -> tuple[np.ndarray, ...]:
    """A chunk's distinct pairs of known words by bucket, where each first occurs, and every token's pair or -1.

    An end also stands before each text's first word.
    """
    before = np.r_[0, ids[:-1]]
    known = np.flatnonzero((numbers[before] > 0) & (numbers[ids] > 0))
    pairs, at, which = np.unique(
        numbers[before[known]] * (distinct + 1) + numbers[ids[known]], return_index=True, return_inverse=True
    )
    bucket = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    of = np.full(len(ids), -1)
    of[known] = place[which]
    return pairs[order], bucket[order], known[at[order]], of


def count_pairs(chunks: DataFrame, distinct: int, buckets: int) -> DataFrame:
    """chunk, bucket and, packed in the order of _pairs, twice each pair's number in all training texts.

    One is added in one of the chunks that have the pair, so that sums over distinct pairs can be
    taken there. ``times[r]``, on one row of a bucket, is how many pairs were seen r times.
    """

    def ask(batch: pa.RecordBatch) -> list:
        row = batch.to_pylist()[0]
        pairs, bucket, _, of = _pairs(_unpack(row["ids"]), np.array(row["number"]), distinct, buckets)
        training = ~np.repeat(np.array(row["held_out"], bool), row["size"])
        n = np.bincount(of[training & (of >= 0)], minlength=len(pairs))
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(pairs)])]
        asked = [pa.array([_pack(np.diff(pairs[p], prepend=0)) for p in parts], pa.binary())]
        return [bucket[cuts], np.full(len(cuts), row["chunk"]), *asked, pa.array([_pack(n[p]) for p in parts], pa.binary())]

    def count(table: pa.Table) -> pa.Table:
        pairs = [np.cumsum(_unpack(x)) for x in table["pairs"].to_pylist()]
        n = np.concatenate([_unpack(x) for x in table["n"].to_pylist()])
        _, first, which = np.unique(np.concatenate(pairs), return_index=True, return_inverse=True)
        total = np.bincount(which, n).astype(np.int64)
        seen = 2 * total[which]
        seen[first] += total > 0
        times = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2].tolist()
        parts = np.split(seen, np.cumsum([len(p) for p in pairs])[:-1])
        return pa.table(
            {
                "chunk": table["chunk"],
                "bucket": table["bucket"],
                "seen": pa.array(map(_pack, parts), pa.binary()),
                "times": pa.array([times] + [[]] * (len(parts) - 1), pa.list_(pa.int64())),
            }
        )

    # A limit of one byte gives each chunk a batch of its own.
    asked = map_rows(
        chunks.select("chunk", "held_out", "size", "number", "ids"), ask, "bucket bigint, chunk bigint, pairs binary, n binary", 1
    )
    return asked.groupBy("bucket").applyInArrow(count, "chunk bigint, bucket bigint, seen binary, times array<bigint>")


def score_chunks(
    chunks: DataFrame, total: int, extra: int, distinct: int, buckets: int, word_factors: np.ndarray, unseen: float, pair_factors: np.ndarray
) -> DataFrame:
    """A row for every text, whose ``part`` lacks the back-off weights of the first words in ``open``.

    The first text of a chunk also has, for distinct pairs by first word, the sums of their
    discounted counts (``taken``) and of their second words' probabilities (``others``). ``extra``
    tokens make room for unseen words where no discount does.
    """
    room = np.log10(total + distinct + 1.0)

    def make(batch: pa.RecordBatch) -> list:
        row = batch.drop_columns(["doc_id"]).to_pylist()[0]
        ids, sizes, numbers, n = _unpack(row["ids"]), np.array(row["size"]), np.array(row["number"]), np.array(row["total"])
        _, _, at, of = _pairs(ids, numbers, distinct, buckets)
        seen = np.concatenate([np.zeros(0, np.int64), *(_unpack(x["seen"]) for x in row["found"] or [])])
        share = word_probability(n, total + extra, distinct, word_factors, unseen)
        before, count = np.r_[0, ids[:-1]], seen >> 1
        worth = np.r_[pair_factors, 1.0][np.minimum(count, DISCOUNTED + 1)] * count
        got = np.r_[worth, 0.0][of]
        # A pair seen as often as its first word would leave nothing to the others; half a count is left to them.
        part = np.log10(np.where(got > 0, got / (n[before] + 0.5), share[ids]))
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        known, base, part = (np.add.reduceat(x, starts) for x in ((n[ids] > 0).astype(np.int64), np.log10(n[ids] + 1.0), part))
        back = np.flatnonzero((got == 0) & (n[before] > 0))
        text = np.repeat(np.arange(len(sizes)), sizes)[back]
        asked, times = np.unique(text * len(n) + before[back], return_counts=True)
        cuts = np.searchsorted(asked, np.arange(len(sizes) + 1) * len(n))
        mine = np.flatnonzero(seen & 1)
        first, second = before[at[mine]], ids[at[mine]]
        # Counts of nothing are whole numbers, even with weights.
        taken, others = (np.bincount(first, x, len(n)).astype(float) for x in (worth[mine], share[second]))
        have = np.flatnonzero(taken)
        once = np.r_[0, np.full(len(sizes), len(have))]
        lists = [_lists(numbers[asked % len(n)], cuts), _lists(times, cuts), *(_lists(x[have], once) for x in (numbers, taken, others))]
        return [batch.column("doc_id")[0].values, row["held_out"], sizes, known, base - sizes * room, part, *lists]

    kind = chunks.schema["doc_id"].dataType.elementType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, part double, "
        "open array<bigint>, times array<bigint>, first array<bigint>, taken array<double>, others array<double>"
    )
    columns = chunks.select("doc_id", "held_out", "size", "number", "total", "found", "ids")
    return map_rows(columns, make, schema, 1).withColumn("row", F.monotonically_increasing_id())


def word_probability(n: np.ndarray, total: int, distinct: int, factors: np.ndarray, unseen: float) -> np.ndarray:
    """Probability of words by their counts: discounted if rare; unseen words share ``unseen`` by as many as were seen."""
    seen = np.r_[factors, 1.0][np.minimum(n, DISCOUNTED + 1)] * n / max(total, 1)
    return np.where(n > 0, seen, unseen / max(distinct, 1))


def score_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Scores of every row: a model of the texts whose crc32(doc_id) modulo 7 is not 2 scores all of them.

    Returns doc_id, held_out, n_tokens, n_known (seen in training), train_tokens, base_score (add-one
    single words) and score (the back-off model), both log10 probabilities. An empty or NULL text is
    one end; a row without doc_id belongs to training. Without training texts the model has seen
    nothing, and all tokens are equally unlikely.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), text_bytes(text).alias("text"))
    chunks = store(encode_chunks(docs), "chunks")
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("word", "n")).alias("at", "w")).select("chunk", "at", "w.*")
    counts = listed.groupBy("word").agg(F.sum("n").alias("total")).where("total > 0")
    words = store(assign_keys(counts, ["word"], "number"), "words")
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    seldom = words.where(F.col("total") <= DISCOUNTED + 1).groupBy("total").count().collect()
    times = {r["total"]: r["count"] for r in seldom}
    factors = discounts(times)
    freed = sum(r * n * (1 - factors[r]) for r, n in times.items() if r <= DISCOUNTED)
    unseen = float(freed / total if freed else 1 / (total + 1))

    answer = F.struct("at", F.coalesce("number", F.lit(0)).alias("number"), F.coalesce("total", F.lit(0)).alias("total"))
    answers = listed.join(words, "word", "left").groupBy("chunk").agg(F.sort_array(F.collect_list(answer)).alias("a"))
    answers = store(answers.select("chunk", "a.number", "a.total"), "chunk-words")
    numbered = chunks.drop("word", "n").join(answers, "chunk")
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TOKENS + 1)
    pairs = store(count_pairs(numbered, distinct, buckets), "pairs")
    sums = pairs.agg(*(F.sum(F.get("times", F.lit(r))) for r in range(DISCOUNTED + 2))).first()
    pair_factors = discounts({r: n or 0 for r, n in enumerate(sums)})
    found = pairs.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "seen"))).alias("found"))
    scored = score_chunks(numbered.join(found, "chunk", "left"), total, int(not freed), distinct, buckets, factors, unseen, pair_factors)
    scored = store(scored, "scored")

    firsts = scored.select(F.explode(F.arrays_zip("first", "taken", "others")).alias("f")).select("f.*")
    firsts = firsts.groupBy("first").agg(F.sum("taken").alias("taken"), F.sum("others").alias("others"))
    left = [F.greatest(1 - x, F.lit(1e-12)) for x in (F.col("taken") / (F.col("total") + 0.5), F.col("others"))]
    weights = firsts.join(words, F.col("first") == F.col("number")).select("first", "total", F.log10(left[0] / left[1]).alias("back"))
    weights = store(weights, "back-off")
    asked = scored.select("row", F.explode(F.arrays_zip("open", "times")).alias("o")).select("row", F.col("o.open").alias("first"), "o.times")
    # Common first words, which many texts ask for, are held by every task; the others are joined.
    common = F.col("total") >= SHARE * total
    backs = asked.join(F.broadcast(weights.where(common)), "first").unionByName(asked.join(weights.where(~common), "first"))
    backs = backs.groupBy("row").agg(F.sum(F.col("times") * F.col("back")).alias("back"))
    return scored.join(backs, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("part") + F.coalesce("back", F.lit(0.0))).alias("score"),
    )


def score_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document of ``<root>/documents.parquet``."""
    return score_texts(read_table(spark, root, "documents", "doc_id", "text"))
