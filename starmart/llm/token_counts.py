"""Exact token counts of whole texts by merging ragged arrays.

A text splits into pre-tokens (a word with the spaces before it) that no vocabulary piece crosses.
The distinct pre-tokens of a batch lie end to end in one array of symbols. Every round applies the
best-ranked pair of each pre-token, in all of them at once; the symbols that survive are the tokens.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.tables import map_rows, read_table, text_bytes

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
KEPT_COUNTS = 500_000
# Bytes of text split into words at a time; the words take many times the memory of the text.
CHUNK_BYTES = 2_000_000
NEVER = np.iinfo(np.int32).max
SPACE = "▁"
PRE_TOKEN = re.compile(r" *[^ ]+| +")


@dataclass(frozen=True)
class Merges:
    """Pairs of symbols as sorted keys, with the rank and the symbol of their merger.

    ``symbol`` maps code points to symbols. ``lasting[s]`` is true if no pair with the merged symbol
    s ranks as well as s itself; then all its occurrences in a pre-token can be merged in one round.
    ``size[s]`` is the number of tokens that s ends as.
    """

    symbol: dict[int, int]
    keys: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    lasting: np.ndarray


def load_merges(path: str) -> Merges:
    """The merge table of a BPE model file; its size is that of the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {
        model.id_to_piece(i): i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    scores = sorted({model.get_score(i) for i in pieces.values()}, reverse=True)
    place = {score: n for n, score in enumerate(scores)}
    rank = {piece: place[model.get_score(i)] for piece, i in pieces.items()}
    pairs, lasting = [], np.ones(model.get_piece_size(), bool)
    for piece, i in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                pairs.append((pieces[left] << 32 | pieces[right], rank[piece], i))
                for part in (left, right):
                    if len(part) > 1 and rank[piece] <= rank[part]:
                        lasting[pieces[part]] = False
    keys, ranks, merged = (np.array(x, np.int64) for x in zip(*sorted(pairs)))
    return Merges({ord(p): i for p, i in pieces.items() if len(p) == 1}, keys, ranks.astype(np.int32), merged, lasting)


def _rank(merges: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = left << 32 | right
    at = np.minimum(np.searchsorted(merges.keys, key), len(merges.keys) - 1)
    found = merges.keys[at] == key
    return np.where(found, merges.rank[at], NEVER), merges.merged[at]


def count_pre_tokens(merges: Merges, words: list[str]) -> np.ndarray:
    """The number of tokens of each non-empty pre-token; characters outside the vocabulary count bytes."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    distinct, where = np.unique(points, return_inverse=True)
    symbols = np.array([merges.symbol.get(int(p), -1) for p in distinct], np.int64)[where]
    size = np.array([1 if int(p) in merges.symbol else len(chr(p).encode()) for p in distinct], np.int64)[where]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(word, size, len(words)).astype(np.int64)
    # A pair's rank and merger stand at its left symbol; the last symbol of a pre-token has none.
    inside = np.r_[word[1:] == word[:-1], False]
    rank, merged = _rank(merges, symbols, np.roll(symbols, -1))
    rank[~inside | (symbols < 0) | (np.roll(symbols, -1) < 0)] = NEVER
    while len(word):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(word)])
        best = np.minimum.reduceat(rank, starts)
        open_ = np.repeat(best < NEVER, lengths)
        if not open_.all():
            word, symbols, rank, merged = word[open_], symbols[open_], rank[open_], merged[open_]
            lengths, best = lengths[best < NEVER], best[best < NEVER]
            if not len(word):
                break
        hit = np.flatnonzero(rank == np.repeat(best, lengths))
        # Of neighbouring hits every second one is free to merge, counted from the left.
        run = np.r_[True, np.diff(hit) > 1]
        order = np.arange(len(hit))
        first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
        free = (order - np.maximum.accumulate(np.where(run | first, order, 0))) % 2 == 0
        leader = merges.lasting[merged[hit]]
        leader = np.logical_and.reduceat(leader, np.flatnonzero(first))[np.cumsum(first) - 1]
        hit = hit[first | (free & leader)]
        symbols[hit] = merged[hit]
        np.subtract.at(counts, word[hit], 1)
        keep = np.ones(len(word), bool)
        keep[hit + 1] = False
        new = np.zeros(len(word), bool)
        new[hit] = True
        word, symbols, rank, merged, new = word[keep], symbols[keep], rank[keep], merged[keep], new[keep]
        changed = np.flatnonzero(new | np.r_[new[1:], False])
        following = np.minimum(changed + 1, len(word) - 1)
        ranks, merged[changed] = _rank(merges, symbols[changed], symbols[following])
        joined = (word[changed] == word[following]) & (following > changed)
        rank[changed] = np.where(joined & (symbols[changed] >= 0) & (symbols[following] >= 0), ranks, NEVER)
    return counts


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row; a NULL text counts as empty.

    The counts are those of the model's own library without begin and end tokens. Counts of common
    pre-tokens are kept from batch to batch, up to KEPT_COUNTS of them.
    """
    merges = docs.sparkSession.sparkContext.broadcast(load_merges(model_path))
    kept: dict[str, int] = {}

    def make(batch: pa.RecordBatch) -> list:
        texts = [t.decode() for t in batch.column(1).to_pylist()]
        split = []
        for t in texts:
            t = f" {t.replace(SPACE, ' ')}" if t else t
            plain = t and "  " not in t and t[-1] != " "
            split.append(t[1:].split(" ") if plain else [w[1:] for w in PRE_TOKEN.findall(t)])
        new = list(set().union(*split).difference(kept))
        if len(kept) + len(new) > KEPT_COUNTS:
            kept.clear()
            new = list(set().union(*split))
        if new:
            counts = count_pre_tokens(merges.value, [SPACE + w.replace(" ", SPACE) for w in new])
            kept.update(zip(new, counts.tolist()))
        n_tokens = [sum(map(kept.__getitem__, words)) for words in split]
        n_bytes = [len(t) for t in batch.column(1).to_pylist()]
        return [batch.column(0), n_bytes, n_tokens, [n > limit for n in n_tokens]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_rows(docs.select("doc_id", text_bytes(text)), make, schema, CHUNK_BYTES)


def token_report(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of ``<root>/documents.parquet``; ``tokenizers`` is the model's folder, else TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(read_table(spark, root, "documents", "doc_id", "text"), path)
