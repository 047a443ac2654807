"""Sampled segmentations of whole texts into vocabulary pieces, and their decoding.

A text's lattice has a node at every character and an edge for every piece. The model draws a
segmentation with a probability in proportion to the product of its pieces' weights. Each text
gets several *distinct* segmentations: every subset of segmentations carries a Gumbel-perturbed
log probability, a best-first search opens the largest subset first, and each subset opened gives
the next segmentation. No segmentation comes twice, and no weights have to be worked out again.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass
from math import exp, expm1, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import map_rows, read_table, text_bytes
from starmart.llm.token_counts import MODEL, PRE_TOKEN, SPACE

SAMPLES = 2
SEED = 11
CHAR_BITS = 21
RARE = -20.0
CHUNK_BYTES = 2_000_000
# Pieces of a text that are decoded, and looked at for the next segmentation, at a time.
STRETCH = 65_536
LOOK = 256
# Branches whose share of all segmentations is below exp(-40) cannot win in double precision.
LEAST_SHARE = -40.0


@dataclass(frozen=True)
class Pieces:
    """The vocabulary as a tree of characters: ``target[n]`` follows the state and character in ``step[n]``.

    ``piece`` and ``weight`` hold a state's piece, or -1, and the log of its weight. ``decoded``
    gives the bytes that an id stands for.
    """

    step: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    first_byte: int
    decoded: list[bytes]


def load_pieces(path: str) -> Pieces:
    """Pieces of a model file. A piece weighs the inverse of its place in the vocabulary (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    steps: dict[int, int] = {}
    piece_of, decoded = {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            decoded.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            decoded.append(b"")
        else:
            decoded.append(piece.replace(SPACE, " ").encode())
            state = 0
            for char in piece:
                state = steps.setdefault(state << CHAR_BITS | ord(char), len(steps) + 1)
            piece_of[state] = i
    step, target = (np.array(x, np.int64) for x in zip(*sorted(steps.items())))
    ids = np.array([piece_of.get(state, -1) for state in range(len(steps) + 1)], np.int32)
    return Pieces(step, target, ids, -np.log(ids + 2.0), model.piece_to_id("<0x00>"), decoded)


def decode_pieces(pieces: Pieces, ids: np.ndarray) -> bytes:
    """The UTF-8 text of a segmentation."""
    stretches = (ids[at : at + STRETCH].tolist() for at in range(0, len(ids), STRETCH))
    return b"".join(b"".join(map(pieces.decoded.__getitem__, part)) for part in stretches)[1:]


@dataclass(frozen=True)
class Lattices:
    """Lattices of many pre-tokens: node n, a character, has the edges first[n] to first[n + 1].

    An edge has a piece (or minus one minus a character that no piece has), the node it leads to (-1
    at the end), the log of its share of all ways from its node to the end, and that share cumulated.
    """

    first: np.ndarray
    piece: np.ndarray
    follow: np.ndarray
    logp: np.ndarray
    upto: np.ndarray


def build_lattices(pieces: Pieces, words: list[str]) -> tuple[Lattices, np.ndarray]:
    """The lattices of ``words`` and the first node of each."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(chars))
    node, state, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
    for length in range(1, len(pieces.step) + 1):
        key = state << CHAR_BITS | chars[node + length - 1]
        at = np.minimum(np.searchsorted(pieces.step, key), len(pieces.step) - 1)
        known = pieces.step[at] == key
        if length == 1:
            known_piece = known & (pieces.piece[pieces.target[at]] >= 0)
            rare = np.flatnonzero(~known_piece)
            found.append((rare, np.ones(len(rare), np.int64), -1 - chars[rare], np.full(len(rare), RARE)))
        node, state = node[known], pieces.target[at[known]]
        ends = pieces.piece[state] >= 0
        found.append((node[ends], np.full(int(ends.sum()), length), pieces.piece[state[ends]], pieces.weight[state[ends]]))
        more = left[node] > length
        node, state = node[more], state[more]
        if not len(node):
            break
    # Long pieces first: they are mostly the likeliest, so that a draw looks at few edges.
    node, length, piece, weight = (np.concatenate(x[::-1]) for x in zip(*found))
    order = np.argsort(node, kind="stable")
    node, length, piece, weight = node[order], length[order], piece[order], weight[order]
    first = np.r_[np.flatnonzero(np.r_[True, node[1:] != node[:-1]]), len(node)]
    # Ways to the end, from the last characters of all words to the first.
    togo = left[node]
    order = np.argsort(togo.astype(np.uint16) if togo.max() < 65536 else togo, kind="stable")
    ways, logp = np.zeros(len(chars) + 1), np.empty(len(node))
    bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(togo[order]) > 0]), len(order)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        edges = order[a:b]
        at = node[edges]
        value = weight[edges] + np.where(length[edges] == togo[edges], 0.0, ways[np.minimum(at + length[edges], len(chars))])
        new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        most = np.maximum.reduceat(value, new)
        ways[at[new]] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, np.diff(np.r_[new, len(at)]))), new))
        logp[edges] = value - ways[at]
    total = np.cumsum(np.exp(logp))
    upto = total - np.repeat(np.r_[0.0, total[first[1:-1] - 1]], np.diff(first))
    upto[first[1:] - 1] = 2.0
    follow = np.where(length == togo, -1, node + length)
    return Lattices(first.astype(np.int32), piece.astype(np.int32), follow.astype(np.int32), logp, upto), starts.astype(np.int32)


def _draw_edges(lattices: Lattices, node: np.ndarray, luck: np.ndarray) -> np.ndarray:
    edge = lattices.first[node]
    on = np.flatnonzero(lattices.upto[edge] < luck)
    while len(on):
        edge[on] += 1
        on = on[lattices.upto[edge[on]] < luck[on]]
    return edge


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1), each a fixed function of its seed."""
    x = seed + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def _walk(lattices: Lattices, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a way through the lattice of every pre-token at once: edges in text order, and how many each took."""
    steps, at = [], np.arange(len(node), dtype=np.int32)
    length = np.zeros(len(node), np.int32)
    while len(at):
        edge = _draw_edges(lattices, node, _uniform(seed))
        steps.append((at, edge))
        length[at] += 1
        node = lattices.follow[edge]
        on = node >= 0
        at, node, seed = at[on], node[on], seed[on] + np.uint64(1)
    place = np.cumsum(length) - length
    edges = np.empty(int(length.sum()), np.int32)
    for at, edge in steps:
        edges[place[at]] = edge
        place[at] += 1
    return edges, length


class _Search:
    """Best-first search for the distinct segmentations of one text, largest perturbed value first."""

    def __init__(self, lattices: Lattices, draws: list[tuple[np.ndarray, np.ndarray]], seed: int, wanted: int):
        self.lattices, self.draws, self.logp, self.follow = lattices, draws, lattices.logp, lattices.follow
        self.random, self.wanted = np.random.default_rng(seed), wanted
        self.heap: list[tuple] = []
        self.found: list[tuple[float, np.ndarray]] = []
        self._open(draws[0][0], 0, -log(-log(self._draw())), 0.0)

    def _draw(self, count: int | None = None):
        return 1.0 - self.random.random(count) * (1 - 1e-15) - 1e-16

    def _push(self, path: np.ndarray, at: np.ndarray, prefix: np.ndarray, rest: np.ndarray, taken: tuple, bound: float):
        """Queue subsets: follow ``path`` up to ``at``, then take an edge not yet taken, of chance ``rest``."""
        open_ = np.flatnonzero(rest > 1e-12)
        share = prefix[open_] + np.log(rest[open_])
        value = share - np.log(np.exp(share - bound) - np.log(self._draw(len(open_))))
        # No more than the wanted number of subsets will ever be taken from here.
        for i in np.argsort(-value, kind="stable")[: self.wanted + 1]:
            j = open_[i]
            entry = (int(at[j]), float(prefix[j]), taken or (int(path[at[j]]),), path)
            heapq.heappush(self.heap, (-float(value[i]), len(self.heap), len(self.found), *entry))

    def _open(self, path: np.ndarray, first: int, value: float, prefix: float) -> None:
        self.found.append((value, path))
        parts = []
        while first < len(path) and prefix >= LEAST_SHARE:
            step = self.logp[path[first : first + LOOK]]
            before = prefix + np.cumsum(step) - step
            parts.append((first + np.arange(len(step)), before, step))
            first, prefix = first + len(step), before[-1] + step[-1]
        if parts:
            at, before, step = map(np.concatenate, zip(*parts))
            count = int(np.searchsorted(-before, -LEAST_SHARE, side="right"))
            self._push(path, at[:count], before[:count], -np.expm1(step[:count]), (), value)

    def next(self) -> bool:
        """Take the largest subset; its first segmentation is new. False when there is none left."""
        if not self.heap:
            return False
        minus, _, _, at, prefix, taken, path = heapq.heappop(self.heap)
        follow = self.follow
        node = int(np.searchsorted(self.lattices.first, path[at], side="right")) - 1
        first, last = self.lattices.first[node : node + 2]
        free = [e for e in range(first, last) if e not in taken]
        odds = np.exp(self.logp[free])
        edge = free[int(self.random.choice(len(free), p=odds / odds.sum()))]
        new = [edge]
        while follow[new[-1]] >= 0:
            new.append(int(_draw_edges(self.lattices, follow[new[-1:]], self._draw(1))[0]))
        # Later pre-tokens follow a draw of their own.
        word = int((self.follow[path[:at]] < 0).sum())
        edges, ends = self.draws[min(len(self.found), len(self.draws) - 1)]
        full = np.concatenate([path[:at], new, edges[ends[word] :]]).astype(np.int32)
        taken = (*taken, edge)
        rest = 1 - np.exp(self.logp[list(taken)]).sum()
        self._push(path, np.array([at]), np.array([prefix]), np.array([rest]), taken, -minus)
        self._open(full, at + 1, -minus, prefix + self.logp[edge])
        return True


def _ids(pieces: Pieces, codes: np.ndarray) -> np.ndarray:
    """Piece ids, with characters outside the vocabulary written as their bytes."""
    codes = np.where((codes < 0) & (codes >= -128), pieces.first_byte - 1 - codes, codes)
    if not len(codes) or codes.min() >= 0:
        return codes
    parts = [[c] if c >= 0 else [pieces.first_byte + b for b in chr(-1 - c).encode()] for c in codes.tolist()]
    return np.array([i for part in parts for i in part], np.int32)


def sample_segmentations(docs: DataFrame, model_path: str, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every text, drawn without replacement.

    Returns doc_id, sample (from 1), pieces (ids), n_pieces, log_prob, log_inclusion (log of the
    chance that a text's draws include this segmentation, given the best one left out) and restored
    (whether decoding gives the text back; false only for texts that hold the space mark itself).
    Draws depend on doc_id and the text alone. Empty and NULL texts have one segmentation, without
    pieces; a text with fewer segmentations than ``samples`` returns all of them. Branches whose share
    of all segmentations is below exp(-40) are never drawn. A task needs about 100 bytes of memory for
    each byte of its longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def make(batch: pa.RecordBatch) -> list:
        pieces = shared.value
        raw = batch.column(2).to_pylist()
        words, counts = [], []
        for t in raw:
            t = f" {t.decode().replace(SPACE, ' ')}" if t else ""
            found = PRE_TOKEN.findall(t)
            words += found
            counts.append(len(found))
        if not words:
            words, counts[0] = [" "], 0
        distinct = {word: n for n, word in enumerate(set(words))}
        lattices, starts = build_lattices(pieces, [word.replace(" ", SPACE) for word in distinct])
        node = starts[np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))]
        if not any(counts):
            node = node[:0]
        seeds = batch.column(1).to_numpy().view(np.uint64)
        place = np.arange(len(node), dtype=np.uint64) - np.repeat((np.cumsum(counts) - counts).astype(np.uint64), counts)
        runs = []
        for n in range(samples):
            seed = np.repeat(seeds + np.uint64(n), counts) * np.uint64(0xD1342543DE82EF95) + (place << np.uint64(24))
            runs.append(_walk(lattices, node, seed))
        ends = np.r_[0, np.cumsum(counts)]
        offsets = [np.r_[0, np.cumsum(length)] for _, length in runs]
        rows, numbers, lists, scores = [], [], [], []
        for d in range(len(raw)):
            a, b = ends[d], ends[d + 1]
            if a == b:
                rows.append(d), numbers.append(1), lists.append(np.zeros(0, np.int32)), scores.append((0.0, 0.0))
                continue
            draws = [(e[o[a] : o[b]], o[a : b + 1] - o[a]) for (e, _), o in zip(runs, offsets)]
            draws = [(e, np.r_[o[1:], o[-1]]) for e, o in draws]
            search = _Search(lattices, draws, int(seeds[d]), samples)
            while len(search.found) < samples and search.next():
                pass
            limit = -search.heap[0][0] if search.heap else None
            for n, (_, path) in enumerate(search.found):
                total = float(lattices.logp[path].sum())
                chance = 0.0 if limit is None else total - limit
                if limit is not None and chance > -30:
                    chance = log(-expm1(-exp(min(chance, 700.0))))
                rows.append(d), numbers.append(n + 1), scores.append((total, chance))
                lists.append(_ids(pieces, lattices.piece[path]))
        sizes = np.array([len(x) for x in lists])
        values = np.concatenate(lists)
        listed = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values, pa.int32()))
        restored = [decode_pieces(pieces, x) == raw[d] for x, d in zip(lists, rows)]
        log_prob, inclusion = map(list, zip(*scores))
        return [batch.column(0).take(pa.array(rows)), numbers, listed, sizes, log_prob, inclusion, restored]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, sample bigint, pieces array<int>, n_pieces bigint, log_prob double, "
        "log_inclusion double, restored boolean"
    )
    keyed = docs.select("doc_id", F.xxhash64(F.lit(SEED), "doc_id", text).alias("seed"), text_bytes(text))
    return map_rows(keyed, make, schema, CHUNK_BYTES)


def _model_path(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)


def segmentation_report(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Sampled segmentations of ``<root>/documents.parquet``; ``tokenizers`` is the model's folder, else TOKENIZER_DIR."""
    return encode(read_table(spark, root, "documents", "doc_id", "text"), tokenizers)


def encode(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``sample_segmentations`` with the usual model."""
    return sample_segmentations(docs, _model_path(tokenizers))
