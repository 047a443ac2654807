"""Secret scans: fixed patterns, plus a linear-chain conditional random field that tags words.

The field tags each word as the begin of a secret (B), inside one (I) or outside (O), from the
shapes of the word and its neighbours and from what kind of file the text is. It is trained on
words that the patterns mark in a bounded sample and on made-up secrets of several words, such as
key blocks, and finds secrets that have other names.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import map_rows, read_table, text_bytes

SAMPLE_TEXTS = 400
MADE_UP = 400
KINDS = ("assign", "access", "hex", "tagged")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{16,}")
MASK = "[secret]"

WORDS = re.compile(r"\S+")
VALUE = re.compile(r"[A-Za-z0-9+/_.=~-]+")
# What stands before a value in its word, and the value up to its quotes or closing punctuation.
BEFORE = re.compile(r"""(?:["']?[A-Za-z_][\w.-]*["']?[:=]++(?=.))?["'`(\[{<]*""")
REST = re.compile(r"""[^\s"'`,;)\]}>]+""")
NAME = re.compile(r"pass|pwd|secret|token|key|auth|cred|bearer", re.IGNORECASE)
OUTSIDE, BEGIN, INSIDE = range(3)
OFFSETS = (-2, -1, 0, 1)
PAD = 512
WINDOW = 12
KEPT_SHAPES = 300_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match that is long enough, leftmost first for each kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _shape(word: str) -> int:
    """A word's shape as a number: length, share of digits, case, alphabet, name of a secret, assignment, border of a block."""
    core = word.strip("\"'`,;:()[]{}<>=")
    n = len(core)
    digits = sum(map(str.isdigit, core))
    size = (n >= 8) + (n >= 12) + (n >= 20)
    share = 3 if digits and digits == sum(map(str.isalnum, core)) else (digits > 0) + (4 * digits >= n and digits > 0)
    mixed = core != core.lower() and core[1:] != core[1:].lower() and core != core.upper()
    plain = bool(core) and core.isascii() and VALUE.fullmatch(core) is not None
    sets = word[-1] in "=:" or "=" in word
    border = "-----" in word
    return size | share << 2 | mixed << 4 | plain << 5 | (NAME.search(word) is not None) << 6 | sets << 7 | border << 8


class _Shapes(dict):
    """Shapes by word, each worked out once while it is kept."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_SHAPES:
            self.clear()
        self[word] = value = _shape(word)
        return value


def _attributes() -> np.ndarray:
    """For every shape the features that carry weights; all zero beyond the ends of a text."""
    shape = np.arange(PAD)
    size, share = shape & 3, shape >> 2 & 3
    flags = [shape >> bit & 1 for bit in (4, 5, 6, 7, 8)]
    columns = [size == k for k in range(4)] + [share == k for k in range(4)] + flags
    columns += [(size == a) & (share == b) & (flags[1] == 1) for a in range(4) for b in range(4)]
    return np.vstack([np.stack(columns, 1).astype(float), np.zeros((1, len(columns)))])


def _file_kind(ids: np.ndarray) -> int:
    """Whether a text is prose, or like code or settings: many words set a value."""
    return int((ids >> 7 & 1).sum() * 50 > len(ids))


@dataclass(frozen=True)
class Tagger:
    """Scores for B and I against O: ``shape[offset, shape, tag]``, ``kind[file kind, tag]``; ``step[from, to]``."""

    shape: np.ndarray
    kind: np.ndarray
    step: np.ndarray


def _neighbours(ids: np.ndarray) -> np.ndarray:
    """Shapes at OFFSETS from every position along the last axis."""
    padded = np.pad(ids, [(0, 0)] * (ids.ndim - 1) + [(2, 1)], constant_values=PAD)
    return np.stack([padded[..., 2 + o : 2 + o + ids.shape[-1]] for o in OFFSETS])


def train(ids: np.ndarray, kinds: np.ndarray, tags: np.ndarray, rounds: int = 150) -> Tagger:
    """Fit the field to windows (rows of word shapes and tags) by gradient ascent on their likelihood."""
    attributes = _attributes()
    near = attributes[_neighbours(ids)]
    count, length = ids.shape
    weights = [np.zeros((len(OFFSETS), attributes.shape[1], 2)), np.zeros((2, 2)), np.zeros((3, 3))]
    ban = np.zeros((3, 3))
    ban[OUTSIDE, INSIDE] = -1e3
    seen = np.eye(3)[tags]
    moments = [np.zeros_like(w) for w in weights]
    steps_seen = np.einsum("nta,ntb->ab", seen[:, :-1], seen[:, 1:])
    for _ in range(rounds):
        score = np.zeros((count, length, 3))
        score[..., 1:] = np.einsum("ontf,ofy->nty", near, weights[0], optimize=True) + weights[1][kinds][:, None]
        score[:, 0, INSIDE] = -1e3
        step = weights[2] + ban
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = np.logaddexp.reduce(step + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = np.logaddexp.reduce(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + back - total)
        pairs = ahead[:, :-1, :, None] + step + (score[:, 1:] + back[:, 1:])[:, :, None]
        miss = (seen - chance)[..., 1:]
        gradients = [
            np.einsum("ontf,nty->ofy", near, miss, optimize=True),
            np.stack([miss[kinds == k].sum((0, 1)) for k in range(2)]),
            steps_seen - np.exp(pairs - total[..., None]).sum((0, 1)),
        ]
        gradients[2][OUTSIDE, [OUTSIDE, INSIDE]] = 0
        for w, g, m in zip(weights, gradients, moments):
            g = g / count - 0.001 * w
            m += g**2
            w += 0.5 * g / np.sqrt(m + 1e-8)
    return Tagger(np.einsum("sf,ofy->osy", attributes, weights[0]), weights[1], weights[2] + ban)


def decode(tagger: Tagger, ids: np.ndarray) -> np.ndarray:
    """The best tags for a text's word shapes.

    A secret can only pass through a word if some stretch of words around it scores above zero.
    Running sums find those words at once; the Viterbi recursion then runs over them alone, which
    gives the same tags as running it over the whole text.
    """
    tags = np.zeros(len(ids), np.int8)
    if not len(ids):
        return tags
    near = _neighbours(ids)
    score = sum(tagger.shape[o][near[o]] for o in range(len(OFFSETS))) + tagger.kind[_file_kind(ids)]
    step = tagger.step
    on = step[1:, 1:].max()
    total = np.cumsum(score.max(1) + on)
    before = np.r_[0.0, total[:-1]]
    best = np.maximum.accumulate(total[::-1])[::-1] - np.minimum.accumulate(before)
    open_ = np.flatnonzero(best + step[OUTSIDE, BEGIN] + step[1:, OUTSIDE].max() - on > 0)
    for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
        value, came = np.array([0.0, -1e9, -1e9]), []
        for i in run:
            ways = value[:, None] + step
            came.append(ways.argmax(0))
            value = ways.max(0) + np.r_[0.0, score[i]]
        tag = int((value + step[:, OUTSIDE]).argmax())
        for i, from_ in zip(run[::-1], came[::-1]):
            tags[i], tag = tag, int(from_[tag])
    return tags


def _tagged_spans(text: str, tags: np.ndarray, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The parts of tagged values that no pattern has matched, and what follows a matched assignment in its value."""
    spans = [[end, rest.end()] for _, kind, end in found if kind == 0 and (rest := REST.match(text, end))]
    last = None
    for word, tag in zip(WORDS.finditer(text), tags) if tags.any() else ():
        if tag == OUTSIDE:
            continue
        value = REST.match(text, BEFORE.match(text, word.start(), word.end()).end(), word.end())
        if value is None:
            continue
        if tag == INSIDE and last:
            last[1] = value.end()
        else:
            last = [value.start(), value.end()]
            spans.append(last)
    parts, at = [], 0
    covered = sorted((start, end) for start, _, end in found)
    for start, stop in sorted(spans):
        at = max(at, start)
        for a, b in covered:
            if a < stop and b > at:
                parts.append((at, a))
                at = max(at, b)
        parts.append((at, stop))
        at = max(at, stop)
    return [(a, 3, b) for a, b in parts if any(map(str.isalnum, text[a:b]))]


def find_spans(text: str, tagger: Tagger | None, shapes: dict[str, int]) -> list[tuple[int, int, int]]:
    """All spans (start, kind, end) of a text by start, then kind."""
    spans, tags = base_spans(text), np.zeros(0, np.int8)
    if tagger is not None:
        # The same words as in WORDS.
        words = text.split()
        tags = decode(tagger, np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)))
    return sorted(spans + _tagged_spans(text, tags, spans)) if spans or tags.any() else spans


def _windows(text: str) -> tuple[list[int], list[int]]:
    """Shapes and tags of the words around a text's first pattern match, or else around its longest word."""
    spans = base_spans(text)
    words = list(WORDS.finditer(text))
    ids = [_shape(w[0]) for w in words]
    tags = [OUTSIDE] * len(words)
    for start, kind, end in spans:
        # The value stands at the end of an assignment.
        over = [i for i, w in enumerate(words) if w.start() < end and w.end() > start]
        over = over[-1:] if kind == 0 else over
        for n, i in enumerate(over):
            tags[i] = INSIDE if n else BEGIN
    at = next((i for i, t in enumerate(tags) if t), None)
    if at is None:
        at = max(range(len(words)), key=lambda i: len(words[i][0]), default=0)
    first = max(0, min(at - WINDOW // 2, len(words) - WINDOW))
    return ids[first : first + WINDOW], tags[first : first + WINDOW]


def _made_up(around: list[list[int]]) -> list[tuple[int, list[int], list[int]]]:
    """File kinds, shapes and tags of made-up key blocks and wrapped tokens, set between words of real texts."""
    draw, windows = random.Random(0), []

    def line(length: int) -> str:
        return "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=length))

    for i in range(MADE_UP):
        width = draw.choice((64, 70, 76)) if i % 2 else draw.randint(24, 80)
        value = [line(width) for _ in range(draw.randint(1, 6 if i % 2 else 3))]
        value.append(line(draw.randint(4, width)) + draw.choice(("", "=", "==")))
        if i % 2:
            name = draw.choice(("RSA PRIVATE KEY", "EC PRIVATE KEY", "PRIVATE KEY", "OPENSSH PRIVATE KEY"))
            head, tail = f"-----BEGIN {name}-----".split(), f"-----END {name}-----".split()
        else:
            head, tail = draw.choice(("token =", "Authorization: Bearer", "secret:", "auth_key =")).split(), []
        words = draw.choice(around)
        lead = draw.randint(0, 4)
        ids = [*words[:lead], *map(_shape, [*head, *value, *tail]), *words[lead:]]
        tags = [OUTSIDE] * (lead + len(head)) + [BEGIN] + [INSIDE] * (len(value) - 1) + [OUTSIDE] * WINDOW
        windows.append((i // 2 % 2, ids[:WINDOW], tags[:WINDOW]))
    return windows


def fit_tagger(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> Tagger | None:
    """A tagger trained on ``sample`` texts with and as many without a pattern match; None without longer texts.

    The first rows of the table are taken, and of each the words around one place, so that at most
    ``2 * sample`` short windows reach the driver.
    """
    hint = F.col(text).rlike(r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]")

    def make(batch: pa.RecordBatch) -> list:
        texts = [t.decode() for t in batch.column(0).to_pylist()]
        kinds = [_file_kind(np.array([_shape(w) for w in t.split()], np.int64)) for t in texts]
        return [kinds, *map(list, zip(*map(_windows, texts)))]

    windows = []
    for part in (docs.where(hint), docs.where(~hint)):
        rows = part.select(text_bytes(text)).limit(sample)
        windows += map_rows(rows, make, "kind bigint, ids array<bigint>, tags array<bigint>").collect()
    windows = [tuple(w) for w in windows if len(w.ids) == WINDOW]
    around = [ids for _, ids, tags in windows if not any(tags)] or [ids for _, ids, _ in windows]
    if not around:
        return None
    windows += _made_up(around)
    return train(*(np.array([w[i] for w in windows]) for i in (1, 0, 2)))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """doc_id, counts per pattern, a digest of the pattern matches and all spans of every row.

    Spans are ``kind:start:end`` in code points, end exclusive. A NULL text counts as empty and has
    no spans; repeated rows come back repeated.
    """
    shapes = _Shapes()

    def make(batch: pa.RecordBatch) -> list:
        rows = [find_spans(t.decode(), tagger, shapes) for t in batch.column(1).to_pylist()]
        counts = [[sum(s[1] == kind for s in spans) for spans in rows] for kind in range(3)]
        base = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in rows]
        return [batch.column(0), *counts, base, [_listed(spans) for spans in rows]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return map_rows(docs.select("doc_id", text_bytes(text)), make, schema)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return scan(docs, fit_tagger(docs))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars`` counted anew."""
    tagger, shapes = fit_tagger(docs), _Shapes()

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end in find_spans(text, tagger, shapes):
            if end > at:
                # Parts of one secret that touch get one mark.
                parts += [text[at:start], MASK] if start > at or not parts else []
                at = end
        return "".join([*parts, text[at:]])

    def make(batch: pa.RecordBatch) -> list:
        texts = pa.array([mask(t) for t in batch.column("text").to_pylist()], pa.string())
        return [texts if name == "text" else batch.column(name) for name in batch.schema.names]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema)
    masked = map_rows(docs, make, schema)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)
