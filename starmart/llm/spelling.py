"""Groups spelling variants: words of a corpus that differ by one edit, led to their common form.

The vocabulary is an automaton with as few states as possible. Composing it with a transducer that
allows one edit, and with itself again, accepts exactly the pairs of near words. The states of the
composition are pairs of automaton states, so endings that many words share are compared once.

Two near words agree in their first half or in their last one. Every word is therefore dealt twice,
by its first and, read backwards, by its last characters. Words dealt together start in the same
state, and the pairs are listed there. A group can only hold as many words as there are ways to
write the other half.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import store

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
# Words of similar length are dealt together: each class is half as long again as the one before.
CLASS_GROWTH = 1.5
# Junk such as "aaa", "aaaa", ... branches at every character, and listings call themselves at each branch.
DEPTH = 1_000_000


def word_runs(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id and word: every longest run of letters with at least ``least_length``, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


class Composition:
    """The minimal automaton of sorted, distinct, non-empty words, composed with one edit and with itself.

    ``arcs`` gives each state's following states by character, ``final`` whether a word ends there.
    Both listings walk along stretches without a branch in one go, so that a very long word costs no
    more than its length.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._pairs: dict[int, list[tuple[str, str]]] = {}
        known: dict[tuple, int] = {}

        def state(final: bool, arcs: dict[str, int]) -> int:
            """The state with these arcs, made at their first use."""
            number = known.setdefault((final, *arcs.items()), len(known))
            if number == len(self.arcs):
                self.arcs.append(arcs), self.final.append(final)
            return number

        # The states along the last word are open; they close once no further word can pass them.
        last, open_ = "", [[False, {}]]
        for word in [*words, ""]:
            keep = len(commonprefix((last, word)))
            while len(open_) > keep + 1:
                closed = state(*open_.pop())
                open_[-1][1][last[len(open_) - 1]] = closed
            open_ += [[False, {}] for _ in word[keep:]]
            open_[-1][0] |= bool(word)
            last = word
        self.start = state(*open_[0])

    def shared(self, a: int, b: int) -> list[str]:
        """All endings that are accepted from both states."""
        key = (a, b) if a < b else (b, a)
        if key not in self._shared:
            walked = []
            while True:
                left, right = self.arcs[a], self.arcs[b]
                both, ends = left.keys() & right.keys(), self.final[a] and self.final[b]
                if ends or len(both) != 1:
                    break
                walked += both
                a, b = left[walked[-1]], right[walked[-1]]
            start = "".join(walked)
            found = [start] if ends else []
            for char in both:
                found += [start + char + end for end in self.shared(left[char], right[char])]
            self._shared[key] = found
        return self._shared[key]

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """All pairs of endings accepted from ``state`` that differ by one edit, each pair once."""
        first, walked = state, []
        while not self.final[state] and len(self.arcs[state]) == 1:
            [(char, state)] = self.arcs[state].items()
            walked.append(char)
        if first not in self._pairs:
            start = "".join(walked)
            self._pairs[first] = [(start + a, start + b) for a, b in self._pairs_at_branch(state)]
        return self._pairs[first]

    def _pairs_at_branch(self, state: int) -> list[tuple[str, str]]:
        arcs, found = self.arcs[state], []
        for char, after in arcs.items():
            # No edit yet.
            found += [(char + a, char + b) for a, b in self.pairs(after)]
            # Replace the character by a later one.
            for other, beside in arcs.items():
                if char < other:
                    found += [(char + end, other + end) for end in self.shared(after, beside)]
            # Delete it. An ending that starts with the same character is found one step further on.
            if self.final[after] and self.final[state]:
                found.append((char, ""))
            for other in self.arcs[after].keys() & arcs.keys() - {char}:
                found += [(char + other + end, other + end) for end in self.shared(self.arcs[after][other], arcs[other])]
        return found


def _next_class(start: int) -> int:
    return int(start * CLASS_GROWTH) + 1


def _dealt(words: DataFrame, least_length: int) -> DataFrame:
    """Every word under the keys it shares with its near words: skip, part and rest of a group.

    A class of lengths starts at some length s. Near words agree in the first s // 2 characters or in
    the last s - s // 2. The shortest words of a class are near words of the class before as well.
    """
    starts = [least_length]
    while starts[-1] < 1 << 30:
        starts.append(_next_class(starts[-1]))
    size = F.length("word")
    classes = F.filter(F.array(*map(F.lit, starts)), lambda s: s <= size)
    own = F.element_at(classes, -1)
    both = F.when((own == size) & (F.size(classes) > 1), F.slice(classes, -2, 2)).otherwise(F.slice(classes, -1, 1))
    dealt = words.select("word", "n", F.explode(both).alias("class"))
    half = F.floor(F.col("class") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(False).alias("backwards"), half.alias("skip"), F.col("word").alias("path")),
        F.struct(F.lit(True).alias("backwards"), (F.col("class") - half).alias("skip"), F.reverse("word").alias("path")),
    )
    return dealt.select("class", "n", F.inline(sides)).withColumn("start", F.substring("path", F.lit(1), F.col("skip")))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: how many near words it has there and which of them occurs most often."""
    sys.setrecursionlimit(DEPTH)
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for (size, backwards, start), group in groupby(rows, key=lambda row: row[:3]):
        counts = {path[len(start) :]: n for *_, path, n in group}
        if len(counts) < 2:
            continue
        near: dict[str, list] = {}
        automaton = Composition(list(counts))
        for pair in automaton.pairs(automaton.start):
            a, b = ((start + end)[:: -1 if backwards else 1] for end in pair)
            if backwards and a[: size // 2] == b[: size // 2]:
                continue  # listed under the first half
            if min(len(a), len(b)) >= _next_class(size):
                continue  # listed in the next class
            for word, other, n in ((a, b, counts[pair[1]]), (b, a, counts[pair[0]])):
                best = near.setdefault(word, [0, 0, ""])
                best[0] += 1
                if (-n, other) < (-best[1], best[2]):
                    best[1:] = n, other
        if near:
            columns = [list(near), *map(list, zip(*near.values()))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "form_n", "form"])


def variant_groups(
    runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Words of at least ``least_length`` characters and ``least_count`` rows in ``runs``, with their forms.

    ``runs`` has one row per occurrence, in column ``word``; NULL is no word. Words are near if one
    inserted, deleted or replaced character turns one into the other. A word's form is its most
    frequent near word (ties: the first in the order of code points), provided that this occurs at
    least ``ratio`` (above 1) times as often; else NULL. Returns word, form, root (the last form reached
    from form to form, or the word itself), n, n_near (number of near words) and form_n (the form's n).
    """
    words = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = store(words.where(F.col("n") >= least_count), "vocabulary")
    group = ["class", "backwards", "start"]
    dealt = _dealt(words, least_length).select(*group, "path", "n").repartition(*group).sortWithinPartitions(*group, "path")
    near = dealt.mapInArrow(_near_words, "word string, n_near bigint, form_n bigint, form string")

    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus_n"), "form")))
    columns = ["word", "n", "n_near", "form_n", "form"]
    joined = (
        words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
        .unionByName(near.withColumn("n", F.lit(0).cast("long")).select(*columns))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    )
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")

    def if_frequent(value: Column) -> Column:
        return F.when(frequent, value)

    formed = store(
        joined.select("word", if_frequent(F.col("best.form")).alias("form"), "n", "n_near", if_frequent(-F.col("best.minus_n")).alias("form_n")),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null"), ratio)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame, ratio: int) -> DataFrame:
    """word and root of every word with a form. Each round doubles the number of forms passed.

    Every form occurs ``ratio`` times as often as the one before, which bounds their number.
    """
    most = formed.agg(F.max("form_n")).first()[0] or 0
    links, passed = formed.select("word", F.col("form").alias("root")), 1
    while ratio**passed <= most:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = store(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        passed *= 2
    return links
