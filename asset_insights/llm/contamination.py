"""Benchmark passages in training texts, found with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark items. Training words stream
through it; its state is the longest run of words up to here that some item contains. A
run of ``window`` words is a hit, and so is a whole item that is shorter. A document
covered beyond a share by hits goes; from the others the hit spans are cut.

Items are taken in parts of about ``PART_WORDS`` words, so an automaton stays small however
many items there are. Each part is searched in a pass of its own over the texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored_in_turn
from asset_insights.llm.words import as_bytes, plain_words

WINDOW = 13
#: Words of the items in one automaton; it takes a few hundred bytes for each.
PART_WORDS = 200_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Words from ``first`` to ``last`` are hit; they stand from ``from_byte`` up to ``to_byte`` of the text.
HITS = "array<struct<first: int, last: int, from_byte: int, to_byte: int>>"
FOUND = f"struct<n_words: long, hits: {HITS}, items: array<string>>"


class PassageFinder:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.items: list[set[str]] = [set()]
        #: Items shorter than a window that end in a state: (words, item).
        self.short: list[tuple[tuple[int, str], ...]] = [()]
        sequences = [(name, [self.codes.setdefault(w, len(self.codes)) for w in words]) for name, words in items if words]
        self.shortest = min([window, *(len(codes) for _, codes in sequences)])
        for _, codes in sequences:
            state = 0
            for code in codes:
                state = self._extend(state, code)
        for name, codes in sequences:
            state = 0
            for code in codes:
                state = self.next[state][code]
                # Every suffix of this prefix is in the item, too.
                up = state
                while up > 0 and name not in self.items[up]:
                    self.items[up].add(name)
                    up = self.link[up]
            if len(codes) < window:
                self.short[state] += ((len(codes), name),)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] += self.short[self.link[state]]

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.items.append(set())
        self.short.append(())
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for exactly the words of ``state`` and ``code``, apart from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, target)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code, self.next[last][code])
        state, up = self._state(self.length[last] + 1), last
        while up >= 0 and code not in self.next[up]:
            self.next[up][code] = state
            up = self.link[up]
        if up >= 0:
            self.link[state] = self._split(up, code, self.next[up][code])
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (first, last) covered by hits, and the items that were hit."""
        codes = np.fromiter(map(self.codes.get, words, [-1] * len(words)), np.int64, len(words))
        strange = np.flatnonzero(np.concatenate(([True], codes < 0, [True])))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        # Only runs of known words that are long enough can hold a hit.
        for gap in np.flatnonzero(np.diff(strange) > self.shortest).tolist():
            begin, end = int(strange[gap]), int(strange[gap + 1]) - 1
            self._stream(codes[begin:end].tolist(), begin, spans, found)
        return spans, found

    def _stream(self, codes: list[int], begin: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state = matched = 0
        for at, code in enumerate(codes, begin):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                matched += 1
            reach = 0
            if matched >= self.window:
                reach, up = self.window, state
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                found |= self.items[up]
            for length, name in self.short[state]:
                if length <= matched:
                    found.add(name)
                    reach = max(reach, length)
            if reach:
                first = at - reach + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))


def _parts(items: DataFrame, id_column: str, text_column: str, part_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in lists of about ``part_words`` words; one list is on the driver at a time."""
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), as_bytes(text_column))
    part, size, full = [], 0, False
    for name, text in rows.toLocalIterator():
        words = plain_words(text and bytes(text))
        part.append((name, words))
        size += len(words)
        if size >= part_words:
            yield part
            part, size, full = [], 0, True
    if part or not full:
        yield part


def find_items(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, part_words: int = PART_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with a column of findings (see ``FOUND``), and that column's name.

    The last part of the items is searched within the returned plan. What the others find is
    stored before, by the text's digest, and only for texts with hits. So neither the plan nor the
    memory of a task grows with the number of items.
    """
    spark, text = docs.sparkSession, as_bytes(text_column)
    parts, name = _parts(items, item_id, item_text, part_words), "_found"
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    part = next(parts)
    key, before = f"{name}_key", f"{name}_before"

    def earlier() -> Iterator[DataFrame]:
        nonlocal part
        for following in parts:
            shared = spark.sparkContext.broadcast(part)
            found = docs.select(F.sha2(text, 256).alias(key), _finder(shared, window)(text).alias(before))
            yield found.where(F.size(F.col(before)["hits"]) > 0).dropDuplicates([key])
            shared.destroy()
            part = following

    held = stored_in_turn(earlier(), "benchmark_hits")
    found = docs.withColumn(name, _finder(spark.sparkContext.broadcast(part), window)(text))
    if held is None:
        return found, name
    lists = [F.flatten(F.collect_list(F.col(before)[c])).alias(c) for c in ("hits", "items")]
    held = held.groupBy(key).agg(*lists).select(key, F.struct("hits", "items").alias(before))
    both = {c: F.concat(F.col(name)[c], F.coalesce(F.col(before)[c], F.array())) for c in ("hits", "items")}
    merged = F.struct(F.col(name)["n_words"].alias("n_words"), _merged(both["hits"]).alias("hits"),
                      F.array_sort(F.array_distinct(both["items"])).alias("items"))
    return found.join(held, F.sha2(text, 256) == F.col(key), "left").select(*docs.columns, merged.alias(name)), name


def _spans(text: bytes | None, words: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words with the bytes that they cover."""
    if not words:
        return []
    places = [m.span() for m in _WORD.finditer(text or b"")]
    return [{"first": a, "last": b, "from_byte": places[a][0], "to_byte": places[b][1]} for a, b in words]


def _finder(shared, window: int):
    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PassageFinder(shared.value, window)
        kind = pa.struct([("n_words", pa.int64()),
                          ("hits", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "from_byte", "to_byte")]))),
                          ("items", pa.list_(pa.string()))])
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                words = plain_words(text)
                spans, found = finder.find(words)
                rows.append((len(words), _spans(text, spans), sorted(found)))
            yield pa.array([dict(zip(("n_words", "hits", "items"), r, strict=True)) for r in rows], kind)

    # Otherwise a filter on the findings would search every text a second time.
    return find.asNondeterministic()


def _merged(hits: Column) -> Column:
    """Spans in order, with those that touch or overlap joined."""
    start = F.array().cast(HITS)

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
                          last["from_byte"].alias("from_byte"), F.greatest(last["to_byte"], span["to_byte"]).alias("to_byte"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"] - 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(hits), start, add)


def report(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
           most_covered: float = 0.05, part_words: int = PART_WORDS) -> DataFrame:
    """One row per document: ID, n_words, n_hit, n_items, ``items`` (IDs as sorted strings), ``hits``, contaminated.

    A document is contaminated if hits cover at least ``most_covered`` of its words. Null and
    empty texts have no words and no hits; items without words match nothing.
    """
    rows = docs.select(id_column, text_column)
    found, name = find_items(rows, items, text_column, item_id, item_text, window, part_words)
    return _judged(found, name, most_covered).select(
        id_column, "judged.n_words", "judged.n_hit", "judged.n_items", "judged.items", "judged.hits", "judged.contaminated")


def _judged(found: DataFrame, name: str, most_covered: float) -> DataFrame:
    n_words, hits, items = (F.col(name)[c] for c in ("n_words", "hits", "items"))
    n_hit = F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumn("judged", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        items.alias("items"), hits.alias("hits"),
        F.coalesce((n_hit > 0) & (F.try_divide(n_hit, n_words) >= most_covered), F.lit(False)).alias("contaminated")))


def cut_spans(text: str | Column, hits: str | Column) -> Column:
    """The text without the bytes of the spans in ``hits``; what stands around them stays."""
    whole = as_bytes(text)

    def add(done: Column, span: Column) -> Column:
        before = F.substring(whole, done["at"] + 1, span["from_byte"] - done["at"])
        return F.struct(span["to_byte"].alias("at"), F.concat(done["kept"], before).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    return F.aggregate(hits, start, add, lambda done: F.concat(
        done["kept"], F.substring(whole, done["at"] + 1, F.octet_length(whole)))).cast("string")


def decontaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, most_covered: float = 0.05,
                   part_words: int = PART_WORDS) -> DataFrame:
    """The documents that aren't contaminated, with all their columns; remaining hits are cut from the texts."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("words"))
    found, name = find_items(rows, items, "words", item_id, item_text, window, part_words)
    clean = _judged(found, name, most_covered).where(~F.col("judged.contaminated"))
    text = F.when(F.col("judged.n_hit") > 0, cut_spans("words", "judged.hits")).otherwise(F.col("words"))
    return clean.select(*[(text if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns])
