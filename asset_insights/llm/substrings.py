"""Removal of passages that an earlier document has too, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash among the
short word groups inside it. Neighbouring windows mostly share their minimiser, and such a
run travels as one packed string (a super-k-mer) to the minimiser's bucket. There the
windows of all documents are sorted, and each distinct one is counted down to the smallest
document that has it. Equal hashes are compared word for word.

A minimiser that very many documents share would fill one bucket. Such minimisers are
found on a share of the documents, and their windows travel one by one to buckets of their
own hash. This changes where a window is compared and never the result. What counts as very
many grows with a corpus of terabytes, so every task can hold the list of these minimisers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.slices import count_for, packed, sliced, text_bytes, unpacked
from asset_insights.llm.words import Words, mixed, split_buffer, split_texts

WINDOW = 13
MINIMISER_WORDS = 3
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
#: One document in so many is looked at to find crowded minimisers.
PROBE = 20
#: The list of crowded minimisers has at most about so many, at 8 bytes each.
MOST_CROWDED = 1 << 23
#: Bytes of text for each super-k-mer.
RUN_BYTES = 32
#: Super-k-mers have about three times the text they come from.
OVERLAP = 3
NO_ID = np.iinfo(np.int64).max


class Runs(NamedTuple):
    """Windows ``first[i]`` to ``last[i]`` (by their first words) share minimiser ``key[i]``."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def _runs(words: Words, window: int, crowded: np.ndarray) -> Runs:
    sizes = np.diff(words.first)
    counts = np.maximum(sizes - window + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    if not len(text):
        return Runs(text, text, text.astype(np.uint64))
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[text]
    short = min(MINIMISER_WORDS, window)
    grams = np.arange(len(words.start) - short + 1)
    hashes = words.run_hashes(grams, grams + short - 1)
    spread, reach = 1, window - short + 1
    while spread < reach:  # the smallest of `reach` neighbours
        step = min(spread, reach - spread)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        spread += step
    key = hashes[at]
    if len(crowded):
        alone = np.flatnonzero(np.isin(key, crowded))
        key[alone] = words.run_hashes(at[alone], at[alone] + window - 1)
    begins = np.ones(len(at), bool)
    begins[1:] = (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(at)) - 1
    return Runs(at[first], at[last], key[first])


class Parcels(NamedTuple):
    """The distinct super-k-mers of a slice, ordered by bucket."""

    words: Words
    runs: Runs
    texts: list[bytes]
    of_run: np.ndarray
    bucket: np.ndarray
    order: np.ndarray
    windows: np.ndarray


def _parcels(texts: list[bytes | None], window: int, buckets: int, crowded: np.ndarray) -> Parcels:
    """Same texts give the same order, however the rows come."""
    words = split_texts(texts)
    runs = _runs(words, window, crowded)
    buffer, known = words.buffer, {}
    spans = zip(words.start[runs.first].tolist(), words.end[runs.last + window - 1].tolist(), strict=True)
    of_run = np.fromiter((known.setdefault(buffer[a:b], len(known)) for a, b in spans), np.int64, len(runs.first))
    _, sample = np.unique(of_run, return_index=True)
    bucket = (mixed(runs.key[sample]) % np.uint64(buckets)).astype(np.int64)
    size = (runs.last - runs.first + 1)[sample]
    label = words.run_hashes(runs.first[sample], runs.last[sample] + window - 1) if len(sample) else sample
    order = np.lexsort((size, label, bucket))
    return Parcels(words, runs, list(known), of_run, bucket, order, size)


def _owners(ids: pa.ChunkedArray) -> np.ndarray:
    return ids.fill_null(NO_ID).to_numpy().astype(np.int64)


def _smallest(words: Words, owner: np.ndarray, window: int) -> np.ndarray:
    """For each window of each line, the smallest owner of a line that has it."""
    counts = np.diff(words.first) - window + 1
    line = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[line]
    hashes = words.run_hashes(at, at + window - 1)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    head = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    size = np.diff(np.append(head, len(order)))
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[line][order], head), size)
    heads = np.repeat(order[head], size)
    again = np.flatnonzero(heads != order)
    a, b = at[heads[again]], at[order[again]]
    buffer, start, end = words.buffer, words.start, words.end
    spans = (start[a].tolist(), end[a + window - 1].tolist(), start[b].tolist(), end[b + window - 1].tolist())
    if any(buffer[i:j] != buffer[k:m] for i, j, k, m in zip(*spans, strict=True)):
        # Different windows with one hash: count the texts themselves.
        found: dict[bytes, int] = {}
        texts = [buffer[i:j] for i, j in zip(start[at].tolist(), end[at + window - 1].tolist(), strict=True)]
        for text, own in zip(texts, owner[line].tolist(), strict=True):
            found[text] = min(own, found.get(text, own))
        least = np.array([found[t] for t in texts], np.int64)
    return least


def _crowded(docs: DataFrame, text_column: str, window: int, most: int) -> np.ndarray:
    """Minimisers that would bring more than ``most`` super-k-mers to their bucket."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _runs(split_texts(batch["text"].to_pylist()), window, np.zeros(0, np.uint64)).key
            values, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": values.view(np.int64), "n": counts})

    probe = docs.where(F.pmod(F.xxhash64(text_column, F.lit("probe")), F.lit(PROBE)) == 0)
    found = (
        probe.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(keys, "key long, n long")
        .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") * PROBE > most)
    )
    return np.sort(np.array([row.key for row in found.collect()], np.int64).view(np.uint64))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = WINDOW, slice_bytes: int = SLICE_BYTES,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``id_column``, n_words, n_removed and the ``kept`` text.

    A word is removed if a window over it also starts in a document with a smaller ID; the
    input decides, not what is left of it. Kept words are joined by one space. A null ID
    counts as larger than any other, a null text as one without words. Documents under one
    ID don't remove each other's words.
    """
    total = text_bytes(docs, text_column)
    buckets = count_for(OVERLAP * total, bucket_bytes)
    parts = sliced(docs, id_column, text_column, count_for(total, slice_bytes))
    # A super-k-mer has about 128 bytes. Fewer than MOST_CROWDED minimisers can have that share of all super-k-mers.
    crowded = _crowded(docs, text_column, window, max(bucket_bytes // 4 // 128, total // RUN_BYTES // MOST_CROWDED))

    def send(rows: pa.Table) -> pa.Table:
        parcels = _parcels(rows["text"].to_pylist(), window, buckets, crowded)
        text = parcels.words.text_of_word()[parcels.runs.first]
        owner = np.full(len(parcels.texts), NO_ID)
        np.minimum.at(owner, parcels.of_run, _owners(rows["id"])[text])
        ordered = parcels.bucket[parcels.order]
        cuts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else ordered
        out: dict[str, list] = {"slice": [], "bucket": [], "parcels": [], "bytes": [], "count": [], "owners": []}
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ordered)], strict=True) if len(cuts) else ():
            chosen = parcels.order[a:b]
            lines = b"".join([parcels.texts[i] + b"\n" for i in chosen.tolist()])
            for name, value in zip(out, (rows["slice"][0].as_py(), int(ordered[a]), pa.compress(lines, "zstd", asbytes=True),
                                         len(lines), b - a, packed(owner[chosen])), strict=True):
                out[name].append(value)
        return pa.table(out, schema=sent)

    def answer(rows: pa.Table) -> pa.Table:
        sizes, counts = rows["bytes"].to_pylist(), rows["count"].to_pylist()
        lines = [pa.decompress(p.as_py(), n, "zstd", asbytes=True) for p, n in zip(rows["parcels"], sizes, strict=True)]
        owner = np.concatenate([unpacked(o.as_py(), n) for o, n in zip(rows["owners"], counts, strict=True)])
        words = split_buffer(b"".join(lines))
        least = _smallest(words, owner, window)
        windows = np.diff(words.first) - window + 1
        ends = np.cumsum(windows)[np.cumsum(counts) - 1]
        parts = np.split(least, ends[:-1])
        return pa.table({"slice": rows["slice"], "bucket": rows["bucket"], "count": [len(p) for p in parts],
                         "least": [packed(p) for p in parts]}, schema=answered)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rows["text"].to_pylist()
        parcels = _parcels(texts, window, buckets, crowded)
        words, runs = parcels.words, parcels.runs
        covered = np.zeros(len(words.start) + 1, np.int64)
        if answers.num_rows:
            answers = answers.sort_by("bucket")
            least = np.concatenate([unpacked(x.as_py(), n.as_py()) for x, n in zip(answers["least"], answers["count"], strict=True)])
            begin = np.empty(len(parcels.order), np.int64)
            sizes = parcels.windows[parcels.order]
            begin[parcels.order] = np.cumsum(sizes) - sizes
            length = runs.last - runs.first + 1
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            at = np.repeat(runs.first, length) + inside
            first_owner = least[np.repeat(begin[parcels.of_run], length) + inside]
            repeated = at[first_owner < _owners(rows["id"])[words.text_of_word()[at]]]
            np.add.at(covered, repeated, 1)
            np.add.at(covered, repeated + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.append(0, np.cumsum(gone))[words.first]
        kept, buffer = [], words.buffer
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            if removed[i] == removed[i + 1]:
                kept.append(buffer[words.start[a] : words.end[b - 1]] if b > a else b"")
            else:
                left = (np.flatnonzero(~gone[a:b]) + a).tolist()
                kept.append(b" ".join([buffer[words.start[w] : words.end[w]] for w in left]))
        return pa.table({"id": rows["id"], "n_words": np.diff(words.first), "n_removed": np.diff(removed),
                         "kept": pa.array(kept, pa.binary())})

    sent = pa.schema([("slice", pa.int32()), ("bucket", pa.int64()), ("parcels", pa.binary()), ("bytes", pa.int64()),
                      ("count", pa.int64()), ("owners", pa.binary())])
    answered = pa.schema([("slice", pa.int32()), ("bucket", pa.int64()), ("count", pa.int64()), ("least", pa.binary())])
    parcels = parts.groupBy("slice").applyInArrow(
        send, "slice int, bucket long, parcels binary, bytes long, count long, owners binary")
    answers = parcels.groupBy("bucket").applyInArrow(answer, "slice int, bucket long, count long, least binary")
    id_type = docs.schema[id_column].dataType.simpleString()
    return (
        parts.groupBy("slice").cogroup(answers.groupBy("slice"))
        .applyInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept binary")
        .select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
    )

