"""Documents drawn by how much they resemble a target text collection.

Texts are seen as bags of hashed word runs. The gain of a hash bucket says how much more
often the target uses it than all documents do. A document's weight is the mean gain of its
runs, and seeded noise turns the greatest weights into a random draw without replacement, in
which a document's chance grows with its likeness to the target.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from asset_insights.llm.storage import stored
from asset_insights.llm.words import as_bytes

BUCKETS = 10_000
#: ASCII characters that are neither letters nor digits, beside A-Z, which is lower-cased before.
_GAP = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_GAPS = re.compile(f"[{_GAP}]+")
#: Characters of a text that are split at a time.
_PART = 1 << 18
#: Word runs with known buckets that a task holds.
_KNOWN_RUNS = 300_000
#: Documents whose runs are looked up at a time.
_ROWS = 1000


class RunBuckets(dict):
    """The buckets of word runs of 1 to ``most_words`` words; remembers those of runs it has met."""

    def __init__(self, most_words: int, buckets: int):
        self.most_words, self.buckets = most_words, buckets
        self.split = pre_tokenizers.Split(Regex(f"[^{_GAP}]+"), "removed", invert=True)

    def __missing__(self, run: str) -> int:
        bucket = crc32(run.encode()) % self.buckets
        if len(self) < _KNOWN_RUNS:
            self[run] = bucket
        return bucket

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends; words never cross the cuts of a long text."""
        spans, at = [], 0
        while at < len(text):
            cut = _GAPS.search(text, at + _PART) if len(text) - at > _PART else None
            to = cut.start() if cut else len(text)
            found = [span for _, span in self.split.pre_tokenize_str(text[at:to])]
            spans.append(np.array(found, np.int64).reshape(-1, 2) + at)
            at = to
        return tuple(np.concatenate(spans).T) if spans else (np.zeros(0, np.int64),) * 2

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Words and the bucket of every run, repeats included."""
        text = (text or b"").lower().decode("utf-8", "replace")
        start, end = self.words(text)
        found = []
        for size in range(1, self.most_words + 1):
            pairs = zip(start[: max(len(start) - size + 1, 0)].tolist(), end[size - 1 :].tolist(), strict=True)
            runs = (text[a:b] for a, b in pairs)
            if size > 1:
                runs = (_GAPS.sub(" ", run) for run in runs)
            found.append(np.fromiter(map(self.__getitem__, runs), np.int32))
        return len(start), np.concatenate(found)


def bucketed(docs: DataFrame, text_column: str, most_words: int, buckets: int, *keep: str) -> DataFrame:
    """(``keep`` columns, n_words, buckets): the bucket of every word run of each text, repeats included."""

    @F.arrow_udf("struct<n_words: long, buckets: array<int>>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = RunBuckets(most_words, buckets)
        for batch in batches:
            found = [known.of(text.as_py()) for text in batch]
            first = np.append(0, np.cumsum([len(b) for _, b in found])).astype(np.int32)
            flat = np.concatenate([b for _, b in found]) if found else np.zeros(0, np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(first), pa.array(flat))], ["n_words", "buckets"])

    return docs.select(*keep, runs(as_bytes(text_column)).alias("r")).select(*keep, "r.*")


def histogram(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all ``texts`` (from ``bucketed``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, np.int64)
    for row in texts.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(common: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share in the target over its share in all texts, floored.

    Every bucket counts once more than it occurs.
    """
    size, s, t = len(common), int(common.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size))))
                     for a, b in zip(common.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(seed: int, name: str | None) -> int:
    """A Gumbel variate in thousandths, the same for a seed and an ID wherever it is drawn."""
    h = int(hashlib.sha256(f"{seed}:{name or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", target_text: str = "text",
           most_words: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every document.

    ``n_features`` counts its word runs. ``weight`` is their mean gain in thousandths, floored, and 0
    without any; ``score`` adds the noise. Words are runs of letters, digits and characters beyond
    ASCII, with A-Z lower-cased. A null text has none; repeated rows stay. With an empty target
    the rarer words of the documents gain most.
    """
    texts = stored(bucketed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", most_words, buckets, "id"), "runs")
    gain = gains(histogram(texts, buckets), histogram(bucketed(target, target_text, most_words, buckets), buckets))

    @F.arrow_udf("struct<n_features: long, weight: long, score: long>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for names, found in batches:
            sizes, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a in range(0, len(found), _ROWS):
                lists = found[a : a + _ROWS]
                size = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
                sums = np.append(0, np.cumsum(gain[lists.flatten().to_numpy(zero_copy_only=False)]))
                ends = np.cumsum(size)
                sizes.append(size)
                weights.append((sums[ends] - sums[ends - size]) // np.maximum(size, 1))
            weight = np.concatenate(weights)
            noise = np.array([_noise(seed, name) for name in names.to_pylist()], np.int64)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(weight), pa.array(weight + noise)], ["n_features", "weight", "score"])

    return texts.select("id", "n_words", score(F.col("id").cast("string"), "buckets").alias("s")).select("id", "n_words", "s.*")


def ranked(scores: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scores`` with ``rank``: 1 for the highest score, null for documents that are not drawn.

    So many percent of the documents with at least ``least_words`` words are drawn. Ties go to the
    smaller ID. Rows are sorted by ranges and numbered inside them, so no task sees them all.
    """
    fits = F.col("n_words") >= least_words
    order = (fits.desc(), F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features"), F.col("weight"))
    rows = stored(scores.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if(fits).alias("fitting"))
    # One row for each range.
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    every = F.sum("fitting").over(Window.partitionBy(F.lit(0)))
    ranges = sizes.select("part", before.alias("before"), F.floor(every * percent / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(ranges, part == ranges["part"]).select(*scores.columns, F.when(fits & (rank <= F.col("drawn")), rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 10,
              least_words: int = 20, **scoring) -> DataFrame:
    """The drawn documents with all their columns; ``scoring`` goes to ``scored``.

    All rows under an ID stay if one of them is drawn.
    """
    drawn = ranked(scored(docs, target, id_column, text_column, **scoring), percent, least_words).where("rank is not null").select(F.col("id").alias("_drawn"))
    return docs.join(drawn, docs[id_column].eqNullSafe(drawn["_drawn"]), "left_semi")
