"""Vectors compressed to one code byte for each of their parts, in whole numbers only.

Vectors are scaled, floored and cut into equal parts. Each part position has a codebook, and
a part's code is the index of the nearest entry. Distances are compared after a
Walsh-Hadamard transform of parts and entries, both padded with zeros: it multiplies every
squared distance by the same number and moves most of it into the first coefficients. So
most entries are ruled out after one or two of them, and no rounding is involved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Scaled components beyond this count as this, so that no sum leaves 64 bits.
MOST = 1 << 24
#: Vectors that are compared with a codebook at a time.
_ROWS = 4096


@cache
def walsh_matrix(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for at least ``width`` components, its rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort(np.count_nonzero(np.diff(matrix, axis=1), axis=1))]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Coefficients of each row, those with the fewest sign changes first."""
    return parts @ walsh_matrix(parts.shape[1])[:, : parts.shape[1]].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest of ``entries`` (the lowest of several) and its squared distance."""
    x, y = transformed(parts), transformed(entries)
    total = (x[:, :1] - y[:, 0]) ** 2
    # The full distance of one promising entry is a bound for all others.
    guess = total.argmin(axis=1)
    bound = ((x - y[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(total <= bound[:, None])
    total = total[row, entry]
    for place in range(1, x.shape[1]):
        total += (x[row, place] - y[entry, place]) ** 2
        open_ = total <= bound[row]
        row, entry, total = row[open_], entry[open_], total[open_]
    first = np.searchsorted(row, np.arange(len(x)))
    least = np.minimum.reduceat(total, first) if len(x) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.append(True, np.diff(row[best]) > 0)] if len(best) else best
    return entry[best], least // x.shape[1]


def _assigned(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all parts (rows x parts) and each vector's error."""
    codes, error = np.empty(vectors.shape[:2], np.uint8), np.zeros(len(vectors), np.int64)
    for a in range(0, len(vectors), _ROWS):
        for part, entries in enumerate(codebooks):
            codes[a : a + _ROWS, part], far = nearest(vectors[a : a + _ROWS, part], entries)
            error[a : a + _ROWS] += far
    return codes, error


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as rows x parts x components."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1)


def whole_numbers(rows: DataFrame, vector_column: str, parts: int, scale: int = SCALE) -> DataFrame:
    """``rows`` with their vectors as lists of floor(scale * x), padded with zeros to equal parts.

    Rows whose vector is null, empty, or holds a null or non-finite component are left out.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.arrow_udf("array<int>")
    def scaled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch).to_numpy(zero_copy_only=False).astype(np.int64)
            values = np.clip(np.floor(batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale), -MOST, MOST)
            padded = -(-sizes // parts) * parts
            first = np.append(0, np.cumsum(padded))
            out = np.zeros(first[-1], np.int32)
            out[np.arange(len(values)) + np.repeat(first[:-1] - (np.cumsum(sizes) - sizes), sizes)] = values
            yield pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(out))

    return rows.where((F.size(vector) > 0) & usable).withColumn(vector_column, scaled(vector))


def learned_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) of the whole-number vectors in ``vectors`` (id, vector).

    They start as the parts of the vectors with the smallest IDs. Each round replaces an entry
    by the floored mean of its parts; unused entries stay. The driver gets one sum for each
    number in the codebooks. With fewer vectors than entries there are as many entries as vectors.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    count, width = books.shape[1:]
    for _ in range(rounds if count else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            """Sums of the parts at each entry; the last place holds their number."""
            total = np.zeros((parts, count, width + 1), np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                split = _parts(batch["vector"], parts)
                codes = _assigned(split, books)[0]
                for part in range(parts):
                    order = np.argsort(codes[:, part], kind="stable")
                    used, begin = np.unique(codes[order, part], return_index=True)
                    total[part, used, :width] += np.add.reduceat(split[order, part], begin)
                    total[part, used, width] += np.diff(np.append(begin, len(order)))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": place, "total": total.ravel()[place]})

        found = vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
        total = np.zeros(parts * count * (width + 1), object)
        for row in found:
            total[row.place] = int(row.total)
        total = total.reshape(parts, count, width + 1)
        used = total[..., width] > 0
        books = books.copy()
        books[used] = (total[used][:, :width] // total[used][:, width:]).astype(np.int64)
    return books


def coded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (a byte for each part) and ``error`` (squared distance to the entries) for ``vector``."""
    kept = [c for c in vectors.columns if c != "vector"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, error = _assigned(_parts(batch["vector"], len(codebooks)), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in kept), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], [*kept, "code", "error"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "vector")
    return vectors.mapInArrow(code, f"{names}, code binary, error long")


def compressed(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) of every usable vector, and the codebooks that decode them.

    All usable vectors have the length of the one with the smallest ID; those of another length
    are left out like unusable ones. At most 256 ``entries``. Repeated rows stay, null IDs count as
    the largest, and an empty table gives an empty result with empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte tells 1 to 256 entries apart")
    slim = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
                       F.size(vector_column).alias("length"))
    vectors = stored(whole_numbers(slim, "vector", parts, scale), "vectors")
    length = vectors.agg(F.min_by("length", F.struct(F.col("id").isNull(), "id", "vector"))).first()[0]
    vectors = vectors.where(F.col("length") == F.lit(length)).drop("length")
    codebooks = learned_codebooks(vectors, parts, entries, rounds)
    return coded(vectors, codebooks), codebooks
