"""Exchange between slices of documents and buckets of keys.

Documents are dealt into slices by a hash, each a few megabytes of whole texts. A slice
can ask every bucket about the keys it has met and is answered by (slice, bucket). So a
key that stands in a third of all documents reaches its bucket once per slice, not once
per document, and no answer has to be joined to single words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.words import as_bytes


def text_bytes(docs: DataFrame, text_column: str) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0


def count_for(total: int, each: int) -> int:
    """Slices or buckets for ``total`` bytes with about ``each`` bytes in one."""
    return max(1, math.ceil(total / each))


def sliced(docs: DataFrame, id_column: str, text_column: str, count: int) -> DataFrame:
    """(slice, id, text as bytes) of every document; the same document always gets the same slice."""
    text = F.col(text_column)
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(count)).cast("int").alias("slice"),
        F.col(id_column).alias("id"), as_bytes(text).alias("text"))


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers compressed; bytes of equal weight stand together."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    """``count`` signed numbers from ``packed``."""
    if not count:
        return np.zeros(0, np.int64)
    raw = pa.decompress(data, 8 * count, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
