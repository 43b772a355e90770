"""Vector codes against a plain version with whole Python numbers."""

import hashlib
import math
import random

import numpy as np

from asset_insights.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, length string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def assign():
        out = {}
        for i, split in cut.items():
            far = [[sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book] for part, book in zip(split, books, strict=True)]
            out[i] = [(d.index(min(d)), min(d)) for d in far]
        return out

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                if members := [cut[i][p] for i in cut if codes[i][p][0] == e]:
                    books[p][e] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    codes = assign()
    error = {i: sum(d for _, d in c) for i, c in codes.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + error[i]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c, _ in codes[i]), error[i], by_label[label], digest) for i, _, label in kept}


def test_codes_match_plain_version(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, [rng.choice((0.0, 0.25, rng.gauss(0, 0.2))) for _ in range(48)], rng.choice((None, 1, 2))) for i in range(300)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    rows[5] = (5, rows[4][1], 1)
    rows += [(-5, None, 1), (1000, [None] * 48, 1), (1001, [math.nan] * 48, 2), (1002, [0.0] * 47 + [-math.inf], None)]
    spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {row[0]: tuple(row)[1:] for row in jobs.vector_code_table(spark, str(tmp_path)).collect()}
    assert found == plain_codes(rows)


def test_nearest_entry_of_any_width():
    rng = np.random.default_rng(2)
    for width in (1, 3, 4, 7, 16):
        parts, entries = rng.integers(-3, 3, (500, width)), rng.integers(-3, 3, (40, width))
        far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        code, error = vector_codes.nearest(parts, entries)
        assert np.array_equal(code, far.argmin(axis=1)) and np.array_equal(error, far.min(axis=1))


def test_odd_tables(spark):
    odd = [(1, [1e30, -1e30, 0.5], 0, "", "", ""), (2, [0.1, 0.2, 0.3], 0, "", "", ""), (2, [0.1, 0.2, 0.3], 0, "", "", ""), (3, [0.1], 0, "", "", ""),
           (4, [], 0, "", "", ""), (None, [0.1, 0.2, 0.3], 0, "", "", "")]
    codes, books = vector_codes.compressed(spark.createDataFrame(odd, SCHEMA), parts=2)
    assert sorted((row.id or 0, row.error) for row in codes.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0)]
    assert books.shape == (2, 4, 2)
    codes, books = vector_codes.compressed(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and books.size == 0
