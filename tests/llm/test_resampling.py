"""The draw by likeness to a target against a plain version."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from asset_insights.llm import jobs, resampling

SCHEMA = "doc_id long, text string, weight string, rank string, buckets string"


def runs(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, most=1, percent=10, least=20):
    def count(texts):
        return Counter(crc32(run.encode()) % 10_000 for text in texts for run in runs(text, most)[1])

    common, wanted = count(text for _, text in docs), count(target)
    s, t, out = sum(common.values()), sum(wanted.values()), []
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((common[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    for number, text in docs:
        n_words, found = runs(text, most)
        weight = sum(gain[crc32(run.encode()) % 10_000] for run in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
        out.append((n_words, number, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fitting = sorted((-score, number) for n_words, number, _, _, score in out if n_words >= least)
    drawn = {number: place + 1 for place, (_, number) in enumerate(fitting[: len(fitting) * percent // 100])}
    return sorted((number, n, weight, score, drawn.get(number)) for _, number, n, weight, score in out)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["Ä", "É", "İx", "漢字", "A1", "\x00", "don't", "e-mail", *(f"w{i}" for i in range(90))]
    texts = [rng.choice((" ", "  ", ", ", "\n")).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]
    return [*texts, None, "", "...", texts[0], texts[0], " ".join(rng.choices(words, k=120_000))]


def test_draw_matches_plain_version(spark, tmp_path):
    docs, target = list(enumerate(made_up(1, 300))), made_up(2, 20)[:-1]
    spark.createDataFrame([(*row, "a", "b", "c") for row in docs], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, jobs.target_draw(spark, str(tmp_path)).collect()), key=lambda r: r[0]) == plain_draw(docs, target)


def test_longer_runs_and_drawn_documents(spark):
    docs, target = list(enumerate(made_up(3, 100))), made_up(4, 9)[:-1]
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in docs], SCHEMA)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    expected = plain_draw(docs, target, most=3, percent=40)
    scores = resampling.ranked(resampling.scored(table, wanted, most_words=3), percent=40)
    assert sorted((r.id, r.n_features, r.weight, r.score, r["rank"]) for r in scores.collect()) == expected
    kept = resampling.resampled(table, wanted, percent=40, most_words=3)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected if r[4]]


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(None, "a b", "", "", ""), (1, None, "", "", ""), (1, None, "", "", "")], SCHEMA)
    assert resampling.ranked(resampling.scored(nothing, nothing)).collect() == []
    found = resampling.ranked(resampling.scored(some, nothing), least_words=0, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
