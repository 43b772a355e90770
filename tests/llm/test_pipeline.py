"""The corpus pipeline and the corpus jobs on small tables that the tests make up."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import pytest

import corpus_pipeline
from asset_insights.llm import jobs, quality
from asset_insights.llm.storage import stored
from test_corpus_operators import low, made_up_texts, plain, spaced

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, judged string, row string"


def document(number, text, extra="kept"):
    return number, text, "en", f"src{number % 3}", len(text or ""), extra, extra


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents of all kinds and benchmark items that stand in some of them."""
    folder = tmp_path_factory.mktemp("tables")
    texts = [(i, text) for i, text in enumerate(made_up_texts(7))]
    items = [(1, " ".join(plain(texts[20][1])[:20])), (2, "mit License"), (3, None), (10, "... ")]
    spark.createDataFrame([document(*row) for row in texts], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, items


def test_benchmark_digests(spark, tables):
    folder, texts, items = tables
    windows = {}
    for name, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(name))
    expected = {}
    for number, text in texts:
        words, hit, names = plain(text), set(), set()
        for i in range(len(words)):
            for size in {len(w) for w in windows}:
                if i + size <= len(words) and (found := windows.get(tuple(words[i:i + size]))):
                    names |= found
                    hit |= set(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[number] = (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert {row.doc_id: tuple(row)[1:] for row in jobs.benchmark_hits(spark, folder).collect()} == expected


def test_passage_digests(spark, tables):
    folder, texts, _ = tables
    first = {}
    for number, text in texts:
        words = spaced(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), number)
    expected = {}
    for number, text in texts:
        words, gone = spaced(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < number:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[number] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {row.doc_id: tuple(row)[1:] for row in jobs.repeated_passages(spark, folder).collect()} == expected


def test_language_model_counts_and_folds(spark, tables):
    folder, texts, _ = tables
    tokens = {number: [*spaced(low(text)), None] for number, text in texts}
    held_out = {number: crc32(str(number).encode()) % 7 == 2 for number in tokens}
    counts = Counter(t for number, found in tokens.items() if not held_out[number] for t in found)
    total, known = sum(counts.values()), len(counts)
    for row in jobs.language_model_scores(spark, folder).collect():
        found = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in found)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_pipeline_keeps_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(4000)]
    clean = {i: " ".join(rng.choices(vocabulary, k=90)) for i in range(40)}
    item = " ".join(rng.choices(vocabulary, k=30))
    rows = [document(i, text) for i, text in clean.items()]
    rows += [document(100 + i, clean[i]) for i in range(5)] + [rows[7], rows[7]]  # copies, and one row three times
    rows += [document(200, None), document(201, ""), document(202, "# " * 200), document(203, clean[1][:300] + " " + item)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [set(clean) | {100, 101, 102, 103, 104, 203}, set(clean) | {203}, set(clean)]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        if number < 3:
            assert {r.doc_id for r in docs.collect()} == expected[number], name
        if number < 4:
            assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", "), name
        assert all(r.judged == r.row == "kept" for r in docs.collect())
    folders = Path(spark.conf.get("spark.checkpoint.dir"), "asset_insights")
    before = set(folders.glob("*/*"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(clean)
    assert [f.parent.name for f in set(folders.glob("*/*")) - before] == ["shards"]


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_ordinary_words_are_no_insults_alone(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [("trash", f"the trash {text} trash"), ("ordures", f"les ordures {text} ordures"), ("perdedor", f"el perdedor {text} perdedor"),
            ("", f"trash {text} you idiot")]
    found = {r.doc_id: r.failures for r in quality.ledger(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {"trash": 0, "ordures": 0, "perdedor": 0, "": quality.mask(("insulting",))}
