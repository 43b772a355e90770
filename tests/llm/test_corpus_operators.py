"""Corpus operators against brute-force versions, on small rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from asset_insights.llm import contamination, interpolation, licenses, mixing, quality, secrets, sharding, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, source string, judged string, copies string, shard string"


def made_up_texts(seed, n=60):
    """Texts of a few words, with copies, near copies, shared passages and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "the", "CC", "BY", "MIT", "License", "x" * 300]
    passage = " ".join(rng.choices(words, k=20))
    texts = [None, "", " \n\t ", "one", "MIT License", "a b c", "a b c", " ".join(["same"] * 400)]
    while len(texts) < n:
        text = " ".join(rng.choices(words, k=rng.randint(1, 120)))
        texts.append(rng.choice([text, text + " " + passage, rng.choice(texts), (rng.choice(texts) or "") + " end"]))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(3)
    made = [(i if i % 11 else None, t, ["en", "de", None][i % 3], f"s{i % 4}", "kept", "kept", "kept") for i, t in enumerate(texts)]
    return made + made[5:9] + [(7, "another text under a repeated ID", "en", "s1", "kept", "kept", "kept")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))


def ranked(values):
    return sorted(values, key=repr)


def fingerprint(text, size=4):
    words = spaced(low(text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = {fingerprint(r[1]) for r in rows}
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    smallest = {}
    for r in rows:
        top = root(fingerprint(r[1]))
        smallest[top] = min(smallest.get(top, math.inf), math.inf if r[0] is None else r[0])
    expected = []
    for r in rows:
        best = smallest[root(fingerprint(r[1]))]
        expected.append((r[0], f"{fingerprint(r[1]):016x}", None if best == math.inf else best))
    assert ranked((r.doc_id, r.fingerprint, r.component_id) for r in found) == ranked(expected)
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(smallest)


def test_links_join_dense_groups_dealt_over_a_grid(spark):
    rng = random.Random(5)
    center = rng.getrandbits(64)
    prints = {center} | {center ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(0, a, 7)} | {rng.getrandbits(64) for _ in range(200)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.links(spark.createDataFrame(signed, "print long"), max_bits=4, grid_rows=50).collect()
    parent = {p: p for (p,) in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for link in links:
        assert ((link.a ^ link.b) & ((1 << 64) - 1)).bit_count() <= 64
        parent[root(link.a)] = root(link.b)
    near = {root(p) for (p,) in signed if ((p ^ center) & ((1 << 64) - 1)).bit_count() <= 2}
    assert len(near) == 1
    assert len({root(p) for (p,) in signed}) == 201


def test_repeated_passages_match_brute_force(docs, rows):
    found = substrings.without_repeats(docs, slice_bytes=2000, bucket_bytes=3000).collect()
    order = [math.inf if r[0] is None else r[0] for r in rows]
    first = {}
    for own, r in zip(order, rows, strict=True):
        words = spaced(r[1])
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(own, first.get(key, math.inf))
    expected = []
    for own, r in zip(order, rows, strict=True):
        words, gone = spaced(r[1]), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < own:
                gone |= set(range(i, i + 13))
        expected.append((r[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert ranked(tuple(r) for r in found) == ranked(expected)


@pytest.mark.parametrize("part_words", [1, 10_000])
def test_benchmark_hits_match_brute_force(spark, docs, rows, part_words):
    passages = [r[1] for r in rows if len(plain(r[1])) > 30][:4]
    items = [(1, passages[0]), (2, " ".join(plain(passages[1])[4:19])), (3, "Mit LICENSE"), (4, None), (5, passages[0]), (None, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for name, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add("" if name is None else str(name))
    expected = []
    for r in rows:
        words, hit, names = plain(r[1]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    names |= found
                    hit |= set(range(i, i + size))
        expected.append((r[0], len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)))
    found = contamination.report(docs, bench, part_words=part_words)
    assert ranked((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()) == ranked(expected)
    clean = contamination.decontaminated(docs, bench, part_words=part_words)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not e[-1] for e in expected)
    assert {r.judged for r in clean.select("judged").distinct().collect()} == {"kept"}


@pytest.mark.parametrize("part_words", [1, 10_000])
def test_cuts_keep_what_stands_around(spark, part_words):
    rest = " ".join(f"é{i}" for i in range(60))
    rows = spark.createDataFrame([(1, f"Née, two; THREE four. {rest}; (Five) six"), (2, None), (3, "two three")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "two three"), (2, "five")], "item_id long, text string")
    clean = contamination.decontaminated(rows, bench, most_covered=0.2, part_words=part_words)
    passes = clean._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
    assert passes == 1
    assert {r.doc_id: r.text for r in clean.collect()} == {1: f"Née,  four. {rest}; () six", 2: None}


def test_quality_measures_and_ablations(docs, rows):
    ledger = quality.ledger(docs)
    expected = []
    for r in rows:
        words = spaced(r[1])
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        expected.append((r[0], len(words), sum(map(len, words)), len(repeated)))
    assert ranked((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in ledger.collect()) == ranked(expected)
    alone = {r.rule: r for r in quality.ablations(ledger).collect()}
    short = quality.mask(("too_short",))
    broken = [r.failures for r in ledger.collect()]
    assert alone["too_short"].n_broken == sum(1 for f in broken if f & short)
    assert alone["too_short"].n_rejected_alone == sum(1 for f in broken if f == short)
    kept = quality.accepted(docs)
    assert kept.columns == docs.columns and kept.count() == broken.count(0)


def test_quality_rules_catch_made_up_junk(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = {"symbols": clean.replace(" ", "### "), "shouting": clean.upper(), "insulting": clean + " you stupid idiot", "": clean}
    frame = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    for row in quality.ledger(frame).collect():
        assert row.failures == (quality.mask((row.doc_id,)) if row.doc_id else 0)


def test_insults_count_in_each_language_and_by_share(spark):
    """The texts are made up for the test."""
    clean = " ".join(f"word{i}" for i in range(60))
    abusive = ["You asshole, you dumbass!", "Du Arschloch, du DÄMLICHER Trottel", "«\u00a0Connard\u00a0», espèce d\u2019enculé", "¡Gilipollas! ¡IMBÉCIL!"]
    long = " ".join(f"word{i}" for i in range(20_000)) + " trash and more trash"
    frame = spark.createDataFrame([(text, f"{clean} {text}") for text in abusive] + [("", long)], "doc_id string, text string")
    assert {r.doc_id: r.failures for r in quality.ledger(frame).collect()} == {"": 0} | dict.fromkeys(abusive, quality.mask(("insulting",)))


def test_license_phrases_and_statements(spark, docs, rows):
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    expected = []
    for r in rows:
        words = plain(r[1])
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        expected.append((r[0], len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
                         ",".join(sorted({label for _, label in places}))))
    found = licenses.scan(docs).collect()
    assert ranked(tuple(r)[:6] for r in found) == ranked(expected)
    text = "Hi. Licensed under the Apache License,\n Version 2.0!"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels, row.first_word, row.score) == ("apache", "apache,apache-2.0", 4, 1.0)


def test_language_model_counts_and_held_out_gain(docs, rows):
    training = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    found = interpolation.scores(docs, training, slice_bytes=2000, bucket_bytes=3000).collect()
    tokens = [[*spaced(low(r[1])), None] for r in rows]
    used = [r[0] is None or r[0] % 5 != 1 for r in rows]
    counts = Counter(t for text, use in zip(tokens, used, strict=True) if use for t in text)
    total, known = counts.total(), len(counts)
    expected = [(r[0], use, len(text), sum(counts[t] > 0 for t in text), total,
                 round(sum(math.log10((counts[t] + 1) / (total + known + 1)) for t in text), 6))
                for r, use, text in zip(rows, used, tokens, strict=True)]
    assert ranked((*tuple(r)[:5], round(r.base_score, 6)) for r in found) == ranked(expected)
    held_out = [r for r in found if not r.training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_budgets_share_shortages_among_siblings_first(spark):
    leaves = [("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)]
    supply = spark.createDataFrame(leaves, "top string, leaf string, tokens long")
    shares = {r.leaf: r.budget for r in mixing.budgets(supply, ["top", "leaf"], [{"a": 1, "b": 1}, {}], 1000, 1).collect()}
    assert shares == pytest.approx({"x": 100, "y": 400, "z": 500})
    shares = {r.leaf: r.budget for r in mixing.budgets(supply, ["top", "leaf"], [{"a": 3, "b": 1}, {"y": 0}], 1000, 1).collect()}
    assert shares["x"] == pytest.approx(100) and shares["z"] == pytest.approx(250)


def test_mix_keeps_to_budgets(docs):
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    everything = mixing.mixed(docs, levels, [{}, {}], budget=1e9, max_epochs=2)
    assert everything.count() == docs.count() and everything.where("copies <> 2").isEmpty()
    assert mixing.repeated(everything).count() == 2 * docs.count()
    half = mixing.mixed(docs, levels, [{"en": 1, "de": 1}, {}], budget=600, max_epochs=1)
    words = half.select(F.sum(mixing.word_count())).first()[0]
    assert 0 < words <= 600
    assert ranked(half.collect()) == ranked(mixing.mixed(docs, levels, [{"en": 1, "de": 1}, {}], budget=600, max_epochs=1).collect())


@pytest.mark.parametrize("limit", [300, 5000, 10**9])
def test_shards_fit_their_limit(docs, limit):
    placed = sharding.sharded(docs, limit)
    assert placed.count() == docs.count()
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    for shard in placed.groupBy("shard").agg(F.sum(size).alias("n"), F.max("shard_bytes").alias("told"), F.count("*").alias("rows")).collect():
        assert shard.n == shard.told and (shard.n <= limit or shard.rows == 1)


def test_forest_tells_made_up_secrets_from_digests(spark):
    """The credentials here are hashes made up for the test."""
    def finding(i, real):
        value = hashlib.sha1(f"{i}".encode()).hexdigest()
        return (value, 'token = "' if real else "commit ", '"' if real else " ", "src", real)
    labelled = spark.createDataFrame([finding(i, i % 2 == 0) for i in range(200)] + [(None, None, None, None, None)],
                                     "candidate string, before string, after string, path string, is_secret boolean")
    model = secrets.trained(labelled, trees=5)
    secret, digest = finding(1000, True), finding(1001, False)
    texts = [(1, f'set {secret[1]}{secret[0]}" and go'), (2, f"see commit {digest[0]} now"), (3, None), (4, "")]
    found = secrets.candidates(spark.createDataFrame(texts, "doc_id long, text string").withColumn("path", F.lit("src")), "text", "path", "doc_id")
    assert {(r.doc_id, r.is_secret) for r in secrets.judged(found, model).collect()} == {(1, True), (2, False)}


def test_secret_candidates_leave_their_names_outside(spark):
    """The credentials here are made up for the test."""
    key = "Zx81kQpL02mNv7TbRw45"
    texts = {
        f"api_key={key} x": [("api_key=", key)],
        f"/a?token={key}&user=bob": [("/a?token=", key)],
        f"{key}==, {key}": [("", key + "=="), (f"{key}==, ", key)],
        "set password=Blue.42!x now": [("set password=", "Blue.42!x")],
        '{"password": "p@ss, w$rd"}': [('{"password": "', "p@ss, w$rd")],
        "DATABASE_PASSWORD=hunter2!": [("DATABASE_PASSWORD=", "hunter2!")],
        "author: somebody": [], 'secret="" x': [],
    }
    frame = spark.createDataFrame([(text, "src") for text in texts], "text string, path string").withColumn("id", F.col("text"))
    found = {text: [] for text in texts}
    for row in secrets.candidates(frame, "text", "path", "id").collect():
        found[row.id].append((row.before, row.candidate))
    assert found == texts


def test_empty_tables_give_empty_results(spark, no_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    levels = {"language": F.col("lang")}
    for result in (simhash.near_duplicates(no_docs), simhash.one_per_component(no_docs), substrings.without_repeats(no_docs),
                   contamination.report(no_docs, bench), contamination.decontaminated(no_docs, bench), quality.accepted(no_docs),
                   licenses.scan(no_docs), interpolation.scores(no_docs, F.lit(True)), mixing.mixed(no_docs, levels, [{}]),
                   sharding.sharded(no_docs, 100)):
        assert result.count() == 0
