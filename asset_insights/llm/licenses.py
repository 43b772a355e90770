"""License statements in texts, found by diagonal voting.

Each pair of neighbouring words of a text is hashed and joined to the places where the pair
stands in a template. A match votes for a diagonal: the place where the template would
begin. A template that stands in the text whole gets all its votes on one diagonal; words put
in or left out spread them over neighbouring ones, which are merged. Votes are checked
against the words themselves, so that equal hashes of other words don't count. A merged place
may lack some of a statement's words, but none that tell its license from a similar one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights.llm.words import PLAIN, as_bytes, mixed, pieces, plain_words, split_buffer


class Template(NamedTuple):
    """Words that name a license.

    An ``exact`` one counts only where all its words stand together. Of others, a share of the
    word pairs is enough if the phrases in ``needs``, which are parts of the text, stand there unchanged.
    """

    label: str
    text: str
    exact: bool = False
    needs: tuple[str, ...] = ()


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)



def _gpl(label: str, version: str) -> tuple[Template, ...]:
    """The ways in which texts name a version of the GNU General Public License."""
    needs = ("GNU General Public License", f"version {version}")
    notice = "GNU General Public License as published by the Free Software Foundation"
    return (
        Template(label, f"GNU General Public License, version {version}", needs=needs),
        Template(label, f"GNU General Public License (GPL), version {version}", needs=needs),
        Template(label, f"GNU General Public License v{version}", needs=(f"GNU General Public License v{version}",)),
        Template(label, f"{notice}, either version {version} of the License, or (at your option) any later version", needs=needs),
        Template(label, f"{notice}; version {version} of the License", needs=needs),
        Template(label, f"version {version} of the GNU General Public License", needs=(f"version {version}", "GNU General Public License")),
    )


def _creative_commons(label: str, short: str, long: str) -> tuple[Template, ...]:
    """A Creative Commons license by its short and its long name; the terms and the version have to be its own."""
    return (
        Template(label, f"Licensed under CC {short} 4.0", needs=(f"CC {short} 4.0",)),
        Template(label, f"Licensed under a Creative Commons {long} 4.0 International License", needs=(f"{long} 4.0",)),
    )


#: Statements, usual notices and first sentences of common licenses.
STATEMENTS = (
    *_gpl("gpl-3.0", "3"),
    *_gpl("gpl-2.0", "2"),
    Template("lgpl", "GNU Lesser General Public License", needs=("Lesser General Public License",)),
    Template("agpl", "GNU Affero General Public License", needs=("Affero General Public License",)),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", needs=("Apache License", "Version 2.0")),
    Template("apache-2.0", "Apache License 2.0", needs=("Apache License 2.0",)),
    Template("apache-2.0", "Apache License v2.0", needs=("Apache License v2.0",)),
    *_creative_commons("cc-by-4.0", "BY", "Attribution"),
    *_creative_commons("cc-by-nc-4.0", "BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("cc-by-sa-4.0", "BY-SA", "Attribution-ShareAlike"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             needs=("Mozilla Public License", "v. 2.0")),
)

#: Diagonals this many words apart belong to one place.
DRIFT = 2
#: Share of a template's word pairs that a place needs besides the phrases that have to stand there.
LEAST_SHARE = 0.6
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_LAST = 1  # the hash that ends each text


def _rows(ids: pa.Array, hashes: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """A row for each word and one for each text's end: pair hash, place, the word and the next one."""
    buffer = b"".join([t.translate(PLAIN) + b"\n" for t in texts])
    words = split_buffer(buffer)
    sizes, ends = np.diff(words.first), words.first[1:]
    every = np.arange(len(words.start))
    codes = words.run_hashes(every, every) if len(every) else np.zeros(0, np.uint64)
    pairs = np.zeros(len(every), np.uint64)
    pairs[:-1] = mixed(codes[:-1] * _PAIR + codes[1:])
    pairs[ends[sizes > 0] - 1] = 0  # a text's last word has no next one
    feeds = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = np.insert(words.start, ends, feeds)
    cuts = np.concatenate((starts, np.full(2, len(buffer)))).astype(np.int32)
    data, text = pa.py_buffer(buffer), np.repeat(np.arange(len(texts)), sizes + 1)

    def column(offsets: np.ndarray) -> pa.Array:
        """Each word with the blanks after it, cut from the buffer in place."""
        return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), data])

    place = np.arange(len(text)) - np.repeat(words.first[:-1] + np.arange(len(texts)), sizes + 1)
    return pa.RecordBatch.from_arrays(
        [ids.take(text), hashes.take(text), pa.array(np.insert(pairs, ends, np.uint64(_LAST)).view(np.int64)),
         pa.array(place.astype(np.int32)), column(cuts[:-1]), column(np.ascontiguousarray(cuts[1:]))],
        ["id", "text_hash", "pair", "at", "word", "next"])


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch["text"].to_pylist()]
        for a, b in pieces(texts):
            yield _rows(batch["id"][a:b], batch["text_hash"][a:b], texts[a:b])


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(pair, template, place, first, second) for neighbouring words; template -1 ends every text."""
    rows = [(_LAST, -1, 0, None, None)]
    for number, template in enumerate(templates):
        text = template.text.encode()
        words, none = plain_words(text), pa.array([0])
        pairs = _rows(none, none, [text])["pair"].to_pylist()
        rows += [(pairs[i], number, i, words[i], words[i + 1]) for i in range(len(words) - 1)]
    return spark.createDataFrame(rows, "pair long, template int, place int, first binary, second binary")


def _asked(template: Template) -> tuple[int, set[int]]:
    """The number of word pairs in a template, and the places of those that may not be missing."""
    words = plain_words(template.text.encode())
    if template.exact:
        return len(words) - 1, set(range(len(words) - 1))
    needed = set()
    for phrase in template.needs:
        part = plain_words(phrase.encode())
        first = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
        needed |= set(range(first, first + len(part) - 1))
    return len(words) - 1, needed


def _places(votes: list[tuple[int, int, list[int]]], templates: tuple[Template, ...], asked: list[tuple[int, set[int]]],
            drift: int, least: float) -> list[tuple[int, int, float]]:
    """(template, first word, share of its word pairs) for each place that has enough of them.

    A vote is a template, a diagonal, and the places of the template's pairs that stand on it.
    """
    found, by_template = [], defaultdict(list)
    for template, diagonal, pairs in votes:
        by_template[template].append((diagonal, pairs))
    for template, diagonals in by_template.items():
        size, needed = asked[template]
        groups: list[tuple[int, int, set[int]]] = []
        for diagonal, pairs in sorted(diagonals):
            if groups and not templates[template].exact and diagonal - groups[-1][1] <= drift:
                first, _, seen = groups.pop()
                groups.append((first, diagonal, seen | set(pairs)))
            else:
                groups.append((diagonal, diagonal, set(pairs)))
        for first, _, seen in groups:
            if needed <= seen and len(seen) >= least * size:
                found.append((template, max(first, 0), len(seen) / size))
    return found


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         phrases: tuple[Template, ...] = PHRASES, statements: tuple[Template, ...] = STATEMENTS,
         drift: int = DRIFT, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document with the licenses it names.

    n_words; n_base, first_word and last_word: number of places of the exact ``phrases`` and
    their smallest and largest first word (from 0, null without any); base_labels and labels: from phrases,
    and from phrases and statements, each once, sorted, joined by commas; score: the largest
    share of a template's word pairs found in one place, 0 without any. A null text is an
    empty one. Repeated rows stay.
    """
    templates = (*phrases, *statements)
    asked = [_asked(template) for template in templates]
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), as_bytes(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = texts.mapInArrow(_word_pairs, f"id {id_type}, text_hash long, pair long, at int, word binary, next binary")
    same = (F.rtrim(F.col("word").cast("string")) == F.col("first").cast("string")) & (
        F.rtrim(F.regexp_replace(F.col("next").cast("string"), "\n", "")) == F.col("second").cast("string"))
    votes = (
        # One row for each pair of words in the templates, which the caller names: a few hundred.
        rows.join(F.broadcast(_template_pairs(docs.sparkSession, templates)), "pair")
        .where((F.col("template") < 0) | same)
        .groupBy("id", "text_hash", "template", F.when(F.col("template") < 0, F.col("at")).otherwise(F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("n"), F.collect_set("place").alias("pairs"))
    )

    @F.arrow_udf("struct<n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double>")
    def judge(batch: pa.Array) -> pa.Array:
        out = []
        for votes in batch.to_pylist():
            found = _places([(v["template"], v["diagonal"], v["pairs"]) for v in votes if v], templates, asked, drift, least_share) if votes else []
            base = [(t, first) for t, first, _ in found if templates[t].exact]
            out.append({
                "n_base": len(base), "first_word": min((f for _, f in base), default=None), "last_word": max((f for _, f in base), default=None),
                "base_labels": ",".join(sorted({templates[t].label for t, _ in base})),
                "labels": ",".join(sorted({templates[t].label for t, _, _ in found})), "score": max((s for *_, s in found), default=0.0)})
        return pa.array(out, pa.struct([("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))

    last = F.col("template") < 0
    texts = votes.groupBy("id", "text_hash").agg(
        F.max(F.when(last, F.col("diagonal"))).cast("long").alias("n_words"),
        F.max(F.when(last, F.col("n"))).alias("copies"),
        F.collect_list(F.when(~last, F.struct("template", "diagonal", "pairs"))).alias("votes"))
    judged = texts.withColumn("j", judge("votes"))
    return judged.select(F.col("id").alias(id_column), "n_words", "j.*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


