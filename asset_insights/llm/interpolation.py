"""Language-model scores by deleted interpolation of word bigrams.

The probability of a word after another mixes three estimates: the pair's relative
frequency, the word's own, and an even share for every known word and one unknown. Each
class of contexts, by how often the context was seen, has weights of its own. They are
learned by expectation-maximisation: every training token is held out in turn, so its own
count is deleted from the estimates that predict it.

Counts are gathered by slices of documents and buckets of hashes (see ``slices``). The
counts that concern a document's tokens are then stored beside it, so that neither the
learning nor the scoring reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.slices import count_for, packed, text_bytes, unpacked
from asset_insights.llm.storage import stored
from asset_insights.llm.words import as_bytes, mixed, split_texts

SLICE_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
#: Tokens whose estimates are computed at a time; each takes about a hundred bytes.
PIECE_TOKENS = 1 << 18
#: Estimates are rounded to 1 / STEPS of a bit before the weights are learned.
STEPS = 8
ROUNDS = 200
CLASSES = 64
#: Stands for an estimate of 0; rounded estimates lie within _SPAN above it.
_NEVER, _SPAN = -8192, 1 << 14
_END = np.uint64(0x5D0C0DE5D0C0DE55)
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys (odd), pair keys (even) and each text's first token; a text's last token is its end."""
    words = split_texts([(t or b"").lower() for t in texts])
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    if len(words.start):
        every = np.arange(len(words.start))
        tokens[every + words.text_of_word()] = words.run_hashes(every, every)
    before = np.roll(tokens, 1)
    before[first[:-1]] = _END
    one = np.uint64(1)
    return tokens | one, mixed(before * _PAIR + tokens) & ~one, first


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, ..."""
    return np.frexp(counts.astype(np.float64))[1]


def _flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column and where each list begins."""
    sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    return pa.compute.list_flatten(column).to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes)).astype(np.int64)


def _token_pieces(words: pa.Array, pairs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, word, pair, context) of every token, at most ``PIECE_TOKENS`` at a time, whatever the texts' lengths.

    ``context`` is how often the word before was seen; a text begins after an end.
    """
    word, first = _flat(words)
    pair = _flat(pairs)[0]
    for a in range(0, len(word), PIECE_TOKENS):
        at = np.arange(a, min(a + PIECE_TOKENS, len(word)))
        text = np.searchsorted(first, at, side="right") - 1
        context = word[at - 1]
        begins = np.flatnonzero(first[text] == at)
        context[begins] = word[first[text[begins] + 1] - 1]
        yield text, word[a : a + len(at)], pair[a : a + len(at)], context


def token_counts(docs: DataFrame, id_column: str, text_column: str, training: Column,
                 slice_bytes: int = SLICE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per document: id, training, and how often each token and each pair occurs in training texts.

    ``new_words`` and ``new_tokens`` sum to the number of distinct and of all training tokens.
    """
    total = text_bytes(docs, text_column)
    buckets = 1 + count_for(2 * total, bucket_bytes)
    width = np.uint64((1 << 64) // buckets + 1)
    text = F.col(text_column)
    parts = docs.select(
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(count_for(total, slice_bytes))).cast("int").alias("slice"),
        F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), as_bytes(text).alias("text"))

    def distinct(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words, pairs, first = _tokens(rows["text"].to_pylist())
        keys, place = np.unique(np.concatenate((words, pairs)), return_inverse=True)
        cuts = np.searchsorted(keys // width, np.arange(buckets + 1, dtype=np.uint64))
        return keys, place, cuts, first, np.flatnonzero(np.diff(cuts))

    def send(rows: pa.Table) -> pa.Table:
        keys, place, cuts, first, full = distinct(rows)
        used = np.repeat(rows["training"].to_numpy(), np.diff(first))
        counts = np.bincount(place, np.concatenate((used, used)), len(keys)).astype(np.int64)
        spans = [(cuts[b], cuts[b + 1]) for b in full]
        return pa.table({
            "slice": pa.array([rows["slice"][0].as_py()] * len(full), pa.int32()), "bucket": full.astype(np.int64),
            "n": pa.array([b - a for a, b in spans], pa.int64()),
            "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for a, b in spans], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n).view(np.uint64)) for k, n in zip(rows["keys"], sizes, strict=True)])
        counts = np.concatenate([unpacked(c.as_py(), n) for c, n in zip(rows["counts"], sizes, strict=True)])
        found, place = np.unique(keys, return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, place, counts)
        words = sums[(found & np.uint64(1)) == 1]
        once = np.zeros((2, len(sizes)), np.int64)
        once[:, 0] = np.count_nonzero(words), words.sum()
        ends = np.cumsum(sizes)[:-1]
        return pa.table({"slice": rows["slice"], "bucket": rows["bucket"], "n": rows["n"],
                         "counts": pa.array([packed(x) for x in np.split(sums[place], ends)], pa.binary()),
                         "new_words": once[0], "new_tokens": once[1]})

    def attach(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, _, first, _ = distinct(rows)
        answers = answers.sort_by("bucket")
        sums = np.concatenate([unpacked(c.as_py(), n.as_py()) for c, n in zip(answers["counts"], answers["n"], strict=True)])
        words, pairs = np.split(sums[place], 2)
        offsets = pa.array(first, pa.int32())
        once = np.zeros((2, rows.num_rows), np.int64)
        once[:, 0] = pa.compute.sum(answers["new_words"]).as_py(), pa.compute.sum(answers["new_tokens"]).as_py()
        return pa.table({"id": rows["id"], "training": rows["training"],
                         "words": pa.ListArray.from_arrays(offsets, pa.array(words)),
                         "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                         "new_words": once[0], "new_tokens": once[1]})

    asked = parts.groupBy("slice").applyInArrow(send, "slice int, bucket long, n long, keys binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(
        answer, "slice int, bucket long, n long, counts binary, new_words long, new_tokens long")
    id_type = docs.schema[id_column].dataType.simpleString()
    return parts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        attach, f"id {id_type}, training boolean, words array<long>, pairs array<long>, new_words long, new_tokens long")


def learn_weights(counted: DataFrame, tokens: int, words: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of pair, word and even share for each class of contexts, shape (CLASSES, 3).

    The driver gets the number of tokens for each class and rounded pair of estimates.
    These are a few thousand rows, whatever the number of documents.
    """
    even = 1 / (words + 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, word, pair, context in _token_pieces(batch["words"], batch["pairs"]):
                with np.errstate(divide="ignore", invalid="ignore"):
                    estimates = np.stack(((pair - 1) / np.maximum(context - 1, 1), (word - 1) / max(tokens - 1, 1)))
                    rounded = np.where(estimates > 0, np.round(np.log2(estimates / even) * STEPS), _NEVER).astype(np.int64)
                # The class and both estimates in one number.
                cell = (_bit_length(context - 1) * _SPAN + rounded[0] - _NEVER) * _SPAN + rounded[1] - _NEVER
                cells, n = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "class": cells // _SPAN**2, "pair": cells // _SPAN % _SPAN + _NEVER, "word": cells % _SPAN + _NEVER, "n": n})

    cells = (
        counted.where("training").select("words", "pairs").mapInArrow(gather, "class long, pair long, word long, n long")
        .groupBy("class", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    )
    kind, n = cells["class"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)
    ratio = np.exp2(np.column_stack((cells["pair"], cells["word"], np.zeros(len(cells)))).astype(np.float64) / STEPS)
    weights = np.full((CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[kind] * ratio
        share *= (n / share.sum(axis=1))[:, None] if len(n) else 1
        # One imagined token for each estimate keeps every weight above zero.
        sums = np.column_stack([np.bincount(kind, share[:, i], CLASSES) for i in range(3)]) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def scores(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
           slice_bytes: int = SLICE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Log10 probabilities of every text under a model learned from the documents marked ``training``.

    Columns: ``id_column``, training, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (each token's count plus one, over all) and score. Words are split at
    ASCII white space with A-Z lower-cased; every text ends with one more token. A null text
    is empty; without training documents every token is unknown. Words are told apart by
    64-bit hashes.
    """
    counted = stored(token_counts(docs, id_column, text_column, training, slice_bytes, bucket_bytes), "token_counts")
    size = counted.agg(F.sum("new_tokens"), F.sum("new_words")).first()
    tokens, known = size[0] or 0, size[1] or 0
    weights = learn_weights(counted, tokens, known)

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def score(words: pa.Array, pairs: pa.Array) -> pa.Array:
        sizes = pa.compute.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        seen, base_sum, log_sum = np.zeros((3, len(sizes)))
        for text, word, pair, context in _token_pieces(words, pairs):
            # Without its own pair a context is unseen: only the other estimates count.
            mix = weights[_bit_length(context)]
            chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (known + 1)
            low, high = text[0], text[-1] + 1
            for sums, values in ((seen, word > 0), (base_sum, np.log10((word + 1) / (tokens + known + 1))), (log_sum, np.log10(chance))):
                sums[low:high] += np.bincount(text - low, values, high - low)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(seen.astype(np.int64)), pa.array(base_sum), pa.array(log_sum)], fields=list(kept))

    kept = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return counted.select("id", "training", score("words", "pairs").alias("s")).select(
        F.col("id").alias(id_column), "training", "s.n_tokens", "s.n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
