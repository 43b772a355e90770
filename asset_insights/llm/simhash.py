"""Near-duplicate texts by SimHash fingerprints, found through covering-code anchors.

A fingerprint has 64 bits: each is 1 if it is set in over half the XXH64 hashes of the
text's word shingles. Fingerprints that differ in at most ``max_bits`` bits are linked,
and linked ones form components.

Links are found without comparing all pairs. The bits are cut into segments so that two
linked fingerprints differ in at most one bit of some segment. The anchors of a segment
are the words of a covering code of radius 1: a Hamming code on its first 15 bits, every
value on the others. A fingerprint goes to each anchor within the radius plus the one
differing bit, so both ends of a link meet at the anchor nearest to one of them, where
all 64 bits are compared. Anchors with many fingerprints are dealt over a grid of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_insights.llm.components import smallest_reachable
from asset_insights.llm.storage import stored
from asset_insights.llm.words import as_bytes, pieces, split_texts

BITS = 64
HAMMING_BITS = 15
#: Fingerprints of one anchor that one task compares with as many others.
GRID_ROWS = 20_000


#: For each byte a number whose eight bytes are its bits, the highest first in memory.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def _ones(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes of each text have each bit, the highest bit first.

    Eight bits are summed in one number, at most 255 hashes at a time.
    """
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    inside = np.arange(blocks.sum()) - np.repeat(first, blocks)
    cuts = np.repeat(starts, blocks) + 255 * inside
    octets = hashes.view(np.uint8).reshape(-1, BITS // 8)
    sums = [np.add.reduceat(_SPREAD[octets[:, b]], cuts) for b in reversed(range(BITS // 8))]
    return np.add.reduceat(np.stack(sums, axis=1).view(np.uint8), first, axis=0, dtype=np.int64)


def _fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = split_texts([t.lower() for t in texts])
    sizes = np.diff(words.first)
    shingles = np.where(sizes > 0, np.maximum(sizes - shingle_words + 1, 1), 0)
    offset = np.concatenate(([0], np.cumsum(shingles)))
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    if not offset[-1]:
        return out.view(">u8").ravel()
    text = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(offset[-1]) - offset[text] + words.first[text]
    last = np.minimum(first + shingle_words, words.first[text + 1]) - 1
    buffer, digest = words.buffer, xxhash.xxh64_intdigest
    spans = zip(words.start[first].tolist(), words.end[last].tolist(), strict=True)
    hashes = np.fromiter((digest(buffer[a:b], 42) for a, b in spans), np.uint64, len(first))
    full = np.flatnonzero(shingles)
    ones = _ones(hashes, offset[full], shingles[full])
    out[full] = np.packbits(2 * ones > shingles[full, None], axis=1)
    return out.view(">u8").ravel()


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """SimHash of a text's lower-cased word shingles as a signed 64-bit number.

    Words are split at ASCII white space and A-Z are lower-cased. A text with fewer words
    than a shingle has one shingle of them all; one without words, or null, gives 0.
    """

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or b"" for t in batch.to_pylist()]
            done = [_fingerprints(texts[a:b], shingle_words) for a, b in pieces(texts)]
            prints = np.concatenate(done) if done else np.zeros(0, np.uint64)
            yield pa.array(prints.astype(np.uint64).view(np.int64))

    return column(as_bytes(text))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of segments of which one differs in at most 1 of ``max_bits`` bits."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    if BITS // count < HAMMING_BITS:
        raise ValueError(f"at most {2 * (BITS // HAMMING_BITS) - 1} bits may differ")
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _flips(width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each syndrome, the flips of up to 2 bits that lead to an anchor, and which are the nearest."""
    found: list[list[tuple[int, bool]]] = [[] for _ in range(HAMMING_BITS + 1)]
    for size in range(3):
        for bits in combinations(range(width), size):
            syndrome = 0
            for b in bits:
                syndrome ^= b + 1 if b < HAMMING_BITS else 0
            nearest = size == 0 or size == 1 and bits[0] < HAMMING_BITS
            found[syndrome].append((sum(1 << b for b in bits), nearest))
    return [(np.array([f for f, _ in x], np.uint64), np.array([n for _, n in x])) for x in found]


def _at_anchors(prints: np.ndarray, max_bits: int) -> Iterator[dict[str, np.ndarray]]:
    """Rows (anchor, fingerprint, nearest) for every anchor that a fingerprint goes to."""
    for number, (low, width) in enumerate(_segments(max_bits)):
        part = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        syndrome = np.zeros(len(prints), np.uint64)
        for b in range(HAMMING_BITS):
            syndrome ^= ((part >> np.uint64(b)) & np.uint64(1)) * np.uint64(b + 1)
        for value, (flips, nearest) in enumerate(_flips(width)):
            chosen = np.flatnonzero(syndrome == value)
            anchors = part[chosen, None] ^ flips[None, :] | np.uint64(number << 58)
            yield {
                "anchor": anchors.ravel().view(np.int64),
                "print": np.repeat(prints[chosen], len(flips)).view(np.int64),
                "nearest": np.tile(nearest, len(chosen)),
            }


def _forest(own: np.ndarray, all_: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is within ``max_bits`` of each other: fewer than there are fingerprints.

    ``own`` are compared with ``all_``. A search over what is not yet reached leaves
    out the other links of a dense group.
    """
    limit, touched = np.uint8(max_bits), []
    step = max(1, (1 << 20) // max(len(all_), 1))
    for a in range(0, len(own), step):
        near = np.bitwise_count(own[a : a + step, None] ^ all_[None, :]) <= limit
        near &= own[a : a + step, None] != all_[None, :]
        touched.append(near.any(axis=1))
    seeds = own[np.concatenate(touched)] if touched else own
    links: list[tuple[int, int]] = []
    rest_own, rest_all = seeds, all_
    while len(rest_own):
        root, frontier, on_own = int(rest_own[0]), rest_own[:1], True
        rest_own = rest_own[1:]
        while len(frontier):
            side = rest_all if on_own else rest_own
            reached = np.zeros(len(side), bool)
            for a in range(0, len(frontier), 64):
                open_ = np.flatnonzero(~reached)
                if not len(open_):
                    break
                near = np.bitwise_count(frontier[a : a + 64, None] ^ side[None, open_]) <= limit
                reached[open_[near.any(axis=0)]] = True
            frontier, side = side[reached], side[~reached]
            links += [(root, x) for x in frontier.tolist() if x != root]
            if on_own:
                rest_all = side
            else:
                rest_own = side
            on_own = not on_own
    return links


def _link_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each (anchor, cell) of a partition that is sorted by them."""
    names, held = ["a", "b"], None

    def emit(table: pa.Table) -> pa.RecordBatch:
        prints = table["print"].to_numpy().view(np.uint64)
        role = table["role"].to_numpy()
        anchor, cell = table["anchor"].to_numpy(), table["cell"].to_numpy()
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])) + 1
        links: list[tuple[int, int]] = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(prints)], strict=True):
            if b - a > 1:
                group, kind = prints[a:b], role[a:b]
                if len(own := group[kind != 1]) and len(other := group[kind != 0]):
                    links += _forest(own, other, max_bits)
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        anchor, cell = held["anchor"].to_numpy(), held["cell"].to_numpy()
        other = np.flatnonzero((anchor != anchor[-1]) | (cell != cell[-1]))
        if len(other):  # the last group may go on in the next batch
            yield emit(held.slice(0, other[-1] + 1))
            held = held.slice(other[-1] + 1)
    if held is not None:
        yield emit(held)


def links(prints: DataFrame, max_bits: int = 4, grid_rows: int = GRID_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct fingerprints in ``print``. Not every close pair is returned, but
    every one is joined by a path of links whose ends are close.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)
            for a in range(0, len(values), 10_000):
                for rows in _at_anchors(values[a : a + 10_000], max_bits):
                    yield pa.RecordBatch.from_pydict(rows)

    placed = prints.select("print").mapInArrow(replicate, "anchor long, print long, nearest boolean")
    crowded = (
        placed.groupBy("anchor").agg(F.count("*").alias("rows"))
        .where(F.col("rows") > grid_rows)
        .select("anchor", F.ceil(F.col("rows") / grid_rows).cast("int").alias("side"))
    )
    # role 0: only compared with others; 1: only compared to; 2: both. A crowded anchor is a
    # grid of side x side cells; nearest fingerprints take a row of it, all take a column.
    place = F.pmod(F.xxhash64("print"), F.col("side")).cast("int")
    line = F.sequence(F.lit(0), F.col("side") - 1)
    as_column = F.transform(line, lambda i: F.struct((i * F.col("side") + place).alias("cell"), F.lit(1).alias("role")))
    as_row = F.transform(line, lambda i: F.struct((place * F.col("side") + i).alias("cell"), F.lit(0).alias("role")))
    single = F.array(F.struct(F.lit(0).alias("cell"), F.when(F.col("nearest"), 2).otherwise(1).alias("role")))
    cells = (
        F.when(F.col("side").isNull(), single)
        .when(F.col("nearest"), F.concat(as_column, as_row))
        .otherwise(as_column)
    )
    return (
        placed.join(crowded, "anchor", "left")
        .select("anchor", "print", F.inline(cells))
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell")
        .mapInArrow(lambda batches: _link_groups(batches, max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its ID, fingerprint (16 hex digits), component and whether it stands for it.

    ``component_id`` is the smallest ID that can be reached over links, the document's own
    included. Documents without words share fingerprint 0 and are linked like any others.
    A null ID counts as larger than any other. ``text_hash`` tells texts under a repeated ID
    apart. Repeated rows stay; an empty table gives an empty result.
    """
    marked = stored(docs.select(
        F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("print"),
        F.xxhash64(text_column).alias("text_hash")), "simhash")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    prints = marked.groupBy("print").agg(F.min(order).alias("smallest"))
    roots = smallest_reachable(links(prints, max_bits), "a", "b")
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root"))
    components = rooted.groupBy("root").agg(F.min("smallest").alias("first"))
    classes = rooted.join(components, "root").select("print", "first")
    return marked.join(classes, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), "text_hash",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("stays"))


def one_per_component(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest ID of each component, once, with all its columns."""
    staying = near_duplicates(docs, id_column, text_column, shingle_words, max_bits).where("stays").select(
        F.struct(id_column, "text_hash").alias("key")).distinct()
    key = F.struct(F.col(id_column), F.xxhash64(text_column))
    rows = docs.select(F.struct("*").alias("row"), key.alias("own_key"))
    return (
        rows.join(staying, rows["own_key"].eqNullSafe(staying["key"]), "left_semi")
        .dropDuplicates(["own_key"]).select("row.*")
    )
