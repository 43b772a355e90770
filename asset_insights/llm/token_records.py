"""Tokenized texts as length-delimited binary records with an offset index.

Each text becomes one record of TFRecord files: its length, a masked checksum of the length,
the token IDs as little-endian numbers of 16 or 32 bits, by the size of the vocabulary, and a
masked checksum of these. Records stand in the order of the documents' IDs. The index is a Parquet table beside the files that says
where each record begins, so that documents can be read in any order.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from asset_insights.llm.slices import count_for, text_bytes
from asset_insights.llm.words import pieces

#: White space, as byte-level tokenizers know it.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Kinds of characters as bits, so that pieces begin where neighbours share none. One that Python has
#: no name for yet may be a letter or a sign; the end of a text has none.
_END, _LETTER, _SIGN, _BLANK = 0, 1, 2, 4
#: Where a long text is cut.
_CUT = re.compile(r"(?<=[a-z]) (?=[A-Za-z])")
#: Characters of a text that are tokenized at a time.
_PART = 1 << 20
#: Pieces with known tokens that a task holds, and those of one more step.
_KNOWN_PIECES = 500_000
#: Bytes of the texts in one file. A task remembers the tokens of words, so larger files cost less.
FILE_BYTES = 64 << 20
#: Units of 16 bits that one step of the checksum covers.
_BLOCK = 128
#: Bytes of neighbouring records that are read at once, unless one record is longer.
_READ_BYTES = 4 << 20
_UNIT, _TOKEN = np.dtype("<u2"), np.dtype("<u4")


def _shifted(state: np.ndarray, bits: int) -> np.ndarray:
    """CRC-32C states after so many zero bits."""
    for _ in range(bits):
        state = (state >> np.uint32(1)) ^ np.where(state & np.uint32(1), np.uint32(0x82F63B78), np.uint32(0))
    return state


@cache
def _checksum_tables(words: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``words`` zero words of 32 bits make of a state, by its lower and its upper half."""
    half = np.arange(1 << 16, dtype=np.uint32)
    state = _shifted(np.concatenate((half, half << np.uint32(16))), 32)
    for _ in range(words - 1):
        state = _advanced(state, 1)
    return state[: 1 << 16], state[1 << 16 :]


def _advanced(state: np.ndarray, words: int) -> np.ndarray:
    low, high = _checksum_tables(words)
    return low[state & np.uint32(0xFFFF)] ^ high[state >> np.uint32(16)]


def masked_checksums(units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each record: 16-bit ``units[first[i]:first[i + 1]]``, at least one.

    All blocks of all records advance together; zeros before a record change nothing.
    """
    sizes = np.diff(first)
    blocks = -(-sizes // _BLOCK)
    begin = np.cumsum(blocks) - blocks
    grid = np.zeros(blocks.sum() * _BLOCK, _UNIT)
    shift = (begin + blocks) * _BLOCK - first[1:]
    grid[np.arange(first[-1]) + np.repeat(shift, sizes)] = units
    long_ = np.flatnonzero(sizes > 1)
    for place in (0, 1):  # the state starts with 32 ones
        grid[first[long_] + shift[long_] + place] ^= _UNIT.type(0xFFFF)
    state = np.zeros(blocks.sum(), np.uint32)
    for column in np.ascontiguousarray(grid.view(np.uint32).reshape(-1, _BLOCK // 2).T):
        state = _advanced(state ^ column, 1)
    sums, open_ = state[begin], np.flatnonzero(blocks > 1)
    step = 1
    while len(open_):
        sums[open_] = _advanced(sums[open_], _BLOCK // 2) ^ state[begin[open_] + step]
        step += 1
        open_ = open_[blocks[open_] > step]
    short = np.flatnonzero(sizes == 1)
    ones = np.uint32(0xFFFF)
    sums[short] = _shifted(units[first[short]].astype(np.uint32) ^ ones, 16) ^ ones
    sums = ~sums
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + np.uint32(0xA282EAD8)


def framed(units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Records of 16-bit ``units[first[i]:first[i + 1]]``, each with its length and both checksums, as such units."""
    count, sizes = len(first) - 1, np.diff(first)
    lengths = (2 * sizes).astype("<u8").view(_UNIT)
    out = np.empty(len(units) + 8 * count, _UNIT)
    begin = first[:-1] + 8 * np.arange(count)
    for place in range(4):
        out[begin + place] = lengths[place::4]
    for at, sums in ((begin + 4, masked_checksums(lengths, 4 * np.arange(count + 1))), (begin + sizes + 6, masked_checksums(units, first))):
        out[at], out[at + 1] = sums & np.uint32(0xFFFF), sums >> np.uint32(16)
    out[np.arange(len(units)) + np.repeat(begin + 6 - first[:-1], sizes)] = units
    return out


def unframed(units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What ``framed`` got, from whole records with ``sizes`` units each; damaged ones raise."""
    first = np.append(0, np.cumsum(sizes))
    if len(units) == first[-1] + 8 * len(sizes):
        begin = first[:-1] + 8 * np.arange(len(sizes))
        data = units[np.arange(first[-1]) + np.repeat(begin + 6 - first[:-1], sizes)]
        if np.array_equal(framed(data, first), units):
            return data
    raise ValueError("token records are damaged, or their index belongs to other files")


@cache
def _kinds() -> np.ndarray:
    """The kind of every character: letters and digits, signs, or white space."""
    def kind(char: str) -> int:
        return _LETTER if char.isalnum() else _LETTER | _SIGN if category(char) == "Cn" else _SIGN

    kinds = np.fromiter(map(kind, map(chr, range(0x110000))), np.uint8, 0x110000)
    kinds[[ord(char) for char in _SPACE.findall("".join(map(chr, range(0x3001))))]] = _BLANK
    return kinds


def _cut_texts(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Pieces that byte-level tokenizers never join, and the places among them that end a text.

    A piece is a run of letters and digits or of signs (with the letters after an apostrophe), both
    with a space before, or white space.
    """
    text = "\0".join([*texts, ""])
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = _kinds()[chars]
    kinds[np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1] = _END
    before, here = kinds[:-1], kinds[1:]
    begins = np.ones(len(kinds), bool)
    begins[1:] = (before & here) == 0
    after_blank = (before == _BLANK) & (here & (_LETTER | _SIGN) > 0)
    begins[:-1] |= after_blank
    begins[1:] &= ~(after_blank & (chars[:-1] == ord(" ")) | (here == _LETTER) & (before == _SIGN) & (chars[:-1] == ord("'")))
    first = np.flatnonzero(begins)
    data = text.encode()
    offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[first] if len(data) > len(text) else first
    pieces_ = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(offsets, len(data))), pa.py_buffer(data))
    return pieces_, np.flatnonzero(kinds[first] == _END)


class Encoder:
    """Token IDs of whole texts: two bytes for each if the vocabulary allows, else four.

    It remembers the tokens of the pieces met first, so of the frequent ones.
    """

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = _UNIT if max(end + 1, self.tokenizer.get_vocab_size()) <= 1 << 16 else _TOKEN
        before = self.tokenizer.pre_tokenizer
        # Other tokenizers may join pieces.
        self.by_pieces = (isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex and not before.add_prefix_space
                          and self.tokenizer.normalizer is None)
        self.end = np.array([end], self.kind).tobytes()
        self.known: dict[str, bytes] = {}

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, each with the one that ends it, and how many each text has."""
        texts = [text or "" for text in texts]
        if not self.by_pieces:
            coded = [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes() + self.end for text in texts]
            return np.frombuffer(b"".join(coded), self.kind), np.fromiter(map(len, coded), np.int64, len(coded)) // self.kind.itemsize
        if len(texts) > 1 or len(texts[0]) <= _PART:
            return self._by_pieces(texts)
        parts, at = [], 0
        while at < len(texts[0]):
            cut = _CUT.search(texts[0], at + _PART)
            to = cut.start() if cut else len(texts[0])
            parts.append(self._by_pieces([texts[0][at:to]])[0])
            at = to
        tokens = np.concatenate([*(part[:-1] for part in parts[:-1]), parts[-1]])
        return tokens, np.array([len(tokens)])

    def _by_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, ends = _cut_texts(texts)
        found = found.dictionary_encode()
        places = found.indices.to_numpy().copy()
        coded = [*self._tokens(found.dictionary.to_numpy(zero_copy_only=False).tolist()), self.end]
        places[ends] = len(coded) - 1
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // self.kind.itemsize
        counts = sizes[places]
        to = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[places] - (to - counts)
        return np.frombuffer(b"".join(coded), self.kind)[np.arange(to[-1]) + np.repeat(shift, counts)], np.diff(to[ends], prepend=0)

    def _tokens(self, found: list[str]) -> list[bytes]:
        """The tokens of different pieces."""
        tokens = list(map(self.known.get, found))
        if new := [i for i, ids in enumerate(tokens) if ids is None]:
            coded = self.tokenizer.encode([found[i] for i in new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, self.kind).tobytes()
            ends = (np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(new))) * self.kind.itemsize).tolist()
            for i, a, b in zip(new, [0, *ends[:-1]], ends, strict=True):
                tokens[i] = ids[a:b]
            if len(self.known) < _KNOWN_PIECES:
                self.known.update((found[i], tokens[i]) for i in new)
        return tokens


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                  text_column: str = "text", end: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Tokenize every text and write records and index under ``folder``, in ascending order of IDs.

    Each text ends with the token ``end``; a null or empty one has no other. Strings of special
    tokens are ordinary text. Null IDs come last; rows under one ID stand in the order of a hash of
    their texts. A task that runs again replaces its file. An empty table has an empty index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(f"{folder}/records")
        name = f"part-{TaskContext.get().partitionId():06d}.tfrecord"
        attempt, stream, offset, before = f"{root}/.{name}-{uuid.uuid4().hex}", None, 0, 0
        encode = None
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in pieces(texts):
                if stream is None:
                    system.create_dir(root, recursive=True)
                    stream, encode = system.open_output_stream(attempt), Encoder(definition.value, end)
                coded, counts = encode.of(texts[a:b])
                sizes = counts * encode.kind.itemsize
                stream.write(framed(coded.view(_UNIT), np.append(0, np.cumsum(sizes // 2))))
                ends, tokens = np.cumsum(sizes + 16), np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    batch["id"][a:b], pa.array([name] * (b - a)), pa.array(offset + ends - sizes - 16), pa.array(sizes),
                    pa.array(before + tokens - counts), pa.array(counts)], ["id", "file", "offset", "n_bytes", "before", "n_tokens"])
                offset += int(ends[-1])
                before += int(tokens[-1])
        if stream is not None:
            stream.close()
            system.move(attempt, f"{root}/{name}")

    order = (F.col("id").asc_nulls_last(), F.xxhash64("text"))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    count = count_for(text_bytes(rows, "text"), file_bytes)
    rows.repartitionByRange(count, *order).sortWithinPartitions(*order).mapInArrow(
        write, f"id {kind}, file string, offset long, n_bytes long, before long, n_tokens long").write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(id, file, offset, n_bytes, start, n_tokens) of every record; ``start`` counts the tokens before it in all files."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # One row for each file.
    earlier = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(files.select("file", earlier.alias("earlier")), "file").select(
        "id", "file", "offset", "n_bytes", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens")


def read_records(index: DataFrame, folder: str, seed: int | None = None) -> DataFrame:
    """(id, start, n_tokens, tokens) of the records that ``index`` lists; ``tokens`` are little-endian 32-bit IDs.

    With a ``seed`` the records come in a shuffled order, each read from its own place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(f"{folder}/records")
        name, stream = None, None
        for batch in batches:
            files, counts, sizes, offsets = batch["file"].to_pylist(), *(batch[c].to_numpy() for c in ("n_tokens", "n_bytes", "offset"))
            ends, a = offsets + sizes + 16, 0
            while a < len(files):
                b = a + 1
                while b < len(files) and files[b] == files[a] and offsets[b] == ends[b - 1] and ends[b] - offsets[a] <= _READ_BYTES:
                    b += 1
                if files[a] != name:
                    if stream is not None:
                        stream.close()
                    name, stream = files[a], system.open_input_file(f"{root}/{files[a]}")
                data = stream.read_at(int(ends[b - 1] - offsets[a]), int(offsets[a]))
                units = unframed(np.frombuffer(data, _UNIT), sizes[a:b] // 2)
                ids = units.astype(_TOKEN) if sizes[a] == 2 * counts[a] else units
                cuts = np.append(0, np.cumsum(4 * counts[a:b]))
                tokens = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], batch["start"][a:b], batch["n_tokens"][a:b], tokens.cast(pa.binary())],
                    ["id", "start", "n_tokens", "tokens"])
                a = b
        if stream is not None:
            stream.close()

    if seed is None:
        rows = index.sortWithinPartitions("file", "offset")
    else:
        rows = index.orderBy(F.xxhash64(F.lit(seed), "file", "offset"))
    kind = index.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, start long, n_tokens long, tokens binary")
