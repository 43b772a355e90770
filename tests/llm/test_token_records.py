"""Token records against the tokenizer itself, and their framing against its plain definition."""

import os
import random
import struct
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from asset_insights.llm import jobs, token_records
from asset_insights.session import run_folder

SCHEMA = "doc_id long, text string, start string, tokens string, file string"


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def tokenizer():
    whole = Tokenizer.from_file(vocabulary())
    whole.encode_special_tokens = True
    return whole


def expected_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def masked(data):
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
    state ^= 0xFFFFFFFF
    return ((state >> 15 | state << 17) + 0xA282EAD8) & 0xFFFFFFFF


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    signs = "ab' 1!\n\t é̈漢😀½_\x1c\x85 .,"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", " ", "it's <|endoftext|> 's", "same", "same", "word, " * 30_000, "x" * 50_000]
    ids = rng.sample(range(-1000, 5000), len(texts))
    return [(i, text, "a", "b", "c") for i, text in zip(ids, texts, strict=True)]


def test_documents_come_back_in_order(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    start, expected = 0, []
    for number, text, *_ in sorted(rows):
        ids = expected_ids(text)
        expected.append((number, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.tokenized_documents(spark, str(tmp_path)).collect())) == expected


def test_files_hold_framed_records_for_reads_in_any_order(spark, rows, tmp_path):
    folder = run_folder(spark, "token_records")
    token_records.write_records(spark.createDataFrame([*rows[:50], (None, "no ID", "", "", "")], SCHEMA), folder, vocabulary())
    index = token_records.read_index(spark, folder)
    assert index.orderBy("start").collect()[-1].id is None
    for row in index.collect():
        with open(f"{folder.removeprefix('file://')}/records/{row.file}", "rb") as file:
            file.seek(row.offset)
            header = file.read(12)
            length, check = struct.unpack("<QI", header)
            data = file.read(length)
            assert (length, check, file.read(4)) == (2 * row.n_tokens, masked(header[:8]), struct.pack("<I", masked(data)))
    one, two = (token_records.read_records(index, folder, seed=s).collect() for s in (1, None))
    assert [r.id for r in one] != [r.id for r in two]
    assert {r.start: r for r in one} == {r.start: r for r in two}


def encoder():
    with open(vocabulary(), encoding="utf-8") as file:
        return token_records.Encoder(file.read(), end=0)


def assert_encoded(texts):
    tokens, counts = encoder().of(texts)
    assert [part.tolist() for part in np.split(tokens, np.cumsum(counts)[:-1])] == [expected_ids(text) for text in texts]


def test_pieces_of_many_texts_give_the_tokens_of_whole_texts(monkeypatch):
    rng = random.Random(5)
    # Made up: words, signs and white space, and a letter that is newer than Python's own tables.
    signs = ["\0", "'", "'s", "'ll", " ", " ", "\n", "\t", "\u3000", ".", "_", "7", "½", "é", "漢", "😀", "\ua7cb", "the", " of", "Word"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(500)]
    assert_encoded([None, *texts, ""])
    monkeypatch.setattr(token_records, "_PART", 20)
    for text in ("the Word of the word " * 30 + "'s 漢", "x" * 100, "a b" * 20 + " "):
        assert_encoded([text])


def test_a_repeated_piece_is_tokenized_once_even_if_none_is_remembered(monkeypatch):
    monkeypatch.setattr(token_records, "_KNOWN_PIECES", 0)
    asked, counting = [], encoder()

    class Tokens:
        def encode(self, pieces, inner=counting.tokenizer, **options):
            asked.extend(pieces)
            return inner.encode(pieces, **options)

    counting.tokenizer = Tokens()
    counting.of([" word, word" * 50, " other word" * 50])
    assert sorted(set(asked) - {"\0"}) == [" other", " word", ","]
    assert len(asked) == len(set(asked))


def test_characters_without_tokens_are_left_out():
    small = Tokenizer(models.BPE({"a": 0, "Ġ": 1}, []))
    small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for texts, tokens, counts in ((["a a", "ab b", "b"], [0, 1, 0, 2, 0, 1, 2, 2], [4, 3, 1]), (["b"], [2], [1])):
        got = token_records.Encoder(small.to_str(), end=2).of(texts)
        assert [part.tolist() for part in got] == [tokens, counts]


def test_damaged_records_raise():
    words = token_records.framed(np.arange(70, dtype=np.uint16), np.array([0, 1, 70]))
    assert token_records.unframed(words, np.array([1, 69])).tolist() == list(range(70))
    for place in (0, 3, 20, len(words) - 1):
        damaged = words.copy()
        damaged[place] ^= 4
        with pytest.raises(ValueError):
            token_records.unframed(damaged, np.array([1, 69]))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.tokenized_documents(spark, str(tmp_path)).collect() == []
