"""Token files: exact round trips, and the same ids as encoding each whole text."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from huurlens.llm.tokens import BLOCK, SEGMENT, WordEncoder, pack, read_tokens, tokenizer_path, unpack, write_tokens

ODD = ["Ａ́ ΣΑΣ  İİ x y  z", "don't I'LL 's 't", "日本語 テスト　x", "123 4.5,6\x1c7\x85q", "<|endoftext|> a", "", None, " \n", "e ̸= 👩‍👧 🇳🇱", "The the THE."]


@pytest.fixture(scope="module")
def encoder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return WordEncoder(tokenizer_path())


def whole(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("high", [1, 2, 200, 256, 50_000, 1 << 20, (1 << 32) - 1])
def test_blocks_round_trip(high):
    rng = np.random.default_rng(high)
    for n in (0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 3):
        values = rng.integers(0, high, n, dtype=np.uint32, endpoint=True)
        values[::50] = rng.integers(0, 1 << 32, len(values[::50]), dtype=np.uint32)  # exceptions
        payload, starts = pack(values)
        assert (unpack(payload, starts, n) == values).all()
        if n > 2 * BLOCK:
            assert (unpack(payload, starts, BLOCK, first=2) == values[2 * BLOCK : 3 * BLOCK]).all()


def test_ids_equal_those_of_whole_texts(encoder):
    ids, lengths = encoder.encode(ODD * 2)
    assert ids.tolist() == [i for t in ODD * 2 for i in whole(encoder, t)]
    assert lengths.tolist() == [len(whole(encoder, t)) for t in ODD * 2]


def test_words_of_letters_keep_their_ids(encoder):
    words = [a + b + c for a in ("q", "éé", "ß", "日", "İ", "क़", "ﬁ", "Ω") for b in ("stra", "ñ", "ǆ", "ʰ") for c in ("x", "ᾳ", "ung")]
    for text in (" ".join(words), " ".join(w for w in words if "İ" not in w and "क़" not in w)):
        encoder.forget()
        assert encoder.encode([text])[0].tolist() == whole(encoder, text)


def test_files_hold_the_corpus_in_order(spark, documents, encoder, tmp_path):
    docs = [((i * 7919) % 1000, f"{t or ''} {i}" if i > 9 else t) for i, t in enumerate(ODD * 30)]
    docs += [(2000, "word " * 30_000), (5, "again"), (5, "again")]
    write_tokens(documents(docs).withColumn("shard", F.lit("x")), str(tmp_path / "t"), tokenizer_path())
    rows = read_tokens(spark.read.schema(SEGMENT).parquet(str(tmp_path / "t"))).orderBy("start").collect()
    start = 0
    for row, (doc, text) in zip(rows, sorted(docs, key=lambda d: (d[0], d[1] or "")), strict=True):
        ids = whole(encoder, text)
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, documents, encoder, tmp_path):
    write_tokens(documents([]), str(tmp_path / "t"), tokenizer_path())
    assert read_tokens(spark.read.schema(SEGMENT).parquet(str(tmp_path / "t"))).count() == 0
