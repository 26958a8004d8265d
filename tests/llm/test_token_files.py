"""Token files: exact round trips, and single tokens read in place."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwheel.llm.token_files import encode_documents, encoder, pack, token_at, unpack, write_and_read
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500))
def test_codes_round_trip(ids):
    codes = pack(np.array(ids, np.uint32))
    assert unpack(codes).tolist() == ids
    for place in range(0, len(ids), 97):
        assert token_at(codes, place) == ids[place]
    with pytest.raises(IndexError):
        token_at(codes, len(ids))


@settings(deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t\u0301'sS.,éA<|endoftext|>"))))
def test_words_encode_like_the_whole_text(text):
    words = encoder(PATH)
    whole = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u4").tolist() == whole


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_stored_documents(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    got = encode_documents(spark, data_dir("sf0.001")).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected(sorted(map(tuple, rows)))


def test_odd_rows(spark):
    rows = [(3, "tail", 1), (1, None, 2), (2, "", 3), (2, "", 4), (5, "long " * 300_000, 5), (4, "Ünï'll <|endoftext|> ok", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    got = write_and_read(spark, docs, PATH).orderBy("start").collect()
    assert [tuple(r) for r in got] == expected(sorted(((a, b) for a, b, _ in rows), key=lambda r: r[0]))
    assert write_and_read(spark, docs.limit(0), PATH).collect() == []


def test_tokenizers_that_keep_capitals_get_whole_texts():
    words = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "The CAT sat.  On\n THE mat"
    assert not words.by_word and encoder(PATH).by_word
    assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
