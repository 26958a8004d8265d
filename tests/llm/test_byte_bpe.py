"""Byte-level BPE against the public library for its rank files, and exact round trips."""

import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.byte_bpe import SPLIT, codec, decode_ids, encode_documents, encode_texts, token_digests
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@settings(deadline=None, max_examples=400)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  \n\t\xa0\x1c'sSabet.,é1"))))
def test_texts_encode_like_the_library(library, text):
    ids = codec(PATH).encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert codec(PATH).decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["ab" * 40_000 + "c", "a" * 30_000, " " * 5_000 + "x", "word \n " * 300_000])
def test_long_texts(library, text):
    assert codec(PATH).encode(text).tolist() == library.encode_ordinary(text)


def expected(library, rows):
    digest = lambda data: hashlib.sha256(data).hexdigest()
    coded = [(key, library.encode_ordinary(text or ""), (text or "").encode()) for key, text in rows]
    return sorted((key, len(ids), digest(" ".join(map(str, ids)).encode()), digest(text)) for key, ids, text in coded)


def test_stored_documents(spark, library):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, encode_documents(spark, data_dir("sf0.001")).collect())) == expected(library, rows)


def test_odd_rows(spark, library):
    rows = [(1, None, 1), (2, "", 2), (3, "same", 3), (3, "same", 4), (4, "<|endoftext|> é́ ok", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    assert sorted(map(tuple, token_digests(docs, PATH).collect())) == expected(library, [row[:2] for row in rows])
    tokens = encode_texts(docs, PATH)
    assert [row["ids"] for row in tokens.orderBy("doc_id").collect()] == [library.encode_ordinary(text or "") for _, text, _ in rows]
    assert {bytes(row["decoded"]).decode() for row in decode_ids(tokens, PATH).collect()} == {text or "" for _, text, _ in rows}
    assert token_digests(docs.limit(0), PATH).collect() == []
