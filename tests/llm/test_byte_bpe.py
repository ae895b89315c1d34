import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from cinemetric.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.rank_file_content(None))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(values, ranks):
    return [np.frombuffer(p, "<i4").tolist() for p in byte_bpe.encode_texts(values, byte_bpe.Pieces(ranks))]


def test_random_texts_match_the_tiktoken_library(ranks, tokenizer):
    rng = random.Random(7)
    alphabet = [*"stmdrevl''''  \n\t\r.,!?-09aZ", "é", "ß", "中", "文", " ", "　", "½", "😀", "́", "<|endoftext|>", "'ll", "'re"]
    values = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(4000)]
    assert ids_of(values, ranks) == [tokenizer.encode_ordinary(v) for v in values]


def test_long_pieces_match(ranks, tokenizer):
    values = ["a" * 5000, "ab" * 3000, "", " " * 3000, "9" * 3000 + "'s't're"]
    assert ids_of(values, ranks) == [tokenizer.encode_ordinary(v) for v in values]


def test_round_trip_of_odd_rows(spark):
    values = [None, "", "plain words", "plain words", "ünï\n\n  cödé 'll", "x" * 30_000]
    docs = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(values)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs)).collect()}
    assert {i: bytes(r.bytes).decode() for i, r in rows.items()} == {i: v or "" for i, v in enumerate(values)}
    assert rows[0].ids == [] and byte_bpe.encode(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, sf0001, tokenizer):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for row in byte_bpe.run_token_digests(spark, sf0001).collect():
        ids = tokenizer.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()
