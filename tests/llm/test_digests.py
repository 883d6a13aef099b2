"""The queries that encode all documents, held against the tokenizer libraries on a table with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken

from mercato.llm.queries import document_token_counts, piece_id_digests, token_id_digests

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def location():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(location):
    columns = pq.read_table(f"{location}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return [(i, t or "") for i, t in zip(columns["doc_id"], columns["text"])]


def digest(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def tiktoken_encoding(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe(spark, location, texts):
    library, expected = tiktoken_encoding("byte_bpe_multi_50k.tiktoken"), []
    for doc_id, text in texts:
        ids = library.encode_ordinary(text)
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(text)))
    assert sorted(map(tuple, token_id_digests(spark, location).collect())) == sorted(expected)


def test_sentencepiece(spark, location, texts):
    library, expected = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")), []
    for doc_id, text in texts:
        ids = library.encode(text, add_eos=True)
        expected.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, piece_id_digests(spark, location).collect())) == sorted(expected)


def test_token_counts(spark, location, texts):
    library = tiktoken_encoding("byte_bpe_50k.tiktoken")
    special = "<|endoftext|>"
    counts = [(i, t, sum(len(library.encode_ordinary(p)) for p in t.split(special)) + t.count(special)) for i, t in texts]
    assert sorted(tuple(r) for r in document_token_counts(spark, location).collect()) == sorted(
        (i, len(t.encode()), n, n > 512) for i, t, n in counts)
