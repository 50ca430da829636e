"""The byte transducer against the tokenizer library and against plain merging."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import byte_transducer
from ledgerlake.llm.byte_transducer import ByteTransducer, encode_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["a", "b", " ", "  ", "'s", "'re", "'", "\n", "\t", "\x1c", "\x85", "é", "Σ", "ー", "漢", "😀", "ing", "the", "x" * 9, "=-", "2", "²", "é"]
texts = st.lists(st.one_of(st.sampled_from(PIECES), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"])), max_size=60)


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    return ByteTransducer(RANKS)


@given(parts=texts, small=st.booleans())
@settings(max_examples=400, deadline=None)
def test_equals_the_library(coder, library, parts, small):
    """Also with windows and limits so small that states and blocks are dropped all the time."""
    text = "".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        if small:
            coder.forget()
            for name, value in {"WINDOW": 3, "WORDS_AT_ONCE": 2, "STATES": 5, "PAIRS": 5}.items():
                patch.setattr(byte_transducer, name, value)
        ids = coder.encode(text)
    assert ids == library.encode_ordinary(text)
    assert coder.decode(ids) == text


def test_long_unbroken_runs_leave_early(coder, library):
    text = "abracadabra" * 20_000
    groups = list(coder.transduce(text.encode()))
    assert [t for group in groups for t in group] == library.encode_ordinary(text)
    assert max(map(len, groups)) < 2 * byte_transducer.WINDOW


def test_any_bytes_survive_decoding(coder):
    """Ids in an order that no text has, made up here, still give back their bytes."""
    ids = [coder.rank[bytes([b])] for b in (0xE2, 0x82, 0x41, 0xFF)]
    assert coder.decode(ids).encode("utf-8", "surrogateescape") == b"\xe2\x82A\xff"


def test_documents(spark, library):
    texts = [None, "", "a b", "a b", "Ünïcode\n\n  text 漢字 " * 3000, "x" * 70_000]
    rows = [(i, t, 7, [1]) for i, t in enumerate(texts)] + [(None, "z", None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int, ids array<int>")
    found = {r["doc_id"]: r for r in encode_documents(docs, RANKS).collect()}
    assert len(found) == len(rows)
    for i, text in [(r[0], r[1] or "") for r in rows]:
        ids = library.encode_ordinary(text)
        assert (found[i]["n_tokens"], found[i]["ids"]) == (len(ids), ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert encode_documents(docs.limit(0), RANKS).count() == 0
