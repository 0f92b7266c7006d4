import hashlib
import random
import unicodedata
from itertools import batched

import pytest
import tiktoken

from kerbline.llm import bpe
from kerbline.llm.queries import load, token_digests
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def make_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_encodes_as_tiktoken(spark, vocabulary, texts):
    expected = list(map(make_tiktoken_encoder(vocabulary), texts))
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), vocabulary, round_trip=True
    )
    assert collect_by_id(encoded_df, "ids", "decoded") == list(
        zip(expected, map(str.encode, texts))
    )


def test_edge_case_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 \u3000\0'.!a1٣é漢😀\u0301",
        "'s",
        "'LL",
        "  ",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    assert_encodes_as_tiktoken(
        spark, vocabulary, [*texts, "<|endoftext|>", "a  \n  b   "]
    )


def test_assigned_unicode_characters_match_tiktoken(spark, vocabulary):
    """Skip code points unassigned in Python: their category depends on each library's Unicode version."""
    assigned_chars = (
        c
        for c in map(chr, range(0xF0000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    texts = ["'s".join(characters) for characters in batched(assigned_chars, 5000)]
    assert_encodes_as_tiktoken(spark, vocabulary, texts)


def test_long_words_and_texts_match_tiktoken(spark, vocabulary):
    letters = random_text(0, 10_000).replace(" ", "")
    boundary_words = [
        letters.encode()[:n].decode(errors="ignore") for n in range(253, 260)
    ]
    texts = [
        "a" * 100_001,
        letters,
        " " * 5000,
        random_text(1, 400_000),
        *boundary_words,
    ]
    assert_encodes_as_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_and_merges_can_enable_lower_ranks(spark):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(token_bytes)})
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 300)]
    assert_encodes_as_tiktoken(spark, vocabulary, texts)


def test_handles_null_empty_and_duplicate_input(spark, vocabulary):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["hi", None, "", "hi", "hi"], [None, 1, 2, 3, 3])
    )
    hi_ids = make_tiktoken_encoder(vocabulary)("hi")
    assert collect_by_id(bpe.encode(docs_df, vocabulary), "ids") == [
        hi_ids,
        [],
        [],
        hi_ids,
        hi_ids,
    ]
    assert (
        bpe.encode(make_documents_df(spark, []), vocabulary, round_trip=True).count()
        == 0
    )


def test_decoding_partial_characters_and_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, 10**6],
        [-1],
        [-2],
        [None],
        [2**31 - 1],
    ]
    encoded_df = create_small_dataframe(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    )
    assert (
        collect_by_id(bpe.decode(encoded_df, vocabulary), "decoded")
        == [b"\xc3", b"", b""] + [None] * 5
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_match_reference(spark, any_corpus, vocabulary):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [
        text or ""
        for text in collect_by_id(load(spark, any_corpus, "documents"), "text")
    ]
    expected = [
        (len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for text, ids in zip(texts, map(make_tiktoken_encoder(vocabulary), texts))
    ]
    actual = collect_by_id(
        token_digests(spark, any_corpus), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == expected
