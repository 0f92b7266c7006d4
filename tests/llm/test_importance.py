import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import importance
from kerbline.llm.importance import rank_by_importance, resample
from kerbline.llm.queries import importance_ranks, load
from kerbline.llm.word_runs import NgramHasher, advance_crc, scan_words
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_buckets(
    text: str | None, hasher: NgramHasher = NgramHasher()
) -> list[int]:
    words = tokenize(text)
    sizes = range(1, hasher.max_words + 1)
    ngrams = (
        words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % hasher.n_buckets for ngram in ngrams]


def reference_ranks(docs: list[tuple], targets: list[str], percent: int = 5) -> Counter:
    features = [reference_ngram_buckets(text) for _, text in docs]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_ngram_buckets(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    ratios = [
        (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
        for b in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, _), buckets in zip(docs, features):
        digest = hashlib.sha256(
            f"42:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [row for row, (_, text) in zip(rows, docs) if len(tokenize(text)) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, rows))


def assert_buckets_match_reference(
    texts: list[str | None], hasher: NgramHasher
) -> None:
    actual = [[] for _ in texts]
    for row_indices, buckets in hasher.buckets(
        scan_words(pa.array(texts, pa.string()))
    ):
        for row_index, bucket in zip(row_indices, buckets):
            actual[row_index].append(bucket)
    assert actual == [reference_ngram_buckets(text, hasher) for text in texts]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 65_535, 65_536, 2**24 + 3])
def test_combined_crc_matches_crc_of_concatenation(length):
    prefix = b"head"
    suffix = (b"tail" * length)[:length]
    [advanced_crc] = advance_crc(np.uint32([zlib.crc32(prefix)]), np.array([length]))
    assert advanced_crc ^ zlib.crc32(suffix) == zlib.crc32(prefix + suffix)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB9 _\0\1\né\x85\xa0É😀") | st.text(), min_size=1))
def test_ngram_buckets_match_reference(texts):
    assert_buckets_match_reference(texts, NgramHasher(max_words=4, n_buckets=2**22))


def test_words_exceeding_automaton_depth_are_not_truncated():
    lengths = 255, 256, 257, 512, 513, 3_000_000
    assert_buckets_match_reference(
        [f"a {'x' * n} é{'y' * n}, b" for n in lengths], NgramHasher()
    )


def test_ranks_match_reference(spark, any_corpus):
    docs = load(spark, any_corpus, "documents").select("doc_id", "text").collect()
    targets = [row.text for row in load(spark, any_corpus, "benchmark").collect()]
    ranked_df = importance_ranks(spark, any_corpus)
    assert ranked_df.dtypes[:5] == [(name, "bigint") for name in COLUMNS]
    assert Counter(row[:5] for row in ranked_df.collect()) == reference_ranks(
        docs, targets
    )


def test_handles_null_ids_duplicate_rows_and_empty_target(spark):
    rows = [
        (None, random_text(0, 30)),
        (None, random_text(0, 30)),
        (1, None),
        (2, ""),
        (3, random_text(1, 19)),
    ]
    rows += [(7, random_text(2, 20))] * 5 + [
        (n, random_text(2, 20)) for n in range(8, 300)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    actual = (
        rank_by_importance(docs_df, docs_df.limit(0), percent=90)
        .select(*COLUMNS)
        .collect()
    )
    assert (
        len({row.score for row in actual if row.rank and (row.doc_id or 0) > 7}) < 260
    )
    assert Counter(map(tuple, actual)) == reference_ranks(rows, [], 90)


@pytest.mark.parametrize("percent", [0, 7, 100])
def test_sample_is_exact_with_low_quantile_accuracy_and_many_ties(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(importance, "QUANTILE_ACCURACY", 20)
    target = random_text("target", 20)
    rows = (
        [(n, random_text(n % 5, 20)) for n in range(600)]
        + [(3, target)] * 35
        + [(4, target)] * 300
    )
    docs_df = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    ranked_df = rank_by_importance(
        docs_df, make_documents_df(spark, [target]), percent
    ).select(*COLUMNS)
    assert Counter(map(tuple, ranked_df.collect())) == reference_ranks(
        rows, [target], percent
    )


def test_resample_selects_target_like_documents_and_preserves_columns(
    spark, no_broadcasts
):
    def make_arithmetic_text(seed: int) -> str:
        return " ".join(f"{(seed + n) % 9} plus {n % 7} is" for n in range(10))

    texts = [
        make_arithmetic_text(n) if n % 10 == 0 else random_text(n, 40)
        for n in range(200)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    sampled_df = resample(
        docs_df,
        make_documents_df(spark, [make_arithmetic_text(n) for n in range(99)]),
        percent=10,
    )
    assert sampled_df.columns == docs_df.columns
    assert collect_by_id(sampled_df, "doc_id") == list(range(0, 200, 10))


def test_empty_input_returns_no_rows(spark):
    assert rank_by_importance(
        make_documents_df(spark, []), make_documents_df(spark, ["a b"])
    ).isEmpty()
