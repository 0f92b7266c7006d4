import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.llm.excerpts import find_excerpts
from kerbline.llm.substrings import remove_repeated_substrings
from kerbline.llm.suffix_automaton import SuffixAutomaton
from kerbline.llm.tables import TempWorkspace, row_key
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    random_words,
)

LETTERS = st.text("ab", max_size=12)


def deduplicate_substrings_brute_force(
    texts: list[str], ngram_size: int
) -> list[list[str]]:
    words_by_doc = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + ngram_size]) for i in range(len(w) - ngram_size + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        duplicate_positions = {
            i + offset for i in starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts mixing overlapping slices of one source, random words and runs of "x"/"y"."""
    rng = random.Random(count)
    source = random_words("source", 400)

    def make_segment() -> list[str]:
        start = rng.randrange(400)
        length = rng.randint(1, 50)
        choices = source[start : start + length], random_words(rng.random(), length)
        return rng.choice([*choices, rng.choices("xy", k=length)])

    texts = [
        " ".join(w for _ in range(rng.randint(0, 6)) for w in make_segment())
        for _ in range(count)
    ]
    return texts + [
        random_text("long", 3000),
        replace_random_words(random_text("long", 3000), 150, 0),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4), LETTERS)
def test_matching_statistics_returns_longest_repeated_suffix_lengths(passages, text):
    def is_repeated(substring: str) -> bool:
        match_counts = (
            n
            for passage, n in passages
            for i in range(13)
            if passage.startswith(substring, i)
        )
        return sum(match_counts) > 1

    expected = [
        max([0, *(n for n in range(1, end + 1) if is_repeated(text[end - n : end]))])
        for end in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(text)) == expected


@pytest.mark.parametrize("min_words", [1, 12])
def test_removes_repeated_ngrams_with_broadcast_shards(spark, min_words):
    texts = make_overlapping_texts(120)
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, texts), min_words, shard_words=5000
    )
    assert list(
        map(str.split, collect_by_id(deduped_df, "text"))
    ) == deduplicate_substrings_brute_force(texts, min_words)


def test_removes_repeated_ngrams_above_broadcast_threshold(spark, no_broadcasts):
    texts = make_overlapping_texts(150) + [
        f"{random_text(n, 9)} {random_text('notice', 30)}" for n in range(200)
    ]
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, texts), 9, shard_words=60, broadcast_words=0
    )
    assert [
        text.split() for text in collect_by_id(deduped_df, "text")
    ] == deduplicate_substrings_brute_force(texts, 9)


def test_removes_repeated_ngrams_from_very_long_texts(spark):
    long_text = random_text("very long", 60_000)
    texts = [
        long_text,
        replace_random_words(long_text, 1500, 0),
        " ".join([random_text("refrain", 50)] * 400),
        random_text(0, 99),
    ]
    deduped_df = remove_repeated_substrings(make_documents_df(spark, texts), 35)
    assert list(
        map(str.split, collect_by_id(deduped_df, "text"))
    ) == deduplicate_substrings_brute_force(texts, 35)


def test_reference_excerpts_stay_small_when_all_documents_share_a_passage(spark):
    passage = random_text("passage", 60)
    docs = make_documents_df(
        spark,
        [
            f"{random_text(n, 40)} {passage} {random_text(-n, 40)}"
            for n in range(1, 400)
        ],
    )
    with TempWorkspace() as workspace:
        excerpts = find_excerpts(
            docs.select(row_key(docs).alias("row_key"), "text"), 35, workspace
        )
        n_words = dict(excerpts.groupBy("is_reference").agg(F.sum("n_words")).collect())
    assert n_words[True] < n_words[False] / 5


def test_edge_case_rows_and_whitespace_preservation(spark):
    rows = [
        (None, "p q r"),
        (1, " A  a b\tc\n\nB \n"),
        (2, "C a b c"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "u v w"), (5, "u v w"), (6, "p q r s"), (6, "s r q p")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    deduped_df = remove_repeated_substrings(docs, 3)
    assert collect_by_id(deduped_df, "text", "n_words", "n_removed") == [
        *[("", 3, 3), (" A  B \n", 5, 3), ("C ", 4, 3), (None, 0, 0), ("", 0, 0)],
        *[("", 3, 3), ("", 3, 3), ("s", 4, 3), ("s r q p", 4, 0)],
    ]
    assert collect_by_id(deduped_df.filter("doc_id = 1"), "spans", "row_key") == [
        ([(1, 4)], "extra")
    ]


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0
