import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import near_duplicates
from kerbline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from kerbline.llm.sketches import SimilarityConfig
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def find_components_brute_force(texts: list[str]) -> list[int]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicates(count: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(count)
    texts = [
        random_text(seed, length) for seed, length in enumerate([12, 40, 90, 150, 400])
    ]
    while len(texts) < count:
        parent = rng.choice(texts)
        texts.append(
            replace_random_words(
                parent, rng.randint(1, 1 + len(parent) // 200), len(texts)
            )
        )
    rng.shuffle(texts)
    return texts


def test_block_components_match_brute_force():
    texts = make_near_duplicates(200)
    config = SimilarityConfig()
    roots = config.link(config.shingle_sets(pa.array(texts)), np.arange(len(texts)))
    assert roots.tolist() == find_components_brute_force(texts)


def test_union_sketch_estimates_jaccard_similarity():
    config = SimilarityConfig(sketch_size=4)
    other_sketches = np.array([[1, 2, 3, 4], [1, 3, 5, 6], [0, 4, 7, 8]])
    assert config.estimates(np.array([1, 2, 3, 4]), other_sketches).tolist() == [
        1,
        0.5,
        0,
    ]


def test_small_blocks_and_salted_joins_preserve_components(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    texts = make_near_duplicates(300)
    expected = find_components_brute_force(texts)
    assert 20 < len(set(expected)) < 200
    assert (
        collect_by_id(
            find_near_duplicates(make_documents_df(spark, texts)), "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("n_own_words", [17, 22])
def test_block_assignments_for_large_groups_are_bounded_by_document_count(
    spark, monkeypatch, n_own_words
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 50)
    original_compare = near_duplicates._compare
    assignment_counts = []

    def compare_spy(*args):
        assignment_counts.append(args[-1].count())
        return original_compare(*args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    story = random_text("story", 200)
    footer = random_text("footer", 30)
    texts = [replace_random_words(story, 1, n) for n in range(600)] + [story] * 300
    texts += [f"{random_text(n, 100)} {footer}" for n in range(600)]
    texts += [
        f"{random_text('template', 100)} {n} {random_text(-n, n_own_words - 1)}"
        for n in range(1, 501)
    ]
    actual = collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts)), "component_id"
    )
    assert actual == [0] * 900 + list(range(900, 2000))
    assert assignment_counts[0] < 1150 and assignment_counts[1] == 0


def test_handles_nulls_duplicates_and_threshold_boundary(spark):
    full_text, truncated_text = (
        random_text(0, n_shingles + 4) for n_shingles in (16, 12)
    )
    other_text = random_text(1, 20)
    rows = [
        (None, full_text),
        (None, "alone"),
        (1, full_text),
        (1, full_text),
        (2, truncated_text),
        (3, None),
    ]
    rows += [
        (4, " "),
        (5, other_text),
        (6, random_text(1, 15)),
        (7, "x"),
        (7, other_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    assert collect_by_id(
        find_near_duplicates(docs_df), "n_shingles", "component_id", "kept"
    ) == [
        *[
            (1, None, True),
            (16, 1, False),
            (16, 1, True),
            (16, 1, True),
            (12, 1, False),
        ],
        *[
            (0, 3, True),
            (0, 4, True),
            (16, 5, True),
            (11, 6, True),
            (1, 7, True),
            (16, 5, False),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df, "doc_id") == [None, 1, 3, 4, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
