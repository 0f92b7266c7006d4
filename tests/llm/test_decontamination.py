import math
import random
from collections import Counter

import pytest

from kerbline.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from kerbline.llm.queries import benchmark_leaks, load
from kerbline.llm.simhash import (
    build_hamming_index,
    with_fingerprints,
    join_within_radius,
)
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), BENCHMARK_SCHEMA)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def find_leaks_brute_force(texts: list[str], items: list[str]) -> dict[tuple, float]:
    shingles_by_item = [shingles(item.split()) for item in items]
    counts = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )
    weights = {
        s: math.ceil(1000 * math.log1p(len(items) / n)) for s, n in counts.items()
    }
    leaks = {}
    for doc_id, words in enumerate(map(str.split, texts)):
        doc_shingles = shingles(words)
        for item_id, item_shingles in enumerate(shingles_by_item):
            if item_shingles & doc_shingles:
                length = len(items[item_id].split())
                windows = (
                    words[i : i + length + length // 8 * 2] for i in range(len(words))
                )
                max_overlap = max(
                    sum(map(weights.get, item_shingles & shingles(window)))
                    for window in windows
                )
                leaks[doc_id, item_id] = max_overlap / sum(
                    map(weights.get, item_shingles)
                )
    return {
        pair: similarity for pair, similarity in leaks.items() if similarity >= 0.75
    }


def make_perturbed_copies(item: str) -> list[str]:
    # Synthetic variants covering word substitution, truncation, deletion, insertion and reordering.
    words = item.split()
    fifth, half = len(words) // 5, len(words) // 2
    structural_edits = [
        words[fifth:],
        words[:-fifth],
        words[:half] + words[half + 1 :],
        words[:half] + ["filler"] * fifth + words[half:],
        words[:half] + ["filler"] * len(words) + words[half:],
        words[half:] + words[:half],
        words[:half] * 3,
    ]
    substitutions = [
        replace_random_words(item, n_edits, seed)
        for n_edits in (1, 2, 3)
        for seed in range(2)
    ]
    return [*substitutions, *map(" ".join, structural_edits)]


@pytest.mark.parametrize("sizes", [range(1, 64), [2, 49, 100]])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, sizes):
    def bitwise_majority(window: list[int], size: int) -> int:
        return to_signed_int64(
            sum((2 * sum(h >> b & 1 for h in window) > size) << b for b in range(64))
        )

    rng = random.Random(0)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(110)]
    starts = range(0, 111, 5)
    features_df = create_small_dataframe(
        spark, [(start, hashes) for start in starts], "at int, features array<long>"
    )
    actual = collect_by_id(
        with_fingerprints(features_df, sizes), *(f"simhash_{size}" for size in sizes)
    )
    assert actual == [
        tuple(bitwise_majority(hashes[start : start + n], n) for n in sizes)
        for start in starts
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_is_exact(spark, radius):
    rng = random.Random(radius)
    base_hash = rng.getrandbits(64)
    flipped_bits = [rng.sample(range(64), n % 12) for n in range(600)]
    probes = [
        (n, 5, to_signed_int64(base_hash ^ sum(1 << b for b in bits)))
        for n, bits in enumerate(flipped_bits)
    ]
    probes.append((-1, 7, to_signed_int64(base_hash)))
    probes_df = create_small_dataframe(
        spark, probes, "n int, size int, fingerprint long"
    )
    indexed_df = create_small_dataframe(
        spark, [(5, to_signed_int64(base_hash))], "size int, fingerprint long"
    )
    matches_df = (
        join_within_radius(probes_df, build_hamming_index(indexed_df, radius))
        .select("n")
        .distinct()
    )
    assert collect_by_id(matches_df, "n") == [
        n for n, bits in enumerate(flipped_bits) if len(bits) <= radius
    ]


def test_detects_exact_copies_at_any_length_and_offset(spark):
    items = [random_text(("item", length), length) for length in [*range(5, 90), 400]]
    cases = [
        (item_id, offset)
        for item_id in range(len(items))
        for offset in range(0, 17, 1 + item_id % 3)
    ]
    texts = [
        f"{random_text(n, n)} {items[item_id]} {random_text('after', n % 2 * 9)}"
        for item_id, n in cases
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        radius=0,
        safety_net=False,
    )
    assert collect_by_id(leaks_df, "item_id", "start", "similarity") == [
        (*case, 1.0) for case in cases
    ]


def test_flags_lightly_edited_copies_but_not_low_overlap(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("kerbline.llm.decontamination.INDEX_BYTES", 60_000)
    item = random_text("item", 60)
    edited = [
        f"{random_text(n, 30)} {replace_random_words(item, 2, n)} {random_text(-n, 30)}"
        for n in range(1, 41)
    ]
    reformatted = item.upper().replace(" ", ",\n")
    reordered = " ".join(sorted(item.split()))
    clean = [
        reordered,
        random_text("item", 25),
        replace_random_words(item, 15, 0),
        random_text("other", 50_000),
    ]
    docs_df = make_documents_df(
        spark, [*edited, reformatted, f"{random_text('long', 50_000)} {item}", *clean]
    )
    flags = collect_by_id(
        flag_contaminated(docs_df, make_benchmark_df(spark, [item])), "contaminated"
    )
    assert all(flags[:40])
    assert flags[40:] == [True, True, False, False, False, False]


def test_perturbed_copy_scores_match_brute_force(spark):
    items = [
        random_text(("item", length), length) for length in [*range(5, 70), 90, 200]
    ]
    items += [
        f"{random_text('instruction', 20)} {random_text(('task', n), 4 * n)}"
        for n in range(1, 6)
    ]
    copies = [copy for item in items for copy in make_perturbed_copies(item)]
    texts = [
        f"{random_text(n, n % 83)} {copy} {random_text(-n, n % 3 * 20)}"
        for n, copy in enumerate(copies)
    ]
    leaks = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    expected = find_leaks_brute_force(texts, items)
    assert len(leaks) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected
    simhash_leaks = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        safety_net=False,
    ).collect()
    assert sorted(simhash_leaks) == sorted(row for row in leaks if row.by_simhash)
    assert len(simhash_leaks) >= 0.98 * len(expected)


def test_fallback_detects_copy_shorter_than_simhash_window(spark):
    items = [
        f"{random_text('instruction', 50)} {random_text(n, 12)}" for n in range(30)
    ]
    docs_df = make_documents_df(spark, [random_text(7, 12), items[8]])
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_contamination(docs_df, benchmark_df, threshold=0.35).filter(
        "item_id = doc_id + 7"
    )
    assert collect_by_id(leaks_df, "item_id", "by_simhash") == [(7, False), (8, True)]


def test_shared_instruction_is_downweighted(spark):
    instruction = random_text("instruction", 50)
    items = [f"{instruction} {random_text(n, 8)}" for n in range(30)]
    docs_df = make_documents_df(
        spark, [f"{instruction} {random_text('harmless', 8)}", items[7]]
    )
    assert collect_by_id(
        find_contamination(docs_df, make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
    ) == [(1, 7)]


def test_handles_nulls_duplicates_and_tied_items(spark):
    item = random_text("item", 20)
    rows = [
        (None, item),
        (1, item),
        (1, item),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    benchmark_rows = [(9, item), (9, item), (8, item), (None, None), (7, ""), (6, "?!")]
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, benchmark_rows, BENCHMARK_SCHEMA)
    )
    contaminated = (True, 2, 8, 1.0)
    clean = (False, 0, None, 0.0)
    columns = "contaminated", "n_items", "item_id", "similarity"
    flagged = collect_by_id(flag_contaminated(docs_df, benchmark_df), *columns)
    assert flagged == [
        contaminated,
        clean,
        contaminated,
        contaminated,
        clean,
        clean,
        clean,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df, "text") == ["clean", None, "", "?!"]


def test_detects_short_items_and_items_without_spaces(spark):
    chinese = "谁在一九二八年首先发现了青霉素并且因此获得了诺贝尔奖"
    items = [
        "Who discovered penicillin first?",
        "Xylophagous",
        "too short",
        chinese,
        random_text(0, 9),
    ]
    texts = [
        f"{random_text(n, 30 + n)}, {item} {random_text(-n, n)}"
        for n, item in enumerate(items, 1)
    ]
    texts += [f"请问{chinese[:-2]}呢", "Who discovered penicillin? First", "too short"]
    texts += [
        "who first discovered penicillin",
        "short too",
        chinese[:12],
        "xylophagously",
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_by_id(leaks_df, "doc_id", "item_id", "start") == [
        *((n, n, 31 + n) for n in range(5)),
        *((5, 3, 2), (6, 0, 0), (7, 2, 0)),
    ]


def test_empty_tables(spark):
    texts = [random_text(0, 20)]
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, texts)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, texts), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_flags_all_documents_containing_verbatim_items(spark, data_dir):
    items = [row.text for row in load(spark, data_dir, "benchmark").collect()]
    texts = collect_by_id(load(spark, data_dir, "documents"), "text")
    flags = collect_by_id(benchmark_leaks(spark, data_dir), "contaminated")
    contains_item = [any(item in text for item in items) for text in texts]
    assert any(contains_item) and all(
        flag for flag, has_item in zip(flags, contains_item) if has_item
    )
    assert sum(flags) <= 1.1 * sum(contains_item)
