import random
import re
from collections.abc import Iterator

import pytest

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import PAGE_SCHEMA, collect_by_id, with_conflicting_columns

# These URLs are synthetic test data.
EXPECTED_VERDICTS = {
    "http://example.org/xxx/1": "block",
    "http://example.org/?q=%50ORN": "block",
    "http://casino-win.example.org/": "block",
    "http://freebets24.example.org/": "block",
    "http://example.org/casino/casino/casino": "allow",
    "http://example.org/free-hot-ads": "allow",
    "http://essex.example.org/alphabet/windows/adulthood": "allow",
    "http://example.org/specialist/maxxx": "allow",
    "http://viagra.example.com/de/": "allow",
    "http://example.com/en/news": "block",
    "http://www.example.com/en/news": "allow",
    "http://example.net/es/": "block",
    "viagra": "block",
    "http://example.org/" + "a-" * 200_000 + "warez": "block",
    "": "allow",
    None: "allow",
}


def make_pages_df(spark, urls):
    return create_small_dataframe(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )


def test_rules_take_precedence_over_strict_and_soft_terms(spark):
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, EXPECTED_VERDICTS)), URL_RULES
    )
    assert collect_by_id(classified_df, "verdict") == list(EXPECTED_VERDICTS.values())
    assert collect_by_id(classified_df, "strict_terms", "soft_terms", "soft_weight")[
        1:4
    ] == [
        (["porn"], [], 0),
        ([], ["casino", "win"], 1.1),
        ([], ["bets", "free"], 1.0),
    ]


def test_custom_vocabulary_and_rule_tie_breaking(spark):
    vocabulary = UrlVocabulary(frozenset(), {"a": 1, "b": 1, "c": 1}, min_soft_terms=3)
    rules = [UrlRule("block", "x"), UrlRule("allow", "x")]
    classified_df = classify_urls(
        make_pages_df(spark, ["h://y/a/b", "h://y/cab", "h://x/"]), rules, vocabulary
    )
    assert collect_by_id(classified_df, "rule", "verdict") == [
        (None, "allow"),
        (None, "block"),
        ("x/", "block"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**30, 0])
def test_large_rule_set_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("kerbline.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "c", ""], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(rng.choices("uv/", k=rng.randint(0, 3)))

    def match_brute_force(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        return (best.host + best.path, best.verdict) if best else (None, "allow")

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *make_host_and_path(3))
        for _ in range(60)
    ]
    extra_rules = [UrlRule("block", f"site{n}.a") for n in range(20_000)]
    url_parts = [make_host_and_path(5) for _ in range(1000)] + [("a.b", "/u")] * 500
    pages = make_pages_df(
        spark, [f"h://{host}{path}" for host, path in [*url_parts, ("site7.a", "/")]]
    )
    expected = [match_brute_force(*parts) for parts in url_parts] + [
        ("site7.a/", "block")
    ]
    assert (
        collect_by_id(classify_urls(pages, rules + extra_rules), "rule", "verdict")
        == expected
    )


def test_null_ids_duplicate_rows_and_empty_input(spark):
    pages = create_small_dataframe(spark, [(None, "h://xxx/", None)] * 2, PAGE_SCHEMA)
    assert collect_by_id(classify_urls(pages), "verdict") == ["block", "block"]
    assert classify_urls(pages.limit(0)).collect() == []


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError, match="lower case"):
        UrlVocabulary(frozenset({"Loud"}))
    with pytest.raises(ValueError, match="'allow'"):
        classify_urls(make_pages_df(spark, []), [UrlRule("deny", "x")])


def test_terms_match_brute_force_word_segmentation(spark):
    vocabulary = UrlVocabulary(
        frozenset({"abba"}), {"ab": 0.5, "ba": 0.5, "aab": 0.3, "bb": 0.9}
    )

    def iter_segmentations(token: str) -> Iterator[list[str]]:
        yield from [] if token else [[]]
        for term in filter(token.startswith, [*vocabulary.strict, *vocabulary.soft]):
            yield from (
                [term, *rest] for rest in iter_segmentations(token[len(term) :])
            )

    rng = random.Random(0)
    urls = [
        "".join(rng.choices("aaabbbc/1", k=rng.randint(0, 16))) for _ in range(3000)
    ]
    pages = create_small_dataframe(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    results = collect_by_id(
        classify_urls(pages, (), vocabulary), "strict_terms", "soft_terms", "verdict"
    )
    for url, (strict, soft, verdict) in zip(urls, results, strict=True):
        terms = {
            term
            for token in re.findall("[a-z]+", url)
            for segments in iter_segmentations(token)
            for term in segments
        }
        is_blocked = "abba" in terms or sum(map(vocabulary.soft.get, terms)) >= 1
        assert ({*strict, *soft}, verdict) == (
            terms,
            "block" if is_blocked else "allow",
        )
