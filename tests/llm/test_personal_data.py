"""Tests for PII detection and redaction. All addresses, numbers and codes are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

from kerbline.llm.bootstrap import BootstrapConfig
from kerbline.llm.mentions import find_mentions
from kerbline.llm.personal_data import find_personal_data, redact, with_spans
from kerbline.llm.queries import load, personal_data_spans
from kerbline.llm.tables import TempWorkspace
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import collect_by_id, make_documents_df, with_conflicting_columns
from tests.support import get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    )
    return [span for _, _, span in spans]


def reference_beliefs(
    mentions: set[tuple], seeds: set[str], n_rounds: int
) -> dict[str, int]:
    contexts = defaultdict(list)
    instances_by_pattern = defaultdict(set)
    for instance, (second_prev_word, prev_word, next_word) in mentions:
        contexts[instance].append(
            {f"{prev_word} _", f"{second_prev_word} {prev_word} _", f"_ {next_word}"}
        )
        for pattern in contexts[instance][-1]:
            instances_by_pattern[pattern].add(instance)
    beliefs = dict.fromkeys(seeds, 1000)
    for _ in range(n_rounds):
        new_beliefs = {}
        for pattern, instances in instances_by_pattern.items():
            n = len(instances)
            precision = (
                sum(beliefs.get(instance, 0) for instance in instances)
                / 1000
                / len(instances)
            )
            margin = 1.96 * math.sqrt(
                precision * (1 - precision) / n + 1.96**2 / (4 * n * n)
            )
            wilson_lower = math.floor(
                1000 * (precision + 1.96**2 / (2 * n) - margin) / (1 + 1.96**2 / n)
            )
            for instance in instances if wilson_lower >= 500 else ():
                if 4 * sum(pattern in c for c in contexts[instance]) >= len(
                    contexts[instance]
                ):
                    new_beliefs[instance] = max(
                        wilson_lower, new_beliefs.get(instance, 0)
                    )
        beliefs = new_beliefs | dict.fromkeys(seeds, 1000)
    return beliefs


def test_rule_based_spans_match_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..+ -()1909aZ_%é😀\n",
        "255",
        "256",
        "0007",
        "9" * 12,
        "10.0.0.1",
        "a@b.c",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0101",
        "0" * 14,
        "+00000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        *collect_by_id(load(spark, data_dir, "documents"), "text"),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected in zip(rows, map(plain_spans, texts), strict=True):
        counts = [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("likely_")
        ] == expected


def test_bootstrap_iteratively_learns_new_identifiers_and_patterns(spark):
    seed_texts = [f"Please call +1 202 555 01{n:02d} today" for n in range(90)]
    local_phone_texts = [f"Please call 555-02{n:02d} today" for n in range(20)]
    pager_texts = [f"Her pager: 555 02{n:02d}" for n in range(20)]
    badge_texts = [f"Badge EMP-10{n}" for n in range(10)]
    order_texts = [f"Order no. 700-00{n:02d} shipped" for n in range(30)]
    date_texts = [
        "Please call 2024-01-01",
        *(f"{word} 2024-01-01" for word in "abcdefgh"),
    ]
    texts = [
        "Her pager: PG77421",
        *seed_texts,
        *local_phone_texts,
        *pager_texts,
        *badge_texts,
        *order_texts,
        *date_texts,
    ]
    docs_df = make_documents_df(spark, texts)
    badges = [(f"emp-10{n}", "badge") for n in range(9)]
    seeds_df = create_small_dataframe(
        spark, [*badges, (None, None)], "value string, kind string"
    )
    spans_df, patterns_df = find_personal_data(docs_df, seeds_df)
    assert collect_by_id(redact(docs_df, spans_df), "text") == [
        "Her pager: [LIKELY_PHONE]",
        *["Please call [PHONE] today"] * 90,
        *["Please call [LIKELY_PHONE] today"] * 20,
        *["Her pager: [LIKELY_PHONE]"] * 20,
        *["Badge [LIKELY_BADGE]"] * 10,
        *order_texts,
        *date_texts,
    ]
    confidence = dict(patterns_df.select("pattern", "confidence").collect())
    assert 1 > confidence["call _"] > confidence["pager _"] >= 0.5
    assert "no _" not in confidence


def test_bootstrap_scores_match_reference(spark, no_broadcasts):
    rng = random.Random(1)

    def make_context(instance_id: int) -> tuple[str, ...]:
        return tuple(
            str((instance_id + rng.randint(0, 90)) // width) for width in (200, 50, 70)
        )

    mentions = [
        (f"i{n}", make_context(n))
        for n in range(600)
        for _ in range(rng.choice([1, 2, 9]))
    ]
    seeds = {f"i{n}" for n in range(600) if rng.random() > n / 500}
    mentions_df = create_small_dataframe(
        spark, mentions, "instance string, context array<string>"
    )
    seeds_df = create_small_dataframe(
        spark, [(seed, "phone") for seed in seeds], "instance string, kind string"
    )
    with TempWorkspace() as workspace:
        instances_df = (
            BootstrapConfig(max_rounds=2)
            .learn(mentions_df, seeds_df, workspace)
            .instances
        )
        actual = dict(instances_df.select("instance", "belief").collect())
    assert actual == reference_beliefs(set(mentions), seeds, 2)
    assert (
        len(seeds) < len(reference_beliefs(set(mentions), seeds, 1)) < len(actual) < 600
    )


def test_bootstrap_ignores_banned_patterns(spark):
    seeds = [f"seed{i}" for i in range(20)]
    mentions = [
        (name, [None, word, None])
        for word in ("call", "the")
        for name in (*seeds, word)
    ]
    mentions_df = create_small_dataframe(
        spark, mentions, "instance string, context array<string>"
    )
    seeds_df = create_small_dataframe(
        spark, [(seed, "phone") for seed in seeds], "instance string, kind string"
    )
    with TempWorkspace() as workspace:
        result = BootstrapConfig(max_rounds=1, banned_patterns={"the _"}).learn(
            mentions_df, seeds_df, workspace
        )
        assert [row.pattern for row in result.patterns.collect()] == ["call _"]
        assert {row.instance for row in result.instances.collect()} == {*seeds, "call"}


def test_handles_edge_case_rows_overlapping_spans_and_pathological_texts(spark):
    pathological_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "1." * 3 + "x." * 100_000,
    ]
    many_emails = "\ufeff😀 a@b.cc " * 20_000
    long_email = "a@" + "b." * 100_000 + "c"
    rows = [(None, "a@b.cc"), (1, "é 10.0.0.1"), (1, "é 10.0.0.1"), (2, None), (3, "")]
    rows += [
        (4, "+00000000000000@x.y!"),
        (5, many_emails),
        (6, long_email),
        *enumerate(pathological_texts, 7),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    spans_df = find_personal_data(docs_df).spans
    redacted_df = redact(docs_df, spans_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_id(redacted_df, "text") == [
        *("[EMAIL]", "é [IP]", "é [IP]", None, "", "[EMAIL]!"),
        *("\ufeff😀 [EMAIL] " * 20_000, "[EMAIL]", *pathological_texts),
    ]
    span_lists = collect_by_id(
        with_spans(docs_df, spans_df).where("doc_id IN (1, 2, 4)"), "spans"
    )
    overlapping = [(0, "email", 19), (0, "phone", 15), (1, "card", 15)]
    assert span_lists == [[(2, "ip", 10)], [(2, "ip", 10)], [], overlapping]


def test_empty_input_returns_empty_tables_and_plan_has_no_python_udfs(spark):
    docs_df = make_documents_df(spark, [])
    assert all(df.isEmpty() for df in find_personal_data(docs_df))
    assert not re.findall(
        "Python|Arrow|Pandas",
        get_physical_plan(find_mentions(make_documents_df(spark, ["a"]))),
    )
