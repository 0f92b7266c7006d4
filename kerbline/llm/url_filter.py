"""Classify pages by URL using host and path rules, falling back to a weighted term blocklist."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbline.llm.tables import unique_column_name, with_struct_fields
from kerbline.llm.words import ascii_lower
from kerbline.operators.frames import create_small_dataframe
from kerbline.operators.joins import estimate_fixed_width_bytes, lookup_join
from kerbline.session import distribute_package

# Capped because a host's rules are stored in a single row and terms are sent to every task.
MAX_RULES_PER_HOST = 10_000
MAX_TERMS = 1_000_000

# Terms that are enough on their own to flag an adult, gambling, drug or piracy site.
STRICT_TERMS = frozenset(
    "camgirl camgirls cialis hentai keygen levitra porn porno sexcam viagra warez xxx".split()
)
# Terms that also appear on legitimate sites, weighted by the strength of the signal.
SOFT_TERMS = {
    **dict.fromkeys(
        "betting casino erotic escort escorts gambling nude pills spam".split(), 0.8
    ),
    **dict.fromkeys(
        "adult bets jackpot payday poker roulette sex sexy slots".split(), 0.7
    ),
    **dict.fromkeys(
        "bet crack dating loans lottery pharmacy replica torrent webcam".split(), 0.5
    ),
    **dict.fromkeys("ads bonus buy cash cheap free girls hot win".split(), 0.3),
}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RANKED_RULE_TYPE = "struct<rank:int,verdict:string,host:string,path:string>"
_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least `min_soft_terms` distinct soft
    terms with a total weight of at least `min_soft_weight`.
    """

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    def __post_init__(self):
        terms = [*self.strict, *self.soft]
        if not 0 < len(terms) <= MAX_TERMS or not all(
            t and t == t.lower() for t in terms
        ):
            raise ValueError(
                f"A vocabulary needs 1 to {MAX_TERMS} terms, all in lower case."
            )

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def hits(
        self, automaton: ahocorasick.Automaton, url: str
    ) -> tuple[list, list, float]:
        """Return the URL's distinct strict terms, distinct soft terms and total soft weight."""
        terms = sorted(_find_delimited_terms(automaton, unquote(url).lower()))
        soft_terms = [term for term in terms if term in self.soft]
        soft_weight = round(sum(self.soft[term] for term in soft_terms), 9)
        return [term for term in terms if term in self.strict], soft_terms, soft_weight


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `strict_terms`, `soft_terms` and `soft_weight`.

    The host is the part of `url` between the first `://` and the next `/`, `?` or `#`, with ASCII
    letters lowercased. The path follows it, up to a `?` or `#`. The longest matching rule sets the
    verdict, 'allow' or 'block', with ties going to the rule listed first. If no rule matches,
    `rule` is null and the vocabulary is applied to the full percent-decoded, lowercased URL.

    A URL that is null or has no `://` gets an empty host and path, and null URLs are allowed. URLs
    are never truncated. Rows are classified independently, including duplicates. Other columns are
    preserved unless they share a name with an added column, and empty input gives empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("The verdict of a rule is 'allow' or 'block'.")

    @arrow_udf(from_arrow_type(_TERM_MATCHES_TYPE))
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = vocabulary.automaton()
        for urls in batches:
            yield pa.array(
                [vocabulary.hits(automaton, u or "") for u in urls.to_pylist()],
                _TERM_MATCHES_TYPE,
            )

    def extract_url_part(group_index: int) -> Column:
        return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group_index)

    distribute_package(pages.sparkSession)
    pages = pages.withColumns(
        {"host": ascii_lower(extract_url_part(1)), "path": extract_url_part(2)}
    )
    pages = with_struct_fields(
        _with_longest_rule(pages, rules), find_terms(make_valid_utf8("url"))
    )
    is_blocked_by_terms = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    verdict = coalesce(
        "rule.verdict", when(is_blocked_by_terms, "block").otherwise("allow")
    )
    return pages.withColumns(
        {"rule": concat("rule.host", "rule.path"), "verdict": verdict}
    )


def _with_longest_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching rule as `rule`.

    Runs one join on the host suffix per distinct dot count among the rule hosts, so a URL is
    compared only with the rules for its own domains, regardless of the total number of rules.
    """
    rules_by_dot_count = defaultdict(lambda: defaultdict(list))
    for rank, rule in enumerate(
        sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ):
        host_rules = rules_by_dot_count[rule.host.count(".")][rule.host]
        host_rules.append((rank, *rule))
        if len(host_rules) > MAX_RULES_PER_HOST:
            raise ValueError(f"{rule.host} has more than {MAX_RULES_PER_HOST} rules.")
    n_bytes = sum(
        estimate_fixed_width_bytes(1, 12) + len((2 * host + path).encode())
        for _, host, path in rules
    )
    rules_column = unique_column_name(pages)
    schema = f"domain string, {rules_column} array<{_RANKED_RULE_TYPE}>"
    best_match = get(
        F.filter(rules_column, lambda rule: col("path").startswith(rule["path"])), 0
    )
    pages = pages.withColumn("rule", lit(None).cast(_RANKED_RULE_TYPE))
    for n_dots, rules_by_host in rules_by_dot_count.items():
        rules_df = create_small_dataframe(
            pages.sparkSession, rules_by_host.items(), schema
        )
        domain = substring_index("host", ".", -n_dots - 1)
        pages = lookup_join(pages, rules_df, {"domain": domain}, lookup_bytes=n_bytes)
        pages = pages.withColumn("rule", least("rule", best_match)).drop(rules_column)
    return pages


def _find_delimited_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return the terms that form a whole word, alone or concatenated with other terms.

    For example, 'freebets' matches 'free' and 'bets', but 'essex' does not match 'sex'.
    """
    matches = [
        (last_index + 1 - len(term), last_index + 1, term)
        for last_index, term in automaton.iter(url)
    ]
    ends, starts = set(), set()
    left_anchored, terms = [], set()
    for start, end, term in matches:
        if start in ends or not url[start - 1 : start].isalpha():
            ends.add(end)
            left_anchored.append((start, end, term))
    for start, end, term in reversed(left_anchored):
        if end in starts or not url[end : end + 1].isalpha():
            starts.add(start)
            terms.add(term)
    return terms
