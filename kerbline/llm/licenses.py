"""Detect license notices using a positional inverted index of each template's rarest words."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbline.llm.batches import prepare_tasks
from kerbline.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from kerbline.llm.tables import with_struct_fields

# The total length of the templates is capped because the index is broadcast.
MAX_TEMPLATE_WORDS = 5_000_000
# Number of key phrase words indexed per template.
N_INDEXED_WORDS = 3
# Maximum distance of a word from its template position, to allow for names, years and typos.
POSITION_TOLERANCE = 3
# Maximum relative difference between a full license text's length and its template's `n_words`.
LENGTH_TOLERANCE = 0.2

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_MATCH_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "start": pa.int64(),
    "score": pa.float64(),
}
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `n_words`, the `matches` in `text`, their distinct sorted `labels` and the best `score`.

    A word is a sequence of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Each
    match has `template` (its index in `templates`), `label`, `start` (the zero-based word offset of
    its first key phrase) and `score` (the IDF-weighted fraction of template words found near their
    expected positions), which must be at least `min_score`. Licenses reference each other, so
    inside a full license text only its title and the `BASE_TEMPLATES` match.

    Null or empty text has no words, no matches and a score of 0. Texts are never truncated, and
    overlapping matches are all reported. Rows are scanned independently, including duplicates.
    Other columns pass through unless an added column has the same name. Empty input returns no rows.
    """
    prepare_tasks(docs.sparkSession)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_score)
    )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        tokenized = (
            _words(text.as_py() or b"") for text in texts.cast(pa.large_binary())
        )
        return pa.array(
            [(len(words), broadcast_index.value.matches(words)) for words in tokenized],
            _SCAN_RESULT_TYPE,
        )

    return with_struct_fields(docs, scan("text")).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


class TemplateIndex:
    """Positional inverted index of the highest-IDF words in each template's key phrases."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_score: float):
        self._min_score = min_score
        self._templates = list(templates)
        self._words = [_words(template.text.encode()) for template in templates]
        if not all(self._words) or sum(map(len, self._words)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Each template needs a word, and all at most {MAX_TEMPLATE_WORDS}."
            )
        self._phrases = [
            list(_parse_key_phrases(template.text)) for template in templates
        ]
        doc_frequency = Counter(word for words in self._words for word in set(words))
        self._idf = {
            word: math.log1p(len(templates) / n) for word, n in doc_frequency.items()
        }
        self._postings, self._rare = defaultdict(list), []
        for template_id, phrases in enumerate(self._phrases):
            terms = [
                (w, pos)
                for start, phrase in phrases
                for pos, w in enumerate(phrase, start)
            ]
            self._rare.append(
                sorted(terms, key=lambda term: -self._idf[term[0]])[:N_INDEXED_WORDS]
            )
            for word, _ in self._rare[-1]:
                self._postings[word].append(template_id)

    def matches(self, words: list[bytes]) -> list[tuple[int, str, int, float]]:
        """Return the verified matches in a tokenized text, ordered by start position."""
        scores = {}
        for template_id, origin in self._alignments(words):
            starts = [
                _find_nearest_phrase(words, phrase, origin + pos)
                for pos, phrase in self._phrases[template_id]
            ]
            if None not in starts:
                match_key = starts[0], template_id
                scores[match_key] = max(
                    scores.get(match_key, 0), self._score(words, template_id, origin)
                )
        matches, license_end = [], 0
        for (start, template_id), score in sorted(scores.items()):
            template = self._templates[template_id]
            if score >= self._min_score and (
                start >= license_end or template in BASE_TEMPLATES
            ):
                matches.append((template_id, template.label, start, score))
                license_end = max(
                    license_end, _find_license_end(words, template, start)
                )
        return matches

    def _alignments(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (template id, origin) where all indexed words occur near their expected offsets."""
        matched_words = self._postings.keys() & words
        hit_counts = Counter(
            template_id
            for word in matched_words
            for template_id in self._postings[word]
        )
        candidates = [
            template_id
            for template_id, n in hit_counts.items()
            if n == len(self._rare[template_id])
        ]
        positions = defaultdict(set)
        for pos, word in enumerate(words if candidates else ()):
            if word in matched_words:
                positions[word].add(pos)
        for template_id in candidates:
            (rarest_word, offset), *other_terms = self._rare[template_id]
            for origin in (pos - offset for pos in positions[rarest_word]):
                if not any(
                    positions[word].isdisjoint(_nearby_positions(origin + pos))
                    for word, pos in other_terms
                ):
                    yield template_id, origin

    def _score(self, words: list[bytes], template_id: int, origin: int) -> float:
        weights = [self._idf[word] for word in self._words[template_id]]
        matched_weights = (
            weight
            for pos, (word, weight) in enumerate(
                zip(self._words[template_id], weights), origin
            )
            if word
            in words[
                max(pos - POSITION_TOLERANCE, 0) : max(pos + POSITION_TOLERANCE + 1, 0)
            ]
        )
        return math.fsum(matched_weights) / math.fsum(weights)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _parse_key_phrases(text: str) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the word offset and the words of each key phrase."""
    position = 0
    for index, part in enumerate(
        re.split("[{}]", text if "{" in text else f"{{{text}}}")
    ):
        words = _words(part.encode())
        if index % 2:
            yield position, words
        position += len(words)


def _find_license_end(words: list[bytes], template: LicenseTemplate, start: int) -> int:
    """Return the end offset of the license whose title is at `start`, or 0 if it is incomplete."""
    closing = _words(template.closing.encode())
    tolerance = int(LENGTH_TOLERANCE * template.n_words)
    ends = range(
        start + template.n_words - tolerance, start + template.n_words + tolerance
    )
    return next((end for end in ends if words[end - len(closing) : end] == closing), 0)


def _nearby_positions(position: int) -> range:
    return range(
        max(position - POSITION_TOLERANCE, 0), position + POSITION_TOLERANCE + 1
    )


def _find_nearest_phrase(
    words: list[bytes], phrase: list[bytes], expected_start: int
) -> int | None:
    """Return the phrase's start nearest to `expected_start`, or None if none is within tolerance."""
    starts = (
        pos
        for pos in _nearby_positions(expected_start)
        if words[pos : pos + len(phrase)] == phrase
    )
    return min(starts, key=lambda pos: abs(pos - expected_start), default=None)
