"""Where texts mention personal data or anything shaped like an identifier, in built-in expressions.

The expressions never give back what they have taken and start only at the beginning of a run, so
their time is linear and their stack flat, whatever a text holds.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    translate,
    try_element_at,
    unhex,
    when,
)

from kerbline.llm.tables import row_key


class Detector(NamedTuple):
    """A regular expression, and an SQL condition on the `value` and the `digits` of a match."""

    pattern: str
    check: str


_LUHN_SUM_SQL = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(IF(
    place % 2 = 1,
    substr(digits, -place, 1),
    translate(substr(digits, -place, 1), '0123456789', '0246813579'))))"""

# The kinds of personal data that their form alone gives away.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": Detector(
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length(digits) BETWEEN 14 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 10 AND 15"),
}

# Whatever might be an identifier. Only its context can tell.
CANDIDATE_KIND = "candidate"
_OBFUSCATED_AT_PATTERN = r"[\[(]at[\])]"
_CANDIDATE_PATTERNS = {
    "spelled address": rf"(?<![\w.])[\w.]++ ?{_OBFUSCATED_AT_PATTERN} ?[\w-]++"
    r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    "hexadecimal groups": r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,}+",
    "code or handle": r"(?<![\w@.%+-])(?=[\w.%+-]*?[0-9@])(?=[\w.%+-]*?[A-Za-z@])"
    r"[\w@]++(?:[.%+-]++[\w@]++)*+",
    "grouped number": r"\+?(?:\([0-9]++\) ?)?[0-9]++(?:(?: ?\([0-9]++\) ?|[ ./-])[0-9]++)*+",
}
_CANDIDATE_DETECTOR = Detector(
    "|".join(_CANDIDATE_PATTERNS.values()),
    f"length(value) >= 6 AND (length(digits) >= 3 OR value RLIKE r'@|{_OBFUSCATED_AT_PATTERN}')",
)
# The words next to a candidate are taken from this many characters on either side.
CONTEXT_CHARS = 48


def find_mentions(docs: DataFrame) -> DataFrame:
    """The matches that pass their check: `doc_id`, `row_key`, `kind`, `start` and `end`.

    Places count code points, and ends are exclusive. A `CANDIDATE` also has its `instance`, the
    `context` of two words before and one after it, and the kind of a detected span that it is
    `part_of`, if any. Rows that are equal in id and text give their mentions once.
    """
    detectors = DETECTORS | {CANDIDATE_KIND: _CANDIDATE_DETECTOR}
    scans = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("before"),
        )
        for kind, (pattern, _) in detectors.items()
    )
    suspects = docs.filter(col("text").rlike(f"[0-9@]|{_OBFUSCATED_AT_PATTERN}"))
    keyed = suspects.select("doc_id", row_key(suspects).alias("row_key"), "text")
    lists = keyed.select("doc_id", "row_key", inline(array(*scans))).filter(
        "size(value) > 0"
    )
    lists = lists.withColumn("after", F.slice("before", 2, size("value")))
    matches = lists.select(
        *lists.columns[:3], posexplode(arrays_zip(*lists.columns[3:]))
    )
    matches = matches.select(*lists.columns[:3], "pos", "col.*").filter(
        "value IS NOT NULL"
    )

    checks = " ".join(
        f"WHEN '{kind}' THEN {check}" for kind, (_, check) in detectors.items()
    )
    is_candidate = col("kind") == CANDIDATE_KIND
    sides = right("before", lit(CONTEXT_CHARS)), left("after", lit(CONTEXT_CHARS))
    before, after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in sides
    )
    context = array(
        *(try_element_at(before, lit(at)) for at in (-2, -1)), get(after, 0)
    )
    narrow = matches.withColumn(
        "digits", regexp_replace("value", "[^0-9]+", "")
    ).select(
        *lists.columns[:3],
        "pos",
        length("before").alias("gap"),
        length("value").alias("length"),
        expr(f"CASE kind {checks} END AS passes"),
        when(is_candidate, hash_identifier("value")).alias("instance"),
        when(is_candidate, context).alias("context"),
    )
    return _with_overlaps(_with_offsets(narrow.distinct().repartition("row_key")))


def hash_identifier(value: str) -> Column:
    """Sixteen bytes for an identifier, whatever its case and its grouping."""
    return unhex(md5(translate(lower(value), " ()-", "")))


def _with_offsets(matches: DataFrame) -> DataFrame:
    """A match ends where the gaps and the matches up to it do, the failing ones included."""
    so_far = Window.partitionBy("row_key", "kind").orderBy("pos")
    placed = matches.withColumn("end", F.sum(col("gap") + col("length")).over(so_far))
    return placed.filter("passes").selectExpr(
        "doc_id",
        "row_key",
        "kind",
        "end - length AS start",
        "end",
        "instance",
        "context",
    )


def _with_overlaps(mentions: DataFrame) -> DataFrame:
    """Add `part_of`, from the detected span that reaches furthest of those begun before an end."""
    is_detected = col("kind") != CANDIDATE_KIND
    moment = when(is_detected, col("start")).otherwise(col("end"))
    begun = Window.partitionBy("row_key").orderBy(moment, is_detected)
    furthest = F.max(when(is_detected, struct("end", "kind"))).over(begun)
    overlaps = ~is_detected & (furthest["end"] > col("start"))
    return mentions.withColumn("part_of", when(overlaps, furthest["kind"]))
