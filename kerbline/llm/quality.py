"""Rejecting documents whose statistics are outliers among their peers, in built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    zip_with,
)

from kerbline.llm.robust import RobustCovarianceEstimator
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_if_small,
    broadcast_or_salted_join,
    row_key,
    exclude_documents,
)
from kerbline.llm.words import WORD_PATTERN, split_words
from kerbline.sources.folders import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Per share among the statistics: its part, its whole, and the independent trials behind it. Digits
# come by the word, and a repetition covers at least two windows of three words.
RATIO_FEATURES = {
    "short_words": ("n_short_words", "n_words", "n_words"),
    "capitals": (
        "n_marks - n_symbols - n_digits - n_stops",
        "word_chars",
        "word_chars",
    ),
    "stops": ("n_stops", "word_chars", "word_chars"),
    "symbols": ("least(n_symbols, n_words)", "n_words", "n_words"),
    "digits": ("n_digits", "word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words", "n_words / 6"),
    "repeated_lines": ("n_dup_lines", "n_lines", "n_lines"),
}
SHORT_WORD_CHARS = 3
# Statistics are rounded to this many steps per unit, which makes their sums exact in any order.
QUANTIZATION_SCALE = 1024


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 6.0,
    support: float = 0.75,
    prior_rows: float = 20,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Per row of `docs`: `doc_id`, the `COUNTS`, `base_failed`, `kept`, `distance` and `row_key`.

    A document fails the base rules with fewer than `min_words` words, or if more than
    `max_repeat_percent` of them lie in three-word windows that it repeats. The others are measured
    by the Mahalanobis `distance` of their mean word length and `SHARES` from a minimum-covariance-
    determinant fit to all of their language and source, and are kept up to `max_distance`. That fit
    is shrunk towards the language's, and the language's towards that of the corpus, as if the wider
    fit were `prior_rows` further documents. So a small source is judged mostly like its language,
    with no step in size.

    Counts vary by chance, the more the shorter a text is. So no fit is tighter than that noise is
    in the corpus's own texts, and a squared distance is scaled by n / (n + m) for a text of n
    words, where m is the harmonic mean of all n.

    A null text has no words. Texts count whole, whatever their length. A null `lang` or `source` is
    a value like any other. Every row counts, whatever its id, and repeated rows get equal results.
    Other columns are ignored, and no rows give no rows.
    """
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    measured = _compute_text_statistics(docs).withColumn(
        "base_failed", (n_words < min_words) | too_repetitive
    )
    cohorts = array(_cohort_key("lang", "source"), _cohort_key("lang"), _cohort_key())
    with TempWorkspace() as work:
        measured = work.store(measured, "statistics")
        points = measured.filter("NOT base_failed")
        typical_words, floors = _estimate_sampling_noise(points)
        model = RobustCovarianceEstimator(floors, support)
        points = points.withColumn("cohort", explode(cohorts))
        fits = broadcast_if_small(work.store(model.fit(points, 1, work), "best-fits"))

        measured = measured.withColumn("peers", _cohort_key("lang", "source"))
        groups = measured.groupBy("peers", "lang", "source").agg(
            count("*").alias("n_rows")
        )
        nearest = (
            groups.select(
                "peers", "n_rows", posexplode(cohorts).alias("breadth", "cohort")
            )
            .join(fits, "cohort")
            .groupBy("peers", "n_rows")
            .agg(
                *(
                    _shrinkage_estimate(name, prior_rows).alias(name)
                    for name in ("centre", "precision")
                )
            )
        )
        nearest = work.store(nearest, "peer-fits")
        judged = broadcast_or_salted_join(
            measured, nearest, "peers", col("row_key"), "left"
        )
        passed = ~col("base_failed")
        distance = sqrt(model.squared_distance() * n_words / (n_words + typical_words))
        judged = judged.withColumn("distance", when(passed, distance))
        kept = (passed & (col("distance") <= max_distance)).alias("kept")
        result = judged.select(
            "doc_id", *COUNT_COLUMNS, "base_failed", kept, "distance", "row_key"
        )
        return materialize(result, "quality")


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """The documents, with all their columns, that `judge_quality` keeps."""
    return exclude_documents(
        docs, evaluate_quality(docs, **settings).filter("NOT kept")
    )


def _estimate_sampling_noise(measured: DataFrame) -> tuple[int, dict[str, float]]:
    """The harmonic mean of the word counts, and the deviation that chance gives each statistic.

    The logarithm of a count has a variance of 1 / count, and the arcsine of a share's root has one
    of 1 / (4 * trials), whatever the share.
    """
    inverses = {"word_length": "word_chars"}
    inverses |= {
        name: f"4 * {trials}" for name, (_, _, trials) in RATIO_FEATURES.items()
    }
    means = (
        f"coalesce(avg(1 / greatest({n}, 1)), 1)"
        for n in ("n_words", *inverses.values())
    )
    per_word, *variances = measured.selectExpr(*means).first()
    deviations = (
        max(round(QUANTIZATION_SCALE * variance**0.5), 1) / QUANTIZATION_SCALE
        for variance in variances
    )
    return round(1 / per_word), dict(zip(inverses, deviations))


def _shrinkage_estimate(name: str, prior_rows: float) -> Column:
    """An aggregate: an array of the widest cohort's fit, moved towards each narrower one's."""
    fits = sort_array(collect_list(struct("breadth", "n_points", name)), asc=False)

    def narrowed(wider: Column, fit: Column) -> Column:
        trust = fit["n_points"] / (fit["n_points"] + prior_rows)
        return zip_with(wider, fit[name], lambda old, own: old + trust * (own - old))

    return aggregate(fits, fits[0][name], narrowed)


def _cohort_key(*columns: str) -> Column:
    """A name for the documents that agree in some columns, nulls included."""
    values = [col(name).cast("string") for name in columns]
    parts = [coalesce(concat(length(v), lit(":"), v), lit("-")) for v in values]
    return concat(lit("/"), *parts)


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    """The `COUNTS` of each text, and its statistics on scales where their spread is about even."""
    keys = ["doc_id", "lang", "source", "row_key"]
    text = coalesce("text", lit(""))
    parts = docs.select(
        *keys[:-1],
        row_key(docs).alias("row_key"),
        split_words("text").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[^#*$%&|<>0-9.,;:!?\p{Lu}]+", "").alias("marks"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("marks", lit("[#*$%&|<>]")),
        "n_digits": regexp_count("marks", lit("[0-9]")),
        "n_stops": regexp_count("marks", lit("[.,;:!?]")),
        "n_short_words": size(
            F.filter("words", lambda w: length(w) <= SHORT_WORD_CHARS)
        ),
        "n_marks": length("marks"),
        "n_lines": size("lines"),
        "n_dup_lines": _count_adjacent_duplicates("lines"),
        "n_repeat_words": _count_repeated_words("windows"),
    }
    parts = parts.withColumns(
        {"windows": _sorted_trigrams("words"), "lines": sort_array("lines")}
    )
    counted = parts.select(
        *keys, *(n.cast("long").alias(name) for name, n in counts.items())
    )

    def share(part: str, whole: str) -> Column:
        return expr(f"asin(sqrt(({part}) / greatest({whole}, 1)))")

    statistics = {
        "word_length": expr("ln(greatest(word_chars, 1) / greatest(n_words, 1))"),
        **{
            name: share(part, whole)
            for name, (part, whole, _) in RATIO_FEATURES.items()
        },
    }
    on_grid = [
        (rint(value * QUANTIZATION_SCALE) / QUANTIZATION_SCALE).alias(name)
        for name, value in statistics.items()
    ]
    return counted.select(*keys, *COUNT_COLUMNS, "n_lines", *on_grid)


def _count_adjacent_duplicates(items: str) -> Column:
    return expr(f"size(filter({items}, (item, at) -> item = get({items}, at - 1)))")


def _sorted_trigrams(words: str) -> Column:
    """The hash and start of each three-word window, with equal windows next to each other."""
    window = f"xxhash64({words}[at], {words}[at + 1], {words}[at + 2])"
    windows = (
        f"transform(sequence(0, size({words}) - 3), at -> struct({window} AS hash, at))"
    )
    return when(size(words) >= 3, sort_array(expr(windows)))


def _count_repeated_words(windows: str) -> Column:
    """How many words lie in a window that equals one of its neighbours in the sorted list."""
    neighbours = f"get({windows}, i - 1).hash, get({windows}, i + 1).hash"
    repeated = f"filter({windows}, (own, i) -> own.hash IN ({neighbours}))"
    covered = f"flatten(transform({repeated}, own -> sequence(own.at, own.at + 2)))"
    return coalesce(array_size(array_distinct(expr(covered))), lit(0))
