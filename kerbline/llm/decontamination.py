"""Benchmark contamination detection with SimHash and shingles, using only built-in expressions.

Each benchmark item is fingerprinted in windows of roughly its full length and half its length; a
half-length window survives edits elsewhere in the item. A single scan fingerprints the documents at
every word position, for every window size in use. Windows within the Hamming radius yield candidate
regions, and every word span in a region is then verified against the whole item.

Edits can change a fingerprint by any Hamming distance. To guarantee recall (`safety_net`), the same
scan also looks up anchor shingles, chosen so that every copy meeting the threshold contains one.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    min_by,
    mode,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.simhash import (
    build_hamming_index,
    with_fingerprints,
    join_within_radius,
)
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_if_small,
    join_texts,
    row_key,
    exclude_documents,
)
from kerbline.operators.joins import measure_bytes
from kerbline.sources.folders import materialize

# Sizes grow by about a third per step, so items of similar length share one set of windows.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 27, 37, 49, 63)
# Smaller windows produce many false positives, so they are only used for similarly short items.
SMALL_WINDOW = 7
SHORT_WORD_BYTES = 3
# There are too many windows to shuffle, so a larger index is broadcast in shards, one scan each.
INDEX_BYTES = 128 * 2**20

# Unicode blocks of scripts written without spaces: Thai to Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    radius: int = 7,
    safety_net: bool = True,
) -> DataFrame:
    """Find benchmark items in documents, returning one row per matching document and item.

    The output columns are `doc_id`, `row_key`, `item_id`, `similarity`, `start` and `by_simhash`.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and
    whitespace. In scripts without spaces, each letter is a word. An item shorter than a shingle is
    treated as a single shingle. `similarity` is the weighted fraction of the item's word shingles
    found in its best-matching span, and must be at least `threshold`; `start` is the word offset of
    that match. Shingles are IDF-weighted across items, so a shared instruction contributes little.
    A span is a quarter longer than the item to allow for inserted words.

    `by_simhash` is true if a window's fingerprint was within `radius` bits of one of the item's.
    Without `safety_net`, only those matches are found. With it, every copy that meets the threshold
    is found, however it was edited or truncated.

    Texts and items that are null or contain no words never match. Texts are never truncated.
    Duplicate rows count once, null ids are preserved, and ties go to the earliest span. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    if shingle_words < 2:
        raise ValueError("A shingle needs at least two words.")
    texts = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    with TempWorkspace() as workspace:
        all_items = benchmark.select("item_id", _words().alias("words"))
        all_items = all_items.filter(F.size("words") > 0)
        all_items = workspace.store(
            all_items.withColumn("item", xxhash64("words")).distinct(), "items"
        )
        unique_items = all_items.drop("item_id").dropDuplicates(["item"])
        weights = workspace.store(
            _compute_shingle_idf(unique_items, shingle_words), "weights"
        )
        entries = workspace.store(_fingerprint_item_windows(unique_items), "windows")
        index = build_hamming_index(entries, radius)
        if safety_net:
            anchors = workspace.store(
                _select_anchor_shingles(weights, threshold, shingle_words), "anchors"
            )
            entries = entries.unionByName(anchors)
            index = index.unionByName(build_hamming_index(anchors, 0))
        sizes = sorted(size for (size,) in entries.select("size").distinct().collect())
        hits = _search_index(
            _fingerprint_text_windows(texts, sizes),
            workspace.store(index, "index"),
            workspace,
        )
        regions = workspace.store(
            _build_candidate_regions(hits, shingle_words), "places"
        )
        matches = _find_matching_shingles(texts, regions, weights, shingle_words)
        best_matches = (
            _select_best_spans(matches, shingle_words)
            .filter(col("similarity") >= threshold)
            .join(broadcast_if_small(all_items.select("item", "item_id")), "item")
            .groupBy("doc_id", "row_key", "item_id")
            .agg(
                F.max("similarity").alias("similarity"),
                min_by("start", struct(-col("similarity"), "start")).alias("start"),
                F.max("by_simhash").alias("by_simhash"),
            )
        )
        return materialize(best_matches, "leaks")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a contamination summary for each row of `docs`.

    The output has `doc_id`, `contaminated`, `n_items`, the best match's `item_id` and `similarity`,
    and `n_by_simhash`, the number of items found by SimHash alone. Ties go to the smallest item id.
    A clean document has a null `item_id` and a similarity of 0. See `find_contamination` for
    options and edge cases.
    """
    matches = find_contamination(docs, benchmark, **options)
    match_stats = matches.groupBy("row_key").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
        count_if("by_simhash").alias("n_by_simhash"),
    )
    doc_keys = docs.select("doc_id", row_key(docs).alias("row_key"))
    return doc_keys.join(broadcast_if_small(match_stats), "row_key", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("similarity", lit(0.0)).alias("similarity"),
        coalesce("n_by_simhash", lit(0)).alias("n_by_simhash"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents matched by `find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _features() -> Column:
    """Hash every word except the last, hashing each short word together with the next word.

    Otherwise a few articles and prepositions would dominate the SimHash of a small window.
    """
    next_word = f"IF(octet_length(word) > {SHORT_WORD_BYTES}, NULL, get(words, at + 1))"
    all_but_last = "slice(words, 1, greatest(size(words) - 1, 0))"
    return expr(f"transform({all_but_last}, (word, at) -> xxhash64(word, {next_word}))")


def _span_length() -> Column:
    """Return the comparison span in words: the item's `length` plus an eighth on each side."""
    return col("length") + 2 * shiftright("length", 3)


def _shingle_width(shingle_words: int) -> Column:
    """Return the shingle width in words, capped at the item's `length`."""
    return least("length", lit(shingle_words))


def _fingerprint_item_windows(items: DataFrame) -> DataFrame:
    """Compute the `size` and `fingerprint` of each item's sliding windows.

    The stride is about a quarter of the window size, and the last window ends at the item's end.
    """

    def largest_window_size(limit: Column) -> Column:
        return array_max(F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= limit))

    full_length = F.size("features")
    half_length = greatest(full_length / 2, least(0.8 * full_length, lit(SMALL_WINDOW)))
    item_sizes = array_distinct(
        array_compact(
            array(largest_window_size(full_length), largest_window_size(half_length))
        )
    )
    items = items.select(
        "item", F.size("words").alias("length"), _features().alias("features")
    )
    items = items.withColumn("size", explode(item_sizes))
    sizes = [size for (size,) in items.select("size").distinct().collect()]
    last_start = full_length - col("size")
    starts = array_union(
        sequence(lit(0), last_start, shiftright("size", 2) + 1), array(last_start)
    )
    windows = with_fingerprints(items.withColumn("at", explode(starts)), sizes)
    return windows.select("item", "length", "size", _fingerprint_of_size(sizes))


def _select_anchor_shingles(
    weights: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Select enough of each item's rarest shingles that the rest cannot reach `threshold`.

    This is prefix filtering. Anchors share the index with the windows and use their negated width
    as `size`.
    """
    by_weight = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative = weights.withColumn(
        "share", F.sum("weight").over(by_weight) / col("total")
    )
    anchors = cumulative.filter(col("share") >= threshold).withColumn(
        "size", -_shingle_width(shingle_words)
    )
    return anchors.select("item", "length", "size", col("shingle").alias("fingerprint"))


def _fingerprint_text_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Compute the `fingerprint` of the window or shingle of each `size` at each word offset `at`."""
    tokenized = texts.select("row_key", _words().alias("words")).withColumn(
        "features", _features()
    )
    starts = expr("IF(size(words) > 0, sequence(0, size(words) - 1), NULL)")
    windows = with_fingerprints(
        tokenized.withColumn("at", explode(starts)),
        [size for size in sizes if size > 0],
    )
    return (
        windows.withColumn("words_left", F.size("words") - col("at"))
        .withColumn("size", explode(lit(sizes or [0])))
        # A window covers size + 1 words; a shingle (negative size) covers ~size + 1, i.e. -size.
        .filter("greatest(size, ~size) < words_left")
        .select("row_key", "at", "size", _fingerprint_of_size(sizes))
    )


def _fingerprint_of_size(sizes: list[int]) -> Column:
    """Select the SimHash for the row's `size`, or the hash of a `-size`-word shingle if negative."""

    def fingerprint_expr(size: int) -> Column:
        if size > 0:
            return col(f"simhash_{size}")
        return xxhash64(*(get("words", col("at") + n) for n in range(-size)))

    fingerprint = lit(0).cast("long")
    for size in sizes:
        fingerprint = when(col("size") == size, fingerprint_expr(size)).otherwise(
            fingerprint
        )
    return fingerprint.alias("fingerprint")


def _search_index(
    windows: DataFrame, index: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Look up windows in a materialized index, one shard at a time.

    Each hit has the document's `row_key`, the word offset `at`, the `item`, its `length` and
    `by_simhash`.
    """
    n_shards = max(1, math.ceil(measure_bytes(index) / INDEX_BYTES))

    def search_shard(shard_id: int) -> DataFrame:
        shard = index.filter(pmod(F.hash(*index.columns), n_shards) == shard_id)
        hits = join_within_radius(windows, broadcast_if_small(shard, 2 * INDEX_BYTES))
        hits = hits.selectExpr(
            "row_key", "at", "item", "length", "size > 0 AS by_simhash"
        )
        return workspace.store(hits, "hits")

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def _build_candidate_regions(hits: DataFrame, shingle_words: int) -> DataFrame:
    """Collect each document's candidate regions, which cover every span that contains a hit.

    Regions are returned in `places` (`item`, `by_simhash`, `width`, `first`, `n_words`). They are
    aligned to multiples of the span length, so the many hits of one copy share one or two regions.
    """
    region_start = greatest(
        col("at") - col("at") % _span_length() - _span_length(), lit(0)
    )
    candidate_pairs = hits.groupBy("row_key", "item", "length").agg(
        collect_set(region_start).alias("firsts"),
        F.max("by_simhash").alias("by_simhash"),
    )
    width = _shingle_width(shingle_words).alias("width")
    region = struct(
        "item", "by_simhash", width, "first", (3 * _span_length()).alias("n_words")
    )
    regions = candidate_pairs.withColumn("first", explode("firsts"))
    return regions.groupBy("row_key").agg(collect_list(region).alias("places"))


def _explode_shingles(texts: DataFrame, max_width: int) -> DataFrame:
    """Explode `words` into one row per `width`-word shingle, with offset `at` and hash `shingle`."""
    last_start = F.size("words") - col("width")
    word_exprs = (
        expr(f"IF({n} < width, get(words, at + {n}), NULL)") for n in range(max_width)
    )
    exploded = texts.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumn("shingle", xxhash64(*word_exprs)).drop("words", "width")


def _compute_shingle_idf(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingles with their IDF `weight` (integer thousandths) and its `total`."""
    sized_items = items.withColumn("length", F.size("words")).withColumn(
        "width", _shingle_width(shingle_words)
    )
    shingles = _explode_shingles(sized_items, shingle_words)
    shingles = shingles.groupBy("item", "length", "shingle").agg(
        F.min("at").alias("offset")
    )
    idf = log1p(lit(items.count()) / count("*"))
    weights = shingles.groupBy("shingle").agg(ceil(1000 * idf).alias("weight"))
    weighted = shingles.join(weights, "shingle")
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("total")), "item"
    )


def _find_matching_shingles(
    texts: DataFrame, regions: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """Join each candidate region's shingles to its item's `weights`, with word offsets in `at`."""
    candidate_docs = join_texts(texts, regions).withColumn("words", _words())
    spans = candidate_docs.select("doc_id", "row_key", "words", inline("places"))
    spans = spans.withColumn(
        "words", F.slice("words", col("first") + 1, col("n_words"))
    )
    return (
        _explode_shingles(spans, shingle_words)
        .withColumn("at", col("first") + col("at"))
        .drop("first", "n_words")
        .join(broadcast_if_small(weights), ["item", "shingle"])
    )


def _select_best_spans(matches: DataFrame, shingle_words: int) -> DataFrame:
    """Return the exact `similarity` and `start` of the earliest best span per document and item.

    A match contributes to the spans in which it is the first occurrence of its shingle, i.e. those
    starting between word offsets `since` and `at`. A sweep-line running sum over these ranges
    scores all spans in one pass.
    """
    pair_window = Window.partitionBy("doc_id", "row_key", "item")
    at, weight = col("at"), col("weight")
    prev_at = lag("at").over(pair_window.orderBy("shingle", "at"))
    is_repeat = lag("shingle").over(pair_window.orderBy("shingle", "at")) == col(
        "shingle"
    )
    range_start = greatest(
        at + _shingle_width(shingle_words) - _span_length(),
        when(is_repeat, prev_at + 1),
    )
    # Overlapping regions duplicate matches. A duplicate has an empty range and is dropped here.
    ranges = matches.withColumn("since", range_start).filter("since <= at")
    start_event = struct(col("since").alias("first"), weight.alias("change"))
    end_event = struct((at + 1).alias("first"), (-weight).alias("change"))
    return (
        ranges.select("*", inline(array(start_event, end_event)))
        .withColumn("covered", F.sum("change").over(pair_window.orderBy("first")))
        .withColumn(
            "best", min_by("first", struct(-col("covered"), "first")).over(pair_window)
        )
        .filter("change > 0 AND best BETWEEN since AND at")
        .withColumn("start", greatest(at - col("offset"), lit(0)))
        .groupBy("doc_id", "row_key", "item", "by_simhash")
        .agg(
            expr("sum(weight) / max(total) AS similarity"),
            mode("start", True).alias("start"),
        )
    )
