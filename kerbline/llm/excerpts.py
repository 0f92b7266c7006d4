"""Filter a corpus down to candidate duplicate excerpts and group them for sharding.

Comparing every document with every reference shard would take quadratic time. Instead, each word
window is represented by its anchor (a minimizer): the minimum hash of any half-window inside it.
Identical windows have the same anchor, so a window with a unique anchor cannot be a duplicate, and
all windows sharing an anchor can be assigned one `topic`, which determines their shard. The topic
is the id of one text segment containing the anchor, so a long shared passage stays contiguous.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    inline,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.batches import slice_batches
from kerbline.llm.tables import TempWorkspace, salted_join, join_texts
from kerbline.llm.words import hash_words, rolling_hashes, rolling_min, split_words

# An anchor with more occurrences is a hot key, so its windows are keyed by their own hashes.
HOT_ANCHOR_THRESHOLD = 8
# Number of consecutive windows in a document that share a segment id. Topics are segment ids.
WINDOWS_PER_SEGMENT = 1024


def find_excerpts(texts: DataFrame, window: int, workspace: TempWorkspace) -> DataFrame:
    """Extract candidate duplicate excerpts from texts keyed by `row_key`.

    The output columns are `row_key`, `start`, `text`, `n_words`, `topic` and `is_reference`.

    Every occurrence of a repeated window falls in exactly one excerpt. Those excerpts share a
    topic, and at least two occurrences fall in its reference excerpts. However often a passage
    repeats, a topic's reference text is bounded: `HOT_ANCHOR_THRESHOLD` occurrences of each anchor
    in one segment or, for hot anchors, the occurrences in two segments.
    """
    chunks = texts.select("row_key", lit(0).alias("start"), "text")
    coarse = _narrow_to_repeated_anchors(chunks, window, False, workspace)
    fine = _narrow_to_repeated_anchors(
        coarse.filter("NOT is_reference").select(chunks.columns),
        window,
        True,
        workspace,
    )
    return coarse.filter("is_reference").unionByName(fine)


def _narrow_to_repeated_anchors(
    chunks: DataFrame, window: int, is_fine: bool, workspace: TempWorkspace
) -> DataFrame:
    """Return the excerpts of each chunk whose windows have anchors that occur more than once.

    In the fine pass, each window is its own anchor. In the coarse pass, hot anchors get a null
    topic.
    """
    segment_id = xxhash64(
        "row_key", floor((col("start") + col("first")) / WINDOWS_PER_SEGMENT)
    )
    agg_exprs = [count("*").alias("n_rows"), F.min(segment_id).alias("topic")]
    anchor_words = window if is_fine else (window + 1) // 2
    if is_fine:
        agg_exprs.append(F.max(segment_id).alias("witness"))
        label_cols = {"is_reference": segment_id.isin(col("topic"), col("witness"))}
    else:
        is_rare = col("n_rows") <= HOT_ANCHOR_THRESHOLD
        label_cols = {"is_reference": is_rare, "topic": when(is_rare, col("topic"))}
    with TempWorkspace() as scratch:
        runs = scratch.store(_find_anchor_runs(chunks, window, anchor_words), "anchors")
        anchor_stats = runs.groupBy("anchor").agg(*agg_exprs)
        repeated_anchors = scratch.store(
            anchor_stats.filter("n_rows > 1"), "repeated-anchors"
        )
        labeled_runs = salted_join(
            runs, repeated_anchors, "anchor", segment_id
        ).withColumns(label_cols)
        ranges = scratch.store(_merge_runs(labeled_runs), "ranges")
        joined = join_texts(chunks, ranges, keys=["row_key", "start"])
        joined = joined.withColumn("words", split_words("text"))
        n_words = col("last") - col("first") + window
        excerpts = joined.select("row_key", "start", "words", inline("ranges")).select(
            "row_key",
            (col("start") + col("first")).alias("start"),
            array_join(F.slice("words", col("first") + 1, n_words), " ").alias("text"),
            n_words.alias("n_words"),
            "topic",
            "is_reference",
        )
        return workspace.store(excerpts, "excerpts")


def _find_anchor_runs(chunks: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per anchor occurrence, with the `first` and `last` window that share it."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = hash_words(batch["text"])
            candidates = rolling_hashes(hashes, anchor_words)
            anchors = rolling_min(candidates, window - anchor_words + 1)
            eligible_rows = np.flatnonzero(np.diff(offsets) >= window)
            # A run ends where the anchor changes or leaves the window, and at text boundaries.
            is_run_end = anchors == candidates[: len(anchors)]
            is_run_end[:-1] |= anchors[:-1] != anchors[1:]
            is_run_end[offsets[eligible_rows] - 1] = True
            is_run_end[offsets[eligible_rows + 1] - window] = True
            run_ends = np.flatnonzero(is_run_end)
            run_starts = np.append(0, run_ends + 1)[:-1]
            rows = offsets.searchsorted(run_starts, "right") - 1
            in_bounds = run_ends + window <= offsets[rows + 1]
            run_starts = run_starts[in_bounds]
            run_ends = run_ends[in_bounds]
            rows = rows[in_bounds]
            runs = {
                "row_key": batch["row_key"].take(rows),
                "start": batch["start"].take(rows),
                "anchor": anchors[run_starts].view(np.int64),
                "first": (run_starts - offsets[rows]).astype(np.int32),
                "last": (run_ends - offsets[rows]).astype(np.int32),
            }
            yield pa.record_batch(runs)

    return chunks.mapInArrow(
        find_runs, "row_key binary, start int, anchor long, first int, last int"
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each chunk's adjacent runs with the same `topic` and `is_reference` into `ranges`."""
    chunk_window = Window.partitionBy("row_key", "start").orderBy("first")
    label = struct("topic", "is_reference")
    extends_previous = (lag("last").over(chunk_window) + 1 >= col("first")) & (
        lag(label).over(chunk_window).eqNullSafe(label)
    )
    numbered = runs.withColumn("opens", when(extends_previous, 0).otherwise(1))
    numbered = numbered.withColumn("number", F.sum("opens").over(chunk_window))
    ranges = numbered.groupBy(
        "row_key", "start", "number", "topic", "is_reference"
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    range_struct = struct("first", "last", "topic", "is_reference")
    return ranges.groupBy("row_key", "start").agg(
        collect_list(range_struct).alias("ranges")
    )
