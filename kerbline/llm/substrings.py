"""Exact substring deduplication using suffix automata built over reference shards.

The corpus is matched against itself. Candidate excerpts are partitioned into shards, a suffix
automaton is built per shard, and each excerpt is streamed through its shard's automaton to compute
matching statistics. The hottest shards are broadcast, up to a size budget, so a passage shared by a
third of the corpus does not cause shuffle skew. The remaining shards are sent only to the tasks
that need them. Both strategies produce the same result.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from kerbline.llm.batches import prepare_tasks
from kerbline.llm.excerpts import find_excerpts
from kerbline.llm.suffix_automaton import SuffixAutomaton
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_if_small,
    broadcast_or_salted_join,
    join_documents,
    row_key,
    with_struct_fields,
)
from kerbline.sources.folders import materialize

# Approximate number of words a task streams through its automaton, as a multiple of the shard size.
STREAM_FACTOR = 20

_SPANS_SCHEMA = "row_key binary, start int, end int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 50_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also occurs elsewhere.

    All occurrences are removed, including repeats within a document, and matching uses the original
    input. Adds `n_words` (before removal), `n_removed` and `spans`, the removed words as zero-based
    [`start`, `end`) ranges. Whitespace after a span is removed too; the rest of the text is unchanged.
    An automaton uses about 400 bytes per word, each shard holds about `shard_words` words, and
    shards totaling at most `broadcast_words` words are broadcast.

    Null text stays null and has no words. Texts are never truncated. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Other columns pass through, unless an
    added column has the same name. Empty input produces empty output.
    """
    if min(min_words, shard_words) < 1:
        raise ValueError("min_words and shard_words must be positive.")
    prepare_tasks(docs.sparkSession)
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    with TempWorkspace() as workspace:
        excerpts = find_excerpts(texts, min_words, workspace)
        matches = _find_repeated_spans(
            excerpts, min_words, shard_words, broadcast_words, workspace
        )
        spans = matches.groupBy("row_key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
        spans = materialize(spans, "repeats")
    with_spans = join_documents(docs.drop("spans"), spans, "left")
    schema = "text string, n_words long, n_removed long, spans array<struct<start:int,end:int>>"
    return with_struct_fields(
        with_spans, arrow_udf(_remove_spans_batch, schema)("text", "spans")
    )


def _find_repeated_spans(
    excerpts: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Return the maximal repeated spans of all excerpts, as word offsets in their documents."""
    reference_words = F.sum(when(col("is_reference"), col("n_words")))
    n_shards = math.ceil((excerpts.agg(reference_words).first()[0] or 1) / shard_words)
    excerpts = excerpts.withColumn("shard", pmod("topic", lit(n_shards)))
    shards = excerpts.groupBy("shard").agg(
        count("*").alias("n_rows"),
        reference_words.alias("size"),
        F.sum("n_words").alias("demand"),
    )
    shards = workspace.store(shards, "shards")
    reference = excerpts.filter("is_reference").groupBy("shard", "text").count()
    streamed = excerpts.select("shard", "row_key", "start", "text")

    broadcast_shards = []
    remaining_budget = broadcast_words
    for row in shards.orderBy(desc("demand"), "shard").take(
        broadcast_words // shard_words + 1
    ):
        if row.size <= remaining_budget:
            broadcast_shards.append(row.shard)
            remaining_budget -= row.size
    is_broadcast = col("shard").isin(broadcast_shards)
    n_parts = ceil(col("demand") / (STREAM_FACTOR * shard_words))
    hot_shards = shards.select("shard", "n_rows", n_parts.alias("n_parts")).filter(
        "n_parts > 1"
    )
    broadcast_spans = _match_by_broadcast(
        streamed.filter(is_broadcast), reference.filter(is_broadcast), min_words
    )
    shuffle_inputs = streamed.filter(~is_broadcast), reference.filter(~is_broadcast)
    return broadcast_spans.union(
        _match_by_shard(*shuffle_inputs, hot_shards, min_words)
    )


def _match_by_broadcast(
    streamed: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Match excerpts against a few automata that are built on the executors and then broadcast."""

    def build(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "built": [pickle.dumps(_build_automaton(shard))],
            }
        )

    automata = (
        reference.groupBy("shard")
        .applyInArrow(build, "shard long, built binary")
        .collect()
    )
    automata_bc = streamed.sparkSession.sparkContext.broadcast(
        {row.shard: row.built for row in automata}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_automaton = cache(lambda shard: pickle.loads(automata_bc.value[shard]))
        for batch in batches:
            yield from _match_spans(batch, get_automaton, min_words).to_batches()

    return streamed.mapInArrow(match_batches, _SPANS_SCHEMA)


def _match_by_shard(
    streamed: DataFrame, reference: DataFrame, hot_shards: DataFrame, min_words: int
) -> DataFrame:
    """Match excerpts by cogrouping on shard, salting each of `hot_shards` into `n_parts` groups."""

    def match_group(excerpts: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        return _match_spans(excerpts, lambda _: automaton, min_words)

    excerpt_hash = F.hash("row_key", "start")
    n_parts = coalesce("n_parts", lit(1))
    streamed = broadcast_or_salted_join(
        streamed, hot_shards, "shard", excerpt_hash, "left"
    )
    streamed = streamed.withColumn("part", pmod(excerpt_hash, n_parts))
    # The two sides of a cogroup cannot share a column, so alias the reference columns to new ones.
    reference = reference.join(broadcast_if_small(hot_shards), "shard", "left").select(
        col("shard").alias("number"),
        explode(sequence(lit(0), n_parts - 1)).alias("copy"),
        col("text").alias("text"),
        "count",
    )
    grouped = streamed.drop("n_rows", "n_parts").groupBy("shard", "part")
    return grouped.cogroup(reference.groupBy("number", "copy")).applyInArrow(
        match_group, _SPANS_SCHEMA
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    passages = map(bytes.split, _as_bytes(shard["text"]))
    return SuffixAutomaton(zip(passages, shard["count"].to_pylist()))


def _match_spans(
    excerpts: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.Table:
    shards = excerpts["shard"].to_pylist()
    offsets = excerpts["start"].to_pylist()
    matches = [
        (row, offsets[row] + start, offsets[row] + end)
        for row, text in enumerate(_as_bytes(excerpts["text"]))
        for start, end in get_automaton(shards[row]).maximal_spans(
            text.split(), min_words
        )
    ]
    rows, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
    return pa.table(
        {"row_key": excerpts["row_key"].take(rows), "start": starts, "end": ends}
    )


def _remove_spans_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text, doc_matches or [])
        for text, doc_matches in zip(_as_bytes(texts), matches.to_pylist())
    ]
    cleaned_texts, n_words, spans = zip(*results) if results else ((), (), ())
    fields = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            pa.int64(),
        ),
        "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))


def _remove_spans(
    text: bytes | None, matches: list[dict]
) -> tuple[bytes | None, int, list[tuple]]:
    """Remove the sorted `matches` and return the cleaned text, original word count and merged spans."""
    if not text:
        return text, 0, []
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    spans = []
    for match in matches:
        if spans and match["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], match["end"])
        else:
            spans.append((match["start"], match["end"]))
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned_text, len(word_starts) - 1, spans


def _as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_pylist()
