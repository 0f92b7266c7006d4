"""Finding and redacting personal data, in built-in expressions only.

Addresses and numbers that their form gives away are the seeds. The words around them induce
patterns, such as 'call _', and reliable patterns reveal identifiers of any other form.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    format_string,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from kerbline.llm.bootstrap import MAX_CONFIDENCE, BootstrapConfig
from kerbline.llm.mentions import (
    CANDIDATE_KIND,
    DETECTORS,
    find_mentions,
    hash_identifier,
)
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_or_salted_join,
    join_documents,
    unique_column_name,
)
from kerbline.sources.folders import materialize

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class PersonalDataFindings(NamedTuple):
    """Two stored tables.

    `spans` has `doc_id`, `row_key`, `kind`, `start`, `end`, a `confidence` up to 1, and the
    `pattern` that found the identifier. `patterns` has each reliable `pattern` with its `kind`, its
    `confidence` and its number of distinct instances, `n_instances`.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    rule: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataFindings:
    """The spans of personal data in `docs`, in code points with exclusive ends.

    Those of the `DETECTORS` have their kind and confidence 1, and may overlap. Every other mention
    of a seed, or of an identifier that `rule` accepts, has a kind such as 'likely_phone' and
    overlaps no span. `seeds` may add identifiers of any `kind` by their `value`; nulls are ignored.

    A null or empty text has no spans. Texts count whole, whatever their length. Null ids are
    carried along, and rows that are equal in id and text count once. Of equally good patterns, the
    last by kind and wording is named. Other columns are ignored, and no rows give empty tables.
    """
    with TempWorkspace() as work:
        mentions = work.store(find_mentions(docs), "mentions")
        candidates = mentions.filter(col("kind") == CANDIDATE_KIND).drop("kind")
        known = candidates.selectExpr("instance", "part_of AS kind")
        if seeds is not None:
            known = known.union(seeds.select(hash_identifier("value"), "kind"))
        lexicon = rule.learn(candidates, known.dropna(), work)

        place = ("doc_id", "row_key", "start", "end")
        confidence = col("belief") / MAX_CONFIDENCE
        undetected = candidates.filter("part_of IS NULL")
        found = broadcast_or_salted_join(
            undetected, lexicon.instances, "instance", col("row_key")
        ).select(*place, concat(lit("likely_"), "kind"), confidence, "pattern")
        detected = mentions.filter(col("kind") != CANDIDATE_KIND).selectExpr(
            *place, "kind", "1D AS confidence", "string(NULL) AS pattern"
        )
        patterns = lexicon.patterns.select(
            "pattern",
            "kind",
            confidence.alias("confidence"),
            col("n_rows").alias("n_instances"),
        )
        spans = materialize(detected.union(found), "spans")
        return PersonalDataFindings(spans, materialize(patterns, "patterns"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `spans`: a list of `start`, `kind` and `end`, by start and then as in `DETECTORS`.

    Other columns pass through, except one of that name.
    """
    rank = array_position(lit(list(DETECTORS)), col("kind"))
    in_order = sort_array(
        collect_list(struct("start", rank.alias("rank"), "kind", "end"))
    )
    listed = transform(in_order, lambda span: span.dropFields("rank")).alias("spans")
    lists = materialize(spans.groupBy("row_key").agg(listed), "spans")
    joined = join_documents(docs.drop("spans"), lists, "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with each span of their `text` replaced by its kind, as in '[EMAIL]'.

    Overlapping spans become one, named after the first. Other texts and columns stay as they are.
    """
    earlier = Window.partitionBy("row_key").orderBy("start", desc("end"), "kind")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    step = when(col("start") >= col("resume"), struct("resume", "start", "kind"))
    plan = struct(
        sort_array(collect_list(step)).alias("steps"), F.max("end").alias("rest")
    )
    name = unique_column_name(docs, spans)
    plans = spans.withColumn("resume", coalesce(covered, lit(0))).groupBy("row_key")
    joined = join_documents(
        docs, materialize(plans.agg(plan.alias(name)), "redactions"), "left"
    )

    def rewritten(wide: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first, n_bytes = 4 * start + 1, 4 * (end - start)
            content = substring(wide, first.cast("int"), n_bytes.cast("int"))
            return decode(concat(lit(_BYTE_ORDER_MARK), content), "UTF-32")

        def replaced(step: Column) -> Column:
            return format_string(
                "%s[%s]", part(step.resume, step.start), upper(step.kind)
            )

        rest = part(col(name)["rest"], length("text"))
        return concat_ws("", transform(col(name)["steps"], replaced), rest)

    # In UTF-8 every cut would count code points from the start. The lambda encodes a text once.
    text = transform(array(encode(make_valid_utf8("text"), "UTF-32")), rewritten)[0]
    text = when(isnull(name), col("text")).otherwise(text)
    return joined.withColumn("text", text).drop(name)
