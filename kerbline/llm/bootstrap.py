"""Bootstrap context patterns for personal identifiers from a few seeds (after Brin, 1998).

Instances and the lexical patterns they occur in form a bipartite graph. Each round scores every
pattern by the confidence that its instances are personal identifiers, then accepts the instances of
the reliable patterns, which provide evidence for further patterns. Both steps are a join and an
aggregation over the graph's edges, with frequent patterns and instances salted to handle skew.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    floor,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from kerbline.llm.tables import TempWorkspace, broadcast_or_salted_join

# Confidence is stored as integer thousandths, so sums are exact regardless of order.
MAX_CONFIDENCE = 1000
# The kind assigned to a pattern's matches if it is reliable only across several kinds combined.
GENERIC_KIND = "id"
# The z-score for a two-sided 95% confidence interval.
Z_SCORE = 1.96


class Lexicon(NamedTuple):
    """Two materialized tables with `kind`, confidence (`belief`) and `n_rows` for salted joins.

    `patterns` holds the reliable patterns. `instances` holds the seeds and the instances extracted
    by a `pattern`.
    """

    patterns: DataFrame
    instances: DataFrame


class BootstrapConfig(NamedTuple):
    """Thresholds for accepting patterns and instances.

    A pattern's confidence is the Wilson lower bound on the mean confidence of its distinct
    instances, so duplicate texts add no evidence and at least four seeds are needed. A pattern is
    reliable if its confidence is at least `min_belief`. An instance inherits the highest confidence
    among the reliable patterns that occur in at least `min_share` of its distinct contexts, which
    prevents a common number from being flagged because of one coincidental match. Confidence
    therefore decays with distance from the seeds.

    Iteration stops when confidence no longer increases, or after `max_rounds`, which limits semantic
    drift. `banned_patterns`, such as 'the _', are excluded from the graph, so they neither extract
    instances nor propagate confidence.
    """

    min_belief: float = 0.5
    min_share: float = 0.25
    max_rounds: int = 5
    banned_patterns: Collection[str] = ()

    def learn(
        self, mentions: DataFrame, seeds: DataFrame, workspace: TempWorkspace
    ) -> Lexicon:
        """Learn a lexicon from mentions (`instance`, `context`) and seeds (`instance`, `kind`)."""
        if self.max_rounds < 1 or not 0 < self.min_belief <= 1:
            raise ValueError(
                "Bootstrapping needs a round or more and a belief in (0, 1]."
            )
        contexts = workspace.store(
            mentions.groupBy("instance", "context").count(), "contexts"
        )
        instance_counts = contexts.groupBy("instance").agg(
            F.count("*").alias("n_rows"), F.sum("count").alias("n_mentions")
        )
        seed_kinds = seeds.groupBy("instance").agg(F.min("kind").alias("seed_kind"))
        instances = workspace.store(
            instance_counts.join(seed_kinds, "instance", "left"), "instances"
        )
        edges = self._edges(contexts, instances, workspace)
        known_instances = seed_instances = instances.filter(
            "seed_kind IS NOT NULL"
        ).selectExpr(
            "instance",
            "n_mentions AS n_rows",
            f"{MAX_CONFIDENCE}L AS belief",
            "seed_kind AS kind",
            "string(NULL) AS pattern",
        )
        total_confidence = MAX_CONFIDENCE * seed_instances.count()
        for _ in range(self.max_rounds):
            patterns = workspace.store(
                self._reliable_patterns(edges, known_instances), "patterns"
            )
            known_instances = workspace.store(
                seed_instances.unionByName(_extract_instances(edges, patterns)), "known"
            )
            previous_total = total_confidence
            total_confidence = known_instances.agg(F.sum("belief")).first()[0] or 0
            if total_confidence == previous_total:
                break
        return Lexicon(patterns, known_instances)

    def _edges(
        self, contexts: DataFrame, instances: DataFrame, workspace: TempWorkspace
    ) -> DataFrame:
        """Build the instance-pattern edges, excluding patterns banned or too rare to be reliable."""
        second_prev_word, prev_word, next_word = (col("context")[i] for i in range(3))
        placeholder, space = lit("_"), lit(" ")
        templates = (
            [prev_word, space, placeholder],
            [second_prev_word, space, prev_word, space, placeholder],
            [placeholder, space, next_word],
        )
        patterns = explode(
            array_compact(array(*(concat(*template) for template in templates)))
        )
        may_inherit = isnull("seed_kind") & (
            F.count("*") >= self.min_share * col("n_rows")
        )
        edges = (
            broadcast_or_salted_join(contexts, instances, "instance", col("context"))
            .withColumn("pattern", patterns)
            .groupBy("pattern", *instances.columns)
            .agg(may_inherit.alias("may_inherit"))
        )
        edges = workspace.store(edges.drop("n_rows", "seed_kind"), "edges")
        allowed_edges = edges.filter(~col("pattern").isin(list(self.banned_patterns)))
        pattern_counts = allowed_edges.groupBy("pattern").agg(
            F.count("*").alias("n_rows")
        )
        best_case_confidence = _wilson_lower_bound(
            MAX_CONFIDENCE * col("n_rows"), col("n_rows")
        )
        pattern_counts = workspace.store(
            pattern_counts.filter(self._is_reliable(best_case_confidence)),
            "pattern-sizes",
        )
        edges_with_counts = broadcast_or_salted_join(
            edges, pattern_counts, "pattern", col("instance")
        )
        return workspace.store(
            edges_with_counts.withColumnRenamed("n_rows", "n_instances"), "graph"
        )

    def _reliable_patterns(
        self, edges: DataFrame, known_instances: DataFrame
    ) -> DataFrame:
        evidence = broadcast_or_salted_join(
            edges, known_instances.drop("pattern"), "instance", col("pattern")
        )
        group_keys = ["pattern", "n_instances"]
        sums_by_kind = evidence.groupBy(*group_keys, "kind").agg(
            F.sum("belief").alias("sum")
        )
        top_kind = F.max(struct("sum", "kind"))
        n_instances = col("n_instances")
        is_specific = self._is_reliable(
            _wilson_lower_bound(top_kind["sum"], n_instances)
        )
        scored_patterns = sums_by_kind.groupBy(group_keys).agg(
            _wilson_lower_bound(F.sum("sum"), n_instances).alias("belief"),
            when(is_specific, top_kind["kind"]).otherwise(GENERIC_KIND).alias("kind"),
        )
        reliable_patterns = scored_patterns.filter(self._is_reliable(col("belief")))
        return reliable_patterns.withColumnRenamed("n_instances", "n_rows")

    def _is_reliable(self, confidence: Column) -> Column:
        return confidence >= self.min_belief * MAX_CONFIDENCE


def _extract_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    candidates = broadcast_or_salted_join(
        edges.filter("may_inherit"), patterns, "pattern", col("instance")
    )
    best_pattern = F.max(struct("belief", "kind", "pattern")).alias("best")
    best_matches = candidates.groupBy("instance", "n_mentions").agg(best_pattern)
    return best_matches.selectExpr("instance", "n_mentions AS n_rows", "best.*")


def _wilson_lower_bound(total_confidence: Column, count: Column) -> Column:
    proportion = total_confidence / MAX_CONFIDENCE / count
    margin = Z_SCORE * sqrt(count * proportion * (1 - proportion) + Z_SCORE**2 / 4)
    return floor(
        MAX_CONFIDENCE
        * (count * proportion + Z_SCORE**2 / 2 - margin)
        / (count + Z_SCORE**2)
    )
