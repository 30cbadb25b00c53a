"""Weighted source mixing using hierarchical token budget allocation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.joins import Lookup
from hydrolake.operators.running import with_running
from hydrolake.sources.storage import materialized, stored


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping key and each group's weight relative to its siblings.

    Groups missing from `weights`, including the null group, use `default_weight`.
    """

    group: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= w < float("inf") for w in [self.default_weight, *self.weights.values()]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        """Look up a group's weight by name, falling back to `default_weight`."""
        cases = (
            F.when(name == group, float(weight))
            for group, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture configuration: levels from root to leaf, token budget and epoch limit per document.

    The budget is `total_tokens` if set, otherwise the `corpus_share` fraction of available tokens.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 42


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words to approximate the token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def sample_mixture(
    documents: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Return one row per sampled document and epoch, using `token_count` as the document size.

    Each leaf group reshuffles its documents deterministically every epoch and samples until it
    reaches its budget (see `allocate_leaf_budgets`). The output has the input columns plus `epoch`,
    `shuffle_key` (the sort key within the epoch), `n_tokens` and `tokens_taken`, which replace any
    columns of the same name. Only a leaf's last row is truncated, to meet the budget exactly.

    Documents with a zero or null token count are never sampled. Rows with the same `doc_id` and
    count are sampled together; at the cutoff, they split the remaining budget, rounded down.
    """
    annotated = documents.select(
        F.struct("*").alias("row"),
        F.array(*(level.group.cast("string") for level in recipe.levels)).alias("path"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    ).withColumn("identity", F.xxhash64(F.lit(recipe.seed), "row.doc_id", "tokens"))
    with materialized(annotated.drop("row")) as doc_sizes:
        plan = _materialize_sampling_plan(doc_sizes.filter("tokens > 0"), recipe)

    draws = Lookup.of(plan, "path").join(annotated, "inner")
    draws = draws.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("last_epoch")))
    )
    key = _shuffle_key("epoch")
    before_cutoff = (F.col("epoch") < F.col("last_epoch")) | (key < F.col("last_key"))
    tokens_taken = F.when(before_cutoff, F.col("tokens")).when(
        key == F.col("last_key"), F.col("last_take")
    )
    sample_cols = {
        "epoch": F.col("epoch"),
        "shuffle_key": key,
        "n_tokens": F.col("tokens"),
        "tokens_taken": tokens_taken,
    }
    input_cols = {
        c: F.col("row")[c] for c in documents.columns if c.lower() not in sample_cols
    }
    return draws.filter(tokens_taken > 0).select(
        *(v.alias(name) for name, v in (input_cols | sample_cols).items())
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Compute each leaf's token `budget` from its `path` of group names and its `tokens`.

    A node's capacity is `max_epochs` times the tokens in its subtree. Its budget is split among
    its children by weight, and any excess over a child's capacity is redistributed to its siblings.
    The excess moves to the parent's siblings only when all children are at capacity. Budgets are
    integers that sum to the total, capped at the overall capacity. Zero-weight subtrees are
    excluded.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = int(
            recipe.corpus_share * leaves.agg(F.zeroifnull(F.sum("tokens"))).first()[0]
        )
    for depth, level in enumerate(recipe.levels):
        leaves = leaves.filter(level.weight_of(F.col("path")[depth]) > 0)

    budgets = None
    for depth, level in enumerate(recipe.levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg(
            (F.sum("tokens") * recipe.max_epochs).alias("supply")
        ).withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight_of(F.col("path")[depth]),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", F.lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "to_share"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: nodes saturate in order of capacity / weight."""
    capacity = F.col("supply")
    weight = F.col("weight")
    parent_budget = F.col("to_share")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = F.sum(weight).over(full_frame) - F.sum(weight).over(
        running_frame
    )
    saturation_budget = (
        F.sum(capacity).over(running_frame) + capacity / weight * remaining_weight
    )
    nodes = nodes.withColumn("is_dry", saturation_budget <= parent_budget)

    # Round the running total rather than each share so that the shares sum exactly to the budget.
    is_saturated = F.col("is_dry")
    remainder = parent_budget - F.sum(F.when(is_saturated, capacity).otherwise(0)).over(
        full_frame
    )
    active_weight = F.sum(F.when(~is_saturated, weight))
    running_total = F.round(
        remainder * (active_weight.over(running_frame) / active_weight.over(full_frame))
    ).cast("long")
    nodes = nodes.withColumn("reached", F.zeroifnull(running_total))
    share = F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)
    budget = F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    return nodes.select("path", budget.alias("budget"))


def _shuffle_key(epoch_col: str) -> Column:
    return F.xxhash64("identity", epoch_col)


def _materialize_sampling_plan(
    doc_sizes: DataFrame, recipe: MixtureRecipe
) -> DataFrame:
    """Materialize each leaf's cutoff: `last_epoch`, `last_key` and the token count `last_take`."""
    with materialized(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    ) as leaves:
        budgets = (
            allocate_leaf_budgets(leaves, recipe)
            .filter("budget > 0")
            .join(leaves, "path")
        )
        last_epoch_budgets = budgets.selectExpr(
            "path",
            "CAST((budget - 1) div tokens AS INT) AS last_epoch",
            "(budget - 1) % tokens + 1 AS wanted",
        )
        with materialized(last_epoch_budgets) as last_epochs:
            return stored(_find_cutoff_draws(doc_sizes, last_epochs), "mixture-plan")


def _find_cutoff_draws(doc_sizes: DataFrame, last_epochs: DataFrame) -> DataFrame:
    """Find the draw in each leaf's last epoch where the running token total reaches `wanted`."""
    draws = (
        Lookup.of(last_epochs, "path")
        .join(doc_sizes, "inner")
        .groupBy(
            "path", "last_epoch", "wanted", _shuffle_key("last_epoch").alias("last_key")
        )
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("copies"))
    )
    # Use about sqrt(row count) range buckets to keep both bucket size and bucket count small.
    range_bucket = F.shiftright("last_key", 63 - doc_sizes.count().bit_length() // 2)
    running_totals = with_running(
        draws, ["path"], "last_key", range_bucket, {"tokens": F.sum}
    )
    candidates = running_totals.withColumn(
        "missing", F.col("wanted") - F.zeroifnull("tokens_before")
    )
    return candidates.filter("missing BETWEEN 1 AND tokens").selectExpr(
        "path", "last_epoch", "last_key", "missing div copies AS last_take"
    )
