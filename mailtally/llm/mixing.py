"""Mix sources to target weights by hierarchical budget allocation, using only DataFrame expressions.

A token budget is allocated top-down through a hierarchy such as domain, language, source. Each node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings, and to the parent's
siblings only when all of the parent's children are exhausted. Each leaf then samples its documents epoch by epoch,
with a different seeded order per epoch, until its budget is spent.

The tree is stored as a DataFrame, so it can have millions of leaves. Texts are never sorted: the cutoff in a leaf's
last epoch is found by summing tokens over successively narrower sort key ranges, and only the final range
containing the cutoff is examined row by row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from mailtally.functions.constants import constant_lookup
from mailtally.llm.frames import temporary_steps, temp_column_name
from mailtally.llm.words import WORD_PATTERN
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import save

# Number of leading sort key bits used in each pass of the cutoff search.
_SEARCH_BITS = (8, 16, 64)


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a SQL expression giving a document's node name, and relative sibling weights.

    Unlisted names default to the weight ``other``, as does null, which forms its own node. Weight 0 excludes a node.
    """

    expression: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.other, *self.weights.values())):
            raise ValueError("Weights must not be negative.")


@dataclass(frozen=True)
class MixConfig:
    """The hierarchy, token budget and epoch limit for a mix. Tokens are whitespace-delimited words.

    The budget is ``tokens`` if set, and otherwise ``share`` times the input's token count.
    """

    levels: Sequence[MixLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row for each time a document is sampled, with its ``n_tokens`` and zero-based ``epoch``.

    Sampling stops after the document that reaches a leaf's budget, so a leaf overshoots by less than one document.
    Rows with the same ID and token count are included or excluded together. A null or empty text uses no budget and
    is included if it sorts before the cutoff. If the budget exceeds the tree's capacity, the full capacity is used.
    """
    plan_col = temp_column_name()
    leaf_col = temp_column_name()
    with temporary_steps(docs.sparkSession) as store:
        sizes = store(_count_document_tokens(docs, config), "sizes")
        plans = save(
            _build_sampling_plans(sizes, config).select(
                col("leaf").alias(leaf_col), struct("*").alias(plan_col)
            )
        )
    rows = docs.withColumn(leaf_col, to_json(_path(config)))
    rows = (
        SkewedJoin(rows, leaf_col, ["doc_id"])
        .join(plans.frame, plans.bytes)
        .withColumn("n_tokens", token_count())
    )

    whole_epochs = col(plan_col)["whole_epochs"]
    in_last_epoch = coalesce(
        _epoch_sort_key(whole_epochs, config) <= col(plan_col)["last_place"], lit(False)
    )
    n_epochs = whole_epochs + in_last_epoch.cast("int")
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    return rows.withColumn("epoch", explode(epochs)).drop(plan_col, leaf_col)


def compute_leaf_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each leaf's ``path``, tokens ``available`` per epoch and allocated ``budget``, without sampling."""
    return _allocate_budgets(_count_document_tokens(docs, config), config)


def token_count() -> Column:
    """Count the words in the ``text`` column."""
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def _path(config: MixConfig) -> Column:
    return array(*(expr(level.expression).cast("string") for level in config.levels))


def _count_document_tokens(docs: DataFrame, config: MixConfig) -> DataFrame:
    return docs.select(
        "doc_id", _path(config).alias("path"), token_count().alias("n_tokens")
    )


def _epoch_sort_key(epoch: Column, config: MixConfig) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return xxhash64(lit(config.seed), epoch, "doc_id", "n_tokens")


def _node_weight(config: MixConfig, depth: int) -> Column:
    """Look up the weight of the node at the given one-based depth of the ``path`` column."""
    level = config.levels[depth - 1]
    return coalesce(
        constant_lookup(level.weights, "double")(get("path", depth - 1)),
        lit(float(level.other)),
    )


def _allocate_budgets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget top-down. A node's capacity is the token count of its leaves times ``max_epochs``."""
    depths = range(1, len(config.levels) + 1)
    leaves = save(
        sizes.groupBy("path").agg(F.sum("n_tokens").alias("available")),
        tokens=F.sum("available"),
    )
    total = (
        round(config.share * (leaves.observed["tokens"] or 0))
        if config.tokens is None
        else config.tokens
    )
    eligible = leaves.frame.filter(
        least(col("available"), *(_node_weight(config, depth) for depth in depths)) > 0
    )

    nodes = sizes.sparkSession.range(1).selectExpr(
        "CAST(array() AS array<string>) AS path", f"{total}L AS budget"
    )
    for depth in depths:
        children = (
            eligible.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("available").alias("available"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": _node_weight(config, depth),
                }
            )
            .join(nodes.selectExpr("path AS parent", "budget AS to_divide"), "parent")
        )
        nodes = _allocate_sibling_budgets(
            children.withColumn("capacity", col("available") * config.max_epochs)
        )
    return nodes


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get the same ``budget`` per unit of weight, capped at their capacity.

    With children in saturation order, each one's candidate water level is the budget left after filling the
    preceding children, divided by the weight of that child and all following ones. The highest candidate is the
    true level. Cumulative rounding then converts the budgets to integers while preserving their total.
    """
    siblings = Window.partitionBy("parent")
    saturation_order = siblings.orderBy(col("capacity") / col("weight"), "path")
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    current_and_following = siblings.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )

    remaining_budget = col("to_divide") - zeroifnull(F.sum("capacity").over(preceding))
    preceding_total = zeroifnull(F.sum("exact").over(preceding))
    rounded = F.round(preceding_total + col("exact")) - F.round(preceding_total)
    return (
        children.withColumn(
            "proposal", remaining_budget / F.sum("weight").over(current_and_following)
        )
        .withColumn(
            "exact", least("capacity", col("weight") * F.max("proposal").over(siblings))
        )
        .select(
            "path",
            "available",
            least(col("capacity"), rounded.cast("long")).alias("budget"),
        )
    )


def _build_sampling_plans(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``whole_epochs`` and the partial epoch's inclusive sort key cutoff (``last_place``) for each ``leaf``."""
    plans = _allocate_budgets(sizes, config).selectExpr(
        "to_json(path) AS leaf",
        "CAST(budget div available AS int) AS whole_epochs",
        "budget % available AS wanted",
    )
    plans = save(plans)
    leaf_docs = sizes.withColumn("leaf", to_json("path"))
    sort_key = _epoch_sort_key(col("whole_epochs"), config)
    cutoffs = plans.frame.filter("wanted > 0")
    in_range = lit(True)
    with SkewedJoin(leaf_docs, "leaf", ["doc_id"]) as docs:
        for bits in _SEARCH_BITS:
            df = (
                docs.join(cutoffs, plans.bytes)
                .filter(in_range)
                .withColumn("range", shiftright(sort_key, 64 - bits))
            )
            cutoffs, in_range = save(_find_budget_cutoff(df)).frame, shiftright(
                sort_key, 64 - bits
            ) == col("range")
    return plans.frame.drop("wanted").join(
        cutoffs.selectExpr("leaf", "range AS last_place"), "leaf", "left"
    )


def _find_budget_cutoff(df: DataFrame) -> DataFrame:
    """Find each leaf's ``range`` where cumulative tokens reach ``wanted``, and the budget remaining at its start."""
    range_totals = df.groupBy("leaf", "whole_epochs", "wanted", "range").agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("range")
    ) - col("tokens")
    remaining = range_totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND tokens").drop("tokens")
