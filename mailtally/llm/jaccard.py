"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

A *token* is the 64-bit hash of a shingle. Following Li, Yu and Koudas ("LES3", 2021), similar texts are
partitioned into small groups and each group's union of tokens is stored, forming a sparse token-by-group matrix.
A text's overlap with that union is an upper bound on its overlap with any member, so members are compared only
against texts whose bound reaches the threshold. The steps are:

1. Prune texts that have too many unique tokens to match any other text.
2. Partition the rest into size-bounded groups, keyed by a representative token.
3. Look up each group's rarest tokens in the matrix to find candidate group pairs.
4. For each pair, filter texts by the overlap bound, verify the remaining ones, and count their links.
5. Emit a spanning forest per pair instead of every link, and merge the forests into connected components.

Exact duplicates are treated as one text throughout. Counting links is quadratic in the size of the largest cluster
of *distinct*, mutually similar texts; the work is distributed across tasks as small matrix products. When only the
components are needed, such a cluster is connected first, and comparisons between its groups are then skipped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    nvl2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    group_filter,
    group_distinct,
    ranges,
)
from mailtally.llm.frames import (
    Store,
    distinct_texts,
    shuffle_partitions,
    stored,
    temporary_steps,
    text_digest,
    temp_column_name,
    join_text_results,
)
from mailtally.llm.token_groups import LINK_RESULTS_SCHEMA, visit_groups
from mailtally.llm.words import Texts, map_texts, hash_ngrams
from mailtally.operators.components import connected_components
from mailtally.operators.materialize import total_bytes

# Tokens that appear in at most this many texts are treated as equally rare.
_RARE_TOKEN_THRESHOLD = 4
# The pruning step samples tokens at this multiple of the allowed miss rate (1 - threshold).
_PROBES_PER_ALLOWED_MISS = 1.6
# Families with more groups than this are worth connecting in a preliminary pass.
_LARGE_FAMILY_SIZE = 16


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and group size limits. The limits do not affect the result."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(80, 100)
    group_texts: int = 512
    group_tokens: int = 2**18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word or more, and the threshold must be above 0 and at most 1."
            )


def similar_documents(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and represented as sets of distinct shingles.
    A text shorter than the shingle width yields a single shingle. Two rows are linked when their Jaccard
    similarity is at least the threshold. ``n_links`` counts the other rows linked to a row, including exact
    duplicates, and ``component_id`` is the smallest non-null ID in its connected component.
    A null or wordless text has no shingles or links and forms its own component. If ``count_links`` is false,
    ``n_links`` is null.
    """
    with temporary_steps(docs.sparkSession) as store:
        probe_rows = store(_extract_probe_rows(docs, settings), "probes")
        components = stored(
            _link_texts(docs, probe_rows, settings, count_links, store), "components"
        )
        rows = stored(probe_rows.drop("probes"), "rows")
    return rows.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        when(lit(count_links), zeroifnull("n_links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each ``similar_documents`` component, preserving all columns."""
    first_col = temp_column_name()
    with temporary_steps(docs.sparkSession) as store:
        components = _link_texts(
            docs,
            store(_extract_probe_rows(docs, settings), "probes"),
            settings,
            False,
            store,
        )
        components = stored(
            components.select("digest", col("first").alias(first_col)), "components"
        )
    is_first = col(first_col)["doc_id"].eqNullSafe(col("doc_id")) & (
        col(first_col)["digest"] == text_digest()
    )
    deduped = join_text_results(docs, components).filter(
        col(first_col).isNull() | is_first
    )
    # A second shuffle of the texts is needed only if a retained row is itself duplicated.
    has_duplicates = coalesce(col(first_col)["repeats"] > 1, lit(False))
    if not components.filter(has_duplicates).isEmpty():
        deduped = deduped.filter(~has_duplicates).unionByName(
            deduped.filter(has_duplicates).dropDuplicates([first_col])
        )
    return deduped.drop(first_col)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Texts.of(texts).lower().words()
    word_counts = np.diff(words.bounds)
    # Zero-pad short texts to one full shingle.
    offsets = sizes_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = words.hashes()
    tokens, offsets = hash_ngrams(padded, offsets, range(width))
    return group_distinct(tokens.view(np.int64), offsets)


def _link_texts(
    docs: DataFrame,
    probe_rows: DataFrame,
    settings: JaccardSettings,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Return ``n_links`` and the component's ``first`` row for each text with an exact or near duplicate."""

    def compute_links(*comparisons: DataFrame) -> DataFrame:
        results = (
            df.mapInArrow(
                partial(visit_groups, settings.threshold), LINK_RESULTS_SCHEMA
            )
            for df in comparisons
        )
        return store(reduce(DataFrame.unionByName, results), "links")

    sets = _build_prefix_tokens(
        _find_candidate_sets(docs, probe_rows, settings, store),
        settings.threshold,
        store,
    )
    groups = _build_token_groups(
        sets.withColumn("is_connected", lit(False)), settings, store
    )
    links = []

    large_families = groups.filter(col("parts") > _LARGE_FAMILY_SIZE)
    if not count_links and not large_families.isEmpty():
        links.append(
            compute_links(
                _visits(
                    groups,
                    large_families.selectExpr("group AS guest", "next_group AS host"),
                )
            )
        )
        regrouped = sets.join(
            store(_component_labels(links[0]), "labels"), "digest", "left"
        ).withColumns(
            {
                "is_connected": isnotnull("component"),
                "family": nvl2("component", xxhash64("component"), "family"),
            }
        )
        groups = _build_token_groups(regrouped, settings, store)

    self_pairs = groups.selectExpr(
        "members AS visitors", "members", "tokens", "true AS own"
    )
    links.append(
        compute_links(
            self_pairs,
            _visits(
                groups,
                store(_find_candidate_pairs(groups, settings.threshold), "pairs"),
            ),
        )
    )
    return _assign_components(probe_rows, reduce(DataFrame.unionByName, links), store)


def _extract_probe_rows(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    probes = map_texts(
        lambda: partial(_probe_tokens, settings), "n_shingles long, probes array<long>"
    ).alias("set")
    return docs.select("doc_id", text_digest().alias("digest"), probes).select(
        "doc_id", "digest", "set.*"
    )


def _probe_tokens(settings: JaccardSettings, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count and a token sample, drawn from the same hash range for all texts."""
    tokens, offsets = shingle_sets(texts, settings.shingle_words)
    in_range = (tokens & 0xFF) <= 256 * _PROBES_PER_ALLOWED_MISS * (
        1 - settings.threshold
    )
    return to_struct_array(
        n_shingles=np.diff(offsets),
        probes=to_list_array(*group_filter(tokens, offsets, in_range)),
    )


def _find_candidate_sets(
    docs: DataFrame, rows: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Return the ``tokens`` and number of ``copies`` of each text that could match a different text.

    A match must share at least the threshold fraction of a text's tokens. Sampled tokens unique to one text cannot
    be shared, and they alone are enough to prune most texts. All remaining texts are candidates.
    """
    unique_token_counts = (
        rows.select(xxhash64("digest").alias("owner"), explode("probes").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("own"))
    )
    texts = (
        rows.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(count("*").alias("copies"))
    )
    candidates = (
        texts.join(unique_token_counts, xxhash64("digest") == col("owner"), "left")
        .filter(
            col("n_shingles") - zeroifnull("own")
            >= _ceil_fraction(col("n_shingles"), settings.threshold)
        )
        .select("digest", "copies")
    )
    tokens = map_texts(
        lambda: lambda texts: to_list_array(
            *shingle_sets(texts, settings.shingle_words)
        ),
        "array<long>",
    )
    joined = distinct_texts(docs).join(store(candidates, "linkable"), "digest")
    return store(joined.select("digest", "copies", tokens.alias("tokens")), "sets")


def _build_token_groups(
    sets: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Group similar texts, collecting the ``members`` and the unions of their ``tokens`` and prefixes.

    Each family is split into enough ``parts`` to fit the size limits. Groups in the same ``cluster`` need not be
    compared with each other.
    """
    load_factor = greatest(
        count("*") / settings.group_texts, F.sum("size") / settings.group_tokens
    )
    split_families = (
        sets.groupBy("family").agg(ceil(load_factor).alias("parts")).filter("parts > 1")
    )
    part = pmod(xxhash64("digest"), coalesce("parts", lit(1))).alias("part")

    def collect_union(name: str) -> Column:
        return array_distinct(flatten(collect_list(name))).alias(name)

    groups = (
        sets.join(store(split_families, "families"), "family", "left")
        .groupBy("family", "is_connected", "parts", part)
        .agg(
            collect_list(struct("digest", "copies", "tokens")).alias("members"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            *map(collect_union, ("tokens", "sought", "listed")),
        )
        .selectExpr(
            "*",
            "xxhash64(family, part) AS group",
            "xxhash64(family, part + 1) AS next_group",
        )
        .withColumn("cluster", expr("if(is_connected, family, group)"))
    )
    return store(groups, "groups")


def _build_prefix_tokens(
    sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Add a probe prefix (``sought``), an index prefix (``listed``) and a blocking key (``family``) to each set.

    Prefix filtering (Xiao et al., 2008): with tokens in a global order, rarest first, two matching texts must share
    a token between the larger text's probe prefix and the smaller text's index prefix.

    The family is a MinHash over tokens whose frequency is close to the set's median. This excludes both
    text-specific edits and boilerplate, so near duplicates tend to share a family and unrelated texts do not.
    """
    postings = sets.select(
        xxhash64("digest").alias("owner"), explode("tokens").alias("token")
    )
    frequent = store(
        postings.groupBy("token").count().filter(col("count") > _RARE_TOKEN_THRESHOLD),
        "frequent",
    )
    by_count = sort_array(collect_list(struct("count", "token")))
    common = store(
        postings.join(frequent, "token").groupBy("owner").agg(by_count.alias("common")),
        "common",
    )

    def prefix_tokens(min_overlap: Fraction) -> Column:
        return F.slice(
            "order",
            1,
            (col("size") - _ceil_fraction(col("size"), min_overlap) + 1).cast("int"),
        )

    median = get("common", F.size("common") - (col("size") / 2).cast("int") - 1)[
        "count"
    ]
    near_median = F.filter(
        "common",
        lambda entry: entry["count"].between(col("median") / 2, col("median") * 2),
    )
    family = xxhash64(
        coalesce(array_min(near_median["token"]), get("order", 0)), floor(log2("size"))
    )
    with_prefixes = (
        sets.join(common, xxhash64("digest") == col("owner"), "left")
        .withColumns(
            {
                "common": coalesce("common", array()),
                "size": F.size("tokens").cast("long"),
            }
        )
        .withColumns(
            {
                "order": concat(array_except("tokens", "common.token"), "common.token"),
                "median": median,
            }
        )
        .select(
            *sets.columns,
            "size",
            family.alias("family"),
            prefix_tokens(threshold).alias("sought"),
            prefix_tokens(2 * threshold / (1 + threshold)).alias("listed"),
        )
    )
    return store(with_prefixes, "ordered")


def _find_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of groups from different clusters that pass the prefix and length filters."""
    probes = groups.selectExpr(
        "group", "cluster", "smallest", "largest", "explode(sought) AS token"
    )
    index = groups.selectExpr(
        "group",
        "cluster AS other_cluster",
        "smallest",
        "largest",
        "explode(listed) AS token",
    )
    return (
        probes.join(index.select("token", "other_cluster").distinct(), "token")
        .filter("cluster != other_cluster")
        .alias("seeking")
        .join(index.alias("listing"), ["token", "other_cluster"])
        .filter("listing.smallest <= seeking.largest")
        .filter(
            col("listing.largest") >= _ceil_fraction(col("seeking.smallest"), threshold)
        )
        .selectExpr(
            "least(seeking.group, listing.group) AS guest",
            "greatest(seeking.group, listing.group) AS host",
        )
        .distinct()
    )


def _visits(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to its ``guest`` and ``host`` groups to build the input for ``visit_groups``."""
    return (
        pairs.join(groups.selectExpr("group AS guest", "members AS visitors"), "guest")
        .join(groups.selectExpr("group AS host", "members", "tokens"), "host")
        .repartition(shuffle_partitions(groups), "guest", "host")
        .selectExpr("visitors", "members", "tokens", "false AS own")
    )


def _component_labels(links: DataFrame) -> DataFrame:
    edges = links.filter("digest != root").selectExpr(
        "digest AS source", "root AS target"
    )
    return connected_components(
        edges, edges.agg(total_bytes(edges)).first()[0]
    ).withColumnRenamed("node", "digest")


def _assign_components(rows: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    texts = (
        rows.filter("n_shingles > 0")
        .groupBy("digest", "doc_id")
        .agg(count("*").alias("repeats"))
        .groupBy("digest")
        .agg(
            F.sum("repeats").alias("copies"),
            F.min(
                struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "repeats")
            ).alias("first"),
        )
        .join(
            links.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .filter("n_links > 0")
        .join(_component_labels(links), "digest", "left")
        .select(
            "digest",
            "n_links",
            "first",
            coalesce("component", "digest").alias("component"),
        )
    )
    texts = store(texts, "linked")
    representatives = store(
        texts.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    return texts.drop("first").join(representatives, "component").drop("component")


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` in integer arithmetic to avoid floating-point error."""
    return call_function(
        "div", size * share.numerator + (share.denominator - 1), lit(share.denominator)
    )
