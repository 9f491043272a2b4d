"""Executor side of the Jaccard join: prune each group pair by an upper bound, verify candidates and count links."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINK_RESULTS_SCHEMA = "digest binary, root binary, links long"
_TOKENS_PER_PRODUCT = 2048


class _Group(NamedTuple):
    """A group of texts with their tokens flattened. ``owners`` maps each token to the index of its text."""

    digests: pa.Array
    copies: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Group":
        digests, copies, tokens = members.flatten()
        sizes = np.diff(tokens.offsets).astype(np.int64)
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            digests, copies.to_numpy(), sizes, text_indices, tokens.flatten().to_numpy()
        )


def visit_groups(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each group pair and yield every linked text's matching row count and connected component root.

    Each input row holds the probe texts (``visitors``), the target group's ``members`` and union of ``tokens``,
    and whether the pair is a self-join (``own``).
    """
    for batch in batches:
        results = []
        for probe_members, target_members, token_union, is_self_join in zip(
            *batch.columns
        ):
            if is_self_join.as_py() and len(target_members) == 1:
                continue
            probes = _Group.of(probe_members.values)
            targets = _Group.of(target_members.values)
            link_matrix = _compute_link_matrix(
                probes, targets, np.sort(token_union.values), threshold
            )
            if is_self_join.as_py():
                np.fill_diagonal(link_matrix, False)
            if link_matrix.any():
                results.append(
                    _build_spanning_forest(
                        link_matrix, probes, targets, is_self_join.as_py()
                    )
                )
        if results:
            yield pa.concat_batches(results)


def _compute_link_matrix(
    probes: _Group, targets: _Group, token_union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the probe-target pairs that meet the Jaccard threshold.

    Only probes whose similarity upper bound meets the threshold are compared with the targets.
    """
    link_matrix = np.zeros((len(probes.sizes), len(targets.sizes)), bool)
    columns = np.minimum(
        np.searchsorted(token_union, probes.tokens), len(token_union) - 1
    )
    in_union = token_union[columns] == probes.tokens
    max_overlaps = np.bincount(probes.owners[in_union], minlength=len(probes.sizes))
    is_candidate = (
        max_overlaps * threshold.denominator >= probes.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return link_matrix

    token_mask = in_union & is_candidate[probes.owners]
    probe_cells = (
        (np.cumsum(is_candidate) - 1)[probes.owners[token_mask]],
        columns[token_mask],
        is_candidate.sum(),
    )
    target_cells = (
        targets.owners,
        np.searchsorted(token_union, targets.tokens),
        len(targets.sizes),
    )
    overlaps = np.zeros((is_candidate.sum(), len(targets.sizes)), np.int64)
    for start in range(0, len(token_union), _TOKENS_PER_PRODUCT):
        column_range = range(start, min(start + _TOKENS_PER_PRODUCT, len(token_union)))
        overlaps += (
            _build_incidence_matrix(*probe_cells, column_range)
            @ _build_incidence_matrix(*target_cells, column_range).T
        ).astype(np.int64)

    union_sizes = probes.sizes[is_candidate, None] + targets.sizes - overlaps
    link_matrix[is_candidate] = (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    return link_matrix


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, column_range: range
) -> np.ndarray:
    """Build the ``column_range`` slice of a binary matrix with ones at the given coordinates."""
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def _build_spanning_forest(
    link_matrix: np.ndarray, probes: _Group, targets: _Group, is_self_join: bool
) -> pa.RecordBatch:
    """Build the result rows for a group pair. Each connected component is rooted at one of its probe texts."""
    probe_roots = np.full(len(probes.sizes), -1)
    target_roots = np.full(len(targets.sizes), -1)
    for root in np.flatnonzero(link_matrix.any(axis=1)):
        frontier = [root] if probe_roots[root] < 0 else []
        while len(frontier):
            probe_roots[frontier] = root
            new_targets = link_matrix[frontier].any(axis=0) & (target_roots < 0)
            target_roots[new_targets] = root
            frontier = np.flatnonzero(
                link_matrix[:, new_targets].any(axis=1) & (probe_roots < 0)
            )

    # In a self-join each text is both a probe and a target, so count its links on one side only.
    target_links = (
        np.zeros_like(targets.copies) if is_self_join else probes.copies @ link_matrix
    )
    roots = np.concatenate([probe_roots, target_roots])
    links = np.concatenate([link_matrix @ targets.copies, target_links])
    rows = np.flatnonzero(roots >= 0)
    digests = pa.concat_arrays([probes.digests, targets.digests])
    return pa.record_batch(
        {
            "digest": digests.take(rows),
            "root": digests.take(roots[rows]),
            "links": links[rows],
        }
    )
