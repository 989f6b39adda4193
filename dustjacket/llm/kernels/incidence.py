"""Kernels to build, partition and multiply the sparse document-shingle incidence matrix."""

import numpy as np
import pyarrow as pa

from dustjacket.llm.kernels.hashing import ngram_hashes, mix64
from dustjacket.llm.kernels.ragged import (
    Ragged,
    iter_bounded_slices,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from dustjacket.llm.kernels.words import WHITESPACE_TRANSLATION, Words

COLUMN_BLOCK_SCHEMA = """block long, owners array<long>, withheld array<int>, sent array<int>,
    keys array<int>"""

# Use dense multiplication for columns shared by more than 1 / _DENSE_FROM of a tile's row pairs.
_DENSE_FROM = 256
_CELLS_AT_ONCE = 1 << 21
# The low bits of each hash are replaced with a row index, so a single sort orders by both.
_ROW_BITS = 12


def shingle_sets(texts: list[bytes], width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = Words(texts, WHITESPACE_TRANSLATION).hashes()
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.from_lengths(
        ngram_hashes(padded, width)[ranges(starts, counts)], counts
    )
    for row in shingles:
        row.sort()
    is_first = run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return Ragged.from_lengths(
        shingles.values[is_first], shingles.sums(is_first, np.int64)
    )


def fingerprint_sets(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's fingerprint as two 64-bit halves."""
    halves = (
        sets.sums(terms, np.uint64) for terms in (sets.values, mix64(sets.values))
    )
    return tuple(half.view(np.int64) for half in halves)


def split_column_blocks(
    sets: Ragged, owners: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    """Partition a batch of rows into column blocks, keying each column by 32 bits of its hash.

    Rows with the same owner are identical and are deduplicated. At most two entries are emitted per
    column, which is enough to mark it as shared. The rest are counted as ``withheld`` and
    partitioned by owner, so that very frequent columns do not cause skew.
    """
    if len(sets) > 1 << _ROW_BITS:
        raise ValueError(f"At most {1 << _ROW_BITS} rows can be cut at once")
    owners, first_idx = np.unique(owners, return_index=True)
    sets = sets.take(first_idx)
    entries = np.sort(
        sets.values >> _ROW_BITS << _ROW_BITS | sets.owners().view(np.uint64)
    )
    columns = entries >> _ROW_BITS
    is_sent = np.ones(len(entries), bool)
    is_sent[2:] = columns[2:] != columns[:-2]

    row_idx = entries.view(np.int64) & ((1 << _ROW_BITS) - 1)
    column_blocks = ((entries >> 32) * np.uint64(n_blocks) >> 32).view(np.int64)
    cells = (
        np.where(is_sent, column_blocks, (owners % n_blocks).take(row_idx)) << _ROW_BITS
        | row_idx
    )
    order = np.argsort(cells)
    cells, is_sent = cells[order], is_sent[order]
    cell_groups = Ragged(cells, _run_bounds(cells))
    n_sent = cell_groups.sums(is_sent, np.int32)
    block_ids, row_idx = np.divmod(cells[cell_groups.offsets[:-1]], 1 << _ROW_BITS)
    bounds = _run_bounds(block_ids)
    keys = columns[order[is_sent]].astype(np.int32)
    return pa.record_batch(
        {
            "block": block_ids[bounds[:-1]],
            "owners": Ragged(owners[row_idx], bounds).to_arrow(),
            "withheld": Ragged(
                cell_groups.lengths.astype(np.int32) - n_sent, bounds
            ).to_arrow(),
            "sent": Ragged(n_sent, bounds).to_arrow(),
            "keys": Ragged(keys, lengths_to_offsets(n_sent)[bounds]).to_arrow(),
        }
    )


def count_shared(block: pa.Table, n_row_blocks: int) -> pa.Table:
    """Count the entries each owner shares with another in a column block, grouped by row block.

    Key collisions and owners that appear in multiple batches can only inflate a count, so it is a
    valid upper bound on any overlap.
    """
    owners, n_withheld, n_sent, keys = (
        Ragged.from_arrow(block[name]).values
        for name in ("owners", "withheld", "sent", "keys")
    )
    owners, owner_idx = np.unique(owners, return_inverse=True)
    entries = np.empty((len(keys), 2), "<u4")
    entries[:, 0], entries[:, 1] = np.repeat(owner_idx.astype(np.uint32), n_sent), keys
    entries.view("<u8").ravel().sort()
    is_first = run_start_mask(entries[:, 1])
    entries = entries[~(is_first & np.roll(is_first, -1))]
    postings = Ragged(entries[:, 0], _run_bounds(entries[:, 1]))
    is_shared = (
        postings.values[postings.offsets[:-1]]
        != postings.values[postings.offsets[1:] - 1]
    )
    n_shared = np.bincount(
        postings.take(np.flatnonzero(is_shared)).values, minlength=len(owners)
    )
    np.add.at(n_shared, owner_idx, n_withheld)
    owners = owners[n_shared > 0]
    n_shared = n_shared[n_shared > 0]
    order = np.argsort(owners % n_row_blocks)
    block_ids, block_sizes = np.unique(owners % n_row_blocks, return_counts=True)
    return pa.table(
        {
            "block": block_ids,
            "owners": Ragged.from_lengths(owners[order], block_sizes).to_arrow(),
            "shared": Ragged.from_lengths(n_shared[order], block_sizes).to_arrow(),
        }
    )


def total_shared(row_block: pa.Table) -> pa.Table:
    """Sum each owner's partial counts from ``count_shared`` across all column blocks."""
    owners, n_shared = (
        Ragged.from_arrow(row_block[name]).values for name in ("owners", "shared")
    )
    owners, owner_idx = np.unique(owners, return_inverse=True)
    return pa.table(
        {"owner": owners, "shared": np.bincount(owner_idx, n_shared).astype(np.int64)}
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute all pairwise intersection sizes between two row blocks as ``left @ right.T``."""
    columns, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_columns, right_columns = np.split(codes, [len(left.values)])
    left_rows = left.owners()
    right_rows = right.owners()
    right_counts = np.bincount(right_columns, minlength=len(columns))
    pair_counts = np.bincount(left_columns, minlength=len(columns)) * right_counts
    product = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts * _DENSE_FROM > product.size
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    step = max(_CELLS_AT_ONCE // max(product.shape), 1)
    for start in range(0, n_dense, step):
        width = min(step, n_dense - start)
        left_panel = _build_dense_panel(
            left_rows, dense_idx[left_columns] - start, len(left), width
        )
        right_panel = _build_dense_panel(
            right_rows, dense_idx[right_columns] - start, len(right), width
        )
        product += (left_panel @ right_panel.T).astype(np.int64)

    sparse_idx = np.flatnonzero(((pair_counts > 0) & ~is_dense)[left_columns])
    if len(sparse_idx):
        postings = Ragged.from_lengths(
            right_rows[np.argsort(right_columns)], right_counts
        )
        for batch in iter_bounded_slices(
            right_counts[left_columns[sparse_idx]], _CELLS_AT_ONCE, len(sparse_idx)
        ):
            matches = postings.take(left_columns[sparse_idx[batch]])
            cells = (
                left_rows[sparse_idx[batch]][matches.owners()] * len(right)
                + matches.values
            )
            product += np.bincount(cells, minlength=product.size).reshape(product.shape)
    return product


def label_components(count: int, edges: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the minimum node reachable through ``edges``."""
    root = np.arange(count)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(run_start_mask(sorted_values), True))


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    panel = np.zeros((height, width), np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
