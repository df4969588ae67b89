"""Vectorized operations on blocks, each holding up to 156 values for one base, measure, year and place.

A block is stored as a sparse list of ``(slot, amount)`` and unpacked into a dense array with the axes month (0 for
the annual total), movement and service. These functions process whole Arrow batches of blocks at once. ``expected``
flags, for each block and axis, whether the sum constraint on that axis applies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerotally.functions.members import (
    MOVEMENTS,
    SERVICES,
    TOTAL_MOVEMENT,
    TOTAL_SERVICE,
)
from aerotally.session import register_pickle_by_value

BLOCK_SHAPE = (13, len(MOVEMENTS), len(SERVICES))
SLOTS_PER_BLOCK = BLOCK_SHAPE[0] * BLOCK_SHAPE[1] * BLOCK_SHAPE[2]
# Per axis, the index of the total member, and the indices to which a total with no breakdown is allocated.
TOTAL_INDICES = (0, MOVEMENTS.index(TOTAL_MOVEMENT), SERVICES.index(TOTAL_SERVICE))
RESIDUAL_TARGET_INDICES = (range(1, 13), range(2), [SERVICES.index("REGULAR")])

BLOCK_SCHEMA = "array<struct<slot: int, amount: bigint>>"

register_pickle_by_value(__name__)


def corrected(
    published: pa.Array, own_gap: pa.Array, area_gap: pa.Array, expected: pa.Array
) -> pa.Array:
    """Greedily apply corrections that each fix at least two sum constraints, and fix more than they break.

    ``own_gap`` is the place's value minus the sum of its children, and ``area_gap`` is the same for its parent
    area; a gap is null if there is no such constraint. Each iteration applies the best correction per block, so
    the number of violated constraints strictly decreases.
    """
    values = _to_dense(published)
    own_gaps = _to_dense(own_gap)
    area_gaps = _to_dense(area_gap)
    axis_flags = _unpack_flags(expected)
    constraint_mask = np.array(
        [
            *axis_flags,
            *(
                gap.is_valid().to_numpy(zero_copy_only=False)
                for gap in (own_gap, area_gap)
            ),
        ]
    )
    active_blocks = np.arange(len(values))
    while len(active_blocks):
        axis_corrections = [
            _compute_axis_corrections(values[active_blocks], axis)
            for axis in range(len(BLOCK_SHAPE))
        ]
        corrections = np.stack(
            [*axis_corrections, -own_gaps[active_blocks], area_gaps[active_blocks]]
        ).reshape(len(constraint_mask), -1, SLOTS_PER_BLOCK)
        corrections *= constraint_mask[:, active_blocks, None]
        block_idx, slot_idx = np.nonzero(np.count_nonzero(corrections, axis=0) >= 2)
        deltas = corrections[:, block_idx, slot_idx]
        block_idx = active_blocks[block_idx]
        cell_idx = (block_idx, *np.unravel_index(slot_idx, BLOCK_SHAPE))

        num_fixed = (
            (deltas[:, None] == deltas).sum(axis=1)
            * (deltas != 0)
            * (values[cell_idx] + deltas >= 0)
        )
        net_gains = np.where(
            num_fixed >= 2,
            num_fixed - (constraint_mask[:, block_idx] & (deltas == 0)).sum(axis=0),
            0,
        )
        ranking = np.argsort(-net_gains.max(axis=0), kind="stable")[
            : np.count_nonzero(net_gains.max(axis=0) > 0)
        ]
        active_blocks, first_idx = np.unique(block_idx[ranking], return_index=True)
        best_idx = ranking[first_idx]
        best_delta = deltas[net_gains[:, best_idx].argmax(axis=0), best_idx]
        target_idx = tuple(index[best_idx] for index in cell_idx)
        values[target_idx] += best_delta
        own_gaps[target_idx] += best_delta
        area_gaps[target_idx] -= best_delta
    return _to_sparse(values)


def finest(blocks: pa.Array, expected: pa.Array) -> pa.Array:
    """Drop the expected totals, allocating any with no breakdown evenly across :data:`RESIDUAL_TARGET_INDICES`."""
    values = _to_dense(blocks)
    for axis, applies in enumerate(_unpack_flags(expected)):
        members = np.moveaxis(values, axis + 1, 0)
        total = members[TOTAL_INDICES[axis]] * applies[:, None, None]
        members[TOTAL_INDICES[axis]] -= total
        unallocated = total * ~members.any(axis=0)
        for offset, target_idx in enumerate(RESIDUAL_TARGET_INDICES[axis]):
            members[target_idx] += (unallocated + offset) // len(
                RESIDUAL_TARGET_INDICES[axis]
            )
    return _to_sparse(values)


def with_totals(blocks: pa.Array, expected: pa.Array) -> pa.Array:
    """Add every expected total to blocks of leaf-level values, as returned by :func:`finest`."""
    values = _to_dense(blocks)
    for axis, applies in enumerate(_unpack_flags(expected)):
        members = np.moveaxis(values, axis + 1, 0)
        members[TOTAL_INDICES[axis]] += members.sum(axis=0) * applies[:, None, None]
    return _to_sparse(values)


def _compute_axis_corrections(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute, for each value, the delta that would on its own satisfy the sum constraint along ``axis``.

    The only nonzero value in a sum is left unchanged, since missing data is not evidence that it is wrong.
    """
    shape = [size if dim == axis else 1 for dim, size in enumerate(BLOCK_SHAPE)]
    sign = np.where(np.arange(BLOCK_SHAPE[axis]) == TOTAL_INDICES[axis], 1, -1).reshape(
        shape
    )
    has_other_values = values.sum(axis=axis + 1, keepdims=True) > values
    return -sign * (values * sign).sum(axis=axis + 1, keepdims=True) * has_other_values


def _unpack_flags(expected: pa.Array) -> np.ndarray:
    return (
        expected.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(BLOCK_SHAPE))
        .T
    )


def _to_dense(blocks: pa.Array) -> np.ndarray:
    values = np.zeros((len(blocks), SLOTS_PER_BLOCK), dtype=np.int64)
    slots, amounts = blocks.flatten().flatten()
    rows = np.repeat(
        np.arange(len(blocks)), blocks.value_lengths().fill_null(0).to_numpy()
    )
    values[rows, slots.to_numpy()] = amounts.fill_null(0).to_numpy()
    return values.reshape(-1, *BLOCK_SHAPE)


def _to_sparse(values: np.ndarray) -> pa.Array:
    flat = values.reshape(-1, SLOTS_PER_BLOCK)
    rows, slots = np.nonzero(flat)
    entries = pa.StructArray.from_arrays(
        [slots.astype(np.int32), flat[rows, slots]], ["slot", "amount"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(flat) + 1)).astype(np.int32), entries
    )
