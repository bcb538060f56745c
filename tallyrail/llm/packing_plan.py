"""Build a bin-packing plan from a size histogram using non-negative least squares (Krell et al., 2021).

A *combination* lists the piece sizes in one bin in descending order, and a *plan* maps each
combination to its repeat count. The cost depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Combination = tuple[int, ...]


def build_packing_plan(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> dict[Combination, int]:
    """Return a plan with exactly one slot per piece, given a ``histogram`` of sizes 1 to ``capacity``.

    Fits repeat counts for all combinations of up to ``max_depth`` sizes that exactly fill a bin,
    then rounds them and caps them by the available pieces. Remaining pieces are packed greedily.
    """
    combinations = list(iter_integer_partitions(capacity, max_depth))
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    for column, combination in zip(packing_matrix.T, combinations):
        np.add.at(column, list(combination), 1)
    # Small leftover pieces fit into gaps easily, so their residuals get less weight.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    counts = np.array(
        [histogram.get(size, 0) for size in range(capacity + 1)], np.float64
    )
    fitted_repeats = non_negative_least_squares(
        packing_matrix * weights[:, None], counts * weights
    )

    remaining, plan = Counter(histogram), Counter()
    for index in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats)
    ]:
        required = Counter(combinations[index])
        repeats = min(
            round(float(fitted_repeats[index])),
            *(remaining[size] // n for size, n in required.items()),
        )
        plan[combinations[index]] = repeats
        remaining.subtract({size: n * repeats for size, n in required.items()})
    return dict(
        sorted((plan + best_fit_decreasing(remaining, capacity)).items(), reverse=True)
    )


def iter_integer_partitions(
    total: int, max_parts: int, max_size: int | None = None
) -> Iterator[Combination]:
    """Yield every integer partition of ``total`` with at most ``max_parts`` parts, none above ``max_size``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(
            min(total, max_size or total), -(-total // max_parts) - 1, -1
        ):
            yield from (
                (first, *rest)
                for rest in iter_integer_partitions(total - first, max_parts - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise the norm of ``matrix @ x - target`` over x >= 0 with the Lawson-Hanson active-set method.

    The solution has at most as many non-zero entries as the matrix has rows, so rounding loses little.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.intp)
    tolerance = 1e-7 * max(1.0, float(np.abs(target).max()))
    for _ in range(10 * len(matrix)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            candidate = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if candidate.min() > 0:
                solution[passive_set] = candidate
                break
            step_limits = np.where(
                candidate <= 0, current / np.maximum(current - candidate, 1e-30), np.inf
            )
            updated = np.maximum(current + step_limits.min() * (candidate - current), 0)
            updated[step_limits.argmin()] = 0
            solution[passive_set] = updated
            passive_set = passive_set[updated > 0]
    return solution


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Combination]:
    """Assign each piece, largest first, to the fullest bin that fits it; identical bins are filled in bulk."""
    bins_by_space: list[Counter[Combination]] = [Counter() for _ in range(capacity + 1)]
    bins_by_space[capacity][()] = sum(histogram.values())
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space = next(
                space for space in range(size, capacity + 1) if bins_by_space[space]
            )
            combination, n_bins = bins_by_space[free_space].popitem()
            per_bin = min(free_space // size, count)
            n_filled = min(n_bins, count // per_bin)
            bins_by_space[free_space - per_bin * size][
                combination + (size,) * per_bin
            ] += n_filled
            if n_filled < n_bins:
                bins_by_space[free_space][combination] = n_bins - n_filled
            count -= n_filled * per_bin
    return sum(bins_by_space[:capacity], Counter())
