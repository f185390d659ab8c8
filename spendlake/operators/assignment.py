"""Solve the linear assignment problem for each row's small score matrix, with a confidence margin per match."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors can run the solver without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_assignment(scores: Column) -> Column:
    """Return each candidate's ``role`` and ``margin``, given a candidate-by-role score matrix as nested arrays.

    Maximizes the total score while assigning each role at most once. An unassigned candidate has a null role and
    scores 0. The margin is the minimum drop in total score if that candidate's assignment were changed.
    """

    def solve_batch(matrices: pa.Array) -> pa.Array:
        assignments = [
            list(zip(*solve_assignment(np.array(matrix, float))))
            for matrix in matrices.to_pylist()
        ]
        return pa.array(
            assignments,
            pa.list_(pa.struct({"role": pa.int32(), "margin": pa.float64()})),
        )

    return F.arrow_udf(solve_batch, "array<struct<role: int, margin: double>>")(scores)


def solve_assignment(scores: np.ndarray) -> tuple[list[int | None], list[float]]:
    """Return the role and margin for each row of ``scores``. Runtime is linear in candidates and cubic in roles."""
    n_candidates, n_roles = scores.shape
    costs = np.hstack([-scores.T, np.zeros((n_roles, n_roles))])
    assigned = _min_cost_assignment(costs)
    cost_deltas = costs - costs[np.arange(n_roles), assigned, None]

    # Any alternative assignment is a cycle of reassignments between roles; Floyd-Warshall finds the cheapest. The last
    # node is the pool of unassigned candidates: any role can draw from it, and returning a candidate has zero cost.
    path_costs = np.zeros((n_roles + 1, n_roles + 1))
    path_costs[:-1] = np.column_stack(
        [cost_deltas[:, assigned], np.delete(cost_deltas, assigned, axis=1).min(axis=1)]
    )
    np.fill_diagonal(path_costs, np.inf)
    for via in range(n_roles + 1):
        path_costs = np.minimum(path_costs, path_costs[:, via, None] + path_costs[via])
    margins = (cost_deltas + path_costs[-1, :-1, None]).min(axis=0)
    margins[assigned] = path_costs.diagonal()[:-1]
    roles = dict(zip(assigned.tolist(), range(n_roles)))
    return [roles.get(candidate) for candidate in range(n_candidates)], margins[
        :n_candidates
    ].tolist()


def _min_cost_assignment(costs: np.ndarray) -> np.ndarray:
    """Assign each row a distinct column at minimum total cost (Hungarian algorithm with shortest augmenting paths)."""
    n_rows, n_cols = costs.shape
    potentials = np.zeros(n_cols)
    col_to_row = np.full(n_cols, -1)
    row_to_col = np.full(n_rows, -1)
    for new_row in range(n_rows):
        distances = costs[new_row] + potentials
        predecessors = np.full(n_cols, new_row)
        visited = np.zeros(n_cols, bool)
        while (
            row := col_to_row[col := np.where(visited, np.inf, distances).argmin()]
        ) >= 0:
            visited[col] = True
            new_distances = (
                distances[col]
                + (costs[row] + potentials)
                - (costs[row, col] + potentials[col])
            )
            is_shorter = (new_distances < distances) & ~visited
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                row,
            )
        potentials[visited] += distances[col] - distances[visited]
        while col >= 0:
            col_to_row[col] = row = predecessors[col]
            row_to_col[row], col = col, row_to_col[row]
    return row_to_col
