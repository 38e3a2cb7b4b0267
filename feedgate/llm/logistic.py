"""Logistic regression with soft targets, used to train this package's classifiers on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEPS = 400
_RATE = 0.5
_MOMENTUM = 0.9
_MEMORY = 0.95


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Examples:
    """Training examples as a sparse COO matrix, with a target in [0, 1] and a sample weight for each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Examples:
        """Build examples from ``target``, ``weight``, a ``features`` list and optional ``values`` (default 1)."""
        columns = pc.list_flatten(table["features"]).to_numpy().astype(np.intp)
        values = (
            pc.list_flatten(table["values"]).to_numpy()
            if "values" in table.column_names
            else np.ones(1)
        )
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["features"]).to_numpy()
        )
        return cls(
            rows,
            columns,
            values,
            table["target"].to_numpy(),
            table["weight"].to_numpy(),
        )

    def fit(
        self,
        initial_coefficients: np.ndarray,
        l1: np.ndarray | None = None,
        l2: float = 0.0,
    ) -> np.ndarray:
        """Return the coefficients that minimise the regularised, weighted log loss, using projected Adam.

        ``l2`` shrinks them towards ``initial_coefficients``. If given, ``l1`` holds a penalty for each column except
        the first (the intercept) and constrains those coefficients to be non-negative.
        """
        coefficients, (first_moment, second_moment) = initial_coefficients.astype(
            float
        ), np.zeros((2, len(initial_coefficients)))
        for step in range(1, _STEPS + 1):
            logits = np.bincount(
                self.rows, coefficients[self.columns] * self.values, len(self.targets)
            )
            errors = self.weights * (sigmoid(logits) - self.targets)
            gradient = np.bincount(
                self.columns, errors[self.rows] * self.values, len(initial_coefficients)
            )
            gradient = gradient + l2 * (coefficients - initial_coefficients)
            gradient[1:] += 0 if l1 is None else l1
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - _MOMENTUM**step)
                / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-6)
            )
            coefficients -= _RATE * (1 - step / _STEPS) * direction
            if l1 is not None:
                coefficients[1:] = coefficients[1:].clip(min=0)
        return coefficients
