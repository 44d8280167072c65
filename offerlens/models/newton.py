"""Newton's method for L2-regularised logistic regression, on rows persisted as dense blocks on the executors.

Each iteration is one Spark job in which every task computes its partition's gradient and Hessian by matrix products.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from offerlens.models.examples import INPUTS, input_size
from offerlens.sources.shipping import ship_library

# The fit has converged when every coefficient changes by less than this.
_TOLERANCE = 1e-4
# Sized so that a block fits in the CPU cache.
_BLOCK_ROWS = 1_000
# Above this many tasks, partial sums are reduced on the executors before reaching the driver.
_MAX_COLLECTED = 128

# Maps labels, weights and margins to each row's working weight and weighted target for a least-squares (IRLS) step.
IrlsTermsFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def minimize_log_loss(weighted_df: DataFrame, max_iter: int) -> np.ndarray | None:
    """Minimise the total weighted log-loss of ``label, weight, inputs`` rows plus an L2 penalty.

    The penalty is half the sum of the squared coefficients. Return the coefficients followed by the intercept,
    or None if the fit does not converge.
    """
    ship_library(weighted_df.sparkSession)
    penalty = np.diag(np.r_[np.ones(input_size(weighted_df)), 0])
    blocks = (
        weighted_df.select("label", "weight", INPUTS)
        .mapInArrow(_blocks, "values binary")
        .rdd
    )
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        # The initial solve uses full row weights, 4x those of a Newton step at p = 0.5, so scale the penalty to match.
        hessian, rhs = _sums(blocks, _initial_irls_terms, np.zeros(len(penalty)))
        model = np.linalg.solve(hessian + 4 * penalty, rhs)
        for _ in range(max_iter):
            hessian, rhs = _sums(blocks, _step_irls_terms, model)
            step = np.linalg.solve(hessian + penalty, rhs - penalty @ model)
            model = model + step
            if np.abs(step).max() < _TOLERANCE:
                return model
        return None
    except np.linalg.LinAlgError:
        return None
    finally:
        blocks.unpersist()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield serialised matrices with one column per example: label, weight, features and a 1 for the intercept."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            labels, weights, inputs = batch.slice(start, _BLOCK_ROWS).columns
            features = inputs.flatten().to_numpy().reshape(len(labels), -1).T
            block = np.vstack(
                [labels.to_numpy(), weights.to_numpy(), features, np.ones(len(labels))],
                dtype=float,
            )
            yield pa.record_batch({"values": [block.tobytes()]})


def _sums(
    blocks: RDD, working: IrlsTermsFn, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the left- and right-hand sides of the normal equations across all partitions."""
    partials = blocks.mapPartitions(
        partial(_accumulate_normal_equations, working, model)
    )
    sums = (
        sum(partials.collect())
        if blocks.getNumPartitions() <= _MAX_COLLECTED
        else partials.treeReduce(operator.add)
    )
    return sums[:-1], sums[-1]


def _accumulate_normal_equations(
    working: IrlsTermsFn, model: np.ndarray, blocks: Iterable[Row]
) -> Iterator[np.ndarray]:
    sums = np.zeros((len(model) + 1, len(model)))
    for (block_bytes,) in blocks:
        block = np.frombuffer(block_bytes).reshape(len(model) + 2, -1)
        inputs = block[2:]
        weights, targets = working(block[0], block[1], model @ inputs)
        scaled_inputs = inputs * np.sqrt(weights)
        sums[:-1] += scaled_inputs @ scaled_inputs.T
        sums[-1] += inputs @ targets
    yield sums


def _initial_irls_terms(
    labels: np.ndarray, weights: np.ndarray, _margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard starting terms for a binomial GLM, using the log-odds of labels smoothed towards 0.5."""
    return weights, weights * np.log(
        (weights * labels + 0.5) / (weights * (1 - labels) + 0.5)
    )


def _step_irls_terms(
    labels: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = (1 + np.tanh(margins / 2)) / 2
    return weights * scores * (1 - scores), weights * (labels - scores)
