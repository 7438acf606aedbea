"""Models fitted on the current table, with Spark ML or plain aggregates."""

# Pass as a Spark ML estimator's `maxIter` so that only the convergence tolerance stops training.
UNBOUNDED_MAX_ITER = 2**31 - 1
