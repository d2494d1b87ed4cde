"""Model admissions as seats * cinema factor * film appeal, using iterative proportional fitting.

Each iteration (sweep) scales every cinema to its observed total and then does the same for every film. The pairs
stay partitioned by cinema, so an iteration shuffles only one partial sum per film and task. Convergence is slow
when groups of cinemas share few films, so each step extrapolates from recent iterations (Anderson acceleration).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.ratios import safe_divide
from showtally.scratch import cached, materialize

TOLERANCE = 1e-10
MAX_ITERATIONS = 1000

# Number of iterations used for extrapolation, and how far it may move a log factor from the unaccelerated step.
_HISTORY_SIZE = 16
_MAX_STEP = 2.0

# Loss differences below this are floating-point noise caused by summation order.
_NOISE_FLOOR = 1e-12


def demand_factors(
    film_sums: DataFrame, tolerance: float = TOLERANCE, max_sweeps: int = MAX_ITERATIONS
) -> DataFrame:
    """Return ``expected_people`` per cinema and film, with ``performance`` as the ratio of actual to expected.

    ``film_sums`` holds ``people`` and ``seats`` per ``pos_cinema`` and film; pairs are dropped unless both are positive.
    Expected admissions sum to the observed total for every cinema, and for every film within the relative
    ``tolerance``.
    """
    valid_sums = film_sums.filter(
        all_not_null("pos_cinema", "film")
        & (F.col("people") > 0)
        & (F.col("seats") > 0)
    )
    pairs = materialize(
        valid_sums.select("pos_cinema", "film", "people", "seats"), "pairs"
    )
    with cached(
        pairs.repartition("pos_cinema").sortWithinPartitions("pos_cinema")
    ) as by_cinema:
        appeal = _fit_appeal(by_cinema, tolerance, max_sweeps)
    fitted = _with_expected_admissions(pairs, appeal)
    return fitted.select(
        *pairs.columns,
        "expected_people",
        safe_divide("people", "expected_people").alias("performance"),
    )


def _with_expected_admissions(pairs: DataFrame, appeal: DataFrame) -> DataFrame:
    """Allocate each cinema's admissions to its films in proportion to seats times appeal."""
    cinema_window = Window.partitionBy("pos_cinema")
    weight = F.col("seats") * F.exp("log_appeal")
    joined = pairs.join(appeal.select("film", "log_appeal"), "film")
    return joined.withColumn(
        "expected_people",
        weight
        / F.sum(weight).over(cinema_window)
        * F.sum("people").over(cinema_window),
    )


def _fit_appeal(pairs: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
    """Fit each film's ``log_appeal``, initialized from its raw admissions per seat."""
    empty_history = dict.fromkeys(["gaps", "targets"], F.array().cast("array<double>"))
    initial = pairs.groupBy("film").agg(
        F.log(F.sum("people") / F.sum("seats")).alias("log_appeal")
    )
    candidate = materialize(initial, "appeal").withColumns(empty_history)
    accepted, best_loss, gram = candidate, np.inf, np.zeros((0, 0))
    for _ in range(max_sweeps):
        residuals = [
            F.col("gaps")[lag] for lag in range(min(len(gram) + 1, _HISTORY_SIZE))
        ]
        updated = materialize(
            _run_iteration(pairs, candidate, len(residuals)), "appeal"
        )
        metrics = [
            F.max(F.abs(residuals[0])),
            F.sum("misfit") / F.sum("people"),
            *(F.sum(residuals[0] * r) for r in residuals),
        ]
        max_residual, loss, *inner_products = updated.agg(*metrics).first()
        if max_residual is None or max_residual <= tolerance:
            return updated

        base_step = F.col("targets")[0]
        if len(gram) > 1 and loss > best_loss + _NOISE_FLOOR:
            # The extrapolation overshot. Restart with an unaccelerated step from the last accepted iterate, which never does.
            candidate, gram = accepted.withColumn("log_appeal", base_step), np.zeros(
                (0, 0)
            )
            continue
        accepted, best_loss, gram = (
            updated,
            loss,
            _update_gram_matrix(gram, inner_products),
        )
        extrapolated = sum(
            weight * F.col("targets")[lag]
            for lag, weight in enumerate(_solve_mixing_weights(gram))
        )
        candidate = accepted.withColumn(
            "log_appeal",
            F.least(
                F.greatest(extrapolated, base_step - _MAX_STEP), base_step + _MAX_STEP
            ),
        )
    raise RuntimeError(
        f"Film totals were not within {tolerance} after {max_sweeps} sweeps."
    )


def _run_iteration(pairs: DataFrame, films: DataFrame, history_size: int) -> DataFrame:
    """Run one iteration, prepending each film's log residual to ``gaps`` and its corrected log appeal to ``targets``."""
    by_film = _with_expected_admissions(pairs, films).groupBy("film")
    totals = by_film.agg(
        F.sum("people").alias("people"),
        F.log(F.sum("people") / F.sum("expected_people")).alias("gap"),
        F.sum(
            F.col("people") * F.log(F.col("people") / F.col("expected_people"))
        ).alias("misfit"),
    )
    return (
        films.select("film", "log_appeal", "gaps", "targets")
        .join(totals, "film")
        .withColumn(
            "gaps", F.slice(F.array_prepend("gaps", F.col("gap")), 1, history_size)
        )
        .withColumn(
            "targets",
            F.slice(
                F.array_prepend("targets", F.col("log_appeal") + F.col("gap")),
                1,
                history_size,
            ),
        )
    )


def _update_gram_matrix(gram: np.ndarray, inner_products: list[float]) -> np.ndarray:
    """Return the Gram matrix of the residual history, newest first, updated with the latest inner products."""
    extended = np.pad(gram, (1, 0))[: len(inner_products), : len(inner_products)]
    extended[0, :] = extended[:, 0] = inner_products
    return extended


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residuals."""
    regularized = gram + 1e-10 * np.diag(np.diag(gram))
    weights = np.linalg.solve(regularized, np.ones(len(gram)))
    return (weights / weights.sum()).tolist()
