"""Numerical routines that models run inside Spark tasks on pre-aggregated data.

The functions are pickled by value with the tasks that call them, so executors need NumPy but not
this package.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MACHINE_EPSILON = np.finfo(float).eps
_MAX_NEWTON_STEPS = 200
_ANDERSON_HISTORY_SIZE = 10


def expected_excess_demand(rate: np.ndarray, stock: np.ndarray) -> np.ndarray:
    """Return the expected excess of Poisson demand over `rate`, given that demand reached `stock`.

    This is `stock` divided by the series 1 + rate/(stock+1) + rate^2/((stock+1)(stock+2)) + ...,
    which avoids factorials. The series is summed until it converges or the result is negligible.
    """
    series = np.ones_like(rate)
    term = np.ones_like(rate)
    unconverged, num_terms = np.arange(len(rate)), 0
    while len(unconverged):
        # Use progressively larger batches of terms for the few series that converge slowly.
        batch_size = max(16, min(num_terms, 2**20 // len(unconverged)))
        divisors = stock[unconverged, None] + num_terms + np.arange(1, batch_size + 1)
        terms = term[unconverged, None] * np.cumprod(
            rate[unconverged, None] / divisors, axis=1
        )
        series[unconverged] += terms.sum(axis=1)
        term[unconverged] = terms[:, -1]
        threshold = series[unconverged] * _MACHINE_EPSILON
        unconverged = unconverged[(term[unconverged] > threshold) & (threshold < 1)]
        num_terms += batch_size
    return stock / series


def fit_censored_poisson_rates(
    copies: np.ndarray,
    deliveries: np.ndarray,
    group: np.ndarray,
    stock: np.ndarray,
    times: np.ndarray,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Return the maximum likelihood Poisson rate of each group from right-censored sales.

    `copies` and `deliveries` are each group's totals over deliveries that did not sell out, of which
    it must have at least one. The other three arrays list the sell-outs: the `group` index, the
    `stock` level and the number of occurrences (`times`). The score function is convex and
    decreasing, so Newton's method converges from below, starting at the mean observed sales.
    """

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group, times * values, minlength=len(copies))

    rate = (copies + sum_by_group(stock)) / (
        deliveries + sum_by_group(np.ones_like(stock))
    )
    for _ in range(_MAX_NEWTON_STEPS):
        excess = expected_excess_demand(rate[group], stock)
        derivative = (
            sum_by_group(excess * (stock - rate[group] - excess) / rate[group])
            - deliveries
        )
        step = (deliveries * rate - copies - sum_by_group(excess)) / derivative
        rate = rate + step
        if (abs(step) <= tolerance * rate).all():
            return rate
    raise ArithmeticError("The demand rates did not converge")


def compute_poisson_stock_levels(
    rates: np.ndarray, service_levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum stock meeting each service level for Poisson demand, and its expected sales.

    The distribution is truncated about nine standard deviations from the rate, beyond which the
    probabilities are negligible in double precision. Rates that need a similar number of terms are
    batched together.
    """
    stocks, sales = np.zeros((2, len(rates)))
    half_widths = 9 * np.sqrt(rates) + 10
    lower_bounds = np.maximum(np.floor(rates - half_widths), 0)
    widths = 2 ** np.ceil(np.log2(rates + half_widths - lower_bounds)).astype(int)
    widths[(rates <= 0) | (service_levels <= 0)] = 0
    for width in np.unique(widths[widths > 0]):
        indices = np.flatnonzero(widths == width)
        for batch in np.array_split(
            indices, min(len(indices) * width // 2**20 + 1, len(indices))
        ):
            demands = lower_bounds[batch, None] + np.arange(width)
            log_probs = np.cumsum(
                np.log(rates[batch, None] / np.maximum(demands, 1)), axis=1
            )
            cdf = np.cumsum(
                np.exp(log_probs - log_probs.max(axis=1, keepdims=True)), axis=1
            )
            cdf = cdf / cdf[:, -1:]
            below_target = cdf < service_levels[batch, None]
            stocks[batch] = lower_bounds[batch] + below_target.sum(axis=1)
            sales[batch] = stocks[batch] - (cdf * below_target).sum(axis=1)
    return stocks, sales


def label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of `size` nodes with the smallest node index in its connected component."""
    labels = np.arange(size)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def compute_balancing_step(
    group: np.ndarray,
    title: np.ndarray,
    demand: np.ndarray,
    totals: np.ndarray,
    component: np.ndarray,
) -> np.ndarray:
    """Return the change in log strength that matches title totals while preserving group totals.

    The first three arrays hold a sparse group-by-title demand matrix in coordinate (COO) format.
    Newton steps are damped to guarantee that the fit improves. Only ratios of strengths matter, so
    the changes are centred on zero within each component.
    """
    group_totals = np.bincount(group, demand)
    change = np.zeros(len(totals))
    for _ in range(_MAX_NEWTON_STEPS):
        step = _solve_newton_step(group, title, demand, totals, component)
        shift = _demean_by_group(step[title], group, demand)
        max_shift = abs(shift).max()
        damping = np.log1p(max_shift) / max_shift if max_shift > 0.5 else 1.0
        change += damping * step
        if max_shift < 1e-7:
            break
        demand = demand * np.exp(damping * shift)
        demand *= (group_totals / np.bincount(group, demand))[group]
    return _demean_by_group(change, component, np.ones(len(totals)))


def potentials(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, loads: np.ndarray
) -> np.ndarray:
    """Solve the weighted graph Laplacian system `L @ x = loads` by conjugate gradient.

    The first three arrays list the edges. The loads must sum to zero within each component, and
    only differences between potentials in the same component are meaningful.
    """
    size = len(loads)
    component = label_connected_components(size, src, dst)
    degrees = np.bincount(src, weights, size) + np.bincount(dst, weights, size)
    degrees[degrees == 0] = 1
    solution = np.zeros(size)
    direction = scaled_residual = _demean_by_group(loads / degrees, component, degrees)
    initial_sq_norm = sq_norm = scaled_residual @ (scaled_residual * degrees)
    for _ in range(100 * size):
        edge_diffs = direction[src] - direction[dst]
        curvature = edge_diffs @ (weights * edge_diffs)
        if (
            sq_norm <= 1e-28 * initial_sq_norm
            or curvature <= _MACHINE_EPSILON * sq_norm
        ):
            return solution
        matvec = np.bincount(src, weights * edge_diffs, size) - np.bincount(
            dst, weights * edge_diffs, size
        )
        alpha = sq_norm / curvature
        solution = solution + alpha * direction
        scaled_residual = _demean_by_group(
            scaled_residual - alpha * matvec / degrees, component, degrees
        )
        sq_norm, prev_sq_norm = scaled_residual @ (scaled_residual * degrees), sq_norm
        direction = scaled_residual + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("The network did not converge")


def anderson_extrapolate(
    iterates: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the next iterate by Anderson acceleration, and the number of history rows to keep.

    Each row holds an iterate and the step computed from it, oldest first. If the last extrapolation
    more than doubled the step norm, fall back to the unaccelerated step from the previous iterate.
    """
    targets = iterates + steps
    step_norms = np.linalg.norm(steps, axis=1)
    if len(steps) > 2 and step_norms[-1] > 2 * step_norms[-2]:
        return targets[-2], 0
    step_diffs = np.diff(steps, axis=0)
    scales = np.linalg.norm(step_diffs, axis=1) + _MACHINE_EPSILON
    weights = np.linalg.lstsq(step_diffs.T / scales, steps[-1], rcond=1e-6)[0] / scales
    # Far from the solution the iteration is not yet linear, so drop those iterates from the history.
    history_size = min(
        np.count_nonzero(step_norms < 1000 * step_norms[-1]), _ANDERSON_HISTORY_SIZE
    )
    return targets[-1] - weights @ np.diff(targets, axis=0), history_size * (
        abs(steps[-1]).max() < 0.1
    )


def _demean_by_group(
    values: np.ndarray, group: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        values
        - np.bincount(group, weights * values)[group]
        / np.bincount(group, weights)[group]
    )


def _solve_newton_step(
    group: np.ndarray,
    title: np.ndarray,
    demand: np.ndarray,
    totals: np.ndarray,
    component: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step by matrix-free conjugate gradient, using only sums over the cells."""
    fitted = np.bincount(title, demand)
    step = np.zeros(len(totals))
    residual = totals - fitted
    direction = scaled_residual = _demean_by_group(residual / fitted, component, fitted)
    initial_sq_norm = sq_norm = scaled_residual @ (scaled_residual * fitted)
    for _ in range(20 * len(totals)):
        shift = _demean_by_group(direction[title], group, demand)
        curvature = shift @ (demand * shift)
        if (
            sq_norm <= 1e-20 * initial_sq_norm
            or curvature <= _MACHINE_EPSILON * sq_norm
        ):
            break
        step = step + sq_norm / curvature * direction
        residual = scaled_residual * fitted - sq_norm / curvature * np.bincount(
            title, demand * shift
        )
        scaled_residual = _demean_by_group(residual / fitted, component, fitted)
        prev_sq_norm = sq_norm
        sq_norm = scaled_residual @ (scaled_residual * fitted)
        direction = scaled_residual + sq_norm / prev_sq_norm * direction
    return step
