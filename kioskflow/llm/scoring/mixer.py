"""Logistic mixing of bit predictors, after Mahoney, "Adaptive Weighing of Context Models" (2005).

Each predictor outputs the logit of a 1 bit. The logits are summed using a weight set selected by a
*gate*, which encodes the longest observed context, its count, and whether both bit values have
followed it. An adaptive probability map then refines the sum, given the byte's preceding bits.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from kioskflow.llm.core.fitting import log_sigmoid, sigmoid
from kioskflow.llm.scoring.predictors import MAX_ORDER, last_byte_bits

NUM_PREDICTORS = MAX_ORDER + 1
PRIOR_COUNT = 0.4
COUNT_LEVELS = 10

# The last input is the bias term.
WEIGHTS_SHAPE = NUM_PREDICTORS * COUNT_LEVELS * 2, NUM_PREDICTORS + 1

# The probability map stores a logit correction at each knot and interpolates between them.
KNOTS = np.linspace(-8, 8, 17)
PROBABILITY_MAP_SHAPE = 256, len(KNOTS)

WEIGHT_COUNT = int(np.prod(WEIGHTS_SHAPE))
PARAMETER_COUNT = WEIGHT_COUNT + int(np.prod(PROBABILITY_MAP_SHAPE))
LEARNING_RATES = np.where(np.arange(PARAMETER_COUNT) < WEIGHT_COUNT, 0.1, 0.02)

NGRAMS_PER_STEP = 256


class Evidence(NamedTuple):
    """Mixer inputs and target bits for a batch of n-grams, indexed by [n-gram, bit]."""

    inputs: np.ndarray  # also indexed by predictor
    gates: np.ndarray
    prefixes: np.ndarray  # the byte's preceding bits, prefixed with a 1 bit
    bits: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, bit_counts: np.ndarray, *, counted: bool = False
    ) -> "Evidence":
        """Build from the output of `BitCounts.seen`, using leave-one-out counts if `counted`.

        Subtracting one occurrence scores a training n-gram as if it came last in the corpus, so
        the predictors are no more confident about it than they would be about unseen text.
        """
        bits = last_byte_bits(ngrams)
        zeros = (bit_counts[..., 0] - counted * (1 - bits[..., None])).astype(
            np.float64
        )
        ones = (bit_counts[..., 1] - counted * bits[..., None]).astype(np.float64)
        logits = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        longest_order = np.maximum(np.count_nonzero(zeros + ones, axis=2) - 1, 0)
        zeros, ones = (
            np.take_along_axis(n, longest_order[..., None], 2)[..., 0]
            for n in (zeros, ones)
        )
        count_level = np.minimum(np.frexp(zeros + ones)[1], COUNT_LEVELS - 1)
        gates = (longest_order * COUNT_LEVELS + count_level) * 2 + (zeros * ones > 0)
        prefixes = (ngrams[:, None] & 0xFF | 0x100) >> np.arange(8, 0, -1)
        return cls(
            np.pad(logits, ((0, 0), (0, 0), (0, 1)), constant_values=1),
            gates,
            prefixes,
            bits,
        )

    def part(self, rows: slice) -> "Evidence":
        return Evidence(*(field[rows] for field in self))


class Mixer:
    """Gated mixing weights and a probability map, stored in one flat `parameters` vector."""

    def __init__(self, parameters: np.ndarray | None = None) -> None:
        self.parameters = (
            np.zeros(PARAMETER_COUNT) if parameters is None else parameters.copy()
        )
        if parameters is None:
            self.weights[:, :NUM_PREDICTORS] = 1 / NUM_PREDICTORS

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[:WEIGHT_COUNT].reshape(WEIGHTS_SHAPE)

    @property
    def corrections(self) -> np.ndarray:
        return self.parameters[WEIGHT_COUNT:].reshape(PROBABILITY_MAP_SHAPE)

    def code_lengths(self, evidence: Evidence) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        *_, refined_logits = self._predict(evidence)
        return -log_sigmoid(
            np.where(evidence.bits, refined_logits, -refined_logits)
        ).sum(axis=1) / np.log(2)

    def learn(self, stream: Iterable[tuple[Evidence, np.ndarray]]) -> np.ndarray:
        """Train online, in mini-batches, on a stream of n-gram evidence and occurrence counts.

        Uses AdaGrad (Duchi et al., 2011), so each parameter's step size shrinks as its squared
        gradients accumulate. Returns the number of bits each parameter was used to predict.
        """
        squared_gradients = np.ones(PARAMETER_COUNT)
        usage = np.zeros(PARAMETER_COUNT)
        for evidence, counts in stream:
            for start in range(0, len(counts), NGRAMS_PER_STEP):
                rows = slice(start, start + NGRAMS_PER_STEP)
                gradients, step_usage = self._slopes(
                    evidence.part(rows), counts[rows, None]
                )
                squared_gradients += gradients * gradients
                usage += step_usage
                self.parameters += (
                    LEARNING_RATES * gradients / np.sqrt(squared_gradients)
                )
        return usage

    def _predict(self, evidence: Evidence) -> tuple[np.ndarray, ...]:
        """Return the mixed logits, lower map index, interpolation fraction and refined logits."""
        mixed_logits = np.einsum(
            "gbi,gbi->gb", evidence.inputs, self.weights[evidence.gates]
        )
        position = np.interp(mixed_logits, KNOTS, np.arange(len(KNOTS)))
        knot = np.minimum(position.astype(np.int64), len(KNOTS) - 2)
        map_index = evidence.prefixes * len(KNOTS) + knot
        fraction = position - knot
        corrections = self.corrections.ravel()
        return (
            mixed_logits,
            map_index,
            fraction,
            mixed_logits
            + (1 - fraction) * corrections[map_index]
            + fraction * corrections[map_index + 1],
        )

    def _slopes(
        self, evidence: Evidence, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each parameter's log-likelihood gradient at its own stage, and its usage."""
        mixed_logits, map_index, fraction, refined_logits = self._predict(evidence)
        num_inputs = WEIGHTS_SHAPE[1]
        weight_indices = evidence.gates[..., None] * num_inputs + np.arange(num_inputs)
        param_indices = np.dstack(
            [weight_indices, WEIGHT_COUNT + map_index, WEIGHT_COUNT + map_index + 1]
        ).ravel()
        knot_weights = np.dstack([1 - fraction, fraction])
        errors = [
            (evidence.bits - sigmoid(logits))[..., None]
            for logits in (mixed_logits, refined_logits)
        ]
        gradients = np.dstack([errors[0] * evidence.inputs, errors[1] * knot_weights])
        usage = np.dstack([np.ones(weight_indices.shape), knot_weights])
        return tuple(
            np.bincount(
                param_indices, (values * counts[..., None]).ravel(), PARAMETER_COUNT
            )
            for values in (gradients, usage)
        )
