"""A second-order factorization machine over sets of features (Rendle, 2010).

The log-odds of an example are ``bias + sum(w[i]) + sum(dot(v[i], v[j]))``, summed over its features ``i``
and its feature pairs. The pairwise term captures positive and negative feature interactions.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle
from typing import BinaryIO, NamedTuple

import numpy as np

from tastetrail.llm.batches import slice_by_size

STEPS = 400
# Without learning rate warm-up, the many feature pairs of a long example would dominate training.
WARM_UP_STEPS = 50
# Factor gradients depend on the other factors, so their penalty ramps up to give them time to grow.
GROWTH_STEPS = 100
BATCH_EXAMPLES = 4_096
FEATURES_PER_BATCH = 2**16
LEARNING_RATE = 0.15
# Adam's decay rates for the first and second moments of the gradient.
ADAM_BETAS = (0.9, 0.99)
# Fraction of features dropped per step, so features that always co-occur also learn individual effects.
DROPOUT = 0.2
# Pseudo-count added to each feature when scaling penalties, so rare features cannot cheaply overfit.
PRIOR_EXAMPLES = 30


class Examples(NamedTuple):
    """A sparse batch of ``size`` examples: example ``rows[i]`` has feature ``features[i]``. ``rows`` is ascending."""

    rows: np.ndarray
    features: np.ndarray
    size: int

    def where(self, selection: np.ndarray) -> "Examples":
        return Examples(self.rows[selection], self.features[selection], self.size)


class DiskBackedExamples:
    """Stores features on disk so memory use is independent of example length. Append all examples before reading."""

    def __init__(self, file: BinaryIO, n_features: int):
        self.n_features = n_features
        self._file = file
        self._offsets = [0]

    def append(self, features: np.ndarray) -> None:
        self._file.write(features.astype(np.uint32).tobytes())
        self._offsets.append(self._offsets[-1] + len(features))

    def runs(self, start: int, stop: int) -> Iterator[tuple[slice, Examples]]:
        """Yield the examples in ``[start, stop)`` in chunks, each with its slice of example indices."""
        lengths = np.diff(self._offsets[start : stop + 1])
        for span in slice_by_size(lengths, FEATURES_PER_BATCH):
            size = span.stop - span.start
            rows = np.repeat(np.arange(size), lengths[span])
            self._file.seek(4 * self._offsets[start + span.start])
            features = np.frombuffer(self._file.read(4 * len(rows)), np.uint32).astype(
                np.intp
            )
            yield slice(start + span.start, start + span.stop), Examples(
                rows, features, size
            )


class FactorizationMachine(NamedTuple):
    """Model parameters. Each feature has one entry in ``weights`` and one column in ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DiskBackedExamples,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        rank: int,
        l1: float,
        l2: float,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise the regularised log loss, weighting example ``i`` by ``sample_weights[i]``.

        The penalty is ``l1 * scale * log(1 + |w|)`` per weight and ``scale**2 * log(1 + |v|) + l2 / 2 * |v|**2``
        per factor. The scale grows with a feature's frequency, as does its gradient noise. Most parameters
        therefore stay at exactly 0, although every feature is considered at every step.

        Classes are balanced so that each contributes half of the loss. The bias is smoothed with half an example
        per class, so it is always finite, and 0 for empty input. The examples should be in random order.
        """
        labels = labels.astype(int)
        n_features = examples.n_features
        counts = np.bincount(labels, sample_weights, 2)
        prior = np.log((counts[1] + 0.5) / (counts[0] + 0.5))
        loss_weights = sample_weights * counts.sum() / (2 * counts[labels])
        rng = np.random.default_rng(seed)
        rates = _feature_rates(examples, sample_weights)
        scales = (float(counts.sum()) * rates * (1 - rates) + PRIOR_EXAMPLES) ** 0.25
        bias = _AdamOptimizer(np.full((1, 1), prior), np.zeros(1))
        weights = _AdamOptimizer(np.zeros((1, n_features), np.float32), l1 * scales)
        factors = _AdamOptimizer(
            rng.normal(0, 0.01, (rank, n_features)).astype(np.float32), scales**2
        )
        model = cls(bias.values.reshape(()), weights.values[0], factors.values)
        n_batches = math.ceil(len(labels) / BATCH_EXAMPLES)
        for step, batch in zip(range(1, STEPS + 1), cycle(range(n_batches))):
            chunks = examples.runs(
                batch * len(labels) // n_batches, (batch + 1) * len(labels) // n_batches
            )
            active_mask = weights.in_use | factors.in_use
            bias_grad, weight_grad, factor_grad = model._gradients(
                chunks, labels, n_batches * loss_weights, rates, active_mask, rng
            )
            active_factors = np.flatnonzero(factors.in_use)
            factor_grad[:, active_factors] += model.factors[:, active_factors] * (
                l2 - weight_grad[:, active_factors]
            )
            bias.advance(bias_grad + _sigmoid(bias.values) - 0.5, step)
            weights.advance(weight_grad, step)
            factors.advance(factor_grad, step, min(1, step / GROWTH_STEPS) ** 2)
        return model._centered(model.factors @ (rates * (1 - DROPOUT)))

    def probabilities(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0]

    def _forward(self, examples: Examples) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and factor sums.

        The pairwise term is computed in linear time as (square of the sum - sum of squares) / 2.
        """
        rows, features, size = examples
        unary_terms = self.weights.take(features)
        sums = []
        for factor in self.factors:
            factor_values = factor.take(features)
            unary_terms -= factor_values**2 / 2
            sums.append(np.bincount(rows, factor_values, size))
        return (
            _sigmoid(
                self.bias
                + np.bincount(rows, unary_terms, size)
                + sum(total**2 for total in sums) / 2
            ),
            sums,
        )

    def _centered(self, center: np.ndarray) -> "FactorizationMachine":
        """Return a model equivalent to subtracting ``center`` from each example's factor sum."""
        return self._replace(
            bias=self.bias + center @ center / 2,
            weights=self.weights - center @ self.factors,
        )

    def _gradients(
        self,
        chunks: Iterable[tuple[slice, Examples]],
        labels: np.ndarray,
        loss_weights: np.ndarray,
        rates: np.ndarray,
        active_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute loss gradients for the bias, weights and factors. Factor gradients still include self-interaction.

        Factor sums are mean-centered. Otherwise the factors of frequent features would act as a second
        set of linear weights and obscure the true interactions.
        """
        effective_rates = rates * (1 - DROPOUT)
        center = self.factors @ effective_rates
        model = self._centered(center)
        totals = np.zeros(1 + len(center), np.float32)
        gradients = np.zeros((len(totals), len(rates)), np.float32)
        for span, chunk in chunks:
            keep_mask = rng.random(len(chunk.rows), np.float32) >= DROPOUT
            probabilities, sums = model._forward(
                chunk.where(
                    np.flatnonzero(keep_mask & active_mask.take(chunk.features))
                )
            )
            errors = loss_weights[span] * (probabilities - labels[span])
            centered_sums = [
                total - mean for total, mean in zip(sums, center, strict=True)
            ]
            example_grads = (
                errors * np.array([np.ones(chunk.size), *centered_sums])
            ).astype(np.float32)
            totals += example_grads.sum(axis=1)
            lengths = np.diff(np.searchsorted(chunk.rows, np.arange(chunk.size + 1)))
            inputs = keep_mask.astype(np.float32)
            for gradient, example_grad in zip(gradients, example_grads, strict=True):
                if example_grad.any():
                    np.add.at(
                        gradient,
                        chunk.features,
                        np.repeat(example_grad, lengths) * inputs,
                    )
        for gradient, total in zip(gradients[1:], totals[1:], strict=True):
            gradient -= total * effective_rates
        return totals[0], gradients[:1], gradients[1:]


class _AdamOptimizer:
    """Applies Adam to the columns of ``values`` in place. Column ``i`` has penalty ``penalties[i] * log(1 + norm)``."""

    def __init__(self, values: np.ndarray, penalties: np.ndarray):
        self.values = values
        self.in_use = values.any(axis=0)
        self._penalties = penalties
        self._means = np.zeros_like(values)
        self._squares = np.zeros_like(penalties)

    def advance(
        self, gradient: np.ndarray, step: int, penalty_scale: float = 1
    ) -> None:
        self._means -= gradient
        self._means *= ADAM_BETAS[0]
        self._means += gradient
        self._squares *= ADAM_BETAS[1]
        self._squares += (
            (1 - ADAM_BETAS[1]) / max(1, len(gradient)) * _squared_lengths(gradient)
        )
        penalties = self._penalties * (penalty_scale * (1 - ADAM_BETAS[0] ** step))
        # Skip the other columns: they are 0, and soft thresholding would reset them to 0.
        active = np.flatnonzero(
            self.in_use | (_squared_lengths(self._means) > penalties**2)
        )
        step_size = LEARNING_RATE * min(step / WARM_UP_STEPS, 1, 2 - 2 * step / STEPS)
        step_size *= math.sqrt(1 - ADAM_BETAS[1] ** step) / (1 - ADAM_BETAS[0] ** step)
        learning_rates = step_size / (np.sqrt(self._squares[active]) + 1e-8)
        updated = self.values.take(active, axis=1) - learning_rates * self._means.take(
            active, axis=1
        )
        norms = np.sqrt(_squared_lengths(updated))
        shrunk_norms = np.maximum(
            0, norms - learning_rates * penalties[active] / (1 + norms)
        )
        self.values[:, active] = updated * (shrunk_norms / (norms + 1e-12))
        self.in_use[active] = shrunk_norms > 0


def _feature_rates(
    examples: DiskBackedExamples, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted fraction of examples that contain each feature."""
    counts = np.zeros(examples.n_features)
    for span, chunk in examples.runs(0, len(sample_weights)):
        np.add.at(counts, chunk.features, sample_weights[span][chunk.rows])
    return (counts / sample_weights.sum()).astype(np.float32)


def _squared_lengths(columns: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", columns, columns)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
