"""The ranker's arithmetic on one batch of dense inputs, as tasks run it."""

from collections.abc import Mapping

import numpy as np

from coldslate.ranking.settings import RankerSettings

NORMALISATION_EPSILON = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Network:
    """One pass over a batch: :meth:`logits`, then optionally :meth:`backward`.

    While ``training``, batch normalisation uses the batch's own mean and variance and leaves
    them in ``statistics``; otherwise it uses the stored ones and no row affects another.
    """

    def __init__(
        self,
        settings: RankerSettings,
        tensors: Mapping[str, np.ndarray],
        training: bool = False,
    ):
        self.settings = settings
        self.tensors = tensors
        self.statistics: dict[str, np.ndarray] = {}
        self.gradients: dict[str, np.ndarray] = {}
        self._saved: dict[str, tuple] = {}
        # The axis along which normalisation measures its input; None uses stored statistics.
        self._axis = 1 if settings.normalisation == "layer" else 0 if training else None

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """The log-odds of a click for each row."""
        crossed = inputs
        for name in self.settings.cross_names:
            mixed = self._affine(name, crossed)
            self._saved[name] = (inputs, mixed)
            crossed = self._normalise(name, inputs * mixed + crossed)
        parallel = self.settings.structure == "parallel"
        deep = inputs if parallel else crossed
        for name in self.settings.deep_names:
            summed = self._affine(name, deep)
            self._saved[name] = (summed > 0,)
            deep = self._normalise(name, np.maximum(summed, 0, out=summed))
        return self._affine("out", np.hstack([crossed, deep]) if parallel else deep)[
            :, 0
        ]

    def backward(self, logit_gradient: np.ndarray) -> np.ndarray:
        """Fill ``gradients`` by tensor name, and return the gradient of the inputs."""
        gradient = self._affine_backward("out", logit_gradient[:, None])
        parallel = self.settings.structure == "parallel"
        width = (
            sum(feature.width for feature in self.settings.features) if parallel else 0
        )
        crossed = gradient[:, :width]
        deep = gradient[:, width:]
        for name in reversed(self.settings.deep_names):
            (active,) = self._saved[name]
            deep = self._affine_backward(
                name, self._normalise_backward(name, deep) * active
            )
        crossed, direct = (crossed, deep) if parallel else (deep, 0)
        for name in reversed(self.settings.cross_names):
            inputs, mixed = self._saved[name]
            crossed = self._normalise_backward(name, crossed)
            direct = direct + crossed * mixed
            crossed = crossed + self._affine_backward(name, crossed * inputs)
        return direct + crossed

    def _matrices(self, name: str) -> list[str]:
        return (
            [f"{name}_w"] if f"{name}_w" in self.tensors else [f"{name}_u", f"{name}_v"]
        )

    def _affine(self, name: str, values: np.ndarray) -> np.ndarray:
        for matrix in self._matrices(name):
            self._saved[matrix] = (values,)
            values = values @ self.tensors[matrix]
        values += self.tensors[f"{name}_b"]
        return values

    def _affine_backward(self, name: str, gradient: np.ndarray) -> np.ndarray:
        self.gradients[f"{name}_b"] = gradient.sum(axis=0, keepdims=True)
        for matrix in reversed(self._matrices(name)):
            (values,) = self._saved[matrix]
            self.gradients[matrix] = values.T @ gradient
            gradient = gradient @ self.tensors[matrix].T
        return gradient

    def _normalise(self, name: str, values: np.ndarray) -> np.ndarray:
        """Normalise ``values``, reusing their memory."""
        if self.settings.normalisation is None:
            return values
        if self._axis is None:
            values -= self.tensors[f"{name}_mean"]
            variance = self.tensors[f"{name}_var"]
        else:
            mean = values.mean(self._axis, keepdims=True)
            values -= mean
            variance = np.square(values).mean(self._axis, keepdims=True)
            if self._axis == 0:
                self.statistics |= {f"{name}_mean": mean, f"{name}_var": variance}
        shrink = 1 / np.sqrt(variance + NORMALISATION_EPSILON)
        values *= shrink
        self._saved[f"{name}_gamma"] = (values, shrink)
        result = values * self.tensors[f"{name}_gamma"]
        result += self.tensors[f"{name}_beta"]
        return result

    def _normalise_backward(self, name: str, gradient: np.ndarray) -> np.ndarray:
        if self.settings.normalisation is None:
            return gradient
        standardised, shrink = self._saved[f"{name}_gamma"]
        self.gradients[f"{name}_beta"] = gradient.sum(axis=0, keepdims=True)
        self.gradients[f"{name}_gamma"] = (gradient * standardised).sum(
            axis=0, keepdims=True
        )
        gradient = gradient * self.tensors[f"{name}_gamma"]
        if self._axis is not None:
            slope = (gradient * standardised).mean(self._axis, keepdims=True)
            gradient -= gradient.mean(self._axis, keepdims=True)
            gradient -= standardised * slope
        gradient *= shrink
        return gradient
