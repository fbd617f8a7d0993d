"""What a model sees inside a task, and what it has to offer."""

from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


class Windows(NamedTuple):
    """``inputs`` of shape (windows, lookback, 5) and ``targets`` of shape (windows, horizon)."""

    inputs: np.ndarray
    targets: np.ndarray

    @property
    def size(self) -> int:
        """The number of windows."""
        return len(self.inputs)


class Model(Protocol):
    """A fitted forecaster.

    It may also have ``weights`` (an array), ``losses`` and ``validation_losses`` (one per epoch)
    and ``best_epoch``, which are then stored with its results.
    """

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The log returns, of shape (windows, horizon), that follow standardised windows."""


# Takes the train and the validation windows; there may be none of the latter.
Trainer = Callable[[Windows, Windows], Model]


class BatchTrainer(NamedTuple):
    """A trainer that is quicker on several series with the same day counts at once.

    ``fit_all`` takes a sequence, with an entry per series, in place of each argument. A series'
    model must not depend on which others it is fitted with.
    """

    fit_all: Callable[..., list[Model]]


def sliding_windows(rows: np.ndarray, lookback: int) -> np.ndarray:
    """Every run of ``lookback`` rows, as a view that copies nothing."""
    if len(rows) < lookback:
        return np.empty((0, lookback, rows.shape[1]), rows.dtype)
    return sliding_window_view(rows, lookback, axis=0).transpose(0, 2, 1)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
