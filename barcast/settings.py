"""Sampling and training configuration, with defaults."""

import datetime
from dataclasses import dataclass
from fractions import Fraction

from barcast.schemas import RETURN_COLUMNS

LOOKBACK = 100
HORIZON = 5
BATCH_SIZE = 64
SEED = 42
TRADING_DAYS_PER_YEAR = 252

SPLITS = ("train", "validation", "test")
ANCHORS = ("start", "end")
EXPERIMENT_RATIOS = (0.8, 0.1, 0.1)
DEPLOYMENT_RATIOS = (1, 0, 0)

# The date that forecasts are stored under; None means today. Pass the original date for a rerun.
RunDate = datetime.date | str | None


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` unless every argument is a positive integer."""
    for name, count in counts.items():
        if not isinstance(count, int) or count < 1:
            raise ValueError(f"{name} must be a positive integer, not {count!r}")


@dataclass(frozen=True)
class Sampling:
    """Settings for building training windows from a series of returns.

    Attributes:
        lookback: number of rows in a window.
        horizon: number of days ahead to predict.
        ratios: relative sizes of the train, validation and test splits; any positive sum is valid.
        trim_on: return columns used to drop outlier rows; empty disables trimming.
        trim_quantiles: a row is kept only if it lies strictly between these quantiles.
        anchor: the row whose following returns are a window's targets. ``"end"`` is true
            forecasting. ``"start"`` leaks the targets into the window, so errors do not measure
            forecast accuracy; it exists to reproduce results obtained that way.
    """

    lookback: int = LOOKBACK
    horizon: int = HORIZON
    ratios: tuple[float, float, float] = EXPERIMENT_RATIOS
    trim_on: tuple[str, ...] = RETURN_COLUMNS
    trim_quantiles: tuple[float, float] = (0.001, 0.999)
    anchor: str = "end"

    def __post_init__(self) -> None:
        require_positive(lookback=self.lookback, horizon=self.horizon)
        if (
            len(self.ratios) != len(SPLITS)
            or min(self.ratios) < 0
            or sum(self.ratios) <= 0
        ):
            raise ValueError(
                f"ratios must be three shares with a positive sum, not {self.ratios}"
            )
        if not set(self.trim_on) <= set(RETURN_COLUMNS):
            raise ValueError(
                f"trim_on must be among {RETURN_COLUMNS}, not {self.trim_on}"
            )
        lower, upper = self.trim_quantiles
        if not 0 <= lower < upper <= 1:
            raise ValueError(
                f"trim_quantiles must rise within 0 to 1, not {self.trim_quantiles}"
            )
        if self.anchor not in ANCHORS:
            raise ValueError(f"anchor must be one of {ANCHORS}, not {self.anchor!r}")

    @property
    def shares(self) -> list[Fraction]:
        """The ratios as exact fractions summing to 1, to avoid rounding errors at split boundaries."""
        weights = [Fraction(ratio).limit_denominator(10_000) for ratio in self.ratios]
        return [weight / sum(weights) for weight in weights]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and early stopping settings for training a network.

    The first ``warm_up`` epochs are not monitored. After that, training stops once ``patience``
    consecutive epochs have not improved on the best validation loss.
    """

    max_epochs: int = 256
    learning_rate: float = 1e-3
    batch_size: int = BATCH_SIZE
    warm_up: int = 32
    patience: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            max_epochs=self.max_epochs,
            batch_size=self.batch_size,
            patience=self.patience,
        )

    def best_epoch(self, validation_losses: list[float]) -> int | None:
        """Return the first monitored epoch (1-based) with the lowest loss; None during warm-up."""
        monitored = validation_losses[self.warm_up :]
        return self.warm_up + monitored.index(min(monitored)) + 1 if monitored else None

    def should_stop(self, validation_losses: list[float]) -> bool:
        """Return whether at least ``patience`` epochs have passed since the best epoch."""
        best_epoch = self.best_epoch(validation_losses)
        return (
            best_epoch is not None
            and len(validation_losses) - best_epoch >= self.patience
        )
