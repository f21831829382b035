"""Boosting hyperparameters and presets for the trip models."""

from __future__ import annotations

from dataclasses import dataclass, replace

SYMMETRIC = "SymmetricTree"
DEPTHWISE = "Depthwise"


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for gradient-boosted trees with squared-error loss."""

    iterations: int = 300
    depth: int = 8
    learning_rate: float = 0.05
    border_count: int = 32
    """Maximum number of split thresholds per numeric feature."""
    min_data_in_leaf: int = 1
    l2_leaf_reg: float = 3.0
    """L2 regularization term added to a leaf's row count; shrinks small leaves towards zero."""
    grow_policy: str = SYMMETRIC
    """Whether the nodes of a level share one split or are split independently."""
    patience: int | None = None
    """Stop early after this many iterations without improvement in validation error."""
    seed: int = 42
    """Seed for sampling hyperparameter search candidates. Training itself uses no randomness."""

    def __post_init__(self) -> None:
        def is_int_in_range(value: float, low: int, high: float = float("inf")) -> bool:
            return isinstance(value, int) and low <= value <= high

        checks = {
            "iterations": is_int_in_range(self.iterations, 1),
            "depth": is_int_in_range(self.depth, 1, 12),
            "learning_rate": 0 < self.learning_rate <= 1,
            "border_count": is_int_in_range(self.border_count, 1, 254),
            "min_data_in_leaf": is_int_in_range(self.min_data_in_leaf, 0),
            "l2_leaf_reg": self.l2_leaf_reg >= 0,
            "grow_policy": self.grow_policy in (SYMMETRIC, DEPTHWISE),
            "patience": self.patience is None or is_int_in_range(self.patience, 1),
            "seed": is_int_in_range(self.seed, 0),
        }
        invalid = {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }
        if invalid:
            raise ValueError(f"Boosting settings out of range: {invalid}")


SINGLE_MONTH = Settings(iterations=500, depth=8, learning_rate=0.05, border_count=64)
PRODUCTION = Settings(iterations=300, depth=8, learning_rate=0.05, border_count=32)
# Base settings for all search trials, and a good configuration within the search space.
SEARCH = Settings(border_count=64, patience=50)
TUNED = Settings(
    iterations=300, depth=6, learning_rate=0.1, border_count=64, min_data_in_leaf=100
)
# For comparisons and checks, where a near-optimal model is sufficient.
QUICK = Settings(
    iterations=60,
    depth=6,
    learning_rate=0.12,
    border_count=64,
    min_data_in_leaf=10,
    grow_policy=DEPTHWISE,
)
EARLY_STOPPING = replace(QUICK, iterations=600, patience=50)
