"""Default job settings."""

from dataclasses import dataclass

SEED = 42
TRAIN_DAYS = ("Monday", "Tuesday", "Wednesday")
TEST_DAYS = ("Thursday", "Friday")
WEEKDAYS = TRAIN_DAYS + TEST_DAYS


@dataclass(frozen=True)
class Settings:
    """Per-run settings for the data preparation, training and evaluation jobs."""

    train_days: tuple[str, ...] = TRAIN_DAYS
    test_days: tuple[str, ...] = TEST_DAYS
    forest_trees: int = 150
    isolation_trees: int = 100
    contamination: float = 0.01
    seed: int = SEED

    def __post_init__(self):
        if overlap := set(self.train_days) & set(self.test_days):
            raise ValueError(
                f"days in both the training and the test split: {sorted(overlap)}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"contamination must lie in (0, 0.5], not {self.contamination}"
            )
        if min(self.forest_trees, self.isolation_trees) < 1:
            raise ValueError("each forest needs at least one tree")


DEFAULTS = Settings()
