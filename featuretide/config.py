"""Window and watermark configuration for feature computation."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Windows:
    """Half-open event-time windows of length `size`, starting every `slide` and aligned to the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"window size {self.size} must be a positive multiple of slide {self.slide}"
            )

    def __str__(self) -> str:
        return f"{self.size} every {self.slide}"

    @classmethod
    def tumbling(cls, size: timedelta) -> Windows:
        return cls(size, size)

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings. The batch and streaming jobs compute the same features given the same config.

    A window closes once an event arrives with an event time at least `watermark_delay` past the window end.
    """

    user_windows: Windows = Windows.tumbling(timedelta(hours=1))
    content_windows: Windows = Windows(timedelta(minutes=15), timedelta(minutes=5))
    watermark_delay: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if self.watermark_delay < timedelta(0):
            raise ValueError(
                f"watermark delay {self.watermark_delay} must not be negative"
            )

    @property
    def pane(self) -> timedelta:
        """The pane size: the largest interval that all window boundaries align to."""
        unit = timedelta.resolution
        return (
            math.gcd(
                self.user_windows.slide // unit, self.content_windows.slide // unit
            )
            * unit
        )


DEFAULTS = FeatureConfig()
