"""Defaults shared by the operators.

The recording layout is fixed by the acquisition software: field 0 to 2 of
every line are a counter and two quality flags, fields 3 to 16 hold up to 14
channels, and an epoch is one marker line followed by a fixed number of
sample lines.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sample lines per epoch in a recording file.
SAMPLES_PER_EPOCH = 512
# Channel fields are positions 3 to 16 of a line, counting from 0.
FIRST_CHANNEL_FIELD = 3
MAX_CHANNELS = 14
# Field delimiter of recordings and of the word list.
DELIMITER = "\t"
# Bytes of recording text whose epochs one task takes. Its rows need many times
# as much memory once every channel value is a row of its own.
TEXT_PER_TASK = 4 * 1024 * 1024
# Moving-window length and baseline length (in quarters of an epoch).
DEFAULT_WINDOW = 10
DEFAULT_QUARTERS = 4
# Folder the acquisition software writes recordings into.
DEFAULT_RECORDING_FOLDER = "/lab/signals/incoming"
# A live sample counts only when it arrives within this delay of its epoch's start.
DEFAULT_LATENESS_MINUTES = 5
# Detector modes.
MEAN = "mean"
VARIANCE = "variance"
MODES = (MEAN, VARIANCE)

EPOCH_KEY = ("recording", "epoch_idx")
FEED_EPOCH_KEY = ("session", "epoch_idx")


@dataclass(frozen=True)
class DetectorParams:
    """Parameters of one detector run.

    window: moving-window length in samples (>= 1).
    quarters: baseline length in quarters of an epoch (>= 1); the block length
        is floor(n / 4) * quarters for an epoch of n samples.
    tolerance: a window flags only when stat > baseline + tolerance.
    """

    window: int = DEFAULT_WINDOW
    quarters: int = DEFAULT_QUARTERS
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if int(self.window) < 1:
            raise ValueError(f"window must be at least 1, got {self.window}")
        if int(self.quarters) < 1:
            raise ValueError(f"quarters must be at least 1, got {self.quarters}")
