"""Groups of rows that reach a task sorted by their keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """One frame per run of rows with equal ``keys``, which may span several of the incoming frames."""
    parts: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        values = frame[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), len(frame)] if len(frame) else [0]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(values[start])
            if parts and key != last:
                yield pd.concat(parts) if len(parts) > 1 else parts[0]
                parts = []
            parts.append(frame.iloc[start:end])
            last = key
    if parts:
        yield pd.concat(parts) if len(parts) > 1 else parts[0]
