"""Plain-Python statements of the per-row lateness rule, for stream tests."""

from __future__ import annotations

import datetime as dt

TEN_MIN = dt.timedelta(minutes=10)
DAY = dt.timedelta(days=1)


def windows_with_lateness(rows, size: dt.timedelta, slide: dt.timedelta, delay: dt.timedelta = TEN_MIN):
    """rows: (received_at, key, event_time, value cents or None), any order.
    Returns {(key, window_start): [(event_time, cents), ...]} of the emitted
    windows under the per-row rule."""
    epoch = dt.datetime(1970, 1, 1)
    rows = sorted(rows, key=lambda r: r[0])
    seen_max = None
    kept: dict = {}
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        wm = seen_max - delay if seen_max is not None else None
        for _, key, t, v in rows[i:j]:
            last = epoch + ((t - epoch) // slide) * slide
            n = size // slide
            for k in range(n):
                start = last - k * slide
                if wm is not None and start + size <= wm:
                    continue
                kept.setdefault((key, start), []).append((t, v))
        for r in rows[i:j]:
            seen_max = r[2] if seen_max is None or r[2] > seen_max else seen_max
        i = j
    if seen_max is None:
        return {}
    limit = seen_max - delay
    return {k: v for k, v in kept.items() if k[1] + size <= limit}
