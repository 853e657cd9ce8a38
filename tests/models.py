"""Sequential models of the per-key state machines, written from the rules.

They walk each key's rows one at a time, as a stream processor would, and are used to
check the window-function forms, which reach the same results without a sequential scan.
"""

from __future__ import annotations

from collections import defaultdict


def match_sequence(rows, timeout=None):
    """rows: list of (t, side, payload) in timeline order for one key.

    Returns (pairs, expired): pairs as (left_payload, right_payload, left_t, right_t, at),
    expired as (left_payload, left_t) for side-0 rows that waited out the timeout, or, without
    a timeout, side-0 rows still waiting at the end.
    """
    waiting = None  # (t, side, payload)
    pairs, expired = [], []

    def expire(now):
        nonlocal waiting
        if waiting is not None and timeout is not None and now >= waiting[0] + timeout:
            if waiting[1] == 0:
                expired.append((waiting[2], waiting[0]))
            waiting = None

    for t, side, payload in rows:
        expire(t)
        if waiting is not None and waiting[1] != side:
            left, right = (waiting, (t, side, payload)) if waiting[1] == 0 else ((t, side, payload), waiting)
            pairs.append((left[2], right[2], left[0], right[0], t))
            waiting = None
        else:
            waiting = (t, side, payload)
    if waiting is not None and waiting[1] == 0:
        expired.append((waiting[2], waiting[0]))
    return pairs, expired


def group_sorted(rows, key, order):
    """Group dict rows by key(row), each group sorted by order(row)."""
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    for g in groups.values():
        g.sort(key=order)
    return groups


def ttl_periods(times, ttl):
    """For sorted times, (refreshed, expires_at) of each event under the expiring cache rule."""
    out, expires = [], None
    for t in times:
        if expires is None or t >= expires:
            expires = t + ttl
            out.append((True, expires))
        else:
            out.append((False, expires))
    return out
