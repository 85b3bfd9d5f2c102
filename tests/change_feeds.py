"""Random CDC feeds and pure-Python reference implementations that apply changes one at a time."""

from __future__ import annotations

import random
from collections import defaultdict

from siltflow.operators.changes import ChangeFeed

SCHEMA = "key int, sequence int, operation string, colour string, size int"
FEED = ChangeFeed(
    ("key",),
    "sequence",
    "operation = 'DELETE'",
    except_columns=("sequence", "operation"),
)


def generate_random_changes(seed: int, count: int = 400) -> list[tuple]:
    """Generate changes with duplicates, conflicts and nulls in any column. About a third belong to hot key 0."""
    rng, changes = random.Random(seed), []
    for _ in range(count):
        key = rng.choices([0, None, rng.randrange(1, 50)], [33, 3, 64])[0]
        sequence = rng.choices([None, rng.randrange(100 if key == 0 else 6)], [3, 97])[
            0
        ]
        operation = rng.choice(["UPDATE", "UPDATE", "INSERT", "DELETE", "delete", None])
        changes.append(
            (
                key,
                sequence,
                operation,
                rng.choice(["red", "red", "Red", None]),
                rng.choice([1, 2, None]),
            )
        )
    return changes


def _deduplicate_changes(changes: list[tuple]) -> dict[int, list[tuple]]:
    """Return each key's (sequence, is_delete, colour, size) tuples, deduplicated and sorted by sequence."""
    grouped = defaultdict(list)
    deduplicated = defaultdict(list)
    for key, sequence, operation, *values in changes:
        if key is not None and sequence is not None:
            grouped[key, sequence].append((operation == "DELETE", *values))
    for (key, sequence), group in sorted(grouped.items()):
        deduplicated[key].append(
            (
                sequence,
                *max(
                    group,
                    key=lambda change: [(field is not None, field) for field in change],
                ),
            )
        )
    return deduplicated


def history(changes: list[tuple]) -> list[tuple]:
    """Return the expected SCD Type 2 rows as (key, colour, size, start, end)."""
    return [
        (key, colour, size, start, next_change[0])
        for key, key_changes in _deduplicate_changes(changes).items()
        for (start, is_delete, colour, size), next_change in zip(
            key_changes, [*key_changes[1:], [None]]
        )
        if not is_delete
    ]


def current(changes: list[tuple]) -> list[tuple]:
    """Return the expected SCD Type 1 rows as (key, colour, size)."""
    return [
        (key, colour, size)
        for key, colour, size, _, end in history(changes)
        if end is None
    ]


def current_with_nulls_filled(changes: list[tuple]) -> list[tuple]:
    """Like :func:`current`, but forward-fill nulls from the previous version. A delete resets the values."""
    rows = {}
    for key, key_changes in _deduplicate_changes(changes).items():
        for _, is_delete, *values in key_changes:
            prev_values = rows.pop(key, [None, None])
            if not is_delete:
                rows[key] = [
                    old if new is None else new for old, new in zip(prev_values, values)
                ]
    return [(key, *values) for key, values in rows.items()]


def expected_colour_history(changes: list[tuple]) -> list[tuple]:
    """Merge contiguous versions of the same colour into (key, colour, previous colour, start, end, version count)."""
    runs = defaultdict(list)
    for key, colour, _, start, end in history(changes):
        last_run = runs[key][-1] if runs[key] else {}
        if last_run and (last_run["colour"], last_run["end"]) == (colour, start):
            last_run.update(end=end, versions=last_run["versions"] + 1)
        else:
            runs[key].append(
                dict(
                    colour=colour,
                    previous=last_run.get("colour"),
                    start=start,
                    end=end,
                    versions=1,
                )
            )
    return [(key, *run.values()) for key in runs for run in runs[key]]
