"""Sums per hashed key inside a task, and marks that carry frequent keys to the next pass.

Operators that mine a corpus in several passes count hashed keys in each one.
``tallied`` adds up a task's counts before they are shuffled; ``mark`` turns
the keys that proved frequent into a bitmap of fixed size, with which the next
pass skips most of what can't be frequent. A bitmap lets a few other keys
through, and more of them as it fills, so a final count must follow; it never
loses a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a task holds before it hands their sums on.
MOST_KEYS = 1 << 20
#: Rows that Spark takes from a task at once.
_ROWS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Keys with their sums (one row of the array per kind of sum) and labels (one row per key).
Part = tuple[np.ndarray, np.ndarray, pa.Table | None]


def _added(parts: list[Part]) -> Part:
    keys, sums = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    labels = pa.concat_tables([p[2] for p in parts]).take(order[first]) if parts[0][2] is not None else None
    return keys[first], np.add.reduceat(sums[:, order], first, axis=1) if len(keys) else sums, labels


def tallied(parts: Iterator[Part], most: int = MOST_KEYS) -> Iterator[Part]:
    """Add up the sums of equal keys; a key's first labels stand for all of them.

    At most about ``most`` keys are held at once. A key may come out more than
    once, so the rows still have to be grouped.
    """
    held: list[Part] = []
    for part in parts:
        held.append(_added([part]))
        if sum(len(p[0]) for p in held) > most:
            held = [_added(held)]
            if len(held[0][0]) > most / 2:
                yield held.pop()
    if held:
        yield _added(held)


def batches_of(columns: dict[str, np.ndarray], labels: pa.Table | None = None) -> Iterator[pa.RecordBatch]:
    """Labels, if any, with further columns, in batches of bounded size."""
    arrays = {name: pa.array(values) for name, values in columns.items()}
    table = pa.table(arrays if labels is None else dict(zip(labels.column_names, labels.columns, strict=True)) | arrays)
    yield from table.combine_chunks().to_batches(max_chunksize=_ROWS)


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts ``data[starts[i]:ends[i]]`` as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def no_marks() -> np.ndarray:
    return np.zeros(1 << 20, np.uint64)


def mark(keys: DataFrame) -> np.ndarray:
    """A bitmap of 8 MB, however many ``keys`` (one column of well-mixed 64-bit hashes) there are.

    The first and the following 26 bits of a key name the two places that it marks.
    """
    places = keys.toDF("key").select(F.explode(F.expr("array(key, shiftleft(key, 26))")).alias("at"))
    words = places.groupBy(F.expr("shiftrightunsigned(at, 44)").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(at, 38) & 63 as int)))").alias("bits")).toArrow()
    marks = no_marks()
    marks[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which keys may be among those of :func:`mark`."""

    def held(at: np.ndarray) -> np.ndarray:
        return (marks[at >> np.uint64(44)] >> ((at >> np.uint64(38)) & np.uint64(63))) & np.uint64(1) != 0

    return held(keys) & held(keys << np.uint64(26))
