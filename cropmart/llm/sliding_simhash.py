"""SimHash fingerprints of all sliding windows over an array of hashes, using built-in Spark expressions.

Each fingerprint bit is the majority vote of that bit over the window's hashes. Counting the 64 bits separately would
take 64 additions per hash. Instead, the counters are bit-sliced: bit plane k is a long holding bit k of all 64
counters, so a few bitwise operations update all of them. Windows with the same start share their partial sums.

Whole-stage code generation must stay enabled (the default): without it, every window would copy its document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

# The generated code grows with the window size, and the JVM does not JIT-compile methods larger than 8,000 bytes.
MAX_WINDOW = 56


class _StagedExpression(NamedTuple):
    """A SQL expression and the number of projections that must be applied before it can be referenced."""

    depth: int
    sql: str


class _BitCounterBuilder:
    """Builds bit-sliced counters as successive projections, so that no intermediate value is computed twice."""

    def __init__(self) -> None:
        self.planes: list[list[_StagedExpression]] = [[]]
        self.projections: dict[int, list[str]] = defaultdict(list)

    def add(self, sql: str) -> None:
        self.planes[0].append(_StagedExpression(0, sql))

    def _name(
        self, template: str, inputs: Sequence[_StagedExpression]
    ) -> _StagedExpression:
        depth = max(expr.depth for expr in inputs)
        alias = f"plane_{depth}_{len(self.projections[depth])}"
        self.projections[depth].append(
            f"{template.format(*(expr.sql for expr in inputs))} AS {alias}"
        )
        return _StagedExpression(depth + 1, alias)

    def _settle(self) -> None:
        """Reduce each bit plane to one expression, using full adders and at most one half adder per plane."""
        for plane_index, pending in enumerate(self.planes):
            while len(pending) > 1:
                pending.sort()
                inputs = [pending.pop(0) for _ in pending[:3]]
                is_full_adder = len(inputs) == 3
                if plane_index + 1 == len(self.planes):
                    self.planes.append([])
                pending.append(
                    self._name(
                        "{0} ^ {1} ^ {2}" if is_full_adder else "{0} ^ {1}", inputs
                    )
                )
                carry = (
                    "({0} & {1}) | (({0} ^ {1}) & {2})"
                    if is_full_adder
                    else "{0} & {1}"
                )
                self.planes[plane_index + 1].append(self._name(carry, inputs))

    def majority(self, count: int) -> str:
        """Return SQL for the bits that are set in more than half of the ``count`` values added so far."""
        self._settle()
        del self.planes[count.bit_length() :]
        majority_sql = "0L"
        for plane_index, (plane,) in enumerate(self.planes):
            majority_sql = f"({plane.sql} {'&' if count // 2 >> plane_index & 1 else '|'} {majority_sql})"
        return majority_sql


def window_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Return one row per sliding window over the ``hashes`` array, for each size in ``window_sizes``.

    Adds ``start`` (zero-based), ``window_size`` and ``fingerprint``. A bit set in exactly half the hashes is 0.
    """
    window_sizes = sorted(set(window_sizes))
    counters = _BitCounterBuilder()
    fingerprint_cases = []
    for count in range(1, window_sizes[-1] + 1):
        counters.add(f"coalesce(get(hashes, start + {count - 1}), 0L)")
        if count in window_sizes:
            fingerprint_cases.append(f"WHEN {count} THEN {counters.majority(count)}")

    window_starts = df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(hashes) - {window_sizes[0]}, 0))) AS start",
    )
    for depth in sorted(counters.projections):
        window_starts = window_starts.selectExpr("*", *counters.projections[depth])
    windows = window_starts.selectExpr(
        "*", f"explode(array({', '.join(map(str, window_sizes))})) AS window_size"
    )
    return windows.filter("start + window_size <= size(hashes)").selectExpr(
        *df.columns,
        "start",
        "window_size",
        f"CASE window_size {' '.join(fingerprint_cases)} ELSE 0L END AS fingerprint",
    )
