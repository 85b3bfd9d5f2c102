"""Data quality expectations: count violations, and keep the invalid rows, drop them or fail the update."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    call_function,
    concat_ws,
    expr,
    lit,
    raise_error,
    to_json,
    when,
)

WARN, DROP, FAIL = "warn", "drop", "fail"
RULE_COUNTS_SCHEMA = "struct<batch_no: int, expectation: string, rule_action: string, passed: bigint, failed: bigint>"

_NULL_BATCH_SENTINEL = 2**62
_BATCH_KEY_STRIDE = 1_000_000


@dataclass(frozen=True)
class Expectation:
    """A named SQL condition that rows should satisfy. A null result counts as a violation.

    On a violation, ``WARN`` keeps the row, ``DROP`` filters it out and ``FAIL`` aborts the update.
    """

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in (WARN, DROP, FAIL):
            raise ValueError(
                f"expectation {self.name} has the unknown action {self.action!r}"
            )

    @property
    def violated(self) -> Column:
        return ~expr(self.condition).eqNullSafe(True)

    @property
    def failure_message(self) -> str:
        return f"A row violates the expectation '{self.name}'"


class ExpectationFailed(Exception):
    """Raised when a row violates a ``FAIL`` rule. The update commits no data."""

    def __init__(self, rule: Expectation):
        super().__init__(f"{rule.failure_message}: {rule.condition}")
        self.rule = rule


def enforce(
    rows: DataFrame, rules: Sequence[Expectation], is_exempt: Column | None = None
) -> DataFrame:
    """Apply the ``FAIL`` rules, then the ``DROP`` rules, to rows not matching ``is_exempt``. Supports streaming."""
    predicate = reduce(
        and_, [expr(rule.condition) for rule in rules if rule.action == DROP], lit(True)
    )
    # Use a single nested filter so the optimizer cannot prune the FAIL check or evaluate a DROP rule before it.
    for rule in reversed(rules):
        if rule.action == FAIL:
            predicate = when(
                rule.violated, raise_error(rule.failure_message)
            ).otherwise(predicate)
    return rows.filter(
        predicate if is_exempt is None else when(is_exempt, True).otherwise(predicate)
    )


class RuleMetricsCollector:
    """Counts passed and failed rows per rule and ``batch_no`` during the first action on the observed DataFrame.

    Observed metrics do not support grouping, so batch numbers are counted with ``approx_top_k``, which is exact as
    long as it can track every distinct value. :meth:`outcomes` raises an error rather than return approximate counts.
    """

    def __init__(self, rules: Sequence[Expectation]):
        self._rules = rules
        self._seen = Observation()

    def watching(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics observation to ``rows`` without changing the data. Each rule is evaluated on every row."""
        if not self._rules:
            return rows
        batch_no_sql = "batch_no" if "batch_no" in rows.columns else "NULL"
        batch_no = expr(
            f"coalesce(try_cast({batch_no_sql} AS INT), {_NULL_BATCH_SENTINEL})"
        )
        cols_to_count = [
            batch_no,
            *(when(rule.violated, batch_no) for rule in self._rules),
        ]
        histograms = [
            call_function(
                "approx_top_k", column, lit(_BATCH_KEY_STRIDE), lit(_BATCH_KEY_STRIDE)
            )
            for column in cols_to_count
        ]
        return rows.observe(self._seen, to_json(array(*histograms)).alias("tallies"))

    def outcomes(self) -> list[dict]:
        """Return the counts per rule and batch as records matching ``RULE_COUNTS_SCHEMA``."""
        if not self._rules:
            return []
        histograms = json.loads(self._seen.get["tallies"])
        row_counts, *failures_per_rule = [
            {entry.get("item"): entry["count"] for entry in histogram}
            for histogram in histograms
        ]
        if len(row_counts) >= _BATCH_KEY_STRIDE:
            raise ValueError(
                f"rules cannot be counted for {_BATCH_KEY_STRIDE} values of batch_no in one step"
            )
        return [
            {
                "batch_no": None if batch_no == _NULL_BATCH_SENTINEL else batch_no,
                "expectation": rule.name,
                "rule_action": rule.action,
                "passed": row_count - failure_counts.get(batch_no, 0),
                "failed": failure_counts.get(batch_no, 0),
            }
            for rule, failure_counts in zip(self._rules, failures_per_rule)
            for batch_no, row_count in row_counts.items()
        ]


def violations(rows: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that violate any rule, with ``violated`` (comma-separated rule names) and a ``dropped`` flag."""
    violated_names = [
        when(rule.violated, rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    is_dropped = _any_violated([rule for rule in rules if rule.action == DROP])
    return rows.filter(_any_violated(rules)).withColumns(
        {"violated": concat_ws(",", *violated_names), "dropped": is_dropped}
    )


def _any_violated(rules: Sequence[Expectation]) -> Column:
    return reduce(or_, [rule.violated for rule in rules], lit(False))
