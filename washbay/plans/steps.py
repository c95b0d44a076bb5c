"""Declarative cleaning plans: a JSON-serialisable list of steps, validated, then run.

A plan replaces an interactive session's prompts with data. Steps run in order, each
on the previous step's output, and every fitting step fits on that output:

- ``impute``: ``threshold`` (0..1) and ``strategy`` (``mode``, ``min``, ``max``)
- ``date_features``: ``columns`` and ``part`` (year, month, day, hour, minute, second,
  weekday), or ``start``, ``end`` and ``part`` = ``duration``
- ``clean_text``: ``operations``, a mapping from column to ``drop_nulls``, ``strip`` or ``both``
- ``scale``: ``columns``, ``method`` (``minmax`` or ``standard``) and optional ``range`` [lo, hi]

Validation needs only the schema, so a bad plan is rejected before any job starts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from washbay.functions.dates import PARTS
from washbay.operators import dates, impute, scale, text
from washbay.operators.impute import STRATEGIES
from washbay.operators.scale import METHODS
from washbay.operators.text import OPERATIONS

STEPS = ("impute", "date_features", "clean_text", "scale")


class PlanError(ValueError):
    """A plan that cannot run; raised before any job starts."""


@dataclass(frozen=True)
class Step:
    step: str
    params: dict = field(default_factory=dict)

    def to_dict(self) -> dict:
        return {"step": self.step, "params": self.params}


def plan_to_json(steps: list[Step]) -> str:
    return json.dumps([s.to_dict() for s in steps], sort_keys=True)


def plan_from_json(text: str) -> list[Step]:
    return [Step(d["step"], dict(d.get("params") or {})) for d in json.loads(text)]


def _number(value, what: str) -> float:
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise PlanError(f"{what} must be a number, not {value!r}")
    return float(value)


def _names(value, what: str) -> list[str]:
    if isinstance(value, str):
        value = [value]
    if not isinstance(value, list) or not value or not all(isinstance(v, str) for v in value):
        raise PlanError(f"{what} must be a non-empty list of column names, not {value!r}")
    return value


def _need(schema: dict, names: list[str], kinds: tuple, what: str) -> None:
    for n in names:
        if n not in schema:
            raise PlanError(f"{what}: unknown column {n!r}")
        if kinds and not isinstance(schema[n], kinds):
            raise PlanError(f"{what}: column {n!r} has type {schema[n].simpleString()}")


def validate_plan(schema: T.StructType, steps: list[Step]) -> list[Step]:
    """Check every step against the schema as it evolves; raise ``PlanError`` on the first fault.

    Imputation may drop sparse columns only once data is seen, so it is taken to keep
    every column here; a later step naming a column it dropped fails when it runs.
    """
    if not steps:
        raise PlanError("a plan needs at least one step")
    cols: dict[str, T.DataType] = {f.name: f.dataType for f in schema.fields}
    for i, s in enumerate(steps, 1):
        what = f"step {i} ({s.step})"
        p = s.params if isinstance(s.params, dict) else None
        if p is None:
            raise PlanError(f"{what}: parameters must be an object")
        if s.step == "impute":
            t = _number(p.get("threshold", 0.8), f"{what}: threshold")
            if not 0.0 <= t <= 1.0:
                raise PlanError(f"{what}: threshold must lie within 0..1, not {t}")
            if p.get("strategy", "mode") not in STRATEGIES:
                raise PlanError(f"{what}: unknown strategy {p.get('strategy')!r}")
        elif s.step == "date_features":
            part = p.get("part")
            date_kinds = (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
            if part == "duration":
                start, end = p.get("start"), p.get("end")
                if not isinstance(start, str) or not isinstance(end, str):
                    raise PlanError(f"{what}: duration needs a start and an end column")
                _need(cols, [start, end], date_kinds, what)
                cols[f"{start}_{end}_duration"] = T.IntegerType()
            elif part in PARTS:
                names = _names(p.get("columns"), f"{what}: columns")
                _need(cols, names, date_kinds, what)
                for n in names:
                    cols[f"{n}_{part}_extracted"] = T.StringType() if part == "weekday" else T.IntegerType()
            else:
                raise PlanError(f"{what}: unknown date part {part!r}")
        elif s.step == "clean_text":
            ops = p.get("operations")
            if not isinstance(ops, dict) or not ops:
                raise PlanError(f"{what}: operations must map columns to operations")
            _need(cols, list(ops), (T.StringType,), what)
            bad = {c: o for c, o in ops.items() if o not in OPERATIONS}
            if bad:
                raise PlanError(f"{what}: unknown operation(s) {bad}")
        elif s.step == "scale":
            if p.get("method", "minmax") not in METHODS:
                raise PlanError(f"{what}: unknown method {p.get('method')!r}")
            names = _names(p.get("columns"), f"{what}: columns")
            _need(cols, names, (T.NumericType,), what)
            rng = p.get("range", [0, 1])
            if not isinstance(rng, list) or len(rng) != 2:
                raise PlanError(f"{what}: range must be [lo, hi]")
            lo, hi = _number(rng[0], f"{what}: range"), _number(rng[1], f"{what}: range")
            if not lo < hi:
                raise PlanError(f"{what}: range needs lo < hi, not {rng}")
            for n in names:
                cols[f"normalized_{n}"] = T.DoubleType()
        else:
            raise PlanError(f"{what}: unknown step; expected one of {STEPS}")
    return steps


def apply_step(df: DataFrame, s: Step) -> DataFrame:
    """Run one validated step on ``df``; fitting steps fit on ``df`` itself."""
    p = s.params
    if s.step == "impute":
        return impute.impute(df, p.get("threshold", 0.8), p.get("strategy", "mode"))
    if s.step == "date_features":
        if p["part"] == "duration":
            return dates.duration(df, p["start"], p["end"])
        return dates.extract(df, _names(p["columns"], "columns"), p["part"])
    if s.step == "clean_text":
        return text.clean_text(df, p["operations"], bool(p.get("unicode_letters", False)))
    rng = p.get("range", [0, 1])
    return scale.scale(df, _names(p["columns"], "columns"), p.get("method", "minmax"), (rng[0], rng[1]))


def run_plan(df: DataFrame, steps: list[Step]) -> DataFrame:
    """Validate the whole plan against ``df``'s schema, then apply the steps in order."""
    validate_plan(df.schema, steps)
    out = df
    for s in steps:
        missing = [n for n in _named_columns(s) if n not in out.columns]
        if missing:
            raise PlanError(f"step {s.step} names column(s) {missing} that an earlier step dropped")
        out = apply_step(out, s)
    return out


def _named_columns(s: Step) -> list[str]:
    p = s.params
    if s.step == "date_features":
        return [p["start"], p["end"]] if p.get("part") == "duration" else _names(p["columns"], "columns")
    if s.step == "clean_text":
        return list(p["operations"])
    if s.step == "scale":
        return _names(p["columns"], "columns")
    return []


def steps_from_rows(rows) -> list[Step]:
    """Steps from stored plan rows (``step_no``, ``step``, ``params`` as JSON text)."""
    out = []
    for r in sorted(rows, key=lambda r: r["step_no"]):
        try:
            params = json.loads(r["params"])
        except (TypeError, ValueError) as e:
            raise PlanError(f"step {r['step_no']}: parameters are not JSON: {e}") from e
        out.append(Step(r["step"], params))
    return out
