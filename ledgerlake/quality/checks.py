"""Data-quality checks: each states a rule and judges what it measures on the tables.

Most checks rest on measures, aggregates of one table. Before a suite runs, the measures
of all its checks are gathered, so that one pass over a table serves every check on it.
Tables are built when a check first needs them; one that cannot be built fails the checks
that need it and no others.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime
from decimal import Decimal
from typing import Any, ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.quality import log_checks
from ledgerlake.quality.schema_hash import drift_status, schema_sha256


@dataclass(frozen=True)
class Measure:
    """An aggregate, as a Spark SQL expression, of one table."""

    table: str
    expression: str


class Tables:
    """The tables that checks read, by name, and the clock they are judged by.

    ``known`` keeps what has been measured; hand it on to judge unchanged tables again at
    another time. The tables in ``instead`` take the place of those named alike and are
    measured anew."""

    def __init__(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        as_of: datetime,
        known: dict[tuple[str, Any], Any] | None = None,
        instead: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.as_of = as_of
        self._builders, self._built = builders, dict(instead or {})
        self._wanted: dict[str, set[str]] = {}
        self._known = {} if known is None else known
        self._apart: dict[str, dict] = {name: {} for name in self._built}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def expect(self, measures: Iterable[Measure]) -> None:
        """Announce measures, to be taken together when the first of a table is asked for."""
        for m in measures:
            self._wanted.setdefault(m.table, set()).add(m.expression)

    def once(self, table: str, what: Any, find: Callable[[], Any]) -> Any:
        """What ``find`` finds on a table, looked for only if it is not known yet."""
        known = self._apart.get(table, self._known)
        if (table, what) not in known:
            known[table, what] = find()
        return known[table, what]

    def value(self, measure: Measure) -> Any:
        known = self._apart.get(measure.table, self._known)
        if (measure.table, measure.expression) not in known:
            together = sorted(self._wanted.get(measure.table, set()) | {measure.expression})
            try:
                self._take(measure.table, together)
            except AnalysisException:  # another check's expression may be the faulty one
                self._take(measure.table, [measure.expression])
        return known[measure.table, measure.expression]

    def _take(self, table: str, expressions: list[str]) -> None:
        row = self[table].agg(*(F.expr(e).alias(f"m{i}") for i, e in enumerate(expressions))).first()
        self._apart.get(table, self._known).update({(table, e): v for e, v in zip(expressions, row, strict=True)})


@dataclass
class Verdict:
    """What a check found; ``facts`` are figures that reports show apart."""

    status: str
    value: float | None = None
    message: str = ""
    facts: dict[str, Any] = field(default_factory=dict)


def _passes(good: bool) -> str:
    return "pass" if good else "fail"


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """``severity`` tells people how much a failure matters and never changes the status."""

    name: str
    severity: str = "info"
    kind: ClassVar[str] = ""

    @property
    def measures(self) -> tuple[Measure, ...]:
        return ()

    @property
    @abstractmethod
    def rule(self) -> str: ...

    @abstractmethod
    def judge(self, tables: Tables) -> Verdict: ...


@dataclass(frozen=True, kw_only=True)
class Equal(Check):
    """Two measures differ by at most ``tolerance``; one of no rows is 0, sums compare exactly."""

    left: Measure
    right: Measure
    tolerance: int = 0
    kind: ClassVar[str] = "sql_equality"

    @property
    def measures(self) -> tuple[Measure, ...]:
        return self.left, self.right

    @property
    def rule(self) -> str:
        return f"{self.left.table} equals {self.right.table} within {self.tolerance}"

    def judge(self, tables: Tables) -> Verdict:
        a, b = (Decimal(str(tables.value(m) or 0)) for m in self.measures)
        apart = abs(a - b)
        return Verdict(_passes(apart <= self.tolerance), float(apart), f"{a} and {b}", {"value_a": int(a), "value_b": int(b)})


@dataclass(frozen=True, kw_only=True)
class Within(Check):
    """A measure lies between two bounds, both allowed; a missing bound does not bind."""

    measure: Measure
    least: float | None = None
    most: float | None = None
    kind: ClassVar[str] = "sql_threshold"

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (self.measure,)

    @property
    def rule(self) -> str:
        return " and ".join(f"{word} {x}" for word, x in (("at least", self.least), ("at most", self.most)) if x is not None)

    def judge(self, tables: Tables) -> Verdict:
        value = float(tables.value(self.measure) or 0)
        inside = (self.least is None or value >= self.least) and (self.most is None or value <= self.most)
        bounds = {"min_bound": self.least, "max_bound": self.most}
        return Verdict(_passes(inside), value, facts={k: None if v is None else float(v) for k, v in bounds.items()})


@dataclass(frozen=True, kw_only=True)
class Fresh(Check):
    """The newest of some times is at most so many whole seconds old; no time at all fails."""

    newest: tuple[Measure, ...]
    seconds: int
    kind: ClassVar[str] = "sql_threshold"

    @property
    def measures(self) -> tuple[Measure, ...]:
        return self.newest

    @property
    def rule(self) -> str:
        return f"at most {self.seconds} seconds old"

    def judge(self, tables: Tables) -> Verdict:
        micros = [v for m in self.newest if (v := tables.value(m)) is not None]
        if not micros:
            return Verdict("fail", message="nothing has arrived yet")
        age = (int(tables.as_of.timestamp() * 1_000_000) - max(micros)) // 1_000_000
        return Verdict(_passes(age <= self.seconds), float(age))


@dataclass(frozen=True, kw_only=True)
class Positive(Check):
    """A measure is above 0."""

    measure: Measure
    kind: ClassVar[str] = "sql_nonzero"

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (self.measure,)

    @property
    def rule(self) -> str:
        return "above 0"

    def judge(self, tables: Tables) -> Verdict:
        value = float(tables.value(self.measure) or 0)
        return Verdict(_passes(value > 0), value)


@dataclass(frozen=True, kw_only=True)
class SameSchema(Check):
    """A table's columns, types and key are the expected ones; without a baseline it warns."""

    table: str
    key: tuple[str, ...]
    expected: str
    kind: ClassVar[str] = "schema_sha"

    @property
    def rule(self) -> str:
        return f"schema hash {self.expected}"

    def judge(self, tables: Tables) -> Verdict:
        found = schema_sha256(tables[self.table].schema, list(self.key))
        return Verdict(drift_status(found, self.expected), None, found, {"sha256": found, "expected": self.expected})


@dataclass(frozen=True, kw_only=True)
class TopicLag(Check):
    """A consumer group's backlog on a topic, or without a group the topic's whole volume."""

    topic: str
    group: str | None = None
    most: int | None = None
    kind: ClassVar[str] = "kafka_lag"

    @property
    def rule(self) -> str:
        return "reported only" if self.most is None else f"at most {self.most} behind"

    def judge(self, tables: Tables) -> Verdict:
        log = tables[f"log:{self.topic}"]
        if self.group:
            mine = (F.col("group_name") == self.group) & (F.col("topic") == self.topic)
            lag = log_checks.lag_by_group(log, tables["committed_offsets"].where(mine), self.most).first()
            if lag is not None:
                return Verdict(lag["status"], float(lag["lag"]), f"end of log {lag['total_end']}")
        volume = tables.once(f"log:{self.topic}", "volume", log_checks.topic_size(log, self.topic).first)
        size, partitions = int(volume["value"]), int(volume["partitions"])
        status = "pass" if partitions and not self.group else "warn"
        return Verdict(status, float(size), f"{partitions} partitions", {"topic": self.topic, "partitions": partitions})


@dataclass(frozen=True, kw_only=True)
class MessageKeys(Check):
    """A topic's messages, or its ``newest`` ones, are JSON objects with the required keys."""

    topic: str
    required: tuple[str, ...]
    forbid_extra: bool = True
    newest: int | None = None
    kind: ClassVar[str] = "kafka_message_shape"
    quoted: ClassVar[int] = 3

    @property
    def rule(self) -> str:
        return f"{'only ' if self.forbid_extra else ''}the keys {', '.join(self.required)}"

    def judge(self, tables: Tables) -> Verdict:
        what = (self.required, self.forbid_extra, self.newest)
        return tables.once(f"log:{self.topic}", what, lambda: self._look(tables))

    def _look(self, tables: Tables) -> Verdict:
        log = tables[f"log:{self.topic}"].where(F.col("topic") == self.topic)
        log = log_checks.newest_messages(log, self.topic, self.newest) if self.newest else log
        shaped = log_checks.message_shape(log, list(self.required), self.forbid_extra)
        found = shaped.agg(F.count("*").alias("checked"), F.count_if("bad").alias("bad")).first()
        if not found["checked"]:
            return Verdict("warn", 0.0, "no messages", {"checked": 0})
        message = ""
        if found["bad"]:
            first = shaped.where("bad").orderBy("log_partition", "log_offset").limit(self.quoted)
            rows = first.select("log_partition", "log_offset", "payload").collect()
            message = "\n".join(f"partition {r[0]}, offset {r[1]}: {r[2]}" for r in rows)
        return Verdict(_passes(not found["bad"]), float(found["bad"]), message, {"checked": found["checked"]})


@dataclass(frozen=True, kw_only=True)
class Unknown(Check):
    """Stands for a declaration that names no known kind of check: it always errs."""

    declared: str

    @property
    def rule(self) -> str:
        return ""

    def judge(self, tables: Tables) -> Verdict:
        raise ValueError(f"no kind of check is called {self.declared!r}")


def declared(entry: Mapping[str, Any]) -> Check:
    """A check from a plain mapping, such as a configuration file holds: ``type`` names the
    kind, the other entries are its fields, a measure being a pair of table and expression."""
    kinds = {c.kind: c for c in (Equal, Within, Positive, SameSchema, TopicLag, MessageKeys)}
    kind = kinds.get(str(entry.get("type")))
    if kind is None:
        return Unknown(name=str(entry.get("name")), severity=entry.get("severity", "info"), declared=str(entry.get("type")))
    types = {f.name: f.type for f in fields(kind)}
    made = {k: Measure(*v) if types.get(k) == "Measure" else v for k, v in entry.items() if k != "type"}
    return kind(**{k: tuple(v) if isinstance(v, list) else v for k, v in made.items()})
