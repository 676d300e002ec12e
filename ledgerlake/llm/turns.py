"""Conversation structure repair: the cheapest edits that make turns alternate properly.

A conversation may begin with a system message; after it user and assistant take turns, and
an assistant has the last word. Turns may be kept, given another role or deleted, and empty
ones inserted. Every choice is one whole number: its high digits are the cost, and below them
each turn has a place of fixed width for the letters of its edits, with zeros at the end.
The least number is then the cheapest repair and, among equals, the first one by its letters.

Turns are read backwards from the last and settled a stretch at a time, so numbers stay short
however long a conversation is; a last digit ranks what follows the stretch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.llm.texts import in_small_batches

SPACE = " \t\n\u000b\f\r"
END_OF_SENTENCE = (".", "!", "?")
#: The edits in alphabetical order, as their letters sort, and what each costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

#: What has been said so far: nothing, or a last turn by the system, user or assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    _NOTHING: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
_COMPLETE = (_NOTHING, _ASSISTANT)
_LEGAL_PAIRS = ("su", "ua", "au")
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

#: Two insertions lead from any state to any other that they can reach, so a turn has at
#: most three letters, of three bits each. A stretch has so many turns.
_INSERTS, _LETTER_BITS, _STRETCH = 2, 3, 24
_TURN_BITS = (_INSERTS + 1) * _LETTER_BITS
_RANK_BITS = 2
_COST_AT = _RANK_BITS + _STRETCH * _TURN_BITS
_DIGITS = {letter: i + 1 for i, letter in enumerate(sorted(COSTS))}
_LETTERS = {i: letter for letter, i in _DIGITS.items()}


def _written(letters: str) -> int:
    """Up to three letters as digits, zeros behind them."""
    digits = [_DIGITS[x] for x in letters] + [0] * (_INSERTS + 1 - len(letters))
    return sum(d << _LETTER_BITS * (_INSERTS - i) for i, d in enumerate(digits))


def _read(value: int, turns: int) -> str:
    """The letters in the places of so many turns."""
    places = turns * (_INSERTS + 1)
    digits = (value >> _RANK_BITS + _LETTER_BITS * i & (1 << _LETTER_BITS) - 1 for i in reversed(range(places)))
    return "".join(_LETTERS[d] for d in digits if d)


def _insertions(state: int) -> Iterator[tuple[int, str]]:
    """States that insertions lead to, with their letters."""
    yield state, ""
    for count in range(1, _INSERTS + 1):
        state = _NEXT[state]["a" if state == _USER else "u"]
        yield state, INSERT * count


@lru_cache(64)
def _choices(initial: str, fault: int) -> list[tuple[int, int, int, int]]:
    """For a turn, the best way between two states: from, to, cost and letters."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for state in _NEXT:
        for between, letters in _insertions(state):
            edits = [(DELETE, between, 0)]
            if fault in (SOUND, TRUNCATED):
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                edits += [(KEEP, _NEXT[between][x], extra) for x in initial if x in _NEXT[between]]
                edits += [(REROLE, _NEXT[between][x], extra) for x in "ua" if x in _NEXT[between]]
            for edit, after, extra in edits:
                cost = COSTS[INSERT] * len(letters) + COSTS[edit] + extra
                choice = cost, _written(letters + edit)
                best[state, after] = min(best.get((state, after), choice), choice)
    return [(*states, *choice) for states, choice in best.items()]


def _endings() -> list[tuple[int, str]]:
    """Cost and letters of what is inserted after the last turn, from each state."""
    return [min((COSTS[INSERT] * len(x), x) for after, x in _insertions(state) if after in _COMPLETE) for state in _NEXT]


class Repair:
    """The cheapest repair of the turns added so far, from the last to the first."""

    def __init__(self) -> None:
        ends = _endings()
        order = sorted({letters for _, letters in ends})
        self.tails: list[tuple] = [(letters, None) for letters in order]
        self.values = [(cost << _COST_AT) + order.index(letters) for cost, letters in ends]
        self.turns = 0

    def add(self, initial: str, fault: int) -> None:
        """Put a turn before the others; ``initial`` is the first letter of its role, if any."""
        at = _RANK_BITS + self.turns * _TURN_BITS
        new: dict[int, int] = {}
        for state, after, cost, letters in _choices(initial, fault):
            value = self.values[after] + (cost << _COST_AT) + (letters << at)
            if value < new.get(state, value + 1):
                new[state] = value
        self.values = [new[state] for state in _NEXT]
        self.turns += 1
        if self.turns == _STRETCH:
            self._settle()

    def _settle(self) -> None:
        """Take the letters out of the numbers and leave their rank."""
        written = [value & (1 << _COST_AT) - 1 for value in self.values]
        order = sorted(set(written))
        self.tails = [(_read(x, self.turns), self.tails[x & (1 << _RANK_BITS) - 1]) for x in order]
        self.values = [(v >> _COST_AT << _COST_AT) + order.index(x) for v, x in zip(self.values, written, strict=True)]
        self.turns = 0

    def result(self) -> tuple[int, str]:
        """Cost and letters of the repair of the whole conversation."""
        self._settle()
        value, parts = self.values[_NOTHING], []
        tail = self.tails[value & (1 << _RANK_BITS) - 1]
        while tail:
            parts.append(tail[0])
            tail = tail[1]
        return value >> _COST_AT, "".join(parts)


def _turns(df: DataFrame) -> DataFrame:
    """The columns used, null roles and texts as one space, with a digest of both."""
    one_space = F.lit(" ")
    role, text = (F.coalesce(df[c].cast("string"), one_space) for c in ("role", "text"))
    same = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), one_space, role, text), 256))
    return df.select("conv_id", df["turn"].cast("long").alias("turn"), role.alias("role"), text.alias("text"), same.alias("same"))


#: The order of turns; equal rows follow each other.
_ORDER = ("turn", "role", "same")


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Report:
    """What is wrong with one conversation, whose turns come from the last to the first."""

    def __init__(self) -> None:
        self.repair, self.faults, self.illegal = Repair(), [0] * 4, 0
        self.later = self.last = self.turn = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.repair.add(initial, fault)
        self.faults[fault] += 1
        self.illegal += self.later is not None and initial + self.later not in _LEGAL_PAIRS
        self.later = initial
        if turn is not None and turn != self.turn:
            self.last = turn if self.last is None else self.last
            self.turn = turn
            self.distinct += 1

    def row(self) -> tuple:
        gaps = self.last - self.turn + 1 - self.distinct if self.distinct else 0
        faults = (self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED))
        return gaps, *faults, self.illegal, *self.repair.result()


def find_repairs(df: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its cost.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are taken in order of ``turn``, null first, and in a fixed order where it is
    equal. A turn counts once, as ``blank`` (only white space), ``duplicate`` (role and text
    seen earlier) or ``truncated`` (without an end of sentence). ``gaps`` are missing turn
    numbers, ``illegal`` the neighbours whose roles don't follow each other. ``audit`` has a
    letter for each edit in order: D, I, K or R for delete, insert, keep and another role.

    Null roles and texts are one space. Roles go by their first letter; a turn with another
    one cannot be kept as it is. Rows without a ``conv_id`` form one conversation.
    """
    ending = F.rtrim("text", F.lit(SPACE))
    compact = _turns(df).select(
        "conv_id", "turn", "role", "same",
        F.when(ending == "", BLANK).when(F.right(ending, F.lit(1)).isin(*END_OF_SENTENCE), SOUND).otherwise(TRUNCATED).alias("fault"),
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when((F.col("fault") != BLANK) & (seen > 1), DUPLICATE).otherwise(F.col("fault"))
    # Of equal rows the first is the one that is no duplicate.
    backwards = [F.col(c).desc_nulls_last() for c in (*_ORDER, "fault")]
    rows = compact.withColumn("fault", fault).sortWithinPartitions("conv_id", *backwards)
    rows = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(REPORT).fields])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, done = None, None, []
        for batch in batches:
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is None or conversation != current:
                    done += [(current, *found.row())] if found else []
                    current, found = conversation, _Report()
                found.add(*turn)
            yield _batch(done, schema)
            done = []
        yield _batch([(current, *found.row())] if found else [], schema)

    return rows.mapInArrow(report, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    """An Arrow batch of the rows, also of none."""
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(schema)
    kinds = [to_arrow_type(f.dataType) for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=schema.names)


def _steps(audit: str) -> Iterator[str]:
    """The insertions before the first turn, then each turn's edit with the insertions behind it."""
    return (x.group() for x in re.finditer(f"^{INSERT}*|[^{INSERT}]{INSERT}*", audit))


def apply_repairs(df: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0 on, ``role`` and ``text``.

    ``repairs`` is what ``find_repairs`` gave for ``df``. Inserted turns have an empty text.
    """
    turns = _turns(df).withColumn("audit", F.lit(None).cast("string"))
    empty = [F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "same")]
    both = turns.unionByName(repairs.select("conv_id", *empty, "audit")).withColumn("_after", F.isnull("audit"))
    rows = in_small_batches(both.repartition("conv_id").sortWithinPartitions("conv_id", "_after", *_ORDER)).select("conv_id", "role", "text", "audit")
    id_field = rows.schema["conv_id"]
    schema = StructType([id_field, *StructType.fromDDL("place long, role string, text string").fields])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, state, place = iter(""), _NOTHING, 0
        for batch in batches:
            made = []
            for conversation, role, text, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    edits, state, place = iter(_steps(audit)), _NOTHING, 0
                for step in next(edits):
                    if step == DELETE:
                        continue
                    state = _NEXT[state][role[0] if step == KEEP else "a" if state == _USER else "u"]
                    made.append((conversation, place, role if step == KEEP else _ROLES[state], "" if step == INSERT else text))
                    place += 1
            yield _batch(made, schema)

    return rows.mapInArrow(edit, schema)


def transcript_hashes(df: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's transcript: ``role:text`` lines in order of ``place``."""
    rows = df.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    rows = in_small_batches(rows).select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    schema = StructType([rows.schema["conv_id"], StructField("sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is None or conversation != current:
                    done += [(current, found.hexdigest())] if found else []
                    current, found = conversation, hashlib.sha256(line.encode())
                else:
                    found.update(b"\n" + line.encode())
            yield _batch(done, schema)
        yield _batch([(current, found.hexdigest())] if found else [], schema)

    return rows.mapInArrow(digest, schema)
