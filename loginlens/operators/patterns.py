"""Patterns over the order of a key's events, such as ``F{3,}[KP]``.

A pattern becomes a finite automaton that, after each event, knows whether some
unbroken run of events ending there fits. What a stretch of events does is a small
table: for each state before it, the state after it and the matches on the way. Such
tables join in any grouping, so each task reduces its range of the sorted events on
its own, and a busy key is spread over as many tasks as its events need.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: After this many events, most states have led to the same one.
SETTLING = 16


@dataclass
class Automaton:
    """``steps[state][letter]`` is the next state; state 0 is the first."""

    letters: str
    steps: list[list[int]]
    matching: list[bool]


class _Graph:
    """States joined by letters and by free moves, built while a pattern is read."""

    def __init__(self, pattern: str, letters: str):
        self.pattern, self.letters, self.at = pattern, letters, 0
        self.free: list[set[int]] = []
        self.by_letter: list[dict[str, int]] = []

    def state(self) -> int:
        self.free.append(set())
        self.by_letter.append({})
        return len(self.free) - 1

    def fail(self, what: str):
        raise ValueError(f"{what} at position {self.at} of pattern {self.pattern!r}")

    def next_is(self, characters: str) -> bool:
        return self.at < len(self.pattern) and self.pattern[self.at] in characters

    def choices(self, start: int) -> int:
        end = self.state()
        while True:
            last = start
            while self.at < len(self.pattern) and not self.next_is("|)"):
                last = self.repeated(last)
            self.free[last].add(end)
            if not self.next_is("|"):
                return end
            self.at += 1

    def repeated(self, start: int) -> int:
        first, begin = self.state(), self.at  # a state of its own, for loops come back to it
        self.free[start].add(first)
        copies = [(first, self.single(first))]
        if not self.next_is("*+?{"):
            return copies[0][1]
        least, most = self.bounds()
        resume = self.at
        for _ in range(max(least, most or 0) - 1):
            self.at = begin
            again = self.state()
            self.free[copies[-1][1]].add(again)
            copies.append((again, self.single(again)))
        self.at = resume
        out = self.state()
        if least == 0:
            self.free[first].add(out)
        for done, (_, end) in enumerate(copies, 1):
            if done >= least and (most is None or done <= most):
                self.free[end].add(out)
        if most is None:
            self.free[copies[-1][1]].add(copies[-1][0])
        return out

    def bounds(self) -> tuple[int, int | None]:
        sign = self.pattern[self.at]
        self.at += 1
        if sign != "{":
            return {"*": (0, None), "+": (1, None), "?": (0, 1)}[sign]
        text, closed, _ = self.pattern[self.at :].partition("}")
        least, comma, most = text.partition(",")
        if not closed or not least.isdecimal() or (most and not most.isdecimal()) or (most and int(most) < int(least)):
            self.fail("bad repetition")
        self.at += len(text) + 1
        return int(least), int(most) if most else None if comma else int(least)

    def single(self, start: int) -> int:
        character = self.pattern[self.at]
        self.at += 1
        if character == "(":
            end = self.choices(start)
            if not self.next_is(")"):
                self.fail("missing )")
            self.at += 1
            return end
        if character == "[":
            chosen, closed, _ = self.pattern[self.at :].partition("]")
            self.at += len(chosen) + 1
            if not closed or not chosen.strip("^"):
                self.fail("bad set of letters")
        else:
            chosen = "^" if character == "." else character
        named = set(chosen.removeprefix("^"))
        if named - set(self.letters):
            self.fail("unknown letter")
        end = self.state()
        for letter in set(self.letters) - named if chosen[0] == "^" else named:
            self.by_letter[start][letter] = end
        return end


def compile_pattern(pattern: str, letters: str) -> Automaton:
    """The automaton of a regular expression over ``letters``: letters, ``.``, sets
    (``[KP]``, ``[^F]``), groups, ``|`` and the repetitions ``* + ? {n} {n,} {n,m}``.
    An empty run is no match."""
    graph = _Graph(pattern, letters)
    start = graph.state()
    end = graph.choices(start)
    if graph.at < len(pattern):
        graph.fail("unexpected )")

    def reach(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = graph.free[todo.pop()] - seen
            seen |= new
            todo += new
        return frozenset(seen)

    first = reach({start})  # a run may begin at every event
    known, todo, steps, matching = {(first, False): 0}, [first], [], [False]
    for now in todo:
        steps.append([])
        for letter in letters:
            moved = reach({graph.by_letter[s][letter] for s in now if letter in graph.by_letter[s]})
            after = (moved | first, end in moved)
            if after not in known:
                known[after] = len(known)
                todo.append(after[0])
                matching.append(after[1])
            steps[-1].append(known[after])
    return Automaton(letters, steps, matching)


#: What a stretch does from one state: state after it, matches, first and last match.
Effect = tuple[int, int, int | None, int | None]


def follow(automaton: Automaton, letters: list[int], times: list[int], state: int) -> Effect:
    hits = []
    steps, matching = automaton.steps, automaton.matching
    for at, letter in enumerate(letters):
        state = steps[state][letter]
        if matching[state]:
            hits.append(at)
    return state, len(hits), times[hits[0]] if hits else None, times[hits[-1]] if hits else None


def joined(one: Effect, two: Effect) -> Effect:
    return two[0], one[1] + two[1], two[2] if one[2] is None else one[2], one[3] if two[3] is None else two[3]


def extended(automaton: Automaton, effects: list[Effect], letters: list[int], times: list[int]) -> list[Effect]:
    """The table of a stretch after more events. States that met are followed once."""
    for cut in (slice(0, SETTLING), slice(SETTLING, None)):
        if letters[cut]:
            after = {state: follow(automaton, letters[cut], times[cut], state) for state in {e[0] for e in effects}}
            effects = [joined(e, after[e[0]]) for e in effects]
    return effects


def match_patterns(events: DataFrame, patterns: Mapping[str, str], letters: str, key: str, order: list[str]) -> DataFrame:
    """``pattern, key, matches, first_match, last_match`` (times as microseconds) for
    each key with a match.

    ``events`` has ``key``, ``letter``, the time ``t`` and the columns of ``order``,
    which put a key's events in order together with ``t``. ``matches`` counts the
    events at which some run of the key's events ends that fits the whole pattern.
    """
    automata = {name: compile_pattern(pattern, letters) for name, pattern in patterns.items()}
    codes = np.full(128, -1)
    codes[[ord(x) for x in letters]] = range(len(letters))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def close(value, begin, tables):
            for name, effects in tables.items():
                out.append((name, value, begin, [dict(zip(("state", "matches", "first", "last"), e)) for e in effects]))

        def taken() -> pa.RecordBatch:
            rows = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
            out.clear()
            return pa.RecordBatch.from_arrays(rows, names=["pattern", key, "begin", "effects"])

        kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.struct([("state", pa.int32()), ("matches", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))]
        open_key, begin, tables = object(), 0, {}
        number = 0
        for batch in batches:
            keys, times = batch.column(key).to_pylist(), batch.column("t").to_pylist()
            letter = [codes[ord(x)] for x in batch.column("letter").to_pylist()]
            at = 0
            for value, run in groupby(keys):
                to = at + sum(1 for _ in run)
                if value != open_key:
                    if tables:
                        close(open_key, begin, tables)
                    open_key, begin = value, number + at
                    tables = {name: [(s, 0, None, None) for s in range(len(a.steps))] for name, a in automata.items()}
                tables = {name: extended(automata[name], effects, letter[at:to], times[at:to]) for name, effects in tables.items()}
                at = to
            number += len(keys)
            if out:
                yield taken()
        if tables:
            close(open_key, begin, tables)
            yield taken()

    effect = "effects array<struct<state:int,matches:long,first:long,last:long>>"
    ranges = events.select(key, "letter", "t", *order).repartitionByRange(key, "t", *order).sortWithinPartitions(key, "t", *order)
    stretches = ranges.select(key, "letter", "t").mapInArrow(reduce, f"pattern string, {key} string, begin long, {effect}")
    # A key has one stretch in each range that it spans; ranges are numbered in order.
    stretches = stretches.select("*", F.spark_partition_id().alias("range"))

    def step(done, stretch):
        now = stretch["effects"][done["state"]]
        return F.struct(
            now["state"].alias("state"), (done["matches"] + now["matches"]).alias("matches"),
            F.coalesce(done["first"], now["first"]).alias("first"), F.coalesce(now["last"], done["last"]).alias("last"),
        )

    none = F.lit(None).cast("long")
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("matches"), none.alias("first"), none.alias("last"))
    in_order = F.array_sort(F.collect_list(F.struct("range", "begin", "effects")))
    found = stretches.groupBy("pattern", key).agg(F.aggregate(in_order, start, step).alias("_all"))
    return found.filter("_all.matches > 0").select("pattern", key, "_all.matches", F.col("_all.first").alias("first_match"), F.col("_all.last").alias("last_match"))
