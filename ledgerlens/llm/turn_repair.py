"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Turns may be deleted, given another role, or inserted without text; blank turns
and repeats of earlier ones must go. The cheapest edits are found by iterative-deepening A*: a
depth-first search tries the edits in the order of their letters and goes back where the costs
exceed a bound, which rises until a path gets through. A table keeps, for each state that failed,
the least cost that is still possible from there. So the first path that gets through is the
cheapest one, and of several such the one whose letters come first.

A conversation is searched in stretches of STRETCH turns. For a longer one, each stretch is
searched from every state to every other one, and the best way through all stretches is put
together level by level, so no task holds more than FAN of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.llm.workers import prepare_workers, stored
from ledgerlens.operators.ranking import with_row_number

STRETCH, FAN = 64, 64
STRETCHES_PER_TASK = 5000
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: A turn's code is a hexadecimal digit: 4 x fault + place of its role's initial, where x is any other one.
INITIALS = "suax"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What the last turn was: none yet, a system's, a user's or an assistant's. NEXT: the state after a user's
#: or assistant's turn there.
STATES = range(4)
NEXT = (2, 2, 3, 2)
ENDS = (0, 3)
ROLES = {2: "user", 3: "assistant"}
INTEGERS, EDITS = "array<int>", "array<struct<number:int,step:int,edit:string,role:string,cost:int>>"
ARROW = {INTEGERS: pa.list_(pa.int32()), EDITS: pa.list_(pa.struct([
    ("number", pa.int32()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string()), ("cost", pa.int32())]))}


class Search:
    """The cheapest edits of a stretch of turns, up to ``goal``; the last stretch ends in one of ENDS instead."""

    def __init__(self, turns: str, goal: int, last: bool):
        self.turns = [divmod(int(c, 16), 4) for c in turns]
        self.goals = ENDS if last else (goal,)
        self.last = last
        self.at_least = [0]
        for fault, _ in reversed(self.turns):
            own = DELETE_COST if fault in (BLANK, DUPLICATE) else TRUNCATED_COST if fault == TRUNCATED else 0
            self.at_least.append(self.at_least[-1] + own)
        self.at_least.reverse()
        self.failed: dict[tuple[int, int], float] = {}

    def edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Possible edits in the order of their letters: letter, cost, next turn, next state."""
        there = at < len(self.turns)
        if there:
            yield DELETE, DELETE_COST, at + 1, state
        if there or self.last:
            yield INSERT, INSERT_COST, at, NEXT[state]
        if there and self.turns[at][0] in (SOUND, TRUNCATED):
            fault, role = self.turns[at]
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            if role + 1 == NEXT[state] or (role == 0 and state == 0):
                yield KEEP, more, at + 1, role + 1
            yield REROLE, REROLE_COST + more, at + 1, NEXT[state]

    def possible(self, at: int, state: int) -> float:
        """The least cost from here on that has not been ruled out."""
        return self.failed.get((at, state), self.at_least[at])

    def through(self, at: int, state: int, budget: float, path: list[str]) -> bool:
        if at == len(self.turns) and state in self.goals:
            return True
        least = math.inf
        for letter, cost, to, then in self.edits(at, state):
            if cost + self.possible(to, then) <= budget:
                path.append(letter)
                if self.through(to, then, budget - cost, path):
                    return True
                path.pop()
            least = min(least, cost + self.possible(to, then))
        self.failed[at, state] = max(least, self.possible(at, state))
        return False

    def cheapest(self, state: int) -> tuple[int, str]:
        """Cost and letters of the best path from ``state``; the goal must be in reach."""
        path: list[str] = []
        while not self.through(0, state, self.possible(0, state), path):
            pass
        return int(self.possible(0, state)), "".join(path)


def in_reach(turns: str, state: int, goal: int, last: bool) -> bool:
    """Whether edits can lead from a state to a goal: nothing leads back to a conversation's beginning."""
    if last or goal in ROLES:
        return True
    return state == goal or (goal == 1 and state == 0 and any(c in "0c" for c in turns))


def follow(turns: str, letters: str, state: int, first: int) -> list[dict]:
    """The edits that letters stand for, with each turn's new role (null: as it was) and cost."""
    out, at, step = [], 0, 0
    for letter in letters:
        row = {"number": first + at, "step": step, "edit": letter, "role": None, "cost": 0}
        if letter == DELETE:
            row["cost"] = DELETE_COST
        elif letter == KEEP:
            state = int(turns[at], 16) % 4 + 1
        else:
            state = NEXT[state]
            row |= {"role": ROLES[state], "cost": INSERT_COST if letter == INSERT else REROLE_COST}
        if letter in (KEEP, REROLE) and int(turns[at], 16) // 4 == TRUNCATED:
            row["cost"] += TRUNCATED_COST
        at, step = (at, step + 1) if letter == INSERT else (at + 1, 0)
        out.append(row)
    return out


def stretch_table(turns: str, last: bool) -> list[int]:
    """For each pair of states (16) the cost of the best path, -1 if there is none, and then each path's rank.

    Ranks order the paths from one state by their letters. The last stretch leads to the goal 3 only.
    """
    paths = {}
    for goal in [ENDS[1]] if last else STATES:
        search = Search(turns, goal, last)
        paths |= {(s, goal): search.cheapest(s) for s in STATES if in_reach(turns, s, goal, last)}
    return _table({k: (cost, letters) for k, (cost, letters) in paths.items()})


def _table(paths: dict) -> list[int]:
    costs, ranks = [-1] * 16, [0] * 16
    for state in STATES:
        own = sorted((letters, goal, cost) for (s, goal), (cost, letters) in paths.items() if s == state)
        for rank, (_, goal, cost) in enumerate(own):
            costs[4 * state + goal], ranks[4 * state + goal] = cost, rank
    return costs + ranks


def walk(tables: list[list[int]], state: int, goal: int) -> tuple[int, list[int], list[int]] | None:
    """Best way through stretches, given by their tables: cost, the state after each, and each one's rank."""
    best: list[tuple] = [(0,) if s == goal else (math.inf,) for s in STATES]
    chosen = []
    for table in reversed(tables):
        best = [min((table[4 * s + to] + best[to][0] if table[4 * s + to] >= 0 else math.inf, table[16 + 4 * s + to], to)
                    for to in STATES) for s in STATES]
        chosen.append(best)
    if math.isinf(best[state][0]):
        return None
    cost, states, ranks = best[state][0], [], []
    for step in reversed(chosen):
        _, rank, state = step[state]
        states.append(state)
        ranks.append(rank)
    return cost, states, ranks


def joined_table(tables: list[list[int]]) -> list[int]:
    """The table of several stretches taken as one."""
    ways = {(s, goal): walk(tables, s, goal) for s in STATES for goal in STATES}
    return _table({k: (way[0], way[2]) for k, way in ways.items() if way})


def _each(function: Callable, kind: str, *columns: Column) -> Column:
    """Apply a Python function to the values of each row; its result is an array of integers or of edits."""
    def run(*batch: pa.Array) -> pa.Array:
        rows = zip(*[column.to_pylist() for column in batch], strict=True)
        return pa.array([function(*row) for row in rows], arrow)

    arrow = ARROW[kind]
    return F.arrow_udf(run, kind)(*columns)


def _ways(stretches: DataFrame) -> DataFrame:
    """For the stretches of long conversations, the states between which each one's edits lead.

    ``stretches`` holds ``key``, ``stretch``, ``turns`` and ``last``; returns ``key``, ``stretch``, ``entry``, ``goal``.
    """
    levels = [stored(stretches.select("key", F.col("stretch").alias("unit"),
                                      _each(stretch_table, INTEGERS, F.col("turns"), F.col("last")).alias("table")),
                     "stretch-tables")]

    def grouped(level: DataFrame) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct("unit", "table")))
        return level.groupBy("key", F.floor(F.col("unit") / FAN).cast("int").alias("group")).agg(members.alias("members"))

    tables = F.transform("members", lambda m: m["table"])
    while not levels[-1].filter("unit > 0").isEmpty():
        levels.append(stored(grouped(levels[-1]).select(
            "key", F.col("group").alias("unit"), _each(joined_table, INTEGERS, tables).alias("table")), "stretch-tables"))
    ways = levels.pop().select("key", "unit", F.lit(0).alias("entry"), F.lit(ENDS[1]).alias("goal"))
    while levels:
        within = grouped(levels.pop()).join(ways.withColumnRenamed("unit", "group"), ["key", "group"])
        states = _each(lambda t, s, goal: [s, *walk(t, s, goal)[1]], INTEGERS, tables, F.col("entry"), F.col("goal"))
        steps = F.transform("members", lambda m, k: F.struct(
            m["unit"].alias("unit"), F.get("states", k).alias("entry"), F.get("states", k + 1).alias("goal")))
        ways = stored(within.withColumn("states", states).select("key", F.inline(steps)), "stretch-ways")
    return ways.withColumnRenamed("unit", "stretch")


def _said(role_col: str, text_col: str) -> tuple[Column, Column, Column]:
    """A turn's role and text, null as empty, and a digest of both."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    return role, text, F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def coded_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per turn, without its text: ``key``, ``turn``, ``number`` in its conversation, ``said`` and ``code``.

    ``key`` is a struct of the id, so that null ids match each other, and ``said`` a digest of role and text.
    Conversations are in the order of ``turn``, null first, then of the digest. The first fault counts: blank,
    duplicate (role and text stood earlier) or truncated (the last character is none of ``.!?``).
    """
    role, text, said = _said(role_col, text_col)
    fault = F.when(~text.rlike(WORD_PATTERN), BLANK).when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), SOUND).otherwise(TRUNCATED)
    starts = [role.startswith(c) for c in INITIALS]
    initial = F.when(starts[0], 0).when(starts[1], 1).when(starts[2], 2).otherwise(3)
    rows = turns.select(F.struct(F.col(id_col).alias("id")).alias("key"), fault.alias("fault"), initial.alias("initial"),
                        F.struct(F.col(turn_col).alias("turn"), said.alias("said")).alias("place"))
    rows = stored(with_row_number(rows, ["key"], "place", "number").select("key", "place.*", "number", "fault", "initial"), "turns")
    again = stored(rows.groupBy("key", "said").agg(F.min("number").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "repeated-turns")
    fault = F.when((F.col("fault") != BLANK) & (F.col("number") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    return stored(rows.join(again, ["key", "said"], "left").select(
        "key", "turn", "number", "said", F.lower(F.hex(4 * fault + F.col("initial"))).alias("code")), "coded-turns")


def in_stretches(coded: DataFrame) -> DataFrame:
    """``key``, ``stretch``, ``turns`` (codes), ``after`` (code of the turn that follows, or empty) and ``last``."""
    place = F.col("number") - 1
    own = F.floor(place / STRETCH).cast("int")
    both = F.when((place % STRETCH == 0) & (place > 0), F.array(own, own - 1)).otherwise(F.array(own))
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", "code"))), lambda x: x["code"]), "")
    return (coded.select("key", "number", "code", F.explode(both).alias("stretch")).groupBy("key", "stretch").agg(codes.alias("codes"))
            .select("key", "stretch", F.substring("codes", 1, STRETCH).alias("turns"),
                    F.substring("codes", STRETCH + 1, 1).alias("after"), (F.length("codes") <= STRETCH).alias("last")))


def cheapest_edits(coded: DataFrame) -> DataFrame:
    """``key`` and the fields of EDITS: one row per edit of the conversations that coded_turns describes.

    ``number`` is the turn that is edited, or before which one is inserted; ``step`` orders edits there.
    """
    prepare_workers(coded.sparkSession)
    stretches = stored(in_stretches(coded), "stretches")
    # Codes take few bytes, but searches take time, so tasks are cut by the number of stretches.
    tasks = math.ceil(stretches.count() / STRETCHES_PER_TASK)
    stretches = stretches.repartition(max(1, tasks), "key", "stretch")
    long = stretches.filter("NOT last").select("key").distinct()
    if long.isEmpty():
        placed = stretches.withColumns({"entry": F.lit(0), "goal": F.lit(ENDS[1])})
    else:
        ways = _ways(stretches.join(long, "key", "left_semi"))
        placed = (stretches.join(ways, ["key", "stretch"], "left")
                  .withColumns({"entry": F.coalesce("entry", F.lit(0)), "goal": F.coalesce("goal", F.lit(ENDS[1]))}))

    def edits(turns: str, last: bool, entry: int, goal: int, stretch: int) -> list[dict]:
        return follow(turns, Search(turns, goal, last).cheapest(entry)[1], entry, stretch * STRETCH + 1)

    columns = [F.col(c) for c in ("turns", "last", "entry", "goal", "stretch")]
    return placed.select("key", F.inline(_each(edits, EDITS, *columns)))


def repair_turns(turns: DataFrame, coded: DataFrame, id_col: str = "conv_id", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """All edits of ``turns``, with the role and text that each leaves: id, ``number``, ``step``, ``edit``, ``cost``, role, text.

    ``coded`` is what coded_turns makes of the same rows. Deleted turns have null role and text,
    inserted ones an empty text. Without the deleted ones, and in the order of ``number`` and ``step``,
    the rows are the sound conversation. Null roles are given one; null texts are blank and go.
    """
    edits = stored(cheapest_edits(coded).join(coded.select("key", "number", "said"), ["key", "number"], "left"), "edits")
    stays = F.col("edit").isin(KEEP, REROLE)
    role, text, said = _said(role_col, text_col)
    texts = turns.select(F.struct(F.col(id_col).alias("id")).alias("key"), said.alias("said"), role.alias("was"), text.alias("text"))
    # At most one of the turns of a conversation with the same role and text stays, so a single row meets its text.
    edit = F.struct("number", "step", "edit", "cost", "role")
    none = F.lit(None)
    kept = (edits.filter(stays).select("key", "said", none.cast("string").alias("was"), none.cast("string").alias("text"), edit.alias("e"))
            .unionAll(texts.select("key", "said", "was", "text", none.cast(edits.select(edit.alias("e")).schema["e"].dataType)))
            .groupBy("key", "said").agg(F.max("was").alias("was"), F.max("text").alias("text"), F.max("e").alias("e")).filter("e IS NOT NULL")
            .select("key", "e.number", "e.step", "e.edit", "e.cost", F.coalesce("e.role", "was").alias("role"), "text"))
    gone = edits.filter(~stays).select("key", "number", "step", "edit", "cost", "role",
                                       F.when(F.col("edit") == INSERT, "").alias("text"))
    return kept.unionAll(gone).select(F.col("key.id").alias(id_col), "number", "step", "edit", "cost",
                                      F.col("role").alias(role_col), F.col("text").alias(text_col))
