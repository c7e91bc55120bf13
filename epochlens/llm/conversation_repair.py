"""Repairs the turn structure of conversations with the fewest edits.

A sound conversation is empty or has an optional system turn and then user and
assistant turns in alternation, beginning with the user and ending with the
assistant. Turns are edited to reach that: K keeps one, R gives it the role of
a user or assistant, D deletes it, I inserts an empty turn. Of the cheapest
edits, those whose letters come first in ASCII order are taken.

What may follow depends on one of four states only: nothing yet, or the role of
the last turn. Hirschberg's method finds the edits in linear space: the costs
of all states from the start of a stretch and from its end meet at its middle,
the best crossing is chosen, and both halves are solved alone. Each state also
has the rank of its letters, which decides between crossings of equal cost.

A conversation of any length is cut into runs of ``RUN`` turns. Tasks reduce
each run to the costs between its first and last state; once the states at the
cuts are known from these, the runs are solved independently. Only the costs
and the letters of a conversation come together in one place, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlens.llm.tables import stored

#: Turns of a conversation that are solved together.
RUN = 4096
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FAR = 1 << 60
#: The state after a turn that is inserted or gets a new role; its role is user or assistant.
_MADE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: One character for each turn: its role in small letters if sound, in capitals if truncated, a digit if it must go.
CODES = "suaxSUAX1234"


def _steps(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and letters of the best edit of one turn between each pair of states."""
    found: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int | None, cost: int, letters: str) -> None:
        if after is not None:
            found[before, after] = min(found.get((before, after), (_FAR, "")), (cost, letters))

    for before in range(4):
        for state, cost, letters in ((before, 0, ""), (_MADE[before], INSERT, "I")):
            offer(before, state, cost + DELETE, letters + "D")
            if not code.isdigit():
                extra = cost + TRUNCATED * code.isupper()
                offer(before, _KEPT.get((code.lower(), state)), extra, letters + "K")
                offer(before, _MADE[state], extra + REROLE, letters + "R")
    return found


_EDITS = {code: _steps(code) for code in CODES}
_MOVES = {code: [(p, q, cost, letters) for (p, q), (cost, letters) in sorted(steps.items())] for code, steps in _EDITS.items()}
#: Cost and letters that complete a conversation after its last turn.
_END = {NOTHING: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


def _forward(codes: str, start: int) -> tuple[list[int], list[int]]:
    """Cost to reach each state, and the ranks of the letters that do so most cheaply."""
    costs, ranks = [_FAR] * 4, [4] * 4
    costs[start], ranks[start] = 0, 0
    for code in codes:
        best: list[tuple] = [(_FAR, 4, "")] * 4
        for p, q, cost, letters in _MOVES[code]:
            if costs[p] < _FAR:
                best[q] = min(best[q], (costs[p] + cost, ranks[p], letters))
        # Letters of different states differ before either ends, so ranks carry over.
        order = sorted(range(4), key=lambda q: best[q][1:])
        costs = [b[0] for b in best]
        ranks = [order.index(q) for q in range(4)]
    return costs, ranks


def _backward(codes: str, end: int) -> list[int]:
    """Cost from each state to ``end``."""
    costs = [_FAR] * 4
    costs[end] = 0
    for code in reversed(codes):
        now = [_FAR] * 4
        for p, q, cost, _ in _MOVES[code]:
            now[p] = min(now[p], costs[q] + cost)
        costs = now
    return costs


def edits(codes: str, start: int, end: int) -> Iterator[tuple[int, str]]:
    """The state before each turn and the letters of its edit, from ``start`` to ``end``."""
    if len(codes) == 1:
        yield start, _EDITS[codes][start, end][1]
    elif codes:
        half = len(codes) // 2
        costs, ranks = _forward(codes[:half], start)
        rest = _backward(codes[half:], end)
        crossing = min(range(4), key=lambda q: (costs[q] + rest[q], ranks[q]))
        yield from edits(codes[:half], start, crossing)
        yield from edits(codes[half:], crossing, end)


def crossings(runs: list[tuple[list[int], list[int]]]) -> tuple[int, list[int]]:
    """Total cost, and the state at each cut between runs, the first and last included.

    A run has the cost and the rank of its letters from state p to state q at
    position 4 * p + q.
    """
    rest = [[_END[q][0] for q in range(4)]]
    for costs, _ in reversed(runs):
        rest.append([min(costs[4 * p + q] + rest[-1][q] for q in range(4)) for p in range(4)])
    rest.reverse()
    states = [NOTHING]
    for (costs, ranks), after in zip(runs, rest[1:]):
        p = states[-1]
        states.append(min(range(4), key=lambda q: (costs[4 * p + q] + after[q], ranks[4 * p + q])))
    return rest[0][NOTHING], states


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: dict[str, tuple[list[int], list[int]]] = {}
    for batch in batches:
        found = []
        for codes in batch["codes"]:
            if codes not in seen:
                vectors = [_forward(codes, p) for p in range(4)]
                own = [c for v in vectors for c in v[0]], [r for v in vectors for r in v[1]]
                if len(codes) > 16:
                    found.append(own)
                    continue
                seen[codes] = own
            found.append(seen[codes])
        yield batch[["conv_id", "run"]].assign(costs=[f[0] for f in found], ranks=[f[1] for f in found])


def _crossed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for runs in batch["runs"]:
            cost, states = crossings([(list(r["costs"]), list(r["ranks"])) for r in runs])
            rows += [(int(r["run"]), p, q, False, 0) for r, p, q in zip(runs, states, states[1:])]
            rows[-1] = (*rows[-1][:3], True, cost)
        yield pd.DataFrame(rows, columns=["run", "start", "end", "last", "cost"])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = {USER: "u", ASSISTANT: "a"}
    for batch in batches:
        audits, made = [], []
        for codes, start, end, last in zip(batch["codes"], batch["start"], batch["end"], batch["last"]):
            own, roles = [], []
            for before, letters in edits(codes, int(start), int(end)):
                own.append(letters)
                # The role that an insertion or new role has at each letter.
                state, given = before, ""
                for letter in letters:
                    given += names[_MADE[state]]
                    state = _MADE[state] if letter == "I" else state
                roles.append(given)
            if last:
                tail = _END[int(end)][1]
                own[-1] += tail
                roles[-1] += "ua"[2 - len(tail) :]
            audits.append(own)
            made.append(roles)
        yield batch[["conv_id", "run", "cost"]].assign(letters=audits, roles=made)


@dataclass(frozen=True)
class Repair:
    """report: one row per conversation; turns: the repaired turns in order of ``position``, ``part``."""

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair their structure.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as
    one space, null turns come first, rows of equal turn are ordered by role
    and text, and rows with a null conv_id are one conversation. Other columns
    aren't read; texts may have any length.

    ``report`` has per conversation: gaps (missing turn numbers), the numbers
    of turns that are blank, repeat an earlier turn (duplicate) or don't end
    with a full stop, question or exclamation mark (truncated), each turn
    counted for its first fault only; illegal (neighbours whose roles can't
    follow each other), cost and audit (the letters of all edits).

    ``turns`` has conv_id, position, part, edit, role and text.
    """
    some = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), some("role"), some("text"))
    # Turns of a long conversation spread over tasks; the ids of sorted rows put them in order.
    ordered = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = stored(ordered.withColumn("position", F.monotonically_increasing_id()), "turns")

    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    facts = ordered.select("conv_id", "turn", "position", initial.alias("initial"), last.alias("last"), digest.alias("digest"))
    firsts = facts.groupBy("conv_id", "digest").agg(F.min("position").alias("first")).select("first")
    kind = F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 2).when(F.col("initial") == "a", 3).otherwise(4)
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    shift = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    coded = stored(
        facts.join(firsts, F.col("position") == F.col("first"), "left")
        .select("conv_id", "turn", "position", kind.alias("kind"), fault.alias("fault"))
        .select("conv_id", "turn", "position", "fault", F.substr(F.lit(CODES), F.col("kind") + shift, F.lit(1)).alias("code")),
        "codes",
    )

    in_order = lambda items: F.sort_array(F.collect_list(items))
    run = F.floor(F.col("position") / RUN).alias("part")
    runs = coded.groupBy("conv_id", run).agg(in_order(F.struct("position", "code")).alias("own"))
    runs = stored(
        runs.select("conv_id", F.col("own")[0]["position"].alias("run"), F.array_join("own.code", "").alias("codes"), F.col("own.position").alias("positions")),
        "runs",
    )
    measured = runs.select("conv_id", "run", "codes").mapInPandas(_measured, "conv_id long, run long, costs array<long>, ranks array<int>")
    chains = measured.groupBy("conv_id").agg(in_order(F.struct("run", "costs", "ranks")).alias("runs"))
    cuts = chains.select("runs").mapInPandas(_crossed, "run long, start int, end int, last boolean, cost long")
    solved = stored(
        runs.join(cuts, "run")
        .select("conv_id", "run", "codes", "start", "end", "last", "cost")
        .mapInPandas(_edited, "conv_id long, run long, cost long, letters array<string>, roles array<string>"),
        "edits",
    )
    return Repair(_report(coded, runs, solved), _repaired(ordered, runs, solved))


def _report(coded: DataFrame, runs: DataFrame, solved: DataFrame) -> DataFrame:
    of = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    counts = coded.groupBy("conv_id").agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("turns"), of("blank"), of("duplicate"), of("truncated")
    )
    gaps = F.coalesce(F.try_subtract(F.try_add(F.try_subtract("high", "low"), F.lit(1)), F.col("turns")), F.lit(0))
    whole = lambda name, text: F.array_join(F.sort_array(F.collect_list(F.struct("run", text.alias("text"))))["text"], "").alias(name)
    audits = solved.groupBy("conv_id").agg(F.sum("cost").alias("cost"), whole("audit", F.array_join("letters", "")))
    roles = runs.groupBy("conv_id").agg(whole("codes", F.translate("codes", "SUAX1234", "suaxsuax")))
    pairs = F.greatest(F.length("codes") - 1, F.lit(0))
    legal = F.regexp_count("codes", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    joined = counts.join(audits, same(counts, audits)).join(roles, same(counts, roles))
    return joined.select(
        counts["conv_id"],
        gaps.alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (pairs - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )


def _repaired(ordered: DataFrame, runs: DataFrame, solved: DataFrame) -> DataFrame:
    each = solved.join(runs.select("run", "positions"), "run").select(F.explode(F.arrays_zip("positions", "letters", "roles")).alias("e"))
    each = each.select(F.col("e.positions").alias("position"), F.col("e.letters").alias("letters"), F.col("e.roles").alias("roles"))
    letter: Column = F.substr("letters", F.col("part") + 1, F.lit(1))
    made = F.when(F.substr("roles", F.col("part") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return (
        ordered.join(each.where("letters <> 'D'"), "position")
        .select("conv_id", "position", "letters", "roles", "role", "text", F.explode(F.sequence(F.lit(0), F.length("letters") - 1)).alias("part"))
        .withColumn("edit", letter)
        .where("edit <> 'D'")
        .select(
            "conv_id",
            "position",
            "part",
            "edit",
            F.when(F.col("edit") == "K", F.col("role")).otherwise(made).alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        )
    )
