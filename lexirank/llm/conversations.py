"""Finds faults in conversations and repairs their structure at the least cost.

A repaired conversation may open with a system turn, and then has pairs of a
user's and an assistant's turn. The cheapest edits come from a Viterbi pass
over what the rest of a conversation costs from each state. That pass runs on
chunks of turns at the same time: each starts from a guess of the costs at its
end, and is then run again from every other vector of costs that can occur, but
only until the two runs differ by a constant. Looking those results up from the
last chunk to the first gives the true costs at every chunk's end. A pass from
the first turn to the last then follows them and writes the edits.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stage

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: States are what came last: nothing, a system's, a user's or an assistant's turn. What each role leads to from each state.
ROLES = {"s": 0, "u": 1, "a": 2}
OTHER = 3
AFTER = {0: {0: 1}, 1: {0: 2, 1: 2, 3: 2}, 2: {2: 3}, OTHER: {}}
NAMES = {1: "user", 2: "assistant"}
LEGAL = {(0, 1), (1, 2), (2, 1)}
#: A turn's symbol is its role plus four times its fault.
FAULTS = CUT, BLANK, REPEATED = 1, 2, 3
#: What is left to pay after the last turn, from each state.
FINAL = (0, 2 * INSERT, INSERT, 0)


def _edits(state: int, symbol: int):
    """(letter, cost, next state, new role) of every edit of a turn, in order of the letters."""
    role, fault = symbol % 4, symbol // 4
    yield "D", DELETE, state, None
    if fault < BLANK:
        extra = TRUNCATED * (fault == CUT)
        if state in AFTER[role]:
            yield "K", extra, AFTER[role][state], None
        for new in NAMES:
            if state in AFTER[new]:
                yield "R", REROLE + extra, AFTER[new][state], new


def _inserted(state: int) -> tuple[int, int]:
    """The role that can be inserted in a state, and the next state."""
    return next((role, AFTER[role][state]) for role in NAMES if state in AFTER[role])


@lru_cache(None)
def before(costs: tuple, symbol: int) -> tuple[tuple, int]:
    """The costs before a turn, given those after it: the least one is taken off and returned beside them."""
    found = [min(cost + costs[after] for _, cost, after, _ in _edits(state, symbol)) for state in range(4)]
    for _ in range(3):
        found = [min(cost, INSERT + found[_inserted(state)[1]]) for state, cost in enumerate(found)]
    least = min(found)
    return tuple(cost - least for cost in found), least


@lru_cache(None)
def possible() -> tuple:
    """All vectors of costs that can occur, those at the end of a conversation first."""
    found = [FINAL]
    for costs in found:
        found += {before(costs, symbol)[0] for symbol in range(16)} - set(found)
    return tuple(found)


def heads(symbols: bytes) -> list[int]:
    """For each possible vector of costs at a chunk's end, the number of the one at its start.

    Only the first is followed through the whole chunk for certain: the others
    stop where they differ from it by a constant.
    """
    numbers = {costs: number for number, costs in enumerate(possible())}
    guess = [FINAL]
    for symbol in reversed(symbols):
        guess.append(before(guess[-1], symbol)[0])
    found = []
    for costs in possible():
        for symbol, guessed in zip(reversed(symbols), guess):
            if costs == guessed:
                costs = guess[-1]
                break
            costs = before(costs, symbol)[0]
        found.append(numbers[costs])
    return found


@lru_cache(None)
def edit(costs: tuple, symbol: int, state: int) -> tuple:
    """The cheapest edits of a turn given the costs after it, of equals the first in ASCII order: letters, cost, next state, roles inserted, new role."""
    now, least = before(costs, symbol)
    letters, paid, inserted = "", 0, ()
    while True:
        options = [(letter, cost, after, role) for letter, cost, after, role in _edits(state, symbol) if cost + costs[after] == now[state] + least]
        role, after = _inserted(state)
        if INSERT + now[after] == now[state] and not (options and options[0][0] < "I"):
            letters, paid, inserted, state = letters + "I", paid + INSERT, (*inserted, role), after
            continue
        letter, cost, after, role = options[0]
        return letters + letter, paid + cost, after, inserted, role


def _chunks(turns: int, size: int):
    """Sorted turns of a partition as chunks of one conversation each, with at most ``turns`` turns and about ``size`` characters."""
    names = ["conv", "chunk", "symbols", "said", "first", "last", "turns"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.int64()]

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        ready, held = [], 0
        conv, symbols, said, seen, length = None, bytearray(), [], [], 0

        def close():
            nonlocal symbols, said, seen, length, number, held
            if symbols:
                ready.append((conv, number, bytes(symbols), said, seen[0] if seen else None, seen[-1] if seen else None, len(seen)))
                number, held = number + 1, held + length + 100
            symbols, said, seen, length = bytearray(), [], [], 0

        def batch():
            nonlocal ready, held
            columns = [pa.array(column, kind) for column, kind in zip(zip(*ready), types)]
            ready, held = [], 0
            return pa.RecordBatch.from_arrays(columns, names)

        for rows in batches:
            for own, turn, role, text, copies, late in zip(*(rows.column(x).to_pylist() for x in ("conv", "turn", "role", "text", "copies", "late"))):
                if own != conv or length > size:
                    close()
                    conv = own
                kind, body = ROLES.get(role[:1], OTHER), text.rstrip(WHITE)
                fault = BLANK if not body else REPEATED if late else CUT * (body[-1] not in ".!?")
                again = BLANK if not body else REPEATED
                if turn is not None and (not seen or seen[-1] != turn):
                    seen.append(turn)
                left = copies
                while left:
                    if len(symbols) >= turns:
                        close()
                        seen = [] if turn is None else [turn]
                    if left == copies:
                        symbols.append(kind + 4 * fault)
                        if fault < BLANK:
                            said += [role, text]
                            length += len(role) + len(text)
                        left -= 1
                    more = min(left, turns - len(symbols))
                    symbols += bytes([kind + 4 * again]) * more
                    left -= more
                if held > size:
                    yield batch()
        close()
        if ready:
            yield batch()

    return run


def _respond(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("chunk"), pa.array([heads(x) for x in batch.column("symbols").to_pylist()], pa.list_(pa.int32()))],
                                         ["conv", "chunk", "heads"])


def _stitch(batches):
    """The number of the true costs at the end of each chunk; a conversation's last chunk comes first."""
    conv, known, costs = None, False, 0
    for batch in batches:
        found = []
        for own, answer in zip(batch.column("conv").to_pylist(), batch.column("heads").to_pylist()):
            if not known or own != conv:
                conv, known, costs = own, True, 0
            found.append(costs)
            costs = answer[costs]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("chunk"), pa.array(found, pa.int32())], ["conv", "chunk", "tail"])


class _Repair:
    """One conversation, repaired chunk by chunk."""

    def __init__(self, conv):
        self.conv, self.state, self.cost, self.audit, self.digest, self.any = conv, 0, 0, [], hashlib.sha256(), False
        self.faults, self.illegal, self.role = [0, 0, 0, 0], 0, None
        self.low = self.high = None
        self.turns = 0

    def write(self, role: str, text: str = "") -> None:
        self.digest.update(f"{chr(10) * self.any}{role}:{text}".encode())
        self.any = True

    def add(self, symbols: bytes, said: list[str], first: int | None, last: int | None, turns: int, tail: int) -> None:
        if first is not None:
            self.turns += turns - (first == self.high)
            self.low, self.high = first if self.low is None else self.low, last
        costs = [possible()[tail]]
        for symbol in reversed(symbols):
            costs.append(before(costs[-1], symbol)[0])
        at = 0
        for symbol, after in zip(symbols, costs[-2::-1]):
            role, fault = symbol % 4, symbol // 4
            self.faults[fault] += 1
            self.illegal += self.role is not None and (self.role, role) not in LEGAL
            self.role = role
            letters, paid, self.state, inserted, new = edit(after, symbol, self.state)
            self.cost += paid
            self.audit.append(letters)
            for name in inserted:
                self.write(NAMES[name])
            if letters[-1] != "D":
                self.write(NAMES.get(new, said[at]), said[at + 1])
            at += 2 * (fault < BLANK)
        self.audit = ["".join(self.audit)]

    def row(self) -> tuple:
        while FINAL[self.state]:
            role, self.state = _inserted(self.state)
            self.write(NAMES[role])
            self.audit.append("I")
            self.cost += INSERT
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _repair(batches):
    """Chunks in order, conversation after conversation."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    now = None
    for batch in batches:
        ready = []
        for conv, *chunk in zip(*(batch.column(x).to_pylist() for x in ("conv", "symbols", "said", "first", "last", "turns", "tail"))):
            if now is None or now.conv != conv:
                ready += [now.row()] if now else []
                now = _Repair(conv)
            now.add(*chunk)
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*ready), types)], names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(now.row(), types)], names)


def repair_conversations(turns: DataFrame, chunk_turns: int = 1 << 14, chunk_size: int = 1 << 22) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are read by number, null first, and those of one number by role and
    text. A null role or text counts as one space. A turn's first fault counts:
    blank (only white space), duplicate (role and text came before), truncated
    (the last character but white space is none of ``.!?``). ``gaps`` counts
    missing numbers between the first and the last turn, ``illegal`` neighbours
    other than system-user, user-assistant and assistant-user, each role being
    known by its first letter.

    Edits are Keep (free), Rerole to user or assistant (3), Delete (4, a must
    for blank and duplicate turns) and Insert of an empty user's or assistant's
    turn (3); a truncated turn that stays costs 3 more. ``audit`` has the
    initials of the cheapest edits in order, of equals the first in ASCII
    order, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text``, joined by line feeds. Rows without ``conv_id`` are one
    conversation.

    A conversation of any length is cut into chunks of at most ``chunk_turns``
    turns; only the last step, which hashes the repaired text, reads all chunks
    of a conversation one after another, without holding them.
    """
    written = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
                           *(F.coalesce(F.col(x).cast("string"), F.lit(" ")).alias(x) for x in ("role", "text")))
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    rows = stage(written.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", said), "turns")
    again = stage(rows.groupBy(F.col("conv").alias("of"), F.col("said").alias("what")).agg(F.min(at).alias("began"), F.count("*").alias("times"))
                  .filter("times > 1").drop("times"), "repeated")
    marked = (rows.join(again, F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("what")), "left")
              .select("conv", "turn", "role", "text", "copies", F.coalesce(at > F.col("began"), F.lit(False)).alias("late")))

    start = F.substring(F.concat("role", F.lit("\0"), "text"), 1, 40)
    chunks = stage(marked.repartitionByRange("conv", "turn", start).sortWithinPartitions("conv", "turn", "role", "text")
                   .mapInArrow(_chunks(chunk_turns, chunk_size), "conv long, chunk long, symbols binary, said array<string>, first long, last long, turns long"), "chunks")
    cut = stage(chunks.groupBy(F.col("conv").alias("of")).count().filter("count > 1").select("of"), "cut")
    several = chunks.select("conv", "chunk", "symbols").join(cut, F.col("conv").eqNullSafe(F.col("of")), "left_semi")
    tails = (several.mapInArrow(_respond, "conv long, chunk long, heads array<int>")
             .repartition("conv").sortWithinPartitions("conv", F.col("chunk").desc())
             .mapInArrow(_stitch, "conv long, chunk long, tail int").select(F.col("chunk").alias("at"), "tail"))
    return (chunks.join(tails, F.col("chunk") == F.col("at"), "left").withColumn("tail", F.coalesce("tail", F.lit(0)))
            .repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(_repair, REPORT))
