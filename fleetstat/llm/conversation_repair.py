"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

Every turn is kept, given another role or deleted, and missing turns are inserted empty, until
the roles read ``system? (user assistant)+`` or nothing is left. The result names each edit by a
letter, in order: ``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert. Of all cheapest edits
the alphabetically least string is taken, so equal conversations are repaired alike everywhere.

The search goes from turn to turn and holds the best edits for each role that may come next.
Long conversations are cut into stretches that different tasks solve for every role they could begin
in; joining the stretches is the same search with a stretch in place of a turn. Only digests of
texts travel to the search.

Turns are ordered by ``turn`` with nulls first, then by role and by digest of the text. A null role or
text counts as one space, so such a text is blank. All other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.llm.audit_trails import Trails

#: Turns that one stretch holds at most.
STRETCH = 4096


class Costs(NamedTuple):
    """What each edit costs; ``cut_off`` comes on top for every truncated turn that stays."""

    rename: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


# What came last: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that has to come next, as its role and what then came last.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Turns to insert after the last one.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LEGAL_PAIRS = {"su", "ua", "au"}

Options = dict[int, list[tuple[str, int, int]]]  # what came last -> (letters, cost, what comes last then)
Best = dict[int, tuple[int, int]]  # what came last -> (cost, trail)


def follows(last: int, initial: str) -> int | None:
    """What came last after a kept turn; None where its role can't stand."""
    if last == START and initial == "s":
        return SYSTEM
    role, after = NEXT[last]
    return after if role[0] == initial else None


def edits(initial: str, fault: str, costs: Costs) -> Options:
    """Every useful edit of a turn."""
    found = {}
    for last in range(4):
        found[last] = [("D", costs.delete, last)]
        if fault in ("blank", "duplicate"):
            continue
        extra = costs.cut_off if fault == "truncated" else 0
        # Two inserts before a turn lead back to where they began, so one is enough.
        for letters, cost, at in (("", extra, last), ("I", extra + costs.insert, NEXT[last][1])):
            if (after := follows(at, initial)) is not None:
                found[last].append((letters + "K", cost, after))
            found[last].append((letters + "R", cost + costs.rename, NEXT[at][1]))
    return found


def step(trails: Trails, best: Best, options: Options, extra: int = 0, extra_cost: int = 0) -> Best:
    """The best edits after one more turn, with ``extra`` deletions at ``extra_cost`` behind it."""
    found: dict[int, tuple[int, int, str]] = {}
    for last, (cost, trail) in best.items():
        for letters, more, after in options[last]:
            known = found.get(after)
            total = cost + more
            if known is None or total < known[0] or (total == known[0] and trails.before(trail, letters, known[1], known[2])):
                found[after] = (total, trail, letters)
    rest = "D" * extra
    return {after: (cost + extra_cost, trails.add(trail, letters + rest)) for after, (cost, trail, letters) in found.items()}


class Stretch:
    """Turns of one conversation in a row, solved for each of ``starts`` that may have come last."""

    def __init__(self, key: tuple, initial: str, starts: range, costs: Costs, known: dict[tuple[str, str], Options]):
        self.costs, self.known = costs, known
        self.key, self.first, self.last = key, initial, None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
        self.illegal = self.length = 0
        self.trails = {s: Trails() for s in starts}
        self.best: dict[int, Best] = {s: {s: (0, 0)} for s in starts}

    def add(self, turn: int | None, initial: str, fault: str, copies: int) -> None:
        if self.last is not None and self.last + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.illegal += copies - 1  # a role after itself
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        if (initial, fault) not in self.known:
            self.known[initial, fault] = edits(initial, fault, self.costs)
        for start, best in self.best.items():
            self.best[start] = step(self.trails[start], best, self.known[initial, fault], copies - 1, self.costs.delete * (copies - 1))
        self.last = initial
        self.length += 1

    def row(self) -> tuple:
        ways = [
            {"start": start, "end": end, "cost": cost, "audit": self.trails[start].text(trail)}
            for start, best in self.best.items() for end, (cost, trail) in best.items()
        ]
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return (*self.key, self.first, self.last, self.turns, self.first_turn, self.last_turn, *faults, self.illegal, ways)


KEY = ["conv_id", "turn", "role", "digest"]
WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
STRETCH_SCHEMA = (
    "conv_id long, turn long, role string, digest binary, first string, last string, turns long, first_turn long, "
    "last_turn long, blank long, duplicate long, truncated long, illegal long, "
    "ways array<struct<start:int,end:int,cost:long,audit:string>>"
)
STRETCH_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string(), *[pa.int64()] * 7, WAYS]
REPAIR_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIR_TYPES = [*[pa.int64()] * 7, pa.string()]


def batches_of(rows: Iterator[tuple], schema: str, types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows."""
    names = [column.split()[0] for column in schema.split(", ")]
    held: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, t) for column, t in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield packed()
            held = []
    if held:
        yield packed()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def stretches(batches: Iterator[pa.RecordBatch], longest: int, costs: Costs) -> Iterator[tuple]:
    """Solves sorted turns in stretches of at most ``longest``."""
    now, known_start, known = None, False, {}
    for conv, turn, role, digest, fault, copies in rows_of(batches):
        if now is None or now.key[0] != conv or now.length >= longest:
            if now is not None:
                # A conversation's first turn is known to be its first only behind another conversation.
                known_start = now.key[0] != conv
                yield now.row()
            now = Stretch((conv, turn, role, digest), role[:1], range(1) if known_start else range(4), costs, known)
        now.add(turn, role[:1], fault, copies)
    if now is not None:
        yield now.row()


def joined(batches: Iterator[pa.RecordBatch], insert_cost: int) -> Iterator[tuple]:
    """One repair for each conversation, from its stretches in order."""

    def finished() -> tuple:
        low = None
        for last, (cost, trail) in best.items():
            cost += insert_cost * len(ENDING[last])
            if low is None or cost < low[0] or (cost == low[0] and trails.before(trail, "", low[1], "")):
                low = cost, trail, last
        gaps = 0 if first_turn is None else last_turn - first_turn + 1 - turns
        return conv, gaps, *totals, low[0], trails.text(low[1]) + ENDING[low[2]]

    conv = None
    for row in rows_of(batches):
        first, last, more_turns, begins, ends, *counts, ways = row[4:]
        if conv is None or row[0] != conv:
            if conv is not None:
                yield finished()
            conv, before, trails, best = row[0], None, Trails(), {START: (0, 0)}
            turns, first_turn, last_turn, totals = 0, None, None, [0, 0, 0, 0]
        totals = [a + b for a, b in zip(totals, counts)]
        totals[3] += before is not None and before + first not in LEGAL_PAIRS
        before = last
        if begins is not None:
            turns += more_turns - (begins == last_turn)
            first_turn, last_turn = begins if first_turn is None else first_turn, ends
        options: Options = {s: [] for s in range(4)}
        for way in ways:
            options[way["start"]].append((way["audit"], way["cost"], way["end"]))
        best = step(trails, best, options)
    if conv is not None:
        yield finished()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def repairs(turns: DataFrame, costs: Costs = Costs(), longest: int = STRETCH) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has conv_id (long, not null), turn, role and text. A turn's first fault counts: ``blank`` (nothing
    but ASCII white space), ``duplicate`` (role and text of an earlier turn), ``truncated`` (doesn't end with a
    full stop, question or exclamation mark). Blank and duplicate turns must go; a truncated
    one costs extra to keep. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other. An empty table gives no rows.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    graded = ordered_turns(turns).select(*KEY, F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
    # Exact repeats of a turn become one row, so no task holds a crowd of them.
    counted = graded.groupBy(*KEY, "fault").agg(F.count("*").alias("copies"))
    repeated = (
        counted.groupBy("conv_id", "role", "digest")
        .agg(F.count("*").alias("times"), F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("unnumbered"))
        .where("times > 1")
        .withColumn("first", F.when(~F.col("unnumbered"), F.col("first")))
        .drop("times", "unnumbered")
        .withColumn("again", F.lit(True))
    )
    later = F.coalesce("again", F.lit(False)) & ~F.col("turn").eqNullSafe(F.col("first"))
    fault = F.when((F.col("fault") != "blank") & later, "duplicate").otherwise(F.col("fault"))
    judged = counted.join(repeated, ["conv_id", "role", "digest"], "left").select(*KEY, fault.alias("fault"), "copies")
    parts = (
        judged.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
        .mapInArrow(lambda b: batches_of(stretches(b, longest, costs), STRETCH_SCHEMA, STRETCH_TYPES, 256), STRETCH_SCHEMA)
    )
    return (
        parts.repartition("conv_id").sortWithinPartitions(*KEY)
        .mapInArrow(lambda b: batches_of(joined(b, costs.insert), REPAIR_SCHEMA, REPAIR_TYPES, 256), REPAIR_SCHEMA)
    )


def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The repaired turns, from each conversation's edits followed by its turns in order."""
    conv, edits_left, last, place = None, iter(""), START, 0

    def inserted() -> Iterator[tuple]:
        """Turns inserted before the next edit, which is left in ``letter``."""
        nonlocal last, place, letter
        while (letter := next(edits_left, "")) == "I":
            role, last = NEXT[last]
            place += 1
            yield conv, place, None, role, "", "I"

    letter = ""
    for conv_id, audit, turn, role, text in rows_of(batches):
        if audit is not None:
            yield from inserted()
            conv, edits_left, last, place = conv_id, iter(audit), START, 0
            continue
        yield from inserted()
        if letter == "D":
            continue
        if letter == "R":
            role, last = NEXT[last]
        else:
            last = follows(last, role[:1])
        place += 1
        yield conv, place, turn, role, text, letter
    yield from inserted()


def with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's edits and then its turns, in order within one partition."""
    columns = ["conv_id", "audit", "turn", "role", "text", "digest"]
    edits_first = found.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in zip(columns[2:], ("long", "string", "string", "binary"))])
    rows = ordered_turns(turns).withColumn("audit", F.lit(None).cast("string")).select(*columns)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    return rows.unionByName(edits_first).repartition("conv_id").sortWithinPartitions(*order).drop("digest")


TURN_SCHEMA = "conv_id long, place long, turn long, role string, text string, edit string"
TURN_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered by ``place`` from 1, with the edit that each had.

    ``found`` is what ``repairs`` gave for ``turns``. An inserted turn has no number of its own and an
    empty text. Turns stream through their task; none holds a conversation's texts.
    """
    return with_edits(turns, found).mapInArrow(lambda b: batches_of(mended(b), TURN_SCHEMA, TURN_TYPES), TURN_SCHEMA)


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, written as ``role:text`` lines.

    A conversation that lost all its turns has no row. SHA-256 reads its input in order, so one task
    reads a conversation from end to end, holding only the hash and the edits.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv = digest = None
        for conv_id, place, _, role, text, _ in mended(batches):
            if place == 1:
                if digest:
                    yield conv, digest.hexdigest()
                conv, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if digest:
            yield conv, digest.hexdigest()

    schema = "conv_id long, repaired_sha256 string"
    return with_edits(turns, found).mapInArrow(lambda b: batches_of(digests(b), schema, [pa.int64(), pa.string()]), schema)
