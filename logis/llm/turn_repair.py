"""Repair of conversation structure: weighted interval parsing of the order of roles.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Each turn may be kept, given another role or deleted, and turns may be inserted, each at a cost.
The cheapest repair is a parse with a grammar in Chomsky normal form. Its symbols ``pq`` stand for
turns that lead from place p to place q of that pattern; the rules are ``pq -> pr rq``, and a single
turn is ``pq`` at the cost of its edit. A cell holds, for every symbol, the least (cost, audit) of a
span. Cells are joined bottom-up by span length. Since there is a rule for every place at which a span
can be cut, every cut gives the same minimum, so one cut per span is enough.

This also lets spans of one conversation be parsed side by side: a conversation is split by its
turn numbers, and the cells of the parts are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.columns import SPACES
from logis.llm.ordered import turn_digest

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a turn that breaks off and is not deleted.
TRUNCATED_COST = 1
#: Turn numbers parsed together; longer conversations are split.
SPAN = 256

#: Places of the pattern: its start, after the system turn, after a user turn, after an assistant turn.
PLACES = "^sua"
_STEPS = {("^", "s"), ("^", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
_SYMBOLS = [p + q for p, q in product(PLACES, PLACES)]
_RULES = [(p + q, p + r, r + q) for p, r, q in product(PLACES, PLACES, PLACES)]

Cell = dict[str, tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for whole, a, b in _RULES:
        if a in left and b in right:
            found = left[a][0] + right[b][0], left[a][1] + right[b][1]
            if whole not in cell or found < cell[whole]:
                cell[whole] = found
    return cell


def _insertions() -> Cell:
    """The cheapest ways to get from place to place by inserted turns alone."""
    cell: Cell = {p + p: (0, "") for p in PLACES}
    step: Cell = {p + q: (COST[INSERT], INSERT) for p, q in _STEPS if q != "s"}
    for _ in PLACES:
        longer = join_spans(cell, step)
        cell = {s: min(x[s] for x in (cell, longer) if s in x) for s in cell | longer}
    return cell


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn and of what is inserted before it."""
    cell: Cell = {p + p: (COST[DELETE], DELETE) for p in PLACES}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for p, q in _STEPS:
            edits = [(COST[KEEP] + extra, KEEP)] if q == initial else []
            edits += [(COST[REROLE] + extra, REROLE)] if q != "s" else []
            if edits:
                cell[p + q] = min(edits)
    return join_spans(INSERTIONS, cell)


class Spans:
    """Neighbouring spans, joined as soon as two of them are equally long."""

    def __init__(self):
        self.spans: list[tuple[int, Cell]] = []

    def add(self, cell: Cell) -> None:
        length = 1
        while self.spans and self.spans[-1][0] == length:
            cell = join_spans(self.spans.pop()[1], cell)
            length *= 2
        self.spans.append((length, cell))

    def whole(self) -> Cell:
        cell: Cell = {p + p: (0, "") for p in PLACES}
        for _, span in reversed(self.spans):
            cell = join_spans(span, cell)
        return cell


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with the span they belong to and an order within it; null role or text is one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.floor(F.col("turn") / SPAN).alias("span"), turn_digest(role, text).alias("digest"))


def _faults(turns: DataFrame) -> DataFrame:
    """Narrow rows: conv_id, span, turn, digest, initial of the role, and the fault seen in the text; ``again`` marks
    turns whose role and text occur at a lower turn number."""
    said = F.btrim("text", F.lit(SPACES))
    fault = F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = turns.select("conv_id", "span", "turn", "digest", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    place = F.struct(F.col("turn").isNotNull(), "turn")  # null turns come first
    repeated = (rows.groupBy("conv_id", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("conv_id").alias("conv"), F.col("digest").alias("said"), "first"))
    return rows.join(repeated, (F.col("digest") == F.col("said")) & F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        *rows.columns, F.coalesce(place > F.col("first"), F.lit(False)).alias("again"))


_CELLS = pa.list_(pa.struct([("symbol", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
_PARSED = pa.schema([
    ("conv_id", pa.int64()), ("span", pa.int64()), ("rows", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
    ("numbers", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("initials", pa.string()), ("cells", _CELLS)])
_REPAIRS = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("spans", pa.list_(pa.struct([("span", pa.int64()), ("edits", pa.string()), ("place", pa.int64()), ("system", pa.bool_())])))])


def _breaks(initials: str) -> bool:
    return initials not in ("su", "ua", "au")


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, tuple | None]]:
    """(key, row) of sorted rows whose first ``keys`` columns are the key; (key, None) ends a group."""
    current = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:keys] != current:
                if current is not None:
                    yield current, None
                current = row[:keys]
            yield current, row[keys:]
    if current is not None:
        yield current, None


def _tables(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length."""
    ready: list[tuple] = []
    for row in rows:
        ready.append(row)
        if len(ready) == size:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*ready), schema.types)], schema=schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*ready), schema.types)], schema=schema)


def _parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cells of every span of a conversation."""
    known: dict[tuple, Cell] = {}

    def rows() -> Iterator[tuple]:
        fresh = True
        for (conv_id, span), row in _grouped(batches, 2):
            if fresh:
                spans, count, numbers, illegal = Spans(), 0, 0, 0
                faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                first, last, low, before, fresh = "", "", None, (), False
            if row is None:
                cells = [{"symbol": s, "cost": c, "audit": a} for s, (c, a) in spans.whole().items()]
                yield (conv_id, span, count, low, before[0], numbers, *faults.values(), illegal, first + last, cells)
                fresh = True
                continue
            turn, digest, initial, fault, again = row
            initial = initial or " "
            if fault != "blank" and (again or before == (turn, digest)):
                fault = "duplicate"
            if fault:
                faults[fault] += 1
            if count:
                illegal += _breaks(last + initial)
            else:
                first, low = initial, turn
            numbers += turn is not None and (not count or before[0] != turn)
            kind = initial, fault
            if kind not in known:
                known[kind] = turn_cell(*kind)
            spans.add(known[kind])
            count, last, before = count + 1, initial, (turn, digest)

    return _tables(rows(), _PARSED)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest repair of every conversation, from its spans in order."""
    def rows() -> Iterator[tuple]:
        parts: list[tuple] = []
        for (conv_id,), row in _grouped(batches, 1):
            if row is not None:
                parts.append(row)
                continue
            spans = Spans()
            for part in parts:
                spans.add({c["symbol"]: (c["cost"], c["audit"]) for c in part[-1]})
            cell = join_spans(spans.whole(), INSERTIONS)
            cost, audit = min(cell[s] for s in ("^^", "^a") if s in cell)
            lows, highs = ([p[i] for p in parts if p[i] is not None] for i in (2, 3))
            gaps = max(highs) - min(lows) + 1 - sum(p[4] for p in parts) if lows else 0
            illegal = sum(p[8] for p in parts) + sum(_breaks(a[9][-1] + b[9][0]) for a, b in zip(parts, parts[1:]))
            yield (conv_id, gaps, *(sum(p[i] for p in parts) for i in (5, 6, 7)), illegal, cost, audit,
                   _edits_of_spans(audit, [(p[0], p[1]) for p in parts]))
            parts = []

    return _tables(rows(), _REPAIRS)


def _edits_of_spans(audit: str, spans: list[tuple[int | None, int]]) -> list[dict]:
    """The part of the audit that deals with every span; ``place`` counts the repaired turns before it.
    A repaired conversation begins with a system turn when the number of its turns is odd."""
    system, at, place, parts = (len(audit) - audit.count(DELETE)) % 2 == 1, 0, 0, []
    for i, (span, rows) in enumerate(spans):
        start = at
        while rows:
            rows -= audit[at] != INSERT
            at += 1
        if i == len(spans) - 1:
            at = len(audit)
        parts.append({"span": span, "edits": audit[start:at], "place": place, "system": system})
        place += at - start - audit.count(DELETE, start, at)
    return parts


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation that has turns.

    ``conversations`` holds conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    ``turn``, null first, and equal ones by a digest of role and text. A null role or text counts as one
    space; rows without conv_id form one conversation. Returns conv_id; gaps, the turn numbers missing
    between the lowest and the highest; blank, duplicate and truncated, the turns by their first fault;
    illegal, neighbouring turns whose roles may not follow each other; cost and audit, the edits of the
    cheapest repair (of several, the first in the alphabet); and spans, the edits of every part.
    """
    parsed = (_faults(_turns(conversations)).repartition("conv_id", "span")
              .sortWithinPartitions("conv_id", "span", "turn", "digest")
              .select("conv_id", "span", "turn", "digest", "initial", "fault", "again")
              .mapInArrow(_parse_spans, _spark_schema(_PARSED)))
    return (parsed.repartition("conv_id").sortWithinPartitions("conv_id", "span")
            .mapInArrow(_join_parts, _spark_schema(_REPAIRS)))


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after their ``conversation_repairs``: conv_id, place (from 0), role,
    text and edit. Inserted turns have an empty text."""
    turns = _turns(conversations)
    edits = repairs.select("conv_id", F.inline("spans")).select(
        "conv_id", F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("string"), "span",
        F.lit(None).cast("binary"), F.lit(False).alias("is_turn"), "edits", "place", "system")
    rows = turns.select("*", F.lit(True).alias("is_turn"), F.lit(None).alias("edits"), F.lit(None).alias("place"),
                        F.lit(None).alias("system")).union(edits)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, system = "", 0, 0, False
        for batch in batches:
            done = []
            for conv_id, role, text, *part in zip(*(column.to_pylist() for column in batch.columns)):
                if part[0] is not None:  # the edits of the next span
                    (edits, place, system), at = part, 0
                else:
                    edit = edits[at]
                    at += 1
                    if edit != DELETE:
                        done.append((conv_id, place, _role(place, system) if edit == REROLE else role, text, edit))
                        place += 1
                while edits[at:at + 1] == INSERT:
                    done.append((conv_id, place, _role(place, system), "", INSERT))
                    at, place = at + 1, place + 1
            yield from _tables(iter(done), _REPAIRED)

    return (rows.repartition("conv_id", "span").sortWithinPartitions("conv_id", "span", "is_turn", "turn", "digest")
            .select("conv_id", "role", "text", "edits", "place", "system")
            .mapInArrow(apply, _spark_schema(_REPAIRED)))


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                       ("edit", pa.string())])


def _role(place: int, system: bool) -> str:
    return "assistant" if (place - system) % 2 else "user"


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
    kind = lambda t: (f"array<struct<{', '.join(f'{f.name}: {kind(f.type)}' for f in t.value_type)}>>"
                      if pa.types.is_list(t) else names[t])
    return ", ".join(f"`{f.name}` {kind(f.type)}" for f in schema)
