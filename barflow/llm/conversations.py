"""Repairing the turn order of damaged conversations at the least cost.

A repaired conversation may open with a system turn and then alternates
between user and assistant, ending with the latter. Turns are kept, given to
the other speaker, deleted, or empty ones are inserted. A Viterbi search
over the last speaker finds the cheapest edits while it reads a conversation
once, in order. Its survivors are branches of one tree, whose edits are
final as soon as all survivors share them; only what is still open is held,
with one byte per edit, and never a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5

#: White space that doesn't count as text.
_SPACE = " \t\n\x0b\x0c\r"

# What a conversation, as repaired so far, ends with.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPEAKERS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_FOLLOWED_BY = (_USER, _USER, _ASSISTANT, _USER)
# An edit is one of these plus the speaker it leaves; their order is that of their letters.
_DELETE, _INSERT, _KEEP, _REROLE = 0, 4, 8, 12
#: Edits that are handed on at once.
_SOME_EDITS = 50_000


class _Branch:
    """Edits that follow those of ``before``, up to where survivors part or one ends (``held``)."""

    __slots__ = ("edits", "before", "after", "held")

    def __init__(self, edit: int | None = None, before: _Branch | None = None) -> None:
        self.edits = bytearray() if edit is None else bytearray((edit,))
        self.before, self.after, self.held = before, [], True
        if before:
            before.after.append(self)

    def release(self) -> None:
        """Removes the branch, and those before it, as far as nothing else needs them."""
        self.held = False
        branch = self
        while branch.before and not branch.held and not branch.after:
            branch.before.after.remove(branch)
            branch = branch.before

    def path(self) -> list[_Branch]:
        found = [self]
        while found[-1].before:
            found.append(found[-1].before)
        return found[::-1]


def _precedes(one: _Branch, other: _Branch) -> bool:
    """Whether the open edits up to ``one`` come first in the order of their letters.

    Branches that part begin with different edits, so their first ones decide.
    """
    for a, b in zip(one.path(), other.path()):
        if a is not b:
            return a.edits[0] < b.edits[0]
    return False


class Search:
    """The cheapest edits of one conversation; of equally cheap ones those first in alphabetical order."""

    def __init__(self) -> None:
        self._root = _Branch()
        self._alive = {_NOTHING: (0, self._root)}
        self._insert()

    def _offer(self, found: dict[int, tuple[int, _Branch]], speaker: int, cost: int, before: _Branch, edit: int) -> bool:
        old = found.get(speaker)
        if old and cost > old[0]:
            return False
        new = _Branch(edit + speaker if edit else _DELETE, before)
        if old:
            if cost == old[0] and not _precedes(new, old[1]):
                new.release()
                return False
            found[speaker] = cost, new
            old[1].release()
        found[speaker] = cost, new
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for last in (_NOTHING, _SYSTEM, _ASSISTANT, _USER):
                if last in self._alive:
                    cost, branch = self._alive[last]
                    changed |= self._offer(self._alive, _FOLLOWED_BY[last], cost + INSERT_COST, branch, _INSERT)

    def add(self, role: str, unwanted: bool, truncated: bool) -> bytes:
        """Takes the next turn, known by the first letter of its role, and returns the edits that are now final."""
        speaker, found = _SPEAKERS.get(role), {}
        for last, (cost, branch) in self._alive.items():
            self._offer(found, last, cost + DELETE_COST, branch, _DELETE)
            if not unwanted:
                wanted = _FOLLOWED_BY[last]
                cost += TRUNCATED_COST * truncated
                if speaker == wanted or speaker == _SYSTEM and last == _NOTHING:
                    self._offer(found, speaker, cost, branch, _KEEP)
                if speaker != wanted:
                    self._offer(found, wanted, cost + REROLE_COST, branch, _REROLE)
        old, self._alive = self._alive, found
        for _, branch in old.values():
            branch.release()
        self._insert()
        # With nothing kept yet, only a system turn could be kept that a later start can't; it may as well be
        # deleted. And after a system turn nothing is possible that isn't also after an assistant's.
        later = self._alive[_ASSISTANT][0]
        for last, most in ((_NOTHING, later + DELETE_COST), (_SYSTEM, later)):
            if last in self._alive and self._alive[last][0] > most:
                self._alive.pop(last)[1].release()
        return self._settled()

    def _settled(self) -> bytes:
        """Joins branches that nothing parts any more; what the root then holds is common to all survivors."""
        ends = {id(branch): last for last, (_, branch) in self._alive.items()}
        left = [self._root]
        while left:
            branch = left.pop()
            while not branch.held and len(branch.after) == 1:
                only = branch.after[0]
                branch.edits += only.edits
                branch.after, branch.held = only.after, only.held
                for following in only.after:
                    following.before = branch
                if only.held:
                    last = ends[id(only)]
                    self._alive[last] = self._alive[last][0], branch
            left += branch.after
        final, self._root.edits = bytes(self._root.edits), bytearray()
        return final

    def finish(self) -> bytes:
        """The remaining edits, after the last turn."""
        best = self._alive[_ASSISTANT]
        if _NOTHING in self._alive:
            none = self._alive[_NOTHING]
            if none[0] < best[0] or none[0] == best[0] and _precedes(none[1], best[1]):
                best = none
        return b"".join(branch.edits for branch in best[1].path())


def _edit_rows(parts: list[tuple[int | None, int, int, bytes]]) -> pa.RecordBatch:
    """One row per edit, from the conversation, number of edits and of turns before, and edits of each part."""
    edits = np.frombuffer(b"".join(part[3] for part in parts), np.uint8)
    sizes = [len(part[3]) for part in parts]
    first = np.repeat(np.cumsum([0] + sizes[:-1]), sizes)
    inserted = edits // 4 * 4 == _INSERT
    turns = np.cumsum(np.append(0, ~inserted))
    place = turns[1:] - turns[first] + np.repeat([part[2] for part in parts], sizes)
    speakers = pa.array([None, None, "user", "assistant"])
    new = np.where(inserted | (edits >= _REROLE), edits % 4, 0)
    return pa.RecordBatch.from_arrays(
        [pa.array([part[0] for part in parts], pa.int64()).take(pa.array(np.repeat(np.arange(len(parts)), sizes))),
         pa.array(np.arange(len(edits)) - first + np.repeat([part[1] for part in parts], sizes) + 1),
         pa.array(["D", "I", "K", "R"]).take(pa.array(edits // 4)), speakers.take(pa.array(new)),
         pa.array(place, mask=inserted)], ["conv_id", "step", "edit", "new_role", "place"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations, whose turns come one after the other."""
    parts, held = [], 0
    search, current, steps, turns = None, None, 0, 0

    def close() -> None:
        if search and (rest := search.finish()):
            parts.append((current, steps, turns, rest))

    for batch in batches:
        for conv_id, role, unwanted, truncated in zip(*[column.to_pylist() for column in batch.columns]):
            if search is None or conv_id != current:
                close()
                search, current, steps, turns = Search(), conv_id, 0, 0
            if final := search.add(role, unwanted, truncated):
                parts.append((conv_id, steps, turns, final))
                steps += len(final)
                turns += sum(edit // 4 * 4 != _INSERT for edit in final)
                held += len(final)
            if held >= _SOME_EDITS:
                yield _edit_rows(parts)
                parts, held = [], 0
    close()
    if parts:
        yield _edit_rows(parts)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns of all conversations in order: ``conv_id, place, turn, role, text, fault, illegal, new_turn``.

    ``place`` counts a conversation's turns from 1, by ``turn`` (null first),
    then role and text. ``fault`` is the first that applies: ``blank``;
    ``duplicate``, if role and text stood before; ``truncated``, if the text
    doesn't end with one of ``.!?``; else null. ``illegal`` marks a turn that
    can't follow the one before by its role, and ``new_turn`` one that has
    another number.
    """
    text = F.rtrim("text", F.lit(_SPACE))
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
            .repartition("conv_id"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    both = F.concat(F.lag(F.left("role", F.lit(1))).over(in_order), F.left("role", F.lit(1)))
    return rows.withColumn("again", again).select(
        "conv_id", F.row_number().over(in_order).cast("long").alias("place"), "turn", "role", "text", fault.alias("fault"),
        F.coalesce(~both.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring every conversation into order, one row per edit.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. A
    null role or text counts as one space, and turns without a conversation
    id form a conversation of their own. ``edit`` is ``K`` (kept, free), ``R``
    (given to the other speaker, 1), ``D`` (deleted, 2; needed for blank and
    duplicate turns) or ``I`` (an empty turn inserted, 5). A truncated turn
    that stays costs 5 more. Of equally cheap edits those first in
    alphabetical order are taken. ``step`` numbers a conversation's edits;
    ``role`` and ``text`` are the repaired ones, also of deleted turns. The
    other columns are those of ``with_faults``; they are null for inserted turns.
    """
    marked = with_faults(turns)
    # The search reads no texts; they are joined to its result.
    edits = (marked.sortWithinPartitions("conv_id", "place")
             .select("conv_id", F.left("role", F.lit(1)).alias("role"),
                     F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("unwanted"),
                     F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
             .mapInArrow(_search, "conv_id long, step long, edit string, new_role string, place long"))
    cost = (F.when(F.col("edit") == "D", DELETE_COST).when(F.col("edit") == "I", INSERT_COST)
            .otherwise(F.when(F.col("edit") == "R", REROLE_COST).otherwise(0)
                       + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0)))
    e, m = edits.alias("e"), marked.alias("m")
    return e.join(m, F.expr("e.conv_id <=> m.conv_id AND e.place = m.place"), "left").select(
        "e.conv_id", "step", "edit", cost.cast("long").alias("cost"), "m.turn",
        F.coalesce("new_role", "m.role").alias("role"), F.coalesce("m.text", F.lit("")).alias("text"),
        "fault", "illegal", "new_turn")


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class _Summary:
    """Adds up the edits of one conversation in order."""

    def __init__(self) -> None:
        self._counts = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
        self._turns, self._low, self._high, self._illegal, self._cost = 0, None, None, 0, 0
        self._audit, self._hash, self._empty = bytearray(), hashlib.sha256(), True

    def add(self, edit: str, cost: int, turn: int | None, role: str, text: str, fault: str | None, illegal: bool | None,
            new_turn: bool | None) -> None:
        self._audit += edit.encode()
        self._cost += cost
        self._counts[fault] += 1
        self._illegal += bool(illegal)
        if turn is not None:
            self._turns += new_turn
            self._low = turn if self._low is None else min(turn, self._low)
            self._high = turn if self._high is None else max(turn, self._high)
        if edit != "D":
            self._hash.update(f"{'' if self._empty else '\n'}{role}:{text}".encode())
            self._empty = False

    def row(self) -> tuple:
        gaps = 0 if self._low is None else self._high - self._low + 1 - self._turns
        return (gaps, self._counts["blank"], self._counts["duplicate"], self._counts["truncated"], self._illegal, self._cost,
                self._audit.decode(), self._hash.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string() if part.endswith("string") else pa.int64() for part in SUMMARY.split(", ")]
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    summary, current, done = None, None, []
    table = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    for batch in batches:
        for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns]):
            if summary is None or conv_id != current:
                if summary:
                    done.append((current, *summary.row()))
                summary, current = _Summary(), conv_id
            summary.add(*edit)
        if done:
            yield table()
            done = []
    if summary:
        done.append((current, *summary.row()))
        yield table()


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conversations`` and how its ``turns`` were repaired.

    ``gaps`` counts turn numbers missing between the first and the last one,
    ``audit`` lists the edits, and ``repaired_sha256`` is that of the repaired
    turns as lines of ``role:text``. A conversation without turns has zeros,
    an empty audit and the hash of an empty text.
    """
    edits = repair_conversations(turns)
    found = (edits.select("conv_id", "step", "edit", "cost", "turn", "role", "text", "fault", "illegal", "new_turn")
             .repartition("conv_id").sortWithinPartitions("conv_id", "step").drop("step").mapInArrow(_summarise, SUMMARY))
    wanted = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = (0,) * 6 + ("", hashlib.sha256().hexdigest())
    w, f = wanted.alias("w"), found.alias("f")
    return w.join(f, F.expr("w.conv_id <=> f.conv_id"), "left").select(
        "w.conv_id", *[F.coalesce(f"f.{name}", F.lit(value)).alias(name) for name, value in zip(found.columns[1:], empty)])
