"""Repair of conversations whose turns are missing, broken or out of order.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn.
The cheapest repair is found by Wagner-Fischer alignment of the turns with the alternating string of
roles, of each length that comes into question. Ukkonen's bands leave out the cells, and so the
lengths, that can't beat the cost of a simple repair already at hand. Alignments of equal cost are
traced back and their audits, the letters of their edits, compared.

Conversations are aligned in blocks of bounded length: a block yields its best audits for each pair of
roles that may stand before and at its end, and the blocks of a conversation are then put together.
That gives what one alignment would, and one endless conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import group_key, ranked, settle

#: Costs of changing a role, deleting a turn, inserting an empty one, and leaving a truncated one.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_TURNS = 512
#: What the repaired conversation ends with so far: nothing, the system's, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDINGS = {USER: "u", ASSISTANT: "a"}
FAR = 1 << 40

Option = tuple[int, int, int, str]


def _simple_cost(turns: str) -> int:
    """The cost of keeping each turn that fits behind the last kept one and deleting the others.

    It includes an inserted turn at either end, so some repair of this cost exists whatever must
    stand before and after the turns.
    """
    cost, due = 2 * INSERT, "u"
    for role, fault in zip(turns[::2], turns[1::2]):
        if role == due and fault in "-t":
            cost, due = cost + TRUNCATED * (fault == "t"), "a" if due == "u" else "u"
        else:
            cost += DELETE
    return cost


class _Alignment:
    """Costs of aligning the turns from each one on with the last letters of roles that alternate and end with `last`."""

    def __init__(self, turns: str, last: str) -> None:
        self.roles, self.faults = turns[::2], turns[1::2]
        self.letters = last + ("u" if last == "a" else "a")
        n, spare = len(self.roles), _simple_cost(turns)
        lengths = np.arange(n + spare // INSERT + 2)
        fits = {x: np.where((lengths % 2 == 1) == (last == x), 0, REROLE) for x in "ua"}
        self.cost = np.full((n + 1, len(lengths)), FAR)
        self.system = np.full((n + 1, len(lengths)), FAR)
        self.cost[n] = INSERT * lengths
        for i in reversed(range(n)):
            rest = n - i
            low, high = max(0, rest - spare // DELETE), rest + spare // INSERT + 1
            best = self.cost[i + 1, low:high] + DELETE
            self.system[i] = self.system[i + 1] + DELETE
            if self.faults[i] in "-t":
                kept = TRUNCATED * (self.faults[i] == "t")
                change = fits.get(self.roles[i], np.full(len(lengths), REROLE))[max(low, 1):high] + kept
                shifted = best[1:] if low == 0 else best
                np.minimum(shifted, self.cost[i + 1, max(low, 1) - 1:high - 1] + change, out=shifted)
                if self.roles[i] == "s":
                    self.system[i] = np.minimum(self.system[i], self.cost[i + 1] + kept)
            ramp = INSERT * lengths[low:high]
            self.cost[i, low:high] = np.minimum.accumulate(best - ramp) + ramp

    def audit(self, length: int, system: bool) -> str:
        """The least audit of the best alignments with `length` letters, behind a system turn if `system`."""
        i, k, edits = 0, length, []
        while i < len(self.roles) or k:
            here = self.system[i, k] if system else self.cost[i, k]
            if i < len(self.roles) and here == (self.system if system else self.cost)[i + 1, k] + DELETE:
                edits.append("D")
                i += 1
            elif system:
                edits.append("K")
                i, system = i + 1, False
            elif k and here == self.cost[i, k - 1] + INSERT:
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if self.roles[i] == self.letters[(k - 1) % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)

    def best(self, before: int) -> tuple[int, str] | None:
        """Cost and audit of the best repair with at least one letter, where `before` stands in front of the turns."""
        due = "a" if before == USER else "u"
        first = 1 if self.letters[0] == due else 2
        options = [(self.cost[0], False)] + ([(self.system[0], True)] if before == NOTHING else [])
        least = min(int(cost[first::2].min()) for cost, _ in options)
        return None if least >= FAR else (least, min(self.audit(first + 2 * int(k), system) for cost, system in options
                                                     for k in np.flatnonzero(cost[first::2] == least)))


def block_options(turns: str, alone: bool) -> list[Option]:
    """The best (before, after, cost, audit) of a block, for each `before` and `after` that are possible.

    `turns` has two characters for each turn: the role's initial, and `-` for a sound turn, `t` for a
    truncated one or another letter for one to delete. A block that is `alone` starts and ends a conversation.
    """
    starts = (NOTHING,) if alone else (NOTHING, SYSTEM, USER, ASSISTANT)
    deleted = (DELETE * (len(turns) // 2), "D" * (len(turns) // 2))
    found: dict[tuple[int, int], tuple[int, str]] = {(b, b): deleted for b in starts}
    for after in (ASSISTANT,) if alone else (USER, ASSISTANT):
        table = _Alignment(turns, ENDINGS[after])
        for before in starts:
            option = table.best(before)
            if option:
                found[before, after] = min(option, found.get((before, after), option))
        if not alone and table.system[0, 0] < FAR:
            found[NOTHING, SYSTEM] = (int(table.system[0, 0]), table.audit(0, True))
    return [(*ends, *option) for ends, option in found.items()]


def join_blocks(blocks: list[list[Option]]) -> tuple[int, str]:
    """The cost and audit of a conversation from the options of its blocks."""
    best = {NOTHING: (0, "")}
    for options in blocks:
        reached: dict[int, tuple[int, str]] = {}
        for before, after, cost, audit in options:
            if before in best:
                total = (best[before][0] + cost, best[before][1] + audit)
                reached[after] = min(total, reached.get(after, total))
        best = reached
    return min(best[end] for end in (NOTHING, ASSISTANT) if end in best)


def outline(audit: str, turns: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: for each turn the one it comes from (None: inserted) and its new role (None: its own)."""
    lines, at, due = [], 0, "user"
    for edit in audit:
        if edit != "D":
            system = edit == "K" and turns[2 * at] == "s"
            lines.append((None if edit == "I" else at, None if edit == "K" else due))
            due = due if system else "assistant" if due == "user" else "user"
        at += edit != "I"
    return lines


def _faults(turns: DataFrame) -> DataFrame:
    """key, turn, role, text, rank, size, initial and fault of each turn; `rank` gives their order and `size` their number."""
    blank = F.lit(" ")
    rows = turns.select(group_key(F.col("conv_id")).alias("key"), "turn", F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))
    rows = settle(ranked(rows, "key", ["turn", "role"], ["text"]).withColumn("same", F.sha2(F.concat_ws(":", "role", "text"), 256)), "turns")
    first = rows.groupBy("key", "same").agg(F.min("rank").alias("first"))
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("rank") > F.col("first"), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    return rows.join(first, ["key", "same"]).select(
        "key", "turn", "role", "text", "rank", "size", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))


def _audited(rows: DataFrame, block_turns: int) -> DataFrame:
    """key, cost, audit, illegal and lines (`outline`) of each conversation of `_faults` rows."""
    piece = F.struct("rank", F.concat("initial", "fault").alias("code"))
    blocks = rows.groupBy("key", F.floor(F.col("rank") / block_turns).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list(piece))["code"], "").alias("turns"), F.max("size").alias("size"))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            options = [[dict(zip(("before", "after", "cost", "audit"), o)) for o in block_options(t, size <= block_turns)]
                       for t, size in zip(frame["turns"], frame["size"])]
            yield frame[["key", "block", "turns"]].assign(options=options)

    aligned = blocks.mapInPandas(align, "key string, block long, turns string, "
                                        "options array<struct<before:int,after:int,cost:long,audit:string>>")
    whole = aligned.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("block", "turns", "options"))).alias("blocks"))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, blocks in zip(frame["key"], frame["blocks"]):
                turns = "".join(b["turns"] for b in blocks)
                cost, audit = join_blocks([[(o["before"], o["after"], o["cost"], o["audit"]) for o in b["options"]] for b in blocks])
                roles = turns[::2]
                rows.append((key, cost, audit, sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))),
                             [{"rank": at, "role": role} for at, role in outline(audit, turns)]))
            yield pd.DataFrame(rows, columns=["key", "cost", "audit", "illegal", "lines"])

    return whole.mapInPandas(join, "key string, cost long, audit string, illegal long, lines array<struct<rank:long,role:string>>")


@dataclass(frozen=True)
class Repair:
    """audits: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of each conversation.
    turns: conv_id, position, role and text of the repaired conversations.
    """
    audits: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """Audit the conversations in `turns` (conv_id, turn, role, text) and repair them at the least cost.

    Turns are taken by their number, nulls first, and then by role and text; a null role or text counts as
    one space, and the turns without a conv_id as one conversation. `gaps` counts the turn numbers missing
    between the first and the last. `blank`, `duplicate` and `truncated` count turns by their first fault:
    nothing but white space; role and text seen earlier; no full stop, exclamation or question mark at the
    end. `illegal` counts neighbours whose roles may not follow each other. The audit has a letter for each
    edit: K keeps a turn, R gives it the role that is due, D deletes it, as it must a blank or duplicate one,
    and I inserts an empty one. Of audits with the least cost the first in the alphabet counts.
    An empty table gives empty results.
    """
    rows = settle(_faults(turns), "faults")
    audited = settle(_audited(rows, block_turns), "audits")

    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("key").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count("b").alias("blank"),
                                     count("d").alias("duplicate"), count("t").alias("truncated"))
    conv_id = F.substr("key", F.lit(2)).try_cast(turns.schema["conv_id"].dataType).alias("conv_id")
    lines = audited.select("key", F.posexplode("lines").alias("position", "line")).select("key", "position", "line.rank", F.col("line.role").alias("due"))
    texts = rows.select("key", "rank", "role", "text")
    repaired = lines.join(texts, ["key", "rank"], "left").select(
        conv_id, "position", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(counts.join(audited, "key").select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired)


def text_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation in `turns` (conv_id, position, role, text).

    A turn counts as `role:text`, and turns are joined by newlines. A task reads its conversations turn by
    turn and holds one at a time.
    """
    keyed = turns.select(group_key(F.col("conv_id")).alias("key"), "position", F.concat_ws(":", "role", "text").alias("line"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, done = None, hashlib.sha256(), []
        for frame in frames:
            for key, line in zip(frame["key"], frame["line"]):
                if key == now:
                    state.update(b"\n")
                else:
                    done.append((now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                state.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["key", "sha256"])
            done = []
        if now is not None:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["key", "sha256"])

    hashed = keyed.repartition("key").sortWithinPartitions("key", "position").select("key", "line").mapInPandas(digest, "key string, sha256 string")
    return hashed.select(F.substr("key", F.lit(2)).try_cast(turns.schema["conv_id"].dataType).alias("conv_id"), "sha256")


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The audits of `repair` plus repaired_sha256, the digest of the repaired conversation (`text_digests`).

    `expected` (conv_id) names conversations to report even if they have no turns left: their counts are
    zero, their audit is empty, and so is the text that the digest is of.
    """
    fixed = repair(turns)
    report = fixed.audits.withColumnRenamed("conv_id", "_id")
    digests = text_digests(fixed.turns).select(F.col("conv_id").alias("_with"), F.col("sha256").alias("repaired_sha256"))
    report = report.join(digests, F.col("_id").eqNullSafe(F.col("_with")), "left").drop("_with")
    ids = turns.select("conv_id") if expected is None else expected.select("conv_id").union(turns.select("conv_id"))
    whole = ids.distinct().join(report, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *counts, "audit", "repaired_sha256")
