"""Repair conversations whose turns are damaged, at the least cost.

A good conversation may start with a system message; then user and assistant take
turns, and the assistant speaks last. The edits are ``K`` (keep), ``R`` (give the
message the role that is due), ``D`` (delete) and ``I`` (insert an empty message). A
conversation's edits in order are its audit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvista.llm.common import key_runs, stored

#: What came last: nothing yet, or a message of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
#: What may be inserted, or a message turned into, after each of these.
DUE = np.array([USER, USER, ASSISTANT, USER])
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Edits in the order of their letters; a code of 0 means that the conversation has ended.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Kinds of rows: four for the role's initial (``INITIALS`` or another), four for truncated ones, two more.
MUST_GO, END = 8, 9
IMPOSSIBLE = 1 << 20
#: Letters whose codes of three bits fit into one number.
RANKED_LETTERS = 16
#: Stands for a missing conversation id while rows are grouped.
NO_ID = -2**63

ROWS = "conv_id long, place long, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and outcome of each edit (last axis), by kind of row and what came last."""
    cost, then = np.full((10, 4, 4), IMPOSSIBLE), np.zeros((10, 4, 4), np.int64)
    for last in range(4):
        then[:, last] = [last, DUE[last], last, DUE[last]]
        cost[:END, last, DELETE] = DELETE_COST
        cost[:END, last, INSERT] = INSERT_COST
        for kind in range(MUST_GO):
            extra = TRUNCATED_COST * (kind // 4)
            cost[kind, last, REROLE] = REROLE_COST + extra
            role = kind % 4 + 1
            if role == DUE[last] or (role, last) == (SYSTEM, START):
                cost[kind, last, KEEP], then[kind, last, KEEP] = extra, role
    cost[END, [SYSTEM, USER], INSERT] = INSERT_COST
    return cost, then


EDIT_COST, THEN = _edit_tables()


def _inserted(costs: np.ndarray) -> np.ndarray:
    """Least costs if messages may be inserted first; more than two in a row never pay."""
    for _ in range(2):
        costs = np.minimum(costs, INSERT_COST + costs[DUE])
    return costs


def _step_costs() -> np.ndarray:
    """Least cost of passing a row of each kind, from what came last before it to what came last after it."""
    steps = np.full((END, 4, 4), IMPOSSIBLE)
    for kind, last, edit in np.ndindex(END, 4, 4):
        if edit != INSERT:
            after = THEN[kind, last, edit]
            steps[kind, last, after] = min(steps[kind, last, after], EDIT_COST[kind, last, edit])
    return np.stack([_inserted(step) for step in steps])


STEP_COST = _step_costs()
END_COST = _inserted(np.array([0, IMPOSSIBLE, IMPOSSIBLE, 0]))


def cheapest_audits(kinds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Least cost of each conversation, and the first in the alphabet of the audits that cost so much.

    ``kinds`` lists the rows of all conversations, one after the other. First, dynamic
    programming finds the least cost from each node (a place, and what came last) to
    the end; all conversations take a step together. Edits on a cheapest path are
    optimal arcs. A node's arcs have different letters, so the least letter decides which one
    it takes. Then the audits are ranked by prefix doubling: the rank of a node's next two,
    four, eight and sixteen letters joins the ranks of both halves, the second
    of which is found at a pointer that doubles along. Ranks keep the order of the
    alphabet and spell the audit, sixteen letters at a jump.
    """
    count = len(lengths)
    ends = np.cumsum(lengths + 1) - 1
    kind = np.full(len(kinds) + count, END)
    kind[np.delete(np.arange(len(kind)), ends)] = kinds
    left = np.tile(END_COST.astype(np.int32), (len(kind), 1))
    longest_first = np.argsort(-lengths, kind="stable")
    open_at = np.searchsorted(-lengths[longest_first], -np.arange(1, lengths.max(initial=0) + 1), "right")
    for back, active in enumerate(open_at.tolist(), 1):
        at = ends[longest_first[:active]] - back
        left[at] = (STEP_COST[kind[at]] + left[at + 1][:, None, :]).min(2)

    here = np.arange(len(kind))[:, None]
    rank, pointer = np.zeros((2, len(kind), 4), np.int64)
    pointer += 4 * here + np.arange(4)
    for edit in (REROLE, KEEP, INSERT, DELETE):
        place = np.minimum(here + (edit != INSERT), len(kind) - 1)
        then = THEN[kind, :, edit]
        optimal = EDIT_COST[kind, :, edit] + left[place, then] == left
        rank[optimal] = edit + 1
        pointer[optimal] = (4 * place + then)[optimal]
    rank, pointer, letters = rank.ravel(), pointer.ravel(), 1
    while letters < RANKED_LETTERS:
        rank = (rank << 3 * letters) | rank[pointer]
        pointer, letters = pointer[pointer], 2 * letters

    node = 4 * (ends - lengths) + START
    cost, spelled, active = left.ravel()[node].astype(np.int64), [b""] * count, np.arange(count)
    shifts, alphabet = 3 * np.arange(RANKED_LETTERS)[::-1], np.frombuffer(b"\0" + EDITS.encode(), np.uint8)
    while len(active := active[rank[node[active]] > 0]):
        text = alphabet[(rank[node[active], None] >> shifts) & 7].tobytes()
        for i, conversation in enumerate(active.tolist()):
            spelled[conversation] += text[i * RANKED_LETTERS:(i + 1) * RANKED_LETTERS]
        node[active] = pointer[node[active]]
    return cost, [audit.rstrip(b"\0").decode() for audit in spelled]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of ``REPORT`` for each conversation, from rows sorted by conversation and turn."""
    for run in key_runs(batches, "conv_id"):
        names = ("conv_id", "initial", "blank", "truncated", "one", "other")
        conv, initial, blank, cut, one, other = (run.column(c).to_numpy() for c in names)
        if not len(conv):
            continue
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        lengths = np.diff(np.append(starts, len(conv)))
        own = np.repeat(np.arange(len(starts)), lengths)
        alike = np.lexsort((other, one, own))  # stable, so that the first in order stays first
        again = np.zeros(len(conv), bool)
        again[alike[1:]] = ((own[alike[1:]] == own[alike[:-1]]) & (one[alike[1:]] == one[alike[:-1]])
                            & (other[alike[1:]] == other[alike[:-1]]))
        again &= ~blank
        cut = cut & ~blank & ~again
        inside = own[1:] == own[:-1]
        due = ((initial[1:] == USER - 1) & (initial[:-1] != USER - 1) & (initial[:-1] < 3)
               | (initial[1:] == ASSISTANT - 1) & (initial[:-1] == USER - 1))
        illegal = np.bincount(own[1:][inside & ~due], minlength=len(starts))

        turn = run.column("turn").combine_chunks()
        known = turn.is_valid().to_numpy(zero_copy_only=False)
        turn, of = turn.fill_null(0).to_numpy(), own
        new = known.copy()
        new[1:] &= ~(known[:-1] & inside & (turn[1:] == turn[:-1]))
        distinct = np.bincount(of[new], minlength=len(starts))
        first = np.minimum(starts + np.bincount(of[~known], minlength=len(starts)), starts + lengths - 1)
        span = turn[starts + lengths - 1] - turn[first] + 1
        gaps = np.where(distinct > 0, span - distinct, 0)

        kinds = np.where(blank | again, MUST_GO, initial + 4 * cut)
        cost, audits = cheapest_audits(kinds, lengths)
        sums = [np.bincount(own, flag, len(starts)).astype(np.int64) for flag in (blank, again, cut)]
        yield pa.record_batch([pa.array(c) for c in (conv[starts], gaps, *sums, illegal, cost, audits)],
                              [field.split()[0] for field in REPORT.split(", ")])


def repaired_messages(audit: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply an audit to the messages (role and text) of a conversation."""
    last = START
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(messages)
        if letter == "K":
            last = INITIALS.index(role[0]) + 1
            yield role, text
        elif letter != "D":
            last = int(DUE[last])
            yield ROLES[last], text


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of ``ROWS``, from rows sorted by conversation, the audit before its messages."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True))
    found, size = [], 0
    for conversation, own in groupby(rows, lambda row: row[0]):
        _, audit, _, _ = next(own)
        for place, (role, text) in enumerate(repaired_messages(audit, ((r, t) for _, _, r, t in own))):
            found.append((conversation, place, role, text))
            size += len(text) + 100
            if size > 1 << 22:
                yield _batch(found)
                found, size = [], 0
        for _ in own:
            pass
    if found:
        yield _batch(found)


def _batch(found: Iterable[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                           ["conv_id", "place", "role", "text"])


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation and apply it.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Messages are taken by turn, those without one first, and ties by content. Null
    roles and texts count as empty, and rows without an id form one conversation.

    A message is blank (no characters but ASCII white space), else a duplicate (its role
    and text came before in the conversation), else truncated (it doesn't end in
    ``.``, ``!`` or ``?``), else in order. Blank and duplicate messages must be
    deleted; a truncated one that stays adds to the cost.

    Returns a report with a row for each conversation (turns missing inside its range as ``gaps``,
    the number of faults of each kind, neighbours that may not follow each other as ``illegal``,
    ``cost`` and ``audit``) and the repaired messages (``conv_id``, ``place`` from 0, ``role``,
    ``text``), those of a conversation in order in one partition. A conversation of which nothing
    stays has no repaired messages.

    An audit is one value, so the rows of a conversation meet in one task, but only
    as a few numbers each; their texts are streamed through in a second step.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"),
                           F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                           F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("other"))
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS))
    codes = rows.select(
        "conv_id", "turn", "one", "other",
        F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    order = ["conv_id", "turn", "one", "other"]
    report = stored(codes.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_reports, REPORT), "audits")
    none = F.lit(None)
    both = report.select("conv_id", F.lit(False).alias("message"), none.cast("long").alias("turn"), none.cast("long").alias("one"),
                         none.cast("long").alias("other"), "audit", none.cast("string").alias("role"), none.cast("string").alias("text")
                         ).union(rows.select("conv_id", F.lit(True), "turn", "one", "other", none.cast("string"), "role", "text"))
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "message", *order[1:]).mapInArrow(_repairs, ROWS)
    named = F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id")
    return report.select(named, *report.columns[1:]), repaired.select(named, "place", "role", "text")
