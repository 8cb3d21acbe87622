"""Cheapest repair of damaged conversations, by Hirschberg's divide and conquer.

A conversation is well formed when it is empty, or an optional system turn and
then pairs of a user and an assistant turn. Turns are kept, given another role,
deleted or inserted until it is. Four states say what came last: nothing, a system,
a user or an assistant turn. To find the cheapest edits, a vector of four costs runs
forward from the start of a conversation and one backward from its end. They meet in
the middle, the best state to cross it in is fixed, and both halves are solved in the
same way. No table of all turns and states is ever held.

Long conversations are cut into pieces. A piece's costs between every two states
make it a single step for the search over the whole conversation; then each piece
is solved on its own between the states found for its ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.llm.tables import BLANKS
from cellsmith.llm.turns import EMPTY_SHA256, in_order, ordered_sha256, turn_digest
from cellsmith.session import stable

#: Edits as they stand in an audit, and what they cost.
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: States after nothing, a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after the next inserted or renamed turn, and its role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Initials of roles by state; any other role can't be kept.
INITIALS = "-sua"
#: Turns of a piece.
PIECE = 4096
#: A turn's letter says its role (4 kinds) and its fault: none, one that asks for deletion, truncated.
LETTERS = "abcdefghijkl"
SOUND, REFUSED, TRUNCATED = range(3)
NO_PATH = 1 << 40

#: One step of the search: for each state before it, (state after it, cost, order among equal costs).
Step = tuple[tuple[tuple[int, int, str | int], ...], ...]


def _turn_step(letter: str) -> Step:
    """The cheapest edits that take each state over one turn: insertions, then the turn's own edit."""
    kind, fault = divmod(LETTERS.index(letter), 3)
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    steps = []
    for before in STATES:
        best: dict[int, tuple[int, str]] = {}
        state = before
        for inserted in range(4):
            options = [(state, COSTS[DELETE], DELETE)]
            if fault != REFUSED:
                options.append((NEXT[state], COSTS[RENAME] + extra, RENAME))
                if kind and (state == START if kind == SYSTEM else NEXT[state] == kind):
                    options.append((kind, COSTS[KEEP] + extra, KEEP))
            for after, cost, edit in options:
                found = (cost + inserted * COSTS[INSERT], INSERT * inserted + edit)
                best[after] = min(best.get(after, found), found)
            state = NEXT[state]
        steps.append(tuple((after, *found) for after, found in sorted(best.items())))
    return tuple(steps)


TURN_STEPS = {letter: _turn_step(letter) for letter in LETTERS}
#: The end of a conversation: what must still be inserted.
END: Step = (((START, 0, ""),), ((START, 2 * COSTS[INSERT], INSERT * 2),), ((START, COSTS[INSERT], INSERT),), ((START, 0, ""),))


def _forward(steps: list[Step], start: int) -> list[tuple[int, int]]:
    """The cost of reaching each state from ``start``, and how its audit sorts among those of the other states.

    Two audits over the same turns never begin one another, so the first edit in which
    they differ orders them, whatever follows.
    """
    reached = [(0, 0) if state == start else (NO_PATH, 0) for state in STATES]
    for step in steps:
        best: list[tuple] = [(NO_PATH, 0, 0)] * 4
        for before, (cost, rank) in enumerate(reached):
            if cost < NO_PATH:
                for after, more, order in step[before]:
                    found = (cost + more, rank, order)
                    if best[after][0] >= NO_PATH or found < best[after]:
                        best[after] = found
        ranks = sorted({found[1:] for found in best if found[0] < NO_PATH})
        reached = [(found[0], ranks.index(found[1:]) if found[0] < NO_PATH else 0) for found in best]
    return reached


def _backward(steps: list[Step], end: int) -> list[int]:
    """The cost from each state to ``end``."""
    left = [0 if state == end else NO_PATH for state in STATES]
    for step in reversed(steps):
        left = [min((more + left[after] for after, more, _ in step[before]), default=NO_PATH) for before in STATES]
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The states between the steps on the cheapest way, of equally cheap ones on that with the least audit."""
    if len(steps) < 2:
        return []
    middle = len(steps) // 2
    ahead = _forward(steps[:middle], start)
    behind = _backward(steps[middle:], end)
    state = min(STATES, key=lambda each: (ahead[each][0] + behind[each], ahead[each][1]))
    return [*crossings(steps[:middle], start, state), state, *crossings(steps[middle:], state, end)]


def piece_step(letters: str) -> Step:
    """A whole piece as one step."""
    steps = [TURN_STEPS[letter] for letter in letters]
    return tuple(tuple((after, *found) for after, found in enumerate(_forward(steps, before)) if found[0] < NO_PATH)
                 for before in STATES)


def piece_audit(letters: str, start: int, end: int) -> str:
    """The edits of a piece between two states."""
    steps = [TURN_STEPS[letter] for letter in letters]
    states = [start, *crossings(steps, start, end), end]
    return "".join(next(edits for after, _, edits in step[before] if after == then)
                   for step, before, then in zip(steps, states, states[1:], strict=False))


def _piece_steps(letters: pd.Series) -> pd.Series:
    return letters.map({each: json.dumps(piece_step(each)) for each in letters.unique()})


def _piece_edits(letters: pd.Series, start: pd.Series, end: pd.Series, tail: pd.Series) -> pd.Series:
    pieces = list(zip(letters, start, end, strict=True))
    # Most conversations are short, and many have the same roles and faults.
    audits = {piece: piece_audit(*piece) for piece in set(pieces)}
    return pd.Series([audits[piece] for piece in pieces], dtype=object) + tail


def _illegal(letters: pd.Series) -> pd.Series:
    return letters.map(_initials).map(_illegal_pairs)


def _illegal_pairs(kinds: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(kinds, kinds[1:], strict=False)))


def _initials(letters: str) -> str:
    return "".join(INITIALS[LETTERS.index(letter) // 3] for letter in letters)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From one row per conversation, the states at both ends of each piece, and what is inserted after the last one."""
    for batch in batches:
        rows = []
        for conv_id, pieces, steps, ends in zip(batch["conv_id"], batch["pieces"], batch["steps"], batch["ends"], strict=True):
            steps = [*map(json.loads, steps), END]
            states = [START, *crossings(steps, START, START), START]
            costs = [next(cost for after, cost, _ in step[before] if after == then)
                     for step, before, then in zip(steps, states, states[1:], strict=False)]
            joints = [_illegal_pairs(_initials(one[-1] + two[0])) for one, two in zip(ends, ends[1:], strict=False)]
            for at, piece in enumerate(pieces):
                last = at == len(pieces) - 1
                rows.append((conv_id, piece, states[at], states[at + 1], END[states[at + 1]][0][2] if last else "",
                             costs[at] + (costs[-1] if last else 0), 0 if last else joints[at]))
        yield pd.DataFrame(rows, columns=["conv_id", "piece", "start", "end", "tail", "cost", "joint"])


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per turn of the repaired conversations; ``place`` is null where a turn was inserted."""
    for batch in batches:
        rows = []
        for conv_id, places, letters, edits, state in zip(*(
                batch[name] for name in ("conv_id", "places", "letters", "edits", "start")), strict=True):
            at = steps = 0
            for edit in edits:
                # Up to two turns are inserted before a turn, and up to two after the last one.
                place = places[at] if at < len(places) else None
                position = 8 * place + steps if at < len(places) else 8 * places[-1] + 4 + steps
                if edit == KEEP:
                    state = LETTERS.index(letters[at]) // 3
                    rows.append((conv_id, position, place, None, edit))
                elif edit != DELETE:
                    state = NEXT[state]
                    rows.append((conv_id, position, None if edit == INSERT else place, ROLES[state], edit))
                at, steps = (at, steps + 1) if edit == INSERT else (at + 1, 0)
        found = pd.DataFrame(rows, columns=["conv_id", "position", "place", "new_role", "edit"])
        yield found.astype({"place": "Int64"})


def _marked(rows: DataFrame) -> DataFrame:
    """Each turn's first fault and its letter, without the texts."""
    stripped = F.btrim("text", F.lit(BLANKS))
    narrow = rows.select(
        "conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"),
        turn_digest(F.col("role"), F.col("text")).alias("digest"), (stripped == "").alias("blank"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("unended"))
    repeated = (narrow.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("unended"), "truncated")
    marked = narrow.join(repeated, ["conv_id", "digest"], "left").withColumn("fault", F.coalesce(fault, F.lit("")))
    number = F.greatest(F.instr(F.lit(INITIALS), F.col("initial")) - 1, F.lit(0)) * 3 + (
        F.when(F.col("fault") == "", SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(REFUSED))
    return marked.withColumn("letter", F.substring(F.lit(LETTERS), number + 1, F.lit(1)))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and an audit for each conversation.

    turns has conv_id, turn, role and text; further columns are ignored. A conversation's
    rows are taken by turn, null first; rows of the same turn go by role and text. Null
    roles and texts count as empty. Blank turns and turns that say again what the same
    role has said before are deleted; a turn whose text doesn't end in ``.``, ``!`` or ``?`` is
    better deleted than kept where something else can take its place.

    Repaired turns: conv_id, position (ascending, with gaps), role, text, edit (K kept, R with a new
    role, I inserted). Audits: conv_id, blank, duplicate, truncated (turns by first fault), illegal (neighbouring
    roles that may not follow each other), cost and audit (the edits in order). Of equally cheap
    repairs, the one whose audit sorts first is taken. An empty table gives empty results.
    """
    texts = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    rows = in_order(texts, ["role", "text"])
    in_piece = F.sort_array(F.collect_list(F.struct("place", "letter")))
    count = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    pieces = stable(
        _marked(rows).groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(in_piece.alias("turns"), *count.values())
        .select("conv_id", "piece", F.col("turns.place").alias("places"), F.array_join("turns.letter", "").alias("letters"), *count),
        "turn-pieces")
    steps = F.pandas_udf(_piece_steps, "string")("letters")
    ends = F.concat(F.left("letters", F.lit(1)), F.right("letters", F.lit(1)))
    ways = (pieces.select("conv_id", F.struct("piece", steps.alias("steps"), ends.alias("ends")).alias("way"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("way")).alias("ways"))
            .select("conv_id", F.col("ways.piece").alias("pieces"), "ways.steps", "ways.ends")
            .mapInPandas(_solve, "conv_id long, piece long, start int, end int, tail string, cost long, joint long"))
    edits = F.pandas_udf(_piece_edits, "string")("letters", "start", "end", "tail")
    illegal = F.pandas_udf(_illegal, "long")("letters")
    solved = stable(pieces.join(ways, ["conv_id", "piece"]).withColumns({"edits": edits, "illegal": illegal + F.col("joint")}),
                    "turn-edits")
    audits = solved.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in (*count, "illegal", "cost")),
        F.array_join(F.sort_array(F.collect_list(F.struct("piece", "edits")))["edits"], "").alias("audit"))
    changes = solved.select("conv_id", "places", "letters", "edits", "start").mapInPandas(
        _expand, "conv_id long, position long, place long, new_role string, edit string")
    repaired = changes.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return repaired, audits


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, the audit, and a digest of the repaired turns.

    ``expected`` may name (in conv_id) conversations of which no turn is left; they count as empty.
    """
    repaired, audits = repair(turns)
    line = F.concat("role", F.lit(":"), "text")
    lines = repaired.select("conv_id", "position", line.alias("repaired"))
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = gaps if expected is None else expected.select("conv_id").distinct().join(gaps, "conv_id", "left")
    return (found.join(audits, "conv_id", "left").join(ordered_sha256(lines, "conv_id", "position", "repaired", between="\n"), "conv_id", "left")
            .select("conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in (
                "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                F.coalesce("audit", F.lit("")).alias("audit"),
                F.coalesce("repaired_sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")))
