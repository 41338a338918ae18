"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation has an optional system turn, then user and assistant turns in alternation, or no turn at all.
Each turn may be kept, given the role of user or assistant, or deleted, and empty turns may be inserted. The
cheapest edits win; of equally cheap ones, those whose letters (D, I, K, R for each edit in order) come first in the
alphabet.

Both rules are one number. A way's weight is an integer whose high digits are its cost. Below them stand the
edits' letters at fixed places, the first in the highest, with zeros after the last. The smallest integer over a graph
without cycles (the turns, the role due next, and inserts between turns) is then the answer, and its digits spell out
the edits.

Null roles, texts and turn numbers are allowed: null roles and texts count as empty, null turn numbers come first.
Turns are ordered as ``turns.numbered`` says, so repeated rows stand side by side. Rows without a ``conv_id`` are
dropped and other columns are ignored. Two letters a turn are gathered for each conversation, never its texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.digests import ordered_sha256
from skylane.llm.turns import numbered
from skylane.session import checkpointed

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5       # costs
LETTERS = " DIKR"                                          # a letter's digit is its place
BITS = 3
# For each state (what came last): the state that a role leads to. Renamed and inserted turns take the role due.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SPAN = 4096


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits. Each turn is two characters: role initial and fault.

    The fault is ``x`` for turns that must go, ``t`` for cut off ones and ``.`` for sound ones.
    """
    n = len(turns) // 2
    width = BITS * (n + 2 * n // 5 + 5)     # deleting all turns costs 2 each, so few inserts can pay
    low = (1 << width) - 1

    def step(cost: int, letter: str, rest: int | None) -> int | None:
        if rest is None:
            return None
        return ((rest >> width) + cost << width) + (LETTERS.index(letter) << width - BITS) + ((rest & low) >> BITS)

    def with_inserts(plain: dict) -> dict:
        best = plain
        for _ in range(2):                  # two inserts lead to every state that inserts can reach
            best = {s: min((w for w in (plain[s], step(INSERT, "I", best[DUE[s]])) if w is not None), default=None)
                    for s in plain}
        return best

    best = with_inserts({"": 0, "s": None, "u": None, "a": 0})
    for i in range(n - 1, -1, -1):
        role, fault = turns[2 * i:2 * i + 2]
        extra = CUT_OFF if fault == "t" else 0
        plain = {}
        for state, leads in NEXT.items():
            ways = [step(DELETE, "D", best[state])]
            if fault != "x":
                ways.append(step(RENAME + extra, "R", best[DUE[state]]))
                if role in leads:
                    ways.append(step(KEEP + extra, "K", best[leads[role]]))
            plain[state] = min((w for w in ways if w is not None), default=None)
        best = with_inserts(plain)
    digits = best[""] & low
    letters = "".join(LETTERS[digits >> width - BITS * (i + 1) & (1 << BITS) - 1] for i in range(width // BITS))
    return best[""] >> width, letters.rstrip()


def edited_turns(turns: str, letters: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: each turn's old place (null if inserted) and its new role (null if kept)."""
    out, state, pos = [], "", 0
    for letter in letters:
        pos += letter != "I"
        if letter == "D":
            continue
        due = DUE[state]
        state = turns[2 * pos - 2] if letter == "K" else due
        out.append((None if letter == "I" else pos, None if letter == "K" else ROLES[due]))
    return out


def _plans(codes: pa.Array) -> pa.Array:
    known = {}
    for code in codes.to_pylist():
        if code not in known:
            cost, letters = cheapest_edits(code)
            known[code] = {"cost": cost, "audit": letters, "illegal": sum(
                code[i] + code[i + 2] not in ("su", "ua", "au") for i in range(0, len(code) - 2, 2)),
                "kept": [{"pos": p, "role": r} for p, r in edited_turns(code, letters)]}
    return pa.array([known[c] for c in codes.to_pylist()], pa.struct([
        ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
        ("kept", pa.list_(pa.struct([("pos", pa.int64()), ("role", pa.string())])))]))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest edits, and a digest of the result.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ``conv_id`` that have no turns.
    ``gaps`` counts missing turn numbers. A turn counts as ``blank``, else as ``duplicate`` of an earlier one, else as
    ``truncated`` when its text ends without a full stop, question or exclamation mark. ``illegal`` counts neighbours
    in the wrong order of roles. ``repaired_sha256`` is over the repaired ``role:text`` lines.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = checkpointed(numbered(clean))
    content = F.rtrim("text", F.lit(SPACE))
    marked = rows.select("conv_id", "pos", "role", F.sha2("text", 256).alias("digest"), (content == "").alias("blank"),
                         (~F.right(content, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    first = (marked.groupBy("conv_id", "role", "digest").agg(F.min("pos").alias("pos"))
             .select("conv_id", "pos", F.lit(True).alias("new")))
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(F.col("cut"), "t").otherwise(".")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    spans = (marked.join(first, ["conv_id", "pos"], "left")
             .select("conv_id", "pos", fault.alias("fault"), F.concat(initial, F.translate(fault, "bd", "xx")).alias("code"))
             .groupBy("conv_id", F.floor(F.col("pos") / SPAN).alias("span"))
             .agg(*[F.count_if(F.col("fault") == f).alias(n) for f, n in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
                  F.array_sort(F.collect_list(F.struct("pos", "code"))).alias("codes")))
    whole = (spans.groupBy("conv_id")
             .agg(*[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")],
                  F.array_sort(F.collect_list(F.struct("span", F.array_join("codes.code", "").alias("code")))).alias("codes"))
             .withColumn("plan", F.arrow_udf(
                 _plans, "cost long, audit string, illegal long, kept array<struct<pos:long,role:string>>")(
                 F.array_join("codes.code", ""))))
    whole = checkpointed(whole.drop("codes"))
    kept = whole.select("conv_id", F.posexplode("plan.kept").alias("place", "new")).select(
        "conv_id", "place", "new.pos", F.col("new.role").alias("new_role"))
    lines = kept.join(rows.select("conv_id", "pos", "role", "text"), ["conv_id", "pos"], "left").select(
        "conv_id", "place", F.concat(F.coalesce("new_role", "role"), F.lit(":"), F.coalesce("text", F.lit(""))).alias("line"))
    repaired = ordered_sha256(lines, "conv_id", ["place"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    numbers = (rows.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
               .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.where("conv_id IS NOT NULL").distinct().join(whole.select("*", "plan.*").drop("plan", "kept"), "conv_id", "left")
            .join(numbers, "conv_id", "left").join(repaired, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
