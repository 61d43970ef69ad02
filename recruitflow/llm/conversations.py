"""Repair the structure of conversations at the least cost.

A conversation should hold an optional system message and then pairs of a user's and
an assistant's message. Each message becomes one letter for its role and first
fault: blank, a copy of an earlier message, or cut off. Messages can be kept,
given the role that fits, deleted or inserted, each at its cost; the cheapest edits win, of
equal ones the first in alphabetical order.

Conversations with equal letters are repaired once, and equal endings are shared:
all letter sequences form an automaton that is merged from the end, where a node is
one ending. Its nodes are visited in sorted order, so a task holds the path of one
sequence only, and works out the cheapest edits of every node once for each state of the grammar.

Defined results: a null role or text counts as empty; a null `conv_id` is a conversation of
its own; null turns come first; messages of one turn are ordered by a hash of role and text.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A message's letter is its role (other, system, user, assistant) times four plus its fault.
LETTERS = "ABCDEFGHIJKLMNOP"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
SPACES = " \t\n\x0b\x0c\r"
#: States of the grammar: before any message, after a system, a user's and an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (ASSISTANT, USER): USER, (USER, ASSISTANT): ASSISTANT}
FITTING = (USER, USER, ASSISTANT, USER)  # the role that goes on from each state
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs
#: At the end of a conversation: what is still to pay from each state, and the next edit.
END = (0, (0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))
#: Letters of an ending by which sequences are dealt to tasks.
DEALT_BY = 200
ORDER = ("conv_id", "turn", "digest")
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _known(messages: DataFrame) -> DataFrame:
    """The messages without nulls in role and text, each with a digest of both."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    filled = messages.select("conv_id", "turn", text("role"), text("text"))
    return filled.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))


def _letter(role: Column, fault: Column) -> Column:
    return F.substr(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1))


def signatures(messages: DataFrame) -> DataFrame:
    """`conv_id`, `signature` (a letter for each message, in order) and `gaps` (turns missing in between)."""
    known = _known(messages)
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(*".!?"), SOUND).otherwise(TRUNCATED)
    # Copies within a turn collapse before anything is shuffled.
    kind = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.left("role", F.lit(1))))
    lines = known.select(*ORDER, kind.alias("role"), fault.alias("fault")).groupBy(*ORDER, "role", "fault").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = lines.groupBy("conv_id", "digest").agg(F.min(place).alias("first"))
    lines = lines.alias("l").join(first.alias("f"), F.expr("l.conv_id <=> f.conv_id AND l.digest = f.digest")).select("l.*", (place > F.col("first")).alias("again"))
    copy = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    own = F.when(F.col("again"), copy).otherwise(F.col("fault"))
    letters = F.concat(_letter(F.col("role"), own), F.repeat(_letter(F.col("role"), copy), (F.col("copies") - 1).cast("int")))
    # A long conversation is spread over several tasks; each returns its letters in a few pieces.
    ranged = lines.select(*ORDER, letters.alias("letters")).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    pieces = ranged.mapInArrow(_pieces, "conv_id long, turn long, digest binary, letters string")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", "digest", "letters"))), lambda p: p["letters"]), "")
    signed = pieces.groupBy("conv_id").agg(joined.alias("signature"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = lines.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"))
    return signed.alias("s").join(turns.alias("t"), F.expr("s.conv_id <=> t.conv_id")).select("s.*", "gaps")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the letters of each conversation in a batch; a piece is placed by its first message."""
    for batch in batches:
        starts, letters = [], []
        before = object()
        for i, (conv, some) in enumerate(zip(batch["conv_id"].to_pylist(), batch["letters"].to_pylist())):
            if conv != before:
                starts.append(i)
                letters.append([])
                before = conv
            letters[-1].append(some)
        firsts = batch.select(["conv_id", "turn", "digest"]).take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays([*firsts.columns, pa.array(map("".join, letters), pa.string())], [*ORDER, "letters"])


@cache
def _node(letter: str, later: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[str, ...]]:
    """What a node pays from each state, as a common part and the rest, and its first edit from each.

    `later` is what the ending after this letter pays; only differences matter, so few cases arise.
    """
    role, fault = divmod(LETTERS.index(letter), 4)
    options = []
    for state in range(4):
        found = {"D": DELETE + later[state]}
        if fault < DUPLICATE:
            extra = CUT_OFF * fault
            if (state, role) in KEEPS:
                found["K"] = extra + later[KEEPS[state, role]]
            found["R"] = REROLE + extra + later[FITTING[state]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):  # inserted messages lead to another state of the same node
        costs = [min(cost, INSERT + costs[FITTING[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found["I"] = INSERT + costs[FITTING[state]]
    edits = tuple(min(found, key=lambda edit: (found[edit], edit)) for found in options)
    return min(costs), tuple(c - min(costs) for c in costs), edits


class Endings:
    """The automaton's path to the last ending; sequences come reversed and sorted, so that neighbours share it."""

    def __init__(self):
        self.letters, self.path, self.paid = "", [END], array("q", [0])

    def cheapest(self, letters: str) -> tuple[int, str]:
        """Cost and edits of the next sequence."""
        shared = len(commonprefix([self.letters, letters]))
        del self.path[shared + 1 :], self.paid[shared + 1 :]
        for letter in letters[shared:]:
            self.path.append(_node(letter, self.path[-1][1]))
            self.paid.append(self.paid[-1] + self.path[-1][0])
        self.letters = letters
        edits, state, left = [], START, len(letters)
        while edit := self.path[left][2][state]:
            edits.append(edit)
            left -= edit != "I"
            if edit == "K":
                state = KEEPS[state, LETTERS.index(letters[left]) // 4]
            elif edit != "D":
                state = FITTING[state]
        return self.paid[-1] + self.path[-1][1][START], "".join(edits)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    for batch in batches:
        costs, edits = zip(*map(endings.cheapest, batch["ending"].to_pylist()))
        yield pa.RecordBatch.from_arrays([batch["ending"], pa.array(costs, pa.int64()), pa.array(edits, pa.string())], ["ending", "cost", "audit"])


def repairs(signed: DataFrame) -> DataFrame:
    """For each different `signature`: the faults by kind, `illegal` neighbours, and `cost` and `audit` of the cheapest edits."""
    endings = signed.select(F.reverse("signature").alias("ending")).distinct()
    dealt = endings.repartitionByRange(F.left("ending", F.lit(DEALT_BY))).sortWithinPartitions("ending")

    solved = dealt.mapInArrow(_solved, "ending string, cost long, audit string")
    faults = lambda fault: F.length(F.translate("signature", "".join(x for i, x in enumerate(LETTERS) if i % 4 != fault), "")).cast("long")
    roles = F.translate("signature", LETTERS, "".join(r * 4 for r in "osua"))
    # A look-ahead finds neighbours that overlap.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return solved.select(F.reverse("ending").alias("signature"), "cost", "audit").select(
        "signature", faults(BLANK).alias("blank"), faults(DUPLICATE).alias("duplicate"), faults(TRUNCATED).alias("truncated"),
        (F.length("signature") - 1 - legal).cast("long").alias("illegal"), "cost", "audit",
    )


def repair(messages: DataFrame) -> DataFrame:
    """One row for each conversation of `messages` (conv_id, turn, role, text): `gaps`, the counts of faults, `cost` and `audit`.

    `audit` lists the edits by their initials: Delete, Insert, Keep and Rerole.
    """
    signed = signatures(messages).checkpoint()
    return signed.join(repairs(signed), "signature").drop("signature")


def repaired_messages(messages: DataFrame, repaired: DataFrame) -> DataFrame:
    """`conv_id`, `place`, `edit`, `role` and `text` of the repaired conversations, by the `audit` that `repair` gave.

    Each conversation stands in one partition in its order, and is edited as it streams by.
    """
    edits = repaired.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = _known(messages).select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text")
    placed = edits.union(lines).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")
    return placed.select("conv_id", "part", "role", "text").mapInArrow(_edited, "conv_id long, place long, edit string, role string, text string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, place, state = None, "", 0, 0, START
    for batch in batches:
        rows = []

        def fill():
            """Insert what comes before the next message."""
            nonlocal at, place, state
            while audit[at : at + 1] == "I":
                state, at, place = FITTING[state], at + 1, place + 1
                rows.append({"conv_id": conv, "place": place, "edit": "I", "role": ROLES[state], "text": ""})

        for key, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if part == 0:
                conv, audit, at, place, state = key, text, 0, 0, START
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = FITTING[state] if edit == "R" else KEEPS[state, "osua".index(role[0])]
                    place += 1
                    rows.append({"conv_id": conv, "place": place, "edit": edit, "role": ROLES[state] if edit == "R" else role, "text": text})
            fill()
        yield pa.RecordBatch.from_pylist(rows, REPAIRED)


def text_digests(repaired: DataFrame) -> DataFrame:
    """`conv_id` and the SHA-256 of its `role:text` lines, of messages as `repaired_messages` returns them; none for empty conversations."""
    return repaired.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = lambda done: pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))
    conv, digest = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or key != conv:
                if digest is not None:
                    done.append({"conv_id": conv, "sha256": digest.hexdigest()})
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield rows(done)
    if digest is not None:
        yield rows([{"conv_id": conv, "sha256": digest.hexdigest()}])
