"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

The cheapest edits that make the speakers alternate are found by dynamic
programming. Long conversations are cut into chunks that start from guessed
costs side by side; a chunk whose guess was wrong runs again only until its
costs differ from those before by a constant, which decides nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, count, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fieldscope.session import stage_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_TURNS = 1 << 16

# Where a speaker's turn leads in the order (system? (user assistant)+)?, by what came before it:
# nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The speaker whose turn can be added or take another's place, by what came before.
SPEAKERS = ["user", "user", "assistant", "user"]

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
IMPOSSIBLE = 1 << 40
FAULTS = ["fine", "truncated", "duplicate", "blank"]
INITIALS = "sua?"  # ?: any other speaker

Costs = tuple[int, int, int, int]


def with_added_turns(costs: Costs) -> Costs:
    """Costs from each state on when turns may first be added; two are enough to reach any state."""
    onward = [AFTER[state, speaker[0]] for state, speaker in enumerate(SPEAKERS)]
    once = [min(c, INSERT + costs[onward[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[onward[s]]) for s, c in enumerate(costs))


# After the last turn: a conversation may end with nothing said or with an assistant's turn.
END = with_added_turns((0, IMPOSSIBLE, IMPOSSIBLE, 0))


def edits_of(code: str, state: int, after: Costs) -> dict[str, tuple[int, int]]:
    """What can be done with one turn: its letter, with the cost from here on and the state it leads to."""
    fault, initial = divmod(ord(code) - 65, 4)
    found = {"D": (DELETE + after[state], state)}
    if FAULTS[fault] in ("fine", "truncated"):
        extra = CUT_OFF * (FAULTS[fault] == "truncated")
        if (state, INITIALS[initial]) in AFTER:
            kept = AFTER[state, INITIALS[initial]]
            found["K"] = (extra + after[kept], kept)
        given = AFTER[state, SPEAKERS[state][0]]
        found["R"] = (REROLE + extra + after[given], given)
    return found


@lru_cache(None)
def before_turn(code: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn from those after it, less their smallest, which comes second."""
    costs = with_added_turns(tuple(min(edits_of(code, state, after).values())[0] for state in range(4)))
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(None)
def cheapest_edits(code: str, state: int, after: Costs) -> tuple[str, int]:
    """The letters up to and with this turn's own, and the state they lead to; of equal costs the first letter by ASCII."""
    least, level = before_turn(code, after)
    letters = ""
    while True:
        left = least[state] + level
        onward = AFTER[state, SPEAKERS[state][0]]
        choices = {**edits_of(code, state, after), "I": (INSERT + least[onward] + level, onward)}
        letter = min(x for x, (cost, _) in choices.items() if cost == left)
        letters, state = letters + letter, choices[letter][1]
        if letter != "I":
            return letters, state


def sweep(codes: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a chunk, from those after it, and the constant taken off them."""
    total = 0
    for code in reversed(codes):
        after, level = before_turn(code, after)
        total += level
    return after, total


def sweep_again(codes: str, guess: Costs, after: Costs, before: Costs, total: int) -> tuple[Costs, int]:
    """:func:`sweep` from the right costs, given its result ``before``, ``total`` from a guess.

    It stops where both differ by a constant only: from there on all choices are the same.
    """
    for code in reversed(codes):
        if guess == after:
            return before, total
        (guess, old), (after, new) = before_turn(code, guess), before_turn(code, after)
        total += new - old
    return after, total


def trace(codes: str, after: Costs, states: range, last: bool) -> tuple[list[str], list[int]]:
    """For each state before a chunk the letters of its cheapest edits and the state after them.

    The last chunk of a conversation ends with the turns to add at its end.
    """
    ahead = [after]
    for code in reversed(codes):
        ahead.append(before_turn(code, ahead[-1])[0])
    edits, ends = [], []
    for state in states:
        letters = []
        for i, code in enumerate(codes, 1):
            own, state = cheapest_edits(code, state, ahead[-i - 1])
            letters.append(own)
        edits.append("".join(letters) + "I" * (END[state] // INSERT * last))
        ends.append(state)
    return edits, ends


def each_row(df: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """``df`` with each row, as a dictionary, replaced by what ``function`` makes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(row) for row in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(wanted))

    wanted = df.sparkSession.createDataFrame([], schema).schema
    return df.mapInArrow(run, schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, their place in the order of conversation, turn, role and text, ``fault`` and ``code``.

    ``code`` is one letter for the speaker and the fault. Range partitions keep
    the order, so a long conversation spreads over several tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    order = ["conv_id", "turn", "role"]
    placed = stage_table(rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                         .withColumn("at", F.monotonically_increasing_id()), "turns")
    same = [F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role").alias("h2")]
    first = placed.groupBy("conv_id", *same).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    end, initial = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1), F.substring("role", 1, 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise("fine"))
    speaker = F.when(initial.isin("s", "u", "a"), F.instr(F.lit(INITIALS), initial) - 1).otherwise(3)
    number = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")).cast("int") - 1
    return placed.join(first, "at", "left").withColumn("fault", fault).withColumn("code", F.char(65 + 4 * number + speaker)).drop("first")


def cut_in_chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """The codes of up to ``chunk_turns`` neighbouring turns a row, numbered within each conversation."""
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda x: x["code"]), "")
    chunks = stage_table(turns.withColumn("chunk", F.expr(f"at div {chunk_turns}")).groupBy("conv_id", "chunk")
                         .agg(F.min("at").alias("at"), codes.alias("codes")), "chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    places = chunks.select("conv_id", "chunk", (F.row_number().over(order) - 1).alias("number"),
                           F.lag(F.right("codes", F.lit(1))).over(order).alias("previous"), F.lead("chunk").over(order).isNull().alias("last"))
    return chunks.join(places, ["conv_id", "chunk"])


def chunk_costs(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs ``after`` and ``before`` each, less constants, and their sum ``total``."""
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema)
    schema = kept + ", after array<long>, before array<long>, total long"

    def guess(row: dict) -> dict:
        after = END if row["last"] else (0, 0, 0, 0)
        before, total = sweep(row["codes"], after)
        return {**row, "after": after, "before": before, "total": total}

    def mend(row: dict) -> dict:
        right = row.pop("right")
        if right is None:
            return row
        before, total = sweep_again(row["codes"], tuple(row["after"]), tuple(right), tuple(row["before"]), row["total"])
        return {**row, "after": right, "before": before, "total": total}

    costs = stage_table(each_row(chunks, guess, schema), "costs")
    short, long = costs.where("last and number = 0"), costs.where("not last or number > 0")
    while True:
        following = long.select("conv_id", (F.col("number") - 1).alias("number"), F.col("before").alias("right"))
        joined = long.join(following, ["conv_id", "number"], "left").select(*long.columns, "right")
        if joined.where("right <> after").isEmpty():
            return short.unionByName(long)
        long = stage_table(each_row(joined, mend, schema), "costs")


def chunk_edits(costs: DataFrame) -> DataFrame:
    """``conv_id``, ``number``, ``at``, ``edits``, ``cost`` and ``illegal`` (neighbours out of turn) of every chunk."""
    conv = f"conv_id {costs.schema['conv_id'].dataType.simpleString()}"

    def traced(row: dict) -> dict:
        edits, ends = trace(row["codes"], tuple(row["after"]), range(4 if row["number"] else 1), row["last"])
        said = "".join(INITIALS[(ord(c) - 65) % 4] for c in (row["previous"] or "") + row["codes"])
        return {"conv_id": row["conv_id"], "number": row["number"], "at": row["at"], "edits": edits, "ends": ends,
                "cost": row["total"] + (0 if row["number"] else row["before"][NOTHING]),
                "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(said)))}

    found = stage_table(each_row(costs, traced, f"{conv}, number int, at long, edits array<string>, ends array<long>, cost long, illegal long"), "edits")
    # The state before each chunk follows from those before it: four numbers a chunk.
    ends = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("number", "ends"))).alias("ends")).where(F.size("ends") > 1)

    def followed(row: dict) -> dict:
        states = [NOTHING]
        for chunk in row["ends"][:-1]:
            states.append(chunk["ends"][states[-1]])
        return {"conv_id": row["conv_id"], "states": states}

    states = each_row(ends, followed, f"{conv}, states array<int>").select("conv_id", F.posexplode("states").alias("number", "state"))
    return found.join(states, ["conv_id", "number"], "left").select(
        "conv_id", "number", "at", F.get("edits", F.coalesce("state", F.lit(0))).alias("edits"), "cost", "illegal")


def apply_edits(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    """The turns after repair, and the deleted ones: ``conv_id``, ``position``, ``edit``, ``turn``, ``role``, ``text``.

    A conversation's rows come together and in order. They are read one by one,
    behind the edits of their chunk, so no conversation is held in memory.
    """
    edits = chunks.select("conv_id", "at", "edits", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))])
    rows = turns.select("conv_id", "at", F.lit(None).cast("string").alias("edits"), "turn", "role", "text")
    merged = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("edits").isNull())

    def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            state, letters, places = NOTHING, iter(""), count()

            def added(letters: Iterable[str]) -> Iterator[tuple]:
                nonlocal state
                for _ in letters:
                    speaker, state = SPEAKERS[state], AFTER[state, SPEAKERS[state][0]]
                    yield conv_id, next(places), "I", None, speaker, ""

            for _, _, edits, turn, role, text in own:
                if edits is not None:
                    letters = iter(edits)
                    continue
                while (letter := next(letters)) == "I":
                    yield from added(letter)
                if letter != "D":
                    role = SPEAKERS[state] if letter == "R" else role
                    state = AFTER[state, role[0]]
                yield conv_id, next(places), letter, turn, role, text
            yield from added(letters)

    conv = turns.schema["conv_id"].dataType.simpleString()
    return merged.mapInArrow(streamed(edited), f"conv_id {conv}, position long, edit string, turn long, role string, text string")


def streamed(function: Callable[[Iterable[tuple]], Iterator[tuple]], names: str = "conv_id position edit turn role text") -> Callable:
    """Run a function over all rows of a task as one stream, a thousand rows at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        types = {"conv_id": None, "position": pa.int64(), "turn": pa.int64()}
        for part in batched(function(rows()), 1000):
            columns = [pa.array(values, types.get(name, pa.string()) or kind) for name, values in zip(names.split(), zip(*part))]
            yield pa.RecordBatch.from_arrays(columns, names=names.split())

    return run


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``digest``, the SHA-256 of its kept ``role:text`` lines, from rows as :func:`apply_edits` gives them."""
    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            digest, join = hashlib.sha256(), b""
            for _, edit, role, text in own:
                if edit != "D":
                    digest.update(join + f"{role}:{text}".encode())
                    join = b"\n"
            yield conv_id, digest.hexdigest()

    conv = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "edit", "role", "text").mapInArrow(streamed(digests, "conv_id digest"), f"conv_id {conv}, digest string")


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns (see :func:`apply_edits`).

    A conversation should read system? (user assistant)+ or be empty. Turns are
    ordered by ``turn`` (nulls first), then ``role`` and ``text``. A turn's first
    fault counts: ``blank``, ``duplicate`` of an earlier one, or ``truncated``
    (it does not end with ``.``, ``!`` or ``?``). Edits are, by letter: K keep, R
    give the turn to the other speaker, D delete, which blank and duplicate turns need, and I
    insert an empty turn. ``audit`` lists the cheapest ones in order, the
    first by ASCII among equals, and ``cost`` is their sum with one for every truncated
    turn that stays. ``gaps`` counts turn numbers missing between the first and the
    last, ``illegal`` neighbours that are not in turn.

    A null role or text counts as one blank. Rows without a ``conv_id`` belong to
    no conversation and are left out; columns other than these four are ignored.
    """
    ordered = stage_table(ordered_turns(turns), "coded-turns")
    chunks = stage_table(chunk_edits(chunk_costs(cut_in_chunks(ordered, chunk_turns))), "chunk-edits")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    faults = ordered.groupBy("conv_id").agg(gaps, *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "edits"))), lambda x: x["edits"]), "")
    repairs = chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    return faults.join(repairs, "conv_id"), apply_edits(ordered, chunks)
