"""Repairs conversations so that turns alternate: maybe a system turn, then user and assistant in pairs.

The cheapest edits win: keeping a turn costs nothing, giving it the other role 1, deleting it 2, and inserting an
empty turn 5.  Blank turns and repeats of an earlier turn must go, and a truncated turn that stays costs 5 more.
Of equally cheap repairs, the one whose edits come first in the alphabet is taken.

What a repair costs depends only on the roles and faults of the turns.  Each turn is therefore one symbol, and the
symbol strings of many conversations are compressed together into a grammar (Re-Pair: the most frequent pair of
neighbours becomes a new symbol, again and again).  Every symbol gets one table with the cheapest way from each
state of the pattern to each other.  The table of a pair follows from those of its two parts, so shared stretches
of conversations are solved once, and long ones from few parts.

A conversation's edits are one value of its row, so its symbols (a few bytes a turn) meet in one task.  Its texts
don't: they join the edits by their hashes.

A null role or text counts as empty.  Turns are ordered by number, null first, and within one number by role and
text.  Turns without a conversation id are left out.  Conversations of which nothing stays have no repaired turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from aidlens.functions.digests import group_digests
from aidlens.llm.common import SPACE_CHARS, written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
MIN_USES = 16  # a pair of symbols that occurs less often isn't worth a rule
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
AFTER_INSERT = [2, 2, 3, 2]
AFTER_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# The inserts that complete the pattern at the end of a conversation.
ENDING = ["", "II", "I", ""]
SYMBOLS = "xsuaoSUAO"  # a turn that must go, or its role (o: any other); capitals for truncated turns
OUTPUT = ArrayType(StructType().add("key", "binary").add("role", "string"))


class Transfer:
    """The cheapest edits of a stretch of turns, from each state to each other.

    ``order`` ranks the edits from one state alphabetically.  ``way`` is the text of the edits, or for two joined
    stretches the state between them."""

    def __init__(self, cost: list, order: list, way: list, parts: tuple = ()):
        self.cost, self.order, self.way, self.parts = cost, order, way, parts

    @classmethod
    def of_turn(cls, symbol: str) -> Transfer:
        cost, way = [[np.inf] * 4 for _ in STATES], [[""] * 4 for _ in STATES]
        for start in STATES:
            state = start
            for inserts in range(4):
                edits = [("D", DELETE, state)]
                if symbol != "x":
                    extra = TRUNCATED * symbol.isupper()
                    edits.append(("R", REROLE + extra, AFTER_INSERT[state]))
                    kept = AFTER_KEEP.get(symbol.lower(), {}).get(state)
                    if kept is not None:
                        edits.append(("K", KEEP + extra, kept))
                for letter, price, end in edits:
                    found = (price + INSERT * inserts, "I" * inserts + letter)
                    if found < (cost[start][end], way[start][end]):
                        cost[start][end], way[start][end] = found
                state = AFTER_INSERT[state]
        return cls(cost, [[sorted(row).index(w) for w in row] for row in way], way)

    def then(self, after: Transfer) -> Transfer:
        """Both stretches in a row.

        Equally cheap edits of one stretch never begin with one another, so comparing the first parts and, if
        those are the same, the second ones compares the whole."""
        cost, order, way = [], [], []
        for first, rank in zip(self.cost, self.order):
            between = [min(STATES, key=lambda m: (first[m] + after.cost[m][end], rank[m])) for end in STATES]
            keys = [(rank[m], after.order[m][end]) for end, m in enumerate(between)]
            cost.append([first[m] + after.cost[m][end] for end, m in enumerate(between)])
            order.append([sorted(keys).index(k) for k in keys])
            way.append(between)
        return Transfer(cost, order, way, (self, after))

    def edits(self, start: int, end: int) -> str:
        found, open_ = [], [(self, start, end)]
        while open_:
            part, start, end = open_.pop()
            if part.parts:
                between = part.way[start][end]
                open_ += [(part.parts[1], between, end), (part.parts[0], start, between)]
            else:
                found.append(part.way[start][end])
        return "".join(found)

    def cheapest(self) -> tuple[int, str]:
        """Cost and edits of a whole conversation."""
        total = [self.cost[0][end] + INSERT * len(ENDING[end]) for end in STATES]
        end = min(STATES, key=lambda s: (total[s], self.order[0][s]))
        return int(total[end]), self.edits(0, end) + ENDING[end]


TURNS = [Transfer.of_turn(symbol) for symbol in SYMBOLS]


def compress(strings: list[str]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules and shorter strings of symbols; rule n stands for symbol ``len(SYMBOLS) + n``."""
    code = np.full(256, -1)
    code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    line = code[np.frombuffer("\n".join([*strings, ""]).encode(), np.uint8)]  # -1 parts the strings
    rules = []
    while True:
        new = len(SYMBOLS) + len(rules)
        pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * new + line[1:], -1)
        pair, uses = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(pair) or uses.max() < MIN_USES:
            return rules, [part[:-1] for part in np.split(line, np.flatnonzero(line < 0) + 1)[:-1]]
        best = pair[np.argmax(uses)]
        at = np.flatnonzero(pairs == best)
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # three equal symbols in a row hold only one pair
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        rules.append(tuple(int(x) for x in divmod(best, new)))
        line[at] = new
        line = np.delete(line, at + 1)


def cheapest_edits(strings: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits (K, R, D, I) for each different string of symbols."""
    different = sorted(set(strings) - {""})
    rules, short = compress(different)
    tables = list(TURNS)
    for left, right in rules:
        tables.append(tables[left].then(tables[right]))
    return {"": (0, "")} | {string: reduce(Transfer.then, [tables[s] for s in part]).cheapest()
                            for string, part in zip(different, short)}


def repaired_order(symbols: str, keys: list[bytes], edits: str) -> list[dict]:
    """The turns after ``edits``: the key of the turn that each comes from, and its role unless it keeps its own."""
    out, state, turn = [], 0, 0
    for edit in edits:
        key = None if edit == "I" else keys[turn]
        if edit in "IR":
            out.append({"key": key, "role": "assistant" if state == 2 else "user"})
            state = AFTER_INSERT[state]
        elif edit == "K":
            out.append({"key": key, "role": None})
            state = AFTER_KEEP[symbols[turn].lower()][state]
        turn += edit != "I"
    return out


def _turn_key(role: str = "role", text: str = "text"):
    return F.unhex(F.md5(F.concat_ws("\n", role, text)))


def turn_symbols(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its symbols, the keys of its turns, and how many faults of each kind it has."""
    bare = F.btrim("text", F.lit(SPACE_CHARS))
    short = turns.select("conversation", "turn", "role", F.substring("text", 1, 32).alias("begin"), _turn_key().alias("key"),
                         (bare == "").alias("blank"), (~bare.rlike(r"[.!?]\z")).alias("cut"))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "begin", "key")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    placed = short.select("*", F.row_number().over(order).alias("place"), pair.alias("pair"),
                          (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new"))
    again = F.row_number().over(Window.partitionBy("conversation", "key").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    first = F.substring("role", 1, 1)
    role = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    marked = placed.withColumn("fault", fault).withColumn("symbol", symbol)
    seen = F.sort_array(F.collect_list(F.struct("place", "symbol", "key")))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new") & F.col("turn").isNotNull())
    return marked.groupBy("conversation").agg(
        seen.alias("seen"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal")).select(
        "*", F.array_join("seen.symbol", "").alias("symbols"), F.col("seen.key").alias("keys")).drop("seen")


def repair(turns: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report and the repaired turns of each conversation in ``turns`` (turn, role, text).

    The report has the number of turns missing by their numbers (gaps), the first fault of each turn (blank,
    duplicate, truncated), neighbouring turns in a wrong order (illegal), and the cost and edits (audit) of the
    repair.  Repaired turns have a place, a role and a text."""
    turns = turns.select(F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where("conversation is not null")
    counts = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal"]
    symbols = turn_symbols(turns).select(*counts, "symbols", "keys")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column("symbols").to_pylist()
            found = cheapest_edits(strings)
            cost, audit = zip(*[found[s] for s in strings]) if strings else ((), ())
            output = [repaired_order(*row) for row in zip(strings, batch.column("keys").to_pylist(), audit)]
            made = pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(output, to_arrow_type(OUTPUT))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in counts], *made], [*counts, "cost", "audit", "output"])

    schema = symbols.select(*counts).schema.add("cost", "long").add("audit", "string").add("output", OUTPUT)
    plans = written(symbols.mapInArrow(plan, schema), "repairs")
    steps = plans.select("conversation", F.posexplode("output").alias("place", "step")).select(
        "conversation", "place", "step.key", F.col("step.role").alias("given"))
    # Turns with equal role and text are duplicates, of which at most the first stays.
    texts = turns.select("conversation", _turn_key().alias("key"), "role", "text").dropDuplicates(["conversation", "key"])
    repaired = steps.join(texts, ["conversation", "key"], "left").select(
        F.col("conversation").alias(conversation), "place", F.coalesce("given", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("output").withColumnRenamed("conversation", conversation), repaired


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of ``place``, to tell whether two versions are equal."""
    lines = turns.select(conversation, "place", F.concat_ws(":", "role", "text").alias("line"))
    return group_digests(lines, conversation, "place", "line").drop("rows")
