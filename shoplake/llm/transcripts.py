"""Speaker turns of raw transcripts, by a hidden Markov model over their lines.

Transcripts mark speakers in many ways, and not always.  Each line is described by its speaker
marker, its length and whether it asks something; the hidden state is the speaker's role and
whether a turn begins.  Viterbi's algorithm finds the likeliest roles of the whole transcript,
from which the turns are written in one form.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: State 2r begins a turn of role r, state 2r + 1 goes on with it.
STATES = 2 * len(ROLES)
#: Lines that are decoded together; longer transcripts are chained from such blocks.
BLOCK_LINES = 1024
#: The model tells markers apart that begin at least this share of all marked lines; rarer ones count as one.
SHARE = 1e-4
#: A marker names a speaker if at least this share of its lines begin a turn.
BEGINS = 0.5
_SHAPES = 16

#: A name before a colon, or in brackets, at the start of a line, perhaps after # or *.
MARKER = r"^\s*(?:[#*]+\s*([A-Za-z]+)\s*[*]*\s*:?|[<\[]\|?([A-Za-z]+)\|?[>\]]|([A-Za-z]+)\s*:)[*]*[ \t]*"


def _described(lines: DataFrame) -> DataFrame:
    """Lines with their marker word (null without one), its length and the shape of the rest."""
    rest = F.regexp_replace("line", MARKER, "")
    word = F.concat(*[F.regexp_extract("line", MARKER, k) for k in (1, 2, 3)])
    size = F.least(F.floor(F.log2(F.char_length(rest) + 1) / 1.5), F.lit(7))
    return lines.withColumns({
        "marker": F.when(word != "", F.lower(word)), "cut": F.char_length("line") - F.char_length(rest),
        "shape": (size + F.when(rest.endswith("?"), 8).otherwise(0)).cast("int")})


class SpeakerModel:
    """Logarithms of the start, transition and line probabilities, and the known markers.

    ``markers`` tells for each one whether it names a speaker.
    """

    def __init__(self, markers: dict[str, bool], start: np.ndarray, moves: np.ndarray, lines: np.ndarray):
        self.markers = markers
        self.start, self.moves, self.lines = np.log(start), np.log(moves), np.log(lines)
        for r in range(len(ROLES)):  # a turn goes on only with its own role
            others = [s for s in range(STATES) if s // 2 != r]
            self.moves[others, 2 * r + 1] = -1e9
            self.start[2 * r + 1] = -1e9


def train(lines: DataFrame) -> SpeakerModel:
    """Learn from lines with ``transcript_id``, ``line_no``, ``line``, ``role`` and ``begins``.

    Only counts reach the driver: one for each marker and shape of line in each state, and for each
    pair of states.  Lines with other roles than ``ROLES`` are left out.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    known = _described(lines.where(F.col("role").isin(ROLES))).withColumn(
        "state", 2 * role + F.when(F.col("begins"), 0).otherwise(1))
    counts = known.where("marker IS NOT NULL").groupBy("marker").agg(F.count("*").alias("n"), F.count_if("begins").alias("begins"))
    marked = counts.agg(F.sum("n")).first()[0] or 0
    # at most 1 / SHARE rows
    markers = {r["marker"]: r["begins"] >= BEGINS * r["n"] for r in counts.where(F.col("n") >= SHARE * marked).orderBy("marker").collect()}
    known = _numbered(known, markers)
    seen = np.full((STATES, len(markers) + 2), 0.1)
    shapes = np.full((STATES, _SHAPES), 0.5)
    for r in known.groupBy("state", "number", "shape").count().collect():
        seen[r["state"], r["number"]] += r["count"]
        shapes[r["state"], r["shape"]] += r["count"]
    seen, shapes = (x / x.sum(1, keepdims=True) for x in (seen, shapes))
    part = Window.partitionBy("transcript_id", _block()).orderBy("line_no", "line")
    start, moves = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1)
    within = known.select(F.lag("state").over(part).alias("before"), "state").where("before IS NOT NULL")
    # the state before a block's first line is that of the last line of the block before it
    place = F.struct("line_no", "line", "state")
    ends = known.groupBy("transcript_id", _block().alias("block")).agg(
        F.min(place)["state"].alias("state"), F.max(place)["state"].alias("last"))
    between = ends.select(F.lag("last").over(Window.partitionBy("transcript_id").orderBy("block")).alias("before"), "state")
    for r in within.union(between).groupBy("before", "state").count().collect():
        if r["before"] is None:
            start[r["state"]] += r["count"]
        else:
            moves[r["before"], r["state"]] += r["count"]
    emitted = (seen[:, :, None] * shapes[:, None, :]).reshape(STATES, -1)
    return SpeakerModel(markers, start / start.sum(), moves / moves.sum(1, keepdims=True), emitted)


def _numbered(lines: DataFrame, markers: dict[str, bool]) -> DataFrame:
    """Lines with the ``number`` of their marker (0 for none, 1 for an unknown one), and whether it ``speaks``."""
    rows = [(marker, k, speaks) for k, (marker, speaks) in enumerate(markers.items(), 2)]
    known = lines.sparkSession.createDataFrame(rows, "marker string, number int, speaks boolean")
    return lines.join(F.broadcast(known), "marker", "left").withColumns({
        "number": F.when(F.col("marker").isNull(), 0).otherwise(F.coalesce("number", F.lit(1))),
        "speaks": F.coalesce("speaks", F.lit(False))})


def _block():
    return F.floor(F.coalesce(F.col("line_no"), F.lit(0)) / BLOCK_LINES)


def best_paths(model: SpeakerModel, seen: np.ndarray) -> np.ndarray:
    """Best log probability from each state before the lines, and from the start, to each state at their end."""
    best = np.vstack([model.moves, model.start]) + model.lines[:, seen[0]]
    for k in seen[1:]:
        best = (best[:, :, None] + model.moves).max(1) + model.lines[:, k]
    return best


def best_states(model: SpeakerModel, seen: np.ndarray, entry: int, end: int) -> np.ndarray:
    """Viterbi's path over some lines, from the state before them to the state of the last one."""
    if entry < 0:
        score, backs = model.start + model.lines[:, seen[0]], [np.zeros(STATES, int)]
    else:
        score, backs = model.moves[entry] + model.lines[:, seen[0]], [np.zeros(STATES, int)]
    for k in seen[1:]:
        steps = score[:, None] + model.moves
        backs.append(steps.argmax(0))
        score = steps.max(0) + model.lines[:, k]
    path = [end]
    for back in backs[:0:-1]:
        path.append(int(back[path[-1]]))
    return np.array(path[::-1])


def parse_transcripts(lines: DataFrame, model: SpeakerModel) -> DataFrame:
    """The turns of transcripts given as lines (``transcript_id``, ``line_no``, ``line``).

    Returns ``transcript_id``, ``turn`` (from 0), ``role``, ``text`` (the turn's lines) and ``rendered``, the
    turn in canonical form.  A marker is taken off only where a turn begins, and only if it named a speaker
    in training; lists, headings and notes stay as they are.  Line numbers give the order and may have
    gaps; null counts as 0.  Lines with the same number are ordered by their content, and repeated rows
    are repeated lines.  A null line is empty.  An empty table has no turns.
    """
    shared = lines.sparkSession.sparkContext.broadcast(model)  # some thousand numbers

    @F.pandas_udf("array<double>")
    def ways(seen: pd.Series) -> pd.Series:
        return seen.map(lambda x: best_paths(shared.value, x).ravel())

    @F.pandas_udf("array<struct<block:bigint,entry:int,end:int>>")
    def chain(blocks: pd.Series) -> pd.Series:
        def joined(rows) -> list[dict]:
            steps = [np.array(r["ways"]).reshape(STATES + 1, STATES) for r in rows]
            scores, backs = [steps[0][STATES]], []
            for step in steps[1:]:
                options = scores[-1][:, None] + step[:STATES]
                backs.append(options.argmax(0))
                scores.append(options.max(0))
            ends = [int(scores[-1].argmax())]
            for back in backs[::-1]:
                ends.append(int(back[ends[-1]]))
            ends = ends[::-1]
            return [{"block": r["block"], "entry": e, "end": x} for r, e, x in zip(rows, [-1, *ends[:-1]], ends)]
        return blocks.map(joined)

    @F.pandas_udf("array<int>")
    def states(seen: pd.Series, entry: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([best_states(shared.value, *x) for x in zip(seen, entry, end)], dtype=object)

    single = lines.select("transcript_id", F.coalesce("line_no", F.lit(0)).alias("line_no"),
                          F.coalesce("line", F.lit("")).alias("line"))
    seen = _numbered(_described(single), model.markers).withColumns({
        "seen": F.col("number") * _SHAPES + F.col("shape"), "cut": F.when(F.col("speaks"), F.col("cut")).otherwise(0)})
    blocks = seen.groupBy("transcript_id", _block().alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "seen", "line", "cut"))).alias("lines"))
    blocks = blocks.withColumn("seen", F.col("lines.seen"))
    ends = (blocks.select("transcript_id", F.struct(
                "block", ways("seen").alias("ways")).alias("way"))
            .groupBy("transcript_id").agg(F.sort_array(F.collect_list("way")).alias("ways"))
            .select("transcript_id", F.explode(chain("ways")).alias("at")).select("transcript_id", "at.*"))
    decoded = blocks.join(ends, ["transcript_id", "block"]).select(
        "transcript_id", "block", "lines", states("seen", "entry", "end").alias("states"))
    begun = F.size(F.filter("states", lambda s: s % 2 == 0))
    before = Window.partitionBy("transcript_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = decoded.withColumn("turns_before", F.coalesce(F.sum(begun).over(before), F.lit(0)))
    rows = placed.select("transcript_id", "turns_before", "states", F.posexplode("lines").alias("k", "line"))
    turn = F.col("turns_before") + F.size(F.filter(F.slice("states", F.lit(1), F.col("k") + 1), lambda s: s % 2 == 0)) - 1
    state = F.element_at("states", F.col("k") + 1)
    role = F.element_at(F.array(*map(F.lit, ROLES)), (F.floor(state / 2) + 1).cast("int"))
    said = F.when(state % 2 == 0, F.substring("line.line", F.col("line.cut") + 1, F.char_length("line.line"))).otherwise(F.col("line.line"))
    turns = rows.groupBy("transcript_id", turn.alias("turn")).agg(
        F.min(role).alias("role"), F.sort_array(F.collect_list(F.struct("line.line_no", "k", said.alias("text")))).alias("said"))
    text = F.regexp_replace(F.array_join(F.col("said.text"), "\n"), r"^\s+|\s+$", "")
    return turns.select("transcript_id", "turn", "role", text.alias("text"),
                        F.concat(F.lit("<|"), "role", F.lit("|>\n"), text, F.lit("\n<|end|>")).alias("rendered"))
