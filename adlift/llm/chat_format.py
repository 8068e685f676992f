"""Chat transcripts parsed into turns with roles, and written in one canonical form.

A hidden Markov model reads a transcript line by line. Its states say which role speaks
and whether the line starts a turn. What it sees of a line are the speaker marker and a
few features of the line. The Viterbi path recovers the roles where markers are missing,
differ between transcripts or stand in the text by accident.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.llm.text import whole_text

ROLES = ("system", "user", "assistant")
#: State 2 r starts a turn of role r, and state 2 r + 1 continues it.
STATES = 2 * len(ROLES)
#: Names of speakers by role. Any other name before a colon may be one too, or just text.
SPEAKERS = {
    "system": 1, "instruction": 1, "instructions": 1, "context": 1,
    "user": 2, "human": 2, "question": 2, "q": 2, "customer": 2, "me": 2, "client": 2, "prompt": 2,
    "assistant": 3, "ai": 3, "bot": 3, "answer": 3, "a": 3, "agent": 3, "model": 3, "response": 3, "gpt": 3,
}
UNKNOWN_SPEAKER = 4
#: ``User:``, ``**User:**``, ``[user]`` and the like; a bracket that only closes is text, as in ``a)``.
MARKER = re.compile(r"^\s*(?:[#>*\[(<|]*([A-Za-z][A-Za-z0-9_]{0,19})[*\])|>]*\s*:[*\])|>]*|[*\[(<|]+([A-Za-z][A-Za-z0-9_]{0,19})[*\])|>]+)(?!//)\s*")
HEADING = re.compile(r"^#{1,6}\s*([A-Za-z]{1,20})\s*:?\s*$")
#: Marker (5) x after an empty line (2) x question (2) x empty, short or long line (3).
SYMBOLS = 5 * 2 * 2 * 3


def read_line(line: str, after_empty: bool) -> tuple[int, str, int]:
    """What the model sees of a line, the name in its speaker marker and the marker's length."""
    match = HEADING.match(line) or MARKER.match(line)
    name = next(filter(None, match.groups())).lower() if match else ""
    speaker = SPEAKERS.get(name, UNKNOWN_SPEAKER) if match else 0
    text = line[match.end() :].rstrip() if match else line.strip()
    length = 0 if not text else 1 if len(text) < 80 else 2
    return ((speaker * 2 + after_empty) * 2 + text.endswith("?")) * 3 + length, name, match.end() if match else 0


@dataclass(frozen=True)
class RoleModel:
    """Logarithms of the probabilities of first states, of state changes and of what states show."""

    first: tuple[float, ...]
    change: tuple[tuple[float, ...], ...]
    shown: tuple[tuple[float, ...], ...]

    def states(self, seen: list[int]) -> list[int]:
        """The likeliest states behind a sequence of symbols."""
        if not seen:
            return []
        score = [self.first[s] + self.shown[s][seen[0]] for s in range(STATES)]
        back: list[list[int]] = []
        for symbol in seen[1:]:
            came = [max(range(STATES), key=lambda p: score[p] + self.change[p][s]) for s in range(STATES)]
            score = [score[p] + self.change[p][s] + self.shown[s][symbol] for s, p in enumerate(came)]
            back.append(came)
        path = [max(range(STATES), key=score.__getitem__)]
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]


def learn_role_model(lines: DataFrame) -> RoleModel:
    """A model from lines of known roles: conv_id, line_no, role, starts_turn and line.

    Spark counts states, changes and symbols over all lines. Only those counts, fewer than
    300, reach the driver. Each count starts at one half, so nothing is impossible. Lines of
    other or null roles are skipped.
    """

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("line").to_pylist(), batch.column("after_empty").to_pylist())
            symbols = pa.array([read_line(line, after)[0] for line, after in pairs], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("before"), batch.column("state"), symbols], ["before", "state", "symbol"])

    order = Window.partitionBy("conv_id").orderBy("line_no")
    role = sum(F.when(F.col("role") == name, 2 * i).otherwise(0) for i, name in enumerate(ROLES))
    known = lines.where(F.col("role").isin(*ROLES)).select(
        "conv_id", "line_no", F.coalesce("line", F.lit("")).alias("line"), (role + F.when(F.col("starts_turn"), 0).otherwise(1)).alias("state")
    )
    ordered = known.select(
        "line",
        "state",
        F.coalesce(F.lag("state").over(order), F.lit(-1)).alias("before"),
        F.coalesce(F.trim(F.lag("line").over(order)) == "", F.lit(False)).alias("after_empty"),
    )
    counts = ordered.mapInArrow(see, "before int, state int, symbol int").groupBy("before", "state", "symbol").count()
    first, change = [0.5] * STATES, [[0.5] * STATES for _ in range(STATES)]
    shown = [[0.5] * SYMBOLS for _ in range(STATES)]
    for before, state, symbol, n in counts.collect():
        (first if before < 0 else change[before])[state] += n
        shown[state][symbol] += n
    logs = lambda row: tuple(math.log(n / sum(row)) for n in row)
    return RoleModel(logs(first), tuple(map(logs, change)), tuple(map(logs, shown)))


def split_turns(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of the turns of one transcript.

    A marker is cut off where the model sees a turn of the role that the marker names, if the
    transcript mostly names that role so. All other text stays, also words before a colon.
    """
    lines = text.split("\n") if text.strip() else []
    seen = [read_line(line, i > 0 and not lines[i - 1].strip()) for i, line in enumerate(lines)]
    states = model.states([symbol for symbol, _, _ in seen])
    starts = [i == 0 or state % 2 == 0 for i, state in enumerate(states)]
    named = Counter((state // 2, name) for (_, name, _), state, first in zip(seen, states, starts) if first and SPEAKERS.get(name) == state // 2 + 1)
    usual = {role: name for (role, name), _ in reversed(named.most_common())}
    turns: list[tuple[str, list[str]]] = []
    for line, (_, name, marker), state, first in zip(lines, seen, states, starts):
        if first:
            turns.append((ROLES[state // 2], [line[marker:] if name and usual.get(state // 2) == name else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(part).strip()) for role, part in turns]


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """conv_id, turn (from 0), role and text of every turn of ``transcripts`` (conv_id, text).

    Markers of known speakers at the start of a turn are not part of its text, and neither are
    empty lines around it. A null or blank transcript has no turns. Each row is a transcript
    of its own, also if rows repeat a conv_id or have none. Other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows += [(conv_id, i, *turn) for i, turn in enumerate(split_turns(text, model))]
            types = [pa.int64(), pa.int32(), pa.string(), pa.string()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "role", "text"])

    read = transcripts.select(F.col("conv_id").cast("long"), whole_text().alias("text"))
    return read.mapInArrow(parse, "conv_id long, turn int, role string, text string")


def canonical_turn(role: Column, text: Column) -> Column:
    """A turn as ``<|role|>``, its text and ``<|end|>`` on lines of their own."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>"))
