"""Recovering chat turns from plain transcripts with a hidden Markov model.

Transcripts mark speakers in many ways, and some lines not at all. Each line
becomes one of a few observations: the role its speaker marker names, the role
that a word like "Answer:" may stand for, or unmarked line features (empty,
question, long, other). The hidden state of a line is its role and whether the
line opens a turn. The Viterbi path through all lines gives the roles;
consecutive lines of a turn are joined and rendered in one canonical form.

Very long conversations come in parts. Each part is decoded with the lines
around it, so roles carry over, and the rendered parts join to the whole.

Probabilities are counted from transcripts with known roles, with one added to
every count; without any, prior counts state the usual order of speakers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_texts

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
FEATURES = ("system", "user", "assistant", "maybe system", "maybe user", "maybe assistant", "empty", "question", "long", "other")

# Speaker names as they occur in transcripts, by role.
MARKERS = {
    "system": ("system",),
    "user": ("user", "human", "customer"),
    "assistant": ("assistant", "ai", "bot", "agent"),
    # These also start ordinary lines.
    "maybe system": ("instructions", "context"),
    "maybe user": ("question", "q"),
    "maybe assistant": ("answer", "a"),
}
_ROLE = {name: role for role, names in MARKERS.items() for name in names}
_marker = re.compile(r"^\s*(?:#+\s*|\*\*|\[|<\|?|>\s*)?(" + "|".join(sorted(_ROLE, key=len, reverse=True)) + r")(?:\*\*)?\s*(?:\|?>|\]:?|:\*\*|:|\s-\s)\s*", re.IGNORECASE)


def read_line(line: str) -> tuple[int, str]:
    """The observation of a line, and the line without its speaker marker."""
    if m := _marker.match(line):
        return FEATURES.index(_ROLE[m[1].lower()]), line[m.end() :]
    text = line.strip()
    kind = "empty" if not text else "question" if text.endswith("?") else "long" if len(text) > 200 else "other"
    return FEATURES.index(kind), line


class Model:
    """Log probabilities of first states, state changes and observations."""

    def __init__(self, first: np.ndarray, change: np.ndarray, seen: np.ndarray):
        share = lambda n: np.log(n / n.sum(axis=-1, keepdims=True))
        self.first, self.change, self.seen = share(first), share(change), share(seen)

    @classmethod
    def fit(cls, transcripts: Iterable[list[tuple[int, int]]] = ()) -> Model:
        """From transcripts as lists of ``(state, observation)``, on top of the prior counts."""
        first = np.array([4.0 if opens and role != "assistant" else 2.0 if opens else 0.01 for role, opens in STATES])
        change, seen = np.zeros((len(STATES), len(STATES))), np.ones((len(STATES), len(FEATURES)))
        for i, (role, _) in enumerate(STATES):
            for j, (other, opens) in enumerate(STATES):
                # A turn goes on, or another speaker opens one; a continuation never changes the role.
                change[i, j] = (4.0 if not opens else 0.01) if role == other else 1e-6 if not opens else 0.01 if other == "system" else 2.0
                if (role, other) == ("system", "assistant") and opens:
                    change[i, j] = 0.1  # instructions come before a question
            seen[i, FEATURES.index(role)] = 40.0 if STATES[i][1] else 0.05
            seen[i, FEATURES.index(f"maybe {role}")] = 8.0 if STATES[i][1] else 0.5
            for marked in ROLES:
                if marked != role or not STATES[i][1]:
                    seen[i, FEATURES.index(marked)] = 0.05
                    seen[i, FEATURES.index(f"maybe {marked}")] = 0.5 if not STATES[i][1] else 0.05
            seen[i, FEATURES.index("empty")] = 0.05 if STATES[i][1] else 4.0
            seen[i, FEATURES.index("other")] = 2.0 if STATES[i][1] else 10.0
        for lines in transcripts:
            for k, (state, observation) in enumerate(lines):
                seen[state, observation] += 1
                if k:
                    change[lines[k - 1][0], state] += 1
                else:
                    first[state] += 1
        return cls(first, change, seen)

    def decode(self, observations: list[int], begins: bool = True) -> list[int]:
        """The most probable states (Viterbi) of lines that begin a conversation or stand inside one."""
        score, back = self.first * begins + self.seen[:, observations[0]], []
        for o in observations[1:]:
            paths = score[:, None] + self.change
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + self.seen[:, o]
        states = [int(score.argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]


def parse(text: str | None, model: Model, before: str | None = None, after: str | None = None) -> tuple[bool, list[tuple[str, str]]]:
    """Whether a text goes on with the turn before it, and its turns as ``(role, text)``.

    ``before`` and ``after`` are the lines around a part of a conversation; null
    at its ends. Null and blank texts have no turns. A marker is dropped where it
    opens a turn of the role it names; elsewhere it is part of the text.
    """
    if not (text or "").strip():
        return False, []
    around = [part.split("\n") if part is not None else [] for part in (before, text, after)]
    start, end = len(around[0]), len(around[0]) + len(around[1])
    lines = sum(around, [])
    read = [read_line(line) for line in lines]
    states = [STATES[s] for s in model.decode([o for o, _ in read], begins=before is None)]
    opened = [k == 0 or opens or states[k - 1][0] != role for k, (role, opens) in enumerate(states)]
    turns: list[tuple[str, list[str]]] = []
    for k in range(start, end):
        role, (observation, rest) = states[k][0], read[k]
        if opened[k] or not turns:
            turns.append((role, []))
        turns[-1][1].append(rest if opened[k] and FEATURES[observation].endswith(role) else lines[k])
    return not opened[start], [(role, "\n".join(said).strip()) for role, said in turns]


def render(turns: list[tuple[str, str]], continues: bool = False, begins: bool = True, ends: bool = True) -> str:
    """Turns in one canonical form; parts of a conversation, rendered one by one, join to the whole.

    A turn is closed by the one that follows it, which may be in the next part.
    """
    close = "\n<|end|>\n"
    opened = [f"<|{role}|>\n{text}" for role, text in turns]
    if turns and continues:
        opened[0] = "\n" + turns[0][1]
    joined = close.join(opened)
    return (close if turns and not continues and not begins else "") + joined + (close if ends and (turns or not begins) else "")


def in_parts(lines: DataFrame, key: str, number: str, size: int = 512, context: int = 32) -> DataFrame:
    """Lines of conversations joined to parts: ``key``, ``part``, ``before``, ``text`` and ``after``.

    ``lines`` has ``line`` and its ``number`` in the conversation (null counts
    as 0; equal numbers are ordered by their text). A part covers ``size``
    numbers, so most conversations are one part, and up to ``context`` numbers
    on either side of it, for the decoder.
    """
    n = F.coalesce(F.col(number), F.lit(0)).cast("bigint")
    own = F.floor(n / size)
    first = F.greatest(F.floor((n - context) / size), F.least(own, F.lit(0)))  # no part lies before the beginning
    parts = F.sequence(first, F.floor((n + context) / size))
    placed = lines.select(F.col(key), F.struct(n.alias("n"), F.coalesce("line", F.lit("")).alias("line")).alias("l"), own.alias("own"), F.explode(parts).alias("part"))
    side = lambda where: F.sort_array(F.collect_list(F.when(where, F.col("l"))))
    joined = placed.groupBy(key, "part").agg(
        side(F.col("own") < F.col("part")).alias("b"), side(F.col("own") == F.col("part")).alias("t"), side(F.col("own") > F.col("part")).alias("a"))
    text = lambda c: F.when(F.size(c) > 0, F.array_join(f"{c}.line", "\n"))
    return joined.where(F.size("t") > 0).select(key, "part", text("b").alias("before"), text("t").alias("text"), text("a").alias("after"))


def recover_turns(transcripts: DataFrame, keep: list[str], model: Model | None = None) -> DataFrame:
    """``row`` (the columns ``keep`` as a struct), ``continues``, ``roles``, ``turns`` and ``rendered`` for every transcript.

    The transcript is the column ``text``; parts of longer ones also have
    ``before`` and ``after``, as :func:`in_parts` makes them. ``continues`` tells
    whether the first turn began in the part before. Null and blank transcripts
    have no turns and render as an empty string. Rows are read alone, so repeated
    rows give repeated results; equally probable paths go to the first role.
    """
    model = model or Model.fit()
    context = [F.col(c) if {"before", "after"} <= set(transcripts.columns) else F.lit(None).cast("string").alias(c) for c in ("before", "after")]
    whole = transcripts.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.struct("text", *context).alias("text"))

    def compute(parts: list[dict]) -> list:
        columns: list[list] = [[], [], [], []]
        for p in parts:
            continues, turns = parse(p["text"], model, p["before"], p["after"])
            values = continues, [r for r, _ in turns], [t for _, t in turns], render(turns, continues, p["before"] is None, p["after"] is None)
            for column, value in zip(columns, values):
                column.append(value)
        return columns

    found = map_texts(whole, ["row"], {"continues": "boolean", "roles": "array<string>", "turns": "array<string>", "rendered": "string"}, compute)
    return found.withColumn("row", F.col("row.row"))


def summary(recovered: DataFrame) -> DataFrame:
    """Per transcript: its kept columns, number of turns, roles in order and the canonical text."""
    return recovered.select("row.*", "continues", F.size("roles").alias("n_turns"), F.array_join("roles", ",").alias("roles"), "rendered")
