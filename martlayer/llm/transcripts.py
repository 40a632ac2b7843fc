"""Recover who speaks in plain-text transcripts and render them as chat turns.

A hidden Markov model reads a transcript line by line. Its states are the roles, each
at the start of a turn or within one; what it sees of a line is the speaker marker, if
any, whether an empty line stands before it, its ending and its length. The most likely
path of states (Viterbi) gives the turns, also where markers are missing or new.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role r starts a turn in state 2r and goes on in 2r + 1
MARKER = re.compile(r"\s*(?:[#>*\[<|-]+\s*)?([A-Za-z][A-Za-z ]{0,18}?)\s*(?:[*\]>|]+\s*:?|:)(?:\s+|$)")
MARKERS = 1024
FEATURES = (MARKERS, 2, 4, 4)  # how many values each feature has
OFFSETS = np.cumsum([0, *FEATURES[:-1]])


@dataclass(frozen=True)
class TurnModel:
    start: np.ndarray  # log probability of each state at the first line
    move: np.ndarray   # from state to state
    see: np.ndarray    # of each value of each feature, by state


def lines_of(transcript: str) -> list[tuple[str, str, tuple[int, ...]]]:
    """Of every line that is not empty: the line, its text without marker, and its features."""
    out, gap = [], 0
    for line in transcript.split("\n"):
        if not line.strip():
            gap = 1
            continue
        found = MARKER.match(line)
        marker = 1 + zlib.crc32(found[1].strip().lower().encode()) % (MARKERS - 1) if found else 0
        ending = {"?": 1, ".": 2, "!": 2}.get(line.rstrip()[-1], 0)
        out.append((line, line[found.end():] if found else line, (marker, gap, ending, min(len(line) // 100, 3))))
        gap = 0
    return out


def learn(labelled: DataFrame) -> TurnModel:
    """Count states and features over all labelled transcripts.

    ``labelled`` has ``transcript`` and ``states``: for each line that is not empty, twice the
    number of its role in ROLES, plus one where it goes on with a turn. Rows in which the
    numbers do not fit are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((STATES, 1 + STATES + sum(FEATURES)), np.int64)
        for batch in batches:
            for text, states in zip(batch.column("transcript").to_pylist(), batch.column("states").to_pylist()):
                lines = lines_of(text or "")
                if not lines or states is None or len(lines) != len(states):
                    continue
                seen[states[0], 0] += 1
                np.add.at(seen, (states[:-1], np.array(states[1:], int) + 1), 1)
                for state, (_, _, features) in zip(states, lines):
                    seen[state, 1 + STATES + OFFSETS + features] += 1
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(seen.ravel()[place])], names=["place", "n"])

    total = (labelled.select("transcript", "states").mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    seen = np.full(STATES * (1 + STATES + sum(FEATURES)), 0.1)
    seen[total["place"].to_numpy(int)] += total["n"].to_numpy(float)
    seen = seen.reshape(STATES, -1)
    see = np.hstack([x / x.sum(axis=1, keepdims=True) for x in np.split(seen[:, 1 + STATES:], OFFSETS[1:], axis=1)])
    move = seen[:, 1:1 + STATES]
    return TurnModel(np.log(seen[:, 0] / seen[:, 0].sum()), np.log(move / move.sum(axis=1, keepdims=True)), np.log(see))


def most_likely(features: list[tuple[int, ...]], model: TurnModel) -> list[int]:
    """The most likely states of the lines."""
    seen = model.see[:, OFFSETS + np.array(features)].sum(axis=2).T
    best, back = model.start + seen[0], []
    for now in seen[1:]:
        ways = best[:, None] + model.move
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + now
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def turns_of(transcript: str | None, model: TurnModel) -> list[dict[str, str]]:
    lines, turns = lines_of(transcript or ""), []
    for state, (line, text, _) in zip(most_likely([x[2] for x in lines], model) if lines else [], lines):
        if state % 2 == 0 or not turns or turns[-1]["role"] != ROLES[state // 2]:
            turns.append({"role": ROLES[state // 2], "text": text})
        else:
            turns[-1]["text"] += "\n" + line
    return [{"role": t["role"], "text": t["text"].strip()} for t in turns]


def parsed(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """The rows with ``turns`` (array of role and text) and ``chat``, the turns in chat markup.

    Null and empty transcripts have no turns and an empty chat. All rows and other columns
    stay; columns named turns and chat are replaced.
    """
    kept = transcripts.drop("turns", "chat")
    turn = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [turns_of(t, model) for t in batch.column("transcript").to_pylist()]
            chat = ["".join(f"<|im_start|>{t['role']}\n{t['text']}<|im_end|>\n" for t in x) for x in turns]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, turn), pa.array(chat, pa.string())],
                                             names=[*batch.schema.names, "turns", "chat"])

    pair = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return kept.mapInArrow(parse, T.StructType([*kept.schema.fields, T.StructField("turns", T.ArrayType(pair)),
                                                T.StructField("chat", T.StringType())]))
