"""Parse raw chat transcripts into role-tagged turns with a line-level hidden Markov model.

Each non-blank line either starts or continues a turn for some role. The model combines candidate
speaker markers with the line's other features and the typical turn order. This lets it infer
roles for unknown speakers and unmarked paragraphs without mistaking a line such as "Note: ..."
for a new turn.
"""

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from kerbline.llm.frames import (
    alias_columns,
    as_valid_utf8,
    quoted_col,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.viterbi import best_path

# Supported roles and the common speaker names for each.
DEFAULT_ROLE_ALIASES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "prompt", "instruction"),
    "assistant": (
        "assistant",
        "ai",
        "a",
        "answer",
        "agent",
        "bot",
        "model",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
# Speaker names are hashed into buckets to bound the model size without dropping any speaker.
NAME_BUCKETS = 1 << 18
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_STATES = tuple(product(DEFAULT_ROLE_ALIASES, (True, False)))
_START = len(_STATES)
_NAME = r"[^\W\d_][\w.'-]{0,24}(?: \w[\w.'-]{0,24})?"
_MARKER = re.compile(
    rf"""\s{{0,3}}(?:\[?\d\d?:\d\d(?::\d\d)?\]?\s)?(?:
        <\|im_start\|>(?P<chatml>\w+) | <\|?(?P<tag>(?-x:{_NAME}))\|?>:?
        | \#{{1,6}}\s?(?P<heading>(?-x:{_NAME}))(?::|$) | \*\*(?P<bold>(?-x:{_NAME}))(?::\*\*|\*\*:)
        | \[(?P<bracket>(?-x:{_NAME}))\]:? | (?P<colon>(?-x:{_NAME})):(?!\S)
    )""",
    re.VERBOSE,
)
_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_COUNTS_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "state": pa.int32(),
        "value": pa.string(),
        "count": pa.int64(),
    }
)

# Counts keyed by (feature, state, value). The "next" feature holds the state transition counts.
FeatureCounts = Mapping[tuple[str, int, str], float]


class _Line(NamedTuple):
    number: int
    marker_length: int
    features: dict[str, str]


class TranscriptModel:
    """A hidden Markov model estimated from `feature_counts` plus prior pseudocounts."""

    def __init__(self, feature_counts: FeatureCounts | None = None):
        counts = defaultdict(lambda: defaultdict(lambda: np.full(_START + 1, 0.1)))
        for (feature, state, value), count in (
            _prior_counts() + Counter(feature_counts)
        ).items():
            counts[feature][value][state] += count
        self._emissions = {}
        for feature, values in counts.items():
            total = sum(values.values())
            self._emissions |= {
                (feature, key): np.log(n / total) for key, n in values.items()
            }
        transitions = np.array(
            [self._emissions["next", str(state)] for state in range(_START)]
        ).T
        for prev_state, (state, (role, starts_turn)) in product(
            range(_START + 1), enumerate(_STATES)
        ):
            if not starts_turn and (
                prev_state == _START or _STATES[prev_state][0] != role
            ):
                transitions[prev_state, state] = -math.inf
        self._starts = transitions[_START]
        self._moves = transitions[:_START]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Return (role, text) for each turn on the Viterbi path, with speaker markers removed."""
        raw_lines = _split_lines(transcript)
        lines = _read(raw_lines)
        scores = np.zeros((len(lines), _START + 1))
        for score, line in zip(scores, lines):
            score += sum(
                self._emissions.get(feature, 0) for feature in line.features.items()
            )
        scores = scores[:, :_START]
        scores[:1] += self._starts
        states = (_STATES[state] for state in best_path(scores, repeat(self._moves)))
        starts = [
            (line, role)
            for line, (role, starts_turn) in zip(lines, states)
            if starts_turn
        ]
        ends = [*(line.number for line, _ in starts[1:]), len(raw_lines)]
        return [
            (role, _extract_turn_body(raw_lines, line, end))
            for (line, role), end in zip(starts, ends)
        ]


def format_chats(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    text_column: str = "transcript",
) -> DataFrame:
    """Add the parsed `turns` (role, text) and their ChatML rendering, `chat`, to each row.

    Only markers and the whitespace around each turn are removed. A null or blank transcript
    yields no turns and an empty chat. Rows are not shuffled or deduplicated, and duplicates get
    the same result. Output columns overwrite input columns of the same name.
    """
    model = model or TranscriptModel()

    @F.arrow_udf(from_arrow_type(_TURNS))
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array([model.turns(text.as_py()) for text in texts], _TURNS)

    nested = nest_columns(transcripts, turns=parse_turns(as_valid_utf8(text_column)))
    return unnest_columns(nested, "turns", chat=render_turns(F.col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, stripping pipes from embedded control tokens to prevent injection."""

    def render(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render), "")


def fit_transcript_model(
    labelled: DataFrame,
    text_column: str = "transcript",
    openings_column: str = "openings",
) -> TranscriptModel:
    """Fit the model by counting transitions and emissions over all labelled transcripts.

    `openings_column` lists each turn's first `line` (zero-based) and its `role`. Null rows are
    ignored, as are turns whose role is not in `DEFAULT_ROLE_ALIASES`. Speakers whose names hash
    to the same bucket (see `NAME_BUCKETS`) share their counts.
    """

    def count_features(batches):
        feature_counts = Counter()
        for batch in batches:
            for text, turn_starts in zip(batch["text"], batch["openings"]):
                feature_counts.update(
                    _iter_observations(text.as_py(), turn_starts.as_py() or ())
                )
        if feature_counts:
            yield pa.record_batch(
                [*zip(*feature_counts), list(feature_counts.values())], _COUNTS_SCHEMA
            )

    totals = (
        labelled.select(
            *alias_columns(
                text=as_valid_utf8(text_column), openings=quoted_col(openings_column)
            )
        )
        .mapInArrow(count_features, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("feature", "state", "value")
        .agg(F.sum("count").alias("count"))
    )
    features, states, values, counts = (
        column.to_pylist() for column in totals.toArrow().columns
    )
    return TranscriptModel(dict(zip(zip(features, states, values), counts)))


def _bucket(name: str) -> str:
    return str(zlib.crc32(name.encode()) % NAME_BUCKETS)


def _split_lines(transcript: str | None) -> list[str]:
    return (transcript or "").replace("\r\n", "\n").split("\n")


def _extract_turn_body(raw_lines: Sequence[str], first_line: _Line, end: int) -> str:
    turn = "\n".join(raw_lines[first_line.number : end]).rstrip()
    marker = turn[: first_line.marker_length]
    body = turn[first_line.marker_length :]
    return (body.removesuffix(TURN_END) if TURN_START in marker else body).strip()


def _read(raw_lines: Sequence[str]) -> list[_Line]:
    """Extract features from each non-blank line, omitting those that do not apply."""
    markers = [_MARKER.match(text) for text in raw_lines]
    style_counts = Counter(marker.lastgroup for marker in markers if marker)
    lines, recent_names, in_code_block = [], [], False
    for line_no, (text, marker) in enumerate(zip(raw_lines, markers)):
        if not text.strip():
            continue
        features = {"code": str(in_code_block)}
        if line_no:
            features["after_blank"] = str(not raw_lines[line_no - 1].strip())
        if style_counts:
            features["marked"] = str(bool(marker))
        if marker:
            name = marker[marker.lastgroup].lower()
            features["name"] = _bucket(name)
            features["usual_style"] = str(
                marker.lastgroup == style_counts.most_common(1)[0][0]
            )
            features["spoke"] = (
                str(recent_names.index(name)) if name in recent_names else "not lately"
            )
            recent_names = [name, *(other for other in recent_names if other != name)][
                :3
            ]
        if body := text[marker.end() if marker else 0 :].strip():
            features["length"] = str(min(len(body).bit_length(), 10))
            features["asks"] = str(body.endswith("?"))
        in_code_block ^= body.startswith("```") and body.count("```") % 2 == 1
        lines.append(_Line(line_no, marker.end() if marker else 0, features))
    return lines


def _iter_observations(
    transcript: str | None, turn_starts: Sequence[dict]
) -> Iterator[tuple]:
    raw_lines = _split_lines(transcript)
    lines = {line.number: line for line in _read(raw_lines)}
    role_by_line = {start["line"]: start["role"] for start in turn_starts if start}
    prev_state = _START
    role = None
    starts_turn = False
    for line_no in range(len(raw_lines)):
        if line_no in role_by_line:
            role, starts_turn = role_by_line[line_no], True
        if line_no not in lines:
            continue
        state = (
            _STATES.index((role, starts_turn)) if role in DEFAULT_ROLE_ALIASES else None
        )
        if state is not None:
            for feature, value in lines[line_no].features.items():
                yield feature, state, value
            if prev_state is not None:
                yield "next", prev_state, str(state)
        prev_state, starts_turn = state, False


def _prior_counts() -> Counter:
    """Return pseudocounts worth about 100 lines per state, which training data soon outweighs."""
    role_transitions = {
        None: {"system": 20, "user": 75, "assistant": 5},
        "system": {"user": 48, "assistant": 2},
        "user": {"assistant": 48, "user": 2},
        "assistant": {"user": 45, "tool": 3, "assistant": 2},
        "tool": {"assistant": 48, "tool": 2},
    }
    counts = Counter()
    for state, (role, starts_turn) in [*enumerate(_STATES), (_START, (None, False))]:
        for next_role, count in role_transitions[role].items():
            counts["next", state, str(_STATES.index((next_role, True)))] = count
        if role is None:
            continue
        counts["next", state, str(_STATES.index((role, False)))] = 50
        percentages = {
            "marked": 99 if starts_turn else 3,
            "usual_style": 98 if starts_turn else 50,
            "after_blank": 70 if starts_turn else 15,
            "code": 0 if starts_turn else 10,
            "asks": 40 if role == "user" else 5,
        }
        for feature, percent in percentages.items():
            counts[feature, state, "True"] = percent
            counts[feature, state, "False"] = 100 - percent
        names = (
            DEFAULT_ROLE_ALIASES[role]
            if starts_turn
            else ("note", "example", "warning", "tip", "ps")
        )
        counts.update(
            {("name", state, _bucket(name)): 100 / len(names) for name in names}
        )
    return counts
