"""A hidden Markov model of who speaks each line of a transcript.

Each line emits a symbol encoding its speaker marker type, whether it is a question and whether it
is long. Its hidden state is the transcript's style, the speaker's role and the line's part in the
turn.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The labels under which each role appears in transcripts.
_ROLE_LABEL_PATTERNS = {
    "system": "system|sys|instructions?|developer",
    "user": "user|human|customer|client|question|q|me|you",
    "assistant": "assistant|ai|bot|chatbot|model|agent|answer|response|a",
}
_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}'.-]{0,19}(?: [\p{L}\d]{1,20})?"
_LINE_KINDS = ("blank", "fence", *_ROLE_LABEL_PATTERNS, "name", "plain")
_NUM_LINE_SHAPES = 4

# Speakers are marked by role or by name. A line opens a turn, continues it, is a blank line within
# it, or is the opening fence, body or closing fence of a code block.
_TURN_PARTS = ("open", "text", "gap", "fence", "code", "shut")
STATES = [
    *product(("roles", "names"), _ROLE_LABEL_PATTERNS, _TURN_PARTS),
    (None, None, "start"),
]
START_STATE = len(STATES) - 1

# Priors for part transitions, role transitions and emissions.
_PROSE_TRANSITIONS = {"text": 0.45, "gap": 0.24, "fence": 0.03, "open": 0.28}
_PART_TRANSITIONS = {
    "start": {"start": 0.1, "open": 0.9},
    "open": _PROSE_TRANSITIONS,
    "text": _PROSE_TRANSITIONS,
    "gap": {"text": 0.35, "gap": 0.05, "fence": 0.05, "open": 0.55},
    "fence": {"code": 0.98, "shut": 0.02},
    "code": {"code": 0.9, "shut": 0.1, "open": 1e-4},
    "shut": _PROSE_TRANSITIONS,
}
_ROLE_TRANSITIONS = {
    None: {"system": 0.1, "user": 0.85, "assistant": 0.05},
    "system": {"system": 0.02, "user": 0.93, "assistant": 0.05},
    "user": {"system": 0.01, "user": 0.03, "assistant": 0.96},
    "assistant": {"system": 0.01, "user": 0.96, "assistant": 0.03},
}
_OPENING_EMISSIONS = {
    "roles": {"own": 0.94, "name": 0.005},
    "names": {"own": 0.1, "name": 0.845},
}
_PART_EMISSIONS = {
    "start": {"blank": 1},
    "open": {"plain": 0.054, "fence": 0.001},
    "text": {"plain": 0.975, "name": 0.02, "fence": 0.002}
    | dict.fromkeys(_ROLE_LABEL_PATTERNS, 0.001),
    "gap": {"blank": 1},
    "fence": {"fence": 1},
    "code": {"plain": 0.8, "blank": 0.1, "name": 0.04}
    | dict.fromkeys(_ROLE_LABEL_PATTERNS, 0.02),
    "shut": {"fence": 1},
}
_QUESTION_PROB_BY_ROLE = {"user": 0.3}
_DEFAULT_QUESTION_PROB = 0.08
# Strength of the prior, as a pseudocount of observed lines per state.
_PRIOR_LINES = 200


def marker_pattern(label: str = _SPEAKER_NAME_PATTERN) -> str:
    """Build a leading speaker marker regex: ``X:``, ``### X:``, ``**X:**``, ``[X]`` or ``<X>``."""
    timestamp = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
    name = f"(?:{label})"
    formats = (
        rf"(?:#{{1,4}} )?{name}:|\*\*{name}(?::\*\*|\*\*:)|\[{name}\]:?|<\|?{name}\|?>"
    )
    return rf"(?i)^{timestamp}(?:{formats})(?:\s|$)"


def line_symbol(line: Column) -> Column:
    patterns = [
        r"^\s*$",
        r"^\s*```[^`]*$",
        *map(marker_pattern, [*_ROLE_LABEL_PATTERNS.values(), _SPEAKER_NAME_PATTERN]),
    ]
    matches = [
        F.when(line.rlike(pattern), kind) for kind, pattern in enumerate(patterns)
    ]
    kind = F.coalesce(*matches, F.lit(_LINE_KINDS.index("plain")))
    is_question = F.rtrim(line).endswith("?")
    is_long = F.length(line) > 120
    return kind * _NUM_LINE_SHAPES + 2 * is_question.cast("int") + is_long.cast("int")


@dataclass(frozen=True)
class SpeakerModel:
    """HMM transition probabilities (``moves``) and emission probabilities (``looks``)."""

    moves: np.ndarray
    looks: np.ndarray

    @classmethod
    def prior(cls) -> "SpeakerModel":
        """Return the untrained model, which already parses common transcript formats."""
        transitions = [
            [_transition_weight(*src, *dst) for dst in STATES] for src in STATES
        ]
        return cls(
            _normalize_rows(transitions),
            _normalize_rows([_emission_weights(*state) for state in STATES]),
        )

    def updated(
        self, transition_counts: np.ndarray, emission_counts: np.ndarray
    ) -> "SpeakerModel":
        """Return a new model updated with the observed transition and emission counts."""
        return SpeakerModel(
            _normalize_rows(_PRIOR_LINES * self.moves + transition_counts),
            _normalize_rows(_PRIOR_LINES * self.looks + emission_counts),
        )

    def steps(self) -> np.ndarray:
        """Return a matrix of joint transition and emission log probabilities for each symbol.

        Values are rounded to multiples of 2 ** -16 so that sums are order-independent.
        """
        with np.errstate(divide="ignore"):
            return (
                np.rint(np.log(self.moves * self.looks.T[:, None, :]) * 2**16) / 2**16
            )


def viterbi_decode(
    steps: Iterable[np.ndarray], entry_state: int, final_state: int | None
) -> list[int]:
    """Return the state after each step on the most likely path from ``entry_state``.

    The path ends in ``final_state``, or in any state if that is None.
    """
    states = np.arange(len(STATES))
    scores = np.where(states == entry_state, 0.0, -np.inf)
    backpointers = []
    for step in steps:
        candidate_scores = scores[:, None] + step
        backpointers.append(candidate_scores.argmax(axis=0).astype(np.uint8))
        scores = candidate_scores[backpointers[-1], states]
    path = [int(scores.argmax()) if final_state is None else final_state]
    for predecessors in reversed(backpointers[1:]):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def max_plus_product(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of ``steps``: the best path score for each pair of states."""
    return reduce(lambda acc, step: (acc[:, :, None] + step).max(axis=1), steps)


def _transition_weight(style, role, part, next_style, next_role, next_part) -> float:
    weight = _PART_TRANSITIONS[part].get(next_part, 0) * (style in (None, next_style))
    return weight * (
        _ROLE_TRANSITIONS[role][next_role] if next_part == "open" else role == next_role
    )


def _emission_weights(style, role, part) -> np.ndarray:
    kind_weights = dict(_PART_EMISSIONS[part])
    if part == "open":
        kind_weights |= {
            role: _OPENING_EMISSIONS[style]["own"],
            "name": _OPENING_EMISSIONS[style]["name"],
        }
    question_prob = (
        _QUESTION_PROB_BY_ROLE.get(role, _DEFAULT_QUESTION_PROB)
        if part in ("open", "text")
        else _DEFAULT_QUESTION_PROB
    )
    shape_weights = [1 - question_prob, 1 - question_prob, question_prob, question_prob]
    return np.outer(
        [kind_weights.get(kind, 0) for kind in _LINE_KINDS], shape_weights
    ).ravel()


def _normalize_rows(weights) -> np.ndarray:
    return np.asarray(weights) / np.sum(weights, axis=1, keepdims=True)
