"""A weighted grammar for matching abusive clauses, composed of five small transducers.

A lexicon maps words to symbols, in which the threat and insult transducers find matches. The
negation and reported speech transducers downweight matches in their scope, and the target
transducer upweights any clause that addresses someone. The composed transducer scans a text in a
single pass.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.transducers import Arc, Transducer, compose, build_transition_table

# A cue ending in this wildcard matches any word with that prefix.
STEM_MARKER = "*"
STEM_LENGTHS = range(3, 11)

# Common insults in English, German, French and Spanish. Training on labelled data adds more.
INSULTS = """
    asshole bastard bitch clown coward cretin disgusting dumb dumbass fool idiot idiotic idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
    abschaum arschloch depp dummkopf trottel versager
    abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Words for each of the other symbols, in the same four languages.
FUNCTION_WORDS = {
    "violence": "beat burn hurt kill murder punch shoot stab strangle töten tuer matar",
    "intent": "'ll gonna shall should will werde vais voy",
    "intensifier": "absolute complete damn fucking such total utter verdammter sale maldito",
    "target": "you your yourself yourselves dich dir du euch toi tu vous eres tú usted",
    "negation": "'t never no nobody nor not kein keine nicht nie jamais pas nunca",
    "report": "called claimed quoted reported said says wrote sagte schrieb dit écrit dice dijo",
}

# Window sizes in words: a negation's scope, and the maximum distance from violent verb to target.
NEGATION_WINDOW = 4
THREAT_WINDOW = 3

MATCHES = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "weight": pa.float64(),
        }
    )
)

_MATCH_KINDS = ("insult", "threat")
_CLAUSE_ENDS = ("pause", "stop")
_ALPHABET = ("word", "insult", "quote", "unquote", *_CLAUSE_ENDS, *FUNCTION_WORDS)
_TOKEN = re.compile(
    r"(?P<word>[^\W\d_]+|'(?:t|ll)\b)|(?P<pause>[,;:])|(?P<stop>[.!?\n]|\Z)"
    r'|(?P<quote>["“„](?=\w)|«)|(?P<unquote>["“”»])'
)


@dataclass(frozen=True)
class RuleWeights:
    """Multipliers on the grammar's arcs. An insult on its own has a weight of at most 1."""

    threat: float = 2.0
    intended: float = 1.5
    intensified: float = 1.25
    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.25


def threat(weights: RuleWeights) -> Transducer:
    """Build a transducer that tags a violent verb's target as a threat, upweighted by intent."""

    def step(state: tuple[bool, int], symbol: str) -> Arc:
        has_intent, remaining = state
        if symbol in _CLAUSE_ENDS:
            return Arc((False, 0), symbol)
        if symbol == "target" and remaining:
            weight = weights.threat * (weights.intended if has_intent else 1.0)
            return Arc((has_intent, 0), "threat", weight)
        remaining = THREAT_WINDOW if symbol == "violence" else max(remaining - 1, 0)
        return Arc((has_intent or symbol == "intent", remaining), symbol)

    return Transducer((False, 0), step)


def insult(weights: RuleWeights) -> Transducer:
    """Build a transducer that upweights an insult following an intensifier or another insult."""

    def step(is_intensified: bool, symbol: str) -> Arc:
        weight = weights.intensified if is_intensified and symbol == "insult" else 1.0
        return Arc(symbol in ("intensifier", "insult"), symbol, weight)

    return Transducer(False, step)


def negation(weights: RuleWeights) -> Transducer:
    """Build a transducer that downweights matches shortly after a negation in the same clause."""

    def step(remaining: int, symbol: str) -> Arc:
        if symbol == "negation":
            return Arc(NEGATION_WINDOW, symbol)
        weight = weights.negated if remaining and symbol in _MATCH_KINDS else 1.0
        return Arc(
            0 if symbol in _CLAUSE_ENDS else max(remaining - 1, 0), symbol, weight
        )

    return Transducer(0, step)


def build_reported_speech_transducer(weights: RuleWeights) -> Transducer:
    """Build a transducer that downweights quoted or reported matches within a sentence."""

    def step(is_reported: bool, symbol: str) -> Arc:
        weight = weights.reported if is_reported and symbol in _MATCH_KINDS else 1.0
        still_reported = is_reported and symbol not in ("unquote", "stop")
        return Arc(still_reported or symbol in ("report", "quote"), symbol, weight)

    return Transducer(False, step)


def target(weights: RuleWeights) -> Transducer:
    """Build a transducer that upweights the closing arc of a clause that addresses someone."""

    def step(has_target: bool, symbol: str) -> Arc:
        if symbol in _CLAUSE_ENDS:
            return Arc(False, symbol, weights.aimed if has_target else 1.0)
        return Arc(has_target or symbol == "target", symbol)

    return Transducer(False, step)


class Grammar:
    """The composed transducers and their lexicon, with `cues` as the weighted insults."""

    def __init__(self, cues: Mapping[str, float], weights: RuleWeights = RuleWeights()):
        transducers = [
            build(weights)
            for build in (
                threat,
                insult,
                negation,
                build_reported_speech_transducer,
                target,
            )
        ]
        self._arcs = build_transition_table(reduce(compose, transducers), _ALPHABET)
        self._lexicon = {cue: ("insult", weight) for cue, weight in cues.items()}
        for symbol, words in FUNCTION_WORDS.items():
            self._lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        stems = [
            cue.removesuffix(STEM_MARKER) for cue in cues if cue.endswith(STEM_MARKER)
        ]
        self._stem_starts = {stem[: STEM_LENGTHS[0]] for stem in stems}
        triggers = [cue.removesuffix(STEM_MARKER) for cue in cues]
        triggers += FUNCTION_WORDS["violence"].split()
        self._trigger = f"(?:^|[^a-z])(?:{'|'.join(map(re.escape, triggers))})"

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's matched clauses with their code point spans, kinds and weights."""
        lowercased = pc.utf8_lower(texts.fill_null(""))
        # Prefilter: a text with no insult or violent verb cannot match, so skip tokenizing it.
        candidate_mask = pc.match_substring_regex(lowercased, self._trigger).to_pylist()
        matches = [
            list(self._clauses(text.as_py())) if is_candidate else []
            for text, is_candidate in zip(lowercased, candidate_mask)
        ]
        return pa.array(matches, MATCHES)

    def _clauses(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield matched clauses, weighted by their summed matches times the closing arc's weight.

        Identical clauses are deduplicated so that repetition does not amplify a false positive.
        """
        state = 0
        start = None
        kind = None
        total_weight = 0.0
        seen = set()
        for token in _TOKEN.finditer(text.replace("’", "'")):
            symbol, cue_weight = token.lastgroup, 1.0
            if symbol == "word":
                symbol, cue_weight = self._look_up(token[0])
            state, output, arc_weight = self._arcs[state][symbol]
            if start is None:
                start = token.start()
            if output in _MATCH_KINDS:
                kind = "threat" if kind == "threat" else output
                total_weight += cue_weight * arc_weight
            elif output in _CLAUSE_ENDS:
                if kind and (clause := text[start : token.start()]) not in seen:
                    seen.add(clause)
                    yield start, token.start(), kind, total_weight * arc_weight
                start, kind, total_weight = None, None, 0.0

    def _look_up(self, word: str) -> tuple[str, float]:
        if word in self._lexicon:
            return self._lexicon[word]
        if word[: STEM_LENGTHS[0]] in self._stem_starts:
            for length in reversed(STEM_LENGTHS):
                if entry := self._lexicon.get(word[:length] + STEM_MARKER):
                    return entry
        return "word", 1.0
