"""A clause-level grammar for abusive language, composed of five weighted finite-state transducers.

A clause is a sequence of word classes. Each transducer rewrites it symbol by symbol, multiplying its arc weights
and final-state weight. Every ``OFFENCE`` that the composition emits gets the weight of the whole path. The same
word therefore scores higher when it targets someone, lower in reported speech, and zero when negated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

WORD_CLASSES = range(16)
(
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    INTENSIFIER,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    END,
) = WORD_CLASSES[:11]
ADDRESS, SPEAKER, OPINION, SUBORDINATOR, URGING = WORD_CLASSES[11:]
# Symbols emitted only by transducers.
THREAT, OFFENCE, DENIED = range(16, 19)

# Common English, German, French and Spanish words for each class. Training adds insults from labelled text.
WORDS = {
    INSULT: """asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk moron morons scumbag stupid
        arschloch depp dumm dummkopf trottel vollidiot
        abruti connard crétin débile imbécile salaud
        cabrón estúpida estúpido gilipollas idiota imbécil""",
    VIOLENCE: """beat hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        frapper poignarder tuer étrangler
        apuñalar golpear matar pegar""",
    INTENT: "going gonna ll shall wanna want will werde werden allons vais veux quiero vamos voy",
    INTENSIFIER: "absolute complete such total utter verdammter völlig espèce vraiment maldito pedazo",
    TARGET: """her him them your yourself yourselves
        dein deine dich dir euch
        te ton tu vous
        eres ti usted""",
    ADDRESS: "you du toi tú",
    SPEAKER: "i we ich wir je nous yo nosotros",
    OPINION: "believe call calling mean say saying think denke finde glaube crois pense creo pienso",
    SUBORDINATOR: "because if that unless when which dass weil wenn quand que si cuando porque",
    URGING: "go just now please bitte geh va anda",
    PAUSE: "but aber sondern mais pero",
    NEGATION: "never no nobody not kein keine nicht nie niemals jamais ne pas jamás nunca",
    REPORT: """according called claimed quoted reported said says shouted told wrote
        behauptete nannte sagte schrieb
        affirme dit selon traité
        dice dijo llamó según""",
}

# Number of words after a negation that fall within its scope.
SCOPE_WORDS = 3

INTENSIFIED_WEIGHT = 1.25
TARGETED_WEIGHT = 1.5
UNTARGETED_THREAT_WEIGHT = 0.25
REPORTED_SPEECH_WEIGHT = 0.2


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``arc`` maps a state and symbol to the next state, output and weight."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: int) -> tuple[Hashable, int, float]:
            next_state, intermediate, weight = self.arc(states[0], symbol)
            other_next_state, output, other_weight = other.arc(states[1], intermediate)
            return (next_state, other_next_state), output, weight * other_weight

        def composed_final_weight(states: tuple) -> float:
            return self.final(states[0]) * other.final(states[1])

        return Transducer(
            (self.start, other.start), composed_arc, composed_final_weight
        )


@dataclass(frozen=True)
class Grammar:
    """A transducer compiled to lookup tables over its reachable states. State 0 is the start state."""

    arcs: list[list[tuple[int, int, float]]]
    finals: list[float]

    @classmethod
    def of(cls, *transducers: Transducer) -> Grammar:
        """Compose the transducers in order."""
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for next_state, output, weight in (
                composed.arc(state, symbol) for symbol in WORD_CLASSES
            ):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs, [composed.final(state) for state in states])

    def match(self, clause: Sequence[int]) -> tuple[list[int], float]:
        """Return the positions of a clause's offences and its path weight."""
        state, path_weight, offences = 0, 1.0, []
        for position, symbol in enumerate(clause):
            state, output, weight = self.arcs[state][symbol]
            path_weight *= weight
            if output == OFFENCE:
                offences.append(position)
        return offences, path_weight * self.finals[state]


def build_abuse_transducers() -> list[Transducer]:
    """Build the negation, threat, insult, target and reported speech transducers, in the order they are applied."""
    return [
        Transducer((0, False), _negation_arc),
        Transducer("opening", _threat_arc),
        Transducer("plain", _insult_arc),
        Transducer(frozenset(), _target_arc, _target_final_weight),
        Transducer(
            ("own words", False), _reported_speech_arc, _reported_speech_final_weight
        ),
    ]


def build_abuse_grammar() -> Grammar:
    """Compose the transducers from ``build_abuse_transducers`` into a grammar."""
    return Grammar.of(*build_abuse_transducers())


def _negation_arc(
    state: tuple[float, bool], symbol: int
) -> tuple[tuple[float, bool], int, float]:
    """Mark negated words as ``DENIED``: "you are not stupid", "I don't want to hurt you".

    A negated opinion extends the scope to the next pause: "I don't think that you are an idiot". Otherwise negation
    never covers name-calling: "no you idiot". The state is (words left in scope, whether someone was just addressed).
    """
    scope_left, is_addressed = state
    is_name_calling = is_addressed and symbol == INSULT and scope_left < math.inf
    output = (
        DENIED
        if scope_left and symbol in (INSULT, VIOLENCE, INTENT) and not is_name_calling
        else symbol
    )
    scope_left = {
        NEGATION: SCOPE_WORDS,
        PAUSE: 0,
        OPINION: scope_left and math.inf,
    }.get(symbol, max(scope_left - 1, 0))
    return (
        (scope_left, symbol == ADDRESS or (is_addressed and symbol == INTENSIFIER)),
        output,
        1.0,
    )


def _threat_arc(state: str, symbol: int) -> tuple[str, int, float]:
    """Mark violence as ``THREAT`` in a clause-initial imperative or after an intent word. "Frosts kill" is neither.

    Intent applies to all verbs up to a pause, a negation or a subordinate clause: "I will find you and then kill you".
    """
    output = THREAT if symbol == VIOLENCE and state != "telling" else symbol
    if symbol == INTENT:
        return "intending", output, 1.0
    if symbol in (PAUSE, QUOTE, END) or (state, symbol) == ("opening", URGING):
        return "opening", output, 1.0
    return (
        (
            "intending"
            if state == "intending" and symbol not in (NEGATION, SUBORDINATOR)
            else "telling"
        ),
        output,
        1.0,
    )


def _insult_arc(state: str, symbol: int) -> tuple[str, int, float]:
    """Mark every insult as ``OFFENCE``. The first one directly after an intensifier boosts the clause weight."""
    output = OFFENCE if symbol == INSULT else symbol
    if state == "primed" and symbol == INSULT:
        return "raised", output, INTENSIFIED_WEIGHT
    return (
        state if state == "raised" else "primed" if symbol == INTENSIFIER else "plain",
        output,
        1.0,
    )


def _target_arc(seen: frozenset, symbol: int) -> tuple[frozenset, int, float]:
    """Track whether the clause has a target, before or after the abuse, and rewrite ``THREAT`` to ``OFFENCE``."""
    tracked = {TARGET if symbol == ADDRESS else symbol} & {TARGET, THREAT, OFFENCE}
    return seen | tracked, OFFENCE if symbol == THREAT else symbol, 1.0


def _target_final_weight(seen: frozenset) -> float:
    return (
        TARGETED_WEIGHT
        if TARGET in seen
        else UNTARGETED_THREAT_WEIGHT if seen == {THREAT} else 1.0
    )


def _reported_speech_arc(
    state: tuple[str, bool], symbol: int
) -> tuple[tuple[str, bool], int, float]:
    """Track whether any offence is the author's own, i.e. neither after a reporting verb nor in quotation marks.

    A quotation directly after the verb delimits the reported speech. Indirect speech runs to the end of the clause.
    First-person reports are still attributed to the author: "I said I will kill you".
    """
    speech_mode, has_own_offence = state
    if (speech_mode, symbol) in (("own words", SPEAKER), ("speaker", REPORT)):
        return ("speaker", has_own_offence), symbol, 1.0
    speech_mode = "own words" if speech_mode == "speaker" else speech_mode
    if symbol == QUOTE and speech_mode != "reported":
        speech_mode = "own words" if speech_mode == "quoted" else "quoted"
    elif symbol == REPORT and speech_mode == "own words":
        speech_mode = "announced"
    elif symbol != PAUSE and speech_mode == "announced":
        speech_mode = "reported"
    return (
        (
            speech_mode,
            has_own_offence or (speech_mode, symbol) == ("own words", OFFENCE),
        ),
        symbol,
        1.0,
    )


def _reported_speech_final_weight(state: tuple[str, bool]) -> float:
    _, has_own_offence = state
    return 1.0 if has_own_offence else REPORTED_SPEECH_WEIGHT
