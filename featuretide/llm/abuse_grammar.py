"""A weighted finite-state grammar for detecting abusive clauses, composed of five small transducers.

The input is the sequence of token classes in a line. When a token completes an insult or threat, the grammar emits
a weighted pattern label such as "negated aimed insult". All other token classes pass through unchanged.
"""

from __future__ import annotations

from functools import cache, reduce

from featuretide.llm.transducers import Arc, Transducer

# Cue words and punctuation by token class, in English, German, French and Spanish. Any other token has the class
# "word", unless the lexicon lists it as "abuse".
CUES = {
    "violence": "kill murder hurt stab shoot strangle punch beat töte töten schlage tuer frapper matar matarte golpear",
    "intent": "i'll we'll will gonna going werde vais voy",
    "target": "you you're your yourself u ur du dich dir dein tu toi te vous eres usted",
    "negation": "not no never don't doesn't isn't aren't wasn't won't wouldn't nicht kein keine nie pas jamais nunca",
    "report": "said says called calls wrote told shouted quoted according sagte nannte dit traité dijo llamó",
    "quote": '"',
    "pause": ", ;",
    "stop": ". ! ?",
}
ALPHABET = ("word", "abuse", *CUES)
PATTERN_ENDINGS = ("insult", "threat")

# Number of tokens a cue stays active for. A "pause" or "stop" token closes the window early.
CUE_WINDOW = 4
NEGATION_WINDOW = 4
OBJECT_WINDOW = 2

# Context multipliers applied to a match's weight.
REPEATED_INSULT_WEIGHT = 1.25
TARGETED_WEIGHT = 2.0
STATED_INTENT_WEIGHT = 2.5
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.2


def is_pattern(symbol: str) -> bool:
    return symbol.endswith(PATTERN_ENDINGS)


@cache
def grammar() -> list[list[tuple[int, str, float]]]:
    """Compose the five transducers and return the transition table over `ALPHABET`."""
    cascade = [
        Transducer(False, _insult_transition),
        Transducer((0, 0, 0), _threat_transition),
        Transducer(0, _target_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    ]
    return reduce(Transducer.then, cascade).table(ALPHABET)


def _advance_cue_window(left: int, symbol: str, cue: str, window_size: int) -> int:
    if symbol == cue:
        return window_size
    return 0 if symbol in ("pause", "stop") else max(left - 1, 0)


def _insult_transition(after_abuse: bool, symbol: str) -> Arc:
    """Label an abusive word as an insult, upweighting it if it directly follows another."""
    if symbol == "abuse":
        return True, "insult", REPEATED_INSULT_WEIGHT if after_abuse else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[int, int, int], symbol: str) -> Arc:
    """Label a violence cue followed by a target as a threat. Stated intent upweights it and allows either order."""
    intent, violence, target = state
    if (symbol == "target" and violence) or (
        symbol == "violence" and intent and target
    ):
        return (0, 0, 0), "threat", STATED_INTENT_WEIGHT if intent else 1.0
    next_state = (
        _advance_cue_window(intent, symbol, "intent", CUE_WINDOW),
        _advance_cue_window(violence, symbol, "violence", OBJECT_WINDOW),
        _advance_cue_window(target, symbol, "target", CUE_WINDOW),
    )
    return next_state, symbol, 1.0


def _target_transition(left: int, symbol: str) -> Arc:
    """Label an insult as "aimed" and upweight it if it falls within the window of a second-person cue."""
    is_targeted = left and symbol == "insult"
    return _advance_cue_window(left, symbol, "target", CUE_WINDOW), *(
        ("aimed insult", TARGETED_WEIGHT) if is_targeted else (symbol, 1.0)
    )


def _negation_transition(left: int, symbol: str) -> Arc:
    """Downweight matches in a negation window. Matches do not advance the window, so a whole run is negated."""
    if left and is_pattern(symbol):
        return left, f"negated {symbol}", NEGATION_WEIGHT
    return _advance_cue_window(left, symbol, "negation", NEGATION_WINDOW), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight a match as reported speech if it is quoted or follows a reporting verb in the same sentence."""
    in_report, in_quotes = state
    if (in_report or in_quotes) and is_pattern(symbol):
        return state, f"reported {symbol}", REPORTED_SPEECH_WEIGHT
    return (
        (
            symbol == "report" or (in_report and symbol != "stop"),
            in_quotes != (symbol == "quote"),
        ),
        symbol,
        1.0,
    )
