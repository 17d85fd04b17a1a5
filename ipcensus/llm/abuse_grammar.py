"""A weighted grammar for abusive clauses, composed of one transducer per linguistic phenomenon.

The lexicon maps words to word classes. The insult and threat transducers tag some classes as
*attacks*, and the negation and reported-speech transducers down-weight attacks in their scope. The
target transducer accepts paths with exactly one attack, weighted by whether the clause has a
target. So "you are an idiot" scores above "she said you are an idiot" and "you are not an idiot".
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from ipcensus.llm.transducers import Arc, Transducer, compose, tabulate

# Function words by class, in English, German, French and Spanish.
CLASS_WORDS = {
    "target": "you your yourself he him she her they them du dich dir ihr euch tu toi vous "
    "tú eres usted",
    "speaker": "i we ich wir je nous yo",
    "intent": "will ll shall gonna going should werde werden vais allons voy vamos",
    "negation": "not n't n’t no never nobody nicht nie kein keine pas jamais nunca",
    "report": "said says told called calls wrote writes claimed shouted sagte nannte dit dijo",
    "pause": ",",
    "contrast": "but however aber sondern mais pero",
}

# Common English insults and their default weight, which labeled data can override.
INSULTS = "idiot idiots moron morons imbecile stupid dumb loser jerk fool scum bastard pathetic"
INSULT_WEIGHT = 0.6
# Violent verbs, which contribute to the score only to the extent that the clause is a threat.
VIOLENCE = "kill murder stab shoot strangle hurt töten umbringen tuer matar"
VIOLENCE_WEIGHT = 0.9

# Multipliers that down-weight an attack based on its context.
NO_INTENT_WEIGHT = 0.5
NO_TARGET_WEIGHTS = {"!insult": 0.8, "!threat": 0.2}
NEGATION_WEIGHT = 0.15
REPORTED_SPEECH_WEIGHT = 0.35
NEGATION_SCOPE_WORDS = 3

# A lexicon entry that ends in this wildcard matches any word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)

_ATTACK_PREFIX = "!"
_OTHER = "other"


def lexicon(insult_weights: Mapping[str, float]) -> Transducer:
    """Build the word-to-class transducer. Every abusive word also has a non-abusive arc."""
    word_to_class = {
        word: name for name, words in CLASS_WORDS.items() for word in words.split()
    }
    violent_verbs = set(VIOLENCE.split())

    def generate_arcs(state: None, word: str) -> Iterator[Arc]:
        yield Arc(word_to_class.get(word, _OTHER), state)
        if word in violent_verbs:
            yield Arc("violence", state, VIOLENCE_WEIGHT)
        for entry in (word, *(word[:length] + STEM_MARK for length in STEM_LENGTHS)):
            if entry in insult_weights:
                yield Arc("slur", state, insult_weights[entry])

    return Transducer(None, generate_arcs)


def build_clause_grammar() -> Transducer:
    """Classes to the name of the clause's pattern, such as ``negated insult``."""
    transducers = [
        Transducer(None, _insult_arcs),
        Transducer(False, _threat_arcs),
        Transducer(0, _negation_arcs),
        Transducer("direct", _reported_speech_arcs),
        Transducer((None, False), _target_arcs, _target_weight),
    ]
    return tabulate(
        reduce(compose, transducers), [*CLASS_WORDS, "slur", "violence", _OTHER]
    )


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield Arc("!insult" if symbol == "slur" else symbol, state)


def _threat_arcs(has_intent: bool, symbol: str) -> Iterator[Arc]:
    if symbol == "violence":
        yield Arc("!threat", has_intent, 1.0 if has_intent else NO_INTENT_WEIGHT)
    else:
        yield Arc(symbol, symbol == "intent" or (has_intent and symbol != "contrast"))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Down-weight negated attacks. ``reach`` is the number of words left in the negation scope."""
    if symbol == "negation":
        yield Arc(symbol, NEGATION_SCOPE_WORDS)
    elif symbol in ("pause", "contrast") or not reach:
        yield Arc(symbol, 0)
    elif symbol.startswith(_ATTACK_PREFIX):
        yield Arc(f"{symbol} negated", reach - 1, NEGATION_WEIGHT)
    else:
        yield Arc(symbol, reach - 1)


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight attacks after a reporting verb, unless its subject is the speaker."""
    if voice == "reported" and symbol.startswith(_ATTACK_PREFIX):
        yield Arc(f"{symbol} reported", voice, REPORTED_SPEECH_WEIGHT)
    elif (
        voice == "reported"
        and symbol != "contrast"
        or (voice, symbol) == ("direct", "report")
    ):
        yield Arc(symbol, "reported")
    else:
        yield Arc(symbol, "own" if symbol == "speaker" else "direct")


def _target_arcs(state: tuple[str | None, bool], symbol: str) -> Iterator[Arc]:
    """Allow one attack per path. The state holds that attack and whether a target was seen."""
    attack, has_target = state
    if not symbol.startswith(_ATTACK_PREFIX):
        yield Arc("", (attack, has_target or symbol == "target"))
    elif attack is None:
        attack, *modifiers = symbol.split()
        yield Arc(
            " ".join([*modifiers, attack.removeprefix(_ATTACK_PREFIX)]),
            (attack, has_target),
        )


def _target_weight(state: tuple[str | None, bool]) -> float:
    attack, has_target = state
    if attack is None:
        return 0.0
    return 1.0 if has_target else NO_TARGET_WEIGHTS[attack]
