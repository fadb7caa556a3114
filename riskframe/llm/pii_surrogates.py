"""Generate labelled training examples from an unlabelled corpus by inserting synthetic PII into its passages.

Each entity is introduced once with a context cue and then mentioned without one. Non-PII decoys are repeated in the
same way, so the model can classify the uncued mentions only through its skip edges.
"""

from __future__ import annotations

from random import Random

from riskframe.llm.pii_patterns import Span

# Context cues that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "Name:",
        "signed by",
        "Regards,",
        "patient",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
    ),
    "account": (
        "username:",
        "username",
        "user",
        "login:",
        "account",
        "Benutzer",
        "utilisateur",
        "usuario",
    ),
    "address": ("lives at", "Address:", "ship to", "located at", ""),
    "local_phone": (
        "Tel.",
        "phone:",
        "call",
        "fax",
        "mobile",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
}

# Common given names, which need no cue.
GIVEN_NAMES = (
    "Carlos",
    "Carmen",
    "David",
    "Elizabeth",
    "Emma",
    "Hans",
    "James",
    "Jean",
    "Jennifer",
    "John",
    "José",
    "Julia",
    "Klaus",
    "Linda",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Peter",
    "Pierre",
    "Robert",
    "Sarah",
    "Sophie",
    "William",
)

STREET_KINDS = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #######",
    "0# ## ## ## ##",
)

# (cue, value, kind), where kind is None for non-PII text.
Mention = tuple[str, str, str | None]


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bdfgklmprtvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    return "".join(syllables).capitalize()


def _generate_uncued_mentions(
    word: str, kind: str | None, rng: Random
) -> list[Mention]:
    variants = rng.choices(
        [word, word.upper(), f"{word}s"], [6, 1, 2], k=rng.randint(0, 3)
    )
    return [("", variant, kind) for variant in variants]


def _generate_mentions(rng: Random) -> list[Mention]:
    kind = rng.choices([*CUES, None], [5, 2, 1, 1, 5])[0]
    word = _generate_word(rng)
    username = f"{word.lower()}{rng.randint(1, 9999)}"
    if kind is None:
        decoy = rng.choice(
            [word, word, word, username, str(rng.randint(1, 10 ** rng.randint(1, 8)))]
        )
        first_mention = (
            f"{_generate_word(rng)} {decoy}" if rng.random() < 0.3 else decoy
        )
        return [("", first_mention, None), *_generate_uncued_mentions(decoy, None, rng)]
    cue = rng.choice(CUES[kind])
    if kind == "name":
        given_name = rng.choice(["", _generate_word(rng), rng.choice(GIVEN_NAMES)])
        cue = "" if given_name in GIVEN_NAMES and rng.random() < 0.7 else cue
        return [
            (cue, f"{given_name} {word}".strip(), kind),
            *_generate_uncued_mentions(word, kind, rng),
        ]
    if kind == "account":
        return [(cue, username, kind), *[("", username, kind)] * rng.randint(0, 2)]
    if kind == "address":
        return [
            (
                cue,
                f"{rng.randint(1, 10 ** rng.randint(1, 4))} {word} {rng.choice(STREET_KINDS)}",
                kind,
            )
        ]
    phone_format = rng.choice(PHONE_FORMATS)
    return [
        (
            cue,
            "".join(
                str(rng.randint(0, 9)) if char == "#" else char for char in phone_format
            ),
            kind,
        )
    ]


def insert_surrogates(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert two synthetic PII entities or decoys between the passage's words. Return the text and its PII spans."""
    segments: list[Mention] = [("", word, None) for word in passage.split(" ")]
    for mention in (*_generate_mentions(rng), *_generate_mentions(rng)):
        segments.insert(rng.randint(0, len(segments)), mention)
    output, spans = "", []
    for cue, value, kind in segments:
        output += f"{cue} " if cue else ""
        if kind:
            spans.append((kind, len(output), len(output) + len(value)))
        output += value + (
            rng.choices([" ", ", ", ". "], [7, 1, 1])[0]
            if value not in passage
            else " "
        )
    return output, spans
