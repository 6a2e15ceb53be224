"""Default English word lists, used when a college does not supply its own.

They were written for this library, and the weights are estimates, not measurements.
"""

from __future__ import annotations

RISK_CUES = (
    "absent, anxious, arrears, at risk, behind, burnout, debt, drop out, exhausted, fail, "
    "financial, homesick, illness, isolated, missed, no contact, overwhelmed, probation, quit, "
    "stress, struggl, suspended, warning, withdraw"
).split(", ")
POSITIVE_CUES = (
    "ahead, caught up, confident, distinction, enjoy, excellent, improv, on track, organised, "
    "progress, scholarship, settled, thriving"
).split(", ")

_WORDS_BY_KIND_AND_WEIGHT = {
    ("valence", 3.0): "brilliant excellent great outstanding thriving",
    (
        "valence",
        2.0,
    ): "confident enjoys good happy improved improving motivated proud strong",
    ("valence", 1.0): "better calm fine hopeful interested settled steady well",
    ("valence", -1.0): "absent concerned difficult late missed tired unsure weak",
    (
        "valence",
        -2.0,
    ): "anxious bad failed failing lonely poor stressed struggling unhappy worried",
    ("valence", -3.0): "crisis depressed hopeless miserable terrible",
    ("booster", 0.3): "deeply extremely highly really seriously very",
    ("booster", -0.3): "barely occasionally slightly somewhat",
    ("negator", -0.75): "cannot neither never no nor not without",
}
SENTIMENT_LEXICON = [
    (word, kind, weight)
    for (kind, weight), words in _WORDS_BY_KIND_AND_WEIGHT.items()
    for word in words.split()
]

# Valence overrides for phrases whose sentiment differs from that of their individual words.
IDIOMS = {
    "better late than never": 0.8,
    "ill at ease": -1.8,
    "lost interest": -2.4,
    "over the moon": 3.0,
    "under the weather": -1.5,
    "yeah right": -2.0,
}
