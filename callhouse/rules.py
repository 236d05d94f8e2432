"""Business rules for scoring transcripts."""

import json
from dataclasses import dataclass

# Phrases indicating that a customer agrees to buy.
CONVERSION_PATTERNS = (
    "yes.*(book|appointment|schedule)",
    "sign me up",
    "let'?s (proceed|move forward)",
    "i('ll|'d|'m) (take|buy|purchase)",
    "(sounds?|that's?) (perfect|great|good).*(do it|proceed)",
    "i'm (ready|interested|in)",
    "count me in",
    "let's get started",
    "i want (to|it)",
    "go ahead",
)

# Phrases that identify an upsell.
UPSELL_PATTERNS = (
    "(premium|deluxe|pro) (package|version|tier|plan)",
    "(extended|additional) (warranty|coverage|protection)",
    "(upgrade|add|include) (to|the)",
    "(extra|additional) (features?|services?)",
    "(express|priority) (delivery|shipping|service)",
    "(maintenance|support) (plan|package)",
    "insurance (package|coverage)",
    "installation service",
)

# A monetary amount: digits with optional thousands separators and cents.
AMOUNT_PATTERN = r"[0-9]+(,[0-9]{3})*(\.[0-9]{2})?"

# Sentiment lexicon: positive words, negative words, and negations that flip their polarity.
POSITIVE_WORDS = """
    excellent fantastic great wonderful amazing perfect outstanding impressive satisfied happy
    helpful professional recommend pleased delighted love best awesome brilliant superb
"""
NEGATIVE_WORDS = """
    terrible horrible awful disappointed frustrated unacceptable poor bad worst angry
    upset unsatisfied ridiculous waste useless unprofessional rude incompetent disgusted pathetic
"""
NEGATION_WORDS = """
    not no never neither nor cannot
    don't doesn't didn't won't wouldn't shouldn't couldn't can't
"""


@dataclass(frozen=True)
class Rules:
    """Transcript scoring configuration. Defaults to the standard rules.

    Patterns are regular expressions over the lowercased transcript, without anchors or
    lookarounds. A space matches any run of whitespace and `.` matches anything but a line feed.
    The leftmost match wins, with ties broken by pattern order.

    Words are matched case-insensitively against whole tokens. An apostrophe ends a token, so the
    listed contractions only act as negations when `keep_contractions` is set.
    """

    conversion_patterns: tuple[str, ...] = CONVERSION_PATTERNS
    upsell_patterns: tuple[str, ...] = UPSELL_PATTERNS
    positive_words: tuple[str, ...] = tuple(POSITIVE_WORDS.split())
    negative_words: tuple[str, ...] = tuple(NEGATIVE_WORDS.split())
    negation_words: tuple[str, ...] = tuple(NEGATION_WORDS.split())
    # Number of characters on either side of an upsell phrase to search for its amount.
    amount_window: int = 100
    # Number of tokens after a negation whose polarity is flipped.
    negation_reach: int = 2
    # Normalise curly single quotes to ASCII apostrophes.
    straighten_apostrophes: bool = False
    # Treat an apostrophe between two token characters as part of the token.
    keep_contractions: bool = False

    def __post_init__(self) -> None:
        if self.amount_window < 0 or self.negation_reach < 1:
            raise ValueError(
                "amount_window must be at least 0 and negation_reach at least 1"
            )

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Build rules from a JSON object of overrides to the default fields."""
        overrides = json.loads(text).items()
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in overrides}
        )


STANDARD_RULES = Rules()
