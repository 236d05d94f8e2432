"""Match rule phrases in transcripts and extract nearby monetary amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse import schemas
from callhouse.functions.cleaning import capitalise_words
from callhouse.functions.patterns import (
    build_phrase_regex,
    build_linear_time_regex,
    opening_of,
)
from callhouse.rules import AMOUNT_PATTERN, Rules

# Maximum stored length of a conversion phrase or product name, in code points.
MAX_PHRASE_LENGTH = 255


def normalize_transcript(transcript: Column, rules: Rules) -> Column:
    """Lowercase a transcript for matching and optionally straighten apostrophes. Null becomes empty."""
    transcript = F.coalesce(transcript, F.lit(""))
    if rules.straighten_apostrophes:
        straightened = transcript
        for curly_quote in "‘’":
            straightened = F.replace(straightened, F.lit(curly_quote), F.lit("'"))
        is_ascii = F.octet_length(transcript) == F.length(transcript)
        transcript = F.when(is_ascii, transcript).otherwise(straightened)
    return F.lower(transcript)


def has_match(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether any pattern matches anywhere in the text."""
    return first_match(text, patterns) != ""


def starts_with_match(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether any pattern matches at the start of the text."""
    return text.rlike(r"\A" + build_phrase_regex(patterns))


def first_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the leftmost match, or an empty string if there is none.

    The initial scan stops at the first full match or the first prefix of an open-ended pattern
    whose suffix is missing. Continuing could rescan the rest of the line for every such prefix, so
    the fallback searches for each open-ended pattern separately, once per line.
    """
    open_ended = [pattern for pattern in patterns if opening_of(pattern)]
    first_candidate = F.regexp_extract(
        text, build_phrase_regex([*patterns, *map(opening_of, open_ended)]), 0
    )
    if not open_ended:
        return first_candidate

    remaining_regex = build_phrase_regex(
        [pattern for pattern in patterns if pattern not in open_ended]
    )
    matches = F.array(
        F.regexp_extract(text, remaining_regex, 0),
        *(
            F.regexp_extract(text, build_linear_time_regex(pattern), 1)
            for pattern in open_ended
        ),
    )
    starts = F.transform(
        F.array_remove(matches, ""), lambda match: F.position(match, text)
    )
    leftmost = F.regexp_extract(
        F.substr(text, F.array_min(starts)), build_phrase_regex(patterns), 0
    )

    def resolve_match(candidate: Column) -> Column:
        is_final = (candidate == "") | starts_with_match(candidate, patterns)
        return F.coalesce(F.when(is_final, candidate), leftmost, F.lit(""))

    return F.transform(F.array(first_candidate), resolve_match)[0]


def first_match_offset(text: Column, match: Column) -> Column:
    """Return the zero-based offset of `first_match`, in code points.

    `regexp_instr` counts UTF-16 code units, so its offsets are wrong after an emoji. Searching for
    the matched text is exact, because any earlier occurrence would have matched first.
    """
    return F.position(match, text) - 1


def split_after_matches(text: Column, patterns: Sequence[str]) -> Column:
    """Split the text after each match, left to right, dropping anything after the last match."""
    segment_regex = r"\G(?s:.*?)" + build_phrase_regex(patterns)
    return F.regexp_extract_all(text, F.lit(segment_regex), 0)


def segment_end_offsets(segments: Column) -> Column:
    """Return the end offset of each segment of a text. Segments must be non-empty.

    Flags each segment's last character, since a running sum would copy its array for every segment.
    """
    end_flags = F.transform(
        segments,
        lambda text: F.array_append(
            F.array_repeat(F.lit(False), F.length(text) - 1), True
        ),
    )
    return F.array_compact(
        F.transform(F.flatten(end_flags), lambda is_end, i: F.when(is_end, i + 1))
    )


def context_span(offset: Column, match: Column, window: int) -> tuple[Column, Column]:
    """Return the one-based start and length of a match plus `window` characters on either side."""
    start = F.greatest(offset - window, F.lit(0))
    return start + 1, offset + F.length(match) + window - start


def extract_first_number(text: Column) -> Column:
    """Return the first number in the text without commas, or an empty string if there is none."""
    return F.replace(F.regexp_extract(text, AMOUNT_PATTERN, 0), F.lit(","))


def to_amount(number: Column) -> Column:
    """Cast a numeric string to a monetary amount, returning null if it is empty or overflows."""
    return F.when(number != "", number.try_cast(schemas.AMOUNT))


def product_name(match: Column) -> Column:
    """Convert an upsell match to a title-cased product name, truncated to `MAX_PHRASE_LENGTH`."""
    return F.substring(capitalise_words(match), 1, MAX_PHRASE_LENGTH)
