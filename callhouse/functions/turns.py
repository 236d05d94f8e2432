"""Parse speaker turns from transcripts tagged with `Agent:` or `Customer:` (case-insensitive)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEAKERS = ("agent", "customer")

_SPEAKER_TAG_PATTERN = f"(?i:{'|'.join(SPEAKERS)}):"


def split_tagged_turns(transcript: Column) -> Column:
    """Split a transcript into non-empty turns, preserving their order and any speaker tags."""
    segments = F.split(transcript, f" (?={_SPEAKER_TAG_PATTERN})")
    return F.filter(
        segments, lambda segment: ~segment.rlike(rf"\A(?:{_SPEAKER_TAG_PATTERN})? *\z")
    )


def turn_count(transcript: Column) -> Column:
    """Count the turns in `split_tagged_turns` without splitting. Only checks for tags at colons."""
    non_empty_turn_regex = (
        rf":(?<= {_SPEAKER_TAG_PATTERN})(?! *+(?:\z|(?<= ){_SPEAKER_TAG_PATTERN}))"
    )
    return F.regexp_count(
        F.concat(F.lit(f" {SPEAKERS[0]}: "), transcript), F.lit(non_empty_turn_regex)
    )


def speaker(tagged_turn: Column) -> Column:
    """Return the turn's speaker: `agent`, `customer`, or `unknown` for text before the first tag."""
    tag = F.lower(F.substring_index(tagged_turn, ":", 1))
    return F.when(tagged_turn.rlike(rf"\A{_SPEAKER_TAG_PATTERN}"), tag).otherwise(
        "unknown"
    )


def turn_text(tagged_turn: Column) -> Column:
    """Return the turn's trimmed text without its speaker tag."""
    return F.trim(F.regexp_replace(tagged_turn, rf"\A{_SPEAKER_TAG_PATTERN}", ""))


def extract_speaker_turns(lower_text: Column, role: str) -> Column:
    """Extract the untrimmed turns for `role`, one of `SPEAKERS`, from a lowercased transcript."""
    (other_role,) = set(SPEAKERS) - {role}
    segments = F.split(F.concat(F.lit(" "), lower_text), f" {role}:")
    role_segments = F.filter(segments, lambda _, index: index > 0)
    return F.transform(
        role_segments, lambda segment: F.substring_index(segment, f" {other_role}:", 1)
    )


def extract_untagged_prefix(lower_text: Column) -> Column:
    """Return the text before the first tag of a lowercased transcript, or all of it if untagged."""
    prefix = F.concat(F.lit(" "), lower_text)
    for role in SPEAKERS:
        prefix = F.substring_index(prefix, f" {role}:", 1)
    return prefix


def concat_turns(turn_texts: Column, gap_tokens: int = 0) -> Column:
    """Concatenate turns into one string, separated by `gap_tokens` padding tokens."""
    return F.array_join(turn_texts, " " + "_ " * gap_tokens)


def extract_speaker_text(lower_text: Column, role: str, gap_tokens: int = 0) -> Column:
    """Extract a speaker's turns and concatenate them into one string."""
    return concat_turns(extract_speaker_turns(lower_text, role), gap_tokens)
