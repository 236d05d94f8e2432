"""Clean the free-text fields of raw records, count words and estimate call durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse.functions.patterns import WHITE_SPACE

UNKNOWN_AGENT = "Unknown Agent"

# Maximum stored lengths, in code points.
MAX_CALL_ID_LENGTH = 50
MAX_AGENT_NAME_LENGTH = 100

# Speaking rate and pause multipliers for the word- and character-based duration estimates.
WORDS_PER_MINUTE = 150
CHARACTERS_PER_WORD = 5
WORD_PAUSE_FACTOR = 1.3
CHARACTER_PAUSE_FACTOR = 1.2

_CONTROL_CHAR_PATTERN = r"[\x00-\x1f\x7f-\x9f]"


def clean_text(text: Column) -> Column:
    """Collapse whitespace, remove control characters, then trim. Null becomes an empty string.

    Most transcripts are already single-spaced printable ASCII and skip both regex replacements.
    """
    single_spaced = F.regexp_replace(text, f"(?=[^!-~])(?! [!-~]){WHITE_SPACE}+", " ")
    cleaned = F.regexp_replace(single_spaced, _CONTROL_CHAR_PATTERN, "")
    is_clean = text.rlike(r"\A(?>[ -~]*)\z") & ~text.contains("  ")
    return F.coalesce(F.trim(F.when(is_clean, text).otherwise(cleaned)), F.lit(""))


def cleans_to_nothing(text: Column) -> Column:
    """Check whether `clean_text` would be empty, stopping at the first character it would keep."""
    return ~text.rlike(f"[^{WHITE_SPACE}{_CONTROL_CHAR_PATTERN}]")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def clean_call_id(call_id: Column) -> Column:
    """Strip surrounding whitespace from a call ID and truncate it to `MAX_CALL_ID_LENGTH`.

    Printable ASCII IDs without spaces have no padding and skip the expensive regex replacement.
    """
    padding_regex = rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    is_clean = call_id.rlike(r"\A(?>[!-~]*)\z")
    stripped = F.when(is_clean, call_id).otherwise(
        F.regexp_replace(call_id, padding_regex, "")
    )
    return F.substring(stripped, 1, MAX_CALL_ID_LENGTH)


def capitalise_words(text: Column) -> Column:
    """Collapse whitespace and convert each word to title case."""
    return F.initcap(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def clean_agent_name(name: Column) -> Column:
    """Clean an agent name. Null or empty becomes `UNKNOWN_AGENT`; whitespace-only becomes empty."""
    cleaned = F.substring(capitalise_words(clean_text(name)), 1, MAX_AGENT_NAME_LENGTH)
    return F.when(name != "", cleaned).otherwise(UNKNOWN_AGENT)


def word_count(text: Column) -> Column:
    """Count non-empty, space-delimited words. Avoids splitting single-spaced text."""
    trimmed = F.trim(text)
    space_count = F.octet_length(trimmed) - F.octet_length(F.replace(text, F.lit(" ")))
    token_count = F.array_size(F.array_remove(F.split(text, " "), ""))
    return F.when((trimmed != "") & ~text.contains("  "), space_count + 1).otherwise(
        token_count
    )


def seconds_by_words(num_words: Column) -> Column:
    """Estimate call duration from word count. Stored values depend on this order of operations."""
    return (num_words / WORDS_PER_MINUTE * WORD_PAUSE_FACTOR * 60).cast("int")


def seconds_by_characters(num_chars: Column) -> Column:
    """Estimate call duration from the transcript's character count."""
    speech_seconds = (num_chars / CHARACTERS_PER_WORD / WORDS_PER_MINUTE * 60).cast(
        "int"
    )
    return (speech_seconds * CHARACTER_PAUSE_FACTOR).cast("int")
