"""DuckDB SQL fragments shared by several queries.

They favour simplicity, using one row per token or per pair where that is clearest, and share
only the phrase and word lists with the Spark implementation.
"""

from collections.abc import Iterable

from callhouse.rules import AMOUNT_PATTERN, STANDARD_RULES

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
TOKEN = r"[\p{L}\p{N}_]+"

CALL_COLUMNS = """call_id, agent_name, call_timestamp, transcript_text, transcript_length,
    call_duration_seconds"""
FACT_COLUMNS = """call_id, agent_name, call_timestamp, is_conversion, conversion_phrase,
    upsell_amount, upsell_product, sentiment_score, sentiment_confidence, positive_keywords_count,
    negative_keywords_count, transcript_length, call_duration_seconds"""


def quoted(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def word_list(words: Iterable[str]) -> str:
    """Format `words` as a value list for an IN clause."""
    return "(" + ", ".join(map(quoted, words)) + ")"


def phrase_regex(patterns: Iterable[str]) -> str:
    """Build a regex literal that matches any of the rule patterns."""
    return quoted("|".join(patterns).replace(" ", f"{SPACE}+"))


CONVERSION_REGEX = phrase_regex(STANDARD_RULES.conversion_patterns)
UPSELL_REGEX = phrase_regex(STANDARD_RULES.upsell_patterns)
POSITIVE = word_list(STANDARD_RULES.positive_words)
NEGATIVE = word_list(STANDARD_RULES.negative_words)
NEGATIONS = word_list(STANDARD_RULES.negation_words)


def divide_half_up(
    numerator: str, denominator: str, result_type: str = "DECIMAL(5,2)"
) -> str:
    """Divide using integer arithmetic, rounding half away from zero to two decimals."""
    n = f"(({numerator}) * 100)::HUGEINT"
    d = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"((sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})))::DECIMAL(30,0) * 0.01)::{result_type}"


def divide_half_even(numerator: str, denominator: str, result_type: str) -> str:
    """Divide non-negative integers, rounding half to even to two decimals."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif(({denominator})::HUGEINT, 0)"
    half_up = f"(200 * {n} + {d}) // (2 * {d})"
    is_odd_tie = f"(200 * {n}) % (4 * {d}) = {d}"
    return f"(({half_up} - ({is_odd_tie})::INT)::DECIMAL(30,0) * 0.01)::{result_type}"


def count_where(condition: str) -> str:
    """Count the rows that satisfy `condition`."""
    return f"count(*) FILTER (WHERE {condition})"


def percent_where(condition: str) -> str:
    """Compute the percentage of rows that satisfy `condition`."""
    return divide_half_up(f"100 * {count_where(condition)}", "count(*)")


def unicode_lower(text: str) -> str:
    """Lowercase with full Unicode case mapping, where dotted capital I becomes two code points."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def normalize_text(text: str) -> str:
    """Collapse whitespace, remove control characters and trim the result."""
    collapsed = f"regexp_replace(coalesce({text}, ''), '{SPACE}+', ' ', 'g')"
    return rf"trim(regexp_replace({collapsed}, '[\x00-\x1f\x7f-\x9f]', '', 'g'), ' ')"


def pieces(text: str) -> str:
    """Split `text` on spaces, dropping empty strings."""
    return f"regexp_extract_all({text}, '[^ ]+')"


def capitalize_words(text: str) -> str:
    """Normalize `text` and capitalize each word."""
    words = f"list_transform({pieces(normalize_text(text))}, lambda w: upper(w[1]) || {unicode_lower('w[2:]')})"
    return f"coalesce(array_to_string({words}, ' '), '')"


def normalize_agent_name(name: str) -> str:
    """Normalize an agent name for storage, using 'Unknown Agent' if it is null or empty."""
    return f"CASE WHEN {name} <> '' THEN left({capitalize_words(name)}, 100) ELSE 'Unknown Agent' END"


def parse_timestamp(text: str) -> str:
    """Parse a raw timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d?-\d\d?[T ]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS TIMESTAMP) END"""


def seconds_by_words(text: str) -> str:
    """Estimate call duration in seconds from a normalized transcript's word count."""
    return f"trunc(len({pieces(text)})::DOUBLE / 150 * 1.3::DOUBLE * 60)::INT"


def validate_records(records: str, upstream_reason: str = "NULL") -> str:
    """Clean raw records and set `reason` to the first validation check that each one fails."""
    return f"""
        SELECT source_file, received_at, call_id AS raw_id, left(id, 50) AS call_id,
               {normalize_agent_name("agent_name")} AS agent_name, parsed AS call_timestamp,
               text AS transcript_text, length(text)::INT AS transcript_length,
               {seconds_by_words("text")} AS call_duration_seconds,
               coalesce({upstream_reason}, CASE
                   WHEN call_id IS NULL THEN 'missing_call_id'
                   WHEN agent_name IS NULL THEN 'missing_agent_name'
                   WHEN raw_timestamp IS NULL THEN 'missing_timestamp'
                   WHEN transcript_text IS NULL THEN 'missing_transcript_text'
                   WHEN id = '' THEN 'empty_call_id'
                   WHEN parsed IS NULL THEN 'bad_timestamp'
                   WHEN text = '' THEN 'empty_transcript' END) AS reason
        FROM (SELECT *, regexp_replace(call_id, '^{SPACE}+|{SPACE}+$', '', 'g') AS id,
                     {parse_timestamp("raw_timestamp")} AS parsed,
                     {normalize_text("transcript_text")} AS text
              FROM {records})"""


LISTED_FILES = """
    SELECT * FROM call_files
    WHERE starts_with(object_key, 'bronze/') AND ends_with(object_key, '.json')"""


def parse_files(files_query: str) -> str:
    """Parse each file into a raw record, with the first failed file check in `file_reason`.

    DuckDB accepts trailing commas and NaN, so a regex checks for them outside string literals.
    """
    return rf"""
        WITH texts AS (SELECT *, try(decode(payload)) AS text FROM ({files_query})),
        documents AS (
            SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
                regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
                THEN text END::JSON AS doc
            FROM texts)
        SELECT object_key AS source_file, modified_at AS received_at,
               doc ->> 'call_id' AS call_id, doc ->> 'agent_name' AS agent_name,
               doc ->> 'timestamp' AS raw_timestamp, doc ->> 'transcript_text' AS transcript_text,
               CASE WHEN text IS NULL THEN 'bad_encoding'
                    WHEN doc IS NULL THEN 'bad_json'
                    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                    WHEN call_id IS NULL THEN 'missing_call_id'
                    WHEN agent_name IS NULL THEN 'missing_agent_name'
                    WHEN raw_timestamp IS NULL THEN 'missing_timestamp'
                    WHEN transcript_text IS NULL THEN 'missing_transcript_text'
                    WHEN list_distinct(json_type(doc, ['$.call_id', '$.agent_name', '$.timestamp',
                                                       '$.transcript_text'])) <> ['VARCHAR']
                        THEN 'wrong_type' END AS file_reason
        FROM documents"""


PARSED_FILES = parse_files(LISTED_FILES)

REJECTION_STAGE = """CASE WHEN reason IN ('bad_encoding', 'bad_json', 'not_object') THEN 'parse'
    WHEN starts_with(reason, 'missing') THEN 'bronze' ELSE 'silver' END"""

VALIDATED_FILES = validate_records(f"({PARSED_FILES})", "file_reason")
VALIDATED_RECORDS = validate_records("bronze_calls")


def deduplicate_deliveries(validated_query: str, order: str) -> str:
    """Deduplicate valid records by `call_id`, keeping the first according to `order`."""
    return f"""
        SELECT * FROM ({validated_query}) WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY {order}) = 1"""


def silver_after_load(validated_query: str) -> str:
    """Union the existing silver rows with the valid, deduplicated calls not yet in silver."""
    return f"""
        SELECT {CALL_COLUMNS} FROM silver_call_records
        UNION ALL
        SELECT {CALL_COLUMNS} FROM ({deduplicate_deliveries(validated_query, "source_file, received_at")})
        ANTI JOIN silver_call_records USING (call_id)"""


def tokenize_with_positions(
    relation: str, keys: str, text: str, token: str = TOKEN
) -> str:
    """Explode `text` into one row per token, with its position."""
    return f"""
        SELECT {keys}, unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM (SELECT *, regexp_extract_all({unicode_lower(text)}, {quoted(token)}) AS words
              FROM {relation})"""


def keyword_hits(relation: str, keys: str, text: str, token: str = TOKEN) -> str:
    """Select one row per keyword occurrence, with its negation flag and resulting polarity."""
    return f"""
        SELECT *, (word IN {POSITIVE}) <> negated AS positive
        FROM (SELECT *, coalesce(bool_or(word IN {NEGATIONS}) OVER (
                  PARTITION BY {keys} ORDER BY position ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
              ), false) AS negated
              FROM ({tokenize_with_positions(relation, keys, text, token)}))
        WHERE word IN {POSITIVE} OR word IN {NEGATIVE}"""


SENTIMENT_LABEL = """CASE WHEN p + n = 0 THEN 'neutral' WHEN (p - n) / (p + n) > 0.2 THEN 'positive'
    WHEN (p - n) / (p + n) < -0.2 THEN 'negative' ELSE 'neutral' END"""


def score_sentiment(calls: str, hits_query: str | None = None) -> str:
    """Compute each call's sentiment columns from `hits_query`, defaulting to all keyword hits."""
    hits_query = hits_query or keyword_hits(calls, "call_id", "transcript_text")
    return f"""
        SELECT call_id, {SENTIMENT_LABEL} AS sentiment_score,
               (CASE WHEN p + n = 0 THEN 0.5 ELSE least((p + n) * 0.05, 1) END)::DECIMAL(3,2)
                   AS sentiment_confidence,
               p::INT AS positive_keywords_count, n::INT AS negative_keywords_count
        FROM (SELECT call_id, {count_where("positive")} AS p, {count_where("NOT positive")} AS n
              FROM {calls} LEFT JOIN ({hits_query}) USING (call_id) GROUP BY call_id)"""


def conversions(calls: str) -> str:
    """Compute each call's conversion columns."""
    text = unicode_lower("transcript_text")
    return f"""
        SELECT call_id, hit <> '' AS is_conversion, nullif(left(hit, 255), '') AS conversion_phrase,
               CASE WHEN hit = '' THEN 0 ELSE
                   least(0.7 + 0.3 * ((instr({text}, hit) - 1) / length(transcript_text)), 1)
               END::DOUBLE AS confidence
        FROM (SELECT *, regexp_extract({text}, {CONVERSION_REGEX}) AS hit FROM {calls})"""


def extract_nearby_number(start: str, hit: str) -> str:
    """Extract the first number near the match at zero-based offset `start`, or '' if none."""
    window = (
        f"transcript_text[greatest({start} - 100, 0) + 1:{start} + length({hit}) + 100]"
    )
    return f"replace(regexp_extract({window}, '{AMOUNT_PATTERN}'), ',', '')"


def upsells(calls: str) -> str:
    """Compute each call's upsell columns."""
    text = unicode_lower("transcript_text")
    return f"""
        SELECT call_id, try_cast(coalesce(number, '0') AS DECIMAL(10,2)) AS upsell_amount,
               CASE WHEN number IS NOT NULL THEN {capitalize_words("hit")} END AS upsell_product,
               upsell_amount IS NULL AS amount_overflow
        FROM (SELECT *, nullif({extract_nearby_number(f"(instr({text}, hit) - 1)", "hit")}, '') AS number
              FROM (SELECT *, nullif(regexp_extract({text}, {UPSELL_REGEX}), '') AS hit
                    FROM {calls}))"""


def build_fact(calls_query: str) -> str:
    """Build fact rows from `calls_query`, excluding calls whose upsell amount overflows."""
    return f"""
        WITH to_score AS MATERIALIZED ({calls_query})
        SELECT {FACT_COLUMNS} FROM to_score
        JOIN ({conversions("to_score")}) USING (call_id)
        JOIN ({upsells("to_score")}) USING (call_id)
        JOIN ({score_sentiment("to_score")}) USING (call_id)
        WHERE NOT amount_overflow"""


SALES_AGGREGATES = f"""count(*) AS total_calls, {count_where("is_conversion")} AS total_conversions,
    {percent_where("is_conversion")} AS conversion_rate,
    sum(upsell_amount)::DECIMAL(20,2) AS total_upsell_amount"""
IS_POSITIVE = "sentiment_score = 'positive'"
IS_NEGATIVE = "sentiment_score = 'negative'"
IS_NEUTRAL = "sentiment_score = 'neutral'"


def agent_mart(fact: str = "gold_call_analytics") -> str:
    """Aggregate a fact table into the agent mart."""
    return f"""
        SELECT agent_name, {SALES_AGGREGATES},
               {divide_half_up("sum(upsell_amount)", "count(*)", "DECIMAL(10,2)")} AS avg_upsell_per_call,
               {percent_where(IS_POSITIVE)} AS positive_sentiment_pct,
               {percent_where(IS_NEGATIVE)} AS negative_sentiment_pct
        FROM {fact} GROUP BY agent_name"""


def daily_mart(fact: str = "gold_call_analytics") -> str:
    """Aggregate a fact table into the daily mart."""
    mean = divide_half_up(
        "sum(sentiment_confidence)", "count(sentiment_confidence)", "DECIMAL(3,2)"
    )
    return f"""
        SELECT call_timestamp::DATE AS metric_date, {SALES_AGGREGATES}, {mean} AS avg_sentiment_score,
               {count_where(IS_POSITIVE)} AS positive_calls,
               {count_where(IS_NEGATIVE)} AS negative_calls,
               {count_where(IS_NEUTRAL)} AS neutral_calls
        FROM {fact} GROUP BY metric_date"""
