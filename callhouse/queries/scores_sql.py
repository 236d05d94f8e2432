"""DuckDB SQL equivalents of the exact (non-approximate) queries in `scores`."""

from callhouse.queries import shared_sql as sql
from callhouse.rules import STANDARD_RULES

_CALLS = "silver_call_records"
_TEXT = sql.unicode_lower("transcript_text")

CONVERSION_DETECT = sql.conversions(_CALLS)

UPSELL_EXTRACT = sql.upsells(_CALLS)

SENTIMENT_ANALYZE = sql.score_sentiment(_CALLS)

SPEAKER_TURNS = """
    SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY piece))::INT AS turn_number,
           lower(tag) AS speaker, trim(said, ' ') AS turn_text
    FROM (SELECT call_id, unnest(texts) AS said, unnest(tags) AS tag,
                 generate_subscripts(texts, 1) AS piece
          FROM (SELECT call_id, ' ' || transcript_text AS text,
                       regexp_split_to_array(text, '(?i) (agent|customer):') AS texts,
                       ['unknown'] || regexp_extract_all(text, '(?i) (agent|customer):', 1) AS tags
                FROM silver_call_records))
    WHERE trim(said, ' ') <> ''"""

_CUSTOMER_TURNS = f"(SELECT * FROM ({SPEAKER_TURNS}) WHERE speaker = 'customer')"
_CUSTOMER_HITS = sql.keyword_hits(_CUSTOMER_TURNS, "call_id, turn_number", "turn_text")

CUSTOMER_SENTIMENT = f"""
    SELECT own.*, whole.sentiment_score AS whole_call_sentiment
    FROM ({sql.score_sentiment(_CALLS, _CUSTOMER_HITS)}) AS own
    JOIN ({SENTIMENT_ANALYZE}) AS whole USING (call_id)"""

AGENT_TALK_SHARE = f"""
    SELECT agent_name, count(DISTINCT call_id) AS total_calls,
           sum(if(speaker = 'agent', words, 0))::BIGINT AS agent_words,
           sum(if(speaker = 'customer', words, 0))::BIGINT AS customer_words,
           {sql.divide_half_up("100 * agent_words", "agent_words + customer_words")} AS agent_share_pct
    FROM silver_call_records
    LEFT JOIN (SELECT *, len({sql.pieces("turn_text")}) AS words FROM ({SPEAKER_TURNS}))
        USING (call_id)
    GROUP BY agent_name"""

_PHRASE_RULES = [
    (family, number, sql.phrase_regex([pattern]))
    for family, patterns in (
        ("conversion", STANDARD_RULES.conversion_patterns),
        ("upsell", STANDARD_RULES.upsell_patterns),
    )
    for number, pattern in enumerate(patterns, start=1)
]
_RULE_NAMES = ", ".join(
    f"('{family}', {number})" for family, number, _ in _PHRASE_RULES
)
_RULE_MATCHES = " UNION ALL ".join(
    f"""SELECT '{family}' AS family, {number} AS rule_number, call_id,
               instr({_TEXT}, regexp_extract({_TEXT}, {regex})) AS position
        FROM silver_call_records WHERE regexp_matches({_TEXT}, {regex})"""
    for family, number, regex in _PHRASE_RULES
)

PHRASE_RULE_HITS = f"""
    SELECT family, rule_number, count(call_id) AS matching_calls,
           {sql.count_where("place = 1")} AS deciding_calls
    FROM (VALUES {_RULE_NAMES}) AS rules(family, rule_number)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY family, call_id
                                            ORDER BY position, rule_number) AS place
               FROM ({_RULE_MATCHES})) USING (family, rule_number)
    GROUP BY family, rule_number"""

UPSELL_MENTIONS = f"""
    WITH RECURSIVE mentions(call_id, transcript_text, mention_number, start_offset, hit) AS (
        SELECT call_id, transcript_text, 0, 0, '' FROM silver_call_records
        UNION ALL
        SELECT call_id, transcript_text, mention_number + 1,
               start_offset + length(hit) + instr(rest, found) - 1, found
        FROM (SELECT *, substr({_TEXT}, start_offset + length(hit) + 1) AS rest,
                     regexp_extract(rest, {sql.UPSELL_REGEX}) AS found
              FROM mentions)
        WHERE found <> '')
    SELECT call_id, mention_number, start_offset, {sql.capitalize_words("hit")} AS upsell_product,
           try_cast({sql.extract_nearby_number("start_offset", "hit")} AS DECIMAL(10,2)) AS amount
    FROM mentions WHERE mention_number > 0"""

SENTIMENT_KEYWORD_EFFECTS = f"""
    SELECT word AS keyword, negated, if(positive, 'positive', 'negative') AS counts_as,
           count(*) AS occurrences, count(DISTINCT call_id) AS calls,
           count(DISTINCT call_id) FILTER (WHERE is_conversion) AS converted_calls
    FROM ({sql.keyword_hits(_CALLS, "call_id", "transcript_text")})
    LEFT JOIN gold_call_analytics USING (call_id) GROUP BY 1, 2, 3"""

_STRAIGHTENED = """(SELECT call_id, regexp_replace(transcript_text, '[‘’]', '''', 'g')
    AS transcript_text FROM silver_call_records)"""
_CONTRACTED_HITS = sql.keyword_hits(
    _STRAIGHTENED, "call_id", "transcript_text", token=f"{sql.TOKEN}('{sql.TOKEN})*"
)

RULE_OPTION_IMPACT = f"""
    SELECT call_id, a.is_conversion AS old_conversion, b.is_conversion AS new_conversion,
           c.sentiment_score AS old_sentiment, d.sentiment_score AS new_sentiment
    FROM ({CONVERSION_DETECT}) AS a
    JOIN ({sql.conversions(_STRAIGHTENED)}) AS b USING (call_id)
    JOIN ({SENTIMENT_ANALYZE}) AS c USING (call_id)
    JOIN ({sql.score_sentiment(_CALLS, _CONTRACTED_HITS)}) AS d USING (call_id)
    WHERE old_conversion <> new_conversion OR old_sentiment <> new_sentiment"""

CUSTOM_RULE_SCORING = f"""
    WITH terms AS (SELECT rule_set, term_kind, nullif({sql.unicode_lower("trim(term, ' ')")}, '') AS term
                   FROM rule_terms),
    pairs AS (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM terms)) AS rule_set
              FROM silver_call_records),
    roles AS (SELECT rule_set, term AS word, list(term_kind) AS kinds FROM terms GROUP BY 1, 2),
    sides AS (
        SELECT call_id, rule_set,
               CASE WHEN 'positive' IN kinds THEN true WHEN 'negative' IN kinds THEN false END
               <> coalesce(bool_or('negation' IN kinds) OVER (
                      PARTITION BY call_id, rule_set ORDER BY position
                      ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), false) AS positive
        FROM ({sql.tokenize_with_positions("pairs", "call_id, rule_set", "transcript_text")})
        LEFT JOIN roles USING (rule_set, word)),
    counts AS (
        SELECT call_id, rule_set, {sql.count_where("positive")} AS p,
               {sql.count_where("NOT positive")} AS n
        FROM pairs LEFT JOIN sides USING (call_id, rule_set) GROUP BY 1, 2),
    sales AS (
        SELECT call_id, rule_set,
               bool_or(term_kind = 'conversion' AND contains({_TEXT}, term)) IS TRUE
                   AS is_conversion
        FROM pairs JOIN terms USING (rule_set) GROUP BY 1, 2)
    SELECT call_id, rule_set, is_conversion, p::INT AS positive_keywords_count,
           n::INT AS negative_keywords_count, {sql.SENTIMENT_LABEL} AS sentiment_score
    FROM sales JOIN counts USING (call_id, rule_set)"""


def _latest_review_sql(label_column: str) -> str:
    return f"""
        SELECT call_id, {label_column} AS heard FROM call_reviews WHERE {label_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY call_id
                                   ORDER BY reviewed_at DESC, review_id DESC) = 1"""


RULE_ACCURACY = f"""
    SELECT measure, actual, predicted, count(*) AS calls,
           {sql.divide_half_up("100 * count(*)", "sum(count(*)) OVER (PARTITION BY measure, actual)")}
               AS share_of_actual
    FROM (SELECT 'conversion', heard::VARCHAR, is_conversion::VARCHAR
          FROM ({CONVERSION_DETECT}) JOIN ({_latest_review_sql("converted")}) USING (call_id)
          UNION ALL
          SELECT 'sentiment', heard, sentiment_score
          FROM ({SENTIMENT_ANALYZE}) JOIN ({_latest_review_sql("sentiment_label")}) USING (call_id)
         ) AS verdicts(measure, actual, predicted)
    GROUP BY 1, 2, 3"""

MISSED_CONVERSION_PHRASES = f"""
    WITH phrases AS (
        SELECT DISTINCT call_id,
               word || ' ' || lead(word) OVER said || ' ' || lead(word, 2) OVER said AS phrase
        FROM ({sql.tokenize_with_positions(_CALLS, "call_id", "transcript_text")})
        WINDOW said AS (PARTITION BY call_id ORDER BY position))
    SELECT phrase, {sql.count_where("heard")} AS missed_calls,
           {sql.count_where("NOT heard")} AS other_calls,
           (row_number() OVER (ORDER BY missed_calls - other_calls DESC, phrase))::INT AS place
    FROM phrases JOIN ({_latest_review_sql("converted")}) USING (call_id)
    JOIN ({CONVERSION_DETECT}) USING (call_id)
    WHERE phrase IS NOT NULL AND NOT is_conversion
    GROUP BY phrase HAVING missed_calls > 0 QUALIFY place <= 50"""

REVIEW_SAMPLE = """
    SELECT call_id, agent_name, sentiment_score, count(*) OVER stratum AS stratum_calls,
           stratum_calls / least(stratum_calls, 3) AS weight
    FROM gold_call_analytics ANTI JOIN call_reviews USING (call_id)
    WINDOW stratum AS (PARTITION BY agent_name, sentiment_score)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(call_id)) <= 3"""
