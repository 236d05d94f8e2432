"""Test the conversion, upsell and sentiment rules. All transcripts are synthetic."""

import random
import re
import time
from decimal import Decimal

import pytest

from callhouse.functions import phrases
from callhouse.operators import scoring
from callhouse.queries import scores, scores_sql
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.sources.dataset import RULE_TERMS
from callhouse.storage.warehouse import FACT, SILVER
from callhouse.tuning import hits, word_lists
from tests.awkward_tables import TERMS
from tests.support import (
    assert_same_rows,
    call,
    apply_column_function,
    make_dataframe,
    get_query_plan,
    run_sql,
    to_tuples,
    write_dataset,
)


def score(spark, texts, *columns, rules=STANDARD_RULES) -> dict:
    calls = make_dataframe(spark, SILVER, [call(text, text) for text in texts])
    rows = to_tuples(scoring.score_calls(calls, rules).select("call_id", *columns))
    return {
        text: values[0] if len(values) == 1 else tuple(values) for text, *values in rows
    }


def test_conversion_phrases(spark):
    cases = {
        "Yes, book the appointment now": "yes, book the appointment",
        "Yes\nbook": None,
        "Yes\rbook": "yes\rbook",
        "SIGN \u2003ME\tUP": "sign \u2003me\tup",
        "Lets move forward": "lets move forward",
        "I'd like to move forward": None,
        "I'd purchase two": "i'd purchase",
        "That's good, do it": "that's good, do it",
        "That good, do it": None,
        "I'm inquiring": "i'm in",
        "I’m ready": None,
        "Discount me in full": "count me in",
        "Let's get started": "let's get started",
        "A taxi  want item": "i  want it",
        "Go ahead, sign me up": "go ahead",
        "yes" + "!" * 300 + "book": "yes" + "!" * 252,
    }
    assert score(spark, cases, "conversion_phrase") == cases


def test_repeated_phrase_prefixes_do_not_cause_excessive_backtracking(spark):
    cases = {
        "book " + "yes " * 100_000 + "go ahead": "go ahead",
        "sounds good " * 50_000: None,
        "sounds  good " * 50_000: None,
        "do it "
        + "that's\t\u2003great" * 50_000
        + "sound \n good do it": "sound \n good do it",
        "yes" * 100_000 + " " * 100_000 + "\nyesbook": "yesbook",
        "sounds good sounds\ngood, proceed": "sounds\ngood, proceed",
        "yes yes\nyes book": "yes book",
    }
    start_time = time.monotonic()
    actual = score(spark, cases, "conversion_phrase")
    assert [actual[text] for text in cases] == list(cases.values())
    assert time.monotonic() - start_time < 20


def test_confidence_counts_code_points(spark):
    calls = make_dataframe(spark, SILVER, [call("C", "🙂🙂go ahead")])
    assert scoring.with_conversion(calls).first().confidence == pytest.approx(
        0.7 + 0.3 * 2 / 10
    )


def test_upsells(spark):
    no_upsell = (Decimal(0), None, False)
    cases = {
        "Add the extended warranty for $1,250.00": (Decimal(1250), "Add The", False),
        "PRO   PLAN at 49.99": (Decimal("49.99"), "Pro Plan", False),
        "I paid $20 before; upgrade to pro for $80": (Decimal(20), "Upgrade To", False),
        "additional coverage 1234.5": (Decimal(1234), "Additional Coverage", False),
        "extra features $1,50": (Decimal(1), "Extra Features", False),
        "installation service for 0": (Decimal(0), "Installation Service", False),
        "insurance package 000000000007": (Decimal(7), "Insurance Package", False),
        "Express delivery please": no_upsell,
        "support plan" + " " * 99 + "75": (Decimal(7), "Support Plan", False),
        "support plan" + " " * 100 + "75 add the 5": no_upsell,
        "🙂" * 50
        + "75"
        + "🙂" * 99
        + "support plan": (Decimal(5), "Support Plan", False),
        "priority service 99999999.99": (
            Decimal("99999999.99"),
            "Priority Service",
            False,
        ),
        "priority service 100000000": (None, "Priority Service", True),
        "priority service " + "9" * 80: (None, "Priority Service", True),
    }
    assert (
        score(spark, cases, "upsell_amount", "upsell_product", "amount_overflow")
        == cases
    )


def test_keyword_counts(spark):
    cases = {
        "Excellent and helpful.": (2, 0, "positive"),
        "not happy": (0, 1, "negative"),
        "No. Customer: terrible": (1, 0, "positive"),
        "not at all happy": (1, 0, "positive"),
        "not never bad bad bad": (2, 1, "positive"),
        "I don't love it": (1, 0, "positive"),
        "great great great bad bad": (3, 2, "neutral"),
        "greatest égreat 𝐀great great𝐀 great_ 2great knot bad": (0, 1, "negative"),
        "🙂great🙂 éno great": (2, 0, "positive"),
        "no " * 40_000 + "good" + " bad" * 3: (1, 2, "negative"),
    }
    columns = ("positive_keywords_count", "negative_keywords_count", "sentiment_score")
    assert score(spark, cases, *columns) == cases


def test_sentiment_confidence(spark):
    cases = {"Okay.": Decimal("0.5"), "bad": Decimal("0.05"), "bad " * 21: Decimal(1)}
    assert score(spark, cases, "sentiment_confidence") == cases


def test_rules_can_be_overridden_from_json(spark):
    rules = Rules.from_json(
        """{"conversion_patterns": ["it's a deal"], "upsell_patterns": [], "negation_reach": 3,
            "straighten_apostrophes": true, "keep_contractions": true}"""
    )
    text = "It’s a deal, add the 5, but I don’t at all love it"
    columns = ("conversion_phrase", "upsell_product", "sentiment_score")
    assert score(spark, [text], *columns, rules=rules) == {
        text: ("it's a deal", None, "negative")
    }
    with pytest.raises(ValueError):
        Rules(negation_reach=0)


@pytest.mark.parametrize(
    "patterns",
    [
        ["abc", "a b", "ba c"],
        ["abc?", "cab"],
        ["a(b|cc)a", "(ab|ba) c"],
        ["(abc|cab)?ba"],
        ["abc|b"],
        ["(abc?|cba)a"],
        ["abca*", "(a(b|c)|cc)b"],
        ["[ab]c", "bcb{0,2}"],
        ["a.*c", "bb"],
        ["(ab?|c) (a|ab).*(b c|cc)"],
        ["a a.*b"],
        ["(a|a b).*c"],
        ["(abc|b).*c", "a.*b.*a", "ca"],
        ["a.*b|c"],
    ],
)
def test_regex_lookarounds_do_not_change_matches(spark, patterns):
    rng = random.Random(5)
    alphabet = "aaaabbcc   \n\u3000"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(24))) for _ in range(20_000)]
    reference_regex = re.compile("|".join(patterns).replace(" ", r"\s+"))
    expected = [
        match[0] if (match := reference_regex.search(text)) else "" for text in texts
    ]
    assert (
        apply_column_function(
            spark, lambda text: phrases.first_match(text, patterns), texts
        )
        == expected
    )


@pytest.fixture(scope="module")
def word_salad_dir(tmp_path_factory) -> str:
    words = """Agent: customer: CUSTOMER: yes book go ahead I I'm I’m want to it in add the pro plan
        no not nor don't don’t great BAD best rude fine hardly a café İ 🙂 𝐀 _ 12 1,000.50
        123456789 sounds good do proceed""".split() + [
        "x" * 60,
        "add the",
        "go ahead",
    ]
    separators = [*" " * 14, "", "  ", ". ", "'", "-", "\n", "\xa0"]
    rng = random.Random(11)
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(30))
        )
        for _ in range(4_000)
    )
    tables = {
        SILVER: [call(f"C{n}", text) for n, text in enumerate(texts)],
        RULE_TERMS: TERMS,
    }
    return write_dataset(tmp_path_factory.mktemp("salad"), tables)


@pytest.mark.parametrize(
    "name",
    """conversion_detect upsell_extract sentiment_analyze speaker_turns customer_sentiment
    agent_talk_share phrase_rule_hits upsell_mentions sentiment_keyword_effects rule_option_impact
    custom_rule_scoring""".split(),
)
def test_scoring_matches_sql_on_random_transcripts(spark, word_salad_dir, name):
    expected = run_sql(word_salad_dir, getattr(scores_sql, name.upper()))
    assert_same_rows(getattr(scores, name)(spark, word_salad_dir), expected)


@pytest.mark.parametrize("count", [3, 13, 50])
def test_multiple_word_lists_are_scored_in_one_scan(spark, capsys, monkeypatch, count):
    templates = {
        "conversion": "deal {}!",
        "positive": "up{}",
        "negative": "down{}",
        "negation": "no{}",
    }
    terms = [
        {
            "term_id": 0,
            "rule_set": f"{number:02}",
            "term_kind": kind,
            "term": term.format(number),
        }
        for number in range(count)
        for kind, term in templates.items()
    ]
    calls = make_dataframe(
        spark, SILVER, [call("C", "UP0 up0 down0, no1 so up1 no2 x y up2. Ideal 1!")]
    )
    scored = word_lists.score_with_word_lists(
        calls, make_dataframe(spark, RULE_TERMS, terms)
    )
    assert [row[2:] for row in sorted(to_tuples(scored))] == [
        (False, 2, 1, "positive"),
        (True, 0, 1, "negative"),
        (False, 1, 0, "positive"),
        *[(False, 0, 0, "neutral")] * (count - 3),
    ]
    assert not re.search("Exchange|Join|explode", get_query_plan(scored, capsys))

    monkeypatch.setattr(word_lists, "MAX_LISTS", count - 1)
    with pytest.raises(ValueError, match="at most"):
        word_lists.score_with_word_lists(
            calls, make_dataframe(spark, RULE_TERMS, terms)
        )


def test_capitalised_keyword_keeps_its_polarity(spark):
    calls = make_dataframe(spark, SILVER, [call("C", "great")])
    rules = Rules(positive_words=("Great",))
    effects = hits.keyword_effects(calls, make_dataframe(spark, FACT, []), rules)
    assert to_tuples(effects.select("keyword", "counts_as")) == [("great", "positive")]
