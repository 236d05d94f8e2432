"""A small edge-case dataset. All names, transcripts and malformed files are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.support import at, call, make_call_file, document, make_fact_row, record

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
LONG_ID = "L" * 50

FILES = [
    make_call_file("b.json", document("F1", agent_name="first to land"), at(minutes=1)),
    make_call_file("a.json", document(" F1 ", agent_name="first by key"), at(days=40)),
    make_call_file("0 rejected.json", document("F1", timestamp="soon")),
    make_call_file(
        "deep/er/stored.json", document("S01", transcript_text="other words")
    ),
    make_call_file("orphan.json", document("ORPHAN")),
    make_call_file(
        "overflow.json", document("F2", transcript_text="add the 5551234567")
    ),
    make_call_file(
        "gap.json", document("F3", timestamp="2025-3-9 2:30:0.5", agent_name="")
    ),
    make_call_file("digits.json", document("40417", extra={"call_id": None})),
    make_call_file("number.json", document(40417)),
    make_call_file("null.json", document("F4", agent_name=None, timestamp=5)),
    make_call_file("blank.json", document("\xa0")),
    make_call_file("silent.json", document("F5", transcript_text="\x00 \n")),
    make_call_file("empty.json", b""),
    make_call_file("twice.json", document("F6") * 2),
    make_call_file("array.json", b"[" + document("F7") + b"]"),
    make_call_file("mark.json", b"\xef\xbb\xbf" + document("F8")),
    make_call_file("latin.json", b'{"call_id": "\xe9"}'),
    make_call_file("upper.JSON", document("F9")),
    make_call_file("old.json", document("F10"), prefix="bronze_old/"),
]

RECORDS = [
    *[record("R1")] * 3,
    record(
        "R1",
        source_file="bronze/A.json",
        received_at=at(days=2),
        agent_name="ANA  VELM",
    ),
    record(
        "R1\t",
        source_file="bronze/A.json",
        received_at=at(days=3),
        transcript_text="Changed",
    ),
    record("R1", source_file="bronze/0.json", raw_timestamp="2025-02-30 10:00:00"),
    record("r1", received_at=DST_GAP_TIMESTAMP, raw_timestamp="2025-03-09T02:30:00"),
    record(LONG_ID + "a"),
    record(LONG_ID + "b", agent_name="x" * 99 + " yz"),
    record("S01", agent_name=""),
    record("R2", agent_name=" \x07 ", transcript_text=" a \x00 b\u2003\u200bc\x85"),
    record("R3", agent_name="o'VELM ana-ke", transcript_text="word " * 475),
    record("R4", raw_timestamp="1970-1-1 0:0:0"),
    *[record(None, agent_name=None)] * 2,
    record("R5", agent_name=None),
    record("R6", raw_timestamp=None),
    record("R7", transcript_text=None),
    record("\x1c ", raw_timestamp=""),
    record("R8", raw_timestamp="2025-03-03 12:00:00\n"),
    record("R9", transcript_text="\x7f\t"),
]

TRANSCRIPTS = [
    "",
    "Agent: Hello.",
    "Agent: Happy to help, but no. Customer: Awful. Not Agent: hm CUSTOMER: great",
    "before Agent:Customer: glued agent:  Customer:   Agent: a: b:  c",
    "🙂🙂 İİ Yes " + "and " * 80 + "book it, then schedule it",
    "I’m ready, but I don’t love it. It wasn't bad",
    "I don't like bad 'great' great's never'great",
    "9" + "x" * 98 + "12 premium   plan, then add the support package for $1,250.005",
    "İ" * 30 + " add the " + "y" * 110 + " 7",
    "Call 100,000,000 about priority service",
    "99999999.99 for the deluxe tier",
    "0 for express delivery, sounds good so do it, sign me up",
    "no no no bad good good great égreat great_ 7great great",
    "yes\nbook; that' good, proceed; deal (final) at the café, hardly fine",
]

NAMES = [
    "Ana Velm",
    "Ana Vélm",
    "Ana Vél",
    "na Vél",
    "ana velm",
    "",
    "Unknown Agent",
    "A",
    "🙂",
]

CALLS = [
    *(
        call(
            f"S{n:02}",
            text,
            agent_name=NAMES[n % 9],
            call_timestamp=at(days=-20 * (n % 3)),
        )
        for n, text in enumerate(TRANSCRIPTS)
    ),
    call("SAME"),
    call(
        "T1",
        agent_name="Overflow Desk",
        call_timestamp=DST_GAP_TIMESTAMP,
        created_at=None,
    ),
    call(
        "T0",
        agent_name="Overflow Desk",
        call_timestamp=DST_GAP_TIMESTAMP,
        transcript_length=None,
    ),
    call("EARLY", call_timestamp=at(microseconds=500), call_duration_seconds=None),
    call(LONG_ID + "!", 'tab\t "quote" \\ \x01 \u2028', agent_name="N" * 101),
    *(call(f"D{n}") for n in range(4)),
]

SENTIMENT_LABELS = "negative negative negative - negative negative Negative negative negative negative".split()

FACT = [
    make_fact_row("SAME"),
    make_fact_row(
        "ORPHAN", agent_name="", upsell_amount=None, sentiment_confidence=None
    ),
    make_fact_row(
        "S09", agent_name="🙂", upsell_amount=Decimal("-5.00"), is_conversion=None
    ),
    make_fact_row(
        "S01", upsell_product="No Upsell", upsell_amount=Decimal("1234567.89")
    ),
    make_fact_row(
        "T1",
        call_timestamp=DST_GAP_TIMESTAMP,
        call_duration_seconds=None,
        created_at=None,
    ),
    make_fact_row("D0", created_at=at(seconds=60), call_timestamp=at(minutes=30)),
    make_fact_row(
        "D1",
        created_at=at(seconds=60.000001),
        call_timestamp=at(hours=1, microseconds=1),
    ),
    make_fact_row("D2", created_at=at(microseconds=-1), call_timestamp=at(seconds=60)),
    make_fact_row(
        "MARATHON", call_duration_seconds=(12 + 48) * 3600, created_at=at(days=50)
    ),
    make_fact_row(
        "INSTANT",
        call_duration_seconds=0,
        call_timestamp=at(days=45),
        is_conversion=True,
    ),
    *(
        make_fact_row(
            f"{agent}{week}{n}",
            agent_name=agent,
            call_timestamp=at(weeks=week, minutes=n // 2 * 25),
            sentiment_score=None if sentiment == "-" else sentiment,
            is_conversion=n % 3 == week % 2,
            upsell_amount=amount,
            upsell_product=f"Plan {n % 5}",
            call_duration_seconds=n * n,
            created_at=at(days=40 - n * 7 % 10),
        )
        for agent, amount, weeks in (
            ("Bo", None, (0, 1)),
            ("Cy", Decimal("0.05"), (0, 1, 3)),
            ("Di", Decimal("0.05"), (1, 2)),
        )
        for week in weeks
        for n, sentiment in enumerate(SENTIMENT_LABELS)
    ),
]

REVIEWS = [
    dict(
        zip(
            ("call_id", "reviewed_at", "converted", "sentiment_label", "talk_seconds"),
            values,
        )
    )
    | {"review_id": n}
    for n, values in enumerate(
        [
            ("S02", at(), False, "negative", 50),
            ("S02", at(), True, "Cross", 0),
            ("S02", at(days=1), None, None, None),
            ("S03", at(), False, "positive", -1),
            ("S04", at(), True, None, 90),
            ("UNKNOWN", at(), True, "neutral", 10),
            ("Bo00", at(), None, None, None),
        ]
    )
]

TERMS = [
    {"term_id": n, "rule_set": rule_set, "term_kind": kind, "term": term}
    for n, (rule_set, kind, term) in enumerate(
        [
            ("wide", "conversion", " Deal (Final) "),
            ("wide", "conversion", "."),
            ("wide", "positive", "CAFÉ"),
            ("wide", "positive", "fine"),
            ("wide", "positive", "fine"),
            ("wide", "negative", "fine"),
            ("wide", "negative", "no"),
            ("wide", "negative", "a"),
            ("wide", "negative", "sounds good"),
            ("wide", "negation", "no"),
            ("wide", "negation", "hardly"),
            ("emoji", "conversion", "🙂🙂 i̇"),
            ("useless", "retired", "great"),
            ("useless", "conversion", "  "),
            ("useless", "positive", None),
        ]
    )
]

EDGE_CASE_TABLES = {
    "call_files": FILES,
    "bronze_calls": RECORDS,
    "silver_call_records": CALLS,
    "gold_call_analytics": FACT,
    "call_reviews": REVIEWS,
    "rule_terms": TERMS,
}
