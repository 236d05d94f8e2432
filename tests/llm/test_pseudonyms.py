"""Tests for PII pseudonymization. All addresses, numbers, dates and credentials are synthetic."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from callhouse.llm.feistel import FEISTEL_ROUNDS, permute_values
from callhouse.llm.pseudonyms import SECRET_CONF_KEY, pseudonymize, get_session_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    values,
    with_conflicting_columns,
)
from tests.support import get_query_plan

PII_EXAMPLES = {
    "Zoé.Velm+7@mail.example.com": "email",
    "İpek.Weiß@example.org": "email",
    'token = "0123456789abcdef0123"': "credential",
    "AKIA" + "MADEUP00" * 2: "credential",
    "AKIA" + "MADEUPXY" * 2: "credential",
    "ghp_" + "madeUp0" * 5: "credential",
    "Bearer " + "madeUp0" * 3: "credential",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "3056 930902 5904": "card",
    "2223003122003222": "card",
    "5555 5555 5555 4444": "card",
    "123-45-6789": "social_security",
    "203.0.113.77": "ip_address",
    "1999-12-31": "date",
    "31.12.1999": "date",
    "December 31, 1999": "date",
    "+1 (017) 555-0142": "phone",
    "017-555-0142": "phone",
    "(017) 555 0142": "phone",
    "+44 20 7946 0958": "phone",
}
NON_PII_EXAMPLES = """4111111111111112 DE89370400440532013001 666-45-6789 123-00-6789 256.1.1.1 1.02.3.4
    1.2.3.4.5 2023-02-29 13/13/2020 1850-01-01 Maybe 3, 2001 x4111111111111111 user@host
    version 4.0. +1 2 password: required, the years 2013 2014 2015 2022, sk-learn2024"""


def shape(text: str) -> str:
    return re.sub(r"[a-zà-þ]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    rows = records(
        pseudonymize(documents(spark, [f"({value})." for value in PII_EXAMPLES]), "k")
    )
    assert [[item["kind"] for item in row["pseudonyms"]] for row in rows] == [
        [kind] for kind in PII_EXAMPLES.values()
    ]
    return {value: row["text"][1:-2] for value, row in zip(PII_EXAMPLES, rows)}


def test_feistel_network_is_a_permutation_invertible_with_the_key(spark):
    def decrypt(state: list[int]) -> list[int]:
        for round_number in range(FEISTEL_ROUNDS, 0, -1):
            active_indices = [2] if round_number % 2 else [0, 1]
            fixed_values = [
                value for i, value in enumerate(state) if i not in active_indices
            ]
            for i in active_indices:
                digest = hashlib.sha256(
                    f"s|{round_number}|{radices}|{fixed_values}|{i}".encode()
                )
                state[i] = (state[i] - int(digest.hexdigest()[:15], 16)) % radices[i]
        return state

    radices = [3, 7, 10]
    input_col = F.array(*(F.col("id") % radix for radix in (3, 7, 10)))
    rows = (
        spark.range(210)
        .select(input_col, permute_values(input_col, F.lit(radices), F.lit("s")))
        .collect()
    )
    assert sorted(permuted for _, permuted in rows) == sorted(
        original for original, _ in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 8
    assert all(decrypt(list(permuted)) == original for original, permuted in rows)


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(pseudonyms):
    for value, kind in PII_EXAMPLES.items():
        pseudonym = pseudonyms[value]
        compact = re.sub("[ -]", "", pseudonym)
        assert pseudonym != value and (
            shape(pseudonym) == shape(value) or "December" in value
        )
        if kind == "card":
            luhn_terms = (
                divmod(int(digit) << i % 2, 10) for i, digit in enumerate(compact[::-1])
            )
            assert sum(map(sum, luhn_terms)) % 10 == 0 and pseudonym[0] == value[0]
        if kind == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
    ipaddress.ip_address(pseudonyms["203.0.113.77"])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats_and_documents(spark, pseudonyms):
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (017) 555-0142"][-8:] == pseudonyms["017-555-0142"][-8:]
    formats = {
        "1999-12-31": "%Y-%m-%d",
        "31.12.1999": "%d.%m.%Y",
        "December 31, 1999": "%B %d, %Y",
    }
    assert (
        len({datetime.strptime(pseudonyms[day], fmt) for day, fmt in formats.items()})
        == 1
    )

    prefix = EDGE_CASE_TEXTS[6] + " 🙂 "
    docs = documents(
        spark, [prefix + " ".join([*PII_EXAMPLES, "and", NON_PII_EXAMPLES])] * 2
    )
    expected = prefix + " ".join([*pseudonyms.values(), "and", NON_PII_EXAMPLES])
    rows = records(pseudonymize(docs, "k"))
    actual = [(row["text"] == expected, row["n_replaced"]) for row in rows]
    assert actual == [(True, len(PII_EXAMPLES))] * 2
    (other_key_text,) = values(
        pseudonymize(documents(spark, [", ".join(PII_EXAMPLES)]), "other key"), "text"
    )
    assert not any(pseudonym in other_key_text for pseudonym in pseudonyms.values())


def test_detects_pii_regardless_of_surrounding_text(spark, pseudonyms):
    cases = [("valid until 2027 {} or so", "5555 5555 5555 4444")]
    cases += [
        (f"pay {{}} {amount} EUR", "BE68 5390 0754 7034") for amount in (100, 2500)
    ]
    # Chinese and Japanese text has no spaces around a value.
    cases += [("请联系{}です", value) for value in PII_EXAMPLES]
    docs = documents(spark, [template.format(value) for template, value in cases])
    expected = [template.format(pseudonyms[value]) for template, value in cases]
    assert values(pseudonymize(docs, "k"), "text") == expected


def test_ipv6_pseudonyms_are_valid_and_consistent_across_formats(spark):
    bases = (
        "2001:db8::1",
        "2001:db8:85a3:8d3:1319:8a2e:370:7348",
        "fe80::a",
        "fd12:3456::1:fff",
    )
    addresses = [
        ipaddress.ip_address(base) + offset for base in bases for offset in range(20)
    ]
    texts = [
        f"at {ip}, [{ip.exploded}]:443 or {ip.exploded.upper()}." for ip in addresses
    ]
    output_addresses = set()
    for text, output in zip(
        texts, values(pseudonymize(documents(spark, texts), "k"), "text")
    ):
        assert re.sub(r"\w", "0", output) == re.sub(r"\w", "0", text)
        notations = re.fullmatch(r"at (.+), \[(.+)]:443 or (.+)\.", output).groups()
        (address,) = set(map(ipaddress.ip_address, notations))
        output_addresses.add(address)
    assert len(output_addresses) == len(addresses) and not output_addresses & set(
        addresses[20:40]
    )

    non_pii_text = "2001:12:30 12:30:45 2001::1::2 2001:1:2:3:4:5:6:7:8 2001::12345 feed::add std::f 1"
    assert values(pseudonymize(documents(spark, [non_pii_text]), "k"), "text") == [
        non_pii_text
    ]


def test_distinct_dates_get_distinct_pseudonyms(spark):
    days = [date(2099, 12, 31) - timedelta(days=n) for n in range(0, 73_049, 92)]
    docs = documents(spark, [" ".join(f"{day}T10:00" for day in days)])
    (text,) = values(pseudonymize(docs, "k", kinds=["date"]), "text")
    pseudonymized = {datetime.fromisoformat(ts) for ts in text.split()}
    assert len(pseudonymized) == len(days) and all(
        1900 <= ts.year <= 2099 for ts in pseudonymized
    )
    assert len({ts.date() for ts in pseudonymized} & set(days)) < 30


def test_edge_case_texts_are_unchanged_and_plan_has_no_python_udf_or_shuffle(
    spark, capsys
):
    texts = [
        *EDGE_CASE_TEXTS,
        "1" * 100_000,
        "1." * 50_000,
        "a@" * 50_000,
        "a." * 50_000 + "@",
    ]
    result_df = pseudonymize(
        with_conflicting_columns(documents(spark, texts), "pseudonyms n_replaced x"),
        "k",
    )
    assert [(row["text"], row["n_replaced"]) for row in records(result_df)] == [
        (t, 0) for t in texts
    ]
    assert not re.search("Exchange|Python", get_query_plan(result_df, capsys))
    assert pseudonymize(documents(spark, []), "k", ["card"]).collect() == []


def test_validates_secret_key_and_pii_kinds(spark):
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(documents(spark, []), "k", ["shoe size"])
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_session_key(spark)
    session = spark.newSession()
    session.conf.set(SECRET_CONF_KEY, "own")
    assert get_session_key(session) == "own"
