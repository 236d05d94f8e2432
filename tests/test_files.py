"""Tests for listing and strict parsing of call files, using synthetic valid and corrupt data."""

import json
import random
from decimal import Decimal

import pytest

from callhouse import schemas
from callhouse.operators.bronze import parse_files
from callhouse.sources import call_files
from tests.support import (
    make_call_file,
    document,
    make_dataframe,
    to_tuples,
    write_files,
)

PAYLOAD_SUFFIX = b'"agent_name": "a", "timestamp": "t", "transcript_text": "x"}'


def parse(spark, payloads) -> list[tuple]:
    files = [
        make_call_file(f"{n:06}.json", payload) for n, payload in enumerate(payloads)
    ]
    parsed_df = parse_files(make_dataframe(spark, "call_files", files)).orderBy(
        "source_file"
    )
    return to_tuples(parsed_df.select("reason", "call_id"))


def test_invalid_files_get_expected_rejection_reasons(spark):
    valid = document()
    cases = {
        valid: None,
        b" \r\n\t" + valid + b"\n": None,
        valid.decode().encode("utf-16"): "bad_encoding",
        b'{"call_id": "\xed\xa0\x80", ' + PAYLOAD_SUFFIX: "bad_encoding",
        valid.decode().encode("utf-16-le"): "bad_json",
        b"": "bad_json",
        b"\xef\xbb\xbf" + valid: "bad_json",
        valid[:-1] + b",}": "bad_json",
        valid + b"," + valid: "bad_json",
        valid + b"]}": "bad_json",
        valid + b'],"values":[{},' + valid: "bad_json",
        valid.replace(b'"', b"'"): "bad_json",
        b'{"call_id": NaN, ' + PAYLOAD_SUFFIX: "bad_json",
        b'{"call_id": "line\nbreak}': "bad_json",
        b"null": "not_object",
        b'""': "not_object",
        b"[" + valid + b"]": "not_object",
        b"{}": "missing_call_id",
        b'{"Call_Id": "C", ' + PAYLOAD_SUFFIX: "missing_call_id",
        b'{"call_id": "C", "call_id": null, ' + PAYLOAD_SUFFIX: "missing_call_id",
        document(17, timestamp=None): "missing_timestamp",
        b'{"call_id": 1e999, ' + PAYLOAD_SUFFIX: "wrong_type",
        b'{"call_id": {"a": 1, "a": 2}, ' + PAYLOAD_SUFFIX: "wrong_type",
        document(transcript_text=["x"]): "wrong_type",
        document(agent_name=False): "wrong_type",
    }
    reasons = [reason for reason, _ in parse(spark, cases)]
    assert dict(zip(cases, reasons, strict=True)) == cases


def test_strings_are_accepted_regardless_of_content(spark):
    ids = ["17", "-1.5e3", "true", "null", "[1]", '{"a":1}', "", "Infinity", "🙂\x00"]
    assert parse(spark, map(document, ids)) == [(None, text) for text in ids]


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        b'{"call_id": 1, "call\\u005fid": "2", "x": {"y": 1, "y": 2}, ' + PAYLOAD_SUFFIX
    ]
    assert parse(spark, payloads) == [(None, "2")]


def test_rejection_reasons_match_strict_parser_on_fuzzed_payloads(spark):
    def get_expected_reason(payload: bytes) -> str | None:
        try:
            value = json.loads(payload.decode())
        except UnicodeDecodeError:
            return "bad_encoding"
        except ValueError:
            return "bad_json"
        if not isinstance(value, dict):
            return "not_object"
        field_names = schemas.CALL_DOCUMENT.names
        if missing_fields := [name for name in field_names if value.get(name) is None]:
            return f"missing_{missing_fields[0]}"
        return (
            None
            if all(isinstance(value[name], str) for name in field_names)
            else "wrong_type"
        )

    rng, payloads = random.Random(3), []
    mutations = [
        b"",
        b"null",
        b"12",
        b"\\u",
        b'"x"',
        *(bytes([b]) for b in b'"\\,:{}[] \n0-.e\xff'),
    ]
    for _ in range(5_000):
        payload = b'{"call_id": "1", "more": [1, {"a": "b"}], ' + PAYLOAD_SUFFIX
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(mutations)
                + payload[offset + rng.randrange(4) :]
            )
        payloads.append(payload)
    reasons = [reason for reason, _ in parse(spark, payloads)]
    assert [
        (p, r)
        for p, r in zip(payloads, reasons, strict=True)
        if r != get_expected_reason(p)
    ] == []


def test_reads_directory_as_call_files_table(spark, tmp_path):
    names = ["a.json", "B.json", "b.txt", "c.JSON", "x=1/50% off/d.json", "e.gz"]
    files = [make_call_file(name, document(name)) for name in names]
    root = write_files(
        tmp_path, [*files, make_call_file("e.json", b"{}", prefix="bronze_old/")]
    )

    files_df = call_files.read_call_files(spark, root)
    assert sorted(to_tuples(files_df.select("object_key", "payload"))) == sorted(
        (file["object_key"], file["payload"]) for file in files
    )
    assert call_files.inventory(files_df).first().total_files == 6
    assert [row.object_key for row in call_files.next_batch(files_df, 2).collect()] == [
        "bronze/B.json",
        "bronze/a.json",
    ]
    assert call_files.filter_call_documents(files_df).count() == 3


@pytest.mark.parametrize(
    "prefix", ["", "bronze", "bronze/_", "bronze/_dir/z", "Bronze", "../"]
)
def test_filters_object_keys_by_arbitrary_prefix(spark, tmp_path, prefix):
    keys = [
        "top.json",
        "bronze_old/a",
        "bronze/_x.json",
        "bronze/.y",
        "bronze/_dir/z.json",
    ]
    root = write_files(
        tmp_path / "a root #1", [make_call_file(key, b"", prefix="") for key in keys]
    )
    files_df = call_files.read_call_files(spark, root, prefix).drop("modified_at")
    assert sorted(to_tuples(files_df)) == sorted(
        (key, 0, b"") for key in keys if key.startswith(prefix)
    )


def test_opens_only_selected_files(spark, tmp_path):
    files = [make_call_file(name, document()) for name in ("a.json", "a.wav", "b.json")]
    files_df = call_files.read_call_files(spark, write_files(tmp_path, files))
    for name in ("a.wav", "b.json"):
        (tmp_path / "bronze" / name).unlink()
    assert call_files.inventory(files_df).first().total_files == 3
    assert to_tuples(
        call_files.filter_call_documents(files_df, batch_size=1).select("payload")
    ) == [(document(),)]


def test_inventory_rounds_half_to_even(spark):
    file_128_kib = make_call_file("a", b"") | {"size_bytes": 2**17}
    inventory_df = call_files.inventory(
        make_dataframe(spark, "call_files", [file_128_kib])
    )
    assert inventory_df.first().total_size_mb == Decimal("0.12")
