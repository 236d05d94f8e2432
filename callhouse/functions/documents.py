"""Strict parsing of files that must contain exactly one JSON call document.

`from_json` ignores anything after the first value, so concatenated documents would be accepted.
Each payload is therefore parsed as the middle of a three-element array, between two sentinels
derived from its hash. Both sentinels stay in position only for a single well-formed value.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from callhouse import schemas

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_DOCUMENT_FIELDS = schemas.CALL_DOCUMENT.names
_VARIANT_DOCUMENT_SCHEMA = schemas.struct(
    **dict.fromkeys(_DOCUMENT_FIELDS, VariantType())
)
# Matches stringified arrays, objects, booleans and numbers, including those that overflow a double.
_NON_STRING_JSON_PATTERN = (
    r"""\A([\[{]|(true|false|"?-?Infinity"?|-?\d+(\.\d+)?([eE][-+]?\d+)?)\z)"""
)


def parse_envelope(payload: Column) -> Column:
    """Parse the payload between sentinels. Compute this once and pass it to `extract_document`."""
    return _parse_with_sentinel(payload, schemas.CALL_DOCUMENT)


def extract_document(payload: Column, envelope: Column) -> Column:
    """Return the four document fields as strings, or null unless the payload is one JSON object."""
    values = envelope["values"]
    is_valid = _is_valid_envelope(envelope, values["call_id"], _payload_hash(payload))
    return F.when(is_utf8(payload) & is_valid, F.get(values, 1))


def is_utf8(payload: Column) -> Column:
    """Check whether the payload is valid UTF-8."""
    return F.is_valid_utf8(payload.cast("string"))


def is_single_json_value(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON value of any type. Reparses the payload."""
    envelope = _parse_with_sentinel(payload, schemas.STRING)
    return _is_valid_envelope(envelope, envelope["values"], _build_sentinel(payload))


def has_non_string_fields(payload: Column, document: Column) -> Column:
    """Check whether any field from `extract_document` was a non-string value in the source JSON.

    Parsing with a string schema coerces 17 to "17". Only payloads where that may have happened
    are reparsed as variants to check the original types.
    """
    variant_doc = F.get(
        _parse_with_sentinel(payload, _VARIANT_DOCUMENT_SCHEMA)["values"], 1
    )
    maybe_coerced = F.array(
        *(document[name].rlike(_NON_STRING_JSON_PATTERN) for name in _DOCUMENT_FIELDS)
    )
    field_types = F.array(
        *(F.schema_of_variant(variant_doc[name]) for name in _DOCUMENT_FIELDS)
    )
    expected_types = F.array_repeat(F.lit("STRING"), len(_DOCUMENT_FIELDS))
    return F.array_contains(maybe_coerced, True) & (field_types != expected_types)


def strip_byte_order_mark(payload: Column) -> Column:
    """Strip a leading byte-order mark (BOM), transcoding valid UTF-16 payloads to UTF-8.

    Payloads with no BOM or with invalid UTF-16 are unchanged. UTF-16 is validated on its hex
    representation because `decode` raises on malformed input.
    """

    def strip_bom(bom: bytes) -> Column:
        body = F.substring(payload, len(bom) + 1, F.length(payload))
        return F.when(F.substring(payload, 1, len(bom)) == F.lit(bom), body)

    def transcode(bom: bytes, encoding: str, unit_template: str) -> Column:
        high, low, surrogate = (
            unit_template.format(byte) for byte in ("D[89AB]", "D[C-F]", "D[89A-F]")
        )
        is_valid = F.hex(strip_bom(bom)).rlike(
            rf"\A(?:(?!{surrogate})....|{high}{low})*+\z"
        )
        return F.when(is_valid, F.decode(strip_bom(bom), encoding).cast(schemas.BINARY))

    return F.coalesce(
        strip_bom(codecs.BOM_UTF8),
        transcode(codecs.BOM_UTF16_LE, "UTF-16LE", "..{}"),
        transcode(codecs.BOM_UTF16_BE, "UTF-16BE", "{}.."),
        payload,
    )


def _payload_hash(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _build_sentinel(payload: Column) -> Column:
    return F.concat(F.lit('{"call_id":"'), _payload_hash(payload), F.lit('"}'))


def _parse_with_sentinel(payload: Column, element_type: DataType) -> Column:
    sentinel = _build_sentinel(payload)
    values = F.concat_ws(",", sentinel, payload.cast("string"), sentinel)
    return F.from_json(
        F.concat(F.lit('{"values":['), values, F.lit("]}")),
        schemas.struct(values=ArrayType(element_type), unreadable=schemas.STRING),
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"},
    )


def _is_valid_envelope(envelope: Column, values: Column, sentinel: Column) -> Column:
    has_sentinels = (
        (F.size(values) == 3)
        & (F.get(values, 0) == sentinel)
        & (F.get(values, 2) == sentinel)
    )
    return envelope["unreadable"].isNull() & has_sentinels.eqNullSafe(True)
