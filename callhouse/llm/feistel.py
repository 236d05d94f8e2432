"""Keyed permutations of mixed-radix digit strings, using only built-in Spark SQL functions.

This is an alternating Feistel network with digit-wise addition, based on Bellare, Rogaway and
Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010), with keyed and truncated
SHA-256 as its pseudorandom function.
"""

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse.llm.expressions import let

FEISTEL_ROUNDS = 10

# Each character is replaced with one from the same alphabet, preserving case.
ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)


def permute_values(values: Column, radices: Column, secret: Column) -> Column:
    """Encrypt an array of two or more values, each less than its radix, with the key `secret`.

    Each round adds a keyed hash of one half of the array to the other half. Rounds are invertible,
    so distinct arrays with the same radices never collide.
    """

    def apply_round(state: Column, round_num: Column) -> Column:
        def in_active_half(idx: Column) -> Column:
            return (2 * idx < F.size(state)) == (round_num % 2 == 0)

        def shift_value(seed: Column, value: Column, idx: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, idx), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            return F.when(
                in_active_half(idx), (value + shift) % radices[idx]
            ).otherwise(value)

        fixed_half = F.filter(state, lambda _, idx: ~in_active_half(idx))
        seed = F.concat_ws(
            "|", secret, round_num, radices.cast("string"), fixed_half.cast("string")
        )
        return let(
            seed,
            lambda s: F.transform(state, lambda value, i: shift_value(s, value, i)),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        values.cast("array<long>"),
        apply_round,
    )


def permute_text(text: Column, secret: Column) -> Column:
    """Encrypt a short text, preserving its format. Characters outside `ALPHABETS` are unchanged."""
    alphabets = F.lit(list(ALPHABETS))

    def encode_char(char: Column) -> Column:
        lowercase = F.lower(char)
        matches = F.filter(alphabets, lambda candidate: candidate.contains(lowercase))
        return let(
            F.coalesce(F.get(matches, 0), char),
            lambda alphabet: F.struct(
                alphabet.alias("alphabet"),
                F.length(alphabet).alias("radix"),
                F.greatest(F.position(lowercase, alphabet) - 1, F.lit(0)).alias(
                    "value"
                ),
                (lowercase != char).alias("capital"),
            ),
        )

    def decode_char(encoded_char: Column, value: Column) -> Column:
        lowercase = F.substring(encoded_char["alphabet"], value.cast("int") + 1, 1)
        return F.when(encoded_char["capital"], F.upper(lowercase)).otherwise(lowercase)

    def encrypt_chars(encoded_chars: Column) -> Column:
        values = let(
            encoded_chars["radix"],
            lambda r: permute_values(encoded_chars["value"], r, secret),
        )
        return F.array_join(F.zip_with(encoded_chars, values, decode_char), "")

    return let(F.transform(F.split(text, ""), encode_char), encrypt_chars)
