"""Format-preserving, keyed pseudonymization of PII using only Spark SQL functions.

A single regex scan finds candidates. Each candidate that passes validation for its PII type is
permuted within the valid values of its format: card numbers still pass the Luhn check and dates
remain valid dates. For a given key, the mapping is consistent across documents and one-to-one
within each format. It needs no lookup table or shuffle.
"""

import warnings
from collections.abc import Callable, Collection
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.llm.expressions import let
from callhouse.llm.feistel import permute_values, permute_text

SECRET_CONF_KEY = "spark.callhouse.pseudonyms.secret"
DEMO_KEY = "a public key for trials only"

# The 73,049 days from 1900 to 2099, encoded as a two-digit mixed-radix number.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# Date formats in priority order. The first one that parses is used.
DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "d.M.yyyy"),
    *("MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy"),
    *("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy"),
)
HEX = "[0-9A-Fa-f]"
MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# Prefixes that identify a credential. They are preserved in the output.
CREDENTIAL_PREFIX = (
    r"""(?i:(?:api|access|auth|secret)[_-]?(?:key|token)|token|secret|password|passwd)"""
    r"""["']? ?[=:] ?["']?"""
    r"|(?:Bearer |gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk-|[sr]k_live_)(?=[\w+/-]{20})"
)
# Word characters exclude caseless letters, since Chinese or Thai text can directly adjoin a value.
WORD_CHARS = r"\p{Ll}\p{Lu}\p{N}"
WORD_START = f"(?<![{WORD_CHARS}])"
WORD_END = f"(?![{WORD_CHARS}])"
# Countries whose IBANs end with a full group of four, keyed by the group count after the first.
IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}


class PiiType(NamedTuple):
    """A PII regex and a function mapping `(value, secret)` to a pseudonym, or null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Permute an email address, preserving its top-level domain."""
    without_tld = F.regexp_replace(value, r"\.[^.]+$", "")
    return F.concat_ws(
        ".", permute_text(without_tld, secret), F.substring_index(value, ".", -1)
    )


def _pseudonymize_credential(value: Column, secret: Column) -> Column:
    prefix_pattern = f"^(?:AKIA|{CREDENTIAL_PREFIX})"
    permuted = permute_text(F.regexp_replace(value, prefix_pattern, ""), secret)
    return F.concat(F.regexp_extract(value, prefix_pattern, 0), permuted)


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    """Permute a card number after its two-digit network prefix and recompute the check digit."""

    def luhn_checksum(number: Column) -> Column:
        digits = F.split(F.reverse(number), "").cast("array<int>")
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            ((10 - luhn_checksum(F.concat(payload, F.lit("0")))) % 10).cast("string"),
        )

    number = _strip_separators(value)
    account = permute_text(F.substring(number, 3, F.length(number) - 3), secret)
    pseudonym = let(F.concat(F.substring(number, 1, 2), account), append_check_digit)
    return F.when(luhn_checksum(number) == 0, _restore_separators(pseudonym, value))


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    """Permute an IBAN, preserving its country code and recomputing the check digits."""

    def mod97(*parts: Column) -> Column:
        numbers = F.transform(
            F.split(F.concat(*parts), ""), lambda c: F.conv(c, 36, 10)
        )
        digits = F.split(F.array_join(numbers, ""), "").cast("array<int>")
        return F.aggregate(digits, F.lit(0), lambda acc, digit: (acc * 10 + digit) % 97)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - mod97(account, country, F.lit("00"))
        return F.format_string("%s%02d%s", country, check_digits, account)

    country = F.substring(value, 1, 2)
    old_account = F.substr(_strip_separators(value), F.lit(5))
    pseudonym = let(permute_text(old_account, secret), build_iban)
    return F.when(
        mod97(old_account, F.substring(value, 1, 4)) == 1,
        _restore_separators(pseudonym, value),
    )


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Permute an SSN within the valid range: area 001-899 except 666, and no all-zero part."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    encoded = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(
        is_valid,
        let(permute_values(encoded, F.lit([898, 99, 9999]), secret), format_ssn),
    )


def _pseudonymize_ipv4(value: Column, secret: Column) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    minimums = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    encoded = F.zip_with(
        octets, minimums, lambda octet, minimum: octet.cast("int") - minimum
    )
    is_valid = F.array_min(
        F.zip_with(encoded, radices, lambda v, radix: v.between(0, radix - 1))
    )
    permuted = let(radices, lambda bases: permute_values(encoded, bases, secret))
    new_octets = F.zip_with(
        permuted, minimums, lambda v, minimum: (v + minimum).cast("string")
    )
    return F.when(is_valid, F.array_join(new_octets, "."))


def _pseudonymize_ipv6(value: Column, secret: Column) -> Column:
    """Permute all but the first group and leading zeros, so equivalent notations map consistently."""
    significant_pattern = "[1-9A-Fa-f][0-9A-Fa-f]*"
    prefix = F.left(value, F.lit(4))
    suffix = F.substr(value, F.lit(5))

    def min_value(group: Column) -> Column:
        return F.lit([0x1, 0x10, 0x100, 0x1000])[F.length(group) - 1]

    groups = F.regexp_extract_all(suffix, F.lit(significant_pattern), 0)
    encoded = F.transform(
        groups, lambda group: F.conv(group, 16, 10).cast("int") - min_value(group)
    )
    radices = F.transform(groups, lambda group: 15 * min_value(group))
    permuted = let(radices, lambda bases: permute_values(encoded, bases, secret))

    def format_group(group: Column, offset: Column) -> Column:
        upper_hex = F.hex(offset + min_value(group))
        return F.when(value.rlike("[A-F]"), upper_hex).otherwise(F.lower(upper_hex))

    parts = F.zip_with(
        F.split(suffix, significant_pattern),
        F.zip_with(groups, permuted, format_group),
        _concat_parts,
    )
    n_groups = F.size(F.split(value, ":+"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    return F.when(
        n_double_colons == (n_groups < 8).cast("int"),
        F.concat(prefix, F.array_join(parts, "")),
    )


def _pseudonymize_date(value: Column, secret: Column) -> Column:
    """Permute a date, preserving its format. A date maps to the same new date in every format."""
    n_blocks, block_days = DAY_RADICES

    def permute_date(parsed: Column) -> Column:
        day = parsed["day"]
        encoded = F.array(F.floor(day / block_days), day % block_days)
        permuted = let(
            permute_values(encoded, F.lit([n_blocks, block_days]), secret),
            lambda n: n[0] * block_days + n[1],
        )
        new_date = F.date_add(F.lit(FIRST_DAY), permuted.cast("int"))
        return F.when(
            day.isNotNull(), F.call_function("date_format", new_date, parsed["layout"])
        )

    def try_parse(fmt: str) -> Column:
        day = F.datediff(F.try_to_date(value, fmt), F.lit(FIRST_DAY))
        parsed = F.struct(day.alias("day"), F.lit(fmt).alias("layout"))
        return F.when(day.between(0, n_blocks * block_days - 1), parsed)

    return let(F.coalesce(*map(try_parse, DATE_LAYOUTS)), permute_date)


def _pseudonymize_phone(value: Column, secret: Column) -> Column:
    """Permute an 8-15 digit number. Keep the country code if delimited, else only its first digit."""
    number = _strip_separators(value)
    country = F.regexp_extract(value, r"^\+(1|[0-9]{1,3}(?=[ .(-])|[0-9])", 1)
    pseudonym = F.concat(
        country, permute_text(F.substr(number, F.length(country) + 1), secret)
    )
    return F.when(
        F.length(number).between(8, 15), _restore_separators(pseudonym, value)
    )


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _restore_separators(stripped: Column, original: Column) -> Column:
    """Insert the separators from `original` into a string of digits and uppercase letters."""
    separators = F.split(original, "[0-9A-Z]")
    return F.array_join(
        F.zip_with(separators, F.split(stripped, ""), _concat_parts), ""
    )


def _concat_parts(first: Column, second: Column) -> Column:
    return F.concat_ws("", first, second)


def _with_number_boundaries(pattern: str, separators: str = ".-") -> str:
    """Prevent matches inside a longer number. The leading lookahead rejects most words early."""
    return f"(?=[0-9A-Z(+])(?<![0-9][{separators}])(?:{pattern})(?![{separators}][0-9])"


# Every quantifier is bounded or cannot fail, which keeps the scan linear in the text length.
PII_TYPES = {
    "email": PiiType(
        rf"(?:[{WORD_CHARS}][{WORD_CHARS}._%+-]{{0,63}}+|\p{{Lo}})@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        r"(?:[\p{Ll}\p{Lu}]{2,24}|\p{Lo}{2})" + WORD_END,
        _pseudonymize_email,
    ),
    "credential": PiiType(
        f"AKIA[0-9A-Z]{{16}}{WORD_END}"
        rf"|(?:{CREDENTIAL_PREFIX})(?=[\w+/-]{{0,63}}[0-9])[\w+/-]{{8,512}}+",
        _pseudonymize_credential,
    ),
    "iban": PiiType(
        "(?=[A-Z]{2}[0-9]{2})(?:"
        + "".join(
            f"(?:{codes})..(?: [0-9A-Z]{{4}}){{{n}}}|"
            for n, codes in IBAN_GROUPS.items()
        )
        + "[0-9A-Z]{15,34}|....(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?(?<=[0-9]))"
        + WORD_END,
        _pseudonymize_iban,
    ),
    "card": PiiType(
        _with_number_boundaries(
            "(?:2[2-7]|[3-6][0-9])[0-9]{2}"
            "(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        )
        + WORD_END,
        _pseudonymize_card,
    ),
    "social_security": PiiType(
        _with_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}") + WORD_END,
        _pseudonymize_ssn,
    ),
    "ip_address": PiiType(
        _with_number_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", ".") + WORD_END,
        _pseudonymize_ipv4,
    ),
    # Match global, unique local and link-local addresses, since those identify a device.
    "ipv6_address": PiiType(
        f"(?=[23Ff])(?<!{HEX}{{4}}:)(?=[A-Fa-f:]{{0,38}}[0-9])(?:[23]{HEX}|[Ff][C-Ec-e]){HEX}{{2}}"
        rf"(?:::?{HEX}{{1,4}}+){{1,7}}+(?!::?{HEX}|\.[0-9]){WORD_END}",
        _pseudonymize_ipv6,
    ),
    "date": PiiType(
        _with_number_boundaries(
            "[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
            f"|{MONTH} [0-9]{{1,2}}, [0-9]{{4}}|[0-9]{{1,2}} {MONTH} [0-9]{{4}}",
            ".",
        )
        + f"(?:{WORD_END}|(?=T[0-9]))",
        _pseudonymize_date,
    ),
    "phone": PiiType(
        _with_number_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}"
            r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"
        )
        + WORD_END,
        _pseudonymize_phone,
    ),
}


def get_session_key(spark: SparkSession) -> str:
    """Return the key set in `SECRET_CONF_KEY`, or warn and fall back to the public demo key."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or DEMO_KEY


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Replace PII in `text`, and add `pseudonyms` (`kind`, `value`) and `n_replaced`.

    All other text is unchanged, including candidates that fail validation. Null text stays null
    and has no pseudonyms. Rows are processed independently, so duplicates get identical results.

    Anyone with the key can reverse the pseudonyms. The query plan contains key digests that are
    also sufficient to reverse them, so protect event logs like the key itself. Low-cardinality
    formats, such as dates, are vulnerable to frequency analysis.
    """
    if not key or not kinds or not set(kinds) <= PII_TYPES.keys():
        raise ValueError(f"Give a key and some of these kinds: {', '.join(PII_TYPES)}")
    selected_types = {name: kind for name, kind in PII_TYPES.items() if name in kinds}
    pii_pattern = (
        f"{WORD_START}(?:{'|'.join(kind.pattern for kind in selected_types.values())})"
    )

    def build_replacement(value: Column) -> Column:
        def pseudonymize_as(name: str) -> Column:
            secret = F.lit(sha256(f"{name}|{key}".encode()).hexdigest())
            pseudonym = selected_types[name].pseudonym(value, secret)
            is_match = value.rlike(f"^(?:{selected_types[name].pattern})$")
            return F.when(
                is_match, F.struct(F.lit(name).alias("kind"), pseudonym.alias("value"))
            )

        return F.coalesce(*map(pseudonymize_as, selected_types))

    def apply_replacements(matches: Column, replacements: Column) -> Column:
        values = F.zip_with(
            replacements["value"],
            matches,
            lambda pseudonym, original: F.coalesce(pseudonym, original),
        )
        text = F.array_join(
            F.zip_with(F.split("text", pii_pattern), values, _concat_parts), ""
        )
        return F.struct(
            F.when(F.size(matches) > 0, text).otherwise(F.col("text")).alias("text"),
            F.filter(replacements, lambda item: item["value"].isNotNull()).alias(
                "items"
            ),
        )

    # Prefilter: every match contains a digit, "@" or "AKIA", which are much cheaper to search for.
    may_contain_pii = F.col("text").rlike("[0-9@]") | F.col("text").contains("AKIA")
    text_to_scan = F.when(may_contain_pii, F.col("text")).otherwise("")
    candidates = F.regexp_extract_all(text_to_scan, F.lit(pii_pattern), 0)
    result = let(
        candidates,
        lambda m: let(
            F.transform(m, build_replacement), lambda r: apply_replacements(m, r)
        ),
    )
    return docs.withColumn("pseudonyms", result).withColumns(
        {
            "text": F.col("pseudonyms.text"),
            "pseudonyms": F.col("pseudonyms.items"),
            "n_replaced": F.size("pseudonyms.items"),
        }
    )
