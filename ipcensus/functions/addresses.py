"""Validate IPv4 addresses and convert between their string and integer forms.

The inventory accepts four dot-separated octets of at most 255, with optional trailing whitespace.
Validation treats a leading zero as octal, but the sort key parses every octet as decimal, so
``0377`` counts as 377 and a key can exceed 32 bits. :func:`ip_to_long_lenient` follows the more
permissive rules of the C library's ``inet_aton`` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ipcensus.functions.numbers import parse_integer_if_matches

ADDRESS_BITS = 32
ADDRESS_SPACE = 1 << ADDRESS_BITS

# In Java regexes, \d and \s match ASCII only; \s is space, tab, LF, VT, FF and CR.
_OCTET = r"(?:1\d\d|2[0-4]\d|25[0-5]|[1-9]\d?+|0++(?:[1-3][0-7][0-7]|[1-7][0-7]?)?)"
VALID_ADDRESS = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\s*+\z"

_PLAIN_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
VALID_CIDR = rf"\A{_PLAIN_OCTET}(?:\.{_PLAIN_OCTET}){{3}}/(?:3[0-2]|[12]?\d)\z"

# A hex, octal or decimal literal with no more significant digits than a 32-bit value can have.
_C_NUMBER = r"(?:0[xX](?=\p{XDigit})0*+\p{XDigit}{0,8}|0++[0-7]{0,11}|[1-9]\d{0,9})"
_LENIENT_ADDRESS = rf"\A({_C_NUMBER}(?:\.{_C_NUMBER}){{0,3}})(?:\s|\z)"


def is_valid(text: Column | str) -> Column:
    """Return whether the text is a valid inventory address, or null for null input."""
    return F.rlike(text, F.lit(VALID_ADDRESS))


def rejection_reason(text: Column | str) -> Column:
    """Return the reason an address fails validation, or null if it is valid."""
    return (
        F.when(is_valid(text), F.lit(None))
        .when(F.isnull(text) | F.rlike(text, F.lit(r"\A\s*+\z")), "missing")
        .when(F.regexp_count(text, F.lit(r"\.")) != 3, "not_four_parts")
        .otherwise("bad_octet")
    )


def parse_octets(text: Column | str) -> list[Column]:
    """Parse the four octets of a valid address as decimal integers."""
    parts = F.split(text, r"\.")
    return [F.get(parts, index).try_cast("int") for index in range(4)]


def ip_to_long(text: Column | str) -> Column:
    """Convert a valid address ``a.b.c.d`` to its sort key: 16777216a + 65536b + 256c + d."""
    a, b, c, d = (octet.cast("long") for octet in parse_octets(text))
    return a * 16777216 + b * 65536 + c * 256 + d


def parse_octets_unchecked(text: Column | str) -> list[Column]:
    """Parse the first four dot-separated parts of any text as integers; null if non-numeric."""
    parts = F.split(text, r"\.", 5)
    return [
        parse_integer_if_matches(F.get(parts, index), r"\A\s*\d{1,9}\s*\z")
        for index in range(4)
    ]


def ip_to_long_lenient(text: Column | str) -> Column:
    """Convert an address to a 32-bit value using ``inet_aton`` rules; null if invalid.

    The address is one to four numbers before the first whitespace. All but the last take one byte
    each and the last fills the remaining bytes, so ``10.1.515`` is ``10.1.2.3``.
    """
    parts = F.split(
        F.nullif(F.regexp_extract(text, _LENIENT_ADDRESS, 1), F.lit("")), r"\."
    )
    # Bind the parsed numbers in a lambda to evaluate them once, rather than in every CASE branch.
    return F.get(
        F.transform(F.array(F.transform(parts, _parse_c_number)), _pack_address_parts),
        0,
    )


def _pack_address_parts(numbers: Column) -> Column:
    def shift_part(index: int) -> Column:
        value = F.get(numbers, index)
        limit = ADDRESS_SPACE >> (8 * index)
        return (
            F.when(
                F.size(numbers) > index + 1, F.when(value < 256, value * (limit >> 8))
            )
            .when(F.size(numbers) == index + 1, F.when(value < limit, value))
            .when(numbers.isNotNull(), 0)
        )

    return shift_part(0) + shift_part(1) + shift_part(2) + shift_part(3)


def _parse_c_number(piece: Column) -> Column:
    digits = (
        F.when(
            F.lower(piece).startswith("0x"), F.conv(F.substr(piece, F.lit(3)), 16, 10)
        )
        .when(piece.startswith("0"), F.conv(piece, 8, 10))
        .otherwise(piece)
    )
    return digits.try_cast("long")


def long_to_ip(value: Column | str) -> Column:
    """Format a 32-bit value in dotted-decimal notation; null for null input."""
    octets = [
        F.shiftright(value, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    ]
    return F.when(F.isnotnull(value), F.concat_ws(".", *octets))


def block_size(prefix_length: Column | int) -> Column:
    """Return the number of addresses in a CIDR block with the given prefix length."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), ADDRESS_BITS - F.lit(prefix_length)
    )


def network_address(value: Column, prefix_length: Column | int) -> Column:
    """Return the numeric network address of ``value`` for the given prefix length."""
    return value.bitwiseAND(-block_size(prefix_length))


def format_cidr(network_number: Column | str, prefix_length: Column | str) -> Column:
    """Format a network in CIDR notation, ``a.b.c.d/n``."""
    return F.concat_ws("/", long_to_ip(network_number), prefix_length)
