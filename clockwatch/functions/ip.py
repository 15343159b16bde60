"""IP address text as Column expressions.

Spark has no address type, so addresses are stored as canonical text and
compared or sorted through derived columns, all built from JVM-side
expressions:

* ``ip_canonical``: validate and normalise (dotted decimal for IPv4; lower-case
  hex, no leading zeros, longest run of two or more zero groups written as
  ``::``, the first run when tied, for IPv6).  Null when the text is not a
  host address.
* ``ip_family``: 4 or 6, null when invalid.
* ``ip_key``: a string whose byte order is address order: IPv4 before IPv6,
  each by numeric value (``10.0.0.9`` < ``10.0.0.10`` < ``::1``).  Two spellings
  of one address have the same key.

Intermediate values are bound once with ``let`` (a one-element ``transform``)
so the expression tree stays small however often a value is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}$"
_HEXTET_PATTERN = r"^[0-9a-f]{1,4}$"
_V4_TAIL = r"^(.*:)([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)$"
_EMPTY = "array<string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` with ``value`` bound to one variable."""
    return F.get(F.transform(F.array(value), body), 0)


def _clean(text: Column) -> Column:
    """Lower case with surrounding white space removed."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def _octets(v4: Column) -> Column:
    return F.transform(F.split(v4, r"\."), lambda o: o.cast("int"))


def _tail_as_hex(s: Column) -> Column:
    """Replace a trailing dotted quad (``::ffff:1.2.3.4``) by two hex groups.

    Returns null when the dotted quad is not a valid IPv4 address.
    """
    tail = F.regexp_extract(s, _V4_TAIL, 2)

    def rewrite(o: Column) -> Column:
        return F.concat(
            F.regexp_extract(s, _V4_TAIL, 1),
            F.lower(F.hex(o[0] * 256 + o[1])),
            F.lit(":"),
            F.lower(F.hex(o[2] * 256 + o[3])),
        )

    return (
        F.when(tail == "", s)
        .when(tail.rlike(IPV4_PATTERN), let(_octets(tail), rewrite))
    )


def _groups(part: Column) -> Column:
    return F.when(part == "", F.array().cast(_EMPTY)).otherwise(F.split(part, ":"))


def _expand(hexed: Column) -> Column:
    """Eight hex groups of IPv6 text without a dotted quad; null when invalid."""

    def from_halves(halves: Column) -> Column:
        n = F.size(halves)
        left = _groups(halves[0])

        def with_right(right: Column) -> Column:
            given = F.size(left) + F.size(right)
            return (
                F.when(n == 1, F.when(given == 8, left))
                .when(
                    given <= 7,
                    F.concat(left, F.array_repeat(F.lit("0"), 8 - given), right),
                )
            )

        right = F.when(n == 2, _groups(F.get(halves, 1))).otherwise(F.array().cast(_EMPTY))
        return F.when(n <= 2, let(right, with_right))

    def checked(groups: Column) -> Column:
        return F.when(F.forall(groups, lambda g: g.rlike(_HEXTET_PATTERN)), groups)

    return let(let(F.split(hexed, "::"), from_halves), checked)


def _compress(groups: Column) -> Column:
    """Canonical text of eight groups: the longest zero run (first if tied) as ``::``."""

    def from_padded(padded: Column) -> Column:
        runs = [
            F.when(F.instr(padded, ":0" * n + ":") > 0, F.struct(
                F.instr(padded, ":0" * n + ":").alias("pos"), F.lit(2 * n + 1).alias("len")
            ))
            for n in range(8, 1, -1)
        ]

        def replace(best: Column) -> Column:
            cut = F.overlay(padded, F.lit("::"), best["pos"], best["len"])
            return F.regexp_replace(F.regexp_replace(cut, r"^:(?!:)", ""), r"(?<!:):$", "")

        joined = F.regexp_replace(F.regexp_replace(padded, r"^:", ""), r":$", "")
        return F.when(F.coalesce(*runs).isNull(), joined).otherwise(let(F.coalesce(*runs), replace))

    text = F.array_join(F.transform(groups, lambda g: F.lower(F.conv(g, 16, 16))), ":")
    return let(F.concat(F.lit(":"), text, F.lit(":")), from_padded)


def _v6_parts(s: Column) -> Column:
    def from_groups(groups: Column) -> Column:
        key = F.concat(F.lit("6"), F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))
        return F.when(
            groups.isNotNull(),
            F.struct(
                _compress(groups).alias("canonical"), F.lit(6).alias("family"), key.alias("key")
            ),
        )

    return let(let(_tail_as_hex(s), _expand), from_groups)


def _v4_parts(s: Column) -> Column:
    key = F.concat(
        F.lit("4"),
        F.array_join(F.transform(_octets(s), lambda o: F.lpad(F.lower(F.hex(o)), 2, "0")), ""),
    )
    return F.struct(s.alias("canonical"), F.lit(4).alias("family"), key.alias("key"))


def ip_parts(text: Column) -> Column:
    """Struct of ``canonical``, ``family`` and ``key``; null when invalid."""

    def parts(s: Column) -> Column:
        return F.when(s.rlike(IPV4_PATTERN), _v4_parts(s)).when(s.contains(":"), _v6_parts(s))

    return let(_clean(text), parts)


def ip_canonical(text: Column) -> Column:
    """Canonical address text, or null when ``text`` is not a host address."""
    return ip_parts(text)["canonical"]


def ip_family(text: Column) -> Column:
    """4 or 6, or null when ``text`` is not a host address."""
    return ip_parts(text)["family"]


def ip_key(text: Column) -> Column:
    """Sort and equality key in address order; null when invalid."""
    return ip_parts(text)["key"]


def stored_family(address: Column) -> Column:
    """Family of a stored (already canonical) address: 6 when it has a colon."""
    return F.when(address.contains(":"), F.lit(6)).otherwise(F.lit(4))


def _colons(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(":"), F.lit("")))


def stored_address_key(address: Column) -> Column:
    """``ip_key`` of a stored address, which is canonical text.

    Built from plain string functions only (no lambdas), so it runs inside
    generated code; it expands ``::`` by counting groups instead of
    validating.  For any canonical address it equals ``ip_key``; raw input
    must go through ``ip_key``.
    """
    a = F.lower(F.trim(address))
    octets = F.split(a, r"\.")
    v4 = F.concat(
        F.lit("4"),
        *[F.lpad(F.lower(F.conv(F.get(octets, i), 10, 16)), 2, "0") for i in range(4)],
    )
    left = F.substring_index(a, "::", 1)
    right = F.substring_index(a, "::", -1)
    n_left = F.when(left == "", 0).otherwise(_colons(left) + 1)
    n_right = F.when(right == "", 0).otherwise(_colons(right) + 1)
    missing = F.lit(8) - n_left - n_right
    zeros = F.lit("0:0:0:0:0:0:0:0").substr(F.lit(1), missing * 2 - 1)
    full = F.when(
        a.contains("::"),
        F.concat_ws(":", F.nullif(left, F.lit("")), zeros, F.nullif(right, F.lit(""))),
    ).otherwise(a)
    groups = F.split(full, ":")
    v6 = F.concat(F.lit("6"), *[F.lpad(F.get(groups, i), 4, "0") for i in range(8)])
    return F.when(a.contains(":"), v6).otherwise(v4)


def address_key_of(text: str | None) -> str | None:
    """``ip_key`` of one address given as an argument, computed locally.

    Used for query parameters, so the key is a literal in the plan instead of
    an expression evaluated for every row.  Null when invalid.
    """
    import ipaddress

    if text is None:
        return None
    s = text.strip().lower()
    if not s or "%" in s or "/" in s:
        return None
    try:
        a = ipaddress.ip_address(s)
    except ValueError:
        return None
    if a.version == 4:
        return "4" + format(int(a), "08x")
    return "6" + format(int(a), "032x")
