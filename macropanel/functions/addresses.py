"""Parse and classify IP address strings."""

from __future__ import annotations

import functools
import ipaddress
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private, loopback, link-local, documentation, benchmarking, multicast and reserved ranges.
NON_PUBLIC_IPV4 = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "224.0.0.0/3",
)
# Only global unicast IPv6 is public, excluding its protocol, documentation and 6to4 ranges.
GLOBAL_IPV6 = ("2000::/3",)
NON_PUBLIC_IPV6 = ("2001::/23", "2001:db8::/32", "2002::/16", "3fff::/20")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_DOTTED_QUAD = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = r"[0-9A-Fa-f]{1,4}"
_GROUPS = rf"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"


def is_ipv4(address: Column) -> Column:
    return address.rlike(rf"\A{_DOTTED_QUAD}\z")


def is_ipv6(address: Column) -> Column:
    """Return true for eight groups, or fewer with one '::'. A dotted quad may replace the last two."""
    groups = F.regexp_replace(address, rf":{_DOTTED_QUAD}\z", ":0:0")
    is_full = groups.rlike(rf"\A{_GROUP}(?::{_GROUP}){{7}}\z")
    is_compressed = groups.rlike(rf"\A{_GROUPS}::{_GROUPS}\z")
    return address.contains(":") & (
        is_full | (is_compressed & (F.regexp_count(groups, F.lit(_GROUP)) < 8))
    )


def is_ip_address(address: Column) -> Column:
    return is_ipv4(address) | is_ipv6(address)


def is_public_address(address: Column) -> Column:
    """Return true if ``address`` is a valid IP address outside every non-public range."""
    ipv4 = _ipv4_bits(address)
    ipv6 = _ipv6_leading_bits(address)
    return (
        F.when(is_ipv4(address), ~_in_networks(ipv4, NON_PUBLIC_IPV4))
        .when(
            is_ipv6(address),
            _in_networks(ipv6, GLOBAL_IPV6) & ~_in_networks(ipv6, NON_PUBLIC_IPV6),
        )
        .otherwise(False)
    )


def _ipv4_bits(address: Column) -> Column:
    octets = (
        F.split_part(address, F.lit("."), F.lit(n)).try_cast("bigint")
        for n in (1, 2, 3, 4)
    )
    return functools.reduce(lambda bits, octet: bits * 256 + octet, octets)


def _ipv6_leading_bits(address: Column) -> Column:
    prefix = F.substring_index(address, "::", 1)

    def parse_group(n: int) -> Column:
        digits = F.regexp_substr(
            F.split_part(prefix, F.lit(":"), F.lit(n)), F.lit(_GROUP)
        )
        return F.coalesce(F.conv(digits, 16, 10).cast("bigint"), F.lit(0))

    return parse_group(1) * 65536 + parse_group(2)


def _in_networks(leading_bits: Column, networks: Sequence[str]) -> Column:
    """Check whether an address's first 32 bits fall in any of ``networks``, which must be /32 or wider."""

    def get_bounds(network: str) -> tuple[int, int]:
        parsed = ipaddress.ip_network(network)
        unused_bits = parsed.max_prefixlen - 32
        return int(parsed[0]) >> unused_bits, int(parsed[-1]) >> unused_bits

    def in_any_network(bits: Column) -> Column:
        return functools.reduce(
            operator.or_, (bits.between(*get_bounds(net)) for net in networks)
        )

    # Bind the bits to a lambda variable via a one-element array, so the address is parsed only once.
    return F.exists(F.array(leading_bits), in_any_network)
