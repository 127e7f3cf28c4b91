"""IPv4 address validation, numbering, classing and range membership as Columns."""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Four decimal octets 0-255, no leading zeros, nothing around them (not even space).
VALID_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

# Ranges Python's ipaddress treats as private (IPv4Address.is_private), and the
# exceptions inside them; the RFC 1918 blocks are the strict subset.
PRIVATE_NETWORKS = [
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15",
    "198.51.100.0/24", "203.0.113.0/24", "240.0.0.0/4",
]
PRIVATE_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]
RFC1918_NETWORKS = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]

# Default network masks of the classful address classes.
CLASS_MASKS = {"A": "255.0.0.0", "B": "255.255.0.0", "C": "255.255.255.0"}


def _bounds(cidr: str) -> tuple[int, int]:
    net = ipaddress.ip_network(cidr)
    return int(net.network_address), int(net.broadcast_address)


def is_valid(ip: Column) -> Column:
    """True for a well-formed dotted quad; false for anything else, null included."""
    return F.coalesce(ip.rlike(VALID_IPV4), F.lit(False))


def ip_number(ip: Column) -> Column:
    """The unsigned 32-bit number of a valid address as a long; null when invalid."""
    parts = F.split(ip, r"\.")
    num = None
    for i, shift in enumerate((24, 16, 8, 0)):
        term = F.shiftleft(F.get(parts, i).cast("long"), shift)
        num = term if num is None else num + term
    return F.when(is_valid(ip), num)


def network_text(first: Column, length: Column) -> Column:
    """``a.b.c.d/n`` of a network from the number of its lowest address and its prefix length."""
    octets = [F.shiftright(first, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), length.cast("string"))


def prefix_length(network: Column) -> Column:
    """Prefix length of ``a.b.c.d/n``, 0 to 32; null for any other text."""
    length = F.regexp_extract(network, r"/([0-9]{1,2})\z", 1).try_cast("int")
    return F.when(is_valid(F.substring_index(network, "/", 1)) & (length <= 32), length)


def ip_class(number: Column) -> Column:
    """Class letter by first octet; ``Special`` for 127, ``N/A`` for 255 or invalid."""
    first = F.shiftright(number, 24)
    return (F.when(number.isNull(), "N/A")
             .when(first <= 126, "A").when(first == 127, "Special")
             .when(first <= 191, "B").when(first <= 223, "C")
             .when(first <= 239, "D").when(first <= 254, "E").otherwise("N/A"))


def default_mask(cls: Column) -> Column:
    """Default mask of classes A, B and C, else ``Not Applicable``."""
    expr = F.when(F.lit(False), F.lit(None))
    for k, v in CLASS_MASKS.items():
        expr = expr.when(cls == k, v)
    return expr.otherwise("Not Applicable")


def in_networks(number: Column, networks: list[str], exceptions: list[str] = ()) -> Column:
    """True when the address number lies in one of the CIDR blocks (and is not excepted)."""
    cond = F.lit(False)
    for cidr in networks:
        lo, hi = _bounds(cidr)
        cond = cond | number.between(lo, hi)
    for ex in exceptions:
        cond = cond & (number != int(ipaddress.ip_address(ex)))
    return F.coalesce(cond, F.lit(False))


def yes_no(c: Column) -> Column:
    return F.when(c, "Y").otherwise("N")
