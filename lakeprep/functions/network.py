"""Convert IPv4 addresses to integers and join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, substring_index, when

from lakeprep.functions.expressions import to_column

JOIN_KEY_BITS = 16

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_PATTERN = (
    rf"\A{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def ip_to_int(address: Column | str) -> Column:
    """Convert a dotted IPv4 address to a long; null if invalid. Zero-padded octets are decimal."""
    halves = (substring_index(address, ".", count) for count in (2, -2))
    octets = (substring_index(half, ".", count) for half in halves for count in (1, -1))
    ip_int = lit(0).cast("long")
    for octet in octets:
        ip_int = ip_int * 256 + octet.try_cast("int")
    return when(to_column(address).rlike(_IPV4_PATTERN), ip_int)


def ip_join_key(ip_int: Column | str) -> Column:
    """Return the /16 prefix of an integer address, used as the join key for IP range lookups."""
    return shiftright(ip_int, JOIN_KEY_BITS)
