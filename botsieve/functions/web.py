"""Expressions that extract components of IP addresses and URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed explicitly for regexes. On Java 17, a character class with multiple ranges is very slow under concurrent tasks.
LETTERS_AND_DIGITS = string.ascii_letters + string.digits

IPV4_PATTERN = r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"
HOST_PATTERN = rf"\A(?i:https?)://([{LETTERS_AND_DIGITS}.-]*)"


def extract_subnet(ip: str) -> Column:
    """Return the first three octets (the /24 prefix) of an IPv4 address, or null for any other input."""
    return F.expr(
        f"if({ip} RLIKE r'{IPV4_PATTERN}', substring_index({ip}, '.', 3), NULL)"
    )


def extract_page(url: str) -> Column:
    """Return the URL without its query string and fragment."""
    return F.expr(f"substring_index(substring_index({url}, '?', 1), '#', 1)")


def extract_host(url: str) -> Column:
    """Return the lowercase host of an HTTP(S) URL, or an empty string for any other URL or null."""
    return F.expr(f"coalesce(lower(regexp_extract({url}, r'{HOST_PATTERN}', 1)), '')")
