"""Column expressions for parsing URLs and matching them against allow and block rules."""

import string
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Second-level labels and country-code TLDs that combine into compound public suffixes such as co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
SECOND_LEVEL_COUNTRIES = ("au", "br", "cn", "in", "jp", "nz", "uk", "za")
COMPOUND_SUFFIXES = tuple(
    map(".".join, product(SECOND_LEVEL_LABELS, SECOND_LEVEL_COUNTRIES))
)
IP_ADDRESS_SUFFIX = "[address]"


class Rule(NamedTuple):
    """An "allow" or "block" rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if missing."""
    host = F.coalesce(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if missing."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2), F.lit(""))


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def public_suffix(
    hostname: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the last label, or the last two for a compound suffix. IP addresses map to `IP_ADDRESS_SUFFIX`."""
    last_two_labels = F.substring_index(hostname, ".", -2)
    return (
        F.when(hostname.rlike(r"^(\[.*|[0-9.]+)\z"), IP_ADDRESS_SUFFIX)
        .when(last_two_labels.isin(*compound_suffixes), last_two_labels)
        .otherwise(F.substring_index(hostname, ".", -1))
    )


def registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus the preceding label (eTLD+1). IP addresses are returned unchanged."""
    return (
        F.when(suffix == IP_ADDRESS_SUFFIX, hostname)
        .when(suffix.contains("."), F.substring_index(hostname, ".", -3))
        .otherwise(F.substring_index(hostname, ".", -2))
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules win ties."""
    best_match = F.lit(None).cast("struct<name string, verdict string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, rule_struct).otherwise(best_match)
    return best_match
