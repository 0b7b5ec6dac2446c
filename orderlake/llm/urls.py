"""URL parsing and allow/block rule matching."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List for open web data.
COMMON_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(\[.*|[0-9.]*)\z"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased; empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1),
        _UPPER,
        _UPPER.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL has no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null. Block rules take precedence in ties."""
    matches = [
        F.when(
            host.rlike(rf"(\A|\.){re.escape(rule.host)}\z")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def extract_site(host: Column) -> Column:
    """Strip the user info, port and trailing dot from the host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_suffix_and_domain(
    site: Column, suffixes: Iterable[str] = COMMON_SUFFIXES
) -> tuple[Column, Column]:
    """Return the public suffix (longest match, else the last label) and the registered domain (suffix plus one label).

    For an IP address or an empty site, the suffix is empty and the domain is the site itself.
    """
    suffixes, suffix_depth = list(suffixes), F.lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == depth]
        suffix_depth = F.when(
            F.substring_index(site, ".", -depth).isin(candidates), depth
        ).otherwise(suffix_depth)
    suffix, domain = (
        F.call_function("substring_index", site, F.lit("."), -suffix_depth - offset)
        for offset in (0, 1)
    )
    is_ip_address = site.rlike(_IP_ADDRESS_PATTERN)
    return F.when(is_ip_address, "").otherwise(suffix), F.when(
        is_ip_address, site
    ).otherwise(domain)
