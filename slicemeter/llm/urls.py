"""Column expressions for URL hosts, paths, registered domains and allow/block rules."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
PUBLIC_SUFFIXES = (
    "ac.jp",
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
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or '' if there is none.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    host = ifnull(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or '' if there is none."""
    return ifnull(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def site_name(host: Column) -> Column:
    """Normalize a host by stripping userinfo, port and trailing dot, which don't identify a site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def domain_and_suffix(site: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Return a site's registered domain and its longest public suffix.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    n_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == count]
        n_labels = when(
            substring_index(site, ".", -count).isin(candidates), count
        ).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"\A([0-9.]+\z|\[)")
    return (
        when(is_ip_address, site).otherwise(get_last_labels(n_labels + 1)),
        when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
