"""Allow or block URLs using glob rules, all evaluated in a single pass over each URL.

Rules match the canonical URL: a dot, the lower-cased host, then the path. For
``https://News.Example.org/a/b?x=1`` that is ``.news.example.org/a/b``. The leading dot lets
``*.example.org/**`` match the site itself as well as its subdomains. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.glob_automaton import NO_MATCH, GlobAutomaton, escape
from freshjoin.llm.text import ascii_lower

ALLOW = "allow"
BLOCK = "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The automaton is serialized to every task and uses 64 bytes per pattern byte.
MAX_PATTERN_BYTES = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for canonical URLs that match a ``GlobAutomaton`` pattern."""

    verdict: str
    pattern: str
    name: str | None = None

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def build_site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Turn pairs like ``("block", "example.com/en/")`` into rules, the longest first.

    A rule fits its host and all subdomains wherever the path starts with the rule's path. Without
    a path it also fits URLs that have none. Rules of equal length keep their order.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda pair: -len(pair[1])):
        host, slash, path = site.partition("/")
        host_pattern = "*." + escape(host.encode().lower().decode())
        rules.append(UrlRule(verdict, f"{host_pattern}/{escape(path)}**", site))
        if not slash:
            rules.append(UrlRule(verdict, host_pattern, site))
    return rules


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url`` using the first matching rule.

    Adds ``host``, ``path``, the matched rule's name as ``rule``, its ``pattern`` and the
    ``verdict``, replacing columns of those names. Without a match, rule and pattern are null and
    the verdict is ``default``. The host follows the first ``://`` and ends at ``/``, ``?`` or
    ``#``; the path ends at ``?`` or ``#``.

    A URL that is null, empty or lacks ``://`` has an empty host and path. Very long URLs are
    matched in linear time without truncation. Rows are evaluated independently, so duplicates and
    nulls in other columns pass through. Empty input returns no rows.
    """
    if sum(len(rule.pattern.encode()) + 1 for rule in rules) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the patterns exceed {MAX_PATTERN_BYTES} bytes; apply them in parts"
        )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    ).withColumn("host", ascii_lower(F.col("host")))
    matched_rule = _first_matching_rule(F.concat(F.lit("."), "host", "path"), rules)
    return parsed.withColumns(
        {
            "rule": matched_rule["name"],
            "pattern": matched_rule["pattern"],
            "verdict": F.coalesce(matched_rule["verdict"], F.lit(default)),
        }
    )


def _first_matching_rule(canonical_url: Column, rules: Sequence[UrlRule]) -> Column:
    automaton = GlobAutomaton([rule.pattern for rule in rules])
    fields = {
        field: pa.array([getattr(rule, field) for rule in rules], pa.string())
        for field in ("name", "pattern", "verdict")
    }

    def match_urls(urls: pa.Array) -> pa.Array:
        matches = automaton.first_match(ByteTexts.of(urls))
        indices = pa.array(matches, mask=matches == NO_MATCH)
        return pa.StructArray.from_arrays(
            [arr.take(indices) for arr in fields.values()], fields
        )

    rule_schema = "name string, pattern string, verdict string"
    return F.arrow_udf(match_urls, rule_schema)(canonical_url)
