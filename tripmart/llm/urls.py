"""Allow or block pages using a small set of site rules and an arbitrarily large URL blocklist."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.bloom import MAX_BLOCKS, bloom_filter_join

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z"
_PATH_STRIP_PATTERN = r"/\.?(?=/)|/(\.|index\.html?)?\z"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Unreserved characters are equivalent to their percent-encoded forms (RFC 3986, section 2.3).
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, as in ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches ``host`` and ``path``."""
        return F.concat(F.lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, empty and ``.`` segments, index pages, tracking
    parameters and fragment. Decodes unreserved characters, resolves ``..``, and sorts the remaining parameters.
    """

    def canonicalize(decoded_url: Column) -> Column:
        host = F.regexp_replace(url_host(decoded_url), _HOST_STRIP_PATTERN, "")
        path = F.regexp_replace(
            _resolve_parent_segments(url_path(decoded_url)), _PATH_STRIP_PATTERN, ""
        )
        params = F.filter(
            F.split(_extract_url_part(decoded_url, 3), "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        query = F.regexp_replace(
            F.array_join(F.sort_array(params), "&"), r"(?s)^(?=.)", "?"
        )
        return F.when(host != "", F.concat(host, path, query))

    # Bind the decoded URL to a lambda argument so it is evaluated once rather than once per component.
    return F.transform(F.array(_normalize_percent_encoding(url)), canonicalize)[0]


def evaluate_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages_df`` (``page_id``, ``url``).

    The longest matching rule takes precedence, and block wins ties. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocklist_df``. Only a Bloom filter of the blocklist,
    with at most ``max_blocks`` blocks, is broadcast. Candidate matches are verified by an exact join, so a
    saturated filter slows the job but never blocks a page incorrectly.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (its name or null), ``verdict``, ``canonical_url`` and
    ``listed``. A URL that is null or lacks ``://`` has an empty host and path and is allowed; in the blocklist
    it is ignored. Duplicate pages are each evaluated, the blocklist is deduplicated, extra columns are
    ignored, and either input may be empty.
    """
    url = F.col("url")
    # Use a generator so the expression is evaluated once; a plain column would be inlined into every join condition.
    canonical_col = F.explode(F.array(canonical_url(url))).alias("canonical_url")
    blocked_urls_df = (
        blocklist_df.select(canonical_col)
        .dropna()
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    parsed_df = pages_df.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_col,
    )

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in rules_by_precedence
    )
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    is_listed = F.col("listed").isNotNull()
    return bloom_filter_join(
        parsed_df, blocked_urls_df, "canonical_url", max_blocks=max_blocks
    ).select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        F.coalesce(best_match[1], F.when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters in ``url`` and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = F.upper(part.substr(2, 2))
        character = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        prefix = F.when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            F.concat(F.lit("%"), hex_digits)
        )
        return F.when(
            part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"),
            F.concat(prefix, F.substr(part, F.lit(4))),
        ).otherwise(part)

    parts = F.transform(
        F.split(url, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape
    )
    return F.when(url.contains("%"), F.array_join(parts, "")).otherwise(url)


def _resolve_parent_segments(path: Column) -> Column:
    """Resolve ``..`` segments in ``path`` without traversing above the root."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        should_skip = (segment == "..") | (acc["climbs"] > 0)
        pending_skips = F.when(segment == "..", acc["climbs"] + 1).otherwise(
            F.greatest(acc["climbs"] - 1, F.lit(0))
        )
        suffix = F.when(should_skip, acc["rest"]).otherwise(
            F.concat(F.lit("/"), segment, acc["rest"])
        )
        return F.struct(pending_skips.alias("climbs"), suffix.alias("rest"))

    segments = F.reverse(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    )
    resolved = F.aggregate(
        segments, F.expr("struct(0 AS climbs, '' AS rest)"), resolve_segment
    )["rest"]
    return F.when(path.contains("/.."), resolved).otherwise(path)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
