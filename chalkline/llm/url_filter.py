"""URL allow and block rules, with an inverted index to limit the rules evaluated per URL.

Each rule is indexed by its rarest literal token, the one found in the fewest URLs of the corpus.
A URL's tokens are used to look up candidate rules, and only their regexes are evaluated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from chalkline.llm.columns import ascii_lower, unique_column_name
from chalkline.llm.runtime import prepare_workers
from chalkline.llm.texts import as_bytes

ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, pharmacy, adult, spam and tracker sites, and for non-content pages.
BLOCKLIST_PATTERNS = (
    "||casino^",
    "-casino.",
    "||poker^",
    "||bets^",
    "-bets.",
    "||pills^",
    "-pills.",
    "||adult^",
    "||porn^",
    "||xxx^",
    "||spam^",
    "||ads^",
    "||adserver^",
    "||tracker^",
    "/wp-login.php",
    "/wp-admin/",
    "/cart/add^",
    "/logout^",
)

# Cap the total size of the rule regexes, because the index is broadcast.
MAX_RULE_BYTES = 64 << 20

_TOKEN_PATTERN = re.compile(rb"[a-z0-9]+")
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAIN_PATTERN = rb"^(?:[^/?.]*\.)*?"
_SEPARATOR_PATTERN = rb"(?:[^a-z0-9]|\Z)"
_NO_TOKEN = b""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose concatenated host, path and query match `expression`.

    Every matching URL contains all of `tokens`. If several rules match, the highest `priority`
    takes precedence; ties go to block rules, then to the rule listed first.
    """

    name: str
    verdict: str
    expression: bytes
    tokens: frozenset[bytes]
    priority: tuple[bool, int]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {self.name} must {ALLOW} or {BLOCK}, not {self.verdict}."
            )

    @property
    def is_site_rule(self) -> bool:
        return self.priority[0]

    @cached_property
    def matcher(self) -> re.Pattern[bytes]:
        return re.compile(self.expression)


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule matching URLs on `host` or its subdomains whose path starts with `path`.

    Site rules take precedence over pattern rules, and longer site rules over shorter ones.
    """
    if path[:1] not in ("", "/") or "?" in path:
        raise ValueError(f"The path {path} must start with a slash and have no query.")
    site = host.encode().lower() + path.encode()
    expression = _SUBDOMAIN_PATTERN + re.escape(site) + (b"" if path else rb"(?![^/?])")
    tokens = _extract_whole_tokens(site + (b"*" if path else b""))
    return UrlRule(
        site.decode(), verdict, expression, tokens, (True, len(site.decode()))
    )


def pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Build a rule from an Adblock-style pattern, matched anywhere in the URL ignoring ASCII case.

    `*` matches any text, `^` matches a non-alphanumeric character or the end of the URL, and a
    leading `||` anchors to the start of the host or one of its labels. Allow patterns override
    block patterns.
    """
    body = pattern.removeprefix("||").encode().lower()
    host_anchored = pattern.startswith("||")
    first, *rest = (
        re.escape(part).replace(rb"\^", _SEPARATOR_PATTERN) for part in body.split(b"*")
    )
    parts = [
        (_SUBDOMAIN_PATTERN if host_anchored else b"^.*?") + first,
        *(b".*?" + part for part in rest),
    ]
    # Atomic groups commit each part to its earliest match, so wildcards cannot backtrack.
    expression = b"(?is)" + b"".join(b"(?>" + part + b")" for part in parts)
    tokens = _extract_whole_tokens((b"" if host_anchored else b"*") + body + b"*")
    return UrlRule(pattern, verdict, expression, tokens, (False, verdict == ALLOW))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each `url`, adding or replacing `host`, `path`, `rule`, `pattern` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`. The highest-priority match is named in `rule` for a
    site rule, or in `pattern` otherwise. If no rule matches, the verdict is `default`. URLs are
    never truncated, rows are evaluated independently, and the pages are not shuffled.
    """
    if sum(len(rule.expression) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            f"The rules exceed {MAX_RULE_BYTES} bytes; apply them in several lists."
        )
    spark = pages.sparkSession
    prepare_workers(spark)
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    normalized_url = concat(host, path, query)
    index = spark.sparkContext.broadcast(
        RuleIndex(rules, _count_rule_tokens(pages, normalized_url, rules))
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        matched_rules = map(index.value.winner, as_bytes(urls))
        fields = [
            ("name", pa.string()),
            ("is_site_rule", pa.bool_()),
            ("verdict", pa.string()),
        ]
        rows = [
            rule and (rule.name, rule.is_site_rule, rule.verdict)
            for rule in matched_rules
        ]
        return pa.array(rows, pa.struct(fields))

    temp_column = unique_column_name(pages, "winner")
    match_udf = arrow_udf(
        match_rules, "name string, is_site_rule boolean, verdict string"
    )
    matched_rule = col(temp_column)
    columns = {
        "host": host,
        "path": path,
        "rule": when(matched_rule["is_site_rule"], matched_rule["name"]),
        "pattern": when(~matched_rule["is_site_rule"], matched_rule["name"]),
        "verdict": coalesce(matched_rule["verdict"], lit(default)),
    }
    return (
        pages.withColumn(temp_column, match_udf(normalized_url.cast("binary")))
        .withColumns(columns)
        .drop(temp_column)
    )


class RuleIndex:
    """Inverted index of rules by rarest token. Rules with no whole token are always candidates."""

    def __init__(self, rules: Sequence[UrlRule], token_counts: Mapping[bytes, int]):
        self._rules = sorted(
            rules, key=lambda r: (r.priority, r.verdict == BLOCK), reverse=True
        )
        self._filed = defaultdict(list)

        def token_cost(token: bytes) -> tuple[int, int, bytes]:
            return token_counts.get(token, 0), len(self._filed.get(token, ())), token

        for rank, rule in enumerate(self._rules):
            self._filed[min(rule.tokens, key=token_cost, default=_NO_TOKEN)].append(
                rank
            )

    def candidates(self, normalized_url: bytes) -> list[UrlRule]:
        """Return the candidate rules for the URL's tokens, highest priority first."""
        tokens = {_NO_TOKEN, *_TOKEN_PATTERN.findall(normalized_url.lower())}
        ranks = sorted(rank for token in tokens for rank in self._filed.get(token, ()))
        return [self._rules[rank] for rank in ranks]

    def winner(self, normalized_url: bytes) -> UrlRule | None:
        """Return the highest-priority rule that matches the URL, or None."""
        return next(
            (
                rule
                for rule in self.candidates(normalized_url)
                if rule.matcher.match(normalized_url)
            ),
            None,
        )


def _count_rule_tokens(
    pages: DataFrame, normalized_url: Column, rules: Sequence[UrlRule]
) -> dict[bytes, int]:
    """Count the URLs that contain each rule token."""
    literals = sorted({token.decode() for rule in rules for token in rule.tokens})
    rule_tokens = pages.sparkSession.createDataFrame(
        pa.table({"token": pa.array(literals, "string")})
    )
    tokens = regexp_extract_all(
        ascii_lower(normalized_url), lit(_TOKEN_PATTERN.pattern.decode()), 0
    )
    url_tokens = pages.select(explode_outer(array_distinct(tokens)).alias("token"))
    counts = (
        url_tokens.join(broadcast(rule_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    return {token.encode(): count for token, count in counts.collect()}


def _extract_whole_tokens(pattern: bytes) -> frozenset[bytes]:
    """Return the tokens not adjacent to a wildcard, which must match whole tokens in a URL."""
    return frozenset(
        token
        for token in re.findall(rb"[a-z0-9*]+", pattern.lower())
        if b"*" not in token
    )
