"""Column expressions for parsing HTML and URLs, tolerant of malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
)

_NON_TEXT_PATTERN = "(?is)" + "|".join(
    [
        r"<(script|style)\b.*?(?:</\1\s*>|\z)",
        r"<(nav|footer|aside)\b.{0,20000}?</\2\s*>",
        r"<!--.*?(?:-->|\z)",
        r"<[^<>]*+>",
        r"&#?\w{1,8};",
    ]
)
_LANGUAGE_VALUE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_VALUE_PATTERN}",
    rf"""(?i)<meta\b(?=[^<>]*?["'=]content-language)[^<>]*?\scontent{_LANGUAGE_VALUE_PATTERN}""",
)
# Second-level domains used under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gov|net|org"


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles, comments, entities, and nav, aside and footer elements."""
    return regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the language code from the ``html`` tag, falling back to a ``meta`` tag.

    The region subtag is dropped. Returns null if no language is declared.
    """
    candidates = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return lower(coalesce(*candidates))


def extract_host(url: str) -> Column:
    """Return the lowercase host, or an empty string if the URL has none."""
    normalized_url = lower(coalesce(url, lit("")))
    host = regexp_extract(
        normalized_url, r"^\s*(?:[a-z]+:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,253})", 1
    )
    return rtrim(host, lit("."))


def extract_domain(host: str) -> Column:
    """Extract the registered domain heuristically, falling back to the host itself."""
    pattern = rf"(?:^|\.)([^.]+\.(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[a-z]+))$"
    return coalesce(nullif(regexp_extract(host, pattern, 1), lit("")), host)


def extract_tld(host: str) -> Column:
    """Return the top-level domain if it has two or three letters, otherwise an empty string."""
    return regexp_extract(host, r"\.([a-z]{2,3})$", 1)
