"""Column expressions that extract language signals from a web page's HTML and URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from shortlist.llm.documents import sanitize_text

# Country-code TLDs mapped to the ISO 639-1 codes of their main languages.
COUNTRY_LANGUAGES = {
    "ar": ("es",),
    "at": ("de",),
    "au": ("en",),
    "be": ("fr", "nl"),
    "br": ("pt",),
    "ca": ("en", "fr"),
    "ch": ("de", "fr", "it"),
    "cl": ("es",),
    "cn": ("zh",),
    "de": ("de",),
    "es": ("es",),
    "fr": ("fr",),
    "ie": ("en",),
    "it": ("it",),
    "jp": ("ja",),
    "kr": ("ko",),
    "mx": ("es",),
    "nl": ("nl",),
    "nz": ("en",),
    "pl": ("pl",),
    "pt": ("pt",),
    "ru": ("ru",),
    "se": ("sv",),
    "tr": ("tr",),
    "tw": ("zh",),
    "ua": ("uk",),
    "uk": ("en",),
    "us": ("en",),
}

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the last two labels, or three under a public suffix such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
META_LANG_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)
# Matches comments and whole script/style/nav/footer elements, then any other tag or entity.
BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into a ``declared`` language tag and ``text``; keep ``page_id``, ``url``."""
    html = sanitize_text("html")
    tags = (
        regexp_extract(html, pattern, 1)
        for pattern in (HTML_LANG_PATTERN, META_LANG_PATTERN)
    )
    return pages.select(
        "page_id",
        "url",
        coalesce(*(nullif(tag, lit("")) for tag in tags)).alias("declared"),
        regexp_replace(html, BOILERPLATE_PATTERN, " ").alias("text"),
    )


def primary_language(tag: Column) -> Column:
    """Return the primary language subtag (``pt`` for ``pt-BR``), or null if there is none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), lit(""))


def extract_domain_parts(url: Column) -> dict[str, Column]:
    """Extract the TLD, registered domain and host of a URL or hostname; missing parts are empty."""
    host = regexp_extract(lower(sanitize_text(url)), HOST_PATTERN, 1)
    return {
        "suffix": regexp_extract(host, r"\.([^.]+)$", 1),
        "domain": regexp_extract(host, DOMAIN_PATTERN, 1),
        "host": host,
    }
