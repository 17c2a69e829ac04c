"""Text rules for posts: defaults, keyword matching, currency tags, classifier text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title keywords a forum is tracked for when its feed names none.
DEFAULT_KEYWORDS = ("bitcoin", "btc")

# Currency tags, first matching rule wins; each rule lists the substrings that
# select it, matched in title or body ignoring ASCII case.
DEFAULT_CURRENCY_RULES = (
    ("Bitcoin", ("bitcoin", "btc")),
    ("Ethereum", ("ethereum", "eth")),
)
DEFAULT_CURRENCY = "Other"

DELETED_AUTHOR = "Deleted"


def fill_author(author: Column) -> Column:
    """A missing author becomes ``Deleted``."""
    return F.coalesce(author, F.lit(DELETED_AUTHOR))


def fill_body(body: Column) -> Column:
    """A missing body becomes the empty string; other bodies stay as they are."""
    return F.coalesce(body, F.lit(""))


def combine_title_body(title: Column, body: Column) -> Column:
    """The classifier's text: the title, or title + newline + body when a body exists."""
    return F.when(body.isNull(), title).otherwise(F.concat(title, F.lit("\n"), body))


def title_has_keyword(title: Column, keywords: Sequence[str] | Column) -> Column:
    """True when the lower-cased title contains any lower-cased keyword as a literal substring.

    ``keywords`` is either a Python list or an array column (one list per row,
    as joined from the forum feeds).  An empty list matches nothing.
    """
    lowered = F.lower(title)
    if isinstance(keywords, Column):
        return F.coalesce(F.exists(keywords, lambda k: F.instr(lowered, F.lower(k)) > 0), F.lit(False))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | (F.instr(lowered, F.lower(F.lit(k))) > 0)
    return F.coalesce(cond, F.lit(False))


def _ascii_case_pattern(words: Sequence[str]) -> str:
    # Java regexes fold only ASCII letters under (?i) unless UNICODE_CASE is set.
    return "(?i)" + "|".join(re.escape(w) for w in words)


def mentions_any(text: Column, words: Sequence[str]) -> Column:
    """Null-safe: does ``text`` contain any of ``words``, ignoring ASCII case?"""
    return F.coalesce(text.rlike(_ascii_case_pattern(words)), F.lit(False))


def tag_currency(title: Column, body: Column,
                 rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CURRENCY_RULES,
                 default: str = DEFAULT_CURRENCY) -> Column:
    """The first rule whose words appear in the title or the body; else ``default``."""
    tag = F.lit(default)
    for label, words in reversed(list(rules)):
        tag = F.when(mentions_any(title, words) | mentions_any(body, words), F.lit(label)).otherwise(tag)
    return tag
