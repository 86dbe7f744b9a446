"""Tokenizer rules as Spark column expressions (Java regular expressions).

Three tokenizers exist:

* ``whitespace``: maximal runs of characters other than space, tab, newline,
  vertical tab, form feed and carriage return.  Case and punctuation are kept;
  a no-break space is part of a token.
* ``split``: whitespace tokens with characters U+0000..U+0020 trimmed from both
  ends, plus one empty token for a document whose text is empty, or begins with
  whitespace and holds some other character.
* ``clean``: runs of characters other than space, tab, newline, form feed and
  carriage return (vertical tab is *not* a separator), lowercased, with eleven
  punctuation characters deleted, then dropped when empty or noise.

Tokens never span a newline, so all three work line by line; only the extra
empty token of ``split`` looks at the document as a whole (its first character).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators of the whitespace and split tokenizers: space, tab, newline,
# vertical tab, form feed, carriage return.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Separators of the clean tokenizer: space, tab, newline, form feed, carriage return.
CLEAN_SEPARATOR_RUN = "[ \\t\\n\\f\\r]+"
# A character that is not a whitespace separator.
NON_WHITESPACE = "[^ \\t\\n\\x0B\\f\\r]"
# Starts with a whitespace separator.
LEADING_WHITESPACE = "\\A[ \\t\\n\\x0B\\f\\r]"
# Characters U+0000..U+0020 at either end of a token, as Java's String.trim removes them.
TRIM_EDGES = "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
# The eleven punctuation characters the clean tokenizer deletes: . , ' { } = ( ! ? ) "
STRIP_CHARACTERS = "[.,'{}=(!?)\"]"
# Normalised tokens the clean tokenizer drops: empty, bracketed, digit-led ending in a
# word character, or symbol-led followed only by ASCII letters, digits or colons.
# Non-ASCII letters count as symbols here, so 'élan' drops and 'été' stays.
NOISE = "(?s)\\A(?:|\\[.*\\]|[0-9](?:.*[\\p{L}\\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)\\z"

TOKENIZERS = ("whitespace", "split", "clean")


def raw_tokens(text: Column, separators: str = WHITESPACE_RUN) -> Column:
    """Array of the separator-delimited runs of ``text``; may hold empty strings,
    which :func:`terms_of` drops."""
    return F.split(text, separators)


def trim_edges(token: Column) -> Column:
    """Removes characters U+0000..U+0020 from both ends."""
    return F.regexp_replace(token, TRIM_EDGES, "")


def normalize(token: Column) -> Column:
    """Lowercases, then deletes the strip characters anywhere in the token."""
    return F.regexp_replace(F.lower(token), STRIP_CHARACTERS, "")


def is_kept(normalized: Column) -> Column:
    """True when the clean tokenizer keeps this normalised token."""
    return ~normalized.rlike(NOISE)


def separators_of(tokenizer: str) -> str:
    if tokenizer in ("whitespace", "split"):
        return WHITESPACE_RUN
    if tokenizer == "clean":
        return CLEAN_SEPARATOR_RUN
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def terms_of(df: DataFrame, text: str, tokenizer: str, keep: list[str],
             term: str = "term") -> DataFrame:
    """One row per term that column ``text`` of each row contributes under ``tokenizer``.

    Written as explode, filter and project (no lambda functions), so the plan
    stays in whole-stage code generation and identical scans are shared.  The
    extra empty token of ``split`` is not included; it depends on the whole
    document, see :func:`needs_empty_token`.
    """
    return cleaned_terms(split_tokens(df, text, tokenizer, keep, term), tokenizer, keep, term)


def split_tokens(df: DataFrame, text: str, tokenizer: str, keep: list[str], term: str = "term") -> DataFrame:
    """One row per token of column ``text`` as it stands there, before :func:`cleaned_terms`."""
    raw = df.select(*keep, F.explode(raw_tokens(F.col(text), separators_of(tokenizer))).alias(term))
    return raw.where(F.col(term) != F.lit(""))


def cleaned_terms(raw: DataFrame, tokenizer: str, keep: list[str], term: str = "term",
                  count: str | None = None) -> DataFrame:
    """The rows of ``raw`` with the token in column ``term`` trimmed or normalised; dropped tokens are left out.

    ``count`` names the column of ``raw`` with each token's number, if tokens are counted already.
    """
    if tokenizer == "whitespace":
        return raw
    if tokenizer == "split":
        return raw.select(*keep, trim_edges(F.col(term)).alias(term))
    normalized = raw.select(*keep, normalize(F.col(term)).alias(term))
    # With the count in the condition it stays above the counting and looks at distinct tokens only.
    return normalized.where(F.when(F.col(count) > 0, is_kept(F.col(term))) if count else is_kept(F.col(term)))


def needs_empty_token(text_is_empty: Column, starts_with_whitespace: Column,
                      has_token: Column) -> Column:
    """Whether the split tokenizer adds its leading empty token to a document."""
    return text_is_empty | (starts_with_whitespace & has_token)


def text_needs_empty_token(text: Column) -> Column:
    """:func:`needs_empty_token` for a document given as one text value."""
    text = F.coalesce(text, F.lit(""))
    return needs_empty_token(text == F.lit(""), text.rlike(LEADING_WHITESPACE),
                             text.rlike(NON_WHITESPACE))
