"""Column expressions that tokenize text.

Two tokenizer profiles exist.  Both lowercase the text, split it into maximal
runs of non-delimiter characters and then delete every character outside
``a``-``z`` from each run, which may leave the empty word ``""``.

* ``index``: splits on 21 delimiters -- space, double quote, ``&``, ``#``,
  ``(``, ``)``, tab, LF, CR, FF, comma, period, colon, semicolon, ``?``,
  ``!``, ``[``, ``]``, apostrophe, ``*`` and the hyphen.
* ``stopword``: the same 21 delimiters plus the digits ``0`` and ``9``
  (no other digit), so ``ab0cd`` gives ``ab`` and ``cd`` while ``ab5cd``
  gives ``abcd``.

Splitting happens before stripping: ``don't`` gives ``don`` and ``t``, while
``a/b`` gives ``ab`` and ``café`` gives ``caf``.  A no-break space, a curly
apostrophe or an em dash is not a delimiter, so it vanishes without splitting.

When only non-empty words are wanted, :func:`nonempty_words` gets them
without splitting first: it deletes every character that is neither a
delimiter nor ``a``-``z`` from the line once and takes the runs of letters,
which yields the same words in the same order.

Everything here is a built-in expression (``lower``, ``regexp_extract_all``,
``regexp_replace``) evaluated in the JVM; only the rendering of frequency
postings uses a lambda (``transform``), on final results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns, Java regex syntax (also valid for RE2/DuckDB): a token is a
# maximal run of characters outside the delimiter set.
INDEX_TOKEN_PATTERN = r"""[^ "&#()\t\n\r\f,.:;?!\[\]'*\-]+"""
STOPWORD_TOKEN_PATTERN = r"""[^ "&#()\t\n\r\f,.:;?!\[\]'*\-09]+"""

# Characters a word keeps after stripping.
NON_LETTER_PATTERN = "[^a-z]"

# Raw tokens that strip to the empty word: maximal runs of non-delimiters
# holding no a-z letter (no non-delimiter directly before or after the run).
INDEX_EMPTY_TOKEN_PATTERN = r"""(?<![^ "&#()\t\n\r\f,.:;?!\[\]'*\-])[^ "&#()\t\n\r\f,.:;?!\[\]'*\-a-z]+(?![^ "&#()\t\n\r\f,.:;?!\[\]'*\-])"""
STOPWORD_EMPTY_TOKEN_PATTERN = r"""(?<![^ "&#()\t\n\r\f,.:;?!\[\]'*\-09])[^ "&#()\t\n\r\f,.:;?!\[\]'*\-09a-z]+(?![^ "&#()\t\n\r\f,.:;?!\[\]'*\-09])"""

# Characters that are neither a delimiter nor a-z.  Deleting them from a
# lowercased line turns every raw token into its word in place (delimiters
# stay, so tokens never merge), and the non-empty words are then the runs of
# a-z: one replace and one extract per line instead of a replace per token.
INDEX_NOISE_PATTERN = r"""[^a-z "&#()\t\n\r\f,.:;?!\[\]'*\-]"""
STOPWORD_NOISE_PATTERN = r"""[^a-z "&#()\t\n\r\f,.:;?!\[\]'*\-09]"""

PROFILES = {"index": INDEX_TOKEN_PATTERN, "stopword": STOPWORD_TOKEN_PATTERN}
NOISE_PATTERNS = {"index": INDEX_NOISE_PATTERN, "stopword": STOPWORD_NOISE_PATTERN}
EMPTY_TOKEN_PATTERNS = {"index": INDEX_EMPTY_TOKEN_PATTERN, "stopword": STOPWORD_EMPTY_TOKEN_PATTERN}


def token_pattern(profile: str) -> str:
    """Return the raw-token regex of a tokenizer profile (``index`` or ``stopword``)."""
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown tokenizer profile {profile!r}; use one of {sorted(PROFILES)}") from None


def lowercase(text: Column) -> Column:
    """Full Unicode lowercasing ('İ' becomes 'i' + U+0307, the Kelvin sign 'k')."""
    return F.lower(text)


def split_tokens(text: Column, profile: str = "index") -> Column:
    """Raw tokens of a line in order of appearance, before non-letters are stripped.

    A null, empty or delimiter-only text gives an empty array.  ``split`` is
    deliberately not used: it yields ``""`` around leading and trailing
    delimiters, which would add spurious empty words.
    """
    raw = F.regexp_extract_all(lowercase(text), F.lit(token_pattern(profile)), 0)
    return F.coalesce(raw, F.array().cast("array<string>"))


def nonempty_words(text: Column, profile: str = "index") -> Column:
    """The non-empty words of a line in order: its tokens stripped, empty words left out."""
    token_pattern(profile)
    letters = F.regexp_replace(lowercase(text), NOISE_PATTERNS[profile], "")
    return F.coalesce(F.regexp_extract_all(letters, F.lit("[a-z]+"), 0), F.array().cast("array<string>"))


def strip_non_letters(token: Column) -> Column:
    """Delete every character outside ``a``-``z``; the result may be ``""``."""
    return F.regexp_replace(token, NON_LETTER_PATTERN, "")


def count_tokens(text: Column, profile: str = "index") -> Column:
    """Number of raw tokens in a line (0 for null text), without exploding it."""
    return F.size(split_tokens(text, profile)).cast("long")


def count_empty_tokens(text: Column, profile: str = "index") -> Column:
    """Number of raw tokens in a line that strip to the empty word.

    Counted with one regex over the line rather than a lambda over its
    tokens, so the expression stays inside whole-stage codegen.
    """
    if profile not in EMPTY_TOKEN_PATTERNS:
        token_pattern(profile)
    empty = F.regexp_extract_all(lowercase(text), F.lit(EMPTY_TOKEN_PATTERNS[profile]), 0)
    return F.size(F.coalesce(empty, F.array().cast("array<string>"))).cast("long")


def render_postings(docs: Column) -> Column:
    """``doc1,doc2``: documents joined by commas in array order, unescaped."""
    return F.array_join(docs, ",")


def render_frequency_postings(postings: Column) -> Column:
    """``doc1#3,doc2#1``: ``doc#tf`` entries joined by commas in array order.

    The array is expected sorted by ``doc`` already; sorting the rendered
    strings instead could reorder names that share a prefix.
    """
    return F.array_join(
        F.transform(postings, lambda p: F.concat(p["doc"], F.lit("#"), p["tf"].cast("string"))),
        ",",
    )
