"""Tag and summary cleaning and tokenising as native column expressions.

The patterns are written once here and used unchanged by Spark (Java regex) and, in the SQL
SQL that states expected results, by DuckDB (RE2); both engines read the same escapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: ASCII tab to carriage return, the
# four information separators, space, next line, no-break space, ogham space, the en quad to
# hair space range, line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# The same characters as a plain string, for trimming.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Separator between tag names in the corpus tag string: space, vertical bar, space.
TAG_SEPARATOR = " | "

# Tag cleaning defaults.
MAX_TAG_WORDS = 6
MIN_TAG_CHARS = 3
# First names whose tag is dropped when it is the name alone or with the surname given here.
STANDALONE_NAMES = [("hermione", "granger"), ("draco", "malfoy"), ("harry", "potter"),
                    ("ron", "weasley"), ("ginny", "weasley")]
# Surnames removed wherever they occur as whole words.
SURNAMES = ["granger", "malfoy", "potter", "weasley", "lovegood", "longbottom", "zabini",
            "parkinson", "dumbledore"]

# Summary placeholders: self-deprecating "I suck at summaries", pointers elsewhere
# ("see inside", "see tags", "see notes", "what it says") and single lines of at most
# SHORT_SUMMARY_CHARS characters.
SHORT_SUMMARY_CHARS = 25

# Tag tokens: an ASCII letter or underscore followed by one or more ASCII letters, digits or
# underscores.
TAG_TOKEN_PATTERN = r"[A-Za-z_][A-Za-z0-9_]+"
# Summary tokens: runs of two or more Unicode letters, numbers or underscores.
SUMMARY_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def standalone_name_pattern(names=STANDALONE_NAMES) -> str:
    alts = "|".join(f"{first}(?:{WHITESPACE}+{last})?" for first, last in names)
    return rf"(?iU)\A(?:{alts})\z"


def surname_pattern(surnames=SURNAMES) -> str:
    return rf"(?iU)\b(?:{'|'.join(surnames)})\b"


def placeholder_summary_pattern(max_chars: int = SHORT_SUMMARY_CHARS) -> str:
    ws = WHITESPACE
    return (rf"(?iU)\A{ws}*(?:i{ws}+)?(?:suck|am{ws}+bad){ws}+at{ws}+summar"
            rf"|see{ws}+(?:inside|tags|notes)"
            rf"|what{ws}+it{ws}+says"
            rf"|\A[^\n]{{0,{max_chars}}}\n?\z")


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break spaces included)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def word_count(col: Column) -> Column:
    """Number of whitespace-separated words of an already stripped string."""
    return F.when(col == "", F.lit(0)).otherwise(F.size(F.split(col, f"{WHITESPACE}+")))


def split_tag_string(col: Column) -> Column:
    """The corpus tag string as an array of names; '' gives an empty array."""
    return F.when(col.isNull() | (col == ""), F.array().cast("array<string>")).otherwise(
        F.split(col, r" \| "))


def clean_tags(tags: Column, max_words: int = MAX_TAG_WORDS, min_chars: int = MIN_TAG_CHARS,
               names=STANDALONE_NAMES, surnames=SURNAMES) -> Column:
    """Clean an array of raw tag names, keeping order, case and repeats.

    Each tag is stripped; dropped when empty or longer than ``max_words`` words; dropped when
    it is wholly a listed first name, alone or with its surname; listed surnames are deleted
    as whole words; whitespace runs collapse to one space; tags shorter than ``min_chars``
    are dropped; spaces and slashes become underscores.
    """
    standalone = standalone_name_pattern(names)
    surname = surname_pattern(surnames)
    step = F.transform(F.coalesce(tags, F.array().cast("array<string>")), strip)
    step = F.filter(step, lambda t: (t != "") & (word_count(t) <= max_words))
    step = F.filter(step, lambda t: ~t.rlike(standalone))
    step = F.transform(step, lambda t: strip(F.regexp_replace(
        F.regexp_replace(t, surname, ""), f"{WHITESPACE}+", " ")))
    step = F.filter(step, lambda t: F.length(t) >= min_chars)
    return F.transform(step, lambda t: F.translate(t, " /", "__"))


def clean_summary(summary: Column, max_chars: int = SHORT_SUMMARY_CHARS) -> Column:
    """'' for null, empty and placeholder summaries; otherwise the stripped summary."""
    garbage = placeholder_summary_pattern(max_chars)
    return (F.when(summary.isNull() | (summary == "") | summary.rlike(garbage), F.lit(""))
            .otherwise(strip(summary)))


def tag_tokens(cleaned: Column) -> Column:
    """Lower-case tag tokens of an array of cleaned tags, left to right."""
    return F.regexp_extract_all(F.lower(F.array_join(cleaned, " ")),
                                F.lit(TAG_TOKEN_PATTERN), F.lit(0))


def summary_tokens(cleaned: Column) -> Column:
    """Lower-case word tokens of a cleaned summary, in order."""
    return F.regexp_extract_all(F.lower(cleaned), F.lit(SUMMARY_TOKEN_PATTERN), F.lit(0))


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by each pair of adjacent tokens joined with one space."""
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, bigrams)


def split_commas(col: Column) -> Column:
    """A comma-joined string as a list: pieces stripped, empty pieces dropped; null stays null."""
    return F.filter(F.transform(F.split(col, ","), strip), lambda t: t != "")


def embedding_text(cleaned_tags: Column, cleaned_summary: Column) -> Column:
    """Cleaned tags joined by spaces, one space, the cleaned summary; the whole stripped."""
    return strip(F.concat(F.array_join(cleaned_tags, " "), F.lit(" "),
                          F.coalesce(cleaned_summary, F.lit(""))))
