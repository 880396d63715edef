"""Text normalisation expressions.

All functions take and return Columns so that they stay inside the JVM and
compose into a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str methods see it: Unicode white space plus the
# information separators U+001C..U+001F. Java's default \s would miss no-break
# spaces, so the Unicode flag is set.
WS_CLASS = r"\s\x1c-\x1f"
WS_RUN = r"(?U)[" + WS_CLASS + r"]+"
EDGE_WS = r"(?U)^[" + WS_CLASS + r"]+|[" + WS_CLASS + r"]+$"

# Characters stripped from both ends of a title token before lexicon lookup.
TOKEN_EDGE_PUNCT = r"""^[!?.,;:'"()]+|[!?.,;:'"()]+$"""



def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def trim_ws(col: Column) -> Column:
    """Trim leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(col, EDGE_WS, "")


def ingredient_tokens(col: Column) -> Column:
    """Split a raw ingredient list into cleaned, ordered tokens.

    Lowercase; delete each shortest parenthesised note that does not cross a
    line feed; collapse white space; split on commas; trim and drop empty
    items; finally keep only a-z, 0-9 and space (no second trim, so a token may
    be empty or keep inner double spaces). NULL gives an empty list.
    """
    lowered = F.lower(col)
    no_notes = F.regexp_replace(lowered, r"\([^\n]*?\)", "")
    spaced = F.regexp_replace(no_notes, WS_RUN, " ")
    items = F.transform(F.split(spaced, ","), lambda s: F.trim(s))
    kept = F.filter(items, lambda s: s != "")
    cleaned = F.transform(kept, lambda s: F.regexp_replace(s, "[^a-z0-9 ]", ""))
    return F.when(col.isNull(), empty_strings()).otherwise(cleaned)


def cleaned_term(col: Column) -> Column:
    """A whole ingredient term cleaned like a token: 'Zinc PCA (fine)*' gives 'zinc pca'.

    Commas do not split it, and it is trimmed once more at the end.
    """
    no_notes = F.regexp_replace(F.lower(col), r"\([^\n]*?\)", "")
    spaced = F.trim(F.regexp_replace(no_notes, WS_RUN, " "))
    return F.trim(F.regexp_replace(spaced, "[^a-z0-9 ]", ""))


def clean_title(col: Column) -> Column:
    """Lowercase ASCII letters and single spaces; NULL gives ''."""
    lowered = F.lower(col)
    letters = F.regexp_replace(lowered, r"(?U)[^a-z" + WS_CLASS + r"]", "")
    spaced = F.regexp_replace(letters, WS_RUN, " ")
    return F.coalesce(F.trim(spaced), F.lit(""))


def split_ws(col: Column) -> Column:
    """Split on white-space runs, dropping the empty edge items."""
    return F.filter(F.split(col, WS_RUN), lambda s: s != "")


def lookup_token(col: Column) -> Column:
    """Normalise a title token for lexicon lookup: strip edge punctuation, lowercase."""
    return F.lower(F.regexp_replace(col, TOKEN_EDGE_PUNCT, ""))


def normalize_terms(col: Column) -> Column:
    """Trim and lowercase each item of a string array; drop NULL and empty items.

    Order and repeats are kept; NULL arrays give an empty list.
    """
    cleaned = F.transform(col, lambda s: F.lower(trim_ws(s)))
    kept = F.filter(cleaned, lambda s: s.isNotNull() & (s != ""))
    return F.coalesce(kept, empty_strings())


def python_repr_list(col: Column) -> Column:
    """Render a string array the way Python prints a list: ['a', 'b']."""
    quoted = F.transform(col, lambda s: F.concat(F.lit("'"), s, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def contains_any(tokens: Column, terms: Column) -> Column:
    """True when some term is a substring of some token (plain substring)."""
    return F.exists(terms, lambda t: F.exists(tokens, lambda x: x.contains(t)))
