"""Name normalisation as column expressions.

The chain turns a raw name into the text the taggers receive:

1. first name, one space, last name (NULL when either part is NULL),
2. NULL becomes the word ``fillna``,
3. Unicode lower-casing,
4. every character that is not a letter, a digit, ``_`` or white space is deleted,
5. tokens are the runs of non-white-space, with six colloquial contractions split in two,
6. each token is title-cased the way Python's ``str.title`` does it: a cased letter is
   upper-cased at the start of the token or after any character that is not a cased letter,
7. tokens are joined with single spaces.

Everything is a built-in Spark expression, so the chain runs inside whole-stage codegen.
Java's ``\\w`` is ASCII-only and would erase Cyrillic, so the classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode Z categories, TAB..CR, FS..US, NEL.
WHITESPACE = r"\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}"
# Characters deleted in step 4: not a letter, digit, underscore or white space.
DELETE_PATTERN = rf"[^\p{{L}}\p{{N}}_{WHITESPACE}]"
TOKEN_PATTERN = rf"[^{WHITESPACE}]+"
# Cased letters: a title-cased word restarts after anything that is not one of these.
CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# Whole words the word tokenizer splits in two: (first part, second part).
CONTRACTIONS = (("can", "not"), ("gim", "me"), ("gon", "na"), ("got", "ta"), ("lem", "me"), ("wan", "na"))
_CONTRACTION_PATTERN = (
    rf"(?<![^{WHITESPACE}])(?:"
    + "|".join(f"({a})({b})" for a, b in CONTRACTIONS)
    + rf")(?![^{WHITESPACE}])"
)
_CONTRACTION_REPLACEMENT = (
    "".join(f"${2 * i + 1}" for i in range(len(CONTRACTIONS)))
    + " "
    + "".join(f"${2 * i + 2}" for i in range(len(CONTRACTIONS)))
)

FILL_WORD = "fillna"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL ('' is kept)."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def clean_text(text: Column) -> Column:
    """Steps 2-4: fill NULL, lower-case, delete punctuation (white space kept as is)."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(FILL_WORD))), F.lit(DELETE_PATTERN), F.lit(""))


def split_contractions(text: Column) -> Column:
    """Insert a space inside the listed contraction words when they stand alone."""
    return F.regexp_replace(text, F.lit(_CONTRACTION_PATTERN), F.lit(_CONTRACTION_REPLACEMENT))


def word_tokens(cleaned: Column) -> Column:
    """Step 5 on already cleaned text: array of tokens; no tokens gives []."""
    return F.regexp_extract_all(split_contractions(cleaned), F.lit(TOKEN_PATTERN), 0)


def title_case(text: Column) -> Column:
    """Python-style title case of cleaned text: each run of cased letters starts upper-case.

    ``initcap`` capitalises the first letter after an ASCII space and lower-cases the rest,
    so a marker (U+0001 and a space) is put in front of every cased run that follows any
    other non-space character (a digit, '_', an uncased letter, a tab...), ``initcap`` runs
    once over the whole string, and the markers are taken out again. Control characters
    such as U+0001 never survive cleaning, so the marker cannot clash with the text. U+0001
    alone shields a leading number letter (a small Roman numeral), which isn't a cased letter.
    """
    shielded = F.regexp_replace(text, F.lit(r"(?<![^ ])(?=\p{Nl})"), F.lit("\u0001"))
    marked = F.regexp_replace(shielded, F.lit(f"(?<=[^{CASED} ])(?=[{CASED}])"), F.lit("\u0001 "))
    return F.regexp_replace(F.initcap(marked), F.lit("\u0001 ?"), F.lit(""))


def title_tokens(tokens: Column) -> Column:
    """Step 6 applied to each element of a token array of cleaned, lower-cased text."""
    return F.transform(tokens, title_case)


def normalized_tokens(text: Column) -> Column:
    """Steps 2-6: the title-cased tokens of a raw text (NULL text counts as 'fillna')."""
    cleaned = split_contractions(clean_text(text))
    # Title-casing the whole string equals title-casing each token: white space is uncased.
    return F.regexp_extract_all(title_case(cleaned), F.lit(TOKEN_PATTERN), 0)


def normalize_text(text: Column) -> Column:
    """Steps 2-7: the normalised text of a raw text."""
    return F.array_join(normalized_tokens(text), " ")


def normalize_name(first: Column | str, last: Column | str) -> Column:
    """Steps 1-7: the normalised text of a first and last name."""
    return normalize_text(full_name(first, last))


def split_spaces(text: Column) -> Column:
    """Tokens of an already normalised text: split on single spaces, '' gives []."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


# Letters of the Russian alphabet in Latin ones: those with one letter each, and those with more.
_ONE_LETTER = ("абвгдеёзийклмнопрстуфыэ", "abvgdeeziiklmnoprstufye")
_MORE_LETTERS = {"ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ь": "", "ю": "yu", "я": "ya"}


def latin_letters(text: Column | str) -> Column:
    """The text in small letters, Russian ones spelled in Latin letters, to compare names across scripts."""
    latin = F.translate(F.lower(text), *_ONE_LETTER)
    for letter, spelled in _MORE_LETTERS.items():
        latin = F.replace(latin, F.lit(letter), F.lit(spelled))
    return latin
