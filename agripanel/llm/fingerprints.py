"""Document fingerprints from the content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish, which anchor the chains.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
]
# Stands for a common word, right before the content word that follows it; texts in lower case don't hold it.
MARK = "X"
# One in so many content words starts a chain wherever it stands.
PICKED = 4
# The first letter after the Latin ones.  The common words are all Latin, so words from here on always start a chain.
BEYOND_LATIN = "\u0370"


def signatures(text: Column) -> Column:
    """The distinct chains of two content words, as sorted 32-bit hashes.

    A content word starts a chain if it follows a common word, if its hash picks it or if it isn't in Latin
    letters.  So texts of any language count as a whole, and an edit changes only the chains around it.
    Case and punctuation do not count.  The start of a text counts as a common word, so every text with
    a content word has a chain.  Other texts have their own hash as the only member, and null or empty ones have none.
    """
    text = F.coalesce(text, F.lit(""))
    gap = r"[^\p{L}\p{N}]+"
    marked = F.regexp_replace(F.concat(F.lit("the "), F.lower(text)),
                              rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(ANCHORS)})(?:{gap}|$)", f" {MARK}")
    short = lambda x: F.shiftrightunsigned(F.xxhash64(x), 32)
    bare = lambda w: F.ltrim(w, F.lit(MARK))
    starts = lambda w: w.startswith(MARK) | (w >= BEYOND_LATIN) | (F.pmod(F.xxhash64(w), F.lit(PICKED)) == 0)
    chain = lambda w, after: F.when(starts(w), short(F.concat_ws(" ", bare(w), bare(after))))
    content = F.filter(F.split(marked, gap), lambda w: ~w.isin("", MARK))
    # Both are bound as variables, so that they are made only once.
    chains = F.transform(F.array(content), lambda words: F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), chain))[0]
    rest = F.when(text == "", F.array().cast("array<long>")).otherwise(F.array(short(text)))
    return F.transform(F.array(F.array_sort(F.array_distinct(F.array_compact(chains)))),
                       lambda found: F.when(F.size(found) > 0, found).otherwise(rest))[0]


def fingerprint(members: Column) -> Column:
    """A signature set as text, eight hexadecimal digits a member."""
    return F.array_join(F.transform(members, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets, from 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))
