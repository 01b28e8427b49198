"""Text expressions: stripping, title case, phone numbers, e-mail, comparison form."""

from pyspark.sql import Column, functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces, tabs and line breaks included.

    ``trim`` only removes the ASCII space, so it would keep tabs and newlines.
    Text that begins and ends with a visible ASCII character, as nearly all does, needs no pattern search.
    """
    c = _col(c)
    bare = [F.substring(c, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(bare[0] & bare[1], c).otherwise(F.regexp_replace(c, _STRIP, ""))


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A word starts after any non-letter (``o'BRIEN`` -> ``O'Brien``,
    ``3rd`` -> ``3Rd``); everything that is not a letter is kept as is.
    ``initcap`` alone only starts words after spaces, which is enough for text of ASCII letters and spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).when(
        _col(c).rlike(r"\A[A-Za-z ]*+\z"), F.initcap(_col(c))).otherwise(
        F.array_join(F.transform(runs, lambda x: F.initcap(x)), ""))


def digits_only(c) -> Column:
    """Keep the ASCII digits 0-9 only."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def us_phone(c) -> Column:
    """Format the last ten digits as ``+1-AAA-BBB-CCCC``; null if fewer than ten digits remain."""
    d = digits_only(c)
    return F.when(
        F.length(d) >= 10,
        F.concat_ws("-", F.lit("+1"), F.substring(d, -10, 3), F.substring(d, -7, 3), F.substring(d, -4, 4)),
    )


# Local part and domain: Unicode letters, digits, '_', '.', '-'; then a final
# label of letters, digits or '_'. \z anchors at the very end, so a trailing
# line break does not pass.
_EMAIL = r"^[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+\z"


def email_is_valid(c) -> Column:
    """True when the whole value is a simple address ``name@domain.tld``; null gives false."""
    return F.coalesce(_col(c).rlike(_EMAIL), F.lit(False))


def comparison_form(c) -> Column:
    """Text, stripped of surrounding white space, lower-cased; null stays null.

    Dates become ``yyyy-MM-dd``.
    """
    return F.lower(strip(_col(c).cast("string")))


def upper_stripped(c) -> Column:
    """Stripped and upper-cased text, the form used to match IDs typed with varying case."""
    return F.upper(strip(_col(c).cast("string")))
