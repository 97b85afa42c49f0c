"""Text and number column expressions.

Everything here is a built-in Spark expression (regular expressions,
higher-order array functions, ``try_cast``), so it runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as in Python's str.strip().
_WS_EDGES = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"

# One CSV cell followed by its separator: a quoted cell (doubled quotes
# inside) or a run of non-commas.  Possessive quantifiers keep the regex
# engine from backtracking on long cells.
_CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Cell values read as missing in numeric cells (after trimming white space).
NA_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null"]

_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)\s*$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _WS_EDGES, "")


def is_blank(c: Column) -> Column:
    """True for an empty or white-space-only string."""
    visible = F.substring(c, 1, 1).between("!", "~")  # decides nearly every line without the regex
    return F.when(visible, False).otherwise(c.rlike(_BLANK))


def unquote(cell: Column) -> Column:
    """Strip the quotes of a quoted CSV cell and undouble inner quotes."""
    n = F.length(cell)
    quoted = cell.startswith('"') & cell.endswith('"') & (n >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def quoted_cells(line: Column) -> Column:
    """Split one CSV line into an array of cells as written, quotes included."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL), 1)


def csv_cells(line: Column) -> Column:
    """Split one CSV line into an array of cells (quotes removed, not trimmed)."""
    return F.transform(quoted_cells(line), unquote)


def first_cell_is(line: Column, value: str) -> Column:
    """Whether a CSV line's first cell is ``value``, a plain word."""
    ended = F.concat(line, F.lit(","))
    return ended.startswith(f"{value},") | ended.startswith(f'"{value}",')


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def flag_cash(name: Column) -> Column:
    """Cash or currency line, decided from the security name.

    After stripping white space: eight characters containing ``CASH``
    (``USD CASH``), or seven characters with ``/`` fourth (``CAD/USD``).
    A NULL name is not cash.
    """
    n = strip_ws(name)
    cash = name.contains("CASH") & (F.length(n) == 8)
    pair = name.contains("/") & (F.length(n) == 7) & (F.substring(n, 4, 1) == "/")
    return F.coalesce(cash | pair, F.lit(False))


def normalize_null(c: Column) -> Column:
    """NULL for an empty cell or a missing-value token; other text unchanged."""
    number = F.substring(c, -1, 1).between("0", "9")  # no token ends in a digit
    missing = (c == "") | (~number & strip_ws(c).isin(NA_TOKENS))
    return F.when(c.isNull() | missing, F.lit(None).cast("string")).otherwise(c)


def _ungrouped(c: Column) -> Column:
    return F.replace(c, F.lit(","), F.lit(""))


def is_number(c: Column) -> Column:
    """True when the text, thousands commas removed, is a decimal number."""
    return _ungrouped(c).rlike(_NUMBER)


def parse_decimal(c: Column, precision: int = 24, scale: int = 6) -> Column:
    """Exact decimal from text with thousands commas; NULL when not a number."""
    s = _ungrouped(c)
    return F.when(s.rlike(_NUMBER), F.trim(s).try_cast(f"decimal({precision},{scale})"))


def unparseable(c: Column) -> Column:
    """True when there is text and it is no number, or one too large to store."""
    return c.isNotNull() & parse_decimal(c).isNull()


def percent_to_fraction(c: Column) -> Column:
    """A ``Weight (%)`` cell as a fraction, rounded half-even to 8 places."""
    pct = parse_decimal(c, 30, 10)
    return F.bround(pct / F.lit(100), 8).cast("decimal(24,8)")


def ticker_from_url(url: Column, suffix: str = "_holdings") -> Column:
    """Text after the last ``fileName=``, cut before the next ``suffix``.

    The whole URL when ``fileName=`` is absent; uncut when ``suffix`` is.
    """
    after = F.substring_index(url, "fileName=", -1)
    return F.substring_index(after, suffix, 1)


def dotted_ticker(ticker: Column) -> Column:
    """Insert ``.`` before the last character: ``XUSU`` becomes ``XUS.U``."""
    return F.regexp_replace(ticker, r"(?s)(.)\z", ".$1")


def url_origin(url: Column) -> Column:
    """Scheme and host of a URL (``https://host``)."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def url_path(url: Column) -> Column:
    """A URL without scheme, host and query."""
    no_origin = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.regexp_replace(no_origin, r"(?s)\?.*$", "")


# Characters by the names that HTML gives them, as JSON.
_NAMED_ENTITIES = json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})
_ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"


def _entity_char(entity: Column) -> Column:
    """The character of one entity; an unknown name or impossible code stays as it is."""
    digits = F.regexp_extract(entity, "([0-9A-Fa-f]+);$", 1)
    code = F.conv(digits, 10, 16)
    code = F.lpad(F.when(entity.rlike("^&#[xX]"), digits).otherwise(code), 8, "0")
    names = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    named = F.coalesce(F.try_element_at(names, F.regexp_extract(entity, "^&(.*);$", 1)), entity)
    possible = (F.upper(code) <= "0010FFFF") & ~F.upper(code).between("0000D800", "0000DFFF")
    numeric = F.when(possible, F.decode(F.unhex(code), "UTF-32")).otherwise(entity)
    return F.when(entity.startswith("&#"), numeric).otherwise(named)


def decode_entities(c: Column) -> Column:
    """Decode the HTML entities of a link, each once."""
    between, found = F.split(c, _ENTITY, -1), F.regexp_extract_all(c, F.lit(_ENTITY), 0)
    return F.array_join(F.zip_with(between, found, lambda plain, entity: F.concat(
        plain, F.when(entity.isNull(), "").otherwise(_entity_char(entity)))), "")


# The parts of a page.  Quoted values may hold ">" and "<"; comments and scripts
# hold no tags.  Possessive quantifiers keep long pages from using up the stack.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))"""
_ATTRIBUTE = rf"[^\s/>=][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_REST_OF_TAG = rf"(?:[\s/]*+{_ATTRIBUTE})*+[\s/]*+>"
_NO_TAG = rf"<!--.*?(?:-->|\z)|<(?:script|style|textarea|title)(?=[\s/>]){_REST_OF_TAG}.*?(?:</(?:script|style|textarea|title)(?=[\s/>])|\z)"
_TAG = rf"</?[a-z][^\s/>]*+{_REST_OF_TAG}"
# An anchor ends where it is closed or another begins.
_ANCHOR = rf"<a(?=[\s/>]){_REST_OF_TAG}(?:[^<]++|(?!</?a[\s/>])(?:{_NO_TAG}|{_TAG}|<))*+"
_HREF = rf"""(?is)^<a(?:[\s/]*+(?!href[\s/>=]){_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))"""


def anchor_text(anchor: Column) -> Column:
    """The visible text of an anchor, white space read as single spaces."""
    return F.regexp_replace(F.regexp_replace(anchor, f"(?is){_NO_TAG}|{_TAG}", ""), r"(?U)\s+", " ")


def anchor_href(anchor: Column) -> Column:
    """The href attribute of an anchor; NULL when the anchor is NULL."""
    parts = [F.regexp_extract(anchor, _HREF, i) for i in (1, 2, 3)]
    value = F.coalesce(*[null_if_empty(p) for p in parts], F.lit(""))
    return F.when(anchor.isNotNull(), value)


def first_link_with_text(html: Column, text: str) -> Column:
    """href of the first anchor with an href whose visible text contains ``text``.

    Links in comments, scripts and attribute values are none.  NULL when the page
    has no such anchor.
    """
    parts = F.regexp_extract_all(html, F.lit(f"(?is){_NO_TAG}|{_ANCHOR}|{_TAG}"), 0)
    hits = F.filter(parts, lambda a: a.rlike(_HREF) & anchor_text(a).contains(text))
    return anchor_href(F.get(hits, 0))


def resolve_link(href: Column, page_url: Column) -> Column:
    """Decode entities and make a site-relative link absolute."""
    decoded = decode_entities(href)
    return F.when(decoded.startswith("/"),
                  F.concat(url_origin(page_url), decoded)).otherwise(decoded)
