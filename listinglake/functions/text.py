"""Parsing of the listing documents' Vietnamese free-text fields.

Every function maps a string column to a typed column and never raises:
text that does not state a value becomes NULL. All of them compile to
built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document keys (Unicode NFC) of the raw listing, by the name we give the field.
LISTING_KEYS = {
    "link": "Link",
    "price_text": "Mức giá",
    "area_text": "Diện tích",
    "bedrooms_text": "Số phòng ngủ",
    "bathrooms_text": "Số toilet",
    "address_text": "Địa chỉ",
    "district_text": "Huyện",
    "latitude_text": "Latitude",
    "longitude_text": "Longitude",
    "title_text": "Tiêu đề",
}
ID_KEY = "_id"

# Price units: billion and million VND.
BILLION_UNIT = "tỷ"
MILLION_UNIT = "triệu"
# A price stated as "negotiable" counts as no price in the quality score.
NEGOTIABLE = "Thỏa thuận"

# URL slug fragment -> property type; the first fragment found wins.
PROPERTY_TYPE_SLUGS = [
    ("ban-can-ho", "Căn hộ"),
    ("ban-nha", "Nhà"),
    ("ban-dat", "Đất"),
    ("ban-biet-thu", "Biệt thự"),
]
OTHER_PROPERTY_TYPE = "Khác"

_WRAPPED = "map<string, map<string, string>>"
# JSON strings have double quotes; the reader would accept single ones too.
STRICT_JSON = {"allowSingleQuotes": "false"}
# Non-finite numbers are re-rendered by the JSON reader as quoted text.
_NON_FINITE = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity",
               '"+Infinity"': "+Infinity"}


def parse_object(text: Column) -> Column:
    """Parse JSON text that must hold exactly one object into a string map.

    The text is wrapped as ``{"v": <text>, "end": {}}`` and parsed once as a
    map of objects: the parse fails unless ``v`` is an object, ``end`` is
    only reached when the text closed cleanly, and any member smuggled in
    after the text changes the wrapper's size. So the map is NULL for
    anything that is not exactly one JSON object: invalid, truncated or
    empty text, text with trailing content, arrays, strings, numbers and
    ``null``. Keys stay exactly as written; a key whose value is JSON
    ``null`` is present with a NULL value; nested values come back as their
    JSON text; a bare ``NaN`` is accepted and read as ``NaN``.
    """
    wrapped = F.concat(F.lit('{"v": '), text, F.lit(', "end": {}}'))
    parsed = F.from_json(wrapped, _WRAPPED, STRICT_JSON)
    whole = (F.size(parsed) == 2) & F.map_contains_key(parsed, F.lit("end"))
    return F.when(whole, F.try_element_at(parsed, F.lit("v")))


def _unquote_non_finite(value: Column) -> Column:
    """Undo the reader's quoting of bare ``NaN`` / ``Infinity`` numbers."""
    return F.when(value.isin(*_NON_FINITE), F.translate(value, '"', "")).otherwise(value)


def field(doc: Column, key: str) -> Column:
    """The value of ``key`` as text; NULL when absent or JSON ``null``.

    For a key that the document states twice the last value counts.
    """
    keys, values = F.reverse(F.map_keys(doc)), F.reverse(F.map_values(doc))
    return _unquote_non_finite(F.get(values, F.array_position(keys, F.lit(key)) - 1))


def has_key(doc: Column, key: str) -> Column:
    """True when the document states ``key``, even with a null value."""
    return F.coalesce(F.map_contains_key(doc, F.lit(key)), F.lit(False))


def first_number(text: Column) -> Column:
    """The first run of digits, dots and commas read as a decimal number.

    Commas are decimal separators and dots are never thousands separators,
    so ``1.200`` is 1.2 and ``1.200,5`` (two separators) is NULL.
    """
    run = F.regexp_substr(text, F.lit("[0-9.,]+"))
    return F.replace(run, F.lit(","), F.lit(".")).try_cast("double")


def parse_price(text: Column) -> Column:
    """Price in VND: the first number times 1e9 for ``tỷ``, 1e6 for ``triệu``."""
    number = first_number(text)
    return (F.when(text.contains(BILLION_UNIT), number * F.lit(1e9))
            .when(text.contains(MILLION_UNIT), number * F.lit(1e6)))


def parse_area(text: Column) -> Column:
    """Area in m²: the first number, whatever unit follows."""
    return first_number(text)


def parse_count(text: Column) -> Column:
    """The first run of ASCII digits as a whole number; NULL past 64 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("long")


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only."""
    return F.trim(text)


def city_from_address(address: Column) -> Column:
    """The trimmed text after the address's last comma (all of it if none).

    NULL when that part is empty before trimming; a part of spaces only
    trims to the empty string.
    """
    last_part = F.substring_index(address, ",", -1)
    return trim_spaces(F.nullif(last_part, F.lit("")))


_DECIMAL_NUMBER = r"^[ \t\n\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r]*$"


def parse_decimal(text: Column) -> Column:
    """A plain decimal number (sign, digits, fraction, exponent) or NULL.

    Decimal commas, ``NaN``, ``Infinity``, units and empty text are NULL.
    """
    number = F.regexp_extract(text, _DECIMAL_NUMBER, 1)
    return F.when(number != "", number.try_cast("double"))


def property_type(link: Column) -> Column:
    """Property type from the listing URL's slug; ``Khác`` otherwise."""
    result = F.lit(OTHER_PROPERTY_TYPE)
    for slug, label in reversed(PROPERTY_TYPE_SLUGS):
        result = F.when(link.contains(slug), F.lit(label)).otherwise(result)
    return result


_ISO_DATE = r"^ *([0-9]{4})-([0-9]{2})-([0-9]{2}) *$"
_DMY_DATE = r"^ *([0-9]{2})/([0-9]{2})/([0-9]{4}) *$"


def parse_posted_date(text: Column) -> Column:
    """A calendar date written ``yyyy-MM-dd`` or ``dd/MM/yyyy``; else NULL.

    Impossible dates such as 31/02 and relative words are NULL.
    """
    iso = text.rlike(_ISO_DATE)
    dmy = text.rlike(_DMY_DATE)
    year = F.when(iso, F.regexp_extract(text, _ISO_DATE, 1)).when(dmy, F.regexp_extract(text, _DMY_DATE, 3))
    month = F.when(iso, F.regexp_extract(text, _ISO_DATE, 2)).when(dmy, F.regexp_extract(text, _DMY_DATE, 2))
    day = F.when(iso, F.regexp_extract(text, _ISO_DATE, 3)).when(dmy, F.regexp_extract(text, _DMY_DATE, 1))
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def score_from_flags(price_text: Column, has_area: Column, has_address: Column, has_bedrooms: Column,
                     has_coordinates: Column) -> Column:
    """The quality score from the price text and the four key-presence flags."""
    flags = [price_text.isNotNull() & ~price_text.contains(NEGOTIABLE), has_area, has_address, has_bedrooms,
             has_coordinates]
    points = sum((F.coalesce(flag, F.lit(False)).cast("int") for flag in flags), F.lit(0))
    return points / F.lit(5.0)


def presence_flags(doc: Column) -> dict[str, Column]:
    """Key-presence flags the quality score counts."""
    return {
        "has_area": has_key(doc, LISTING_KEYS["area_text"]),
        "has_address": has_key(doc, LISTING_KEYS["address_text"]),
        "has_bedrooms": has_key(doc, LISTING_KEYS["bedrooms_text"]),
        "has_coordinates": has_key(doc, LISTING_KEYS["latitude_text"]) & has_key(doc, LISTING_KEYS["longitude_text"]),
    }


def quality_score(doc: Column) -> Column:
    """0 to 1 in steps of 0.2: which of five key facts the document states.

    One point each for a price that is stated and not negotiable, an area,
    an address, a bedroom count, and both coordinates. Keys count when
    present even with a null or unparseable value, except the price, which
    must be non-null. A NULL document (not a JSON object) scores 0.
    """
    flags = presence_flags(doc)
    return score_from_flags(field(doc, LISTING_KEYS["price_text"]), flags["has_area"], flags["has_address"],
                            flags["has_bedrooms"], flags["has_coordinates"])
