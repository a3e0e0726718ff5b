"""Bronze -> silver: parse the landed JSON text into typed, scored rows.

The whole cleaning step is one narrow projection per bronze row: the JSON
text is parsed once into a string map and every field is read from it, so
the work is a single scan with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.functions import text as T
from listinglake.functions.labels import run_timestamp
from listinglake.schemas import SILVER, SILVER_COLUMNS

UNKNOWN_ID = "unknown"
_POSITION = ["kafka_partition", "kafka_offset", "id"]


def listing_id(id_col: Column) -> Column:
    """The id as landed; a missing id reads as ``unknown``."""
    return F.coalesce(id_col, F.lit(UNKNOWN_ID))


def with_document(bronze: DataFrame, column: str = "_doc") -> DataFrame:
    """Add the parsed ``raw_data`` as a string map column (NULL if not an object)."""
    return bronze.withColumn(column, T.parse_object(F.col("raw_data")))


def extract_fields(bronze: DataFrame) -> DataFrame:
    """Read the ten listing fields by their document keys, one row per bronze row."""
    return field_texts(bronze).select(*_POSITION, *T.LISTING_KEYS)


def property_types(bronze: DataFrame) -> DataFrame:
    """Property type per bronze row, from the slug of its ``Link``."""
    fields = extract_fields(bronze)
    return fields.select(*_POSITION, "link", T.property_type(F.col("link")).alias("property_type"))


def prices(bronze: DataFrame) -> DataFrame:
    """Price text and price in VND per bronze row."""
    fields = extract_fields(bronze)
    return fields.select(*_POSITION, "price_text", T.parse_price(F.col("price_text")).alias("price"))


def areas(bronze: DataFrame) -> DataFrame:
    """Area text and area in m² per bronze row."""
    fields = extract_fields(bronze)
    return fields.select(*_POSITION, "area_text", T.parse_area(F.col("area_text")).alias("area"))


def room_counts(bronze: DataFrame) -> DataFrame:
    """Bedroom and bathroom texts and counts per bronze row."""
    fields = extract_fields(bronze)
    return fields.select(*_POSITION, "bedrooms_text", "bathrooms_text",
                         T.parse_count(F.col("bedrooms_text")).alias("bedrooms"),
                         T.parse_count(F.col("bathrooms_text")).alias("bathrooms"))


def text_fields(bronze: DataFrame) -> DataFrame:
    """Trimmed address, district and title, and the city at the address's end."""
    fields = extract_fields(bronze)
    return fields.select(
        *_POSITION,
        T.trim_spaces(F.col("address_text")).alias("location"),
        T.city_from_address(F.col("address_text")).alias("city"),
        T.trim_spaces(F.col("district_text")).alias("district"),
        T.trim_spaces(F.col("title_text")).alias("description"),
    )


def coordinates(bronze: DataFrame) -> DataFrame:
    """Latitude and longitude per bronze row, without range checks."""
    fields = extract_fields(bronze)
    return fields.select(*_POSITION, T.parse_decimal(F.col("latitude_text")).alias("latitude"),
                         T.parse_decimal(F.col("longitude_text")).alias("longitude"))


def quality_scores(bronze: DataFrame) -> DataFrame:
    """Quality score (0 to 1 in steps of 0.2) per bronze row."""
    return field_texts(bronze).select(*_POSITION, _silver_columns()["data_quality_score"].alias("data_quality_score"))


def posted_dates(bronze: DataFrame, posted_date_key: str | None = None) -> DataFrame:
    """The posting date read from ``posted_date_key``; all NULL when no key is given."""
    return field_texts(bronze, posted_date_key).select(
        *_POSITION, "posted_text", T.parse_posted_date(F.col("posted_text")).alias("posted_date"))


def field_texts(bronze: DataFrame, posted_date_key: str | None = None) -> DataFrame:
    """Every bronze column plus the ten field texts, the score's presence flags
    and the posting-date text, read from one parse of ``raw_data``.

    Reading each field once into its own column keeps the typed columns
    computed from it small: the optimizer does not fold a map lookup that
    several columns use back into each of them.
    """
    doc = F.col("_doc")
    texts = {name: T.field(doc, key) for name, key in T.LISTING_KEYS.items()}
    texts["posted_text"] = T.field(doc, posted_date_key) if posted_date_key else F.lit(None).cast("string")
    columns = {**texts, **T.presence_flags(doc)}
    return with_document(bronze).select(*bronze.columns, *[c.alias(n) for n, c in columns.items()])


def _silver_columns() -> dict[str, Column]:
    c = F.col
    return {
        "property_type": T.property_type(c("link")),
        "price": T.parse_price(c("price_text")),
        "area": T.parse_area(c("area_text")),
        "bedrooms": T.parse_count(c("bedrooms_text")),
        "bathrooms": T.parse_count(c("bathrooms_text")),
        "location": T.trim_spaces(c("address_text")),
        "city": T.city_from_address(c("address_text")),
        "district": T.trim_spaces(c("district_text")),
        "latitude": T.parse_decimal(c("latitude_text")),
        "longitude": T.parse_decimal(c("longitude_text")),
        "description": T.trim_spaces(c("title_text")),
        "posted_date": T.parse_posted_date(c("posted_text")),
        "data_quality_score": T.score_from_flags(c("price_text"), c("has_area"), c("has_address"),
                                                 c("has_bedrooms"), c("has_coordinates")),
    }


def clean_listings(bronze: DataFrame, run_ts: _dt.datetime | None = None,
                   posted_date_key: str | None = None, keep_position: bool = False) -> DataFrame:
    """One typed, quality-scored silver row per bronze row.

    Nothing is filtered or deduplicated; text that is not a JSON object
    gives type ``Khác``, NULL fields and score 0. ``posted_date`` stays NULL
    unless ``posted_date_key`` names the document key holding it.
    With ``keep_position`` the topic partition and offset are kept as
    trailing columns (used to pick one row per new id).

    Store the result (append it to silver, or checkpoint it) before
    filtering on parsed columns: a filter placed directly on top is pushed
    below this projection by the optimizer, and the JSON is then parsed
    once for the filter and once more for the output.
    """
    columns = _silver_columns()
    columns["id"] = listing_id(F.col("id"))
    columns["processed_at"] = run_timestamp(run_ts)
    selected = [columns[name].cast(SILVER[name].dataType).alias(name) for name in SILVER_COLUMNS]
    if keep_position:
        selected += [F.col("kafka_partition"), F.col("kafka_offset")]
    return field_texts(bronze, posted_date_key).select(*selected)


def pending_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows whose id (NULL read as ``unknown``) is not a silver id.

    Written as an anti join, so NULL silver ids never hide a row. Silver
    ids are de-duplicated map-side first; a hot bronze id is split across
    tasks by adaptive skew-join handling.
    """
    silver_ids = silver.select(F.col("id").alias("_silver_id")).where(F.col("_silver_id").isNotNull()).distinct()
    keyed = bronze.withColumn("_bronze_id", listing_id(F.col("id")))
    return (keyed.join(silver_ids, keyed["_bronze_id"] == silver_ids["_silver_id"], "left_anti")
            .drop("_bronze_id"))


def quality_gate(silver: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Silver rows fit for the gold layer: score >= ``min_score`` and a positive price."""
    return silver.where((F.col("data_quality_score") >= F.lit(min_score)) & (F.col("price") > 0))
