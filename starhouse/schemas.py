"""Typed specifications of the warehouse tables.

Each ``TableSpec`` names a table, its Spark schema in column order, its key
(if any) and the columns that must never be NULL.  Builders select and cast
by name in spec order, and the checks read ``key`` and ``required``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Every amount, price and measure of the warehouse.
DEC = DecimalType(18, 6)
# Sums of amounts in reports.
SUM_DEC = DecimalType(28, 6)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns by name, in spec order, cast to spec types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def ddl(self, location: str | None = None) -> str:
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
            for f in self.schema.fields
        )
        where = f" LOCATION '{location}'" if location else ""
        return f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet{where}"


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()

FACT_SCRAPED_BOOKS = TableSpec(
    "fact_scraped_books",
    _schema(
        ("scraped_timestamp", TS, False),
        ("book_ean", S, False),
        ("rebuy_price", DEC, True),
        ("momox_price", DEC, True),
        ("rebuy_publication_year", I, True),
        ("momox_publication_year", I, True),
        ("spread", DEC, True),
        ("is_arbitrage", I, False),
        ("momox_status", S, True),
        ("momox_reference_price", DEC, True),
        ("momox_warehouse_status", DEC, True),
        ("momox_demand_rating", DEC, True),
        ("rebuy_condition", S, True),
        ("rebuy_availability", S, True),
    ),
    key=("scraped_timestamp",),
    required=("scraped_timestamp", "book_ean", "is_arbitrage"),
)

# Every price observation as delivered: repeated rows and repeated times stay.
PRICE_LOG = TableSpec("price_log", FACT_SCRAPED_BOOKS.schema, key=(), required=FACT_SCRAPED_BOOKS.required)

FACT_REBUY_SALES = TableSpec(
    "fact_rebuy_sales",
    _schema(
        ("sales_id", L, False),
        ("order_id", S, False),
        ("order_date", TS, True),
        ("book_ean", S, True),
        ("sales_price", DEC, True),
        ("shipping_cost", DEC, True),
        ("voucher_discount", DEC, True),
    ),
    key=("sales_id",),
    required=("sales_id", "order_id"),
)

DIM_BOOK = TableSpec(
    "dim_book",
    _schema(
        ("book_ean", S, False),
        ("title", S, False),
        ("categories", S, True),
        ("language", S, True),
        ("link", S, True),
        ("rating", DEC, True),
        ("number_of_ratings", I, True),
        ("author", S, True),
        ("product_form", S, True),
        ("publisher", S, True),
        ("description", S, True),
        ("original_title", S, True),
        ("width", DEC, True),
        ("height", DEC, True),
    ),
    key=("book_ean",),
    required=("book_ean", "title"),
)

DIM_ORDER = TableSpec(
    "dim_order",
    _schema(
        ("order_id", S, False),
        ("status", S, True),
        ("number_of_packages", I, True),
        ("voucher_code", S, True),
        ("email", S, True),
    ),
    key=("order_id",),
    required=("order_id",),
)

DIM_TIME = TableSpec(
    "dim_time",
    _schema(
        ("timestamp", TS, False),
        ("hour", I, True),
        ("day", I, True),
        ("week", I, True),
        ("month", I, True),
        ("year", I, True),
        ("weekday", I, True),
    ),
    key=(),
    required=("timestamp",),
)

# Typed landing table for the order header export.
ORDER_OVERVIEWS = TableSpec(
    "order_overviews",
    _schema(
        ("packages", I, True),
        ("order_id", S, False),
        ("created", TS, False),
        ("voucher_code", S, True),
        ("voucher_price", S, True),
        ("total_order_price", S, True),
        ("shipping_fee", S, True),
        ("email", S, True),
    ),
    key=("order_id",),
    required=("order_id", "created"),
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_TIME,
    DIM_ORDER,
    DIM_BOOK,
    FACT_REBUY_SALES,
    FACT_SCRAPED_BOOKS,
)

# Raw column lists, as the exports deliver them.
SCRAPE_COLUMNS = (
    "timestamp", "rebuy_ean", "rebuy_title", "rebuy_categories", "rebuy_language",
    "rebuy_link", "rebuy_rating", "rebuy_number_of_ratings", "rebuy_author",
    "rebuy_product_form", "rebuy_publisher", "rebuy_description", "rebuy_original_title",
    "rebuy_width", "rebuy_height", "rebuy_price", "momox_price", "rebuy_publication_year",
    "momox_publication_year", "spread", "momox_status", "abitrage", "momox_reference_price",
    "momox_warehouse_status", "momox_demand_rating", "rebuy_condition", "rebuy_availability",
    "landed_at",
)
ORDER_LINE_COLUMNS = ("Auftragsnummer", "Titel", "Preis")
ORDER_HEADER_COLUMNS = (
    "Auftragsnummer", "Auftragsstatus", "Anzahl_Pakete", "Gutschein", "Email",
    "Erstellt_am", "Versandkosten_Preis", "Gutschein_Preis", "Gesamtpreis",
)
