"""Builders of the five warehouse tables from the raw exports.

Every builder is a pure function from raw DataFrames to a DataFrame that
conforms to its ``TableSpec``.  Conversions are strict: a value that does not
convert, or a NULL in a required column, fails the job -- also on rows that
later lose a key conflict, because the checks sit in the projection that
feeds the de-duplication.

Scale notes:

* key conflicts are resolved by ``keep_first_per_key``, which reduces a hot key
  before the shuffle;
* the sales fact links order lines to books through the *distinct*
  (title, EAN) pairs of the scrape history, not through every scrape of a
  title; the result is the same and the join no longer grows with history;
* ``sales_id`` comes from ``add_dense_id`` (range partitions + offsets), not
  a global single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.dedup import keep_first_per_key
from starhouse.operators.keys import add_dense_id
from starhouse.schemas import (
    DIM_BOOK,
    DIM_ORDER,
    DIM_TIME,
    FACT_REBUY_SALES,
    FACT_SCRAPED_BOOKS,
)

# ------------------------------------------------------------ price observations


def typed_scrape_facts(scrapes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every scrape row converted to the columns of ``fact_scraped_books``, checked.

    ``keep`` names raw columns carried along unchanged after the fact columns.
    """
    ss = "scraped_books"
    row = scrapes.select(
        V.timestamp_value("timestamp", f"{ss}.timestamp").alias("scraped_timestamp"),
        V.required("rebuy_ean", f"{ss}.rebuy_ean").alias("book_ean"),
        V.decimal_value("rebuy_price", f"{ss}.rebuy_price", empty_is_null=True).alias("rebuy_price"),
        V.decimal_value("momox_price", f"{ss}.momox_price", empty_is_null=True).alias("momox_price"),
        V.integer_value("rebuy_publication_year", f"{ss}.rebuy_publication_year", empty_is_null=True).alias(
            "rebuy_publication_year"
        ),
        V.integer_value("momox_publication_year", f"{ss}.momox_publication_year", empty_is_null=True).alias(
            "momox_publication_year"
        ),
        V.decimal_value("spread", f"{ss}.spread", empty_is_null=True).alias("spread"),
        V.required(V.integer_value("abitrage", f"{ss}.abitrage"), f"{ss}.abitrage").alias("is_arbitrage"),
        F.col("momox_status"),
        V.decimal_value("momox_reference_price", f"{ss}.momox_reference_price", empty_is_null=True).alias(
            "momox_reference_price"
        ),
        V.integer_value("momox_warehouse_status", f"{ss}.momox_warehouse_status", empty_is_null=True)
        .cast(FACT_SCRAPED_BOOKS.schema["momox_warehouse_status"].dataType)
        .alias("momox_warehouse_status"),
        V.integer_value("momox_demand_rating", f"{ss}.momox_demand_rating", empty_is_null=True)
        .cast(FACT_SCRAPED_BOOKS.schema["momox_demand_rating"].dataType)
        .alias("momox_demand_rating"),
        F.col("rebuy_condition"),
        F.col("rebuy_availability"),
        *[F.col(k).alias(f"_keep_{k}") for k in keep],
    )
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCRAPED_BOOKS.schema.fields]
    return row.select(*typed, *[F.col(f"_keep_{k}").alias(k) for k in keep])


def build_fact_scraped_books(scrapes: DataFrame, key: tuple[str, ...] = FACT_SCRAPED_BOOKS.key) -> DataFrame:
    """One typed row per scrape time; the scraper's spread and flag are copied.

    Of rows sharing a key, the one with the smallest other columns (table
    order, starting with ``book_ean``, NULLs last) is kept, so different books
    scraped at one instant lose all but one.  ``key`` can widen the key.
    """
    return keep_first_per_key(typed_scrape_facts(scrapes), list(key))


# ------------------------------------------------------------ books


def typed_book_rows(scrapes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every scrape row as a checked ``dim_book`` row plus its scrape time (and ``keep`` columns)."""
    ss = "scraped_books"
    return scrapes.select(
        V.timestamp_value("timestamp", f"{ss}.timestamp").alias("_scraped_at"),
        V.normalized_ean(V.required("rebuy_ean", f"{ss}.rebuy_ean")).alias("book_ean"),
        V.required("rebuy_title", f"{ss}.rebuy_title").alias("title"),
        F.col("rebuy_categories").alias("categories"),
        F.col("rebuy_language").alias("language"),
        F.col("rebuy_link").alias("link"),
        V.decimal_value("rebuy_rating", f"{ss}.rebuy_rating", empty_is_null=True).alias("rating"),
        V.integer_value("rebuy_number_of_ratings", f"{ss}.rebuy_number_of_ratings").alias("number_of_ratings"),
        F.col("rebuy_author").alias("author"),
        F.col("rebuy_product_form").alias("product_form"),
        F.col("rebuy_publisher").alias("publisher"),
        F.col("rebuy_description").alias("description"),
        F.col("rebuy_original_title").alias("original_title"),
        V.measure_value("rebuy_width", f"{ss}.rebuy_width").alias("width"),
        V.measure_value("rebuy_height", f"{ss}.rebuy_height").alias("height"),
        *[F.col(k) for k in keep],
    )


def build_dim_book(scrapes: DataFrame) -> DataFrame:
    """One cleaned row per normalised EAN, taken from its earliest scrape.

    Ties on the scrape time go to the smallest other columns in table order.
    """
    rows = typed_book_rows(scrapes)
    first = keep_first_per_key(rows, ["book_ean"], order=["_scraped_at"])
    return DIM_BOOK.conform(first)


# ------------------------------------------------------------ orders


def build_dim_order(headers: DataFrame) -> DataFrame:
    """One typed row per order header; a NULL or repeated order number fails."""
    oo = "order_overview"
    per_order = Window.partitionBy("Auftragsnummer")
    rows = headers.select(
        V.required("Auftragsnummer", f"{oo}.Auftragsnummer").alias("order_id"),
        F.col("Auftragsstatus").alias("status"),
        V.integer_value("Anzahl_Pakete", f"{oo}.Anzahl_Pakete").alias("number_of_packages"),
        F.col("Gutschein").alias("voucher_code"),
        F.col("Email").alias("email"),
        F.count(F.lit(1)).over(per_order).alias("_copies"),
    )
    checked = rows.withColumn(
        "order_id",
        F.when(
            F.col("_copies") > 1,
            V.fail(F.format_string("%s.Auftragsnummer: order '%s' occurs more than once", F.lit(oo), F.col("order_id"))),
        ).otherwise(F.col("order_id")),
    )
    return DIM_ORDER.conform(checked)


def order_dates(headers: DataFrame) -> DataFrame:
    """(Auftragsnummer, order_date) with the day-first order date parsed strictly."""
    return headers.select(
        "Auftragsnummer",
        V.day_first_date("Erstellt_am", "order_overview.Erstellt_am").alias("order_date"),
    )


# ------------------------------------------------------------ time


def build_dim_time(scrapes: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per scrape row plus one per distinct order date, with calendar parts.

    Overlaps and repeats of scrape rows are kept; the table has no key.
    """
    scrape_times = scrapes.select(V.timestamp_value("timestamp", "scraped_books.timestamp").alias("timestamp"))
    order_times = (
        headers.select(
            V.required(
                V.day_first_date("Erstellt_am", "order_overview.Erstellt_am"), "order_overview.Erstellt_am"
            ).alias("timestamp")
        ).distinct()
    )
    times = scrape_times.unionByName(order_times)
    return DIM_TIME.conform(times.select("timestamp", *[c.alias(n) for n, c in V.calendar_parts("timestamp").items()]))


# ------------------------------------------------------------ sales


def title_to_ean(scrapes: DataFrame) -> DataFrame:
    """The distinct (title, raw EAN) pairs of the scrape history."""
    return scrapes.select(F.col("rebuy_title").alias("_title"), F.col("rebuy_ean").alias("_ean")).distinct()


def sales_rows(lines: DataFrame, scrapes: DataFrame, headers: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Distinct order-line rows linked to EANs by exact title and to their header.

    Columns: order_id, order_date, book_ean, sales_price, shipping_cost,
    voucher_discount.  ``titles`` may replace the exact-title map: a frame of
    (``_title``, ``_ean``) pairs plus a matching key column ``_title`` on the lines.
    """
    ob, oo = "ordered_books", "order_overview"
    pairs = titles if titles is not None else title_to_ean(scrapes)
    keyed = lines if "_title" in lines.columns else lines.withColumn("_title", F.col("Titel"))
    header_cols = headers.select(
        F.col("Auftragsnummer").alias("_order"),
        "Erstellt_am",
        "Versandkosten_Preis",
        "Gutschein_Preis",
        F.lit(True).alias("_has_header"),
    )
    # a missing title never matches, so such lines are dealt out by their order instead of meeting in one task
    keyed = keyed.withColumn("_untitled", F.when(F.col("_title").isNull(), F.xxhash64("Auftragsnummer")).otherwise(0))
    linked = keyed.join(pairs.withColumn("_untitled", F.lit(0).cast("long")), ["_title", "_untitled"], "left").join(
        header_cols, F.col("Auftragsnummer") == F.col("_order"), "left"
    )
    rows = linked.select(
        V.required("Auftragsnummer", f"{ob}.Auftragsnummer").alias("order_id"),
        V.day_first_date("Erstellt_am", f"{oo}.Erstellt_am").alias("order_date"),
        F.col("_ean").alias("book_ean"),
        V.decimal_value("Preis", f"{ob}.Preis").alias("sales_price"),
        F.coalesce(V.amount_value("Versandkosten_Preis", f"{oo}.Versandkosten_Preis"), F.lit(0).cast("decimal(18,6)"))
        .alias("shipping_cost"),
        F.coalesce(V.amount_value("Gutschein_Preis", f"{oo}.Gutschein_Preis"), F.lit(0).cast("decimal(18,6)"))
        .alias("voucher_discount"),
    )
    return rows.distinct()


SALES_ORDER = ("order_id", "order_date", "book_ean", "sales_price", "shipping_cost", "voucher_discount")


def build_fact_rebuy_sales(lines: DataFrame, scrapes: DataFrame, headers: DataFrame) -> DataFrame:
    """The sales fact: distinct linked order-line rows numbered 1..N.

    ``sales_id`` follows the ascending order of the six value columns, NULLs
    last.  Repeat purchases of one book in one order collapse, and a title
    shared by two EANs yields two rows.
    """
    rows = sales_rows(lines, scrapes, headers)
    return FACT_REBUY_SALES.conform(add_dense_id(rows, SALES_ORDER, "sales_id"))


def build_normalized_title_sales(lines: DataFrame, scrapes: DataFrame, headers: DataFrame) -> DataFrame:
    """The sales fact with titles matched loosely (NFC, trimmed, case-folded).

    ``book_ean`` holds the normalised EAN.  The title key is computed once per
    distinct scraped title, not per scrape row.
    """
    from starhouse.functions.text import title_key

    scraped_titles = scrapes.select("rebuy_title", V.normalized_ean("rebuy_ean").alias("_ean")).distinct()
    keys = scraped_titles.select("rebuy_title").distinct().withColumn("_title", title_key("rebuy_title"))
    pairs = scraped_titles.join(keys, "rebuy_title").select("_title", "_ean").distinct()
    keyed_lines = lines.withColumn("_title", title_key("Titel"))
    rows = sales_rows(keyed_lines, scrapes, headers, titles=pairs)
    return FACT_REBUY_SALES.conform(add_dense_id(rows, SALES_ORDER, "sales_id"))
