"""Named jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw inputs as ``scraped_books.parquet``,
``ordered_books.parquet`` and ``order_overview.parquet``.  Every job reads
the whole of the tables it needs and returns a DataFrame; jobs whose purpose
is to write a table also write it (under ``session.warehouse_dir``) and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.values import normalized_ean
from starhouse.operators.lookup import frequent_values
from starhouse.plans import books as B
from starhouse.plans import orders as O
from starhouse.plans import exports as X
from starhouse.plans import models as M
from starhouse.plans import prices as P
from starhouse.plans import refresh as R
from starhouse.plans import sales as S
from starhouse.plans import scrapes as C
from starhouse.plans import warehouse as W
from starhouse.plans.costs import allocate_order_costs as spread_order_costs
from starhouse.plans.customers import pseudonymize_orders as numbered_orders
from starhouse.plans.outliers import price_outliers as outlying_prices
from starhouse.plans.titles import books_bought_together as title_rules
from starhouse.plans.titles import suggest_title_matches as similar_titles
from starhouse.plans.trading import arbitrage_backtest as replayed_trades
from starhouse.session import scratch_dir, warehouse_dir
from starhouse.sources.raw import Inputs
from starhouse.sources.tables import replace_table

# ------------------------------------------------------------------ warehouse builds


def _build_and_write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, f"{warehouse_dir(spark)}/tables", name)


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dim_time``: every scrape time plus every distinct order date."""
    i = Inputs.read(spark, source_dir)
    return _build_and_write(spark, W.build_dim_time(i.scrapes, i.headers), "dim_time")


def build_dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dim_order``: one typed row per order header."""
    i = Inputs.read(spark, source_dir)
    return _build_and_write(spark, W.build_dim_order(i.headers), "dim_order")


def build_dim_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``dim_book``: one row per normalised EAN from its earliest scrape."""
    i = Inputs.read(spark, source_dir)
    return _build_and_write(spark, W.build_dim_book(i.scrapes), "dim_book")


def build_fact_scraped_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``fact_scraped_books``: one typed row per scrape time."""
    i = Inputs.read(spark, source_dir)
    return _build_and_write(spark, W.build_fact_scraped_books(i.scrapes), "fact_scraped_books")


def build_fact_rebuy_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write ``fact_rebuy_sales``: linked order-line rows numbered 1..N."""
    i = Inputs.read(spark, source_dir)
    return _build_and_write(spark, W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers), "fact_rebuy_sales")


# ------------------------------------------------------------------ sales reports


def _sales(i: Inputs) -> DataFrame:
    return W.sales_rows(i.lines, i.scrapes, i.headers)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, rows, revenue, shipping, vouchers and net per calendar month."""
    return S.sales_by_month(_sales(Inputs.read(spark, source_dir)))


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales beside scrape counts, arbitrage flags and distinct books."""
    i = Inputs.read(spark, source_dir)
    return S.sales_report(_sales(i), W.build_fact_scraped_books(i.scrapes))


def sales_by_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per ISO week-year and ISO week."""
    return S.sales_by_iso_week(_sales(Inputs.read(spark, source_dir)))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per order of the sales fact."""
    i = Inputs.read(spark, source_dir)
    return S.order_summary(_sales(i), i.headers)


def sales_by_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per normalised EAN with the book's title."""
    i = Inputs.read(spark, source_dir)
    return S.sales_by_book(_sales(i), W.build_dim_book(i.scrapes))


def top_books_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling books of each month."""
    return S.top_books_per_month(_sales(Inputs.read(spark, source_dir)))


def cumulative_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and its running total per calendar year."""
    return S.cumulative_daily_revenue(_sales(Inputs.read(spark, source_dir)))


def publisher_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books sold, rows and revenue per publisher."""
    i = Inputs.read(spark, source_dir)
    return S.publisher_sales(_sales(i), W.build_dim_book(i.scrapes))


def sales_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts with order, book and calendar attributes."""
    i = Inputs.read(spark, source_dir)
    fact = W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers)
    return S.sales_star_view(fact, W.build_dim_order(i.headers), W.build_dim_book(i.scrapes))


def sales_missing_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose raw EAN misses the book dimension."""
    i = Inputs.read(spark, source_dir)
    fact = W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers)
    return S.sales_missing_book(fact, W.build_dim_book(i.scrapes))


def normalized_title_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with titles matched after Unicode, blank and case normalisation."""
    i = Inputs.read(spark, source_dir)
    return W.build_normalized_title_sales(i.lines, i.scrapes, i.headers)


# ------------------------------------------------------------------ price history


def _obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.observations(Inputs.read(spark, source_dir).scrapes)


def latest_price_per_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each book's latest observation and latest buy-back offer."""
    return P.latest_price_per_book(_obs(spark, source_dir))


def daily_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ask and bid statistics per book."""
    return P.daily_price_stats(_obs(spark, source_dir))


def top_spread_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty books with the largest spread ever observed."""
    return P.top_spread_books(_obs(spark, source_dir))


def price_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a book's ask between consecutive observations."""
    return P.price_change_events(_obs(spark, source_dir))


def book_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each book's ask (type-2 history)."""
    return P.book_price_history(_obs(spark, source_dir))


def arbitrage_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive arbitrage observations per book."""
    return P.arbitrage_windows(_obs(spark, source_dir))


def price_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day offer count and mean bid per book and day."""
    return P.price_moving_average(_obs(spark, source_dir))


def scrape_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps of more than a week between a book's scrapes."""
    return P.scrape_coverage_gaps(P.scrape_times(Inputs.read(spark, source_dir).scrapes))


def stale_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books not scraped in the last 30 days of the history."""
    return P.stale_books(P.scrape_times(Inputs.read(spark, source_dir).scrapes))


def scraper_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scraper runs separated by 30 minutes or more without a scrape."""
    return P.scraper_runs(P.scrape_times(Inputs.read(spark, source_dir).scrapes))


def _priced_sales(i: Inputs) -> DataFrame:
    fact = W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers)
    return P.price_at_purchase(fact, P.observations(i.scrapes))


def price_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated sale with the book's latest prices on or before the order day."""
    return _priced_sales(Inputs.read(spark, source_dir)).drop("order_id")


def expected_margin_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buy-back offer at purchase time minus price paid, per order."""
    return P.expected_margin_per_order(_priced_sales(Inputs.read(spark, source_dir)))


def arbitrage_margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected resale margin of purchases per month: offer at purchase time minus price paid."""
    return P.arbitrage_margin_by_month(_priced_sales(Inputs.read(spark, source_dir)))


def arbitrage_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a book's arbitrage days followed by a sale within two weeks."""
    i = Inputs.read(spark, source_dir)
    return P.arbitrage_conversion(P.observations(i.scrapes), _sales(i))


# ------------------------------------------------------------------ scrape reports


def hourly_scrape_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrapes and books per ISO weekday and hour."""
    return C.hourly_scrape_volume(Inputs.read(spark, source_dir).scrapes)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-landing scrapes per scrape date."""
    return C.late_arrival_report(Inputs.read(spark, source_dir).scrapes)


def daily_arbitrage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily scrapes, offers and arbitrage flags, copied and recomputed."""
    return C.daily_arbitrage_summary(W.build_fact_scraped_books(Inputs.read(spark, source_dir).scrapes))


def arbitrage_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of flagged scrapes per category and year."""
    s = Inputs.read(spark, source_dir).scrapes
    return C.arbitrage_rate_by_category(W.build_fact_scraped_books(s), W.build_dim_book(s))


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrapes and books over every level of the category path."""
    return C.category_rollup(Inputs.read(spark, source_dir).scrapes)


def spread_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed spreads in one-euro buckets per year."""
    return C.spread_histogram(Inputs.read(spark, source_dir).scrapes)


def spread_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers whose copied spread disagrees with the two prices."""
    return C.spread_mismatch(Inputs.read(spark, source_dir).scrapes)


def book_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose attributes vary between scrapes."""
    return C.book_attribute_conflicts(Inputs.read(spark, source_dir).scrapes)


def scrape_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scrape instants shared by several rows, and books lost to the time key."""
    return C.scrape_key_collisions(Inputs.read(spark, source_dir).scrapes)


def publication_year_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose shops report different publication years."""
    return C.publication_year_mismatch(Inputs.read(spark, source_dir).scrapes)


def flag_arbitrage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed spread and arbitrage flag beside the scraper's copies."""
    return C.flag_arbitrage(W.build_fact_scraped_books(Inputs.read(spark, source_dir).scrapes))


def scrape_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price observations with book and calendar attributes."""
    s = Inputs.read(spark, source_dir).scrapes
    frequent = frequent_values(s, normalized_ean("rebuy_ean"))
    return C.scrape_star_view(W.build_fact_scraped_books(s), W.build_dim_book(s), frequent)


def distinct_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension with each timestamp once."""
    i = Inputs.read(spark, source_dir)
    return C.distinct_time_dimension(W.build_dim_time(i.scrapes, i.headers))


def frequent_scraped_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books holding at least one percent of all scrape rows."""
    return C.frequent_scraped_books(Inputs.read(spark, source_dir).scrapes)


def approx_distinct_books_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct books scraped per day."""
    return C.approx_distinct_books_per_day(Inputs.read(spark, source_dir).scrapes)


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the ask per category."""
    return C.approx_price_quantiles_by_category(Inputs.read(spark, source_dir).scrapes)


def stratified_scrape_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable one-percent sample of scrape rows per book condition."""
    return C.stratified_scrape_sample(Inputs.read(spark, source_dir).scrapes)


# ------------------------------------------------------------------ order reports


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers of lines without a header."""
    i = Inputs.read(spark, source_dir)
    return O.orphan_order_lines(i.lines, i.headers)


def unmatched_order_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered titles matching no scraped title exactly."""
    i = Inputs.read(spark, source_dir)
    return O.unmatched_order_titles(i.lines, i.scrapes)


def ambiguous_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles shared by several EANs, with their ordered lines."""
    i = Inputs.read(spark, source_dir)
    return O.ambiguous_titles(i.scrapes, i.lines)


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose exported total disagrees with lines, shipping and voucher."""
    i = Inputs.read(spark, source_dir)
    return O.order_total_mismatch(i.lines, i.headers)


def top_selling_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most-ordered titles."""
    return O.top_selling_titles(Inputs.read(spark, source_dir).lines)


def voucher_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use, discount and order value per voucher code."""
    i = Inputs.read(spark, source_dir)
    return O.voucher_usage(i.headers, i.lines)


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, dates, lines and value per customer."""
    i = Inputs.read(spark, source_dir)
    return O.customer_order_stats(i.headers, i.lines)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer cohorts and their repeat ordering."""
    return O.customer_cohort_retention(Inputs.read(spark, source_dir).headers)


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, share, lines and value per order status."""
    i = Inputs.read(spark, source_dir)
    return O.order_status_summary(i.headers, i.lines)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and estimated distinct customers per month."""
    return O.approx_distinct_customers_by_month(Inputs.read(spark, source_dir).headers)


# ------------------------------------------------------------------ staging, checks, refresh


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the two order staging tables with the exports as delivered."""
    i = Inputs.read(spark, source_dir)
    return R.stage_orders(i.lines, i.headers, f"{warehouse_dir(spark)}/staging")


def stage_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the scrape staging table with the typed scrape history."""
    return R.stage_scrapes(Inputs.read(spark, source_dir).scrapes, f"{warehouse_dir(spark)}/staging")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the input values feeding required warehouse columns."""
    return R.check_not_null(Inputs.read(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse key values carried by several distinct rows."""
    return R.check_primary_keys(Inputs.read(spark, source_dir))


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five warehouse tables; fails naming every empty one."""
    return R.check_row_counts(R.build_all(Inputs.read(spark, source_dir)))


def validate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that would fail the load, written to a quarantine table."""
    found = R.validate_raw_rows(Inputs.read(spark, source_dir))
    return replace_table(found, f"{warehouse_dir(spark)}/quarantine", "raw_value_failures")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build, check and atomically publish the whole warehouse."""
    result = R.full_refresh(spark, Inputs.read(spark, source_dir), f"{warehouse_dir(spark)}/published")
    return result.report


def publish_warehouse_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the five built tables to the reporting location, switching readers at once."""
    tables = R.build_all(Inputs.read(spark, source_dir))
    return R.publish_snapshot(spark, tables, f"{warehouse_dir(spark)}/reporting")


def export_scrapes_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the scrape history as headed CSV, one folder per scrape date, and read it back."""
    scrapes = Inputs.read(spark, source_dir).scrapes
    return X.export_and_read_scrapes(scrapes, scratch_dir(spark, "scrape-export"))


def pseudonymize_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order dimension with lasting customer numbers; the register of addresses lies apart."""
    headers, root = Inputs.read(spark, source_dir).headers, warehouse_dir(spark)
    return replace_table(numbered_orders(headers, f"{root}/private/customers"), f"{root}/shared", "dim_order")


# ------------------------------------------------------------------ books and models


def title_ean_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of EANs connected through shared exact titles."""
    return B.title_ean_components(Inputs.read(spark, source_dir).scrapes)


def offer_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer probability learnt on earlier scrapes, scored on later ones."""
    return M.offer_probability_model(Inputs.read(spark, source_dir).scrapes)


def momox_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buy-back offer price learnt on earlier offers, scored on later ones."""
    return M.momox_price_model(Inputs.read(spark, source_dir).scrapes)


def book_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means segments of books for buying rules."""
    return M.book_segments(Inputs.read(spark, source_dir).scrapes)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly line revenue with a six-month forecast."""
    i = Inputs.read(spark, source_dir)
    return M.monthly_revenue_forecast(i.lines, i.headers)


def book_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and scrapes per work, with one canonical EAN for all its EANs."""
    return B.resolve_works(Inputs.read(spark, source_dir), f"{warehouse_dir(spark)}/works")


def suggest_title_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most similar scraped title for every ordered title that matches none."""
    i = Inputs.read(spark, source_dir)
    return similar_titles(i.lines, i.scrapes)


def books_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles that are often bought in one order, with support, confidence and lift."""
    return title_rules(Inputs.read(spark, source_dir).lines)


# ------------------------------------------------------------------ trades, outliers, costs


def arbitrage_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trades that buying from 1, 2, 3 or 5 euros of margin would have made."""
    return replayed_trades(Inputs.read(spark, source_dir).scrapes, ["1.00", "2.00", "3.00", "5.00"])


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scraped prices far from the book's usual price."""
    return outlying_prices(Inputs.read(spark, source_dir).scrapes)


def allocate_order_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its exact share of the order's shipping and voucher."""
    i = Inputs.read(spark, source_dir)
    return spread_order_costs(W.build_fact_rebuy_sales(i.lines, i.scrapes, i.headers))
