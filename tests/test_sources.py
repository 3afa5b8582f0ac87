"""Readers, writers and table lifecycle: CSV exports, partitioned exports,
JDBC slices, publishing, merging and backfilling."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import golden
from compare import as_bag
from starhouse.plans import refresh as R
from starhouse.plans import warehouse as W
from starhouse.sources.raw import Inputs, read_table
from starhouse.sources.tables import current_snapshot, read_published, replace_table

# A made-up export with the awkward shapes real exports have.
EXPORT = (
    'Auftragsstatus,Auftragsnummer,Titel,Extra\n'
    '"Versendet, teils",0000000007,"Der ""große"" Plan",x\n'
    'Offen,0000000008,"Zwei\nZeilen",y\n'
    '\n'
    'NA,0000000009,Über € Preise,N/A\n'
    'null,0000000010,,nan\n'
)


def test_full_refresh_publishes_all_or_nothing(spark, scratch: Path):
    lines, headers, scrapes = golden.frames(spark)
    root = str(scratch / "wh")
    first = R.full_refresh(spark, Inputs(scrapes=scrapes, lines=lines, headers=headers), root)
    assert {r.table_name: r.row_count for r in first.report.collect()}["fact_rebuy_sales"] == 5
    before = current_snapshot(spark, root)
    bad_lines, _, _ = golden.frames(spark, lines=[])
    with pytest.raises(R.CheckFailed):
        R.full_refresh(spark, Inputs(scrapes=scrapes, lines=bad_lines, headers=headers), root)
    assert current_snapshot(spark, root) == before
    assert read_published(spark, root, "fact_rebuy_sales").count() == 5
    second = R.full_refresh(spark, Inputs(scrapes=scrapes, lines=lines, headers=headers), root)
    assert current_snapshot(spark, root) == second.snapshot != before
    a = spark.read.parquet(f"{first.snapshot}/fact_rebuy_sales").collect()
    b = spark.read.parquet(f"{second.snapshot}/fact_rebuy_sales").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_merge_new_books_law(spark, data_dir, scratch: Path):
    scrapes = read_table(spark, str(data_dir / "sf0.001"), "scraped_books")
    t = F.col("timestamp").try_cast("timestamp_ntz")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    target = str(scratch / "dim_book")
    W.build_dim_book(scrapes.where(t < cut)).write.parquet(target)
    merged = R.merge_new_books(spark, target, scrapes.where(t >= cut))
    assert as_bag(merged.collect()) == as_bag(W.build_dim_book(scrapes).collect())
    again = R.merge_new_books(spark, target, scrapes.where(t >= cut))
    assert as_bag(again.collect()) == as_bag(merged.collect())


def test_backfill_replaces_only_chosen_days(spark, data_dir, scratch: Path):
    scrapes = read_table(spark, str(data_dir / "sf0.001"), "scraped_books")
    early = scrapes.where(F.col("landed_at") < F.lit("2022-06-01 00:00:00").cast("timestamp_ntz"))
    target = str(scratch / "fact")
    R.write_partitioned_fact(W.build_fact_scraped_books(early), target)
    result = R.backfill_scrape_days(spark, target, scrapes, "2022-03-01", "2022-03-31")
    day = F.to_date("scraped_timestamp")
    in_range = day.between(F.lit("2022-03-01").cast("date"), F.lit("2022-03-31").cast("date"))
    full = W.build_fact_scraped_books(scrapes)
    initial = W.build_fact_scraped_books(early)
    assert as_bag(result.where(in_range).collect()) == as_bag(full.where(in_range).collect())
    assert as_bag(result.where(~in_range).collect()) == as_bag(initial.where(~in_range).collect())
    first = as_bag(result.collect())
    again = R.backfill_scrape_days(spark, target, scrapes, "2022-03-01", "2022-03-31")
    assert as_bag(again.collect()) == first
    others = as_bag(again.where(~day.between("2022-03-10", "2022-03-19")).collect())
    rest = scrapes.where(~F.col("timestamp").startswith("2022-03-1"))
    emptied = R.backfill_scrape_days(spark, target, rest, "2022-03-10", "2022-03-19")
    assert as_bag(emptied.collect()) == others


def test_order_landing_fails_whole_load_on_bad_values(spark, scratch: Path):
    headers = spark.createDataFrame(golden.HEADERS, golden.HEADER_SCHEMA)
    target = str(scratch / "order_overviews")
    assert headers.where("Anzahl_Pakete IS NULL").count() > 0
    loaded = R.load_order_landing(spark, target, headers).count()
    assert loaded == headers.count()
    for damaged in ({"Auftragsnummer": F.lit(None).cast("string")}, {"Anzahl_Pakete": F.lit("zwei")}, {"Erstellt_am": F.lit("31.02.2021")}):
        with pytest.raises(R.CheckFailed, match=f"{loaded} rows"):
            R.load_order_landing(spark, target, headers.withColumns(damaged))
    assert R.read_order_landing(spark, target).count() == loaded


def test_failed_staging_leaves_the_previous_table(spark, scratch: Path):
    _, _, scrapes = golden.frames(spark)
    staged = R.stage_scrapes(scrapes, str(scratch)).count()
    with pytest.raises(Exception, match="rebuy_price: cannot convert 'cheap'"):
        R.stage_scrapes(scrapes.withColumn("rebuy_price", F.lit("cheap")), str(scratch))
    assert spark.read.parquet(str(scratch / "staging_scraped_books")).count() == staged == scrapes.count()


def test_backfill_keeps_days_whose_times_are_written_short(spark, scratch: Path):
    _, _, scrapes = golden.frames(spark)
    short = scrapes.limit(1).withColumn("timestamp", F.lit("2022-3-5 10:00:00"))
    target = str(scratch / "fact")
    R.write_partitioned_fact(W.build_fact_scraped_books(short), target)
    assert R.backfill_scrape_days(spark, target, short, "2022-03-01", "2022-03-31").count() == 1


def test_repeated_order_numbers_are_listed_even_if_rows_are_equal(spark):
    lines, headers, scrapes = golden.frames(spark)
    found = R.check_primary_keys(Inputs(scrapes, lines, headers.unionByName(headers.limit(1))))
    assert [(r.distinct_rows, r.fatal) for r in found.where("table_name = 'dim_order'").collect()] == [(1, True)]


def test_key_times_do_not_depend_on_the_session_zone(spark):
    from starhouse.functions.values import time_text

    times = spark.sql("SELECT timestamp_ntz'2021-03-28 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2021-03-28 02:30:00.5'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        texts = sorted(r[0] for r in times.select(time_text("t")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2021-03-28 02:30:00.000000", "2021-03-28 02:30:00.500000"]


def test_reset_warehouse_leaves_empty_typed_tables(spark, scratch: Path):
    from starhouse.schemas import FACT_REBUY_SALES, WAREHOUSE_TABLES
    from starhouse.sources.tables import insert_select, read_spec_table, reset_warehouse

    root = str(scratch / "wh")
    lines, headers, scrapes = golden.frames(spark)
    reset_warehouse(spark, WAREHOUSE_TABLES, root)
    insert_select(W.build_fact_rebuy_sales(lines, scrapes, headers), FACT_REBUY_SALES, root)
    assert spark.table("fact_rebuy_sales").count() == 5
    listing = reset_warehouse(spark, WAREHOUSE_TABLES, root)
    assert {r.table_name for r in listing.collect()} == {t.name for t in WAREHOUSE_TABLES}
    types = {(r.table_name, r.column_name): r.data_type for r in listing.collect()}
    assert types[("fact_rebuy_sales", "sales_id")] == "bigint"
    assert types[("dim_time", "timestamp")] == "timestamp_ntz"
    assert types[("dim_book", "width")] == "decimal(18,6)"
    assert read_spec_table(spark, root, FACT_REBUY_SALES).count() == 0


def test_insert_select_matches_columns_by_name(spark, scratch: Path):
    from starhouse.schemas import DIM_ORDER
    from starhouse.sources.tables import insert_select, read_spec_table

    reordered = spark.createDataFrame([("x@example.com", "Offen", "ORD7", 2, None)],
                                      "email string, status string, order_id string, number_of_packages int, "
                                      "voucher_code string")
    insert_select(reordered, DIM_ORDER, str(scratch))
    assert [tuple(r) for r in read_spec_table(spark, str(scratch), DIM_ORDER).collect()] == [
        ("ORD7", "Offen", 2, None, "x@example.com")
    ]


def test_bulk_load_is_positional_and_all_or_nothing(spark, scratch: Path):
    from starhouse.schemas import ORDER_OVERVIEWS
    from starhouse.sources.tables import bulk_load_csv

    good = scratch / "good.csv"
    good.write_text("a,b,c,d,e,f,g,h\n1,0000000001,2021-01-03 00:00:00,SPAR5,\"-5,00 €\",\"10,49 €\",\"3,99 €\",a@x\n",
                    encoding="utf-8")
    bad = scratch / "bad.csv"
    bad.write_text("a,b,c,d,e,f,g,h\nzwei,0000000002,2021-01-04 00:00:00,,,,,b@x\n", encoding="utf-8")
    root = str(scratch / "landing")
    assert bulk_load_csv(spark, str(good), ORDER_OVERVIEWS, root).count() == 1
    with pytest.raises(Exception, match="MALFORMED"):
        bulk_load_csv(spark, str(bad), ORDER_OVERVIEWS, root)
    lacking = scratch / "lacking.csv"
    lacking.write_text("a,b,c,d,e,f,g,h\n1,,2021-01-04 00:00:00,,,,,b@x\n", encoding="utf-8")
    with pytest.raises(Exception, match="order_id: required value is NULL"):
        bulk_load_csv(spark, str(lacking), ORDER_OVERVIEWS, root)
    rows = bulk_load_csv(spark, str(good), ORDER_OVERVIEWS, root).collect()
    assert [(r.packages, r.order_id, r.voucher_price) for r in rows] == [(1, "0000000001", "-5,00 €")] * 2


def test_map_columns_renames_in_order(spark):
    from starhouse.functions.values import map_columns

    headers = spark.createDataFrame(golden.HEADERS, golden.HEADER_SCHEMA)
    out = headers.select(*map_columns({"Auftragsnummer": "order_id", "Erstellt_am": "created"}))
    assert out.columns == ["order_id", "created"]
    assert out.first()["created"] == "03-01-2021"


def test_staged_tables_hold_repeated_texts_once(spark, tmp_path):
    texts = spark.range(600).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(80)), lambda i: F.sha2(F.concat("id", F.lit("-"), i), 256)), "").alias("text"))
    rows = spark.range(8).crossJoin(texts).coalesce(1)
    assert replace_table(rows, str(tmp_path), "texts").count() == 4800
    # 3 MB of distinct texts, eight times each
    assert sum(f.stat().st_size for f in (tmp_path / "texts").glob("*.parquet")) < 5e6
