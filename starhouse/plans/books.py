"""Book identity: which EANs are one work, judged by the titles they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import values as V
from starhouse.operators.graph import bipartite_components
from starhouse.operators.keys import add_dense_id
from starhouse.plans import warehouse as W
from starhouse.schemas import FACT_REBUY_SALES, SUM_DEC
from starhouse.session import checkpoint_dir
from starhouse.sources.raw import Inputs
from starhouse.sources.tables import replace_table


def title_ean_components(scrapes: DataFrame) -> DataFrame:
    """Clusters of normalised EANs connected through exact shared titles.

    One row per EAN: its component (the smallest EAN in it, by code point),
    the number of EANs and of distinct titles in the component.
    """
    checkpoint_dir(scrapes.sparkSession)
    edges = scrapes.select(V.normalized_ean("rebuy_ean").alias("ean"), F.col("rebuy_title").alias("title"))
    edges = edges.distinct().checkpoint()
    labels = bipartite_components(edges, "ean", "title")
    books = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_books"))
    titles = (
        edges.join(labels, "ean")
        .select("component", "title")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).cast("long").alias("component_titles"))
    )
    return labels.join(books, "component").join(titles, "component").select(
        F.col("ean").alias("book_ean"), "component", "component_books", "component_titles"
    )


def resolve_works(i: Inputs, root: str) -> DataFrame:
    """Give all EANs of one work its smallest EAN, in both facts, and report sales and scrapes per work.

    A work is a cluster of EANs connected through shared titles.  Writes ``book_identity``
    (book_ean, canonical_ean) and both facts with canonical EANs under ``root``.  Sales rows are made
    distinct again, so an order line whose title has several EANs counts once.  Sales rows without an EAN are reported as
    a row with NULL.
    """
    works = title_ean_components(i.scrapes).select("book_ean", F.col("component").alias("canonical_ean"))
    identity = replace_table(works, root, "book_identity")

    def canonical(fact: DataFrame) -> DataFrame:
        known = identity.withColumnRenamed("book_ean", "_ean")
        found = fact.withColumn("_ean", V.normalized_ean("book_ean")).join(known, "_ean", "left")
        return found.withColumn("book_ean", F.col("canonical_ean")).select(*fact.columns)

    sold = canonical(W.sales_rows(i.lines, i.scrapes, i.headers)).distinct()
    sales = replace_table(FACT_REBUY_SALES.conform(add_dense_id(sold, W.SALES_ORDER, "sales_id")), root, "fact_rebuy_sales")
    scrapes = replace_table(canonical(W.build_fact_scraped_books(i.scrapes)), root, "fact_scraped_books")

    rows = F.count(F.lit(1))
    parts = [
        identity.groupBy("canonical_ean").agg(rows.alias("eans")),
        sales.groupBy(F.col("book_ean").alias("canonical_ean")).agg(rows.alias("sale_rows"), F.sum("sales_price").alias("revenue")),
        scrapes.groupBy(F.col("book_ean").alias("canonical_ean")).agg(rows.alias("scrapes"), F.count_if(F.col("is_arbitrage") == 1).alias("flagged")),
    ]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    kinds = {"eans": "long", "sale_rows": "long", "revenue": SUM_DEC, "scrapes": "long", "flagged": "long"}
    return together.groupBy("canonical_ean").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])
