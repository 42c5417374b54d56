"""Where documents were published, as far as their web pages tell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_sites(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``domain``, ``path``, ``suffix`` and ``declared`` for every id of ``docs``.

    A page belongs to the document whose number ends its address, as in
    ``https://host/section/17``; of several pages the one with the smallest
    ``page_id`` counts.  ``path`` is the host with the first folder,
    ``declared`` the language that the markup names.  Documents without a page
    have their ``source`` as host and path, and nulls for the rest.
    """
    found = pages.where("url is not null").select(
        "page_id", F.try_to_number(F.regexp_extract("url", r"^[a-z]+://[^?#]*/([0-9]{1,18})(?:\.[a-z]+)?/?(?:[?#].*)?$", 1),
                                   F.lit("9" * 18)).cast("long").alias("doc_id"),
        F.lower(F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1)).alias("host"),
        F.regexp_extract("url", r"^[a-z]+://[^/?#]+/([^/?#]+)/", 1).alias("folder"),
        F.lower(F.regexp_extract("html", r"""(?i)<html[^>]{0,200}?\slang=["']?([a-z]+)""", 1)).alias("declared"))
    site = (found.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min(F.struct("page_id", "host", "folder", "declared")).alias("page")).select("doc_id", "page.*"))
    source = F.coalesce("source", F.lit(""))
    return docs.select("doc_id", "source").dropDuplicates(["doc_id"]).join(site, "doc_id", "left").select(
        "doc_id", F.coalesce("host", source).alias("host"),
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.coalesce(F.concat_ws("/", F.col("host"), F.when(F.col("host").isNotNull(), F.col("folder"))), source).alias("path"),
        F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"),
        F.nullif("declared", F.lit("")).alias("declared")).withColumn(
        "path", F.when(F.col("path") == "", F.col("host")).otherwise(F.col("path")))
