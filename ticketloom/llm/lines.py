"""Remove boilerplate: lines shared by many different sites.

A line repeated on every page of one site may be content, but one that appears on many sites is a
banner, footer or licence. Lines are therefore classified by their distinct site count. HyperLogLog
sketches estimate it in constant space per line and are merged before the shuffle, however often a
line occurs. Only lines whose estimate is near the threshold are counted exactly.

Syndicated articles also appear on many sites, but their lines are content. Documents containing a
candidate line are therefore clustered into near-duplicates, and sites are recounted with each cluster
as a single site. The duplicates are left intact for near-duplicate removal to handle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.near_duplicates import find_near_duplicates_among
from ticketloom.llm.texts import (
    join_results,
    keyed_texts,
    let,
    row_key,
    unique_column_name,
    sanitized_text,
    with_text,
)
from ticketloom.operators.lookup import prefilter
from ticketloom.session import materialize

SKETCH_BITS = 10
# Eight standard errors of a sketch, or about a quarter of the estimate.
_SKETCH_ERROR_MARGIN = 8 * 1.04 / math.sqrt(2**SKETCH_BITS)
_WHITESPACE = " \t\n\x0b\x0c\r"


def line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return (row_key, site, number, line) for each non-blank line. The site and the trimmed line are hashed."""
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site")
    return (
        keyed_texts(docs, site_hash)
        .select("row_key", "site", F.posexplode(F.split("text", "\n")))
        .withColumn("line", F.btrim("col", F.lit(_WHITESPACE)))
        .filter("line != ''")
        .selectExpr("row_key", "site", "pos as number", "xxhash64(line) as line")
    )


def find_cross_site_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Return (line, sites, exact) for lines on at least ``min_sites`` sites. Materialize ``occurrences`` first."""
    estimates = materialize(
        occurrences.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")
        )
        .filter(F.col("sites") >= math.floor(min_sites * (1 - _SKETCH_ERROR_MARGIN)))
    )
    is_above_margin = F.col("sites") > math.ceil(min_sites * (1 + _SKETCH_ERROR_MARGIN))
    exact_counts = (
        prefilter(
            occurrences,
            estimates.filter(~is_above_margin).select("line"),
            spread_by=["row_key"],
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        estimates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _deduplicate_by_origin(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep one row per line and near-duplicate cluster. A cluster with the line on several sites is its own site."""
    with_site = occurrences.filter("site is not null")
    candidate_ids = materialize(with_site.selectExpr("row_key as doc_id").distinct())
    duplicates = find_near_duplicates_among(
        texts.selectExpr("row_key as doc_id", "text"), candidate_ids
    )
    clusters = materialize(
        duplicates.filter("not kept")
        .selectExpr("doc_id as row_key", "component_id")
        .distinct()
    )
    return (
        with_site.join(clusters, "row_key", "left")
        .withColumn("row_key", F.coalesce("component_id", "row_key"))
        .groupBy("line", "row_key")
        .agg(F.expr("if(min(site) = max(site), min(site), row_key) as site"))
    )


def _find_lines_to_remove(
    occurrences: DataFrame, texts: DataFrame, min_sites: int
) -> DataFrame:
    """Return (row_key, numbers) with the line numbers to remove from each affected row.

    All join inputs are materialized so that Spark can split partitions skewed by a frequent line or row.
    """

    def get_shared_lines(df: DataFrame) -> DataFrame:
        return materialize(find_cross_site_lines(df, min_sites).select("line"))

    candidates = materialize(
        occurrences.join(get_shared_lines(occurrences), "line", "left_semi")
    )
    if not candidates.isEmpty():
        candidates = candidates.join(
            get_shared_lines(materialize(_deduplicate_by_origin(candidates, texts))),
            "line",
            "left_semi",
        )
    return candidates.groupBy("row_key").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def _strip_boilerplate(
    docs: DataFrame, site: str, min_sites: int, removed_col: str
) -> DataFrame:
    """Strip boilerplate from ``docs`` and add ``removed_col`` with the removed line numbers, or null if none."""
    if min_sites < 2:
        raise ValueError("a line needs at least two sites to be shared between sites")
    occurrences = materialize(line_occurrences(docs, site))
    key_col = unique_column_name(docs, "row_key")
    removals = materialize(
        _find_lines_to_remove(occurrences, keyed_texts(docs), min_sites).toDF(
            key_col, removed_col
        )
    )
    joined = join_results(
        docs.withColumn(key_col, row_key()), removals, key_col, "left"
    ).drop(key_col)
    text = F.when(F.isnull(removed_col), F.col("text")).otherwise(
        _remove_lines(sanitized_text(), F.col(removed_col))
    )
    return with_text(joined, text)


def find_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``removed_lines`` (0-based line numbers) and the cleaned ``text`` for each row.

    A line is removed from all documents if it occurs under at least ``min_sites`` distinct values of the
    ``site`` column. Exact and near-duplicates of a text count as one site, however many sites host them.

    Lines are trimmed before comparison, and blank lines are kept. Null sites do not count towards the
    threshold, but their documents are still cleaned. Null and empty texts are returned unchanged.
    Duplicate rows do not raise the site count and are all returned, ids may be null, and empty input
    gives empty output. The cost per text is linear in its length.
    """
    pages = docs.select("doc_id", "text", F.col(site).alias("site"))
    cleaned = _strip_boilerplate(pages, "site", min_sites, "removed_lines")
    return cleaned.select(
        "doc_id", F.coalesce("removed_lines", F.array()).alias("removed_lines"), "text"
    )


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 4
) -> DataFrame:
    """Clean the text as in :func:`find_boilerplate`, keeping all columns and dropping rows that cleaning empties."""
    removed_col = unique_column_name(docs, "removed_lines")
    has_words = F.btrim("text", F.lit(_WHITESPACE)) != ""
    return (
        _strip_boilerplate(docs, site, min_sites, removed_col)
        .filter(F.isnull(removed_col) | has_words)
        .drop(removed_col)
    )
