"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Candidate pairs are generated by blocking words into *cells*. A cell is defined by a length and a
*window* of positions, and contains the words of that length, or one less, that match outside the
window. The first mismatch between two neighbours falls in one half of any window containing it, so
they also share that half's cell. Oversized cells can therefore be bisected repeatedly without losing
pairs. Tasks then compare each cell's words in tiles; see :mod:`ticketloom.llm.edit_tiles`.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.edit_tiles import near_in_cells
from ticketloom.llm.tasks import map_groups, shuffle_partitions
from ticketloom.llm.texts import keyed_texts
from ticketloom.session import materialize

# ASCII and Latin-1 letters. The range also includes the multiplication and division signs.
LATIN_LETTER = "[A-Za-zÀ-ÿ]"
# Larger cells are bisected. Once a window is a single position, the alphabet size bounds the cell size.
WORDS_PER_CELL = 128

_POSTINGS_PER_TASK = 250_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Long texts are not truncated, and rows are not deduplicated.
    """
    pattern = F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}")
    matches = keyed_texts(docs).select(
        "doc_id", F.explode(F.regexp_extract_all("text", pattern, 0)).alias("run")
    )
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", _CAPITALS, _CAPITALS.lower())
    )
    return matches.select("doc_id", lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return (word, n) for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    # A standalone length predicate would be pushed down, causing every occurrence to be computed twice.
    meets_thresholds = F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    return (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(meets_thresholds)
    )


def _bisect_postings(postings: DataFrame) -> DataFrame:
    """Split each posting's ``[start, end)`` window in two and assign the posting to the cell of each half."""
    halves_expr = "stack(2, start, middle, middle, end) as (start, end)"
    cell_expr = (
        "xxhash64(longer, start, end, left(word, start), right(word, longer - end))"
    )
    return (
        postings.withColumn("middle", F.expr("int((start + end) div 2)"))
        .selectExpr("word", "n", "longer", halves_expr)
        .filter("start < end")
        .withColumn("cell", F.expr(cell_expr))
    )


def cell_postings(words: DataFrame, words_per_cell: int = WORDS_PER_CELL) -> DataFrame:
    """Return (word, n, longer, start, end, cell) for each word in each final cell that holds multiple words.

    ``words`` should be materialized. Each iteration halves the windows, so the number of iterations
    is logarithmic in the length of the longest word in an oversized cell.
    """
    pending = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) as longer"
    )
    pending = pending.selectExpr("*", "0 as start", "longer as end")
    finalized = []
    needs_split = (F.col("count") > words_per_cell) & (
        F.col("end") - F.col("start") > 1
    )
    while not finalized or not pending.isEmpty():
        postings = _bisect_postings(pending)
        cell_sizes = materialize(postings.groupBy("cell").count().filter("count > 1"))
        sized_postings = materialize(
            postings.join(cell_sizes.hint("shuffle_hash"), "cell")
        )
        finalized.append(sized_postings.filter(~needs_split).drop("count"))
        pending = sized_postings.filter(needs_split)
    return reduce(DataFrame.union, finalized)


def _with_canonical_forms(
    words: DataFrame, ratio: int, words_per_cell: int
) -> DataFrame:
    """Return (word, n, n_near, form, form_n) with each word's neighbour count and canonical form."""
    postings = cell_postings(words, words_per_cell)
    num_tasks = max(
        shuffle_partitions(words.sparkSession),
        math.ceil(postings.count() / _POSTINGS_PER_TASK),
    )
    task_postings = postings.drop("start").withColumn(
        "task", F.pmod("cell", F.lit(num_tasks))
    )
    schema = "word string, n_near long, near string, near_n long"
    has_canonical = F.col("near_n") >= ratio * F.col("n")
    return (
        map_groups(task_postings, ["task"], F.col("task"), near_in_cells, schema)
        .unionByName(words.withColumn("n_near", F.lit(0)), allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            F.max("near_n").alias("near_n"),
            F.expr("min(if(near is null, null, struct(-near_n, near))).near as near"),
        )
        .withColumns(
            {
                "form": F.when(has_canonical, F.col("near")),
                "form_n": F.when(has_canonical, F.col("near_n")),
            }
        )
        .drop("near", "near_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for words with a canonical form. Pointer jumping doubles the hops on each iteration."""
    roots = forms.filter("form is not null").selectExpr("word", "form as root")
    while True:
        next_hops = roots.selectExpr("word as root", "root as further").hint(
            "shuffle_hash"
        )
        joined = materialize(roots.join(next_hops, "root", "left"))
        roots = joined.selectExpr("word", "coalesce(further, root) as root")
        if joined.filter("further is not null").isEmpty():
            return roots


def group_variants(
    counts: DataFrame, ratio: int = 2, words_per_cell: int = WORDS_PER_CELL
) -> DataFrame:
    """Group (word, n) counts into spelling variants, returning (word, form, root, n, n_near, form_n).

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. Its canonical ``form`` is the most frequent neighbour,
    with ties broken by ascending code point order, provided that neighbour is at least ``ratio``
    times as frequent; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the last
    word in the chain of canonical forms, or the word itself if it has no canonical form.

    Rows without a word or a positive count are dropped, and counts of duplicate words are summed.
    Empty and very long words are compared like any others. Extra columns are ignored, and empty
    input returns no rows. ``words_per_cell`` affects only the tile size, never the result.
    """
    if ratio < 2:
        raise ValueError(
            "a form must be at least twice as common as its variant, so that chains stay short"
        )
    sanitized = counts.select(
        F.make_valid_utf8("word").alias("word"), F.col("n").cast("long").alias("n")
    )
    words = materialize(
        sanitized.filter("word is not null and n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    forms = materialize(_with_canonical_forms(words, ratio, words_per_cell))
    return forms.join(
        _resolve_roots(forms).hint("shuffle_hash"), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Run :func:`group_variants` on the words in ``docs`` that meet the length and frequency thresholds."""
    return group_variants(
        count_words(word_occurrences(docs, min_length), min_length, min_count), ratio
    )
