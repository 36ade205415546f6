"""Remove boilerplate: lines that occur on many different sites, such as menus and licences.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged before the
shuffle, so even a line on every page costs only one small sketch per task. Exact counts are computed
only for lines whose estimate is close to the threshold. Everything uses built-in DataFrame
functions, and lines are shuffled as 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.frames import pack, unpack
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage

MIN_SITES = 8
# Sketches have 2^11 registers. Estimates within six standard errors of the threshold are verified.
SKETCH_BITS = 11
SKETCH_ERROR_MARGIN = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)

_WHITESPACE = " \t\x0b\x0c\r"
_TEXT_HASH_COLUMNS = ["text_hash", "text_check"]


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Adds `n_lines` (counted before removal) and `n_removed`, overwriting existing columns with those
    names. Lines are split on line feeds and trimmed before comparison. Blank lines and lines
    repeated only within one site are kept. Null sites count as a single site, and null texts stay
    null. Every input row is returned, including duplicates; empty input produces empty output.

    An article syndicated across many sites loses every line in every copy. With `spare_first`,
    among texts that have the same lines and would be emptied, the one with the minimum `doc_id` is
    preserved, along with any duplicates of it under that id. Null ids sort last.
    """
    lines = stage(_explode_lines(docs, site_col, ["doc_id"] if spare_first else []))
    boilerplate = find_boilerplate_lines(lines, min_sites)
    if spare_first:
        removals = _find_removals_with_first_ids(lines, boilerplate)
        return _remove_lines(
            docs, removals, F.expr("is_first AND doc.doc_id <=> first_id")
        )
    matched_lines = lookup_join(lines, boilerplate, "line", "left_semi")
    removals = matched_lines.groupBy(*_TEXT_HASH_COLUMNS).agg(
        F.collect_set("place").alias("removed")
    )
    return _remove_lines(docs, removals, F.lit(False))


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each `line` that occurs with at least `min_sites` distinct `site` values."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias(
        "sites"
    )
    site_counts = lines.groupBy("line").agg(estimate)
    candidates = stage(
        site_counts.filter(site_counts.sites >= min_sites * (1 - SKETCH_ERROR_MARGIN))
    )
    exceeds_margin = F.col("sites") > min_sites * (1 + SKETCH_ERROR_MARGIN)
    confirmed = (
        lookup_join(lines, candidates.filter(~exceeds_margin), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(exceeds_margin).union(confirmed).select("line")


def _find_removals_with_first_ids(
    lines: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return `removed` line positions, `first_id` and `is_first` for each text with boilerplate."""
    flagged_lines = lookup_join(
        lines, boilerplate.withColumn("hit", F.lit(True)), "line", "left"
    )
    texts = flagged_lines.groupBy(*_TEXT_HASH_COLUMNS).agg(
        F.expr("collect_set(if(hit, place, NULL)) AS removed"),
        F.expr("count(hit) = count(1) AS emptied"),
        F.expr("xxhash64(sort_array(collect_set(if(hit, line, NULL)))) AS article"),
        F.expr("min(doc_id) AS first_id"),
    )
    texts = stage(texts.filter("size(removed) > 0"))
    first_text_hash = F.expr(
        "min(struct(first_id IS NULL, first_id, text_hash)).text_hash AS text_hash"
    )
    first_texts = texts.filter("emptied").groupBy("article").agg(first_text_hash)
    flagged_texts = lookup_join(
        texts,
        first_texts.selectExpr("text_hash", "true AS is_first"),
        "text_hash",
        "left",
    )
    return flagged_texts.drop("emptied", "article")


def _remove_lines(docs: DataFrame, removals: DataFrame, is_exempt: Column) -> DataFrame:
    """Drop the lines at each text's `removed` positions, except where `is_exempt` is true."""
    remaining_positions = F.expr("array_except(sequence(0, size(lines) - 1), removed)")
    cleaned_text = F.array_join(
        F.transform(remaining_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    cleaned_docs = (
        lookup_join(
            pack(docs, **_build_text_hashes()), removals, _TEXT_HASH_COLUMNS, "left"
        )
        .withColumn("removed", F.when(is_exempt, None).otherwise(F.col("removed")))
        .withColumn("lines", F.split("doc.text", "\n"))
        .withColumns(
            {
                "text": F.when(F.isnull("removed"), F.col("doc.text")).otherwise(
                    cleaned_text
                ),
                "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
                "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
            }
        )
    )
    return unpack(cleaned_docs, "text", "n_lines", "n_removed")


def _build_text_hashes() -> dict[str, Column]:
    """Build a 96-bit text fingerprint. Identical texts lose the same lines regardless of id."""
    return dict(zip(_TEXT_HASH_COLUMNS, (F.xxhash64("text"), F.hash("text"))))


def _explode_lines(
    docs: DataFrame, site_col: str, passthrough_cols: list[str]
) -> DataFrame:
    """Return the hash, position and site of every non-blank line, plus `passthrough_cols`."""
    doc_cols = {
        "site": F.xxhash64(site_col),
        **_build_text_hashes(),
        **{name: F.col(name) for name in passthrough_cols},
    }
    return (
        docs.select("text", *(column.alias(name) for name, column in doc_cols.items()))
        .select(*doc_cols, F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )
