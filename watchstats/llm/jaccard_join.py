"""Exact Jaccard self-join on word shingles using the grouped prefix join (Bouros et al., 2012).

Documents with identical shingle sets are deduplicated into one node, and nodes with the same prefix
and size form a group. Only groups that share a prefix shingle become candidate pairs. Candidates
are pruned by positional and signature filters, expanded to their member nodes, and verified against
the full sets. Shingles and sets are compared by their 64-bit hashes.

A cluster of N near-duplicates has O(N^2) edges, but only O(N) are needed to connect it.
`jaccard_components` therefore first compares each group with one likely match per shingle, then
runs the full join only between nodes that are still in different components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.shingles import (
    SIGNATURE_COLUMNS,
    fetch_shingle_sets,
    profile_shingle_sets,
)
from watchstats.plans.components import components_from_edges
from watchstats.plans.joins import lookup_join, tiled_pairs
from watchstats.plans.staging import stage, stage_counted

# Approximate rows per tile side when joining groups that share a shingle, and then their members.
TILE = 1024

_MEMBER_COLUMNS = ["node", "locator", "size", *SIGNATURE_COLUMNS]


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) for each row.

    A document's shingle set is its distinct word `n`-grams, with A-Z lowercased; a shorter text is
    a single shingle. Two documents are connected if their Jaccard similarity is at least
    `threshold`. Texts that are null or have no words match nothing. Every row is treated as a
    document, even if its id is duplicated or null.
    """
    join = _GroupedJoin(docs, n, threshold)
    edges = join.verified(join.likeliest_pairs())
    labels = stage(components_from_edges(edges))
    new_edges = join.verified(
        join.pairs_across(_assign_component_labels(join.nodes, labels))
    )
    if not new_edges.isEmpty():
        labels = components_from_edges(edges.union(new_edges))
    nodes = _assign_component_labels(join.nodes.select("node", "first_id"), labels)
    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    return lookup_join(
        join.profiles, lookup_join(nodes, min_ids, "component"), "node", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(least_id, doc_id) AS component_id"
    )


def jaccard_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Similarity is defined as in `jaccard_components`, and each set is identified by its minimum
    document id. The first DataFrame has `left_id`, `right_id` and `similarity`. The second has
    `doc_id` and `set_id` for every row with at least one word.
    """
    join = _GroupedJoin(docs, n, threshold)
    cross_group_pairs = join.pairs_across(
        join.nodes.withColumn("component", F.col("group"))
    )
    edges = join.verified(cross_group_pairs.union(join.pairs_within_groups()))
    ids = join.nodes.select("node", "first_id")
    pairs = lookup_join(
        lookup_join(edges, ids.toDF("a", "x"), "a"), ids.toDF("b", "y"), "b"
    )
    return (
        pairs.selectExpr(
            "least(x, y) AS left_id", "greatest(x, y) AS right_id", "similarity"
        ),
        lookup_join(join.profiles, ids, "node").selectExpr(
            "doc_id", "first_id AS set_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum id in each component, including duplicates of that id."""
    duplicates = jaccard_components(docs, n, threshold).filter("doc_id != component_id")
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").to(docs.schema)


class _GroupedJoin:
    """Candidate generation and verification over the staged tables of one corpus."""

    def __init__(self, docs: DataFrame, n: int, threshold: float):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError("n must be positive, and threshold above 0 and at most 1")
        self.docs, self.n = docs, n
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.profiles = stage(profile_shingle_sets(docs, n, self.threshold))
        non_empty = self.profiles.filter("size > 0")
        min_aggs = F.min("doc_id").alias("first_id"), F.min("locator").alias("locator")
        self.nodes = stage(
            non_empty.groupBy("node", "group", "size", *SIGNATURE_COLUMNS).agg(
                *min_aggs
            )
        )
        # Use the group hash as a synthetic shingle so that members of the same group are paired.
        multi_node_groups = (
            self.nodes.groupBy("group", "size").count().filter("count > 1")
        )
        self_postings = multi_node_groups.selectExpr(
            "group AS shingle", "group", "size", "size AS rest"
        )
        self.postings = stage(
            _build_shared_prefix_postings(non_empty).unionByName(self_postings)
        )

    def likeliest_pairs(self) -> DataFrame:
        """Generate a linear number of candidates by pairing each group with one hub per shingle.

        The hub is the group whose prefix has the shingle earliest. It has the fewest rarer
        shingles, which is typical of the original in a set of near-duplicates.
        """
        hub = F.min(F.expr("struct(size - rest AS place, group, size, rest)")).alias(
            "b"
        )
        left_postings = self.postings.select(
            "shingle", F.struct("group", "size", "rest").alias("a")
        )
        group_pairs = (
            lookup_join(
                left_postings, self.postings.groupBy("shingle").agg(hub), "shingle"
            )
            .filter("a.group != b.group OR shingle = a.group")
            .filter(self._enough(F.least("a.rest", "b.rest")))
            .selectExpr("a.group AS x", "b.group AS y")
        )
        members = self.nodes.select("group", F.struct(*_MEMBER_COLUMNS).alias("member"))
        return self._expanded(
            group_pairs, members, members.groupBy("group").agg(F.min("member"))
        )

    def pairs_across(self, nodes: DataFrame) -> DataFrame:
        """Return all candidate pairs of nodes with different `component` values."""
        nodes = self.with_cells(nodes)
        # Summarize each cell by the signature bits that are the same for all of its members.
        cells = nodes.groupBy("group", "component", "cell").agg(
            *(
                F.bit_and(col_name).alias(f"all_{col_name}")
                for col_name in SIGNATURE_COLUMNS
            ),
            *(
                F.bit_or(col_name).alias(f"any_{col_name}")
                for col_name in SIGNATURE_COLUMNS
            ),
        )
        left, right = _build_join_tiles(self.postings, stage(cells))
        differing_bits = sum(
            F.expr(
                f"bit_count(a.all_{col_name} & ~b.any_{col_name} | b.all_{col_name} & ~a.any_{col_name})"
            )
            for col_name in SIGNATURE_COLUMNS
        )
        matches = (
            left.join(right, ["shingle", "row", "column"])
            .filter("b.in_main OR a.component < b.component")
            .filter(
                self._enough(F.least("a.rest", "b.rest")) & self._few(differing_bits)
            )
        )
        members = nodes.select("cell", F.struct(*_MEMBER_COLUMNS))
        return self._expanded(
            matches.selectExpr("a.cell AS x", "b.cell AS y"), members, members
        )

    def with_cells(self, nodes: DataFrame) -> DataFrame:
        """Add `cell`, a salted key shared by up to about `TILE` nodes of one group and `component`.

        This avoids skew by spreading the expansion of two large groups over many join keys.
        """
        large_groups = stage(
            self.nodes.groupBy("group").count().filter(f"count > {TILE}")
        )
        salt = F.expr(f"pmod(node, ceil(count / {TILE}))")
        with_counts = lookup_join(nodes, large_groups, "group", "left")
        return with_counts.withColumn(
            "cell", F.xxhash64("group", "component", salt)
        ).drop("count")

    def pairs_within_groups(self) -> DataFrame:
        return self._promising(
            tiled_pairs(self.nodes.select("group", *_MEMBER_COLUMNS), "group", "node")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) that meet the threshold, with their exact `similarity`."""
        pairs, num_pairs = stage_counted(pairs)
        if not num_pairs:
            return pairs.select("a", "b", F.lit(0.0).alias("similarity"))
        sets = fetch_shingle_sets(
            self.docs, self.n, pairs.select(F.explode("locators").alias("locator"))
        )
        set_pairs = lookup_join(
            lookup_join(pairs, sets.toDF("a", "x"), "a"), sets.toDF("b", "y"), "b"
        )
        overlap_sql = "bigint(size(array_intersect(x, y)))"
        total_size_sql = "bigint(size(x)) + size(y)"
        overlaps = stage(
            set_pairs.selectExpr(
                "a", "b", f"{overlap_sql} AS common", f"{total_size_sql} AS sizes"
            )
        )
        overlap = F.col("common")
        union_size = F.col("sizes") - F.col("common")
        is_similar = (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return overlaps.filter(is_similar).select(
            "a", "b", (overlap / union_size).alias("similarity")
        )

    def _expanded(
        self, pairs: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Expand key pairs (`x`, `y`) into candidate member pairs using (key, member) lookups."""
        with_left = lookup_join(pairs.distinct(), left.toDF("x", "a"), "x")
        return self._promising(lookup_join(with_left, right.toDF("y", "b"), "y"))

    def _promising(self, member_pairs: DataFrame) -> DataFrame:
        differing_bits = sum(
            F.expr(f"bit_count(a.{col_name} ^ b.{col_name})")
            for col_name in SIGNATURE_COLUMNS
        )
        return member_pairs.filter(
            F.expr("a.node != b.node") & self._few(differing_bits)
        ).selectExpr(
            "a.node AS a", "b.node AS b", "array(a.locator, b.locator) AS locators"
        )

    def _enough(self, overlap: Column) -> Column:
        """Check whether sets `a` and `b` would meet the threshold with this intersection size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap * (denominator + numerator)
            >= (F.col("a.size") + F.col("b.size")) * numerator
        )

    def _few(self, diff_size: Column) -> Column:
        """Check whether `a` and `b` can meet the threshold with this symmetric difference size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_size * (denominator + numerator) <= (
            F.col("a.size") + F.col("b.size")
        ) * (denominator - numerator)


def _build_shared_prefix_postings(profiles: DataFrame) -> DataFrame:
    """Return one posting per group and prefix shingle, for shingles in more than one prefix.

    `rest` is the number of shingles in the set from this position onward. At the first shingle
    that two sets share, the smaller `rest` is an upper bound on their overlap.
    """
    postings = (
        profiles.select("group", "size", "prefix")
        .distinct()
        .select("group", "size", F.posexplode("prefix").alias("place", "shingle"))
        .selectExpr("shingle", "group", "size", "size - place AS rest")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    return lookup_join(postings, shared_shingles, "shingle", "left_semi")


def _build_join_tiles(
    postings: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a tiled join: cells outside a shingle's largest component vs. all cells.

    A shingle shared by N connected duplicates and one unrelated node then costs only N comparisons.
    """
    cell_postings = lookup_join(
        postings, cells.select("group", "component", "cell"), "group"
    ).drop("group")
    grids = (
        cell_postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, component)).component AS main"),
            F.expr(f"int(ceil((sum(count) - max(count)) / {TILE})) AS rows"),
            F.expr(f"int(ceil(sum(count) / {TILE})) AS columns"),
        )
        .filter("rows > 0")
    )
    entries = lookup_join(
        lookup_join(cell_postings, grids, "shingle"),
        cells.drop("group", "component"),
        "cell",
    )
    entries = stage(
        entries.withColumn("in_main", F.expr("component = main")).drop("main")
    )
    entry_sql = f"struct(in_main, size, rest, {', '.join(cells.drop('group').columns)})"
    bucket_sql = "pmod(hash(cell), {})".format
    replicate_sql = "explode(sequence(0, {} - 1))".format
    left = entries.filter("NOT in_main").selectExpr(
        "shingle",
        f"{bucket_sql('rows')} AS row",
        f"{replicate_sql('columns')} AS column",
        f"{entry_sql} AS a",
    )
    right = entries.selectExpr(
        "shingle",
        f"{replicate_sql('rows')} AS row",
        f"{bucket_sql('columns')} AS column",
        f"{entry_sql} AS b",
    )
    return left, right


def _assign_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(nodes, labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))
