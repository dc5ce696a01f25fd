"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Based on Wang, Qin, Lin, Zhang and Chang (2017):

* **Index-level skipping.** Each shingle's posting list is split into blocks by set size and
  position. Probes join to the block headers first and skip any block whose minimum position fails
  the position filter.
* **Answer-level skipping.** A set that matches a more central set, its *pivot*, is assigned to that
  pivot's *family* and stored as a delta of extra and missing shingles. Overlaps are computed
  between pivots, and member overlaps are derived from them.

A family is already connected through its pivot, so its members are never compared with each other,
and a large cluster of near-duplicates costs about as much as scanning it. No match between two
families is missed.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.llm.frames import VALID_TEXT_SQL, select_id_and_text, bloom_semi_join
from tierflow.llm.shingles import (
    DIGEST_COLUMNS,
    to_shingle_sets,
    count_exclusive_shingles,
)
from tierflow.operators.graphs import connected_components
from tierflow.operators.joins import join_skewed, with_group_totals
from tierflow.storage.scratch import materialise

_NUM_PIVOT_CANDIDATES = 4
_POSITIONS_PER_BLOCK = 8

# Row key that sorts by document id, nulls last.
_ROW_KEY_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, row_hash)"

# A member's overlap with another set's shared shingles, minus its pivot's overlap with them.
_OVERLAP_DELTA_SQL = (
    "size(array_intersect(shared, extra)) - size(array_intersect(shared, missing))"
)


@dataclass(frozen=True)
class _JaccardThreshold:
    """Builds SQL expressions for a Jaccard threshold using exact integer arithmetic."""

    value: Fraction

    def margin(self, overlap: str, size_sum: str) -> str:
        """Return SQL for an additive margin that is non-negative if two sets meet the threshold."""
        numerator, denominator = self.value.as_integer_ratio()
        return (
            f"({numerator + denominator}L * ({overlap}) - {numerator}L * ({size_sum}))"
        )

    def links(self, overlap: str, size_sum: str) -> str:
        return f"{self.margin(overlap, size_sum)} >= 0"

    def allows(self, overlap: str, size: str) -> str:
        """Return SQL testing whether a set of this size can meet the threshold with this overlap."""
        return f"{self.value.denominator}L * ({overlap}) >= {self.value.numerator}L * ({size})"


def find_similarity_groups(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    component. ``kept`` flags the component's representative row and its exact duplicates. Two
    documents match if the Jaccard similarity of their ``width``-word shingle sets, over the full
    texts, is at least ``threshold``. Shingles are compared by 64-bit hash.

    A text that is null or has no words has no shingles and matches nothing. A text shorter than
    ``width`` words is a single shingle. All rows are returned, including duplicates, and rows that
    share an id are compared separately. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input produces empty output.
    """
    return _with_component_leaders(documents, threshold, width).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        f"leader = {_ROW_KEY_SQL} AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_similarity_groups`."""
    leaders = _with_component_leaders(documents, threshold, width).filter(
        f"leader = {_ROW_KEY_SQL}"
    )
    join_keys = ["row_id", "row_hash"]
    row_id_sql = "coalesce(bigint(doc_id), 0) AS row_id"
    row_hash_sql = f"xxhash64(bigint(doc_id), {VALID_TEXT_SQL}) AS row_hash"
    # Deduplicate and join on the same non-null keys so the documents are shuffled only once.
    deduplicated = documents.selectExpr(
        "struct(*) AS document", row_id_sql, row_hash_sql
    ).dropDuplicates(join_keys)
    leader_keys = leaders.selectExpr(row_id_sql, "row_hash").distinct()
    return deduplicated.join(leader_keys, join_keys).select("document.*")


def _with_component_leaders(
    documents: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each row with its ``leader``, the smallest row key in its connected component."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    rule = _JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
    texts = select_id_and_text(documents).selectExpr(
        "*", "xxhash64(doc_id, text) AS row_hash"
    )
    rows = materialise(to_shingle_sets(texts, width))
    grouped_by_digest = rows.filter("size > 0").groupBy(*DIGEST_COLUMNS, "size")
    distinct_sets = materialise(
        grouped_by_digest.agg(*exprs(f"min({_ROW_KEY_SQL}) AS first_row"))
    )

    total_shingles = rows.selectExpr("coalesce(sum(size), 0)").first()[0]
    sets = _find_candidate_sets(texts, distinct_sets, total_shingles, rule, width)
    members = _assign_pivots(_sort_shingles_by_frequency(sets, rule), rule)
    family_edges = _links_between(
        _find_candidate_pivot_pairs(members, rule), members, rule
    )
    edges = members.selectExpr("set_id AS src", "pivot AS dst").unionByName(
        family_edges
    )

    components = connected_components(edges).withColumnRenamed("node", "set_id")
    set_components = sets.select("set_id", "first_row", *DIGEST_COLUMNS).join(
        components, "set_id"
    )
    leaders = with_group_totals(
        set_components, "component", ["min(first_row) AS leader"]
    )
    leaders = leaders.select(*DIGEST_COLUMNS, "leader").distinct()
    distinct_sets = distinct_sets.drop("size").join(leaders, DIGEST_COLUMNS, "left")
    return join_skewed(rows, distinct_sets, DIGEST_COLUMNS, "left").selectExpr(
        "doc_id",
        "row_hash",
        "size",
        f"coalesce(leader, first_row, {_ROW_KEY_SQL}) AS leader",
    )


def _find_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    total_shingles: int,
    rule: _JaccardThreshold,
    width: int,
) -> DataFrame:
    """Return each distinct set's ``shingles``, pruning sets with too many known exclusive shingles.

    Checking twice the fraction of exclusive shingles that the threshold allows prunes nearly every
    text that has no near-duplicate.
    """
    exclusive_counts = count_exclusive_shingles(
        texts, width, float(min(2 * (1 - rule.value), 1)), total_shingles
    )
    candidate_hashes = materialise(
        distinct_sets.join(exclusive_counts, DIGEST_COLUMNS[0], "left")
        .filter(rule.allows("size - coalesce(private, 0)", "size"))
        .select("first_row.row_hash")
    )
    sets = to_shingle_sets(
        bloom_semi_join(texts, candidate_hashes, "row_hash"), width, with_shingles=True
    )
    # Hashing a single long is one-to-one, so ids stay unique and can be used in a Bloom filter.
    set_id_sql = "xxhash64(monotonically_increasing_id()) AS set_id"
    return materialise(sets.selectExpr(set_id_sql, f"{_ROW_KEY_SQL} AS first_row", "*"))


def _sort_shingles_by_frequency(sets: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Return each set's ``shared`` shingles (those also in another set) by ascending frequency.

    Each shingle is re-encoded with its log-scaled frequency in the high byte. Exclusive shingles
    would sort before all shared ones and only count towards ``size``. ``centrality`` is highest for
    the set that resembles the most other sets, and ``sketch`` is a MinHash signature.
    """
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    shared = join_skewed(
        postings, postings.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    min_hashes_sql = ", ".join(
        f"min(xxhash64({seed}, shingle))" for seed in range(_NUM_PIVOT_CANDIDATES)
    )
    sort_key_sql = (
        "shiftleft(floor(3 * log2(count)), 56) | shiftrightunsigned(shingle, 8)"
    )
    sorted_sets = shared.groupBy("set_id", "size").agg(
        *exprs(
            f"sort_array(collect_list({sort_key_sql})) AS shared",
            "sum(count) / sqrt(size) AS centrality",
            f"array({min_hashes_sql}) AS sketch",
        )
    )
    return materialise(sorted_sets.filter(rule.allows("size(shared)", "size")))


def _assign_pivots(sets: DataFrame, rule: _JaccardThreshold) -> DataFrame:
    """Assign each set a ``pivot`` and record its ``extra`` and ``missing`` shared shingles.

    The most central set in each MinHash bucket is a candidate pivot. A set is assigned its most
    central candidate that meets the threshold, or becomes its own pivot if none does.
    """
    buckets = sets.selectExpr("set_id", "centrality", "explode(sketch) AS min_hash")
    candidates = with_group_totals(
        buckets, "min_hash", ["max(struct(centrality, set_id)) AS best"]
    )
    candidates = candidates.selectExpr("set_id", "best.set_id AS pivot").filter(
        "set_id != pivot"
    )
    pivots = sets.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "shared AS pivot_shared", "centrality"
    )
    pairs = candidates.distinct().join(
        sets.select("set_id", "size", "shared"), "set_id"
    )
    size_sum_sql = "size + pivot_size"
    size_filter = rule.links("least(size(shared), size(pivot_shared))", size_sum_sql)
    match_filter = rule.links(
        "size(array_intersect(shared, pivot_shared))", size_sum_sql
    )
    matches = join_skewed(
        pairs, pivots, "pivot", where=f"{size_filter} AND {match_filter}"
    ).selectExpr(
        "set_id",
        "size",
        "pivot",
        "centrality",
        "array_except(shared, pivot_shared) AS extra",
        "array_except(pivot_shared, shared) AS missing",
        "NULL AS shared",
    )
    self_pivots = sets.selectExpr(
        "set_id", "size", "set_id", "0D", "array()", "array()", "shared"
    )
    best_pivot_sql = "max(struct(centrality, pivot, extra, missing)) AS choice"
    grouped_by_set = matches.union(self_pivots).groupBy("set_id", "size")
    assignments = grouped_by_set.agg(*exprs(best_pivot_sql, "max(shared) AS shared"))
    return materialise(
        assignments.select("set_id", "size", "shared", "choice.*").drop("centrality")
    )


def _find_candidate_pivot_pairs(
    members: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Return pivot pairs (``one``, ``other``) whose families pass the prefix and position filters.

    The overlap of two sets is bounded by the shorter suffix starting at their first common shingle.
    The smaller set is indexed and the larger one probes the index. A family appears in a posting
    list once per set size, with the minimum position among its members.
    """
    postings = materialise(
        members.selectExpr("pivot", "size", "size - size(shared) AS own", "shared")
        .selectExpr("pivot", "size", "own", "posexplode(shared) AS (place, shingle)")
        .filter(rule.allows("size - own - place", "size"))
        .groupBy("shingle", "size", "pivot")
        .agg(*exprs("min(own + place) AS position"))
    )
    inverted_index = postings.filter(
        rule.links("size - position", "2 * size")
    ).selectExpr(
        "shingle",
        "size AS listed_size",
        f"position div {_POSITIONS_PER_BLOCK} AS block",
        "position AS listed_position",
        "pivot AS listed_pivot",
    )
    block_keys = ["shingle", "listed_size", "block"]
    block_headers = inverted_index.groupBy(*block_keys).agg(
        *exprs(
            "min(listed_position) AS first_position",
            "if(min(listed_pivot) = max(listed_pivot), min(listed_pivot), NULL) AS only_pivot",
        )
    )

    def position_filter(position: str) -> str:
        return rule.links(
            f"least(size - position, listed_size - {position})", "size + listed_size"
        )

    block_filter = f"listed_size <= size AND NOT pivot <=> only_pivot AND {position_filter('first_position')}"
    block_probes = join_skewed(postings, block_headers, "shingle", where=block_filter)
    pair_filter = f"pivot != listed_pivot AND {position_filter('listed_position')}"
    pairs = join_skewed(
        block_probes, inverted_index, block_keys, where=pair_filter
    ).selectExpr(
        "least(pivot, listed_pivot) AS one", "greatest(pivot, listed_pivot) AS other"
    )
    return materialise(pairs.distinct())


def _links_between(
    candidates: DataFrame, members: DataFrame, rule: _JaccardThreshold
) -> DataFrame:
    """Verify candidate family pairs and return those with a match as ``src``/``dst`` edges.

    If the pivots match, no further check is needed. Otherwise, for each set in the smaller family,
    the overlap with the larger family's pivot (``host``) is derived from its own pivot's overlap.
    If a member of the larger family could still meet the threshold, the member overlaps are then
    derived from the host's.
    """
    pivot_ids = candidates.selectExpr("explode(array(one, other)) AS pivot").distinct()
    pivots = materialise(bloom_semi_join(members, pivot_ids.toDF("set_id"), "set_id"))
    members = materialise(bloom_semi_join(members, pivot_ids, "pivot"))
    gain_sql = rule.margin("size(extra)", "size")
    family_stats = members.groupBy("pivot").agg(
        *exprs("count(*) AS members", f"max({gain_sql}) AS gain")
    )
    for side in ("one", "other"):
        stats_sql = f"struct(members, pivot, gain) AS {side}_family"
        candidates = join_skewed(
            candidates, family_stats.selectExpr(f"pivot AS {side}", stats_sql), side
        )
    pairs = candidates.selectExpr(
        "least(one_family, other_family).pivot AS pivot",
        "greatest(one_family, other_family).pivot AS host",
        "greatest(one_family, other_family).gain AS best_gain",
    )
    for side in ("pivot", "host"):
        columns = [
            f"set_id AS {side}",
            f"size AS {side}_size",
            f"shared AS {side}_shared",
        ]
        pairs = join_skewed(pairs, pivots.selectExpr(*columns), side)
    overlap_sql = "size(array_intersect(pivot_shared, host_shared))"
    pairs = materialise(
        pairs.selectExpr(
            "pivot",
            "host",
            "best_gain",
            f"{overlap_sql} AS overlap",
            "pivot_size + host_size AS sizes",
        )
    )
    pivot_match_filter = rule.links("overlap", "sizes")

    # Each check starts with a cheap upper bound that assumes all of a set's extra shingles match.
    upper_bound_filter = (
        f"{rule.margin('overlap + size(extra)', 'size')} + best_gain >= 0"
    )
    probes = join_skewed(
        pairs.filter(f"NOT {pivot_match_filter}"),
        members,
        "pivot",
        where=upper_bound_filter,
    )
    host_shingles = pivots.selectExpr("set_id AS host", "shared")
    probes = join_skewed(probes.drop("shared"), host_shingles, "host")
    margin_sql = rule.margin(f"overlap + {_OVERLAP_DELTA_SQL}", "size")
    probes = probes.selectExpr(
        "set_id", "pivot", "host", "best_gain", f"{margin_sql} AS margin"
    )
    probes = probes.filter("margin + best_gain >= 0")
    probes = join_skewed(probes, members.select("set_id", "shared"), "set_id")
    host_members = members.selectExpr("pivot AS host", "size", "extra", "missing")
    member_match_filter = f"margin + {gain_sql} >= 0 AND margin + {rule.margin(_OVERLAP_DELTA_SQL, 'size')} >= 0"
    member_matches = join_skewed(
        probes, host_members, "host", "left_semi", where=member_match_filter
    )
    edge_columns = ["pivot AS src", "host AS dst"]
    return (
        pairs.filter(pivot_match_filter)
        .selectExpr(*edge_columns)
        .union(member_matches.selectExpr(*edge_columns))
    )
