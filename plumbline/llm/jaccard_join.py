"""Near-duplicate detection with an exact, size-aware Jaccard join on word shingles (after Deng, Tao and Li, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from plumbline.errors import SettingsError
from plumbline.llm import shingles
from plumbline.llm.components import connected_components
from plumbline.llm.frames import (
    salted_join,
    stored,
    materialize_and_release,
    lookup_texts,
)
from plumbline.operators.ordering import with_running_total

# Maximum signature length for subset enumeration, and maximum number of bucket members per join key.
MAX_LIGHT_LENGTH = 64
TILE_MEMBERS = 128
# Each subset is a row in three shuffles, while an inverted list entry is one comparison inside a join. The runtime
# ratio is 20:1 when nearly every comparison produces a vote. The cost is set higher because subsets also use disk.
SUBSET_COST = 100
# Approximate number of shingles, and maximum number of sets, per group during candidate verification.
GROUP_SHINGLES, _GROUP_SETS = 2**18, 512

_NEAR_COLUMNS = ["near", "doc_id"]
_MEMBER_COLUMNS = ["doc_id", "size", "reach"]


class JaccardJoin:
    """Links documents whose sets of `n`-word shingles have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and A-Z is lowercased. Identical sets form an equivalence class, represented by
    its smallest id. Linked sets share at least two signature shingles (see `shingles.compute_signatures`). Light sets
    (short signatures) are bucketed by each two-shingle subset. Heavy sets scan the inverted list of each of their
    shingles and count the matches. By default, the `boundary` between light and heavy minimizes the estimated cost.
    Every candidate pair is then verified against the full texts.

    A text with fewer than `n` words is a single shingle, and long texts are not truncated. Null or blank texts have no
    shingles and are never linked. Rows that share an id form one node with the links of all their texts, and rows with
    a null id are never linked. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        percent: int = 80,
        boundary: int | None = None,
    ) -> None:
        if not (n >= 1 and 50 < percent <= 100):
            raise SettingsError(
                "n must be positive, and percent above 50 and at most 100."
            )
        self._docs = docs
        self._n = n
        self._percent = percent
        self._boundary = boundary
        self._sets = stored(shingles.compute_signatures(docs, n, percent))
        self._linkable = self._sets.filter(
            col("doc_id").isNotNull() & (col("size") > 0)
        )
        representative = F.min(struct("doc_id", "size", "unshared", "signature")).alias(
            "first"
        )
        classes = self._linkable.groupBy("digest").agg(
            count("*").alias("count"), representative
        )
        self._classes = stored(classes.select("digest", "count", "first.*"))
        self._signed = self._classes.filter(col("signature").isNotNull())

    def membership(self) -> DataFrame:
        """Map each `doc_id` that has shingles to the `class_id` of its equivalence class."""
        classes = self._classes.select("digest", col("doc_id").alias("class_id"))
        members = self._linkable.select("doc_id", "digest")
        return salted_join(
            members, classes, "digest", "doc_id", counts=self._classes
        ).drop("digest")

    def links(self) -> DataFrame:
        """Return every linked pair of classes (`one` < `other`) with its `intersection` and `union` sizes.

        The output can be quadratic in the size of a cluster. `components` avoids enumerating all of these pairs.
        """
        return self._verified(
            stored(
                self._pairs_across(
                    self._signed.withColumn("component_id", col("doc_id"))
                )
            )
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for every row.

        The first pass compares each set only with the centre of each of its inverted lists, which connects a cluster
        of near-duplicates in linear time. The second pass checks all cross-component pairs, so no connection is missed.
        """
        rows = self._sets.select("doc_id", col("size").alias("n_shingles"))
        return _with_components(
            rows, materialize_and_release(rows.sparkSession, self._connected)
        )

    def _connected(self) -> DataFrame:
        centre_pairs = stored(self._pairs_with_centres())
        initial_components = connected_components(
            self._verified(centre_pairs).select("one", "other")
        )
        cross_pairs = self._pairs_across(
            stored(_with_components(self._signed, initial_components))
        )
        new_links = self._verified(
            stored(cross_pairs.join(centre_pairs, ["one", "other"], "left_anti"))
        ).select("one", "other")
        return connected_components(
            initial_components.union(new_links).union(self.membership())
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair sets with the centre of each inverted list: the set with the fewest shingles rarer than the list's."""
        postings = _build_postings(self._signed)
        centre = F.min(struct(col("size") - col("reach"), *_MEMBER_COLUMNS)).alias(
            "partner"
        )
        centres = stored(
            postings.groupBy("bucket")
            .agg(count("*").alias("count"), centre)
            .filter(col("count") > 1)
        )
        matches = salted_join(
            postings, centres.drop("count"), "bucket", "doc_id", counts=centres
        )
        return self._voted(matches.filter(col("doc_id") != col("partner.doc_id")))

    def _pairs_across(self, labelled: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs. Pairs within a bucket's largest component are never generated."""
        # Only shingles that occur in multiple components can create a new link, so prune signatures to those.
        scan_cost = col("count") - when(col("inside"), col("largest.count")).otherwise(
            1
        )
        by_doc = _filter_multi_component_buckets(
            _build_postings(labelled, "component_id")
        ).groupBy("doc_id", "size", "component_id")
        sets = by_doc.agg(
            sort_array(collect_list(struct("bucket.key", "reach"))).alias("signature"),
            F.sum(scan_cost).alias("scanning"),
        )
        sets = stored(sets.filter(size("signature") >= shingles.MIN_SHARED_COUNT))
        length_stats = sets.groupBy(size("signature").alias("length")).agg(
            count("*"), F.sum("scanning")
        )
        boundary = self._boundary
        if boundary is None:
            boundary = cheapest_boundary(
                length_stats.filter(col("length") <= MAX_LIGHT_LENGTH).collect()
            )
        postings = stored(
            _filter_multi_component_buckets(_build_hybrid_postings(sets, boundary))
        )

        # Split each bucket into tiles, and each tile by the `probes` flag, since a pair needs at least one probing set.
        num_tiles = ceil(col("count") / TILE_MEMBERS)
        partner = struct(*_MEMBER_COLUMNS, "component_id", "inside")
        tile_id = 2 * pmod(xxhash64("doc_id"), num_tiles) + col("probes").cast("int")
        tiled = postings.select(
            "bucket", tile_id.alias("tile"), partner.alias("partner")
        )
        target_tiles = sequence(
            2 * num_tiles - 1, lit(0), when(col("probes"), -1).otherwise(-2)
        )
        outside_largest = postings.filter(~col("inside")).withColumn(
            "tile", explode(target_tiles)
        )
        matches = outside_largest.join(tiled.hint("merge"), ["bucket", "tile"])
        return self._voted(
            matches.filter(
                col("partner.inside")
                | (col("partner.component_id") < col("component_id"))
            )
        )

    def _voted(self, matches: DataFrame) -> DataFrame:
        """Return the pairs that pass the positional filter on enough shared shingles, with the larger set's `size`."""
        max_overlap = least("reach", "partner.reach")
        id_cols = ["doc_id", "partner.doc_id"]
        feasible = matches.filter(
            self._is_link(max_overlap, col("size") + col("partner.size") - max_overlap)
        )
        pairs = feasible.groupBy(
            least(*id_cols).alias("one"), greatest(*id_cols).alias("other")
        )
        voted = pairs.agg(
            F.sum("bucket.votes").alias("votes"),
            F.max(greatest("size", "partner.size")).alias("size"),
        )
        return voted.filter(col("votes") >= shingles.MIN_SHARED_COUNT).drop("votes")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        Sets are ordered by their smallest partner id, which co-locates similar ones, and packed into groups of bounded
        size. A tile holds the candidates between two groups. Each set is shuffled once per tile, not once per partner.
        """
        endpoints = candidates.select(
            explode(array("one", "other")).alias("doc_id"), "one", "size"
        )
        weight = greatest(F.max("size"), lit(GROUP_SHINGLES // _GROUP_SETS)).alias(
            "weight"
        )
        offsets = with_running_total(
            endpoints.groupBy("doc_id").agg(F.min("one").alias("near"), weight),
            [],
            _NEAR_COLUMNS,
            "weight",
        )
        groups = stored(
            offsets.select("doc_id", expr(f"before div {GROUP_SHINGLES} AS group"))
        )
        pairs = candidates
        for side, other_side in (("one", "other"), ("other", "one")):
            counts = candidates.groupBy(side).count()
            pairs = salted_join(
                pairs,
                groups.toDF(side, f"{side}_group"),
                side,
                other_side,
                counts=counts,
            )
        pairs = stored(
            pairs.select(
                "one", "other", xxhash64("one_group", "other_group").alias("tile")
            )
        )

        sets = lookup_texts(self._docs, groups.select("doc_id")).withColumn(
            "shingles", shingles.shingle_set_column(self._n)
        )
        doc_tiles = pairs.select(
            explode(array("one", "other")).alias("doc_id"), col("tile").alias("visited")
        )
        replicated_sets = doc_tiles.distinct().join(
            sets.drop("text").hint("merge"), "doc_id"
        )
        tiles = pairs.groupBy("tile").cogroup(replicated_sets.groupBy("visited"))
        overlaps = tiles.applyInArrow(
            shingles.overlaps, "one long, other long, intersection long, union long"
        )
        return overlaps.filter(self._is_link(col("intersection"), col("union")))

    def _is_link(self, intersection: Column, union: Column) -> Column:
        return 100 * intersection >= self._percent * union


def cheapest_boundary(length_stats: Iterable[tuple[int, int, int]]) -> int:
    """Return the signature length cutoff at which subset enumeration saves the most over inverted list scans.

    Each entry is (signature length, number of sets of that length, total list entries those sets would scan).
    """
    savings, total_saved = {0: 0}, 0
    for length, num_sets, scan_cost in sorted(length_stats):
        total_saved += scan_cost - SUBSET_COST * num_sets * math.comb(
            length, shingles.MIN_SHARED_COUNT
        )
        savings[length] = total_saved
    return max(savings, key=savings.get)


def _make_posting(
    key: Column, votes: int, max_overlap: Column, is_probe: Column
) -> Column:
    """Build the posting struct for a set in a bucket. The set searches the bucket for partners only if `is_probe`.

    `votes` is the number of shared shingles that a match implies. `max_overlap` is an upper bound on the total overlap,
    assuming the bucket's shingles are among the first two that the set shares with a partner.
    """
    bucket = struct(key.alias("key"), lit(votes).alias("votes"))
    return struct(
        bucket.alias("bucket"), max_overlap.alias("reach"), is_probe.alias("probes")
    )


def _build_postings(signatures: DataFrame, *extra_cols: str) -> DataFrame:
    exploded = signatures.select("*", posexplode("signature").alias("place", "shingle"))
    max_overlap = col("size") - greatest(col("unshared") + col("place") - 1, lit(0))
    postings = exploded.withColumn(
        "entry", _make_posting(col("shingle"), 1, max_overlap, lit(True))
    )
    return postings.select("doc_id", "size", *extra_cols, "entry.*")


def _build_hybrid_postings(sets: DataFrame, boundary: int) -> DataFrame:
    """Add every set to the inverted lists, which heavy sets probe. Light sets probe with their subsets instead."""
    is_light = size("signature") <= boundary

    def build_subsets_ending_at(last: Column, position: Column) -> Column:
        def make_subset_posting(first: Column) -> Column:
            return _make_posting(
                xxhash64(first["key"], last["key"]),
                2,
                least(first["reach"], last["reach"]),
                is_light,
            )

        return transform(F.slice("signature", 1, position), make_subset_posting)

    list_postings = transform(
        "signature",
        lambda shingle: _make_posting(shingle["key"], 1, shingle["reach"], ~is_light),
    )
    postings = when(
        is_light,
        concat(list_postings, flatten(transform("signature", build_subsets_ending_at))),
    ).otherwise(list_postings)
    return sets.select("doc_id", "size", "component_id", inline(postings))


def _filter_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Keep the postings of buckets that span multiple components.

    Adds the bucket's `count`, its `largest` component, and whether the posting is `inside` that component.
    """
    component_counts = (
        postings.groupBy("bucket", "component_id").count().groupBy("bucket")
    )
    buckets = component_counts.agg(
        F.sum("count").alias("count"),
        F.max(struct("count", "component_id")).alias("largest"),
    )
    mixed_buckets = stored(buckets.filter(col("count") > col("largest.count")))
    members = salted_join(
        postings, mixed_buckets, "bucket", "doc_id", counts=mixed_buckets
    )
    return members.withColumn(
        "inside", col("component_id") == col("largest.component_id")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.hint("merge"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
