"""Similarity joins: find pairs of similar names without a cross join.

Each search takes a table of distinct names, with a unique ``id`` and the ``name``, and runs in three stages. An
equi-join on short signatures generates candidate pairs, a bitmask filter prunes most of them inside that join, and
the exact similarity is computed for the rest. Each pair is returned once, as id_a < id_b with name_a and name_b.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise, product
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from stewardry.functions.similarity import (
    character_bitmask,
    matched_characters,
    order_min_hashes,
    wide_character_bitmask,
)
from stewardry.operators.joins import (
    BROADCAST_ROWS,
    SALT_COLUMN,
    lookup,
    sample_fraction,
    salt_keys,
    spread,
    materialize_hot_keys,
)
from stewardry.session import clone_session
from stewardry.sources.scratch import (
    materialize,
    materialize_measuring,
    read_in_session,
)
from stewardry.sources.tables import create_small_dataframe

# Up to this length a segment's signature includes its position and the name's length. Beyond it, enumerating every
# position and length that a match could have costs more than it saves, so the signature uses only the text.
LONG_NAME_LENGTH = 48

# Up to this length names allow so few edits that the exact search is also the cheapest.
SHORT_NAME_LENGTH = 12

# Segments shorter than SELECTIVE_SEGMENT often match by chance, so a signature combines two of them. This applies up
# to PAIRED_EDITS edits; beyond that, a pair of segments has too many possible positions.
SELECTIVE_SEGMENT, PAIRED_EDITS = 4, 7

# Each name explodes into a few hundred signatures, so a task gets far fewer names than a scan would give it.
NAMES_PER_TASK = 20_000

# Target number of index-side (longer name) signatures per task when there are too many to broadcast.
SIGNATURES_PER_TASK = 500_000

# In a shuffle join, a signature shared by more names than this may be salted across several tasks.
NAMES_PER_SALT_BUCKET = 1000

# Each salt bucket replicates the shorter names, so matches are split into at most this many equal partitions per core.
PARTITIONS_PER_CORE = 2

# When there are too many names to broadcast, they are partitioned by a signature prefix of this many characters.
PREFIX_LENGTH = 2

# A task holds the index-side signatures in memory, so a prefix with more than this many is split across tasks.
SIGNATURES_PER_PREFIX = 2_000_000

# Number of 64-bit words in the character bitmask of a long name.
WIDE_BITMASK_WORDS = 8

# Lets two tables that are co-partitioned on one of their join keys be joined without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_LENGTH_DIFF_SQL = "(longer.length - shorter.length)"
_MATCH_COUNT_SQL = "sum(count * (count - 1D))"
_SIGNATURE_COLUMNS = ("signature", "id", "length", "bits", "segment", "start")
_PREFIX_POSITION_COLUMNS = ("length", "lead_start", "lead_size", "guest")

# The segments that make up one signature, each as (index, start, size).
_SignatureLayout = tuple[tuple[int, int, int], ...]

# Maps a name length to its signature layouts, each paired with the length of the longer name it applies to.
_SignatureLayouts = dict[int, list[tuple[int, _SignatureLayout]]]


@dataclass(frozen=True)
class _Tolerance:
    """The maximum number of edits a similarity threshold allows, in exact arithmetic.

    With ``substitutes``, similarity is 1 - Levenshtein distance / longer length. Otherwise it is 2 * common
    characters / total length, and the only edits are insertions and deletions.
    """

    threshold: Fraction
    substitutes: bool
    paired_edits: int = PAIRED_EDITS

    @classmethod
    def of(cls, threshold: float, substitutes: bool) -> "_Tolerance":
        if not 0.6 <= threshold <= 1:
            raise ValueError("the similarity threshold must lie between 0.6 and 1")
        return cls(Fraction(str(threshold)), substitutes)

    @property
    def edits_per_character(self) -> Fraction:
        """Upper bound on the edits per character of the longer name."""
        return (1 - self.threshold) * (1 if self.substitutes else 2)

    @property
    def shortest_share(self) -> Fraction:
        """Minimum ratio of the shorter name's length to the longer name's."""
        return (
            self.threshold
            if self.substitutes
            else self.threshold / (2 - self.threshold)
        )

    @cache
    def edits(self, longer_len: int, shorter_len: int) -> int:
        if self.substitutes:
            return floor(longer_len * (1 - self.threshold))
        return (
            longer_len
            + shorter_len
            - 2 * ceil((longer_len + shorter_len) * self.threshold / 2)
        )

    def edits_sql(self, longer_len: str, shorter_len: str) -> str:
        if self.substitutes:
            return _floor_product_sql(longer_len, 1 - self.threshold)
        return f"(2 * {_floor_product_sql(f'{longer_len} + {shorter_len}', 1 - self.threshold / 2)} - {longer_len} - {shorter_len})"

    @cache
    def segments(self, length: int) -> tuple[_SignatureLayout, int]:
        """Return evenly sized segments of a name and how many are guaranteed to be unedited in any shorter match."""
        max_edits = max(self.edits(length, length), self.edits(length, length - 1))
        num_unedited = (
            2
            if max_edits <= self.paired_edits
            and max_edits + 2 <= length < SELECTIVE_SEGMENT * (max_edits + 1)
            else 1
        )
        bounds = [
            i * length // (max_edits + num_unedited)
            for i in range(max_edits + num_unedited + 1)
        ]
        return (
            tuple(
                (i, start, end - start)
                for i, (start, end) in enumerate(pairwise(bounds))
            ),
            num_unedited,
        )

    def places(
        self,
        longer_len: int,
        shorter_len: int,
        partial_layout: _SignatureLayout = (),
        shift: int = 0,
    ) -> Iterator[_SignatureLayout]:
        """Yield the positions to probe in the shorter name for unedited segments, extending ``partial_layout``."""
        segments, num_unedited = self.segments(longer_len)
        if len(partial_layout) == num_unedited:
            yield partial_layout
            return
        max_edits = self.edits(longer_len, shorter_len)
        length_diff = longer_len - shorter_len
        for skipped, (segment, start, size) in enumerate(
            segments[partial_layout[-1][0] + 1 if partial_layout else 0 :]
        ):
            for next_shift in range(
                shift - skipped, shift + skipped + 1, 1 if self.substitutes else 2
            ):
                if (
                    abs(length_diff + next_shift)
                    <= max_edits - segment + len(partial_layout)
                    and 0 <= start + next_shift <= shorter_len - size
                ):
                    yield from self.places(
                        longer_len,
                        shorter_len,
                        (*partial_layout, (segment, start + next_shift, size)),
                        next_shift,
                    )


@dataclass(frozen=True)
class _Names:
    """The materialized names, with their row count and the total length of the long names."""

    table: DataFrame
    count: int
    long_characters: int

    @classmethod
    def store(cls, names: DataFrame, block: str | None = None) -> "_Names":
        prepared = names.filter("name != ''").select(
            "id",
            "name",
            (col(block) if block else lit(0)).alias("block"),
            F.length("name").alias("length"),
            character_bitmask("name").alias("bits"),
        )
        long_characters = expr(f"sum(IF(length > {LONG_NAME_LENGTH}, length, 0))")
        table, metrics = materialize_measuring(
            prepared, "names", count=F.count("*"), characters=long_characters
        )
        return cls(table, metrics["count"], metrics["characters"] or 0)

    @property
    def tasks(self) -> int:
        return max(
            self.table.sparkSession.sparkContext.defaultParallelism,
            ceil(self.count / NAMES_PER_TASK),
        )

    def in_tasks(self) -> DataFrame:
        return self.table.repartition(self.tasks, "id")

    def attach(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate the candidate pairs and join in both names and their blocking key."""
        pairs = candidates.repartition(self.tasks, "id_a", "id_b").distinct()
        pairs = lookup(
            pairs,
            self.table.selectExpr("id", "name AS name_a", "block"),
            {"id_a": "id"},
            "inner",
        )
        names_b = self.table.selectExpr("id", "name AS name_b", "block")
        return lookup(pairs, names_b, {"id_b": "id", "block": "block"}, "inner")


def edit_distance_pairs(
    names: DataFrame, threshold: float, block: str | None = None
) -> DataFrame:
    """Return all pairs with 1 - Levenshtein distance / longer length >= ``threshold``, with distance and similarity.

    ``block`` is an optional blocking key: only names that share its value are compared, and it is returned too.
    """
    tolerance = _Tolerance.of(threshold, substitutes=True)
    stored_names = _Names.store(names, block)
    pairs = stored_names.attach(_segment_candidates(stored_names, tolerance))
    longer_len = "greatest(length(name_a), length(name_b))"
    return (
        pairs.withColumn(
            "distance",
            _bounded_edit_distance(tolerance.edits_sql(longer_len, longer_len)),
        )
        .filter("distance >= 0")
        .selectExpr(
            "id_a",
            "id_b",
            *([f"block AS `{block}`"] if block else []),
            "name_a",
            "name_b",
            "distance",
            f"1 - distance / {longer_len} AS similarity",
        )
    )


def ratio_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs whose Ratcliff/Obershelp ratio is at least ``threshold``, with matched and ratio.

    The name with the smaller id is the first argument. The matched characters form a common subsequence, so a
    pair that reaches the threshold is within a known number of insertions and deletions, and none is missed.
    """
    tolerance = _Tolerance.of(threshold, substitutes=False)
    stored_names = _Names.store(names)
    return _with_ratio(
        stored_names.attach(_segment_candidates(stored_names, tolerance)), tolerance
    )


def likely_ratio_pairs(
    names: DataFrame, threshold: float, num_sketches: int = 32, sketch_size: int = 6
) -> DataFrame:
    """Approximate ``ratio_pairs`` from far fewer candidates, with high recall and no false positives.

    Medium-length names are compared only if they share an Order MinHash sketch. A larger ``num_sketches`` improves
    recall, and a larger ``sketch_size`` generates fewer false candidates. Very short and very long names, which
    these sketches represent poorly, use the exact search.
    """
    tolerance = _Tolerance.of(threshold, substitutes=False)
    stored_names = _Names.store(names)
    medium_names = stored_names.in_tasks().filter(
        col("length").between(
            floor(SHORT_NAME_LENGTH * tolerance.shortest_share), LONG_NAME_LENGTH
        )
    )
    sketches = medium_names.withColumn(
        "sketches", order_min_hashes(col("name"), num_sketches, sketch_size)
    ).drop("name")
    signatures = materialize(sketches, "sketches").selectExpr(
        "explode(sketches) AS signature", "id", "length", "bits"
    )
    candidates = _join_signatures(
        signatures, signatures, stored_names.count * num_sketches, tolerance
    ).union(
        _segment_candidates(stored_names, tolerance, placed_up_to=SHORT_NAME_LENGTH)
    )
    return _with_ratio(stored_names.attach(candidates), tolerance)


def _bounded_edit_distance(max_edits: str) -> Column:
    """Return the Levenshtein distance of the two names, or -1 as soon as it is known to exceed ``max_edits``."""
    return expr(f"levenshtein(name_a, name_b, int({max_edits}))")


def _with_ratio(pairs: DataFrame, tolerance: _Tolerance) -> DataFrame:
    total_len = "(length(name_a) + length(name_b))"
    max_edits = tolerance.edits_sql("length(name_a)", "length(name_b)")
    return (
        pairs.filter(_bounded_edit_distance(max_edits) >= 0)
        .withColumn("matched", matched_characters(col("name_a"), col("name_b")))
        .filter(f"{total_len} - 2 * matched <= {max_edits}")
        .selectExpr(
            "id_a",
            "id_b",
            "name_a",
            "name_b",
            "matched",
            f"2 * matched / {total_len} AS ratio",
        )
    )


def _segment_candidates(
    names: _Names, tolerance: _Tolerance, placed_up_to: int = LONG_NAME_LENGTH
) -> DataFrame:
    """Generate candidates covering every match whose longer name is long or has at most ``placed_up_to`` characters.

    This is the partition filter of Li et al., "Pass-Join" (2011). Split the longer name into more segments than it
    may have edits. Then some segment i (0-based) is unedited, with exactly i edits before it and the rest after
    it, so it occurs in the shorter name at one of a few known positions. With one more segment, a later segment j is
    unedited too, with exactly j - 1 edits before it.
    """
    lengths = range(1, placed_up_to + 1)
    partitioned_names = names.in_tasks()
    index_layouts = {
        n: [(n, layout) for layout in combinations(*tolerance.segments(n))]
        for n in lengths
    }
    probe_layouts = {
        m: [(n, layout) for n in lengths[m - 1 :] for layout in tolerance.places(n, m)]
        for m in lengths
    }
    max_positional_rows = names.count * max(map(len, index_layouts.values()))
    max_nonpositional_rows = ceil(
        (tolerance.edits_per_character + Fraction(1, LONG_NAME_LENGTH))
        * names.long_characters
    )

    shift = "(shorter.start - longer.start)"
    max_edits = tolerance.edits_sql("longer.length", "shorter.length")
    position_filter = f"abs({shift}) <= longer.segment AND abs({_LENGTH_DIFF_SQL} + {shift}) <= {max_edits} - longer.segment"
    if max_positional_rows + max_nonpositional_rows <= BROADCAST_ROWS:
        positional = (
            _positional_signatures(partitioned_names, layouts).select(
                *_SIGNATURE_COLUMNS
            )
            for layouts in (index_layouts, probe_layouts)
        )
        index, probes = (
            short.union(long)
            for short, long in zip(
                positional, _nonpositional_signatures(partitioned_names, tolerance)
            )
        )
        return _join_signatures(
            index,
            probes,
            max_positional_rows + max_nonpositional_rows,
            tolerance,
            position_filter,
        )

    # Almost any two long names share a segment and have all 64 bits set, so pruning them takes a wider bitmask.
    with_bitmask = partitioned_names.withColumn(
        "wide_bits", wide_character_bitmask("name", WIDE_BITMASK_WORDS)
    )
    bit_flips = " + ".join(
        f"bit_count(longer.wide_bits[{k}] ^ shorter.wide_bits[{k}])"
        for k in range(WIDE_BITMASK_WORDS)
    )
    index, probes = _nonpositional_signatures(with_bitmask, tolerance, "wide_bits")
    long_pairs = _join_signatures(
        index,
        probes,
        max_nonpositional_rows,
        tolerance,
        f"{position_filter} AND {bit_flips} <= {_max_bit_flips_sql(tolerance)}",
    )
    return _join_by_prefix(
        names, index_layouts, probe_layouts, max_positional_rows, tolerance
    ).union(long_pairs)


def _positional_signatures(
    rows: DataFrame,
    layouts: _SignatureLayouts,
    join_keys: Sequence[str] = ("length",),
    guests: bool = False,
) -> DataFrame:
    """Explode each row into one signature per layout, matching layouts on length or on ``_PREFIX_POSITION_COLUMNS``.

    Replicas created by salting (``guest`` = 1) get signatures only if ``guests`` is true.
    """
    # The roughly ten thousand layouts depend only on the threshold. A single-segment layout uses its segment twice.
    layouts_by_key = defaultdict(list)
    for length, entries in layouts.items():
        for (longer_len, layout), is_replica in product(
            entries, (0, 1) if guests else (0,)
        ):
            layouts_by_key[
                (length, *_prefix_span(layout), is_replica)[: len(join_keys)]
            ].append((longer_len, *layout[0], *layout[-1]))
    fields = "longer int, segment int, start int, size int, segment2 int, start2 int, size2 int"
    schema = (
        "".join(f"{name} int, " for name in join_keys) + f"cuts array<struct<{fields}>>"
    )
    layouts_df = create_small_dataframe(
        rows.sparkSession,
        [(*key, entries) for key, entries in layouts_by_key.items()],
        schema,
    )
    rows = rows.join(broadcast(layouts_df), list(join_keys)).select(
        *rows.columns, inline("cuts")
    )
    substrings = "substring(name, start + 1, size), substring(name, start2 + 1, size2)"
    return rows.withColumn(
        "signature", expr(f"xxhash64(block, longer, segment, segment2, {substrings})")
    )


def _nonpositional_signatures(
    names: DataFrame, tolerance: _Tolerance, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the index signatures (fixed-size segments of long names) and the probe signatures (all n-grams)."""
    ngram_size = floor(
        1 / (tolerance.edits_per_character + Fraction(1, LONG_NAME_LENGTH))
    )

    def build_signatures(longer_than: int, last_segment: str, step: int) -> DataFrame:
        rows = names.filter(col("length") > longer_than)
        rows = rows.withColumn(
            "segment", expr(f"explode(sequence(0, int({last_segment})))")
        )
        signature = f"xxhash64(block, substring(name, segment * {step} + 1, {ngram_size})) AS signature"
        return rows.selectExpr("*", signature, f"segment * {step} AS start").select(
            *_SIGNATURE_COLUMNS, *extra_columns
        )

    return (
        build_signatures(
            LONG_NAME_LENGTH,
            _floor_product_sql("length", tolerance.edits_per_character),
            ngram_size,
        ),
        build_signatures(
            floor(LONG_NAME_LENGTH * tolerance.shortest_share),
            f"length - {ngram_size}",
            1,
        ),
    )


def _prefix_span(layout: _SignatureLayout) -> tuple[int, int]:
    """Return the start and size of a signature's prefix."""
    _, start, size = layout[0]
    return start, min(size, PREFIX_LENGTH)


def _explode_prefixes(names: DataFrame, layouts: _SignatureLayouts) -> DataFrame:
    """Explode each name into one row per distinct prefix span, with the prefix hash in ``lead``."""
    spans = [
        (length, sorted({_prefix_span(layout) for _, layout in entries}))
        for length, entries in layouts.items()
    ]
    spans_df = create_small_dataframe(
        names.sparkSession,
        spans,
        "length int, leads array<struct<lead_start int, lead_size int>>",
    )
    rows = names.join(broadcast(spans_df), "length").select(
        *names.columns, inline("leads")
    )
    return rows.withColumn(
        "lead", expr("hash(block, substring(name, lead_start + 1, lead_size))")
    )


def _pieces(sampled: DataFrame, key: str, buckets_for_runtime: Column) -> DataFrame:
    """Estimate the salt bucket count (``pieces``) for each ``key`` from a sample of the index-side signatures.

    ``buckets_for_runtime`` is how many the match volume calls for, as an aggregate of each signature's sample ``count``.
    It grows with the input, as do the rows each bucket replicates. So unless memory requires more, a key's share of
    the cluster is capped at its share of all matches, which stays constant as the input grows.
    """
    counts = sampled.groupBy(*sorted({key, "signature"})).count()
    estimates = counts.groupBy(key).agg(
        (
            F.sum("count")
            / (sample_fraction(NAMES_PER_SALT_BUCKET) * SIGNATURES_PER_PREFIX)
        ).alias("for_memory"),
        buckets_for_runtime.alias("for_time"),
        expr(_MATCH_COUNT_SQL).alias("matches"),
    )
    estimates = estimates.crossJoin(
        broadcast(estimates.agg(F.sum("matches").alias("all_matches")))
    )
    max_partitions = (
        PARTITIONS_PER_CORE * sampled.sparkSession.sparkContext.defaultParallelism
    )
    num_buckets = greatest(
        "for_memory",
        least("for_time", max_partitions * try_divide("matches", "all_matches")),
    )
    return estimates.select(key, F.ceil(num_buckets).alias("pieces"))


def _replicate_to_cells(prefixes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Copy each row to every salt bucket (``cell``) of its prefix, flagging all but one as replicas (``guest``)."""
    hot_keys = materialize_hot_keys(pieces.filter("pieces > 1"))
    rows = (
        prefixes.withColumn("pieces", lit(1))
        if hot_keys is None
        else lookup(prefixes, hot_keys, ["lead"]).fillna({"pieces": 1})
    )
    rows = rows.withColumn(SALT_COLUMN, expr("explode(sequence(0, pieces - 1))"))
    is_replica = col(SALT_COLUMN) != pmod(xxhash64("id"), "pieces")
    return rows.withColumns(
        {"cell": F.hash("lead", SALT_COLUMN), "guest": is_replica.cast("int")}
    )


def _join_by_prefix(
    names: _Names,
    index_layouts: _SignatureLayouts,
    probe_layouts: _SignatureLayouts,
    max_index_rows: int,
    tolerance: _Tolerance,
) -> DataFrame:
    """Like ``_join_signatures`` for positional signatures, but shuffle names, which are far fewer than signatures.

    Equal signatures share a prefix. Each name is shuffled to the partition of each of its prefixes, and only then
    exploded into the signatures with that prefix. Both names of a pair are co-located, so false positives are
    filtered out locally.
    """
    spark = names.table.sparkSession
    names = replace(
        names,
        table=read_in_session(
            clone_session(spark, _COPARTITIONED_JOIN_CONF), names.table
        ),
    )

    fraction = sample_fraction(NAMES_PER_SALT_BUCKET)
    sampled = _explode_prefixes(
        names.table.sample(fraction, seed=0), index_layouts
    ).withColumn("guest", lit(0))
    buckets_for_runtime = expr(_MATCH_COUNT_SQL) / (
        fraction**2 * SIGNATURES_PER_TASK * NAMES_PER_SALT_BUCKET
    )
    bucket_counts = _pieces(
        _positional_signatures(sampled, index_layouts, _PREFIX_POSITION_COLUMNS),
        "lead",
        buckets_for_runtime,
    )

    prefixes = _explode_prefixes(
        names.in_tasks(),
        {n: index_layouts[n] + probe_layouts[n] for n in index_layouts},
    )
    shuffled = spread(
        _replicate_to_cells(prefixes, bucket_counts),
        ["cell"],
        ceil(max_index_rows / SIGNATURES_PER_TASK),
    )

    # Both sides reuse this shuffle. Filtering the replicas out of one side would make Spark shuffle it separately.
    index = _positional_signatures(
        shuffled, index_layouts, _PREFIX_POSITION_COLUMNS
    ).hint("shuffle_hash")
    probes = _positional_signatures(
        shuffled, probe_layouts, _PREFIX_POSITION_COLUMNS, guests=True
    )
    max_edits = tolerance.edits_sql("longer.length", "shorter.length")
    distance_filter = f"levenshtein(longer.name, shorter.name, int({max_edits})) >= 0"
    pairs = _join_and_filter_candidates(
        index, probes, ["cell", "signature"], tolerance, distance_filter
    )
    return read_in_session(spark, materialize(pairs, "close-names"))


def _join_signatures(
    index: DataFrame,
    probes: DataFrame,
    max_index_rows: int,
    tolerance: _Tolerance,
    also: str = "true",
) -> DataFrame:
    """Join the longer names' signatures with the shorter names' and return candidate pairs (id_a, id_b).

    The join strategy is set explicitly because Spark's size estimates miss the fan-out from names to signatures.
    """
    keys, strategy = ["signature"], "broadcast"
    if max_index_rows > BROADCAST_ROWS:
        fraction = sample_fraction(NAMES_PER_SALT_BUCKET)
        sampled = index.select(*keys).sample(fraction, seed=0)
        buckets_for_runtime = F.sum("count") / (fraction * NAMES_PER_SALT_BUCKET)
        salted = salt_keys(
            index,
            probes,
            keys,
            "id",
            _pieces(sampled, "signature", buckets_for_runtime),
        )
        keys, strategy = [*keys, SALT_COLUMN], "merge"
        index, probes = (
            spread(side, keys, at_least=ceil(max_index_rows / SIGNATURES_PER_TASK))
            for side in salted
        )
    return _join_and_filter_candidates(
        index.hint(strategy), probes, keys, tolerance, also
    )


def _join_and_filter_candidates(
    index: DataFrame,
    probes: DataFrame,
    keys: list[str],
    tolerance: _Tolerance,
    also: str,
) -> DataFrame:
    max_edits = tolerance.edits_sql("longer.length", "shorter.length")
    return (
        probes.alias("shorter")
        .join(index.alias("longer"), keys)
        .filter(
            f"bit_count(longer.bits ^ shorter.bits) <= {_max_bit_flips_sql(tolerance)}"
        )
        .filter(
            f"{_LENGTH_DIFF_SQL} <= {max_edits} AND ({_LENGTH_DIFF_SQL} > 0 OR {_LENGTH_DIFF_SQL} = 0 AND longer.id > shorter.id) AND {also}"
        )
        .selectExpr(
            "least(longer.id, shorter.id) AS id_a",
            "greatest(longer.id, shorter.id) AS id_b",
        )
    )


def _max_bit_flips_sql(tolerance: _Tolerance) -> str:
    """Return SQL for the maximum Hamming distance between the bitmasks of a matching pair."""
    max_edits = tolerance.edits_sql("longer.length", "shorter.length")
    return (
        f"2 * {max_edits} - {_LENGTH_DIFF_SQL}" if tolerance.substitutes else max_edits
    )


def _floor_product_sql(count: str, factor: Fraction) -> str:
    """Return SQL for floor(count * factor) without rounding error. The count must be non-negative."""
    return f"(({count}) * {factor.numerator}L DIV {factor.denominator})"
