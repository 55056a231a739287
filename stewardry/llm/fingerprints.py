"""Document fingerprinting with consistent weighted sampling, using only built-in Spark functions.

Each sample selects a term and a quantised weight (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010). The probability that two documents match on a sample equals their generalised Jaccard similarity:
the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    explode_outer,
    expr,
    format_string,
    get,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from stewardry.llm.corpus import text_or_empty
from stewardry.llm.expressions import let

HEX_DIGITS = 8

# Pruning threshold. The minimum draw is exponentially distributed with the total weight as its rate, so it exceeds
# this multiple of its mean with probability e^-28, far below that of a 32-bit hash collision between two samples.
_HOPELESS = 28


def term_frequencies(text: Column) -> Column:
    """Return a text's distinct lower-cased words as an array of (term: 64-bit hash, weight: occurrence count)."""

    def count_runs(hashes: Column) -> Column:
        def build_entries(run_ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                weight = end - coalesce(get(run_ends, i - 1), lit(0))
                return struct(
                    hashes[end - 1].alias("term"), weight.cast("double").alias("weight")
                )

            return transform(run_ends, build_entry)

        indices = sequence(lit(0), size(hashes))
        return let(
            F.filter(
                indices,
                lambda i: (i > 0) & ~get(hashes, i - 1).eqNullSafe(get(hashes, i)),
            ),
            build_entries,
        )

    words = array_remove(split(lower(text), r"\s+"), "")
    return let(sort_array(transform(words, lambda word: xxhash64(word))), count_runs)


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    terms: Column | None = None,
    num_samples: int = 64,
) -> DataFrame:
    """Return each row's ``keys`` and a ``fingerprint`` with ``HEX_DIGITS`` hex digits per sample.

    ``terms`` is an array of (term, weight) with distinct terms of any type and positive weights. It defaults to the
    term frequencies of ``text``. All documents without terms, such as null and empty texts, get the same
    fingerprint. Duplicate rows are preserved. Terms are aggregated map-side, so only fingerprints are shuffled, and
    there is no shuffle if ``docs`` is already partitioned by one of the keys.
    """
    terms = term_frequencies(text_or_empty()) if terms is None else terms
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms_df = docs.select(*keys, terms).toDF(*key_aliases, "terms")
    total_weight = aggregate("terms", lit(0.0), lambda acc, term: acc + term["weight"])
    terms_df = terms_df.select(
        "*",
        xxhash64("terms").alias("bag"),
        try_divide(lit(_HOPELESS), total_weight).alias("cutoff"),
    )
    exploded_df = terms_df.select(
        *key_aliases,
        "bag",
        "cutoff",
        posexplode_outer("terms").alias("position", "entry"),
    ).select(
        *key_aliases,
        "bag",
        "position",
        xxhash64("entry.term").alias("term"),
        log("entry.weight").alias("log_weight"),
        (F.col("cutoff") * F.col("entry.weight")).alias("reach"),
    )
    # A draw is determined by its term and quantised weight, so the minimum draw identifies the selected pair.
    min_draws_df = exploded_df.groupBy(*key_aliases, "bag").agg(
        expr("count_if(coalesce(position, 0) = 0)").cast("int").alias("copies"),
        array(
            *(
                expr(f"min({_log_sample_sql(sample_index)})")
                for sample_index in range(num_samples)
            )
        ).alias("draws"),
    )
    hex_hashes = transform(
        "draws", lambda draw: format_string(f"%0{HEX_DIGITS}x", F.hash(draw))
    )
    fingerprint_per_row = explode_outer(
        array_repeat(array_join(hex_hashes, ""), F.col("copies"))
    )
    return min_draws_df.select(*key_aliases, fingerprint_per_row).toDF(
        *keys, "fingerprint"
    )


def _log_sample_sql(sample_index: int) -> str:
    """Build SQL for ln(c) - r (floor(ln(weight) / r + beta) - beta + 1), or null if too large to be the minimum.

    r and c follow Gamma(2, 1), each generated as the negative log of a product of two uniforms, and beta is uniform.
    All five uniforms come from one hash of the term and sample index, so they are consistent across documents. The
    draw has the lower bound (1 - e^-c) e^-r / weight, which prunes most terms without computing a logarithm.
    """
    hash_sql = f"xxhash64(term ^ {sample_index}L)"
    u1, u2, u3, u4 = (
        f"((shiftright({hash_sql}, {13 * i}) & 8191) + 0.5D)" for i in range(4)
    )
    exp_minus_r = f"({u1} * {u2} * {2**-26}D)"
    exp_minus_c = f"({u3} * {u4} * {2**-26}D)"
    r = f"(-ln({exp_minus_r}))"
    beta = f"(shiftrightunsigned({hash_sql}, 52) * {2**-12}D)"
    log_draw = f"ln(-ln({exp_minus_c})) - {r} * (IF(log_weight = 0, 0, floor(log_weight / {r} + {beta})) - {beta} + 1)"
    return f"IF((1 - {exp_minus_c}) * {exp_minus_r} > reach, NULL, {log_draw})"


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two fingerprints match."""
    samples_a, samples_b = (
        regexp_extract_all(col, lit("." * HEX_DIGITS), 0) for col in (a, b)
    )
    matches = array_remove(zip_with(samples_a, samples_b, lambda x, y: x == y), False)
    return array_size(matches) * HEX_DIGITS / length(a)
