"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), in pure Spark SQL.

Very common terms are uninformative, and very rare ones are mostly typos and serial numbers. A fingerprint therefore
hashes only the sorted distinct terms in the *lexicon*: those whose inverse document frequency (IDF) is within a given
range. The first signature covers the whole lexicon, and each of the others covers a random subset. An edit changes only
the signatures whose subsets contain an edited term. Because the subsets vary in size, the fraction of matching
signatures measures similarity for both short and long texts.
"""

from math import ceil, exp, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    lower,
    pmod,
    posexplode_outer,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airtally.folders import materialize
from airtally.llm.documents import text_or_empty, written_steps
from airtally.operators.joins import skew_join

# IDF is ln(document count / document frequency). This range keeps terms in about 1 in 12 to 1 in 13,000 documents.
MIN_IDF, MAX_IDF = 2.5, 9.5

# A text has *low coverage* if the minimum IDF removes at least this fraction of its terms, as with heavy duplication.
LOW_COVERAGE_THRESHOLD = 0.8

# The lexicon is randomly split into N_PARTS parts, each with N_THINNINGS sampling levels at rates 1, 1/3, 1/9, etc.
N_PARTS, N_THINNINGS = 16, 5

# A hash table of this many terms takes under 200 MB.
MAX_BROADCAST_TERMS = 2_000_000


def fit_lexicon(
    docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Return the hash of each ``term`` whose IDF over the rows of ``docs`` is between ``min_idf`` and ``max_idf``.

    Terms are lowercased alphanumeric runs. Terms that appear in only one row are always excluded. The thresholds are
    fractions of the document count, so the lexicon does not grow with the corpus.

    A large cluster of exact or near duplicates makes all of its terms common. A term is therefore dropped as too common
    only if it remains so after excluding low-coverage texts, so a cluster keeps its own terms regardless of its size.
    """
    n_docs = docs.count()
    min_doc_freq = max(2, ceil(n_docs * exp(-max_idf)))
    max_doc_freq = floor(n_docs * exp(-min_idf))
    with written_steps(docs.sparkSession) as scratch:
        doc_freqs = (
            docs.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
        )
        doc_freqs = scratch.keep(doc_freqs.filter(col("count") >= min_doc_freq))
        # Safe to collect at any corpus size: there are fewer than exp(min_idf) times the average terms per document.
        common_terms = [
            row.term for row in doc_freqs.filter(col("count") > max_doc_freq).collect()
        ]
        excluded_terms = _refine_common_terms(docs, common_terms, min_idf)
        return materialize(
            doc_freqs.filter(f"NOT {_build_in_predicate(excluded_terms)}").select(
                "term"
            )
        )


def fingerprint_documents(
    docs: DataFrame, lexicon: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Compute the ``fingerprint`` and lexicon term count ``n_terms`` for each distinct ``doc_id`` and ``text_hash``.

    Rows are deduplicated by id and text, and other columns are ignored. A fingerprint depends only on the text and the
    lexicon. A text with no lexicon terms, such as a null or empty one, uses its own hash as its signature, so it
    matches only identical texts.
    """
    terms = docs.select(
        "doc_id", text_hash().alias("text_hash"), _term_hashes().alias("terms")
    )
    terms = terms.select(
        "doc_id", "text_hash", posexplode_outer("terms").alias("place", "term")
    )
    # The upper 32 bits of a hash are enough to distinguish terms within one text, and halve the shuffle size.
    codes = lexicon.select("term", shiftright("term", 32).cast("int").alias("code"))
    if lexicon.count() <= max_broadcast_terms:
        joined = terms.join(broadcast(codes), "term", "left")
    else:
        joined = skew_join(terms, codes, ["term"], "left")

    matched_or_first = joined.filter(
        col("code").isNotNull() | (coalesce("place", lit(0)) == 0)
    )
    doc_codes = matched_or_first.groupBy("doc_id", "text_hash").agg(
        collect_set("code").alias("codes")
    )
    doc_codes = doc_codes.withColumn("codes", sort_array("codes"))
    full_signature = when(size("codes") > 0, xxhash64("codes")).otherwise(
        col("text_hash")
    )
    fingerprint = concat_ws(
        ".", F.hex(full_signature), _subset_signatures(col("codes"))
    )
    return doc_codes.select(
        "doc_id",
        "text_hash",
        size("codes").alias("n_terms"),
        fingerprint.alias("fingerprint"),
    )


def text_hash(column: str = "text") -> Column:
    """Return the hash used to join fingerprints back to their texts."""
    return xxhash64(text_or_empty(column))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both: 1 if identical, near 0 if unrelated."""
    signatures = (split(fingerprint, r"\.") for fingerprint in (left, right))
    match_flags = array_compact(
        zip_with(*signatures, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    return size(array_remove(match_flags, False)) / size(match_flags)


def _term_hashes() -> Column:
    words = array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{N}]+"), "")
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _refine_common_terms(
    docs: DataFrame, common_terms: list[int], min_idf: float
) -> list[int]:
    """Return the ``common_terms`` whose IDF remains below ``min_idf`` after excluding low-coverage texts."""
    if not common_terms:
        return []
    doc_terms = docs.select(_term_hashes().alias("terms"))
    doc_terms = doc_terms.withColumn(
        "held", expr(f"filter(terms, term -> {_build_in_predicate(common_terms)})")
    )
    # Append a null sentinel per text so that the same aggregation also counts the texts.
    terms_to_count = when(
        size("held") < LOW_COVERAGE_THRESHOLD * size("terms"),
        array_append("held", lit(None).cast("long")),
    )
    doc_freqs = dict(
        doc_terms.select(explode(terms_to_count).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    max_doc_freq = max(1, floor(doc_freqs.pop(None, 0) * exp(-min_idf)))
    return [term for term, count in doc_freqs.items() if count > max_doc_freq]


def _build_in_predicate(terms: list[int]) -> str:
    """Build a SQL predicate testing whether ``term`` is in ``terms``, which Spark evaluates as a hash set lookup."""
    return (
        f"(term IN ({', '.join(f'{term}L' for term in terms)}))" if terms else "false"
    )


def _subset_signatures(codes: Column) -> Column:
    """Hash the sorted terms in each subset, using an empty string where the text has no terms in the subset.

    Codes are pseudorandom, so subset membership is determined by their remainders.
    """

    def subsample(part: Column) -> Column:
        strides = lit([3**level for level in range(N_THINNINGS)])
        return transform(
            strides, lambda stride: F.filter(part, lambda code: code % stride == 0)
        )

    def hash_subset(subset: Column) -> Column:
        return when(
            size(subset) > 0, F.hex(shiftrightunsigned(xxhash64(subset), 32))
        ).otherwise("")

    def select_part(part_index: Column) -> Column:
        return F.filter(codes, lambda code: pmod(code, N_PARTS) == part_index)

    parts = transform(lit(list(range(N_PARTS))), select_part)
    return transform(flatten(transform(parts, subsample)), hash_subset)
