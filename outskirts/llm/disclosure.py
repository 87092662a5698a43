"""Score how much terms disclose about entities from document co-occurrence, generating as few pairs as possible.

A term that occurs in ``n_term`` documents and shares ``n`` of them with an entity has a disclosure score of
``1 + log(n / n_term) / information``, where the entity's information content is ``log(n_documents / n_entity)``.
Cross joining all entities of a document with all its terms would be quadratic for a directory or mailing list. Three
optimizations avoid that without changing the result:

- Entities that occur in the same set of documents are grouped into one cohort, which is paired once.
- A term that occurs in exactly the documents of a cohort discloses it fully, and needs no pairs.
- A term that is too common to exceed the threshold even at its maximum co-occurrence is pruned before pairing.

The remaining cross product of each document is split into tiles that are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from outskirts.llm.groups import repartition_by_keys
from outskirts.operators.frames import union_by_name
from outskirts.operators.skew import salted_join
from outskirts.sources.scratch import materialize

TILE_MEMBERS = 1024


def _add_document_stats(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return each key's document count, and a hash of its document set as ``cohort``."""
    return df.groupBy(key).agg(
        count("*").alias(count_col), bit_xor(xxhash64("document")).alias("cohort")
    )


def _disclosure_score(n: Column, n_documents: int, n_entity: Column) -> Column:
    return 1 + try_divide(log(n / col("n_term")), log(n_documents / n_entity))


def _group_into_tiles(df: DataFrame, name: str) -> DataFrame:
    """Collect each document's distinct rows into arrays of at most ``TILE_MEMBERS`` structs."""
    members = collect_set(
        struct(*(column for column in df.columns if column != "document"))
    )
    grouped = df.groupBy("document").agg(sort_array(members).alias(name))
    starts = sequence(lit(1), size(name), lit(TILE_MEMBERS))
    return grouped.withColumn(
        name,
        explode(transform(starts, lambda start: F.slice(name, start, TILE_MEMBERS))),
    )


def document_pairs(cohorts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the cross product of cohorts and terms within each ``document``."""
    tiles = _group_into_tiles(cohorts, "cohorts").join(
        _group_into_tiles(terms, "terms"), "document"
    )
    repartitioned = repartition_by_keys(tiles, ["document", "cohorts", "terms"])
    return (
        repartitioned.select(inline("cohorts"), "terms")
        .select("*", inline("terms"))
        .drop("terms")
    )


def compute_max_disclosures(
    docs: DataFrame,
    term_counts: DataFrame,
    n_documents: int,
    min_documents: int,
    above: float | None = None,
) -> DataFrame:
    """Return each ``term`` with its maximum ``disclosure`` of any entity, if that exceeds the optional ``above``.

    ``docs`` has the distinct ``entities`` and ``terms`` of each document that contains an entity. ``term_counts`` has
    the document frequency ``n_term`` of terms in more than one document. A pair must co-occur in ``min_documents``
    documents. For entities in fewer documents, only the pairs listed in ``near`` are counted, with no minimum.
    """

    def join_term_counts(df: DataFrame) -> DataFrame:
        return salted_join(df, term_counts, ["term"], "left").fillna(1, "n_term")

    def exceeds_threshold(disclosure: Column) -> Column:
        return disclosure.isNotNull() if above is None else disclosure > above

    docs = materialize(docs.withColumn("document", monotonically_increasing_id()))
    mentions = docs.select("document", explode("entities").alias("entity"))
    entities = materialize(_add_document_stats(mentions, "entity", "n_entity"))
    n = col("n")
    n_entity = col("n_entity")
    n_with_any = col("n_with_any")
    doc_cohorts = materialize(
        salted_join(
            mentions, entities.filter(n_entity >= min_documents), ["entity"]
        ).drop("entity")
    )

    doc_terms = docs.join(
        doc_cohorts.select("document").distinct(), "document"
    ).selectExpr("document", "explode(terms) term")
    terms = (
        _add_document_stats(doc_terms, "term", "n_with_any")
        .filter(n_with_any >= min_documents)
        .join(term_counts, "term", "left")
    )
    upper_bound = _disclosure_score(n_with_any, n_documents, lit(min_documents))
    cohorts = (
        entities.filter(n_entity >= min_documents)
        .select("cohort", n_entity.alias("n_term"), n_entity)
        .distinct()
    )
    terms = materialize(
        terms.fillna(1, "n_term")
        .filter(exceeds_threshold(upper_bound))
        .join(cohorts, ["cohort", "n_term"], "left")
    )
    full_matches = terms.filter(n_entity.isNotNull()).withColumn("n", n_entity)

    unmatched = salted_join(
        doc_terms, terms.filter(n_entity.isNull()).select("term", "n_term"), ["term"]
    )
    pairs = document_pairs(doc_cohorts, unmatched).filter(
        exceeds_threshold(_disclosure_score(n_entity, n_documents, n_entity))
    )
    partial_matches = (
        pairs.groupBy(pairs.columns)
        .agg(count("*").alias("n"))
        .filter(n >= min_documents)
    )

    near_pairs = materialize(
        docs.select(inline("near")).groupBy("entity", "term").agg(count("*").alias("n"))
    )
    rare_matches = join_term_counts(
        salted_join(near_pairs, entities.filter(n_entity < min_documents), ["entity"])
    )

    disclosure = _disclosure_score(n, n_documents, n_entity).alias("disclosure")
    scored = union_by_name(
        *(
            df.select("term", disclosure)
            for df in (full_matches, partial_matches, rare_matches)
        )
    )
    return (
        scored.filter(exceeds_threshold(col("disclosure")))
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
