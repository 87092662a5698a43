"""Word counts and vocabulary statistics for the text tables. Text is tokenized on single spaces only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.operators import associations, vocabulary, words
from outskirts.operators.frames import count_rows
from outskirts.operators.neighbors import outliers
from outskirts.queries.inputs import load_corpus
from outskirts.sources.scratch import materialize
from outskirts.sources.tables import read_table, read_text_table

NUM_BUCKETS = 8
NUM_TOP_WORDS = 20
SHAPE_RADIUS = 5.0
SHAPE_MIN_NEIGHBORS = 10
MIN_DOCUMENTS = 5
BURST_RATIO = 5
MIN_COLLOCATION_LIFT = 2


def _read_corpus_with_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus(spark, data_dir).withColumn(
        "arrival_day", col("arrival_time").cast("date")
    )


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents, including duplicates and those with no text."""
    return count_rows(read_table(spark, data_dir, "corpus_lines"), "n_documents")


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens in order. Joining them with single spaces reconstructs the text."""
    return words.tokenize(read_table(spark, data_dir, "corpus_lines"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per document."""
    return words.term_counts(load_corpus(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.word_counts(load_corpus(spark, data_dir))


def word_count_map_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a two-stage aggregation, salting tokens as they are emitted."""
    return words.word_counts(load_corpus(spark, data_dir), "map_salt", NUM_BUCKETS)


def word_count_group_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a two-stage aggregation, salting after the per-document counts."""
    return words.word_counts(load_corpus(spark, data_dir), "group_salt", NUM_BUCKETS)


def word_count_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a two-stage aggregation, salting by partition."""
    return words.word_counts(load_corpus(spark, data_dir), "partition", NUM_BUCKETS)


def word_count_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the long documents, returning each total with its eight per-bucket partial sums."""
    return words.bucketed_word_counts(
        read_text_table(spark, data_dir, "documents"), buckets=NUM_BUCKETS
    )


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words."""
    return vocabulary.summarize_vocabulary(word_count(spark, data_dir)).select(
        "n_words"
    )


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean length of the distinct words."""
    return vocabulary.summarize_vocabulary(word_count(spark, data_dir)).select(
        "avg_word_length"
    )


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and tokens by length, to show how empty and very long tokens skew the mean."""
    return vocabulary.length_distribution(word_count(spark, data_dir))


def top_words_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per source."""
    return words.top_words(load_corpus(spark, data_dir), NUM_TOP_WORDS, ["source"])


def vocabulary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus statistics per source, including the number of words unique to that source."""
    return vocabulary.compare_vocabularies(load_corpus(spark, data_dir), "source")


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and cumulative distinct word counts per arrival day."""
    return vocabulary.vocabulary_growth(
        _read_corpus_with_arrival_day(spark, data_dir), "arrival_day"
    )


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose relative document frequency on one day is at least five times that of the other days."""
    return associations.find_word_bursts(
        _read_corpus_with_arrival_day(spark, data_dir),
        "arrival_day",
        MIN_DOCUMENTS,
        BURST_RATIO,
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: bigrams that occur at least twice as often as expected by chance."""
    return associations.find_collocations(
        associations.count_bigrams(load_corpus(spark, data_dir)),
        MIN_DOCUMENTS,
        MIN_COLLOCATION_LIFT,
    )


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights to identify each document's distinctive words."""
    return words.compute_tf_idf(load_corpus(spark, data_dir))


def document_shape_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents of unusual length or repetitiveness: outliers by token count and distinct word count."""
    document_points = materialize(
        words.documents_to_points(load_corpus(spark, data_dir))
    )
    outliers_df = outliers(document_points, SHAPE_RADIUS, SHAPE_MIN_NEIGHBORS)
    return outliers_df.selectExpr(
        "doc_id", "bigint(x) AS n_tokens", "bigint(y) AS n_words", "neighbors"
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per source and overall, without building the vocabulary."""
    return vocabulary.estimate_vocabulary(load_corpus(spark, data_dir), "source")


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all tokens, with approximate counts."""
    return vocabulary.find_frequent_words(load_corpus(spark, data_dir))
