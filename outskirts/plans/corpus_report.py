"""Word count job that reports the document count, vocabulary size and average word length of document files."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.frames import count_rows, ensure_min_partitions
from outskirts.operators.vocabulary import summarize_vocabulary
from outskirts.operators.words import DIRECT, word_counts
from outskirts.sources.text_files import read_documents
from outskirts.validation import require_integer


def report_on_documents(
    spark: SparkSession, partitions: int, path: str, strategy: str = DIRECT
) -> DataFrame:
    """Return one row with ``n_documents``, ``n_words`` and ``avg_word_length`` (null for an empty corpus).

    ``partitions`` sets the minimum partition count, and also the bucket count when ``strategy`` uses two-stage
    aggregation. Neither parameter affects the result.
    """
    require_integer("partitions", partitions, at_least=1)
    documents = read_documents(spark, path)
    summary = summarize_vocabulary(
        word_counts(ensure_min_partitions(documents, partitions), strategy, partitions)
    )
    return summary.select(
        count_rows(documents, "n").scalar().alias("n_documents"),
        "n_words",
        "avg_word_length",
    )
