"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, which also holds the labels and the
benchmark. All stages but the last preserve the input columns, regardless of their names. Texts are never truncated,
null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from outskirts.llm import queries
from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.sanitize import sanitize
from outskirts.llm.simhash import drop_near_duplicates
from outskirts.llm.tasks import unique_column_name
from outskirts.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir``, score rows independently and drop scores >= 0.3."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score(docs)
        < queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Also deduplicates identical rows and empty texts."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a verbatim or paraphrased item from the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that reveal it. Keeps all rows and recomputes ``n_chars`` where the text changed."""
    spans_col = unique_column_name(docs, "spans")
    masked = sanitize(docs, spans=spans_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn(
            "n_chars", when(size(spans_col) > 0, length).otherwise(col("n_chars"))
        )
    return masked.drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with their ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
