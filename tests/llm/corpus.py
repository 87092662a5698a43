"""Small test corpora and related helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa qué ri so tü va we xi yo zu".split()
COMMON_WORDS = "the of and to a in is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "  two  spaces \n\n and\ttabs \r\n\x0b\x0c end ",
    "It's done.\nThey'll say:'tis so!!\n'd 3.14, 1,000;x",
    "İstanbul İ. ΣΟΦΟΣ. Straße ÅNGSTRÖM \N{KELVIN SIGN}elvin é. ́a 2×. Привет, мир!\nÉté",
    "no break  　 wide \nline\n x \x85 \x1c y\x00z",
    "日本語のテキスト。 絵文字 🙂🙂 𝔘𝔫𝔦.",
    "before <|endoftext|> after<|endoftext|>.",
    "x" * 3000,
]


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) + rng.choice(
            ["", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


LONG_TEXT = generate_text("long", 220_000)
# Edge-case and very long texts, a duplicate row, an id with two texts, a text with two ids, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    *[(21, generate_text(1, 60))] * 2,
    (22, generate_text(2, 60)),
    (22, generate_text(3, 60)),
    (-23, generate_text(3, 60)),
    (None, generate_text(4, 60)),
    (None, None),
]
CONFLICTING_COLUMNS = "ids start node row_id row_hash rank shard words matches spans spans_result text_hash label score".split()


def reference_word_hash(word: str) -> int:
    """Hash a word by summing SplitMix64 over its 8-byte chunks, with each chunk as the seed and its index as the step."""
    data, total = word.encode(), 0
    for start in range(0, len(data), 8):
        state = (
            int.from_bytes(data[start : start + 8], "little")
            + start // 8 * 0x9E3779B97F4A7C15
        ) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        total += state ^ state >> 31
    return total % 2**64


def make_documents_df(spark, rows):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(folder, documents, labels=()) -> str:
    """Write (doc_id, text, lang, source) rows and their labels to Parquet, adding columns that collide with internal ones."""
    table = make_arrow_table(
        documents, f"{DOCUMENT_SCHEMA}, lang string, source string"
    )
    for name in (
        "row",
        "part",
        "term",
        "n",
        "size",
        "group",
        "shard",
        "slot",
        "evidence_0",
    ):
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality bigint, toxic bigint"),
        folder / "labels.parquet",
    )
    return str(folder)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
