"""Synthetic text and small tables for testing the corpus operators."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobmart.operators.frames import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "record",
    "size",
    "score",
    "label",
    "tokens",
    "digest",
    "bucket",
    "shard",
    "url",
    "a.b",
)


class TextGenerator(random.Random):
    """Generate synthetic text from syllables, with a long-tailed word frequency distribution."""

    def __init__(
        self, seed=0, syllables="ba de fi go hu ka le mi no pu ra se ti vo wu"
    ):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(syllables.split(), k=self.randint(1, 4)))
            for _ in range(4000)
        ]

    def words(self, num_words):
        return [
            self.vocabulary[int(4000 ** self.random()) - 1] for _ in range(num_words)
        ]

    def prose(self, num_words):
        words = self.words(num_words)
        return " ".join(
            " ".join(words[start : start + 9]).capitalize() + "."
            for start in range(0, num_words, 9)
        )

    def edited(self, text, num_edits):
        """Return the text after `num_edits` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(num_edits):
            index, (num_removed, num_added) = self.randrange(len(words)), self.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            words[index : index + num_removed] = [
                f"x{self.randrange(10**6)}"
            ] * num_added
        return " ".join(words)


def documents(spark, texts, clashing=True):
    """Build a DataFrame from (doc_id, text) pairs or texts numbered from 0, adding conflicting columns if `clashing`."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return add_conflicting_columns(docs_df) if clashing else docs_df


def add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_corpus(folder, **tables):
    """Write every corpus table as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        column_types = {
            column: _ARROW_TYPES[type_name]
            for column, type_name in map(str.split, schema.split(","))
        }
        rows = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def get_sample_folder(sample_name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sample_name)


def read_sample_rows(table, sample_name="sf0.01"):
    return pq.read_table(
        f"{get_sample_folder(sample_name)}/{table}.parquet"
    ).to_pylist()


def run_reference_sql(query, folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.execute(query).fetchall()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_nested_repeat_texts(seed, num_texts):
    """Generate texts of one-letter words by copying their own substrings, so that repeats nest and overlap."""
    rng, texts = random.Random(seed), []
    for _ in range(num_texts):
        alphabet = "abcdefgh"[: rng.choice([1, 2, 2, 3, 8])]
        parts = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(3)]
        for _ in range(rng.randint(1, 7)):
            part = "".join(rng.choices(parts[-3:], k=rng.randint(1, 2)))
            parts.append(
                (part * 9)[: rng.randint(len(part), len(part) * rng.choice([2, 3, 9]))][
                    :300
                ]
            )
        texts.append(" ".join(parts[-1] + rng.choice(parts)))
    return texts


def generate_adversarial_strings(length):
    """Generate known worst-case inputs for string algorithms, as texts of one-letter words."""
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < length:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = "".join("ab"[index.bit_count() % 2] for index in range(length))
    phase_shifted = [
        (unit * (length // 2 // len(unit)) + unit[0]) * 2
        for unit in ("ab", "abc", "aabaabc")
    ]
    delimited_runs = ("a" * (length // 3) + "b") * 3
    return [
        " ".join(letters)
        for letters in (
            fibonacci[:length],
            thue_morse,
            "a" * length,
            delimited_runs,
            *phase_shifted,
        )
    ]
