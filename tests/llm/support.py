"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "hash",
    "size",
    "count",
    "copies",
    "score",
    "label",
    "kind",
    "_salt",
    "_table_doc_id",
    "a.b",
]


def table(spark, rows, schema):
    """Create a DataFrame with three partitions from tuples and a mapping of column names to Arrow types."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark, rows):
    """Create documents from `(doc_id, text[, lang[, source]])` tuples, adding columns with conflicting names."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], *CONFLICTING_COLUMN_NAMES)
        for row in rows
    ]
    return table(
        spark,
        padded_rows,
        schema | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()),
    )


def generate_prose(seed, num_words):
    """Generate a list of `num_words` random words, about 20% of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices("aeéioklmnrstß", k=7))
        )
        for _ in range(num_words)
    ]


def text(seed, num_words):
    """Generate a single line of `num_words` random words."""
    return " ".join(generate_prose(seed, num_words))


def index_by_id(df, *columns):
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[column] for column in columns) for row in rows}


def read_sample_column(data_root, table_name, column, scale="sf0.01"):
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(data_root / scale / f"{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
