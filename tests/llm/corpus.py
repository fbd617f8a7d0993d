"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq


def generate_text(seed, n_words, words_per_line=12):
    """Generate random text that shares no passages with text from other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` random words and return the text as a single line."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "ONE",
    "two words",
    "  lead and trail \n\n",
    "a  b   c\n\nd \n e\r\nf\u00a0 g\u2003\u2003h\u3000\n\u0085i\x1cj",
    "It's they'RE we'll 'd ''s 3.14, (x). İ. क़. e\u0301, ΟΔΟΣ!?",
    "x<|endoftext|>y \n\n<|endoftext|>  <|startoftext|>.<|ENDOFTEXT|>",
    "漢字かな。😀👩‍👩‍👧 \U0001e290\U00031350a. nul\x00byte \ufeff\ufffd",
    "# $ % & | < > * " * 9,
    "again and " * 300,
    "same line of several plain words\n" * 40,
    "w" * 30_000,
    generate_text("long", 40_000),
]


def make_df(spark, schema, rows, num_partitions=3):
    """Create a DataFrame from tuples; ``schema`` maps column names to Arrow types."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_documents_df(spark, rows):
    return make_df(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def with_edge_case_rows(texts):
    """Enumerate the texts and append duplicate rows, an ID with conflicting texts, and null IDs."""
    rows = list(enumerate(texts))
    duplicate_row = (9001, generate_text("twice", 40))
    same_id_rows = [
        (9002, generate_text("first", 40)),
        (9002, generate_text("second", 40)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("nameless", 40)),
        (None, None),
    ]


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual_df, expected_rows):
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        map(tuple, expected_rows), key=repr
    )
