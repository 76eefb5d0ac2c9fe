"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re

import numpy as np
import pyarrow.parquet as pq

from rxsieve.sources.tables import create_literal_df

# Names that collide with the operators' intermediate or output columns, plus some that need quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "row_key",
        "finding",
        "finding_",
        "edited_text",
        "text_hash",
        "line",
        "position",
        "n_lines",
        "keep_runs",
    ),
    *(
        "fingerprint",
        "component_id",
        "copy",
        "score",
        "label",
        "sketch",
        "ids",
        "id_bytes",
        "start",
        "origin",
    ),
    *("piece", "block", "Row", "a.b", "two words"),
)


def get_tokenizer_file(file_name):
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def make_random_text(seed, word_count, vocabulary=5000):
    """Generate a text of ``word_count`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(word_count))


def make_edge_case_rows():
    """Build (doc_id, text) rows with nulls, blanks, duplicate texts and ids, a very long text and unusual characters."""
    return [
        (1, make_random_text(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c"),
        (None, make_random_text(2, 60)),
        (None, None),
        *[(5, make_random_text(3, 70))] * 3,
        (6, make_random_text(4, 30)),
        (6, make_random_text(5, 30)),
        (7, make_random_text(1, 80)),
        (8, make_random_text(6, 100_000)),
        (
            -9,
            "It's ÉTÉ İ ẞ ΟΔΟΣ 漢字 😀 é ́x J̌\x00\x1c a b c  \n\n 12,345 <|endoftext|> ",
        ),
        (2**62, "x" * 20_000),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, with a string column for each of ``COLLIDING_COLUMN_NAMES``."""
    schema = "doc_id long, text string, n_chars long, " + ", ".join(
        f"`{name}` string" for name in COLLIDING_COLUMN_NAMES
    )
    full_rows = [
        (
            doc_id,
            text,
            None if text is None else len(text),
            None,
            *COLLIDING_COLUMN_NAMES[1:],
        )
        for doc_id, text in rows
    ]
    return create_literal_df(spark, full_rows, schema)


def collect_texts(df):
    """Collect sorted (doc_id, text) rows, asserting that the other columns are as ``make_documents_df`` builds them."""
    assert df.columns == ["doc_id", "text", "n_chars", *COLLIDING_COLUMN_NAMES]
    rows = df.collect()
    for _, text, n_chars, *passthrough_values in rows:
        assert n_chars == (None if text is None else len(text))
        assert passthrough_values == [None, *COLLIDING_COLUMN_NAMES[1:]]
    return sort_rows(row[:2] for row in rows)


def read_sample_rows(data_dir):
    """Read (doc_id, text) rows from the documents table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sort_rows(rows):
    """Return the rows as sorted tuples, nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def pack_token_ids(token_ids):
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, "<u4").tobytes()


def find_plan_nodes(df, pattern):
    """Return the node names in the physical plan of ``df`` that match ``pattern``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(rf"^[ :+\-*()\d]*(\w*(?:{pattern})\w*)", plan, re.MULTILINE)
