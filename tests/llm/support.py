"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords\n",
    "no\N{NO-BREAK SPACE}break\x1cand\x85other\N{EM SPACE}spaces \0 stay inside",
    "ÉCOLE École école 漢字 😀😀 #*$%&|<> İstanbul ΟΔΟΣ",
    "same line\nsame line\n\n \n \nsame line \nsame line\r\nsame line",
    "again " * 45,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """_0 _id _kept _row _salt _source _text_hash a.b blocks component_id copies fingerprint
host ids KEPT n_words page payload place rate removed score sha256 size spans target""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(spark, rows, schema=TEXT_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def with_conflicting_columns(df):
    """Add a non-comparable map column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def read_stored_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
