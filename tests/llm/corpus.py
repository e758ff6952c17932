"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registry_lake.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !?",
    "nul\x00inside and\x1fseparators\x85that\xa0look\u2003like space",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301 ǅ ﬁn",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 \U0010ffff",
    "it's we'll <|endoftext|> a<|startoftext|>b",
]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = """
    row doc key rank place spans kept ids decoded fingerprint group component_id score terms density lang_pred label
    evidence host path rule verdict trust coverage contaminated item_ids size count digest shard offset others page
    node vector length _salt n_tokens round_trip fit
""".split()


def random_text(seed, num_words, syllables="ba ko mi tu len sor vi da ne pol fu gre"):
    """Generate text from random words, with little overlap between seeds."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_documents(first_id=9000):
    """Return rows for the edge-case texts, plus duplicate rows and rows with null, duplicate or negative IDs."""
    duplicate_row = (first_id - 1, random_text("twice", 90))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (first_id - 1, random_text("same id", 30)),
        (None, random_text("no id", 30)),
        (-5, random_text("below", 30)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_edge_cases]


def make_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with three partitions from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_extra_columns(df):
    """Add columns that collide with the operators' column names, plus a map column with a dot in its name."""
    extra_columns = {
        name: lit(name) for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_columns, "a.map": create_map(lit("k"), lit(1))})


def write_corpus(data_dir, **tables):
    """Write all corpus tables from tuples. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def components(num_nodes, edges):
    """Return the smallest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return list(map(find_root, range(num_nodes)))


def min_component_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    roots = components(len(ids), edges)
    min_id_by_root = {}
    for root, row_id in zip(roots, ids):
        if row_id is not None:
            min_id_by_root[root] = min(row_id, min_id_by_root.get(root, row_id))
    return [min_id_by_root.get(root) for root in roots]
