import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from decklens.schemas import CARD_DATAS, DECK_SUBMISSIONS, STRING_RESOURCE_LINES, UPLOAD_FILES
from decklens.session import STORE_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(STORE_CONF, str(tmp_path_factory.mktemp("store")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _arrow_type(dtype):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def write_table(folder, name, schema, rows):
    """Write rows (tuples in schema order) as ``<folder>/<name>.parquet``."""
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.Table.from_arrays([pa.array(list(col), type=arrow_schema.field(i).type)
                                  for i, col in enumerate(columns)], schema=arrow_schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture
def small_tables(tmp_path):
    """Factory writing small input tables into a fresh folder and returning its path."""
    def make(submissions=(), cards=(), strings=(), uploads=()):
        folder = tmp_path / "tables"
        folder.mkdir(exist_ok=True)
        write_table(folder, "deck_submissions", DECK_SUBMISSIONS, list(submissions))
        write_table(folder, "card_datas", CARD_DATAS, list(cards))
        write_table(folder, "string_resource_lines", STRING_RESOURCE_LINES, list(strings))
        write_table(folder, "upload_files", UPLOAD_FILES, list(uploads))
        return str(folder)
    return make


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def executed_nodes(df):
    """The operators of the plan that ran when ``df`` was collected, from the last one down."""
    def walk(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def metric(node, name):
    return node.metrics().apply(name).value()
