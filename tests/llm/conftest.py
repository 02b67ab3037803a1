import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.llm.corpora import edited, make_edge_case_documents, generate_text
from tillwise.llm import corpus

TABLES = {
    "documents": corpus.DOCUMENTS,
    "pages": corpus.PAGES,
    "benchmark": corpus.BENCHMARK,
}


def write_corpus(output_dir, **tables) -> str:
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, record)) for record in tables.get(name, ())]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dirs(data_dirs, tmp_path_factory) -> dict[str, str]:
    """Add an empty corpus and one with edge cases, exact and near duplicates and contamination."""
    item = generate_text(30, "item")
    original = generate_text(300, "original")
    injected_docs = enumerate(
        [original, original, edited(original, 2, 1), f"{generate_text(90, 4)} {item}"],
        1,
    )
    data_dirs["no_corpus"] = write_corpus(tmp_path_factory.mktemp("no_corpus"))
    data_dirs["odd_corpus"] = write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_edge_case_documents()
        + [(*record, "en", "web") for record in injected_docs],
        pages=[(None, None, None), (1, "u", "<article><p>a</p></article>")],
        benchmark=[(1, item), (None, None)],
    )
    return data_dirs
