import zlib

import pandas as pd
import pytest

from tests.llm.corpora import CLASHING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the (doc_id, text) rows of a realistic corpus."""
    documents = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    return list(zip(documents.doc_id.tolist(), documents.text))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that adds columns clashing with the operators' internal ones."""

    def create_df(rows, schema="doc_id long, text string"):
        column_names = [column.split()[0] for column in schema.split(",")]
        extra_cols = [
            name for name in CLASHING_COLUMN_NAMES if name not in column_names
        ]
        full_schema = ", ".join([schema, *(f"`{name}` string" for name in extra_cols)])
        return spark.createDataFrame(
            [(*row, *extra_cols) for row in rows], full_schema
        ).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([])


@pytest.fixture
def with_flipped_labels(corpus_dir, tmp_path):
    """Return a factory that copies the corpus, flipping a label for ids selected by their CRC32."""

    def copy_corpus(label_col, should_flip):
        labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
        flip_mask = [
            should_flip(zlib.crc32(b"%d" % doc_id)) for doc_id in labels.doc_id
        ]
        labels.loc[flip_mask, label_col] = 1 - labels[label_col]
        labels.to_parquet(tmp_path / "labels.parquet")
        (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
        return str(tmp_path)

    return copy_corpus
