import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def documents(table):
    """Build documents from (ID, text, *extra) rows, adding columns to expose name collisions."""

    def build_documents(rows, extra_ddl: str = ""):
        docs = table(f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}", *rows)
        return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})

    return build_documents


@pytest.fixture
def small_batches(configure):
    """Force runs of equal keys to span Arrow batch and partition boundaries."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(scope="session")
def tokenizer():
    """Return a function that loads a tokenizer from TOKENIZER_DIR by file name."""
    return lambda name: Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )
