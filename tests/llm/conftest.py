import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Python workers find the library where it isn't installed.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(*rows):
        full = [(i, text, "en", (source or ["s"])[0], len(text or "")) for i, text, *source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return build


@pytest.fixture(scope="session")
def tokenizer():
    """Reads a tokenizer's JSON file."""
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
