import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table; each row is ``(doc_id, text)`` with optional lang and source."""
    def build(rows):
        full = [(i, t, *(more or ("en", "web"))) for i, t, *more in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")
    return build
