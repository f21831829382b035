import pyarrow.parquet as pq
import pytest

from tests.helpers import table


@pytest.fixture(params=["tiny_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize over standard, edge-case (with conflicting extra columns) and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(corpus):
    """Return the corpus as ``(doc_id, text, lang, source)`` tuples."""
    documents = pq.read_table(f"{corpus}/documents.parquet")
    return list(
        zip(
            *(
                documents[name].to_pylist()
                for name in ("doc_id", "text", "lang", "source")
            )
        )
    )
