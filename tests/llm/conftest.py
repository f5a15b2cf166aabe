import pytest

#: Column names that the operators use themselves.
CLASHING = "row key digest hash at words lines print fold covered part".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (doc_id, text) pairs, with columns whose names may clash."""
    def make(rows, names=CLASHING):
        schema = "doc_id long, text string, n_chars long" + "".join(f", `{name}` string" for name in names)
        return spark.createDataFrame([(i, t, None if t is None else len(t), *names) for i, t in rows], schema)
    return make


@pytest.fixture(scope="session")
def corpus(spark, small):
    """(doc_id, text) of the small documents table, and the table itself."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], docs
