"""Documents may have columns that are named like those of a step, or lack optional ones."""

import pytest
from pyspark.sql import functions as F

from schoolscope.llm import mixing, packing, secrets, sharding, simhash


@pytest.fixture
def clashing(documents):
    names = ("fingerprint", "passes", "size", "mark", "id", "number", "pass", "length", "block", "tree", "text2")
    docs = documents([(i, f"some words of document {i} " * (i + 3), "ab"[i % 2]) for i in range(12)])
    return docs.drop("n_chars").withColumns({n: F.lit(n) for n in names})


@pytest.mark.parametrize("step", [simhash.drop_near_duplicates, mixing.mix_documents, secrets.mask_secrets])
def test_rows_keep_their_columns(clashing, step):
    out = step(clashing)
    assert out.columns == clashing.columns
    rows = out.collect()
    assert rows and all(r["fingerprint"] == "fingerprint" and r["passes"] == "passes" and r["number"] == "number" for r in rows)


def test_order_may_have_any_name(clashing):
    docs = clashing.withColumn("length", F.col("doc_id")).withColumn("offset", F.lit(1))
    assert packing.pack_documents(docs, order=("length",)).count() == 12


def test_new_columns_must_be_free(clashing):
    with pytest.raises(ValueError, match="slot"):
        sharding.shard_documents(clashing.withColumn("slot", F.lit(1)))
    with pytest.raises(ValueError, match="base"):
        secrets.scan_secrets(clashing.withColumn("base", F.lit(1)))
