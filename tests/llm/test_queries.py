from __future__ import annotations

import hashlib
import os
import re

from caretrail.llm.queries import documents_secrets
from tests.conftest import data_dir


def test_secrets_of_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()
    result = {r.doc_id: r for r in documents_secrets(spark, data_dir("sf0.001")).collect()}
    assert len(result) == len(docs)
    for doc in docs:
        hexes = [f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]+", doc.text or "") if len(m[0]) >= 24]
        r = result[doc.doc_id]
        assert r.n_hex == len(hexes) and [s for s in r.spans.split(",") if s.startswith("hex")] == hexes
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
