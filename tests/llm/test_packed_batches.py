"""Packed pieces with their tokens leave a task in batches of bounded size."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from ledgerline.llm import packing
from ledgerline.llm.tokens import tokenizer_file


def test_batches_with_tokens_are_bounded_however_long_texts_are(monkeypatch):
    task = SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0))
    monkeypatch.setattr(packing, "TaskContext", task)
    monkeypatch.setattr(packing, "BATCH_TOKENS", 4096)
    texts = ["a b c d e f g h " * 4000, "short", None, "i j k l " * 3000]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    pack = packing._pack_partition(tokenizer_file(), 512, 1, True)
    batches = list(pack(iter([docs])))
    assert max(batch["length"].sum() for batch in batches) <= 4096
    rows = pd.concat(batches)
    assert all(len(row.tokens) == row.length for row in rows.itertuples())
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()
