"""Silver logs that are compacted, resynced and migrated while the stream goes on."""

from __future__ import annotations

import os
import tempfile

import pytest
from tidemark.sources.staged_batches import staged_ids
from tidemark.streaming import mirror_stream as stream
from tidemark.streaming import silver as S
from tidemark.streaming.staging import stage_batches

# Made-up customer and product rows as the change feed carries them.
WHEN = "2026-03-02T00:00:00.000000Z"


def _cust(cid: int, email: str) -> dict:
    return {"customer_id": cid, "email": email, "first_name": "Bo", "last_name": "Ek", "country": "SE", "created_at": WHEN, "updated_at": WHEN}


def _prod(pid: int, **text) -> dict:
    return {"product_id": pid, "sku": f"S{pid}", "name": "Mug", "category_id": 1, "price_cents": 5, "created_at": WHEN, "updated_at": WHEN} | text


@pytest.mark.parametrize("names", [[], ["batch_id=10", "batch_id=9", "_SUCCESS", ".part"]])
def test_staged_ids_ascend(tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()
    assert staged_ids(str(tmp_path)) == staged_ids(f"file:{tmp_path}") == ([9, 10] if names else [])
    assert staged_ids(str(tmp_path / "absent")) == []
